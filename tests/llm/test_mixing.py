import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import source_mixing
from starloom.llm.jobs import source_mixture
from starloom.llm.source_mixing import mix_sources, mixed_documents, settle


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes, weights, most):
    """Shares all words by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_names, left = {}, names, float(sum(sizes.values()))
    while open_names:
        shares = {s: left * weight[s] / sum(weight[t] for t in open_names) for s in open_names}
        above = [s for s in open_names if shares[s] >= most * sizes[s]]
        if not above:
            return target | shares
        for s in above:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_names = [s for s in open_names if s not in above]
    return target


def check(rows, most=3):
    sizes, taken, largest, target = Counter(), Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
        assert r.taken % max(r.size, 1) == 0 and r.taken <= most * r.size
    expected = expected_targets(sizes, (1, 2, 3), most)
    for source, size in sizes.items():
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 0.5 * largest[source] * max(1, copies_of(rows, source)) + 1e-6
    assert all(r.source_size == sizes[r.source] for r in rows)


def copies_of(rows, source):
    return max(Counter((r.doc_id, r.size) for r in rows if r.source == source).values())


def test_settling_keeps_the_sum_and_the_chances():
    size = np.array([900, 40, 40, 7, 5, 5, 3, 1])
    chance = np.array([0.5, 0.1, 0.9, 0.3, 0.25, 0.75, 0.6, 0.2])
    draw, mean = np.random.default_rng(1), np.zeros(8)
    for _ in range(4000):
        held = chance * size
        taken = settle(size, held, draw.random(8), last=False)
        left = taken < 0
        assert left.sum() <= 1
        assert (size * (taken == 1)).sum() + held[left].sum() == pytest.approx((chance * size).sum())
        mean += np.where(left, held / size, taken)
    assert np.abs(mean / 4000 - chance).max() < 0.03


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_sources_come_near_their_targets(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = source_mixture(spark, tables).collect()
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, words(r.text)) for r in docs)
    check(rows)


def test_mix_is_the_same_for_any_partitioning_and_tree(spark, monkeypatch):
    made_up = [(i, f"s{i % 4}" if i % 9 else None, "w " * (i * 37 % 50)) for i in range(3000)] + [(None, "s1", None), (None, "s1", "a b")]
    docs = spark.createDataFrame(made_up, "doc_id long, source string, text string").withColumn("copies", source_mixing.F.lit("clash"))
    monkeypatch.setattr(source_mixing, "GROUP_ROWS", 40)
    monkeypatch.setattr(source_mixing, "GROUPS_TOGETHER", 4)
    one, two = (mix_sources(d) for d in (docs, docs.repartition(13)))
    rows = one.withColumn("taken", one["size"] * one["copies"]).collect()
    check(rows)
    assert Counter(rows) == Counter(two.withColumn("taken", two["size"] * two["copies"]).collect())
    mixed = mixed_documents(docs, one)
    assert mixed.columns == docs.columns
    got = defaultdict(int)
    for r in mixed.collect():
        got[r.doc_id, r.source, r.text] += 1
    assert sum(len(text.split()) * n for (_, _, text), n in got.items() if text) == sum(r.taken for r in rows)


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(none).count() == 0
    silent = spark.createDataFrame([(1, "a", ""), (2, None, None)], "doc_id long, source string, text string")
    assert [(r.size, r.target) for r in mix_sources(silent).collect()] == [(0, 0.0)] * 2
