import re
from collections import Counter, defaultdict

import numpy as np

from starloom.llm import jobs
from starloom.llm.multi_index import nearest_neighbours
from starloom.llm.shard_shuffle import write_shuffled
from starloom.llm.url_cascade import UrlRule, judge_urls
from starloom.session import scratch_dir


def test_neighbours_reach_the_aimed_recall_and_exact_scores(spark, tables):
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    copies = [(10**6 + i, [0.125] * 64) for i in range(30)]
    odd = [(2 * 10**6, None), (2 * 10**6 + 100, [0.0] * 64), (2 * 10**6 + 200, [float("nan")] * 64)]
    vectors = vectors.unionByName(spark.createDataFrame(copies + odd, "vec_id long, embedding array<float>"))
    held = {r.vec_id: np.array(r.embedding, dtype=np.float64) for r in vectors.collect() if r.vec_id < 2 * 10**6}
    found = defaultdict(list)
    for r in nearest_neighbours(vectors, "vec_id % 100 = 0").orderBy("query_id", "rank").collect():
        assert abs(r.score - np.linalg.norm(held[r.query_id] - held[r.vec_id])) < 1e-12
        found[r.query_id].append(r.vec_id)
    assert set(found) == {i for i in held if i % 100 == 0}
    assert found[10**6] == [10**6 + i for i in range(1, 11)]
    hits = 0
    for query, near in found.items():
        true = sorted((np.linalg.norm(v - held[query]), i) for i, v in held.items() if i != query)[:10]
        hits += len({i for _, i in true} & set(near))
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(none, "true").count() == 0


def test_repeated_vectors_count_once(spark):
    rows = [(i, [1.0 + i // 20, 2.0]) for i in range(40)] * 15
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, "vec_id % 20 = 0", k=4).collect()
    expected = {(q, n, q + n, 0.0) for q in (0, 20) for n in range(1, 5)}
    assert len(found) == 8 and {tuple(r) for r in found} == expected


def test_shards_hold_every_record_once(spark, documents):
    written = write_shuffled(documents, scratch_dir(spark, "test-shards"), n_shards=7, seed=3, bucket_bytes=50_000)
    rows = written.select("doc_id", "text", "shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in documents.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[i]) for i in range(7)]
    assert max(sizes) - min(sizes) <= 1


def test_longest_rule_decides(spark):
    rules = [
        UrlRule("org", "/", "allow"),
        UrlRule("example.org", "/es/", "block"),
        UrlRule("example.org", "/en/1", "block"),
    ]
    cases = [
        ("http://www.Example.org/es/1?a", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2#x", "example.org", "/en/2", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("https://a.net?b://c.org/", "a.net", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    many = [(f"http://h{i}.example.org/es{i}/{i}", f"h{i}.example.org", f"/es{i}/{i}", "org/", "allow") for i in range(3000)]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases + many)], "page_id long, url string")
    found = {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases + many))


def judged(url):
    """Host, path, rule and verdict of one address, by trying all rules."""
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    fitting = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith(r[r.index("/") :])]
    rule = max(fitting, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


def test_page_verdicts_equal_trying_all_rules(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
        found = jobs.page_verdicts(spark, folder).collect()
        assert Counter(map(tuple, found)) == Counter((r.page_id, *judged(r.url)) for r in pages)
