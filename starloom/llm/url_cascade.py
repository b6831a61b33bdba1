"""URL rules looked up in a cascade of Bloom filters.

The first filter encodes the listed keys.  Keys of the corpus that it accepts by
mistake go into a second filter, listed keys which that one accepts into a third,
and so on until no mistake is left.  A key is listed exactly if the first filter
to refuse it is an even one, so pages are judged without a join.  The answer is
exact for all keys of the corpus the cascade was built over.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

#: Filter bits for each key, and bits that one key sets.
BITS_PER_KEY, HASHES = 12, 6

#: Levels after which building stops with an error.
MAX_LEVELS = 40

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A to Z lower-cased) and ``path``; both are empty without a ``://`` or for a null url."""

    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return pages.withColumn("host", F.translate(part(1), LETTERS, LETTERS.lower())).withColumn("path", part(2))


def rule_keys(path_lengths: list[int]) -> Column:
    """All rules that could fit a page, the longest first, then the one with the longer host."""
    lengths = ", ".join(map(str, sorted(set(path_lengths))))
    return F.expr(f"""
        transform(array_sort(flatten(transform(
            transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, 1000), '.')),
            h -> transform(filter(array({lengths}), n -> n <= length(path)),
                           n -> struct(-length(h) - n as size, -length(h) as host_size, concat(h, substring(path, 1, n)) as key))
        ))), k -> k.key)""")


def _bits(key: str, level: int, n_bits: int) -> str:
    return f"transform(sequence(1, {HASHES}), j -> pmod(xxhash64({key}, {level}, j), {n_bits}L))"


def bloom_filter(keys: DataFrame, level: int) -> tuple[int, str]:
    """A filter over the column ``key``: its size in bits, and its 64-bit words as a JSON array."""
    n_bits = 64 * max(1, -(-keys.count() * BITS_PER_KEY // 64))
    words = (
        keys.select(F.explode(F.expr(_bits("key", level, n_bits))).alias("bit"))
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    )
    held = [0] * (n_bits // 64)
    for row in words.collect():  # the filter itself: BITS_PER_KEY bits for each key
        held[row["word"]] = row["bits"]
    return n_bits, json.dumps(held)


def accepts(key: str, level: int, built: tuple[int, str]) -> str:
    """SQL: whether a level's filter accepts ``key``."""
    n_bits, words = built
    return f"forall({_bits(key, level, n_bits)}, b -> bit_get(from_json('{words}', 'array<bigint>')[int(b div 64)], int(b % 64)) = 1)"


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[tuple[int, str]]:
    """The filters that tell ``listed`` keys from all others of ``universe``; both have a column ``key``."""
    checkpoint_root(listed.sparkSession)
    listed = listed.select("key").distinct()
    levels = [bloom_filter(listed, 0)]
    mistaken = universe.select("key").where(accepts("key", 0, levels[0])).distinct().join(listed, "key", "left_anti").checkpoint()
    inside, outside = listed, mistaken
    while not outside.isEmpty():
        if len(levels) == MAX_LEVELS:
            raise RuntimeError(f"the cascade did not end after {MAX_LEVELS} levels")
        levels.append(bloom_filter(outside, len(levels)))
        inside, outside = outside, inside.where(accepts("key", len(levels) - 1, levels[-1])).checkpoint()
    return levels


def is_listed(key: str, levels: list[tuple[int, str]]) -> str:
    """SQL: whether ``key`` is listed, by the number of filters it passes."""
    found = "true" if len(levels) % 2 else "false"
    for level in reversed(range(len(levels))):
        found = f"if({accepts(key, level, levels[level])}, {found}, {'true' if level % 2 else 'false'})"
    return found


def judge_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    The longest rule that fits decides; ``rule`` is its host and path, or null
    with the verdict ``otherwise``.  Columns of these names are replaced.
    """
    spark = pages.sparkSession
    if not rules:
        return with_host_and_path(pages).withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keyed = with_host_and_path(pages).withColumn("_keys", rule_keys([len(r.path) for r in rules]))
    universe = keyed.select(F.explode("_keys").alias("key"))
    fits = {}
    for verdict in sorted({r.verdict for r in rules}):
        listed = spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == verdict], "key string")
        fits[verdict] = is_listed("k", build_cascade(listed, universe))
    verdict_of = "case " + " ".join(f"when {fit} then '{verdict}'" for verdict, fit in fits.items()) + " end"
    hit = F.expr(f"get(filter(transform(_keys, k -> struct(k as rule, {verdict_of} as verdict)), x -> x.verdict is not null), 0)")
    judged = keyed.withColumn("_hit", hit).withColumn("rule", F.col("_hit.rule"))
    return judged.withColumn("verdict", F.coalesce("_hit.verdict", F.lit(otherwise))).drop("_keys", "_hit")
