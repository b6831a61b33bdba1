"""Quality rules as a ledger of bits.

Every rule is evaluated once for each document.  The ledger keeps one bit for
each failed rule beside the measurements the rules looked at.  A policy is a
named version of a bit mask: a document passes it when it failed none of the
mask's rules.  Trying another policy, or leaving a rule out, reads the ledger's
integers and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_text import SPACES, text_slices, words_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")

#: Each rule and when a document fails it; a rule's place is its bit.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Versions of the policy: the rules that each applies.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "2024-1": tuple(RULES),
}

#: The policy in force.
CURRENT = "2024-1"

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _repeated(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks items whose code occurs more than once within the same owner; owners ascend."""
    order = np.argsort(codes, kind="stable")
    same = (codes[order][1:] == codes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    marks = np.zeros(len(codes), dtype=bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def repeated_window_words(words: np.ndarray, offsets: np.ndarray, width: int = 3) -> np.ndarray:
    """For each text, its words inside windows of ``width`` words that occur twice or more in it."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    covered = np.zeros(len(words), dtype=bool)
    n = len(words) - width + 1
    if n > 0:
        codes = words[:n].astype(np.int64)
        for k in range(1, width):
            # Renumbering keeps every pair of codes within 63 bits, so no two windows share a code.
            codes = np.unique(codes, return_inverse=True)[1] if k > 1 else codes
            codes = codes * (int(words.max()) + 1) + words[k : n + k]
        whole = owner[:n] == owner[width - 1 :]
        at = np.flatnonzero(whole)
        found = at[_repeated(codes[at], owner[at])]
        for k in range(width):
            covered[found + k] = True
    return _per_text(covered, offsets)


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of each text."""
    words = words_of(data, bounds)
    codes, _ = words.coded()
    chars = ~SPACES[data] & ((data & 0xC0) != 0x80)
    # Lines: each text's bytes between line feeds.
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = data[:-1] == 0x0A
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    line_at = np.flatnonzero(begins)
    line_ends = np.append(line_at[1:], len(data))
    closed = (line_ends > line_at) & (data[line_ends - 1] == 0x0A) if len(data) else np.zeros(0, bool)
    keep = np.ones(len(data), dtype=bool)
    keep[line_ends[closed] - 1] = False
    sizes = line_ends - line_at - closed
    lines = pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)), pa.py_buffer(data[keep])]
    )
    line_codes = lines.dictionary_encode().indices.to_numpy()
    line_owner = np.searchsorted(bounds, line_at, side="right") - 1
    worded = np.searchsorted(words.starts, line_at) < np.searchsorted(words.starts, line_ends)
    line_codes, line_owner = line_codes[worded], line_owner[worded]
    order = np.lexsort((line_codes, line_owner))
    again = (line_codes[order][1:] == line_codes[order][:-1]) & (line_owner[order][1:] == line_owner[order][:-1])
    n = len(bounds) - 1
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": _per_text(chars, bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(line_owner[order][1:][again], minlength=n),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_repeat_words": repeated_window_words(codes, words.offsets),
    }


def rule_ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``docs`` with its measurements and ``failures``, a bit for each failed rule.

    A null text has no words.  Rows are kept as they are, repeated ones too;
    a column of ``docs`` named like a measurement is replaced.
    """
    names = [c for c in docs.columns if c not in (*MEASURES, "failures")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            found = measure(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *(pa.array(found[m].astype(np.int64)) for m in MEASURES)], [*rows.schema.names, *MEASURES]
            )

    docs = docs.select(*names)
    schema = docs.limit(0).schema
    for m in MEASURES:
        schema = schema.add(m, "long")
    bits = " | ".join(f"if({when}, {1 << k}L, 0L)" for k, when in enumerate(rules.values()))
    return docs.mapInArrow(measured, schema).withColumn("failures", F.expr(bits))


def policy_mask(version: str, rules: dict[str, str] = RULES) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << k for k, name in enumerate(rules) if name in POLICIES[version])


def passes(version: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(ledger: DataFrame, version: str, rules: dict[str, str] = RULES) -> DataFrame:
    """For each rule of a policy: documents failing it, and documents that only it rejects.

    Counts distinct failure masks first, of which there are at most two to the
    number of rules, and works on those.
    """
    mask = policy_mask(version, rules)
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    own = [(name, 1 << k) for k, name in enumerate(rules) if mask >> k & 1]
    rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit")) for name, bit in own]))
    return (
        masks.select("bits", "n", rule.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this"),
        )
    )
