"""Removes long byte strings that occur more than once in a corpus.

A suffix array puts equal passages beside each other.  Only the first ``length``
bytes of a suffix matter here, and most suffixes have no equal, so they are
sorted in three steps:

1. Every window of ``length`` bytes is led by the least fingerprint of the short
   strings in it, its leading token.  Windows in a row with one leading token make a
   run.  Equal windows have equal leading tokens, so a token that leads one
   run, and stands in it once, settles that run without looking at its text.
2. Runs that are equal as a whole are repeated as a whole; one of them stands for
   the others.
3. Where a leading token has several different runs, their texts are range-partitioned
   by that token with sampled splitters.  Each partition sorts its suffixes and compares
   neighbours; a group that reaches over the border of a batch is carried along.

A leading token with more runs than one task should hold is dealt to several, each
of which compares its own share of the suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_text import spread_out, text_slices
from starloom.llm.rolling_hash import RollingHash, sliding_minimum
from starloom.session import scratch_dir

#: Length of the strings among which a window's leading token is chosen, for windows of 400 bytes.
TOKEN_SHARE = 0.15

#: Windows in one run, at most.
RUN_WINDOWS = 4096

#: Runs of one leading token that one task compares, on average.
RUNS_TOGETHER = 50_000

#: Text bytes fingerprinted at once in one task, which takes some hundred times their memory.
SLICE_BYTES = 1 << 18

#: Bytes of run texts whose suffixes a task sorts at once; a larger group of one token is sorted by itself.
SORTED_AT_ONCE = 1 << 20


def overlapping_slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """``text_slices`` with longer texts cut into parts, and the place where a part starts.

    Parts overlap so that each window of ``length`` bytes starts in exactly one of them and lies in it whole.
    """
    for rows, data, bounds in text_slices(batches, limit=SLICE_BYTES):
        if len(rows) > 1 or len(data) <= SLICE_BYTES:
            yield rows, data, bounds, 0
            continue
        for first in range(0, len(data), SLICE_BYTES):
            part = data[first : first + SLICE_BYTES + length - 1]
            yield rows, part, np.array([0, len(part)]), first


def runs_of_windows(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one leading token.

    ``text`` is the text's number, ``start`` the first window's place in it, ``n`` the
    number of windows, ``token`` the leading token, ``body`` a fingerprint of the
    bytes that the run covers, and ``again`` whether its token stands in it twice,
    so that it may repeat itself.
    """
    width = max(1, int(length * TOKEN_SHARE))
    tokens = length - width + 1  # in one window
    hashed = RollingHash(data)
    short = hashed.all_of(width)
    least = sliding_minimum(short, tokens)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) + length <= ends)
    token = least[at]
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (token[1:] != token[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(fresh)
    counts = np.diff(np.append(first, len(at)))
    pieces = -(-counts // RUN_WINDOWS)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(at[first], pieces) + within * RUN_WINDOWS
    n = np.minimum(np.repeat(counts, pieces) - within * RUN_WINDOWS, RUN_WINDOWS)
    text = np.searchsorted(bounds, start, side="right") - 1
    leading = np.repeat(token[first], pieces)
    # Places of all leading tokens: those that are the least of a window around them.
    padding = np.full(tokens - 1, np.iinfo(np.uint64).max)
    highest = ~sliding_minimum(np.concatenate([padding, ~least, padding]), tokens)
    places = np.flatnonzero(short == highest) if len(least) else np.empty(0, np.int64)
    low, high = np.searchsorted(places, start), np.searchsorted(places, start + n + tokens - 1)
    owner = np.repeat(np.arange(len(start)), high - low)
    seen = np.bincount(owner[short[spread_out(places, low, high - low)] == leading[owner]], minlength=len(start))
    return {
        "text": text,
        "start": start - bounds[text],
        "n": n,
        "token": leading.view(np.int64),
        "body": hashed.between(start, start + n + length - 1).view(np.int64),
        "again": seen > 1,
    }


def repeated_windows(
    data: np.ndarray, bounds: np.ndarray, length: int, share: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Marks each place whose suffix agrees with another one in its first ``length`` bytes.

    Of run ``i`` only suffixes that fall to part ``share[i]`` of ``shares[i]`` count.
    The second result leaves out the first place of each repeated string.
    """
    places, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    first = 0
    while first < len(share):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1)
        prints = RollingHash(data[bounds[first] : bounds[last]]).all_of(length)
        owner = np.repeat(np.arange(first, last), np.diff(bounds[first : last + 1]))[: len(prints)]
        inside = np.arange(len(prints)) + bounds[first] + length <= bounds[1:][owner]
        chosen = np.flatnonzero(inside & (prints % shares[owner].astype(np.uint64) == share[owner].astype(np.uint64)))
        places.append(chosen + bounds[first])
        found.append(prints[chosen])
        first = last
    at, prints = np.concatenate(places), np.concatenate(found)
    ranks = np.argsort(prints)
    order, prints = at[ranks], prints[ranks]
    same = prints[1:] == prints[:-1]
    marks = np.zeros(len(data), dtype=bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    later = marks.copy()
    if len(order):
        later[np.minimum.reduceat(order, np.flatnonzero(np.append(True, ~same)))] = False
    return marks, later


def stretches(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each row of neighbouring marks starts and ends."""
    edges = np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def covered(spans: pa.StructArray, begins: np.ndarray, size: int) -> np.ndarray:
    """Marks the bytes within ``spans``, each counted from its place in ``begins``."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, begins + spans.field("start").to_numpy(), 1)
    np.subtract.at(change, begins + spans.field("end").to_numpy(), 1)
    return np.cumsum(change[:-1]) > 0


def whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Marks the characters of UTF-8 ``data`` of which all bytes are marked."""
    heads = (data & 0xC0) != 0x80
    stay = np.bincount(np.cumsum(heads), weights=~gone) > 0
    return ~stay[np.cumsum(heads)]


def repeated_spans(texts: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """``row_id, spans``: the parts of each text covered by strings of ``length`` bytes that occur elsewhere.

    ``texts`` has ``row_id`` and ``text``.  Spans are ``start`` and ``end`` in bytes; they
    may touch or overlap.  Rows without any are left out.  With ``keep_first``, ``texts``
    also has ``doc_id``, and the first place of each repeated string, by ``doc_id`` and place,
    does not count.
    """
    spark = texts.sparkSession
    order = ["doc_id"] if keep_first else []
    order_type = [f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"] if keep_first else []
    root = scratch_dir(spark, "repeats")

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds, before in overlapping_slices(batches, length):
            runs = runs_of_windows(data, bounds, length)
            runs["start"] += before
            text = pa.array(runs.pop("text"))
            columns = [*(rows.column(c).take(text) for c in (*order, "row_id")), *map(pa.array, runs.values())]
            yield pa.RecordBatch.from_arrays(columns, [*order, "row_id", *runs])

    run_type = ", ".join([*order_type, "row_id long, start long, n long, token long, body long, again boolean"])
    texts.mapInArrow(list_runs, run_type).write.parquet(f"{root}/runs")
    runs = spark.read.parquet(f"{root}/runs")
    one = F.min(F.struct(*order, "row_id", "start", "n")).alias("one")
    copies = F.count(F.lit(1)).alias("copies")
    runs.groupBy("token", "body").agg(copies, one, F.max("again").alias("again")).write.parquet(f"{root}/bodies")
    bodies = spark.read.parquet(f"{root}/bodies")

    end = (F.col("start") + F.col("n") + length - 1).alias("end")
    whole = runs.join(bodies.where("copies > 1").select("token", "body", "one"), ["token", "body"])
    if keep_first:
        whole = whole.where("row_id <> one.row_id or start <> one.start")
    whole = whole.select("row_id", "start", end)

    several = bodies.groupBy("token").agg(F.count(F.lit(1)).alias("kinds"), F.max("again").alias("again"))
    several = several.where("kinds > 1 or again")
    shares = F.ceil(F.col("kinds") / RUNS_TOGETHER).cast("int").alias("shares")
    compared = bodies.join(several, "token").select("one.row_id", "one.start", "one.n", "token", shares, (F.col("copies") == 1).alias("open"))
    compared = compared.groupBy("row_id").agg(F.collect_list(F.struct("start", "n", "token", "shares", "open")).alias("runs"))

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, limit=SLICE_BYTES):
            lists = rows.column("runs")
            wanted = lists.flatten()
            text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            start, n = (wanted.field(k).to_numpy() for k in ("start", "n"))
            sizes = n + length - 1
            held = spread_out(data, bounds[text] + start, sizes)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            body = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(held)])
            columns = [*(rows.column(c).take(pa.array(text)) for c in (*order, "row_id")), *(wanted.field(k) for k in ("start", "token", "shares", "open")), body]
            yield pa.RecordBatch.from_arrays(columns, [*order, "row_id", "start", "token", "shares", "open", "text"])

    cut_type = ", ".join([*order_type, "row_id long, start long, token long, shares int, open boolean, text binary"])
    cut = texts.join(compared, "row_id").mapInArrow(cut_runs, cut_type)
    dealt = cut.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            if keep_first:
                rows = rows.filter(pa.array(fresh_rows(rows, ("token", "share", "row_id", "start"))))
            for part, data, bounds in text_slices(iter([rows]), limit=None):
                share, shares = (part.column(k).to_numpy() for k in ("share", "shares"))
                marks, later = repeated_windows(data, bounds, length, share, shares)
                start, last = stretches(later if keep_first else marks)
                owner = np.searchsorted(bounds, start, side="right") - 1
                if not keep_first:
                    known = part.column("open").to_numpy(zero_copy_only=False)[owner]
                    start, last, owner = start[known], last[known], owner[known]
                begin = part.column("start").to_numpy()[owner] + start - bounds[owner]
                columns = [part.column("row_id").take(pa.array(owner)), pa.array(begin), pa.array(begin + last - start + length - 1)]
                yield pa.RecordBatch.from_arrays(columns, ["row_id", "start", "end"])

    partial = (
        dealt.repartitionByRange("token", "share")
        .sortWithinPartitions("token", "share", *([*order, "row_id", "start"] if keep_first else []))
        .mapInArrow(sort_suffixes, "row_id long, start long, end long")
    )
    return whole.unionByName(partial).groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def fresh_rows(rows: pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    """Marks the rows that differ from the one before in any of ``columns``."""
    fresh = np.zeros(len(rows), dtype=bool)
    fresh[:1] = True
    for values in (rows.column(c).to_numpy() for c in columns):
        fresh[1:] |= values[1:] != values[:-1]
    return fresh


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins and cuts sorted batches so that no token's rows of one share are apart, into parts of about ``SORTED_AT_ONCE`` bytes."""
    held, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += batch.nbytes
        if size < SORTED_AT_ONCE:
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        token, share = rows.column("token").to_numpy(), rows.column("share").to_numpy()
        same = (token == token[-1]) & (share == share[-1])
        cut = int(np.argmax(same))
        if cut:
            yield from parts_of_groups(rows.slice(0, cut))
        held = [rows.slice(cut)]
        size = held[0].get_total_buffer_size() if not cut else held[0].nbytes
    if held:
        yield from parts_of_groups(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def parts_of_groups(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cuts sorted rows between groups of one token and share, each time ``SORTED_AT_ONCE`` bytes of text are reached."""
    ends = np.append(np.flatnonzero(fresh_rows(rows, ("token", "share")))[1:], len(rows))
    size = np.cumsum(pc.binary_length(rows.column("text")).to_numpy().astype(np.int64))[ends - 1]
    first, before = 0, 0
    while first < len(rows):
        group = min(int(np.searchsorted(size, before + SORTED_AT_ONCE)), len(ends) - 1)
        yield rows.slice(first, int(ends[group]) - first)
        first, before = int(ends[group]), size[group]


def remove_repeats(docs: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is what is left of the text's UTF-8 bytes without each byte covered by a
    string of ``length`` bytes that also starts anywhere else, in the same text or
    another, overlaps included.  ``n_spans`` counts the maximal removed parts.  A null text
    counts as empty, and repeated rows lose what they share.  Columns with these names
    are replaced.

    With ``keep_first``, the place where a repeated string starts first, by ``doc_id`` (null
    before all others) and place, is no reason to cut; all its later places are cut, by whole
    characters.  So each byte that goes stands in an earlier place that stays.  Rows equal in
    ``doc_id`` and ``text`` then count as one and keep the same.
    """
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    names = [c for c in docs.columns if c not in (*added, "row_id", "spans")]
    keyed = docs.select(*names, F.xxhash64("doc_id", "text").alias("row_id"))
    spans = repeated_spans(keyed.select("row_id", "text", *(["doc_id"] if keep_first else [])), length, keep_first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, limit=SLICE_BYTES):
            lists = rows.column("spans")
            text = np.repeat(np.arange(len(rows)), lists.value_lengths().fill_null(0).to_numpy())
            gone = covered(lists.flatten(), bounds[text], len(data))
            if keep_first:
                gone = whole_characters(gone, data)
            fresh = gone.copy()
            fresh[1:] &= ~gone[:-1]
            heads = bounds[:-1][bounds[:-1] < bounds[1:]]
            fresh[heads] = gone[heads]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (gone, fresh))
            offsets = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])])
            columns = [*(rows.column(c) for c in names), kept, *map(pa.array, (np.diff(bounds), removed, runs))]
            yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    schema = docs.select(*names).limit(0).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return keyed.join(spans, "row_id", "left").mapInArrow(cut, schema)
