"""Best-fit packing of token sequences into rows of a fixed length.

Works in rounds over whole size classes.  Pieces and gaps are kept sorted by
size; a round takes the longest pieces still unplaced, sweeps the gaps upwards
from the smallest that holds them, gives the pieces to gaps in rank order, and
puts each gap back under its new size.  Pieces of one length are alike, and so
are gaps of one size, so a class is a count and a range of ranks: a round costs
the same for a thousand rows as for a billion, and the state is bounded by the
sequence length.  Spark counts the classes, ranks the pieces within them and
joins each piece to its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_text import text_slices
from starloom.llm.token_encoder import encoder_for
from starloom.session import scratch_dir

#: Groups in which the pieces of one length are ranked apart from each other.
RANK_GROUPS = 512


def token_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encodes texts, appends ``end_id``, and cuts only what exceeds ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for,
    ``ids``.  A null text counts as empty and gives one piece of one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for rows, data, bounds in text_slices(batches):
            flat, offsets = encoder.encode(data, bounds)
            flat = np.insert(flat, offsets[1:], end_id).astype("<u4")
            lengths = np.diff(offsets) + 1
            n_pieces = -(-lengths // capacity)
            owner = np.repeat(np.arange(len(lengths)), n_pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            start = piece * capacity
            size = np.minimum(lengths[owner] - start, capacity)
            begin = (np.cumsum(lengths) - lengths)[owner] + start
            columns = {
                "doc_id": rows.column("doc_id").take(pa.array(owner)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start),
                "length": pa.array(size),
                "ids_crc32": pa.array([zlib.crc32(flat[b : b + n]) for b, n in zip(begin, size, strict=True)], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([flat[b : b + n].astype(np.int32) for b, n in zip(begin, size, strict=True)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Packs ``counts[length]`` pieces of each length, longest first, each into the smallest gap that holds it.

    Returns runs ``(length, rank, n, sequence, per_sequence, offset)``: the
    ``n`` pieces of ``length`` from ``rank`` on go to the sequences from
    ``sequence`` on, ``per_sequence`` to each, the first of them at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs, opened = [], 0

    def put_back(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                insort(sizes, size)
                gaps[size] = []
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, n = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            each = size // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, full * each, first, each, capacity - size))
                put_back(size - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < n:
                runs.append((length, rank, left, first + full, left, capacity - size))
                put_back(size - left * length, first + full, 1)
                put_back(size, first + full + 1, n - full - 1)
                left = 0
            elif full < n:
                put_back(size, first + full, n - full)
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces, so that few sequences of ``capacity`` tokens hold all.

    ``pieces`` has ``doc_id, piece, length``; every length is from 1 to
    ``capacity``, anything else is an error.  Repeated rows are placed apart.
    """
    spark = pieces.sparkSession
    held = scratch_dir(spark, "packing")
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).alias("_group")
    pieces.select("*", group).write.parquet(held)
    pieces = spark.read.parquet(held)
    # At most RANK_GROUPS rows for each length up to the capacity.
    classes = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    counts = {row["length"]: row["n"] for row in classes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select("length", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("_nth", F.row_number().over(within) - 1)
        .join(classes, ["length", "_group"])
        .withColumn("_rank", F.col("_nth") + F.col("_before"))
    )
    columns = "length long, _first long, _n long, _sequence long, _each long, _offset long"
    runs = spark.createDataFrame(best_fit(counts, capacity), columns)
    by_length = runs.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("_first", "_n", "_sequence", "_each", "_offset"))).alias("_runs")
    )
    run = F.expr("filter(_runs, r -> _rank >= r._first and _rank < r._first + r._n)[0]")
    nth = F.col("_rank") - F.col("_run._first")
    return (
        ranked.join(F.broadcast(by_length), "length")
        .withColumn("_run", run)
        .withColumn("sequence_id", F.col("_run._sequence") + F.floor(nth / F.col("_run._each")))
        .withColumn("offset", F.col("_run._offset") + nth % F.col("_run._each") * F.col("length"))
        .select(*[c for c in pieces.columns if c != "_group"], "sequence_id", "offset")
    )
