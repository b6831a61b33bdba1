"""Nearest neighbours through an inverted multi-index.

Both halves of a vector are quantised on their own, so a pair of centroids names
a cell and few centroids give many cells.  A query visits cells in ascending
order of the summed distance of its halves to the pair, taken from a heap, until
the cells hold enough entries; those are ranked by their true distance.  How
many are enough is measured: for a bounded set of queries, all true neighbours
are found first, and their places in the visiting order set the number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import scratch_dir

#: Vectors on which the centroids are fitted, at most.
FITTED_ON = 20_000

#: Queries whose true neighbours set how many entries a search visits.
MEASURED_ON = 100

#: Share of those queries' true neighbours that the visited entries must hold.
AIMED_RECALL = 0.96

#: Entries and queries that meet in one task, at most.
ENTRY_BLOCK, QUERY_BLOCK = 50_000, 5_000

FOUND = "query_id long, vec_id long, score double, cell int"


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors that can be compared.

    Null and zero vectors, and those holding a null or non-finite component,
    are left out, and so are vectors of another length than most.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    kept = vectors.where(usable).select("vec_id", F.expr("transform(embedding, x -> double(x))").alias("embedding"))
    sizes = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1)[None])


def fit_centroids(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of ``x`` by Lloyd's rounds from evenly spaced rows."""
    centroids = np.unique(x, axis=0)
    centroids = centroids[np.linspace(0, len(centroids) - 1, min(k, len(centroids))).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(x, centroids).argmin(1)
        for i in np.unique(nearest):
            centroids[i] = x[nearest == i].mean(0)
    return centroids


class MultiIndex:
    """Centroids of both halves and the number of entries in each pair's cell."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.first, self.second = first, second
        self.sizes = np.zeros((len(first), len(second)), dtype=np.int64)

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return squared_distances(x[:, :cut], self.first), squared_distances(x[:, cut:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.halves(x)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def visited(self, a: np.ndarray, b: np.ndarray) -> Iterator[int]:
        """Cells by ascending summed distance, given one query's distances to both halves' centroids."""
        rows, columns = a.argsort(kind="stable"), b.argsort(kind="stable")
        heap = [(a[rows[0]] + b[columns[0]], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(rows[i]) * len(b) + int(columns[j])
            if j + 1 < len(b):
                heapq.heappush(heap, (a[rows[i]] + b[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[rows[i + 1]] + b[columns[0]], i + 1, 0))

    def cells_for(self, a: np.ndarray, b: np.ndarray, enough: int) -> list[int]:
        """Filled cells that a query visits until they hold ``enough`` entries."""
        cells, held, sizes = [], 0, self.sizes.ravel()
        for cell in self.visited(a, b):
            if sizes[cell]:
                cells.append(cell)
                held += sizes[cell]
                if held >= enough:
                    break
        return cells


def _nearest(queries: np.ndarray, query_ids: np.ndarray, entries: np.ndarray, entry_ids: np.ndarray, k: int):
    """For each query, positions of its ``k`` nearest entries and their distances, ties by entry id."""
    rough = squared_distances(queries, entries)
    rough[query_ids[:, None] == entry_ids[None]] = np.inf
    reach = np.partition(rough, min(k, rough.shape[1]) - 1, axis=1)[:, min(k, rough.shape[1]) - 1]
    for i, row in enumerate(rough):
        # The rough value differs from the exact one by rounding only.
        close = np.flatnonzero((row <= reach[i] + 1e-9 * (1 + np.abs(reach[i]))) & np.isfinite(row))
        exact = np.sqrt(((entries[close] - queries[i]) ** 2).sum(1))
        best = np.lexsort((entry_ids[close], exact))[:k]
        yield close[best], exact[best]


def _search(index: MultiIndex, entries: DataFrame, queries: DataFrame, k: int, enough: int, n_queries: int) -> DataFrame:
    """The ``k`` nearest of the entries that each query visits."""
    width = len(index.second)
    row_blocks = -(-index.sizes.sum(1) // ENTRY_BLOCK)
    query_blocks = max(1, -(-n_queries // QUERY_BLOCK))
    shared = entries.sparkSession.sparkContext.broadcast(index)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for rows in batches:
            found = []
            x = np.stack(rows.embedding) if len(rows) else np.empty((0, 1))
            for vec_id, vector, a, b in zip(rows.vec_id, rows.embedding, *index.halves(x), strict=True) if len(rows) else ():
                by_row: dict[int, list[int]] = {}
                for cell in index.cells_for(a, b, enough):
                    by_row.setdefault(cell // width, []).append(cell)
                for row, cells in by_row.items():
                    found += [(row, block, vec_id % query_blocks, vec_id, vector, cells) for block in range(row_blocks[row])]
            yield pd.DataFrame(found, columns=["row", "block", "part", "query_id", "vector", "cells"])

    routed = queries.mapInPandas(route, "row int, block int, part int, query_id long, vector array<double>, cells array<int>")
    held = entries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).withColumn(
        "row", F.floor(F.col("cell") / width).cast("int")
    )
    blocks = F.element_at(F.array(*[F.lit(int(max(1, b))) for b in row_blocks]), F.col("row") + 1)
    held = held.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))

    def meet(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            entry_ids, cells, x = left.vec_id.to_numpy(), left.cell.to_numpy(), np.stack(left.embedding)
            visitors: dict[int, list[int]] = {}
            for i, wanted in enumerate(right.cells):
                for cell in wanted:
                    visitors.setdefault(cell, []).append(i)
            query_ids, q = right.query_id.to_numpy(), np.stack(right.vector)
            for cell in np.unique(cells):
                who, at = np.array(visitors.get(cell, []), dtype=int), np.flatnonzero(cells == cell)
                for some in np.array_split(who, max(1, len(who) * len(at) // 5_000_000)) if len(who) else ():
                    near = _nearest(q[some], query_ids[some], x[at], entry_ids[at], k)
                    found += [
                        pd.DataFrame({"query_id": query_ids[i], "vec_id": entry_ids[at[p]], "score": s, "cell": cell})
                        for i, (p, s) in zip(some, near, strict=True)
                    ]
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "cell": []})
        found = pd.concat(found).sort_values(["query_id", "score", "vec_id"])
        return found.groupby("query_id").head(k)

    keys = ["row", "block", "part"]
    near = held.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInPandas(meet, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, centroids: int = 16) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of each query by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a SQL condition
    that picks the queries.  A query is not its own neighbour.  Every vector is
    indexed; of equal vectors only those with the ``k`` + 1 smallest ids can be
    among the nearest, so the others need no search.  Ties go to the smaller
    ``vec_id``.  Rows that repeat both id and vector count once.  Null, zero and
    non-finite vectors take no part, and no vectors give no rows.
    """
    spark = vectors.sparkSession
    root = scratch_dir(spark, "multi-index")
    valid_vectors(vectors).distinct().write.parquet(f"{root}/vectors")
    everything = spark.read.parquet(f"{root}/vectors")
    sample = everything.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ON).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = np.stack(sample.embedding)
    cut = max(1, x.shape[1] // 2)
    index = MultiIndex(fit_centroids(x[:, :cut], centroids), fit_centroids(x[:, cut:], centroids))
    shared = spark.sparkContext.broadcast(index)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy().reshape(len(batch), -1) if len(batch) else np.empty((0, 1))
            cells = shared.value.cells(values) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], ["vec_id", "embedding", "cell"])

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    first_copies = everything.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    first_copies.mapInArrow(quantise, "vec_id long, embedding array<double>, cell int").write.parquet(f"{root}/entries")
    entries = spark.read.parquet(f"{root}/entries")
    for row in entries.groupBy("cell").count().collect():  # one row for each cell
        index.sizes.ravel()[row["cell"]] = row["count"]
    n_entries = int(index.sizes.sum())

    queries = everything.where(is_query)
    tried = queries.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(MEASURED_ON).toPandas()
    if tried.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    trial = spark.createDataFrame(tried, "vec_id long, embedding array<double>")
    true = _search(index, entries, trial, k, n_entries, len(tried)).select("query_id", "cell").toPandas()
    needed = []
    for vec_id, a, b in zip(tried.vec_id, *index.halves(np.stack(tried.embedding)), strict=True):
        order = np.fromiter(index.visited(a, b), dtype=np.int64)
        held = dict(zip(order.tolist(), np.cumsum(index.sizes.ravel()[order]).tolist(), strict=True))
        needed += [held[cell] for cell in true.cell[true.query_id == vec_id]]
    enough = int(np.quantile(needed, AIMED_RECALL, method="higher")) if needed else n_entries
    found = _search(index, entries, queries, k, max(enough, k + 1), queries.count())
    return found.select("query_id", "rank", "vec_id", "score")
