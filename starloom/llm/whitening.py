"""Whitens vectors on their principal components, found without building a covariance matrix.

A block of directions is improved by passes over the vectors, each of which
multiplies it by their covariance.  A Chebyshev polynomial of the covariance, built up pass by pass,
damps all directions whose variance lies in the unwanted range and lifts those above.
The block is then made orthogonal, and rotated to the best estimates it holds
(Rayleigh-Ritz).  This ends when one more pass certifies every wanted component.

Tasks hold a batch of vectors and the block; only the block reaches the driver, whose size depends on
the vectors' length alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import scratch_dir

#: Entries of vectors that a task holds as numbers at once.
HELD_ENTRIES = 1 << 21

#: Passes that build up one polynomial, and how much it may lift the first component above the last.
DEGREE, MOST_LIFT = 10, 1e12

#: A component is certain when the covariance moves it off its own line by less than this share of the largest variance.
CERTAIN = 1e-13

#: Passes after which no result is an error, and steps that estimate the least variance.
MOST_PASSES, BOUND_STEPS = 2000, 24

ADDED = {"component": "integer", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has entries, none of them null, infinite or not a number."""
    return vectors.where(f"size(`{column}`) > 0 and forall(`{column}`, x -> x is not null and abs(x) < double('infinity'))")


def centred_rows(batches: Iterator[pa.RecordBatch], column: str, n: int, sums: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of rows with ``n * x - sum`` of each entry ``x``, which is exact."""
    step = max(1, HELD_ENTRIES // len(sums))
    for batch in batches:
        for first in range(0, len(batch), step):
            part = batch.slice(first, step)
            yield part, n * part.column(column).flatten().to_numpy().reshape(-1, len(sums)) - sums


@dataclass
class Vectors:
    """Stored vectors of whole numbers with their number and the exact sum of each entry."""

    rows: DataFrame
    column: str
    n: int
    sums: np.ndarray

    def centred(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray]]]:
        """For tasks: ``centred_rows`` of these vectors."""
        return partial(centred_rows, column=self.column, n=self.n, sums=self.sums)

    def total(self, of_rows: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """The sum of matrices that ``of_rows`` makes of centred vectors, over all of them."""
        n, centred = self.n, self.centred()

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(shape)
            for _, rows in centred(batches):
                found += of_rows(rows / n)
            lines = pa.ListArray.from_arrays(np.arange(shape[0] + 1, dtype=np.int32) * shape[1], pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0], dtype=np.int32)), lines], ["line", "held"])

        lines = self.rows.select(self.column).mapInArrow(add_up, "line int, held array<double>")
        entries = lines.select("line", F.posexplode("held")).groupBy("line", "pos").agg(F.sum("col").alias("value"))
        result = np.zeros(shape)
        for line, at, value in entries.collect():
            result[line, at] = value
        return result


def stored_vectors(vectors: DataFrame, column: str) -> Vectors:
    """Writes vectors of whole numbers for many passes; they must have one length."""
    held = scratch_dir(vectors.sparkSession, "whitening")
    vectors.write.parquet(held)
    rows = vectors.sparkSession.read.parquet(held)
    size = F.size(column)
    n, least, most, largest = rows.agg(F.count(column), F.min(size), F.max(size), F.max(F.array_max(F.transform(column, F.abs)))).first()
    if least != most:
        raise ValueError(f"vectors have {least} to {most} entries")
    if n * (largest or 0) >= 2**62:
        raise OverflowError(f"entries up to {largest} are too large for {n} vectors")
    sums = rows.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col")).collect()
    return Vectors(rows, column, n, np.array([total for _, total in sorted(sums)], dtype=np.int64))


class LeastVariance:
    """Bounds the least variance from below by Lanczos steps, one for each pass."""

    def __init__(self, start: np.ndarray):
        self.basis, self.diagonal, self.beside = [start / np.linalg.norm(start)], [], []

    def step(self, product: np.ndarray) -> None:
        """Takes the covariance times the last vector of the basis."""
        basis = np.array(self.basis)
        self.diagonal.append(basis[-1] @ product)
        for _ in range(2):
            product = product - basis.T @ (basis @ product)
        self.beside.append(np.linalg.norm(product))
        self.basis.append(product / max(self.beside[-1], np.finfo(float).tiny))

    def bound(self) -> float:
        inner = self.beside[:-1]
        held = np.diag(self.diagonal) + np.diag(inner, 1) + np.diag(inner, -1)
        return max(0.0, np.linalg.eigvalsh(held)[0] - self.beside[-1])


def principal_components(vectors: Vectors, n_components: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order and the unit directions, one in each column, of up to ``n_components``.

    Directions without any variance are left out.
    """
    width = len(vectors.sums)
    wanted = min(n_components, width)
    draw = np.random.default_rng(seed)
    least = LeastVariance(draw.standard_normal(width))
    passes = 0

    def multiply(block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, by one pass over the vectors."""
        nonlocal passes
        passes += 1
        if passes > MOST_PASSES:
            raise ArithmeticError(f"components are not certain after {MOST_PASSES} passes")
        more = len(least.diagonal) < min(BOUND_STEPS, width)
        sent = np.column_stack([block, least.basis[-1]]) if more else block
        product = vectors.total(lambda x: x.T @ (x @ sent), sent.shape) / vectors.n
        if more:
            least.step(product[:, -1])
        return product[:, : block.shape[1]]

    block = np.linalg.qr(draw.standard_normal((width, min(width, wanted + max(8, wanted // 2)))))[0]
    while True:
        product = multiply(block)
        variances, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        off = np.linalg.norm(product - block * variances, axis=0)[:wanted]
        if (off <= CERTAIN * variances[0]).all():
            some = variances[:wanted] > width * 1e-14 * max(variances[0], 0)
            return variances[:wanted][some], block[:, :wanted][:, some]
        low, high = least.bound(), variances[-1]
        if not low < high:
            low = 0.0
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-12 * variances[0])
        lift = math.acosh(max(1, (variances[0] - centre) / half)) - math.acosh(max(1, (variances[wanted - 1] - centre) / half))
        before, now = block, (product - centre * block) / half
        for _ in range(min(DEGREE, max(2, int(math.log(MOST_LIFT) / max(lift, 1e-9)))) - 1):
            before, now = now, 2 * (multiply(now) - centre * now) / half - before
        block = np.linalg.qr(now)[0]


def whiten(vectors: DataFrame, column: str, n_components: int) -> DataFrame:
    """Each vector's place on up to ``n_components`` principal components, scaled to variance 1.

    ``column`` holds whole numbers, all vectors having one length.  Returns a row for each vector and ``component``, numbered
    from 1 by falling variance, with the other columns of ``vectors`` and ``n``, the number of vectors;
    ``deviation``, the exact squared distance from their mean, times ``n`` squared; ``whitened``; ``explained``, the component's
    share of all variance; and ``identity_error``, how far the covariance of all ``whitened`` values is from the
    identity matrix.  Columns with these names are replaced.  Without any variance there are no rows.
    """
    names = [c for c in vectors.columns if c not in (column, *ADDED)]
    schema = vectors.select(*names).limit(0).schema
    for name, kind in ADDED.items():
        schema = schema.add(name, kind)
    held = stored_vectors(vectors.select(*names, column), column)
    if not held.n:
        return vectors.sparkSession.createDataFrame([], schema)
    variances, directions = principal_components(held, n_components)
    k = len(variances)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(variances)
    # One pass: squared whitened values, their sums, and the variance of all entries.
    sums = held.total(lambda x: np.vstack([(x @ scaled).T @ (x @ scaled), (x @ scaled).sum(0), np.full(k, (x * x).sum())]), (k + 2, k)) / held.n
    error = float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max())
    explained = variances / sums[k + 1, 0]
    n, centred = held.n, held.centred()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, exact in centred(batches):
            squares = exact if np.abs(exact).max(initial=0) < (2**62 / exact.shape[1]) ** 0.5 else exact.astype(object)
            deviation = pa.array((squares * squares).sum(1).tolist(), pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(len(rows)), k))
            columns = [
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(row), n)),
                deviation.take(row),
                pa.array(((exact / n) @ scaled).ravel()),
                pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays([*(rows.column(c).take(row) for c in names), *columns], [*names, *ADDED])

    return held.rows.mapInArrow(place, schema)
