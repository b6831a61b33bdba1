"""Surrogate keys and key lookups.

``assign_ids`` gives rows dense ids 1..N that depend only on the data, never
on partitioning or task timing, so a rerun or a restarted job reproduces every
id.  The ``lookup_*`` functions swap natural keys for those ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

_N = "_sl_copies"
_P = "_sl_part"
_M = "_sl_mono"
_OFF = "_sl_offset"
_BEFORE = "_sl_before"
_FIRST = "_sl_first"
_CHUNK = "_sl_chunk"

# Copies of one row that get their ids in one task; larger groups of copies
# are cut into chunks of this size and spread over tasks.
DEFAULT_CHUNK_ROWS = 1_000_000

# Dimensions with at most this many rows are broadcast to the fact join.
DEFAULT_BROADCAST_ROWS = 200_000

# Tables with at most this many rows are numbered by one ordered window in a
# single task, after a check that reads at most this many rows plus one.
DEFAULT_SMALL_ROWS = 100_000


def nulls_first(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def assign_ids(
    df: DataFrame,
    id_col: str = "id",
    order_by: Sequence[str] | None = None,
    start: int = 1,
    unique: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    small_rows: int = DEFAULT_SMALL_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """Prepend ``id_col`` numbering the rows ``start, start+1, ...`` with no gaps.

    Ids follow the ascending order of ``order_by`` (NULLs first), then of the
    remaining columns, so the numbering is fully determined by the data.
    Exact copies of a row get consecutive ids.

    Plan: copies are first collapsed into one row with a count (partial
    aggregation absorbs a hot group before any shuffle), the distinct rows
    are range-sorted, which balances partitions because sort keys are now
    unique, and the sorted data is checkpointed so partition ids and
    positions are stable.  Each partition's offset comes from a table with one
    row per partition, small by construction.  Pass ``unique=True`` when the
    rows are known to be distinct to skip the copy bookkeeping.

    Inputs proven to hold at most ``small_rows`` rows skip all of that: one
    ordered window numbers them in a single task, which is deterministic
    because the order is total (ties are exact copies).  ``rows``, when the
    caller already knows the row count, replaces that check.
    """
    columns = df.columns
    order = list(order_by) if order_by is not None else list(columns)
    sort_cols = order + [c for c in columns if c not in order]
    small = rows <= small_rows if rows is not None else (
        small_rows and df.limit(small_rows + 1).count() <= small_rows
    )
    if small:
        number = F.row_number().over(Window.orderBy(*nulls_first(sort_cols)))
        return df.select((number + F.lit(start - 1)).cast("long").alias(id_col), *columns)
    checkpoint_root(df.sparkSession)

    grouped = df if unique else df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_N))
    ordered = grouped.orderBy(*nulls_first(sort_cols)).checkpoint(eager=True)
    placed = ordered.withColumn(_P, F.spark_partition_id()).withColumn(
        _M, F.monotonically_increasing_id()
    )
    weight = F.lit(1).cast("long") if unique else F.col(_N)
    part_sizes = placed.groupBy(_P).agg(F.sum(weight).alias("_sl_size"))
    offsets = part_sizes.select(
        _P,
        F.coalesce(
            F.sum("_sl_size").over(
                Window.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFF),
    )
    # One row per partition of the checkpointed data: a proven, small bound.
    with_offset = placed.join(F.broadcast(offsets), _P)

    if unique:
        position = F.col(_M) - F.shiftleft(F.col(_P).cast("long"), 33)
        return with_offset.select(
            (F.lit(start) + F.col(_OFF) + position).cast("long").alias(id_col), *columns
        )

    before = F.coalesce(
        F.sum(_N).over(
            Window.partitionBy(_P).orderBy(_M).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    firsts = with_offset.withColumn(_FIRST, F.lit(start) + F.col(_OFF) + before)
    small = firsts.where(F.col(_N) <= chunk_rows).select(
        F.explode(F.sequence(F.col(_FIRST), F.col(_FIRST) + F.col(_N) - 1)).alias(id_col),
        *columns,
    )
    # A group of copies larger than a chunk is cut into chunks first and the
    # chunks are spread over tasks, so no single task writes a hot group.
    big = (
        firsts.where(F.col(_N) > chunk_rows)
        .withColumn(
            _CHUNK,
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(_N) - 1) / chunk_rows))),
        )
        .withColumn("_sl_cfirst", F.col(_FIRST) + F.col(_CHUNK) * chunk_rows)
        .withColumn("_sl_clen", F.least(F.lit(chunk_rows).cast("long"), F.col(_N) - F.col(_CHUNK) * chunk_rows))
        .repartition("_sl_cfirst")
        .select(
            F.explode(
                F.sequence(F.col("_sl_cfirst"), F.col("_sl_cfirst") + F.col("_sl_clen") - 1)
            ).alias(id_col),
            *columns,
        )
    )
    return small.unionByName(big).select(F.col(id_col).cast("long").alias(id_col), *columns)


def number_rows(df: DataFrame, order_by: Sequence[str], id_col: str = "id", small_rows: int = DEFAULT_SMALL_ROWS) -> DataFrame:
    """Prepend ``id_col`` numbering the rows 1, 2, ... by ``order_by`` alone, NULLs first.

    Rows that are equal in ``order_by`` must be copies of each other, so the numbering depends only on the data.
    Other columns are carried along and never compared.  Copies sort by their place in the input,
    so a large group of them is spread over partitions.  Tables with at most ``small_rows`` rows are
    numbered by one ordered window.
    """
    if df.select(*order_by).limit(small_rows + 1).count() <= small_rows:
        return df.select(F.row_number().over(Window.orderBy(*nulls_first(order_by))).cast("long").alias(id_col), "*")
    checkpoint_root(df.sparkSession)
    ordered = df.withColumn(_M, F.monotonically_increasing_id()).orderBy(*nulls_first([*order_by, _M])).drop(_M).checkpoint(eager=True)
    placed = ordered.withColumn(_P, F.spark_partition_id()).withColumn(_M, F.monotonically_increasing_id())
    before = F.sum("_sl_size").over(Window.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition of the checkpointed data: a proven, small bound.
    offsets = placed.groupBy(_P).agg(F.count(F.lit(1)).alias("_sl_size")).select(_P, F.coalesce(before, F.lit(0)).alias(_OFF))
    position = F.col(_M) - F.shiftleft(F.col(_P).cast("long"), 33)
    return placed.join(F.broadcast(offsets), _P).select((F.col(_OFF) + position + 1).alias(id_col), *df.columns)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    as_: str,
    id_col: str = "ID",
    null_safe: bool = False,
    how: str = "inner",
    broadcast: bool | None = None,
    keep_keys: bool = False,
) -> DataFrame:
    """Swap the natural key ``on`` of ``df`` for the dimension's id, named ``as_``.

    With ``null_safe`` NULL matches NULL, as registry dimensions keep NULL as a
    member; otherwise NULL or unmatched rows are dropped by the inner join
    (``how='left'`` keeps them with a NULL id).  ``broadcast=True`` ships the
    dimension to every task; use it after checking its size with
    ``fits_broadcast``.  ``None`` leaves the choice to the planner and to
    adaptive execution, which sees the dimension's real size at run time.
    """
    renamed = {c: f"_sl_k_{c}" for c in on}
    side = dim.select(F.col(id_col).alias(as_), *[F.col(c).alias(renamed[c]) for c in on])
    if broadcast:
        side = F.broadcast(side)
    conds = [
        F.col(c).eqNullSafe(F.col(renamed[c])) if null_safe else F.col(c) == F.col(renamed[c])
        for c in on
    ]
    cond = conds[0]
    for extra in conds[1:]:
        cond = cond & extra
    joined = df.join(side, cond, how).drop(*renamed.values())
    return joined if keep_keys else joined.drop(*on)


def lookup_date_text_key(
    df: DataFrame,
    calendar: DataFrame,
    text_col: str,
    as_: str,
    id_col: str = "id",
    parts: tuple[str, str, str] = ("year", "month", "day"),
) -> DataFrame:
    """Match date text to the calendar's unpadded ``year-month-day`` key (``2011-8-3``).

    The calendar has one row per day of a fixed range, so its size is known
    before the job runs and it is always broadcast.
    """
    from starloom.functions.dates import date_text_key

    year, month, day = parts
    keyed = calendar.select(
        F.col(id_col).alias(as_),
        date_text_key(F.col(year), F.col(month), F.col(day)).alias("_sl_date_key"),
    )
    return df.join(F.broadcast(keyed), F.col(text_col) == F.col("_sl_date_key"), "inner").drop(
        "_sl_date_key"
    )


def lookup_date_key(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str,
    as_: str,
    id_col: str = "id",
    parts: tuple[str, str, str] = ("year", "month", "day"),
    how: str = "inner",
) -> DataFrame:
    """Match a date column to a calendar dimension by year, month and day.

    Works for any calendar table; calendars built by ``calendar_dimension``
    can skip the join with ``functions.day_number``.  The calendar is
    broadcast: it has one row per day of a fixed range, a size known before
    the job runs.  NULL or out-of-range dates find no day.
    """
    year, month, day = parts
    keyed = calendar.select(
        F.col(id_col).alias(as_),
        F.make_date(F.col(year), F.col(month), F.col(day)).alias("_sl_cal_day"),
    )
    return df.join(F.broadcast(keyed), F.col(date_col) == F.col("_sl_cal_day"), how).drop("_sl_cal_day")
