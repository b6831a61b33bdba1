"""Star schemas from a declared model: keyed dimensions, a generated calendar and a fact.

The model states each table's kind and natural key, so the fact's joins are
generated from it rather than written by hand.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import day_number
from starloom.operators.dimensions import calendar_dimension, composite_dimension
from starloom.operators.keys import DEFAULT_BROADCAST_ROWS, fits_broadcast, lookup_key


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension of distinct natural-key tuples; ``fact_key`` names its id in the fact."""

    table: str
    columns: tuple[str, ...]
    fact_key: str


@dataclass(frozen=True)
class CalendarSpec:
    """A generated day calendar; the fact finds a day's id from ``date_column``."""

    table: str
    date_column: str
    start: dt.date
    end: dt.date
    fact_key: str
    parts: tuple[str, str, str] = ("DAY", "MONTH", "YEAR")


@dataclass(frozen=True)
class StarSpec:
    dimensions: tuple[DimensionSpec, ...]
    calendar: CalendarSpec
    fact_table: str
    carried: tuple[str, ...]
    id_col: str = "ID"

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(d.table for d in self.dimensions) + (self.calendar.table, self.fact_table)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        keys = tuple(d.fact_key for d in self.dimensions) + (self.calendar.fact_key,)
        return keys + self.carried

    def dimension(self, table: str) -> DimensionSpec:
        return next(d for d in self.dimensions if d.table == table)


def build_calendar(spark, spec: StarSpec) -> DataFrame:
    cal = spec.calendar
    return calendar_dimension(spark, cal.start, cal.end, id_col=spec.id_col, names=cal.parts)


def build_dimension(staged: DataFrame, spec: StarSpec, table: str) -> DataFrame:
    if table == spec.calendar.table:
        return build_calendar(staged.sparkSession, spec)
    return composite_dimension(staged, spec.dimension(table).columns, id_col=spec.id_col)


def build_dimensions(staged: DataFrame, spec: StarSpec) -> dict[str, DataFrame]:
    """Every dimension of the model, keyed 1..N; NULL is a member value."""
    return {t: build_dimension(staged, spec, t) for t in spec.tables if t != spec.fact_table}


def build_fact(
    staged: DataFrame,
    dims: dict[str, DataFrame],
    spec: StarSpec,
    keep_unmatched_dates: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    lineage: tuple[str, ...] = (),
    dim_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Resolve every dimension key of every staged row; repeated rows stay.

    ``lineage`` columns of the staged rows (such as the source file) are
    carried after the fact columns, e.g. to partition the stored fact.

    Keys match null-safely (NULL equals NULL).  The calendar key is the day's
    position in the calendar, the same id the calendar dimension assigns, so
    it needs no join; rows dated outside the calendar or undated are dropped,
    or kept with a NULL date key when ``keep_unmatched_dates``.

    ``dim_rows`` gives known sizes of dimensions with ids from 1 to that size.  It saves the
    row-count checks, and shuffle joins then carry the ids found so far packed together.
    Dimensions that pass a row-count check are broadcast and joined first, in
    one pipelined stage, which also narrows the rows; larger dimensions (the
    ones that grow with the data) follow as shuffle joins, where adaptive
    execution splits a skewed key.
    """
    cal = spec.calendar
    needed = [c for d in spec.dimensions for c in d.columns]
    rows = staged.select(
        *needed,
        day_number(F.col(cal.date_column), cal.start, cal.end).alias(cal.fact_key),
        *spec.carried,
        *[c for c in lineage if c not in spec.carried],
    )
    if not keep_unmatched_dates:
        rows = rows.where(F.col(cal.fact_key).isNotNull())
    def fits(table: str) -> bool:
        if dim_rows is not None and table in dim_rows:
            return dim_rows[table] <= broadcast_rows
        return fits_broadcast(dims[table], broadcast_rows)

    small = [d for d in spec.dimensions if fits(d.table)]
    large = [d for d in spec.dimensions if d not in small]
    packed = {d.fact_key: (dim_rows or {}).get(d.table) for d in small} | {cal.fact_key: (cal.end - cal.start).days + 1}
    groups = groups_in_one_long(packed) if large and None not in packed.values() else []
    for d in small + large:
        if groups and d is large[0]:
            rows = pack_ids(rows, groups)
        rows = lookup_key(
            rows,
            dims[d.table],
            d.columns,
            d.fact_key,
            id_col=spec.id_col,
            null_safe=True,
            broadcast=d in small,
        )
    rows = unpack_ids(rows, groups)
    return rows.select(*spec.fact_columns, *[c for c in lineage if c not in spec.fact_columns])


def groups_in_one_long(sizes: dict[str, int]) -> list[dict[str, int]]:
    """Deals id columns, given with their highest ids, into groups whose ids fit one long together.

    An id takes the values from 0, for NULL, to its highest.
    """
    groups, room = [], 0
    for name, highest in sizes.items():
        if room < highest + 1:
            groups.append({})
            room = 2**63 - 1
        groups[-1][name] = highest
        room //= highest + 1
    return groups


def pack_ids(rows: DataFrame, groups: list[dict[str, int]]) -> DataFrame:
    """Puts one long in place of each group's id columns, so that a shuffle carries fewer bytes."""
    for number, group in enumerate(groups):
        packed = F.lit(0).cast("long")
        for name, highest in reversed(group.items()):
            packed = packed * F.lit(highest + 1) + F.coalesce(F.col(name), F.lit(0))
        rows = rows.withColumn(f"_sl_ids_{number}", packed).drop(*group)
    return rows


def unpack_ids(rows: DataFrame, groups: list[dict[str, int]]) -> DataFrame:
    """Brings back the id columns that ``pack_ids`` put together."""
    for number, group in enumerate(groups):
        ids, below = {}, 1
        for name, highest in group.items():
            ids[name] = F.expr(f"nullif(_sl_ids_{number} div {below} % {highest + 1}, 0)")
            below *= highest + 1
        rows = rows.withColumns(ids).drop(f"_sl_ids_{number}")
    return rows


def all_members(staged: DataFrame, spec: StarSpec, tag: str = "_sl_dim") -> DataFrame:
    """Distinct members of every dimension in one job, tagged with the dimension's table.

    One aggregation over grouping sets, one set per dimension: the staged
    rows are scanned once and shuffled once, copies collapse map-side, and
    ``grouping_id`` tells which dimension each output row belongs to, so a
    real NULL member is never confused with a column the set leaves out.
    """
    key_cols: list[str] = []
    for d in spec.dimensions:
        key_cols += [c for c in d.columns if c not in key_cols]
    width = len(key_cols)

    def set_id(columns) -> int:
        return sum(1 << (width - 1 - i) for i, c in enumerate(key_cols) if c not in columns)

    grouped = staged.groupingSets([list(d.columns) for d in spec.dimensions], *key_cols).agg(
        F.grouping_id().alias("_sl_gid")
    )
    table = None
    for d in spec.dimensions:
        hit = F.col("_sl_gid") == F.lit(set_id(d.columns))
        table = F.when(hit, F.lit(d.table)) if table is None else table.when(hit, F.lit(d.table))
    return grouped.select(table.alias(tag), *key_cols)
