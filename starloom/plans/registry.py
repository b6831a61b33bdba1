"""Vehicle-registry warehouse: staging of the yearly files and the registration star.

Yearly registration files are capped per file, cleaned cell by cell, typed
and staged; the star has ten dimensions of distinct natural-key tuples (NULL
kept as a member), a day calendar and the fact ``MeasureCarProperties``,
which resolves eleven keys per registration and keeps the plate number.

Each public function taking ``(spark, tables_dir)`` is a complete job over
the tables stored in ``tables_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import date_parts, format_date, parse_date
from starloom.functions.numbers import read_number, read_whole_number
from starloom.functions.text import registry_text_fix
from starloom.operators.dimensions import composite_dimension, folded_dimension
from starloom.operators.head import head_per_file
from starloom.operators.keys import DEFAULT_BROADCAST_ROWS, assign_ids
from starloom.operators.star import (
    CalendarSpec,
    DimensionSpec,
    StarSpec,
    build_calendar,
    build_dimension,
    build_fact,
    all_members,
)
from starloom.session import scratch_dir, spread
from starloom.sources.tables import read_table, replace_table, row_count, table_path

# The twenty columns of a yearly registry file, in staging order.
REGISTRY_COLUMNS: tuple[str, ...] = (
    "PERSON",
    "REG_ADDR_KOATUU",
    "OPER_CODE",
    "OPER_NAME",
    "D_REG",
    "DEP_CODE",
    "DEP",
    "BRAND",
    "MODEL",
    "VIN",
    "MAKE_YEAR",
    "COLOR",
    "KIND",
    "BODY",
    "PURPOSE",
    "FUEL",
    "CAPACITY",
    "OWN_WEIGHT",
    "TOTAL_WEIGHT",
    "N_REG_NEW",
)

# Columns staged as something other than text.
REGISTRY_TYPED: dict[str, T.DataType] = {
    "D_REG": T.DateType(),
    "DEP_CODE": T.IntegerType(),
    "MAKE_YEAR": T.IntegerType(),
    "CAPACITY": T.DoubleType(),
    "OWN_WEIGHT": T.DoubleType(),
    "TOTAL_WEIGHT": T.DoubleType(),
}

REGISTRY_STAGED_SCHEMA = T.StructType(
    [T.StructField(c, REGISTRY_TYPED.get(c, T.StringType())) for c in REGISTRY_COLUMNS]
)

# Declared maximum lengths, in characters, of the staged text columns.
REGISTRY_LENGTHS: dict[str, int] = {
    "PERSON": 1,
    "REG_ADDR_KOATUU": 30,
    "OPER_CODE": 3,
    "OPER_NAME": 200,
    "DEP": 300,
    "BRAND": 300,
    "MODEL": 300,
    "VIN": 50,
    "COLOR": 50,
    "KIND": 50,
    "BODY": 50,
    "PURPOSE": 50,
    "FUEL": 50,
    "N_REG_NEW": 16,
}

# Rows of each file that the two loading jobs keep unless told otherwise; all
# other jobs read every row.
LOADED_ROWS = 2_000_000

REGISTRY_SOURCES: tuple[str, ...] = ("registrations", "registrations_2020")

REGISTRY_STAR = StarSpec(
    dimensions=(
        DimensionSpec(
            "DimCarInfo", ("VIN", "CAPACITY", "OWN_WEIGHT", "TOTAL_WEIGHT", "MAKE_YEAR"), "CAR_INFO_ID"
        ),
        DimensionSpec("DimCarBrand", ("BRAND", "MODEL"), "CAR_BRAND_ID"),
        DimensionSpec("DimCarColor", ("COLOR",), "CAR_COLOR_ID"),
        DimensionSpec("DimCarKind", ("KIND",), "CAR_KIND_ID"),
        DimensionSpec("DimCarBody", ("BODY",), "CAR_BODY_ID"),
        DimensionSpec("DimCarPurpose", ("PURPOSE",), "CAR_PURPOSE_ID"),
        DimensionSpec("DimCarFuel", ("FUEL",), "CAR_FUEL_ID"),
        DimensionSpec("DimOperation", ("OPER_CODE", "OPER_NAME"), "OPERATION_ID"),
        DimensionSpec("DimCustomer", ("PERSON", "REG_ADDR_KOATUU"), "CUSTOMER_ID"),
        DimensionSpec("DimDepartment", ("DEP_CODE", "DEP"), "DEP_ID"),
    ),
    calendar=CalendarSpec("DimDate", "D_REG", dt.date(2012, 1, 1), dt.date(2040, 12, 31), "DATE_ID"),
    fact_table="MeasureCarProperties",
    carried=("N_REG_NEW",),
)


# ---------------------------------------------------------------- reading


def align_registry(df: DataFrame) -> DataFrame:
    """``src_file``, ``src_line`` and the twenty columns by name; a file without VIN gets NULL."""
    present = set(df.columns)
    return df.select(
        "src_file",
        "src_line",
        *[
            F.col(c) if c in present else F.lit(None).cast("string").alias(c)
            for c in REGISTRY_COLUMNS
        ],
    )


def read_registry_sources(
    spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = REGISTRY_SOURCES
) -> DataFrame:
    """Rows of the yearly files stored as tables, aligned by column name."""
    out = None
    for name in tables:
        part = align_registry(read_table(spark, tables_dir, name))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- cleaning and typing


def clean_registry_cells(df: DataFrame) -> DataFrame:
    """The three text fixes on every registry cell; other columns pass through."""
    return df.select(
        *[
            registry_text_fix(F.col(c)).alias(c) if c in REGISTRY_COLUMNS else F.col(c)
            for c in df.columns
        ]
    )


def _typed(name: str) -> F.Column:
    return _typed_expr(name, F.col(name)) if name in REGISTRY_TYPED else F.col(name)


def type_registry_cells(cleaned: DataFrame) -> DataFrame:
    """Typed staging columns; empty or unreadable values become NULL."""
    return cleaned.select(
        *[_typed(c).alias(c) if c in REGISTRY_COLUMNS else F.col(c) for c in cleaned.columns]
    )


def _rejected_cells() -> F.Column:
    """Array of (column_name, raw_value) for the row's unreadable typed cells."""
    checks = []
    for name in REGISTRY_TYPED:
        cleaned = registry_text_fix(F.col(name))
        bad = cleaned.isNotNull() & (cleaned != "") & _typed_expr(name, cleaned).isNull()
        checks.append(
            F.when(bad, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
        )
    return F.filter(F.array(*checks), lambda s: s.isNotNull())


def unreadable_cells(raw: DataFrame) -> DataFrame:
    """One row per typed cell that is non-empty after cleaning yet cannot be read.

    Columns: src_file, src_line, column_name, raw_value (the text before
    cleaning).  The bad cells of a row are gathered into an array and
    exploded, so the input is scanned once whatever the number of columns.
    """
    return (
        raw.select("src_file", "src_line", F.explode(_rejected_cells()).alias("_sl_cell"))
        .select("src_file", "src_line", "_sl_cell.column_name", "_sl_cell.raw_value")
    )


def _typed_expr(name: str, col: F.Column) -> F.Column:
    kind = REGISTRY_TYPED[name]
    if isinstance(kind, T.DateType):
        return parse_date(col)
    if isinstance(kind, T.IntegerType):
        return read_whole_number(col)
    return read_number(col)


def capped_rows(raw: DataFrame, n: int | None) -> DataFrame:
    """The first ``10 * (n // 10)`` rows of each file, or all rows without ``n``."""
    return raw if n is None else head_per_file(raw, 10 * (n // 10))


def staged_registry_rows(raw: DataFrame, n: int | None = None) -> DataFrame:
    """Capped, cleaned and typed rows, keeping ``src_file`` and ``src_line``.

    The cap keeps ``10 * (n // 10)`` rows per file: ten chunks of
    ``n // 10`` rows each.  Without ``n`` every row is kept.
    """
    capped = spread(capped_rows(raw, n), raw)
    return type_registry_cells(clean_registry_cells(capped))


def stage_rows_with_rejects(capped: DataFrame) -> DataFrame:
    """Cleaned and typed rows plus ``rejected_cells``: each typed cell that
    cleaning leaves empty or that cannot be read, as (column_name, raw_value, reason).

    Cells are cleaned in one projection and typed in the next, so each value
    is parsed once and the reject test reuses it.
    """
    cleaned = capped.select(
        "src_file",
        "src_line",
        *[F.col(c).alias(f"_sl_raw_{c}") for c in REGISTRY_TYPED],
        *[registry_text_fix(F.col(c)).alias(c) for c in REGISTRY_COLUMNS],
    )
    typed = cleaned.select(
        "src_file",
        "src_line",
        *[F.col(f"_sl_raw_{c}") for c in REGISTRY_TYPED],
        *[F.col(c).alias(f"_sl_clean_{c}") for c in REGISTRY_TYPED],
        *[_typed(c).alias(c) for c in REGISTRY_COLUMNS],
    )
    rejects = F.filter(
        F.array(
            *[
                F.when(
                    F.col(f"_sl_clean_{c}").isNotNull() & F.col(c).isNull(),
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_sl_raw_{c}").alias("raw_value"),
                        F.when(F.col(f"_sl_clean_{c}") == "", "empty").otherwise("unreadable").alias("reason"),
                    ),
                )
                for c in REGISTRY_TYPED
            ]
        ),
        lambda cell: cell.isNotNull(),
    )
    return typed.select("src_file", "src_line", *REGISTRY_COLUMNS, rejects.alias("rejected_cells"))


def write_staging(
    raw: DataFrame, target: str, n: int | None = None
) -> tuple[str, str]:
    """Stage ``raw`` into ``<target>/stg_reestr``.

    One pass over the input: each staged row also records its unreadable
    cells (``rejected_cells``, empty for clean rows), and the quarantine
    ``<target>/stg_reestr_quarantine``, one row per bad cell, is then cut from
    that single column of the written table.  Rows are written as they come,
    since parting them by file would sort them whole.  Both tables are replaced on
    rerun.  Returns both paths.
    """
    capped = spread(capped_rows(raw, n), raw)
    staging = table_path(target, "stg_reestr")
    quarantine = table_path(target, "stg_reestr_quarantine")
    replace_table(stage_rows_with_rejects(capped), staging)
    flagged = raw.sparkSession.read.parquet(staging).where(F.size("rejected_cells") > 0)
    replace_table(
        flagged.select("src_file", "src_line", F.explode("rejected_cells").alias("_sl_cell")).select(
            "src_file", "src_line", "_sl_cell.column_name", "_sl_cell.raw_value", "_sl_cell.reason"
        ),
        quarantine,
    )
    return staging, quarantine


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """Staged rows with their lineage columns, without the reject list."""
    return spark.read.parquet(staging).drop("rejected_cells")


def materialized_staging(
    spark: SparkSession, tables_dir: str, n: int | None = None, target: str | None = None
) -> DataFrame:
    """Stage the stored yearly files once into ``target``, or a scratch table, and read it back."""
    target = target or scratch_dir(spark, "registry-staging")
    staging, _ = write_staging(read_registry_sources(spark, tables_dir), target, n)
    return read_staging(spark, staging)


# ---------------------------------------------------------------- jobs: cleaning


def registry_cell_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry cell after the three text fixes; one row per input row."""
    return clean_registry_cells(read_registry_sources(spark, tables_dir))


def registry_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration dates parsed with the registry formats, as ISO text and parts."""
    raw = read_registry_sources(spark, tables_dir)
    d = parse_date(F.col("D_REG"))
    return raw.select(
        "src_file",
        "src_line",
        d.alias("d_reg"),
        format_date(d).alias("d_reg_text"),
        *date_parts(d, ("day", "month", "year")),
    )


def registry_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned cell that cannot be converted to its staged type."""
    return unreadable_cells(read_registry_sources(spark, tables_dir))


def stage_registry(
    spark: SparkSession, tables_dir: str, n: int | None = LOADED_ROWS, target: str | None = None
) -> DataFrame:
    """Cap, clean, type and stage the yearly files; returns the staged rows.

    Replaces an earlier run's tables under ``target``.
    """
    return materialized_staging(spark, tables_dir, n, target).select(*REGISTRY_COLUMNS)


# ---------------------------------------------------------------- jobs: dimensions


def _lazy_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_registry_rows(read_registry_sources(spark, tables_dir))


def _dimension(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    spec = REGISTRY_STAR.dimension(table)
    return composite_dimension(_lazy_staging(spark, tables_dir), spec.columns, REGISTRY_STAR.id_col)


def dim_car_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (VIN, CAPACITY, OWN_WEIGHT, TOTAL_WEIGHT, MAKE_YEAR) vehicles, keyed."""
    return _dimension(spark, tables_dir, "DimCarInfo")


def dim_car_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (BRAND, MODEL) pairs, keyed."""
    return _dimension(spark, tables_dir, "DimCarBrand")


def dim_car_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct colours, keyed."""
    return _dimension(spark, tables_dir, "DimCarColor")


def dim_car_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicle kinds, keyed."""
    return _dimension(spark, tables_dir, "DimCarKind")


def dim_car_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct body types, keyed."""
    return _dimension(spark, tables_dir, "DimCarBody")


def dim_car_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purposes, keyed."""
    return _dimension(spark, tables_dir, "DimCarPurpose")


def dim_car_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fuels, keyed; a cell that was exactly '.0' is the member ''."""
    return _dimension(spark, tables_dir, "DimCarFuel")


def dim_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (OPER_CODE, OPER_NAME) operations, keyed."""
    return _dimension(spark, tables_dir, "DimOperation")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (PERSON, REG_ADDR_KOATUU) owners, keyed."""
    return _dimension(spark, tables_dir, "DimCustomer")


def dim_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (DEP_CODE, DEP) service centres, keyed."""
    return _dimension(spark, tables_dir, "DimDepartment")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry calendar, 2012-01-01 to 2040-12-31, one keyed row per day.

    Its rows do not depend on the registrations; ``tables_dir`` is accepted
    so the calendar is built by the same job signature as its siblings.
    """
    return build_calendar(spark, REGISTRY_STAR)


def dim_car_brand_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand dimension ignoring case and trailing spaces, showing the smallest spelling."""
    return folded_dimension(_lazy_staging(spark, tables_dir), ("BRAND", "MODEL"))


# ---------------------------------------------------------------- jobs: fact and star


def registry_fact(
    spark: SparkSession,
    tables_dir: str,
    keep_unmatched_dates: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The fact table: eleven keys per staged registration dated inside the calendar.

    The star is written first (dimensions before the fact), so each
    dimension is computed once and the fact's joins see the written sizes.
    """
    target = scratch_dir(spark, "registry-fact")
    staging, _ = write_staging(read_registry_sources(spark, tables_dir), target)
    return read_fact(spark, target)


def registry_fact_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table keeping undated or out-of-calendar rows with a NULL DATE_ID."""
    return registry_fact(spark, tables_dir, keep_unmatched_dates=True)


def table_counts(spark: SparkSession, target: str, tables) -> DataFrame:
    rows = [(t, row_count(spark, table_path(target, t))) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def read_star(spark: SparkSession, target: str, spec: StarSpec = REGISTRY_STAR) -> dict[str, DataFrame]:
    tables = {t: spark.read.parquet(table_path(target, t)) for t in spec.tables[:-1]}
    tables[spec.fact_table] = read_fact(spark, target, spec)
    return tables


def fact_reconciliation(staged: DataFrame, fact: DataFrame, spec: StarSpec = REGISTRY_STAR) -> DataFrame:
    """Staged rows kept in the fact and dropped from it, by reason.

    ``loaded`` counts the fact itself; the drop reasons classify staged rows.
    The counts add up to the staged row count.
    """
    cal = spec.calendar
    d = F.col(cal.date_column)
    reason = F.when(d.isNull(), "date_null").when(
        ~d.between(F.lit(cal.start), F.lit(cal.end)), "date_out_of_range"
    )
    dropped = (
        staged.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    loaded = fact.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("loaded").alias("reason"), "rows")
    return loaded.unionByName(dropped).where(F.col("rows") > 0)


def registry_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged registrations counted as loaded into the fact or dropped, by reason."""
    target = scratch_dir(spark, "registry-star")
    staged = read_staging(spark, table_path(target, "stg_reestr"))
    return fact_reconciliation(staged, read_fact(spark, target))


def read_fact(spark: SparkSession, target: str, spec: StarSpec = REGISTRY_STAR) -> DataFrame:
    """The stored fact's columns, without its source-file partition column."""
    return spark.read.parquet(table_path(target, spec.fact_table)).select(*spec.fact_columns)
