"""Reading and writing stored tables.

Tables are Parquet folders.  ``replace_table`` overwrites, ``append_table``
adds rows, and every finished write leaves Spark's ``_SUCCESS`` marker, which
``is_complete`` uses to tell a finished table from one a stopped job left
half written.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Partitions of a table that one task writes side by side.
OPEN_FILES = 16


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>`` or ``<root>/<name>.parquet``."""
    return spark.read.parquet(_resolve(spark, root, name))


def _resolve(spark: SparkSession, root: str, name: str) -> str:
    plain = table_path(root, name)
    if path_exists(spark, plain):
        return plain
    return plain + ".parquet"


def read_sql(spark: SparkSession, query: str) -> DataFrame:
    """The result of a SQL query over the session's tables and views."""
    return spark.sql(query)


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this block, partitioned writes keep a file open for each of up to ``OPEN_FILES`` partitions.

    Otherwise every task sorts its whole rows by partition first, and spills what does not fit its memory.  A task
    that meets more partitions sorts the rest of its rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Write ``df`` as the table at ``path``, replacing any earlier version.

    Zstandard makes stored tables about a third smaller than Parquet's default codec.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if not partition_by:
        writer.parquet(path)
        return
    with unsorted_partitions(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def append_table(
    df: DataFrame, path: str, schema: T.StructType | None = None,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Append rows to the table at ``path``, creating it if absent.

    With ``schema`` the rows are first conformed to the declared columns and
    types, so appends never drift from the table's definition.
    """
    if schema is not None:
        from starloom.operators.conform import conform

        df = conform(df, schema)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 1000,
    column_types: str | None = None,
) -> None:
    """Write rows into a relational database table through JDBC, in batches.

    Each task opens its own connection and inserts its partition in batches
    of ``batch_size``; ``column_types`` sets declared types when the table is
    created, e.g. ``"BRAND VARCHAR(300), MODEL VARCHAR(300)"``.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a database table, or a query's result, through JDBC.

    With ``partition_column``, ``bounds`` and ``partitions`` the read is split
    into parallel range queries instead of one connection reading everything.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column and bounds and partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (Spark left its ``_SUCCESS`` marker)."""
    return path_exists(spark, table_path(path, "_SUCCESS"))


def row_count(spark: SparkSession, path: str) -> int:
    """Rows of a stored table; Parquet answers from its footers."""
    return spark.read.parquet(path).count()


def rebuild_table(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    not_null: Sequence[str] = (),
    max_lengths: dict[str, int] | None = None,
) -> None:
    """Replace a declared table: conform rows to ``schema``, check its rules, then write.

    The declared NOT NULL and length rules are checked before anything is
    written, so a violating load fails without touching the stored table.
    """
    from starloom.operators.checks import check_columns
    from starloom.operators.conform import conform

    rows = conform(df, schema)
    if not_null or max_lengths:
        problems = check_columns(rows, path, not_null, max_lengths).collect()
        if problems:
            found = ", ".join(f"{r.column_name} {r.rule} x{r.bad_rows}" for r in problems)
            raise ValueError(f"rows break the declared rules of {path}: {found}")
    replace_table(rows, path)
