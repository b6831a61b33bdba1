"""ZIP archives holding delimited text, read in parallel from a binary-file scan.

Spark's CSV reader cannot open ZIP, so each archive is decoded inside a
task: ``mapInPandas`` receives archive rows, checks the archive, and streams
the member's records out in Arrow batches, one task per archive.  An archive
that cannot be opened yields one quarantine row instead of records.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BATCH_ROWS = 20_000


def archive_record_schema(columns: Sequence[str]) -> T.StructType:
    fields = [T.StructField("path", T.StringType()), T.StructField("line", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in columns]
    fields.append(T.StructField("error", T.StringType()))
    return T.StructType(fields)


def _decode_archives(
    columns: Sequence[str], sep: str, batch_rows: int
):
    names = list(columns)

    def empty() -> dict[str, list]:
        return {"path": [], "line": [], **{c: [] for c in names}, "error": []}

    def frame(buf: dict[str, list]) -> pd.DataFrame:
        return pd.DataFrame(buf, columns=["path", "line", *names, "error"])

    def failure(path: str, reason: str) -> pd.DataFrame:
        buf = empty()
        buf["path"].append(path)
        buf["line"].append(None)
        for c in names:
            buf[c].append(None)
        buf["error"].append(reason)
        return frame(buf)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content))
                    broken = archive.testzip()
                    if broken is not None:
                        raise zipfile.BadZipFile(f"checksum mismatch in member {broken}")
                    members = [m for m in archive.infolist() if not m.is_dir()]
                    if len(members) != 1:
                        raise zipfile.BadZipFile(f"expected one member, found {len(members)}")
                    stream = io.TextIOWrapper(
                        archive.open(members[0]), encoding="utf-8", newline=""
                    )
                    reader = csv.reader(stream, delimiter=sep, quotechar='"')
                    header = next(reader)
                    where = {name: i for i, name in enumerate(header)}
                    picks = [where.get(c) for c in names]
                    buf = empty()
                    last_line = reader.line_num
                    for record in reader:
                        buf["path"].append(path)
                        buf["line"].append(last_line + 1)
                        last_line = reader.line_num
                        for c, i in zip(names, picks):
                            value = record[i] if i is not None and i < len(record) else None
                            buf[c].append(value if value != "" else None)
                        buf["error"].append(None)
                        if len(buf["path"]) >= batch_rows:
                            yield frame(buf)
                            buf = empty()
                    if buf["path"]:
                        yield frame(buf)
                except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError,
                        UnicodeDecodeError, csv.Error, StopIteration, NotImplementedError,
                        RuntimeError) as exc:
                    yield failure(path, f"{type(exc).__name__}: {exc}")

    return decode


def decode_zipped_csv(
    archives: DataFrame,
    columns: Sequence[str],
    sep: str = ";",
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Records of every archive's single delimited member, plus one row per bad archive.

    Input rows need ``path`` and ``content`` (what ``spark.read.format('binaryFile')``
    returns).  Output: ``path``, ``line`` (1-based line in the member where the
    record starts, the header being line 1), the requested ``columns`` matched
    by header name (absent ones NULL, empty fields NULL) and ``error``, set
    only on quarantine rows.  A record from an archive that fails part-way
    is dropped by ``split_archive_records``.
    """
    from starloom.session import spread

    schema = archive_record_schema(columns)
    decode = _decode_archives(list(columns), sep, batch_rows)
    # Few archives may arrive in one input partition; spread them so each
    # decodes in its own task.
    rows = archives.select("path", "content")
    return spread(rows, in_turn=True).mapInPandas(decode, schema)


def split_archive_records(
    decoded: DataFrame, few_failures: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(records of fully readable archives, quarantine rows with path and reason).

    With ``few_failures``, for a table checked to hold few bad archives, their
    paths are broadcast and no record is shuffled.
    """
    quarantine = decoded.where(F.col("error").isNotNull()).select(
        "path", F.col("error").alias("reason")
    )
    failed = quarantine.select("path")
    records = (
        decoded.where(F.col("error").isNull())
        .join(F.broadcast(failed) if few_failures else failed, "path", "left_anti")
        .drop("error")
    )
    return records, quarantine


def read_binary_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Archive files as rows of path, modificationTime, length and content."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def read_zipped_csv(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ";", glob: str = "*.zip"
) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of every ZIP archive under ``path``; see ``decode_zipped_csv``."""
    decoded = decode_zipped_csv(read_binary_files(spark, path, glob), columns, sep)
    return split_archive_records(decoded)
