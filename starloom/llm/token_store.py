"""Token-id files with keyed access.

A store is a folder holding

- ``ids-*.bin``: token ids as little-endian unsigned integers, documents end to end in
  ascending key order; ascending file numbers continue the order.  An id takes two bytes if the
  vocabulary has at most 65,536, else four;
- ``index-*.npz``: for one part of the keys, a minimal perfect hash and for
  each of its slots a fingerprint, the file, the place in it and the length;
- ``files``: a table with each file's name, number of ids and bytes for each id;
- ``documents``: a table of all keys.

A lookup hashes its key to an index part and a slot, compares the fingerprint
and reads the ids from their place: the same work however large the store is.
Tasks name files by attempt and only list finished ones, so a task that runs
twice leaves an unlisted file and never a wrong one.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_text import text_slices
from starloom.llm.perfect_hash import PerfectHash, fingerprints, mixed
from starloom.llm.token_encoder import encoder_for

#: Keys in one part of the index, on average.
KEYS_PER_PART = 1 << 20

ENTRY = np.dtype([("fingerprint", "<u4"), ("file", "<u4"), ("at", "<u8"), ("n_tokens", "<u8")])

PLACES = "doc_id long, copy long, file long, at long, n_tokens long"


@dataclass
class TokenStore:
    """Where a store lies and how many parts its index has."""

    root: str
    parts: int


def id_width(spec: str, end_id: int) -> int:
    """Bytes that hold every id of a tokenizer and ``end_id``."""
    from tokenizers import Tokenizer

    highest = max(end_id, *Tokenizer.from_str(spec).get_vocab().values())
    return 2 if highest < 1 << 16 else 4


def file_system(root: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if root.startswith("file:"):
        root = "file:///" + root.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(root)


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(keys, 2 * parts + 1) % np.uint64(parts)).astype(np.int64)


def _keys_of(doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """One 64-bit key for a document id and the number of its copy (0 for the first)."""
    return doc_id.astype(np.int64).view(np.uint64) + mixed(copy, 0) * (copy > 0)


def write_token_store(docs: DataFrame, spec: str, root: str, end_id: int) -> TokenStore:
    """Encodes all texts, appends ``end_id`` to each, and writes a store at ``root``.

    A null text counts as empty.  Rows that repeat a ``doc_id`` are kept beside
    each other as copies 0, 1, ...; a null ``doc_id`` is an error.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spec)
    width = id_width(spec, end_id)
    file_system(root)[0].create_dir(file_system(root)[1], recursive=True)

    def write_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        fs, path = file_system(root)
        number = TaskContext.get().partitionId()
        name = f"ids-{number:06d}-{uuid.uuid4().hex[:8]}.bin"
        encoder = encoder_for(shared.value)
        at, last, copy = 0, None, 0
        with fs.open_output_stream(f"{path}/{name}") as out:
            for rows, data, bounds in text_slices(batches):
                flat, offsets = encoder.encode(data, bounds)
                ends = offsets[1:]
                out.write(np.insert(flat, ends, end_id).astype(f"<u{width}").tobytes())
                lengths = np.diff(offsets) + 1
                keys = rows.column("doc_id").to_pylist()
                copies = []
                for key in keys:
                    copy = copy + 1 if key == last else 0
                    last = key
                    copies.append(copy)
                begins = at + np.cumsum(lengths) - lengths
                at += int(lengths.sum())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(keys, pa.int64()),
                        "copy": pa.array(copies, pa.int64()),
                        "file": pa.array(np.full(len(keys), number)),
                        "at": pa.array(begins),
                        "n_tokens": pa.array(lengths),
                        "name": pa.array([name] * len(keys)),
                    }
                )

    (
        docs.select(F.expr("coalesce(cast(doc_id as long), raise_error('doc_id is null'))").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_ids, f"{PLACES}, name string")
        .write.parquet(f"{root}/documents")
    )
    places = spark.read.parquet(f"{root}/documents")
    files = places.groupBy("file", "name").agg(F.sum("n_tokens").alias("n_ids")).withColumn("width", F.lit(width))
    files.coalesce(1).write.parquet(f"{root}/files")
    parts = max(1, places.count() // KEYS_PER_PART)

    def write_part(rows: pd.DataFrame) -> pd.DataFrame:
        fs, path = file_system(root)
        keys = _keys_of(rows.doc_id.to_numpy(), rows["copy"].to_numpy())
        index = PerfectHash.over(keys)
        entries = np.empty(len(keys), ENTRY)
        slots = index.slots(keys)
        entries["fingerprint"][slots] = fingerprints(keys)
        for name in ("file", "at", "n_tokens"):
            entries[name][slots] = rows[name].to_numpy()
        held = io.BytesIO()
        np.savez(held, entries=entries, **{f"level{i}": np.packbits(b) for i, b in enumerate(index.levels)}, sizes=[len(b) for b in index.levels])
        part = int(rows.part.iloc[0])
        # A task that runs twice writes the same bytes under the same name.
        with fs.open_output_stream(f"{path}/index-{part:06d}.npz") as out:
            out.write(held.getvalue())
        return pd.DataFrame({"part": [part], "n_keys": [len(keys)]})

    with_parts(places, parts).groupBy("part").applyInPandas(write_part, "part long, n_keys long").write.parquet(f"{root}/parts")
    return TokenStore(root, parts)


def with_parts(keys: DataFrame, parts: int) -> DataFrame:
    """Adds the index part of each ``doc_id`` and ``copy``."""

    @F.pandas_udf("long")
    def part_of(doc_id: pd.Series, copy: pd.Series) -> pd.Series:
        return pd.Series(_part_of(_keys_of(doc_id.to_numpy(), copy.to_numpy()), parts))

    return keys.withColumn("part", part_of("doc_id", "copy"))


def read_index(root: str, part: int) -> tuple[PerfectHash, np.ndarray]:
    """One part of the index: its hash and its entries by slot."""
    fs, path = file_system(root)
    with fs.open_input_file(f"{path}/index-{part:06d}.npz") as held:
        stored = np.load(io.BytesIO(held.read()))
    levels = [np.unpackbits(stored[f"level{i}"], count=n).astype(bool) for i, n in enumerate(stored["sizes"])]
    return PerfectHash(levels), stored["entries"]


def locate(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Places of the documents ``doc_id, copy`` by keyed lookup; unknown keys have none.

    A key that was never stored is found with a chance of 1 in 2**32.
    """
    root = store.root

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        index, entries = read_index(root, int(rows.part.iloc[0]))
        wanted = _keys_of(rows.doc_id.to_numpy(), rows["copy"].to_numpy())
        slots = index.slots(wanted)
        found = (slots >= 0) & (entries["fingerprint"][slots] == fingerprints(wanted))
        hit = entries[slots[found]]
        rows = rows.loc[found, ["doc_id", "copy"]]
        return rows.assign(**{name: hit[name].astype(np.int64) for name in ("file", "at", "n_tokens")})

    return with_parts(keys.select("doc_id", "copy"), store.parts).groupBy("part").applyInPandas(look_up, PLACES)


def read_ids(store: TokenStore, keys: DataFrame, digests: bool = False) -> DataFrame:
    """Token ids of the documents ``doc_id, copy``, read from the store's files.

    Returns ``doc_id, copy, start, n_tokens, ids``, where ``start`` counts the
    ids of all documents before it in the store.  With ``digests``, ``ids_crc32``, taken
    over four bytes for each id, takes the place of ``ids``.
    """
    spark = keys.sparkSession
    root = store.root
    files = spark.read.parquet(f"{root}/files")
    # One row for each written file, so a single task orders them.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", "name", "width", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    wanted = locate(store, keys).join(files, "file").repartition("file").sortWithinPartitions("file", "at")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(root)
        name, held = None, None
        for batch in batches:
            found = []
            for row in batch.select(["name", "width", "at", "n_tokens"]).to_pylist():
                if row["name"] != name:
                    name, held = row["name"], fs.open_input_file(f"{path}/{row['name']}")
                width = row["width"]
                held.seek(width * row["at"])
                ids = np.frombuffer(held.read(width * row["n_tokens"]), f"<u{width}")
                found.append(zlib.crc32(ids.astype("<u4")) if digests else ids.astype(np.int64))
            columns = [batch.column("doc_id"), batch.column("copy")]
            columns.append(pa.array(batch.column("first").to_numpy() + batch.column("at").to_numpy()))
            columns += [batch.column("n_tokens"), pa.array(found, pa.int64() if digests else pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "start", "n_tokens", "ids_crc32" if digests else "ids"])

    last = "ids_crc32 long" if digests else "ids array<long>"
    return wanted.mapInArrow(read, f"doc_id long, copy long, start long, n_tokens long, {last}")


def stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """``doc_id, copy`` of all documents in the store."""
    return spark.read.parquet(f"{store.root}/documents").select("doc_id", "copy")
