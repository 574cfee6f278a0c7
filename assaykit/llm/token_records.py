"""Token ids of a corpus in length-delimited binary files with an offset index.

``write_token_records`` encodes every document and writes one record per document, in ascending order of the id,
into data files, and an index table beside them that says where each record lies. A record is::

    uint64  length of the payload
    uint32  masked CRC-32 of these eight bytes
    bytes   payload: int64 doc_id, uint32 bytes per token id (2 or 4), then the ids
    uint32  masked CRC-32 of the payload

All numbers are little-endian. Sequential readers need the data files alone; shuffled readers pick rows of the index
and seek. Only files that the index names belong to the corpus: a task that is run again writes a new file, and the
index keeps that of the attempt which Spark committed.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaykit.llm.corpus import ids_and_texts, read_table
from assaykit.llm.tokens import default_tokenizer, encoder
from assaykit.session import scratch_path

#: A payload begins with the id and the bytes per token id.
_HEAD, _HEAD_BYTES = "<qI", 12
#: Stands for a null id in a record.
_NO_ID = -(2**63)
_BATCH_BYTES = 16 << 20

_INDEX = "doc_id long, part int, file string, offset long, n_bytes long, part_start long, n_tokens long"


def masked_crc(data: bytes) -> int:
    """CRC-32 turned by 15 bits plus a constant, so that a checksum of data that holds checksums stays sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(data: bytes) -> bytes:
    """The payload of one record; raises ValueError if the lengths or checksums don't hold."""
    length, check = struct.unpack_from("<QI", data)
    payload = data[12:-4]
    if check != masked_crc(data[:8]) or length != len(payload):
        raise ValueError("damaged record length")
    if struct.unpack("<I", data[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record payload")
    return payload


def write_token_records(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write records and index into ``folder``.

    A null text counts as empty and leaves a record with ``end_id`` alone. Rows with a null id come first; rows that
    share an id each get a record. Other columns are ignored. An empty table gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encode = encoder(tokenizer).encode
        narrow = encoder(tokenizer).vocabulary_size <= 1 << 16 and end_id < 1 << 16
        end = np.array([end_id], "<u4").tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"data/part-{part:06d}-{uuid.uuid4().hex}.records"
        out, offset, start = None, 0, 0
        for batch in batches:
            if out is None:
                store.create_dir(f"{root}/data")
                out = store.open_output_stream(f"{root}/{name}")
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                if narrow:
                    ids = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
                record = frame(struct.pack(_HEAD, _NO_ID if doc_id is None else doc_id, 2 if narrow else 4) + ids)
                out.write(record)
                rows.append((doc_id, part, name, offset, len(record), start, n))
                offset, start = offset + len(record), start + n
            columns = zip(*rows) if rows else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        if out is not None:
            out.close()

    types = (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
    schema = pa.schema([(c.split()[0], t) for c, t in zip(_INDEX.split(", "), types)])
    ordered = ids_and_texts(documents, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``: how many token ids stand before each record in the whole corpus."""
    index = spark.read.parquet(f"{folder}/index")
    # One row per data file, so a single task can add them up.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before"))
    return index.join(files, "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records by the index and verify them: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows, size = [], 0
            for file, offset, n_bytes, start in zip(*(batch[c].to_pylist() for c in ("file", "offset", "n_bytes", "start"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                payload = unframe(source.read_at(n_bytes, offset))
                doc_id, width = struct.unpack_from(_HEAD, payload)
                ids = np.frombuffer(payload, f"<u{width}", offset=_HEAD_BYTES).astype("<u4")
                rows.append((None if doc_id == _NO_ID else doc_id, start, len(ids), ids.tobytes()))
                size += ids.nbytes
                if size > _BATCH_BYTES:
                    yield as_batch(rows)
                    rows, size = [], 0
            if rows:
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids"])

    index = read_index(spark, folder)
    n_files = index.agg(F.max("part")).first()[0] or 0
    ranges = index.select("part", "file", "offset", "n_bytes", "start").repartitionByRange(n_files + 1, "part", "offset")
    ordered = ranges.sortWithinPartitions("part", "offset")
    return ordered.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of ``documents`` as binary records and report each record as read back."""
    folder = scratch_path(spark, "token-records")
    write_token_records(read_table(spark, data_dir, "documents"), folder, default_tokenizer(), end_id=2)
    return read_token_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
