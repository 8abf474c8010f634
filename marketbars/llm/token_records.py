"""Token ids in files of length-delimited binary records, with an offset index.

A record holds one document. Its frame, all little-endian:

    length of the payload      8 bytes
    masked crc32 of the length 4 bytes
    payload: doc_id (8 bytes, signed), 1 if doc_id is null (1 byte), ids (2 or 4 bytes each)
    masked crc32 of the payload 4 bytes
    line feed                  1 byte

A checksum is masked, as a checksum over data that holds its own checksum is
weak: it is rotated by 15 bits and a constant is added. The line feed lets
Spark's text writer commit the files, so that a lost or repeated task leaves
neither gaps nor repeats, in any file system that Spark writes.
The index has a row for each record, so that a reader can fetch any of them.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm import tables
from marketbars.llm.order import in_order
from marketbars.llm.token_ids import crc32, default_vocabulary, word_ids
from marketbars.session import work_dir

HEAD, FOOT = struct.Struct("<QI"), struct.Struct("<Ic")
ITEM = struct.Struct("<q?")
#: Bytes of a file at most, so that a reader can hold it, and of the rows that a file is written in.
FILE_BYTES, ROW_BYTES = 512 << 20, 1 << 20


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + FOOT.pack(masked(payload), b"\n")


def frames(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Yield where each record begins and its payload; a damaged one is an error."""
    at = 0
    while at < len(data):
        length, check = HEAD.unpack_from(data, at)
        if check != masked(data[at : at + 8]):
            raise ValueError(f"damaged length at byte {at}")
        payload = data[at + HEAD.size : at + HEAD.size + length]
        if FOOT.unpack_from(data, at + HEAD.size + length) != (masked(payload), b"\n"):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += HEAD.size + length + FOOT.size


def payload_of(doc_id: int | None, ids: bytes) -> bytes:
    return ITEM.pack(doc_id or 0, doc_id is None) + ids


def item_of(payload: memoryview) -> tuple[int | None, memoryview]:
    doc_id, missing = ITEM.unpack_from(payload)
    return None if missing else doc_id, payload[ITEM.size :]


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int, width: int = 2) -> None:
    """Write ``docs`` (doc_id, text) to ``folder``, ascending by doc_id over all files.

    ``width`` is the bytes of an id, 2 for vocabularies of up to 65,536. A null
    or blank text is ``end_id`` alone; a null doc_id comes first; rows that
    repeat a doc_id are all written, ordered by text. Other columns are ignored.
    """
    kind = {2: "<u2", 4: "<u4"}[width]
    # Spark closes files by rows. Rows of like size, of many records or a very long one, make it close them by bytes.
    longest = docs.agg(F.max(F.octet_length("text"))).first()[0] or 0
    row_bytes = max(ROW_BYTES, width * longest)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        held, size = [], 0
        for batch in batches:
            for start, stop in tables.pieces(batch.column("text")):
                texts = batch.column("text")[start:stop].to_pylist()
                for doc_id, text in zip(batch.column("doc_id")[start:stop].to_pylist(), texts):
                    ids = np.append(np.frombuffer(words.encode(text), "<u4"), end_id)
                    if ids.max() >= 1 << 8 * width:
                        raise ValueError(f"an id of {ids.max()} needs more than {width} bytes")
                    held.append(frame(payload_of(doc_id, ids.astype(kind).tobytes())))
                    size += len(held[-1])
                    if size >= row_bytes:
                        yield row(held)
                        held, size = [], 0
        if held:
            yield row(held)

    def row(frames: list[bytes]) -> pa.RecordBatch:
        # Without the last line feed, which the text writer adds.
        return pa.RecordBatch.from_pydict({"frames": pa.array([b"".join(frames)[:-1]], pa.binary())})

    ordered = in_order(docs.select(F.col("doc_id").cast("long"), "text"))
    (
        ordered.mapInArrow(encode, "frames binary").select(F.col("frames").cast("string"))
        .write.option("maxRecordsPerFile", max(1, FILE_BYTES // (2 * row_bytes))).text(folder)
    )


def index_records(spark: SparkSession, folder: str, index: str, width: int = 2) -> DataFrame:
    """Read the files of :func:`write_records` back, check every record, and write their index.

    The index goes to the folder ``index`` as Parquet and is returned: ``doc_id``; ``start``, the ids of all
    records before; ``n_tokens``; ``ids_crc32`` of the ids as little-endian
    unsigned 32-bit integers; ``file``; and ``position``, the frame's first byte.
    """
    kind = {2: "<u2", 4: "<u4"}[width]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, before = [], 0
                for position, payload in frames(memoryview(content.as_buffer())):
                    doc_id, ids = item_of(payload)
                    ids = np.frombuffer(ids, kind).astype("<u4")
                    rows.append((doc_id, before, len(ids), crc32(ids.tobytes()), path, position))
                    before += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string(), pa.int64()])],
                        names=["doc_id", "start", "n_tokens", "ids_crc32", "file", "position"],
                    )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, file string, position long"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    local = tables.stored(files.select("path", "content").mapInArrow(scan, schema), "record-index")
    # One row for each file. The numbers of its task and of the file within the task give their order.
    numbers = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)[^/]*$")]
    before = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    totals = local.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    found = local.join(totals, "file").select(
        "doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32", "file", "position"
    )
    found.write.parquet(index)
    return spark.read.schema(schema).parquet(index)


def recorded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all ``documents`` as records, and return their index as read back."""
    folder = work_dir(spark, "llm", "records")
    write_records(tables.read(spark, tables_dir, "documents"), os.path.join(folder, "ids"), default_vocabulary(), end_id=2)
    return index_records(spark, os.path.join(folder, "ids"), os.path.join(folder, "index"))
