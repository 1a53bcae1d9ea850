"""Token ids written as length-delimited binary records, with an offset index beside them.

A record file is a sequence of frames, one per document::

    payload length   unsigned 32 bits
    checksum         masked CRC-32 of the length
    payload          1 byte: has an id; 8 bytes: document id; then the token ids
    checksum         masked CRC-32 of the payload
    line feed        so that any store Spark writes text to can hold the files

All numbers are little-endian. The index has one row per frame with its file, offset and length, so a
reader can fetch frames in any order without scanning the files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfold.llm.encode import encode, free_name, id_type, slices

# A file is read back as a whole by one task; more frames than this start a new file.
FILE_FRAMES = 50_000

_HEAD = struct.Struct("<II")
_ID = struct.Struct("<?q")
_SUM = struct.Struct("<I")


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted by a constant, so that a checksum of data holding checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One frame but for its line feed, which Spark's text writer adds."""
    payload = _ID.pack(doc_id is not None, doc_id or 0) + ids
    size = struct.pack("<I", len(payload))
    return b"".join((size, _SUM.pack(masked(size)), payload, _SUM.pack(masked(payload))))


def read_frame(data: bytes, at: int = 0) -> tuple[int | None, bytes, int]:
    """Document id, token ids and end of the frame at an offset; ValueError where a checksum does not match."""
    view = memoryview(data)
    size, check = _HEAD.unpack_from(view, at)
    payload = view[at + 8:at + 8 + size]
    if check != masked(view[at:at + 4]) or len(payload) != size \
            or _SUM.unpack_from(view, at + 8 + size)[0] != masked(payload):
        raise ValueError(f"damaged record at offset {at}")
    has, doc_id = _ID.unpack_from(payload)
    return doc_id if has else None, bytes(payload[_ID.size:]), at + 8 + size + 5


def read_frames(data: bytes) -> Iterator[tuple[int, int | None, bytes, int]]:
    """Offset, document id, token ids and frame length of every frame."""
    at = 0
    while at < len(data):
        doc_id, ids, end = read_frame(data, at)
        yield at, doc_id, ids, end - at
        at = end


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, max_frames: int = FILE_FRAMES) -> None:
    """Write the ids of every text, then ``end_id``, to files below ``folder`` in ascending order of doc_id.

    A file holds at most ``max_frames`` documents.

    Needs doc_id and text; other columns are ignored. A null text counts as empty, rows without an id come
    first, and repeated ids keep a row each. An empty table writes no frame.
    """
    kind = id_type(tokenizer)

    def frames(batches):
        import numpy as np
        import pyarrow as pa

        end = np.array([end_id], kind).tobytes()
        for batch in batches:
            for part in slices(batch):
                ids = encode(tokenizer, kind, part.column("text").to_pylist())
                yield pa.record_batch([pa.array(map(frame, part.column("doc_id").to_pylist(), (i + end for i in ids)),
                                                pa.binary())], ["value"])

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(frames, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", max_frames).text(folder))


def build_index(spark: SparkSession, folder: str, index: str, tokenizer: str) -> DataFrame:
    """Read every record file back, check it, and write the offset index as a table at ``index``.

    One row per frame: file, shard (its place in the order), offset, n_bytes, doc_id, place (tokens before it
    in its file), n_tokens, ids_crc32 (of the ids as unsigned 32-bit integers).
    """
    kind = id_type(tokenizer)
    name = r"part-(\d+)-.*-c(\d+)"  # of a file: the task that wrote it, and the file's number within the task
    schema = "file string, offset long, n_bytes long, doc_id long, place long, n_tokens long, ids_crc32 long"

    def rows(batches):
        import numpy as np
        import pyarrow as pa

        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for file, data in zip(batch.column("path"), batch.column("content"), strict=True):
                found, place = [], 0
                for at, doc_id, ids, size in read_frames(data.as_buffer()):
                    ids = np.frombuffer(ids, kind)
                    found.append((file.as_py(), at, size, doc_id, place, len(ids), zlib.crc32(ids.astype("<u4"))))
                    place += len(ids)
                if found:
                    columns = zip(*found, strict=True)
                    yield pa.record_batch([pa.array(c, pa.string() if n == "file" else pa.int64())
                                           for n, c in zip(names, columns, strict=True)], names)

    (spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(rows, schema)
     .withColumn("shard", F.regexp_extract("file", name, 1).cast("long") * 1_000_000_000 + F.regexp_extract("file", name, 2).cast("long"))
     .write.parquet(index))
    return spark.read.parquet(index)


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: the tokens of all documents before each one, over all files."""
    ends = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # one row per file
    before = ends.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    return index.join(before, "shard").withColumn("start", F.col("before") + F.col("place"))


def fetch_records(spark: SparkSession, wanted: DataFrame, tokenizer: str) -> DataFrame:
    """The records that rows of the index name, in any number and order: ``wanted`` with ``ids``.

    Only the files named are read, and of those only the frames named are looked at.
    """
    kind = id_type(tokenizer)
    files = [r.file for r in wanted.select("file").distinct().collect()]
    row = free_name(wanted.columns, "row")
    wanted = wanted.withColumn(row, F.struct(*wanted.columns))
    if not files:
        return wanted.select(f"{row}.*", F.array().cast("array<int>").alias("ids"))
    frames = wanted.groupBy(F.col("file").alias("path")).agg(F.collect_list(row).alias("rows"))  # at most those of one file

    def fetch(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for data, rows in zip(batch.column("content"), batch.column("rows"), strict=True):
                data, rows = data.as_buffer(), rows.values
                for i in range(0, len(rows), 1024):
                    some = rows.slice(i, 1024)
                    ids = [np.frombuffer(read_frame(data, at)[1], kind).astype("i4") for at in some.field("offset").to_pylist()]
                    yield pa.record_batch([some, pa.array(ids, pa.list_(pa.int32()))], ["row", "ids"])

    kinds = T.StructType([T.StructField("row", wanted.schema[row].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    found = spark.read.format("binaryFile").load(files).select("path", "content").join(frames, "path")
    return found.select("content", "rows").mapInArrow(fetch, kinds).select("row.*", "ids")
