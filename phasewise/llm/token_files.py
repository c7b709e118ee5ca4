"""Token ids in files of patched frame-of-reference blocks.

A block holds :data:`BLOCK` ids. Its smallest id is subtracted, the rest is
packed at the width that a percentile of the block needs, and the few wider
values go to an exception list with their upper bits. A segment is a run of
blocks with an index of where each block starts, so any document can be read
without decoding what is before it.

A file is one Parquet part: a row per segment, with the segment's documents
and their lengths. Segments follow each other in ascending key order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from phasewise.llm.tokens import encoder, tokenizer_file

BLOCK = 128
PERCENTILE = 90
SEGMENT_IDS = 1 << 20
END_OF_TEXT = 2

_HEADER = np.dtype([("low", "<u4"), ("width", "u1"), ("exceptions", "u1")])


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values as rows of bytes, ``width`` bits a value."""
    words = np.zeros((len(values), 2 * width + 1), np.uint64)
    for k in range(BLOCK):
        word, shift = divmod(k * width, 64)
        words[:, word] |= values[:, k] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= values[:, k] >> np.uint64(64 - shift)
    return words[:, :2 * width].astype("<u8").view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((len(packed), 2 * width + 1), np.uint64)
    words[:, :2 * width] = np.ascontiguousarray(packed).view("<u8")
    values = np.empty((len(packed), BLOCK), np.uint64)
    for k in range(BLOCK):
        word, shift = divmod(k * width, 64)
        values[:, k] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    return values & np.uint64((1 << width) - 1)


def encode_blocks(ids: np.ndarray, percentile: float = PERCENTILE) -> tuple[bytes, bytes]:
    """``ids`` (unsigned 32-bit) as blocks, and the index of block starts.

    The last block is filled up with its last id; the reader knows the count.
    """
    if not len(ids):
        return b"", b""
    blocks = np.pad(ids.astype(np.uint64), (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    values = blocks - low[:, None]
    needed = _widths(values)
    width = np.sort(needed, axis=1)[:, min(BLOCK - 1, int(BLOCK * percentile / 100))]
    wide = needed > width[:, None]
    header = np.zeros(len(blocks), _HEADER)
    header["low"], header["width"], header["exceptions"] = low, width, wide.sum(axis=1)
    sizes = _HEADER.itemsize + 16 * width + 5 * header["exceptions"].astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(starts[-1], np.uint8)
    out[starts[:-1, None] + np.arange(_HEADER.itemsize)] = header.view(np.uint8).reshape(len(blocks), -1)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        if w:
            body = _pack(values[own] & np.uint64((1 << int(w)) - 1), int(w))
            out[starts[own][:, None] + _HEADER.itemsize + np.arange(16 * w)] = body
    block, place = np.nonzero(wide)
    rank = np.arange(len(block)) - np.searchsorted(block, block)
    at = starts[block] + _HEADER.itemsize + 16 * width[block] + 5 * rank
    out[at] = place
    upper = (values[block, place] >> width[block].astype(np.uint64)).astype("<u4")
    out[at[:, None] + np.arange(1, 5)] = upper.view(np.uint8).reshape(-1, 4)
    return out.tobytes(), starts[:-1].astype("<u4").tobytes()


def decode_blocks(data: bytes, index: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of the blocks that start where ``index`` says."""
    raw, starts = np.frombuffer(data, np.uint8), np.frombuffer(index, "<u4").astype(np.int64)
    if not count:
        return np.zeros(0, np.uint32)
    header = raw[starts[:, None] + np.arange(_HEADER.itemsize)].copy().view(_HEADER).ravel()
    width, exceptions = header["width"].astype(np.int64), header["exceptions"].astype(np.int64)
    values = np.zeros((len(starts), BLOCK), np.uint64)
    for w in np.unique(width):
        if w:
            own = np.flatnonzero(width == w)
            values[own] = _unpack(raw[starts[own][:, None] + _HEADER.itemsize + np.arange(16 * w)], int(w))
    block = np.repeat(np.arange(len(starts)), exceptions)
    rank = np.arange(len(block)) - np.searchsorted(block, block)
    at = starts[block] + _HEADER.itemsize + 16 * width[block] + 5 * rank
    upper = raw[at[:, None] + np.arange(1, 5)].copy().view("<u4").ravel().astype(np.uint64)
    values[block, raw[at]] |= upper << width[block].astype(np.uint64)
    return (values + header["low"][:, None].astype(np.uint64)).ravel()[:count].astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = END_OF_TEXT,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts, end each with the id ``end``, and write them in
    ascending ``key`` order to the folder ``path``, which must not exist yet.

    A null text is empty, null keys come first, and rows that repeat a key all
    stay, next to each other and ordered by text. An empty table gives a
    folder without segments. A task holds one segment at a time; a longer
    document is a segment of its own.
    """
    file = tokenizer or tokenizer_file()
    key_type = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("segment", T.IntegerType()),
        T.StructField("keys", T.ArrayType(key_type)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("n_ids", T.LongType()), T.StructField("blocks", T.BinaryType()),
        T.StructField("index", T.BinaryType())])

    def write(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        encode, tail, part = encoder(file).encode, np.uint32(end).tobytes(), TaskContext.get().partitionId()
        types = [to_arrow_type(f.dataType) for f in schema]
        keys, ids, held, segment = [], [], 0, 0

        def close():
            blocks, index = encode_blocks(np.frombuffer(b"".join(ids), np.uint32))
            row = (part, segment, list(keys), [len(i) // 4 for i in ids], held, blocks, index)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)],
                                              names=schema.names)

        for batch in batches:
            for name, value in zip(batch[key].to_pylist(), batch[text].to_pylist(), strict=True):
                own = encode(value or "") + tail
                if held and held + len(own) // 4 > SEGMENT_IDS:
                    yield close()
                    keys, ids, held, segment = [], [], 0, segment + 1
                keys.append(name)
                ids.append(own)
                held += len(own) // 4
        if keys:
            yield close()

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(key, text).repartitionByRange(partitions, F.col(key).asc_nulls_first())
               .sortWithinPartitions(F.col(key).asc_nulls_first(), text))
    ordered.mapInArrow(write, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Every document of the files: ``key, start, n_tokens, ids_crc32`` and,
    if ``with_ids``, its ``ids``. ``start`` counts the ids of all documents
    before it, over all files."""
    segments = spark.read.parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("own"))
    before = totals.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("before_part"))
    inside = Window.partitionBy("part").orderBy("segment")
    starts = (segments.select("part", "segment", (F.sum("n_ids").over(inside) - F.col("n_ids")).alias("before"))
              .join(before, "part").select("part", "segment", (F.col("before") + F.col("before_part")).alias("first")))
    fields = [T.StructField("part", T.IntegerType()), T.StructField("segment", T.IntegerType()),
              T.StructField(key, segments.schema["keys"].dataType.elementType),
              *(T.StructField(n, T.LongType()) for n in ("inside", "n_tokens", "ids_crc32"))]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    schema = T.StructType(fields)

    def read(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name: batch[name][row].as_py()
                ids = decode_blocks(get("blocks"), get("index"), get("n_ids"))
                lengths = np.array(get("lengths"), np.int64)
                ends = np.cumsum(lengths)
                own = [ids[e - n:e] for e, n in zip(ends, lengths, strict=True)]
                columns = [[get("part")] * len(own), [get("segment")] * len(own), get("keys"), ends - lengths,
                           lengths, [zlib.crc32(i.astype("<u4").tobytes()) for i in own]]
                columns += [[i.view(np.int32) for i in own]] * with_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    rows = segments.mapInArrow(read, schema)
    return (rows.join(starts, ["part", "segment"])
            .select(key, (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32",
                    *["ids"] * with_ids))
