"""Token ids in compact binary form: patched frame-of-reference blocks.

A file holds segments, each the ids of whole documents in ascending id order.
Within a segment the ids form blocks of 256. A block stores its minimum and the
differences to it, packed at the bit width that holds a chosen percentile of
them; the larger ones stand in an exception list with their position. An index
of block starts lets a reader open any block alone.

Segment layout, little-endian: magic ``PFR1``; number of ids, of blocks and of
exceptions (uint64 each); per block the minimum (uint32), width (uint8),
exception count (uint16) and first packed word (uint64); the packed 64-bit
words; the exceptions' values (uint32) and positions (uint8).

Files are written and read by Spark as Parquet rows of one segment each, so
they may lie on any storage Spark reaches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.llm.text import pieces
from edgewise.llm.tokens import encoder, tokenizer_file
from edgewise.session import fresh_dir

BLOCK = 256
PERCENTILE = 0.95
SEGMENT_TOKENS = 1 << 19
PARTITION_BYTES = 32 << 20
END_ID = 2
_MAGIC = b"PFR1"
_SEGMENT = "part int, segment int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, payload binary"


def _lanes(width: int):
    """For each of 64 values packed at ``width`` bits: the value's number, its word and its first bit there."""
    return [(i, i * width // 64, i * width % 64) for i in range(64)]


def pack_blocks(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode an array of unsigned 32-bit ids as one segment; any length, zero included."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    full = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint32)
    full[:n] = ids
    full = full.reshape(blocks, BLOCK)
    least = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    over = full - least[:, None]
    rank = min(BLOCK - 1, int(percentile * BLOCK))
    held = np.partition(over, rank, axis=1)[:, rank] if blocks else np.zeros(0, np.uint32)
    width = np.ceil(np.log2(held.astype(np.float64) + 1)).astype(np.uint8)
    outlier = over >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    exceptions = outlier.sum(axis=1).astype(np.uint16)
    size = width.astype(np.int64) * (BLOCK // 64)
    start = np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), np.uint64)
    kept = np.where(outlier, 0, over)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        values = np.ascontiguousarray(kept[rows].reshape(-1, 64).T).astype(np.uint64)
        out = np.zeros((w, values.shape[1]), np.uint64)
        for i, word, bit in _lanes(w):
            out[word] |= values[i] << np.uint64(bit)
            if bit + w > 64:
                out[word + 1] |= values[i] >> np.uint64(64 - bit)
        packed[start[rows][:, None] + np.arange(w * BLOCK // 64)] = out.T.reshape(len(rows), -1)
    where = np.nonzero(outlier)
    counts = np.array([n, blocks, len(where[0])], "<u8")
    parts = [
        counts, least.astype("<u4"), width, exceptions.astype("<u2"), start.astype("<u8"), packed.astype("<u8"),
        over[where].astype("<u4"), where[1].astype(np.uint8),
    ]
    return _MAGIC + b"".join(p.tobytes() for p in parts)


def unpack_blocks(payload: bytes) -> np.ndarray:
    """The ids of a segment, exactly as given to :func:`pack_blocks`."""
    if payload[:4] != _MAGIC:
        raise ValueError("not a token segment")
    at = 4

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    n, blocks, outliers = map(int, take("<u8", 3))
    least, width, exceptions, start = take("<u4", blocks), take("u1", blocks), take("<u2", blocks), take("<u8", blocks)
    packed = take("<u8", int(width.astype(np.int64).sum()) * (BLOCK // 64))
    values, places = take("<u4", outliers), take("u1", outliers)
    over = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        words = packed[start[rows].astype(np.int64)[:, None] + np.arange(w * BLOCK // 64)].reshape(-1, w).T
        words = np.ascontiguousarray(words)
        out = np.empty((64, words.shape[1]), np.uint32)
        mask = np.uint64((1 << w) - 1)
        for i, word, bit in _lanes(w):
            value = words[word] >> np.uint64(bit)
            if bit + w > 64:
                value = value | (words[word + 1] << np.uint64(64 - bit))
            out[i] = value & mask
        over[rows] = out.T.reshape(len(rows), BLOCK)
    over[np.repeat(np.arange(blocks), exceptions), places] = values
    return (over + least[:, None]).reshape(-1)[:n]


def _encode(path: str, end_id: int):
    def run(batches):
        from pyspark import TaskContext

        part, segment = TaskContext.get().partitionId(), 0
        encode = encoder(path).encode
        docs, counts, held = [], [], []

        def flush():
            ids = np.concatenate(held)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([counts], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
                 pa.array([pack_blocks(ids)], pa.binary())],
                ["part", "segment", "doc_ids", "doc_tokens", "n_tokens", "payload"],
            )

        for batch in batches:
            for some in pieces(batch, "text"):
                ids, at = encode(some.column("text"))
                held.append(np.insert(ids, at[1:], end_id))
                docs += some.column("doc_id").to_pylist()
                counts += (np.diff(at) + 1).tolist()
                if sum(map(len, held)) >= SEGMENT_TOKENS:
                    yield flush()
                    segment += 1
                    docs, counts, held = [], [], []
        if docs:
            yield flush()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` and ``text``. A NULL or empty text has only the end
    id. A NULL ``doc_id`` comes first; rows with equal ids follow each other.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = 1 + tables.text_bytes(slim) // PARTITION_BYTES
    ordered = slim.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(tokenizer_path, end_id), _SEGMENT).write.parquet(path)


def _decode(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_blocks(row["payload"]).astype("<u4")
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            own = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts, pa.int64()),
                 pa.array(row["doc_tokens"], pa.int64()), pa.array(map(zlib.crc32, own), pa.int64()),
                 pa.array(own, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that was written.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_first"))
    firsts = (
        segments.select("part", "segment", "n_tokens")
        .withColumn("segment_first", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(parts, "part")
        .select("part", "segment", (F.col("part_first") + F.col("segment_first")).alias("first"))
    )
    return (
        segments.join(F.broadcast(firsts), ["part", "segment"])
        .select("doc_ids", "doc_tokens", "payload", "first")
        .mapInArrow(_decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    )


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = fresh_dir(spark, "token-files")
    write_token_files(tables.read(spark, root, "documents"), path, tokenizer_file())
    return read_token_files(spark, path).drop("ids")
