"""Packing of tokenized documents into training sequences of a fixed length.

First-fit decreasing, run on its own in randomised groups of documents: a
document is cut into pieces of at most one sequence, its pieces are dealt to a
group by a hash, and each group places its pieces from the longest to the
shortest, each into the first sequence with room for it. A tournament tree
over the sequences' free room finds that sequence in logarithmic time. Groups
hold thousands of pieces however large the corpus is, so the room left over is
well below one percent and no group outgrows a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.llm.text import pieces
from edgewise.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_BYTES = 8 << 20
_PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, in the given order, into the first bin with room; returns each item's bin and offset.

    The tree's leaves hold the free room of the bins in order and each inner
    node the most room below it. All lengths must lie in 1 to ``capacity``.
    """
    leaves = 1 << max(1, int(len(lengths)).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, size in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def _cut(path: str, capacity: int, end_id: int):
    def run(batches):
        encode = encoder(path).encode
        for batch in batches:
            for part in pieces(batch, "text"):
                ids, at = encode(part.column("text"))
                rows = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        rows.append((doc, start, len(piece), len(own), piece.tobytes()))
                doc, start, length, total, data = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(data, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return run


def _pack_group(capacity: int):
    def run(key, table):
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit(table["length"].to_numpy(), capacity)
        table = table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
        return table.append_column("offset", pa.array(offsets)).drop_columns(["pack_group"])

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``, where
    ``ids`` holds the piece's token ids as little-endian 32-bit integers.
    Each document ends with ``end_id``, so a NULL or empty text is one piece of
    one token. Rows with equal or NULL ids are packed like any others. An
    empty table gives no rows.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = 1 + tables.text_bytes(slim) // group_bytes
    cut = slim.mapInArrow(_cut(tokenizer_path, capacity, end_id), _PIECE)
    dealt = cut.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(_pack_group(capacity), f"{_PIECE}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece, with a checksum of its ids."""
    packed = pack_documents(tables.read(spark, root, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
