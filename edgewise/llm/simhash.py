"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
the text's word shingles. Two texts are linked if their fingerprints differ in
at most a few bits, and linked texts form components.

Distinct fingerprints are compared with exclusive-or and bit counts in numpy.
They lie in tiles by the bit counts of their eight bytes. Fingerprints cannot be
closer than their bit counts are apart, so only neighbouring tiles meet. Large
tiles are cut into parts of bounded size, and what reaches a part streams
past it. Each comparison reports a spanning forest of the links it found, not
every pair, so a crowd of close fingerprints stays linear in size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.llm.text import pieces
from edgewise.operators.components import connected_components
from edgewise.session import broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PART_ROWS = 16_384
_SEED = 42
_CELLS = 1 << 32
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words; of the whole text's words if it has fewer."""
    words = text.translate(_LOWER).split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), _SEED)] if words else []
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0] + [end + 1 for end in ends[: len(ends) - size]]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], _SEED) for a, b in zip(starts, ends[size - 1 :])]


def majority(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have; 0 for none."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(size: int):
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [
                    majority(np.array(shingle_hashes((text or "").encode(), size), np.uint64))
                    for text in part.column("text").to_pylist()
                ]
                prints = pa.array(np.array(found, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), prints], ["doc_id", "print"])

    return run


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the links a-b join it to."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _compare(distance: int):
    """Rows come sorted by tile, those that live there first; returns links that join all close fingerprints."""

    def links(home: np.ndarray, others: np.ndarray):
        step = max(1, (1 << 19) // max(1, len(home)))
        for at in range(0, len(others), step):
            some = others[at : at + step]
            a, b = np.nonzero(np.bitwise_count(some[:, None] ^ home[None, :]) <= distance)
            if len(a):
                nodes = np.concatenate([home, some])
                root = _forest(len(nodes), a + len(home), b)
                own = np.flatnonzero(nodes != nodes[root])
                yield nodes[own], nodes[root[own]]

    def run(batches):
        tile, home = None, []
        for batch in batches:
            keys = batch.column("tile").to_numpy()
            visits = batch.column("visits").to_numpy(zero_copy_only=False)
            prints = batch.column("print").to_numpy().view(np.uint64)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]) | (visits[1:] != visits[:-1])) + 1).tolist(), len(keys)]
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                if keys[start] != tile:
                    tile, home = keys[start], []
                some = prints[start:end]
                # Against what came before, and those that live here also among themselves.
                if not visits[start]:
                    home.append(some)
                if home:
                    for src, dst in links(np.concatenate(home), some):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"]
                        )

    return run


def _steps(places: int, length: int) -> list[tuple[int, ...]]:
    """All ways to change ``places`` counts by ``length`` in all, at most."""
    if not places:
        return [()]
    return [(d, *rest) for d in range(-length, length + 1) for rest in _steps(places - 1, length - abs(d))]


def close_fingerprints(prints: DataFrame, distance: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``src, dst`` that join all fingerprints (column ``print``, distinct) at most ``distance`` bits apart."""
    # A tile's number holds each byte's bit count, 0 to 8, in four bits.
    counts = [F.bit_count(F.shiftrightunsigned("print", 8 * i).bitwiseAND(F.lit(0xFF))) for i in range(8)]
    cell = sum((c.cast("long") * (1 << 4 * i) for i, c in enumerate(counts)), F.lit(0))
    placed = prints.select("print", cell.alias("cell"), F.array(*counts).alias("counts"))
    split = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts")).where("parts > 1")
    split = broadcast_if_small(tables.store(split, "tiles"))
    parts = F.coalesce("parts", F.lit(1))
    placed = placed.join(split, "cell", "left").withColumn("part", F.pmod(F.xxhash64("print"), parts)).drop("parts")
    moves = F.array(*[
        F.struct(F.array(*map(F.lit, step)).alias("by"), F.lit(sum(d * (1 << 4 * i) for i, d in enumerate(step))).alias("cells"))
        for step in _steps(8, distance) if step >= (0,) * 8
    ])
    visits = placed.withColumn("to", F.explode(moves)).where(
        F.forall(F.zip_with("counts", "to.by", lambda c, d: c + d), lambda c: c.between(0, 8))
    )
    there = split.select(F.col("cell").alias("target"), "parts")
    visits = (
        visits.withColumn("target", F.col("cell") + F.col("to.cells")).join(there, "target", "left")
        .withColumn("target_part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .where((F.col("target") != F.col("cell")) | (F.col("target_part") > F.col("part")))
        .select((F.col("target_part") * _CELLS + F.col("target")).alias("tile"), F.lit(True).alias("visits"), "print")
    )
    home = placed.select((F.col("part") * _CELLS + F.col("cell")).alias("tile"), F.lit(False).alias("visits"), "print")
    rows = home.unionByName(visits).repartition("tile").sortWithinPartitions("tile", "visits")
    return rows.mapInArrow(_compare(distance), "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id among all documents reachable over
    links, the row itself included. Texts without words, NULL ones too, have
    fingerprint zero and are linked like any others. ``fingerprint`` has 16
    hexadecimal digits. A NULL id is ignored when the smallest is sought.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = tables.store(slim.mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"), "fingerprints")
    first = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    joined = connected_components(close_fingerprints(first.select("print"), distance))
    groups = first.join(joined.withColumnRenamed("id", "print"), "print", "left").withColumn(
        "label", F.coalesce("label", "print")
    )
    least = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    members = groups.join(least, "label").select("print", "component_id")
    return marked.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(tables.read(spark, root, "documents"))
