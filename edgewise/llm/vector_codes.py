"""Vector compression: a vector becomes a few codebook indices, one for each of its parts.

Components are turned into integers first, so all distances are exact. In a
block of vectors each dimension has a dictionary of the integers that occur in
it, and a table of their squared differences to all codebook entries. The
distances of a part to every entry are then rows picked from those tables and
added up, one for each of its dimensions.

Codebooks are learned from all vectors: each round assigns every part to its
nearest entry and moves the entries to the mean of their parts. Tasks return
sums for each entry, so what reaches the driver is as large as the codebooks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.session import broadcast_if_small

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 27
BLOCK_ROWS = 8_192
STEP_ROWS = 256


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def nearest_entries(part: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of integers the nearest codebook entry, the first of equals, and its squared distance."""
    spread = max(part.max(initial=0), codebook.max()) - min(part.min(initial=0), codebook.min())
    exact = np.int32 if int(spread) ** 2 * part.shape[1] < 1 << 31 else np.int64
    differences = []
    for dimension in range(part.shape[1]):
        values, codes = np.unique(part[:, dimension], return_inverse=True)
        differences.append((((values[:, None] - codebook[None, :, dimension]) ** 2).astype(exact), codes))
    index, error = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
    # A few rows at a time, so that the sums stay in the processor's cache.
    for at in range(0, len(part), STEP_ROWS):
        rows = slice(at, at + STEP_ROWS)
        total = sum(table[codes[rows]] for table, codes in differences)
        index[rows] = total.argmin(axis=1)
        error[rows] = total.min(axis=1)
    return index, error


def _blocks(batches, columns: list[str]):
    """Batches joined to blocks of some thousand rows, so that dictionaries serve many vectors."""
    held = []
    for batch in batches:
        held.append(batch.select(columns))
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _cut(width: int, parts: int) -> list[slice]:
    return [slice(width * p // parts, width * (p + 1) // parts) for p in range(parts)]


def _sums(codebooks):
    """For each codebook entry and position the sum of the parts nearest to it, and their number."""

    def run(batches):
        totals = None
        for block in _blocks(batches, ["point"]):
            points = _matrix(block.column("point"))
            books = codebooks.value
            totals = totals or [(np.zeros_like(b), np.zeros(len(b), np.int64)) for b in books]
            for where, book, (total, count) in zip(_cut(points.shape[1], len(books)), books, totals):
                index, _ = nearest_entries(points[:, where], book)
                np.add.at(total, index, points[:, where])
                count += np.bincount(index, minlength=len(book))
        for part, (total, count) in enumerate(totals or []):
            entry, position = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(position),
                 pa.array(total[entry, position]), pa.array(count[entry])],
                ["part", "entry", "position", "total", "n"],
            )

    return run


def _encode(codebooks):
    def run(batches):
        for block in _blocks(batches, ["vec_id", "label", "point"]):
            points, codes, error = _matrix(block.column("point")), [], 0
            for where, book in zip(_cut(points.shape[1], len(codebooks.value)), codebooks.value):
                index, distance = nearest_entries(points[:, where], book)
                codes.append(index)
                error = error + distance
            code = ["".join(f"{i:02x}" for i in row) for row in np.stack(codes, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), block.column("label"), pa.array(code), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    return run


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, point``: the rows with a usable ``embedding``, each component as ``floor(1024 * x)``."""
    usable = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and size(vector) > 0"
    whole = f"transform(vector, x -> cast(floor(greatest(least({SCALE} * x, {LARGEST}D), -{LARGEST}D)) as int))"
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where(usable)
    rows = tables.store(rows.select(F.col("vec_id").cast("long"), "label", F.expr(whole).alias("point")), "vectors")
    sizes = rows.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows if sizes is None else rows.where(F.size("point") == sizes["n"])


def learn_codebooks(points: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part, learned from all rows of :func:`whole_vectors`.

    They start as the parts of the ``entries`` smallest ids, fewer if there are
    fewer rows. Entries that no part is nearest to stay as they are.
    """
    spark = points.sparkSession
    first = points.orderBy(F.col("vec_id").asc_nulls_last(), "point").limit(entries).select("point").toArrow()
    if not len(first):
        return []
    start = _matrix(first["point"].combine_chunks())
    books = [start[:, where].copy() for where in _cut(start.shape[1], parts)]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(books)
        sums = points.select("point").mapInArrow(
            _sums(shared), "part long, entry long, position long, total long, n long"
        )
        # One row for each number in the codebooks.
        sums = sums.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        part, entry, position, total, n = (sums[c].to_numpy() for c in ("part", "entry", "position", "total", "n"))
        books = [b.copy() for b in books]
        for p, book in enumerate(books):
            own = part == p
            book[entry[own], position[own]] = total[own] // n[own]
    return books


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error`` for each usable vector, and the codebooks that decode them.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns stay
    out of it. A code holds two hex digits for each part, ``error`` is the
    squared distance between the vector's integers and those the code stands
    for. Vectors that are NULL or empty, hold a NULL or non-finite component,
    or have another length than most are left out. Components beyond 131,072
    on either side count as that. Repeated ids and vectors each keep a row.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so a codebook holds at most 256 entries")
    points = whole_vectors(vectors)
    books = learn_codebooks(points, parts, entries, rounds)
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    label = points.schema["label"].dataType.simpleString()
    return points.mapInArrow(_encode(shared), f"vec_id long, label {label}, code string, error long"), books


def decode(code: str, codebooks: list[np.ndarray]) -> np.ndarray:
    """The integers that a code stands for."""
    return np.concatenate([book[i] for book, i in zip(codebooks, bytes.fromhex(code))])


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error, its label's summed error and a checksum of the codebooks."""
    codes, books = compress_vectors(tables.read(spark, root, "embeddings"))
    codes = tables.store(codes, "vector-codes")
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
