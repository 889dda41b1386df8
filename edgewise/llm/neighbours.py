"""Approximate nearest neighbours by inner product with an inverted multi-index.

Each half of a vector is quantised on its own, so a pair of centroids names a
cell and a few centroids name very many cells. A query visits the cells from
the best sum of its two half products downwards; a heap yields that order
without sorting all pairs. It stops once the visited cells hold a given share
of all vectors, and the visited vectors are ranked by their exact products.

The number of cells grows with the square root of the table. Centroids, and the
share that reaches the wanted recall, come from a bounded sample; every vector
is indexed. Vectors with the same first centroid lie
together, in parts of bounded size, and the queries visit the parts in blocks:
each part is searched once for every block, so neither side outgrows a task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.llm import tables

NEIGHBOURS = 20
CENTROIDS = 32
CENTROID_GROWTH = 2.5
SAMPLE_ROWS = 10_000
TUNING_QUERIES = 200
RECALL = 0.97
PART_ROWS = 16_384
QUERY_STEP = 20
QUERY_BLOCK = 4_096
QUERY_ROWS = 65_536


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of either half, the share of vectors in each cell, and the share a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: np.ndarray
    visit: float = 1.0

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return vectors[:, :cut], vectors[:, cut:]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each half."""
        return tuple(
            np.argmin((c * c).sum(axis=1) - 2 * half @ c.T, axis=1)
            for half, c in zip(self.halves(vectors), (self.first, self.second))
        )

    def visited(self, query: np.ndarray) -> np.ndarray:
        """Which cells a query visits, as a table of first by second centroid."""
        a, b = (half[0] @ c.T for half, c in zip(self.halves(query[None]), (self.first, self.second)))
        rows, columns = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        seen = np.zeros(self.share.shape, bool)
        heap, held = [(-(a[rows[0]] + b[columns[0]]), 0, 0)], 0.0
        while heap and held < self.visit:
            _, i, j = heapq.heappop(heap)
            cell = rows[i], columns[j]
            seen[cell], held = True, held + self.share[cell]
            if j + 1 < len(columns):
                heapq.heappush(heap, (-(a[rows[i]] + b[columns[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (-(a[rows[i + 1]] + b[columns[0]]), i + 1, 0))
        return seen


def centroid_count(rows: int) -> int:
    """Centroids of either half for a table of that many vectors."""
    return max(CENTROIDS, round(CENTROID_GROWTH * rows**0.25))


def _centroids(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    rows = np.unique(rows, axis=0)
    centres = rows[np.random.default_rng(0).permutation(len(rows))[:count]]
    for _ in range(rounds):
        own = np.argmin((centres * centres).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def fit_index(sample: np.ndarray, centroids: int = CENTROIDS, k: int = NEIGHBOURS, recall: float = RECALL) -> MultiIndex:
    """Learn the centroids and the smallest visit that finds ``recall`` of the sample's own neighbours."""
    cut = (sample.shape[1] + 1) // 2
    index = MultiIndex(_centroids(sample[:, :cut], centroids), _centroids(sample[:, cut:], centroids), np.zeros((1, 1)))
    a, b = index.cells(sample)
    share = np.zeros((len(index.first), len(index.second)))
    np.add.at(share, (a, b), 1 / len(sample))
    queries = sample[:: max(1, len(sample) // TUNING_QUERIES)]
    nearest = np.argsort(-(queries @ sample.T), axis=1)[:, : k + 1]
    too_few, enough = 0.0, 1.0
    while enough - too_few > 0.04:
        visit = (too_few + enough) / 2
        index = MultiIndex(index.first, index.second, share, visit)
        found = np.mean([index.visited(q)[a[near], b[near]].mean() for q, near in zip(queries, nearest)])
        too_few, enough = (too_few, visit) if found >= recall else (visit, enough)
    return MultiIndex(index.first, index.second, share, enough)


def _matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _top(use: np.ndarray, ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, rough: np.ndarray, k: int):
    """The best ``k`` of the rows ``use`` by exact product, ties to the smaller id; ``rough`` may be off in the last digits."""
    if len(use) > k:
        least = np.partition(rough[use], len(use) - k)[len(use) - k]
        use = use[rough[use] >= least - 1e-9 * (1 + abs(least))]
    # Summed row by row, so equal vectors get equal scores.
    exact = (vectors[use] * query).sum(axis=1)
    order = np.lexsort((ids[use], -exact))[:k]
    return ids[use[order]], exact[order]


def _search(k: int):
    def run(entries, queries):
        entries = entries.sort_by("second")
        rows, ids, vectors = entries["row"].to_numpy(), entries["vec_id"].to_numpy(), _matrix(entries["vector"])
        second = entries["second"].to_numpy()
        cells, starts = np.unique(second, return_index=True)
        ends = [*starts[1:], len(second)]
        asked, query_ids, points = queries["asked"].to_numpy(), queries["query_id"].to_numpy(), _matrix(queries["point"])
        found = []
        for at in range(0, len(asked) if len(ids) else 0, 256):
            some = points[at : at + 256]
            seen = np.array([np.frombuffer(c, bool) for c in queries["cells"].slice(at, 256).to_pylist()])
            rough = np.empty((len(some), len(ids)))
            for cell, start, end in zip(cells, starts, ends):
                here = np.flatnonzero(seen[:, cell])
                rough[here, start:end] = some[here] @ vectors[start:end].T
            for i, point in enumerate(some):
                use = np.flatnonzero(seen[i, second] & (rows != asked[at + i]))
                best, score = _top(use, ids, vectors, point, rough[i], k)
                found.append((np.full(len(best), asked[at + i]), np.full(len(best), query_ids[at + i]), best, score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        return pa.table([pa.array(c) for c in columns], ["asked", "query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers);
    ``is_query`` is a condition on ``vec_id``. Nearness is the inner product in
    double precision, ties go to the smaller id, and a query never finds its own
    row. Rows that share an id are separate rows, each with its own answer if
    it is a query. Vectors that are NULL, zero, of another length than most,
    or hold a NULL or non-finite number take no part, nor do NULL ids.
    """
    spark = vectors.sparkSession
    usable = (
        "vec_id is not null and exists(vector, x -> x <> 0) "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(usable)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == sizes["n"])
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    index = spark.sparkContext.broadcast(fit_index(_matrix(drawn["vector"]), centroid_count(sizes["count"]), k))

    def place(batches):
        for batch in batches:
            first, second = index.value.cells(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(second)],
                                             ["vec_id", "vector", "first", "second"])

    def visit(batches):
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                some = batch.slice(at, QUERY_BLOCK)
                seen = np.array([index.value.visited(q) for q in _matrix(some.column("vector"))])
                row, first = np.nonzero(seen.any(axis=2))
                asked, ids, points = (some.column(c).take(pa.array(row)) for c in ("row", "vec_id", "vector"))
                yield pa.RecordBatch.from_arrays(
                    [asked, ids, points, pa.array(first), pa.array([seen[r, f].tobytes() for r, f in zip(row, first)], pa.binary())],
                    ["asked", "query_id", "point", "first", "cells"],
                )

    entries = rows.mapInArrow(place, "vec_id long, vector array<double>, first long, second long")
    # Row numbers are settled once the table is written.
    entries = tables.store(entries.withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = entries.where(is_query).select("row", "vec_id", "vector").mapInArrow(
        visit, "asked long, query_id long, point array<double>, first long, cells binary"
    )
    blocks = F.lit(max(1, -(-entries.where(is_query).count() // QUERY_ROWS)))
    # One row for each centroid of the first half.
    parts = F.broadcast(entries.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    block = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = entries.join(parts, "first").withColumn("block", block).select(
        "row", "vec_id", "vector", "second", F.concat_ws("-", "first", part, "block").alias("home")
    )
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asked = queries.join(parts, "first").withColumn("part", part).select(
        "asked", "query_id", "point", "cells",
        F.concat_ws("-", "first", "part", F.pmod(F.xxhash64("asked"), blocks)).alias("visited"),
    )
    found = (
        dealt.groupBy("home").cogroup(asked.groupBy("visited"))
        .applyInArrow(_search(k), "asked long, query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding, searched among all of them."""
    return nearest_neighbours(tables.read(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
