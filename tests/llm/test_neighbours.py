import numpy as np
from pyspark.sql import functions as F

from edgewise.llm import neighbours


def search(spark, rows, every=5):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % every == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


def brute(ids, vectors, q):
    scores = {i: float((v * vectors[ids.index(q)]).sum()) for i, v in zip(ids, vectors) if i != q}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:20]


def test_recall_scores_and_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[500:900] = vectors[500]
    ids = list(range(3000))
    got = search(spark, [(i, v.tolist(), 0) for i, v in zip(ids, vectors)], every=20)
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, rows in got.items():
        want = dict(brute(ids, vectors.astype(np.float64), q))
        assert [r for r, _, _ in rows] == list(range(1, 21))
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        hits += sum(i in want for _, i, _ in rows)
    assert hits / (20 * len(got)) >= 0.9
    assert [i for _, i, _ in got[500]] == list(range(501, 521))


def test_odd_vectors_take_no_part(spark):
    good = [(5, [1.0, 0.0, 0.5], 0), (6, [1.0, 0.0, 0.0], None), (7, [0.5, 0.5, 0.0], 1)]
    odd = [(0, None, 0), (10, [0.0, 0.0, 0.0], 0), (15, [1.0, None, 0.0], 0), (20, [float("nan"), 1.0, 1.0], 0),
           (25, [float("inf"), 1.0, 1.0], 0), (30, [1.0], 0), (35, [], 0), (None, [1.0, 1.0, 1.0], 0)]
    assert search(spark, good + odd) == {5: [(1, 6, 1.0), (2, 7, 0.5)]}
    assert search(spark, odd[:3]) == {} and search(spark, []) == {}


def test_rows_with_one_id_find_each_other(spark):
    rows = [(5, [1.0, 0.0], 0), (5, [1.0, 0.5], 0), (6, [0.5, 0.0], 0)]
    found = search(spark, rows)[5]
    assert sorted(found) == [(1, 5, 1.0), (1, 5, 1.0), (2, 6, 0.5), (2, 6, 0.5)]


def test_cells_grow_with_the_table():
    counts = [neighbours.centroid_count(10**n) for n in (2, 4, 6, 8)]
    assert counts == [32, 32, 79, 250]


def test_queries_come_in_blocks(spark, monkeypatch):
    whole = neighbours._search

    def watched(k):
        search_part = whole(k)

        def run(entries, queries):
            if len(queries) > 100:
                raise ValueError(f"{len(queries)} queries at once")
            return search_part(entries, queries)

        return run

    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    in_one = search(spark, rows, every=1)
    monkeypatch.setattr(neighbours, "_search", watched)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 50, raising=False)
    assert search(spark, rows, every=1) == in_one and len(in_one) == 600
