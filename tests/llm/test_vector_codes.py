import hashlib
import math
from collections import defaultdict

import numpy as np

from edgewise.llm import vector_codes as V


def brute_force(rows, entries, rounds=4, parts=4):
    kept = sorted(
        (i, label, [math.floor(1024 * x) for x in v]) for i, label, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][2]) // parts
    books = [[v[p * width : (p + 1) * width] for _, _, v in kept[:entries]] for p in range(parts)]

    def nearest(v, p):
        own = v[p * width : (p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(own, e)), j) for j, e in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            members = defaultdict(list)
            for _, _, v in kept:
                members[nearest(v, p)[1]].append(v[p * width : (p + 1) * width])
            moved.append([[sum(c) // len(c) for c in zip(*members[j])] if j in members else e for j, e in enumerate(books[p])])
        books = moved
    found, sums = {}, defaultdict(int)
    for i, label, v in kept:
        best = [nearest(v, p) for p in range(parts)]
        found[i] = ("".join(f"{j:02x}" for _, j in best), sum(d for d, _ in best), label)
        sums[label] += found[i][1]
    return {i: (code, error, sums[label]) for i, (code, error, label) in found.items()}, books


def vectors(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<double>, error int, point string")


def sample():
    rng = np.random.default_rng(5)
    rows = [(i, int(i % 3) if i % 7 else None, (rng.normal(size=8) * (9 if i % 11 else 0)).round(2).tolist()) for i in range(90)]
    rows += [(200, 1, None), (201, 1, [None] * 8), (202, None, [float("nan")] * 8), (203, 2, [float("-inf")] * 8)]
    return rows + [(300 + i, 2, rows[4][2]) for i in range(5)]


def test_codes_match_brute_force(spark):
    rows = sample()
    for entries in (12, 256):
        codes, books = V.compress_vectors(vectors(spark, rows).repartition(3), entries=entries)
        expected, expected_books = brute_force(rows, entries)
        got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
        assert got == {i: (code, error) for i, (code, error, _) in expected.items()}
        assert [b.tolist() for b in books] == expected_books
        whole = [math.floor(1024 * x) for x in rows[5][2]]
        assert ((V.decode(got[5][0], books) - whole) ** 2).sum() == got[5][1]


def test_table_of_codes(spark, scratch):
    rows = sample()
    vectors(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    expected, books = brute_force(rows, 256)
    got = V.embedding_codes(spark, scratch).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == expected and len(got) == len(expected)
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(numbers.encode()).hexdigest()}


def test_odd_vectors(spark):
    far = [(1, 1, [1e300, -1e300, 0.0, 5.0]), (None, 1, [0.0] * 4), (1, 1, [1.0] * 4), (3, 1, [1.0]), (4, 1, [])]
    codes, _ = V.compress_vectors(vectors(spark, far))
    assert sorted(r.error for r in codes.collect()) == [0, 0, 0]
    codes, books = V.compress_vectors(vectors(spark, far).limit(0))
    assert codes.count() == 0 and books == []
