import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edgewise.llm import mixing as M
from rows import prose


def filled(sizes, weights, share=1.5, most=2):
    """Targets by weight, capped one source at a time."""
    wanted, open_, out = share * sum(sizes.values()), set(sizes), {}
    while open_:
        level = (wanted - sum(out.values())) / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * level >= most * sizes[s]}
        if not over:
            return out | {s: weights[s] * level for s in open_}
        out |= {s: most * sizes[s] for s in over}
        open_ -= over
    return out


def corpus(spark):
    """Sources of very different sizes, one of them NULL, and odd texts."""
    texts = [(i, prose(i, 3 + i % 40), ["b", "a", None, "ü", "c"][min(i % 9, 4)]) for i in range(900)]
    texts += [(901, None, "a"), (902, " \n\t", "b"), (903, "x  y z", "d"), (904, None, "empty"), (5, prose(5, 8), "c"), (5, prose(5, 8), "c")]
    return texts, spark.createDataFrame([(*t, 1, "k") for t in texts], "doc_id long, text string, source string, size int, origin string")


def test_mix_reaches_the_targets(spark, scratch, monkeypatch):
    monkeypatch.setattr(M, "BLOCK_ROWS", 50)
    texts, docs = corpus(spark)
    docs.repartition(4).write.parquet(f"{scratch}/documents.parquet")
    got = M.mixed_documents(spark, scratch).collect()
    assert sorted(map(str, got)) == sorted(map(str, M.mixed_documents(spark, scratch).collect()))
    sizes, of = defaultdict(int), {}
    for i, text, source in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        of[i] = source
    names = sorted((s for s in sizes if s is not None), key=lambda s: s) + [None]
    target = filled(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)})
    taken = defaultdict(int)
    for r in got:
        taken[of[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size and r.source_size == sizes[of[r.doc_id]]
        assert r.target == pytest.approx(target[of[r.doc_id]])
    assert len(got) == len(texts) and all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    positions = [r.position for r in got if r.position is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] < 1


def test_words_follow_the_schedule(spark):
    rows = [(i, prose(i, 10), "ab"[i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    schedules = spark.createDataFrame([("a", [3.0, 1.0]), ("b", [0.0, 2.0, 0.0, 2.0])], "source string, schedule array<double>")
    order = M.training_order(M.mix_documents(docs, schedules, share=1.0))
    quarters = order.groupBy("source", F.floor(F.col("position") * 4).alias("q")).agg(F.sum("words").alias("n")).collect()
    found = {(r.source, r.q): r.n / 10_000 for r in quarters}
    wanted = {("a", 0): 0.375, ("a", 1): 0.375, ("a", 2): 0.125, ("a", 3): 0.125, ("b", 1): 0.25, ("b", 3): 0.25}
    total = {"a": 4 / 3, "b": 2 / 3}  # by the means of the schedules, 2 and 1
    wanted = {k: v * total[k[0]] * (1 if k[0] == "a" else 2) for k, v in wanted.items()}
    assert found == pytest.approx(wanted, abs=0.003)


def test_no_documents_and_no_schedules(spark):
    _, docs = corpus(spark)
    none = spark.createDataFrame([], "source string, schedule array<double>")
    assert M.mix_documents(docs.limit(0), none).count() == 0
    assert M.mix_documents(docs, none).where("taken > 0").count() == 0
