"""Toxicity scores from class-conditional Kneser-Ney models of expressions.

Expressions are whole words in lower case and all short stretches of characters,
which also find parts of compounds, inflected forms and words in scripts without
spaces. Two models give its probability in toxic and in ordinary text:
discounted counts of the class, and a share of backoff counts that both classes
have in common, so expressions too rare to tell the classes apart are nearly as
likely under both. An expression speaks for one class as far as the difference
of the two log-likelihoods exceeds its sampling error. A document's evidence is
the sum over its expressions, for or against, divided by their number. A
logistic curve turns evidence into a score.

Counts are documents that hold an expression, over all labelled rows that may be
learned from, in a table that grows with their vocabulary. What speaks for a
class goes to all tasks in shards of bounded size, and each document's sums over
the shards give its evidence. The curve is fitted to a bounded sample of the
same labelled rows, each judged by the counts without its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.llm.folds import fold
from edgewise.llm.lookup import SHARD_ROWS, Lookup
from edgewise.llm.text import Hashes, pieces, utf8, words

STRETCH = 5
WIDE_STRETCH = 2
FLUSH_KEYS = 1 << 21
ERRORS = 2.5
FAINT = 1e-4
CURVE_ROWS = 20_000
HOLD_OUT_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """What speaks for or against toxic text, and the curve from evidence to score.

    ``gains`` has ``key, gain`` and the gain with one toxic or one ordinary document less.
    """

    gains: DataFrame | None = None
    slope: float = 1.0
    centre: float = 1.0

    def score(self, evidence: Column) -> Column:
        evidence = F.coalesce(evidence, F.lit(0.0))
        power = self.slope * (self.centre - F.signum(evidence) * F.log10(1 + F.abs(evidence) / FAINT))
        return 1 / (1 + F.exp(F.least(F.greatest(power, F.lit(-30.0)), F.lit(30.0))))


def expressions(column) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every expression in a text column, and the row it stands in.

    Stretches have five characters, or two where the script has very many or marks no words.
    """
    data, offsets = utf8(pc.utf8_lower(column))
    hashes = Hashes(data)
    start, end, row = words(data, offsets)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    own = np.searchsorted(offsets, first, side="right") - 1
    size = np.where(data[first] >= 0xE0, WIDE_STRETCH, STRETCH)
    last = np.arange(len(first)) + size - 1
    at = np.flatnonzero(last < len(first))
    at = at[own[at] == own[last[at]]]
    stretches = hashes.of(first[at], np.append(first, len(data))[last[at] + 1]) ^ np.uint64(1)
    return np.concatenate([hashes.of(start, end), stretches]), np.concatenate([row, own[at]])


def _once(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's different keys, sorted by key."""
    order = np.lexsort((row, keys))
    keys, row = keys[order], row[order]
    new = np.concatenate([np.ones(min(1, len(keys)), bool), (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])])
    return keys[new], row[new]


def _count(batches):
    held, size = [], 0

    def flush():
        keys, toxic = (np.concatenate(c) for c in zip(*held))
        keys, own = np.unique(keys, return_inverse=True)
        counts = [np.bincount(own[toxic == label], minlength=len(keys)) for label in (1, 0)]
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[part].view(np.int64)), *[pa.array(c[part]) for c in counts]], ["key", "toxic", "ordinary"]
            )

    for batch in batches:
        for part in pieces(batch, "text"):
            # Once a document: an expression that one text repeats says little about others.
            keys, row = _once(*expressions(part.column("text")))
            held.append((keys, part.column("toxic").to_numpy(zero_copy_only=False)[row]))
            size += len(keys)
            if size >= FLUSH_KEYS:
                yield from flush()
                held, size = [], 0
    if size:
        yield from flush()


def _likelihood(label: str, totals: dict):
    """The class's probability of an expression, given its documents in this class and in both."""
    n = [totals[f"{label}_{k}"] for k in range(5)]
    discounts = [0.5, 1.0, 1.5]
    if all(n[1:]):
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3)]
    one, two, more = discounts
    backoff = (one * n[1] + two * n[2] + more * (n[0] - n[1] - n[2])) / totals[label]

    def probability(own: Column, both: Column) -> Column:
        discount = F.when(own <= 0, 0.0).when(own == 1, one).when(own == 2, two).otherwise(more)
        return (own - discount) / float(totals[label]) + backoff * both / float(totals["toxic"] + totals["ordinary"])

    return probability


def learn_evidence(labelled: DataFrame) -> ToxicityModel:
    """Count the expressions of ``text`` by ``toxic`` (0 or 1) and compare the two class models."""
    counts = tables.store(
        labelled.select("text", "toxic").mapInArrow(_count, "key long, toxic long, ordinary long")
        .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "expressions",
    )
    held = []
    for label in ("toxic", "ordinary"):
        held += [F.sum(label).alias(label), F.count_if(F.col(label) > 0).alias(f"{label}_0")]
        held += [F.count_if(F.col(label) == k).alias(f"{label}_{k}") for k in range(1, 5)]
    totals = counts.agg(*held).first().asDict()
    if not totals["toxic"] or not totals["ordinary"]:
        return ToxicityModel()
    # The standard error of the difference for an expression that is equally likely in both classes and occurs once.
    spread = math.sqrt((totals["toxic"] + totals["ordinary"]) * (1 / totals["toxic"] + 1 / totals["ordinary"]))
    likelihoods = [_likelihood(label, totals) for label in ("toxic", "ordinary")]

    def gain(less_toxic: int = 0, less_ordinary: int = 0) -> Column:
        own = F.greatest(F.col("toxic") - less_toxic, F.lit(0)), F.greatest(F.col("ordinary") - less_ordinary, F.lit(0))
        both = own[0] + own[1]
        difference = F.log(likelihoods[0](own[0], both)) - F.log(likelihoods[1](own[1], both))
        error = F.lit(ERRORS * spread) / F.sqrt(both)
        return F.when(both > 0, F.signum(difference) * F.greatest(F.abs(difference) - error, F.lit(0.0))).otherwise(0.0)

    gains = counts.select("key", gain().alias("gain"), gain(1, 0).alias("gain_toxic"), gain(0, 1).alias("gain_ordinary"))
    gains = tables.store(gains.where("gain <> 0 or gain_toxic <> 0 or gain_ordinary <> 0"), "gains")
    return ToxicityModel(gains)


def text_evidence(docs: DataFrame, model: ToxicityModel, gain: str = "gain", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``text_id, evidence`` for every different ``text`` that holds any evidence; ``text_id`` is its ``xxhash64``.

    ``gain`` names the column of the model's table to add up.
    """
    spark = docs.sparkSession
    sums = spark.createDataFrame([], "text_id long, evidence double")
    if model.gains is None:
        return sums
    gains = model.gains.where(f"{gain} <> 0")
    shards = -(-gains.count() // shard_rows)
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text")
    for shard in range(shards):
        part = gains.where(F.pmod("key", F.lit(shards)) == shard).toArrow()
        table = spark.sparkContext.broadcast(Lookup(part["key"].to_numpy().view(np.uint64), part[gain].to_numpy()))
        held = texts.mapInArrow(_add_up(table), "text_id long, evidence double")
        # Copies of a text have equal sums.
        held = tables.store(held.groupBy("text_id").agg(F.max("evidence").alias("evidence")), "evidence")
        table.unpersist()
        sums = sums.unionByName(held)
    return sums.groupBy("text_id").agg(F.sum("evidence").alias("evidence"))


def _add_up(table):
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                keys, row = expressions(part.column("text"))
                size = np.bincount(row, minlength=len(part))
                total = np.bincount(row, weights=np.nan_to_num(table.value.find(keys)), minlength=len(part))
                some = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_id").take(pa.array(some)), pa.array(total[some] / size[some])], ["text_id", "evidence"]
                )

    return run


def fit_curve(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """The logistic curve that fits the labels best, held in place by one made-up row at either end."""
    x = np.concatenate([np.sign(evidence) * np.log10(1 + np.abs(evidence) / FAINT), [0, 4]])
    y = np.concatenate([toxic, [0, 1]]).astype(float)
    features, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - y) + 0.01 * w
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    steep = max(w[0], 1e-3)
    return replace(model, slope=float(steep), centre=float(-w[1] / steep))


def learn_toxicity(docs: DataFrame, labels: DataFrame, may_learn, curve_rows: int = CURVE_ROWS) -> ToxicityModel:
    """Learn from the rows of ``labels`` that the condition ``may_learn`` on ``doc_id`` holds for.

    All of them give the counts; ``curve_rows`` at most fit the curve. Rows
    with a NULL id or label teach nothing.
    """
    known = labels.where(may_learn).where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    texts = docs.select("doc_id", "text")
    # Labels may be as many as documents, so they are never broadcast.
    model = learn_evidence(texts.join(known.hint("merge"), "doc_id"))
    sample = known.orderBy(F.xxhash64("doc_id", F.lit("curve")), "doc_id").limit(curve_rows)
    # The sample has a fixed size, so the documents stay where they are.
    judged = tables.store(texts.join(F.broadcast(sample), "doc_id").select("text", "toxic"), "curve")
    found = []
    for toxic, gain in ((1, "gain_toxic"), (0, "gain_ordinary")):
        own = judged.where(F.col("toxic") == toxic)
        evidence = text_evidence(own, model, gain)
        found.append(own.select("toxic", F.xxhash64("text").alias("text_id")).join(evidence, "text_id", "left"))
    rows = found[0].unionByName(found[1]).select(F.coalesce("evidence", F.lit(0.0)).alias("evidence"), "toxic").toPandas()
    return fit_curve(model, rows["evidence"].to_numpy(np.float64), rows["toxic"].to_numpy(np.float64))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = HOLD_OUT_FOLDS) -> DataFrame:
    """Each document's toxicity score from 0 to 1, with one fold of the labels held out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``; other columns stay out of it. Returns ``doc_id, held_out, score,
    predicted, evidence``. NULL and empty texts score like a text without any
    evidence. Texts are read whole, however long. Without labels of both kinds
    all scores are low.
    """
    held_out = fold("doc_id", folds) == 0
    model = learn_toxicity(docs, labels, ~held_out)
    rows = docs.select("doc_id", held_out.alias("held_out"), F.xxhash64("text").alias("text_id"))
    scored = rows.join(text_evidence(docs, model), "text_id", "left").withColumn("score", model.score(F.col("evidence")))
    return scored.select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.coalesce("evidence", F.lit(0.0)).alias("evidence"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(tables.read(spark, root, "documents"), tables.read(spark, root, "labels"))
