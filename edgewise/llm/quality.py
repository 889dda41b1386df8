"""Quality filter: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte of a text from the four before it, which suits any
script. Spark counts the n-grams of all trusted text, derives the counts of the
shorter ones, and joins each n-gram with its context and with the n-gram one
byte shorter to get its probability. These tables grow with the trusted text.

Documents are scored shard by shard. A shard holds all n-grams that have the same
two bytes before the last, with their contexts, so it settles every place in a
text where these two bytes come before. It has a bounded number of rows and goes to all
tasks, and each document's sums over the shards give its perplexity. A document
is kept if its perplexity is no higher than nearly all trusted text in its own
language has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.llm.lookup import SHARD_ROWS, Lookup
from edgewise.llm.text import pieces, utf8

ORDER = 5
FLUSH_KEYS = 1 << 22
HIGHEST = 0.99

# Bytes that count as one: all white space, and all digits.
_SAME = np.arange(256, dtype=np.uint64)
_SAME[[9, 10, 11, 12, 13]] = 32
_SAME[48:58] = 48


def ngrams(column) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` bytes up to each byte of a text column as one number, and the rows' offsets.

    Each row begins as if white space stood before it.
    """
    data, offsets = utf8(column)
    own = _SAME[data]
    grams = own.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        before = np.full(len(own), 32, np.uint64)
        before[back:] = np.where(place[back:] >= back, own[: len(own) - back], np.uint64(32))
        grams |= before << np.uint64(8 * back)
    return grams, offsets


def _count(batches):
    held, size = [], 0

    def flush():
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        for at in range(0, len(grams), 100_000):
            some = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(grams[some].view(np.int64)), pa.array(n[some])], ["gram", "n"])

    for batch in batches:
        for part in pieces(batch, "text"):
            held.append(ngrams(part.column("text"))[0])
            size += len(held[-1])
            if size >= FLUSH_KEYS:
                yield from flush()
                held, size = [], 0
    if size:
        yield from flush()


def _end(gram: str, size: int) -> Column:
    return F.expr(f"{gram} & {(1 << 8 * size) - 1}L")


def learn_model(trusted: DataFrame) -> DataFrame:
    """The model of ``text``: ``size, context, gram, surprise``.

    ``surprise`` is the negative log probability of a known n-gram of ``size``
    bytes, given all but its last. With ``context`` set, it is what an unknown
    n-gram after these bytes adds to the surprise of the one a byte shorter.
    """
    counts = trusted.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    levels = [tables.store(counts, "ngrams")]
    for size in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each byte that it follows.
        levels.append(levels[-1].groupBy(_end("gram", size).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    levels.reverse()
    sized = [level.withColumn("size", F.lit(size)) for size, level in enumerate(levels, 1)]
    every = sized[0]
    for level in sized[1:]:
        every = every.unionByName(level)
    every = tables.store(every, "ngram-counts")
    # One row for each size.
    kinds = every.groupBy("size").agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).collect()
    discount = F.lit(0.0)
    for n in kinds:
        n1, n2, n3, n4 = (max(1, n[f"n{k}"]) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        one, two, more = (min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        own = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        discount = F.when(F.col("size") == n["size"], own).otherwise(discount)
    every = every.withColumn("discount", discount).withColumn("before", F.shiftright("gram", 8))
    contexts = tables.store(
        every.groupBy("size", "before").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest")), "contexts"
    )
    shorter, known = None, []
    for size in range(1, ORDER + 1):
        level = every.where(F.col("size") == size).join(contexts, ["size", "before"])
        if shorter is None:
            below = F.lit(1 / 256)
        else:
            level = level.withColumn("end", _end("gram", size - 1)).join(shorter, "end")
            below = F.col("below")
        chance = (F.col("n") - F.col("discount")) / F.col("total") + F.col("rest") * below
        level = tables.store(level.select("size", "gram", chance.alias("chance")), "chances")
        shorter = level.select(F.col("gram").alias("end"), F.col("chance").alias("below"))
        known.append(level.select("size", F.lit(False).alias("context"), "gram", (-F.log("chance")).alias("surprise")))
    model = contexts.select("size", F.lit(True).alias("context"), F.col("before").alias("gram"), (-F.log("rest")).alias("surprise"))
    for level in known:
        model = model.unionByName(level)
    return model


def _key(size, context, gram):
    return gram | (size << 40) | (context << 44)


def _shard(before, shards: int):
    """The shard of the two bytes before the last, for columns and arrays alike."""
    return before * 40503 % 65521 % shards


def _score(shard: int, shards: int, model):
    def run(batches):
        table = model.value
        for batch in batches:
            for part in pieces(batch, "text"):
                grams, offsets = ngrams(part.column("text"))
                row = np.repeat(np.arange(len(part)), np.diff(offsets))
                if shards > 1:
                    own = _shard((grams >> np.uint64(8) & np.uint64(0xFFFF)).astype(np.int64), shards) == shard
                    grams, row = grams[own], row[own]
                total = np.zeros(len(part))
                for size in range(ORDER, 0, -1):
                    grams &= np.uint64((1 << 8 * size) - 1)
                    surprise = table.find(_key(np.uint64(size), np.uint64(0), grams))
                    new = np.isnan(surprise)
                    total += np.bincount(row[~new], weights=surprise[~new], minlength=len(part))
                    grams, row = grams[new], row[new]
                    added = np.nan_to_num(table.find(_key(np.uint64(size), np.uint64(1), grams >> np.uint64(8))))
                    total += np.bincount(row, weights=added, minlength=len(part))
                total += np.bincount(row, minlength=len(part)) * np.log(256)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_id"), pa.array(np.diff(offsets)), pa.array(total)], ["text_id", "size", "surprise"]
                )

    return run


def text_perplexity(docs: DataFrame, model: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``text_id, perplexity`` of every different ``text`` that is not empty; ``text_id`` is its ``xxhash64``."""
    spark = docs.sparkSession
    shards = max(1, -(-model.count() // shard_rows))
    texts = docs.where("text <> ''").select(F.xxhash64("text").alias("text_id"), F.col("text").cast("string"))
    sums = None
    for shard in range(shards):
        before = F.when(F.col("context"), F.col("gram")).otherwise(F.shiftright("gram", 8)).bitwiseAND(F.lit(0xFFFF))
        # Short n-grams, 66,000 at most, are part of every shard.
        part = model.where((F.col("size") <= 2) | (_shard(before, shards) == shard)).toArrow()
        keys = _key(*(part[c].to_numpy().astype(np.uint64) for c in ("size", "context", "gram")))
        table = spark.sparkContext.broadcast(Lookup(keys, part["surprise"].to_numpy()))
        scored = texts.mapInArrow(_score(shard, shards, table), "text_id long, size long, surprise double")
        # Copies of a text have equal sums.
        scored = tables.store(scored.groupBy("text_id").agg(F.max("size").alias("size"), F.max("surprise").alias("surprise")), "surprise")
        table.unpersist()
        sums = scored if sums is None else sums.unionByName(scored)
    return sums.groupBy("text_id").agg(F.exp(F.sum("surprise") / F.max("size")).alias("perplexity"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, highest: float = HIGHEST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Perplexity of every document, its language's limit, and whether it stays within that.

    ``docs`` has ``doc_id, text, lang``; ``trusted_ids`` has the ``doc_id`` of
    the trusted ones. A fifth of those set the limits and the others train the
    model, which knows its own training text too well. A limit is the
    ``highest`` quantile of trusted text in the language; a language without
    trusted text, or a NULL one, takes the limit of all trusted text. Returns
    ``doc_id, lang, perplexity, most, keep``. A NULL or
    empty text has no perplexity and is not kept; without any trusted text
    nothing can be judged and every other document is kept. Texts are read
    whole, however long.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct()
    for_limits = F.pmod(F.xxhash64("doc_id", F.lit("limits")), F.lit(5)) == 0
    # Trusted documents may be as many as all others, so their ids are never broadcast.
    counted = trusted_ids.where(~for_limits).hint("merge")
    model = learn_model(docs.select("doc_id", "text").join(counted, "doc_id", "left_semi"))
    rows = docs.select("doc_id", F.col("lang").cast("string"), F.xxhash64("text").alias("text_id"))
    scored = tables.store(rows.join(text_perplexity(docs, model, shard_rows), "text_id", "left").drop("text_id"), "perplexity")
    trusted = scored.join(trusted_ids.where(for_limits), "doc_id", "left_semi").where("perplexity is not null")
    limit = F.percentile_approx("perplexity", highest, 10_000).alias("limit")
    overall = trusted.agg(limit).first()[0]
    # One row for each language.
    by_language = F.broadcast(trusted.where("lang is not null").groupBy("lang").agg(limit))
    most = F.coalesce("limit", F.lit(float("inf") if overall is None else float(overall)))
    return scored.join(by_language, "lang", "left").select(
        "doc_id", "lang", "perplexity", most.alias("most"),
        F.coalesce(F.col("perplexity") <= most, F.lit(False)).alias("keep"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents; those labelled as good are the trusted text."""
    good = tables.read(spark, root, "labels").where("quality = 1")
    return judge_quality(tables.read(spark, root, "documents"), good)
