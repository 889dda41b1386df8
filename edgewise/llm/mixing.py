"""Mixing sources to target weights that change over the course of training.

Each source has a schedule, its weight in equally long phases of training. The
schedule's mean sets how many words the source gives in all; no source gives
more than a set number of times its own words, and what it cannot give goes to
the others by weight. Integrated, the schedule says which share of its words a
source has given at any time. Inverted, that tells when each of its words is
due: documents stand in random order within their source, and the words before
a document set its position in training. Sorting by position mixes the sources.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.llm import tables

SHARE = 1.5
MOST_PASSES = 2
BLOCK_ROWS = 4_096
#: Weight in the first, second and last third of training; the means are 5, 2 and 1.
SCHEDULES = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))

_SIZE = r"regexp_count(text, '[^\\x20\\x09-\\x0D]++')"


def source_targets(sources: DataFrame, share: float = SHARE, most_passes: float = MOST_PASSES) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with each source's ``target`` number of words.

    The targets add up to ``share`` of all words, by weight, as far as the
    limit of ``most_passes`` times a source's size allows.
    """
    limit = F.col("source_size") * most_passes
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * F.lit(level) >= limit
        given, weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        # Sources only ever fill up, so the level rises until no more do.
        before, level = level, max(level, (wanted - given) / weight) if weight else level
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit.cast("double")))


def mix_documents(docs: DataFrame, schedules: DataFrame, share: float = SHARE, most_passes: int = MOST_PASSES) -> DataFrame:
    """What the mix takes of each document, and when.

    ``docs`` has ``doc_id, text, source``; ``schedules`` has one row per
    ``source`` with ``schedule``, an array of weights. A source without one
    gives nothing; NULL is a source like any other. Returns ``doc_id, source,
    size, source_size, target, taken, visits``: sizes are words, ``taken``
    counts those that the mix takes, and each visit has a ``position`` from 0
    to 1 and the ``words`` taken from the document's beginning. Only the last
    document that a source gives is cut. NULL and empty texts have no words
    and no visits. Repeated rows are documents of their own. Reruns agree.
    """
    # NULL becomes a key of its own, so that plain joins and windows serve all sources.
    origin = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("origin")
    blocks = F.lit(max(1, math.ceil(docs.count() / BLOCK_ROWS)))
    draw = F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary")))
    sized = tables.store(
        docs.select("doc_id", "source", origin, F.expr(f"coalesce({_SIZE}, 0)").cast("long").alias("size"), draw.alias("draw")),
        "document-sizes",
    ).withColumn("block", F.pmod("draw", blocks))

    plans = schedules.select(origin, "schedule", F.expr("aggregate(schedule, 0D, (a, w) -> a + w)").alias("whole"))
    sources = sized.groupBy("origin").agg(F.sum("size").alias("source_size")).join(plans, "origin", "left")
    weight = F.coalesce(F.col("whole") / F.size("schedule"), F.lit(0.0))
    done = "transform(sequence(0, size(schedule)), i -> aggregate(slice(schedule, 1, i), 0D, (a, w) -> a + w) / whole)"
    sources = tables.store(sources.select("origin", "source_size", weight.alias("weight"), F.expr(done).alias("done")), "sources")
    targets = source_targets(sources, share, most_passes)

    # A large source is added up in many blocks at once.
    sums = sized.groupBy("origin", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("origin").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("origin", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_block"))
    within = Window.partitionBy("origin", "block").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(sums, ["origin", "block"]).join(targets, "origin")
        .withColumn("wanted", F.round("target").cast("long"))
    )
    visits = (
        f"filter(transform(sequence(0, {math.ceil(most_passes) - 1}), pass -> named_struct("
        "'begin', pass * source_size + before_block + before,"
        "'words', least(size, wanted - (pass * source_size + before_block + before)))), v -> v.words > 0)"
    )
    # The phase in which a share of the source's words is reached, and how far into it.
    phase = "size(filter(done, d -> d <= v.begin / wanted))"
    position = (
        f"({phase} - 1 + (v.begin / wanted - element_at(done, {phase}))"
        f" / (element_at(done, {phase} + 1) - element_at(done, {phase}))) / (size(done) - 1)"
    )
    return placed.withColumn("visits", F.expr(visits)).select(
        "doc_id", "source", "size", "source_size", "target",
        F.expr("aggregate(visits, 0L, (a, v) -> a + v.words)").alias("taken"),
        F.expr(f"transform(visits, v -> named_struct('position', {position}, 'words', v.words))").alias("visits"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each visit of :func:`mix_documents`, sorted by its position in training."""
    return mixed.select("*", F.explode("visits").alias("visit")).select(
        "visit.position", "doc_id", "source", "visit.words"
    ).orderBy("position", "doc_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in the order in which training first meets them, those it never meets last.

    Sources take the schedules in turn, by name.
    """
    docs = tables.read(spark, root, "documents")
    # One row for each source.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.array(*[F.lit(w) for w in schedule]) for schedule in SCHEDULES])
    schedules = docs.select("source").distinct().select("source", F.get(weights, turn % len(SCHEDULES)).alias("schedule"))
    first = F.get("visits", F.lit(0))["position"]
    mixed = mix_documents(docs, schedules).select("doc_id", "size", "source_size", "target", "taken", first.alias("position"))
    return mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")
