"""Sharding by rendezvous hashing of stable record keys over weighted shards.

Every shard draws a number for a record from a hash of the record's key and
the shard's own number, scaled by the shard's weight; the largest draw wins.
A new shard only takes the records for which it now draws the largest, so no
record moves between the older shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.llm import tables

SHARDS = 8
SLOT_BLOCKS = 256


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, counted from 0, that a key belongs to; a shard's share of all keys follows its weight.

    A NULL key is a key like any other. A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits.cast("double") + 0.5) / float(1 << 53)
            draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Each document's shard, its slot there, and its shard under the ``grown`` weights.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, size, text_crc32,
    shard, slot, grown_shard``; ``size`` is the text's UTF-8 bytes plus 1 and a
    NULL text counts as empty. Slots run from 0 without gaps in each shard.
    Rows with equal or NULL ids share a shard, each in a slot of its own.

    A shard's rows are numbered in many blocks at once: the blocks' row counts,
    a few per shard, give each block its first slot.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit("slot"), "text_crc32"), F.lit(SLOT_BLOCKS)).cast("int")
    rows = docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    ).withColumn("block", block)
    counts = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # At most SLOT_BLOCKS rows for each shard.
    first = counts.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(first), ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight equal shards, and where each would go with a ninth."""
    out = shard_documents(tables.read(spark, root, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
