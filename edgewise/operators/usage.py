"""How data really moved and was used, from access history: spread, loads, unread refreshes, joint reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions import rules
from edgewise.functions.names import split_object_name
from edgewise.operators.edges import history_edge_filter, observed_key_columns
from edgewise.operators.graph import edge_ends, number_links, number_objects, object_names
from edgewise.session import broadcast_if_small, materialize

_OBJ = ("database", "schema", "name")


def data_spread(history: DataFrame, pattern: str = rules.FOCUS_PATTERN) -> DataFrame:
    """When data of each focus object (name like ``pattern``) could first have reached every other object.

    Each observed read-and-write moves data from the object read to the one
    written. Data travels on only by a later query than the one it came with.
    Returns the focus object, ``reached_*``, the object ``via_*`` that the
    first transfer came from, and ``reached_at``. Each round follows the
    transfers out of objects that the last round reached sooner than known.
    """
    moves = history.where(history_edge_filter(history)).select(*observed_key_columns(), F.col("query_start_time").alias("at"))
    objects = number_objects(edge_ends(moves))
    transfers = materialize(number_links(objects, moves, "at").where("src <> dst"))
    focus = objects.where(F.col("name").like(pattern)).select(F.col("id").alias("focus"))

    def earliest(steps: DataFrame) -> DataFrame:
        return steps.groupBy("focus", "node").agg(F.min(F.struct("at", "via")).alias("first")).select("focus", "node", "first.*")

    known = newest = materialize(earliest(
        transfers.join(broadcast_if_small(focus), F.col("src") == F.col("focus"))
        .select("focus", F.col("dst").alias("node"), "at", F.col("src").alias("via"))
    ))
    while not newest.isEmpty():
        here = newest.select("focus", F.col("node").alias("src"), F.col("at").alias("since"))
        onward = (
            transfers.join(broadcast_if_small(here), "src").where((F.col("at") > F.col("since")) & (F.col("dst") != F.col("focus")))
            .select("focus", F.col("dst").alias("node"), "at", F.col("src").alias("via"))
        )
        so_far = known.select("focus", "node", F.col("at").alias("so_far"))
        sooner = earliest(onward).join(so_far, ["focus", "node"], "left").where("so_far is null or at < so_far")
        newest = materialize(sooner.select("focus", "node", "at", "via"))
        known = materialize(earliest(known.unionByName(newest)))
    named = known
    for column, prefix in (("focus", ""), ("node", "reached_"), ("via", "via_")):
        named = named.join(object_names(objects, column, prefix), column)
    return named.select(*_OBJ, *[f"{p}{c}" for p in ("reached_", "via_") for c in _OBJ], F.col("at").alias("reached_at"))


def storage_load_history(stages: DataFrame, history: DataFrame) -> DataFrame:
    """Each object and storage URL that queries loaded it from: number of ``loads``, first and last time.

    The stage's id in the history tells which stage was read, so a stage that
    was dropped and created again under its old name counts with the URL that
    it had at the time. Writes from one stage to another are no loads.
    """
    ids = stages.select(F.col("stage_id").alias("id"), "stage_url").distinct()
    urls = ids.where("stage_url is not null").withColumnRenamed("id", "source_object_id")
    loads = (
        history.where("source_object_id is not null and modified_object_name is not null")
        .join(broadcast_if_small(urls), "source_object_id")
        .join(broadcast_if_small(ids.select(F.col("id").alias("modified_object_id"))), "modified_object_id", "left_anti")
    )
    parts = [c.alias(name) for c, name in zip(split_object_name("modified_object_name"), _OBJ)]
    return loads.select(*parts, "stage_url", "query_id", "query_start_time").groupBy(*_OBJ, "stage_url").agg(
        F.count_distinct("query_id").alias("loads"),
        F.min("query_start_time").alias("first_load"),
        F.max("query_start_time").alias("last_load"),
    )


def unread_refreshes(history: DataFrame) -> DataFrame:
    """Per object id, how many ``refreshes`` it had and how many were replaced before any query ``read`` them.

    A refresh is unread when no read lies after it and up to the next one; the
    latest may yet be read. Events are compared hour by hour and the hours'
    last refresh and read carried on, so an object that all queries read is
    spread over many tasks.
    """
    written = history.select(
        F.col("modified_object_id").alias("object_id"), F.col("query_start_time").alias("at"),
        F.lit(True).alias("refresh"), F.lit(False).alias("read"), F.col("modified_object_name").alias("name"),
    )
    read = history.where(~F.col("source_object_id").eqNullSafe(F.col("modified_object_id"))).select(
        F.col("source_object_id").alias("object_id"), F.col("query_start_time").alias("at"),
        F.lit(False).alias("refresh"), F.lit(True).alias("read"), F.lit(None).cast("string").alias("name"),
    )
    events = (
        written.unionByName(read).where("object_id is not null").groupBy("object_id", "at")
        .agg(F.bool_or("refresh").alias("refresh"), F.bool_or("read").alias("read"), F.max("name").alias("name"))
        .withColumn("hour", F.date_trunc("hour", "at"))
    )
    refreshed, was_read = F.when(F.col("refresh"), F.col("at")), F.when(F.col("read"), F.col("at"))
    in_order = Window.partitionBy("object_id", "hour").orderBy("at")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = events.select(
        "object_id", "hour", "refresh", "name",
        F.max(refreshed).over(before).alias("last_refresh"), F.max(was_read).over(in_order).alias("last_read"),
    ).where("refresh")
    earlier = Window.partitionBy("object_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("object_id", "hour").agg(F.max(refreshed).alias("refreshed"), F.max(was_read).alias("read_at"))
    hours = hours.select(
        "object_id", "hour", F.max("refreshed").over(earlier).alias("old_refresh"), F.max("read_at").over(earlier).alias("old_read")
    )
    previous, last_read = F.coalesce("last_refresh", "old_refresh"), F.coalesce("last_read", "old_read")
    unread = previous.isNotNull() & (last_read.isNull() | (last_read <= previous))
    return placed.join(hours, ["object_id", "hour"]).groupBy("object_id").agg(
        F.max("name").alias("name"), F.count(F.lit(1)).alias("refreshes"), F.count_if(unread).alias("unread")
    )


def objects_read_together(history: DataFrame, least: int = 5) -> DataFrame:
    """Sets of two or more objects, of any size, that at least ``least`` queries read together.

    Returns ``objects`` in code-point order and the number of such ``queries``.
    Pairs are counted first. Each round then widens the sets that enough
    queries share by one object, so a rare set is never followed further.
    """
    reads = history.where("source_object_name is not null").groupBy("query_id").agg(
        F.array_sort(F.collect_set("source_object_name")).alias("items")
    )
    # Queries that read the same objects are followed as one.
    alike = reads.where("size(items) >= 2").groupBy("items").agg(F.count(F.lit(1)).alias("queries"))
    alike = materialize(alike.withColumn("read", F.monotonically_increasing_id()))
    sets = alike.select("read", "queries", "items", F.posexplode("items").alias("at", "item")).select(
        "read", "queries", F.array("item").alias("start"),
        F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("last"),
    )
    found = []
    while not found or not found[-1].isEmpty():
        counts = sets.groupBy("start", "last").agg(F.sum("queries").alias("queries"))
        found.append(materialize(counts.where(F.col("queries") >= least)))
        held = materialize(sets.join(found[-1], ["start", "last"], "left_semi"))
        sets = held.join(held.select("read", "start", F.col("last").alias("next")), ["read", "start"]).where("last < next").select(
            "read", "queries", F.concat("start", F.array("last")).alias("start"), F.col("next").alias("last")
        )
    return reduce(DataFrame.unionByName, found).select(F.concat("start", F.array("last")).alias("objects"), "queries")
