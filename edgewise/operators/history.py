"""Operators over query access history: name hygiene, usage and edge weights.

Access history is the large table. Every operator here is one scan with the
filters and projections pushed to Parquet, followed by aggregations whose
partial stage combines rows map-side before the shuffle; a hot object (read by
a large share of all queries) is collapsed there instead of landing whole on
one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions import names as N
from edgewise.functions import rules
from edgewise.operators.edges import history_edge_filter, observed_key_columns
from edgewise.schemas import EDGE_KEY
from edgewise.session import broadcast_if_small


def _named(history: DataFrame) -> DataFrame:
    """Every non-NULL object name of each row, from either column."""
    return history.select(F.explode(F.array("source_object_name", "modified_object_name")).alias("object_name")).where(
        F.col("object_name").isNotNull()
    )


def object_name_parts(history: DataFrame) -> DataFrame:
    """Each distinct name split into database, schema and name, with its piece count."""
    names = _named(history).distinct()
    return names.select(
        "object_name",
        N.name_piece("object_name", 1).alias("database"),
        N.name_piece("object_name", 2).alias("schema"),
        N.name_piece("object_name", 3).alias("name"),
        N.piece_count("object_name").alias("part_count"),
    )


def history_filter_report(history: DataFrame, noise_patterns=rules.HISTORY_NOISE_PATTERNS) -> DataFrame:
    """Rows and distinct name pairs per rule that removes them from observed lineage, or ``kept``."""
    src, dst = F.col("source_object_name"), F.col("modified_object_name")

    def noisy(c: Column) -> Column:
        out = F.lit(False)
        for p in noise_patterns:
            out = out | c.like(p)
        return out

    rule = (
        F.when(src.isNull(), "null_source")
        .when(~src.like(rules.HISTORY_SCOPE_PATTERN), "out_of_scope")
        .when(dst.isNull(), "null_target")
        .when(src == dst, "self_loop")
        .when(noisy(src), "noise_source")
        .when(noisy(dst), "noise_target")
        .otherwise("kept")
    )
    return (
        history.select(rule.alias("rule"), F.struct(src, dst).alias("pair"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("pair").alias("pairs"))
    )


def malformed_history_names(history: DataFrame) -> DataFrame:
    """Names that are not clean three-part names, with the rows that hold them.

    Malformed means other than three pieces, an empty piece, or white space at
    either end; lower case is fine. A row naming it on both sides counts once.
    """
    per_row = history.select(
        F.explode(F.array_distinct(F.array("source_object_name", "modified_object_name"))).alias("object_name")
    ).where(F.col("object_name").isNotNull())
    parts = N.piece_count("object_name")
    empty_piece = (
        (N.name_piece("object_name", 1) == "")
        | (N.name_piece("object_name", 2) == "")
        | (N.name_piece("object_name", 3) == "")
        | F.col("object_name").startswith(".")
        | F.col("object_name").endswith(".")
        | F.col("object_name").contains("..")
    )
    blank_edge = F.col("object_name").rlike(r"^\s|\s$")
    return (
        per_row.where((parts != 3) | empty_piece | blank_edge)
        .groupBy("object_name")
        .agg(F.first(parts).alias("part_count"), F.count(F.lit(1)).alias("rows"))
    )


def object_last_access(history: DataFrame) -> DataFrame:
    """Per object name: reads, writes, and the latest read and write times."""
    ts = F.col("query_start_time")
    roles = history.select(
        F.explode(
            F.array(
                F.struct(F.col("source_object_name").alias("object_name"), F.lit(True).alias("is_read"), ts.alias("ts")),
                F.struct(F.col("modified_object_name").alias("object_name"), F.lit(False).alias("is_read"), ts.alias("ts")),
            )
        ).alias("a")
    ).select("a.*").where(F.col("object_name").isNotNull())
    return roles.groupBy("object_name").agg(
        F.count_if("is_read").alias("reads"),
        F.count_if(~F.col("is_read")).alias("writes"),
        F.max(F.when(F.col("is_read"), F.col("ts"))).alias("last_read"),
        F.max(F.when(~F.col("is_read"), F.col("ts"))).alias("last_write"),
    )


def writer_activity(history: DataFrame) -> DataFrame:
    """Who writes each object: volume, distinct queries and writers, the main writer and the time range.

    The main writer is the user with most distinct queries writing it, ties to
    the smallest user name; it comes from a per-(object, user) aggregate, so no
    group ever holds an object's rows.
    """
    writes = history.where(F.col("modified_object_name").isNotNull()).select(
        F.col("modified_object_name").alias("object_name"), "user_name", "query_id", "query_start_time"
    )
    totals = writes.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("query_id").alias("write_queries"),
        F.count_distinct("user_name").alias("writers"),
        F.min("query_start_time").alias("first_write"),
        F.max("query_start_time").alias("last_write"),
    )
    per_user = writes.groupBy("object_name", "user_name").agg(F.count_distinct("query_id").alias("q"))
    top = per_user.groupBy("object_name").agg(
        F.min(F.struct((-F.col("q")).alias("neg_q"), F.col("user_name"))).getField("user_name").alias("top_writer")
    )
    return totals.join(top, "object_name", "left").select(
        "object_name", "writes", "write_queries", "writers", "top_writer", "first_write", "last_write"
    )


def edge_access_rows(history: DataFrame) -> DataFrame:
    """Access rows that yield an observed edge, with the edge's six name columns."""
    return history.where(history_edge_filter(history)).select(
        *observed_key_columns(), "query_id", "user_name", "query_start_time"
    )


def edge_access_counts(history: DataFrame) -> DataFrame:
    """Each observed edge weighted by access rows, distinct queries and users, first and last seen."""
    return edge_access_rows(history).groupBy(*EDGE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("query_id").alias("queries"),
        F.count_distinct("user_name").alias("users"),
        F.min("query_start_time").alias("first_seen"),
        F.max("query_start_time").alias("last_seen"),
    )


def edges_by_user(history: DataFrame) -> DataFrame:
    """Observed edges per user: rows, distinct queries and the last time that user's queries yielded it."""
    return (
        edge_access_rows(history)
        .groupBy("user_name", *EDGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("query_id").alias("queries"),
            F.max("query_start_time").alias("last_seen"),
        )
    )


# ---------------------------------------------------------------- sketches

# A sketch has up to 2**14 registers, which keeps estimates within about 1%. It
# starts as a short list, so the many objects with few values stay small and exact.
SKETCH_BITS = 14


def _estimate_distinct(column: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)), F.lit(0)).cast("double")


def approx_fanout(history: DataFrame) -> DataFrame:
    """Per object read: estimated distinct objects its queries write (0 when none)."""
    return (
        history.where(F.col("source_object_name").isNotNull())
        .groupBy(F.col("source_object_name").alias("object_name"))
        .agg(_estimate_distinct("modified_object_name").alias("approx_targets"))
    )


def approx_object_readers(history: DataFrame) -> DataFrame:
    """Per object read: estimated distinct users and queries reading it."""
    return (
        history.where(F.col("source_object_name").isNotNull())
        .groupBy(F.col("source_object_name").alias("object_name"))
        .agg(
            _estimate_distinct("user_name").alias("approx_users"),
            _estimate_distinct("query_id").alias("approx_queries"),
        )
    )


def approx_edges_per_database(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source database: estimated number of distinct observed edges leaving it.

    The sketch counts distinct edges straight from the access rows, so the
    edges themselves are never deduplicated by a shuffle.
    """
    rows = history.where(history_edge_filter(history)).select(
        N.name_piece("source_object_name", 1).alias("database"),
        F.struct(
            N.name_piece("source_object_name", 2),
            N.name_piece("source_object_name", 3),
            N.name_piece("modified_object_name", 1),
            N.name_piece("modified_object_name", 2),
            N.name_piece("modified_object_name", 3),
        ).alias("edge"),
    )
    return rows.groupBy("database").agg(
        F.approx_count_distinct(F.to_json("edge"), rsd).cast("double").alias("approx_edges")
    )


def approx_top_sources(history: DataFrame, limit: int = 100, min_share: float = 0.01) -> DataFrame:
    """The most-read objects: every name holding at least ``min_share`` of all rows, at most ``limit``.

    Counts per name come from a map-side-combined aggregation, so they are
    exact. The total is a row count, which Parquet answers from file footers.
    """
    total = history.count()
    counts = (
        history.where(F.col("source_object_name").isNotNull())
        .groupBy(F.col("source_object_name").alias("object_name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.where(F.col("n") >= F.lit(total * min_share))
        .orderBy(F.col("n").desc(), F.col("object_name"))
        .limit(limit)
        .select("object_name", F.col("n").cast("double").alias("est_rows"))
    )


def hourly_write_volume(history: DataFrame) -> DataFrame:
    """Writes per UTC hour and target database, with distinct queries."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("query_start_time") / 3600) * 3600)
    return (
        history.where(F.col("modified_object_name").isNotNull())
        .groupBy(hour.alias("hour"), N.name_piece("modified_object_name", 1).alias("database"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("query_id").alias("queries"))
    )


def outdated_objects(history: DataFrame) -> DataFrame:
    """Objects not written again since an object that feeds them directly was last written.

    Last writes come from every row, lineage noise included; the sources of an
    object are those of its observed edges. Both are reduced to one row per
    object or edge before they meet.
    """
    parts = ("database", "schema", "name")
    written = history.where(F.col("modified_object_name").isNotNull())
    pieces = [N.name_piece("modified_object_name", i + 1).alias(p) for i, p in enumerate(parts)]
    last = written.groupBy(*pieces).agg(F.max("query_start_time").alias("last_write"))
    links = history.where(history_edge_filter(history)).select(*observed_key_columns()).distinct()

    def written_last(prefix: str, when: str) -> DataFrame:
        names = (f"{prefix}_database", f"{prefix}_schema", f"{prefix}_object_name")
        return last.select(*[F.col(p).alias(f"w_{n}") for p, n in zip(parts, names)], F.col("last_write").alias(when))

    def same(prefix: str):
        names = (f"{prefix}_database", f"{prefix}_schema", f"{prefix}_object_name")
        return [F.col(n).eqNullSafe(F.col(f"w_{n}")) for n in names]

    return (
        links.join(written_last("referencing", "last_write"), same("referencing"))
        .join(written_last("referenced", "source_write"), same("referenced"))
        .where("source_write > last_write")
        .groupBy(*[F.col(f"referencing_{n}").alias(p) for n, p in zip(("database", "schema", "object_name"), parts)])
        .agg(
            F.max("last_write").alias("last_write"), F.count(F.lit(1)).alias("newer_sources"),
            F.max("source_write").alias("newest_source_write"),
        )
    )


# ---------------------------------------------------------------- raw logs and arrival times


def flatten_access_log(logs: DataFrame) -> DataFrame:
    """One row per object read and object written of each query: the layout of ``access_history``.

    ``logs`` has ``query_id``, ``query_start_time``, ``user_name`` and the lists
    ``objects_read`` and ``objects_written`` of ``(id, name, domain)``. If one list
    is empty or NULL, its columns are NULL; if both are, the query gives no row.
    Repeated deliveries of a query add nothing.
    """
    def columns(item: str, prefix: str) -> list[Column]:
        return [F.col(f"{item}.{part}").alias(f"{prefix}_object_{part}") for part in ("id", "name", "domain")]

    touched = F.coalesce(F.array_size("objects_read"), F.lit(0)) + F.coalesce(F.array_size("objects_written"), F.lit(0)) > 0
    query = ["query_id", "query_start_time", "user_name"]
    return (
        logs.where(touched)
        .select(*query, "objects_written", F.explode_outer("objects_read").alias("r"))
        .select(*query, "r", F.explode_outer("objects_written").alias("w"))
        .select(*query, *columns("r", "source"), *columns("w", "modified"))
        .distinct()
    )


def with_arrival(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """History rows with ``arrived_at``, the first delivery of their query; rows never delivered are left out."""
    first = arrivals.groupBy("query_id").agg(F.min("arrived_at").alias("arrived_at"))
    return history.join(first, "query_id").select(
        "query_id", "query_start_time", "user_name", "source_object_name", "modified_object_name", "arrived_at"
    )


def late_rows(arrived: DataFrame, allowed_seconds: int = 3600) -> DataFrame:
    """Rows that started more than ``allowed_seconds`` before the newest query that arrived strictly earlier.

    ``arrived`` comes from :func:`with_arrival`. Its newest start is kept per
    delivery time, then carried forward within each day of deliveries and from
    day to day, so no task ever sorts more than one day's delivery times, or
    one row per day.
    """
    day = F.to_date("arrived_at").alias("day")
    peaks = arrived.groupBy(day, "arrived_at").agg(F.max("query_start_time").alias("newest"))
    before = (Window.unboundedPreceding, -1)
    days = peaks.groupBy("day").agg(F.max("newest").alias("newest")).select(
        "day", F.max("newest").over(Window.orderBy("day").rowsBetween(*before)).alias("earlier_days")
    )
    same_day = F.max("newest").over(Window.partitionBy("day").orderBy("arrived_at").rowsBetween(*before))
    seen = (
        peaks.select("day", "arrived_at", same_day.alias("same_day"))
        .join(days, "day")
        .select("arrived_at", F.greatest("same_day", "earlier_days").alias("newest_seen"))
    )
    behind = (F.unix_micros("newest_seen") - F.unix_micros("query_start_time")) / F.lit(1e6)
    return (
        arrived.join(broadcast_if_small(seen), "arrived_at")
        .select(*[c for c in arrived.columns if c != "arrived_at"], "newest_seen", behind.alias("behind_seconds"))
        .where(F.col("behind_seconds") > allowed_seconds)
    )


def late_access_rows(history: DataFrame, arrivals: DataFrame, allowed_seconds: int = 3600) -> DataFrame:
    """Access rows that came later than allowed, exact repeats kept."""
    return late_rows(with_arrival(history, arrivals), allowed_seconds)
