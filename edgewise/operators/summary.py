"""One-hop summaries of the lineage view: by branch and domain, by database pair, fan-out and fan-in.

Distinct endpoints are counted as structs, so a NULL database or schema is a
value of its own rather than a reason to skip the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.edges import declared_rows, observed_rows
from edgewise.schemas import EDGE_COLUMNS

_SRC4 = ("referenced_database", "referenced_schema", "referenced_object_name", "referenced_object_domain")
_DST4 = ("referencing_database", "referencing_schema", "referencing_object_name", "referencing_object_domain")
_OUT4 = ("database", "schema", "name", "domain")


def lineage_summary(dependencies: DataFrame, stages: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct lineage edges per (branch, source domain, target domain).

    A row present in both branches counts as declared. Both branches are tagged
    and deduplicated in one aggregation that keeps the smaller tag.
    """
    tagged = declared_rows(dependencies, stages).withColumn("branch", F.lit("declared")).unionByName(
        observed_rows(history).withColumn("branch", F.lit("observed"))
    )
    rows = tagged.groupBy(*EDGE_COLUMNS).agg(F.min("branch").alias("branch"))
    return rows.groupBy("branch", "referenced_object_domain", "referencing_object_domain").agg(
        F.count(F.lit(1)).alias("edges")
    )


def database_flow_matrix(edges: DataFrame) -> DataFrame:
    """Edges, distinct sources and distinct targets per (source database, target database)."""
    return edges.groupBy(
        F.col("referenced_database").alias("source_database"), F.col("referencing_database").alias("target_database")
    ).agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_distinct(F.struct(*_SRC4)).alias("sources"),
        F.count_distinct(F.struct(*_DST4)).alias("targets"),
    )


def downstream_fanout(edges: DataFrame) -> DataFrame:
    """Per source endpoint: distinct targets it feeds directly, and its edges."""
    return edges.groupBy(*[F.col(c).alias(o) for c, o in zip(_SRC4, _OUT4)]).agg(
        F.count_distinct(F.struct(*_DST4)).alias("targets"), F.count(F.lit(1)).alias("edges")
    )


def upstream_fanin(edges: DataFrame) -> DataFrame:
    """Per target endpoint: distinct sources feeding it directly, and its edges."""
    return edges.groupBy(*[F.col(c).alias(o) for c, o in zip(_DST4, _OUT4)]).agg(
        F.count_distinct(F.struct(*_SRC4)).alias("sources"), F.count(F.lit(1)).alias("edges")
    )


def domain_conflicts(edges: DataFrame) -> DataFrame:
    """Objects (database, schema, name) that edges describe with two or more distinct domains."""
    ends = edges.select(*[F.col(c).alias(o) for c, o in zip(_SRC4, _OUT4)]).unionByName(
        edges.select(*[F.col(c).alias(o) for c, o in zip(_DST4, _OUT4)])
    )
    return (
        ends.groupBy("database", "schema", "name")
        .agg(F.array_sort(F.collect_set("domain")).alias("domains"))
        .select("database", "schema", "name", "domains", F.size("domains").cast("int").alias("domain_count"))
        .where(F.col("domain_count") >= 2)
    )
