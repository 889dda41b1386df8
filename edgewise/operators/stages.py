"""Operators that check declared stage loads against the stage inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import rules
from edgewise.operators.edges import DEPENDENCY_COLUMNS, declared_columns, declared_edges, in_scope, scoped_stages
from edgewise.operators.naming import with_endpoint_names
from edgewise.operators.reconcile import catalog_keys, process_prefix
from edgewise.schemas import EDGE_COLUMNS


def stage_ingestion_map(dependencies: DataFrame, stages: DataFrame) -> DataFrame:
    """Each storage URL with the stage and table it loads through a declared stage edge."""
    return (
        declared_edges(dependencies, stages)
        .where(F.col("stage_url").isNotNull())
        .select(
            "stage_url",
            F.col("referenced_database").alias("stage_database"),
            F.col("referenced_schema").alias("stage_schema"),
            F.col("referenced_object_name").alias("stage_name"),
            F.col("referencing_database").alias("target_database"),
            F.col("referencing_schema").alias("target_schema"),
            F.col("referencing_object_name").alias("target_name"),
        )
        .distinct()
    )


def dropped_stage_edges(
    dependencies: DataFrame, stages: DataFrame, databases: Sequence[str] = rules.PRODUCTION_DATABASES
) -> DataFrame:
    """Declared stage-load edges whose URL comes only from stages that have since been dropped.

    Stages are first reduced to one row per (name, URL) with whether any is
    still live and when the last one was dropped, so the join is on keys.
    """
    by_url = (
        stages.where(F.trim("stage_catalog").isin(*databases))
        .groupBy("stage_name", "stage_url")
        .agg(F.count_if(F.col("deleted").isNull()).alias("live"), F.max("deleted").alias("dropped_at"))
    )
    edges = declared_edges(dependencies, stages, databases).where(F.col("stage_url").isNotNull())
    joined = edges.join(
        by_url,
        (edges["referencing_object_name"] == by_url["stage_name"]) & (edges["stage_url"] == by_url["stage_url"]),
        "inner",
    )
    return joined.where(F.col("live") == 0).select(*[edges[c] for c in EDGE_COLUMNS], "dropped_at")


def unresolved_stage_references(dependencies: DataFrame, stages: DataFrame) -> DataFrame:
    """Stages that declared dependencies name but the inventory lacks (``missing``) or holds only dropped (``dropped``)."""
    def side(prefix: str) -> DataFrame:
        return dependencies.where(F.col(f"{prefix}_object_domain") == "STAGE").select(
            F.col(f"{prefix}_database").alias("database"),
            F.col(f"{prefix}_schema").alias("schema"),
            F.col(f"{prefix}_object_name").alias("name"),
        )

    named = (
        side("referenced").unionByName(side("referencing"))
        .groupBy("database", "schema", "name")
        .agg(F.count(F.lit(1)).alias("dependencies"))
    )
    inventory = stages.groupBy(
        F.col("stage_catalog").alias("database"), F.col("stage_schema").alias("schema"), F.col("stage_name").alias("name")
    ).agg(F.count(F.lit(1)).alias("known"), F.count_if(F.col("deleted").isNull()).alias("live"))
    joined = named.join(inventory, ["database", "schema", "name"], "left")
    return joined.where(F.coalesce(F.col("live"), F.lit(0)) == 0).select(
        "database",
        "schema",
        "name",
        F.when(F.col("known").isNull(), "missing").otherwise("dropped").alias("status"),
        "dependencies",
    )


def stage_url_conflicts(
    stages: DataFrame, databases: Sequence[str] = rules.PRODUCTION_DATABASES
) -> DataFrame:
    """In-scope stage names that point at more than one storage URL.

    Declared lineage matches stages by name only, so a table loaded through
    such a name gains one stage-load edge per URL; this lists the names, their
    distinct URLs sorted with NULL (internal stages) last, and how many of
    their stages are still live.
    """
    scoped = stages.where(F.trim("stage_catalog").isin(*databases))
    grouped = scoped.groupBy("stage_name").agg(
        F.array_sort(F.collect_set("stage_url")).alias("named_urls"),
        F.max(F.col("stage_url").isNull()).alias("has_internal"),
        F.count(F.lit(1)).alias("stages"),
        F.count_if(F.col("deleted").isNull()).alias("live_stages"),
    )
    urls = F.when(
        F.col("has_internal"), F.concat("named_urls", F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("named_urls"))
    return (
        grouped.select("stage_name", urls.alias("urls"), "stages", "live_stages")
        .select("stage_name", "urls", F.size("urls").cast("int").alias("url_count"), "stages", "live_stages")
        .where(F.col("url_count") >= 2)
    )


def integration_stage_coverage(
    dependencies: DataFrame,
    stages: DataFrame,
    catalog: DataFrame,
    host: str = rules.WAREHOUSE_HOST,
    databases: Sequence[str] = rules.PRODUCTION_DATABASES,
    exclude_pattern: str = rules.INTEGRATION_EXCLUDE_PATTERN,
) -> DataFrame:
    """Per storage integration and the stage it feeds: the stage loads it yields and whether each is published.

    An in-scope integration dependency names the stage it feeds. Every in-scope
    stage of that name (names like ``exclude_pattern`` aside) turns it into a
    stage-load edge from the stage, at the stage's location, to the table, with
    the stage's URL, exactly as the declared branch builds it. ``published``
    says whether the catalog already holds that edge's process. A dependency
    that no stage matches yields no stage load and gets one row with
    ``loads_stage`` false.

    The stage match is an equi-join on the name, and the catalog lookup a join
    on distinct process keys, so no side is multiplied by another.
    """
    deps = dependencies.where(
        in_scope("referencing_database", databases) & (F.col("referenced_object_domain") == "INTEGRATION")
    ).select(*DEPENDENCY_COLUMNS)
    named_stages = scoped_stages(stages, databases).where(~F.col("stage_name").like(exclude_pattern)).distinct()
    m = deps.join(named_stages, F.col("referencing_object_name") == F.col("stage_name"), "left")
    edges = m.select(
        F.col("referenced_object_name").alias("integration_name"),
        F.col("referencing_database").alias("stage_database"),
        F.col("referencing_schema").alias("stage_schema"),
        F.col("referencing_object_name").alias("fed_stage_name"),
        F.col("stage_name").isNotNull().alias("loads_stage"),
        *declared_columns(
            m,
            m["stage_name"],
            m["stage_url"],
            F.coalesce(m["referenced_database"], m["stage_catalog"]),
            F.coalesce(m["referenced_schema"], m["stage_schema"]),
        ),
    )
    named = with_endpoint_names(edges, host)
    loads = F.col("loads_stage")
    rows = named.select(
        "integration_name",
        "stage_database",
        "stage_schema",
        F.col("fed_stage_name").alias("stage_name"),
        "loads_stage",
        F.when(loads, F.col("referenced_database")).alias("source_database"),
        F.when(loads, F.col("referenced_schema")).alias("source_schema"),
        "stage_url",
        F.when(loads, F.col("process_type")).alias("process_type"),
        F.when(loads, F.col("process_qualified_name")).alias("process_qualified_name"),
    ).distinct()
    published = (
        catalog_keys(catalog, process_prefix(host))
        .distinct()
        .select(
            F.col("type_name").alias("process_type"),
            F.col("qualified_name").alias("process_qualified_name"),
            F.lit(True).alias("published"),
        )
    )
    return rows.join(published, ["process_type", "process_qualified_name"], "left").select(
        "integration_name",
        "stage_database",
        "stage_schema",
        "stage_name",
        "loads_stage",
        "source_database",
        "source_schema",
        "stage_url",
        "process_type",
        "process_qualified_name",
        F.coalesce(F.col("published"), F.lit(False)).alias("published"),
    )
