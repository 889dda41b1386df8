"""Reconciling lineage with a catalog snapshot.

An endpoint exists when the catalog holds an entity with the same type name and
qualified name (exact, case-sensitive); a process exists likewise. Lookups are
joins against the snapshot, filtered first to the warehouse's own names with
prefix predicates that Parquet pushes into the scan.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions import names as N
from edgewise.functions import rules
from edgewise.operators.naming import endpoint_names, with_endpoint_names
from edgewise.schemas import EDGE_COLUMNS

PROCESS_TYPES = (rules.PLAIN_PROCESS, rules.STAGE_LOAD_PROCESS)


def object_prefix(host: str) -> str:
    return f"snowflake://{host}/"


def process_prefix(host: str) -> str:
    return f"snowflake_query_from_snowflake://{host}/"


def catalog_keys(catalog: DataFrame, prefix: str | None = None) -> DataFrame:
    """(type_name, qualified_name) of catalog entities, optionally those whose name starts with ``prefix``.

    Meant for semi- and anti-joins, which need no deduplication of the keys.
    """
    keyed = catalog if prefix is None else catalog.where(F.col("qualified_name").startswith(prefix))
    return keyed.select("type_name", "qualified_name")


def keyed_guids(catalog: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per catalog key with its guid (the smallest, should a key ever carry two)."""
    keyed = catalog if prefix is None else catalog.where(F.col("qualified_name").startswith(prefix))
    return keyed.groupBy("type_name", "qualified_name").agg(F.min("guid").alias("guid"))


ENDPOINT_COLUMNS = (
    "referenced_database", "referenced_schema", "referenced_object_name", "referenced_object_domain",
    "referencing_database", "referencing_schema", "referencing_object_name", "referencing_object_domain",
)


def _look_up(edges: DataFrame, entities: DataFrame, kind: Column, name: Column, found: str) -> DataFrame:
    """Edges with ``found``, a struct of the catalog guid of the entity they name; NULL if there is none.

    The long name is worked out where rows are compared and never becomes a
    column, so only the edges' short columns are moved. The hash, compared
    first, keeps sorting from working out names again and again.
    """
    keys = entities.select(F.struct("guid").alias(found), F.col("type_name").alias("_kind"), F.col("qualified_name").alias("_name"))
    same = [F.xxhash64(kind, name) == F.xxhash64("_kind", "_name"), kind == F.col("_kind"), name == F.col("_name")]
    return edges.join(keys, same, "left").drop("_kind", "_name")


def with_catalog_ends(
    edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST, guids: bool = True
) -> DataFrame:
    """Edges with the ``source`` and ``target`` that the catalog holds for them, each NULL or a struct of its guid.

    Without ``guids`` the structs only tell that the catalog holds an entity: their guid is NULL and takes no room.
    """
    objects = keyed_guids(catalog, object_prefix(host))
    if not guids:
        objects = objects.withColumn("guid", F.lit(None).cast("string"))
    for found, columns in (("source", ENDPOINT_COLUMNS[:4]), ("target", ENDPOINT_COLUMNS[4:])):
        edges = _look_up(edges, objects, N.type_name(columns[3]), N.qualified_name(*columns, host), found)
    return edges


def _process_key(host: str) -> tuple[Column, Column]:
    source, target = (N.qualified_name(*columns, host) for columns in (ENDPOINT_COLUMNS[:4], ENDPOINT_COLUMNS[4:]))
    return N.process_type(ENDPOINT_COLUMNS[3], ENDPOINT_COLUMNS[7]), N.process_qualified_name(source, target)


def with_catalog_state(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """The rows of :func:`with_catalog_ends` with the ``process`` that the catalog holds for each edge, in the same form."""
    processes = keyed_guids(catalog, process_prefix(host))
    return _look_up(with_catalog_ends(edges, catalog, host), processes, *_process_key(host), "process")


def _status() -> Column:
    """The first outcome that holds for a row of :func:`with_catalog_state`."""
    return (
        F.when(F.col("source").isNull(), "missing_source")
        .when(F.col("target").isNull(), "missing_target")
        .when(F.col("process").isNotNull(), "exists")
        .otherwise("new")
        .alias("status")
    )


def _linked(found: DataFrame, host: str) -> DataFrame:
    """One row per process of the edges whose two ends the catalog holds, with the ends' names and guids and the number of ``edges``.

    Grouping on the process key removes the edges that differ only in URL or
    dependency type; the representative is the smallest, so reruns agree. The
    long key is worked out on both sides of the shuffle and not moved by it.
    """
    first = ["referenced_object_name", "referencing_object_name"]
    edge = F.struct(*first, *[c for c in ENDPOINT_COLUMNS if c not in first], "source", "target")
    kind, name = _process_key(host)
    one = (
        found.where("source is not null and target is not null")
        .repartition(kind, name)
        .groupBy(kind.alias("kind"), name.alias("key"))
        .agg(F.min(edge).alias("edge"), F.count(F.lit(1)).alias("edges"))
        .select("kind", "key", "edge.*", "edges")
    )
    return with_endpoint_names(one, host).select(
        F.col("kind").alias("process_type"), F.col("key").alias("process_qualified_name"), "process_name",
        "src_type_name", "src_qualified_name", F.col("referenced_object_name").alias("src_name"),
        "dst_type_name", "dst_qualified_name", F.col("referencing_object_name").alias("dst_name"),
        F.col("source.guid").alias("src_guid"), F.col("target.guid").alias("dst_guid"), "edges",
    )


def linked_processes(
    edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST, guids: bool = True
) -> DataFrame:
    """Processes whose source and target both exist in the catalog, with the endpoints' guids if asked for."""
    return _linked(with_catalog_ends(edges.select(*ENDPOINT_COLUMNS), catalog, host, guids), host)


def marked_processes(found: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Linked processes from the rows of :func:`with_catalog_ends`, with whether the catalog already ``holds`` each."""
    existing = catalog_keys(catalog, process_prefix(host)).distinct().toDF("process_type", "process_qualified_name")
    marked = _linked(found, host).join(existing.withColumn("holds", F.lit(True)), ["process_type", "process_qualified_name"], "left")
    return marked.withColumn("holds", F.coalesce("holds", F.lit(False)))


def new_linked_processes(
    edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST, guids: bool = True
) -> DataFrame:
    """Linked processes the catalog does not hold yet."""
    existing = catalog_keys(catalog, process_prefix(host)).toDF("process_type", "process_qualified_name")
    return linked_processes(edges, catalog, host, guids).join(existing, ["process_type", "process_qualified_name"], "left_anti")


def _entity_ref(side: str, created: str) -> Column:
    return F.array(
        F.struct(
            F.lit(None).cast("string").alias("guid"),
            F.col(f"{side}_name").alias("name"),
            F.col(f"{side}_type_name").alias("type_name"),
            F.col(f"{side}_qualified_name").alias("qualified_name"),
            F.lit(created).alias("create_time"),
        )
    )


def as_processes(linked: DataFrame, run_ts: datetime) -> DataFrame:
    """Process entities for the catalog's bulk API: the source as the one input, the target as the one output."""
    created = N.iso_text(run_ts)
    return linked.select(
        N.placeholder_guid(F.col("process_type"), F.col("process_qualified_name")).alias("guid"),
        F.col("process_type").alias("type_name"),
        F.col("process_qualified_name").alias("qualified_name"),
        F.col("process_name").alias("name"),
        _entity_ref("src", created).alias("inputs"),
        _entity_ref("dst", created).alias("outputs"),
    )


def plan_processes(
    edges: DataFrame,
    catalog: DataFrame,
    host: str = rules.WAREHOUSE_HOST,
    run_ts: datetime | None = None,
) -> DataFrame:
    """The processes the catalog lacks, for edges whose two endpoints it already holds.

    One row per process key, so a rerun against the updated catalog plans nothing.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    return as_processes(new_linked_processes(edges.select(*ENDPOINT_COLUMNS).distinct(), catalog, host, guids=False), run_ts)


def as_catalog_entities(linked: DataFrame, run_ts: datetime, created_by: str = rules.SYNC_CREATOR) -> DataFrame:
    """New processes shaped as catalog rows, their endpoints referenced by catalog guid."""
    def link(side: str) -> Column:
        return F.array(
            F.struct(
                F.col(f"{side}_guid").alias("guid"),
                F.col(f"{side}_type_name").alias("type_name"),
                F.col(f"{side}_qualified_name").alias("qualified_name"),
            )
        )

    return linked.select(
        N.stable_guid(F.col("process_type"), F.col("process_qualified_name")).alias("guid"),
        F.col("process_type").alias("type_name"),
        F.col("process_qualified_name").alias("qualified_name"),
        F.col("process_name").alias("name"),
        F.lit(run_ts).cast("timestamp").alias("create_time"),
        F.lit(created_by).alias("created_by"),
        link("src").alias("inputs"),
        link("dst").alias("outputs"),
    )


def _flag(df: DataFrame, keys: DataFrame, left: tuple[str, str], flag: str) -> DataFrame:
    """Mark rows of ``df`` whose key is in ``keys`` (deduplicated so the join cannot multiply rows)."""
    marks = keys.distinct().select(
        F.col("type_name").alias(left[0]), F.col("qualified_name").alias(left[1]), F.lit(True).alias(flag)
    )
    return df.join(marks, list(left), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def count_outcomes(found: DataFrame, marked: DataFrame) -> DataFrame:
    """What :func:`reconciliation_report` returns, from edges with their ends and the processes marked from them."""
    blocked = found.where("source is null or target is null").select(
        F.when(F.col("source").isNull(), "missing_source").otherwise("missing_target").alias("status"), F.lit(1).alias("edges")
    )
    linked = marked.select(F.when(F.col("holds"), "exists").otherwise("new").alias("status"), "edges")
    return blocked.unionByName(linked).groupBy("status").agg(F.sum("edges").alias("edges"))


def reconciliation_report(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Edges counted by their first outcome: ``missing_source``, ``missing_target``, ``exists`` or ``new``."""
    found = with_catalog_state(edges.select(*ENDPOINT_COLUMNS), catalog, host)
    return found.groupBy(_status()).agg(F.count(F.lit(1)).alias("edges"))


def edge_outcomes(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Every edge with the process it becomes and its outcome, as :func:`reconciliation_report` counts them."""
    found = with_catalog_state(edges.select(*EDGE_COLUMNS), catalog, host).select(*EDGE_COLUMNS, _status())
    return with_endpoint_names(found, host).select(*EDGE_COLUMNS, "process_type", "process_qualified_name", "status")


def missing_endpoints(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Endpoints the catalog lacks, with how many edges each blocks as source, as target and in all."""
    named = with_endpoint_names(edges, host)
    same = (F.col("src_type_name") == F.col("dst_type_name")) & (
        F.col("src_qualified_name") == F.col("dst_qualified_name")
    )
    ends = named.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("src_type_name").alias("type_name"),
                    F.col("src_qualified_name").alias("qualified_name"),
                    F.lit(1).alias("s"),
                    F.when(same, 1).otherwise(0).alias("t"),
                    F.lit(True).alias("keep"),
                ),
                F.struct(
                    F.col("dst_type_name").alias("type_name"),
                    F.col("dst_qualified_name").alias("qualified_name"),
                    F.lit(0).alias("s"),
                    F.lit(1).alias("t"),
                    (~same).alias("keep"),
                ),
            )
        ).alias("e")
    ).select("e.*").where("keep")
    counted = ends.groupBy("type_name", "qualified_name").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum("s").cast("bigint").alias("as_source"),
        F.sum("t").cast("bigint").alias("as_target"),
    )
    return counted.join(catalog_keys(catalog, object_prefix(host)), ["type_name", "qualified_name"], "left_anti")


def endpoint_matches(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """For endpoints the catalog lacks, its entities for the same object under another kind or spelling.

    ``reason`` is ``kind`` when database, schema and name are equal and only
    the type differs, ``spelling`` when they are equal once outer blanks and
    letter case are ignored. Several candidates give several rows.
    """
    ours = catalog.where(F.col("qualified_name").startswith(object_prefix(host)))
    missing = endpoint_names(edges, host).join(
        catalog_keys(ours), ["type_name", "qualified_name"], "left_anti"
    ).select("database", "schema", "name", "domain")
    pattern = "(?s)^snowflake://" + re.escape(host) + "/databases/([^/]*)/schemas/([^/]*)/([^/]*)/(.*)$"
    d, s, kind, n = (F.regexp_extract("qualified_name", pattern, i) for i in range(1, 5))
    found = (
        ours.where(F.col("qualified_name").rlike(pattern))
        .dropDuplicates(["guid"])
        .select(
            "guid", "type_name", "qualified_name", d.alias("d"), s.alias("s"),
            F.when((kind == "stages") & n.startswith("@"), F.substr(n, F.lit(2))).otherwise(n).alias("n"),
        )
    )
    sides = (("database", "d"), ("schema", "s"), ("name", "n"))
    alike = [F.lower(F.trim(missing[a])) == F.lower(F.trim(found[b])) for a, b in sides]
    equal = reduce(Column.__and__, [missing[a] == found[b] for a, b in sides])
    return missing.join(found, alike).select(
        "database", "schema", "name", "domain", F.when(equal, "kind").otherwise("spelling").alias("reason"),
        "guid", "type_name", "qualified_name",
    )


def existing_processes(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Processes of the edges that the catalog already holds, with its guid and the edge count behind each."""
    counts = (
        with_endpoint_names(edges, host)
        .groupBy(F.col("process_type").alias("type_name"), F.col("process_qualified_name").alias("qualified_name"))
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return counts.join(keyed_guids(catalog, process_prefix(host)), ["type_name", "qualified_name"], "inner").select(
        "type_name", "qualified_name", "guid", "edges"
    )


def catalogued_processes(catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Lineage processes the catalog holds for this warehouse."""
    return catalog.where(
        F.col("type_name").isin(*PROCESS_TYPES) & F.col("qualified_name").startswith(process_prefix(host))
    )


def stale_catalog_processes(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Catalogued lineage processes of this warehouse that no current edge explains."""
    current = with_endpoint_names(edges, host).select(
        F.col("process_type").alias("type_name"), F.col("process_qualified_name").alias("qualified_name")
    )
    return (
        catalogued_processes(catalog, host)
        .join(current, ["type_name", "qualified_name"], "left_anti")
        .dropDuplicates(["guid"])
        .select("guid", "type_name", "qualified_name", "name", "create_time")
    )


def lineage_drift(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Per process: recorded by the catalog only, shown by the warehouse only, or both."""
    current = (
        linked_processes(edges.select(*ENDPOINT_COLUMNS).distinct(), catalog, host, guids=False)
        .select(F.col("process_type").alias("type_name"), F.col("process_qualified_name").alias("qualified_name"))
        .withColumn("w", F.lit(True))
    )
    recorded = catalogued_processes(catalog, host).select("type_name", "qualified_name").distinct().withColumn(
        "c", F.lit(True)
    )
    both = current.join(recorded, ["type_name", "qualified_name"], "full_outer")
    status = F.when(F.col("w") & F.col("c"), "in_both").when(F.col("w"), "only_warehouse").otherwise("only_catalog")
    return both.select("type_name", "qualified_name", status.alias("status"))


def duplicate_process_keys(edges: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Process keys that several distinct edges map to, with how many URLs and dependency types they span."""

    def distinct_with_null(c: str) -> Column:
        return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))

    return (
        with_endpoint_names(edges, host)
        .groupBy("process_type", "process_qualified_name")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            distinct_with_null("stage_url").cast("bigint").alias("urls"),
            distinct_with_null("dependency_type").cast("bigint").alias("dependency_types"),
        )
        .where("edges > 1")
    )


def catalog_coverage(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Per endpoint database: endpoints, how many the catalog holds, and the share."""
    named = endpoint_names(edges, host)
    flagged = _flag(named, catalog_keys(catalog, object_prefix(host)), ("type_name", "qualified_name"), "present")
    return flagged.groupBy("database").agg(
        F.count(F.lit(1)).alias("endpoints"),
        F.count_if("present").alias("present"),
        (F.count_if("present") / F.count(F.lit(1))).alias("coverage"),
    )


def orphan_catalog_entities(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Catalogued warehouse objects that take part in no current lineage edge."""
    candidates = catalog.where(
        F.col("qualified_name").startswith(object_prefix(host))
        & F.col("type_name").startswith("snowflake_")
        & ~F.col("type_name").isin("snowflake_database", "snowflake_schema")
    )
    used = endpoint_names(edges, host).select("type_name", "qualified_name")
    return (
        candidates.join(used, ["type_name", "qualified_name"], "left_anti")
        .dropDuplicates(["guid"])
        .select("guid", "type_name", "qualified_name")
    )
