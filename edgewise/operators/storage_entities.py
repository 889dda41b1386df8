"""Storage locations as catalog entities, each linked to the tables it loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import names as N
from edgewise.functions import rules
from edgewise.operators.naming import endpoint_columns
from edgewise.operators.reconcile import as_catalog_entities, catalog_keys, keyed_guids, object_prefix
from edgewise.schemas import CATALOG_ENTITIES


def storage_loads(edges: DataFrame, catalog: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Each storage URL with each catalogued object that it loads (``dst_*`` columns)."""
    loads = edges.where(F.col("stage_url") != rules.OBSERVED_STAGE_URL).select("stage_url", *endpoint_columns("dst", host))
    targets = keyed_guids(catalog, object_prefix(host)).toDF("dst_type_name", "dst_qualified_name", "dst_guid")
    distinct = loads.groupBy("stage_url", "dst_type_name", "dst_qualified_name").agg(
        F.min("dst_display_name").alias("dst_display_name")
    )
    return distinct.join(targets, ["dst_type_name", "dst_qualified_name"])


def new_storage_entities(
    edges: DataFrame, catalog: DataFrame, run_ts: datetime, host: str = rules.WAREHOUSE_HOST
) -> DataFrame:
    """Catalog rows that are missing: one per storage URL, and one load process per URL and object.

    A URL that the catalog already holds keeps its guid in the new processes.
    """
    url, target = F.col("stage_url"), F.col("dst_qualified_name")
    path_type, load_type = F.lit(rules.STORAGE_PATH), F.lit(rules.STAGE_LOAD_PROCESS)
    known = keyed_guids(catalog.where(F.col("type_name") == path_type)).select(
        F.col("qualified_name").alias("stage_url"), F.col("guid").alias("known_guid")
    )
    loads = storage_loads(edges, catalog, host).join(known, "stage_url", "left").withColumn(
        "src_guid", F.coalesce("known_guid", N.stable_guid(path_type, url))
    )
    processes = as_catalog_entities(
        loads.withColumns({
            "src_type_name": path_type,
            "src_qualified_name": url,
            "process_type": load_type,
            "process_qualified_name": N.process_qualified_name(url, target),
            "process_name": N.process_name(url, F.col("dst_display_name")),
        }),
        run_ts,
    )
    no_links = F.lit(None).cast(CATALOG_ENTITIES["inputs"].dataType)
    paths = loads.where("known_guid is null").select("stage_url", "src_guid").distinct().select(
        F.col("src_guid").alias("guid"), path_type.alias("type_name"), url.alias("qualified_name"), url.alias("name"),
        F.lit(run_ts).cast("timestamp").alias("create_time"), F.lit(rules.SYNC_CREATOR).alias("created_by"),
        no_links.alias("inputs"), no_links.alias("outputs"),
    )
    return processes.unionByName(paths).join(catalog_keys(catalog), ["type_name", "qualified_name"], "left_anti").select(
        *CATALOG_ENTITIES.fieldNames()
    )
