"""The move of the catalog to the warehouse's new host, as a new snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators.catalog_moves import merged_entities, moved_catalog
from edgewise.operators.reconcile import object_prefix
from edgewise.sources.tables import read_catalog

log = logging.getLogger(__name__)


def migrate_catalog_host(
    spark: SparkSession, catalog_path: str, output_path: str, merged_path: str, old_host: str, new_host: str
) -> DataFrame:
    """Write the catalog under the new host's names to ``output_path`` and return it.

    Entities that the new host already has are merged; ``merged_path`` lists
    each dropped ``guid`` with the ``kept_guid`` in its place. The input stays
    as it is, and applying the job to its own output changes nothing.
    """
    if output_path.rstrip("/") == catalog_path.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the input catalog")
    old, new = object_prefix(old_host), object_prefix(new_host)
    catalog = read_catalog(spark, catalog_path)
    merged_entities(catalog, old, new).write.mode("errorifexists").parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    log.info("%d entities merged into those of %s", merged.count(), new_host)
    moved_catalog(catalog, merged, old, new).write.mode("errorifexists").parquet(output_path)
    return read_catalog(spark, output_path)
