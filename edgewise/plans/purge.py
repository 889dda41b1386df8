"""The purge job: remove a source host's entities from the catalog.

The catalog is a snapshot table, so deleting means writing a new snapshot
without the hits. The input is never overwritten; the caller swaps snapshots
once the new one is written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions import rules
from edgewise.operators.catalog import purge_hits, purge_survivors, require_term
from edgewise.sources.tables import read_catalog

log = logging.getLogger(__name__)


def purge_host_entities(
    spark: SparkSession, catalog_path: str, output_path: str, term: str = rules.PURGE_TERM
) -> DataFrame:
    """Write the catalog without every entity whose qualified name contains ``term``; return the new snapshot.

    Warns when nothing matches, in which case the new snapshot equals the input.
    """
    require_term(term)
    if output_path.rstrip("/") == catalog_path.rstrip("/"):
        raise ValueError("the purged snapshot must not overwrite the input catalog")
    catalog = read_catalog(spark, catalog_path)
    if purge_hits(catalog, term).isEmpty():
        log.warning("no catalog entity matches %r; nothing to purge", term)
    purge_survivors(catalog, term).write.mode("errorifexists").parquet(output_path)
    return read_catalog(spark, output_path)
