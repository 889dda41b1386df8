"""The sync job: publish the lineage a catalog lacks.

Steps, each a Spark job over whole tables:

1. record the stage-load process type in the catalog's type table;
2. derive the lineage view (optionally only the focus object's edges), tag the
   warehouse host and validate the batch, rejecting it whole on a violation;
3. plan the processes whose endpoints the catalog holds and which it lacks,
   and count the edges per reconciliation outcome;
4. append the planned processes to the catalog table in one write.

The plan and the report are checkpointed before the append, so the rows the
job returns are the rows it wrote even though the catalog has changed since.
The append is one Spark write, whose files appear only when it commits, and
the plan excludes processes already catalogued: a rerun, or a restart after a
crash, never writes a process twice. One writer per catalog at a time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from edgewise.functions import rules
from edgewise.operators.edges import focus_edges, lineage_rows, lineage_view
from edgewise.operators.reconcile import (
    ENDPOINT_COLUMNS,
    as_catalog_entities,
    as_processes,
    count_outcomes,
    marked_processes,
    new_linked_processes,
    stale_catalog_processes,
    with_catalog_ends,
)
from edgewise.operators.storage_entities import new_storage_entities
from edgewise.operators.validate import LineageValidationError, check_edges, tag_host
from edgewise.session import materialize
from edgewise.sources.tables import Warehouse, read_catalog, read_published_edges, read_written

log = logging.getLogger(__name__)

TYPE_DEFS = StructType(
    [StructField("name", StringType(), False), StructField("super_types", ArrayType(StringType()), False)]
)


class LineageSourceError(RuntimeError):
    """A published lineage view is missing, unreadable or breaks the contract; ``__cause__`` says which."""


@dataclass(frozen=True)
class SyncResult:
    appended: DataFrame
    report: DataFrame


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def register_process_type(
    spark: SparkSession,
    types_path: str,
    name: str = rules.STAGE_LOAD_PROCESS,
    super_types: tuple[str, ...] = rules.STAGE_LOAD_SUPER_TYPES,
) -> None:
    """Record an entity type (by default the stage-load process, a DataSet and a Process) once."""
    if not read_written(spark, types_path, TYPE_DEFS).where(F.col("name") == name).isEmpty():
        return
    spark.createDataFrame([(name, list(super_types))], TYPE_DEFS).coalesce(1).write.mode("append").parquet(types_path)


def validated_edges(
    warehouse: Warehouse, host: str = rules.WAREHOUSE_HOST, focus: str | None = rules.FOCUS_PATTERN
) -> DataFrame:
    """The lineage view (narrowed to ``focus`` when given), host-tagged, checkpointed and validated.

    The focus filter runs before validation and is pushed into both branches.
    Raises :class:`~edgewise.operators.validate.LineageValidationError` on any violation.
    """
    edges = lineage_view(warehouse.dependencies, warehouse.stages, warehouse.history)
    if focus:
        edges = focus_edges(edges, focus)
    edges = materialize(tag_host(edges, host))
    check_edges(edges)
    return edges


def sync_lineage(
    spark: SparkSession,
    warehouse: Warehouse,
    catalog_path: str,
    host: str = rules.WAREHOUSE_HOST,
    focus: str | None = rules.FOCUS_PATTERN,
    run_ts: datetime | None = None,
    types_path: str | None = None,
) -> SyncResult:
    """Run the sync against the catalog table at ``catalog_path`` (read, then appended to)."""
    run_ts = run_ts or _utc_now()
    register_process_type(spark, types_path or catalog_path.rstrip("/") + "_types")
    return _append_missing(spark, validated_edges(warehouse, host, focus), catalog_path, host, run_ts)


def _append_missing(
    spark: SparkSession, edges: DataFrame, catalog_path: str, host: str, run_ts: datetime
) -> SyncResult:
    """Steps 3 and 4: plan the processes that the catalog lacks for validated edges, and append them."""
    catalog = read_catalog(spark, catalog_path)
    found = materialize(with_catalog_ends(edges.select(*ENDPOINT_COLUMNS), catalog, host))
    marked = materialize(marked_processes(found, catalog, host))
    report = materialize(count_outcomes(found, marked))
    linked = marked.where("not holds")
    if linked.isEmpty():
        log.info("no new lineage process to publish")
    else:
        as_catalog_entities(linked, run_ts).write.mode("append").option("compression", "zstd").parquet(catalog_path)
    return SyncResult(as_processes(linked, run_ts), report)


def sync_all_lineage(
    spark: SparkSession,
    warehouse: Warehouse,
    catalog_path: str,
    host: str = rules.WAREHOUSE_HOST,
    run_ts: datetime | None = None,
    types_path: str | None = None,
) -> SyncResult:
    """The sync for the whole warehouse: no focus filter."""
    return sync_lineage(spark, warehouse, catalog_path, host, None, run_ts, types_path)


def sync_from_view(
    spark: SparkSession,
    view: str,
    catalog_path: str,
    host: str = rules.WAREHOUSE_HOST,
    run_ts: datetime | None = None,
    types_path: str | None = None,
) -> SyncResult:
    """The whole sync from a lineage view that is already published, a Parquet path or a table name.

    The raw metadata is not read. Raises :class:`LineageSourceError` before any
    process is written if the view cannot be read or breaks the contract.
    """
    register_process_type(spark, types_path or catalog_path.rstrip("/") + "_types")
    try:
        edges = materialize(tag_host(read_published_edges(spark, view), host))
        check_edges(edges)
    except (PySparkException, Py4JJavaError, LineageValidationError) as cause:
        raise LineageSourceError(f"cannot sync from the lineage view {view}: {cause}") from cause
    return _append_missing(spark, edges, catalog_path, host, run_ts or _utc_now())


def publish_storage_lineage(
    spark: SparkSession,
    warehouse: Warehouse,
    catalog_path: str,
    host: str = rules.WAREHOUSE_HOST,
    run_ts: datetime | None = None,
    types_path: str | None = None,
) -> DataFrame:
    """Append storage locations and their loads to the catalog, so that lineage starts at the files.

    Returns the appended rows. Existing entities never change, and a rerun appends nothing.
    """
    types_path = types_path or catalog_path.rstrip("/") + "_types"
    register_process_type(spark, types_path)
    register_process_type(spark, types_path, rules.STORAGE_PATH, rules.STORAGE_PATH_SUPER_TYPES)
    edges = lineage_rows(warehouse.dependencies, warehouse.stages, warehouse.history)
    new_rows = materialize(new_storage_entities(edges, read_catalog(spark, catalog_path), run_ts or _utc_now(), host))
    if not new_rows.isEmpty():
        new_rows.write.mode("append").parquet(catalog_path)
    return new_rows


def mirror_catalog_lineage(
    spark: SparkSession,
    warehouse: Warehouse,
    catalog_path: str,
    output_path: str,
    deleted_path: str,
    host: str = rules.WAREHOUSE_HOST,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Write a catalog snapshot whose lineage equals the warehouse's, and log the deleted processes.

    Processes that no current edge explains are left out and listed in
    ``deleted_path``; missing ones are added; every other row passes unchanged.
    Nothing is written if an edge breaks the contract. Applying the job to its
    own output changes nothing.
    """
    if output_path.rstrip("/") == catalog_path.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the input catalog")
    catalog = read_catalog(spark, catalog_path)
    edges = validated_edges(warehouse, host, None)
    stale_catalog_processes(edges, catalog, host).write.mode("errorifexists").parquet(deleted_path)
    deleted = spark.read.parquet(deleted_path)
    log.info("%d processes are no longer explained by any edge", deleted.count())
    new_rows = as_catalog_entities(new_linked_processes(edges, catalog, host), run_ts or _utc_now())
    kept = catalog.join(deleted.select("guid"), "guid", "left_anti").select(*catalog.columns)
    kept.unionByName(new_rows).write.mode("errorifexists").option("compression", "zstd").parquet(output_path)
    return read_catalog(spark, output_path)


def catalog_after_sync(
    spark: SparkSession,
    warehouse: Warehouse,
    catalog_path: str,
    output_path: str,
    host: str = rules.WAREHOUSE_HOST,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Write a new catalog snapshot: every existing row untouched plus the newly planned processes.

    New processes reference their endpoints by catalog guid and get a guid
    derived from their key, distinct from every other. Applying the job to
    its own output adds nothing.
    """
    if output_path.rstrip("/") == catalog_path.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the input catalog")
    run_ts = run_ts or _utc_now()
    catalog = read_catalog(spark, catalog_path)
    edges = validated_edges(warehouse, host, None)
    new_rows = as_catalog_entities(new_linked_processes(edges, catalog, host), run_ts)
    catalog.unionByName(new_rows).write.mode("errorifexists").parquet(output_path)
    return read_catalog(spark, output_path)
