"""Ready-to-run jobs over a folder of metadata tables.

Each job takes a session and the folder that holds one Parquet dataset per
table (``object_dependencies``, ``stages``, ``access_history``,
``access_arrivals``, ``catalog_entities``) and returns its result as a DataFrame. Jobs that write
(purge, snapshots, quarantine, closure) write under a fresh folder in the
session's checkpoint folder and return what they wrote. The defaults are the
production ones: host, focus object, purge term and batch size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions import rules
from edgewise.operators import catalog as cat
from edgewise.operators import edges as E
from edgewise.operators import graph as G
from edgewise.operators import history as H
from edgewise.operators import naming as NM
from edgewise.operators import reconcile as R
from edgewise.operators import stages as ST
from edgewise.operators import structure
from edgewise.operators import summary as S
from edgewise.operators import usage
from edgewise.operators.validate import check_edges, tag_host
from edgewise.plans import migrate, outputs, payloads, purge, sync
from edgewise.session import fresh_dir, materialize
from edgewise.sources.tables import load_catalog, load_warehouse, table_path

HOST = rules.WAREHOUSE_HOST
BATCH_SIZE = 500


def _view(spark: SparkSession, root: str) -> DataFrame:
    w = load_warehouse(spark, root)
    return E.lineage_view(w.dependencies, w.stages, w.history)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    """The view's rows before the union removes duplicates.

    For results that do not count edges (names, plans, lookups, graphs) the
    duplicates change nothing, and skipping the view's own deduplication
    saves a full shuffle of the edges.
    """
    w = load_warehouse(spark, root)
    return E.lineage_rows(w.dependencies, w.stages, w.history)


# ---------------------------------------------------------------- edges


def observed_edges(spark: SparkSession, root: str) -> DataFrame:
    return E.observed_edges(load_warehouse(spark, root).history)


def ordered_observed_edges(spark: SparkSession, root: str) -> DataFrame:
    return E.order_edges(observed_edges(spark, root))


def declared_edges(spark: SparkSession, root: str) -> DataFrame:
    w = load_warehouse(spark, root)
    return E.declared_edges(w.dependencies, w.stages)


def spurious_integration_edges(spark: SparkSession, root: str) -> DataFrame:
    w = load_warehouse(spark, root)
    return E.spurious_integration_edges(w.dependencies, w.stages)


def lineage_view(spark: SparkSession, root: str) -> DataFrame:
    """The view, also published as the temporary view ``lineage_edges``."""
    return E.create_lineage_view(_view(spark, root), "lineage_edges")


def extract_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """The focus object's edges, host-tagged and validated (raises on a violation)."""
    return sync.validated_edges(load_warehouse(spark, root), HOST, rules.FOCUS_PATTERN)


def validate_edges(spark: SparkSession, root: str) -> DataFrame:
    """Per-column contract report over the whole host-tagged view; raises if a column breaks the contract."""
    return check_edges(tag_host(_view(spark, root), HOST))


def edge_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes valid and quarantined edges as two tables; returns the quarantine."""
    base = fresh_dir(spark, "edge-quarantine")
    _, bad = outputs.quarantine_edges(tag_host(_view(spark, root), HOST), f"{base}/valid", f"{base}/quarantine")
    return bad


# ---------------------------------------------------------------- naming and reconciliation


def endpoint_names(spark: SparkSession, root: str) -> DataFrame:
    return NM.endpoint_names(_rows(spark, root), HOST)


def process_names(spark: SparkSession, root: str) -> DataFrame:
    return NM.process_names(_rows(spark, root), HOST)


def plan_processes(spark: SparkSession, root: str) -> DataFrame:
    return R.plan_processes(_rows(spark, root), load_catalog(spark, root), HOST)


def reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    return R.reconciliation_report(_view(spark, root), load_catalog(spark, root), HOST)


def edge_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What a sync does with every lineage edge."""
    return R.edge_outcomes(_view(spark, root), load_catalog(spark, root), HOST)


def missing_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return R.missing_endpoints(_view(spark, root), load_catalog(spark, root), HOST)


def endpoint_matches(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued entities that endpoints missing from the catalog probably mean."""
    return R.endpoint_matches(_rows(spark, root), load_catalog(spark, root), HOST)


def existing_processes(spark: SparkSession, root: str) -> DataFrame:
    return R.existing_processes(_view(spark, root), load_catalog(spark, root), HOST)


def stale_catalog_processes(spark: SparkSession, root: str) -> DataFrame:
    return R.stale_catalog_processes(_rows(spark, root), load_catalog(spark, root), HOST)


def lineage_drift(spark: SparkSession, root: str) -> DataFrame:
    return R.lineage_drift(_rows(spark, root), load_catalog(spark, root), HOST)


def duplicate_process_keys(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_process_keys(_view(spark, root), HOST)


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.catalog_coverage(_rows(spark, root), load_catalog(spark, root), HOST)


def orphan_catalog_entities(spark: SparkSession, root: str) -> DataFrame:
    return R.orphan_catalog_entities(_rows(spark, root), load_catalog(spark, root), HOST)


def process_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Writes the payloads as text files under the checkpoint folder and returns them."""
    out = materialize(payloads.process_payloads(plan_processes(spark, root), BATCH_SIZE))
    payloads.write_payloads(out, fresh_dir(spark, "payloads"))
    return out


def catalog_after_sync(spark: SparkSession, root: str) -> DataFrame:
    """Writes the merged snapshot under the checkpoint folder and returns it."""
    return sync.catalog_after_sync(
        spark,
        load_warehouse(spark, root),
        table_path(root, "catalog_entities"),
        fresh_dir(spark, "catalog-after-sync"),
        HOST,
    )


def mirror_catalog_lineage(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Writes the mirrored snapshot and the list of deleted processes; returns the snapshot."""
    base = fresh_dir(spark, "catalog-mirror")
    return sync.mirror_catalog_lineage(
        spark, load_warehouse(spark, root), table_path(root, "catalog_entities"),
        f"{base}/snapshot", f"{base}/deleted", HOST, run_ts,
    )


def migrate_catalog_host(spark: SparkSession, root: str) -> DataFrame:
    """Writes the snapshot under the new host's names and the list of merged entities; returns the snapshot."""
    base = fresh_dir(spark, "catalog-move")
    return migrate.migrate_catalog_host(
        spark, table_path(root, "catalog_entities"), f"{base}/snapshot", f"{base}/merged", HOST, rules.NEW_WAREHOUSE_HOST
    )


# ---------------------------------------------------------------- catalog


def dedup_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.dedup_catalog(load_catalog(spark, root))


def catalog_process_links(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_process_links(load_catalog(spark, root))



def dangling_process_links(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued process inputs and outputs that point at no entity the catalog still holds."""
    return cat.dangling_process_links(load_catalog(spark, root))

def purge_hits(spark: SparkSession, root: str) -> DataFrame:
    return cat.purge_hits(load_catalog(spark, root), rules.PURGE_TERM)


def purge_report(spark: SparkSession, root: str) -> DataFrame:
    return cat.purge_report(load_catalog(spark, root), rules.PURGE_TERM)


def purge_host_entities(spark: SparkSession, root: str) -> DataFrame:
    """Writes the purged snapshot under the checkpoint folder and returns it."""
    return purge.purge_host_entities(
        spark, table_path(root, "catalog_entities"), fresh_dir(spark, "purged-catalog"), rules.PURGE_TERM
    )


def catalog_inventory(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_inventory(load_catalog(spark, root))


def catalog_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_case_collisions(load_catalog(spark, root))


def unaccessed_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    return cat.unaccessed_catalog_tables(load_catalog(spark, root), load_warehouse(spark, root).history, HOST)


# ---------------------------------------------------------------- access history


def object_name_parts(spark: SparkSession, root: str) -> DataFrame:
    return H.object_name_parts(load_warehouse(spark, root).history)


def history_filter_report(spark: SparkSession, root: str) -> DataFrame:
    return H.history_filter_report(load_warehouse(spark, root).history)


def malformed_history_names(spark: SparkSession, root: str) -> DataFrame:
    return H.malformed_history_names(load_warehouse(spark, root).history)


def outdated_objects(spark: SparkSession, root: str) -> DataFrame:
    return H.outdated_objects(load_warehouse(spark, root).history)


def object_last_access(spark: SparkSession, root: str) -> DataFrame:
    return H.object_last_access(load_warehouse(spark, root).history)


def writer_activity(spark: SparkSession, root: str) -> DataFrame:
    return H.writer_activity(load_warehouse(spark, root).history)


def edge_access_counts(spark: SparkSession, root: str) -> DataFrame:
    return H.edge_access_counts(load_warehouse(spark, root).history)


def edges_by_user(spark: SparkSession, root: str) -> DataFrame:
    return H.edges_by_user(load_warehouse(spark, root).history)


def data_spread(spark: SparkSession, root: str) -> DataFrame:
    """When data of the focus objects could first have reached each object."""
    return usage.data_spread(load_warehouse(spark, root).history)


def unread_refreshes(spark: SparkSession, root: str) -> DataFrame:
    return usage.unread_refreshes(load_warehouse(spark, root).history)


def objects_read_together(spark: SparkSession, root: str) -> DataFrame:
    return usage.objects_read_together(load_warehouse(spark, root).history)


def approx_fanout(spark: SparkSession, root: str) -> DataFrame:
    return H.approx_fanout(load_warehouse(spark, root).history)


def approx_object_readers(spark: SparkSession, root: str) -> DataFrame:
    return H.approx_object_readers(load_warehouse(spark, root).history)


def approx_top_sources(spark: SparkSession, root: str) -> DataFrame:
    return H.approx_top_sources(load_warehouse(spark, root).history)


def approx_edges_per_database(spark: SparkSession, root: str) -> DataFrame:
    return H.approx_edges_per_database(load_warehouse(spark, root).history)


# ---------------------------------------------------------------- stages


def dropped_stage_edges(spark: SparkSession, root: str) -> DataFrame:
    w = load_warehouse(spark, root)
    return ST.dropped_stage_edges(w.dependencies, w.stages)


def unresolved_stage_references(spark: SparkSession, root: str) -> DataFrame:
    w = load_warehouse(spark, root)
    return ST.unresolved_stage_references(w.dependencies, w.stages)


def stage_url_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ST.stage_url_conflicts(load_warehouse(spark, root).stages)



def integration_stage_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per storage integration, the stages it loads and whether each load is published in the catalog."""
    w = load_warehouse(spark, root)
    return ST.integration_stage_coverage(w.dependencies, w.stages, load_catalog(spark, root), HOST)

def stage_ingestion_map(spark: SparkSession, root: str) -> DataFrame:
    w = load_warehouse(spark, root)
    return ST.stage_ingestion_map(w.dependencies, w.stages)


def storage_load_history(spark: SparkSession, root: str) -> DataFrame:
    """The storage URLs that each object was really loaded from, and when."""
    w = load_warehouse(spark, root)
    return usage.storage_load_history(w.stages, w.history)


# ---------------------------------------------------------------- summaries and graph


def lineage_summary(spark: SparkSession, root: str) -> DataFrame:
    w = load_warehouse(spark, root)
    return S.lineage_summary(w.dependencies, w.stages, w.history)


def database_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return S.database_flow_matrix(_view(spark, root))


def downstream_fanout(spark: SparkSession, root: str) -> DataFrame:
    return S.downstream_fanout(_view(spark, root))


def upstream_fanin(spark: SparkSession, root: str) -> DataFrame:
    return S.upstream_fanin(_view(spark, root))


def domain_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return S.domain_conflicts(_rows(spark, root))


def top_hub_objects(spark: SparkSession, root: str) -> DataFrame:
    return G.top_hub_objects(_rows(spark, root))


def upstream_lineage(spark: SparkSession, root: str) -> DataFrame:
    return G.upstream_lineage(_rows(spark, root), rules.FOCUS_PATTERN)


def downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    return G.downstream_impact(_rows(spark, root), rules.FOCUS_PATTERN)


def lineage_components(spark: SparkSession, root: str) -> DataFrame:
    return G.lineage_components(_rows(spark, root))


def lineage_cycles(spark: SparkSession, root: str) -> DataFrame:
    return G.lineage_cycles(_rows(spark, root))


def lineage_levels(spark: SparkSession, root: str) -> DataFrame:
    return G.lineage_levels(_rows(spark, root))


def downstream_reach_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.downstream_reach_counts(_rows(spark, root))


def rebuild_order(spark: SparkSession, root: str) -> DataFrame:
    return G.rebuild_order(_rows(spark, root))


def storage_provenance(spark: SparkSession, root: str) -> DataFrame:
    return G.storage_provenance(_rows(spark, root))


def choke_points(spark: SparkSession, root: str) -> DataFrame:
    """Objects that all data of other objects must pass through."""
    return structure.choke_points(_rows(spark, root))


def fragile_links(spark: SparkSession, root: str) -> DataFrame:
    """Links that alone hold two parts of the lineage together."""
    return structure.fragile_links(_rows(spark, root))


def lineage_outline(spark: SparkSession, root: str) -> DataFrame:
    """The lineage without the links that longer paths explain."""
    return structure.lineage_outline(_rows(spark, root))


def lineage_importance(spark: SparkSession, root: str) -> DataFrame:
    return structure.lineage_importance(_rows(spark, root))


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """Writes the closure as a table under the checkpoint folder and returns it."""
    return outputs.write_closure(_rows(spark, root), fresh_dir(spark, "lineage-closure"))


def hourly_write_volume(spark: SparkSession, root: str) -> DataFrame:
    """The batch form of the hourly write counts (the stream converges to it)."""
    return H.hourly_write_volume(load_warehouse(spark, root).history)
