"""Whole jobs on the smallest tables: sync reruns, snapshots, and streams against their batch forms."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from edgewise import jobs
from edgewise.operators import edges as E
from edgewise.operators import reconcile as R
from edgewise.operators.validate import LineageValidationError
from edgewise.plans import sync
from edgewise.sources.tables import load_catalog, load_warehouse, read_catalog, table_path
from edgewise.testing import spark_rows

T = dt.datetime(2026, 12, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _copy_catalog(spark, root, scratch):
    path = f"{scratch}/catalog"
    load_catalog(spark, root).write.parquet(path)
    return path


def _keys(df):
    return sorted((r["type_name"], r["qualified_name"]) for r in df.select("type_name", "qualified_name").collect())


def test_sync_all_appends_the_plan_once(spark, root, scratch):
    w = load_warehouse(spark, root)
    catalog = _copy_catalog(spark, root, scratch)
    planned = R.plan_processes(E.lineage_view(w.dependencies, w.stages, w.history), load_catalog(spark, root), run_ts=T)
    before = read_catalog(spark, catalog).count()
    first = sync.sync_all_lineage(spark, w, catalog, run_ts=T)
    assert _keys(first.appended) == _keys(planned)
    assert spark_rows(first.appended) == spark_rows(planned)
    after = read_catalog(spark, catalog)
    assert after.count() == before + first.appended.count()
    assert sum(r["edges"] for r in first.report.collect()) == E.lineage_view(w.dependencies, w.stages, w.history).count()
    second = sync.sync_all_lineage(spark, w, catalog, run_ts=T)
    assert second.appended.count() == 0
    assert read_catalog(spark, catalog).count() == after.count()
    types = spark.read.parquet(catalog + "_types").collect()
    assert [(r["name"], list(r["super_types"])) for r in types] == [("SnowflakeStageLoadProcess", ["DataSet", "Process"])]


def test_focused_sync_only_touches_the_focus_object(spark, root, scratch):
    w = load_warehouse(spark, root)
    out = sync.sync_lineage(spark, w, _copy_catalog(spark, root, scratch), run_ts=T).appended
    assert out.count() > 0
    assert out.where(~F.col("qualified_name").like("%REFERENTIAL_VIDEO%")).count() == 0


def test_sync_rejects_an_invalid_batch_and_writes_nothing(spark, root, scratch):
    w = load_warehouse(spark, root)
    broken = sync.Warehouse(w.dependencies.withColumn("dependency_type", F.lit(None).cast("string")), w.stages, w.history)
    catalog = _copy_catalog(spark, root, scratch)
    before = read_catalog(spark, catalog).count()
    with pytest.raises(LineageValidationError, match="dependency_type"):
        sync.sync_all_lineage(spark, broken, catalog, run_ts=T)
    assert read_catalog(spark, catalog).count() == before


def test_catalog_after_sync_is_insert_only_and_idempotent(spark, root, scratch):
    w = load_warehouse(spark, root)
    src = table_path(root, "catalog_entities")
    merged = sync.catalog_after_sync(spark, w, src, f"{scratch}/merged", run_ts=T)
    old = load_catalog(spark, root)
    assert merged.count() == old.count() + R.plan_processes(E.lineage_view(w.dependencies, w.stages, w.history), old).count()
    assert merged.select("guid").distinct().count() == old.select("guid").distinct().count() + (merged.count() - old.count())
    again = sync.catalog_after_sync(spark, w, f"{scratch}/merged", f"{scratch}/merged2", run_ts=T)
    assert again.count() == merged.count()
    new = merged.where(F.col("created_by") == "service:lineage-sync").first()
    assert new["inputs"][0]["guid"] is not None


def _stream_source(spark, root, scratch, chunks=4):
    path = f"{scratch}/feed"
    history = spark.read.parquet(table_path(root, "access_history"))
    indexed = history.select("*", F.col("_metadata.row_index").alias("_row"))
    n = indexed.count()
    for i in range(chunks):
        indexed.where(F.floor(F.col("_row") * chunks / n) == i).drop("_row").coalesce(1).write.mode("append").parquet(path)
    return path


def test_sync_from_a_published_view(spark, root, scratch):
    w = load_warehouse(spark, root)
    view = E.lineage_view(w.dependencies, w.stages, w.history)
    published = view.toDF(*[c.upper() for c in view.columns])
    published.unionByName(published).write.parquet(f"{scratch}/view")
    catalog = _copy_catalog(spark, root, scratch)
    planned = R.plan_processes(view, load_catalog(spark, root), run_ts=T)
    first = sync.sync_from_view(spark, f"{scratch}/view", catalog, run_ts=T)
    assert spark_rows(first.appended) == spark_rows(planned)
    assert sum(r.edges for r in first.report.collect()) == view.count()
    assert sync.sync_from_view(spark, f"{scratch}/view", catalog, run_ts=T).appended.isEmpty()


def test_every_fault_of_a_published_view_raises_one_error(spark, root, scratch):
    catalog = _copy_catalog(spark, root, scratch)
    before = read_catalog(spark, catalog).count()
    spark.createDataFrame([("x",)], "REFERENCED_OBJECT_NAME string").write.parquet(f"{scratch}/incomplete")
    os.makedirs(f"{scratch}/damaged")
    with open(f"{scratch}/damaged/part-0.parquet", "wb") as file:
        file.write(b"not a Parquet file")  # deliberately damaged, made up for this test
    for view in ("missing", "incomplete", "damaged"):
        with pytest.raises(sync.LineageSourceError) as error:
            sync.sync_from_view(spark, f"{scratch}/{view}", catalog)
        assert error.value.__cause__ is not None
    assert read_catalog(spark, catalog).count() == before


def test_mirrored_catalog_has_exactly_the_current_lineage(spark, root, scratch):
    w = load_warehouse(spark, root)
    old = load_catalog(spark, root)
    edges = E.lineage_view(w.dependencies, w.stages, w.history)
    source = table_path(root, "catalog_entities")
    new = sync.mirror_catalog_lineage(spark, w, source, f"{scratch}/one", f"{scratch}/gone", run_ts=T)
    stale = R.stale_catalog_processes(edges, old)
    assert spark_rows(spark.read.parquet(f"{scratch}/gone")) == spark_rows(stale) and not stale.isEmpty()
    kept = old.join(stale, "guid", "left_anti").select(*old.columns)
    assert kept.exceptAll(new).isEmpty()
    assert _keys(new.exceptAll(kept)) == _keys(R.plan_processes(edges, old))
    again = sync.mirror_catalog_lineage(spark, w, f"{scratch}/one", f"{scratch}/two", f"{scratch}/none", run_ts=T)
    assert spark_rows(again) == spark_rows(new)


def test_edge_outcomes_add_up_to_the_report(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    outcomes = jobs.edge_outcomes(spark, root)
    counted = {r["status"]: r["count"] for r in outcomes.groupBy("status").count().collect()}
    assert counted == {r.status: r.edges for r in jobs.reconciliation_report(spark, root).collect()}
    assert outcomes.count() == jobs.lineage_view(spark, root).count()


def test_a_violation_raises_with_the_whole_report(spark):
    from edgewise.operators.validate import VALIDATED_COLUMNS, check_edges

    good = spark.createDataFrame([("x",) * len(VALIDATED_COLUMNS)], VALIDATED_COLUMNS)
    assert check_edges(good).count() == len(VALIDATED_COLUMNS)
    with pytest.raises(LineageValidationError, match="host .int, not a string") as error:
        check_edges(good.selectExpr(*VALIDATED_COLUMNS[:-1], "1 as host"))
    assert [r.column_name for r in error.value.report if r.violation] == ["host"]


def test_appended_processes_are_stored_with_zstd(spark, root, scratch):
    catalog = _copy_catalog(spark, root, scratch)
    jobs.lineage_view(spark, root).write.parquet(f"{scratch}/view")
    sync.sync_from_view(spark, f"{scratch}/view", catalog, run_ts=T)
    assert any(path.endswith(".zstd.parquet") for path in read_catalog(spark, catalog).inputFiles())


def test_mirrored_snapshot_is_stored_with_zstd(spark, root):
    assert all(path.endswith(".zstd.parquet") for path in jobs.mirror_catalog_lineage(spark, root, T).inputFiles())
