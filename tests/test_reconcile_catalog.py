import datetime as dt
import json

import pytest

from edgewise import jobs
from edgewise.operators import catalog as C
from edgewise.operators import reconcile as R
from edgewise.plans import purge
from edgewise.schemas import EDGE_COLUMNS
from helpers import catalog_df, entity, rows_of

H = "h"
T = dt.datetime(2026, 12, 1, 8, 30, 0, 5)


def edge_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EDGE_COLUMNS))


def qn(db, sch, dom, name):
    seg = dom.lower() + "s/" + ("@" if dom == "STAGE" else "")
    return f"snowflake://{H}/databases/{db}/schemas/{sch}/{seg}{name}"


E1 = ("D", "S", "A", "TABLE", "D", "S", "B", "VIEW", None, "BY_NAME")
SRC = entity("g-a", "snowflake_table", qn("D", "S", "TABLE", "A"))
DST = entity("g-b", "snowflake_view", qn("D", "S", "VIEW", "B"))


def test_edge_with_both_endpoints_becomes_one_process(spark):
    plan = R.plan_processes(edge_df(spark, [E1]), catalog_df(spark, [SRC, DST, SRC]), H, T).collect()
    assert len(plan) == 1
    p = plan[0]
    assert p["type_name"] == "Process" and p["guid"].startswith("-")
    assert p["qualified_name"] == f"snowflake_query_from_{SRC['qualified_name']}_to_{DST['qualified_name']}"
    assert p["name"] == "Snowflake custom ingestion from d.s.a to d.s.b"
    assert p["inputs"][0].asDict() == {
        "guid": None, "name": "A", "type_name": "snowflake_table", "qualified_name": SRC["qualified_name"],
        "create_time": "2026-12-01T08:30:00.000005",
    }


def test_stage_load_process_type(spark):
    e = ("PRD_RAW", "LAND", "ORDERS", "STAGE", "PRD_RAW", "LAND", "ORDERS", "TABLE", "s3://o", "BY_ID")
    cat = [entity("g1", "snowflake_stage", qn("PRD_RAW", "LAND", "STAGE", "ORDERS")),
           entity("g2", "snowflake_table", qn("PRD_RAW", "LAND", "TABLE", "ORDERS"))]
    plan = R.plan_processes(edge_df(spark, [e]), catalog_df(spark, cat), H, T).collect()
    assert [p["type_name"] for p in plan] == ["SnowflakeStageLoadProcess"]


def test_missing_endpoints_and_wrong_type_plan_nothing(spark):
    edges = edge_df(spark, [E1])
    for cat in ([DST], [SRC], [], [dict(SRC, type_name="snowflake_view"), DST]):
        assert R.plan_processes(edges, catalog_df(spark, cat), H, T).count() == 0
    statuses = {}
    for label, cat in (("src", [DST]), ("dst", [SRC]), ("none", [])):
        statuses[label] = [r["status"] for r in R.reconciliation_report(edges, catalog_df(spark, cat), H).collect()]
    assert statuses == {"src": ["missing_source"], "dst": ["missing_target"], "none": ["missing_source"]}


def test_existing_process_is_not_planned_again(spark):
    edges = edge_df(spark, [E1])
    first = R.plan_processes(edges, catalog_df(spark, [SRC, DST]), H, T).first()
    existing = entity("g-p", "Process", first["qualified_name"])
    cat = catalog_df(spark, [SRC, DST, existing])
    assert R.plan_processes(edges, cat, H, T).count() == 0
    assert rows_of(R.reconciliation_report(edges, cat, H)) == [("exists", 1)]


def test_edges_differing_only_in_url_or_type_share_one_process(spark):
    edges = edge_df(spark, [E1, E1[:8] + ("NULL", "BY_NAME"), E1[:9] + ("BY_ID",)])
    cat = catalog_df(spark, [SRC, DST])
    assert R.plan_processes(edges, cat, H, T).count() == 1
    assert rows_of(R.reconciliation_report(edges, cat, H)) == [("new", 3)]
    dup = R.duplicate_process_keys(edges, H).first()
    assert (dup["edges"], dup["urls"], dup["dependency_types"]) == (3, 2, 2)


def test_missing_endpoint_counts(spark):
    loop = ("D", "S", "A", "TABLE", "D", "S", "A", "TABLE", None, "BY_NAME")
    edges = edge_df(spark, [E1, loop])
    got = {r["qualified_name"]: (r["edges"], r["as_source"], r["as_target"]) for r in R.missing_endpoints(edges, catalog_df(spark, [DST]), H).collect()}
    assert got == {SRC["qualified_name"]: (2, 2, 1)}


def test_purge_hits_survivors_partition_the_catalog(spark, scratch):
    # Made-up catalog rows for the test.
    rows = [
        entity("b1", "bi_report", "https://bi.example.org/r/1"),
        entity("b1", "bi_report", "https://bi.example.org/r/1"),
        entity("b2", "bi_dashboard", "https://bi.example.org/d/2", inputs=[{"guid": None, "type_name": "t", "qualified_name": "q"}]),
        entity("w1", "snowflake_table", "snowflake://h/databases/D/schemas/S/tables/https://bi.example.org%"),
        entity("w2", "snowflake_table", "snowflake://h/databases/D/schemas/S/tables/T"),
    ]
    cat = catalog_df(spark, rows)
    term = "https://bi.example.org/"
    hits = C.purge_hits(cat, term)
    assert sorted(r["guid"] for r in hits.collect()) == ["b1", "b2"]
    survivors = C.purge_survivors(cat, term)
    assert survivors.count() + cat.where(C.is_hit(term)).count() == cat.count()
    assert rows_of(C.purge_report(cat, term), ["type_name", "entities", "processes"]) == [
        ("bi_dashboard", 1, 1), ("bi_report", 1, 0)]
    # A '%' in the term is literal, not a wildcard.
    assert [r["guid"] for r in C.purge_hits(cat, "org%").collect()] == ["w1"]
    with pytest.raises(ValueError):
        C.purge_hits(cat, "  ")
    src = f"{scratch}/catalog"
    cat.write.parquet(src)
    out = purge.purge_host_entities(spark, src, f"{scratch}/purged", term)
    assert sorted(r["guid"] for r in out.collect()) == ["w1", "w2"]
    again = purge.purge_host_entities(spark, f"{scratch}/purged", f"{scratch}/purged-again", term)
    assert again.count() == 2
    with pytest.raises(ValueError):
        purge.purge_host_entities(spark, src, src, term)


def test_catalog_flatten_dedup_inventory_and_case(spark):
    links = [{"guid": "x", "type_name": "t", "qualified_name": "q1"}, None]
    rows = [
        entity("p1", "Process", "snowflake_query_from_a", inputs=links, outputs=[]),
        entity("p1", "Process", "snowflake_query_from_a", inputs=links, outputs=[]),
        entity("t1", "snowflake_table", "snowflake://h/databases/D/schemas/S/tables/Ab"),
        entity("t2", "snowflake_table", "snowflake://h/databases/D/schemas/S/tables/AB"),
        entity("n1", "thing", "no-scheme"),
    ]
    cat = catalog_df(spark, rows)
    assert C.dedup_catalog(cat).count() == 4
    flat = rows_of(C.catalog_process_links(cat), ["process_guid", "role", "position", "entity_guid"])
    assert flat == [("p1", "input", 0, "x"), ("p1", "input", 1, None)]
    inv = rows_of(C.catalog_inventory(cat), ["host", "type_name", "entities"])
    assert inv == sorted([(None, "Process", 1), ("h", "snowflake_table", 2), (None, "thing", 1)], key=repr)
    coll = C.catalog_case_collisions(cat).collect()
    assert len(coll) == 1 and coll[0]["spellings"] == sorted([rows[3]["qualified_name"], rows[2]["qualified_name"]])


def test_dangling_process_links_by_guid_by_name_and_incomplete(spark):
    links_in = [
        {"guid": "t1", "type_name": "snowflake_table", "qualified_name": "q-t1"},
        {"guid": "gone", "type_name": "snowflake_table", "qualified_name": "q-gone"},
        {"guid": None, "type_name": "snowflake_table", "qualified_name": "q-t1"},
        {"guid": None, "type_name": "snowflake_view", "qualified_name": "q-t1"},
        None,
    ]
    links_out = [{"guid": None, "type_name": None, "qualified_name": "q-x"}]
    rows = [
        entity("p1", "Process", "proc-1", inputs=links_in, outputs=links_out),
        entity("p1", "Process", "proc-1", inputs=links_in, outputs=links_out),
        entity("p2", "Process", "proc-2", inputs=[], outputs=None),
        entity("t1", "snowflake_table", "q-t1"),
        entity("t1", "snowflake_table", "q-t1"),
    ]
    got = rows_of(C.dangling_process_links(catalog_df(spark, rows)), ["process_guid", "role", "position", "entity_guid", "reason"])
    assert got == sorted(
        [
            ("p1", "input", 1, "gone", "unknown_guid"),
            ("p1", "input", 3, None, "unknown_name"),
            ("p1", "input", 4, None, "incomplete_reference"),
            ("p1", "output", 0, None, "incomplete_reference"),
        ],
        key=repr,
    )


@pytest.mark.parametrize("job", [jobs.edge_outcomes, jobs.plan_processes, jobs.process_names])
def test_long_names_are_not_moved_between_tasks(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and not any("process_qualified_name" in line for line in moves)


def test_processes_are_grouped_without_moving_their_keys(spark, data_dir):
    """The shuffle that brings a process's edges together carries neither the long key nor catalog guids."""
    plan = jobs.plan_processes(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(CASE WHEN" in plan
    assert "Exchange hashpartitioning(_groupingexpression" not in plan
    assert "min(guid" not in plan
