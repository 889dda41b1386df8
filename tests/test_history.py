import datetime as dt

from pyspark.sql import functions as F

from edgewise.operators import history as H
from edgewise.operators.catalog import unaccessed_catalog_tables
from edgewise.sources.tables import load_warehouse
from helpers import access, catalog_df, entity, history_df


def close(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_estimates_lie_within_five_percent(spark, data_dir):
    history = load_warehouse(spark, f"{data_dir}/sf0.01").history
    exact = {
        r.source_object_name: r for r in history.where("source_object_name is not null").groupBy("source_object_name").agg(
            F.count_distinct("modified_object_name").alias("targets"), F.count_distinct("user_name").alias("users"),
            F.count_distinct("query_id").alias("queries")).collect()
    }
    fanout, readers = H.approx_fanout(history).collect(), H.approx_object_readers(history).collect()
    assert {r.object_name for r in fanout} == {r.object_name for r in readers} == set(exact)
    assert all(close(r.approx_targets, exact[r.object_name].targets) for r in fanout)
    assert all(close(r.approx_users, exact[r.object_name].users) for r in readers)
    assert all(close(r.approx_queries, exact[r.object_name].queries) for r in readers)


def test_edges_per_database_and_most_read_objects(spark):
    rows = [access("PRD_RAW.S.HUB", f"PRD_INT.S.T{i % 50}") for i in range(150)]
    rows += [access(f"PRD_INT.S.T{i}", "PRD_PDT.S.R") for i in range(49)] + [access(None, "PRD_RAW.S.HUB")]
    history = history_df(spark, rows)
    edges = {r.database: r.approx_edges for r in H.approx_edges_per_database(history).collect()}
    assert set(edges) == {"PRD_RAW", "PRD_INT"} and close(edges["PRD_RAW"], 50) and close(edges["PRD_INT"], 49)
    assert [tuple(r) for r in H.approx_top_sources(history).collect()] == [("PRD_RAW.S.HUB", 150.0)]


def test_tables_that_no_query_touched(spark):
    def table(guid, name, kind="snowflake_table"):
        return entity(guid, kind, f"snowflake://h/databases/D/schemas/S/tables/{name}")

    catalog = catalog_df(spark, [table("a", "READ"), table("b", "written"), table("c", "IDLE"), table("c", "IDLE"),
                                 table("d", "VIEW", "snowflake_view")])
    history = history_df(spark, [access("D.S.READ", 'D.S."written"')])
    assert [r.guid for r in unaccessed_catalog_tables(catalog, history, "h").collect()] == ["c"]


def test_outdated_objects(spark):
    day = lambda d: dt.datetime(2026, 10, d)
    rows = [
        access("PRD_A.S.SRC", "PRD_B.S.OLD", ts=day(2)), access("PRD_A.S.SRC", "PRD_B.S.FRESH", ts=day(5)),
        access("PRD_A.S.TWO", "PRD_B.S.OLD", ts=day(1)), access(None, "PRD_A.S.SRC", ts=day(4)),
        access("OTHER.S.X", "PRD_A.S.TWO", ts=day(3)), access("PRD_A.S.NEVER", "PRD_B.S.OLD", ts=day(1)),
        access("PRD_B.S.FRESH", "PRD_C.S.SAME", ts=day(5)),
    ]
    got = H.outdated_objects(history_df(spark, rows + rows)).collect()
    assert [tuple(r) for r in got] == [("PRD_B", "S", "OLD", day(2), 2, day(4))]


def test_late_rows_are_judged_by_arrival_not_by_order(spark):
    at = lambda d, h, m=0: dt.datetime(2026, 10, d, h, m, tzinfo=dt.timezone.utc)
    rows = [
        access("A.S.X", "A.S.Y", "old", ts=at(1, 9)), access("A.S.X", "A.S.Y", "new", ts=at(1, 12)),
        access("A.S.X", "A.S.Y", "same time", ts=at(1, 8)), access("A.S.X", "A.S.Y", "just in time", ts=at(1, 11)),
        access("A.S.X", "A.S.Y", "next day", ts=at(1, 10, 30)), access("A.S.X", "A.S.Y", "never arrives", ts=at(1, 1)),
    ]
    arrivals = spark.createDataFrame(
        [("old", at(1, 13)), ("new", at(1, 12, 5)), ("same time", at(1, 12, 5)), ("just in time", at(1, 14)),
         ("next day", at(2, 3)), ("next day", at(3, 3)), ("old", at(1, 15))], "query_id string, arrived_at timestamp")
    got = H.late_access_rows(history_df(spark, rows + rows[:1]), arrivals).collect()
    assert sorted((r.query_id, r.behind_seconds) for r in got) == [("next day", 5400.0), ("old", 10800.0), ("old", 10800.0)]


def test_flattening_raw_logs(spark):
    obj = "array<struct<id bigint, name string, domain string>>"
    schema = f"query_id string, query_start_time timestamp, user_name string, objects_read {obj}, objects_written {obj}"
    t, a, b, w = dt.datetime(2026, 10, 1), (1, "A", "Table"), (2, None, "View"), (3, "W", "Table")
    logs = [("both", t, "u", [a, b], [w]), ("both", t, "u", [a], [w]), ("read", t, "u", [a, a], []),
            ("write", t, "u", None, [w]), ("none", t, "u", [], None)]
    flat = H.flatten_access_log(spark.createDataFrame(logs, schema)).collect()
    nothing = (None, None, None)
    assert sorted([(r[0], *r[3:]) for r in flat], key=repr) == sorted(
        [("both", *a, *w), ("both", *b, *w), ("read", *a, *nothing), ("write", *nothing, *w)], key=repr)
