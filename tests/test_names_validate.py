import pytest
from pyspark.sql import functions as F

from edgewise.functions import names as N
from edgewise.operators import validate as V
from edgewise.operators.naming import endpoint_names

CASES = [
    ("TABLE", "tables/N", "snowflake_table"),
    ("VIEW", "views/N", "snowflake_view"),
    ("STAGE", "stages/@N", "snowflake_stage"),
    ("stage", "stages/N", "snowflake_stage"),
    ("MATERIALIZED VIEW", "materialized views/N", "snowflake_view"),
    ("EXTERNAL TABLE", "external tables/N", "snowflake_external_table"),
]


def test_name_table(spark):
    df = spark.createDataFrame([("D", "S", "N", dom) for dom, _, _ in CASES], "db string, sch string, nm string, dom string")
    got = df.select(
        "dom",
        N.qualified_name("db", "sch", "nm", "dom", "h").alias("q"),
        N.type_name("dom").alias("t"),
        N.display_name("db", "sch", "nm").alias("d"),
    ).collect()
    by_dom = {r["dom"]: r for r in got}
    for dom, tail, type_name in CASES:
        r = by_dom[dom]
        assert r["q"] == "snowflake://h/databases/D/schemas/S/" + tail
        assert r["t"] == type_name
        assert r["d"] == "d.s.n"


def test_null_location_prints_none(spark):
    df = spark.createDataFrame([(None, None, "n", "TABLE")], "db string, sch string, nm string, dom string")
    r = df.select(N.qualified_name("db", "sch", "nm", "dom", "h").alias("q"), N.display_name("db", "sch", "nm").alias("d")).first()
    assert r["q"] == "snowflake://h/databases/None/schemas/None/tables/n"
    assert r["d"] == "none.none.n"


def test_process_type_and_names(spark):
    df = spark.createDataFrame([("STAGE", "TABLE"), ("TABLE", "STAGE"), ("TABLE", "VIEW")], "a string, b string")
    got = [r[0] for r in df.select(N.process_type("a", "b")).collect()]
    assert got == ["SnowflakeStageLoadProcess", "SnowflakeStageLoadProcess", "Process"]
    r = spark.range(1).select(
        N.process_name(F.lit("a.b.c"), F.lit("d.e.f")).alias("n"), N.process_qualified_name(F.lit("x"), F.lit("y")).alias("q")
    ).first()
    assert r["n"] == "Snowflake custom ingestion from a.b.c to d.e.f"
    assert r["q"] == "snowflake_query_from_x_to_y"


def test_placeholder_guid_is_stable_and_marked(spark):
    df = spark.createDataFrame([("Process", "q1"), ("Process", "q2")], "t string, q string")
    g = [r[0] for r in df.select(N.placeholder_guid(F.col("t"), F.col("q"))).collect()]
    assert all(x.startswith("-") and len(x) == 37 for x in g) and g[0] != g[1]


def _edges(spark, rows, schema=None):
    schema = schema or ", ".join(f"{c} string" for c in V.VALIDATED_COLUMNS)
    return spark.createDataFrame(rows, schema)


GOOD = ("PRD_RAW", "S", "A", "TABLE", "PRD_INT", "S", "B", "TABLE", None, "BY_NAME", "h")


def test_validation_rejects_null_required_missing_or_non_string_columns(spark):
    with pytest.raises(V.LineageValidationError, match="dependency_type"):
        V.check_edges(_edges(spark, [GOOD[:9] + (None, "h")]))
    with pytest.raises(V.LineageValidationError, match="host"):
        V.check_edges(_edges(spark, [GOOD]).drop("host"))
    typed = _edges(spark, [GOOD]).withColumn("referenced_object_name", F.lit(1))
    with pytest.raises(V.LineageValidationError, match="referenced_object_name"):
        V.check_edges(typed)


def test_validation_accepts_missing_url_extra_columns_and_null_location(spark):
    V.check_edges(_edges(spark, [GOOD]).drop("stage_url"))
    V.check_edges(_edges(spark, [GOOD]).withColumn("extra", F.lit(1)))
    V.check_edges(_edges(spark, [(None,) + GOOD[1:]]))
    report = {r["column_name"]: r for r in V.validation_report(_edges(spark, [GOOD]).drop("stage_url")).collect()}
    assert report["stage_url"]["null_rows"] is None and not report["stage_url"]["violation"]


def test_quarantine_splits_rows_exactly(spark):
    bad = GOOD[:2] + (None,) + GOOD[3:9] + (None, "h")
    edges = _edges(spark, [GOOD, bad, bad])
    good, quarantined = V.split_quarantine(edges)
    assert good.count() == 1
    rows = quarantined.collect()
    assert len(rows) == 1 and rows[0]["reason"] == "referenced_object_name,dependency_type"


def test_endpoint_names_dedupe_both_ends(spark):
    edges = _edges(spark, [GOOD, GOOD[:4] + ("PRD_RAW", "S", "A", "TABLE") + GOOD[8:]]).drop("host")
    assert endpoint_names(edges, "h").count() == 2
