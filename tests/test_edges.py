import itertools
import random

from edgewise.operators import edges as E
from helpers import access, dep, deps_df, history_df, rows_of, stage, stages_df

STAGES = [
    stage("PRD_RAW", "LAND", "ORDERS", "s3://o"),
    stage("PRD_INT", "WORK", "ITEMS", "s3://i"),
    stage("DEV_RAW", "LAND", "SANDBOX", "s3://x"),
]
D1 = dep("PRD_RAW", "S", "T", "TABLE", "PRD_INT", "S", "V", "VIEW")


def declared(spark, deps, stages=STAGES):
    return rows_of(E.declared_edges(deps_df(spark, deps), stages_df(spark, stages)))


def row(db, sch, nm, dom, tdb, tsch, tnm, tdom, url=None, dt="BY_NAME"):
    return (db, sch, nm, dom, tdb, tsch, tnm, tdom, url, dt)


def test_plain_dependency_passes_unchanged(spark):
    assert declared(spark, [D1]) == [row("PRD_RAW", "S", "T", "TABLE", "PRD_INT", "S", "V", "VIEW")]


def test_integration_loading_a_stage_becomes_stage_to_table(spark):
    d2 = dep(None, None, "AZ_SI_STO", "INTEGRATION", "PRD_RAW", "LAND", "ORDERS", "STAGE", "BY_ID")
    assert declared(spark, [d2]) == [
        row("PRD_RAW", "LAND", "ORDERS", "STAGE", "PRD_RAW", "LAND", "ORDERS", "TABLE", "s3://o", "BY_ID")
    ]


def test_unfiltered_integration_yields_one_row_per_stage_location(spark):
    d3 = dep(None, None, "AZ_LINK", "INTEGRATION", "PRD_RAW", "LAND", "ORDERS", "STAGE", "BY_ID")
    assert declared(spark, [d3]) == sorted([
        row("PRD_INT", "WORK", "AZ_LINK", "STAGE", "PRD_RAW", "LAND", "ORDERS", "TABLE", None, "BY_ID"),
        row("PRD_RAW", "LAND", "ORDERS", "STAGE", "PRD_RAW", "LAND", "ORDERS", "TABLE", "s3://o", "BY_ID"),
    ], key=repr)


def test_target_named_like_a_stage_gains_a_renamed_source(spark):
    d4 = dep("PRD_RAW", "S", "T", "TABLE", "PRD_INT", "S", "ITEMS", "VIEW")
    assert sorted(declared(spark, [d4]), key=repr) == sorted([
        row("PRD_RAW", "S", "ITEMS", "TABLE", "PRD_INT", "S", "ITEMS", "VIEW", "s3://i"),
        row("PRD_RAW", "S", "T", "TABLE", "PRD_INT", "S", "ITEMS", "VIEW"),
    ], key=repr)
    only_items = [stage("PRD_INT", "WORK", "ITEMS", "s3://i")]
    assert declared(spark, [d4], only_items) == [row("PRD_RAW", "S", "ITEMS", "TABLE", "PRD_INT", "S", "ITEMS", "VIEW", "s3://i")]


def test_scope_is_on_trimmed_target_database_and_keeps_padding(spark):
    assert declared(spark, [dict(D1, referencing_database="DEV_RAW")]) == []
    padded = declared(spark, [dict(D1, referencing_database=" PRD_INT ")])
    assert padded == [row("PRD_RAW", "S", "T", "TABLE", " PRD_INT ", "S", "V", "VIEW")]


def test_no_in_scope_stage_means_no_declared_edges(spark):
    assert declared(spark, [D1], [stage("DEV_RAW", "LAND", "SANDBOX", "s3://x")]) == []
    assert declared(spark, [D1], []) == []


def test_null_and_integration_named_sources_are_dropped(spark):
    assert declared(spark, [dict(D1, referenced_object_name=None)]) == []
    # '_' is a LIKE wildcard, so XSIXSTO is excluded too.
    assert declared(spark, [dict(D1, referenced_object_name="XSIXSTO")]) == []
    assert len(declared(spark, [dict(D1, referenced_object_name="SI_STO")])) == 1


def _brute_declared(deps, stages):
    scope = {"PRD_RAW", "PRD_INT", "PRD_PDT"}

    def like_si_sto(s):
        return any(
            len(s) >= i + 7 and s[i + 1 : i + 3] == "SI" and s[i + 4 : i + 7] == "STO" for i in range(len(s))
        )

    out = set()
    for d, s in itertools.product(deps, stages):
        if d["referencing_database"] is None or d["referencing_database"].strip(" ") not in scope:
            continue
        if s["stage_catalog"] is None or s["stage_catalog"].strip(" ") not in scope:
            continue
        match = s["stage_name"] is not None and s["stage_name"] == d["referencing_object_name"]
        name = s["stage_name"] if match else d["referenced_object_name"]
        r = (
            d["referenced_database"] if d["referenced_database"] is not None else s["stage_catalog"],
            d["referenced_schema"] if d["referenced_schema"] is not None else s["stage_schema"],
            name,
            "STAGE" if d["referenced_object_domain"] == "INTEGRATION" else d["referenced_object_domain"],
            d["referencing_database"],
            d["referencing_schema"],
            d["referencing_object_name"],
            "TABLE" if d["referencing_object_domain"] == "STAGE" else d["referencing_object_domain"],
            s["stage_url"] if match else None,
            d["dependency_type"],
        )
        if name is not None and not like_si_sto(name):
            out.add(r)
    return sorted(out, key=repr)


def test_declared_edges_equal_the_full_product_on_random_inputs(spark):
    rng = random.Random(7)
    vals = [None, "A", "B"]
    for _ in range(6):
        stages = [
            stage(rng.choice(["PRD_RAW", "PRD_INT", " PRD_PDT", "DEV"]), rng.choice(["S", "T", None]),
                  rng.choice(vals), rng.choice(["u1", "u2", None]))
            for _ in range(rng.randint(0, 5))
        ]
        deps = [
            dep(rng.choice([None, "D"]), rng.choice([None, "S"]), rng.choice(vals + ["X_SI_STO"]),
                rng.choice(["INTEGRATION", "TABLE"]), rng.choice(["PRD_RAW", "DEV"]), "S", rng.choice(vals),
                rng.choice(["STAGE", "VIEW"]))
            for _ in range(rng.randint(0, 6))
        ]
        got = sorted(declared(spark, deps, stages), key=repr)
        assert got == _brute_declared(deps, stages)


def observed(spark, pairs):
    return rows_of(E.observed_edges(history_df(spark, [access(s, d) for s, d in pairs])))


def obs(s, t):
    return (*s.split("."), "TABLE", *t.split("."), "TABLE", "NULL", "BY_NAME")


def test_observed_edges_cases(spark):
    assert observed(spark, [("PRD_RAW.S.A", "PRD_INT.S.B")] * 2) == [obs("PRD_RAW.S.A", "PRD_INT.S.B")]
    assert observed(spark, [("PRD_RAW.S.A", "PRD_RAW.S.A")]) == []
    assert observed(spark, [("PRD_RAW.S.A", None), (None, "PRD_RAW.S.A")]) == []
    assert observed(spark, [("DEV_RAW.S.A", "PRD_RAW.S.B"), ("prd_raw.s.a", "PRD_RAW.S.B"), ("PRD", "PRD_RAW.S.B")]) == []
    assert observed(spark, [("PRD_RAW.S.A", "DEV_RAW.S.B")]) == [obs("PRD_RAW.S.A", "DEV_RAW.S.B")]
    assert observed(spark, [("PRDX.S.A", "PRD_RAW.S.B")]) == [obs("PRDX.S.A", "PRD_RAW.S.B")]
    assert observed(spark, [("PRD_RAW.S.A", "PRD_INT.S.TEMPLATE")]) == []
    assert observed(spark, [("PRD_RAW.S.A", "PRD_INT.S.TEMP")]) == [obs("PRD_RAW.S.A", "PRD_INT.S.TEMP")]
    assert observed(spark, [("PRD_RAW.S.EVENTS_1", "PRD_INT.S.B")]) == []
    assert observed(spark, [("PRD_RAW.S.EVENTS", "PRD_INT.S.B")]) == [obs("PRD_RAW.S.EVENTS", "PRD_INT.S.B")]
    for noisy in ('PRD_RAW.S."Q"', "PRD_RAW.S.X_AVSESSIONS_1", "PRD_RAW.S.X_VISITS_1"):
        assert observed(spark, [(noisy, "PRD_INT.S.B"), ("PRD_INT.S.B", noisy)]) == []


def test_observed_edges_split_names_into_three_parts(spark):
    got = observed(spark, [("PRD_RAW.A", "PRD_INT.S.B"), ("PRD_RAW.S.A.X", "PRD_INT.S.B"), ("PRD_RAW.S.A", "PRD_INT.S.B")])
    assert got == sorted([
        ("PRD_RAW", "A", "", "TABLE", "PRD_INT", "S", "B", "TABLE", "NULL", "BY_NAME"),
        ("PRD_RAW", "S", "A", "TABLE", "PRD_INT", "S", "B", "TABLE", "NULL", "BY_NAME"),
    ], key=repr)


def test_view_keeps_declared_null_url_and_observed_text_null_apart(spark):
    deps = deps_df(spark, [dep("PRD_RAW", "S", "A", "TABLE", "PRD_INT", "S", "B", "TABLE")])
    hist = history_df(spark, [access("PRD_RAW.S.A", "PRD_INT.S.B")])
    view = E.lineage_view(deps, stages_df(spark, STAGES), hist)
    assert sorted(r["stage_url"] or "<null>" for r in view.collect()) == ["<null>", "NULL"]
    assert view.columns == E.EDGE_COLUMNS


def test_observed_plan_has_no_join_and_pushes_the_scope_prefix(spark, data_dir):
    from edgewise.sources.tables import load_warehouse

    df = E.observed_edges(load_warehouse(spark, f"{data_dir}/sf0.001").history)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "StringStartsWith(source_object_name,PRD)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_stage_names_with_several_urls(spark):
    import datetime as dt

    from edgewise.operators.stages import stage_url_conflicts

    rows = [
        stage("PRD_RAW", "LAND", "ORDERS", "s3://b"),
        stage("PRD_RAW", "LAND", "ORDERS", "s3://a", deleted=dt.datetime(2026, 1, 1)),
        stage("PRD_INT", "WORK", "ORDERS", None),
        stage("PRD_RAW", "LAND", "ITEMS", "s3://i"),
        stage("PRD_RAW", "LAND", "ITEMS", "s3://i"),
        stage("DEV_RAW", "LAND", "ITEMS", "s3://x"),
    ]
    got = [tuple(r) for r in stage_url_conflicts(stages_df(spark, rows)).collect()]
    assert got == [("ORDERS", ["s3://a", "s3://b", None], 3, 3, 2)]


def test_integration_stage_coverage_pairs_integrations_with_their_stages(spark):
    from edgewise.functions.rules import STAGE_LOAD_PROCESS
    from edgewise.operators.stages import integration_stage_coverage
    from helpers import catalog_df, entity

    host = "h"
    deps = [
        dep(None, None, "S3_LINK", "INTEGRATION", "PRD_RAW", "LAND", "ORDERS", "STAGE"),
        dep(None, None, "S3_LINK", "INTEGRATION", "PRD_RAW", "LAND", "ORDERS", "STAGE"),
        dep(None, None, "GCS_LINK", "INTEGRATION", " PRD_INT", "WORK", "NOSUCH", "STAGE"),
        dep(None, None, "AZ_SI_STORAGE", "INTEGRATION", "PRD_PDT", "CORE", "HIDDEN_SI_STO_1", "STAGE"),
        dep(None, None, "DEV_LINK", "INTEGRATION", "DEV_RAW", "LAND", "ORDERS", "STAGE"),
        dep("PRD_RAW", "LAND", "T1", "TABLE", "PRD_RAW", "LAND", "ORDERS", "VIEW"),
    ]
    stages = [
        stage("PRD_RAW", "LAND", "ORDERS", "s3://a"),
        stage("PRD_INT", "WORK", "ORDERS", None),
        stage("PRD_PDT", "CORE", "HIDDEN_SI_STO_1", "s3://h"),
        stage("DEV_RAW", "LAND", "NOSUCH", "s3://x"),
    ]
    published = (
        f"snowflake_query_from_snowflake://{host}/databases/PRD_RAW/schemas/LAND/stages/@ORDERS"
        f"_to_snowflake://{host}/databases/PRD_RAW/schemas/LAND/tables/ORDERS"
    )
    catalog = catalog_df(spark, [entity("p1", STAGE_LOAD_PROCESS, published), entity("p1", STAGE_LOAD_PROCESS, published)])
    out = integration_stage_coverage(deps_df(spark, deps), stages_df(spark, stages), catalog, host)
    got = rows_of(out, ["integration_name", "stage_database", "stage_name", "loads_stage", "source_database",
                        "source_schema", "stage_url", "process_type", "published"])
    assert got == sorted(
        [
            ("S3_LINK", "PRD_RAW", "ORDERS", True, "PRD_RAW", "LAND", "s3://a", STAGE_LOAD_PROCESS, True),
            ("S3_LINK", "PRD_RAW", "ORDERS", True, "PRD_INT", "WORK", None, STAGE_LOAD_PROCESS, False),
            ("GCS_LINK", " PRD_INT", "NOSUCH", False, None, None, None, None, False),
            ("AZ_SI_STORAGE", "PRD_PDT", "HIDDEN_SI_STO_1", False, None, None, None, None, False),
        ],
        key=repr,
    )
    assert out.where("published").collect()[0]["process_qualified_name"] == published


def test_another_scope_pattern_finds_its_own_edges(spark):
    history = history_df(spark, [access("DEV_A.S.T", "DEV_B.S.U"), access("PRD_A.S.T", "PRD_B.S.U"), access("DEVXA.S.T", "X.S.U")])
    found = rows_of(E.observed_edges(history, scope_pattern="DEV_%"))
    assert sorted(r[0] for r in found) == ["DEVXA", "DEV_A"]
    assert len(rows_of(E.observed_edges(history, scope_pattern="%"))) == 3
