"""The catalog's move to a new host, and storage locations as catalog entities."""

import datetime as dt
import random

from edgewise import schemas
from edgewise.plans import migrate, sync
from edgewise.sources.tables import Warehouse, read_catalog
from helpers import access, catalog_df, dep, deps_df, entity, history_df, rows_of, stage, stages_df

OLD, NEW = "snowflake://old/", "snowflake://new/"


def moved_by_hand(rows):
    """The rule in plain Python: entities first, then every row and reference."""
    names = {r["guid"]: (r["type_name"], r["qualified_name"]) for r in rows}
    groups = {}
    for guid, (kind, name) in names.items():
        groups.setdefault((kind, name.replace(OLD, NEW)), []).append((OLD in name, guid))
    kept = {}
    for group in groups.values():
        if any(moved for moved, _ in group):
            kept.update({guid: min(group)[1] for _, guid in group})

    def links(side):
        return side and [x and (kept.get(x[0], x[0]), x[1], x[2] and x[2].replace(OLD, NEW)) for x in side]

    return sorted(
        (
            (r["guid"], r["type_name"], r["qualified_name"].replace(OLD, NEW), links(r["inputs"]), links(r["outputs"]))
            for r in rows if kept.get(r["guid"], r["guid"]) == r["guid"]
        ),
        key=repr,
    )


def plain(df):
    def links(side):
        return side and [x and tuple(x) for x in side]

    rows = [(r.guid, r.type_name, r.qualified_name, links(r.inputs), links(r.outputs)) for r in df.collect()]
    return sorted(rows, key=repr)


def test_move_matches_the_rule_in_plain_python(spark, scratch):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        name = rng.choice([OLD, OLD, NEW, "lake://x/"]) + rng.choice("abcdefgh")
        if rng.random() < 0.2:
            name = f"query_from_{OLD}{rng.choice('ab')}_to_{rng.choice([OLD, NEW])}c"
        sides = [
            rng.choice([None, [], [None]] + [[(f"g{rng.randrange(60):02}", "t", OLD + "a"), None, (None, None, None)]] * 3)
            for _ in range(2)
        ]
        rows += [entity(f"g{i:02}", rng.choice(["t", "u"]), name, "n", *sides)] * rng.choice([1, 1, 2])
    source = f"{scratch}/catalog"
    catalog_df(spark, rows).write.parquet(source)
    got = migrate.migrate_catalog_host(spark, source, f"{scratch}/moved", f"{scratch}/merged", "old", "new")
    assert plain(got) == moved_by_hand(rows) and got.schema == schemas.CATALOG_ENTITIES
    merged = {r.guid: r.kept_guid for r in spark.read.parquet(f"{scratch}/merged").collect()}
    assert merged and set(merged) == {r["guid"] for r in rows} - {r[0] for r in plain(got)}
    assert not set(merged.values()) & set(merged)
    again = migrate.migrate_catalog_host(spark, f"{scratch}/moved", f"{scratch}/same", f"{scratch}/none", "old", "new")
    assert rows_of(again) == rows_of(got) and spark.read.parquet(f"{scratch}/none").isEmpty()


def test_names_shared_before_the_move_stay_apart(spark, scratch):
    source = f"{scratch}/catalog"
    catalog_df(spark, [entity("a", "t", NEW + "x"), entity("b", "t", NEW + "x")]).write.parquet(source)
    got = migrate.migrate_catalog_host(spark, source, f"{scratch}/moved", f"{scratch}/merged", "old", "new")
    assert [r[0] for r in plain(got)] == ["a", "b"]


def test_storage_locations_are_linked_to_what_they_load(spark, scratch):
    def target(name):
        return f"snowflake://h/databases/PRD_RAW/schemas/S/tables/{name}"

    warehouse = Warehouse(
        deps_df(spark, [dep(None, None, "I", "INTEGRATION", "PRD_RAW", "S", n, "STAGE") for n in ("A", "B", "C", "D")]),
        stages_df(spark, [stage("PRD_RAW", "S", "A", "s3://one"), stage("PRD_RAW", "S", "B", "s3://one"),
                          stage("PRD_RAW", "S", "B", "s3://two"), stage("PRD_RAW", "S", "C", "s3://three"),
                          stage("PRD_RAW", "S", "D", None)]),
        history_df(spark, [access("PRD_RAW.S.X", "PRD_RAW.S.A")]),
    )
    known = [entity("g-a", "snowflake_table", target("A")), entity("g-b", "snowflake_table", target("B")),
             entity("g-d", "snowflake_table", target("D")), entity("g-two", "storage_path", "s3://two")]
    path = f"{scratch}/catalog"
    catalog_df(spark, known).write.parquet(path)
    when = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    rows = sync.publish_storage_lineage(spark, warehouse, path, "h", when).collect()
    paths = {r.qualified_name: r for r in rows if r.type_name == "storage_path"}
    loads = {r.qualified_name: r for r in rows if r.type_name == "SnowflakeStageLoadProcess"}
    assert set(paths) == {"s3://one"} and len(rows) == 4
    assert paths["s3://one"].name == "s3://one" and paths["s3://one"].inputs is None
    want = [("s3://one", "A", "g-a"), ("s3://one", "B", "g-b"), ("s3://two", "B", "g-b")]
    assert set(loads) == {f"snowflake_query_from_{url}_to_{target(n)}" for url, n, _ in want}
    for url, n, guid in want:
        row = loads[f"snowflake_query_from_{url}_to_{target(n)}"]
        assert row.name == f"Snowflake custom ingestion from {url} to prd_raw.s.{n.lower()}"
        source = "g-two" if url == "s3://two" else paths[url].guid
        assert [tuple(x) for x in row.inputs] == [(source, "storage_path", url)]
        assert [tuple(x) for x in row.outputs] == [(guid, "snowflake_table", target(n))]
    assert len({r.guid for r in rows}) == 4
    assert read_catalog(spark, path).count() == 8
    assert sync.publish_storage_lineage(spark, warehouse, path, "h", when).isEmpty()
    types = {r.name for r in spark.read.parquet(f"{path}_types").collect()}
    assert types == {"storage_path", "SnowflakeStageLoadProcess"}
