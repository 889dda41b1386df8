"""Operators over the catalog snapshot: cleaning, flattening, inventory and purge.

The exported snapshot repeats rows where its pages overlapped, and rows with
the same guid are exact copies. Operators that only need to know whether a
guid qualifies can therefore test each row on its own, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import names as N
from edgewise.functions import rules


def dedup_catalog(catalog: DataFrame) -> DataFrame:
    """One row per guid; copies of a guid are identical, so any copy will do."""
    return catalog.dropDuplicates(["guid"])


def catalog_process_links(catalog: DataFrame) -> DataFrame:
    """One row per input or output of each catalogued process, with its position in the list."""
    processes = dedup_catalog(catalog.where(F.col("inputs").isNotNull() | F.col("outputs").isNotNull()))
    roles = processes.select(
        F.col("guid").alias("process_guid"),
        F.col("type_name").alias("process_type_name"),
        F.explode(
            F.array(
                F.struct(F.lit("input").alias("role"), F.col("inputs").alias("links")),
                F.struct(F.lit("output").alias("role"), F.col("outputs").alias("links")),
            )
        ).alias("r"),
    )
    flat = roles.select(
        "process_guid", "process_type_name", F.col("r.role").alias("role"), F.posexplode("r.links").alias("position", "e")
    )
    return flat.select(
        "process_guid",
        "process_type_name",
        "role",
        F.col("position").cast("int").alias("position"),
        F.col("e.guid").alias("entity_guid"),
        F.col("e.type_name").alias("entity_type_name"),
        F.col("e.qualified_name").alias("entity_qualified_name"),
    )



def dangling_process_links(catalog: DataFrame) -> DataFrame:
    """Process inputs and outputs that resolve to no entity of the snapshot, with the reason.

    A reference that carries a guid must name a catalogued guid
    (``unknown_guid``). One without a guid, as a bulk upload writes them, must
    match an entity's type and qualified name (``unknown_name``). One that lacks
    the guid and either part of the name cannot be resolved at all
    (``incomplete_reference``).

    Every reference gets one lookup key, ``(kind, a, b)``: its guid, its type and
    name, or, when incomplete, its own process, role and position, which no
    entity carries. So the links are flattened once and checked with a single
    anti-join against the catalog's keys (each entity offers its guid key and its
    name key), and no NULL key can gather unresolvable references in one task.
    """
    links = catalog_process_links(catalog)
    guid, type_name, qualified = F.col("entity_guid"), F.col("entity_type_name"), F.col("entity_qualified_name")
    reason = (
        F.when(guid.isNotNull(), F.lit("unknown_guid"))
        .when(type_name.isNotNull() & qualified.isNotNull(), F.lit("unknown_name"))
        .otherwise(F.lit("incomplete_reference"))
    )

    def key(kind: str, a, b):
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))

    ref = (
        F.when(guid.isNotNull(), key("guid", guid, F.lit("")))
        .when(type_name.isNotNull() & qualified.isNotNull(), key("name", type_name, qualified))
        .otherwise(key("self", F.col("process_guid"), F.concat_ws("/", "role", F.col("position").cast("string"))))
    )
    offered = (
        catalog.select(
            F.explode(
                F.array(
                    key("guid", F.col("guid"), F.lit("")),
                    key("name", F.col("type_name"), F.col("qualified_name")),
                )
            ).alias("ref")
        )
        .where(F.col("ref.a").isNotNull() & F.col("ref.b").isNotNull())
        .distinct()
    )
    return (
        links.select("*", reason.alias("reason"), ref.alias("ref"))
        .join(offered, "ref", "left_anti")
        .drop("ref")
    )

def require_term(term: str) -> str:
    """A purge term must name something: empty or blank terms are rejected."""
    if term is None or not str(term).strip():
        raise ValueError("the purge term must not be empty or blank")
    return term


def is_hit(term: str):
    """A row is a purge hit when its qualified name contains ``term`` literally (case-sensitive)."""
    return F.coalesce(F.col("qualified_name").contains(F.lit(require_term(term))), F.lit(False))


def purge_hits(catalog: DataFrame, term: str = rules.PURGE_TERM) -> DataFrame:
    """Catalog entities whose qualified name contains ``term``: one row per guid."""
    return catalog.where(is_hit(term)).select("guid", "type_name", "qualified_name").dropDuplicates(["guid"])


def purge_survivors(catalog: DataFrame, term: str = rules.PURGE_TERM) -> DataFrame:
    """The snapshot without the hits' rows, everything else unchanged (repeats included).

    Copies of one guid share their qualified name, so testing each row is the
    same as testing its guid: a scan-side filter, no shuffle.
    """
    return catalog.where(~is_hit(term))


def purge_report(catalog: DataFrame, term: str = rules.PURGE_TERM) -> DataFrame:
    """What a purge would delete, by type: entities, and how many of them are processes."""
    hits = catalog.where(is_hit(term)).dropDuplicates(["guid"])
    return hits.groupBy("type_name").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("inputs").isNotNull() | F.col("outputs").isNotNull()).alias("processes"),
    )


def catalog_inventory(catalog: DataFrame) -> DataFrame:
    """Distinct entities per (source host, type)."""
    return (
        catalog.select(N.host_of(F.col("qualified_name")).alias("host"), "type_name", "guid")
        .distinct()
        .groupBy("host", "type_name")
        .agg(F.count(F.lit(1)).alias("entities"))
    )


def catalog_case_collisions(catalog: DataFrame) -> DataFrame:
    """Groups of qualified names that differ only in letter case, per type.

    Each group is one lowered name, so its spelling list stays as small as the
    number of case variants.
    """
    return (
        catalog.select("type_name", F.lower("qualified_name").alias("lowered_name"), "qualified_name", "guid")
        .groupBy("type_name", "lowered_name")
        .agg(
            F.array_sort(F.collect_set("qualified_name")).alias("spellings"),
            F.count_distinct("guid").alias("entities"),
        )
        .where(F.size("spellings") >= 2)
    )


def unaccessed_catalog_tables(
    catalog: DataFrame, history: DataFrame, host: str = rules.WAREHOUSE_HOST
) -> DataFrame:
    """Catalogued warehouse tables that no query in the history read or wrote.

    Access names are reduced to distinct, unquoted (database, schema, name)
    triples before the anti-join, so the join works on objects, not accesses.
    """
    pattern = "^snowflake://" + host.replace(".", r"\.") + r"/databases/([^/]*)/schemas/([^/]*)/tables/(.*)$"
    candidates = catalog.where(
        (F.col("type_name") == "snowflake_table")
        & F.col("qualified_name").startswith(f"snowflake://{host}/databases/")
        & F.col("qualified_name").rlike(pattern)
    ).select(
        "guid",
        "qualified_name",
        "name",
        F.regexp_extract("qualified_name", pattern, 1).alias("d"),
        F.regexp_extract("qualified_name", pattern, 2).alias("s"),
        F.regexp_extract("qualified_name", pattern, 3).alias("n"),
    )
    names = (
        history.select(F.explode(F.array("source_object_name", "modified_object_name")).alias("o"))
        .where(F.col("o").isNotNull())
        .distinct()
    )
    accessed = names.select(
        N.unquote_identifier(N.name_piece("o", 1)).alias("d"),
        N.unquote_identifier(N.name_piece("o", 2)).alias("s"),
        N.unquote_identifier(N.name_piece("o", 3)).alias("n"),
    )
    return (
        candidates.join(accessed, ["d", "s", "n"], "left_anti")
        .select("guid", "qualified_name", "name")
        .dropDuplicates(["guid"])
    )
