"""Giving every lineage endpoint and every edge its catalog names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import names as N
from edgewise.functions import rules

_SIDES = {
    "src": ("referenced_database", "referenced_schema", "referenced_object_name", "referenced_object_domain"),
    "dst": ("referencing_database", "referencing_schema", "referencing_object_name", "referencing_object_domain"),
}


def endpoint_columns(side: str, host: str) -> list:
    """Qualified, type and display names of one side of an edge, prefixed ``src_`` or ``dst_``."""
    db, schema, name, domain = (F.col(c) for c in _SIDES[side])
    return [
        N.qualified_name(db, schema, name, domain, host).alias(f"{side}_qualified_name"),
        N.type_name(domain).alias(f"{side}_type_name"),
        N.display_name(db, schema, name).alias(f"{side}_display_name"),
    ]


def with_endpoint_names(edges: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Edges plus the names of both endpoints and of the process each edge becomes.

    A narrow projection: every name is a built-in string expression, evaluated
    where the edge already is.
    """
    named = edges.select("*", *endpoint_columns("src", host), *endpoint_columns("dst", host))
    return named.select(
        "*",
        N.process_qualified_name(F.col("src_qualified_name"), F.col("dst_qualified_name")).alias(
            "process_qualified_name"
        ),
        N.process_name(F.col("src_display_name"), F.col("dst_display_name")).alias("process_name"),
        N.process_type(F.col("referenced_object_domain"), F.col("referencing_object_domain")).alias(
            "process_type"
        ),
    )


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct (database, schema, name, domain) at either end of the edges."""
    def side(s: str) -> DataFrame:
        return edges.select(*[F.col(c).alias(a) for c, a in zip(_SIDES[s], ("database", "schema", "name", "domain"))])

    return side("src").unionByName(side("dst")).distinct()


def endpoint_names(edges: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """Every endpoint's catalog qualified name, type name and display name.

    Endpoints are deduplicated before they are named, so each name is built once.
    """
    ep = endpoints(edges)
    return ep.select(
        "database",
        "schema",
        "name",
        "domain",
        N.qualified_name(F.col("database"), F.col("schema"), F.col("name"), F.col("domain"), host).alias(
            "qualified_name"
        ),
        N.type_name(F.col("domain")).alias("type_name"),
        N.display_name(F.col("database"), F.col("schema"), F.col("name")).alias("display_name"),
    )


def process_names(edges: DataFrame, host: str = rules.WAREHOUSE_HOST) -> DataFrame:
    """The process each distinct (source, target) pair becomes, and its type.

    Edges that differ only in stage URL or dependency type give one row.
    """
    named = with_endpoint_names(edges, host)
    # All names begin alike. Left out while rows are compared, these beginnings take no memory there.
    beginnings = {"src_qualified_name": f"snowflake://{host}/", "dst_qualified_name": f"snowflake://{host}/", "process_name": N.PROCESS_NAME_START}
    rests = [F.substr(c, F.lit(len(start) + 1)).alias(c) for c, start in beginnings.items()]
    source, target, name = (F.concat(F.lit(start), c) for c, start in beginnings.items())
    return named.select(*rests, "process_type").distinct().select(
        source.alias("source_qualified_name"),
        target.alias("target_qualified_name"),
        N.process_qualified_name(source, target).alias("process_qualified_name"),
        name.alias("process_name"),
        "process_type",
    )
