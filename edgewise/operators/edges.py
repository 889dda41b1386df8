"""Deriving lineage edges: "object A feeds object B".

Two branches make up the lineage view:

* **declared** edges pair each declared object dependency with the storage
  stages of the production databases, so that a storage integration that loads
  a stage becomes a "stage loads table" edge;
* **observed** edges come from query access history: an object read by a query
  that writes another object feeds that object.

The view is the distinct union of both, ten string columns in fixed order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions import rules
from edgewise.functions.names import split_object_name
from edgewise.schemas import EDGE_COLUMNS
from edgewise.session import broadcast_if_small


def _like(col: Column, pattern: str) -> Column:
    """``col LIKE pattern``, after cheaper tests for the text that the pattern spells out.

    The literal beginning of the pattern also lets Parquet skip row groups.
    """
    if "\\" in pattern:
        return col.like(pattern)
    literals = re.split("[%_]", pattern)
    cond = col.like(pattern)
    longest = max(literals, key=len)
    if longest:
        cond = col.contains(longest) & cond
    return col.startswith(literals[0]) & cond if literals[0] else cond


def _not_like_any(col: Column, patterns: Sequence[str]) -> Column:
    return reduce(lambda acc, p: acc & ~_like(col, p), patterns, F.lit(True))


def _remap(col: Column, rewrite: tuple[str, str]) -> Column:
    old, new = rewrite
    return F.when(col == F.lit(old), F.lit(new)).otherwise(col)


# ---------------------------------------------------------------- observed branch


def history_edge_filter(
    history: DataFrame,
    scope_pattern: str = rules.HISTORY_SCOPE_PATTERN,
    noise_patterns: Sequence[str] = rules.HISTORY_NOISE_PATTERNS,
) -> Column:
    """The condition under which an access-history row yields an observed edge.

    The source must be named like ``scope_pattern``, the row must write an object
    other than the one it reads, and neither name may be a noise table. Patterns
    are SQL LIKE, so ``_`` matches any character.
    """
    src = F.col("source_object_name")
    dst = F.col("modified_object_name")
    cond = _like(src, scope_pattern) & dst.isNotNull() & (src != dst)
    return cond & _not_like_any(src, noise_patterns) & _not_like_any(dst, noise_patterns)


def observed_edge_columns() -> list[Column]:
    """The ten view columns of an observed edge, from one access-history row."""
    s_db, s_schema, s_name = split_object_name("source_object_name")
    t_db, t_schema, t_name = split_object_name("modified_object_name")
    return [
        s_db.alias("referenced_database"),
        s_schema.alias("referenced_schema"),
        s_name.alias("referenced_object_name"),
        F.lit(rules.OBSERVED_DOMAIN).alias("referenced_object_domain"),
        t_db.alias("referencing_database"),
        t_schema.alias("referencing_schema"),
        t_name.alias("referencing_object_name"),
        F.lit(rules.OBSERVED_DOMAIN).alias("referencing_object_domain"),
        F.lit(rules.OBSERVED_STAGE_URL).alias("stage_url"),
        F.lit(rules.OBSERVED_DEPENDENCY_TYPE).alias("dependency_type"),
    ]


def observed_key_columns() -> list[Column]:
    """The six name columns of an observed edge (source and target database, schema, name)."""
    s_db, s_schema, s_name = split_object_name("source_object_name")
    t_db, t_schema, t_name = split_object_name("modified_object_name")
    return [
        s_db.alias("referenced_database"),
        s_schema.alias("referenced_schema"),
        s_name.alias("referenced_object_name"),
        t_db.alias("referencing_database"),
        t_schema.alias("referencing_schema"),
        t_name.alias("referencing_object_name"),
    ]


def observed_rows(history: DataFrame, **filters) -> DataFrame:
    """One observed edge per qualifying access row, repeats kept."""
    return history.where(history_edge_filter(history, **filters)).select(*observed_edge_columns())


def observed_edges(history: DataFrame, **filters) -> DataFrame:
    """Table-to-table edges observed in access history, one row per distinct edge.

    A read/write pair only ever contributes its own source name, so no self-join
    of the history is needed: one filtered scan, a projection, and one
    aggregation whose partial (map-side) stage collapses the hot pairs.
    """
    return observed_rows(history, **filters).distinct()


# ---------------------------------------------------------------- declared branch


def in_scope(col: str, databases: Sequence[str]) -> Column:
    """Whether the database, outer blanks aside, is one of ``databases``."""
    return F.trim(F.col(col)).isin(*databases)


def scoped_stages(stages: DataFrame, databases: Sequence[str] = rules.PRODUCTION_DATABASES) -> DataFrame:
    """Stages of the in-scope databases, dropped ones included, reduced to the four columns lineage uses."""
    return stages.where(in_scope("stage_catalog", databases)).select(
        "stage_catalog", "stage_schema", "stage_name", "stage_url"
    )


def declared_columns(d: DataFrame, name: Column, url: Column, database: Column, schema: Column) -> list[Column]:
    return [
        database.alias("referenced_database"),
        schema.alias("referenced_schema"),
        name.alias("referenced_object_name"),
        _remap(d["referenced_object_domain"], rules.SOURCE_DOMAIN_REWRITE).alias("referenced_object_domain"),
        d["referencing_database"].alias("referencing_database"),
        d["referencing_schema"].alias("referencing_schema"),
        d["referencing_object_name"].alias("referencing_object_name"),
        _remap(d["referencing_object_domain"], rules.TARGET_DOMAIN_REWRITE).alias("referencing_object_domain"),
        url.alias("stage_url"),
        d["dependency_type"].alias("dependency_type"),
    ]


DEPENDENCY_COLUMNS = [
    "referenced_database",
    "referenced_schema",
    "referenced_object_name",
    "referenced_object_domain",
    "referencing_database",
    "referencing_schema",
    "referencing_object_name",
    "referencing_object_domain",
    "dependency_type",
]


def sole_name() -> Column:
    """The stage name shared by every stage of a group, or NULL when they differ or one is NULL."""
    return F.when(
        (F.count(F.lit(1)) == F.count("stage_name")) & (F.min("stage_name") == F.max("stage_name")),
        F.min("stage_name"),
    ).alias("sole_name")


def _unmatched_rows(deps: DataFrame, stages: DataFrame, exclude_pattern: str) -> DataFrame:
    """Rows of (dependency, stage) pairs whose stage name is not the dependency's target name.

    Such a row keeps the dependency's source name and has no URL; only a NULL
    source database or schema takes the stage's. So a dependency with a full
    location needs one test against all stages ("is there a stage with another
    name?"), and the others one row per stage location, never the full product.
    """
    named = deps.where(
        F.col("referenced_object_name").isNotNull() & ~F.col("referenced_object_name").like(exclude_pattern)
    ).select(*DEPENDENCY_COLUMNS)

    def unmatched(sole: Column) -> Column:
        return ~F.coalesce(sole == F.col("referencing_object_name"), F.lit(False))

    located = named.where(F.col("referenced_database").isNotNull() & F.col("referenced_schema").isNotNull())
    # A global aggregate is at most one row; filtering on the count drops it when no stage is in scope.
    summary = stages.agg(F.count(F.lit(1)).alias("n"), sole_name()).where("n > 0").select("sole_name")
    full = located.join(F.broadcast(summary), unmatched(F.col("sole_name")), "inner")
    full_rows = full.select(
        *declared_columns(
            full,
            full["referenced_object_name"],
            F.lit(None).cast("string"),
            full["referenced_database"],
            full["referenced_schema"],
        )
    )

    # Account-level sources (integrations) take the stage's location: pair them with
    # each stage location, deduplicated first because repeats would multiply.
    unlocated = named.where(
        F.col("referenced_database").isNull() | F.col("referenced_schema").isNull()
    ).distinct()
    groups = stages.groupBy("stage_catalog", "stage_schema").agg(sole_name())
    paired = unlocated.join(broadcast_if_small(groups), unmatched(F.col("sole_name")), "inner")
    paired_rows = paired.select(
        *declared_columns(
            paired,
            paired["referenced_object_name"],
            F.lit(None).cast("string"),
            F.coalesce(paired["referenced_database"], paired["stage_catalog"]),
            F.coalesce(paired["referenced_schema"], paired["stage_schema"]),
        )
    )
    return full_rows.unionByName(paired_rows)


def _matched_rows(deps: DataFrame, stages: DataFrame, exclude_pattern: str) -> DataFrame:
    """Rows of pairs whose stage name equals the dependency's target name: the source
    takes the stage's name and the row the stage's URL (an equi-join on the name)."""
    named_stages = stages.where(~F.col("stage_name").like(exclude_pattern)).distinct()
    m = deps.select(*DEPENDENCY_COLUMNS).join(
        named_stages, F.col("referencing_object_name") == F.col("stage_name"), "inner"
    )
    return m.select(
        *declared_columns(
            m,
            m["stage_name"],
            m["stage_url"],
            F.coalesce(m["referenced_database"], m["stage_catalog"]),
            F.coalesce(m["referenced_schema"], m["stage_schema"]),
        )
    )


def declared_rows(
    dependencies: DataFrame,
    stages: DataFrame,
    databases: Sequence[str] = rules.PRODUCTION_DATABASES,
    exclude_pattern: str = rules.INTEGRATION_EXCLUDE_PATTERN,
) -> DataFrame:
    """Declared edges before deduplication (see :func:`declared_edges`)."""
    deps = dependencies.where(in_scope("referencing_database", databases))
    ours = scoped_stages(stages, databases)
    return _matched_rows(deps, ours, exclude_pattern).unionByName(_unmatched_rows(deps, ours, exclude_pattern))


def declared_edges(
    dependencies: DataFrame,
    stages: DataFrame,
    databases: Sequence[str] = rules.PRODUCTION_DATABASES,
    exclude_pattern: str = rules.INTEGRATION_EXCLUDE_PATTERN,
) -> DataFrame:
    """Edges from declared dependencies paired with the in-scope stages.

    Every dependency whose (trimmed) target database is in scope is paired with
    every in-scope stage. When the stage's name equals the dependency's target
    name, the source becomes that stage and the row carries the stage URL;
    otherwise the source keeps its name and a NULL source location takes the
    stage's. Integrations become stages and stage targets become tables. Rows
    whose source name is NULL or like ``exclude_pattern`` are dropped, and with
    no in-scope stage there are no declared edges at all.

    The pairing is computed without the full product: an equi-join for the
    matching names, one summary row for dependencies with a full location,
    and one row per stage location for the rest.
    """
    return declared_rows(dependencies, stages, databases, exclude_pattern).distinct()


def spurious_integration_edges(
    dependencies: DataFrame,
    stages: DataFrame,
    databases: Sequence[str] = rules.PRODUCTION_DATABASES,
    exclude_pattern: str = rules.INTEGRATION_EXCLUDE_PATTERN,
) -> DataFrame:
    """Declared edges that integrations yield without a stage-name match, one per stage location.

    These are the edges a name-based stage match cannot explain: they keep the
    integration's own name, borrow the stage's location and carry no URL.
    """
    deps = dependencies.where(
        in_scope("referencing_database", databases) & (F.col("referenced_object_domain") == "INTEGRATION")
    )
    return _unmatched_rows(deps, scoped_stages(stages, databases), exclude_pattern).distinct()


# ---------------------------------------------------------------- the view


def lineage_rows(dependencies: DataFrame, stages: DataFrame, history: DataFrame) -> DataFrame:
    """Both branches, before the union removes duplicates."""
    return declared_rows(dependencies, stages).unionByName(observed_rows(history))


def lineage_view(dependencies: DataFrame, stages: DataFrame, history: DataFrame) -> DataFrame:
    """The whole lineage view: the distinct union of declared and observed edges.

    A declared row carries a real NULL URL and an observed row the text
    ``NULL``, so the two never merge. One aggregation removes duplicates of
    both branches at once.
    """
    return lineage_rows(dependencies, stages, history).distinct().select(*EDGE_COLUMNS)


def create_lineage_view(edges: DataFrame, name: str = "lineage_edges") -> DataFrame:
    """Publish edges as a named temporary view with the ten columns in fixed order."""
    view = edges.select(*EDGE_COLUMNS)
    view.createOrReplaceTempView(name)
    return view


def focus_edges(edges: DataFrame, pattern: str = rules.FOCUS_PATTERN) -> DataFrame:
    """Edges whose source or target name is like ``pattern`` (one-hop neighbourhood)."""
    return edges.where(
        F.col("referencing_object_name").like(pattern) | F.col("referenced_object_name").like(pattern)
    )


def order_edges(edges: DataFrame) -> DataFrame:
    """Edges sorted by source database, schema and name (a distributed range sort)."""
    return edges.orderBy("referenced_database", "referenced_schema", "referenced_object_name")
