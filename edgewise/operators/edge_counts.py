"""Declared edges as sums of derivations, so that they can follow changes of their inputs.

An edge comes from a dependency and what the stages offer it. Both are kept
as rows with a number of copies, and a change is a row with a positive or a
negative number. The edges of a change are then joins with the changed rows
alone, and an edge exists as long as its copies add up to more than zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions import rules
from edgewise.operators.edges import DEPENDENCY_COLUMNS, declared_columns, in_scope, scoped_stages, sole_name
from edgewise.schemas import EDGE_COLUMNS
from edgewise.session import broadcast_if_small

STAGE_COLUMNS = ["stage_catalog", "stage_schema", "stage_name", "stage_url"]
INSERTED, DELETED = "inserted", "deleted"


def total(*parts: DataFrame) -> DataFrame:
    """Equal rows of all parts as one row with the sum of their ``copies``; sums of zero vanish."""
    rows = reduce(DataFrame.unionByName, parts)
    keys = [name for name in rows.columns if name != "copies"]
    return rows.groupBy(*keys).agg(F.sum("copies").cast("bigint").alias("copies")).where("copies <> 0")


def _signed(changes: DataFrame) -> Column:
    return F.when(changes["change"] == INSERTED, 1).when(changes["change"] == DELETED, -1).cast("bigint").alias("copies")


def dependency_copies(changes: DataFrame, databases: Sequence[str] = rules.PRODUCTION_DATABASES) -> DataFrame:
    """In-scope dependencies of a change batch with the copies it adds or takes away."""
    rows = changes.where(in_scope("referencing_database", databases))
    return total(rows.select(*DEPENDENCY_COLUMNS, _signed(rows)))


def stage_copies(changes: DataFrame, databases: Sequence[str] = rules.PRODUCTION_DATABASES) -> DataFrame:
    """In-scope stages of a change batch with the copies it adds or takes away."""
    inserted, deleted = (scoped_stages(changes.where(F.col("change") == c), databases) for c in (INSERTED, DELETED))
    return total(inserted.withColumn("copies", F.lit(1)), deleted.withColumn("copies", F.lit(-1)))


def stage_offers(stages: DataFrame) -> DataFrame:
    """What stages offer to dependencies: one row per named stage, per stage location, and one for all together.

    ``other_than`` is the one name that all stages of a location (or all
    stages) have; a dependency with that target finds no other stage there.
    """
    held = stages.where("copies > 0")
    none = F.lit(None).cast("string")
    named = held.where("stage_name is not null").select(F.lit("stage").alias("kind"), *STAGE_COLUMNS, none.alias("other_than"))
    places = held.groupBy("stage_catalog", "stage_schema").agg(sole_name().alias("other_than")).select(
        F.lit("location").alias("kind"), "stage_catalog", "stage_schema", none.alias("stage_name"), none.alias("stage_url"),
        "other_than",
    )
    everywhere = held.agg(F.count(F.lit(1)).alias("n"), sole_name().alias("other_than")).where("n > 0").select(
        F.lit("any").alias("kind"), *[none.alias(name) for name in STAGE_COLUMNS], "other_than"
    )
    return named.unionByName(places).unionByName(everywhere).withColumn("copies", F.lit(1).cast("bigint"))


def edge_copies(
    dependencies: DataFrame, offers: DataFrame, exclude_pattern: str = rules.INTEGRATION_EXCLUDE_PATTERN
) -> DataFrame:
    """Edges of every dependency with every offer it can take, with the product of their copies."""
    d = dependencies.withColumnRenamed("copies", "dependency_copies")
    located = F.col("referenced_database").isNotNull() & F.col("referenced_schema").isNotNull()
    elsewhere = ~F.coalesce(F.col("other_than") == F.col("referencing_object_name"), F.lit(False))

    def of(kind: str) -> DataFrame:
        return offers.where(F.col("kind") == kind)

    pairs = [
        d.join(of("stage"), F.col("referencing_object_name") == F.col("stage_name")),
        # One row before a change and one after it, at most.
        d.where(located).join(F.broadcast(of("any")), elsewhere),
        d.where(~located).join(broadcast_if_small(of("location")), elsewhere),
    ]
    edges = [
        p.select(
            *declared_columns(
                p,
                F.coalesce(p["stage_name"], p["referenced_object_name"]),
                p["stage_url"],
                F.coalesce(p["referenced_database"], p["stage_catalog"]),
                F.coalesce(p["referenced_schema"], p["stage_schema"]),
            ),
            (p["dependency_copies"] * p["copies"]).alias("copies"),
        )
        for p in pairs
    ]
    name = F.col("referenced_object_name")
    return total(*[e.where(name.isNotNull() & ~name.like(exclude_pattern)) for e in edges])


def changed_edges(before: DataFrame, delta: DataFrame) -> DataFrame:
    """Edges that appear or vanish when ``delta`` is added to the copies held before, with ``change``."""
    key = F.xxhash64(*EDGE_COLUMNS)
    touched = broadcast_if_small(delta.select(key.alias("edge_hash")).distinct())
    # The hash only narrows the scan; whole edges are compared below.
    old = before.withColumn("edge_hash", key).join(touched, "edge_hash", "left_semi").select(*EDGE_COLUMNS, "copies")
    both = old.withColumn("old", F.col("copies")).unionByName(delta.withColumn("old", F.lit(0).cast("bigint")))
    sums = both.groupBy(*EDGE_COLUMNS).agg((F.sum("old") > 0).alias("was"), (F.sum("copies") > 0).alias("is"))
    return sums.where("was <> is").select(*EDGE_COLUMNS, F.when(F.col("is"), "added").otherwise("removed").alias("change"))
