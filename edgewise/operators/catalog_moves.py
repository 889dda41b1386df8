"""Carrying the catalog over to a new host of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.session import broadcast_if_small


def _moved(name: Column, old: str, new: str) -> Column:
    return F.replace(name, F.lit(old), F.lit(new))


def merged_entities(catalog: DataFrame, old: str, new: str) -> DataFrame:
    """Entities that a move makes superfluous: ``guid`` and ``kept_guid``, the one that takes its place.

    An entity is superfluous if another one has its type and its new name.
    One stays: the smallest guid among those that had the name before, or
    among all if none had. Entities that shared a name without the move are left alone.
    """
    name = _moved(F.col("qualified_name"), old, new)
    # Only names at the new host can be shared after the move.
    entities = (
        catalog.select("guid", "type_name", name.alias("qualified_name"), F.contains("qualified_name", F.lit(old)).alias("moved"))
        .where(F.contains("qualified_name", F.lit(new)))
        .distinct()
    )
    kept = entities.groupBy("type_name", "qualified_name").agg(
        F.coalesce(F.min(F.when(~F.col("moved"), F.col("guid"))), F.min("guid")).alias("kept_guid"),
        F.max("moved").alias("any_moved"),
    )
    return (
        entities.join(kept.where("any_moved"), ["type_name", "qualified_name"])
        .where("guid <> kept_guid")
        .select("guid", "kept_guid")
        .distinct()
    )


def moved_catalog(catalog: DataFrame, merged: DataFrame, old: str, new: str) -> DataFrame:
    """The catalog with ``old`` replaced by ``new`` in every name, and without the ``merged`` entities.

    References to a merged entity point at the one that stays. Everything else,
    NULL list elements and exact repeats of rows included, passes unchanged.
    """
    links = F.concat(*[F.coalesce(f"{side}.guid", F.array().cast("array<string>")) for side in ("inputs", "outputs")])
    merged = broadcast_if_small(merged)
    relinked = (
        catalog.select(F.col("guid").alias("holder"), F.explode(links).alias("guid"))
        .join(merged, "guid")
        .groupBy("holder")
        .agg(F.map_from_entries(F.collect_set(F.struct("guid", "kept_guid"))).alias("kept"))
    )

    def renamed(side: str) -> Column:
        def link(x: Column) -> Column:
            guid = F.coalesce(F.try_element_at("kept", x["guid"]), x["guid"])
            name = _moved(x["qualified_name"], old, new)
            return F.when(x.isNotNull(), F.struct(guid.alias("guid"), x["type_name"].alias("type_name"), name.alias("qualified_name")))

        return F.transform(side, link).alias(side)

    rows = catalog.join(merged.select("guid"), "guid", "left_anti")
    rows = rows.join(relinked, rows["guid"].eqNullSafe(relinked["holder"]), "left")
    changed = {"qualified_name": _moved(F.col("qualified_name"), old, new), "inputs": renamed("inputs"), "outputs": renamed("outputs")}
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in catalog.columns])
