"""Connected components of a graph too large for one machine.

Each round, every node hooks onto the neighbour with the smallest random rank,
if that is below its own, and hooked nodes merge. A round removes a fixed share
of the nodes on average, whatever the graph's shape, so long chains and huge
stars both take a number of rounds that grows with the logarithm of their size.
Repeated links disappear before each shuffle, and a node with very many links
is only ever the key of a join whose large side Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every node of ``links`` (``src, dst``), labelled by its component's smallest id.

    Direction and repeats do not matter. A node that only links to itself, or
    to NULL, is left out.
    """
    edges = materialize(_tidy(links))
    hooks: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(hooks))

        def rank(node: str):
            return F.struct(F.xxhash64(F.col(node), turn), F.col(node).alias("id"))

        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        best = both.groupBy(F.col("src").alias("id")).agg(F.min(rank("dst")).alias("best"))
        hook = materialize(best.select("id", F.least("best", rank("id"))["id"].alias("parent")))
        above = hook.select(F.col("id").alias("parent"), F.col("parent").alias("top"))
        hook = materialize(hook.join(above, "parent").select("id", F.col("top").alias("parent")))
        hooks.append(hook)
        moved = edges.join(hook.select(F.col("id").alias("src"), F.col("parent").alias("a")), "src")
        moved = moved.join(hook.select(F.col("id").alias("dst"), F.col("parent").alias("b")), "dst")
        edges = materialize(_tidy(moved.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    if not hooks:
        return edges.select(F.col("src").alias("id"), F.col("dst").alias("label"))
    roots = hooks.pop()
    while hooks:
        later = roots.select(F.col("id").alias("parent"), F.col("parent").alias("root"))
        roots = hooks.pop().join(later, "parent", "left").select("id", F.coalesce("root", "parent").alias("parent"))
        roots = materialize(roots)
    smallest = roots.groupBy("parent").agg(F.min("id").alias("label"))
    return roots.join(smallest, "parent").select("id", "label")


def _tidy(links: DataFrame) -> DataFrame:
    """Each linked pair once, the smaller id first."""
    return links.where("src <> dst").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()
