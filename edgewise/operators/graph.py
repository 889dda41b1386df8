"""Multi-hop lineage: closure, impact, components, cycles and levels.

Objects are the (database, schema, name) triples at either end of a lineage
edge, domain ignored and NULL equal to NULL. They get dense 64-bit ids in
(database, schema, name) order, NULL first, so "smallest member" is simply the
smallest id and every later join is on longs.

Most multi-hop operators are breadth-first iterations of joins. Every round's
result is checkpointed to the shared checkpoint folder, which keeps plans
short and lets a lost executor be recomputed from the last round instead of
from the raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions import rules
from edgewise.operators.components import connected_components
from edgewise.operators.walks import walk_together, weigh_reached
from edgewise.session import fits_broadcast, fits_packed, lookup_side, materialize

_OBJ = ("database", "schema", "name")
_SRC = ("referenced_database", "referenced_schema", "referenced_object_name")
_DST = ("referencing_database", "referencing_schema", "referencing_object_name")


@dataclass(frozen=True)
class LineageGraph:
    """``objects(id, database, schema, name)`` and ``links(src, dst)``, self-loops removed."""

    objects: DataFrame
    links: DataFrame


def lineage_graph(edges: DataFrame) -> LineageGraph:
    """Build the object graph of a set of lineage edges."""
    objects = number_objects(edge_ends(edges))
    links = number_links(objects, edges).where(F.col("src") != F.col("dst")).distinct()
    return LineageGraph(objects, materialize(links))


def edge_ends(edges: DataFrame) -> DataFrame:
    """``database, schema, name`` of every object at either end of an edge, repeats kept."""
    return edges.select(*[F.col(c).alias(a) for c, a in zip(_SRC, _OBJ)]).unionByName(
        edges.select(*[F.col(c).alias(a) for c, a in zip(_DST, _OBJ)])
    )


def number_objects(objects: DataFrame) -> DataFrame:
    """The distinct rows of ``objects`` with an ``id`` each.

    Ids come from a range-partitioned sort, so they increase with the
    (database, schema, name) order across partitions without a single-task
    ranking; the table is written out because the ids must not change.
    """
    in_order = objects.distinct().orderBy(*[F.col(c).asc_nulls_first() for c in _OBJ])
    return materialize(in_order.withColumn("id", F.monotonically_increasing_id()))


def number_links(objects: DataFrame, edges: DataFrame, *more: str) -> DataFrame:
    """``src, dst`` and the columns ``more`` of each distinct edge, its two objects given by id."""
    pairs = edges.select(*[F.col(c) for c in _SRC + _DST], *more).distinct()

    def ids(alias: str) -> DataFrame:
        return objects.select(F.col("id").alias(alias), *[F.col(c).alias(f"{alias}_{c}") for c in _OBJ])

    # A small object table is broadcast to both joins and the edge pairs stay in place.
    small = fits_broadcast(objects)
    s = F.broadcast(ids("src")) if small else ids("src")
    d = F.broadcast(ids("dst")) if small else ids("dst")
    linked = pairs.join(
        s, [pairs[c].eqNullSafe(s[f"src_{o}"]) for c, o in zip(_SRC, _OBJ)], "inner"
    ).join(d, [pairs[c].eqNullSafe(d[f"dst_{o}"]) for c, o in zip(_DST, _OBJ)], "inner")
    return linked.select("src", "dst", *more)


def object_names(objects: DataFrame, id_col: str, prefix: str) -> DataFrame:
    return objects.select(
        F.col("id").alias(id_col), *[F.col(c).alias(f"{prefix}{c}") for c in _OBJ]
    )


def reach(
    links: DataFrame,
    starts: DataFrame | None = None,
    origin_names: DataFrame | None = None,
    node_names: DataFrame | None = None,
) -> DataFrame:
    """Breadth-first reachability: ``(origin, node, hops)`` for every node reachable in one or more hops.

    ``starts`` (a column ``origin``) limits the origins; by default every node is
    one. ``hops`` is the length of the shortest path; an origin never reaches
    itself. The other columns of ``origin_names`` and ``node_names`` are added by
    ``origin`` and ``node``.

    Links that are measured to fit go to every task, which then walks many
    origins at once without any shuffle of pairs. Larger ones take a
    round of joins for each hop: it expands only the newest frontier, then
    removes pairs already reached. The rounds' results are kept as separate
    tables, so no round rewrites what earlier rounds found. When every node is
    an origin, each frontier is partitioned by origin, so all candidates of one
    origin meet in one task and the map-side part of the deduplication removes
    every repeat before the shuffle; with a few origins that would starve the
    other tasks, so their frontiers keep the (origin, node) partitioning.
    """
    first = links.select(F.col("src").alias("origin"), F.col("dst").alias("node"))
    if starts is not None:
        first = first.join(starts.select("origin").distinct(), "origin", "left_semi")
    return _walk(first, links, starts is None, True, origin_names, node_names)


def _walk(
    first: DataFrame,
    links: DataFrame,
    by_origin: bool = False,
    origin_is_node: bool = True,
    origin_names: DataFrame | None = None,
    node_names: DataFrame | None = None,
) -> DataFrame:
    """The search behind :func:`reach`, from the ``(origin, node)`` pairs that count as one hop.

    The other columns of ``origin_names`` and ``node_names`` are added by ``origin`` and ``node``.
    """
    if fits_packed(links):
        return walk_together(first, links, origin_is_node, origin_names, node_names)
    found = _walk_in_rounds(first, links, by_origin, origin_is_node)
    if node_names is not None:
        found = found.join(lookup_side(node_names), "node")
    return found if origin_names is None else found.join(lookup_side(origin_names), "origin")


def _walk_in_rounds(first: DataFrame, links: DataFrame, by_origin: bool, origin_is_node: bool) -> DataFrame:
    returns = F.col("origin") == F.col("node") if origin_is_node else F.lit(False)

    def spread(df: DataFrame) -> DataFrame:
        return df.repartition("origin") if by_origin else df

    frontier = materialize(spread(first.distinct()))
    levels = [frontier.withColumn("hops", F.lit(1))]
    hop = 1
    while True:
        seen = reduce(DataFrame.unionByName, [lv.select("origin", "node") for lv in levels])
        step = (
            frontier.join(links, frontier["node"] == links["src"], "inner")
            .select(frontier["origin"], links["dst"].alias("node"))
            .where(~returns)
            .distinct()
            .join(seen, ["origin", "node"], "left_anti")
        )
        step = spread(step)
        frontier = materialize(step)
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        hop += 1
        levels.append(frontier.withColumn("hops", F.lit(hop)))


def _focus_ids(graph: LineageGraph, pattern: str) -> DataFrame:
    return graph.objects.where(F.col("name").like(pattern)).select(F.col("id").alias("origin"))


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def upstream_lineage(edges: DataFrame, pattern: str = rules.FOCUS_PATTERN) -> DataFrame:
    """Every ancestor of the focus objects (name like ``pattern``), with the shortest hop count."""
    g = lineage_graph(edges)
    out = reach(_reversed(g.links), _focus_ids(g, pattern), object_names(g.objects, "origin", ""), object_names(g.objects, "node", "ancestor_"))
    return out.select(*_OBJ, *[f"ancestor_{c}" for c in _OBJ], F.col("hops").cast("int").alias("hops"))


def downstream_impact(edges: DataFrame, pattern: str = rules.FOCUS_PATTERN) -> DataFrame:
    """Every descendant of the focus objects (name like ``pattern``), with the shortest hop count."""
    g = lineage_graph(edges)
    out = reach(g.links, _focus_ids(g, pattern), object_names(g.objects, "origin", ""), object_names(g.objects, "node", "descendant_"))
    return out.select(*_OBJ, *[f"descendant_{c}" for c in _OBJ], F.col("hops").cast("int").alias("hops"))


def lineage_closure(edges: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair joined by a directed path, with the shortest hop count."""
    g = lineage_graph(edges)
    names = object_names(g.objects, "origin", "ancestor_"), object_names(g.objects, "node", "descendant_")
    out = reach(g.links, None, *names)
    return out.select(
        *[f"ancestor_{c}" for c in _OBJ], *[f"descendant_{c}" for c in _OBJ], F.col("hops").cast("int").alias("hops")
    )


def condense(g: LineageGraph) -> tuple[DataFrame, DataFrame]:
    """``(id, comp)``, each object's strongly connected group, and the links between groups: a graph without loops."""
    members = strongly_connected(g.links)
    comp = materialize(
        g.objects.select("id").join(members, "id", "left").select("id", F.coalesce("label", "id").alias("comp"))
    )
    between = (
        g.links.join(comp.select(F.col("id").alias("src"), F.col("comp").alias("a")), "src")
        .join(comp.select(F.col("id").alias("dst"), F.col("comp").alias("b")), "dst")
        .where(F.col("a") != F.col("b"))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .distinct()
    )
    return comp, materialize(between)


def downstream_reach_counts(edges: DataFrame) -> DataFrame:
    """For every object, how many distinct objects lie downstream of it at any depth.

    Members of a strongly connected group reach exactly the same objects, so
    the count is taken on the condensed graph (each group one node, weighted
    by its size): reach = (group size - 1) + the sizes of all groups
    reachable from it. A graph that is mostly one big loop condenses to a
    small one.
    """
    g = lineage_graph(edges)
    comp, condensed = condense(g)
    sizes = materialize(comp.groupBy("comp").agg(F.count(F.lit(1)).alias("size")))
    weights = sizes.select(F.col("comp").alias("node"), F.col("size").alias("weight"))
    if fits_packed(condensed):
        below = weigh_reached(condensed, weights)
    else:
        below = reach(condensed, node_names=weights).groupBy("origin").agg(F.sum("weight").alias("weight"))
    below = below.select(F.col("origin").alias("comp"), F.col("weight").alias("below"))
    counts = comp.join(sizes, "comp").join(below, "comp", "left").select(
        "id", (F.col("size") - 1 + F.coalesce("below", F.lit(0))).alias("reach")
    )
    return g.objects.join(counts, "id").select(*_OBJ, F.col("reach").cast("bigint"))


def undirected(links: DataFrame) -> DataFrame:
    return links.unionByName(_reversed(links)).distinct()


def component_labels(graph: LineageGraph) -> DataFrame:
    """``(id, label)``: each object's component, labelled by its smallest member's id."""
    labels = connected_components(graph.links)
    return materialize(graph.objects.select("id").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")))


def lineage_components(edges: DataFrame) -> DataFrame:
    """Objects grouped into connected lineage islands, edge direction ignored."""
    g = lineage_graph(edges)
    labels = component_labels(g)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, "label").join(g.objects, "id").join(object_names(g.objects, "label", "component_"), "label")
    return out.select(*_OBJ, *[f"component_{c}" for c in _OBJ], F.col("component_size").cast("bigint"))


def _cyclic_core(links: DataFrame) -> DataFrame:
    """Links left after repeatedly removing nodes without an incoming or an outgoing link.

    No such node can lie on a cycle, so every strongly connected group of two
    or more objects survives; in a mostly acyclic lineage graph little else does.
    """
    core = links
    size = core.count()
    while True:
        keep = core.select(F.col("dst").alias("id")).distinct().join(
            core.select(F.col("src").alias("id")).distinct(), "id"
        )
        trimmed = materialize(
            core.join(keep.select(F.col("id").alias("src")), "src", "left_semi").join(
                keep.select(F.col("id").alias("dst")), "dst", "left_semi"
            )
        )
        new_size = trimmed.count()
        core = trimmed
        if new_size == size:
            return core
        size = new_size


def _min_reaching(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, label)``: for each node the smallest id that reaches it (itself included).

    Labels flow along the links; a node also takes its label's label, which is
    valid because reachability is transitive and shortens long chains.
    """
    labels = nodes.select("id", F.col("id").alias("label"))
    while True:
        spread = links.join(labels, links["src"] == labels["id"]).select(links["dst"].alias("id"), "label")
        merged = labels.unionByName(spread).groupBy("id").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("id").alias("label"), F.col("label").alias("parent"))
        jumped = materialize(
            merged.join(parent, "label", "left").select(
                "id", F.least(F.col("label"), F.coalesce("parent", F.col("label"))).alias("label")
            )
        )
        before = labels.select("id", F.col("label").alias("before"))
        changed = jumped.join(before, "id").where(F.col("label") != F.col("before"))
        labels = jumped
        if changed.isEmpty():
            return labels


def strongly_connected(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every object on a cycle: its strongly connected group, labelled by the smallest member.

    Forward colouring: each node is coloured with the smallest id reaching it;
    a colour's root (the node whose colour is itself) and the nodes of that
    colour that reach back to it form one group, found by a backward search
    that stays inside the colour. Groups found are removed and the rest is
    coloured again. Nodes that cannot lie on a cycle are trimmed first.
    """
    core = _cyclic_core(links)
    found: list[DataFrame] = []
    while not core.isEmpty():
        nodes = core.select(F.col("src").alias("id")).unionByName(core.select(F.col("dst").alias("id"))).distinct()
        colour = _min_reaching(core, nodes)
        inside = materialize(
            core.join(colour.select(F.col("id").alias("src"), F.col("label").alias("c")), "src")
            .join(colour.select(F.col("id").alias("dst"), F.col("label").alias("dst_c")), "dst")
            .where(F.col("c") == F.col("dst_c"))
            .select("src", "dst", "c")
        )
        frontier = materialize(colour.where(F.col("id") == F.col("label")).select("id", F.col("label").alias("c")))
        groups = [frontier]
        while True:
            seen = reduce(DataFrame.unionByName, groups)
            step = (
                frontier.join(inside, (frontier["id"] == inside["dst"]) & (frontier["c"] == inside["c"]))
                .select(inside["src"].alias("id"), frontier["c"])
                .distinct()
                .join(seen.select("id"), "id", "left_anti")
            )
            frontier = materialize(step)
            if frontier.isEmpty():
                break
            groups.append(frontier)
        members = materialize(reduce(DataFrame.unionByName, groups).withColumnRenamed("c", "label"))
        found.append(members)
        gone = members.select("id")
        core = materialize(
            core.join(gone.withColumnRenamed("id", "src"), "src", "left_anti").join(
                gone.withColumnRenamed("id", "dst"), "dst", "left_anti"
            )
        )
    if not found:
        return links.sparkSession.createDataFrame([], "id bigint, label bigint")
    return reduce(DataFrame.unionByName, found)


def lineage_cycles(edges: DataFrame) -> DataFrame:
    """Objects that feed themselves through a loop, grouped by strongly connected group.

    Two objects share a group when each reaches the other; groups of one
    object are left out.
    """
    g = lineage_graph(edges)
    members = strongly_connected(g.links)
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where("group_size >= 2")
    out = members.join(sizes, "label").join(g.objects, "id").join(object_names(g.objects, "label", "group_"), "label")
    return out.select(*_OBJ, *[f"group_{c}" for c in _OBJ], F.col("group_size").cast("bigint"))


def lineage_levels(edges: DataFrame) -> DataFrame:
    """Each object's distance from the nearest root (an object with no incoming edge); NULL if no root reaches it."""
    g = lineage_graph(edges)
    roots = g.objects.select("id").join(g.links.select(F.col("dst").alias("id")), "id", "left_anti")
    frontier = materialize(roots)
    levels = [frontier.withColumn("level", F.lit(0))]
    while True:
        visited = reduce(DataFrame.unionByName, levels)
        step = (
            frontier.join(g.links, frontier["id"] == g.links["src"])
            .select(g.links["dst"].alias("id"))
            .distinct()
            .join(visited.select("id"), "id", "left_anti")
        )
        frontier = materialize(step)
        if frontier.isEmpty():
            break
        levels.append(frontier.withColumn("level", F.lit(len(levels))))
    return g.objects.join(visited, "id", "left").select(*_OBJ, F.col("level").cast("int").alias("level"))


def rebuild_order(edges: DataFrame) -> DataFrame:
    """Every object with the ``wave`` in which it can be rebuilt, after everything that feeds it.

    Objects that feed each other in a loop share a wave and are rebuilt
    together; ``group_size`` counts them. Each round takes the groups that
    nothing left feeds and drops their links, so there are as many rounds as
    the longest chain of groups has members, each over fewer links.
    """
    g = lineage_graph(edges)
    comp, links = condense(g)
    waiting = comp.select("comp").distinct()
    waves: list[DataFrame] = []
    while not links.isEmpty():
        fed = materialize(links.select(F.col("dst").alias("comp")).distinct())
        waves.append(waiting.join(fed, "comp", "left_anti").withColumn("wave", F.lit(len(waves))))
        links = materialize(links.join(fed.withColumnRenamed("comp", "src"), "src", "left_semi"))
        waiting = fed
    waves.append(waiting.withColumn("wave", F.lit(len(waves))))
    sizes = comp.groupBy("comp").agg(F.count(F.lit(1)).alias("group_size"))
    placed = comp.join(reduce(DataFrame.unionByName, waves), "comp").join(sizes, "comp")
    return g.objects.join(placed, "id").select(*_OBJ, "wave", "group_size")


def storage_provenance(edges: DataFrame) -> DataFrame:
    """Every storage URL with each object its data reaches, and the fewest hops: 1 where the URL is loaded.

    An edge with a stage URL loads its target from that URL. From there the
    data follows the lineage; loops add nothing.
    """
    g = lineage_graph(edges)
    loads = materialize(
        edges.where(F.col("stage_url") != rules.OBSERVED_STAGE_URL)
        .select("stage_url", *[F.col(c).alias(o) for c, o in zip(_DST, _OBJ)])
        .distinct()
    )
    urls = materialize(loads.select("stage_url").distinct().withColumn("origin", F.monotonically_increasing_id()))
    ids = g.objects.select(F.col("id").alias("node"), *[F.col(c).alias(f"o_{c}") for c in _OBJ])
    first = loads.join(ids, [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in _OBJ]).join(urls, "stage_url")
    names = {"origin_names": urls, "node_names": object_names(g.objects, "node", "")}
    named = _walk(first.select("origin", "node"), g.links, origin_is_node=False, **names)
    return named.select("stage_url", *_OBJ, "hops")


def top_hub_objects(edges: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` objects with the most distinct direct neighbours, upstream and downstream together."""
    g = lineage_graph(edges)
    degree = undirected(g.links).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
    ranked = (
        g.objects.join(degree, "id", "left")
        .select("id", *_OBJ, F.coalesce("neighbours", F.lit(0)).alias("neighbours"))
        .orderBy(F.col("neighbours").desc(), F.col("id"))
        .limit(top)
    )
    # The window runs over at most ``top`` rows.
    w = Window.orderBy(F.col("neighbours").desc(), F.col("id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), *_OBJ, F.col("neighbours").cast("bigint"))
