import re
from collections import deque

import pytest

from edgewise import session
from edgewise.operators import graph as G
from edgewise.schemas import EDGE_COLUMNS

# A small graph with a chain, a fork, a 3-cycle, a 2-cycle hanging off it,
# a self-loop, a NULL location and an island.
OBJ = {
    "a": ("D", "S", "A"),
    "b": ("D", "S", "B"),
    "c": ("D", "S", "C"),
    "d": ("D", "S", "D"),
    "e": ("D", "S", "E"),
    "f": ("D", "S", "F"),
    "g": ("D", "S", "G"),
    "v": ("D", "S", "REFERENTIAL_VIDEO"),
    "n": (None, None, "N"),
    "x": ("X", "S", "X"),
    "y": ("X", "S", "Y"),
}
LINKS = [("a", "b"), ("b", "v"), ("v", "c"), ("c", "d"), ("d", "v"), ("d", "e"), ("e", "d"), ("f", "f"),
         ("n", "a"), ("x", "y"), ("g", "v")]


@pytest.fixture(params=["broadcast", "shuffle"], autouse=True)
def joins(request, monkeypatch):
    """Run every test with small sides broadcast, and as if they were too large for it."""
    if request.param == "shuffle":
        monkeypatch.setattr(session, "BROADCAST_BYTE_LIMIT", -1)


def edges(spark):
    rows = [OBJ[s] + ("TABLE",) + OBJ[t] + ("VIEW", None, "BY_NAME") for s, t in LINKS]
    rows.append(OBJ["a"] + ("VIEW",) + OBJ["b"] + ("TABLE", "NULL", "BY_NAME"))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EDGE_COLUMNS))


def bfs(start, adj):
    dist, queue = {}, deque([(start, 0)])
    while queue:
        node, d = queue.popleft()
        for nxt in adj.get(node, ()):
            if nxt != start and nxt not in dist:
                dist[nxt] = d + 1
                queue.append((nxt, d + 1))
    return dist


def adjacency(reverse=False):
    adj = {}
    for s, t in LINKS:
        if s != t:
            a, b = (t, s) if reverse else (s, t)
            adj.setdefault(a, set()).add(b)
    return adj


KEY = {v: k for k, v in OBJ.items()}


def test_closure_matches_breadth_first_search(spark):
    got = {(KEY[r[0:3]], KEY[r[3:6]]): r[6] for r in G.lineage_closure(edges(spark)).collect()}
    adj = adjacency()
    want = {(s, t): d for s in OBJ for t, d in bfs(s, adj).items()}
    assert got == want


def test_upstream_and_downstream_of_focus(spark):
    up = {KEY[r[3:6]]: r[6] for r in G.upstream_lineage(edges(spark)).collect()}
    down = {KEY[r[3:6]]: r[6] for r in G.downstream_impact(edges(spark)).collect()}
    assert up == bfs("v", adjacency(reverse=True))
    assert down == bfs("v", adjacency())


def test_components_cycles_levels_reach_and_hubs(spark):
    e = edges(spark)
    comps = {KEY[r[0:3]]: (KEY[r[3:6]], r[6]) for r in G.lineage_components(e).collect()}
    assert comps["x"] == ("x", 2) and comps["y"] == ("x", 2)
    assert comps["f"] == ("f", 1)
    # NULL sorts first, so the NULL-located object names the big component.
    assert {k for k, v in comps.items() if v[0] == "n"} == {"n", "a", "b", "c", "d", "e", "g", "v"}
    cycles = {KEY[r[0:3]]: (KEY[r[3:6]], r[6]) for r in G.lineage_cycles(e).collect()}
    assert cycles == {k: ("c", 4) for k in ("c", "d", "e", "v")}
    levels = {KEY[r[0:3]]: r[3] for r in G.lineage_levels(e).collect()}
    assert levels == {"n": 0, "a": 1, "b": 2, "g": 0, "v": 1, "c": 2, "d": 3, "e": 4, "f": 0, "x": 0, "y": 1}
    reach = {KEY[r[0:3]]: r[3] for r in G.downstream_reach_counts(e).collect()}
    assert reach == {k: len(bfs(k, adjacency())) for k in OBJ}
    hubs = G.top_hub_objects(e, 3).collect()
    assert [r["rank"] for r in hubs] == [1, 2, 3]
    assert (KEY[tuple(hubs[0][1:4])], hubs[0]["neighbours"]) == ("v", 4)


def test_rebuild_order_puts_loops_in_one_wave(spark):
    order = {KEY[r[0:3]]: tuple(r[3:]) for r in G.rebuild_order(edges(spark)).collect()}
    loop = dict.fromkeys("vcde", (3, 4))
    assert order == {"n": (0, 1), "a": (1, 1), "b": (2, 1), "g": (0, 1), "f": (0, 1), "x": (0, 1), "y": (1, 1), **loop}


def test_storage_provenance_follows_lineage_from_loaded_objects(spark):
    def load(target, url):
        return ("D", "S", "STG", "STAGE") + OBJ[target] + ("TABLE", url, "BY_NAME")

    loads = spark.createDataFrame(
        [load("b", "az://one"), load("y", "az://two"), load("y", "az://two"), load("f", "az://two"), load("d", "az://one")],
        edges(spark).schema,
    )
    got = {(r[0], KEY[r[1:4]]): r[4] for r in G.storage_provenance(edges(spark).union(loads)).collect()}
    one = {"b": 1, "v": 2, "c": 3, "d": 1, "e": 2}
    assert got == {**{("az://one", k): n for k, n in one.items()}, ("az://two", "y"): 1, ("az://two", "f"): 1}


def test_cycles_match_mutual_reachability_on_random_graphs(spark):
    import random

    rng = random.Random(3)
    for _ in range(3):
        names = [f"O{i:02d}" for i in range(25)]
        links = {(rng.choice(names), rng.choice(names)) for _ in range(45)}
        rows = [("D", "S", s, "TABLE", "D", "S", t, "TABLE", None, "BY_NAME") for s, t in links]
        e = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EDGE_COLUMNS))
        adj = {}
        for s, t in links:
            if s != t:
                adj.setdefault(s, set()).add(t)
        reach = {n: set(bfs(n, adj)) for n in names}
        want = {}
        for n in names:
            group = {m for m in reach[n] if n in reach[m]} | {n}
            if len(group) >= 2:
                want[n] = (min(group), len(group))
        got = {r["name"]: (r["group_name"], r["group_size"]) for r in G.lineage_cycles(e).collect()}
        assert got == want


def test_reach_counts_broadcast_no_pairs(spark):
    plan = G.downstream_reach_counts(edges(spark))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastExchange[^\n]*\n[^\n]*Project \[origin#\d+L, node#\d+L\]", plan)


def test_names_are_attached_before_pairs_become_rows(spark, monkeypatch):
    """Links fit the tasks but names are too many to broadcast: pairs are still never shuffled."""
    monkeypatch.setattr(session, "BROADCAST_BYTE_LIMIT", 1)
    monkeypatch.setattr(session, "PACKED_LINKS_LIMIT", 1 << 20)
    closure = G.lineage_closure(edges(spark))
    plan = closure._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.find("Generate explode") < plan.find("Exchange")
    got = {(KEY[r[0:3]], KEY[r[3:6]]): r[6] for r in closure.collect()}
    assert got == {(s, t): d for s in OBJ for t, d in bfs(s, adjacency()).items()}
