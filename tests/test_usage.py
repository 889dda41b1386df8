import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from edgewise.operators import usage as U
from helpers import access, history_df

START = dt.datetime(2026, 10, 1, 10, 50)
FOCUS = "PRD_A.S.REFERENTIAL_VIDEO"


def at(minute):
    return START + dt.timedelta(minutes=minute)


def test_spread_follows_queries_in_time_order(spark):
    """Made-up transfers, many at the same minute, so that order matters."""
    rng = random.Random(8)
    names = [FOCUS, "PRD_B.S.REFERENTIALXVIDEO"] + [f"PRD_A.S.T{i}" for i in range(12)]
    moves = [(rng.choice(names), rng.choice(names), rng.randrange(40)) for _ in range(70)]
    moves += [("PRD_A.S.T1", "PRD_A.S.TEMP_1", 0), ("OTHER.S.T", "PRD_A.S.T2", 1)]
    want, sources = {}, {}
    for focus in names[:2]:
        arrival = {focus: -1}
        for minute in range(40):
            here = {o for o, since in arrival.items() if since < minute}
            for s, t, m in moves:
                if m == minute and s in here and s != t:
                    arrival.setdefault(t, minute)
                    if arrival[t] == minute:
                        sources.setdefault((focus, t), set()).add(s)
        want |= {(focus, o): at(m) for o, m in arrival.items() if o != focus}
    rows = [access(s, t, f"q{i}", ts=at(m)) for i, (s, t, m) in enumerate(moves)]
    got = U.data_spread(history_df(spark, rows + rows[:9])).collect()
    assert {(".".join(r[:3]), ".".join(r[3:6])): r.reached_at for r in got} == want and len(got) == len(want) > 10
    assert all(".".join(r[6:9]) in sources[".".join(r[:3]), ".".join(r[3:6])] for r in got)
    assert U.data_spread(history_df(spark, [])).count() == 0


def test_unread_refreshes_match_a_plain_count(spark):
    """Made-up reads and writes over several hours, some at the same minute or by the same query."""
    rng = random.Random(2)
    rows = []
    for i in range(160):
        source, target = rng.choice([None, 1, 1, 2, 3, 4]), rng.choice([None, None, 1, 2, 3])
        row = access("PRD_A.S.X", None if target is None or i % 7 == 0 else f"PRD_A.S.N{target}", f"q{i}", ts=at(rng.randrange(400)))
        rows.append(row | {"source_object_id": source, "modified_object_id": target})
    writes, reads = defaultdict(set), defaultdict(set)
    for r in rows:
        writes[r["modified_object_id"]].add(r["query_start_time"])
        if r["source_object_id"] != r["modified_object_id"]:
            reads[r["source_object_id"]].add(r["query_start_time"])
    want = {}
    for target in (1, 2, 3):
        times = sorted(writes[target])
        unread = sum(not any(a < t <= b for t in reads[target]) for a, b in zip(times, times[1:]))
        want[target] = (f"PRD_A.S.N{target}", len(times), unread)
    got = U.unread_refreshes(history_df(spark, rows + rows[:20])).collect()
    assert {r.object_id: (r.name, r.refreshes, r.unread) for r in got} == want and len(got) == 3
    assert sum(unread for *_, unread in want.values()) > 5


def test_sets_read_together_match_counting_all_sets(spark):
    rng = random.Random(6)
    names = ["a", "B", "b ", "é", "Z.z", '"q"']
    queries = [{n for n in names if rng.random() < 0.7} for _ in range(30)]
    rows = [access(n, None, f"q{i}") for i, q in enumerate(queries) for n in q for _ in range(2)] + [access(None, "x", "q1")]
    count = Counter(s for q in queries for k in range(2, 7) for s in combinations(sorted(q), k))
    got = U.objects_read_together(history_df(spark, rows)).collect()
    assert {tuple(r.objects): r.queries for r in got} == {s: n for s, n in count.items() if n >= 5}
    assert len({len(r.objects) for r in got}) > 2
    assert U.objects_read_together(history_df(spark, rows[:6])).count() == 0
    assert U.objects_read_together(history_df(spark, [])).count() == 0


def test_sets_read_together_come_from_joins_that_can_spill(spark):
    """Trees of sets in memory would grow with the history."""
    rows = [access(n, None, f"q{i}") for i in range(5) for n in "ab"]
    got = U.objects_read_together(history_df(spark, rows))
    assert [tuple(r) for r in got.collect()] == [(["a", "b"], 5)]
    assert "ExistingRDD" not in got._jdf.queryExecution().toString()
