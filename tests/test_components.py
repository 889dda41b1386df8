import random

from edgewise.operators.components import connected_components


def labels(spark, links):
    return {r.id: r.label for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}


def test_chain_star_and_pairs(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1400)]
    got = labels(spark, chain + star + [(7, 5), (5, 7), (9, 9), (None, 3)])
    assert got == {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 1400)} | {5: 5, 7: 5}


def test_random_graph_matches_a_plain_search(spark):
    rng = random.Random(4)
    links = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(260)]
    want = {n: n for a, b in links if a != b for n in (a, b)}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert labels(spark, links) == want


def test_no_links(spark):
    assert labels(spark, []) == {}
