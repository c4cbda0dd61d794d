"""Neighborhood search on small graphs, against a brute-force recurrence."""

from __future__ import annotations

import random

import pytest

from linkgraph.operators import neighborhood as nb
from linkgraph.operators import ranking

MIXED = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 1), (6, 5)]


def search(spark, pairs, ranks, hops):
    e = spark.createDataFrame(pairs, "src bigint, dst bigint")
    r = spark.createDataFrame(list(ranks.items()), "id bigint, rank double")
    return {row.id: row.top_id for row in nb.top_neighbors(e, r, hops).collect()}


def brute_force(pairs, ranks, hops):
    """The recurrence hop by hop, in plain Python."""
    top = {v: None for v in ranks}
    out = {}
    for s, d in set(pairs):
        out.setdefault(s, set()).add(d)
    for _ in range(hops):
        offer = {
            u: (u, ranks[u]) if top[u] is None or top[u][1] < ranks[u] else top[u] for u in ranks
        }
        new = {}
        for v in ranks:
            offers = [offer[u] for u in out.get(v, ())]
            new[v] = min(offers, key=lambda o: (-o[1], o[0])) if offers else None
        top = new
    return {v: (t[0] if t else None) for v, t in top.items()}


@pytest.mark.parametrize(
    "hops,expected",
    [(1, [3, 3, 1, None, 1, 5]), (2, [3, 3, 3, None, 3, 1]), (3, [3, 3, 3, None, 3, 3])],
)
def test_mixed_graph(spark, hops, expected):
    e = spark.createDataFrame(MIXED, "src bigint, dst bigint")
    ranks = ranking.page_rank(e, 5)
    got = {row.id: row.top_id for row in nb.top_neighbors(e, ranks, hops).collect()}
    assert [got[k] for k in range(1, 7)] == expected


@pytest.mark.parametrize(
    "pairs,ranks,one,two",
    [
        ([(1, 2), (2, 3), (3, 4)], [9, 1, 2, 3], [2, 3, 4, None], [3, 4, 4, None]),
        ([(1, 2), (2, 3)], [0.1, 0.5, 0.5], [2, 3, None], [3, 3, None]),
        ([(1, 2), (1, 3)], [0.1, 0.5, 0.5], [2, None, None], [2, None, None]),
        ([(1, 2), (2, 1)], [2, 1], [2, 1], [1, 1]),
    ],
    ids=["chain", "inherited_tie", "sibling_tie", "mutual"],
)
def test_corner_cases(spark, pairs, ranks, one, two):
    rank_map = {i + 1: float(r) for i, r in enumerate(ranks)}
    for hops, expected in ((1, one), (2, two)):
        got = search(spark, pairs, rank_map, hops)
        assert [got[k] for k in sorted(got)] == expected


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(7)
    for _ in range(4):
        n = rng.randint(3, 25)
        pairs = [(rng.randint(1, n), rng.randint(1, n)) for _ in range(rng.randint(1, 3 * n))]
        verts = {v for p in pairs for v in p}
        # Few distinct ranks so that ties are common.
        ranks = {v: float(rng.randint(0, 3)) for v in verts}
        for hops in (1, 2, 3):
            assert search(spark, pairs, ranks, hops) == brute_force(pairs, ranks, hops)


def test_step_over_node_records_equals_flat_search(spark):
    e = spark.createDataFrame(MIXED, "src bigint, dst bigint")
    ranks = ranking.page_rank(e, 5)
    from linkgraph.operators.structure import in_adjacency

    nodes = nb.attach_ranks(in_adjacency(e), ranks)
    two = nb.top_neighbor_step(nb.top_neighbor_step(nodes))
    stepped = {r.id: (r.top.key if r.top else None) for r in two.collect()}
    flat = {r.id: r.top_id for r in nb.top_neighbors(e, ranks, 2).collect()}
    assert stepped == flat


def test_offers_follow_the_tie_rule(spark):
    nodes = spark.createDataFrame(
        [(1, 0.5, (7, 0.5), [2, 2, 3]), (2, 0.5, (8, 0.4), []), (3, 0.2, None, None)],
        "id bigint, rank double, top struct<key:bigint,value:double>, adj array<bigint>",
    )
    offers = sorted(tuple(r) for r in nb.neighbor_offers(nodes).collect())
    # Node 1 ties with its top and keeps it; node 2 offers itself; node 3 sends nothing.
    assert offers == [(1, 2, 7, 0.5), (1, 2, 7, 0.5), (1, 3, 7, 0.5)]
    stepped = {r.id: r.top for r in nb.top_neighbor_step(nodes).collect()}
    assert stepped[2].key == 7 and stepped[3].key == 7 and stepped[1] is None
