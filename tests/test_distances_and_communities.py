"""Distances of pairs and communities against plain recomputation on small graphs."""

from __future__ import annotations

import random

import pytest

from linkgraph.operators import distances

EDGES = "src bigint, dst bigint"


def steps_from(edges, start):
    near, found, last, hops = {}, {start: 0}, {start}, 0
    for s, d in edges:
        near.setdefault(s, set()).add(d)
    while last := {d for v in last for d in near.get(v, ())} - set(found):
        hops += 1
        found |= dict.fromkeys(last, hops)
    return found


@pytest.fixture(scope="module")
def edges():
    """A random core, chains into it and out of it, a chain apart, a loop apart and self-follows."""
    draw = random.Random(7)
    found = [(draw.randrange(90), draw.randrange(90)) for _ in range(260)]
    found += [(k, k + 1) for k in range(100, 106)] + [(106, 0), (1, 200)] + [(k, k + 1) for k in range(200, 206)]
    found += [(k, k + 1) for k in range(300, 308)] + [(400, 401), (401, 402), (402, 403), (403, 400), (500, 500)]
    return found + found[:20]


def test_distances_of_pairs(spark, edges):
    ids = sorted({v for e in edges for v in e} - {500}) + [999]
    pairs = [(s, d) for s in ids for d in ids if s != d and (s, d) not in set(edges)]
    pairs = random.Random(3).sample(pairs, 2500) + [(500, 1), (1, 500)]
    found = distances.pair_distances(spark.createDataFrame(edges, EDGES), spark.createDataFrame(pairs, EDGES)).collect()
    assert sorted((r.src, r.dst) for r in found) == sorted(pairs)
    true = {s: steps_from(edges, s) for s, _ in pairs}
    over = []
    for r in found:
        hops = true[r.src].get(r.dst)
        assert (r.hops is None) == (hops is None), r
        if hops is not None:
            assert r.hops >= hops and (r.hops == 2) == (hops == 2), r
            over.append(r.hops - hops)
    assert over.count(0) >= 0.8 * len(over) and sum(x <= 1 for x in over) >= 0.95 * len(over)


def test_distances_without_landmarks_are_exact(spark, edges, monkeypatch):
    monkeypatch.setattr(distances, "LANDMARKS", 1)
    apart = [e for e in edges if e[0] >= 200]
    ids = sorted({v for e in apart for v in e})
    pairs = [(s, d) for s in ids for d in ids if s != d and (s, d) not in set(apart)]
    found = distances.pair_distances(spark.createDataFrame(apart, EDGES), spark.createDataFrame(pairs, EDGES)).collect()
    assert {(r.src, r.dst): r.hops for r in found} == {(s, d): steps_from(apart, s).get(d) for s, d in pairs}


def quality(links, community):
    """The modularity of a division."""
    degree = {}
    for link in links:
        for v in link:
            degree[community[v]] = degree.get(community[v], 0) + 1
    inside = sum(len({community[v] for v in link}) == 1 for link in links)
    return inside / len(links) - sum((x / (2 * len(links))) ** 2 for x in degree.values())
