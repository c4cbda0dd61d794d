"""Core numbers, roles, joint audiences, personal ranks and closeness against plain recomputation."""

from __future__ import annotations

import os
import random

import pytest

from linkgraph.operators import approximate

EDGES = "src bigint, dst bigint"


@pytest.fixture(scope="module")
def edges():
    """A random core with a crowd of accounts that all follow the same two, a chain and self-follows."""
    draw = random.Random(5)
    found = [(draw.randrange(15), draw.randrange(15)) for _ in range(70)]
    found += [(k, hub) for k in range(100, 130) for hub in (1, 2)] + [(k, k + 1) for k in range(200, 206)] + [(300, 300), (301, 301)]
    return found + found[:10]


@pytest.fixture(scope="module")
def graph(spark, edges):
    return spark.createDataFrame(edges, EDGES)


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_closeness_and_pairs_by_distance(spark, graph, edges, scratch):
    near = {v: {s for s, d in edges if d == v} for e in edges for v in e}
    expected, pairs = [], {}
    for v in near:
        seen, last, hops, sum_ = {v}, {v}, 0, 0.0
        while last := {s for x in last for s in near[x]} - seen:
            hops += 1
            seen |= last
            sum_ += len(last) / hops
            pairs[hops] = pairs.get(hops, 0) + len(last)
        expected.append((v, len(seen) - 1, pytest.approx(sum_)))
    path = os.path.join(scratch, "pairs")
    assert rows(approximate.closeness(graph, path)) == sorted(expected, key=lambda r: r[0])
    assert dict(rows(spark.read.parquet(path))) == pairs


def test_closeness_keeps_sketches_only_of_vertices_that_few_reach(spark, scratch, monkeypatch):
    draw = random.Random(3)
    edges = {(k, (k + 1) % 300) for k in range(300)} | {(draw.randrange(300), draw.randrange(300)) for _ in range(900)}
    edges |= {(k, k + 1) for k in range(1000, 1009)} | {(1009, 0)}
    sketched = []
    by_sketches = approximate._found_by_sketches
    monkeypatch.setattr(approximate, "_found_by_sketches", lambda e, lg_k: sketched.extend(rows(e.select("src", "dst"))) or by_sketches(e, lg_k))
    found = approximate.closeness(spark.createDataFrame(sorted(edges), EDGES), os.path.join(scratch, "pairs"), sources=256)
    found = {r.id: (r.reached_by, r.closeness) for r in found.collect()}
    assert sorted(sketched) == [(k, k + 1) for k in range(1000, 1009)]
    assert found[1000] == (0, 0) and found[1003] == (3, pytest.approx(1 + 1 / 2 + 1 / 3))
    near = {v: {s for s, d in edges if d == v} for v in range(1010)}
    for v in range(300):
        seen, last, hops, sum_ = {v}, {v}, 0, 0.0
        while last := {s for x in last for s in near[x]} - seen:
            hops, seen = hops + 1, seen | last
            sum_ += len(last) / hops
        assert found[v] == (pytest.approx(len(seen) - 1, rel=0.1), pytest.approx(sum_, rel=0.1))
