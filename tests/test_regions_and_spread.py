"""Settled ranks, circles and spreading word against plain recomputation on small made-up graphs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from linkgraph.operators import regions, spreading
from linkgraph.operators.rank_updates import SettledRanks

EDGES = "src bigint, dst bigint"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def random_edges(seed, n=40, m=70):
    """Random follows with a hub, a cycle off the core, self-follows and repeats."""
    draw = random.Random(seed)
    edges = [(draw.randrange(n), draw.randrange(n)) for _ in range(m)]
    edges += [(draw.randrange(n), 3) for _ in range(10)] + [(100, 101), (101, 102), (102, 100), (5, 100), (200, 200)]
    return edges + edges[:5]


def settled(edges):
    """Ranks that a round leaves unchanged, by repeating rounds."""
    edges = set(edges)
    ids = {v for e in edges for v in e}
    out = {v: [d for s, d in edges if s == v] for v in ids}
    entered = {d for _, d in edges}
    rank = dict.fromkeys(ids, 1.0)
    for _ in range(300):
        dead = [rank[v] for v in ids if not out[v]]
        share = (0.15 + 0.85 * sum(dead)) / len(ids) if dead else 0.0
        new = {v: (0.15 if v in entered else 0.0) + share for v in ids}
        for v in ids:
            for d in out[v]:
                new[d] += 0.85 * rank[v] / len(out[v])
        rank = new
    return rank


def test_rank_updates_equal_a_fresh_ranking(spark, scratch):
    ranks = SettledRanks(spark, os.path.join(scratch, "ranks"))
    frame = lambda rows: spark.createDataFrame(rows, EDGES)
    found = lambda version=None: {r.id: r["rank"] for r in ranks.ranks(version).collect()}
    edges = random_edges(1)
    assert ranks.add(frame(edges)) == 0 and ranks.add(frame(edges[:9])) == 0
    assert found() == pytest.approx(settled(edges), rel=1e-3)
    # A dead end that starts to follow, new accounts, a first follower, and known edges.
    dead = next(d for _, d in edges if d not in {s for s, _ in edges})
    more = [(dead, 3), (300, 301), (3, 300), (5, 17), (5, 18), *edges[:3]]
    assert ranks.add(frame(more)) == 1 and ranks.add(frame(more)) == 1
    assert found() == pytest.approx(settled(edges + more), rel=1e-3)
    assert found(0) == pytest.approx(settled(edges), rel=1e-3)


def test_a_stopped_rank_update_is_finished_first(spark, scratch):
    ranks = SettledRanks(spark, os.path.join(scratch, "ranks"))
    ranks.add(spark.createDataFrame([(1, 2), (2, 3)], EDGES))
    # What a run leaves that stops after writing its edges.
    ranks._edges.write_parquet("version=000001", spark.createDataFrame([(3, 1)], EDGES))
    assert ranks.add(spark.createDataFrame([(3, 1)], EDGES)) == 1
    assert {r.id: r["rank"] for r in ranks.ranks().collect()} == pytest.approx(settled([(1, 2), (2, 3), (3, 1)]), rel=1e-3)


def reachable(edges):
    ids = {v for e in edges for v in e}
    found = {}
    for v in ids:
        seen, todo = {v}, [v]
        while todo:
            at = todo.pop()
            for s, d in edges:
                if s == at and d not in seen:
                    seen.add(d)
                    todo.append(d)
        found[v] = seen
    return found


@pytest.mark.parametrize("seed, m", [(1, 70), (2, 45), (3, 0)])
def test_regions_equal_reachability(spark, seed, m):
    edges = random_edges(seed, m=m)
    reach = reachable(edges)
    circle = {v: min(u for u in reach[v] if v in reach[u]) for v in reach}
    size = {c: list(circle.values()).count(c) for c in circle.values()}
    core = min(size, key=lambda c: (-size[c], c))
    place = lambda v: "core" if circle[v] == core else "follows_core" if core in reach[v] else "followed_by_core" if v in reach[core] else "apart"
    expected = sorted((v, circle[v], size[circle[v]], place(v)) for v in reach)
    assert sorted(tuple(r) for r in regions.regions(spark.createDataFrame(edges, EDGES)).collect()) == expected


def test_regions_without_cycles_or_rows(spark):
    rows = lambda edges: sorted(tuple(r) for r in regions.regions(spark.createDataFrame(edges, EDGES)).collect())
    assert rows([(2, 1), (1, 3), (9, 9)]) == [(1, 1, 1, "core"), (2, 2, 1, "follows_core"), (3, 3, 1, "followed_by_core"), (9, 9, 1, "apart")]
    assert rows([]) == []


@pytest.mark.parametrize("seed", [1, 2])
def test_word_spreads_only_forward_in_time(spark, seed):
    draw = random.Random(seed)
    log = [(s, d, T0 + dt.timedelta(minutes=draw.randrange(60))) for s, d in random_edges(seed, m=150)]
    log += log[:20] + [(s, d, t + dt.timedelta(minutes=7)) for s, d, t in log[:40]]
    followers = {d: {s for s, x, _ in log if x == d} for _, d, _ in log}
    origin = min(followers, key=lambda d: (-len(followers[d]), d))
    reached, chain = {origin: T0 - dt.timedelta(days=1)}, {origin: 0}
    expected = []
    # In order of time, an account is reached the first time it follows one reached before.
    for now in sorted({t for *_, t in log}):
        new = {}
        for s, d, t in log:
            if t == now and s not in reached and d in reached:
                new[s] = min(d, new.get(s, d))
        for s, d in new.items():
            chain[s] = chain[d] + 1
            expected.append((s, now, d, chain[s]))
        reached.update(dict.fromkeys(new, now))
    found = spreading.first_reached(spark.createDataFrame(log, "src bigint, dst bigint, followed_at timestamp"))
    rows = [(r.id, r.reached_at.astimezone(dt.timezone.utc), r.from_id, r.links) for r in found.collect()]
    assert len(expected) > 10 and sorted(rows) == sorted(expected)


def test_word_of_nobody(spark):
    assert spreading.first_reached(spark.createDataFrame([], "src bigint, dst bigint, followed_at timestamp")).count() == 0
