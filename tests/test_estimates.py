"""Sketch and random-walk estimates against exact answers."""

from __future__ import annotations

import os
import random
import statistics

import pytest

from linkgraph.operators import approximate, ranking
from linkgraph.plans import estimates
from tests.conftest import duckdb_rows

EDGES = "SELECT DISTINCT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vertex_count_within_five_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = duckdb_rows(tables, f"SELECT count(*) FROM (SELECT src FROM ({EDGES}) UNION SELECT dst FROM ({EDGES}))")[1][0][0]
    estimate = estimates.estimated_account_count(spark, tables).first()["n"]
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_followed_accounts(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    _, rows = duckdb_rows(
        tables,
        f"SELECT dst, count(*)::DOUBLE / (SELECT count(*) FROM ({EDGES})) FROM ({EDGES}) GROUP BY dst",
    )
    share = dict(rows)
    got = {r.id: r.share_estimate for r in estimates.estimated_heavy_followed(spark, tables).collect()}
    assert {v for v, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[v] >= 0.005 for v in got)
    assert all(abs(got[v] - share[v]) <= 0.1 * share[v] for v in got)


def brute_reach(pairs):
    out = {}
    for s, d in set(pairs):
        out.setdefault(s, set()).add(d)
    return {v: len(set(n) | {w for u in n for w in out.get(u, ())}) for v, n in out.items()}


def test_two_hop_reach_small_graph_is_exact(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(200)] + [(5, 5), (5, 5)]
    df = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.id: r.reach_estimate for r in approximate.approx_two_hop_reach(df).collect()}
    assert got == brute_reach(pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_two_hop_reach_error_budget(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    _, rows = duckdb_rows(
        tables,
        f"""WITH e AS ({EDGES}), near AS (SELECT src AS v, dst AS w FROM e
            UNION SELECT a.src, b.dst FROM e a JOIN e b ON b.src = a.dst)
            SELECT v, count(*) FROM near GROUP BY v""",
    )
    exact = dict(rows)
    got = {r.id: r.reach_estimate for r in estimates.estimated_two_hop_reach(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(got[v] == exact[v] for v in exact if exact[v] < 100)
    within = sum(abs(got[v] - exact[v]) <= 0.05 * exact[v] for v in exact)
    assert within >= 0.99 * len(exact)


def test_random_walk_ranks_approach_converged_ranks(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from linkgraph.sources.tables import follow_rows

    edges = follow_rows(spark, tables)
    exact, _ = ranking.page_rank_until_converged(edges, 1e-9, 300)
    truth = {r.id: r.rank for r in exact.collect()}
    walked = {r.id: r.rank for r in approximate.approx_page_rank(edges, walks_per_vertex=32).collect()}
    assert set(walked) == set(truth)
    errors = [abs(walked[v] - truth[v]) / truth[v] for v in truth if truth[v] > 0]
    assert statistics.median(errors) < 0.03
    assert sum(walked.values()) == pytest.approx(sum(truth.values()), rel=0.03)


def test_rank_quantiles_land_within_one_percent(spark, data_root):
    from linkgraph.plans import influence

    tables = os.path.join(data_root, "sf0.001")
    ranks = sorted(r.rank for r in influence.follow_ranks(spark, tables).collect())
    n = len(ranks)
    for row in influence.rank_distribution(spark, tables).collect():
        lower = sum(1 for r in ranks if r < row.rank)
        upper = sum(1 for r in ranks if r <= row.rank)
        target = row.q * n
        assert lower - 0.01 * n <= target <= upper + 0.01 * n, (row.q, row.rank)
