"""Ranking on small graphs with values computed by hand from exact fractions."""

from __future__ import annotations

import pytest

from linkgraph.operators import ranking

MIXED = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 1), (6, 5)]


def edges(spark, pairs, id_type="bigint"):
    return spark.createDataFrame(pairs, f"src {id_type}, dst {id_type}")


def ranks_of(df):
    return {r["id"]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize(
    "rounds,expected",
    [
        (1, [1.591666667, 0.741666667, 1.591666667, 0.741666667, 1.166666667, 0.166666667]),
        (5, [1.507996360, 0.975343254, 1.728014753, 1.124673718, 0.476913727, 0.187058188]),
        (10, [1.500318495, 0.964101517, 1.784835485, 1.090698753, 0.481103764, 0.178941985]),
    ],
)
def test_mixed_graph(spark, rounds, expected):
    got = ranks_of(ranking.page_rank(edges(spark, MIXED), rounds))
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for vertex, value in zip(range(1, 7), expected):
        assert got[vertex] == pytest.approx(value, abs=1e-8)


@pytest.mark.parametrize(
    "pairs,one,two",
    [
        ([(1, 2)], [0.5, 1.5], [0.7125, 1.2875]),
        ([(1, 2), (2, 3), (3, 1)], [1.0, 1.0, 1.0], [1.0, 1.0, 1.0]),
        ([(1, 2), (2, 3), (3, 2)], [0.0, 1.85, 1.0], [0.0, 1.0, 1.7225]),
        ([(1, 0), (2, 0), (3, 0)], [2.95, 0.25, 0.25, 0.25], [1.451875, 0.664375, 0.664375, 0.664375]),
        ([(1, 1)], [1.0], [1.0]),
        ([(1, 2), (2, 1), (3, 4)], [1.25, 1.25, 0.25, 1.25], [1.515625, 1.515625, 0.303125, 0.665625]),
    ],
    ids=["single_edge", "cycle", "lasso", "star", "self_loop", "two_parts"],
)
def test_corner_cases(spark, pairs, one, two):
    for rounds, expected in ((1, one), (2, two)):
        got = ranks_of(ranking.page_rank(edges(spark, pairs), rounds))
        assert [got[k] for k in sorted(got)] == pytest.approx(expected, abs=1e-12)


def test_pool_per_round(spark):
    seen = []
    ranking.page_rank(edges(spark, [(1, 0), (2, 0), (3, 0)]), 2, on_round=lambda k, d, s: seen.append(d))
    assert seen == pytest.approx([1.0, 2.6575])


def test_zero_rounds_and_empty_graph(spark):
    assert set(ranks_of(ranking.page_rank(edges(spark, MIXED), 0)).values()) == {1.0}
    assert ranking.page_rank(edges(spark, []), 5).count() == 0


def test_string_ids_keep_padding_apart(spark):
    got = ranks_of(ranking.page_rank(edges(spark, [("007", "7")], "string"), 1))
    assert got == pytest.approx({"007": 0.5, "7": 1.5})


def test_duplicates_do_not_change_ranks(spark):
    once = ranks_of(ranking.page_rank(edges(spark, sorted(set(MIXED))), 5))
    twice = ranks_of(ranking.page_rank(edges(spark, MIXED + MIXED), 5))
    assert once == pytest.approx(twice, abs=1e-12)


def test_total_rank_follows_the_mass_law(spark):
    # S = vertices without in-edge (6), [D] = 1 (vertex 4 is a dead end), N = 6.
    mass = ranking.rank_mass_by_round(edges(spark, MIXED), 5).orderBy("round").collect()
    total = 6.0
    for row in mass:
        total = 0.85 * total + 0.15 * (6 - 1 + 1)
        assert row["total"] == pytest.approx(total, abs=1e-9)


def test_step_from_given_ranks(spark):
    given = spark.createDataFrame([(1, 0.5), (9, 3.0)], "id bigint, rank double")
    got = ranks_of(ranking.page_rank_step(edges(spark, [(1, 2)]), given))
    # Vertex 2 is unranked (0.0) and is the dead end; id 9 is not a vertex.
    delta = 0.15 + 0.85 * 0.0
    assert got == pytest.approx({1: delta / 2, 2: 0.15 + 0.85 * 0.5 + delta / 2})


def test_contributions_damping_and_pool(spark):
    e = edges(spark, [(1, 2), (1, 3), (2, 3), (2, 3)])
    r = spark.createDataFrame([(1, 1.0), (2, 0.5), (3, 2.0)], "id bigint, rank double")
    contrib = {(x.src, x.dst): x.contribution for x in ranking.rank_contributions(e, r).collect()}
    assert contrib == pytest.approx({(1, 2): 0.5, (1, 3): 0.5, (2, 3): 0.5})
    scores = {x.id: x.score for x in ranking.damped_scores(e, r).collect()}
    assert scores == pytest.approx({2: 0.15 + 0.85 * 0.5, 3: 0.15 + 0.85 * 1.0})
    assert ranking.dangling_mass(e, r).first()["delta"] == pytest.approx(0.15 + 0.85 * 2.0)
    cycle = edges(spark, [(1, 2), (2, 1)])
    assert ranking.dangling_mass(cycle, r).first()["delta"] == 0.0


def test_until_converged_stops(spark):
    ranks, rounds = ranking.page_rank_until_converged(edges(spark, MIXED), 1e-6, 100)
    assert 1 < rounds < 100
    again = ranks_of(ranking.page_rank(edges(spark, MIXED), rounds))
    assert ranks_of(ranks) == pytest.approx(again, abs=1e-12)
    _, capped = ranking.page_rank_until_converged(edges(spark, MIXED), 0.0, 7)
    assert capped == 7


def test_heavy_source_is_split_without_changing_ranks(spark):
    # One account follows 300 others: far above its share of the partitions.
    star = [(0, k) for k in range(1, 301)] + [(k, 0) for k in range(1, 4)]
    got = ranks_of(ranking.page_rank(edges(spark, star), 3, partitions=8))
    plain = ranks_of(ranking.page_rank(edges(spark, star), 3, partitions=1))
    assert got == pytest.approx(plain, abs=1e-12)


def test_plan_has_no_python_udf(spark):
    state = ranking.page_rank(edges(spark, MIXED), 2)
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def brute_force_ranks(pairs, rounds):
    """The ranking recurrence in plain Python."""
    edges = set(pairs)
    vertices = {v for e in edges for v in e}
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    has_in = {d for _, d in edges}
    dead = [v for v in vertices if v not in out]
    rank = {v: 1.0 for v in vertices}
    for _ in range(rounds):
        delta = 0.15 + 0.85 * sum(rank[v] for v in dead) if dead else 0.0
        received = {v: 0.0 for v in vertices}
        for s, targets in out.items():
            for d in targets:
                received[d] += rank[s] / len(targets)
        rank = {
            v: (0.15 + 0.85 * received[v] if v in has_in else 0.0) + delta / len(vertices) for v in vertices
        }
    return rank


@pytest.mark.parametrize("seed,id_type", [(1, "bigint"), (2, "bigint"), (3, "string")])
def test_random_graphs_match_brute_force(spark, seed, id_type):
    import random

    rng = random.Random(seed)
    n = rng.randint(5, 40)
    pairs = [(rng.randint(0, n), rng.randint(0, n)) for _ in range(rng.randint(n, 4 * n))]
    pairs += pairs[:3]  # repeated rows
    if id_type == "string":
        pairs = [(f"{s:03d}" if s % 2 else str(s), str(d)) for s, d in pairs]
    got = ranks_of(ranking.page_rank(edges(spark, pairs, id_type), 4, partitions=4))
    assert got == pytest.approx(brute_force_ranks(pairs, 4), abs=1e-12)


def test_convergence_rounds_match_the_recurrence(spark):
    seen = []
    ranks, rounds = ranking.page_rank_until_converged(
        edges(spark, MIXED), 1e-6, 100, on_round=lambda k, d, s: seen.append((k, d, s["total"], s["change"]))
    )
    assert [k for k, *_ in seen] == list(range(1, rounds + 1))
    assert seen[-1][3] < 1e-6 <= seen[-2][3]
    for k, _, total, change in seen[:3]:
        now, before = brute_force_ranks(MIXED, k), brute_force_ranks(MIXED, k - 1)
        assert total == pytest.approx(sum(now.values()), abs=1e-9)
        assert change == pytest.approx(max(abs(now[v] - before[v]) for v in now), abs=1e-12)
