"""Graph structure on one small graph, with values worked out by hand.

It has a repeated edge, a self-follow, a mutual pair, a dead end (4) and two
accounts that nobody follows (3 and 5).
"""

from __future__ import annotations

import pytest

from linkgraph.operators import ranking, structure

EDGES = [(1, 2), (1, 2), (2, 2), (3, 2), (2, 4), (5, 1), (2, 1)]
DISTINCT = [(1, 2), (2, 1), (2, 2), (2, 4), (3, 2), (5, 1)]

EXPECTED = {
    structure.distinct_edges: DISTINCT,
    structure.reverse_edges: [(1, 2), (1, 5), (2, 1), (2, 1), (2, 2), (2, 3), (4, 2)],
    structure.source_vertices: [(1,), (2,), (3,), (5,)],
    structure.target_vertices: [(1,), (2,), (4,)],
    structure.vertices: [(1,), (2,), (3,), (4,), (5,)],
    structure.out_degrees: [(1, 1), (2, 3), (3, 1), (5, 1)],
    structure.in_degrees: [(1, 2), (2, 3), (4, 1)],
    structure.dangling_vertices: [(4,)],
    structure.no_inlink_vertices: [(3,), (5,)],
    structure.self_loops: [(2, 1)],
    structure.mutual_follows: [(1, 2)],
    structure.sink_edges: [*DISTINCT, (4, -1)],
    structure.out_adjacency: [(1, [2]), (2, [1, 2, 4]), (3, [2]), (5, [1])],
    structure.in_adjacency: [
        (1, 0.0, None, [2, 5]), (2, 0.0, None, [1, 1, 2, 3]), (3, 0.0, None, []), (4, 0.0, None, [2]), (5, 0.0, None, [])
    ],
    structure.graph_profile: [(7, 6, 5, 1, 2, 1, 1, 3, 3)],
    structure.degree_histogram: [
        ("in", 0, 2), ("in", 1, 1), ("in", 2, 1), ("in", 3, 1), ("out", 0, 1), ("out", 1, 3), ("out", 3, 1)
    ],
    ranking.initial_ranks: [(1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0), (5, 1.0)],
}


@pytest.mark.parametrize("operator", EXPECTED, ids=lambda f: f.__name__)
def test_values_worked_out_by_hand(spark, operator):
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    assert sorted((tuple(r) for r in operator(edges).collect()), key=str) == sorted(EXPECTED[operator], key=str)
