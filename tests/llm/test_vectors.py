"""Vector searches against comparisons of all pairs, on small made-up embeddings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkgraph.llm import hard_negatives, near_vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def made_up_vectors(seed, groups=6, size=12, dims=8, spread=0.12):
    """Groups of near copies around random centres, single vectors, repeats and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, dims))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    near = [c + spread * rng.normal(size=dims) / np.sqrt(dims) for c in centres for _ in range(size)]
    far = list(rng.normal(size=(40, dims)))
    found = [[float(np.float32(x)) for x in v] for v in near + far]
    found += [found[0], found[0], [2 * x for x in found[1]], found[0]]
    ids = rng.permutation(len(found)).tolist()
    rows = [(i, v, i % 3) for i, v in zip(ids, found)]
    odd = [None, [0.0] * dims, [float("nan")] * dims, [None] * dims, [], [float("inf")] + [0.0] * (dims - 1), [1.0, 0.0]]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(1000, found[2], None), (1000, found[2], None)]


def links_by_comparing_all(rows, least):
    """``vec_id, n_links, component_id`` from the full matrix of cosines."""
    dims = max(len(v or ()) for _, v, _ in rows)
    usable = [bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, _ in rows]
    full = np.array([[*v, *[0.0] * (dims - len(v))] if ok else [0.0] * dims for (_, v, _), ok in zip(rows, usable)])
    lengths = np.linalg.norm(full, axis=1)
    full = full / np.where(lengths, lengths, 1)[:, None]
    linked = full @ full.T >= least
    np.fill_diagonal(linked, False)
    component = list(range(len(rows)))
    for start in range(len(rows)):
        todo = [start] if component[start] == start else []
        while todo:
            for j in np.flatnonzero(linked[todo.pop()]):
                if component[j] != start and j != start:
                    component[j] = start
                    todo.append(j)
    smallest = {}
    for (i, _, _), c in zip(rows, component):
        smallest[c] = min(i, smallest.get(c, i))
    return sorted((i, int(n), smallest[c]) for (i, _, _), n, c in zip(rows, linked.sum(axis=1), component))


@pytest.mark.parametrize("least, block", [(0.95, 8192), (0.95, 5), (0.8, 7)])
def test_near_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch, least, block):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    rows = made_up_vectors(int(100 * least) + block)
    frame = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS cell", "'x' AS node")
    found = sorted(tuple(r) for r in near_vectors.near_vectors(frame, least).collect())
    assert found == links_by_comparing_all(rows, least)


def test_near_vectors_of_nothing(spark):
    rows = spark.createDataFrame([(1, None, 0), (2, [0.0], 0)], VECTORS)
    assert sorted(tuple(r) for r in near_vectors.near_vectors(rows).collect()) == [(1, 0, 1), (2, 0, 2)]
    assert near_vectors.near_vectors(rows.where("false")).count() == 0


def negatives_by_scoring_all(rows, every):
    """All hard negatives, from every score."""
    finite = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    rows = [(i, v, label) for i, v, label in rows if label is not None and finite(v)]
    dims = max(len(v) for _, v, _ in rows)
    whole = np.array([[*np.floor(256 * np.array(v, float)), *[0.0] * (dims - len(v))] for _, v, _ in rows]).astype(int)
    scores, found = whole @ whole.T, []
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % every:
            continue
        order = sorted((j for j in range(len(rows)) if j != a), key=lambda j: (-scores[a, j], rows[j][0]))
        for p in [j for j in order if rows[j][2] == label][:5]:
            top = scores[a, p]
            fits = [j for j in order if rows[j][2] != label and 80 * top <= 100 * scores[a, j] <= 100 * top]
            found += [(anchor, rows[p][0], k, rows[j][0], top, scores[a, j]) for k, j in enumerate(fits[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [1024, 20])
def test_hard_negatives_equal_a_search_over_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", block)
    rows = made_up_vectors(block, spread=0.4)
    frame = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS node", "'x' AS code")
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 4 == 0)
    expected = negatives_by_scoring_all(rows, 4)
    assert len(expected) > 100 and sorted(tuple(r) for r in found.collect()) == expected
    assert hard_negatives.hard_negatives(frame.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(frame, F.lit(False)).count() == 0


def test_score_intervals_hold_the_score_and_rule_rows_out():
    rng = np.random.default_rng(3)
    rows = np.floor(256 * rng.normal(size=(2000, 32)) / np.sqrt(32))
    rows[0] = 0
    turn = hard_negatives.rotations(32)
    low, high = hard_negatives.ScoreBounds(rows[:50], turn)(*hard_negatives.encode(rows, turn), np.linalg.norm(rows, axis=1))
    scores = rows[:50] @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    fifth = np.sort(scores, axis=1)[:, -5, None]
    assert (high < fifth).mean() > 0.4
