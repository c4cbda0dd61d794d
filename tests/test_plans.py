"""Physical plans: pruning and pushdown, no edge reshuffle per round, constant plan size."""

from __future__ import annotations

import os

import pytest

from linkgraph.operators import ranking
from linkgraph.operators.partitioning import KeyedEdges
from linkgraph.plans import follow_graph, influence
from linkgraph.sources.tables import order_edge_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def outside_caches(text: str) -> list[str]:
    """Plan lines that are not part of a cached relation's own plan."""
    kept, skip_below = [], None
    for line in text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_below is not None and depth > skip_below:
            continue
        skip_below = None
        kept.append(line)
        if "InMemoryRelation" in line:
            skip_below = depth
    return kept


def test_follow_scan_is_pruned_and_filtered(spark, data_root):
    df = follow_graph.distinct_follow_edges(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in text


def test_round_join_does_not_reshuffle_edges(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.createDataFrame([(k % 13, k % 7) for k in range(200)], "src bigint, dst bigint")
        keyed = KeyedEdges(edges, "src", partitions=8)
        values = spark.range(13).selectExpr("id", "cast(id as double) as share")
        lines = outside_caches(plan_text(keyed.join(values)))
        exchanges = [line for line in lines if "Exchange hashpartitioning" in line]
        assert len(exchanges) == 1, "\n".join(lines)
        # The one exchange moves the per-vertex values into the edges' (src, salt) layout.
        assert "Exchange hashpartitioning(src" in exchanges[0] and "salt" in exchanges[0]
        keyed.release()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_plan_size_does_not_grow_with_rounds(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src bigint, dst bigint")
    short = ranking.page_rank(edges, 1)._jdf.queryExecution().optimizedPlan().toString()
    long = ranking.page_rank(edges, 12)._jdf.queryExecution().optimizedPlan().toString()
    assert len(long.splitlines()) == len(short.splitlines())


@pytest.mark.parametrize(
    "report",
    [follow_graph.follow_graph_profile, follow_graph.account_summary, influence.best_within_two],
)
def test_no_python_udf(spark, data_root, report):
    text = plan_text(report(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_ranking_and_search_share_the_joined_edges(spark, data_root):
    rows = order_edge_rows(spark, os.path.join(data_root, "sf0.001"))
    assert "Join" in plan_text(rows)
    text = plan_text(influence.stored_edges(rows))
    assert "Join" not in text and "FileScan" not in text
