"""Sketch-based estimates over the follow log, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators import approximate
from linkgraph.sources.tables import follow_rows


def estimated_account_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of accounts in the follow graph (within a few percent): ``n``."""
    return approximate.approx_vertex_count(follow_rows(spark, tables_dir))


def estimated_heavy_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts holding about 1% or more of all follow edges: ``id, share_estimate``."""
    return approximate.approx_heavy_targets(follow_rows(spark, tables_dir), threshold=0.01)


def estimated_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated accounts reachable in one or two follows: ``id, reach_estimate``."""
    return approximate.approx_two_hop_reach(follow_rows(spark, tables_dir))


def estimated_converged_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converged ranks estimated by random walks (32 per vertex and family): ``id, rank``."""
    return approximate.approx_page_rank(follow_rows(spark, tables_dir), walks_per_vertex=32)
