"""Loading the stored tables and deriving edge lists from them.

Every loader selects only the columns it needs, so the Parquet scan reads just
those columns and the null filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def follow_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-log rows with both endpoints present, repeats kept: ``src, dst``."""
    return (
        table(spark, tables_dir, "follows")
        .select("src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def order_edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stand-in graph: customer of an order -> part of its first line item.

    Customer and part keys share one id space. Repeats are kept; the graph
    operators remove them where their semantics say so.
    """
    orders = table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey")
    first_items = (
        table(spark, tables_dir, "lineitem")
        .where(F.col("l_linenumber") == 1)
        .select("l_orderkey", "l_partkey")
    )
    return (
        first_items.join(orders, first_items.l_orderkey == orders.o_orderkey)
        .select(F.col("o_custkey").alias("src"), F.col("l_partkey").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def part_supplier_edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stand-in load-test graph: part -> supplier of every line item."""
    return (
        table(spark, tables_dir, "lineitem")
        .select(F.col("l_partkey").alias("src"), F.col("l_suppkey").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def checkpoint_ranks(spark: SparkSession, tables_dir: str, run_id: str, round_no: int) -> DataFrame:
    """Saved ranks of one run and round: ``id, rank``.

    A saved round can hold the same row twice (a repeated commit) and, rarely,
    two ranks for one id; the larger rank is kept, so ids stay unique.
    """
    return (
        table(spark, tables_dir, "rank_checkpoints")
        .where((F.col("run_id") == run_id) & (F.col("round") == round_no))
        .groupBy("id")
        .agg(F.max("rank").alias("rank"))
    )
