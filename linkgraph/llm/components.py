"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.storage import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over ``high, low`` edges.

    Each node sends the smallest member of its neighbourhood to its larger
    neighbours, or to itself and its smaller ones. Minima are summed up before
    the shuffle, so a node with very many neighbours costs one row per task.
    """
    seen = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        seen = seen.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = seen.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    pairs = seen.join(least, "node")
    if larger:
        moved = pairs.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = pairs.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots themselves.

    ``links`` has two long columns ``high, low`` with ``high > low``. The root is
    the smallest node that can be reached. Large-star and small-star steps
    alternate until neither changes the edges; long chains shorten fast.
    """
    edges, before = stored(links.distinct(), "links"), None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
