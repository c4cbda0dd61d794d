"""Edges stored once, partitioned by one endpoint, with heavy endpoints split.

Iterative graph jobs join the same edge set with new per-vertex values every
round. Shuffling the edges every round is the dominant cost at scale, so the
edges are deduplicated and hash-partitioned once on ``(key, salt)`` and kept.
Each round then shuffles only the per-vertex values, which are one row per
vertex, into the same layout; the join itself needs no edge shuffle.

A single account can own a large share of all edges (a celebrity that many
follow, or a bot that follows many). Such a key would land in one partition
and one task. Keys holding more than ``rows / partitions`` edge rows are
therefore split into ``ceil(rows_k / (rows / partitions))`` salt buckets by a
hash of the other endpoint, and their per-vertex value row is repeated once
per bucket. There are fewer heavy keys than partitions, so the table of heavy
keys has a proven size bound and is broadcast.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import default_partitions


class KeyedEdges:
    """Distinct edges partitioned on one endpoint, ready for per-round joins.

    ``key`` is ``"src"`` to join values of a vertex to its out-edges (ranking)
    or ``"dst"`` to join values to its in-edges (neighborhood search).
    ``carried`` names further columns to keep; rows are repeats only if these
    are equal as well.
    """

    def __init__(self, edges: DataFrame, key: str, partitions: int | None = None, carried: tuple[str, ...] = ()):
        if key not in ("src", "dst"):
            raise ValueError("key must be 'src' or 'dst'")
        spark = edges.sparkSession
        self.key = key
        self.other = "dst" if key == "src" else "src"
        self.partitions = partitions or default_partitions(spark)
        pairs = edges.select("src", "dst", *carried)
        per_key = pairs.groupBy(F.col(key).alias("heavy_key")).agg(F.count("*").alias("key_rows"))
        per_key = per_key.persist(StorageLevel.MEMORY_AND_DISK)
        rows = per_key.agg(F.sum("key_rows")).first()[0] or 0
        share = max(math.ceil(rows / self.partitions), 1)
        # Fewer than `partitions` keys can hold more than rows / partitions rows,
        # so this table stays small whatever the graph size.
        self.heavy = (
            per_key.where(F.col("key_rows") > share)
            .select(
                "heavy_key",
                F.least(F.lit(self.partitions), F.ceil(F.col("key_rows") / F.lit(share))).cast("int").alias("buckets"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.heavy.count()
        per_key.unpersist()
        salted = pairs.join(F.broadcast(self.heavy), F.col(key) == F.col("heavy_key"), "left").select(
            "src",
            "dst",
            *carried,
            F.when(F.col("buckets").isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(F.col(self.other)), F.col("buckets")))
            .cast("int")
            .alias("salt"),
        )
        # The salt is a function of (src, dst), so deduplicating on all three
        # columns inside the (key, salt) partitions removes repeated edges
        # without a second shuffle. Sorting each partition once lets every
        # later sort-merge join on (key, salt) skip sorting the edges.
        self.edges = (
            salted.repartition(self.partitions, key, "salt")
            .dropDuplicates(["src", "dst", "salt", *carried])
            .sortWithinPartitions(key, "salt")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def spread(self, values: DataFrame, id_col: str = "id") -> DataFrame:
        """Per-vertex values keyed like the edges: one row per (vertex, salt)."""
        return (
            values.withColumnRenamed(id_col, self.key)
            .join(F.broadcast(self.heavy), F.col(self.key) == F.col("heavy_key"), "left")
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1)))
            .drop("heavy_key", "buckets")
        )

    def join(self, values: DataFrame, id_col: str = "id") -> DataFrame:
        """Every edge next to the values of its ``key`` endpoint (inner join)."""
        return self.edges.join(self.spread(values, id_col), [self.key, "salt"]).drop("salt")

    def distinct_edges(self) -> DataFrame:
        return self.edges.select("src", "dst")

    def release(self) -> None:
        self.edges.unpersist()
        self.heavy.unpersist()
