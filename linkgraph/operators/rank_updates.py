"""Settled ranks that follow a growing edge table without a fresh ranking.

Settled ranks are those that another round would not change. They split into two
parts that depend on nearby edges alone: ``own``, what arrives from the vertices'
own base of 0.15, and ``pool``, what would arrive if every vertex were given 1. A
vertex ranks ``own + c * pool``, where ``c`` is the share of the dead ends' pool
that each vertex receives; it follows from both parts summed over the dead ends.

Beside each part the table keeps what is still missing in it: by how much one
more round would change it. New edges change this only where their followers'
edges lead. Every vertex with too much missing takes it over and passes 0.85 of
it on along its edges, so the work stays near the new edges. What is left is too
small to matter and is kept for the next update, so errors never add up.

Edges and ranks are numbered versions under one folder, and version n of the
ranks covers the edges up to version n. An update that was stopped between the
two goes on where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.partitioning import KeyedEdges
from linkgraph.operators.ranking import RESET_PROBABILITY
from linkgraph.session import checkpoint_dir
from linkgraph.sources.stages import StageFolders

#: What may be missing in a part, as a share of what the vertex gets by itself.
TOLERANCE = 1e-4

EDGES = "src bigint, dst bigint"
RANKS = "id bigint, out_degree bigint, in_degree bigint, own double, pool double, own_missing double, pool_missing double"
PARTS = ["own", "pool", "own_missing", "pool_missing"]


def _too_much(share: float):
    limit = TOLERANCE * share
    return (F.abs("own_missing") > limit * RESET_PROBABILITY) | (F.abs("pool_missing") > limit)


def _settle(keyed: KeyedEdges, degrees: DataFrame, state: DataFrame) -> DataFrame:
    """Passes on what is missing until little is left; returns only the vertices reached."""
    keep = 1 - RESET_PROBABILITY
    active = _too_much(0.5)
    while not state.where(active).isEmpty():
        shares = state.where(active).join(degrees.where("out_degree > 0"), "id").select(
            "id", *[(keep * F.col(c) / F.col("out_degree")).alias(c) for c in PARTS[2:]]
        )
        sent = keyed.join(shares).select(F.col("dst").alias("id"), *[F.lit(0.0).alias(c) for c in PARTS[:2]], *PARTS[2:])
        own = state.select(
            "id",
            *[(F.col(c) + F.when(active, F.col(f"{c}_missing")).otherwise(0.0)).alias(c) for c in PARTS[:2]],
            *[F.when(active, 0.0).otherwise(F.col(c)).alias(c) for c in PARTS[2:]],
        )
        state = sent.unionByName(own).groupBy("id").agg(*[F.sum(c).alias(c) for c in PARTS]).checkpoint()
    return state


class SettledRanks:
    """The edges and settled ranks stored under a folder."""

    def __init__(self, spark: SparkSession, path: str):
        checkpoint_dir(spark)
        self.spark = spark
        self._edges = StageFolders(spark, f"{path.rstrip('/')}/edges")
        self._ranks = StageFolders(spark, f"{path.rstrip('/')}/ranks")

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        read = self.spark.read.schema(schema)
        return read.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def edges(self, version: int | None = None) -> DataFrame:
        """The distinct edges, up to a version."""
        found = self._edges.completed_stages("version=")
        return self._read([folder for name, folder in found.items() if version is None or int(name[8:]) <= version], EDGES)

    def version(self) -> int:
        """The newest version of the ranks, -1 before the first update."""
        return max((int(name[8:]) for name in self._ranks.completed_stages("version=")), default=-1)

    def _table(self, version: int) -> DataFrame:
        folder = self._ranks.completed(f"version={version:06d}")
        return self._read([folder] if folder else [], RANKS)

    def ranks(self, version: int | None = None) -> DataFrame:
        """``id, rank`` of every vertex, by default of the newest version."""
        rows = self._table(self.version() if version is None else version)
        dead = F.col("out_degree") == 0
        sums = rows.agg(F.count("*").alias("n"), F.count_if(dead).alias("dead"), *[F.sum(F.when(dead, F.col(c))).alias(c) for c in PARTS[:2]])
        found, share = sums.first(), 0.0
        if found["dead"]:
            keep = 1 - RESET_PROBABILITY
            share = (RESET_PROBABILITY + keep * found["own"]) / (found["n"] - keep * found["pool"])
        return rows.select("id", (F.col("own") + share * F.col("pool")).alias("rank"))

    def add(self, candidates: DataFrame) -> int:
        """Adds the edges that are new and updates the ranks; returns the version that holds them.

        ``candidates`` are ``src, dst`` without nulls; repeats and known edges are
        harmless. Without a new edge nothing is written.
        """
        version = self.version()
        name = f"version={version + 1:06d}"
        if self._edges.completed(name):  # left by a stopped update
            self._update(name, version)
            return self.add(candidates)
        new = candidates.select("src", "dst").distinct().join(self.edges(), ["src", "dst"], "left_anti").checkpoint()
        if new.isEmpty():
            return version
        self._edges.write_parquet(name, new)
        self._update(name, version)
        return version + 1

    def _update(self, name: str, before: int) -> None:
        new, old = self._read([self._edges.completed(name)], EDGES), self._table(before)
        ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("outs"), F.lit(0).alias("ins")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("outs"), F.lit(1).alias("ins"))))
        added = new.select(ends.alias("end")).select("end.*").groupBy("id").agg(F.sum("outs").alias("outs"), F.sum("ins").alias("ins"))
        zero = lambda c: F.coalesce(F.col(c), F.lit(0))
        # A new vertex lacks all it gets by itself; a first follower brings the base.
        first_follower = (zero("in_degree") == 0) & (zero("ins") > 0)
        rows = old.join(added, "id", "full").select(
            "id",
            (zero("out_degree") + zero("outs")).alias("out_degree"),
            (zero("in_degree") + zero("ins")).alias("in_degree"),
            *[zero(c).alias(c) for c in PARTS[:2]],
            (zero("own_missing") + F.when(first_follower, RESET_PROBABILITY).otherwise(0.0)).alias("own_missing"),
            (zero("pool_missing") + F.when(F.col("out_degree").isNull(), 1.0).otherwise(0.0)).alias("pool_missing"),
            zero("outs").alias("outs"),
        )
        rows = rows.checkpoint()
        keyed = KeyedEdges(self.edges(int(name[8:])), "src")

        # Followers with new edges now give less along each old edge, and something along each new one.
        keep, changed = 1 - RESET_PROBABILITY, rows.where("outs > 0 and pool > 0")
        before_degree = F.col("out_degree") - F.col("outs")
        per_old = F.when(before_degree > 0, keep / before_degree).otherwise(0.0)
        shares = lambda factor: changed.select("id", *[(F.col(c) * factor).alias(f"{c}_missing") for c in PARTS[:2]])
        received = keyed.join(shares(keep / F.col("out_degree") - per_old)).select("dst", *PARTS[2:])
        received = received.unionByName(new.join(shares(per_old), F.col("src") == F.col("id")).select("dst", *PARTS[2:]))
        missing = received.groupBy(F.col("dst").alias("id")).agg(*[F.sum(c).alias(c) for c in PARTS[2:]])

        rows = _folded(rows.drop("outs"), missing.select("id", *[F.lit(0.0).alias(c) for c in PARTS[:2]], *PARTS[2:]))
        degrees = rows.select("id", "out_degree")
        while not (start := rows.where(_too_much(1.0))).isEmpty():
            taken = start.select("id", *[F.lit(0.0).alias(c) for c in PARTS[:2]], *PARTS[2:]).checkpoint()
            left = [F.when(_too_much(1.0), 0.0).otherwise(F.col(c)).alias(c) for c in PARTS[2:]]
            rows = _folded(rows.select("id", "out_degree", "in_degree", *PARTS[:2], *left), _settle(keyed, degrees, taken))
        self._ranks.write_parquet(name, rows)
        keyed.release()


def _folded(rows: DataFrame, change: DataFrame) -> DataFrame:
    """The table with changes added to the four parts."""
    change = change.select("id", *[F.col(c).alias(f"{c}_change") for c in PARTS])
    both = [(F.col(c) + F.coalesce(f"{c}_change", F.lit(0.0))).alias(c) for c in PARTS]
    return rows.join(change, "id", "left").select("id", "out_degree", "in_degree", *both).checkpoint()
