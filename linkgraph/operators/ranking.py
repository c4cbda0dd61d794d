"""Damped random-walk ranking that shares the rank of dead ends.

With E the distinct edges, V their endpoints, N = |V| and D the vertices with
no out-edge, one round maps ranks r to r':

    b(v)  = 0.15 + 0.85 * sum(r(u) / outdeg(u) for u -> v)   if v has an in-edge, else 0
    delta = 0.15 + 0.85 * sum(r(d) for d in D)                if D is not empty,   else 0
    r'(v) = b(v) + delta / N

Ranks start at 1.0 and are not normalized: a vertex with no in-edge ends a
round with exactly delta / N, and the dangling pool gains its own 0.15.

Plan shape per round: the edges are stored once, partitioned by source with
heavy sources salted (``KeyedEdges``); the ranks, one row per vertex, are
shuffled into that layout, so the edges never move again; contributions are
summed per target with map-side partial sums in the same aggregation that
carries every vertex's own row, and the new state is checkpointed, so
lineage and plan size stay constant over any number of rounds. Only a few
scalars per round (the dead ends' rank, the total and, on request, the
largest change) reach the Spark driver, from one small aggregate job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.partitioning import KeyedEdges
from linkgraph.operators.structure import dangling_vertices, distinct_edges, vertices
from linkgraph.session import checkpoint_dir

RESET_PROBABILITY = 0.15

RoundCallback = Callable[[int, float, DataFrame], None]


class RankGraph:
    """The loop-invariant part of a ranking: edges, degrees and N, built once."""

    def __init__(self, edges: DataFrame, partitions: int | None = None):
        checkpoint_dir(edges.sparkSession)
        self.keyed = KeyedEdges(edges, "src", partitions)
        e = self.keyed.edges
        outs = e.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
        ins = e.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
        self.vertices = (
            outs.join(ins, "id", "full")
            .select(
                "id",
                F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
            )
            .checkpoint()
        )
        counts = self.vertices.agg(
            F.count("*").alias("n"), F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling")
        ).first()
        self.n = int(counts["n"])
        self.has_dangling = int(counts["dangling"]) > 0

    def start(self, initial: DataFrame | None = None, missing_rank: float = 1.0) -> DataFrame:
        """Rank state before round 1: every vertex with its degrees and rank.

        ``initial`` (``id, rank``, unique ids) overrides the start value;
        vertices it does not list start at ``missing_rank`` and ids that are
        not vertices are ignored.
        """
        if initial is None:
            return self.vertices.withColumn("rank", F.lit(float(missing_rank)))
        given = initial.select("id", F.col("rank").cast("double").alias("given"))
        return (
            self.vertices.join(given, "id", "left")
            .select("id", "out_degree", "in_degree", F.coalesce("given", F.lit(float(missing_rank))).alias("rank"))
            .checkpoint()
        )

    def summary(self, state: DataFrame, change: bool = False):
        """One job over a state: rank of the dead ends, total rank and, optionally, largest change."""
        aggs = [
            F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("dead"),
            F.sum("rank").alias("total"),
        ]
        if change:
            aggs.append(F.max("change").alias("change"))
        return state.agg(*aggs).first()

    def pool(self, summary, reset: float = RESET_PROBABILITY) -> float:
        """The damped rank of the dead ends, ``delta``, from a state's summary."""
        if not self.has_dangling:
            return 0.0
        return reset + (1.0 - reset) * float(summary["dead"] or 0.0)

    def step(self, state: DataFrame, delta: float, reset: float = RESET_PROBABILITY, track_change: bool = False):
        """One round with the pool ``delta`` of ``state``; returns the new state, checkpointed.

        The vertex rows and the per-edge contributions meet in one grouped
        aggregation: contributions are summed map-side per target and the
        vertex attributes ride along, so the round needs no join after the
        edge join and a vertex with millions of in-edges is summed in every
        task before the shuffle.
        """
        shares = state.where(F.col("out_degree") > 0).select("id", (F.col("rank") / F.col("out_degree")).alias("share"))
        none_long = F.lit(None).cast("bigint")
        received = self.keyed.join(shares).select(
            F.col("dst").alias("id"),
            F.col("share"),
            none_long.alias("out_degree"),
            none_long.alias("in_degree"),
            F.lit(None).cast("double").alias("previous"),
        )
        own = state.select(
            "id",
            F.lit(None).cast("double").alias("share"),
            "out_degree",
            "in_degree",
            F.col("rank").alias("previous"),
        )
        folded = received.unionByName(own).groupBy("id").agg(
            F.sum("share").alias("received"),
            F.max("out_degree").alias("out_degree"),
            F.max("in_degree").alias("in_degree"),
            F.max("previous").alias("previous"),
        )
        base = F.when(
            F.col("in_degree") > 0, F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("received"), F.lit(0.0))
        ).otherwise(F.lit(0.0))
        new_rank = base + F.lit(delta / self.n)
        cols = ["id", "out_degree", "in_degree", new_rank.alias("rank")]
        if track_change:
            cols.append(F.abs(new_rank - F.col("previous")).alias("change"))
        return folded.where(F.col("out_degree").isNotNull()).select(*cols).checkpoint()

    def release(self) -> None:
        self.keyed.release()


def _ranks(state: DataFrame) -> DataFrame:
    return state.select("id", "rank")


def page_rank(
    edges: DataFrame,
    iterations: int = 10,
    reset_probability: float = RESET_PROBABILITY,
    initial: DataFrame | None = None,
    missing_rank: float = 1.0,
    on_round: RoundCallback | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Ranks every vertex of ``edges`` after a fixed number of rounds.

    Returns ``id, rank``. Zero rounds return the start ranks, an empty graph
    gives no rows. ``on_round(k, delta_k, state_k)`` is called after each
    round with the pool used in that round and the checkpointed state.
    """
    if iterations < 0:
        raise ValueError("iterations must not be negative")
    graph = RankGraph(edges, partitions)
    if graph.n == 0:
        graph.release()
        return graph.vertices.select("id", F.lit(0.0).alias("rank"))
    state = graph.start(initial, missing_rank)
    for k in range(1, iterations + 1):
        # A checkpoint per round keeps the plan constant: the state is read
        # twice per round, so an uncut plan would double every round.
        delta = graph.pool(graph.summary(state), reset_probability) if graph.has_dangling else 0.0
        state = graph.step(state, delta, reset_probability)
        if on_round is not None:
            on_round(k, delta, state)
    graph.release()
    return _ranks(state)


def page_rank_until_converged(
    edges: DataFrame,
    tolerance: float = 1e-6,
    max_rounds: int = 100,
    reset_probability: float = RESET_PROBABILITY,
    partitions: int | None = None,
    on_round: Callable[[int, float, object], None] | None = None,
) -> tuple[DataFrame, int]:
    """Repeats rounds until no rank moves by ``tolerance`` or more.

    Returns ``(ranks, rounds)``; stops after ``max_rounds`` in any case.
    ``on_round(k, delta_k, summary_k)`` sees each round's pool and the
    summary row (``dead``, ``total``, ``change``) of its result.
    """
    graph = RankGraph(edges, partitions)
    state = graph.start()
    rounds = 0
    if graph.n > 0:
        summary = graph.summary(state)
        while rounds < max_rounds:
            delta = graph.pool(summary, reset_probability)
            state = graph.step(state, delta, reset_probability, track_change=True)
            rounds += 1
            summary = graph.summary(state, change=True)
            if on_round is not None:
                on_round(rounds, delta, summary)
            if (summary["change"] or 0.0) < tolerance:
                break
    graph.release()
    return _ranks(state), rounds


def initial_ranks(edges: DataFrame, rank: float = 1.0) -> DataFrame:
    """Every vertex with the start rank: ``id, rank``."""
    return vertices(edges).select("id", F.lit(float(rank)).alias("rank"))


def page_rank_step(
    edges: DataFrame,
    ranks: DataFrame,
    reset_probability: float = RESET_PROBABILITY,
    missing_rank: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """One round from given ranks (``id, rank``, unique ids): ``id, rank``."""
    return page_rank(
        edges,
        iterations=1,
        reset_probability=reset_probability,
        initial=ranks,
        missing_rank=missing_rank,
        partitions=partitions,
    )


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each ranked source's rank split evenly over its distinct out-edges.

    Returns ``src, dst, contribution``; edges whose source has no rank give no
    row. ``ranks`` must hold one row per id.
    """
    e = distinct_edges(edges)
    degree = e.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    shares = degree.join(ranks.select("id", "rank"), "id").select(
        F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("contribution")
    )
    return e.join(shares, "src").select("src", "dst", "contribution")


def damped_scores(edges: DataFrame, ranks: DataFrame, reset_probability: float = RESET_PROBABILITY) -> DataFrame:
    """Summed contributions per receiving vertex, damped: ``id, score``."""
    return (
        rank_contributions(edges, ranks)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("contribution").alias("total"))
        .select("id", (F.lit(reset_probability) + F.lit(1.0 - reset_probability) * F.col("total")).alias("score"))
    )


def dangling_mass(edges: DataFrame, ranks: DataFrame, reset_probability: float = RESET_PROBABILITY) -> DataFrame:
    """The damped pool of the dead ends as one row ``delta``.

    Dead ends without a rank add nothing; with no dead end the pool is 0.0.
    """
    dead = dangling_vertices(edges).join(ranks.select("id", "rank"), "id", "left")
    return dead.agg(
        F.when(
            F.count("*") > 0,
            F.lit(reset_probability) + F.lit(1.0 - reset_probability) * F.coalesce(F.sum("rank"), F.lit(0.0)),
        )
        .otherwise(F.lit(0.0))
        .alias("delta")
    )


def rank_mass_by_round(
    edges: DataFrame, iterations: int = 5, reset_probability: float = RESET_PROBABILITY
) -> DataFrame:
    """Pool and total rank after every round: ``round, delta, total``.

    The totals follow total_k = 0.85 * total_(k-1) + 0.15 * (N - S + [D]),
    with S the vertices without in-edge and [D] one when a dead end exists.
    """
    spark = edges.sparkSession
    rows: list[tuple[int, float, float]] = []

    def record(k: int, delta: float, state: DataFrame) -> None:
        total = state.agg(F.sum("rank")).first()[0] or 0.0
        rows.append((k, float(delta), float(total)))

    page_rank(edges, iterations, reset_probability, on_round=record)
    return spark.createDataFrame(rows, "round int, delta double, total double")
