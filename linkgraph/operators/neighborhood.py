"""Best-ranked vertex within a few hops, by arg-max propagation.

Node state is ``id, rank, top`` where ``top`` is the best candidate found so
far as ``struct<key: bigint, value: double>``. Each hop every vertex u makes
an offer:

    offer(u) = (u, rank(u))   if top(u) is null or top(u).value < rank(u)
               top(u)         otherwise (a tie keeps the inherited candidate)

and every vertex v takes the largest offer over its out-edges v -> u, ties to
the smallest offered id, or null when v has no out-edge. After k hops
``top(v).value`` is the highest rank reachable from v by a walk of 1 to k
edges; v is its own candidate only through a cycle.

Offers flow against the edge direction: node records list *in*-neighbors in
``adj``, so a vertex sends its offer to every entry of ``adj``. The arg-max is
a grouped ``min`` over ``(-value, key)``, which Spark aggregates partially in
every task before the shuffle, so a vertex with millions of out-edges never
gathers its offers in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.partitioning import KeyedEdges
from linkgraph.session import checkpoint_dir

HopCallback = Callable[[int, DataFrame], None]


def choose_offer(id_col: Column, rank_col: Column, top_col: Column) -> Column:
    """The candidate a vertex passes on: itself, unless its top ranks at least as high."""
    own = F.struct(id_col.cast("bigint").alias("key"), rank_col.cast("double").alias("value"))
    return F.when(top_col.isNull() | (top_col["value"] < rank_col), own).otherwise(top_col)


def _best(offer: Column) -> Column:
    """Aggregate picking the largest offer value, ties to the smallest id; null offers are skipped."""
    ordered = F.struct((F.lit(0.0) - offer["value"]).alias("neg"), offer["key"].alias("key"), offer["value"].alias("value"))
    return F.min(F.when(offer.isNotNull(), ordered))


def _as_top(best: Column) -> Column:
    return F.when(best.isNull(), F.lit(None)).otherwise(F.struct(best["key"].alias("key"), best["value"].alias("value")))


def neighbor_offers(nodes: DataFrame) -> DataFrame:
    """Every node's offer sent to each entry of its ``adj``, repeats kept.

    Takes ``id, rank, top, adj``; returns ``sender, target, offer_id,
    offer_rank``. A null or empty ``adj`` sends nothing.
    """
    offered = nodes.select(
        F.col("id").alias("sender"),
        choose_offer(F.col("id"), F.col("rank"), F.col("top")).alias("offer"),
        F.explode("adj").alias("target"),
    )
    return offered.select(
        "sender", "target", F.col("offer.key").alias("offer_id"), F.col("offer.value").alias("offer_rank")
    )


def top_neighbor_step(nodes: DataFrame) -> DataFrame:
    """One hop over node records: each node keeps the best offer sent to it.

    Takes and returns ``id, rank, top, adj`` (ids unique); every column
    but ``top`` is unchanged, offers to ids without a node are dropped, and
    ``top`` is null when no offer arrived.
    """
    best = (
        neighbor_offers(nodes)
        .groupBy(F.col("target").alias("id"))
        .agg(_best(F.struct(F.col("offer_id").alias("key"), F.col("offer_rank").alias("value"))).alias("best"))
    )
    cols = [_as_top(F.col("best")).alias("top") if c == "top" else c for c in nodes.columns]
    return nodes.drop("top").join(best, "id", "left").select(*cols)


def attach_ranks(nodes: DataFrame, ranks: DataFrame, default: float = 0.0) -> DataFrame:
    """Overwrites each node's rank with its rank from ``ranks``.

    ``ranks`` are ``id, rank`` rows, possibly several per id: the largest
    wins, so node rows never multiply. Nodes without a rank get ``default``;
    ranks of ids without a node are dropped. Other node columns are kept.
    """
    best = ranks.groupBy("id").agg(F.max("rank").alias("_attached"))
    cols = [F.coalesce(F.col("_attached"), F.lit(float(default))).alias("rank") if c == "rank" else c for c in nodes.columns]
    return nodes.join(best, "id", "left").select(*cols)


def top_neighbors(
    edges: DataFrame,
    ranks: DataFrame,
    hops: int = 2,
    on_hop: HopCallback | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """For every vertex, the best-ranked vertex 1 to ``hops`` edges away.

    ``edges`` are ``src, dst`` (repeats are harmless); ``ranks`` are ``id,
    rank`` with unique ids; vertices without a rank rank 0.0 and ranked ids
    that are not vertices are ignored. Returns ``id, rank, top_id, top_rank``
    for every endpoint; ``on_hop(k, state)`` sees ``id, rank, top`` after
    each hop. The edges stay flat and partitioned by target throughout, so
    no adjacency array is ever built.
    """
    if hops < 0:
        raise ValueError("hops must not be negative")
    checkpoint_dir(edges.sparkSession)
    keyed = KeyedEdges(edges, "dst", partitions)
    e = keyed.edges
    ids = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    state = (
        ids.join(ranks.select("id", F.col("rank").cast("double").alias("given")), "id", "left")
        .select("id", F.coalesce("given", F.lit(0.0)).alias("rank"), F.lit(None).cast("struct<key:bigint,value:double>").alias("top"))
        .checkpoint()
    )
    offer_type = "struct<key:bigint,value:double>"
    for k in range(1, hops + 1):
        offers = state.select("id", choose_offer(F.col("id"), F.col("rank"), F.col("top")).alias("offer"))
        # Offers and the vertices' own rows meet in one grouped aggregation,
        # so a hop needs no join after the edge join.
        sent = keyed.join(offers).select(
            F.col("src").alias("id"), "offer", F.lit(None).cast("double").alias("own_rank")
        )
        own = state.select("id", F.lit(None).cast(offer_type).alias("offer"), F.col("rank").alias("own_rank"))
        state = (
            sent.unionByName(own)
            .groupBy("id")
            .agg(_best(F.col("offer")).alias("best"), F.max("own_rank").alias("rank"))
            .where(F.col("rank").isNotNull())
            .select("id", "rank", _as_top(F.col("best")).alias("top"))
            .checkpoint()
        )
        if on_hop is not None:
            on_hop(k, state)
    keyed.release()
    return flatten_top(state)


def flatten_top(nodes: DataFrame) -> DataFrame:
    """Replaces the ``top`` struct by ``top_id, top_rank`` columns."""
    cols = [c for c in nodes.columns if c != "top"]
    at = cols.index("rank") + 1 if "rank" in cols else len(cols)
    flat = cols[:at] + [F.col("top.key").alias("top_id"), F.col("top.value").alias("top_rank")] + cols[at:]
    return nodes.select(*flat)
