"""How word spreads along follows made one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.partitioning import KeyedEdges
from linkgraph.session import checkpoint_dir


def most_followed(rows: DataFrame) -> int | None:
    """The account with the most distinct followers, ties to the smaller id."""
    followers = rows.select("src", "dst").distinct().groupBy("dst").agg(F.count("*").alias("n"))
    top = followers.orderBy(F.desc("n"), "dst").first()
    return top["dst"] if top else None


def first_reached(rows: DataFrame, origin: int | None = None) -> DataFrame:
    """When word of ``origin`` first reaches each account: ``id, reached_at, from_id, links``.

    ``rows`` are ``src, dst, followed_at`` without nulls, repeats included. An
    account is reached when it follows the origin, or an account reached at a
    strictly earlier time. ``from_id`` is whom it followed then, the smallest id
    if several, and ``links`` the number of follows back to the origin. The
    default origin is the most followed account, which is left out of the result.

    Every round passes on only the times that the last one made earlier.
    """
    checkpoint_dir(rows.sparkSession)
    if origin is None:
        origin = most_followed(rows)
    at = F.unix_micros(F.col("followed_at").cast("timestamp"))
    timed = rows.where(F.col("src") != F.lit(origin)).select("src", "dst", at.alias("at"))
    keyed = KeyedEdges(timed, "dst", carried=("at",))
    none = F.lit(None).cast("bigint")
    start = F.lit(-(2**63)).cast("bigint")
    state = rows.where(F.col("dst") == F.lit(origin)).select(F.col("dst").alias("id"), start.alias("reached"), F.lit(True).alias("changed"))
    state = state.distinct().checkpoint()
    while not state.where("changed").isEmpty():
        heard = keyed.join(state.where("changed").select("id", "reached")).where("at > reached")
        both = heard.select(F.col("src").alias("id"), none.alias("reached"), "at").unionByName(state.select("id", "reached", none.alias("at")))
        times = both.groupBy("id").agg(F.min("reached").alias("reached"), F.min("at").alias("at"))
        earlier = F.coalesce(F.col("at") < F.col("reached"), F.col("reached").isNull())
        state = times.select("id", F.when(earlier, F.col("at")).otherwise(F.col("reached")).alias("reached"), earlier.alias("changed")).checkpoint()

    reached = state.select("id", "reached")
    told = keyed.join(reached).where("at > reached").select(F.col("src").alias("id"), F.col("at").alias("reached"), "dst")
    tree = told.join(reached, ["id", "reached"]).groupBy("id", "reached").agg(F.min("dst").alias("from_id")).checkpoint()
    keyed.release()
    links = _steps_to(tree, origin)
    return tree.join(links, "id").select("id", F.timestamp_micros("reached").alias("reached_at"), "from_id", "links")


def _steps_to(tree: DataFrame, root: int) -> DataFrame:
    """Steps from each vertex of ``id, from_id`` to the root: ``id, links``.

    Every round doubles the distance that each row looks ahead.
    """
    state = tree.select("id", F.col("from_id").alias("at"), F.lit(1).cast("bigint").alias("links")).checkpoint()
    while not (open_rows := state.where(F.col("at") != F.lit(root))).isEmpty():
        ahead = state.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("links").alias("more"))
        moved = open_rows.join(ahead, "at").select("id", F.col("next").alias("at"), (F.col("links") + F.col("more")).alias("links"))
        state = moved.unionByName(state.where(F.col("at") == F.lit(root))).checkpoint()
    return state.select("id", "links")
