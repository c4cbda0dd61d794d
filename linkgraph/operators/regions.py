"""Circles of accounts that all reach one another, and what lies around the largest.

The largest circle is usually found first, as all that the best-linked vertex
reaches and that reaches it. In the rest, vertices that no cycle can hold are
trimmed. Then every vertex takes the smallest id that reaches it as its colour:
those that reach this id within their colour form its circle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.partitioning import KeyedEdges
from linkgraph.operators.structure import vertices
from linkgraph.session import checkpoint_dir


def search(keyed: KeyedEdges, start: DataFrame) -> DataFrame:
    """Every vertex that can be reached from ``start`` (``id``), itself included: ``id, steps``.

    Edges keyed by ``src`` are followed forward, those keyed by ``dst`` backward.
    """
    state, steps = start.select("id", F.lit(0).alias("steps")).checkpoint(), 0
    while not state.where(F.col("steps") == steps).isEmpty():
        near = keyed.join(state.where(F.col("steps") == steps).select("id")).select(F.col(keyed.other).alias("id"))
        steps += 1
        state = state.unionByName(near.withColumn("steps", F.lit(steps))).groupBy("id").agg(F.min("steps").alias("steps")).checkpoint()
    return state


def _trimmed(edges: DataFrame) -> DataFrame:
    """The edges whose start has an edge leading in and whose end has one leading out, again and again."""
    rows, left = None, edges.checkpoint()
    while rows != (rows := left.count()):
        entered, left_from = left.select(F.col("dst").alias("src")).distinct(), left.select(F.col("src").alias("dst")).distinct()
        left = left.join(entered, "src", "left_semi").join(left_from, "dst", "left_semi").select("src", "dst").checkpoint()
    return left


def _smallest_reaching(edges: DataFrame) -> DataFrame:
    """Each vertex with the smallest id that reaches it: ``id, colour``."""
    keyed = KeyedEdges(edges, "src")
    state = vertices(edges).select("id", F.col("id").alias("colour"), F.lit(True).alias("changed")).checkpoint()
    while not state.where("changed").isEmpty():
        sent = keyed.join(state.where("changed").select("id", "colour")).select(F.col("dst").alias("id"), F.col("colour").alias("offer"))
        both = sent.withColumn("colour", F.lit(None).cast("bigint")).unionByName(state.select("id", "colour", F.lit(None).cast("bigint").alias("offer")))
        state = both.groupBy("id").agg(F.min("colour").alias("colour"), F.min("offer").alias("offer"))
        lower = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
        state = state.select("id", F.when(lower, F.col("offer")).otherwise(F.col("colour")).alias("colour"), lower.alias("changed")).checkpoint()
    keyed.release()
    return state.select("id", "colour")


def _circles_by_colour(edges: DataFrame) -> DataFrame:
    """``id, circle`` of the vertices of ``edges`` in circles of two or more."""
    found = edges.select(F.col("src").alias("id"), F.col("src").alias("circle")).limit(0)
    while not (edges := _trimmed(edges)).isEmpty():
        colour = _smallest_reaching(edges)
        ends = colour.select(F.col("id").alias("dst"), F.col("colour").alias("dst_colour"))
        edges = edges.join(colour.withColumnRenamed("id", "src"), "src").join(ends, "dst").where("colour = dst_colour")
        edges = edges.select("src", "dst").checkpoint()
        keyed = KeyedEdges(edges, "dst")
        circles = search(keyed, colour.where("id = colour").select("id")).join(colour, "id").select("id", F.col("colour").alias("circle"))
        circles = circles.checkpoint()
        keyed.release()
        found = found.unionByName(circles).checkpoint()
        done = circles.select("id")
        edges = edges.join(done.withColumnRenamed("id", "src"), "src", "left_anti").join(done.withColumnRenamed("id", "dst"), "dst", "left_anti")
    return found


def regions(edges: DataFrame) -> DataFrame:
    """Each vertex's circle and where it lies from the core: ``id, circle, size, region``.

    A circle is a largest set of vertices that all reach one another, named by
    its smallest id. The core is the one with the most vertices, ties to the
    smallest id. ``region`` is ``core``, ``follows_core`` for others that reach
    it, ``followed_by_core`` for others that it reaches, or ``apart``.
    """
    checkpoint_dir(edges.sparkSession)
    everyone = vertices(edges).checkpoint()
    linked = edges.where("src <> dst").select("src", "dst").distinct().checkpoint()
    forward, backward = KeyedEdges(linked, "src"), KeyedEdges(linked, "dst")

    def around(vertex: int) -> DataFrame:
        start = everyone.where(F.col("id") == vertex)
        ahead, behind = search(forward, start), search(backward, start)
        both = ahead.select("id", F.lit(True).alias("ahead")).join(behind.select("id", F.lit(True).alias("behind")), "id", "full")
        return both.select("id", F.coalesce("ahead", F.lit(False)).alias("ahead"), F.coalesce("behind", F.lit(False)).alias("behind")).checkpoint()

    degree = lambda end: linked.groupBy(F.col(end).alias("id")).agg(F.count("*").alias(end))
    best = degree("src").join(degree("dst"), "id").orderBy(F.desc(F.col("src").cast("double") * F.col("dst")), "id").first()
    near = around(best["id"]) if best else everyone.limit(0).select("id", F.lit(False).alias("ahead"), F.lit(False).alias("behind"))
    first = near.where("ahead and behind").select("id")
    first = first.withColumn("circle", F.lit(first.agg(F.min("id")).first()[0]).cast("bigint"))
    # No other circle crosses the borders of what lies ahead, behind and apart.
    place = everyone.join(near, "id", "left").select("id", (F.when(F.col("ahead"), 1).otherwise(0) + F.when(F.col("behind"), 2).otherwise(0)).alias("place"))
    rest = linked.join(place.select(F.col("id").alias("src"), "place"), "src").join(place.select(F.col("id").alias("dst"), F.col("place").alias("end")), "dst")
    rest = rest.where("place = end and place < 3").select("src", "dst")
    circles = everyone.join(first.unionByName(_circles_by_colour(rest)), "id", "left").select("id", F.coalesce("circle", "id").alias("circle")).checkpoint()

    sizes = circles.groupBy("circle").agg(F.count("*").alias("size")).checkpoint()
    core = sizes.orderBy(F.desc("size"), "circle").first()
    core = core["circle"] if core else 0
    if near.where((F.col("id") == core) & F.col("ahead") & F.col("behind")).isEmpty():
        near = around(core)
    forward.release()
    backward.release()
    region = F.when(F.col("circle") == core, "core").when(F.col("behind"), "follows_core").when(F.col("ahead"), "followed_by_core").otherwise("apart")
    return circles.join(sizes, "circle").join(near, "id", "left").select("id", "circle", "size", region.alias("region"))
