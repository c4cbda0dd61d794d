"""Structural operators over an edge list ``src, dst``.

Edges may hold repeats; operators that speak of *edges* deduplicate them, the
ones that speak of *edge rows* keep them. Every aggregate is a grouped
aggregation with map-side partial aggregation, so a vertex that takes part in
a third of all edges is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NODE_TOP = "struct<key:bigint,value:double>"


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Removes repeated edges; self-loops stay."""
    return edges.select("src", "dst").distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swaps the endpoints of every edge row; repeats are kept."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def source_vertices(edges: DataFrame) -> DataFrame:
    """Distinct first endpoints: ``id``."""
    return edges.select(F.col("src").alias("id")).distinct()


def target_vertices(edges: DataFrame) -> DataFrame:
    """Distinct second endpoints: ``id``."""
    return edges.select(F.col("dst").alias("id")).distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge: ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Distinct out-neighbors per source: ``id, out_degree``."""
    return (
        distinct_edges(edges).groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """Distinct in-neighbors per target: ``id, in_degree``."""
    return distinct_edges(edges).groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Targets that are never a source (a self-loop is an out-edge): ``id``."""
    return target_vertices(edges).join(source_vertices(edges), "id", "left_anti")


def no_inlink_vertices(edges: DataFrame) -> DataFrame:
    """Sources that are never a target: ``id``."""
    return source_vertices(edges).join(target_vertices(edges), "id", "left_anti")


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Every vertex with both degrees over distinct edges, 0 allowed.

    Columns: ``id, in_degree, out_degree, self_follow``.
    """
    e = distinct_edges(edges)
    outs = e.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("out_degree"),
        F.max((F.col("src") == F.col("dst")).cast("int")).alias("self_edge"),
    )
    ins = e.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    return outs.join(ins, "id", "full").select(
        "id",
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        (F.coalesce("self_edge", F.lit(0)) == 1).alias("self_follow"),
    )


def vertex_summary(edges: DataFrame) -> DataFrame:
    """Degrees and structural flags per vertex.

    Columns: ``id, in_degree, out_degree, dangling, no_inlinks, self_follow``.
    """
    return vertex_degrees(edges).select(
        "id",
        "in_degree",
        "out_degree",
        (F.col("out_degree") == 0).alias("dangling"),
        (F.col("in_degree") == 0).alias("no_inlinks"),
        "self_follow",
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """How many vertices have each in- and out-degree.

    Columns: ``direction ('in' or 'out'), degree, vertices``.
    """
    return (
        vertex_degrees(edges)
        .select(
            F.explode(
                F.array(
                    F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
                    F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                )
            ).alias("d")
        )
        .groupBy(F.col("d.direction").alias("direction"), F.col("d.degree").alias("degree"))
        .agg(F.count("*").alias("vertices"))
    )


def self_loops(edges: DataFrame) -> DataFrame:
    """Vertices with an edge to themselves and how many rows hold it: ``id, rows``."""
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("rows"))
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs joined by edges in both directions: ``a, b`` with a < b.

    Both directions of a pair meet in one group keyed by (lower, higher) id,
    so this needs one shuffle and no self-join.
    """
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("a"),
            F.greatest("src", "dst").alias("b"),
            (F.col("src") < F.col("dst")).alias("forward"),
        )
        .groupBy("a", "b")
        .agg(F.max("forward").alias("has_forward"), F.min("forward").alias("all_forward"))
        .where(F.col("has_forward") & ~F.col("all_forward"))
        .select("a", "b")
    )


def sink_edges(edges: DataFrame, sink: int = -1) -> DataFrame:
    """Distinct edges plus one edge from every dangling vertex to ``sink``."""
    sink_rows = dangling_vertices(edges).select(F.col("id").alias("src"), F.lit(sink).cast("bigint").alias("dst"))
    return distinct_edges(edges).unionByName(sink_rows)


def out_adjacency(edges: DataFrame) -> DataFrame:
    """Each source with its distinct targets in ascending order: ``id, adj``."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_set("dst")).alias("adj"))


def in_adjacency(edges: DataFrame) -> DataFrame:
    """Node records listing every vertex's in-neighbors, repeats kept.

    Every endpoint gets a row: ``id, rank (0.0), top (null), adj`` with ``adj``
    ascending and empty for a vertex nobody points to.
    """
    reversed_rows = edges.select(F.col("dst").alias("id"), F.col("src").alias("neighbor"))
    # Sources appear with a null neighbor, which collect_list skips, so a
    # vertex that only points outwards still gets a row with an empty list.
    sources = edges.select(F.col("src").alias("id"), F.lit(None).cast("bigint").alias("neighbor"))
    return (
        reversed_rows.unionByName(sources)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("adj"))
        .select("id", F.lit(0.0).alias("rank"), F.lit(None).cast(NODE_TOP).alias("top"), "adj")
    )


def duplicate_edge_report(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Edges that occur in several rows, with how many rows repeat exactly.

    ``rows`` holds ``src, dst`` and the other ``columns`` of each row. Returns
    ``src, dst, rows, exact_repeats`` where ``exact_repeats`` is the row count
    minus the number of distinct complete rows (nulls compare equal).
    """
    return (
        rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst", *columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("src", "dst")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select("src", "dst", "rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"))
    )


def top_followed(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vertices with most distinct in-neighbors, ties to the smaller id.

    Columns: ``position, id, in_degree, share`` where share is the in-degree
    over the number of distinct edges.
    """
    degrees = in_degrees(edges)
    total = degrees.agg(F.sum("in_degree")).first()[0] or 0
    top = degrees.orderBy(F.desc("in_degree"), F.asc("id")).limit(k)
    return top.select(
        # The window sees only the k rows that survived the top-k.
        F.row_number().over(Window.orderBy(F.desc("in_degree"), F.asc("id"))).cast("int").alias("position"),
        "id",
        "in_degree",
        (F.col("in_degree") / F.lit(float(total) if total else None)).alias("share"),
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """One-row structural profile of a graph given as edge rows.

    Columns: ``edge_rows, distinct_edges, vertices, dangling, no_inlinks,
    self_loops, mutual_pairs, max_in_degree, max_out_degree``. Everything is
    first reduced to one row per vertex, then folded in a single global
    aggregate.
    """
    per_vertex = vertex_degrees(edges)
    rows_out = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("rows_out"))
    mutual_low = mutual_follows(edges).groupBy(F.col("a").alias("id")).agg(F.count("*").alias("mutual_low"))
    joined = per_vertex.join(rows_out, "id", "left").join(mutual_low, "id", "left")
    return joined.agg(
        F.coalesce(F.sum("rows_out"), F.lit(0)).cast("bigint").alias("edge_rows"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("distinct_edges"),
        F.count("*").alias("vertices"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("no_inlinks"),
        F.count(F.when(F.col("self_follow"), 1)).alias("self_loops"),
        F.coalesce(F.sum("mutual_low"), F.lit(0)).cast("bigint").alias("mutual_pairs"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("max_in_degree"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
    )


def follow_reciprocity(edges: DataFrame) -> DataFrame:
    """Per vertex, how many of the vertices it points to point back.

    Self-loops are left out. Returns ``id, following, followed_back,
    reciprocity`` for every vertex with an out-edge to another vertex. Both
    counts come from grouped aggregates (the mutual pairs from one grouping
    by unordered pair), so no self-join is needed.
    """
    others = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    following = others.distinct().groupBy(F.col("src").alias("id")).agg(F.count("*").alias("following"))
    mutual = mutual_follows(others)
    back = (
        mutual.select(F.explode(F.array("a", "b")).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("followed_back"))
    )
    return following.join(back, "id", "left").select(
        "id",
        "following",
        F.coalesce("followed_back", F.lit(0)).alias("followed_back"),
        (F.coalesce("followed_back", F.lit(0)) / F.col("following")).alias("reciprocity"),
    )
