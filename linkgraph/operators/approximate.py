"""Sketch-based estimates for graphs too large for exact answers.

All estimates are built from Spark's mergeable sketches: HyperLogLog++
(``approx_count_distinct``) and DataSketches HLL (``hll_sketch_agg`` /
``hll_union_agg``). Sketches are built per task and merged in the shuffle,
so no step ever deduplicates the full edge set.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.partitioning import KeyedEdges
from linkgraph.operators.positions import running_before
from linkgraph.session import checkpoint_dir, stored

# Relative standard error of the distinct counts; 1% keeps the 5% and 10%
# error budgets beyond three standard errors.
RSD = 0.01
# DataSketches HLL size for reach estimates: 2^13 buckets, about 1.2% error.
REACH_LG_K = 13
# The same for closeness, which needs a sketch of a vertex in each hop: 2^12 buckets, about 1.6% error.
CLOSENESS_LG_K = 12
# Vertices from which closeness searches, a bit for each: about 2% error where half or more of them arrive.
SOURCES = 1024
# Walk steps between folds of the visit weights into per-vertex totals.
FOLD_STEPS = 10
# Walkers of a vertex that are listed at a time.
WALKER_BLOCK = 4096


def approx_vertex_count(edges: DataFrame) -> DataFrame:
    """Estimated number of distinct endpoints, one row ``n``."""
    ids = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.explode(F.array("src", "dst")).alias("id")
    )
    return ids.agg(F.approx_count_distinct("id", RSD).cast("bigint").alias("n"))


def approx_heavy_targets(edges: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Targets holding an estimated ``threshold`` share or more of all distinct edges.

    Returns ``id, share_estimate``. Edge rows may repeat. A target's row
    count bounds its distinct in-degree from above, so only targets with at
    least ``threshold / 2`` of the estimated edge count in rows can qualify;
    there are at most ``rows / (threshold / 2 x edges)`` of them. Their
    distinct in-degrees are then estimated with sketches. Every target at
    ``threshold`` or more is reported and none below ``threshold / 2``.
    """
    rows = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    totals = rows.agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(F.xxhash64("src", "dst"), RSD).alias("edges"),
    ).first()
    n_edges = float(totals["edges"])
    if n_edges == 0:
        return rows.sparkSession.createDataFrame([], "id bigint, share_estimate double")
    floor_rows = 0.5 * threshold * n_edges * (1 - 5 * RSD)
    candidates = rows.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n")).where(F.col("n") >= floor_rows)
    degrees = (
        rows.join(candidates, rows.dst == candidates.id, "left_semi")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.approx_count_distinct("src", RSD).alias("in_degree_estimate"))
    )
    cut = 0.75 * threshold
    return degrees.select("id", (F.col("in_degree_estimate") / F.lit(n_edges)).alias("share_estimate")).where(
        F.col("share_estimate") >= cut
    )


def approx_two_hop_reach(edges: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Estimated number of distinct vertices 1 or 2 edges away, per vertex with an out-edge.

    Every vertex u gets a sketch of itself and its out-neighbors; a vertex's
    reach is the union of the sketches of its out-neighbors. Sketches of
    small sets hold their items exactly. The sketches are joined to the
    edges on the followed side through the salted edge layout, so an account
    that a third of all edges point to is spread over many tasks, and the
    unions are merged map-side before the shuffle. Returns ``id,
    reach_estimate``.
    """
    checkpoint_dir(edges.sparkSession)
    rows = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    keyed = KeyedEdges(rows, "dst")
    e = keyed.edges.select("src", "dst")
    itself = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct().select("id", F.col("id").alias("w"))
    near = e.select(F.col("src").alias("id"), F.col("dst").alias("w")).unionByName(itself)
    sketches = near.groupBy("id").agg(F.hll_sketch_agg("w", lg_k).alias("sketch"))
    reach = (
        keyed.join(sketches)
        .groupBy(F.col("src").alias("id"))
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("id", F.hll_sketch_estimate("sketch").cast("bigint").alias("reach_estimate"))
        .checkpoint()
    )
    keyed.release()
    return reach


def _words(prefix: str) -> list[str]:
    """The columns that hold a bit for each source."""
    return [f"{prefix}{i}" for i in range(SOURCES // 64)]


def _found_from_sources(keyed: KeyedEdges, sources: DataFrame) -> DataFrame:
    """How many ``sources`` first reach a vertex after how many edges: ``id, distance, new``.

    ``sources`` are ``id, place``, with places from 0. All searches run at once, with a bit
    for each source, and only bits that are new to a vertex travel on.
    """
    bit = F.expr("shiftleft(1L, place % 64)")
    start = [F.when(F.floor(F.col("place") / 64) == i, bit).otherwise(F.lit(0).cast("bigint")) for i in range(SOURCES // 64)]
    seen, new, offer = _words("seen"), _words("new"), _words("offer")
    state = sources.select("id", *[c.alias(s) for c, s in zip(start, seen)], *[c.alias(s) for c, s in zip(start, new)], F.lit(1).alias("gained"))
    state, found = stored(state), [state.select("id", F.lit(0).alias("distance"), F.lit(0).alias("new")).limit(0)]
    while not (last := state.where("gained > 0")).isEmpty():
        sent = keyed.join(last.select("id", *new)).groupBy(F.col(keyed.other).alias("id")).agg(*[F.bit_or(n).alias(o) for n, o in zip(new, offer)])
        both = state.drop(*new, "gained").join(sent, "id", "full").na.fill(0, seen + offer)
        both = both.select("id", *seen, *[F.col(o).bitwiseAND(F.bitwise_not(s)).alias(n) for o, s, n in zip(offer, seen, new)])
        gained = reduce(Column.__add__, [F.bit_count(n) for n in new])
        state = stored(both.select("id", *[F.col(s).bitwiseOR(F.col(n)).alias(s) for s, n in zip(seen, new)], *new, gained.alias("gained")))
        found.append(state.where("gained > 0").select("id", F.lit(len(found)).alias("distance"), F.col("gained").alias("new")))
    return reduce(DataFrame.unionByName, found)


def _found_by_sketches(edges: DataFrame, lg_k: int) -> DataFrame:
    """An estimate of how many vertices first reach a vertex after how many edges: ``id, distance, new``.

    Every vertex keeps a sketch of those that reach it within h edges. For h + 1 it merges
    in the sketches of its followers, but only those that the last hop changed.
    """
    keyed = KeyedEdges(edges, "src")
    ids = keyed.edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    state = ids.select("id", F.col("id").alias("w")).groupBy("id").agg(F.hll_sketch_agg("w", lg_k).alias("sketch"))
    state, found = stored(state.select("id", "sketch", F.lit(1).cast("bigint").alias("n"), F.lit(1).cast("bigint").alias("new"))), []
    found.append(state.select("id", F.lit(0).alias("distance"), F.lit(0).alias("new")).limit(0))
    while not (last := state.where("new > 0")).isEmpty():
        sent = keyed.join(last.select("id", "sketch")).groupBy(F.col("dst").alias("id")).agg(F.hll_union_agg("sketch", True).alias("sent"))
        merged = F.when(F.col("sent").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "sent", True))
        state = state.join(sent, "id", "left").select("id", merged.alias("sketch"), "n", F.col("sent").isNotNull().alias("sent"))
        now = F.when(F.col("sent"), F.hll_sketch_estimate("sketch").cast("bigint")).otherwise(F.col("n"))
        state = stored(state.select("id", "sketch", F.greatest("n", now).alias("n"), F.greatest(now - F.col("n"), F.lit(0)).alias("new")))
        found.append(state.where("new > 0").select("id", F.lit(len(found)).alias("distance"), "new"))
    keyed.release()
    return reduce(DataFrame.unionByName, found)


def closeness(edges: DataFrame, pairs_path: str, lg_k: int = CLOSENESS_LG_K, sources: int = SOURCES) -> DataFrame:
    """How many vertices reach each vertex, and how near they are: ``id, reached_by, closeness``.

    Closeness sums 1 / distance over all others with a path to the vertex. A
    table of the estimated ordered pairs per distance (``distance, pairs``) is
    written to ``pairs_path``.

    Most vertices that many reach are reached by the same large part of the
    graph. Searches from ``sources`` vertices, drawn by a hash, count these as
    well as sketches do, in a thirtieth of the space. They are used for
    vertices that at least half of the sources reach. Whoever reaches one of
    the others is one of the others too, so these form a graph of their own,
    where sketches count small numbers as well as large ones. A graph with no
    more than ``sources`` vertices is counted exactly.
    """
    if not 0 < sources <= SOURCES:
        raise ValueError(f"sources must be from 1 to {SOURCES}")
    spark = edges.sparkSession
    checkpoint_dir(spark)
    keyed = KeyedEdges(edges, "src")
    everyone = keyed.edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().checkpoint()
    n = everyone.count()
    drawn = [row["id"] for row in everyone.orderBy(F.xxhash64("id"), "id").limit(sources).collect()]
    places = spark.createDataFrame(list(zip(drawn, range(len(drawn)))), "id bigint, place int")
    hits = _found_from_sources(keyed, places).join(F.broadcast(places), "id", "left")
    # No vertex counts itself, so for a source there is one source less and one vertex less.
    itself = F.when(F.col("place").isNull(), 0).otherwise(1)
    found = hits.select("id", "distance", (F.col("new") * F.lit(n - 1.0) / (len(drawn) - itself)).alias("new"))
    if n > len(drawn):
        many = hits.groupBy("id").agg((F.sum("new") + F.max(itself)).alias("hits")).where(F.col("hits") * 2 >= len(drawn))
        many = many.select("id").checkpoint()
        rest = keyed.distinct_edges().join(many.select(F.col("id").alias("dst")), "dst", "left_anti")
        found = found.join(many, "id", "left_semi").unionByName(_found_by_sketches(rest, lg_k))
    found = found.checkpoint()
    keyed.release()
    pairs = found.groupBy("distance").agg(F.round(F.sum("new")).cast("bigint").alias("pairs")).where("pairs > 0")
    pairs.select("distance", "pairs").coalesce(1).write.parquet(pairs_path)
    sums = found.groupBy("id").agg(F.round(F.sum("new")).cast("bigint").alias("reached_by"), F.sum(F.col("new") / F.col("distance")).alias("closeness"))
    return everyone.join(sums, "id", "left").na.fill(0, ["reached_by", "closeness"]).select("id", "reached_by", "closeness")


def _uniform(*cols) -> "F.Column":
    """A deterministic uniform number in [0, 1) from a hash of the columns.

    Re-executed tasks draw the same numbers, so a walk never changes when a
    lost partition is recomputed.
    """
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 31)).cast("double") / float(1 << 31)


def _uniform_pick(size: str, *cols) -> "F.Column":
    """A deterministic number from 0 to ``size - 1``."""
    return F.floor(_uniform(*cols) * F.col(size)).cast("bigint")


def approx_page_rank(
    edges: DataFrame,
    walks_per_vertex: int = 16,
    seed: int = 1,
    reset_probability: float = 0.15,
    partitions: int | None = None,
) -> DataFrame:
    """Estimates the converged damped ranks by simulated random walks.

    The ranks estimated are the fixed point of the rounds of
    ``linkgraph.operators.ranking`` (the limit of ever more rounds), which
    solve r = a + M r + (c / N) with a(v) = 0.15 for a vertex with an
    in-edge, M the damped walk along out-edges and c the pool of dead ends
    (0.15 plus 0.85 times their rank, when any exist). By linearity r = x +
    c y, where x is the walk mass started from a and y the walk mass started
    uniformly; both are estimated by walkers that stop with probability 0.15
    per step and at dead ends, and c follows from them in closed form.

    All walkers of a kind weigh the same, so a vertex keeps only how many are
    there. Its out-edges are numbered. Each walker draws a number, equal draws
    are counted before any shuffle, and each count meets a single edge. A
    vertex where most walkers meet thus costs one row per out-edge and task.
    The walk ends when no walker is left. Returns ``id, rank``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    go_on = 1.0 - reset_probability
    rows = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    by_target = KeyedEdges(rows, "dst", partitions)
    outs = by_target.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("deg"))
    ins = by_target.edges.groupBy(F.col("dst").alias("id")).agg(F.lit(walks_per_vertex).alias("x"))
    vertex = outs.join(ins, "id", "full").select(
        "id",
        F.coalesce("deg", F.lit(0)).alias("deg"),
        F.coalesce("x", F.lit(0)).cast("bigint").alias("x"),
        F.lit(walks_per_vertex).cast("bigint").alias("y"),
    )
    vertex = vertex.checkpoint()
    n, dead = vertex.agg(F.count("*"), F.count(F.when(F.col("deg") == 0, 1))).first()
    if n == 0:
        by_target.release()
        return spark.createDataFrame([], "id bigint, rank double")
    numbered = running_before(by_target.join(vertex.select("id", "deg")), ["src"], [F.col("dst")], "pick")
    steps = (
        numbered.select(F.col("src").alias("at"), "pick", F.col("dst").alias("id"), "deg")
        .repartition(by_target.partitions, "at", "pick")
        .sortWithinPartitions("at", "pick")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def fold(parts: list[DataFrame]) -> DataFrame:
        """Visits per vertex, summed over the given parts."""
        visits = reduce(DataFrame.unionByName, [part.select("id", "x", "y") for part in parts])
        return visits.groupBy("id").agg(F.sum("x").alias("x"), F.sum("y").alias("y")).checkpoint()

    # Visits are folded into a total per vertex every FOLD_STEPS steps, so what
    # is stored stays bounded however long the walks run.
    here, visits, step = vertex, [vertex], 0
    while not here.isEmpty():
        step += 1
        kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("n")) for kind in "xy"])
        groups = here.where(F.col("deg") > 0).select(F.col("id").alias("at"), "deg", F.inline(kinds)).where(F.col("n") > 0)
        # Two sequences, so that no array holds all walkers of a vertex.
        blocks = groups.withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(WALKER_BLOCK).cast("bigint"))))
        last = F.least(F.col("n"), F.col("first") + WALKER_BLOCK) - 1
        walkers = blocks.withColumn("walker", F.explode(F.sequence(F.col("first"), last)))
        draw = ["at", "kind", "walker", F.lit(step), F.lit(seed)]
        moving = walkers.where(_uniform(*draw, F.lit(1)) < go_on).withColumn("pick", _uniform_pick("deg", *draw, F.lit(2)))
        picked = moving.groupBy("at", "pick").agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in "xy"])
        arrived = picked.join(steps, ["at", "pick"]).groupBy("id")
        here = arrived.agg(F.max("deg").alias("deg"), F.sum("x").alias("x"), F.sum("y").alias("y")).checkpoint()
        visits.append(here)
        if len(visits) > FOLD_STEPS:
            visits = [fold(visits)]
    steps.unpersist()
    by_target.release()
    x = F.col("x") * (reset_probability / walks_per_vertex)
    y = F.col("y") / float(n * walks_per_vertex)
    mass = fold(visits).select("id", x.alias("x"), y.alias("y"))
    pool = 0.0
    if dead:
        ends = mass.join(vertex.where(F.col("deg") == 0), "id", "left_semi").agg(F.sum("x"), F.sum("y")).first()
        pool = (reset_probability + go_on * ends[0]) / (1.0 - go_on * ends[1])
    return mass.select("id", (F.col("x") + F.lit(pool) * F.col("y")).alias("rank"))
