"""How many links lead from one vertex to another, for many pairs at once.

A few well-linked vertices serve as landmarks. One search in each direction
finds how far every vertex is from all of them, with one bit for each landmark.
The shortest way over a landmark is then read off the labels of a pair's ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.partitioning import KeyedEdges
from linkgraph.operators.structure import vertices
from linkgraph.session import checkpoint_dir, stored

#: One for each bit of a long.
LANDMARKS = 64


def _landmarks(edges: DataFrame) -> DataFrame:
    """The vertices that most two-link paths pass, each with a bit of its own: ``id, bit``."""
    degree = lambda end: edges.groupBy(F.col(end).alias("id")).agg(F.count("*").alias(end))
    passed = degree("src").join(degree("dst"), "id").select("id", (F.col("src").cast("double") * F.col("dst")).alias("paths"))
    best = passed.orderBy(F.desc("paths"), "id").limit(LANDMARKS).collect()
    bits = [(row["id"], (1 << i) - (1 << 64 if i == 63 else 0)) for i, row in enumerate(best)]
    return edges.sparkSession.createDataFrame(bits, "id bigint, bit bigint")


def _labels(keyed: KeyedEdges, everyone: DataFrame, landmarks: DataFrame) -> DataFrame:
    """The landmarks from which each vertex is found: ``id, seen, levels``.

    ``seen`` has their bits. ``levels`` lists ``steps, bits`` of those found after as many steps.
    """
    levels = lambda steps: F.array(F.struct(F.lit(steps).alias("steps"), F.col("new").alias("bits")))
    none = levels(0)
    state = everyone.join(F.broadcast(landmarks), "id", "left").select("id", F.coalesce("bit", F.lit(0)).cast("bigint").alias("new"))
    state = state.select("id", F.col("new").alias("seen"), "new", F.when(F.col("new") != 0, none).otherwise(F.slice(none, 1, 0)).alias("levels"))
    state, steps = stored(state), 0
    while not (last := state.where("new != 0")).isEmpty():
        steps += 1
        sent = keyed.join(last.select("id", "new")).groupBy(F.col(keyed.other).alias("id")).agg(F.bit_or("new").alias("offer"))
        state = state.drop("new").join(sent, "id", "left")
        new = F.coalesce(F.col("offer").bitwiseAND(F.bitwise_not("seen")), F.lit(0)).cast("bigint")
        state = state.select("id", F.col("seen").bitwiseOR(new).alias("seen"), new.alias("new"), "levels")
        grown = F.when(F.col("new") != 0, F.concat("levels", levels(steps))).otherwise(F.col("levels"))
        state = stored(state.select("id", "seen", "new", grown.alias("levels")))
    return state.select("id", "seen", "levels")


def _over_landmark(to: str, onward: str) -> Column:
    """The fewest steps to a landmark and on from it; null if no landmark is on a way."""
    sums = F.transform(
        to, lambda x: F.transform(F.filter(onward, lambda y: x.bits.bitwiseAND(y.bits) != 0), lambda y: x.steps + y.steps)
    )
    return F.array_min(F.flatten(sums))


def _two_links(forward: KeyedEdges, backward: KeyedEdges, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` with a vertex that links one end to the other.

    The list of the end with fewer links is looked through.
    """
    edges = forward.distinct_edges()
    out = edges.groupBy("src").agg(F.count("*").alias("out"))
    into = edges.groupBy("dst").agg(F.count("*").alias("into"))
    sized = pairs.select("src", "dst").join(out, "src").join(into, "dst").checkpoint()
    first = forward.join(sized.where("out <= into").select(F.col("src").alias("id"), F.col("dst").alias("end")))
    first = first.select("src", F.col("dst").alias("middle"), "end")
    closed = first.join(edges.select(F.col("src").alias("middle"), F.col("dst").alias("end")), ["middle", "end"], "left_semi")
    second = backward.join(sized.where("out > into").select(F.col("dst").alias("id"), F.col("src").alias("start")))
    second = second.select("start", F.col("src").alias("middle"), "dst")
    opened = second.join(edges.select(F.col("src").alias("start"), F.col("dst").alias("middle")), ["start", "middle"], "left_semi")
    found = closed.select("src", F.col("end").alias("dst")).unionByName(opened.select(F.col("start").alias("src"), "dst"))
    return found.distinct()


def _past_landmarks(keyed: KeyedEdges, pairs: DataFrame, bits: DataFrame) -> DataFrame:
    """Distances of pairs that no landmark links, by a search from one end: ``src, dst, hops``.

    Whatever lies between the two reaches no landmark that ``src`` does not
    reach, and is reached from none that does not reach ``dst``. This keeps the
    search out of the well-linked middle.
    """
    start, goal = keyed.key, keyed.other
    state = pairs.select("src", "dst", "reaches", "reached", F.col(start).alias("at"), F.lit(0).alias("hops")).checkpoint()
    hops = 0
    while not (last := state.where((F.col("hops") == hops) & (F.col("at") != F.col(goal)))).isEmpty():
        hops += 1
        ends = last.select(F.col("at").alias("id"), F.struct("src", "dst", "reaches", "reached").alias("pair"))
        near = keyed.join(ends).select("pair.*", F.col(keyed.other).alias("at")).join(bits, F.col("at") == F.col("id"))
        between = F.col("to").bitwiseAND(F.bitwise_not("reaches")).bitwiseOR(F.col("from").bitwiseAND(F.bitwise_not("reached"))) == 0
        near = near.where(between).select("src", "dst", "reaches", "reached", "at", F.lit(hops).alias("hops"))
        state = state.unionByName(near).groupBy("src", "dst", "reaches", "reached", "at").agg(F.min("hops").alias("hops")).checkpoint()
    return state.where(F.col("at") == F.col(goal)).select("src", "dst", "hops")


def pair_distances(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """How many edges lead from ``src`` to ``dst`` of each pair: ``src, dst, hops``.

    ``pairs`` are distinct, have two different ends and are no edges themselves.
    ``hops`` is null exactly if there is no path, and 2 exactly if that is the
    distance. From 3 on it is the shortest way over a landmark, which can be
    longer than the distance but never shorter.
    """
    checkpoint_dir(edges.sparkSession)
    linked = edges.where("src <> dst")
    forward, backward = KeyedEdges(linked, "src"), KeyedEdges(linked, "dst")
    everyone, landmarks = vertices(linked).checkpoint(), _landmarks(forward.distinct_edges())
    to, onward = _labels(backward, everyone, landmarks), _labels(forward, everyone, landmarks)

    pairs = pairs.select("src", "dst").checkpoint()
    ends = pairs.join(to.select(F.col("id").alias("src"), F.col("seen").alias("reaches"), F.col("levels").alias("to")), "src")
    ends = ends.join(onward.select(F.col("id").alias("dst"), F.col("seen").alias("reached"), F.col("levels").alias("onward")), "dst")
    ends = ends.select("src", "dst", "reaches", "reached", _over_landmark("to", "onward").alias("hops")).checkpoint()
    bits = to.select("id", F.col("seen").alias("to")).join(onward.select("id", F.col("seen").alias("from")), "id").checkpoint()
    rest = ends.where("hops is null")
    found = (
        ends.where("hops is not null").select("src", "dst", "hops")
        .unionByName(_two_links(forward, backward, pairs).withColumn("hops", F.lit(2)))
        .unionByName(_past_landmarks(forward, rest.where("reaches = 0"), bits))
        .unionByName(_past_landmarks(backward, rest.where("reaches != 0"), bits))
    )
    found = found.groupBy("src", "dst").agg(F.min("hops").alias("hops")).checkpoint()
    forward.release()
    backward.release()
    return pairs.join(found, ["src", "dst"], "left").select("src", "dst", F.col("hops").cast("int").alias("hops"))
