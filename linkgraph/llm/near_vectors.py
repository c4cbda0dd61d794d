"""Near-duplicate embeddings: an exact range join in metric space.

Vectors of length one whose cosine is at least ``t`` lie within
``reach = sqrt(2 - 2t)`` of each other. A few vectors serve as pivots, and each
vector lives in the cell of its nearest pivot. The triangle inequality says
which other cells can hold a vector within reach, so a vector is copied to just
these; of two neighbouring cells only one takes copies from the other. Each
cell is then joined on its own.

Vectors within half the reach of their pivot are all linked to one another, again
by the triangle inequality. They form the cell's core and are counted, never
compared, so thousands of near copies cost no more than as many other vectors.
Equal vectors are merged before all this. Cells with many members are cut into
blocks, and every block meets all rows that could be linked to it.

In many dimensions, vectors without any structure lie near most borders, so
nearly every cell gets a copy of them and the work grows with the square of
their number.

Defined results for unusual rows: vectors that are null, empty, zero or hold a
null or non-finite component have no links; shorter vectors count as ending in
zeros; rows are told apart even if they repeat an id or a vector; rows without an
id take the smallest id of their component, which is null if nobody has one; a
table without rows gives no rows; other columns are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.components import components
from linkgraph.llm.storage import stored
from linkgraph.llm.vectors import Batches, is_finite, join_blocks, matrix, padded, slices, unit_rows
from linkgraph.sources.tables import table

LEAST_COSINE = 0.95
#: The most pivots, so that they fit into every task.
MOST_PIVOTS = 4096
#: Cells are cut into blocks of about so many vectors; so many rows are compared with a block at a time.
BLOCK_ROWS = 8192
SLICE_ROWS = 512
#: Room for rounding errors in distances. Whatever is decided by comparing cosines needs none.
SLACK = 1e-6


def choose_pivots(classes: DataFrame, reach: float) -> np.ndarray:
    """Some of the vectors, none within half the reach of another.

    Their number grows with the root of the vectors' number. The order of a hash
    makes the choice random but repeatable.
    """
    wanted = min(MOST_PIVOTS, max(16, math.ceil(math.sqrt(classes.count()) / 4)))
    sample = classes.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(wanted).toArrow()
    if not sample.num_rows:
        return np.empty((0, 0))
    found = unit_rows(matrix(sample.column("vector").combine_chunks()))
    apart = 1 - (reach / 2) ** 2 / 2
    kept: list[int] = []
    for i in range(len(found)):
        if not kept or (found[kept] @ found[i]).max() < apart:
            kept.append(i)
    return found[kept]


def assign_cells(pivots: np.ndarray, reach: float):
    """The function from vectors to ``cell``, whether in its ``core``, and the cells to be a ``guest`` in."""
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    np.fill_diagonal(gaps, np.inf)
    cells = np.arange(len(pivots))
    # Of two cells, the one that takes the other's vectors: evenly the lower and the higher number.
    takes = (cells < cells[:, None]) == ((cells + cells[:, None]) % 2 == 0)

    def assign(vectors: pa.Array) -> pa.Array:
        home, core, guest, offsets = [], [], [], [0]
        for k in range(0, len(vectors), SLICE_ROWS):
            near = unit_rows(matrix(vectors.slice(k, SLICE_ROWS))) @ pivots.T
            own = near.argmax(axis=1)
            best = near[np.arange(len(own)), own]
            # The distance to the border between both cells; beyond the reach, nothing there is linked.
            visits = ((best[:, None] - near) / gaps[own] <= reach + SLACK) & takes[own]
            visits[np.arange(len(own)), own] = False
            home.append(own)
            core.append(np.sqrt(np.maximum(2 - 2 * best, 0)) <= reach / 2 - SLACK)
            guest.append(np.nonzero(visits)[1])
            offsets += (offsets[-1] + np.cumsum(visits.sum(axis=1))).tolist()
        flat = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.empty(0), kind)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat(guest, pa.int32()))
        return pa.StructArray.from_arrays([flat(home, pa.int32()), flat(core, pa.bool_()), lists], ["cell", "core", "guest"])

    return assign


def compare_block(least_cosine: float):
    """The function that links a block's vectors with those streamed past it.

    It returns ``node, links, other``: links to add up for a node, or an edge
    between two nodes. The edges connect what is linked and are not all pairs.
    """

    def joined(block: pa.Table, rows: Batches) -> Batches:
        block = block.combine_chunks()
        column = lambda part, name: part.column(name).to_numpy()
        whole = unit_rows(matrix(block.column("vector").combine_chunks()))
        half, nodes, copies = whole.astype(np.float32), column(block, "node"), column(block, "copies").astype(float)
        core = np.asarray(block.column("core").to_pylist(), bool)
        doubt = (whole.shape[1] + 4) * 2.0**-23
        links = np.zeros(len(nodes))
        for part in slices(rows, SLICE_ROWS):
            own = unit_rows(matrix(part.column("vector")))
            near = own.astype(np.float32) @ half.T
            a, b = np.nonzero(near >= least_cosine - doubt)
            unsure = np.flatnonzero(near[a, b] <= least_cosine + doubt)
            linked = np.ones(len(a), bool)
            linked[unsure] = np.einsum("ij,ij->i", own[a[unsure]], whole[b[unsure]]) >= least_cosine
            keys, weight = column(part, "node"), column(part, "copies").astype(float)
            linked &= keys[a] != nodes[b]
            a, b = a[linked], b[linked]
            if not len(a):
                continue
            found = np.bincount(a, copies[b], len(keys))
            # Vectors of the cell itself that are not in its core are streamed as well and count for themselves.
            counted = np.asarray(part.column("visits").to_pylist(), bool)[a] | core[b]
            links += np.bincount(b[counted], weight[a[counted]], len(nodes))
            first = np.flatnonzero(np.diff(a, prepend=-1))
            both = np.flatnonzero(a[1:] == a[:-1])
            steps = np.unique(b[both] * len(nodes) + b[both + 1])
            yield _links(keys[found > 0], found[found > 0])
            yield _edges(keys[a[first]], nodes[b[first]])
            yield _edges(nodes[steps // len(nodes)], nodes[steps % len(nodes)])
        yield _links(nodes[links > 0], links[links > 0])

    return joined


def _links(nodes: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(nodes), pa.array(links.astype(np.int64)), pa.nulls(len(nodes), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["node", "links", "other"])


def _edges(one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.maximum(one, two)), pa.nulls(len(one), pa.int64()), pa.array(np.minimum(one, two))]
    return pa.RecordBatch.from_arrays(columns, ["node", "links", "other"])


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vec_id, embedding``.

    ``least_cosine`` must be above 0.
    """
    reach = math.sqrt(2 - 2 * least_cosine)
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    marked = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    rows = padded(marked, "vector")
    merged = rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    classes = stored(merged.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    pivots = choose_pivots(classes, reach)
    cell = F.arrow_udf(assign_cells(pivots, reach), "cell int, core boolean, guest array<int>")
    placed = stored(classes.select("node", "copies", "vector", cell("vector").alias("at")).select("node", "copies", "vector", "at.*"), "cells")

    # One row for each pivot at most.
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)
    members = placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    columns = ["cell", "block", "node", "copies", "vector"]
    guests = placed.select("node", "copies", "vector", F.explode("guest").alias("cell"), F.lit(True).alias("visits"))
    own = placed.where(~F.col("core")).select("node", "copies", "vector", "cell", F.lit(False).alias("visits"))
    streamed = guests.unionByName(own).join(blocks, "cell")
    streamed = streamed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = join_blocks(
        members.select(*columns, "core"),
        streamed.select(*columns, "visits"),
        ["cell", "block"],
        compare_block(least_cosine),
        "node long, links long, other long",
    )
    found = stored(found, "vector-links")

    core = placed.where("core")
    cores = core.groupBy("cell").agg(F.sum("copies").alias("links"), F.min("node").alias("other"))
    in_core = core.select("cell", "node").join(F.broadcast(cores), "cell")
    edges = found.where("other is not null").select(F.col("node").alias("high"), F.col("other").alias("low"))
    edges = edges.unionByName(in_core.where("node > other").select(F.col("node").alias("high"), F.col("other").alias("low")))
    roots = components(edges)

    # Copies of a vector outside the core are linked to each other as well. No vector counts itself.
    alone = placed.where(~F.col("core")).select("node", F.col("copies").alias("links"))
    links = found.where("other is null").select("node", "links").unionByName(in_core.select("node", "links")).unionByName(alone)
    links = links.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    grouped = classes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(smallest, "root").join(links, "node").select("node", "n_links", "component_id")
    known = stored(classes.select("node", "vector").join(known, "node").drop("node"), "linked-vectors")
    return rows.join(known, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: its links, the smallest id in its component and whether it is the one to keep."""
    found = near_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
