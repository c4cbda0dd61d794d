"""Hard negatives: rows of another label that score almost as high as a positive.

Components become integers, and a score is the integer inner product of two
rows. Few rows matter to an anchor, so each row carries a one-bit code that
bounds its scores. The vector is turned by a few fixed rotations, and the code
holds one sign per component and rotation. The signs turned back make a code
vector; its length and its alignment with the row (the cosine between both) are
stored. An anchor's product with the code vector comes from bit counts over the
code. What the code vector misses is perpendicular to it, so by Cauchy and
Schwarz its part in the score is at most the product of both remainders. This
gives an interval that holds the score for certain. Only rows whose interval can
still reach an anchor's result are scored.

Anchors and rows are compared in blocks, each pair of blocks in one task.

Defined results for unusual rows: rows without an id, a label or a vector, and
those with a null or non-finite component, take no part; shorter vectors count
as ending in zeros; repeated rows count each, also as an anchor's positive or
negative; an anchor without positives gives no rows; other columns are left out.
Scores must stay below 2**53, where doubles still hold every integer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.storage import stored
from linkgraph.llm.vectors import Batches, is_finite, join_blocks, matrix, padded, slices

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive, and at most as much.
LEAST_PERCENT = 80
SCALE = 256
ROTATIONS = 4
#: Bits to which an anchor's turned components are rounded for counting.
ANCHOR_BITS = 6
ANCHORS_PER_BLOCK = 1024
ROWS_PER_BLOCK = 1024


def rotations(dims: int) -> np.ndarray:
    """Fixed random rotations, one below the other."""
    rng = np.random.default_rng(dims)
    return np.concatenate([np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(ROTATIONS)])


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def encode(rows: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's code, the length of its code vector, and its alignment with that."""
    signs = rows @ turn.T > 0
    vectors = np.where(signs, 1.0, -1.0) @ turn
    length = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    size = np.linalg.norm(rows, axis=1)
    alignment = np.einsum("ij,ij->i", rows, vectors) / (length * np.where(size, size, 1))
    return _words(signs), length, np.clip(alignment, 0, 1)


def _encoded(turn: np.ndarray):
    def encoded(vectors: pa.Array) -> pa.Array:
        words, length, alignment = encode(matrix(vectors), turn)
        offsets = pa.array(np.arange(len(vectors) + 1) * words.shape[1], pa.int32())
        code = pa.ListArray.from_arrays(offsets, pa.array(words.view(np.int64).ravel()))
        return pa.StructArray.from_arrays([code, pa.array(length), pa.array(alignment)], ["code", "length", "alignment"])

    return encoded


class ScoreBounds:
    """Intervals that hold the scores of some anchors with coded rows."""

    def __init__(self, anchors: np.ndarray, turn: np.ndarray):
        turned = anchors @ turn.T
        self.size = np.linalg.norm(anchors, axis=1)[:, None]
        self.low = turned.min(axis=1, keepdims=True)
        self.step = np.maximum(turned.max(axis=1, keepdims=True) - self.low, 1e-9) / ((1 << ANCHOR_BITS) - 1)
        levels = np.rint((turned - self.low) / self.step).astype(np.uint8)
        rounded = self.low + self.step * levels
        self.total, self.rounding = rounded.sum(axis=1, keepdims=True), np.abs(turned - rounded).sum(axis=1, keepdims=True)
        self.planes = [_words(levels >> b & 1) for b in range(ANCHOR_BITS)]

    def __call__(self, code: np.ndarray, length: np.ndarray, alignment: np.ndarray, size: np.ndarray):
        """The lowest and the highest possible score of each anchor with each row."""
        counts = np.zeros((len(self.size), len(code)), np.int32)
        for b, plane in enumerate(self.planes):
            for w in range(code.shape[1]):
                counts += np.bitwise_count(plane[:, w, None] & code[:, w]).astype(np.int32) << b
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        along = (2 * (self.low * ones + self.step * counts) - self.total) / length
        doubt = self.rounding / length
        across = np.sqrt(np.maximum(self.size**2 - np.maximum(np.abs(along) - doubt, 0) ** 2, 0))
        half = size * (alignment * doubt + np.sqrt(1 - alignment**2) * across) + 1e-9 * size * self.size + 1e-6
        middle = size * alignment * along
        return middle - half, middle + half


class _Best:
    """The ``wanted`` best scores of each group so far, ties to the smaller id."""

    def __init__(self, groups: int, wanted: int):
        self.wanted, self.floor = wanted, np.full(groups, -np.inf)
        self.group, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        first = np.searchsorted(group[order], group[order])
        place = np.arange(len(order)) - first
        order, place = order[place < self.wanted], place[place < self.wanted]
        self.group, self.score, self.id = group[order], score[order], ids[order]
        full = place == self.wanted - 1
        self.floor[self.group[full]] = np.maximum(self.floor[self.group[full]], self.score[full])


def _search(turn: np.ndarray, same_label: bool, wanted: int, least_percent: int):
    """The function that finds each anchor's best rows in a block, for each of its score limits."""

    def joined(held: pa.Table, rows: Batches) -> Batches:
        held = held.combine_chunks()
        anchors, label = matrix(held.column("vector").combine_chunks()), held.column("label").to_numpy()
        node = held.column("node").to_numpy()
        limits = [x or [] for x in held.column("limits").to_pylist()]
        windows = max(map(len, limits), default=0)
        # Anchors with fewer limits than others get windows that no score fits.
        top = np.array([x + [-math.inf] * (windows - len(x)) for x in limits], float).reshape(len(node), windows)
        bottom = np.where(np.isinf(top), -top, top * least_percent / 100)
        bounds, best = ScoreBounds(anchors, turn), _Best(len(node) * windows, wanted)
        for part in slices(rows, ROWS_PER_BLOCK):
            vectors = matrix(part.column("vector"))
            column = lambda name: part.column(name).to_numpy(zero_copy_only=False)
            code = part.column("code").flatten().to_numpy().view(np.uint64).reshape(len(vectors), -1)
            low, high = bounds(code, column("length"), column("alignment"), np.linalg.norm(vectors, axis=1))
            fits = (label[:, None] == column("label")) == same_label
            fits &= node[:, None] != column("node")
            open_windows = []
            for w in range(windows):
                lowest, highest = bottom[:, w, None], top[:, w, None]
                floor = best.floor[w::windows]
                if len(vectors) > wanted:
                    sure = np.where(fits & (low >= lowest) & (high <= highest), low, -np.inf)
                    floor = np.maximum(floor, np.partition(sure, -wanted, axis=1)[:, -wanted])
                open_windows.append(fits & (high >= np.maximum(lowest, floor[:, None])) & (low <= highest))
            a, r = np.nonzero(np.logical_or.reduce(open_windows)) if windows else (np.empty(0, int),) * 2
            ids = column("vec_id")
            for k in range(0, len(a), 1 << 16):
                x, y = a[k : k + (1 << 16)], r[k : k + (1 << 16)]
                score = np.einsum("ij,ij->i", anchors[x], vectors[y])
                for w in range(windows):
                    inside = open_windows[w][x, y] & (score <= top[x, w]) & (score >= bottom[x, w])
                    inside &= score >= best.floor[x * windows + w]
                    best.add(x[inside] * windows + w, score[inside].astype(np.int64), ids[y[inside]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[best.group // max(windows, 1)]), pa.array((best.group % max(windows, 1)).astype(np.int32)), pa.array(best.id), pa.array(best.score)],
            ["anchor", "window", "vec_id", "score"],
        )

    return joined


def _best_rows(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], search, wanted: int) -> DataFrame:
    """``anchor, window, vec_id, score, place``: the best rows of each anchor over all blocks."""
    anchor_blocks, row_blocks = math.ceil(counts[0] / ANCHORS_PER_BLOCK), math.ceil(counts[1] / ROWS_PER_BLOCK)
    block = lambda blocks: F.pmod(F.xxhash64("node"), F.lit(max(blocks, 1))).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)))
    held = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
    streamed = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    found = join_blocks(held, streamed, ["anchor_block", "row_block"], search, "anchor long, window int, vec_id long, score long")
    # Each block sends a handful of rows for an anchor.
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of each anchor for each of its best positives.

    ``vectors`` are ``vec_id, embedding, label``. Positives are the best-scored
    other rows of the anchor's label. A negative has another label and scores
    between ``least_percent`` of the positive's score and that score. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = padded(usable.select("vec_id", "label", whole.alias("vector"), is_anchor.alias("is_anchor")), "vector")
    dims = rows.select(F.size("vector")).first()
    turn = rotations(dims[0] if dims else 1)
    code = F.arrow_udf(_encoded(turn), "code array<bigint>, length double, alignment double")
    rows = rows.withColumn("node", F.monotonically_increasing_id()).withColumn("coded", code("vector"))
    rows = stored(rows.select("node", "vec_id", "label", "vector", "is_anchor", "coded.*"), "coded-vectors")
    anchors, coded = rows.where("is_anchor").select("node", "vec_id", "label", "vector"), rows.drop("is_anchor")
    counts = anchors.count(), coded.count()

    held = anchors.drop("vec_id")
    no_limit = held.withColumn("limits", F.array(F.lit(math.inf)))
    best = stored(_best_rows(no_limit, coded, counts, _search(turn, True, positives, least_percent), positives), "positives")
    limits = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", F.col("score").cast("double").alias("score")))).alias("limits"))
    limited = held.join(limits.select(F.col("anchor").alias("node"), F.col("limits.score").alias("limits")), "node")
    worst = _best_rows(limited, coded, counts, _search(turn, False, negatives, least_percent), negatives)

    pairs = best.select("anchor", (F.col("place") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = pairs.join(anchors.select(F.col("node").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return named.join(worst, ["anchor", "window"]).select(
        "anchor_id",
        "positive_id",
        F.col("place").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
