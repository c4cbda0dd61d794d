"""A text quality classifier: a factorisation machine over words and structure.

Features are a text's distinct words, hashed, and its structure and length in
coarse steps. Beside a weight each feature has a short vector, and each pair of
features that a text holds adds the product of their vectors. The sum over all
pairs is half of (the square of the summed vectors less the sum of their
squares), so a text is scored in time that grows with its length only.

The model learns from a sample of at most ``MAX_TRAINING_ROWS`` labelled texts,
chosen by a hash of their ids; the memory of training is bounded by that.

Defined results for unusual rows: null and empty texts have a score like any
other; labels without an id or value are not used, and of several labels for one
document the lowest counts; without any label every score is 0.5; repeated rows
get equal scores; a table without rows gives no rows.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.storage import stored
from linkgraph.llm.texts import utf8_texts
from linkgraph.sources.tables import table

MAX_TRAINING_ROWS = 20_000
BUCKETS, FACTORS = 1 << 16, 8
TRAINING_STEPS, BATCH, RATE, DECAY = 300, 256, 0.05, 1e-4
#: Texts with at least this score are predicted to be good.
THRESHOLD = 0.7

STEPS = 16
WHITE_SPACE = b"\t\n\x0b\x0c\r "
CHARACTER_SETS = [b".,;:!?", b"0123456789", bytes(range(65, 91)), b"#*$%&|<>", b"@/\\_=+~^{}[]()", bytes(range(128, 256))]


# --- features ---------------------------------------------------------------


def structure(text: bytes, words: list[bytes], distinct: int, n_chars: int) -> list[float]:
    """Measures of a text between 0 and 1."""
    lines = text.split(b"\n")
    size = max(len(text), 1)
    return [
        math.log1p(len(words)) / 12,
        math.log1p(n_chars) / 14,
        distinct / max(len(words), 1),
        sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1),
        (len(text) - len(text.translate(None, WHITE_SPACE))) / size * 2,
        math.log1p(len(lines)) / 8,
        len(set(lines)) / len(lines),
        *((size - len(text.translate(None, chars))) / size * 4 for chars in CHARACTER_SETS),
    ]


MEASURES = 7 + len(CHARACTER_SETS)


def features(text: bytes, n_chars: int) -> np.ndarray:
    """Feature numbers: first one for each measure, then the distinct words."""
    words = text.lower().split()
    distinct = set(words)
    steps = [min(int(x * STEPS), STEPS - 1) for x in structure(text, text.split(), len(distinct), n_chars)]
    hashed = np.fromiter(map(crc32, distinct), np.uint32, len(distinct)) % np.uint32(BUCKETS - MEASURES * STEPS)
    return np.concatenate([np.arange(MEASURES) * STEPS + steps, np.unique(hashed) + MEASURES * STEPS]).astype(np.int32)


def feature_values(n: int) -> np.ndarray:
    """Measures count more than words: they are few, and known from few labels."""
    return np.concatenate([np.full(MEASURES, 0.5), np.full(n - MEASURES, max(n - MEASURES, 1) ** -0.5)]).astype(np.float32)


# --- model ------------------------------------------------------------------


class FactorisationMachine:
    """``weights`` holds a feature's own weight and then its vector."""

    def __init__(self):
        self.bias = 0.0
        self.weights = np.random.default_rng(7).normal(0, 0.05, (BUCKETS, 1 + FACTORS)).astype(np.float32)
        self.weights[:, 0] = 0

    def raw(self, found: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Raw scores of texts laid end to end, with the terms that learning needs."""
        terms = self.weights[found] * values[:, None]
        sums = np.add.reduceat(terms, starts)
        squares = np.add.reduceat(terms[:, 1:] ** 2, starts)
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), sums, terms

    def score(self, found: np.ndarray) -> float:
        """The probability that a text is good."""
        raw = self.raw(found, feature_values(len(found)), np.zeros(1, np.int64))[0][0]
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray) -> FactorisationMachine:
        """Learns by adaptive gradient steps over random batches."""
        order, seen, seen_bias = np.random.default_rng(11), np.full_like(self.weights, 1e-6), 1e-6
        for _ in range(TRAINING_STEPS):
            rows = order.choice(len(texts), min(BATCH, len(texts)), replace=False)
            lengths = np.array([len(texts[i]) for i in rows])
            found, values = np.concatenate([texts[i] for i in rows]), np.concatenate([feature_values(n) for n in lengths])
            raw, sums, terms = self.raw(found, values, np.cumsum(lengths) - lengths)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
            slopes = np.repeat(error, lengths)[:, None] * values[:, None]
            slopes = slopes * np.concatenate([np.ones((len(found), 1)), np.repeat(sums[:, 1:], lengths, axis=0) - terms[:, 1:]], axis=1)
            used, at = np.unique(found, return_inverse=True)
            step = np.stack([np.bincount(at, slopes[:, j]) for j in range(1 + FACTORS)], axis=1) + DECAY * self.weights[used]
            seen[used] += step**2
            self.weights[used] -= RATE * step / np.sqrt(seen[used])
            seen_bias += error.sum() ** 2
            self.bias -= RATE * error.sum() / math.sqrt(seen_bias)
        return self


# --- documents --------------------------------------------------------------


def _features(texts: pa.Array, sizes: pa.Array) -> pa.Array:
    found = [features(t, n or 0) for t, n in zip(utf8_texts(texts), sizes.to_pylist())]
    return pa.array(found, pa.list_(pa.int32()))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """A model from ``doc_id, text, n_chars`` and ``doc_id, quality`` rows."""
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The sample's bound is the bound of what is broadcast and gathered.
    documents = documents.select("doc_id", "text", "n_chars")
    texts = documents.join(F.broadcast(stored(sample, "labelled-sample")), "doc_id").dropDuplicates(["doc_id"])
    rows = texts.select("quality", F.arrow_udf(_features, "array<int>")("text", "n_chars").alias("found")).toArrow()
    model = FactorisationMachine()
    if not rows.num_rows:
        model.weights[:] = 0
        return model
    found = [x.values.to_numpy() for chunk in rows["found"].chunks for x in chunk]
    return model.fit(found, rows["quality"].to_numpy().astype(np.float32))


def quality_score(model: FactorisationMachine, spark: SparkSession) -> Column:
    """The score of ``text`` and ``n_chars``, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        pairs = zip(utf8_texts(texts), sizes.to_pylist())
        return pa.array([shared.value.score(features(t, n or 0)) for t, n in pairs], pa.float64())

    return F.arrow_udf(score, "double")("text", "n_chars")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score, learned from three quarters of the labelled ids.

    ``held_out`` marks the ids whose labels the model has not seen.
    """
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", F.char_length("text").alias("n_chars"))
    labels = table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out())
    return (
        documents.select("doc_id", held_out().alias("held_out"), quality_score(train(documents, labels), spark).alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )
