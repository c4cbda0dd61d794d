"""Near-duplicate documents by the Hamming distance of 64-bit SimHashes.

A fingerprint summarises a document's word shingles; documents whose
fingerprints differ in at most three bits are linked, and linked documents form
a group. The search is exact. Each bit position has a non-zero label of four
bits, and each of the 15 non-zero 4-bit patterns gives one table, keyed by the
bits whose label has an odd number of ones in common with the pattern. For any
three positions some pattern has an even number in common with all three
labels, so its table ignores just these bits: every pair within three bits
shares a bucket.

Equal fingerprints are merged before the search. A bucket with many members is
cut again by the same rule over the bits that its table ignores; what is left
has at most 15 open bits, so no bucket can outgrow a task. Buckets give a
spanning set of links and never all pairs.

Defined results for unusual rows: a document without words, null texts included,
has fingerprint zero and is linked like any other; rows without an id take the
smallest id of their group, which is null if nobody has one; repeated rows share
a group; a table without rows gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.components import components
from linkgraph.llm.storage import stored
from linkgraph.llm.texts import utf8_texts
from linkgraph.session import default_partitions
from linkgraph.sources.tables import table

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Buckets with more distinct fingerprints than this are cut again.
LARGE_BUCKET = 512
SEED = 42


# --- fingerprints -----------------------------------------------------------


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: the majority of each bit over its shingles.

    Words are runs without ASCII white space, A-Z in lower case. Shorter texts
    are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), 0
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    for k in range(0, len(ends), 65_536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k : k + 65_536], ends[k : k + 65_536])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(t) for t in utf8_texts(texts)], np.uint64).view(np.int64))


# --- tables -----------------------------------------------------------------


def covering_masks(positions: list[int], radius: int = MAX_BITS) -> list[int]:
    """Masks over bit positions of which one leaves out any ``radius`` of them."""
    patterns = range(1, 2 << radius)
    label = {at: i % len(patterns) + 1 for i, at in enumerate(positions)}
    return [sum(1 << at for at in positions if (label[at] & p).bit_count() % 2) for p in patterns]


def _signed(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _near_links(batches, radius: int):
    """Links ``high, low`` that connect each bucket's near fingerprints.

    Rows come sorted by bucket. The last bucket of a batch may go on in the
    next, so it waits.
    """
    waiting = None
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask", "bits", "fingerprint")])
        rows = rows if waiting is None else np.concatenate([waiting, rows], axis=1)
        new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        cut = int(new[-1]) if len(new) else 0
        waiting = rows[:, cut:]
        if cut:
            yield _spanning(rows[2, :cut], new, radius)
    if waiting is not None and waiting.shape[1]:
        yield _spanning(waiting[2], np.array([waiting.shape[1]]), radius)


def _spanning(prints: np.ndarray, bounds: np.ndarray, radius: int) -> pa.RecordBatch:
    """Each fingerprint of a bucket with the one that stands for its near group."""
    bits = prints.view(np.uint64)
    end = np.repeat(bounds, np.diff(bounds, prepend=0))
    root = np.arange(len(bits))
    left, lag = root, 1
    while len(left := left[left + lag < end[left]]):
        a = left[np.bitwise_count(bits[left] ^ bits[left + lag]) <= radius]
        a, b = root[a], root[a + lag]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
        lag += 1
    moved = np.flatnonzero(root != np.arange(len(root)))
    one, two = prints[moved], prints[root[moved]]
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(one, two)), pa.array(np.minimum(one, two))], ["high", "low"])


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within ``radius`` bits."""
    masks = covering_masks(list(range(64)), radius)
    finer = {m: [m | x for x in covering_masks([i for i in range(64) if not m >> i & 1], radius)] for m in masks}
    bucket = lambda mask: F.struct(F.lit(_signed(mask)).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
    buckets = prints.select("fingerprint", F.explode(F.array(*map(bucket, masks))).alias("at")).select("fingerprint", "at.*")
    large = buckets.groupBy("mask", "bits").count().where(F.col("count") > LARGE_BUCKET)
    choice = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in finer[m]]))])
    cut = buckets.join(large, ["mask", "bits"], "left").select(
        "fingerprint", F.explode(F.when(F.col("count").isNull(), F.array("mask")).otherwise(choice[F.col("mask")])).alias("mask")
    )
    return (
        cut.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint")
        .repartition(default_partitions(prints.sparkSession), "mask", "bits")
        .sortWithinPartitions("mask", "bits", "fingerprint")
        .mapInArrow(lambda batches: _near_links(batches, radius), "high long, low long")
    )


# --- documents --------------------------------------------------------------


def near_duplicate_groups(documents: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, group, component_id`` for every row.

    ``group`` is a fingerprint that stands for the linked group and
    ``component_id`` the smallest document id in it.
    """
    prints = stored(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.arrow_udf(fingerprints, "long")("text").alias("fingerprint")),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.drop("first_id").join(smallest, "group"), "fingerprint")


def keep_one_of_each_group(documents: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: the one with the smallest id of each group.

    Rows are told apart by id and text, so a repeated row stays once and
    different texts under one id are judged on their own.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    keep = near_duplicate_groups(documents, radius).groupBy("group").agg(F.min(row).alias("keep")).select("keep.*")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document"))
    same = rows.doc_id.eqNullSafe(keep.doc_id) & (rows.text_hash == keep.text_hash)
    return rows.join(keep, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("document.*")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
