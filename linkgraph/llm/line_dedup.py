"""Dropping lines that repeat across documents.

A line's key is the line without surrounding ASCII white space, A-Z in lower
case. Keys of at least ``min_chars`` code points that occur in two or more
documents keep their lines only in the document with the smallest id.

The repeated keys go into an index that is cut into shards. Each shard is a
minimal perfect hash over its keys, which numbers n keys 0 to n-1 with a few
bits per key, and arrays with the fingerprint, document count and owner at
those numbers. Documents send 16-byte key hashes to the shards and never the
lines; the index counts tell how many tasks the questions to a shard need, so
a line that a third of all documents share does not meet in one task.

Defined results for unusual rows: a null or empty text is one empty line; a null
document id counts as one document with an id above all others; rows that
repeat a document id are one document; a table without rows gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.storage import stored
from linkgraph.llm.texts import utf8_texts
from linkgraph.session import default_partitions
from linkgraph.sources.tables import table

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 10
#: Keys in one shard at most, on average: about 1.5 MB of arrays.
SHARD_KEYS = 65_536
NO_ID = (1 << 63) - 1


# --- minimal perfect hash ---------------------------------------------------


def _positions(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """Places of keys, given as two 64-bit hashes each, in a level of ``size`` bits."""
    x = first ^ (second * np.uint64(2 * level + 1))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(first: np.ndarray, second: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits of a minimal perfect hash over distinct keys.

    A key that is alone at its place in a level sets that bit; the others go
    on to the next, smaller level. A key's number is the count of bits set
    before its own.
    """
    sizes, levels = [], []
    while len(first):
        size = 2 * len(first)
        at = _positions(first, second, len(sizes), size)
        bits = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(bits)
        left = ~bits[at]
        first, second = first[left], second[left]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def perfect_hash_numbers(first: np.ndarray, second: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The number of each key, or -1 where a key is certainly not in the hash."""
    ranks = np.cumsum(bits) - 1
    numbers = np.full(len(first), -1, np.int64)
    left, start = np.arange(len(first)), 0
    for level, size in enumerate(sizes):
        at = start + _positions(first[left], second[left], level, size)
        hit = bits[at]
        numbers[left[hit]] = ranks[at[hit]]
        left, start = left[~hit], start + size
    return numbers


# --- index ------------------------------------------------------------------

INDEX = "shard long, sizes array<int>, bits binary, fingerprints binary, counts binary, owners binary, questions long"


def _build_shard(keys):
    """One shard's arrays from its keys."""
    import pandas as pd

    first, second = keys["first"].to_numpy().view(np.uint64), keys["second"].to_numpy().view(np.uint64)
    sizes, bits = build_perfect_hash(first, second)
    at = perfect_hash_numbers(first, second, sizes, bits)
    arrays = {}
    for name, column, kind in (("fingerprints", "second", "<i8"), ("counts", "documents", "<i8"), ("owners", "owner", "<i8")):
        values = np.empty(len(at), kind)
        values[at] = keys[column].to_numpy()
        arrays[name] = [values.tobytes()]
    return pd.DataFrame(
        {"shard": [int(keys["shard"].iloc[0])], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()], **arrays, "questions": [int(keys["documents"].sum())]}
    )


def line_index(keys: DataFrame) -> DataFrame:
    """The sharded index of the keys that two or more documents hold.

    ``keys`` has one row ``document, first, second`` for each document and key.
    """
    repeated = stored(
        keys.groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("document").alias("owner"), F.max("document").alias("last"))
        .where("owner < last")
        .drop("last"),
        "repeated-lines",
    )
    shards = max(default_partitions(keys.sparkSession), -(-repeated.count() // SHARD_KEYS))
    return stored(
        repeated.withColumn("shard", F.pmod("first", F.lit(shards))).groupBy("shard").applyInPandas(_build_shard, INDEX),
        "line-index",
    ).withColumn("shards", F.lit(shards))


def _answer(batches):
    """Rows ``document, first`` of the lines to drop.

    Each shard's arrays come before the questions to it, so one shard is in
    memory at a time.
    """
    shard = None
    for batch in batches:
        first, second = (batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("first", "second"))
        document = batch.column("document").to_numpy(zero_copy_only=False)
        arrays = batch.column("arrays")
        heads = np.flatnonzero(arrays.is_valid().to_numpy(zero_copy_only=False))
        documents, lines = [], []
        for start, end in zip([0, *heads], [*heads, len(first)]):
            if start in heads:
                x = arrays[int(start)].as_py()
                bits = np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=sum(x["sizes"])).astype(bool)
                shard = x["sizes"], bits, np.frombuffer(x["fingerprints"], np.uint64), np.frombuffer(x["owners"], np.int64)
                start += 1
            if shard is None or start >= end:
                continue
            sizes, bits, fingerprints, owners = shard
            at = perfect_hash_numbers(first[start:end], second[start:end], sizes, bits)
            drop = (at >= 0) & (fingerprints[at] == second[start:end]) & (owners[at] != document[start:end])
            documents.append(document[start:end][drop])
            lines.append(first[start:end][drop].view(np.int64))
        if documents:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(documents)), pa.array(np.concatenate(lines))], ["document", "first"])


def repeated_lines(keys: DataFrame, index: DataFrame) -> DataFrame:
    """For each document the keys that another document owns: ``document, drop``."""
    partitions = default_partitions(keys.sparkSession)
    shards, asked = index.agg(F.max("shards"), F.sum("questions")).first()
    if shards is None:
        return keys.limit(0).select("document", F.array("first").alias("drop"))
    # One short row per shard; there are no more shards than partitions or
    # 65,536ths of the repeated keys.
    heat = index.select("shard", F.ceil(F.col("questions") * partitions / asked).cast("int").alias("copies"))
    heads = index.join(heat, "shard").select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        F.lit(0).alias("kind"),
        F.lit(0).cast("long").alias("document"),
        F.lit(0).cast("long").alias("first"),
        F.lit(0).cast("long").alias("second"),
        F.struct("sizes", "bits", "fingerprints", "owners").alias("arrays"),
    )
    questions = (
        keys.withColumn("shard", F.pmod("first", F.lit(shards)))
        .join(heat, "shard")
        .select(
            "shard",
            F.pmod(F.xxhash64("document"), F.col("copies")).cast("int").alias("copy"),
            F.lit(1).alias("kind"),
            "document",
            "first",
            "second",
            F.lit(None).cast(heads.schema["arrays"].dataType).alias("arrays"),
        )
    )
    return (
        heads.unionByName(questions)
        .repartition(partitions, "shard", "copy")
        .sortWithinPartitions("shard", "copy", "kind")
        .select("document", "first", "second", "arrays")
        .mapInArrow(_answer, "document long, first long")
        .groupBy("document")
        .agg(F.collect_list("first").alias("drop"))
    )


# --- documents --------------------------------------------------------------


def _key(line):
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def line_keys(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``document, first, second`` for each document and distinct long key."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _key)
    return (
        documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("document"), F.explode(F.array_distinct(lines)).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("document", F.xxhash64("key").alias("first"), F.xxhash64(F.lit(1), "key").alias("second"))
    )


WITHOUT = "kept string, n_lines long, n_dropped long"


def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    """Each text without the lines whose key hash is listed beside it; null if it keeps all."""
    kept, n_lines, n_dropped = [], [], []
    for text, drop in zip(utf8_texts(texts), drops):
        rest, lines = None, text.count(b"\n") + 1
        if drop.is_valid:
            hashes = {x % (1 << 64) for x in drop.as_py()}
            rest = [x for x in text.split(b"\n") if xxhash.xxh64_intdigest(x.strip().lower(), 42) not in hashes]
        n_lines.append(lines)
        n_dropped.append(0 if rest is None else lines - len(rest))
        kept.append(None if rest is None else b"\n".join(rest))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["kept", "n_lines", "n_dropped"],
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every input row as ``document`` with ``kept``, ``n_lines`` and ``n_dropped``.

    ``documents`` needs ``doc_id`` and ``text``; ``document`` is a struct of all
    its columns. ``kept`` is the text without its dropped lines, and may be
    empty.
    """
    keys = stored(line_keys(documents, min_chars), "line-keys")
    drops = repeated_lines(keys, line_index(keys)).withColumnRenamed("document", "id")
    rows = documents.select(F.struct("*").alias("document"))
    return (
        rows.join(drops, F.coalesce("document.doc_id", F.lit(NO_ID)) == F.col("id"), "left")
        .select("document", F.arrow_udf(_without, WITHOUT)("document.text", "drop").alias("lines"))
        .select("document", F.coalesce("lines.kept", "document.text", F.lit("")).alias("kept"), "lines.n_lines", "lines.n_dropped")
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of the rest."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
