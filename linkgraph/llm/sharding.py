"""Dealing records into shards of nearly equal size, in key order.

A sample of keys, drawn in proportion to record size, gives the boundaries of
many small ranges. Ranges that turn out overfull, as where one key holds a third
of all records, are cut again at finer boundaries, and then within the one key. Sizes are then summed up range by range, and
the running total cuts the whole sequence into shards whose sizes differ by no
more than about one record. No task holds more than a small range, and only one
row per range is ever gathered.

Defined results for unusual rows: records without a key come first, records
without a size count as 0 bytes, equal records get places of their own, and a
table without rows gives no rows. Input columns named ``shard`` or ``slot`` are
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.llm.storage import stored
from linkgraph.session import default_partitions
from linkgraph.sources.tables import table

SHARDS = 24
#: Sampled keys for each range.
SAMPLES = 32
#: Into how many parts a range of usual size would be cut if it were overfull.
FINER = 4


def range_number(key: Column, boundaries: list) -> Column:
    """How many of the sorted boundaries are at or below the key, by binary search."""
    if not boundaries:
        return F.lit(0)
    at = F.array(*map(F.lit, boundaries))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(boundaries).bit_length()))])
    further = lambda low, step: F.when(F.get(at, low + step - 1) <= key, low + step).otherwise(low)
    return F.aggregate(steps, F.lit(0), further)


def key_boundaries(records: DataFrame, total: int, ranges: int) -> list:
    """Keys that cut the records into ranges of roughly equal size."""
    points = F.col("size") * (ranges * SAMPLES / total) + F.pmod(F.xxhash64("place"), F.lit(1 << 20)) / (1 << 20)
    sample = records.select("key", F.floor(points).cast("int").alias("points")).where("points > 0")
    drawn = sample.select("key", F.explode(F.sequence(F.lit(1), "points")))
    cuts = drawn.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], ranges * SAMPLES)).first()[0]
    return sorted(set(cuts or []))


def shard_by_size(records: DataFrame, key: str, size: str, shards: int = SHARDS) -> DataFrame:
    """The records with ``shard``, from 0, and ``slot``, their gapless place in it."""
    rows = records.select(
        F.struct("*").alias("record"),
        F.col(key).alias("key"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = stored(rows, "records")  # their places must not change between passes
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = max(4 * shards, default_partitions(records.sparkSession))
    rows = rows.withColumn("range", range_number(F.col("key"), key_boundaries(rows, max(total, 1), ranges)))

    # One row per range. Overfull ones are cut at finer boundaries. A part that is still
    # overfull owes it to the key that it starts with, whose records are dealt by a hash.
    full = F.greatest(F.sum("size") / max(total, 1), F.count(F.lit(1)) / max(count, 1)) * ranges / 2
    overfull = rows.groupBy("range").agg((full > 1).alias("overfull"))
    finer = range_number(F.col("key"), key_boundaries(rows, max(total, 1), FINER * ranges))
    rows = rows.join(F.broadcast(overfull), "range").withColumn("part", F.when(F.col("overfull"), finer).otherwise(0))
    pieces = rows.groupBy("range", "part").agg(F.greatest(F.ceil(full), F.lit(1)).alias("pieces"), F.min("key").alias("low"))
    rows = rows.join(F.broadcast(pieces), ["range", "part"])
    step = F.when(F.col("key").isNull(), 0).when(F.col("key") == F.col("low"), 1).otherwise(2)
    dealt = F.when(step < 2, F.pmod(F.xxhash64("place"), F.col("pieces"))).otherwise(0)
    rows = rows.withColumn("piece", F.struct("part", step.alias("step"), dealt.alias("dealt")))
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("range", "piece")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select("range", "piece", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    )

    order = Window.partitionBy("range", "piece").orderBy("key", "place")
    so_far = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("bytes_before") + F.col("so_far") - F.col("size")
    placed = (
        rows.withColumns({"so_far": so_far, "nth": F.row_number().over(order)})
        .join(F.broadcast(offsets), ["range", "piece"])
        .select(
            "record",
            F.least(F.floor(start * (shards / max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("position"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("shard", "slot")]
    return placed.join(F.broadcast(first), "shard").select(*kept, "shard", (F.col("position") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot when 24 shards of near equal size are filled in id order."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_by_size(sizes, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
