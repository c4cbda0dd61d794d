"""Structured Streaming jobs over the follow log and uploaded edge files.

Sources are folders of Parquet files that land over time (``readStream``
with a fixed schema); Spark's file source takes them oldest first. Every job
keeps its progress in a checkpoint folder, so stopping it and starting it
again with the same checkpoint neither loses nor repeats rows.

Sinks are batch-keyed tables (``BatchTable``): micro-batch ``n`` writes its
rows into ``<table>/batch=<n>`` and marks the folder complete only after
Spark committed it. Spark replays an unfinished batch with the same id and
data after a restart; a completed batch folder is then reused, a partial one
ignored, so the sink is exactly-once. Aggregates run in update mode and the
table keeps every update with its batch id; readers take the newest update
per key. Hourly summaries are written when arrivals pass the hour's closing time.

Keyed state (pairs seen, counts per account) grows with the log, so it is kept in
RocksDB with bounded memory instead of the executors' heap, unless the session
names another ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import tables as stored
from linkgraph.operators.ranking import page_rank
from linkgraph.sources.stages import StageFolders

FOLLOW_SCHEMA = "src bigint, dst bigint, followed_at timestamp, logged_at timestamp"
UPLOAD_SCHEMA = "path string, line_no bigint, value string, uploaded_at timestamp"
# Hourly windows close this long after their end.
LATENESS = "2 hours"
# The batch that closes the hours still open when the input has ended.
LAST_BATCH = 10**12 - 1
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


class BatchTable:
    """A table written one micro-batch at a time, each batch exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.stages = StageFolders(spark, self.path)

    @staticmethod
    def _stage(batch_id: int) -> str:
        return f"batch={batch_id:012d}"

    def write(self, batch_id: int, rows: DataFrame) -> None:
        self.stages.run(self._stage(batch_id), lambda: rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), fmt="parquet")

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        """All completed batches (only those below ``before`` when given)."""
        paths = [
            folder
            for name, folder in sorted(self.stages.completed_stages("batch=").items())
            if before is None or int(name.split("=", 1)[1]) < before
        ]
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint")
        return self.spark.read.schema(f"{schema}, batch_id bigint").parquet(*paths)

    def latest(self, schema: str, keys: list[str]) -> DataFrame:
        """The newest row per key over all completed batches."""
        value_cols = [c.strip().split(" ")[0] for c in schema.split(",") if c.strip().split(" ")[0] not in keys]
        rows = self.read(schema)
        return (
            rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*value_cols), "batch_id").alias("row"))
            .select(*keys, "row.*")
        )


def _landed(spark: SparkSession, schema: str, landing: str, files_per_batch: int | None) -> DataFrame:
    """Landed Parquet files as a stream; a batch takes all new files, or ``files_per_batch`` of them.

    A batch costs a few jobs however little it holds, and a batch of one file is
    read by one task, so batches follow the arrivals and not the number of files.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing)


def follow_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The follow log as a stream of landed Parquet files."""
    return _landed(spark, FOLLOW_SCHEMA, landing, files_per_batch)


def upload_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Uploaded edge lines as a stream of landed Parquet files."""
    return _landed(spark, UPLOAD_SCHEMA, landing, files_per_batch)


def run_available(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "update"
) -> None:
    """Processes everything that has landed, then stops (``availableNow``)."""
    conf = stream.sparkSession.conf
    chosen = [key for key in STATE_STORE if conf.get(key, None) is None]
    for key in chosen:
        conf.set(key, STATE_STORE[key])
    try:
        # A query keeps the settings that it was started with.
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in chosen:
            conf.unset(key)
    query.awaitTermination()


def _pairs(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def stream_degrees(
    spark: SparkSession, landing: str, table: str, checkpoint: str, direction: str, files_per_batch: int | None = None
) -> None:
    """Keeps distinct follower (``"in"``) or following (``"out"``) counts current.

    Each pair counts once however often and however late it arrives; the
    table receives the changed counts of every micro-batch.
    """
    key, name = ("dst", "in_degree") if direction == "in" else ("src", "out_degree")
    counts = (
        _pairs(follow_stream(spark, landing, files_per_batch))
        .select("src", "dst")
        .dropDuplicates(["src", "dst"])
        .groupBy(F.col(key).alias("id"))
        .agg(F.count("*").alias(name))
    )
    sink = BatchTable(spark, table)
    run_available(counts, checkpoint, lambda df, batch_id: sink.write(batch_id, df))


def read_degrees(spark: SparkSession, table: str, direction: str) -> DataFrame:
    name = "in_degree" if direction == "in" else "out_degree"
    return BatchTable(spark, table).latest(f"id bigint, {name} bigint", ["id"])


def stream_first_follows(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keeps one row per follow pair with its first times and row count."""
    pairs = (
        _pairs(follow_stream(spark, landing, files_per_batch))
        .groupBy("src", "dst")
        .agg(
            F.min("followed_at").alias("first_followed_at"),
            F.min("logged_at").alias("first_logged_at"),
            F.count("*").alias("rows"),
        )
    )
    sink = BatchTable(spark, table)
    run_available(pairs, checkpoint, lambda df, batch_id: sink.write(batch_id, df))


FIRST_FOLLOWS = "src bigint, dst bigint, first_followed_at timestamp, first_logged_at timestamp, rows bigint"


def read_first_follows(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(spark, table).latest(FIRST_FOLLOWS, ["src", "dst"])


COUNTED_ROWS = "src bigint, dst bigint, followed_at timestamp, logged_at timestamp, window_start timestamp, closes bigint"


def _counted_rows(rows: DataFrame) -> DataFrame:
    """Rows that count in their hour of follow time, with the hour's closing time.

    A row counts when its follow time, source and target are known and it
    arrived at most two hours after its hour ended.
    """
    closes = F.unix_micros(F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATENESS}"))
    return (
        _pairs(rows)
        .where(F.col("followed_at").isNotNull())
        .withColumn("window_start", F.window("followed_at", "1 hour").start)
        .withColumn("closes", closes)
        .where(F.unix_micros("logged_at") <= F.col("closes"))
    )


def _close_hours(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None,
    input_ended: bool,
    summary: Callable[[DataFrame], DataFrame],
) -> None:
    """Writes the summary of each hour once a later arrival passes its closing time.

    The clock is the latest ``logged_at``, so a follow time in the future keeps
    its own hour open and closes no other. If files land out of order and a
    counted row reaches an hour after it was written, the hour is written
    again, and readers take the newest summary. With ``input_ended`` nothing
    can follow what has landed, so the hours still open are written as well.
    """
    sink, counted, clock = (BatchTable(spark, f"{table}{x}") for x in ("", "/counted", "/clock"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted.write(batch_id, _counted_rows(batch))
        clock.write(batch_id, batch.agg(F.max(F.unix_micros("logged_at")).alias("now")))
        times = clock.read("now bigint", before=batch_id + 1)
        was, now = times.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("now"))), F.max("now")).first()
        rows = counted.read(COUNTED_ROWS, before=batch_id + 1).where(F.col("closes") < F.lit(now))
        # Hours that closed before all of these stay as they are, so their files are skipped.
        first = rows.where(F.col("batch_id") == batch_id).agg(F.min("closes")).first()[0]
        rows = rows.where(F.col("closes") >= F.lit(min((x for x in (was, first) if x is not None), default=None)))
        due = rows.where((F.col("batch_id") == batch_id) | (F.col("closes") >= F.lit(was))).select("window_start").distinct()
        # One row per hour, however many follows there are.
        sink.write(batch_id, summary(once(rows.join(F.broadcast(due), "window_start", "left_semi"))))

    def once(rows: DataFrame) -> DataFrame:
        return rows.select("src", "dst", "followed_at", "logged_at", "window_start").distinct()

    run_available(follow_stream(spark, landing, files_per_batch), checkpoint, handle, mode="append")
    if input_ended:
        now = clock.read("now bigint").agg(F.max("now")).first()[0]
        sink.write(LAST_BATCH, summary(once(counted.read(COUNTED_ROWS).where(F.col("closes") >= F.lit(now)))))


def stream_hourly_follows(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, input_ended: bool = False
) -> None:
    """Counts follows and distinct followers per hour, writing each hour once it closes.

    Pass ``input_ended`` with the last files to close the hours still open.
    """

    def follows(rows: DataFrame) -> DataFrame:
        by_source = rows.groupBy("window_start", "src").agg(F.count("*").alias("n"))
        return by_source.groupBy("window_start").agg(F.sum("n").alias("follows"), F.count("*").alias("followers"))

    _close_hours(spark, landing, table, checkpoint, files_per_batch, input_ended, follows)


def read_hourly_follows(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(spark, table).latest("window_start timestamp, follows bigint, followers bigint", ["window_start"])


def stream_follower_bursts(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    threshold: int = 100,
    files_per_batch: int | None = None,
    input_ended: bool = False,
) -> None:
    """Flags accounts gaining ``threshold`` or more follows in one hour, once the hour closes.

    Pass ``input_ended`` with the last files to close the hours still open.
    """

    def bursts(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("dst", "window_start").agg(F.count("*").alias("follows"))
        return counts.where(F.col("follows") >= threshold)

    _close_hours(spark, landing, table, checkpoint, files_per_batch, input_ended, bursts)


def read_follower_bursts(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(spark, table).latest("dst bigint, window_start timestamp, follows bigint", ["dst", "window_start"])


def stream_rank_refresh(
    spark: SparkSession, landing: str, root: str, checkpoint: str, iterations: int = 5, files_per_batch: int | None = None
) -> None:
    """Reranks all follow rows seen so far after every micro-batch.

    Each batch's pairs are stored first; the ranks over everything stored up
    to and including the batch then replace the rank table (a new complete
    snapshot per batch, never an in-place overwrite).
    """
    edges = BatchTable(spark, f"{root}/edges")
    snapshots = StageFolders(spark, f"{root}/ranks")

    def handle(batch: DataFrame, batch_id: int) -> None:
        edges.write(batch_id, batch.select("src", "dst").distinct())
        seen = edges.read("src bigint, dst bigint", before=batch_id + 1).select("src", "dst")
        snapshots.run(f"batch={batch_id:012d}", lambda: page_rank(seen, iterations=iterations), fmt="parquet")

    run_available(_pairs(follow_stream(spark, landing, files_per_batch)), checkpoint, handle, mode="append")


def read_refreshed_ranks(spark: SparkSession, root: str) -> DataFrame:
    done = StageFolders(spark, f"{root}/ranks").completed_stages("batch=")
    if not done:
        return spark.createDataFrame([], "id bigint, rank double")
    return spark.read.parquet(done[max(done)]).select("id", "rank")


EDGE_ROWS = "src bigint, dst bigint, first_uploaded_at timestamp"
QUARANTINE_ROWS = "path string, line_no bigint, value string, reason string, first_uploaded_at timestamp"


def stream_edge_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Validates landed upload lines into a distinct edge table and a quarantine.

    A batch adds only pairs that no earlier batch added, or added with a later
    upload time if files landed out of order, and quarantines each invalid ``(path, line_no)`` only once, so re-sent files and repeated rows
    add nothing.
    """
    edges = BatchTable(spark, f"{root}/edges")
    quarantine = BatchTable(spark, f"{root}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = stored.valid_upload_edges(batch)
        known = edges.read(EDGE_ROWS, before=batch_id).alias("known")
        held = "new.src = known.src and new.dst = known.dst and new.first_uploaded_at >= known.first_uploaded_at"
        edges.write(batch_id, valid.alias("new").join(known, F.expr(held), "left_anti"))
        bad = stored.quarantined_lines(batch)
        seen = quarantine.read(QUARANTINE_ROWS, before=batch_id).select("path", "line_no")
        quarantine.write(batch_id, bad.join(seen, ["path", "line_no"], "left_anti"))

    run_available(upload_stream(spark, landing, files_per_batch), checkpoint, handle, mode="append")


def read_ingested_edges(spark: SparkSession, root: str) -> DataFrame:
    rows = BatchTable(spark, f"{root}/edges").read(EDGE_ROWS)
    return rows.groupBy("src", "dst").agg(F.min("first_uploaded_at").alias("first_uploaded_at"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return BatchTable(spark, f"{root}/quarantine").read(QUARANTINE_ROWS).drop("batch_id")
