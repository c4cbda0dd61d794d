"""Stored edge and rank tables kept current by idempotent batch writes.

Tables are Parquet folders. Writers only ever add files or whole new
snapshots, so a rerun, or a rerun after a crash, never loses rows that were
already committed, and nothing is deleted:

* the edge table grows by appending the pairs it does not hold yet, so a
  repeated merge appends nothing;
* the latest-rank table is a sequence of snapshots ``<path>/version=<n>``;
  an upsert writes snapshot n+1 from snapshot n and the new rows, and readers
  take the highest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.sources.edge_text import edge_line_checks
from linkgraph.sources.stages import StageFolders


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def valid_upload_edges(uploads: DataFrame) -> DataFrame:
    """Distinct valid pairs of uploaded lines with their earliest upload time.

    A line is valid when it has exactly two tokens (ASCII spaces and tabs
    separate), each an optional minus sign and ASCII digits fitting 64 bits.
    Returns ``src, dst, first_uploaded_at``.
    """
    return (
        edge_line_checks(uploads)
        .where(F.col("reason").isNull())
        .groupBy("src", "dst")
        .agg(F.min("uploaded_at").alias("first_uploaded_at"))
    )


def quarantined_lines(uploads: DataFrame) -> DataFrame:
    """Every invalid uploaded line once per ``(path, line_no)``, with its reason.

    Returns ``path, line_no, value, reason, first_uploaded_at``; re-sent
    files and repeated rows collapse onto their first upload.
    """
    return (
        edge_line_checks(uploads)
        .where(F.col("reason").isNotNull())
        .groupBy("path", "line_no")
        .agg(
            F.min_by(F.struct("value", "reason"), "uploaded_at").alias("first"),
            F.min("uploaded_at").alias("first_uploaded_at"),
        )
        .select("path", "line_no", "first.value", "first.reason", "first_uploaded_at")
    )


def ingest_uploads(uploads: DataFrame, edge_table: str, quarantine_table: str) -> None:
    """Writes the distinct valid edges and the quarantined lines of a batch of uploads."""
    valid_upload_edges(uploads).write.parquet(edge_table)
    quarantined_lines(uploads).write.parquet(quarantine_table)


def create_edge_table(rows: DataFrame, path: str) -> None:
    """Creates the edge table ``src, dst, first_seen`` from timed edge rows.

    ``rows`` hold ``src, dst, seen_at``; rows with a null endpoint are
    ignored. Does nothing when the table was completely written before. A
    table that a stopped run left without Spark's success marker is
    completed: the pairs it lacks are appended.
    """
    spark = rows.sparkSession
    edges = (
        rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.min("seen_at").alias("first_seen"))
    )
    if not table_exists(spark, path):
        edges.write.parquet(path)
    elif not table_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        written = spark.read.schema(edges.schema).parquet(path).select("src", "dst")
        edges.join(written, ["src", "dst"], "left_anti").select(edges.columns).write.mode("append").parquet(path)


def merge_new_edges(spark: SparkSession, path: str, candidates: DataFrame) -> int:
    """Appends the candidate pairs the edge table does not hold; returns how many.

    ``candidates`` hold ``src, dst, first_seen`` with unique pairs. Pairs
    already present keep their row, so merging the same candidates again
    appends nothing.
    """
    existing = spark.read.parquet(path).select("src", "dst")
    new = candidates.join(existing, ["src", "dst"], "left_anti").select("src", "dst", "first_seen").persist()
    added = new.count()
    if added:
        new.write.mode("append").parquet(path)
    new.unpersist()
    return added


def complete_rounds(checkpoints: DataFrame) -> DataFrame:
    """The last complete saved round of every run: ``run_id, round``.

    A round is complete when it holds a row for every id of the run's round
    1. Runs without any complete round are absent.
    """
    saved = checkpoints.select("run_id", "round", "id").distinct()
    first = saved.where(F.col("round") == 1).select("run_id", "id")
    needed = first.groupBy("run_id").agg(F.count("*").alias("needed"))
    covered = saved.join(first, ["run_id", "id"], "left_semi").groupBy("run_id", "round").agg(F.count("*").alias("covered"))
    return (
        covered.join(needed, "run_id")
        .where(F.col("covered") == F.col("needed"))
        .groupBy("run_id")
        .agg(F.max("round").alias("round"))
    )


def saved_round(checkpoints: DataFrame, rounds: DataFrame) -> DataFrame:
    """Rows of the given ``run_id, round`` pairs, one per id (largest rank).

    Returns ``run_id, round, id, rank, saved_at``.
    """
    return (
        checkpoints.join(rounds, ["run_id", "round"], "left_semi")
        .groupBy("run_id", "round", "id")
        .agg(F.max("rank").alias("rank"), F.max("saved_at").alias("saved_at"))
    )


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The completely written snapshots of a versioned table."""
    done = StageFolders(spark, path).completed_stages("version=")
    return {int(name.split("=", 1)[1]): folder for name, folder in done.items()}


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete snapshot folder of a versioned table, or None."""
    versions = _versions(spark, path)
    return versions[max(versions)] if versions else None


def upsert_latest_ranks(spark: SparkSession, path: str, runs: DataFrame) -> str:
    """Upserts rank rows of several runs into the latest-rank table at ``path``.

    ``runs`` hold ``run_id, round, id, rank, saved_at``. Of all rows for an id,
    stored and incoming, the one of the highest ``run_id`` stays, so runs can be
    applied again and in any order. Writes a new snapshot and returns its
    folder; what a stopped upsert left behind is ignored.
    """
    versions = _versions(spark, path)
    cols = ["id", "rank", "run_id", "round", "saved_at"]
    rows = runs.select(*cols)
    if versions:
        rows = rows.unionByName(spark.read.parquet(versions[max(versions)]).select(*cols))
    merged = (
        rows.groupBy("id")
        .agg(F.max_by(F.struct(*cols[1:]), F.struct("run_id", "round", "saved_at", "rank")).alias("row"))
        .select("id", "row.*")
    )
    return StageFolders(spark, path).write_parquet(f"version={max(versions, default=-1) + 1}", merged)
