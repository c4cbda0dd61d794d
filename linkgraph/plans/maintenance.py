"""Keeping the edge and rank tables current, as functions of ``(spark, tables_dir)``.

The jobs write their tables under a fresh work folder
(``linkgraph.session.work_path``) and return the stored result read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import ranking
from linkgraph.operators import tables as stored
from linkgraph.operators.distances import pair_distances
from linkgraph.operators.rank_updates import SettledRanks
from linkgraph.plans.influence import FOLLOW_EDGES_SQL, best_within, rank_rounds_sql, search_hops_sql
from linkgraph.session import checkpoint_dir, work_path
from linkgraph.sources.stages import StageFolders
from linkgraph.sources.tables import follow_rows, table

ROUNDS = 5
# The stopped ranking run that the restart job resumes.
STOPPED_RUN = "rank-20260329"
# The two completed runs compared by the run diff, older first.
OLD_RUN, NEW_RUN = "rank-20260308", "rank-20260322"


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "upload_lines").select("path", "line_no", "value", "uploaded_at")


def follow_edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "follows").select("src", "dst", F.col("logged_at").alias("seen_at"))


def ingest_upload_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated uploads written to an edge table and a quarantine; the edge table read back."""
    root = work_path(spark, "edge-ingest")
    stored.ingest_uploads(uploads(spark, tables_dir), f"{root}/edges", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/edges")


def merged_edge_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The follow edge table after merging the valid uploaded pairs (twice: the rerun adds nothing)."""
    path = path or work_path(spark, "edge-table")
    stored.create_edge_table(follow_edge_rows(spark, tables_dir), path)
    candidates = stored.valid_upload_edges(uploads(spark, tables_dir)).withColumnRenamed(
        "first_uploaded_at", "first_seen"
    )
    stored.merge_new_edges(spark, path, candidates)
    stored.merge_new_edges(spark, path, candidates)
    return spark.read.parquet(path)


def rank_merged_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks of the follow graph after merging validated uploads into it."""
    edges = merged_edge_table(spark, tables_dir).select("src", "dst")
    return ranking.page_rank(edges, iterations=ROUNDS)


def merge_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose best account within two links would change if the uploads were merged.

    Returns ``id, old_top_id, old_top_rank, new_top_id, new_top_rank``. Nothing
    is merged: both searches run on edges of their own.
    """
    old_edges = follow_rows(spark, tables_dir)
    new_edges = old_edges.unionByName(stored.valid_upload_edges(uploads(spark, tables_dir)).select("src", "dst"))

    def top(edges: DataFrame, name: str) -> DataFrame:
        best = best_within(edges, 2)
        return best.select("id", F.col("top_id").alias(f"{name}_top_id"), F.col("top_rank").alias(f"{name}_top_rank"))

    both = top(new_edges, "new").join(top(old_edges, "old"), "id", "left")
    changed = both.where(~F.col("old_top_id").eqNullSafe(F.col("new_top_id")))
    return changed.select("id", "old_top_id", "old_top_rank", "new_top_id", "new_top_rank")


def new_follow_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each uploaded new follow, how many links already led there: ``src, dst, hops``.

    Shows how many new follows a search within two links could have foreseen.
    """
    edges = follow_rows(spark, tables_dir)
    uploaded = stored.valid_upload_edges(uploads(spark, tables_dir)).where("src <> dst")
    return pair_distances(edges, uploaded.join(edges, ["src", "dst"], "left_anti"))


def updated_ranks(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Settled ranks before and after the valid uploads: ``id, rank, old_rank``.

    The follow graph is ranked once and stored; the uploads then only change what
    they touch. Applying them again changes nothing.
    """
    ranks = SettledRanks(spark, path or work_path(spark, "settled-ranks"))
    before = ranks.add(follow_rows(spark, tables_dir))
    new = stored.valid_upload_edges(uploads(spark, tables_dir))
    ranks.add(new)
    after = ranks.add(new)
    return ranks.ranks(after).join(ranks.ranks(before).withColumnRenamed("rank", "old_rank"), "id", "left")


HISTORY_SCHEMA = "week_start date, id bigint, rank double, previous_rank double"


def update_rank_history(rows: DataFrame, path: str) -> DataFrame:
    """Brings the table of weekly ranks at ``path`` up to date and reads it.

    ``rows`` are ``src, dst, seen_at`` without nulls. A week (from Monday, UTC)
    with any row is ranked over all edges seen before its end. A week whose
    edges are the same as when it was written is not ranked again; one that
    has got more edges since is written anew, and the old version is no longer read.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    days = F.floor(F.unix_micros(F.col("seen_at").cast("timestamp")) / 86_400_000_000)
    monday = F.date_from_unix_date((F.floor((days + 3) / 7) * 7 - 3).cast("int"))
    dated = rows.select("src", "dst", monday.alias("week"))
    edges = dated.groupBy("src", "dst").agg(F.min("week").alias("week")).checkpoint()
    weeks = [row["week"] for row in dated.select("week").distinct().orderBy("week").collect()]
    folders, previous = [], None
    history = StageFolders(spark, path)
    for week in weeks:
        seen = edges.where(F.col("week") <= F.lit(week)).select("src", "dst")
        content = seen.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        # The week before is part of the settings because its ranks are copied.
        settings = f"edges={content[0]} hash={content[1]} after={folders[-1].rsplit('/', 1)[-1] if folders else None}"

        def ranked(seen: DataFrame = seen, before: DataFrame | None = previous, week=week) -> DataFrame:
            ranks = ranking.page_rank(seen, iterations=ROUNDS)
            if before is None:
                ranks = ranks.withColumn("previous_rank", F.lit(None).cast("double"))
            else:
                ranks = ranks.join(before.select("id", F.col("rank").alias("previous_rank")), "id", "left")
            return ranks.select(F.lit(week).alias("week_start"), "id", "rank", "previous_rank")

        folders.append(history.run(f"week={week}", ranked, fmt="parquet", settings=settings))
        previous = spark.read.schema(HISTORY_SCHEMA).parquet(folders[-1])
    return spark.read.schema(HISTORY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], HISTORY_SCHEMA)


def weekly_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the growing follow graph week by week: ``week_start, id, rank, previous_rank``."""
    return update_rank_history(follow_edge_rows(spark, tables_dir).dropna(), work_path(spark, "rank-history"))


def latest_rank_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's last complete saved ranks upserted into a latest-rank table (applied twice)."""
    checkpoints = table(spark, tables_dir, "rank_checkpoints")
    runs = stored.saved_round(checkpoints, stored.complete_rounds(checkpoints))
    path = work_path(spark, "latest-ranks")
    stored.upsert_latest_ranks(spark, path, runs)
    latest = stored.upsert_latest_ranks(spark, path, runs)
    return spark.read.parquet(latest).select("id", "rank", "run_id", "round", "saved_at")


def resume_ranking(spark: SparkSession, edges: DataFrame, checkpoints: str, run_id: str, rounds: int = ROUNDS) -> DataFrame:
    """Resumes a stopped ranking run from its last complete saved round.

    ``checkpoints`` is a table of saved rounds. Every new round is appended to it
    under the same ``run_id``, and then marked in ``<checkpoints>-finished`` with
    the time it was saved at. The mark tells it apart from rows that a stopped
    run left of the same round, and holds although ids have left the graph since
    round 1. Vertices missing from the saved round start at 1.0, and saved ids
    that are not vertices are dropped. Returns the ranks after round ``rounds``:
    ``id, rank``; a run that got there before appends nothing.
    """
    table_rows = spark.read.parquet(checkpoints)
    saved = table_rows.where(F.col("run_id") == run_id)
    marks = StageFolders(spark, f"{checkpoints.rstrip('/')}-finished/{run_id}")
    finished = {int(name.split("=", 1)[1]): folder for name, folder in marks.completed_stages("round=").items()}
    finished = {k: folder for k, folder in finished.items() if k <= rounds}
    if finished:
        start = max(finished)
        time_saved = spark.read.parquet(finished[start]).first()["saved_at"]
        initial = saved.where((F.col("round") == start) & (F.unix_micros(F.col("saved_at").cast("timestamp")) == time_saved))
        initial = initial.select("id", "rank")
        if start == rounds:
            return initial
    else:
        last = stored.complete_rounds(saved).first()
        start = int(last["round"]) if last else 0
        initial = stored.saved_round(saved, stored.complete_rounds(saved)).select("id", "rank") if start else None

    def save(k: int, _delta: float, state: DataFrame) -> None:
        now = time.time_ns() // 1000
        state.select(
            F.lit(run_id).alias("run_id"),
            F.lit(start + k).cast("int").alias("round"),
            "id",
            "rank",
            F.timestamp_micros(F.lit(now)).cast(table_rows.schema["saved_at"].dataType).alias("saved_at"),
        ).write.mode("append").parquet(checkpoints)
        marks.write_parquet(f"round={start + k:04d}", spark.createDataFrame([(now,)], "saved_at long"))

    return ranking.page_rank(edges, iterations=max(rounds - start, 0), initial=initial, missing_rank=1.0, on_round=save)


def resumed_run_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stopped run finished to round 5 on the current follow graph.

    The stored rounds are copied first, and the new ones are appended to the copy.
    """
    checkpoints = f"{work_path(spark, 'resumed-run')}/rank_checkpoints"
    table(spark, tables_dir, "rank_checkpoints").write.parquet(checkpoints)
    return resume_ranking(spark, follow_rows(spark, tables_dir), checkpoints, STOPPED_RUN)


def run_rank_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final ranks of two completed runs side by side: ``id, old_rank, new_rank, change``."""
    checkpoints = table(spark, tables_dir, "rank_checkpoints").where(F.col("round") == ROUNDS)

    def final(run: str, name: str) -> DataFrame:
        return checkpoints.where(F.col("run_id") == run).groupBy("id").agg(F.max("rank").alias(name))

    return (
        final(OLD_RUN, "old_rank")
        .join(final(NEW_RUN, "new_rank"), "id", "full")
        .select("id", "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("change"))
    )


# Reference SQL (DuckDB, tables as views under their names), used by the
# tests to check the Spark jobs.
_UPLOAD_TOKENS = "string_split_regex(rtrim(value, ' \t'), '[ \t]+')"
_VALID_UPLOADS = (
    f"SELECT CAST(t[1] AS BIGINT) AS src, CAST(t[2] AS BIGINT) AS dst, uploaded_at FROM"
    f" (SELECT {_UPLOAD_TOKENS} AS t, uploaded_at FROM upload_lines) WHERE len(t) = 2"
    " AND regexp_full_match(t[1], '-?[0-9]+') AND regexp_full_match(t[2], '-?[0-9]+')"
    " AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL"
)

EDGE_TABLE_INGEST_SQL = f"SELECT src, dst, min(uploaded_at) AS first_uploaded_at FROM ({_VALID_UPLOADS}) GROUP BY src, dst"

EDGE_TABLE_MERGE_SQL = f"""
WITH f AS (SELECT src, dst, min(logged_at) AS first_seen FROM follows
           WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst),
u AS ({EDGE_TABLE_INGEST_SQL})
SELECT src, dst, first_seen FROM f
UNION ALL
SELECT u.src, u.dst, u.first_uploaded_at FROM u ANTI JOIN f ON f.src = u.src AND f.dst = u.dst
"""

_COMPLETE_ROUNDS = """
WITH s AS (SELECT DISTINCT run_id, round, id FROM rank_checkpoints),
f AS (SELECT run_id, id FROM s WHERE round = 1),
need AS (SELECT run_id, count(*) AS needed FROM f GROUP BY run_id),
cov AS (SELECT s.run_id, s.round, count(*) AS covered FROM s SEMI JOIN f ON f.run_id = s.run_id AND f.id = s.id
        GROUP BY s.run_id, s.round)
SELECT cov.run_id, max(cov.round) AS round FROM cov JOIN need ON need.run_id = cov.run_id
WHERE covered = needed GROUP BY cov.run_id
"""

RANK_TABLE_UPSERT_SQL = f"""
WITH c AS ({_COMPLETE_ROUNDS}),
rows AS (SELECT k.run_id, k.round, k.id, max(k.rank) AS rank, max(k.saved_at) AS saved_at
         FROM rank_checkpoints k SEMI JOIN c ON c.run_id = k.run_id AND c.round = k.round
         GROUP BY k.run_id, k.round, k.id)
SELECT id, rank, run_id, round, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id DESC) AS pos FROM rows) WHERE pos = 1
"""

RANK_RUN_DIFF_SQL = f"""
WITH o AS (SELECT id, max(rank) AS old_rank FROM rank_checkpoints WHERE run_id = '{OLD_RUN}' AND round = {ROUNDS} GROUP BY id),
n AS (SELECT id, max(rank) AS new_rank FROM rank_checkpoints WHERE run_id = '{NEW_RUN}' AND round = {ROUNDS} GROUP BY id)
SELECT coalesce(o.id, n.id) AS id, old_rank, new_rank, new_rank - old_rank AS change FROM o FULL JOIN n ON o.id = n.id
"""


def _restart_sql() -> str:
    start_round = f"(SELECT coalesce(max(round), 0) FROM ({_COMPLETE_ROUNDS}) WHERE run_id = '{STOPPED_RUN}')"
    saved = (
        f"SELECT id, max(rank) AS rank FROM rank_checkpoints WHERE run_id = '{STOPPED_RUN}'"
        f" AND round = {start_round} GROUP BY id"
    )
    choose = " UNION ALL ".join(
        f"SELECT id, rank FROM r{k} WHERE {ROUNDS} - {start_round} = {k}" for k in range(0, ROUNDS + 1)
    )
    return f"WITH {rank_rounds_sql(FOLLOW_EDGES_SQL, ROUNDS, start_sql=saved, missing='1.0')}\n{choose}"


PAGE_RANK_RESTART_SQL = _restart_sql()


def _after_merge_sql() -> str:
    edges = f"{FOLLOW_EDGES_SQL} UNION SELECT src, dst FROM ({_VALID_UPLOADS})"
    return f"WITH {rank_rounds_sql(edges, ROUNDS)} SELECT id, rank FROM r{ROUNDS}"


RANK_AFTER_MERGE_SQL = _after_merge_sql()

MERGE_IMPACT_REPORT_SQL = f"""
WITH o AS (WITH {rank_rounds_sql(FOLLOW_EDGES_SQL, ROUNDS)}, rr AS (SELECT id, round(rank, 6) AS rank FROM r{ROUNDS}),
           {search_hops_sql(2)} SELECT * FROM t2),
n AS (WITH {rank_rounds_sql(f"{FOLLOW_EDGES_SQL} UNION SELECT src, dst FROM ({_VALID_UPLOADS})", ROUNDS)},
      rr AS (SELECT id, round(rank, 6) AS rank FROM r{ROUNDS}), {search_hops_sql(2)} SELECT * FROM t2)
SELECT n.id, o.top_id AS old_top_id, o.top_rank AS old_top_rank, n.top_id AS new_top_id, n.top_rank AS new_top_rank
FROM n LEFT JOIN o ON o.id = n.id WHERE o.top_id IS DISTINCT FROM n.top_id
"""
