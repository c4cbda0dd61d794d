"""Reports over the follow log, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``.
The follow graph is the set of distinct ``(src, dst)`` pairs of follow rows
with both ends present: repeated deliveries and re-follows count once and
self-follows are edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import structure
from linkgraph.sources.tables import follow_rows, table


def distinct_follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow edges without repeats: ``src, dst``."""
    return structure.distinct_edges(follow_rows(spark, tables_dir))


def follow_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account at either end of a follow edge: ``id``."""
    return structure.vertices(follow_rows(spark, tables_dir))


def follower_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that follow someone: ``id``."""
    return structure.source_vertices(follow_rows(spark, tables_dir))


def followed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that someone follows: ``id``."""
    return structure.target_vertices(follow_rows(spark, tables_dir))


def reversed_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every follow row with its endpoints swapped: ``src, dst``."""
    return structure.reverse_edges(follow_rows(spark, tables_dir))


def following_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts each follower follows: ``id, out_degree``."""
    return structure.out_degrees(follow_rows(spark, tables_dir))


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct followers of each followed account: ``id, in_degree``."""
    return structure.in_degrees(follow_rows(spark, tables_dir))


def followed_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each follower's distinct followed accounts, ascending: ``id, adj``."""
    return structure.out_adjacency(follow_rows(spark, tables_dir))


def follower_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node records of in-neighbors with repeats: ``id, rank, top_id, top_rank, adj``."""
    nodes = structure.in_adjacency(follow_rows(spark, tables_dir))
    return nodes.select("id", "rank", F.col("top.key").alias("top_id"), F.col("top.value").alias("top_rank"), "adj")


def dead_end_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followed accounts that follow nobody: ``id``."""
    return structure.dangling_vertices(follow_rows(spark, tables_dir))


def unfollowed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that follow someone but that nobody follows: ``id``."""
    return structure.no_inlink_vertices(follow_rows(spark, tables_dir))


def self_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that follow themselves with their row count: ``id, rows``."""
    return structure.self_loops(follow_rows(spark, tables_dir))


def mutual_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts following each other: ``a, b`` with a < b."""
    return structure.mutual_follows(follow_rows(spark, tables_dir))


def edges_with_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges plus an edge from each dead end to the sink id -1."""
    return structure.sink_edges(follow_rows(spark, tables_dir), sink=-1)


def account_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of accounts in the follow graph: ``n``."""
    return structure.vertices(follow_rows(spark, tables_dir)).agg(F.count("*").alias("n"))


def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: degrees and structural flags."""
    return structure.vertex_summary(follow_rows(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts have each follower and following count."""
    return structure.degree_histogram(follow_rows(spark, tables_dir))


def follow_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row structural profile of the follow graph."""
    return structure.graph_profile(follow_rows(spark, tables_dir))


def most_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-followed accounts with their share of all edges."""
    return structure.top_followed(follow_rows(spark, tables_dir), k=20)


def repeated_follow_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow pairs delivered in several rows: ``src, dst, rows, exact_repeats``."""
    rows = table(spark, tables_dir, "follows").select("src", "dst", "followed_at", "logged_at")
    return structure.duplicate_edge_report(rows, ["followed_at", "logged_at"])


def reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: accounts it follows, how many follow back, and the ratio."""
    return structure.follow_reciprocity(follow_rows(spark, tables_dir))


def late_follow_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late, back-filled and untimed follow rows per UTC day of arrival.

    Columns: ``day, rows, late_rows, backfilled_rows, untimed_rows``. A row is
    late when it arrived more than one hour after the follow, back-filled
    when the follow happened before 2026-03-01 (UTC).
    """
    rows = table(spark, tables_dir, "follows").select("followed_at", "logged_at")
    micros_per_day = 86_400_000_000
    lateness = F.unix_micros("logged_at") - F.unix_micros("followed_at")
    march_first = F.lit(1_772_323_200_000_000)  # 2026-03-01T00:00:00Z in microseconds
    return (
        rows.select(
            F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / micros_per_day).cast("int")).alias("day"),
            (lateness > 3_600_000_000).alias("late"),
            (F.unix_micros("followed_at") < march_first).alias("backfilled"),
            F.col("followed_at").isNull().alias("untimed"),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(F.col("late"), 1)).alias("late_rows"),
            F.count(F.when(F.col("backfilled"), 1)).alias("backfilled_rows"),
            F.count(F.when(F.col("untimed"), 1)).alias("untimed_rows"),
        )
    )


# Reference SQL (DuckDB, tables as views under their names), one statement per
# report above, used by the tests to check the Spark plans row by row.
FOLLOW_EDGES_SQL = "SELECT DISTINCT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL"
FOLLOW_ROWS_SQL = "SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL"

DISTINCT_EDGES_SQL = FOLLOW_EDGES_SQL

VERTICES_SQL = f"SELECT src AS id FROM ({FOLLOW_EDGES_SQL}) UNION SELECT dst FROM ({FOLLOW_EDGES_SQL})"

SOURCE_VERTICES_SQL = f"SELECT DISTINCT src AS id FROM ({FOLLOW_ROWS_SQL})"

TARGET_VERTICES_SQL = f"SELECT DISTINCT dst AS id FROM ({FOLLOW_ROWS_SQL})"

REVERSE_EDGES_SQL = f"SELECT dst AS src, src AS dst FROM ({FOLLOW_ROWS_SQL})"

OUT_DEGREES_SQL = f"SELECT src AS id, count(*) AS out_degree FROM ({FOLLOW_EDGES_SQL}) GROUP BY src"

IN_DEGREES_SQL = f"SELECT dst AS id, count(*) AS in_degree FROM ({FOLLOW_EDGES_SQL}) GROUP BY dst"

OUT_ADJACENCY_SQL = f"SELECT src AS id, list_sort(list(dst)) AS adj FROM ({FOLLOW_EDGES_SQL}) GROUP BY src"

IN_ADJACENCY_SQL = f"""
WITH r AS ({FOLLOW_ROWS_SQL}),
v AS (SELECT src AS id FROM r UNION SELECT dst FROM r)
SELECT v.id, 0.0::DOUBLE AS rank, NULL::BIGINT AS top_id, NULL::DOUBLE AS top_rank,
       coalesce(list_sort(list(r.src) FILTER (WHERE r.src IS NOT NULL)), []::BIGINT[]) AS adj
FROM v LEFT JOIN r ON r.dst = v.id
GROUP BY v.id
"""

DANGLING_VERTICES_SQL = f"""
SELECT DISTINCT dst AS id FROM ({FOLLOW_EDGES_SQL})
EXCEPT SELECT DISTINCT src FROM ({FOLLOW_EDGES_SQL})
"""

NO_INLINK_VERTICES_SQL = f"""
SELECT DISTINCT src AS id FROM ({FOLLOW_EDGES_SQL})
EXCEPT SELECT DISTINCT dst FROM ({FOLLOW_EDGES_SQL})
"""

SELF_LOOPS_SQL = f"SELECT src AS id, count(*) AS rows FROM ({FOLLOW_ROWS_SQL}) WHERE src = dst GROUP BY src"

MUTUAL_FOLLOWS_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL})
SELECT a.src AS a, a.dst AS b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

SINK_EDGES_SQL = f"""
SELECT src, dst FROM ({FOLLOW_EDGES_SQL})
UNION ALL
SELECT id AS src, -1::BIGINT AS dst FROM ({DANGLING_VERTICES_SQL})
"""

VERTEX_COUNT_SQL = f"SELECT count(*) AS n FROM ({VERTICES_SQL})"

VERTEX_SUMMARY_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT v.id,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.src = v.id) = 0 AS dangling,
       (SELECT count(*) FROM e WHERE e.dst = v.id) = 0 AS no_inlinks,
       EXISTS (SELECT 1 FROM e WHERE e.src = v.id AND e.dst = v.id) AS self_follow
FROM v
"""

DEGREE_HISTOGRAM_SQL = f"""
WITH s AS ({VERTEX_SUMMARY_SQL})
SELECT 'in' AS direction, in_degree AS degree, count(*) AS vertices FROM s GROUP BY in_degree
UNION ALL
SELECT 'out', out_degree, count(*) FROM s GROUP BY out_degree
"""

GRAPH_PROFILE_SQL = f"""
WITH s AS ({VERTEX_SUMMARY_SQL})
SELECT (SELECT count(*) FROM ({FOLLOW_ROWS_SQL})) AS edge_rows,
       (SELECT count(*) FROM ({FOLLOW_EDGES_SQL})) AS distinct_edges,
       (SELECT count(*) FROM s) AS vertices,
       (SELECT count(*) FROM s WHERE dangling) AS dangling,
       (SELECT count(*) FROM s WHERE no_inlinks) AS no_inlinks,
       (SELECT count(*) FROM s WHERE self_follow) AS self_loops,
       (SELECT count(*) FROM ({MUTUAL_FOLLOWS_SQL})) AS mutual_pairs,
       (SELECT coalesce(max(in_degree), 0) FROM s) AS max_in_degree,
       (SELECT coalesce(max(out_degree), 0) FROM s) AS max_out_degree
"""

TOP_FOLLOWED_SQL = f"""
WITH d AS ({IN_DEGREES_SQL}),
t AS (SELECT count(*)::DOUBLE AS n FROM ({FOLLOW_EDGES_SQL}))
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS position,
       id, in_degree, in_degree / t.n AS share
FROM d, t
ORDER BY in_degree DESC, id
LIMIT 20
"""

DUPLICATE_EDGE_REPORT_SQL = """
WITH g AS (
  SELECT src, dst, count(*) AS rows, count(DISTINCT (followed_at, logged_at)) AS distinct_rows
  FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
)
SELECT src, dst, rows, rows - distinct_rows AS exact_repeats FROM g WHERE rows >= 2
"""

LATE_FOLLOWS_REPORT_SQL = """
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(followed_at) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE followed_at < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS backfilled_rows,
       count(*) FILTER (WHERE followed_at IS NULL) AS untimed_rows
FROM follows GROUP BY 1
"""

FOLLOW_RECIPROCITY_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({FOLLOW_ROWS_SQL}) WHERE src <> dst)
SELECT e.src AS id, count(*) AS following, count(b.src) AS followed_back, count(b.src)::DOUBLE / count(*) AS reciprocity
FROM e LEFT JOIN e b ON b.src = e.dst AND b.dst = e.src
GROUP BY e.src
"""
