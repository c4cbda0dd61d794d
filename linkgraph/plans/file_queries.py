"""Reports over stored text lines, each a function of ``(spark, tables_dir)``.

The line tables hold exported text files one line per row (``path,
line_no, value``); the readers here treat ``value`` exactly as they treat a
line of a text file. Job reports write their folders under a fresh work
folder (``linkgraph.session.work_path``) and read them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import POOL_WORD, integer_or_fail, double_or_fail
from linkgraph.operators.neighborhood import attach_ranks, flatten_top, neighbor_offers, top_neighbor_step
from linkgraph.operators.structure import vertices
from linkgraph.plans import batch_jobs
from linkgraph.session import work_path
from linkgraph.sources.edge_text import edge_line_checks, integer_edges, string_edges
from linkgraph.sources.node_text import NODE_JSON, node_text, parse_node_lines
from linkgraph.sources.rank_text import (
    RANK_LINE,
    largest_rank,
    parse_rank_lines,
    pool_value,
    rank_fields,
    rank_text,
)
from linkgraph.sources.stages import StageFolders
from linkgraph.sources.tables import table


def lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return table(spark, tables_dir, name).select("value")


def edge_lines_as_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return string_edges(lines(spark, tables_dir, "edge_lines"))


def edge_lines_as_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integer_edges(lines(spark, tables_dir, "edge_lines"))


def rank_lines_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rank_lines(lines(spark, tables_dir, "rank_lines"))


def node_lines_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_top(parse_node_lines(lines(spark, tables_dir, "node_lines")))


def mixed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank and node lines scanned as one input and told apart by their first character.

    Returns ``kind ('rank' or 'node'), id, rank``; pool and unranked rank
    lines are skipped. Each line is parsed in a single projection, so the
    input is scanned once.
    """
    both = lines(spark, tables_dir, "rank_lines").unionByName(lines(spark, tables_dir, "node_lines"))
    is_rank = F.col("value").startswith("(")
    a = F.regexp_extract("value", RANK_LINE, 1)
    b = F.regexp_replace(F.regexp_extract("value", RANK_LINE, 2), r"^ ", "")
    valid_rank = F.col("value").rlike(RANK_LINE)
    parts = F.split(F.col("value"), ",", 2)
    node = F.from_json(F.get(parts, 1), NODE_JSON, {"mode": "FAILFAST"})
    kept = both.where(~is_rank | ~valid_rank | ((a != POOL_WORD) & (b != POOL_WORD)))
    return kept.select(
        F.when(is_rank, F.lit("rank")).otherwise(F.lit("node")).alias("kind"),
        F.when(
            is_rank,
            F.when(valid_rank, integer_or_fail(a, "rank line")).otherwise(F.raise_error(F.lit("not a rank line"))),
        )
        .otherwise(integer_or_fail(F.get(parts, 0), "node line key"))
        .alias("id"),
        F.when(is_rank, double_or_fail(b, "rank line"))
        .otherwise(
            F.when(F.get(parts, 1).isNotNull() & node.isNotNull(), node["pr"]).otherwise(
                F.raise_error(F.lit("node line without a JSON object"))
            )
        )
        .alias("rank"),
    )


def rank_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks (largest per id) and the pool value written as rank text and read back."""
    src = lines(spark, tables_dir, "rank_lines")
    ranks = largest_rank(parse_rank_lines(src))
    folder = StageFolders(spark, work_path(spark, "rank-roundtrip")).write_text("ranks", rank_text(ranks, pool_value(src)))
    return parse_rank_lines(spark.read.text(folder))


def node_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored node rows written as node text and read back."""
    nodes = table(spark, tables_dir, "search_nodes").select("id", "rank", "top", "adj")
    folder = StageFolders(spark, work_path(spark, "node-roundtrip")).write_text("nodes", node_text(nodes))
    return flatten_top(parse_node_lines(spark.read.text(folder))).select("id", "rank", "top_id", "top_rank", "adj")


def upload_line_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the string and integer readers treat each uploaded line."""
    uploads = table(spark, tables_dir, "upload_lines").select("path", "line_no", "uploaded_at", "value")
    return edge_line_checks(uploads).select("path", "line_no", "uploaded_at", "string_reader", "integer_reader")


def rank_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a rank reader keeps, skips and merges in a rank file (one row)."""
    fields = rank_fields(lines(spark, tables_dir, "rank_lines"))
    pool = F.col("a") == POOL_WORD
    skipped = ~pool & (F.col("b") == POOL_WORD)
    kept = ~pool & ~skipped
    flagged = fields.select(
        pool.alias("pool"),
        skipped.alias("skipped"),
        F.when(kept, integer_or_fail(F.col("a"), "rank line")).alias("kept_id"),
        (kept & F.col("a").rlike(r"^-?0[0-9]")).alias("padded"),
    )
    per_id = flagged.groupBy("kept_id").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("pool"), 1)).alias("pool_lines"),
        F.count(F.when(F.col("skipped"), 1)).alias("skipped_lines"),
        F.count(F.when(F.col("padded"), 1)).alias("padded_ids"),
    )
    has_id = F.col("kept_id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("pool_lines"), F.lit(0)).cast("bigint").alias("pool_lines"),
        F.coalesce(F.sum("skipped_lines"), F.lit(0)).cast("bigint").alias("skipped_lines"),
        F.coalesce(F.sum(F.when(has_id, F.col("lines"))), F.lit(0)).cast("bigint").alias("kept_lines"),
        F.count(F.when(has_id, 1)).alias("distinct_ids"),
        F.count(F.when(has_id & (F.col("lines") >= 2), 1)).alias("repeated_ids"),
        F.coalesce(F.sum("padded_ids"), F.lit(0)).cast("bigint").alias("padded_ids"),
    )


def rank_handoff_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for which a rank file does not fit the edge files: ``id, finding, low_rank, high_rank``.

    The search ranks an account without a rank line 0.0 and says nothing, so
    this is worth a look before it starts.
    """
    graph = vertices(integer_edges(lines(spark, tables_dir, "edge_lines"))).select(
        "id", F.lit(True).alias("vertex"), F.lit(None).cast("double").alias("rank")
    )
    ranked = parse_rank_lines(lines(spark, tables_dir, "rank_lines")).select("id", F.lit(False).alias("vertex"), "rank")
    both = graph.unionByName(ranked).groupBy("id")
    per_id = both.agg(F.max("vertex").alias("vertex"), F.min("rank").alias("low_rank"), F.max("rank").alias("high_rank"))
    finding = (
        F.when(~F.col("vertex"), "no_vertex")
        .when(F.col("low_rank").isNull(), "no_rank")
        .when(F.col("low_rank") < F.col("high_rank"), "several_ranks")
    )
    return per_id.select("id", finding.alias("finding"), "low_rank", "high_rank").where(F.col("finding").isNotNull())


def node_file_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node lines whose key and nid disagree, that lack adj, or list unknown ids."""
    nodes = parse_node_lines(lines(spark, tables_dir, "node_lines"), keep_missing_adj=True)
    keys = nodes.select(F.col("id").alias("ref"), F.lit(True).alias("known"))
    refs = nodes.select("id", F.explode("adj").alias("ref"))
    unknown = (
        refs.join(keys, "ref", "left")
        .where(F.col("known").isNull())
        .groupBy("id")
        .agg(F.count("*").alias("unknown_refs"))
    )
    return (
        nodes.join(unknown, "id", "left")
        .select(
            "id",
            (~F.col("nid").eqNullSafe(F.col("id"))).alias("nid_mismatch"),
            F.col("adj_missing").alias("missing_adj"),
            F.coalesce("unknown_refs", F.lit(0)).cast("bigint").alias("unknown_refs"),
        )
        .where(F.col("nid_mismatch") | F.col("missing_adj") | (F.col("unknown_refs") > 0))
    )


def stored_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "search_nodes").select("id", "rank", "top", "adj")


def attach_rank_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes with ranks from the rank file (largest per id, 0.0 if none)."""
    ranks = parse_rank_lines(lines(spark, tables_dir, "rank_lines"))
    return flatten_top(attach_ranks(stored_nodes(spark, tables_dir), ranks))


def stored_node_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored node's offer to each entry of its adjacency list."""
    return neighbor_offers(stored_nodes(spark, tables_dir))


def stored_nodes_one_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One search hop over the stored node state."""
    return flatten_top(top_neighbor_step(stored_nodes(spark, tables_dir)))


def rank_job_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking program on the edge files; its rank folder read back."""
    path = batch_jobs.rank_job(spark, lines(spark, tables_dir, "edge_lines"), work_path(spark, "rank-job"))
    return batch_jobs.read_rank_rows(spark, path)


def rank_job_resumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking program stopped after round 3, then started again; its rank folder read back."""
    out = work_path(spark, "rank-job-restart")
    edges = lines(spark, tables_dir, "edge_lines")
    batch_jobs.rank_job(spark, edges, out, stop_after_round=3)
    return batch_jobs.read_rank_rows(spark, batch_jobs.rank_job(spark, edges, out))


def adjacency_job_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adj stage of the search program; its folder read back."""
    edges = lines(spark, tables_dir, "edge_lines")
    path = StageFolders(spark, work_path(spark, "adjacency-job")).run(
        "adj", lambda: batch_jobs.adjacency_lines(spark, edges)
    )
    return batch_jobs.read_stage(spark, path).select("id", "rank", "adj")


def join_job_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join stage over stored node lines and a rank file; its folder read back."""
    nodes, ranks = lines(spark, tables_dir, "node_lines"), lines(spark, tables_dir, "rank_lines")
    path = StageFolders(spark, work_path(spark, "join-job")).run(
        "join", lambda: batch_jobs.join_lines(spark, nodes, ranks)
    )
    return batch_jobs.read_stage(spark, path).select("id", "rank", "top_id", "top_rank", "adj")


def search_job_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One search stage over stored node lines; its folder read back."""
    nodes = lines(spark, tables_dir, "node_lines")
    path = StageFolders(spark, work_path(spark, "search-job")).run(
        "search1", lambda: batch_jobs.search_lines(spark, nodes)
    )
    return batch_jobs.read_stage(spark, path).select("id", "rank", "top_id", "top_rank", "adj")


def neighborhood_job_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole search program; its last stage read back."""
    path = batch_jobs.neighborhood_job(
        spark,
        lines(spark, tables_dir, "edge_lines"),
        lines(spark, tables_dir, "rank_lines"),
        work_path(spark, "neighborhood-job"),
    )
    return batch_jobs.read_stage(spark, path).select("id", "rank", "top_id", "top_rank")


def neighborhood_job_resumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search program stopped after its join stage, then started again."""
    out = work_path(spark, "neighborhood-restart")
    edges, ranks = lines(spark, tables_dir, "edge_lines"), lines(spark, tables_dir, "rank_lines")
    batch_jobs.neighborhood_job(spark, edges, ranks, out, stop_after="join")
    path = batch_jobs.neighborhood_job(spark, edges, ranks, out)
    return batch_jobs.read_stage(spark, path).select("id", "rank", "top_id", "top_rank")


def influence_job_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both programs chained over the edge files; the final stage read back."""
    path = batch_jobs.influence_job(spark, lines(spark, tables_dir, "edge_lines"), work_path(spark, "influence-job"))
    return batch_jobs.read_stage(spark, path).select("id", "rank", "top_id", "top_rank")


# Reference SQL (DuckDB, tables as views under their names) for the line
# readers and reports above, used by the tests to check the Spark plans.
def _tokens(value: str = "value") -> str:
    """DuckDB tokens of a line: trailing blanks dropped, split on space/tab runs."""
    return f"string_split_regex(rtrim({value}, ' \t'), '[ \t]+')"


def _integer(token: str) -> str:
    return f"CASE WHEN regexp_full_match({token}, '-?[0-9]+') THEN TRY_CAST({token} AS BIGINT) END"


READ_EDGES_STRING_SQL = f"SELECT t[1] AS src, t[2] AS dst FROM (SELECT {_tokens()} AS t FROM edge_lines)"

READ_EDGES_LONG_SQL = (
    f"SELECT {_integer('t[1]')} AS src, {_integer('t[2]')} AS dst"
    f" FROM (SELECT {_tokens()} AS t FROM edge_lines) WHERE len(t) = 2"
)

_RANK_FIELDS = (
    "SELECT regexp_extract(value, '^\\(([^,()]*),([^,()]*)\\)$', 1) AS a,"
    " regexp_replace(regexp_extract(value, '^\\(([^,()]*),([^,()]*)\\)$', 2), '^ ', '') AS b FROM rank_lines"
)

READ_RANKS_SQL = (
    f"SELECT {_integer('a')} AS id, CAST(b AS DOUBLE) AS rank FROM ({_RANK_FIELDS}) WHERE a <> 'dummy' AND b <> 'dummy'"
)

_NODE_FIELDS = (
    "SELECT CAST(split_part(value, ',', 1) AS BIGINT) AS id,"
    " value[strlen(split_part(value, ',', 1)) + 2:] AS body FROM node_lines"
)

READ_NODES_SQL = (
    "SELECT id, CAST(json_extract(body, '$.nid') AS BIGINT) AS nid, CAST(json_extract(body, '$.pr') AS DOUBLE) AS rank,"
    " CAST(json_extract(body, '$.top.key') AS BIGINT) AS top_id, CAST(json_extract(body, '$.top.value') AS DOUBLE) AS top_rank,"
    " coalesce(CAST(json_extract(body, '$.adj') AS BIGINT[]), []::BIGINT[]) AS adj"
    f" FROM ({_NODE_FIELDS})"
)

READ_MIXED_RECORDS_SQL = (
    f"SELECT 'rank' AS kind, id, rank FROM ({READ_RANKS_SQL}) UNION ALL"
    f" SELECT 'node' AS kind, id, rank FROM ({READ_NODES_SQL})"
)

VALIDATE_EDGE_LINES_SQL = f"""
SELECT path, line_no, uploaded_at,
       CASE WHEN len(t) >= 2 THEN 'edge' ELSE 'error' END AS string_reader,
       CASE WHEN len(t) <> 2 THEN 'skip'
            WHEN {_integer('t[1]')} IS NOT NULL AND {_integer('t[2]')} IS NOT NULL THEN 'edge'
            ELSE 'error' END AS integer_reader
FROM (SELECT *, {_tokens()} AS t FROM upload_lines)
"""

RANK_FILE_AUDIT_SQL = f"""
WITH f AS ({_RANK_FIELDS}),
k AS (SELECT {_integer('a')} AS id, a FROM f WHERE a <> 'dummy' AND b <> 'dummy')
SELECT (SELECT count(*) FROM f) AS lines,
       (SELECT count(*) FROM f WHERE a = 'dummy') AS pool_lines,
       (SELECT count(*) FROM f WHERE a <> 'dummy' AND b = 'dummy') AS skipped_lines,
       (SELECT count(*) FROM k) AS kept_lines,
       (SELECT count(DISTINCT id) FROM k) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM k GROUP BY id HAVING count(*) >= 2)) AS repeated_ids,
       (SELECT count(*) FROM k WHERE regexp_matches(a, '^-?0[0-9]')) AS padded_ids
"""

NODE_FILE_AUDIT_SQL = f"""
WITH n AS ({_NODE_FIELDS}),
j AS (SELECT id, CAST(json_extract(body, '$.nid') AS BIGINT) AS nid,
             json_extract(body, '$.adj') IS NULL AS missing_adj,
             coalesce(CAST(json_extract(body, '$.adj') AS BIGINT[]), []::BIGINT[]) AS adj FROM n),
u AS (SELECT j.id, count(*) AS unknown_refs FROM j, unnest(j.adj) AS r(ref)
      WHERE ref NOT IN (SELECT id FROM n) GROUP BY j.id)
SELECT j.id, nid IS DISTINCT FROM j.id AS nid_mismatch, missing_adj, coalesce(u.unknown_refs, 0) AS unknown_refs
FROM j LEFT JOIN u ON u.id = j.id
WHERE nid IS DISTINCT FROM j.id OR missing_adj OR coalesce(u.unknown_refs, 0) > 0
"""

ATTACH_RANKS_SQL = f"""
WITH r AS (SELECT id, max(rank) AS rank FROM ({READ_RANKS_SQL}) GROUP BY id)
SELECT s.id, coalesce(r.rank, 0.0::DOUBLE) AS rank, s.top.key AS top_id, s.top.value AS top_rank, s.adj
FROM search_nodes s LEFT JOIN r ON r.id = s.id
"""

NEIGHBOR_OFFERS_SQL = """
SELECT id AS sender, target,
       CASE WHEN top IS NULL OR top.value < rank THEN id ELSE top.key END AS offer_id,
       CASE WHEN top IS NULL OR top.value < rank THEN rank ELSE top.value END AS offer_rank
FROM search_nodes, unnest(adj) AS a(target)
"""

TOP_NEIGHBOR_1HOP_SQL = f"""
WITH o AS ({NEIGHBOR_OFFERS_SQL}),
b AS (SELECT target, offer_id, offer_rank FROM (
        SELECT *, row_number() OVER (PARTITION BY target ORDER BY offer_rank DESC, offer_id) AS pos FROM o) WHERE pos = 1)
SELECT s.id, s.rank, b.offer_id AS top_id, b.offer_rank AS top_rank, s.adj
FROM search_nodes s LEFT JOIN b ON b.target = s.id
"""

RANK_FILE_ROUNDTRIP_SQL = f"SELECT id, max(rank) AS rank FROM ({READ_RANKS_SQL}) GROUP BY id"

NODE_FILE_ROUNDTRIP_SQL = (
    "SELECT id, rank, top.key AS top_id, top.value AS top_rank, coalesce(adj, []::BIGINT[]) AS adj FROM search_nodes"
)

ADJACENCY_JOB_SQL = f"""
WITH e AS ({READ_EDGES_LONG_SQL}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT v.id, 0.0::DOUBLE AS rank, coalesce(list_sort(list(e.src) FILTER (WHERE e.src IS NOT NULL)), []::BIGINT[]) AS adj
FROM v LEFT JOIN e ON e.dst = v.id GROUP BY v.id
"""

JOIN_JOB_SQL = f"""
WITH r AS (SELECT id, max(rank) AS rank FROM ({READ_RANKS_SQL}) GROUP BY id),
n AS ({READ_NODES_SQL})
SELECT n.id, coalesce(r.rank, 0.0::DOUBLE) AS rank, n.top_id, n.top_rank, n.adj FROM n LEFT JOIN r ON r.id = n.id
"""

SEARCH_JOB_SQL = f"""
WITH n AS ({READ_NODES_SQL}),
o AS (SELECT n.id AS sender, target,
             CASE WHEN top_id IS NULL OR top_rank < rank THEN n.id ELSE top_id END AS offer_id,
             CASE WHEN top_id IS NULL OR top_rank < rank THEN rank ELSE top_rank END AS offer_rank
      FROM n, unnest(n.adj) AS a(target)),
b AS (SELECT target, offer_id, offer_rank FROM (
        SELECT *, row_number() OVER (PARTITION BY target ORDER BY offer_rank DESC, offer_id) AS pos FROM o) WHERE pos = 1)
SELECT n.id, n.rank, b.offer_id AS top_id, b.offer_rank AS top_rank, n.adj FROM n LEFT JOIN b ON b.target = n.id
"""


def _neighborhood_sql(ranks_sql: str) -> str:
    from linkgraph.plans.influence import search_hops_sql

    return (
        f"WITH e AS ({READ_EDGES_LONG_SQL}),\n"
        f"rr AS (SELECT id, max(rank) AS rank FROM ({ranks_sql}) GROUP BY id),\n"
        f"{search_hops_sql(2)}\nSELECT id, rank, top_id, top_rank FROM t2"
    )


NEIGHBORHOOD_JOB_SQL = _neighborhood_sql(READ_RANKS_SQL)


def _rank_job_sql() -> str:
    from linkgraph.plans.influence import rank_rounds_sql

    edges = f"SELECT DISTINCT t[1] AS src, t[2] AS dst FROM (SELECT {_tokens()} AS t FROM edge_lines)"
    return (
        f"WITH {rank_rounds_sql(edges, 5)}\n"
        "SELECT id, rank FROM r5 UNION ALL SELECT 'dummy' AS id, (SELECT delta FROM p5) AS rank"
    )


RANK_JOB_SQL = _rank_job_sql()

INFLUENCE_JOB_SQL = _neighborhood_sql(
    f"SELECT {_integer('id')} AS id, round(rank, 6) AS rank FROM ({RANK_JOB_SQL})"
    " WHERE id <> 'dummy' AND regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL"
)

RANK_HANDOFF_AUDIT_SQL = f"""
WITH g AS (SELECT src AS id FROM ({READ_EDGES_LONG_SQL}) UNION SELECT dst FROM ({READ_EDGES_LONG_SQL})),
r AS (SELECT id, min(rank) AS low_rank, max(rank) AS high_rank FROM ({READ_RANKS_SQL}) GROUP BY id)
SELECT coalesce(g.id, r.id) AS id,
       CASE WHEN g.id IS NULL THEN 'no_vertex' WHEN r.id IS NULL THEN 'no_rank' ELSE 'several_ranks' END AS finding,
       low_rank, high_rank
FROM g FULL JOIN r ON r.id = g.id WHERE g.id IS NULL OR r.id IS NULL OR low_rank < high_rank
"""
