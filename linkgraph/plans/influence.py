"""Ranking and influence reports, each a function of ``(spark, tables_dir)``.

The follow graph is ranked with five rounds, the setting the batch ranking
job runs with. The neighborhood reports round ranks to 6 decimals (halves
away from zero) before searching, so the arg-max does not depend on the last
bits of a floating-point sum, whose order Spark does not fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.functions.text import round_half_away
from linkgraph.operators import ranking, structure
from linkgraph.operators.neighborhood import flatten_top, top_neighbors
from linkgraph.operators.positions import lower_counts
from linkgraph.session import checkpoint_dir, work_path
from linkgraph.sources.tables import (
    checkpoint_ranks,
    follow_rows,
    order_edge_rows,
    part_supplier_edge_rows,
)

ROUNDS = 5
SEARCH_HOPS = 2
# The completed ranking run whose saved round-5 ranks seed the single-round reports.
SAVED_RUN = "rank-20260322"


def rounded(ranks: DataFrame) -> DataFrame:
    return ranks.select("id", round_half_away("rank", 6).alias("rank"))


def follow_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks of every account: ``id, rank``."""
    return ranking.page_rank(follow_rows(spark, tables_dir), iterations=ROUNDS)


def start_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with the start rank 1.0."""
    return ranking.initial_ranks(follow_rows(spark, tables_dir))


def saved_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkpoint_ranks(spark, tables_dir, SAVED_RUN, ROUNDS)


def one_round_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ranking round from the saved final ranks of a completed run."""
    return ranking.page_rank_step(follow_rows(spark, tables_dir), saved_ranks(spark, tables_dir))


def saved_rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ranks split over distinct out-edges: ``src, dst, contribution``."""
    return ranking.rank_contributions(follow_rows(spark, tables_dir), saved_ranks(spark, tables_dir))


def saved_damped_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped sums of received contributions: ``id, score``."""
    return ranking.damped_scores(follow_rows(spark, tables_dir), saved_ranks(spark, tables_dir))


def saved_dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The damped pool of dead ends under the saved ranks: ``delta``."""
    return ranking.dangling_mass(follow_rows(spark, tables_dir), saved_ranks(spark, tables_dir))


def follow_rank_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool and total rank per round: ``round, delta, total``."""
    return ranking.rank_mass_by_round(follow_rows(spark, tables_dir), ROUNDS)


def converged_follow_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after rounds repeat until no rank moves by 1e-6 (at most 100)."""
    ranks, rounds = ranking.page_rank_until_converged(follow_rows(spark, tables_dir), 1e-6, 100)
    return ranks.select("id", "rank", F.lit(rounds).cast("int").alias("rounds"))


def convergence_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round until the ranks stop moving (1e-6, at most 100 rounds): the pool
    used, the total rank and the largest change of any vertex.

    Columns: ``round, delta, total, max_change``; shows how many rounds a
    graph needs before its ranks settle.
    """
    rows: list[tuple[int, float, float, float]] = []
    ranking.page_rank_until_converged(
        follow_rows(spark, tables_dir),
        1e-6,
        100,
        on_round=lambda k, delta, s: rows.append((k, float(delta), float(s["total"]), float(s["change"] or 0.0))),
    )
    return spark.createDataFrame(rows, "round int, delta double, total double, max_change double")


def part_supplier_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks of a part -> supplier graph of line items (load test)."""
    return ranking.page_rank(part_supplier_edge_rows(spark, tables_dir), iterations=ROUNDS)


def top_ranked(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest rounded ranks, ties to the smaller id: ``position, id, rank``."""
    ranks = rounded(follow_ranks(spark, tables_dir))
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rank"), F.asc("id"))).cast("int").alias("position"), "id", "rank"
    )


def rank_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate rank quantiles at 0.5, 0.9, 0.99 and 0.999: ``q, rank``.

    Spark's quantile sketch with accuracy 10000 keeps the position error
    below 1e-4 x N.
    """
    qs = [0.5, 0.9, 0.99, 0.999]
    ranks = follow_ranks(spark, tables_dir)
    values = ranks.agg(F.percentile_approx("rank", qs, 10000).alias("values"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("rank"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.rank").alias("rank"))


def stored_edges(edge_rows: DataFrame) -> DataFrame:
    """The distinct edges, written to the checkpoint folder for several readers."""
    checkpoint_dir(edge_rows.sparkSession)
    return structure.distinct_edges(edge_rows).checkpoint()


def best_within(edge_rows: DataFrame, hops: int) -> DataFrame:
    """Rounded five-round ranks, then the best candidate within ``hops``.

    Ranking and search both start from the distinct edges, stored once.
    """
    return best_of_stored(stored_edges(edge_rows), hops)


def best_of_stored(edges: DataFrame, hops: int) -> DataFrame:
    """``best_within`` for edges that are stored and distinct already."""
    ranks = rounded(ranking.page_rank(edges, iterations=ROUNDS))
    return top_neighbors(edges, ranks, hops=hops)


def best_within_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-ranked account 1 to 2 links away: ``id, rank, top_id, top_rank``."""
    return best_within(follow_rows(spark, tables_dir), 2)


def best_within_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-ranked account 1 to 3 links away: ``id, rank, top_id, top_rank``."""
    return best_within(follow_rows(spark, tables_dir), 3)


def order_graph_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best candidate within two hops on the order -> first part stand-in graph."""
    return best_within(order_edge_rows(spark, tables_dir), SEARCH_HOPS)


def best_by_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best candidate after one and after two hops, side by side."""
    edges = stored_edges(follow_rows(spark, tables_dir))
    ranks = rounded(ranking.page_rank(edges, iterations=ROUNDS))
    seen: dict[int, DataFrame] = {}
    final = top_neighbors(edges, ranks, hops=2, on_hop=lambda k, state: seen.__setitem__(k, state))
    hop1 = flatten_top(seen[1]).select("id", F.col("top_id").alias("hop1_id"), F.col("top_rank").alias("hop1_rank"))
    return final.join(hop1, "id").select(
        "id",
        "rank",
        "hop1_id",
        "hop1_rank",
        F.col("top_id").alias("hop2_id"),
        F.col("top_rank").alias("hop2_rank"),
        (~F.col("hop1_id").eqNullSafe(F.col("top_id"))).alias("changed"),
    )


def audience_of_influencers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts chose each account as their two-hop best."""
    best = best_within_two(spark, tables_dir)
    return (
        best.where(F.col("top_id").isNotNull())
        .groupBy(F.col("top_id").alias("id"))
        .agg(F.max("top_rank").alias("top_rank"), F.count("*").alias("audience"))
    )


def influence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank, rank percentile, degrees and two-hop best per account, as a written table read back."""
    edges = stored_edges(follow_rows(spark, tables_dir))
    best = best_of_stored(edges, SEARCH_HOPS)
    degrees = structure.vertex_degrees(edges).select("id", "in_degree", "out_degree")
    n = best.count()
    units = best.withColumn("_units", F.round(F.col("rank") * 1_000_000).cast("bigint"))
    placed = lower_counts(units, "_units", "lower")
    report = placed.join(degrees, "id").select(
        "id",
        "rank",
        (F.col("lower") / F.lit(float(n))).alias("percentile"),
        "in_degree",
        "out_degree",
        "top_id",
        "top_rank",
    )
    path = work_path(spark, "influence-report")
    report.write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their names). Rounds and hops
# are unrolled as CTEs, following the recurrence round by round; used by the
# tests to check the Spark plans.
def rank_rounds_sql(edges_sql: str, rounds: int, start_sql: str | None = None, missing: str = "1.0") -> str:
    """CTEs ``e, deg, n, r0 .. r<rounds>`` ranking the edges of ``edges_sql``."""
    start = (
        "SELECT id, 1.0::DOUBLE AS rank FROM deg"
        if start_sql is None
        else f"SELECT deg.id, coalesce(s.rank, {missing}::DOUBLE) AS rank FROM deg LEFT JOIN ({start_sql}) s ON s.id = deg.id"
    )
    parts = [
        f"e AS ({edges_sql})",
        "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        "deg AS (SELECT v.id, coalesce(o.d, 0) AS outdeg, i.id IS NOT NULL AS has_in FROM v"
        " LEFT JOIN (SELECT src, count(*) AS d FROM e GROUP BY src) o ON o.src = v.id"
        " LEFT JOIN (SELECT DISTINCT dst AS id FROM e) i ON i.id = v.id)",
        "n AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE outdeg = 0) AS dead FROM deg)",
        f"r0 AS MATERIALIZED ({start})",
    ]
    for k in range(1, rounds + 1):
        prev = f"r{k - 1}"
        parts.append(
            f"p{k} AS (SELECT CASE WHEN (SELECT dead FROM n) > 0 THEN 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(r.rank), 0)"
            f" ELSE 0.0::DOUBLE END AS delta FROM {prev} r JOIN deg d ON d.id = r.id WHERE d.outdeg = 0)"
        )
        parts.append(
            f"c{k} AS (SELECT e.dst AS id, sum(r.rank / d.outdeg) AS s FROM e JOIN {prev} r ON r.id = e.src"
            f" JOIN deg d ON d.id = e.src GROUP BY e.dst)"
        )
        parts.append(
            f"r{k} AS MATERIALIZED (SELECT d.id, (CASE WHEN d.has_in THEN 0.15::DOUBLE + 0.85::DOUBLE * coalesce(c.s, 0)"
            f" ELSE 0.0::DOUBLE END) + p.delta / n.n AS rank FROM deg d LEFT JOIN c{k} c ON c.id = d.id, p{k} p, n)"
        )
    return ",\n".join(parts)


def search_hops_sql(hops: int) -> str:
    """CTEs ``t0 .. t<hops>`` over ``e`` and ranks ``rr`` (id, rank)."""
    parts = [
        "t0 AS MATERIALIZED (SELECT v.id, coalesce(rr.rank, 0.0::DOUBLE) AS rank, NULL::BIGINT AS top_id,"
        " NULL::DOUBLE AS top_rank FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) v LEFT JOIN rr ON rr.id = v.id)"
    ]
    for k in range(1, hops + 1):
        prev = f"t{k - 1}"
        parts.append(
            f"o{k} AS (SELECT id, CASE WHEN top_id IS NULL OR top_rank < rank THEN id ELSE top_id END AS oid,"
            f" CASE WHEN top_id IS NULL OR top_rank < rank THEN rank ELSE top_rank END AS orank FROM {prev})"
        )
        parts.append(
            f"b{k} AS (SELECT id, oid, orank FROM (SELECT e.src AS id, o.oid, o.orank, row_number() OVER"
            f" (PARTITION BY e.src ORDER BY o.orank DESC, o.oid) AS pos FROM (SELECT DISTINCT src, dst FROM e) e"
            f" JOIN o{k} o ON o.id = e.dst) WHERE pos = 1)"
        )
        parts.append(
            f"t{k} AS MATERIALIZED (SELECT t.id, t.rank, b.oid AS top_id, b.orank AS top_rank FROM {prev} t"
            f" LEFT JOIN b{k} b ON b.id = t.id)"
        )
    return ",\n".join(parts)


FOLLOW_EDGES_SQL = "SELECT DISTINCT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL"
ORDER_EDGES_SQL = (
    "SELECT DISTINCT o.o_custkey AS src, l.l_partkey AS dst FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey"
    " WHERE l.l_linenumber = 1 AND o.o_custkey IS NOT NULL AND l.l_partkey IS NOT NULL"
)
PART_SUPPLIER_EDGES_SQL = (
    "SELECT DISTINCT l_partkey AS src, l_suppkey AS dst FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL"
)
SAVED_RANKS_SQL = (
    f"SELECT id, max(rank) AS rank FROM rank_checkpoints WHERE run_id = '{SAVED_RUN}' AND round = {ROUNDS} GROUP BY id"
)

INITIAL_RANKS_SQL = f"WITH {rank_rounds_sql(FOLLOW_EDGES_SQL, 0)} SELECT id, rank FROM r0"

PAGE_RANK_SQL = f"WITH {rank_rounds_sql(FOLLOW_EDGES_SQL, ROUNDS)} SELECT id, rank FROM r{ROUNDS}"

PART_SUPPLIER_PAGE_RANK_SQL = f"WITH {rank_rounds_sql(PART_SUPPLIER_EDGES_SQL, ROUNDS)} SELECT id, rank FROM r{ROUNDS}"

PAGE_RANK_STEP_SQL = (
    f"WITH {rank_rounds_sql(FOLLOW_EDGES_SQL, 1, start_sql=SAVED_RANKS_SQL, missing='0.0')} SELECT id, rank FROM r1"
)

RANK_MASS_BY_ROUND_SQL = f"WITH {rank_rounds_sql(FOLLOW_EDGES_SQL, ROUNDS)} " + " UNION ALL ".join(
    f"SELECT {k}::INTEGER AS round, (SELECT delta FROM p{k}) AS delta, (SELECT sum(rank) FROM r{k}) AS total"
    for k in range(1, ROUNDS + 1)
)

RANK_CONTRIBUTIONS_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL}), r AS ({SAVED_RANKS_SQL}),
d AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src)
SELECT e.src, e.dst, r.rank / d.outdeg AS contribution FROM e JOIN r ON r.id = e.src JOIN d ON d.src = e.src
"""

DAMPED_SCORES_SQL = f"""
SELECT dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(contribution) AS score FROM ({RANK_CONTRIBUTIONS_SQL}) GROUP BY dst
"""

DANGLING_MASS_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL}), r AS ({SAVED_RANKS_SQL}),
dead AS (SELECT DISTINCT dst AS id FROM e EXCEPT SELECT src FROM e)
SELECT CASE WHEN count(*) > 0 THEN 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(r.rank), 0) ELSE 0.0::DOUBLE END AS delta
FROM dead LEFT JOIN r ON r.id = dead.id
"""

TOP_RANKED_ACCOUNTS_SQL = f"""
WITH {rank_rounds_sql(FOLLOW_EDGES_SQL, ROUNDS)}
SELECT CAST(row_number() OVER (ORDER BY round(rank, 6) DESC, id) AS INTEGER) AS position, id, round(rank, 6) AS rank
FROM r{ROUNDS} ORDER BY position LIMIT 100
"""


def _best_within_sql(edges_sql: str, hops: int, select: str) -> str:
    return (
        f"WITH {rank_rounds_sql(edges_sql, ROUNDS)},\n"
        f"rr AS (SELECT id, round(rank, 6) AS rank FROM r{ROUNDS}),\n"
        f"{search_hops_sql(hops)}\n{select}"
    )


TOP_NEIGHBOR_2HOP_SQL = _best_within_sql(FOLLOW_EDGES_SQL, 2, "SELECT id, rank, top_id, top_rank FROM t2")

TOP_NEIGHBOR_3HOP_SQL = _best_within_sql(FOLLOW_EDGES_SQL, 3, "SELECT id, rank, top_id, top_rank FROM t3")

ORDER_GRAPH_INFLUENCE_SQL = _best_within_sql(ORDER_EDGES_SQL, 2, "SELECT id, rank, top_id, top_rank FROM t2")

INFLUENCE_BY_HOP_SQL = _best_within_sql(
    FOLLOW_EDGES_SQL,
    2,
    "SELECT t2.id, t2.rank, t1.top_id AS hop1_id, t1.top_rank AS hop1_rank, t2.top_id AS hop2_id,"
    " t2.top_rank AS hop2_rank, t1.top_id IS DISTINCT FROM t2.top_id AS changed FROM t2 JOIN t1 ON t1.id = t2.id",
)

INFLUENCER_AUDIENCE_SQL = _best_within_sql(
    FOLLOW_EDGES_SQL,
    2,
    "SELECT top_id AS id, max(top_rank) AS top_rank, count(*) AS audience FROM t2 WHERE top_id IS NOT NULL GROUP BY top_id",
)

INFLUENCE_REPORT_SQL = _best_within_sql(
    FOLLOW_EDGES_SQL,
    2,
    "SELECT t2.id, t2.rank, (SELECT count(*) FROM t2 x WHERE x.rank < t2.rank)::DOUBLE / (SELECT count(*) FROM t2)"
    " AS percentile, (SELECT count(*) FROM e WHERE e.dst = t2.id) AS in_degree,"
    " (SELECT count(*) FROM e WHERE e.src = t2.id) AS out_degree, t2.top_id, t2.top_rank FROM t2",
)
