"""The file-to-file batch programs.

* ``rank_job``: edge text (string ids) -> five ranking rounds -> rank lines,
  including the ``(dummy,delta)`` pool line.
* ``neighborhood_job``: edge text (integer ids) and rank lines -> node-line
  stage folders ``adj`` (in-neighbors), ``join`` (ranks attached) and
  ``search1`` .. ``searchN`` (one arg-max hop each).
* ``influence_job``: both chained; the rank folder written by the first is
  the input of the second.

Every stage reads the previous stage's folder, so a stopped run restarts from
the last completely written stage (see ``linkgraph.sources.stages``). With
other input, the same output folder gets new stages. Edge and line inputs are
either paths of text files or DataFrames with a ``value`` column holding the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import round_half_away
from linkgraph.operators.neighborhood import attach_ranks, flatten_top, top_neighbor_step
from linkgraph.operators.ranking import page_rank
from linkgraph.operators.structure import in_adjacency
from linkgraph.sources.edge_text import integer_edges, string_edges, text_lines
from linkgraph.sources.node_text import node_text, parse_node_lines
from linkgraph.sources.rank_text import parse_rank_lines, rank_fields, rank_text
from linkgraph.sources.stages import StageFolders, input_identity

RANK_ROUNDS = 5
SEARCH_HOPS = 2


def rank_lines_of(spark: SparkSession, edges_source, iterations: int = RANK_ROUNDS) -> DataFrame:
    """Ranks string-id edge lines and renders rank lines with the pool line."""
    pool = {"delta": 0.0}

    def keep_pool(_k: int, delta: float, _state: DataFrame) -> None:
        pool["delta"] = delta

    ranks = page_rank(string_edges(text_lines(spark, edges_source)), iterations=iterations, on_round=keep_pool)
    return rank_text(ranks, pool=pool["delta"])


def _round_stage(round_no: int) -> str:
    return f"round={round_no:04d}"


def rank_job(
    spark: SparkSession,
    edges_source,
    out_root: str,
    iterations: int = RANK_ROUNDS,
    stop_after_round: int | None = None,
) -> str | None:
    """Writes the rank folder ``<out_root>/ranks``; returns its completed path.

    Every round's ranks are saved as a completed stage ``rounds/round=<k>``
    (with the pool used in that round), so a stopped run resumes from its
    last complete round instead of round 0; a completed rank folder is reused
    as it is. Both hold only for the same edge lines. ``stop_after_round`` ends the run after that round, as an
    operator stopping it would, and then returns None.
    """
    stages = StageFolders(spark, out_root)
    source = f"input={input_identity(spark, edges_source)}"
    settings = f"rounds={iterations} {source}"
    done = stages.completed("ranks", settings)
    if done is not None:
        return done
    saved = StageFolders(spark, f"{out_root.rstrip('/')}/rounds")
    rounds = saved.completed_stages("round=", source)
    start = max((int(name.split("=", 1)[1]) for name in rounds), default=0)
    start = min(start, iterations)
    last = spark.read.parquet(rounds[_round_stage(start)]) if start else None
    pool = {"delta": last.select("delta").first()["delta"] if last is not None and last.head(1) else 0.0}
    target = iterations if stop_after_round is None else min(stop_after_round, iterations)

    def save(k: int, delta: float, state: DataFrame) -> None:
        saved.write_parquet(_round_stage(start + k), state.select("id", "rank", F.lit(delta).alias("delta")), source)
        pool["delta"] = delta

    edges = string_edges(text_lines(spark, edges_source))
    initial = last.select("id", "rank") if last is not None else None
    ranks = page_rank(edges, iterations=max(target - start, 0), initial=initial, on_round=save)
    if target < iterations:
        return None
    return stages.run("ranks", lambda: rank_text(ranks, pool=pool["delta"]), settings=settings)


def read_rank_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rank lines as text ids, the pool line included: ``id STRING, rank DOUBLE``."""
    return rank_fields(spark.read.text(path)).select(F.col("a").alias("id"), F.col("b").cast("double").alias("rank"))


def adjacency_lines(spark: SparkSession, edges_source) -> DataFrame:
    """Node lines listing every vertex's in-neighbors (rank 0.0, no top)."""
    return node_text(in_adjacency(integer_edges(text_lines(spark, edges_source))).sortWithinPartitions("id"))


def join_lines(
    spark: SparkSession,
    nodes_source,
    ranks_source,
    round_digits: int | None = None,
    non_integer_ids: str = "fail",
) -> DataFrame:
    """Node lines with ranks attached: largest rank per id, 0.0 when missing."""
    nodes = parse_node_lines(text_lines(spark, nodes_source))
    ranks = parse_rank_lines(text_lines(spark, ranks_source), non_integer_ids)
    if round_digits is not None:
        ranks = ranks.select("id", round_half_away("rank", round_digits).alias("rank"))
    return node_text(attach_ranks(nodes, ranks).sortWithinPartitions("id"))


def search_lines(spark: SparkSession, nodes_source) -> DataFrame:
    """Node lines after one search hop."""
    return node_text(top_neighbor_step(parse_node_lines(text_lines(spark, nodes_source))).sortWithinPartitions("id"))


def neighborhood_job(
    spark: SparkSession,
    edges_source,
    ranks_source,
    out_root: str,
    hops: int = SEARCH_HOPS,
    round_digits: int | None = None,
    non_integer_ids: str = "fail",
    stop_after: str | None = None,
) -> str:
    """Runs (or resumes) the search program; returns the last stage folder.

    Stages already complete under ``out_root`` are reused if they were made from
    the same edges and ranks and with the same settings. ``stop_after``
    ends the run after the named stage, as an operator stopping it would.
    Any failing stage raises, so the program never reports partial success.
    """
    stages = StageFolders(spark, out_root)
    edges = f"edges={input_identity(spark, edges_source)}"
    path = stages.run("adj", lambda: adjacency_lines(spark, edges_source), settings=edges)
    if stop_after == "adj":
        return path
    adj_path = path
    settings = f"{edges} ranks={input_identity(spark, ranks_source)} digits={round_digits} other_ids={non_integer_ids}"
    path = stages.run(
        "join", lambda: join_lines(spark, adj_path, ranks_source, round_digits, non_integer_ids), settings=settings
    )
    if stop_after == "join":
        return path
    for k in range(1, hops + 1):
        previous = path
        path = stages.run(f"search{k}", lambda previous=previous: search_lines(spark, previous), settings=settings)
        if stop_after == f"search{k}":
            return path
    return path


def influence_job(
    spark: SparkSession, edges_source, out_root: str, iterations: int = RANK_ROUNDS, hops: int = SEARCH_HOPS
) -> str:
    """Ranks the edge files, then searches with the written rank lines.

    Ranks are rounded to 6 decimals when attached, and rank lines whose id is
    not an integer (header tokens read as string ids) are dropped, since no
    integer node can carry them.
    """
    ranks_path = rank_job(spark, edges_source, out_root, iterations)
    return neighborhood_job(
        spark, edges_source, ranks_path, out_root, hops=hops, round_digits=6, non_integer_ids="drop"
    )


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """A node-line stage folder as flat rows ``id, nid, rank, top_id, top_rank, adj``."""
    return flatten_top(parse_node_lines(spark.read.text(path)))
