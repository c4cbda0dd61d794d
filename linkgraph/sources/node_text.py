"""Node lines ``id,{json}``: node state handed between search stages.

The JSON object holds ``nid`` (the id), ``pr`` (the rank), ``top`` (the best
candidate ``{"key": id, "value": rank}``, omitted when there is none) and
``adj`` (the in-neighbors). The text before the first comma is the key; the
JSON ``nid`` never changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import integer_or_fail

LINE = "value"
NODE_JSON = "nid bigint, pr double, top struct<key:bigint,value:double>, adj array<bigint>"
TOP = "struct<key:bigint,value:double>"


def parse_node_lines(lines: DataFrame, keep_missing_adj: bool = False) -> DataFrame:
    """Node lines as ``id, nid, rank, top, adj`` (one row per line).

    ``adj`` keeps its line order and repeats; an absent ``adj`` reads as an
    empty list (``adj_missing`` tells which when ``keep_missing_adj``). A line
    without a comma or with invalid JSON fails the job.
    """
    parts = F.split(F.col(LINE), ",", 2)
    body = F.get(parts, 1)
    checked_body = F.when(body.isNotNull(), body).otherwise(
        F.raise_error(F.concat(F.lit("node line without a comma: '"), F.col(LINE), F.lit("'")))
    )
    parsed = lines.select(
        integer_or_fail(F.get(parts, 0), "node line key").alias("id"),
        F.from_json(checked_body, NODE_JSON, {"mode": "FAILFAST"}).alias("j"),
    )
    parsed = parsed.select(
        "id",
        F.when(F.col("j").isNotNull(), F.col("j")).otherwise(F.raise_error(F.lit("node line without a JSON object"))).alias("j"),
    )
    cols = [
        "id",
        F.col("j.nid").alias("nid"),
        F.col("j.pr").alias("rank"),
        F.col("j.top").alias("top"),
        F.coalesce(F.col("j.adj"), F.array().cast("array<bigint>")).alias("adj"),
    ]
    if keep_missing_adj:
        cols.append(F.col("j.adj").isNull().alias("adj_missing"))
    return parsed.select(*cols)


def read_nodes(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reads node text files: ``id, nid, rank, top, adj``."""
    return parse_node_lines(spark.read.text(path))


def node_text(nodes: DataFrame) -> DataFrame:
    """Node rows as ``value`` lines ``id,{json}``.

    Uses the row's ``nid`` when present, else the id; a null ``adj`` is
    written as ``[]`` and a null ``top`` is left out.
    """
    nid = F.col("nid") if "nid" in nodes.columns else F.col("id")
    body = F.to_json(
        F.struct(
            nid.cast("bigint").alias("nid"),
            F.col("rank").cast("double").alias("pr"),
            F.col("top").cast(TOP).alias("top"),
            F.coalesce(F.col("adj"), F.array().cast("array<bigint>")).alias("adj"),
        ),
        {"ignoreNullFields": "true"},
    )
    return nodes.select(F.concat(F.col("id").cast("string"), F.lit(","), body).alias(LINE))


def write_nodes(nodes: DataFrame, path: str) -> None:
    """Writes node lines, ordered by id within each part file."""
    node_text(nodes.sortWithinPartitions("id")).write.text(path)
