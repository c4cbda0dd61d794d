"""Rank lines ``(id,rank)`` with one ``(dummy,delta)`` line for the dangling pool.

Ranks are printed as the JVM prints doubles (``0.5``, ``1.0E-4``) and read
back as the nearest double, so a write and read round trip is bit-exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import POOL_WORD, double_or_fail, integer_or_fail, is_integer_token, jvm_double_text

LINE = "value"
# String ids may hold commas and parentheses, so the last comma divides.
RANK_LINE = r"(?s)^\((.*),([^,()]*)\)\z"


def rank_fields(lines: DataFrame) -> DataFrame:
    """Splits ``(A,B)`` lines into text fields ``a, b``; fails on any other line.

    One space before ``B`` is allowed and dropped.
    """
    ok = F.col(LINE).rlike(RANK_LINE)
    a = F.when(ok, F.regexp_extract(LINE, RANK_LINE, 1)).otherwise(
        F.raise_error(F.concat(F.lit("not a rank line: '"), F.col(LINE), F.lit("'")))
    )
    b = F.regexp_replace(F.regexp_extract(LINE, RANK_LINE, 2), r"^ ", "")
    return lines.select(a.alias("a"), b.alias("b"))


def parse_rank_lines(lines: DataFrame, non_integer_ids: str = "fail") -> DataFrame:
    """Rank lines as ``id BIGINT, rank DOUBLE``, repeats kept.

    Lines whose id or rank is the word ``dummy`` are skipped (the pool line
    and unranked ids). Ids may be zero-padded. With ``non_integer_ids="drop"``
    lines whose id is not an integer are skipped instead of failing, for
    rank files written with string ids that no integer node can match.
    """
    fields = rank_fields(lines).where((F.col("a") != POOL_WORD) & (F.col("b") != POOL_WORD))
    if non_integer_ids == "drop":
        fields = fields.where(is_integer_token(F.col("a")))
    elif non_integer_ids != "fail":
        raise ValueError("non_integer_ids must be 'fail' or 'drop'")
    return fields.select(
        integer_or_fail(F.col("a"), "rank line").alias("id"), double_or_fail(F.col("b"), "rank line").alias("rank")
    )


def read_ranks(spark: SparkSession, path: str | list[str], non_integer_ids: str = "fail") -> DataFrame:
    """Reads rank text files: ``id, rank`` (repeats kept)."""
    return parse_rank_lines(spark.read.text(path), non_integer_ids)


def largest_rank(ranks: DataFrame) -> DataFrame:
    """One row per id with its largest rank, for ids printed more than once."""
    return ranks.groupBy("id").agg(F.max("rank").alias("rank"))


def pool_value(lines: DataFrame) -> DataFrame:
    """The value of the ``(dummy,delta)`` line as one row ``delta`` (none if absent)."""
    return (
        rank_fields(lines)
        .where(F.col("a") == POOL_WORD)
        .select(double_or_fail(F.col("b"), "pool line").alias("delta"))
    )


def rank_text(ranks: DataFrame, pool: DataFrame | float | None = None) -> DataFrame:
    """Rank rows as ``value`` lines, plus the pool line when ``pool`` is given.

    ``pool`` is a number or a one-row DataFrame with a ``delta`` column.
    """
    lines = ranks.select(
        F.concat(F.lit("("), F.col("id").cast("string"), F.lit(","), jvm_double_text("rank"), F.lit(")")).alias(LINE)
    )
    if pool is None:
        return lines
    if not isinstance(pool, DataFrame):
        pool = ranks.sparkSession.createDataFrame([(float(pool),)], "delta double")
    pool_line = pool.select(
        F.concat(F.lit(f"({POOL_WORD},"), jvm_double_text("delta"), F.lit(")")).alias(LINE)
    )
    return lines.unionByName(pool_line)


def write_ranks(ranks: DataFrame, path: str, pool: DataFrame | float | None = None) -> None:
    """Writes ``(id,rank)`` lines, unordered, plus the ``(dummy,delta)`` line."""
    rank_text(ranks, pool).write.text(path)
