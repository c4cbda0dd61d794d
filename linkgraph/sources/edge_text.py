"""Edge lines ``src dst``: the two readers of the batch jobs and upload checks.

The ranking job reads ids as opaque strings and takes the first two tokens
of every line; the search jobs read 64-bit integer ids and skip lines that do
not have exactly two tokens. Both split on runs of ASCII spaces and tabs
after dropping trailing blanks, so a leading blank gives an empty first token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import SIGNED_TOKEN, blank_tokens, integer_or_fail, is_integer_token, strip_trailing_blanks

LINE = "value"


def text_lines(spark: SparkSession, source: DataFrame | str | list[str]) -> DataFrame:
    """Lines as a ``value`` column: a DataFrame passes through, paths are read as text."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.text(source)


def string_edges(lines: DataFrame) -> DataFrame:
    """First two tokens of every line as string ids: ``src, dst``.

    Later tokens are ignored and header lines are edges too; a line with
    fewer than two tokens fails the job.
    """
    tokens = blank_tokens(LINE)
    return lines.select(tokens.alias("t")).select(
        F.when(F.size("t") >= 2, F.get("t", 0))
        .otherwise(F.raise_error(F.lit("edge line has fewer than two tokens")))
        .alias("src"),
        F.get("t", 1).alias("dst"),
    )


def integer_edges(lines: DataFrame) -> DataFrame:
    """Two-token lines as BIGINT edges ``src, dst``, repeats kept.

    Lines with one, three or more tokens are skipped; a two-token line whose
    tokens are not 64-bit decimal integers fails the job. Zero padding and a
    plus sign are ignored, so ``007`` and ``+7`` are 7.
    """
    return (
        lines.select(blank_tokens(LINE).alias("t"))
        .where(F.size("t") == 2)
        .select(
            integer_or_fail(F.get("t", 0), "edge line", SIGNED_TOKEN).alias("src"),
            integer_or_fail(F.get("t", 1), "edge line", SIGNED_TOKEN).alias("dst"),
        )
    )


def read_edges(spark: SparkSession, path: str | list[str], id_type: str = "string") -> DataFrame:
    """Reads edge text files with string (``"string"``) or integer (``"long"``) ids."""
    lines = text_lines(spark, path)
    if id_type == "string":
        return string_edges(lines)
    if id_type == "long":
        return integer_edges(lines)
    raise ValueError("id_type must be 'string' or 'long'")


def edge_line_checks(lines: DataFrame) -> DataFrame:
    """Adds how each reader treats a line and, for uploads, why it is invalid.

    Adds ``src``/``dst`` (BIGINT, null unless valid), ``string_reader``
    ('edge' or 'error'), ``integer_reader`` ('edge', 'skip' or 'error') and
    ``reason`` (null when valid, else 'blank', 'token_count' or 'bad_number').
    Only ASCII spaces and tabs separate tokens and only ASCII digits count. The
    integer reader takes ``+5``; a valid upload has no plus signs.
    """
    tokens = blank_tokens(LINE)
    t = F.col("_t")
    two = F.size(t) == 2
    numbers = is_integer_token(F.get(t, 0)) & is_integer_token(F.get(t, 1))
    readable = is_integer_token(F.get(t, 0), SIGNED_TOKEN) & is_integer_token(F.get(t, 1), SIGNED_TOKEN)
    return (
        lines.withColumn("_t", tokens)
        .withColumn("string_reader", F.when(F.size(t) >= 2, F.lit("edge")).otherwise(F.lit("error")))
        .withColumn(
            "integer_reader",
            F.when(~two, F.lit("skip")).when(readable, F.lit("edge")).otherwise(F.lit("error")),
        )
        .withColumn(
            "reason",
            F.when(strip_trailing_blanks(LINE).rlike(r"^[ \t]*$"), F.lit("blank"))
            .when(~two, F.lit("token_count"))
            .when(~numbers, F.lit("bad_number")),
        )
        .withColumn("src", F.when(F.col("reason").isNull(), F.get(t, 0).try_cast("bigint")))
        .withColumn("dst", F.when(F.col("reason").isNull(), F.get(t, 1).try_cast("bigint")))
        .drop("_t")
    )
