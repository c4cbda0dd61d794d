"""Column expressions for the line-oriented text formats.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored integer id: an optional minus sign, then ASCII digits. "\z" is the
# very end; "$" would also match before a final line break.
INTEGER_TOKEN = r"^-?[0-9]+\z"
# What the integer edge reader takes: a plus sign is fine as well.
SIGNED_TOKEN = r"^[+-]?[0-9]+\z"
# The word that marks the dangling pool line and unranked values in rank files.
POOL_WORD = "dummy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_blanks(value: Column | str) -> Column:
    """Drops trailing spaces and tabs, the way line readers trim a line end."""
    return F.regexp_replace(_col(value), r"[ \t]+$", "")


def blank_tokens(value: Column | str) -> Column:
    """Splits a line on runs of ASCII spaces and tabs.

    Trailing blanks are removed first; a leading blank still gives an empty
    first token, and an empty line gives one empty token.
    """
    return F.split(strip_trailing_blanks(value), r"[ \t]+")


def is_integer_token(token: Column, pattern: str = INTEGER_TOKEN) -> Column:
    """True when the token is a decimal that fits a signed 64-bit integer."""
    return token.rlike(pattern) & token.try_cast("bigint").isNotNull()


def integer_or_null(token: Column) -> Column:
    """The token as BIGINT, or null when it is not a 64-bit decimal integer."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("bigint"))


def integer_or_fail(token: Column, what: str, pattern: str = INTEGER_TOKEN) -> Column:
    """The token as BIGINT; fails the job on anything else."""
    return F.when(is_integer_token(token, pattern), token.try_cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a 64-bit integer in {what}: '"), F.coalesce(token, F.lit("null")), F.lit("'")))
    )


def double_or_fail(token: Column, what: str) -> Column:
    """The token as DOUBLE; fails the job when it is not a number."""
    parsed = token.try_cast("double")
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"not a number in {what}: '"), F.coalesce(token, F.lit("null")), F.lit("'")))
    )


def jvm_double_text(value: Column | str) -> Column:
    """A double printed as the JVM prints it (0.5, 1.0E-4)."""
    return _col(value).cast("string")


def round_half_away(value: Column | str, digits: int = 6) -> Column:
    """Rounds to ``digits`` decimals, halves away from zero."""
    return F.round(_col(value), digits)
