"""Quality rules: repetition inside a document, and lines that a host repeats.

Menus, notices and licence lines recur over a host's documents. Every
normalised line is counted in the distinct texts of its host, recurring lines
are removed, and documents that lose most of their characters this way are
rejected. Copies of one text count once, so a text is not boilerplate because it
was crawled often.

A line recurs if most texts of its host hold it, or if it is above both a count
and a share of them. One limit is enough for a line that is too long to be an
everyday phrase, so a notice goes from large and small hosts alike, unless the
texts that hold it are about equally long: these are near copies of one text,
and what they share is their content. Two texts alone show no recurring line.

Two base rules reject a document on its own: fewer than 50 words, or more than
half of its words in three-word windows that occur again.

Defined results for unusual rows: null and empty texts have no words and fail;
a null source is a host of its own; repeated rows get equal verdicts; a table
without rows gives no rows.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.storage import stored
from linkgraph.llm.texts import utf8_texts
from linkgraph.sources.tables import table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is removed if more than this many texts of its host hold it, and more than this share of them.
MAX_TEXTS, MAX_SHARE = 20, 0.05
#: A line of this many characters is removed if it is above one of the two limits.
LONG_LINE = 30
#: A line is removed if more than this share of its host's texts hold it, however few they are.
MOST_TEXTS = 0.5
#: Fewer texts than this do not make a line a recurring one.
MIN_TEXTS = 3
#: Texts are near copies if the upper quartile of their sizes is at most this many times the lower one.
COPY_SPREAD = 1.1
#: A document is rejected if removed lines held more than this share of its characters.
MAX_REMOVED = 0.5

SYMBOLS = b"#*$%&|<>"
#: White space and the bytes of a UTF-8 character after its first.
NOT_COUNTED = b"\t\n\x0b\x0c\r " + bytes(range(0x80, 0xC0))
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


# --- one document -----------------------------------------------------------


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window that occurs more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, total = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + width - max(start, covered)
            covered = start + width
    return total


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for a UTF-8 text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text.translate(None, NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def _statistics(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(t) for t in utf8_texts(texts)]
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 5, STATISTICS)


def statistics(text: Column | str) -> Column:
    """A struct of the values of ``STATISTICS``."""
    return F.arrow_udf(_statistics, ", ".join(f"{x} long" for x in STATISTICS))(text)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


# --- lines across documents -------------------------------------------------


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case, numbers or spacing."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), r"\s+", " ")
    return F.xxhash64(F.trim(plain))


def _host() -> Column:
    return F.coalesce("source", F.lit(""))


def recurring_lines(lines: DataFrame) -> DataFrame:
    """``host, line`` of the lines to remove, from ``host, text_hash, text_bytes, line, chars``."""
    hosts = lines.groupBy("host").agg(F.count_distinct("text_hash").alias("host_texts"))
    many, share = F.col("texts") > MAX_TEXTS, F.col("texts") / F.col("host_texts")
    certain = (share > MOST_TEXTS) | (many & (share > MAX_SHARE))
    likely = (F.col("chars") >= LONG_LINE) & (many | (share > MAX_SHARE))
    found = stored(
        lines.groupBy("host", "line")
        .agg(F.count_distinct("text_hash").alias("texts"), F.min("chars").alias("chars"))
        .where(F.col("texts") >= MIN_TEXTS)
        .join(hosts, "host")
        .where(certain | likely)
        .select("host", "line", certain.alias("certain")),
        "repeated-host-lines",
    )
    varied = (
        lines.join(found.where("not certain"), ["host", "line"])
        .select("host", "line", "text_hash", "text_bytes")
        .distinct()
        .groupBy("host", "line")
        .agg(F.percentile("text_bytes", [0.25, 0.75]).alias("sizes"))
        .where(F.col("sizes")[1] > COPY_SPREAD * F.col("sizes")[0])
    )
    return stored(found.where("certain").select("host", "line").unionByName(varied.select("host", "line")), "recurring-host-lines")


def repeated_line_losses(documents: DataFrame) -> DataFrame:
    """``host, text_hash, removed_share, removed`` of each text with a removed line.

    ``removed`` lists the hashes of the lines that go.
    """
    text = [_host().alias("host"), F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("text_bytes")]
    lines = stored(
        documents.select(*text, F.explode(F.split("text", "\n")).alias("line"))
        .where(F.trim(F.col("line")) != "")
        .select("host", "text_hash", "text_bytes", _line_hash(F.col("line")).alias("line"), F.char_length("line").alias("chars")),
        "host-lines",
    )
    common = recurring_lines(lines).withColumn("common", F.lit(True))
    return (
        lines.join(common, ["host", "line"], "left")
        .groupBy("host", "text_hash")
        .agg(
            (F.sum(F.when(F.col("common"), F.col("chars")).otherwise(0)) / F.sum("chars")).alias("removed_share"),
            F.collect_set(F.when(F.col("common"), F.col("line"))).alias("removed"),
        )
        .where("removed_share > 0")
    )


def with_verdict(rows: DataFrame, losses: DataFrame) -> DataFrame:
    """Adds ``kept`` and ``removed`` to rows that have ``host``, ``text_hash`` and the statistics."""
    verdict = ~base_failed() & (F.coalesce("removed_share", F.lit(0.0)) <= MAX_REMOVED)
    return rows.join(losses, ["host", "text_hash"], "left").withColumn("kept", verdict)


def filter_documents(documents: DataFrame) -> DataFrame:
    """The kept documents, without their removed lines; ``n_chars`` follows the text."""
    rows = documents.select(
        _host().alias("host"), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document"), statistics("text").alias("s")
    ).select("host", "text_hash", "document", "s.*")
    left = F.filter(F.split("document.text", "\n"), lambda line: ~F.array_contains("removed", _line_hash(line)))
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(F.array_join(left, "\n"))
    kept = with_verdict(rows, repeated_line_losses(documents)).where("kept").select("document", text.alias("left"))
    new = {"text": F.col("left"), "n_chars": F.char_length("left").cast("long")}
    return kept.select(*[new.get(c, F.col("document")[c]).alias(c) for c in documents.columns])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its statistics, whether a base rule failed it, and whether it is kept."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    rows = documents.select(
        "doc_id", _host().alias("host"), F.xxhash64("text").alias("text_hash"), statistics("text").alias("s")
    ).select("doc_id", "host", "text_hash", "s.*")
    return with_verdict(rows, repeated_line_losses(documents)).select("doc_id", *STATISTICS, base_failed().alias("base_failed"), "kept")
