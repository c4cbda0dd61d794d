"""From raw documents to token ids, in stages that are written one after another.

Quality rules reject poor documents and remove a host's recurring lines; lines
that repeat across documents stay once; one document of each near-duplicate group
stays; documents with benchmark questions go; the rest is encoded.

Near copies share most lines, so all but the first lose these before the copies
are compared. What is left of them is too short to be a document and goes then.

Defined results for unusual rows: null, empty and blank texts are rejected by the
quality rules; of equal rows one stays; documents without an id are kept like
others; a table without rows gives no rows; other columns are passed through
up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import decontamination, line_dedup, quality_rules, sentencepieces, simhash
from linkgraph.llm.storage import stored
from linkgraph.sources.tables import table


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' recurring lines."""
    return quality_rules.filter_documents(docs)


def line_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds; those left with too few words go."""
    lines = line_dedup.drop_repeated_lines(docs)
    words = F.size(F.filter(F.split("kept", r"[ \t-\r]+"), lambda word: word != ""))
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    columns = [new.get(c, F.col("document")[c]).alias(c) for c in docs.columns]
    return lines.where((F.col("n_dropped") == 0) | (words >= quality_rules.MIN_WORDS)).select(columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    return decontamination.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def token_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepieces.encoded_documents(docs)


STAGES = [
    ("quality_rules", quality_stage),
    ("line_dedup", line_stage),
    ("simhash_near_dedup", near_duplicate_stage),
    ("benchmark_decontamination", benchmark_stage),
    ("sentencepiece", token_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each reads what the one before has written."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
