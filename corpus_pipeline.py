"""From raw documents to a training corpus, in five stages.

Each stage takes the documents that the one before kept, and its result is
written before the next one reads it.  All stages return the columns of
``documents``.  Null texts, empty tables, repeated rows and further columns
are handled as the operators in ``rateweave.llm`` state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm import decontamination, language, line_dedup, mixing, simhash
from rateweave.llm.common import write_and_read
from rateweave.sources.reviews import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised, such as those without letters.

    If no document has a ``lang``, only those without letters go.
    """
    return language.keep_identified(docs, language.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that resemble an earlier line, and drop documents that lose all words."""
    # Columns that are named like those the operator adds wait under another name.
    waiting = {c: f"__{c}" for c in ("n_lines", "n_removed") if c in docs.columns}
    cut = line_dedup.remove_repeated_lines(docs.withColumnsRenamed(waiting))
    left = cut.where((F.col("n_removed") == 0) | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*[F.col(waiting.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to give small sources more weight, and shuffle them."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name)
    return docs
