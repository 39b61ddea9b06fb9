"""Each corpus operator applied to a folder of tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as parquet.
Where an operator returns texts or spans, these queries report digests of
them, so results can be compared and stored cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    mixing,
    passages,
    pii,
    quality,
    secret_scan,
    simhash,
    url_filter,
)
from rateweave.sources.reviews import read_table

# Hosts and paths that are always blocked or allowed; the longest fit wins.
URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash of four-word shingles."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to fetch or keep each page, by rules and learned path templates."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shuffled corpus in which small sources weigh more than their size."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what remains."""
    cut = passages.remove_repeats(read_table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts, places and a digest of the certain kinds."""
    found = pii.find_personal_data(read_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)

    certain = F.filter("spans", lambda s: s["kind"].isin(pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in pii.BASE_KINDS],
        F.sha2(pii.written(certain), 256).alias("base_sha256"),
        pii.written(F.col("spans")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without lines that resemble an earlier line."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document and whether it and its host pass."""
    return quality.judge_documents(read_table(spark, base_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a network trained on the other labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    network = language.fit(docs.where(~held_out()))
    predicted = language.identify_languages(docs, network)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices found in every document."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that leak into each document, and how many of its words."""
    found = decontamination.find_leaks(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = decontamination.words_in_spans(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts, places and a digest of the certain kinds."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)

    certain = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id",
        *[count(kind) for kind in secret_scan.BASE_KINDS],
        F.sha2(pii.written(certain), 256).alias("base_sha256"),
        pii.written(F.col("spans")).alias("spans"),
    )
