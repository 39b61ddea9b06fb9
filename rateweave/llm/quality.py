"""Quality rules for documents and for the hosts they come from.

Every document is measured by rules on its own text.  The share of failing
documents is then taken per host.  Small hosts give noisy shares, so each is
shrunk towards the shares of all hosts with a beta prior fitted to them.
Documents of hosts that mostly fail are rejected as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateweave.llm.common import WHITE_SPACE, let, materialize, words_of

SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 1
MAX_DUPLICATE_LINE_SHARE = 0.5

# A host whose shrunk share of failing documents is above this is rejected.
MAX_HOST_FAILURE_RATE = 0.5


def repeated_words(words: Column, width: int = REPEAT_WORDS) -> Column:
    """Words inside runs of ``width`` words that occur at least twice in a text."""

    def covered(starts: Column) -> Column:
        steps = F.zip_with(
            F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))),
            F.slice(starts, 1, F.greatest(F.size(starts) - 1, F.lit(0))),
            lambda b, a: F.least(b - a, F.lit(width)),
        )
        total = F.aggregate(steps, F.lit(width), lambda n, step: n + step)
        return F.when(F.size(starts) > 0, total).otherwise(0)

    def repeats(runs: Column) -> Column:
        """Starts of the runs that occur again, from (hash, start) in order."""
        same = lambda j, k: F.get(runs, j)["h"] == F.get(runs, k)["h"]
        again = F.filter(
            runs,
            lambda _, j: F.coalesce(same(j, j - 1), F.lit(False)) | F.coalesce(same(j, j + 1), F.lit(False)),
        )
        return F.sort_array(F.transform(again, lambda r: r["at"]))

    def count(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at")))
        found = let(F.sort_array(runs), lambda ordered: let(repeats(ordered), covered))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)

    def hashes(h: Column) -> Column:
        starts = F.when(
            F.size(h) >= width, F.sequence(F.lit(1), F.size(h) - (width - 1))
        ).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, width)))

    word_hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(word_hashes, hashes), count).cast("long")


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    body = F.coalesce(text, F.lit(""))
    return (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(host).alias("host"),
            body.alias("body"),
            words_of(F.col(text)).alias("words"),
        )
        .select(
            "doc_id",
            "host",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.regexp_replace("body", WHITE_SPACE, "")).cast("long").alias("word_chars"),
            F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(
                F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                lambda ls: F.struct(
                    F.size(ls).cast("long").alias("n"),
                    (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("dup"),
                ),
            ).alias("lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
        .select("*", F.col("lines.n").alias("n_lines"), F.col("lines.dup").alias("n_dup_lines"))
        .drop("lines")
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Share of failing documents per host, shrunk by an empirical beta prior.

    The prior's mean is the share over all documents; its weight comes from
    how much more the hosts' shares vary than chance alone would make them.
    """
    hosts = materialize(
        measured.groupBy("host").agg(
            F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
        )
    )
    totals = hosts.agg(
        F.sum("n_failed").alias("failed"), F.sum("n_docs").alias("docs"), F.count("*").alias("hosts")
    ).first()
    if not totals.docs:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = totals.failed / totals.docs
    chance = mean * (1 - mean)
    spread = hosts.agg(
        F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - mean, 2)).alias("seen"),
        F.sum(F.pow("n_docs", 2)).alias("squares"),
    ).first()
    # Weighted variance between hosts, less what binomial chance contributes.
    room = totals.docs - spread.squares / totals.docs
    between = (spread.seen - (totals.hosts - 1) * chance) / room if room > 0 else 0.0
    weight = max(chance / between - 1, 1.0) if between > 0 else float(totals.docs)
    return hosts.withColumn(
        "failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    )


def judge_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    ``base_failed`` marks documents that are too short or repeat themselves.
    ``kept`` is false for them and for all documents of a rejected host.
    Hosts are judged by all rules, those on symbols and repeated lines too.
    Null and empty texts have no words and fail; documents without a host
    are judged together as one host.  Other columns are not read.
    """
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    failed = (
        base
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines"))
    )
    measured = materialize(
        measure(docs, doc_id, text, host).withColumn("base_failed", base).withColumn("failed", failed)
    )
    rates = host_rates(measured).select(F.col("host").alias("rated_host"), "failure_rate")
    kept = ~F.col("base_failed") & (F.col("failure_rate") <= max_host_failure_rate)
    return measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        kept.alias("kept"),
        "failure_rate",
    )
