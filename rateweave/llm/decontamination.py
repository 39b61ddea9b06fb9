"""Finding benchmark passages in a corpus by winnowed fingerprints.

A benchmark item leaks into a document where ten consecutive words agree.
Both sides are cut into five-word grams; of every ten consecutive words the
gram with the smallest hash becomes a fingerprint.  Equal passages choose
equal fingerprints, so every shared passage of ten words or more meets in a
join on them.  Each meeting is extended word by word to both sides, which
confirms the passage and finds its extent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateweave.llm.common import (
    ascii_lower,
    bit_table,
    document_key,
    has_bit,
    let,
    materialize,
    split_by_key,
)

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Longs in the bit table that tells documents which grams are worth keeping.
# Its size is fixed; with very many benchmark items it only lets more grams
# through to the join.
TABLE_LONGS = 1 << 14


def normalized_words(text: Column) -> Column:
    """Lower-case (A-Z) words: runs of digits, letters and non-ASCII characters."""
    lower = ascii_lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _positions(n: Column, length: int) -> Column:
    """1-based starts of the runs of ``length`` among ``n`` elements."""
    return F.when(n >= length, F.sequence(F.lit(1), n - (length - 1))).otherwise(
        F.array().cast("array<int>")
    )


def _grams(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            _positions(F.size(h), length), lambda i: F.xxhash64(F.slice(h, i, length))
        ),
    )


def _is_smallest(grams: Column, at: Column, span: int) -> Column:
    """Whether a gram is the smallest of some ``span`` neighboring grams."""
    first = F.greatest(at - (span - 1), F.lit(1))
    last = F.least(at, F.size(grams) - (span - 1))
    return (last >= first) & F.exists(
        F.sequence(first, F.greatest(first, last)),
        lambda j: F.array_min(F.slice(grams, j, span)) == F.element_at(grams, at),
    )


def _context(words: Column, at: Column, length: int, reach: int) -> Column:
    """The gram at ``at`` with up to ``reach`` words to each side, nearest first."""
    start = F.greatest(at - reach, F.lit(1))
    return F.struct(
        (at - 1).alias("at"),
        F.slice(words, at, length).alias("gram"),
        F.reverse(F.slice(words, start, at - start)).alias("before"),
        F.slice(words, at + length, reach).alias("after"),
    )


def _fingerprints(words: Column, length: int, span: int, reach: int, table: Column | None) -> Column:
    """Fingerprints of one gram length, with context to verify them.

    ``table`` limits them to hashes whose bit is set.
    """

    def chosen(grams: Column, at: Column) -> Column:
        smallest = _is_smallest(grams, at, span) if span > 1 else F.lit(True)
        return smallest if table is None else has_bit(table, TABLE_LONGS, F.element_at(grams, at)) & smallest

    return let(
        _grams(words, length),
        lambda grams: F.transform(
            F.filter(_positions(F.size(grams), 1), lambda at: chosen(grams, at)),
            lambda at: F.struct(
                F.element_at(grams, at).alias("hash"), _context(words, at, length, reach).alias("c")
            ),
        ),
    )


def _agreeing(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Benchmark passages of at least ``window`` words in every document.

    A benchmark item with fewer words leaks where all of them occur in a row.
    Returns one row per document: key (id and text hash), doc_id, n_words,
    spans (word ranges ``lo``, ``hi`` that agree with some item, end
    exclusive, overlapping ones not merged) and items (the ids found, null
    ids left out).  Null and empty texts have no words; documents without a
    leak have empty arrays.  Rows that agree in id and text get equal
    results.  Other columns are not read.
    """
    length = (window + 1) // 2
    span, reach = window - length + 1, window - length
    items = materialize(
        benchmark.select(F.col(item_id).alias("item"), normalized_words(F.col(text)).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("n", F.size("words"))
    )
    short = sorted(r.n for r in items.where(F.col("n") < window).select("n").distinct().collect())
    kinds = [(F.col("n") >= window, length, span, reach, window)]
    kinds += [(F.col("n") == n, n, 1, 0, n) for n in short]

    def item_prints(kind: tuple) -> DataFrame:
        which, size, within, around, needed = kind
        found = _fingerprints(F.col("words"), size, within, around, None)
        return items.where(which).select(
            "item", F.lit(needed).alias("needed"), F.explode(found).alias("f")
        )

    prints = item_prints(kinds[0])
    for kind in kinds[1:]:
        prints = prints.unionByName(item_prints(kind))
    prints = materialize(prints.select("item", "needed", "f.hash", F.col("f.c").alias("theirs")))

    scanned = materialize(
        docs.select(
            document_key(doc_id, text).alias("key"), normalized_words(F.col(text)).alias("words")
        )
        .withColumn("table", bit_table(prints, TABLE_LONGS).scalar())
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.concat(
                *[_fingerprints(F.col("words"), k[1], k[2], k[3], F.col("table")) for k in kinds]
            ).alias("prints"),
        )
    )
    before = _agreeing(F.col("c.before"), F.col("theirs.before"))
    after = _agreeing(F.col("c.after"), F.col("theirs.after"))
    end = F.col("c.at") + F.size("c.gram")
    leaks = (
        scanned.select("key", F.explode("prints").alias("f"))
        .select("key", "f.hash", "f.c")
        .join(prints, "hash")
        .where(F.col("c.gram") == F.col("theirs.gram"))
        .select("key", "item", "needed", (F.col("c.at") - before).alias("lo"), (end + after).alias("hi"))
        .where("hi - lo >= needed")
        .groupBy("key")
        .agg(F.collect_set(F.struct("lo", "hi")).alias("spans"), F.collect_set("item").alias("items"))
    )
    return scanned.select("key", "n_words").join(leaks, "key", "left").select(
        "key",
        F.col("key.id").alias("doc_id"),
        "n_words",
        F.coalesce("spans", F.array().cast(leaks.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", F.array().cast(leaks.schema["items"].dataType)).alias("items"),
    )


def words_in_spans(spans: Column) -> Column:
    """How many words overlapping ranges (lo, hi) cover together."""
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["lo"], s["hi"] - 1)))
    return F.size(F.array_distinct(covered)).cast("long")


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = 10,
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = find_leaks(docs, benchmark, doc_id, item_id, text, window)
    key = "__document_key"
    leaking = materialize(found.where(F.size("spans") > 0).select(F.col("key").alias(key)).distinct())
    maybe, clean = split_by_key(docs.withColumn(key, document_key(doc_id, text)), leaking, key)
    return clean.unionByName(maybe.join(leaking, key, "left_anti")).drop(key)
