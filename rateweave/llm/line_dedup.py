"""Removing lines that occur before in the corpus, alike or nearly so.

Two lines are alike when the Jaccard similarity of their word sets reaches a
threshold.  All such pairs are found, without comparing all lines.  Words are
put in one order, rare ones first.  Similar sets must then share a word among
their first few, so lines only meet on those; the sizes of the sets and the
places of the shared word rule out most meetings, and the full sets decide
the rest.

Lines of which there are many near copies would all meet each other.  So each
line is first compared with the earliest line that shares two of its rare words
that follow each other in this order.  Only lines that this does not settle are
looked up among all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateweave.llm.common import (
    KEY_TABLE_LONGS,
    WHITE_SPACE,
    bit_of,
    bit_table,
    document_key,
    has_bit,
    let,
    split_by_key,
    write_and_read,
)

# Words are counted in so many groups by their hash, to order them by rarity.
# Groups only order words, they never join different ones.
GROUP_BITS = 20

# A set's sketch has a bit for each word, in so many longs.  It tells lines that
# share a long passage from similar ones before they meet.
SKETCH = ["bits0", "bits1"]

# A line is compared with the earliest line of each of so many of its word pairs.
# More settle more lines, but every one is shuffled.
WORD_PAIRS = 3


def _group(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - GROUP_BITS).cast("int")


def rarity_ranks(docs: DataFrame, text: str) -> DataFrame:
    """One row with ``ranks``: what turns each group's hashes into ranked numbers.

    Word hashes start with their group.  Combined bit by bit with the group's
    entry, they start with its rank by frequency instead, as a signed number.
    """
    words = docs.select(F.explode(F.split(text, WHITE_SPACE)).alias("word"))
    counts = words.groupBy(_group(F.xxhash64("word")).alias("group")).agg(F.count("*").alias("n"))
    groups = docs.sparkSession.range(1 << GROUP_BITS).select(F.col("id").cast("int").alias("group"))
    row = F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("group"))
    ordered = groups.join(counts, "group", "left").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    ranked = ordered.select(F.posexplode("rows").alias("rank", "row"))
    signed = F.col("rank").cast("long") - (1 << (GROUP_BITS - 1))
    change = F.shiftleft(signed.bitwiseXOR(F.col("row.group").cast("long")), 64 - GROUP_BITS)
    by_group = F.sort_array(F.collect_list(F.struct("row.group", change.alias("change"))))
    return ranked.agg(F.transform(by_group, lambda r: r["change"]).alias("ranks"))


def word_set(line: Column, ranks: Column) -> Column:
    """A line's different words as numbers, the rarest first."""
    words = F.array_remove(F.split(line, WHITE_SPACE), "")
    numbers = F.transform(
        F.transform(words, lambda w: F.xxhash64(w)), lambda h: h.bitwiseXOR(F.get(ranks, _group(h)))
    )
    return F.sort_array(F.array_distinct(numbers))


def sketch(words: Column) -> Column:
    """A bit for each word of a set, by the last bits of its number."""

    def bits(part: int) -> Column:
        own = F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(len(SKETCH) - 1)) == part)
        return F.aggregate(own, F.lit(0).cast("long"), lambda all_bits, w: all_bits.bitwiseOR(bit_of(w)))

    return F.struct(*[bits(i).alias(name) for i, name in enumerate(SKETCH)])


def _missing(a: Column, b: Column) -> Column:
    """At least so many words of set ``a`` are not in ``b``, by their sketches."""
    return sum(F.bit_count(a[part].bitwiseAND(F.bitwise_not(b[part]))) for part in SKETCH)


def _needed(a: Column, b: Column, similarity: float) -> Column:
    """Common words that sets of the given sizes need to be similar."""
    return F.ceil((a + b) * (similarity / (1 + similarity)) - 1e-9)


def _prefix(size: Column, similarity: float) -> Column:
    """How many of its first words a set must be looked up by."""
    return size - F.ceil(size * similarity - 1e-9).cast("int") + 1


def _pack(size: Column, place: Column, end: Column) -> Column:
    """Three small numbers in one long, which halves the rows to shuffle.

    A line can have 8 million different words.
    """
    return F.shiftleft(size.cast("long"), 40) + F.shiftleft(place.cast("long"), GROUP_BITS) + end


def _unpack(about: Column) -> list[Column]:
    place = F.shiftright(about, GROUP_BITS).bitwiseAND(F.lit((1 << (40 - GROUP_BITS)) - 1))
    return [
        F.shiftright(about, 40).cast("int").alias("size"),
        place.cast("int").alias("place"),
        about.bitwiseAND(F.lit((1 << GROUP_BITS) - 1)).cast("int").alias("end"),
    ]


def _sketches_fit(a: Column, b: Column, size_a: Column, size_b: Column, similarity: float) -> Column:
    """Whether two sets may be similar, by their sizes and sketches."""
    needed = _needed(size_a, size_b, similarity)
    return (
        (F.least(size_a, size_b) >= similarity * F.greatest(size_a, size_b) - 1e-9)
        & (_missing(a, b) <= size_a - needed)
        & (_missing(b, a) <= size_b - needed)
    )


def _word_pairs(prefix: Column) -> Column:
    """Some pairs of neighbors in a prefix, as hashes; its only word if it has one.

    The smallest hashes are taken, so that near copies mostly take the same pairs,
    whichever of their words differ.  One word alone would often be met first in
    a line that has nothing else in common.
    """
    n = F.size(prefix) - 1
    pairs = F.zip_with(F.slice(prefix, F.lit(1), n), F.slice(prefix, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    return F.when(n == 0, prefix).otherwise(F.slice(F.sort_array(pairs), 1, WORD_PAIRS))


def pairs_with_earliest(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) in which b is the earliest set with one of the word pairs of a."""
    word = F.explode(_word_pairs(F.col("prefix"))).alias("word")
    # Most word pairs are in one set only; their rows would meet nothing.
    common = sets.select(word).groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    table = bit_table(common.select(F.col("word").alias("hash")), KEY_TABLE_LONGS)
    leading = sets.select("first", "set", "size", "sketch", word).where(
        has_bit(table.scalar(), KEY_TABLE_LONGS, F.col("word"))
    )
    earliest = (
        leading.groupBy("word")
        .agg(
            F.min(F.struct("first", "set", "size", "sketch")).alias("b"),
            (F.min("set") < F.max("set")).alias("shared"),
        )
        .where("shared")
        .select("word", "b.*")
    )
    a, b = leading.select("word", "set", "size", "sketch").alias("a"), earliest.alias("b")
    fit = _sketches_fit(F.col("a.sketch"), F.col("b.sketch"), F.col("a.size"), F.col("b.size"), similarity)
    return (
        a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.set") != F.col("b.set")) & fit)
        .select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))
        .distinct()
    )


def _looked_up(sets: DataFrame) -> DataFrame:
    """One row for each set and word of its prefix."""
    end = F.shiftright(F.element_at("prefix", -1), 64 - GROUP_BITS) + (1 << (GROUP_BITS - 1))
    about = _pack(F.col("size"), F.col("place"), F.col("end"))
    rows = sets.select(
        "set", F.col("first.key.id").alias("id"), "size", "sketch", end.alias("end"),
        F.posexplode("prefix").alias("place", "word"),
    )
    packed = rows.select("word", "set", "id", "sketch.*", about.alias("about")).repartition("word")
    return packed.select("word", "set", "id", F.struct(*SKETCH).alias("sketch"), *_unpack(F.col("about")))


def similar_sets(sets: DataFrame, settled: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different word sets that may be similar, each once.

    Both tables have set (a hash), its first place, size, sketch and prefix (its
    first words).  ``settled`` sets are known to go, so they only matter where
    they come before another.  Passing the filters is necessary, not sufficient.
    """
    size_a, size_b = F.col("a.size"), F.col("b.size")
    place_a, place_b = F.col("a.place"), F.col("b.place")
    needed = _needed(size_a, size_b, similarity)
    # This common word and all that can follow it.
    reach = F.least(size_a - place_a, size_b - place_b)
    # All common words up to where the first prefix ends meet here; the
    # others lie behind that prefix.
    behind_a, behind_b = size_a - _prefix(size_a, similarity), size_b - _prefix(size_b, similarity)
    behind = (
        F.when(F.col("a.end") < F.col("b.end"), behind_a)
        .when(F.col("a.end") > F.col("b.end"), behind_b)
        .otherwise(F.greatest(behind_a, behind_b))
    )
    fit = _sketches_fit(F.col("a.sketch"), F.col("b.sketch"), size_a, size_b, similarity)

    def meetings(a: DataFrame, b: DataFrame, each_once: Column) -> DataFrame:
        return (
            a.alias("a")
            .join(b.alias("b"), F.col("a.word") == F.col("b.word"))
            .where(each_once & (F.least(place_a, place_b) + reach >= needed) & fit)
            .select(
                F.col("a.set").alias("a"),
                F.col("b.set").alias("b"),
                needed.alias("needed"),
                (needed - behind).alias("meetings"),
                reach.alias("reach"),
            )
        )

    met = _looked_up(sets)
    not_later = ~F.coalesce(F.col("b.id") > F.col("a.id"), F.lit(False))
    # With its id in both joins, every use of these rows reads the same shuffle.
    before = F.struct("b.id", "b.set") < F.struct("a.id", "a.set")
    return (
        meetings(met, met, before)
        .unionByName(meetings(met, _looked_up(settled), not_later))
        .groupBy("a", "b", "needed", "meetings")
        .agg(F.count("*").alias("n"), F.max("reach").alias("reach"))
        .where("n >= meetings and reach >= needed")
        .select("a", "b")
    )


def later_of_similar(
    docs: DataFrame, text: str, sets: DataFrame, pairs: DataFrame, similarity: float
) -> DataFrame:
    """The sets that come later in a pair whose words are similar indeed."""
    asked = write_and_read(
        pairs.select(F.explode(F.array("a", "b")).alias("set"))
        .distinct()
        .join(sets.select("set", "first"), "set"),
        "asked",
    )
    # Only the lines in question are shuffled, not the texts around them.
    table = bit_table(asked.select(F.xxhash64("first").alias("hash")), KEY_TABLE_LONGS)
    words = write_and_read(
        docs.select("key", F.posexplode(F.split(text, "\n")).alias("number", "line"))
        .select(F.struct("key", "number").alias("first"), "line")
        .where(has_bit(table.scalar(), KEY_TABLE_LONGS, F.xxhash64("first")))
        .dropDuplicates(["first"])
        .join(asked, "first")
        .select(
            "set", "first", F.array_distinct(F.array_remove(F.split("line", WHITE_SPACE), "")).alias("words")
        ),
        "words",
    )

    def side(name: str) -> DataFrame:
        return words.select(*[F.col(c).alias(f"{name}_{c}" if c != "set" else name) for c in words.columns])

    common = F.size(F.array_intersect("a_words", "b_words"))
    alike = common >= _needed(F.size("a_words"), F.size("b_words"), similarity)
    later = F.when(F.col("a_first") > F.col("b_first"), F.col("a")).otherwise(F.col("b"))
    return write_and_read(
        pairs.join(side("a"), "a").join(side("b"), "b").where(alike).select(later.alias("set")).distinct(),
        "later",
    )


def repeated_lines(docs: DataFrame, text: str, similarity: float) -> DataFrame:
    """Lines of ``docs`` (key, text) with an earlier similar line: key and numbers.

    Lines are ordered by key and number.
    """
    ranks = write_and_read(rarity_ranks(docs, text), "ranks")
    size = F.size("words")
    # A condition on the sets themselves would have them made twice.
    has_word = F.regexp_like("line", F.lit(r"[^\x20\x09-\x0D]"))
    lines = write_and_read(
        docs.select("key", F.posexplode(F.split(text, "\n")).alias("number", "line"))
        .where(has_word)
        .withColumn("ranks", ranks.scalar())
        .select("key", "number", word_set(F.col("line"), F.col("ranks")).alias("words"))
        .select(
            "key",
            "number",
            F.xxhash64("words").alias("set"),
            size.alias("size"),
            sketch(F.col("words")).alias("sketch"),
            F.slice("words", 1, _prefix(size, similarity)).alias("prefix"),
        ),
        "lines",
    )
    # The rest depends on the set alone.
    rest = [F.any_value(c).alias(c) for c in ("size", "sketch", "prefix")]
    first = F.min(F.struct("key", "number")).alias("first")
    sets = write_and_read(lines.groupBy("set").agg(first, *rest), "sets")

    pairs = write_and_read(pairs_with_earliest(sets, similarity), "pairs")
    settled = later_of_similar(docs, text, sets, pairs, similarity)
    maybe_settled, others = split_by_key(sets, settled, "set")
    unsettled = others.unionByName(maybe_settled.join(settled, "set", "left_anti"))
    pairs = write_and_read(
        similar_sets(unsettled, maybe_settled.join(settled, "set", "left_semi"), similarity), "pairs"
    )
    found = later_of_similar(docs, text, sets, pairs, similarity)

    repeats = settled.unionByName(found).distinct().withColumn("repeats", F.lit(True))
    return write_and_read(
        lines.select("key", "number", "set")
        .join(sets.select("set", "first").join(repeats, "set", "left"), "set")
        .where(F.col("repeats") | (F.struct("key", "number") != F.col("first")))
        .groupBy("key")
        .agg(F.collect_set("number").alias("numbers")),
        "repeated",
    )


def remove_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """``docs`` without the lines that resemble an earlier line, all columns kept.

    Earlier means a smaller id, or higher up in the same document.  A line
    goes if any earlier line is similar, whether that one stays or not.  Case
    and punctuation count; order and repeats of words do not.  Adds n_lines
    and n_removed, replacing columns of these names.  Lines without a word
    stay, and null and empty texts stay as they are.  Rows that agree in id
    and text count as one and lose the same lines.
    """
    key, numbers = "__document_key", "__repeated"
    keyed = docs.withColumn(key, document_key(doc_id, text))
    texts = keyed.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    repeated = repeated_lines(texts, "text", similarity).select(
        F.col("key").alias(key), F.col("numbers").alias(numbers)
    )

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(numbers))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    lines = F.coalesce(F.size(F.split(text, "\n")), F.lit(0))
    maybe, unchanged = split_by_key(keyed, repeated, key)
    return (
        maybe.join(repeated, key, "left")
        .unionByName(unchanged.withColumn(numbers, F.lit(None).cast("array<int>")))
        .withColumns(
            {
                "n_lines": F.when(F.col(text).isNull(), 0).otherwise(lines).cast("long"),
                "n_removed": F.coalesce(F.array_size(numbers), F.lit(0)).cast("long"),
            }
        )
        .withColumn(text, F.when(F.col(numbers).isNull(), F.col(text)).otherwise(let(F.split(text, "\n"), rest)))
        .drop(key, numbers)
    )
