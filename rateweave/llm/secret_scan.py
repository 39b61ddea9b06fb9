"""Secrets in texts: known forms by pattern, further ones by how random they look.

Three forms are certain: values assigned to a name like ``password``, cloud
access keys and long hexadecimal strings.  They also serve as labelled samples
of random strings, and the other long words of the corpus as samples of
ordinary identifiers.  A Markov model of neighbouring characters is counted
from each, over all documents, and a long word is reported as a secret when it
is far likelier as a random string than as an identifier.

The texts are read once.  What was found in them is written with a number per
document, and everything after works on that small table, so a document with
very many finds costs no more than several with as many.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateweave.llm.common import write_and_read

ASSIGNED = (
    r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?+\x20*+[:=]\x20*+[\"']?+([A-Za-z0-9+/_.=-]++)"
)
# Pattern of each certain form, in the order that spans with one start are listed in.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
}
MIN_VALUE, MIN_ACCESS_KEY = 8, 16
BASE_KINDS = list(PATTERNS)
RANDOM = "random"

# Words that the models judge: at least this long, of these characters.
MIN_WORD = 16
WORD_CHARS = r"A-Za-z0-9+/_=-"
WORD = rf"(?<![{WORD_CHARS}])[{WORD_CHARS}]{{{MIN_WORD},}}+"
N_CHARS = 67

# A word is a secret if a random string is e^10 times likelier to read like it.
# That outweighs one secret among twenty thousand long words.
MIN_LOG_RATIO = 10.0

# How many sightings of a pair the second character's share among all is worth.
SHARE_WEIGHT = 5

# Two neighbouring characters are numbered by their ASCII codes.
CODES = 128


def _finds(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern, each with the length of the text before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Only texts with a match are split into what lies between them.
    gaps = F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array())
    return F.zip_with(
        gaps,
        found,
        lambda gap, match: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match")
        ),
    )


def _spans(finds: DataFrame) -> DataFrame:
    """One row for each match: row, kind, start, end (exclusive) and match.

    The piece after the last match comes without one and is left out.
    """
    each = finds.select("row", F.explode("finds").alias("one")).select("row", F.posexplode("one"))
    found = each.select("row", "pos", "col.*").where(F.col("match").isNotNull())
    order = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("match")).over(order)
    return found.withColumn("end", end).select(
        "row", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match"
    )


def _holds() -> Column:
    """Whether a match is long enough for its kind."""
    value = F.regexp_extract("match", ASSIGNED, 1)
    return (
        F.when(F.col("kind") == "assign", F.length(value) >= MIN_VALUE)
        .when(F.col("kind") == "access", F.length("match") >= MIN_ACCESS_KEY)
        .when(F.col("kind") == RANDOM, F.regexp_like("match", F.lit("[A-Za-z]")))
        .otherwise(True)
    )


def _apart(spans: DataFrame) -> DataFrame:
    """``spans`` without long words that overlap a certain find."""
    certain = F.col("kind") != RANDOM
    order = Window.partitionBy("row").orderBy("start", "end", "kind")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    reached = F.coalesce(F.max(F.when(certain, F.col("end"))).over(before), F.lit(0))
    following = F.min(F.when(certain, F.col("start"))).over(after)
    return (
        spans.withColumn("reached", reached)
        .withColumn("following", F.coalesce(following, F.col("end")))
        .where(certain | ((F.col("reached") <= F.col("start")) & (F.col("following") >= F.col("end"))))
        .drop("reached", "following")
    )


def character_pairs(word: Column) -> Column:
    """The numbers of all neighbouring characters of a word."""
    codes = F.transform(F.split(word, ""), F.ascii)
    return F.zip_with(
        F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))),
        F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))),
        lambda a, b: a * CODES + b,
    )


def train(samples: DataFrame) -> DataFrame:
    """Log-likelihood ratios of neighbouring characters, from labelled words.

    ``samples`` has ``word`` and ``is_secret``; repeated rows count once.  The result is one row with an
    array ``ratios`` of fixed size: for each two characters, how much likelier
    the second follows the first in a random string than in an identifier.

    Secrets come in many alphabets, of which the samples may show only some,
    so half of the random model is a fair choice among all characters.
    Without any samples all ratios are zero, and no word is reported.
    """
    secret = F.col("is_secret")
    counts = (
        samples.distinct().select(secret, F.explode(character_pairs(F.col("word"))).alias("pair"))
        .groupBy("pair")
        .agg(
            F.count(F.when(secret, 1)).alias("secrets"),
            F.count(F.when(~secret, 1)).alias("identifiers"),
        )
    )
    every = samples.sparkSession.range(CODES * CODES).select(F.col("id").cast("int").alias("pair"))
    # The table of all pairs has a fixed size, so these windows do as well.
    first = Window.partitionBy(F.floor(F.col("pair") / CODES))
    second, table = Window.partitionBy(F.col("pair") % CODES), Window.partitionBy(F.lit(0))
    fair = F.lit(1.0 / N_CHARS)
    random = (F.coalesce(F.try_divide("secrets", F.sum("secrets").over(first)), fair) + fair) / 2
    # Where few identifiers have the first character, the second one's share in all of them counts.
    share = (F.sum("identifiers").over(second) + 1) / (F.sum("identifiers").over(table) + N_CHARS)
    # A secret that no pattern knows is among the identifiers, so one sighting proves nothing.
    seen_again = F.greatest(F.col("identifiers") - 1, F.lit(0))
    ordinary = (seen_again + SHARE_WEIGHT * share) / (F.sum("identifiers").over(first) + SHARE_WEIGHT)
    ratios = every.join(counts, "pair", "left").fillna(0).select("pair", F.ln(random / ordinary).alias("ratio"))
    row = F.struct("pair", "ratio")
    return ratios.agg(F.transform(F.sort_array(F.collect_list(row)), lambda r: r["ratio"]).alias("ratios"))


def log_ratio(word: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a word as a random string against an identifier."""
    return F.aggregate(character_pairs(word), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def find_secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Secrets of every document: doc_id and spans, one row per input row.

    ``spans`` has kind, start, end (exclusive, in characters) and log_ratio,
    by start and kind.  Certain finds have no log_ratio; those of one kind never
    overlap, and words found by the models overlap no certain find.  Null and
    empty texts have no spans.  Repeated rows each get theirs, and other
    columns are not read.
    """
    if not math.isfinite(min_log_ratio):
        raise ValueError("min_log_ratio must be a finite number")
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = [*PATTERNS.items(), (RANDOM, WORD)]
    finds = F.filter(F.array(*[_finds(whole, *kind) for kind in kinds]), lambda one: F.size(one) > 0)
    # Written row numbers stay the same however often a step is run again.
    rows = write_and_read(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), finds.alias("finds")
        ),
        "secret-finds",
    )
    spans = write_and_read(_apart(_spans(rows).where(_holds())), "secret-spans")
    is_secret = F.col("kind") != RANDOM
    value = F.coalesce(F.nullif(F.regexp_extract("match", ASSIGNED, 1), F.lit("")), F.col("match"))
    model = train(spans.select(value.alias("word"), is_secret.alias("is_secret")))
    order = F.array_position(F.array(*[F.lit(k) for k, _ in kinds]), F.col("kind"))
    found = (
        spans.withColumn("ratios", model.scalar())
        .withColumn("log_ratio", F.when(~is_secret, log_ratio(F.col("match"), F.col("ratios"))))
        .where(is_secret | (F.col("log_ratio") >= min_log_ratio))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end", "log_ratio"))).alias("s"))
    )
    written = F.transform(
        F.coalesce("s", F.array()),
        lambda s: F.struct(
            s["kind"].alias("kind"),
            s["start"].cast("int").alias("start"),
            s["end"].cast("int").alias("end"),
            s["log_ratio"].alias("log_ratio"),
        ),
    )
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", written.alias("spans"))
