"""URL filtering by rules and by learned path templates.

Rules name a host and a path start and decide the URLs they fit.  For the
rest, each host's paths form a tree.  Segments that vary from page to page
become wildcards, and so do branches whose labelled pages look like those of
their siblings.  What remains are path templates such as ``/shop/*``.  A
template is rejected when most of its labelled pages are bad, smoothed
towards the share of bad pages overall so that a few labels decide nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateweave.llm.common import ascii_lower, materialize

# Levels of the tree; deeper segments all fall under the last level's template.
MAX_DEPTH = 4

# A branch keeps its name only with so many pages.
MIN_BRANCH_PAGES = 3

# Two branches are alike when their shares of bad pages differ by fewer
# standard errors than this.
MERGE_BELOW = 2.0

# Smoothing counts as many labelled pages at the overall share of bad ones.
PRIOR_PAGES = 5.0
MAX_BAD_SHARE = 0.5

# Segments with a digit, or as long as an encoded id or title, vary.
VARIABLE = r"[0-9]|^.{25,}$"
ANY = "*"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return ascii_lower(F.coalesce(rest, F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does.

    A rule such as ``example.com/de/`` fits its host and all subdomains
    where the path starts with the rule's path.
    """
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(
            path, F.lit(slash + start)
        )
        found = found.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def path_shape(path: Column) -> Column:
    """The path's first MAX_DEPTH segments, with a wildcard for each that varies."""
    segments = F.slice(F.array_remove(F.split(path, "/"), ""), 1, MAX_DEPTH)
    return F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), F.lit(ANY)).otherwise(s))


def path_templates(pages: DataFrame) -> DataFrame:
    """Templates and their smoothed share of bad pages, for every path shape.

    ``pages`` has host, shape (see ``path_shape``) and bad: true or false
    for labelled pages, null for others.  Pages are summed up by shape first,
    so large hosts cost no more than their number of different shapes.
    Returns host, shape, template and bad_share.
    """
    labelled, bad = F.col("bad").isNotNull(), F.coalesce("bad", F.lit(False))
    shapes = materialize(
        pages.groupBy("host", "shape").agg(
            F.count("*").alias("n"),
            F.sum(labelled.cast("long")).alias("labelled"),
            F.sum(bad.cast("long")).alias("bad"),
        )
    ).withColumn("template", F.lit(""))
    totals = ["n", "labelled", "bad"]
    for level in range(MAX_DEPTH):
        segment = F.get("shape", F.lit(level))
        at = shapes.where(segment.isNotNull() & (segment != ANY)).withColumn("segment", segment)
        branches = at.groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in totals])
        parents = shapes.where(segment.isNotNull()).groupBy("host", "template").agg(
            *[F.sum(c).alias("all_" + c) for c in totals]
        )
        named = (
            branches.join(parents, ["host", "template"])
            .where((F.col("n") >= MIN_BRANCH_PAGES) & _differs())
            .select("host", "template", "segment", F.lit(True).alias("named"))
        )
        name = F.when(F.col("named"), F.col("segment")).otherwise(F.lit(ANY))
        shapes = (
            shapes.withColumn("segment", segment)
            .join(named, ["host", "template", "segment"], "left")
            .withColumn(
                "template",
                F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                    F.concat("template", F.lit("/"), name)
                ),
            )
            .drop("segment", "named")
        )
    shapes = materialize(shapes)
    overall = shapes.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    prior = overall.bad / overall.n if overall.n else 0.0
    share = (F.sum("bad") + prior * PRIOR_PAGES) / (F.sum("labelled") + PRIOR_PAGES)
    judged = shapes.groupBy("host", "template").agg(share.alias("bad_share"))
    return shapes.join(judged, ["host", "template"]).select("host", "shape", "template", "bad_share")


def _differs() -> Column:
    """Whether a branch's labelled pages differ from those of its siblings.

    A branch with labels differs from siblings without any; one without
    labels has nothing to tell it apart.
    """
    n, bad = F.col("labelled"), F.col("bad")
    others, others_bad = F.col("all_labelled") - n, F.col("all_bad") - bad
    pooled = (F.col("all_bad") + 0.5) / (F.col("all_labelled") + 1)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), others)))
    gap = F.abs(F.try_divide(bad, n) - F.try_divide(others_bad, others))
    return (n > 0) & ((others == 0) | (gap >= MERGE_BELOW * error))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    page_id: str = "page_id",
    url: str = "url",
    label: str | None = None,
) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every URL, one row per input row.

    ``rules`` are pairs such as ``("example.com/de/", "block")``; the longest
    that fits decides.  Other URLs follow their path template.  Templates
    learn from the pages that rules decide and, if given, from the column
    ``label`` (true for a bad page, null for unknown).  A null URL, or one
    without ``://``, has an empty host and path and is judged like others.
    Returns page_id, host, path, rule (null where none fits), verdict,
    template and bad_share.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = F.col("decided")["verdict"] == "block"
    given = F.lit(None).cast("boolean") if label is None else F.col(label).cast("boolean")
    read = materialize(
        pages.select(
            F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), given.alias("given")
        )
        .withColumn("decided", matching_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "decided", F.coalesce("given", judged).alias("bad"))
        .withColumn("shape", path_shape(F.col("path")))
    )
    learned = F.when(F.col("bad_share") > MAX_BAD_SHARE, F.lit("block")).otherwise(F.lit("allow"))
    return read.join(path_templates(read), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        F.col("decided.rule").alias("rule"),
        F.coalesce(F.col("decided.verdict"), learned).alias("verdict"),
        "template",
        "bad_share",
    )
