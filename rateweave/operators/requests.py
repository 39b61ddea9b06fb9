"""Requests to score: cold-start classes and mean fallbacks.

A user or business is *seen* when it has at least one rating.  A NULL id
never matches, so it is unseen.  Requests keep every row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The prediction for a request whose user and business are both unseen.
DEFAULT_RATING = 2.75

REQUEST_CLASSES = ["both_seen", "user_unseen", "business_unseen", "both_unseen"]


def attach_means(
    requests: DataFrame, user_means: DataFrame, item_means: DataFrame
) -> DataFrame:
    """Add ``user_mean``, ``item_mean``, ``user_seen`` and ``business_seen``.

    Both lookups are left joins to tables with one row per id, so every
    request row is kept exactly once.  AQE broadcasts a means table when its
    measured size is small and otherwise shuffles, splitting partitions that
    a hot user or business makes skewed.
    """
    um = user_means.select("user_id", F.col("mean_stars").alias("user_mean"))
    im = item_means.select("business_id", F.col("mean_stars").alias("item_mean"))
    cols = requests.columns
    return (
        requests.join(um, "user_id", "left")
        .join(im, "business_id", "left")
        .select(
            *cols,
            "user_mean",
            "item_mean",
            F.col("user_mean").isNotNull().alias("user_seen"),
            F.col("item_mean").isNotNull().alias("business_seen"),
        )
    )


def request_class() -> "F.Column":
    """The cold-start class of a request with seen flags attached."""
    u, b = F.col("user_seen"), F.col("business_seen")
    return (
        F.when(u & b, "both_seen")
        .when(~u & b, "user_unseen")
        .when(u & ~b, "business_unseen")
        .otherwise("both_unseen")
    )


def warm_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests whose user and business both have ratings."""
    users = ratings.select("user_id").distinct()
    items = ratings.select("business_id").distinct()
    cols = requests.columns
    return (
        requests.join(users, "user_id", "left_semi")
        .join(items, "business_id", "left_semi")
        .select(*cols)
    )


def cold_requests(
    requests: DataFrame, user_means: DataFrame, item_means: DataFrame
) -> DataFrame:
    """Requests whose user or business (or both) has no ratings."""
    cols = requests.columns
    return (
        attach_means(requests, user_means, item_means)
        .where(~(F.col("user_seen") & F.col("business_seen")))
        .select(*cols, "user_seen", "business_seen")
    )


def fallback_prediction(default: float = DEFAULT_RATING) -> tuple["F.Column", "F.Column"]:
    """Prediction and rule name for a cold request with means attached."""
    u, b = F.col("user_seen"), F.col("business_seen")
    prediction = (
        F.when(~u & b, F.col("item_mean"))
        .when(u & ~b, F.col("user_mean"))
        .otherwise(F.lit(float(default)))
    )
    rule = F.when(~u & b, "item_mean").when(u & ~b, "user_mean").otherwise("default")
    return prediction, rule


def cold_start_predictions(
    requests: DataFrame,
    user_means: DataFrame,
    item_means: DataFrame,
    default: float = DEFAULT_RATING,
) -> DataFrame:
    """Mean-based predictions for requests with an unseen user or business."""
    prediction, rule = fallback_prediction(default)
    return (
        attach_means(requests, user_means, item_means)
        .where(~(F.col("user_seen") & F.col("business_seen")))
        .select(
            "user_id",
            "business_id",
            prediction.alias("prediction"),
            rule.alias("rule"),
        )
    )


def class_frame(spark: SparkSession, name: str = "class") -> DataFrame:
    """The four request classes as a tiny dimension table."""
    return spark.createDataFrame([(c,) for c in REQUEST_CLASSES], f"{name} string")


def request_class_counts(
    requests: DataFrame, user_means: DataFrame, item_means: DataFrame
) -> DataFrame:
    """Rows, distinct pairs and rows with a known rating per request class."""
    spark = requests.sparkSession
    counts = (
        attach_means(requests, user_means, item_means)
        .select(
            request_class().alias("class"),
            F.struct("user_id", "business_id").alias("pair"),
            "stars",
        )
        .groupBy("class")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("pair").alias("n_pairs"),
            F.count("stars").alias("n_with_truth"),
        )
    )
    return class_frame(spark).join(F.broadcast(counts), "class", "left").select(
        "class",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_rows", "n_pairs", "n_with_truth")
        ],
    )
