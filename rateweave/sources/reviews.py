"""The review log: loading tables and turning reviews into ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATING_COLUMNS = ["review_id", "user_id", "business_id", "stars", "log_offset"]

# Validation rules in the order they are checked; the first one that fails
# names the reason a review is set aside.
REVIEW_REASONS = ["missing_user", "missing_business", "missing_stars", "nan_stars"]


def review_rules() -> list[tuple[str, "F.Column"]]:
    """Each reason with the condition under which a review fails it."""
    return list(
        zip(
            REVIEW_REASONS,
            [
                F.col("user_id").isNull(),
                F.col("business_id").isNull(),
                F.col("stars").isNull(),
                F.isnan("stars"),
            ],
        )
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def rejection_reason() -> "F.Column":
    """The first failed validation rule of a review row, NULL if it passes."""
    expr = None
    for reason, failed in reversed(review_rules()):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(
            failed, F.lit(reason)
        ).otherwise(expr)
    return expr


def is_rating() -> "F.Column":
    """True when a review row can be a rating."""
    return (
        F.col("user_id").isNotNull()
        & F.col("business_id").isNotNull()
        & F.col("stars").isNotNull()
        & ~F.isnan("stars")
    )


def clean_ratings(reviews: DataFrame) -> DataFrame:
    """Valid reviews, each review_id once.

    Copies of a delivery are identical rows, so the filter runs before the
    de-duplication (pushing it to the scan) and a plain ``distinct`` over
    the five columns removes them: it plans as a hash aggregate with no
    buffer, partially applied before the shuffle, where keeping one row per
    review_id would need a slower sort-based aggregate to carry the string
    columns.  The shuffle is keyed on whole rows, so it stays even however
    skewed users and businesses are.
    """
    return reviews.select(*RATING_COLUMNS).where(is_rating()).distinct()


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id that cannot be a rating, with its reason."""
    return (
        reviews.select("review_id", rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once, with their number of copies."""
    return (
        reviews.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def rating_log(clean: DataFrame) -> DataFrame:
    """Ratings in the form the recommenders read: ids, stars and log order."""
    return clean.select(
        "user_id", "business_id", "stars", F.col("log_offset").alias("seq")
    )


def dated_rating_log(reviews: DataFrame) -> DataFrame:
    """The rating log with the calendar year (UTC) in which each review was written."""
    created = F.to_utc_timestamp("created_at", F.current_timezone())
    rows = reviews.select(*RATING_COLUMNS, F.year(created).alias("year")).where(is_rating()).distinct()
    return rows.select("user_id", "business_id", "stars", F.col("log_offset").alias("seq"), "year")
