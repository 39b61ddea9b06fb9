"""Loading the inputs every query over a folder of tables starts from.

A folder holds one parquet file per table, ``<folder>/<table>.parquet``:
``reviews`` (the review log), ``requests`` (pairs to score with the true
rating when known), ``live_requests`` (a few pairs to score at once),
``businesses`` (the catalog) and the raw line tables
``train_lines``, ``request_lines`` and ``prediction_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateweave.sources.reviews import clean_ratings, rating_log, read_table


def load_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviews")


def load_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reviews, each review_id once."""
    return clean_ratings(load_reviews(spark, base_dir))


def load_rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings as the recommenders read them: ids, stars and log order.

    They are partitioned by user and business, so that removing copies and
    building the rating matrix share one shuffle.
    """
    reviews = load_reviews(spark, base_dir).repartition("user_id", "business_id")
    return rating_log(clean_ratings(reviews))


def load_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs to score, repeats included, with the true rating when known."""
    return read_table(spark, base_dir, "requests").select(
        "user_id", "business_id", "stars"
    )


def load_live_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The few pairs to score at once, each under its own request id."""
    return read_table(spark, base_dir, "live_requests").select("request_id", "user_id", "business_id")


def load_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "businesses")
