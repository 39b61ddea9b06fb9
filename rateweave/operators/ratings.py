"""Aggregates over a rating log.

A rating log has the columns ``user_id``, ``business_id``, ``stars`` and
``seq``, an orderable column (a number or a struct) that says which of two
ratings of the same pair came later.  Means count every rating, re-ratings
included; the rating matrix keeps only the latest rating of each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateweave.functions.expressions import first_value, latest_value


def entity_means(ratings: DataFrame, key: str) -> DataFrame:
    """Number of ratings and mean stars per ``key``.

    ``count`` and ``avg`` aggregate partially on the map side, so a hot key
    ships one partial row per task rather than its ratings.
    """
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("mean_stars")
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Mean rating of every user: the fallback for unseen businesses."""
    return entity_means(ratings, "user_id")


def item_means(ratings: DataFrame) -> DataFrame:
    """Mean rating of every business: the fallback for unseen users."""
    return entity_means(ratings, "business_id")


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Users seen in the ratings."""
    return ratings.select("user_id").distinct()


def distinct_items(ratings: DataFrame) -> DataFrame:
    """Businesses seen in the ratings."""
    return ratings.select("business_id").distinct()


def rating_matrix(ratings: DataFrame, count_name: str = "n_ratings") -> DataFrame:
    """One current rating per (user, business): the latest one wins.

    Ties on ``seq`` keep the larger stars.  Returns ``user_id``,
    ``business_id``, ``stars`` and the pair's number of ratings.  Settling the
    ties first lets both steps run as hash aggregates, without a sort; they
    need no shuffle where the ratings are partitioned by pair.
    """
    entries = ratings.groupBy("user_id", "business_id", "seq").agg(
        F.max("stars").alias("stars"), F.count(F.lit(1)).alias("n")
    )
    return entries.groupBy("user_id", "business_id").agg(
        F.max_by("stars", "seq").alias("stars"), F.sum("n").alias(count_name)
    )


def matrix_cells(ratings: DataFrame) -> DataFrame:
    """The rating matrix without its count column, as the similarity reads it."""
    return rating_matrix(ratings).select("user_id", "business_id", "stars")


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated at least twice, with their first and last stars."""
    return (
        ratings.groupBy("user_id", "business_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            first_value("stars", "seq").alias("first_stars"),
            latest_value("stars", "seq").alias("last_stars"),
        )
        .where(F.col("n_ratings") >= 2)
    )


def member_sets(ratings: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """The sorted, distinct ``member`` values of every ``key``.

    Pairs are de-duplicated first so that re-ratings do not travel to the
    final aggregate; the array of one key is the output row itself.
    """
    return (
        ratings.select(key, member)
        .distinct()
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(member)).alias(name))
    )


def user_item_sets(ratings: DataFrame) -> DataFrame:
    """The businesses each user rated."""
    return member_sets(ratings, "user_id", "business_id", "businesses")


def item_user_sets(ratings: DataFrame) -> DataFrame:
    """The users who rated each business."""
    return member_sets(ratings, "business_id", "user_id", "users")
