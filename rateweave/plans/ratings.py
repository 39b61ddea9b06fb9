"""Queries over the review log: cleaning, means, the matrix, sets, catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateweave.operators import profiling, ratings as rt
from rateweave.plans.common import (
    load_businesses,
    load_rating_log,
    load_ratings,
    load_reviews,
)
from rateweave.plans.sql_common import RATINGS_CTES, with_ctes
from rateweave.sources import reviews as rv


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reviews, each review_id once: the rating log predictions read."""
    return load_ratings(spark, base_dir)


def validate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ids that cannot be ratings, with the first failed rule."""
    return rv.validate_reviews(load_reviews(spark, base_dir))


def duplicate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ids delivered more than once, with their number of copies."""
    return rv.duplicate_reviews(load_reviews(spark, base_dir))


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users seen in the ratings."""
    return rt.distinct_users(load_ratings(spark, base_dir))


def distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses seen in the ratings."""
    return rt.distinct_items(load_ratings(spark, base_dir))


def user_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stars per user over all ratings, re-ratings included."""
    return rt.user_means(load_ratings(spark, base_dir))


def item_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stars per business over all ratings, re-ratings included."""
    return rt.item_means(load_ratings(spark, base_dir))


def rating_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per (user, business): the latest in the log wins."""
    return rt.rating_matrix(load_rating_log(spark, base_dir))


def rerated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs rated more than once, with their first and last stars."""
    return rt.rerated_pairs(load_rating_log(spark, base_dir))


def user_item_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted set of businesses each user rated."""
    return rt.user_item_sets(load_ratings(spark, base_dir))


def item_user_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted set of users who rated each business."""
    return rt.item_user_sets(load_ratings(spark, base_dir))


def orphan_review_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated businesses missing from the catalog, with their rating counts."""
    return profiling.orphan_businesses(
        load_ratings(spark, base_dir), load_businesses(spark, base_dir)
    )


def catalog_duplicate_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog ids listed more than once, with how their rows disagree."""
    return profiling.catalog_duplicates(load_businesses(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users, businesses and rated pairs."""
    return profiling.approx_distinct_counts(load_reviews(spark, base_dir).where(rv.is_rating()))


def approx_raters_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raters of every business."""
    return profiling.approx_raters_per_business(load_reviews(spark, base_dir).where(rv.is_rating()))


# Reference SQL stating the results of the queries above.

_VALID = """user_id IS NOT NULL AND business_id IS NOT NULL
    AND stars IS NOT NULL AND NOT isnan(stars)"""

CLEAN_RATINGS_SQL = f"""
SELECT DISTINCT review_id, user_id, business_id, stars, log_offset
FROM reviews WHERE {_VALID}
"""

VALIDATE_REVIEWS_SQL = """
SELECT DISTINCT review_id,
  CASE WHEN user_id IS NULL THEN 'missing_user'
       WHEN business_id IS NULL THEN 'missing_business'
       WHEN stars IS NULL THEN 'missing_stars'
       ELSE 'nan_stars' END AS reason
FROM reviews
WHERE user_id IS NULL OR business_id IS NULL OR stars IS NULL OR isnan(stars)
"""

DUPLICATE_REVIEWS_SQL = """
SELECT review_id, count(*) AS copies FROM reviews GROUP BY review_id HAVING count(*) > 1
"""

DISTINCT_USERS_SQL = with_ctes(RATINGS_CTES) + "SELECT DISTINCT user_id FROM ratings"
DISTINCT_ITEMS_SQL = with_ctes(RATINGS_CTES) + "SELECT DISTINCT business_id FROM ratings"
USER_MEANS_SQL = with_ctes(RATINGS_CTES) + "SELECT * FROM umeans"
ITEM_MEANS_SQL = with_ctes(RATINGS_CTES) + "SELECT * FROM imeans"
RATING_MATRIX_SQL = with_ctes(RATINGS_CTES) + "SELECT * FROM cells"

RERATED_PAIRS_SQL = with_ctes(RATINGS_CTES) + """
SELECT user_id, business_id, count(*) AS n_ratings,
       min({'o': log_offset, 's': stars}).s AS first_stars,
       max({'o': log_offset, 's': stars}).s AS last_stars
FROM ratings GROUP BY user_id, business_id HAVING count(*) >= 2
"""

USER_ITEM_SETS_SQL = with_ctes(RATINGS_CTES) + """
SELECT user_id, list_sort(list(DISTINCT business_id)) AS businesses
FROM ratings GROUP BY user_id
"""

ITEM_USER_SETS_SQL = with_ctes(RATINGS_CTES) + """
SELECT business_id, list_sort(list(DISTINCT user_id)) AS users
FROM ratings GROUP BY business_id
"""

ORPHAN_REVIEW_BUSINESSES_SQL = with_ctes(RATINGS_CTES) + """
SELECT business_id, count(*) AS n_ratings FROM ratings
WHERE business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
GROUP BY business_id
"""

CATALOG_DUPLICATE_BUSINESSES_SQL = """
SELECT business_id, count(*) AS n_rows, count(DISTINCT is_open) AS n_is_open_values,
       count(DISTINCT name) AS n_names
FROM businesses GROUP BY business_id HAVING count(*) > 1
"""
