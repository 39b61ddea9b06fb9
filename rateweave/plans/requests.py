"""Queries that classify requests by cold-start class and apply fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateweave.operators import ratings as rt
from rateweave.operators import requests as rq
from rateweave.plans.common import load_ratings, load_requests
from rateweave.plans.sql_common import RATINGS_CTES, REQUEST_CTES, with_ctes


def warm_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose user and business both have ratings."""
    return rq.warm_requests(load_requests(spark, base_dir), load_ratings(spark, base_dir))


def cold_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose user or business has no ratings, with seen flags."""
    ratings = load_ratings(spark, base_dir)
    return rq.cold_requests(
        load_requests(spark, base_dir), rt.user_means(ratings), rt.item_means(ratings)
    )


def cold_start_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-based predictions for cold requests, with the rule applied."""
    ratings = load_ratings(spark, base_dir)
    return rq.cold_start_predictions(
        load_requests(spark, base_dir), rt.user_means(ratings), rt.item_means(ratings)
    )


def request_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct pairs and rows with truth per cold-start class."""
    ratings = load_ratings(spark, base_dir)
    return rq.request_class_counts(
        load_requests(spark, base_dir), rt.user_means(ratings), rt.item_means(ratings)
    )


# Reference SQL stating the results of the queries above.

WARM_REQUESTS_SQL = with_ctes(RATINGS_CTES, REQUEST_CTES) + """
SELECT user_id, business_id, stars FROM req WHERE user_seen AND business_seen
"""

COLD_REQUESTS_SQL = with_ctes(RATINGS_CTES, REQUEST_CTES) + """
SELECT user_id, business_id, stars, user_seen, business_seen
FROM req WHERE NOT (user_seen AND business_seen)
"""

COLD_START_PREDICTIONS_SQL = with_ctes(RATINGS_CTES, REQUEST_CTES) + """
SELECT user_id, business_id,
       CASE WHEN business_seen THEN item_mean WHEN user_seen THEN user_mean
            ELSE CAST(2.75 AS DOUBLE) END AS prediction,
       CASE WHEN business_seen THEN 'item_mean' WHEN user_seen THEN 'user_mean'
            ELSE 'default' END AS rule
FROM req WHERE NOT (user_seen AND business_seen)
"""

REQUEST_CLASS_COUNTS_SQL = with_ctes(RATINGS_CTES, REQUEST_CTES) + """,
classes AS (
  SELECT * FROM (VALUES ('both_seen'), ('user_unseen'), ('business_unseen'),
                        ('both_unseen')) t(class)
),
tagged AS (
  SELECT CASE WHEN user_seen AND business_seen THEN 'both_seen'
              WHEN business_seen THEN 'user_unseen'
              WHEN user_seen THEN 'business_unseen'
              ELSE 'both_unseen' END AS class,
         {'u': user_id, 'b': business_id} AS pair, stars
  FROM req
),
counts AS (
  SELECT class, count(*) AS n_rows, count(DISTINCT pair) AS n_pairs,
         count(stars) AS n_with_truth
  FROM tagged GROUP BY class
)
SELECT c.class, coalesce(n_rows, 0) AS n_rows, coalesce(n_pairs, 0) AS n_pairs,
       coalesce(n_with_truth, 0) AS n_with_truth
FROM classes c LEFT JOIN counts USING (class)
"""
