"""Factorization queries: dense ids, encoded rows, ALS factors and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.operators import als
from rateweave.operators import encoding as enc
from rateweave.operators.evaluation import rmse_summary
from rateweave.plans.common import load_ratings, load_requests
from rateweave.plans.sql_common import RATINGS_CTES, REQUEST_CTES, with_ctes


def user_id_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users numbered 0..n-1 in binary order of their ids."""
    return enc.user_index(load_ratings(spark, base_dir))


def business_id_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses numbered 0..n-1 in binary order of their ids."""
    return enc.business_index(load_ratings(spark, base_dir))


def encode_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings with dense user and business numbers in place of ids."""
    ratings = load_ratings(spark, base_dir)
    return enc.encode_ratings(
        ratings, enc.user_index(ratings), enc.business_index(ratings), keep=["review_id"]
    )


def encode_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests with dense numbers; unseen or NULL ids become -1."""
    ratings = load_ratings(spark, base_dir)
    requests = load_requests(spark, base_dir).select("user_id", "business_id")
    return enc.encode_requests(requests, enc.user_index(ratings), enc.business_index(ratings))


def als_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-8 user and business factors learned by ALS from all ratings."""
    return als.factor_table(als.fit_als(load_ratings(spark, base_dir)))


def als_warm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factor scores for the requests whose user and business were both seen."""
    model = als.fit_als(load_ratings(spark, base_dir))
    requests = load_requests(spark, base_dir).select("user_id", "business_id")
    return als.warm_scores(model, requests)


def predict_als(spark: SparkSession, base_dir: str) -> DataFrame:
    """ALS where both ids were seen, mean fallbacks otherwise, every request."""
    ratings = load_ratings(spark, base_dir)
    requests = load_requests(spark, base_dir).select("user_id", "business_id")
    return als.predict_als(ratings, requests).select("user_id", "business_id", "prediction")


def rmse_als(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the ALS predictions on requests with a known rating."""
    ratings = load_ratings(spark, base_dir)
    preds = als.predict_als(ratings, load_requests(spark, base_dir))
    return rmse_summary(preds, F.col("warm"))


def tune_als_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the factorization for nine ranks and regularizations."""
    return als.tune_als(load_ratings(spark, base_dir), load_requests(spark, base_dir))


# Reference SQL stating the results of the queries above (learned values
# have no SQL; only the exact parts do).

USER_ID_INDEX_SQL = with_ctes(RATINGS_CTES) + """
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM ratings)
"""

BUSINESS_ID_INDEX_SQL = with_ctes(RATINGS_CTES) + """
SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT business_id FROM ratings)
"""

_INDEX_CTES = """,
uidx AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT user_id FROM ratings)
),
bidx AS (
  SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT business_id FROM ratings)
)"""

ENCODE_RATINGS_SQL = with_ctes(RATINGS_CTES) + _INDEX_CTES + """
SELECT r.review_id, u.idx AS user_idx, b.idx AS business_idx, r.stars
FROM ratings r JOIN uidx u ON u.user_id = r.user_id JOIN bidx b ON b.business_id = r.business_id
"""

ENCODE_REQUESTS_SQL = with_ctes(RATINGS_CTES) + _INDEX_CTES + """
SELECT r.user_id, r.business_id, coalesce(u.idx, -1) AS user_idx,
       coalesce(b.idx, -1) AS business_idx
FROM requests r LEFT JOIN uidx u ON u.user_id = r.user_id
LEFT JOIN bidx b ON b.business_id = r.business_id
"""

# The exact part of the ALS predictions: which rows are warm, and the
# fallback values of the cold ones.
COLD_PART_OF_PREDICT_ALS_SQL = with_ctes(RATINGS_CTES, REQUEST_CTES) + """
SELECT user_id, business_id,
       CASE WHEN user_seen AND business_seen THEN NULL
            WHEN business_seen THEN item_mean WHEN user_seen THEN user_mean
            ELSE CAST(2.75 AS DOUBLE) END AS fallback
FROM req
"""
