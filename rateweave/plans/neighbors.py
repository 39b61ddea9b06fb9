"""Neighborhood queries over a folder of tables: pairs, graphs, predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateweave.functions.expressions import ITEM_AXIS, USER_AXIS, Axis
from rateweave.operators import approx, content, recommendation
from rateweave.operators import similarity as sim
from rateweave.operators.neighborhood import neighbor_adjustments, predict_neighbors
from rateweave.operators.ratings import item_means, matrix_cells, user_means
from rateweave.plans.common import (
    load_businesses,
    load_live_requests,
    load_rating_log,
    load_requests,
)
from rateweave.plans.sql_common import (
    RATINGS_CTES,
    REQUEST_CTES,
    adjustment_cte,
    neighbor_prediction_ctes,
    similarity_ctes,
    topk_ctes,
    with_ctes,
)


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return sim.materialize(matrix_cells(load_rating_log(spark, base_dir)))


def _corated(spark: SparkSession, base_dir: str, axis: Axis) -> DataFrame:
    return sim.corated_pairs(_cells(spark, base_dir), axis)


def corated_user_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two users' current ratings on each business both rated."""
    return _corated(spark, base_dir, USER_AXIS)


def corated_item_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two businesses' current ratings on each user who rated both."""
    return _corated(spark, base_dir, ITEM_AXIS)


def corated_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and implied pairs per business and per user."""
    return sim.corated_pair_counts(_cells(spark, base_dir))


def user_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson weight of every two users over the businesses both rated."""
    return sim.similarity(_cells(spark, base_dir), USER_AXIS)


def item_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson weight of every two businesses over their shared raters."""
    return sim.similarity(_cells(spark, base_dir), ITEM_AXIS)


def _neighbors(spark, base_dir, axis: Axis, direction: str) -> DataFrame:
    return sim.neighbors(_cells(spark, base_dir), axis, direction)


def user_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most similar users per user, edges from smaller to larger id."""
    return _neighbors(spark, base_dir, USER_AXIS, sim.FORWARD)


def user_neighbors_symmetric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most similar users per user, edges in both directions."""
    return _neighbors(spark, base_dir, USER_AXIS, sim.SYMMETRIC)


def item_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most similar businesses per business, smaller to larger id."""
    return _neighbors(spark, base_dir, ITEM_AXIS, sim.FORWARD)


def item_neighbors_symmetric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most similar businesses per business, edges in both directions."""
    return _neighbors(spark, base_dir, ITEM_AXIS, sim.SYMMETRIC)


def _adjustments(spark, base_dir, axis: Axis) -> DataFrame:
    ratings = load_rating_log(spark, base_dir)
    cells = sim.materialize(matrix_cells(ratings))
    requests = load_requests(spark, base_dir)
    topk = sim.neighbors(cells, axis, sim.FORWARD, sources=requests.select(axis.entity))
    means = user_means(ratings) if axis == USER_AXIS else item_means(ratings)
    return neighbor_adjustments(requests, topk, cells, means, axis)


def user_cf_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """What user-based prediction adds to the user mean, per warm pair."""
    return _adjustments(spark, base_dir, USER_AXIS)


def item_cf_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """What item-based prediction adds to the business mean, per warm pair."""
    return _adjustments(spark, base_dir, ITEM_AXIS)


def _predict(spark, base_dir, axis: Axis, direction: str) -> DataFrame:
    return predict_neighbors(
        load_rating_log(spark, base_dir),
        load_requests(spark, base_dir),
        axis,
        direction,
        keep=["user_id", "business_id"],
    ).select("user_id", "business_id", "prediction")


def predict_user_cf(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-based Pearson neighbors, forward edges, k = 5, mean fallbacks."""
    return _predict(spark, base_dir, USER_AXIS, sim.FORWARD)


def predict_user_cf_symmetric(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-based Pearson neighbors, edges both ways, k = 5, mean fallbacks."""
    return _predict(spark, base_dir, USER_AXIS, sim.SYMMETRIC)


def predict_item_cf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-based Pearson neighbors, forward edges, k = 5, mean fallbacks."""
    return _predict(spark, base_dir, ITEM_AXIS, sim.FORWARD)


def predict_item_cf_symmetric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-based Pearson neighbors, edges both ways, k = 5, mean fallbacks."""
    return _predict(spark, base_dir, ITEM_AXIS, sim.SYMMETRIC)


def predict_user_cf_symmetric_requested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live requests scored by user-based neighbors, edges both ways, k = 5."""
    return predict_neighbors(
        load_rating_log(spark, base_dir),
        load_live_requests(spark, base_dir),
        USER_AXIS,
        sim.SYMMETRIC,
        few_requested=True,
    ).select("request_id", "user_id", "business_id", "prediction")


def recommend_businesses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten unrated businesses each user would rate highest, item-based."""
    return recommendation.recommend_businesses(load_rating_log(spark, base_dir))


# Reference SQL stating the results of the queries above.

CORATED_USER_PAIRS_SQL = with_ctes(RATINGS_CTES) + """
SELECT x.user_id AS user_a, y.user_id AS user_b, x.business_id,
       x.stars AS stars_a, y.stars AS stars_b
FROM cells x JOIN cells y ON x.business_id = y.business_id AND x.user_id < y.user_id
"""

CORATED_ITEM_PAIRS_SQL = with_ctes(RATINGS_CTES) + """
SELECT x.business_id AS business_a, y.business_id AS business_b, x.user_id,
       x.stars AS stars_a, y.stars AS stars_b
FROM cells x JOIN cells y ON x.user_id = y.user_id AND x.business_id < y.business_id
"""

CORATED_PAIR_COUNTS_SQL = with_ctes(RATINGS_CTES) + """
SELECT 'business' AS entity, business_id AS id, count(*) AS n_members,
       count(*) * (count(*) - 1) // 2 AS n_pairs
FROM cells GROUP BY business_id
UNION ALL
SELECT 'user', user_id, count(*), count(*) * (count(*) - 1) // 2
FROM cells GROUP BY user_id
"""

USER_SIMILARITY_SQL = with_ctes(RATINGS_CTES, similarity_ctes("user_id", "business_id", "u")) + """
SELECT a AS user_a, b AS user_b, n_corated, weight FROM u_sims
"""

ITEM_SIMILARITY_SQL = with_ctes(RATINGS_CTES, similarity_ctes("business_id", "user_id", "i")) + """
SELECT a AS business_a, b AS business_b, n_corated, weight FROM i_sims
"""


def _neighbors_sql(entity: str, via: str, direction: str) -> str:
    return with_ctes(
        RATINGS_CTES, similarity_ctes(entity, via, "g"), topk_ctes("g", direction)
    ) + f"""
SELECT id AS {entity}, neighbor_id, weight, CAST(rk AS INTEGER) AS rank FROM g_topk
"""


USER_NEIGHBORS_SQL = _neighbors_sql("user_id", "business_id", "forward")
USER_NEIGHBORS_SYMMETRIC_SQL = _neighbors_sql("user_id", "business_id", "symmetric")
ITEM_NEIGHBORS_SQL = _neighbors_sql("business_id", "user_id", "forward")
ITEM_NEIGHBORS_SYMMETRIC_SQL = _neighbors_sql("business_id", "user_id", "symmetric")


def _adjustments_sql(axis: str) -> str:
    entity, via = ("user_id", "business_id") if axis == "user" else ("business_id", "user_id")
    return with_ctes(
        RATINGS_CTES,
        REQUEST_CTES,
        similarity_ctes(entity, via, "g"),
        topk_ctes("g", "forward"),
        adjustment_cte("g", axis),
    ) + """
SELECT user_id, business_id, n_used, adjustment FROM g_adj
"""


USER_CF_ADJUSTMENTS_SQL = _adjustments_sql("user")
ITEM_CF_ADJUSTMENTS_SQL = _adjustments_sql("item")


def _predict_sql(axis: str, direction: str) -> str:
    return with_ctes(
        RATINGS_CTES, REQUEST_CTES, neighbor_prediction_ctes(axis, direction, "pred")
    ) + """
SELECT user_id, business_id, prediction FROM pred
"""


PREDICT_USER_CF_SQL = _predict_sql("user", "forward")
PREDICT_USER_CF_SYMMETRIC_SQL = _predict_sql("user", "symmetric")
PREDICT_ITEM_CF_SQL = _predict_sql("item", "forward")
PREDICT_ITEM_CF_SYMMETRIC_SQL = _predict_sql("item", "symmetric")

PREDICT_USER_CF_SYMMETRIC_REQUESTED_SQL = with_ctes(
    "requests AS (SELECT DISTINCT user_id, business_id, CAST(NULL AS DOUBLE) AS stars FROM live_requests)",
    RATINGS_CTES,
    REQUEST_CTES,
    neighbor_prediction_ctes("user", "symmetric", "pred"),
) + """
SELECT l.request_id, l.user_id, l.business_id, p.prediction
FROM live_requests l JOIN pred p
  ON l.user_id IS NOT DISTINCT FROM p.user_id AND l.business_id IS NOT DISTINCT FROM p.business_id
"""

RECOMMEND_BUSINESSES_JOB_SQL = with_ctes(
    RATINGS_CTES, similarity_ctes("business_id", "user_id", "g"), topk_ctes("g", "forward")
) + """,
candidates AS (
  SELECT c.user_id, t.id AS business_id, CAST(count(*) AS INTEGER) AS n_used,
         sum(t.weight * (c.stars - m.mean_stars)) / sum(abs(t.weight)) AS adjustment
  FROM cells c
  JOIN g_topk t ON t.neighbor_id = c.business_id
  JOIN imeans m ON m.business_id = c.business_id
  GROUP BY c.user_id, t.id
),
scored AS (
  SELECT c.user_id, c.business_id, c.n_used, m.mean_stars + c.adjustment AS prediction
  FROM candidates c JOIN imeans m ON m.business_id = c.business_id
  WHERE NOT EXISTS (SELECT 1 FROM cells r WHERE r.user_id = c.user_id AND r.business_id = c.business_id)
)
SELECT user_id, business_id, CAST(rank AS INTEGER) AS rank, prediction, n_used FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY round(prediction, 9) DESC, business_id) AS rank
  FROM scored
) WHERE rank <= 10
"""


def approx_user_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most similar users per user, without pairing hot-business raters."""
    return approx.approx_user_neighbors(_cells(spark, base_dir))


def content_based_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions from business categories and each user's category taste."""
    return content.content_based_predict(
        load_rating_log(spark, base_dir),
        load_businesses(spark, base_dir),
        load_requests(spark, base_dir).select("user_id", "business_id"),
    )
