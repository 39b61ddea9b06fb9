"""Neighborhood (memory-based) prediction from a top-k neighbor graph.

For a warm request (u, i) on the user axis, V is the set of u's top-k
neighbors v that have a matrix cell for i, and

    p(u, i) = mean(u) + sum_V w(u,v) * (r(v,i) - mean(v)) / sum_V |w(u,v)|

with means over all ratings.  The item axis swaps users and businesses.  If
V is empty the prediction is the entity's own mean.  Requests with an unseen
user or business take the mean fallbacks of ``operators.requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateweave.functions.expressions import ITEM_AXIS, USER_AXIS, Axis
from rateweave.operators.profiles import TILE_MEMBERS
from rateweave.operators.ratings import item_means, matrix_cells, user_means
from rateweave.operators.requests import DEFAULT_RATING, attach_means
from rateweave.operators.similarity import (
    DEFAULT_K,
    FORWARD,
    materialize,
    neighbors,
)


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Each requested (user, business) once, so repeated requests do no extra work."""
    return (
        requests.select("user_id", "business_id")
        .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .distinct()
    )


def neighbor_deviations(
    pairs: DataFrame, lists: DataFrame, cells: DataFrame, means: DataFrame, axis: Axis
) -> DataFrame:
    """The neighbors that each pair can use, with their stars and their mean.

    The chain is requested pair -> its entity's neighbor list -> the neighbor's
    cell for the pair's other side -> the neighbor's mean.
    """
    neighbor = F.col(axis.entity).alias("neighbor_id")
    neighbor_cells = cells.select(neighbor, axis.via, F.col("stars").alias("neighbor_stars"))
    neighbor_means = means.select(neighbor, F.col("mean_stars").alias("neighbor_mean"))
    return (
        pairs.join(lists, axis.entity)
        .join(neighbor_cells, ["neighbor_id", axis.via])
        .join(neighbor_means, "neighbor_id")
    )


def neighbor_adjustments(
    requests: DataFrame,
    topk: DataFrame,
    cells: DataFrame,
    means: DataFrame,
    axis: Axis,
) -> DataFrame:
    """Weighted neighbor deviation per distinct requested (user, business).

    Pairs without a usable neighbor get no row.  Columns: ``user_id``,
    ``business_id``, ``n_used`` (int) and ``adjustment``.
    """
    lists = topk.select(axis.entity, "neighbor_id", "weight")
    used = neighbor_deviations(requested_pairs(requests), lists, cells, means, axis)
    return used.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_used"),
        (
            F.sum(F.col("weight") * (F.col("neighbor_stars") - F.col("neighbor_mean")))
            / F.sum(F.abs("weight"))
        ).alias("adjustment"),
    )


def assemble_predictions(
    requests: DataFrame,
    adjustments: DataFrame,
    umeans: DataFrame,
    imeans: DataFrame,
    axis: Axis,
    default: float = DEFAULT_RATING,
    keep: list[str] | None = None,
) -> DataFrame:
    """One prediction per request row from means and neighbor adjustments.

    Adds ``prediction`` and ``source`` ('neighbors', the own mean of the
    method's entity, 'item_mean', 'user_mean' or 'default') to the request
    columns listed in ``keep`` (all of them by default).
    """
    keep = list(requests.columns if keep is None else keep)
    adj = adjustments.select("user_id", "business_id", "adjustment")
    withm = attach_means(requests, umeans, imeans).join(
        adj, ["user_id", "business_id"], "left"
    )
    own = "user_mean" if axis == USER_AXIS else "item_mean"
    u, b = F.col("user_seen"), F.col("business_seen")
    prediction = (
        F.when(u & b, F.col(own) + F.coalesce(F.col("adjustment"), F.lit(0.0)))
        .when(~u & b, F.col("item_mean"))
        .when(u & ~b, F.col("user_mean"))
        .otherwise(F.lit(float(default)))
    )
    source = (
        F.when(u & b & F.col("adjustment").isNotNull(), "neighbors")
        .when(u & b, own)
        .when(~u & b, "item_mean")
        .when(u & ~b, "user_mean")
        .otherwise("default")
    )
    return withm.select(*keep, prediction.alias("prediction"), source.alias("source"))


def predict_neighbors(
    ratings: DataFrame,
    requests: DataFrame,
    axis: Axis,
    direction: str = FORWARD,
    k: int = DEFAULT_K,
    default: float = DEFAULT_RATING,
    block_size: int = TILE_MEMBERS,
    keep: list[str] | None = None,
    few_requested: bool = False,
) -> DataFrame:
    """Neighborhood predictions for every request row, end to end.

    ``ratings`` is a rating log (``user_id``, ``business_id``, ``stars``,
    ``seq``).  Means read every rating, the matrix the latest per pair.
    ``few_requested`` says that the requests name few of all entities, as live
    requests do: the pair work then follows the requested entities only.
    """
    umeans = user_means(ratings)
    imeans = item_means(ratings)
    cells = materialize(matrix_cells(ratings))
    # Only requested entities need neighbor lists.
    requested = requests.select(axis.entity)
    topk = neighbors(cells, axis, direction, k, block_size, requested, few_requested)
    own_means = umeans if axis == USER_AXIS else imeans
    adjustments = neighbor_adjustments(requests, topk, cells, own_means, axis)
    return assemble_predictions(requests, adjustments, umeans, imeans, axis, default, keep)


def predict_user_cf(ratings, requests, direction=FORWARD, k=DEFAULT_K, **kw):
    """User-based Pearson neighbors with mean fallbacks."""
    return predict_neighbors(ratings, requests, USER_AXIS, direction, k, **kw)


def predict_item_cf(ratings, requests, direction=FORWARD, k=DEFAULT_K, **kw):
    """Item-based Pearson neighbors with mean fallbacks."""
    return predict_neighbors(ratings, requests, ITEM_AXIS, direction, k, **kw)
