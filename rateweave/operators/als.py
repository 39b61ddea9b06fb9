"""Model-based collaborative filtering: alternating least squares.

An explicit-feedback factorization r(u, i) ~ x_u . y_i of rank 8, with no
bias terms and no sign constraint.  Spark's ALS scales the regularization
by each user's and business's number of ratings (ALS-WR), and every rating
counts, re-ratings of a pair included.  Training runs in Spark ML's
blocked ALS; scoring is a pair of joins to the factor tables and a dot
product written with built-in array functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateweave.operators.encoding import business_index, encode_ratings, user_index
from rateweave.operators.ratings import item_means, user_means
from rateweave.operators.requests import DEFAULT_RATING, attach_means
from rateweave.operators.similarity import materialize
from rateweave.session import checkpoint_root, checkpointed

# Factorization settings: rank, alternating iterations, regularization.
RANK = 8
MAX_ITER = 10
REG_PARAM = 0.2
SEED = 42

# Blocks that users and businesses are dealt to.  A larger cluster can use
# more, but another number gives slightly different factors.
NUM_BLOCKS = 32


@dataclass
class FactorModel:
    """Learned factors keyed by the original string ids."""

    user_factors: DataFrame  # user_id, factors array<double>
    item_factors: DataFrame  # business_id, factors array<double>


def _fit(
    encoded: DataFrame, rank: int, max_iter: int, reg_param: float, seed: int, num_blocks: int
) -> ALSModel:
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="user_idx",
        itemCol="business_idx",
        ratingCol="stars",
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=5,
        coldStartStrategy="drop",
    )
    return als.fit(encoded)


def fit_als(
    ratings: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = SEED,
    num_blocks: int = NUM_BLOCKS,
    materialize_input: bool = True,
) -> FactorModel:
    """Fit ALS on every rating (``user_id``, ``business_id``, ``stars``).

    Ids are numbered densely first, because ALS needs integer ids.  The
    learned factors depend on ``num_blocks``, so it is not taken from the
    session's settings; intermediate factors are checkpointed to the
    shared checkpoint folder to keep lineage short across iterations.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    # Both id indexes and the encoded ratings read the ratings: compute them once.
    ratings = ratings.select("user_id", "business_id", "stars")
    if materialize_input:
        ratings = checkpointed(ratings)
    users = user_index(ratings)
    items = business_index(ratings)
    model = _fit(encode_ratings(ratings, users, items), rank, max_iter, reg_param, seed, num_blocks)
    as_double = F.transform("features", lambda v: v.cast("double")).alias("factors")
    uf = model.userFactors.select(F.col("id").alias("idx"), as_double).join(
        users, "idx"
    ).select("user_id", "factors")
    itf = model.itemFactors.select(F.col("id").alias("idx"), as_double).join(
        items, "idx"
    ).select("business_id", "factors")
    return FactorModel(uf, itf)


def factor_table(model: FactorModel) -> DataFrame:
    """Both factor tables in one: ``entity``, ``id``, ``factors``."""
    return model.user_factors.select(
        F.lit("user").alias("entity"), F.col("user_id").alias("id"), "factors"
    ).unionByName(
        model.item_factors.select(
            F.lit("business").alias("entity"), F.col("business_id").alias("id"), "factors"
        )
    )


def dot(a: str, b: str) -> "F.Column":
    """Dot product of two equal-length double arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda acc, v: acc + v
    )


def score_requests(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Add ``als_score``: x_u . y_i where both ids have factors, else NULL.

    Every request row is kept (left joins), so cold rows can fall back.
    """
    cols = requests.columns
    uf = model.user_factors.select("user_id", F.col("factors").alias("uf"))
    itf = model.item_factors.select("business_id", F.col("factors").alias("bf"))
    return (
        requests.join(uf, "user_id", "left")
        .join(itf, "business_id", "left")
        .select(*cols, F.when(F.col("uf").isNotNull() & F.col("bf").isNotNull(), dot("uf", "bf")).alias("als_score"))
    )


def warm_scores(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Only the request rows whose user and business both have factors."""
    uf = model.user_factors.select("user_id", F.col("factors").alias("uf"))
    itf = model.item_factors.select("business_id", F.col("factors").alias("bf"))
    return (
        requests.join(uf, "user_id")
        .join(itf, "business_id")
        .select(*requests.columns, dot("uf", "bf").alias("prediction"))
    )


def predict_als(
    ratings: DataFrame,
    requests: DataFrame,
    model: FactorModel | None = None,
    default: float = DEFAULT_RATING,
) -> DataFrame:
    """Factorization predictions where both ids are seen, mean fallbacks otherwise.

    Adds ``prediction``, ``source`` and ``warm`` to the request columns.
    """
    if model is None:
        ratings = checkpointed(ratings.select("user_id", "business_id", "stars"))
        model = fit_als(ratings, materialize_input=False)
    cols = requests.columns
    scored = score_requests(model, requests)
    withm = attach_means(scored, user_means(ratings), item_means(ratings))
    u, b = F.col("user_seen"), F.col("business_seen")
    prediction = (
        F.when(u & b, F.col("als_score"))
        .when(b, F.col("item_mean"))
        .when(u, F.col("user_mean"))
        .otherwise(F.lit(float(default)))
    )
    source = (
        F.when(u & b, "als").when(b, "item_mean").when(u, "user_mean").otherwise("default")
    )
    return withm.select(
        *cols,
        prediction.alias("prediction"),
        source.alias("source"),
        (u & b).alias("warm"),
    )


def tune_als(
    ratings: DataFrame,
    requests: DataFrame,
    ranks: tuple[int, ...] = (4, 8, 16),
    reg_params: tuple[float, ...] = (0.05, 0.2, 0.8),
) -> DataFrame:
    """Accuracy of the factorization for each rank and regularization.

    The ratings are encoded once for all fits.  Requests with a known rating
    whose user and business have ratings are the validation rows; if there are
    none, ``rmse`` is NULL and no combination is best.  Fits repeated with one
    seed may differ in the last digits, so ``rmse`` is rounded to six.  Equal
    ones favour the smaller rank, then the stronger regularization.
    """
    ratings = materialize(ratings.select("user_id", "business_id", "stars"))
    users, items = user_index(ratings), business_index(ratings)
    encoded = materialize(encode_ratings(ratings, users, items))
    known = requests.where(F.col("stars").isNotNull() & ~F.isnan("stars"))
    validation = materialize(encode_ratings(known, users, items))

    def error(rank: int, reg: float) -> tuple[int, float | None]:
        model = _fit(encoded, rank, MAX_ITER, reg, SEED, NUM_BLOCKS)
        u = model.userFactors.select(F.col("id").alias("user_idx"), F.col("features").alias("uf"))
        b = model.itemFactors.select(F.col("id").alias("business_idx"), F.col("features").alias("bf"))
        miss = F.col("stars") - dot("uf", "bf")
        scored = validation.join(u, "user_idx").join(b, "business_idx")
        return tuple(scored.agg(F.count(F.lit(1)), F.round(F.sqrt(F.avg(miss * miss)), 6)).first())

    found = [(rank, reg, *error(rank, reg)) for rank in ranks for reg in reg_params]
    rated = [f for f in found if f[2]]
    best = min(rated, key=lambda f: (f[3], f[0], -f[1]), default=None)
    return ratings.sparkSession.createDataFrame(
        [(*f, f is best) for f in found], "rank int, reg double, n bigint, rmse double, is_best boolean"
    )
