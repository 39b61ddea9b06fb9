"""Content-based prediction from business attributes and user taste.

Instead of co-ratings, a business is described by its catalog categories
(the comma-separated ``categories`` list) and a user by how far above or
below each business's mean they rate businesses of each category.

For a request (u, i):

- base(i): the business's mean rating if it has ratings; else, for a
  business in the catalog, the mean rating of businesses sharing its
  categories (averaged over its categories); else the global mean.
- taste(u, i): over i's categories c, the user's rating deviations from the
  business means in c, pooled and shrunk towards 0 by ``shrinkage``
  pseudo-ratings: sum_c s_uc / (sum_c n_uc + shrinkage).

prediction = base(i) + taste(u, i).  So a business nobody rated yet still
gets a category-based prediction, which co-rating methods cannot give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateweave.operators.ratings import item_means

# Pseudo-ratings of zero deviation that shrink a user's category taste.
DEFAULT_SHRINKAGE = 5.0


def business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs of the catalog.

    Categories are split at commas and trimmed; duplicate catalog rows of a
    business contribute their categories once.
    """
    return (
        businesses.select(
            "business_id",
            F.explode(F.split(F.coalesce("categories", F.lit("")), ",")).alias("category"),
        )
        .select("business_id", F.trim("category").alias("category"))
        .where(F.col("category") != "")
        .distinct()
    )


def content_based_predict(
    ratings: DataFrame,
    businesses: DataFrame,
    requests: DataFrame,
    shrinkage: float = DEFAULT_SHRINKAGE,
) -> DataFrame:
    """Category-profile predictions for every request row.

    ``ratings`` has ``user_id``, ``business_id`` and ``stars``; requests
    keep all their columns and gain ``prediction``.
    """
    cats = business_categories(businesses)
    imeans = item_means(ratings).select("business_id", F.col("mean_stars").alias("item_mean"))
    # The global mean as a scalar subquery: one value, no join needed.
    global_mean = ratings.select(F.avg("stars")).scalar()

    # Deviation of each rating from its business's mean, spread over the
    # business's categories.
    dev = ratings.join(imeans, "business_id").select(
        "user_id", "business_id", (F.col("stars") - F.col("item_mean")).alias("dev")
    )
    taste = (
        dev.join(cats, "business_id")
        .groupBy("user_id", "category")
        .agg(F.count(F.lit(1)).alias("n_uc"), F.sum("dev").alias("s_uc"))
    )
    category_means = (
        ratings.join(cats, "business_id")
        .groupBy("category")
        .agg(F.avg("stars").alias("category_mean"))
    )
    catalog_base = (
        cats.join(category_means, "category")
        .groupBy("business_id")
        .agg(F.avg("category_mean").alias("catalog_mean"))
    )

    cols = requests.columns
    pairs = requests.select("user_id", "business_id").where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    ).distinct()
    pair_taste = (
        pairs.join(cats, "business_id")
        .join(taste, ["user_id", "category"])
        .groupBy("user_id", "business_id")
        .agg(
            (F.sum("s_uc") / (F.sum("n_uc") + F.lit(float(shrinkage)))).alias("taste")
        )
    )
    return (
        requests.join(imeans, "business_id", "left")
        .join(catalog_base, "business_id", "left")
        .join(pair_taste, ["user_id", "business_id"], "left")
        .select(
            *cols,
            (
                F.coalesce(F.col("item_mean"), F.col("catalog_mean"), global_mean)
                + F.coalesce("taste", F.lit(0.0))
            ).alias("prediction"),
        )
    )
