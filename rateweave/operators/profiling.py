"""Profiles that size the work and check the inputs against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch sizes (log2 of the register count).  The relative
# standard error is about 1.04 / sqrt(2 ** lg_k): 1.15% at 13, so 3% is
# about 2.6 standard errors; 1.6% at 12, so 5% is about 3 of them.  Small
# cardinalities are counted exactly by the sketch's list and set modes.
DISTINCT_COUNT_LG_K = 13
RATERS_LG_K = 12


def approx_distinct(column, lg_k: int) -> "F.Column":
    """Estimated distinct values of ``column`` from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_counts(ratings: DataFrame, lg_k: int = DISTINCT_COUNT_LG_K) -> DataFrame:
    """Estimated distinct users, businesses and (user, business) pairs.

    One pass with three mergeable HyperLogLog sketches; each task ships a
    fixed-size sketch, whatever the skew of the ids.  The pair is sketched
    through a 64-bit hash of both ids, which no separator character can
    make ambiguous; its collisions are negligible next to the sketch error.
    """
    pair = F.xxhash64("user_id", "business_id")
    return ratings.agg(
        approx_distinct(F.col("user_id"), lg_k).alias("n_users"),
        approx_distinct(F.col("business_id"), lg_k).alias("n_businesses"),
        approx_distinct(pair, lg_k).alias("n_pairs"),
    )


def approx_raters_per_business(ratings: DataFrame, lg_k: int = RATERS_LG_K) -> DataFrame:
    """Estimated distinct raters per business, for finding hot businesses.

    The sketch aggregates partially, so a business holding a third of the
    ratings still sends one small sketch per map task to its reducer.
    """
    return ratings.groupBy("business_id").agg(
        approx_distinct(F.col("user_id"), lg_k).alias("n_raters")
    )


def orphan_businesses(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rated businesses with no catalog row (ids compared exactly).

    Ratings are counted per business first (partial aggregation absorbs a
    hot business), so the anti-join sees one row per rated business.
    """
    catalog = businesses.select("business_id").where(F.col("business_id").isNotNull())
    counts = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.join(catalog, "business_id", "left_anti")


def catalog_duplicates(businesses: DataFrame) -> DataFrame:
    """Catalog ids with more than one row, and how many values disagree."""
    return (
        businesses.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("is_open").alias("n_is_open_values"),
            F.count_distinct("name").alias("n_names"),
        )
        .where(F.col("n_rows") > 1)
    )
