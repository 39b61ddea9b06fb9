"""Dense integer ids, which matrix factorization needs.

Users and businesses are numbered 0..n-1 in ascending binary order of their
ids.  A global ``row_number`` would sort every id in one task, and
``StringIndexer`` keeps all labels on the driver; instead the distinct ids
are range-partitioned and sorted within partitions, each partition counts
its ids, and a running sum over those per-partition counts (one row per
partition) gives every partition its first number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateweave.session import checkpointed


def dense_index(ids: DataFrame, column: str, num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``column`` densely from 0.

    Returns ``column`` and ``idx`` (int).  The numbering is each id's rank in
    binary string order, which does not depend on how the range partitioner
    draws its boundaries.  The numbered partitions are checkpointed before
    they are used twice, so both uses see one materialized numbering.
    """
    spark = ids.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        ids.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .repartitionByRange(num_partitions, column)
        .sortWithinPartitions(column)
        .select(
            column,
            F.spark_partition_id().alias("pid"),
            F.monotonically_increasing_id().alias("mid"),
        )
    )
    local = checkpointed(local)
    counts = local.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid")
    )
    # One row per partition: a window over all of them is tiny.
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "pid", "first_mid", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    return local.join(F.broadcast(starts), "pid").select(
        column,
        (F.col("start") + F.col("mid") - F.col("first_mid")).cast("int").alias("idx"),
    )


def user_index(ratings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``user_id`` -> ``idx`` for every user with a rating."""
    return dense_index(ratings, "user_id", num_partitions)


def business_index(ratings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``business_id`` -> ``idx`` for every business with a rating."""
    return dense_index(ratings, "business_id", num_partitions)


def encode_ratings(
    ratings: DataFrame, users: DataFrame, items: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Replace both ids of each rating with their dense numbers."""
    keep = list(keep or [])
    u = users.select("user_id", F.col("idx").alias("user_idx"))
    b = items.select("business_id", F.col("idx").alias("business_idx"))
    return ratings.join(u, "user_id").join(b, "business_id").select(
        *keep, "user_idx", "business_idx", "stars"
    )


def encode_requests(requests: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add dense numbers to request rows; unseen or NULL ids become -1."""
    cols = requests.columns
    u = users.select("user_id", F.col("idx").alias("user_idx"))
    b = items.select("business_id", F.col("idx").alias("business_idx"))
    return (
        requests.join(u, "user_id", "left")
        .join(b, "business_id", "left")
        .select(
            *cols,
            F.coalesce("user_idx", F.lit(-1)).cast("int").alias("user_idx"),
            F.coalesce("business_idx", F.lit(-1)).cast("int").alias("business_idx"),
        )
    )
