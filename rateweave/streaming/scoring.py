"""Scoring a stream of requests against a fixed user-based model.

The model (means, the rating matrix and each user's top-k forward
neighbors) is built once from the ratings and written to a folder, so that
micro-batches read small, already computed tables instead of recomputing
the similarity graph.  Each batch is scored with the batch operators and
written to its own folder with mode ``overwrite``: a batch re-run after a
failure replaces its own output, so every request row is scored exactly
once.  Repeated request rows each get their own prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rateweave.functions.expressions import USER_AXIS
from rateweave.operators.neighborhood import assemble_predictions, neighbor_adjustments
from rateweave.operators.ratings import item_means, matrix_cells, user_means
from rateweave.operators.similarity import DEFAULT_K, FORWARD, neighbors
from rateweave.streaming.common import write_batch


@dataclass
class UserModel:
    user_means: DataFrame
    item_means: DataFrame
    cells: DataFrame
    topk: DataFrame


def build_user_model(
    ratings: DataFrame, folder: str, direction: str = FORWARD, k: int = DEFAULT_K
) -> UserModel:
    """Compute and write the model tables, then read them back."""
    spark = ratings.sparkSession
    matrix_cells(ratings).write.mode("overwrite").parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    parts = {
        "user_means": user_means(ratings),
        "item_means": item_means(ratings),
        "topk": neighbors(cells, USER_AXIS, direction, k),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in parts}
    return UserModel(cells=cells, **tables)


def score_batch(model: UserModel, requests: DataFrame) -> DataFrame:
    """User-based predictions for a batch of request rows."""
    adj = neighbor_adjustments(requests, model.topk, model.cells, model.user_means, USER_AXIS)
    return assemble_predictions(
        requests, adj, model.user_means, model.item_means, USER_AXIS,
        keep=["user_id", "business_id"],
    ).select("user_id", "business_id", "prediction")


def start_scoring(
    requests: DataFrame,
    model: UserModel,
    out_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one prediction per streamed request row to ``out_table``."""
    writer = (
        requests.select("user_id", "business_id")
        .writeStream.foreachBatch(
            lambda df, batch_id: write_batch(score_batch(model, df), out_table, batch_id)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def scored_rows(spark: SparkSession, out_table: str) -> DataFrame:
    """Every prediction written so far."""
    from rateweave.streaming.common import read_batches

    return read_batches(
        spark, out_table, "user_id string, business_id string, prediction double"
    ).select("user_id", "business_id", "prediction")
