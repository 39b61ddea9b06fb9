"""The batch prediction job: training and request files in, predictions out.

``run_job`` is the entry point a scheduler calls.  Method 1 is ALS, method 2
user-based neighbors and method 3 item-based neighbors (both with forward
edges, k = 5).  Each training line is one
rating: means count every line, and the matrix cell of a pair is its last
line (largest file, then line number).  Malformed lines are written to a
quarantine folder instead of failing the job.

Command line::

    python -m rateweave.plans.jobs TRAIN_PATH REQUEST_PATH METHOD OUT_PATH [--append]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.functions.expressions import ITEM_AXIS, USER_AXIS
from rateweave.operators.als import predict_als
from rateweave.operators.evaluation import latest_per_pair
from rateweave.operators.neighborhood import predict_neighbors, requested_pairs
from rateweave.operators.similarity import DEFAULT_K, FORWARD, materialize
from rateweave.sources import lines as ln
from rateweave.sources.sinks import write_predictions

METHODS = {1: "als", 2: "user", 3: "item"}


def check_method(method: int) -> int:
    if method not in METHODS:
        raise ValueError(f"method must be 1 (ALS), 2 (user-based) or 3 (item-based), not {method!r}")
    return method


def predict(
    ratings: DataFrame,
    requests: DataFrame,
    method: int,
    k: int = DEFAULT_K,
    direction: str = FORWARD,
) -> DataFrame:
    """Predictions for every requested pair from a rating log.

    Returns ``user_id``, ``business_id`` (as given) and ``prediction``.
    """
    check_method(method)
    # The methods read the ratings several times; the lines are parsed once.
    ratings = materialize(ratings)
    requests = requests.select("user_id", "business_id")
    if method == 1:
        out = predict_als(ratings, requests)
    else:
        axis = USER_AXIS if method == 2 else ITEM_AXIS
        out = predict_neighbors(ratings, requests, axis, direction, k)
    return out.select("user_id", "business_id", "prediction")


def predict_from_lines(
    train_lines: DataFrame,
    request_lines: DataFrame,
    method: int,
    k: int = DEFAULT_K,
    direction: str = FORWARD,
) -> DataFrame:
    """``predict`` for every well-formed request line."""
    ratings = ln.training_ratings(ln.parse_training_lines(train_lines))
    return predict(ratings, ln.parse_request_lines(request_lines), method, k, direction)


def quarantine(
    train_lines: DataFrame,
    request_lines: DataFrame,
    train_header: str | None = None,
    request_header: str | None = None,
) -> DataFrame:
    """Malformed training and request lines with their reasons."""
    return ln.quarantine_training_lines(train_lines, train_header).select(
        F.lit("training").alias("input"), "*"
    ).unionByName(
        ln.quarantine_request_lines(request_lines, request_header).select(
            F.lit("requests").alias("input"), "*"
        )
    )


def predict_and_write(
    train_lines: DataFrame,
    request_lines: DataFrame,
    method: int,
    out_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Predict with ``method``, write the prediction folder and return its rows.

    The output folder is refused if it exists unless ``mode='append'``.
    Predictions and malformed lines become visible together, or not at all.
    """
    predictions = materialize(predict_from_lines(train_lines, request_lines, method))
    write_predictions(predictions, out_path, mode, quarantine(train_lines, request_lines))
    return predictions


def is_writable() -> "F.Column":
    """Whether a (user, business) pair can be read back from its prediction line."""
    breaks = F.lit(r"[,\r\n]")
    return (
        (F.col("user_id") != "user_id")
        & ~F.regexp_like("user_id", breaks)
        & ~F.regexp_like("business_id", breaks)
    )


def complete_predictions(
    ratings: DataFrame, requests: DataFrame, earlier: DataFrame, out_path: str
) -> DataFrame:
    """Predict the requested pairs that earlier output lacks, as one more run.

    ``earlier`` has one prediction per pair.  Only the missing pairs are
    predicted, by user-based neighbors with forward edges, and written to
    ``out_path`` beside the runs that are there.  Pairs that a line cannot hold
    go to that run's quarantine.  If no pair is missing, nothing is written.

    Returns the completed output, with ``is_new`` for the pairs added.
    """
    earlier = earlier.select("user_id", "business_id", "prediction")
    missing = materialize(
        requested_pairs(requests).join(earlier, ["user_id", "business_id"], "left_anti")
    )
    if missing.isEmpty():
        return earlier.withColumn("is_new", F.lit(False))
    predicted = predict_neighbors(ratings, missing.where(is_writable()), USER_AXIS, FORWARD)
    added = materialize(predicted.select("user_id", "business_id", "prediction"))
    write_predictions(added, out_path, "append", missing.where(~is_writable()))
    return earlier.withColumn("is_new", F.lit(False)).unionByName(
        added.withColumn("is_new", F.lit(True))
    )


def complete_run(spark: SparkSession, train_path: str, request_path: str, out_path: str) -> DataFrame:
    """``complete_predictions`` for text files and the prediction folder of earlier runs."""
    earlier = latest_per_pair(ln.read_predictions(spark, out_path), "file", "line_no")
    ratings = materialize(ln.read_ratings(spark, train_path))
    # The new run goes into the folder that the earlier ones are read from.
    return complete_predictions(ratings, ln.read_pairs(spark, request_path), materialize(earlier), out_path)


def run_job(
    spark: SparkSession,
    train_path: str,
    request_path: str,
    method: int,
    out_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """``predict_and_write`` for text files.

    The method is checked before anything is read or written.  Only malformed
    lines are numbered, for the quarantine.
    """
    check_method(method)
    ratings, requests = ln.read_ratings(spark, train_path), ln.read_pairs(spark, request_path)
    predictions = materialize(predict(ratings, requests, method))
    malformed = quarantine(
        ln.read_lines(spark, train_path),
        ln.read_lines(spark, request_path),
        ln.first_line(spark, train_path),
        ln.first_line(spark, request_path),
    )
    write_predictions(predictions, out_path, mode, malformed)
    return predictions


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("train_path")
    parser.add_argument("request_path")
    parser.add_argument("method", type=int)
    parser.add_argument("out_path")
    parser.add_argument("--append", action="store_true")
    args = parser.parse_args(argv)
    check_method(args.method)
    from rateweave.session import build_session

    spark = build_session(app_name=f"rateweave-method-{args.method}")
    run_job(
        spark,
        args.train_path,
        args.request_path,
        args.method,
        args.out_path,
        "append" if args.append else "errorifexists",
    )


if __name__ == "__main__":
    main()
