"""Writing prediction files.

Output is a folder of comma-separated part files.  Each part file starts
with the header ``user_id, business_id, prediction`` (spaces after the
commas) followed by ``user_id,business_id,prediction`` lines: ids verbatim,
no quoting, predictions unrounded.

A run is all-or-nothing.  It is written to a hidden folder beside the target,
with the lines it could not use in a ``_quarantine`` folder inside, and becomes
visible by a single rename.  The first run becomes the target folder; an
appended run becomes a subfolder of it, named so that later runs sort last.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREDICTION_HEADER = ["user_id", " business_id", " prediction"]

QUARANTINE_FOLDER = "_quarantine"

WRITE_MODES = ("errorifexists", "error", "append")


def _write_csv(predictions: DataFrame, path: str) -> None:
    out = predictions.select(
        F.col("user_id").alias(PREDICTION_HEADER[0]),
        F.col("business_id").alias(PREDICTION_HEADER[1]),
        F.col("prediction").cast("string").alias(PREDICTION_HEADER[2]),
    )
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def publish(fs, make_path, staging, target, mode: str) -> None:
    """Make a finished run visible under ``target`` by renaming its folder.

    If another run creates the target at the last moment, the rename puts this
    one inside it under its hidden name; it is then given a visible one, or
    taken back where an existing target is refused.
    """
    run = make_path(target, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    if fs.exists(target):
        if mode != "append":
            raise FileExistsError(f"output folder already exists: {target}")
        place = run
    else:
        place = target
    if not fs.rename(staging, place):
        raise IOError(f"could not move output into {target}")
    hidden = make_path(place, staging.getName())
    if fs.exists(hidden):
        if mode != "append":
            fs.delete(hidden, True)
            raise FileExistsError(f"output folder was created by another run: {target}")
        if not fs.rename(hidden, run):
            raise IOError(f"could not move output into {target}")


def write_predictions(
    df: DataFrame, path: str, mode: str = "errorifexists", quarantined: DataFrame | None = None
) -> None:
    """Write (user_id, business_id, prediction) rows as prediction files.

    ``mode`` is ``errorifexists`` (refuse an existing folder) or ``append``
    (add a run, with its own headers, to those that are there).
    ``quarantined`` rows are stored as parquet along with the run.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = df.sparkSession
    make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = make_path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    if mode != "append" and fs.exists(target):
        raise FileExistsError(f"output folder already exists: {path}")
    staging = make_path(target.getParent(), f".{target.getName()}.staging-{uuid.uuid4().hex}")
    try:
        _write_csv(df, staging.toString())
        if quarantined is not None:
            quarantined.write.parquet(f"{staging.toString()}/{QUARANTINE_FOLDER}")
        publish(fs, make_path, staging, target, mode)
    finally:
        if fs.exists(staging):
            fs.delete(staging, True)
