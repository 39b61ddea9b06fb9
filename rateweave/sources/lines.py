"""Raw comma-separated rating, request and prediction files.

Files arrive as lines: ``file`` (path), ``line_no`` (1-based within the file)
and ``value`` (the text without its terminator).  ``read_lines`` turns text
files into that form; the line tables of a folder already have it.

``ordered_lines`` reads text files in one pass: its ``line_no`` puts lines in
order, but is no count.  Reading ratings, requests and predictions needs no more
than that; numbers to show to people need ``read_lines``.

Parsing follows the files' simple format: no quoting and no trimming of ids,
split at every comma, fields taken by position, extra fields ignored.  The
header is the first line of the first file, and every copy of it is
dropped.  Malformed lines are not fatal: they go to a quarantine with the
reason, so one bad line does not stop a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateweave.functions.expressions import decimal_or_null, is_blank, split_fields

LINE_COLUMNS = ["file", "line_no", "value"]


def _text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file, split and increasing id.

    Files in subfolders, such as appended prediction runs, are read as well.
    """
    return spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        "value",
    )


def ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files once, as (file, line_no, value) with ``line_no`` a place in order.

    The place is where the line's split starts in the file and the line's
    increasing id, which orders the lines of one split.
    """
    return _text(spark, path).select("file", F.struct("block", "mid").alias("line_no"), "value")


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of the first text file that has one, without reading further."""
    text = spark.read.option("recursiveFileLookup", True).text(path)
    for file in sorted(text.inputFiles()):
        # Paths without a host are written with three slashes here, with one there.
        same_file = F.col("_metadata.file_path").isin(file, file.replace(":///", ":/", 1))
        start = text.where(same_file & (F.col("_metadata.file_block_start") == 0)).head()
        if start is not None:
            return start["value"]
    return None


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file, line_no, value) with exact line numbers.

    Splits of one file are read in parallel.  Within a split, rows keep file
    order, so a line's position in its split is its increasing id minus the
    smallest id of the split.  A small aggregate (one row per split) gives
    each split's first line number, and a join adds it back.  The scan is
    deterministic, so a re-executed task numbers the same lines the same way.
    """
    raw = _text(spark, path)
    splits = raw.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = splits.select(
        "file",
        "block",
        "first_mid",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    return raw.join(starts, ["file", "block"]).select(
        "file",
        (F.col("before") + F.col("mid") - F.col("first_mid") + 1).alias("line_no"),
        "value",
    )


def header_line(lines: DataFrame) -> Column:
    """The value of the first line of the first file, as a scalar subquery."""
    return lines.select(
        F.min(F.struct("file", "line_no", "value"))["value"]
    ).scalar()


def without_header(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Drop every line equal to the header (the first line of the first file).

    Without a known ``header`` it is looked up among all lines.
    """
    return lines.where(F.col("value") != (header_line(lines) if header is None else F.lit(header)))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def training_reason(fields: Column) -> Column:
    """Why a training line is malformed, NULL when it is a rating."""
    return (
        F.when(is_blank(F.col("value")), F.lit("blank"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(decimal_or_null(_field(fields, 2)).isNull(), F.lit("bad_rating"))
    )


def _parsed_training(lines: DataFrame, header: str | None) -> DataFrame:
    fields = split_fields(F.col("value"))
    return without_header(lines, header).select(
        "file",
        "line_no",
        "value",
        _field(fields, 0).alias("user_id"),
        _field(fields, 1).alias("business_id"),
        decimal_or_null(_field(fields, 2)).alias("stars"),
        training_reason(fields).alias("reason"),
    )


def parse_training_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Well-formed training lines as typed rating rows, repeats included."""
    return (
        _parsed_training(lines, header)
        .where(F.col("reason").isNull())
        .select("file", "line_no", "user_id", "business_id", "stars")
    )


def quarantine_training_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Every malformed training line with its reason."""
    return (
        _parsed_training(lines, header)
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "value", "reason")
    )


def _parsed_requests(lines: DataFrame, header: str | None) -> DataFrame:
    fields = split_fields(F.col("value"))
    reason = F.when(is_blank(F.col("value")), F.lit("blank")).when(
        F.size(fields) < 2, F.lit("too_few_fields")
    )
    return without_header(lines, header).select(
        "file",
        "line_no",
        "value",
        _field(fields, 0).alias("user_id"),
        _field(fields, 1).alias("business_id"),
        decimal_or_null(_field(fields, 2)).alias("stars"),
        reason.alias("reason"),
    )


def parse_request_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Request lines as (user, business) rows with the true rating if given."""
    return (
        _parsed_requests(lines, header)
        .where(F.col("reason").isNull())
        .select("file", "line_no", "user_id", "business_id", "stars")
    )


def quarantine_request_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Request lines that cannot name a user and a business."""
    return (
        _parsed_requests(lines, header)
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "value", "reason")
    )


def _parsed_predictions(lines: DataFrame, *more: Column) -> DataFrame:
    fields = split_fields(F.col("value"))
    prediction = decimal_or_null(_field(fields, 2))
    reason = F.when(is_blank(F.col("value")), F.lit("blank")).when(
        F.size(fields) < 3, F.lit("too_few_fields")
    ).when(prediction.isNull(), F.lit("bad_prediction"))
    return lines.where(_field(fields, 0) != F.lit("user_id")).select(
        "file",
        "line_no",
        "value",
        _field(fields, 0).alias("user_id"),
        _field(fields, 1).alias("business_id"),
        prediction.alias("prediction"),
        reason.alias("reason"),
        *more,
    )


def read_prediction_lines(lines: DataFrame) -> DataFrame:
    """Earlier prediction output as typed rows; every header copy skipped.

    A header copy is any line whose first field is exactly ``user_id``,
    which catches the spaced header and each appended repeat of it.
    """
    return (
        _parsed_predictions(lines)
        .where(F.col("reason").isNull())
        .select("file", "line_no", "user_id", "business_id", "prediction")
    )


# Lines numbered together when runs are counted; a longer file takes several tasks.
LINES_PER_CHUNK = 1 << 17


def prediction_runs(lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Prediction rows with the ``run`` of their file that wrote them.

    Each appended run starts with a header copy, so a line's run is the number
    of copies before it.  They are counted per chunk of a file first; a line
    then only needs those of its own chunk.
    """
    header = _field(split_fields(F.col("value")), 0) == F.lit("user_id")
    chunked = lines.withColumn("chunk", F.floor(F.col("line_no") / lines_per_chunk))
    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        chunked.groupBy("file", "chunk")
        .agg(F.count_if(header).alias("n"))
        .select("file", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.count_if(header).over(Window.partitionBy("file", "chunk").orderBy("line_no"))
    numbered = chunked.withColumn("within", within).join(before, ["file", "chunk"])
    return (
        _parsed_predictions(numbered, (F.col("before") + F.col("within")).cast("int").alias("run"))
        .where(F.col("reason").isNull())
        .select("file", "run", "line_no", "user_id", "business_id", "prediction")
    )


def quarantine_prediction_lines(lines: DataFrame) -> DataFrame:
    """Prediction lines that are not headers and cannot be parsed."""
    return (
        _parsed_predictions(lines)
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "value", "reason")
    )


def training_ratings(parsed: DataFrame) -> DataFrame:
    """Parsed training rows as a rating log; later lines win in the matrix."""
    return parsed.select(
        "user_id",
        "business_id",
        "stars",
        F.struct("file", "line_no").alias("seq"),
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Training files at ``path`` as a rating log (later lines win in the matrix)."""
    return training_ratings(parse_training_lines(ordered_lines(spark, path), first_line(spark, path)))


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Request files at ``path`` as (user_id, business_id, stars) rows."""
    return parse_request_lines(ordered_lines(spark, path), first_line(spark, path)).select(
        "user_id", "business_id", "stars"
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """A prediction folder written earlier, as typed rows with their positions."""
    return read_prediction_lines(ordered_lines(spark, path))
