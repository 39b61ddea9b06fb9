"""Queries over raw line tables: parsing, quarantines, earlier outputs, jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateweave.operators.evaluation import latest_per_pair, score_predictions, score_runs
from rateweave.operators.ratings import rating_matrix
from rateweave.plans.common import load_rating_log, load_requests
from rateweave.plans.jobs import complete_predictions, predict_and_write
from rateweave.plans.sql_common import (
    RATINGS_CTES,
    REQUEST_CTES,
    neighbor_prediction_ctes,
    with_ctes,
)
from rateweave.session import scratch_path
from rateweave.sources import lines as ln
from rateweave.sources.reviews import read_table


def _run(spark: SparkSession, base_dir: str, method: int) -> DataFrame:
    """The rows of a new prediction folder, written beside the checkpoints."""
    out = scratch_path(spark, "predictions")
    return predict_and_write(_train(spark, base_dir), _requests(spark, base_dir), method, out)


def _train(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "train_lines")


def _requests(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "request_lines")


def _predictions(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "prediction_lines")


def parse_training_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training lines as typed rating rows; headers dropped, bad lines aside."""
    return ln.parse_training_lines(_train(spark, base_dir))


def quarantine_training_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every malformed training line with its reason."""
    return ln.quarantine_training_lines(_train(spark, base_dir))


def parse_request_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request lines as (user, business) rows with an optional true rating."""
    return ln.parse_request_lines(_requests(spark, base_dir))


def quarantine_request_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request lines that cannot name a user and a business."""
    return ln.quarantine_request_lines(_requests(spark, base_dir))


def read_prediction_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier prediction files as typed rows, header copies skipped."""
    return ln.read_prediction_lines(_predictions(spark, base_dir))


def quarantine_prediction_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Damaged lines of files that stopped or hand-edited runs left, with the reason."""
    return ln.quarantine_prediction_lines(read_table(spark, base_dir, "stopped_run_lines"))


def latest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One prediction per pair: the last one written (file, then line)."""
    rows = ln.read_prediction_lines(_predictions(spark, base_dir))
    return latest_per_pair(rows, "file", "line_no")


def score_prediction_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of an earlier prediction file against the requests' true ratings."""
    latest = latest_predictions(spark, base_dir)
    return score_predictions(load_requests(spark, base_dir), latest)


def score_prediction_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of every run appended to the prediction files."""
    return score_runs(load_requests(spark, base_dir), ln.prediction_runs(_predictions(spark, base_dir)))


def complete_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier output completed by predictions for the requested pairs it lacks."""
    return complete_predictions(
        load_rating_log(spark, base_dir),
        load_requests(spark, base_dir),
        latest_predictions(spark, base_dir),
        scratch_path(spark, "completed"),
    )


def training_file_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per pair from training files: the last line wins."""
    ratings = ln.training_ratings(ln.parse_training_lines(_train(spark, base_dir)))
    return rating_matrix(ratings, count_name="n_lines")


def user_cf_predict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Method 2 over the line tables: user-based neighbors per request line."""
    return _run(spark, base_dir, 2)


def item_cf_predict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Method 3 over the line tables: item-based neighbors per request line."""
    return _run(spark, base_dir, 3)


def als_predict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Method 1 over the line tables: ALS with mean fallbacks per request line."""
    return _run(spark, base_dir, 1)


# Reference SQL stating the results of the queries above.

_DECIMAL = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'"


def _num(field: str) -> str:
    return (
        f"CASE WHEN regexp_matches({field}, {_DECIMAL}) "
        f"THEN CAST(trim(regexp_extract({field}, {_DECIMAL}, 1)) AS DOUBLE) END"
    )


def _lines_cte(table: str) -> str:
    return f"""
hdr AS (SELECT min({{'f': file, 'l': line_no, 'v': value}}).v AS h FROM {table}),
body AS (
  SELECT file, line_no, value, string_split(value, ',') AS f
  FROM {table} WHERE value <> (SELECT h FROM hdr)
)"""


def _training_ctes(table: str = "train_lines") -> str:
    return _lines_cte(table) + f""",
parsed AS (
  SELECT file, line_no, value, f[1] AS user_id, f[2] AS business_id,
         CASE WHEN len(f) >= 3 THEN {_num('f[3]')} END AS stars,
         CASE WHEN regexp_matches(value, '^\\s*$') THEN 'blank'
              WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN {_num('f[3]')} IS NULL THEN 'bad_rating' END AS reason
  FROM body
)"""


PARSE_TRAINING_LINES_SQL = "WITH " + _training_ctes() + """
SELECT file, line_no, user_id, business_id, stars FROM parsed WHERE reason IS NULL
"""

QUARANTINE_TRAINING_LINES_SQL = "WITH " + _training_ctes() + """
SELECT file, line_no, value, reason FROM parsed WHERE reason IS NOT NULL
"""

_REQUEST_CTES = _lines_cte("request_lines") + f""",
parsed AS (
  SELECT file, line_no, value, f[1] AS user_id, f[2] AS business_id,
         CASE WHEN len(f) >= 3 THEN {_num('f[3]')} END AS stars,
         CASE WHEN regexp_matches(value, '^\\s*$') THEN 'blank'
              WHEN len(f) < 2 THEN 'too_few_fields' END AS reason
  FROM body
)"""

PARSE_REQUEST_LINES_SQL = "WITH " + _REQUEST_CTES + """
SELECT file, line_no, user_id, business_id, stars FROM parsed WHERE reason IS NULL
"""

QUARANTINE_REQUEST_LINES_SQL = "WITH " + _REQUEST_CTES + """
SELECT file, line_no, value, reason FROM parsed WHERE reason IS NOT NULL
"""

_PREDICTION_CTES = f"""
pl AS (
  SELECT file, line_no, value, string_split(value, ',') AS f FROM prediction_lines
),
preds AS (
  SELECT file, line_no, f[1] AS user_id, f[2] AS business_id,
         {_num('f[3]')} AS prediction
  FROM pl WHERE f[1] <> 'user_id' AND len(f) >= 3 AND {_num('f[3]')} IS NOT NULL
)"""

READ_PREDICTION_LINES_SQL = "WITH " + _PREDICTION_CTES + """
SELECT * FROM preds
"""

_LATEST = """
latest AS (
  SELECT user_id, business_id,
         max({'f': file, 'l': line_no, 'p': prediction}).p AS prediction,
         count(*) AS n_lines
  FROM preds GROUP BY user_id, business_id
)"""

LATEST_PREDICTIONS_SQL = "WITH " + _PREDICTION_CTES + "," + _LATEST + """
SELECT * FROM latest
"""

SCORE_PREDICTION_FILE_SQL = "WITH " + _PREDICTION_CTES + "," + _LATEST + """,
truth AS (
  SELECT user_id, business_id, stars FROM requests
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
)
SELECT count(l.prediction) AS n, count(*) - count(l.prediction) AS n_missing,
       sqrt(avg((t.stars - l.prediction) * (t.stars - l.prediction))) AS rmse
FROM truth t LEFT JOIN latest l ON l.user_id = t.user_id AND l.business_id = t.business_id
"""

TRAINING_FILE_MATRIX_SQL = "WITH " + _training_ctes() + """
SELECT user_id, business_id,
       max({'f': file, 'l': line_no, 's': stars}).s AS stars, count(*) AS n_lines
FROM parsed WHERE reason IS NULL GROUP BY user_id, business_id
"""


def _job_sql(axis: str) -> str:
    # The neighborhood SQL reads views named ratings/requests; here they come
    # from the parsed lines.
    entity = "user" if axis == "user" else "item"
    return "WITH " + _training_ctes() + """,
ratings AS (
  SELECT user_id, business_id, stars, {'f': file, 'l': line_no} AS seq
  FROM parsed WHERE reason IS NULL
),
umeans AS (SELECT user_id, avg(stars) AS mean_stars FROM ratings GROUP BY user_id),
imeans AS (SELECT business_id, avg(stars) AS mean_stars FROM ratings GROUP BY business_id),
cells AS (
  SELECT user_id, business_id, max({'q': seq, 's': stars}).s AS stars
  FROM ratings GROUP BY user_id, business_id
),
rq_hdr AS (SELECT min({'f': file, 'l': line_no, 'v': value}).v AS h FROM request_lines),
rq AS (
  SELECT string_split(value, ',') AS f FROM request_lines
  WHERE value <> (SELECT h FROM rq_hdr)
),
requests AS (
  SELECT f[1] AS user_id, f[2] AS business_id, CAST(NULL AS DOUBLE) AS stars
  FROM rq WHERE len(f) >= 2
),
reqpairs AS (
  SELECT DISTINCT user_id, business_id FROM requests
),
req AS (
  SELECT r.user_id, r.business_id, r.stars,
         um.mean_stars AS user_mean, im.mean_stars AS item_mean,
         um.user_id IS NOT NULL AS user_seen, im.business_id IS NOT NULL AS business_seen
  FROM requests r
  LEFT JOIN umeans um ON um.user_id = r.user_id
  LEFT JOIN imeans im ON im.business_id = r.business_id
),""" + neighbor_prediction_ctes(entity, "forward", "pred") + """
SELECT user_id, business_id, prediction FROM pred
"""


USER_CF_PREDICT_JOB_SQL = _job_sql("user")
ITEM_CF_PREDICT_JOB_SQL = _job_sql("item")


SCORE_PREDICTION_RUNS_SQL = f"""
WITH numbered AS (
  SELECT file, line_no, value, string_split(value, ',') AS f,
         CAST(count(*) FILTER (WHERE string_split(value, ',')[1] = 'user_id')
           OVER (PARTITION BY file ORDER BY line_no) AS INTEGER) AS run
  FROM prediction_lines
),
parsed AS (
  SELECT file, run, line_no, f[1] AS user_id, f[2] AS business_id, {_num('f[3]')} AS prediction
  FROM numbered WHERE f[1] <> 'user_id' AND len(f) >= 3
),
last AS (
  SELECT file, run, user_id, business_id, max({{'l': line_no, 'p': prediction}}).p AS prediction
  FROM parsed WHERE prediction IS NOT NULL GROUP BY ALL
),
scored AS (
  SELECT l.file, l.run, count(*) AS n, sqrt(avg((r.stars - l.prediction) * (r.stars - l.prediction))) AS rmse
  FROM last l JOIN requests r ON r.user_id = l.user_id AND r.business_id = l.business_id
  WHERE r.stars IS NOT NULL AND NOT isnan(r.stars) GROUP BY ALL
)
SELECT l.file, l.run, count(*) AS n_pairs, coalesce(any_value(s.n), 0) AS n, any_value(s.rmse) AS rmse
FROM last l LEFT JOIN scored s ON s.file = l.file AND s.run = l.run GROUP BY l.file, l.run
"""

COMPLETE_PREDICTIONS_JOB_SQL = (
    with_ctes(
        f"earlier AS ({LATEST_PREDICTIONS_SQL})",
        RATINGS_CTES,
        """
missing AS (
  SELECT DISTINCT user_id, business_id, CAST(NULL AS DOUBLE) AS stars FROM requests r
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND user_id <> 'user_id'
    AND NOT regexp_matches(user_id || business_id, '[,\\r\\n]')
    AND NOT EXISTS (SELECT 1 FROM earlier e WHERE e.user_id = r.user_id AND e.business_id = r.business_id)
)""",
        REQUEST_CTES.replace("FROM requests", "FROM missing"),
        neighbor_prediction_ctes("user", "forward", "pred"),
    )
    + """
SELECT user_id, business_id, prediction, false AS is_new FROM earlier
UNION ALL SELECT user_id, business_id, prediction, true FROM pred
"""
)
