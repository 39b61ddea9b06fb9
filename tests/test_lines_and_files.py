"""Raw line parsing, text-file reading, prediction writing and the job."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rateweave.plans.jobs import check_method, predict_from_lines, run_job
from rateweave.sources import lines as ln
from rateweave.sources.sinks import write_predictions

# Made-up training lines covering each malformed case.
TRAIN = [
    "user_id,business_id,stars",
    "u1,b1,4.0",
    "u2,b1, 4",
    "u3,b3,4,extra",
    "u4,b4",
    "u4,b4,abc",
    "",
    "   ",
    "user_id,business_id,stars",
    '"u5",b1,5.0',
    "u6,b2,nan",
    "u6,b2,inf",
    "u6,b2,4.0.1",
    "u7,b2,.5",
    "u8,b2,1e1",
    "u9,b2,",
    "u1,b1,2.0",
]


def lines_df(spark, values, file="f-000.csv"):
    rows = [(file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no long, value string")


def test_training_lines_split_into_ratings_and_quarantine(spark):
    lines = lines_df(spark, TRAIN)
    good = {(r.line_no, r.user_id, r.business_id, r.stars) for r in ln.parse_training_lines(lines).collect()}
    bad = {(r.line_no, r.reason) for r in ln.quarantine_training_lines(lines).collect()}
    assert good == {
        (2, "u1", "b1", 4.0),
        (3, "u2", "b1", 4.0),
        (4, "u3", "b3", 4.0),
        (10, '"u5"', "b1", 5.0),
        (14, "u7", "b2", 0.5),
        (15, "u8", "b2", 10.0),
        (17, "u1", "b1", 2.0),
    }
    assert bad == {
        (5, "too_few_fields"),
        (6, "bad_rating"),
        (7, "blank"),
        (8, "blank"),
        (11, "bad_rating"),
        (12, "bad_rating"),
        (13, "bad_rating"),
        (16, "bad_rating"),
    }
    # Every line is a rating, a quarantined line or a header copy.
    assert len(good) + len(bad) + 2 == len(TRAIN)


def test_header_comes_from_the_first_file(spark):
    first = [(f"a.csv", 1, "h1,h2,h3"), ("a.csv", 2, "u,b,1"), ("b.csv", 1, "h1,h2,h3"), ("b.csv", 2, "v,c,2")]
    lines = spark.createDataFrame(first, "file string, line_no long, value string")
    rows = ln.parse_training_lines(lines).collect()
    assert sorted(r.user_id for r in rows) == ["u", "v"]


def test_request_lines_accept_two_fields(spark):
    lines = lines_df(spark, ["user_id,business_id,stars", "u1,b1", "u2,b2,3.0", "u3", "", "u4,b4,x", "u1,b1"])
    good = sorted((r.user_id, r.business_id, r.stars) for r in ln.parse_request_lines(lines).collect())
    assert good == [("u1", "b1", None), ("u1", "b1", None), ("u2", "b2", 3.0), ("u4", "b4", None)]
    bad = sorted((r.line_no, r.reason) for r in ln.quarantine_request_lines(lines).collect())
    assert bad == [(4, "too_few_fields"), (5, "blank")]


def test_prediction_lines_skip_every_header_copy(spark):
    lines = lines_df(
        spark,
        [
            "user_id, business_id, prediction",
            "u1,b1,3.5",
            "u2,b2,2.1E-4",
            "user_id, business_id, prediction",
            "u1,b1,4.5",
            "u3,b3,oops",
        ],
    )
    rows = sorted((r.line_no, r.prediction) for r in ln.read_prediction_lines(lines).collect())
    assert rows == [(2, 3.5), (3, 2.1e-4), (5, 4.5)]
    assert [r.line_no for r in ln.quarantine_prediction_lines(lines).collect()] == [6]


def test_read_lines_numbers_lines_exactly_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    expected = []
    for name, n in [("a.csv", 5000), ("b.csv", 37)]:
        with open(os.path.join(folder, name), "w") as fh:
            for i in range(n):
                fh.write(f"u{i},b{i % 7},{i % 5 + 1}\n")
                expected.append((name, i + 1, f"u{i},b{i % 7},{i % 5 + 1}"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = [
            (os.path.basename(r.file), r.line_no, r.value)
            for r in ln.read_lines(spark, folder).collect()
        ]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == sorted(expected)


def test_files_of_many_splits_are_read_in_one_pass(spark):
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    open(os.path.join(folder, "a.csv"), "w").close()
    with open(os.path.join(folder, "b c.csv"), "w") as fh:
        fh.write("user,business,stars\n" + "".join(f"u{i % 3},b,{i % 5 + 1}\n" for i in range(4999)))
    with open(os.path.join(folder, "d.csv"), "w") as fh:
        fh.write("user,business,stars\nu0,b,4.5\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert ln.first_line(spark, folder) == "user,business,stars"
        ratings = ln.read_ratings(spark, folder)
        plan = ratings._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan text") == 1 and "Join" not in plan
        assert ratings.count() == 5000
        last = ratings.groupBy("user_id").agg(F.max_by("stars", "seq").alias("stars")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {f"u{i % 3}": i % 5 + 1.0 for i in range(4999)} | {"u0": 4.5}
    assert {r.user_id: r.stars for r in last} == expected


def test_write_predictions_round_trip_and_append(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="preds-", dir="/tmp"), "out")
    df = spark.createDataFrame(
        [("u1", "b1 ", 3.25), ('"u2"', "b2", 1e-4), ("", "b3", 7.5)],
        "user_id string, business_id string, prediction double",
    )
    write_predictions(df, out)
    with pytest.raises(FileExistsError):
        write_predictions(df, out)
    texts = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as fh:
                texts.append(fh.read().splitlines())
    for lines in texts:
        assert lines[0] == "user_id, business_id, prediction"
    body = sorted(line for lines in texts for line in lines[1:])
    assert body == sorted(['u1,b1 ,3.25', '"u2",b2,1.0E-4', ",b3,7.5"])
    write_predictions(df, out, mode="append")
    back = ln.read_prediction_lines(ln.read_lines(spark, out)).collect()
    assert len(back) == 6
    assert sorted({(r.user_id, r.business_id, r.prediction) for r in back}) == sorted(
        {("u1", "b1 ", 3.25), ('"u2"', "b2", 1e-4), ("", "b3", 7.5)}
    )
    assert not [n for n in os.listdir(os.path.dirname(out)) if "staging" in n]


def test_method_is_checked_before_anything_runs(spark):
    with pytest.raises(ValueError):
        check_method(4)
    with pytest.raises(ValueError):
        run_job(spark, "/nonexistent/train", "/nonexistent/req", 0, "/nonexistent/out")


def test_job_writes_every_request_line(spark):
    folder = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    train = os.path.join(folder, "train.csv")
    req = os.path.join(folder, "req.csv")
    with open(train, "w") as fh:
        fh.write("\n".join(TRAIN) + "\n")
    with open(req, "w") as fh:
        fh.write("user_id,business_id\nu1,b1\nu2,b9\nzz,b1\nzz,zz\nu1,b1\nbad\n")
    for method in (1, 2, 3):
        out = os.path.join(folder, f"out{method}")
        run_job(spark, train, req, method, out)
        rows = ln.read_prediction_lines(ln.read_lines(spark, out)).collect()
        got = sorted((r.user_id, r.business_id) for r in rows)
        assert got == sorted([("u1", "b1"), ("u2", "b9"), ("zz", "b1"), ("zz", "zz"), ("u1", "b1")])
        by_pair = {(r.user_id, r.business_id): r.prediction for r in rows}
        assert by_pair[("zz", "zz")] == 2.75
        assert by_pair[("u2", "b9")] == 4.0
        quarantined = spark.read.parquet(out + "/_quarantine").count()
        assert quarantined == 9


def test_predict_from_lines_means_count_every_line(spark):
    lines = lines_df(spark, ["user_id,business_id,stars", "a,x,1", "a,x,5", "b,y,3"])
    reqs = lines_df(spark, ["user_id,business_id", "a,z", "c,x"], file="r.csv")
    got = {(r.user_id, r.business_id): r.prediction for r in predict_from_lines(lines, reqs, 2).collect()}
    assert got == {("a", "z"): 3.0, ("c", "x"): 3.0}


def test_query_runner_resolves_and_writes(spark, data_dir):
    from rateweave.plans.run import resolve, run_query

    with pytest.raises(ValueError):
        resolve("os.system")
    with pytest.raises(ValueError):
        resolve("ratings._private")
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="runner-", dir="/tmp"), "means")
    run_query(spark, "ratings.user_means", base).write.parquet(out)
    assert spark.read.parquet(out).count() == run_query(spark, "ratings.user_means", base).count()


def test_stopped_append_leaves_the_earlier_run_alone(spark):
    folder = tempfile.mkdtemp(prefix="preds-", dir="/tmp")
    out = os.path.join(folder, "out")
    schema = "user_id string, business_id string, prediction double"
    first = spark.createDataFrame([("u", "b", 1.0)], schema)
    write_predictions(first, out)
    before = sorted(os.listdir(out))
    # The quarantine fails after the predictions are written.
    failing = first.select(F.raise_error(F.lit("stopped for the test")).cast("string").alias("value"))
    with pytest.raises(Exception, match="stopped for the test"):
        write_predictions(first, out, "append", failing)
    assert sorted(os.listdir(out)) == before and os.listdir(folder) == ["out"]


def test_damaged_prediction_lines_are_listed_with_reason(spark):
    from rateweave.sources.lines import quarantine_prediction_lines

    # Made-up lines, damaged on purpose.
    values = ["user_id, business_id, prediction", "u,b,3.5", "u,b", " ", "u,b,nan", 'u,b,"3.5"', "u,b, 4 ,", "u;b;3"]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file string, line_no long, value string")
    got = {r.line_no: r.reason for r in quarantine_prediction_lines(lines).collect()}
    assert got == {2: "too_few_fields", 3: "blank", 4: "bad_prediction", 5: "bad_prediction", 7: "too_few_fields"}
