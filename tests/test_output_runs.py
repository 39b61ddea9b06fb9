"""Prediction folders over several runs: publishing, completing and scoring."""

from __future__ import annotations

import os
import tempfile

import pytest

from rateweave.operators.als import tune_als
from rateweave.plans.jobs import complete_run, run_job
from rateweave.sources import lines as ln
from rateweave.sources import sinks

PREDICTIONS = "user_id string, business_id string, prediction double"


@pytest.mark.parametrize("mode", ["append", "errorifexists"])
def test_run_that_loses_the_race_for_its_folder_is_not_lost(spark, mode):
    out = os.path.join(tempfile.mkdtemp(prefix="race-", dir="/tmp"), "out")
    make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    real = make_path(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    class OtherRunFirst:
        """Creates the target just before the first rename, as another run would."""

        def rename(self, source, place):
            if not os.path.exists(out):
                sinks.write_predictions(spark.createDataFrame([("first", "b", 1.0)], PREDICTIONS), out)
            return real.rename(source, place)

        def __getattr__(self, name):
            return getattr(real, name)

    staging = make_path(os.path.dirname(out), ".out.staging-made-up")
    sinks._write_csv(spark.createDataFrame([("second", "b", 2.0)], PREDICTIONS), staging.toString())
    if mode == "append":
        sinks.publish(OtherRunFirst(), make_path, staging, make_path(out), mode)
    else:
        with pytest.raises(FileExistsError):
            sinks.publish(OtherRunFirst(), make_path, staging, make_path(out), mode)
    users = {r.user_id for r in ln.read_predictions(spark, out).collect()}
    assert users == ({"first", "second"} if mode == "append" else {"first"})
    assert not [n for n in os.listdir(out) + os.listdir(os.path.dirname(out)) if "staging" in n]


def test_completing_twice_adds_pairs_once(spark):
    folder = tempfile.mkdtemp(prefix="complete-", dir="/tmp")
    files = {
        "train.csv": ["user_id,business_id,stars", "u1,b1,5", "u1,b2,3", "u2,b1,4", "u2,b2,2", "u2,b3,1"],
        "first.csv": ["user_id,business_id", "u1,b3"],
        "later.csv": ["user_id,business_id", "u1,b3", "u9,b1", "u9,b1", "u2,zz"],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    train, first, later = (os.path.join(folder, name) for name in files)
    out = os.path.join(folder, "out")
    run_job(spark, train, first, 2, out)
    before = {r.prediction for r in ln.read_predictions(spark, out).collect()}
    got = sorted(tuple(r) for r in complete_run(spark, train, later, out).collect())
    assert got == [("u1", "b3", before.pop(), False), ("u2", "zz", pytest.approx(7 / 3), True), ("u9", "b1", 4.5, True)]
    names = sorted(os.listdir(out))
    again = complete_run(spark, train, later, out).collect()
    assert len(again) == 3 and not any(r.is_new for r in again)
    assert sorted(os.listdir(out)) == names


def test_als_tuning_rates_every_combination(spark):
    ratings = [(f"u{u}", f"b{b}", float(1 + (u + b) % 5)) for u in range(12) for b in range(8) if (u * b) % 3]
    schema = "user_id string, business_id string, stars double"
    log = spark.createDataFrame(ratings, schema)
    requests = spark.createDataFrame(
        [("u1", "b1", 3.0), ("u1", "b1", 3.0), ("u2", "b4", 1.0), ("new", "b1", 5.0), ("u1", "b2", None)], schema
    )
    got = tune_als(log, requests, ranks=(2, 4), reg_params=(0.1, 0.5)).collect()
    assert [(r.rank, r.reg, r.n) for r in got] == [(2, 0.1, 3), (2, 0.5, 3), (4, 0.1, 3), (4, 0.5, 3)]
    assert [r for r in got if r.is_best] == [min(got, key=lambda r: (r.rmse, r.rank, -r.reg))]
    none = tune_als(log, requests.where("false"), ranks=(2,), reg_params=(0.1,)).collect()
    assert [tuple(r) for r in none] == [(2, 0.1, 0, None, False)]
