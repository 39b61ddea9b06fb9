"""ALS: the learned factors obey the regularized least-squares law, and the
model beats the global mean on a planted low-rank matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateweave.operators.als import REG_PARAM, fit_als, predict_als
from rateweave.operators.encoding import dense_index


@pytest.fixture(scope="module")
def planted(spark):
    # Made up for the test: a rank-2 matrix plus small noise.
    rng = np.random.default_rng(7)
    users, items, rank = 60, 40, 2
    u = rng.normal(0, 1, (users, rank))
    v = rng.normal(0, 1, (items, rank))
    rows, held = [], []
    for i in range(users):
        for j in range(items):
            if rng.random() < 0.5:
                r = float(3.0 + u[i] @ v[j] + rng.normal(0, 0.1))
                target = held if rng.random() < 0.1 else rows
                # ids beyond simple integers, to check string ids work
                target.append((f"user-{i:03d}", f"biz-{j:03d}", r))
    # a re-rated pair: both ratings are observations
    rows.append(rows[0][:2] + (rows[0][2] + 1.0,))
    schema = "user_id string, business_id string, stars double"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(held, schema)


def test_user_factors_solve_their_normal_equations(planted):
    train, _ = planted
    model = fit_als(train, num_blocks=3)
    x = {r.user_id: np.array(r.factors) for r in model.user_factors.collect()}
    y = {r.business_id: np.array(r.factors) for r in model.item_factors.collect()}
    assert all(len(f) == 8 and np.isfinite(f).all() for f in list(x.values()) + list(y.values()))
    by_user: dict[str, list] = {}
    for r in train.collect():
        by_user.setdefault(r.user_id, []).append((r.business_id, r.stars))
    worst = 0.0
    for user, obs in by_user.items():
        ys = np.array([y[b] for b, _ in obs])
        rs = np.array([s for _, s in obs])
        a = ys.T @ ys + REG_PARAM * len(obs) * np.eye(8)
        b = ys.T @ rs
        worst = max(worst, float(np.max(np.abs(a @ x[user] - b)) / max(1.0, np.max(np.abs(b)))))
    assert worst < 1e-4


def test_als_beats_the_global_mean_on_held_out_ratings(planted):
    train, held = planted
    preds = predict_als(train, held).where(F.col("warm"))
    mean = train.agg(F.avg("stars")).first()[0]
    rows = preds.select("stars", "prediction").collect()
    assert len(rows) > 50
    als_rmse = np.sqrt(np.mean([(r.stars - r.prediction) ** 2 for r in rows]))
    mean_rmse = np.sqrt(np.mean([(r.stars - mean) ** 2 for r in rows]))
    assert als_rmse < mean_rmse


def test_cold_rows_get_exact_fallbacks(spark, planted):
    train, _ = planted
    requests = spark.createDataFrame(
        [("nobody", "biz-001"), ("user-001", "nothing"), ("nobody", "nothing"), (None, "biz-001")],
        "user_id string, business_id string",
    )
    got = {(r.user_id, r.business_id): (r.prediction, r.source) for r in predict_als(train, requests).collect()}
    item_mean = train.where("business_id = 'biz-001'").agg(F.avg("stars")).first()[0]
    user_mean = train.where("user_id = 'user-001'").agg(F.avg("stars")).first()[0]
    assert got[("nobody", "biz-001")] == (pytest.approx(item_mean), "item_mean")
    assert got[("user-001", "nothing")] == (pytest.approx(user_mean), "user_mean")
    assert got[("nobody", "nothing")] == (2.75, "default")
    assert got[(None, "biz-001")] == (pytest.approx(item_mean), "item_mean")


def test_dense_index_follows_binary_order(spark):
    ids = ["b", "a", "B", "é", "a ", "10", "9", None, "a"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r.id for r in dense_index(df, "id", num_partitions=3).orderBy("idx").collect()]
    want = sorted({i for i in ids if i is not None}, key=lambda s: s.encode("utf-8"))
    assert got == want
    idx = sorted(r.idx for r in dense_index(df, "id", num_partitions=3).collect())
    assert idx == list(range(len(want)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_rmse_beats_the_global_mean_on_the_tables(spark, data_dir, folder):
    import os

    from rateweave.operators.als import warm_scores
    from rateweave.plans.common import load_ratings

    ratings = load_ratings(spark, os.path.join(data_dir, folder)).select(
        "user_id", "business_id", "stars"
    )
    model = fit_als(ratings)
    mean = ratings.agg(F.avg("stars")).first()[0]
    row = warm_scores(model, ratings).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("stars") - F.col("prediction")) ** 2)).alias("als"),
        F.sqrt(F.avg((F.col("stars") - F.lit(mean)) ** 2)).alias("mean"),
    ).first()
    assert row.n == ratings.count()
    assert row.als < row.mean
