"""Approximate counts stay within their error bounds; approximate neighbors
carry exact weights; content-based predictions cover every request."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateweave.operators import profiling
from rateweave.operators.approx import approx_user_neighbors
from rateweave.operators.content import business_categories, content_based_predict
from rateweave.operators.ratings import matrix_cells
from rateweave.plans import neighbors
from rateweave.plans.common import load_businesses, load_rating_log, load_ratings, load_requests


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_counts_within_three_percent(spark, base):
    ratings = load_ratings(spark, base)
    est = profiling.approx_distinct_counts(ratings).first()
    exact = ratings.agg(
        F.count_distinct("user_id").alias("u"),
        F.count_distinct("business_id").alias("b"),
        F.count_distinct("user_id", "business_id").alias("p"),
    ).first()
    assert abs(est.n_users - exact.u) <= 0.03 * exact.u
    assert abs(est.n_businesses - exact.b) <= 0.03 * exact.b
    assert abs(est.n_pairs - exact.p) <= 0.03 * exact.p


def test_approx_raters_per_business(spark, base):
    ratings = load_ratings(spark, base)
    est = profiling.approx_raters_per_business(ratings)
    exact = ratings.groupBy("business_id").agg(F.count_distinct("user_id").alias("exact"))
    rows = est.join(exact, "business_id", "full").collect()
    assert all(r.n_raters is not None and r.exact is not None for r in rows)
    ok = [abs(r.n_raters - r.exact) <= max(2, 0.05 * r.exact) for r in rows]
    assert np.mean(ok) >= 0.95


def test_approx_neighbors_have_exact_weights(spark, base):
    cells = matrix_cells(load_rating_log(spark, base))
    exact = {(r.user_a, r.user_b): r.weight for r in neighbors.user_similarity(spark, base).collect()}
    approx = approx_user_neighbors(cells, group_size=16).collect()
    assert approx
    for r in approx:
        key = (min(r.user_id, r.neighbor_id), max(r.user_id, r.neighbor_id))
        assert exact[key] == r.weight
    assert max(r.rank for r in approx) <= 5


def test_approx_neighbors_equal_exact_without_hot_businesses(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    cells = matrix_cells(load_rating_log(spark, base))
    approx = {tuple(r)[:4] for r in approx_user_neighbors(cells, group_size=10**9).collect()}
    exact = {tuple(r) for r in neighbors.user_neighbors_symmetric(spark, base).collect()}
    assert approx == exact


def test_approx_neighbors_are_nearly_as_similar_as_exact_ones(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = neighbors.user_neighbors_symmetric(spark, base).collect()
    found = approx_user_neighbors(matrix_cells(load_rating_log(spark, base)), group_size=64).collect()
    weights = {(r.user_id, r.rank): r.weight for r in found}
    as_good = [weights.get((r.user_id, r["rank"]), -2) >= r.weight - 1e-9 for r in exact]
    assert np.mean(as_good) >= 0.9


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_approx_neighbors_find_the_exact_ones_at_every_size(spark, data_dir, size):
    base = os.path.join(data_dir, size)
    exact = {(r.user_id, r.neighbor_id) for r in neighbors.user_neighbors_symmetric(spark, base).collect()}
    found = {(r.user_id, r.neighbor_id) for r in neighbors.approx_user_neighbors(spark, base).collect()}
    assert len(exact & found) >= 0.99 * len(exact)


def test_content_based_covers_every_request(spark, base):
    requests = load_requests(spark, base)
    preds = content_based_predict(
        load_rating_log(spark, base), load_businesses(spark, base), requests
    )
    rows = preds.collect()
    assert len(rows) == requests.count()
    assert all(r.prediction is not None and np.isfinite(r.prediction) for r in rows)


def test_content_based_uses_categories_for_unrated_businesses(spark):
    # Made up for the test: two categories with clearly different ratings.
    ratings = spark.createDataFrame(
        [("u1", "p1", 5.0, 0), ("u2", "p1", 4.0, 1), ("u1", "s1", 1.0, 2), ("u2", "s1", 2.0, 3)],
        "user_id string, business_id string, stars double, seq long",
    )
    catalog = spark.createDataFrame(
        [("p1", "Pizza, Bars"), ("s1", "Salons"), ("p2", "Pizza"), ("p2", "Pizza")],
        "business_id string, categories string",
    )
    assert business_categories(catalog).count() == 4
    req = spark.createDataFrame([("u3", "p2"), ("u3", "s1")], "user_id string, business_id string")
    got = {r.business_id: r.prediction for r in content_based_predict(ratings, catalog, req).collect()}
    assert got["p2"] == pytest.approx(4.5)
    assert got["s1"] == pytest.approx(1.5)
