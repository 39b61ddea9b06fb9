"""Recommendation lists and live scoring on small, made-up ratings."""

from __future__ import annotations

import random

import pytest

from rateweave.functions.expressions import USER_AXIS
from rateweave.operators.neighborhood import predict_neighbors
from rateweave.operators.ratings import matrix_cells
from rateweave.operators.recommendation import recommend_businesses
from rateweave.operators.similarity import coded_similarity
from tests.conftest import same_rows

SCHEMA = "user_id string, business_id string, stars double, seq long"


@pytest.fixture(scope="module")
def log(spark):
    """One business nearly everyone rated, and one user who rated nearly all."""
    rng = random.Random(3)
    pairs = {(f"u{u}", f"b{rng.randrange(30)}") for u in range(60) for _ in range(6)}
    pairs |= {(f"u{u}", "b0") for u in range(55)} | {("u0", f"b{b}") for b in range(28)}
    return spark.createDataFrame(
        [(u, b, float(rng.randint(1, 5)), i) for i, (u, b) in enumerate(sorted(pairs))], SCHEMA
    )


def test_hand_made_recommendation(spark):
    # a and b agree on u1..u3, so b is a's only neighbor; u4 rated b alone.
    stars = {"u1": (5, 4), "u2": (1, 2), "u3": (3, 3), "u4": (None, 4)}
    rows = [
        (u, b, float(s), 0) for u, two in stars.items() for b, s in zip("ab", two) if s is not None
    ]
    got = recommend_businesses(spark.createDataFrame(rows, SCHEMA)).collect()
    # Mean of a is 3; u4 rated b 4, which is 0.75 above its mean.
    assert [tuple(r) for r in got] == [("u4", "a", 1, pytest.approx(3.75), 1)]


def test_lists_hold_the_best_predictions_of_all_unrated_pairs(spark, log):
    got = recommend_businesses(log, n=4, block_size=3).collect()
    rated = {(r.user_id, r.business_id) for r in log.collect()}
    users, items = {u for u, _ in rated}, {b for _, b in rated}
    unrated = [(u, b) for u in users for b in items if (u, b) not in rated]
    requests = spark.createDataFrame(unrated, "user_id string, business_id string")
    from rateweave.operators.neighborhood import predict_item_cf

    best = {}
    for r in predict_item_cf(log, requests).where("source = 'neighbors'").collect():
        best.setdefault(r.user_id, []).append((-round(r.prediction, 9), r.business_id))
    want = [(u, b, i, -p) for u, found in best.items() for i, (p, b) in enumerate(sorted(found)[:4], 1)]
    assert same_rows([tuple(r)[:4] for r in got], want)


def test_candidates_of_popular_businesses_are_not_shuffled(spark, log):
    plan = recommend_businesses(log)._jdf.queryExecution().executedPlan().toString()
    # Candidates are scored and cut to the best in one step, the last one.
    assert "Exchange" not in plan.split("MapInArrow")[0]


def test_tied_candidates_go_to_the_smaller_id_across_many_batches(spark, log):
    whole = recommend_businesses(log, n=3).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        assert same_rows(recommend_businesses(log, n=3, block_size=7).collect(), whole)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_few_requested_users_get_the_same_predictions(spark, log):
    pairs = [("u3", "b7"), ("u3", "b7"), ("u0", "b29"), ("u59", "b0"), ("new", "b0"), (None, "b1"), ("u5", None)]
    requests = spark.createDataFrame(pairs, "user_id string, business_id string")
    whole = predict_neighbors(log, requests, USER_AXIS, "symmetric")
    few = predict_neighbors(log, requests, USER_AXIS, "symmetric", few_requested=True, block_size=4)
    assert same_rows(few.collect(), whole.collect())


def test_only_pairs_of_requested_users_are_formed(spark, log):
    some = spark.createDataFrame([("u7",), ("u9",)], "user_id string")
    graph = coded_similarity(matrix_cells(log), USER_AXIS, sources=some, both_ways=True)
    ends = graph.decode(graph.edges, "a", "user_id").select("user_id").distinct().collect()
    assert {r.user_id for r in ends} == {"u7", "u9"}
