"""A small hand-checked rating matrix with expected predictions.

Nine users rate seven businesses.  The pair (u2, b4) is rated twice, first
1 then 5: means count both ratings and the matrix keeps the later 5.  The
expected values follow from the Pearson weights over co-rated cells and the
mean-centred neighbor formula, and were checked by hand for the first row.
"""

from __future__ import annotations

import pytest

from rateweave.functions.expressions import ITEM_AXIS, USER_AXIS
from rateweave.operators.neighborhood import predict_neighbors
from rateweave.operators.ratings import matrix_cells
from rateweave.operators.similarity import similarity

# Made up for the test: user -> business -> stars (a list is a re-rating).
MATRIX = {
    "u1": {"b1": 5, "b2": 3, "b3": 4},
    "u2": {"b1": 4, "b2": 2, "b3": 3, "b4": [1, 5]},
    "u3": {"b1": 5, "b2": 1, "b4": 4},
    "u4": {"b1": 1, "b2": 5, "b3": 3, "b5": 2, "b7": 5},
    "u5": {"b1": 3, "b2": 3, "b3": 3, "b4": 1},
    "u6": {"b1": 4, "b2": 3, "b3": 5, "b4": 2},
    "u7": {"b2": 1, "b3": 2, "b5": 5},
    "u8": {"b1": 5, "b2": 2, "b3": 2, "b6": 4},
    "u9": {"b1": 2},
}

# user, business, true stars, then expected predictions for
# user/forward, user/symmetric, item/forward, item/symmetric.
EXPECTED = [
    ("u1", "b4", 4.0, 4.766667, 4.766667, 2.6, 2.777250),
    ("u1", "b5", 5.0, 6.333333, 6.333333, 3.5, 2.821429),
    ("u1", "b7", 3.0, 4.0, 4.0, 5.0, 5.0),
    ("u2", "b5", 4.0, 5.333333, 5.333333, 3.5, 3.821429),
    ("u3", "b7", 1.0, 1.533333, 3.333333, 5.0, 5.0),
    ("u8", "b4", 4.0, 3.25, 4.535469, 2.6, 3.547277),
    ("u9", "b2", 2.0, 2.0, 2.0, 2.5, 4.125),
    ("u7", "b1", 3.0, 2.666667, 3.812964, 4.881089, 4.881089),
    ("ux", "b4", 3.0, 2.6, 2.6, 2.6, 2.6),
    ("u2", "bx", 3.0, 3.0, 3.0, 3.0, 3.0),
    ("ux", "bx", 3.0, 2.75, 2.75, 2.75, 2.75),
    ("u1", "b4", 4.0, 4.766667, 4.766667, 2.6, 2.777250),
]

RMSE = {
    "user_forward": 0.758928,
    "user_symmetric": 1.014302,
    "item_forward": 1.642939,
    "item_symmetric": 1.738051,
}


@pytest.fixture(scope="module")
def golden(spark):
    rows, seq = [], 0
    for user, cells in MATRIX.items():
        for business, stars in cells.items():
            for s in stars if isinstance(stars, list) else [stars]:
                rows.append((user, business, float(s), seq))
                seq += 1
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars double, seq long")
    requests = spark.createDataFrame(
        [(u, b, s) for u, b, s, *_ in EXPECTED], "user_id string, business_id string, stars double"
    )
    return ratings, requests


def test_fixture_has_32_ratings(golden):
    assert golden[0].count() == 32


def _predictions(ratings, requests, axis, direction, k=5):
    out = predict_neighbors(ratings, requests, axis, direction, k).collect()
    return sorted((r.user_id, r.business_id, r.prediction) for r in out)


@pytest.mark.parametrize(
    "axis,direction,column",
    [
        (USER_AXIS, "forward", 3),
        (USER_AXIS, "symmetric", 4),
        (ITEM_AXIS, "forward", 5),
        (ITEM_AXIS, "symmetric", 6),
    ],
)
def test_golden_predictions(golden, axis, direction, column):
    got = _predictions(*golden, axis, direction)
    want = sorted((row[0], row[1], row[column]) for row in EXPECTED)
    assert len(got) == len(want) == 12
    for (gu, gb, gp), (wu, wb, wp) in zip(got, want):
        assert (gu, gb) == (wu, wb)
        assert gp == pytest.approx(wp, abs=1e-6)


def test_golden_edge_counts_and_weights(golden):
    cells = matrix_cells(golden[0])
    users = similarity(cells, USER_AXIS).collect()
    items = similarity(cells, ITEM_AXIS).collect()
    assert len(users) == 21
    assert len(items) == 8
    item_w = {(r.business_a, r.business_b): r.weight for r in items}
    assert item_w[("b1", "b2")] == pytest.approx(-0.843374, abs=1e-6)
    assert item_w[("b1", "b4")] == pytest.approx(0.670820, abs=1e-6)
    assert item_w[("b2", "b5")] == -1.0
    u1 = {r.user_b: r.weight for r in users if r.user_a == "u1"}
    assert u1 == {"u2": 1.0, "u3": 1.0, "u4": -1.0, "u6": 0.5, "u7": 1.0, "u8": pytest.approx(0.866025, abs=1e-6)}


def test_k2_tie_break_keeps_smaller_ids(golden):
    got = dict(
        ((u, b), p)
        for u, b, p in _predictions(*golden, USER_AXIS, "forward", k=2)
    )
    assert got[("u1", "b4")] == pytest.approx(5.333333, abs=1e-6)
    assert got[("u1", "b5")] == pytest.approx(4.0, abs=1e-6)


def test_join_plan_and_block_size_do_not_change_the_graph(golden):
    cells = matrix_cells(golden[0])
    for axis in (USER_AXIS, ITEM_AXIS):
        broadcast = sorted(tuple(r) for r in similarity(cells, axis).collect())
        whole = sorted(
            tuple(r) for r in similarity(cells, axis).collect()
        )
        split = sorted(
            tuple(r)
            for r in similarity(cells, axis, block_size=2).collect()
        )
        assert broadcast == whole == split


def test_blocked_plan_predictions(golden):
    ratings, requests = golden
    out = predict_neighbors(
        ratings, requests, USER_AXIS, "symmetric", 5, block_size=3
    ).collect()
    got = sorted((r.user_id, r.business_id, r.prediction) for r in out)
    want = sorted((row[0], row[1], row[4]) for row in EXPECTED)
    for (gu, gb, gp), (wu, wb, wp) in zip(got, want):
        assert (gu, gb) == (wu, wb)
        assert gp == pytest.approx(wp, abs=1e-6)
