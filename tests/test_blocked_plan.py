"""The blocked pair join, the plan used when the matrix is too big to
broadcast, gives exactly the graph and predictions the reference SQL states.

Tiny blocks force every busy business to be split into many blocks, so the
hot-group split is exercised on the real tables.
"""

from __future__ import annotations

import os

import pytest

from rateweave.functions.expressions import ITEM_AXIS, USER_AXIS
from rateweave.operators.neighborhood import predict_neighbors
from rateweave.operators.ratings import matrix_cells
from rateweave.operators.similarity import corated_pairs, similarity
from rateweave.plans import neighbors
from rateweave.plans.common import load_rating_log, load_requests
from tests.conftest import duck_rows, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "axis,sql",
    [(USER_AXIS, neighbors.USER_SIMILARITY_SQL), (ITEM_AXIS, neighbors.ITEM_SIMILARITY_SQL)],
    ids=["user", "item"],
)
def test_blocked_similarity_matches_sql(spark, data_dir, folder, axis, sql):
    base = os.path.join(data_dir, folder)
    cells = matrix_cells(load_rating_log(spark, base))
    got = similarity(cells, axis, block_size=4).collect()
    assert same_rows(got, duck_rows(base, sql))


def test_blocked_corated_pairs_match_sql(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    cells = matrix_cells(load_rating_log(spark, base))
    got = corated_pairs(cells, USER_AXIS, block_size=5).collect()
    want = duck_rows(base, neighbors.CORATED_USER_PAIRS_SQL)
    assert len(got) == len(want)
    assert same_rows(got, want)


@pytest.mark.parametrize(
    "axis,direction,sql",
    [
        (USER_AXIS, "forward", neighbors.PREDICT_USER_CF_SQL),
        (ITEM_AXIS, "symmetric", neighbors.PREDICT_ITEM_CF_SYMMETRIC_SQL),
    ],
    ids=["user-forward", "item-symmetric"],
)
def test_blocked_predictions_match_sql(spark, data_dir, axis, direction, sql):
    base = os.path.join(data_dir, "odd")
    got = predict_neighbors(
        load_rating_log(spark, base),
        load_requests(spark, base),
        axis,
        direction,
        block_size=8,
        keep=["user_id", "business_id"],
    ).select("user_id", "business_id", "prediction")
    assert same_rows(got.collect(), duck_rows(base, sql))


def test_forward_lists_limited_to_sources_are_exact(spark, data_dir):
    from rateweave.operators.similarity import neighbors as top

    base = os.path.join(data_dir, "odd")
    cells = matrix_cells(load_rating_log(spark, base))
    # The users named in the requests, as a prediction job limits them.
    sources = load_requests(spark, base).select("user_id")
    kept = {r.user_id for r in sources.collect()}
    full = [
        tuple(r)
        for r in top(cells, USER_AXIS, "forward", block_size=6).collect()
        if r.user_id in kept
    ]
    limited = top(
        cells, USER_AXIS, "forward", block_size=6, sources=sources
    ).collect()
    assert full
    assert sorted(full) == sorted(tuple(r) for r in limited)
