"""Comparing whole rating profiles gives the exact graph and lists."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rateweave.functions.expressions import USER_AXIS
from rateweave.operators import profiles as pr
from rateweave.operators.similarity import (
    FORWARD,
    SYMMETRIC,
    axis_profiles,
    neighbor_lists,
    similarity,
    similarity_edges,
    top_k_neighbors,
)


@pytest.fixture(scope="module")
def cells(spark):
    # Made up for the test: one business that everybody rated, and few others.
    rng = random.Random(7)
    rows = [(f"u{u}", "hot", float(rng.randint(1, 5))) for u in range(300)]
    rows += [(f"u{u}", f"b{b}", float(rng.randint(1, 5))) for u in range(300) for b in rng.sample(range(25), 3)]
    return spark.createDataFrame(rows, "user_id string, business_id string, stars double").cache()


@pytest.mark.parametrize("direction", [FORWARD, SYMMETRIC])
@pytest.mark.parametrize("block_size", [7, 10**6])
def test_lists_that_end_early_equal_the_ranked_graph(cells, direction, block_size):
    graph = similarity(cells, USER_AXIS)
    want = top_k_neighbors(similarity_edges(graph, USER_AXIS, direction), USER_AXIS, 3).collect()
    got = neighbor_lists(axis_profiles(cells, USER_AXIS), USER_AXIS, direction, 3, block_size).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_few_sources_share_the_others_among_tasks(spark, cells):
    profiles = axis_profiles(cells, USER_AXIS)
    whole = neighbor_lists(profiles, USER_AXIS, SYMMETRIC).where("user_id in ('u3', 'u77')").collect()
    some = spark.createDataFrame([("u3",), ("u77",), ("new",), (None,)], "user_id string")
    lists = neighbor_lists(profiles, USER_AXIS, SYMMETRIC, sources=some)
    assert len(whole) == 10
    assert sorted(map(tuple, lists.collect())) == sorted(map(tuple, whole))


def test_no_row_per_corated_pair_is_shuffled(cells):
    plan = similarity(cells, USER_AXIS)._jdf.queryExecution().executedPlan().toString()
    after_comparison = plan[: plan.index("MapInArrow")]
    assert "Exchange" not in after_comparison and "Join" not in after_comparison


def test_a_finished_member_meets_nobody_else():
    import pyarrow as pa

    def some(first, n):
        columns = [pa.array(range(first, first + n), pa.int32()), [f"{i:03}" for i in range(first, first + n)]]
        return pr.Profiles(
            [pa.RecordBatch.from_arrays([columns[0], pa.array(columns[1]), pa.array([[0, 1]] * n, pa.list_(pa.int32())), pa.array([[1.0, 5.0]] * n)], ["idx", "id", "vias", "stars"])]
        )

    tile = pr.Tile(some(0, 4), True, 2, None)
    assert list(tile.meet(some(0, 50))) == []
    assert not tile.unfinished.any()
    assert tile.lists().column("neighbor_id").to_pylist()[:2] == ["001", "002"]


def test_large_overlaps_keep_equal_weights_equal():
    x = np.array([3, 4, 5, 3, 5, 5, 1, 1.0])
    y = np.array([2, 3, 4, 1, 2, 3, 5, 3.0])
    sums = np.array([8, x.sum(), y.sum(), (x * y).sum(), (x * x).sum(), (y * y).sum()])
    once, often = (pr.pearson(*(sums[:, None] * times)) for times in (1, 1001))
    assert once[0] == often[0]
