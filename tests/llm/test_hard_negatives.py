"""Hard negatives against a search over all pairs of rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rateweave.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, codes string, score string"


def plain_search(rows) -> Counter:
    """The result by its definition, with every id divisible by ten as an anchor."""
    usable = [
        (i, np.floor(256 * np.array(v, np.float32).astype(float)), label)
        for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    size = max((len(v) for _, v, _ in usable), default=0)
    usable = [(i, np.pad(v, (0, size - len(v))), label) for i, v, label in usable]
    out = Counter()
    for a, (i, v, label) in enumerate(usable):
        if i % 10:
            continue
        scores = sorted(
            (-int(v @ w), j, other == label) for b, (j, w, other) in enumerate(usable) if b != a
        )
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            fits = [s for s in scores if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out.update((i, positive, r, j, -p, -s) for r, (s, j, _) in enumerate(fits, 1))
    return out


@pytest.fixture(scope="module")
def rows():
    """Clusters, copies, ties, odd vectors, a repeated id and a label with one row."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    out = [
        (i, (centres[i % 6] + rng.normal(size=20) * rng.choice([0.1, 0.6])).tolist(), int(rng.integers(3)))
        for i in range(400)
    ]
    out += [(i, out[i % 7][1], int(i % 3)) for i in range(400, 440)]
    out += [(i, [float(i % 2)] * 20, i % 2) for i in range(440, 461)]
    out += [(470, [0.0] * 20, 1), (480, [1.0, 2.0], 1), (481, [], 2), (490, [0.5] * 20, 9)]
    out += [(500, None, 1), (510, [None] + [1.0] * 19, 1), (520, [math.nan] * 20, 1)]
    out += [(530, [math.inf] + [1.0] * 19, 1), (540, [1.0] * 20, None), (20, [0.3] * 20, 0)]
    return [(*r, "r", "c", "s") for r in out]


def mined(df) -> Counter:
    return Counter(tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())


@pytest.mark.parametrize("block_values", [1 << 19, 20 * 60])
def test_result_equals_a_search_over_all_pairs(spark, rows, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    assert mined(spark.createDataFrame(rows, SCHEMA)) == plain_search(rows)


def test_intervals_hold_every_score_and_rule_out_distant_rows(rows):
    rng = np.random.default_rng(8)
    size = 100
    centres = rng.normal(size=(2, size))
    vectors = [(centres[i % 2] + rng.normal(size=size) * 0.05).tolist() for i in range(200)]
    encoded = hard_negatives.encoder(size).func(pa.array(vectors)).flatten()
    columns = {"row": range(200), "vec_id": range(200), "label": [0] * 200, "vector": vectors}
    table = pa.table({**columns, **dict(zip(["codes", "along", "across"], encoded))})
    block = hard_negatives.Block(table, size)
    for anchor in block.vectors[:20]:
        low, high = block.intervals(anchor)
        scores = block.scores(anchor, np.arange(200))
        assert (low <= scores).all() and (scores <= high).all()
        assert (high < np.sort(low)[-5]).sum() == 100


def test_empty_tables_and_no_anchors(spark, rows):
    assert mined(spark.createDataFrame([], SCHEMA)) == Counter()
    some = spark.createDataFrame([r for r in rows if r[0] % 10], SCHEMA)
    assert mined(some) == Counter()
