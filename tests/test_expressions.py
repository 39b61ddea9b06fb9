"""Pearson weights from running sums, in exact arithmetic where ratings are whole."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rateweave.functions.expressions import pearson_weight

FIELDS = ["n", "sx", "sy", "sxy", "sxx", "syy"]


def sums(xs, ys, times=1):
    return [
        len(xs) * times,
        *(float(times * v) for v in (
            sum(xs), sum(ys), sum(x * y for x, y in zip(xs, ys)), sum(x * x for x in xs), sum(y * y for y in ys)
        )),
    ]


def weights(spark, rows):
    df = spark.createDataFrame(rows, "n long, sx double, sy double, sxy double, sxx double, syy double")
    return [r[0] for r in df.select(pearson_weight(*[F.col(f) for f in FIELDS])).collect()]


def test_equal_correlations_are_bit_equal_at_any_size(spark):
    rng = random.Random(1)
    vectors = [([3, 4, 5, 3, 5, 5, 1, 1], [2, 3, 4, 1, 2, 3, 5, 3])]
    vectors += [([rng.randint(1, 5) for _ in range(8)], [rng.randint(1, 5) for _ in range(8)]) for _ in range(60)]
    times = [1, 2, 7, 899, 1001, 50_021, 1_000_003]
    got = weights(spark, [sums(*v, t) for v in vectors for t in times])
    for i in range(len(vectors)):
        assert len(set(got[i * len(times) : (i + 1) * len(times)])) == 1


def test_weights_follow_the_definition(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        n = rng.choice([1, 2, 3, 10, 3000])
        step = rng.choice([1, 0.5, 0.1])
        rows.append([[rng.randint(1, 5) * step for _ in range(n)] for _ in "xy"])
    for (xs, ys), got in zip(rows, weights(spark, [sums(*r) for r in rows])):
        xs, ys = ([Fraction(v).limit_denominator(10) for v in side] for side in (xs, ys))
        n, sx, sy = len(xs), sum(xs), sum(ys)
        c = n * sum(x * y for x, y in zip(xs, ys)) - sx * sy
        v = (n * sum(x * x for x in xs) - sx * sx) * (n * sum(y * y for y in ys) - sy * sy)
        if c and v:
            assert got == pytest.approx(math.copysign(math.sqrt(c * c / v), c), abs=1e-9)
        elif all(x.denominator <= 2 for x in xs + ys):
            assert got is None
