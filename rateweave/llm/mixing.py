"""Mixing document sources to target weights by Poisson replication.

A source's repetition rate is the number of times its documents must appear
on average for the source to reach its target share.  Every document draws
its own count from a Poisson distribution with that mean, so shares come out
right for any rate, whole or not, and no source has to be sorted or counted
off.  The draw inverts the distribution at a hash of the document, so a rerun
gives the same corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rateweave.llm.common import materialize


# The rates of up to so many sources are sent to all executors, some ten megabytes.
MAX_BROADCAST_SOURCES = 100_000


def poisson_quantile(uniform: np.ndarray, mean: float) -> np.ndarray:
    """The Poisson counts at the given quantiles (each in [0, 1))."""
    if not mean > 0:
        return np.zeros(len(uniform), np.int64)
    reach = 12 * math.sqrt(mean) + 30
    first = max(0, int(mean - reach))
    counts = np.arange(first, int(mean + reach) + 1)
    start = first * math.log(mean) - mean - math.lgamma(first + 1)
    log_chance = start + np.concatenate(([0.0], np.cumsum(math.log(mean) - np.log(counts[1:]))))
    return first + np.searchsorted(np.cumsum(np.exp(log_chance))[:-1], uniform, side="right")


@F.arrow_udf(LongType())
def _draw(uniform: pa.Array, mean: pa.Array) -> pa.Array:
    uniform, mean = uniform.to_numpy(), mean.to_numpy()
    counts = np.zeros(len(uniform), np.int64)
    for rate in np.unique(mean):
        counts[mean == rate] = poisson_quantile(uniform[mean == rate], float(rate))
    return pa.array(counts)


def repetition_rates(
    docs: DataFrame, source: str = "source", targets: Mapping[str, float] | None = None, power: float = 0.5
) -> DataFrame:
    """Mean repetitions (``rate``) of each source's documents.

    ``targets`` gives sources their weights; those not named get none.
    Without it, a source's weight is its number of documents to ``power``:
    1 keeps the mix, 0 makes all sources equal.  Rates keep the corpus at its
    expected size.  Documents with a null source are one source of their own.
    """
    counts = materialize(docs.groupBy(F.col(source).alias("mixed_source")).agg(F.count("*").alias("n")))
    if targets is None:
        weight = F.pow("n", F.lit(power))
    else:
        weight = F.lit(0.0)
        for name, value in targets.items():
            weight = F.when(F.col("mixed_source") == name, F.lit(float(value))).otherwise(weight)
    weighted = counts.withColumn("weight", weight)
    total = weighted.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    scale = total.n / total.weight if total.weight else 0.0
    return weighted.select("mixed_source", (F.col("weight") * scale / F.col("n")).alias("rate"))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(1 << 53)


def mix_sources(
    docs: DataFrame,
    targets: Mapping[str, float] | None = None,
    power: float = 0.5,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """``docs`` with each document repeated to reach the target mix, shuffled.

    See ``repetition_rates`` for ``targets`` and ``power``.  Columns stay as
    they are; a document drawn k times gives k equal rows, and one drawn zero
    times none.  Rows of equal id draw the same count.  The order is random
    over the whole corpus and the same for the same seed.
    """
    row, order, mixed, rate = "__repetition", "__order", "__mixed_source", "__rate"
    rates = materialize(repetition_rates(docs, source, targets, power).toDF(mixed, rate))
    if rates.count() <= MAX_BROADCAST_SOURCES:
        # Texts then stay where they are until the final shuffle.
        rates = F.broadcast(rates)
    drawn = docs.join(rates, F.col(source).eqNullSafe(F.col(mixed))).withColumn(
        row, _draw(_uniform(F.lit(seed), F.col(doc_id).cast("string")), F.col(rate))
    )
    return (
        drawn.where(F.col(row) > 0)
        .withColumn(row, F.explode(F.sequence(F.lit(1).cast("long"), F.col(row))))
        .withColumn(order, F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.col(row)))
        .select(*docs.columns, order)
        .repartition(order)
        .sortWithinPartitions(order)
        .select(*docs.columns)
    )
