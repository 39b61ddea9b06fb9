"""Hard negatives for training embeddings: rows of another label that score well.

For every anchor, its best rows of the same label are the positives.  Around
each positive, the best rows of other labels are kept whose score lies within a
band below the positive's: close enough to be hard, not so close that they may
be unlabelled positives.

All rows are indexed by one-bit codes.  A vector is rotated, and a code holds
the sign of each component.  Stored with it is how much of the vector lies
along the code; what lies across it gets a further code, and so on.  The parts
along the codes give an estimate of any inner product from counts of common
bits; what is left in the end adds at most its length times what the anchor has
across the last code (Cauchy-Schwarz).  That interval always holds the true
score, so rows whose interval cannot matter are left out, and the others are
scored exactly.

Anchors meet all rows in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.llm.common import materialize, write_and_read

# Components are scaled and rounded down, so that scores are whole numbers.
SCALE = 256
N_POSITIVES = 5
N_NEGATIVES = 10
# The band for negatives, in hundredths of the positive's score.
LOWEST, HIGHEST = 30, 90

# Vector components in one block of rows, and in one block of anchors.
BLOCK_VALUES = 1 << 19

# One-bit codes for each vector.  Each leaves about 0.6 of the length before it.
N_CODES = 4

# Bits that an anchor's rotated components are rounded to.
ANCHOR_BITS = 6

CODE_TYPE = (
    T.StructType()
    .add("codes", T.BinaryType())
    .add("along", T.ArrayType(T.DoubleType()))
    .add("across", T.DoubleType())
)


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same on every executor."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def scaled(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to one size."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy().astype(float))
    return out


def encoder(size: int) -> Callable[[Column], Column]:
    """A function that gives vectors their codes."""
    turn = rotation(size)

    @F.arrow_udf(CODE_TYPE)
    def encode(vectors: pa.Array) -> pa.Array:
        left = scaled(vectors, size) @ turn
        codes = np.zeros((len(left), N_CODES, 8 * math.ceil(size / 64)), np.uint8)
        along = np.empty((len(left), N_CODES))
        for i in range(N_CODES):
            bits = np.packbits(left > 0, axis=1)
            codes[:, i, : bits.shape[1]] = bits
            mean = np.abs(left).mean(axis=1)
            along[:, i] = mean * math.sqrt(size)
            left -= np.where(left > 0, 1, -1) * mean[:, None]
        parts = [
            pa.array([row.tobytes() for row in codes], pa.binary()),
            pa.array(list(along), pa.list_(pa.float64())),
            pa.array(np.linalg.norm(left, axis=1)),
        ]
        return pa.StructArray.from_arrays(parts, names=CODE_TYPE.names)

    return encode


class Block:
    """Rows that anchors are compared with, as arrays."""

    def __init__(self, rows: pa.Table, size: int):
        self.size, self.turn = size, rotation(size)
        self.row, self.id, self.label = (rows[c].to_numpy() for c in ("row", "vec_id", "label"))
        self.vectors = scaled(rows["vector"], size)
        self.along = rows["along"].combine_chunks().flatten().to_numpy().reshape(-1, N_CODES)
        self.across = rows["across"].to_numpy()
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint64)
        # By code, word and row, so that each step below runs through memory in order.
        self.codes = np.ascontiguousarray(codes.reshape(len(rows), N_CODES, -1).transpose(1, 2, 0))
        self.ones = self._common(np.full(self.codes.shape[1], -1).view(np.uint64))

    def _common(self, bits: np.ndarray) -> np.ndarray:
        """Bits that each code of each row has in common with the given ones."""
        return np.bitwise_count(self.codes & bits[:, None]).sum(axis=1, dtype=np.int32)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each row's score with the anchor, from codes alone."""
        turned = anchor @ self.turn
        low = turned.min()
        step = (turned.max() - low) / (2**ANCHOR_BITS - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.uint8)
        planes = np.zeros((ANCHOR_BITS, 8 * self.codes.shape[1]), np.uint8)
        packed = np.packbits(levels >> np.arange(ANCHOR_BITS)[:, None] & 1, axis=1).astype(np.uint8)
        planes[:, : packed.shape[1]] = packed
        common = sum(self._common(plane) << bit for bit, plane in enumerate(planes.view(np.uint64)))
        # The anchor's share along each code, up to what rounding took away.
        whole = (low + step * levels).sum()
        share = (2 * (low * self.ones + step * common) - whole) / math.sqrt(self.size)
        rounding = np.abs(turned - low - step * levels).sum() / math.sqrt(self.size)
        last = np.maximum(np.abs(share[-1]) - rounding, 0)
        middle = np.einsum("rc,cr->r", self.along, share)
        reach = self.along.sum(axis=1) * rounding
        reach += self.across * np.sqrt(np.maximum(anchor @ anchor - last * last, 0))
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        return middle - reach, middle + reach

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact scores of some rows."""
        return (self.vectors[rows] @ anchor).astype(np.int64)

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k rows of largest score, equal ones by id, and their scores."""
        if len(rows) > k:
            far = scores >= np.partition(scores, len(rows) - k)[-k]
            rows, scores = rows[far], scores[far]
        order = np.lexsort((self.row[rows], self.id[rows], -scores))[:k]
        return rows[order], scores[order]


def _kth_largest(values: np.ndarray, k: int) -> float:
    """A bound that k values reach; none if there are fewer."""
    return np.partition(values, len(values) - k)[-k] if len(values) >= k else -math.inf


def find_positives(block: Block, anchors: pa.Table, k: int) -> pa.Table:
    """The k best rows of each anchor's own label within a block."""
    found = []
    for row, label, anchor in _each(anchors, block.size):
        near = np.flatnonzero((block.label == label) & (block.row != row))
        low, high = (bound[near] for bound in block.intervals(anchor))
        near = near[~(high < _kth_largest(low, k))]
        near, scores = block.best(near, block.scores(anchor, near), k)
        found.append((np.full(len(near), row), block.row[near], block.id[near], scores))
    return _table(["anchor", "row", "id", "score"], found)


def find_negatives(block: Block, anchors: pa.Table, k: int, band: tuple[int, int]) -> pa.Table:
    """For each anchor and positive, the k best rows of other labels within the band."""
    found = []
    for (row, label, anchor), positives in zip(_each(anchors, block.size), anchors["positives"].to_pylist()):
        other = np.flatnonzero(block.label != label)
        low, high = (bound[other] for bound in block.intervals(anchor))
        # Whole scores s with band[0] * positive <= 100 * s <= band[1] * positive.
        bands = [(-(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in positives]
        needed = np.zeros(len(other), bool)
        for least, most in bands:
            sure = low[(low >= least) & (high <= most)]
            needed |= ~(high < max(least, _kth_largest(sure, k))) & ~(low > most)
        other = other[needed]
        scores = block.scores(anchor, other)
        for positive, (least, most) in zip(positives, bands):
            fits = (scores >= least) & (scores <= most)
            near, near_scores = block.best(other[fits], scores[fits], k)
            n = len(near)
            found.append(
                (np.full(n, row), np.full(n, positive["row"]), block.row[near], block.id[near], near_scores)
            )
    return _table(["anchor", "positive", "row", "id", "score"], found)


def _each(anchors: pa.Table, size: int):
    return zip(anchors["row"].to_numpy(), anchors["label"].to_numpy(), scaled(anchors["vector"], size))


def _table(names: list[str], found: list[tuple]) -> pa.Table:
    columns = zip(*found) if found else [[np.empty(0, np.int64)]] * len(names)
    return pa.table({n: np.concatenate(c).astype(np.int64) for n, c in zip(names, columns)})


def _search(
    rows: DataFrame, anchors: DataFrame, size: int, counts: tuple[int, int], find: Callable, names: list[str]
) -> DataFrame:
    """``find`` for every block of anchors with every block of rows."""
    per_block = max(1, BLOCK_VALUES // size)
    row_blocks, anchor_blocks = (math.ceil(n / per_block) for n in counts)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(max(n, 1))).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    # Little input makes much work here, so the partitions must not be merged.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["row_block", "anchor_block"]
    # Anchors come from the same table as the rows; new columns keep the two apart.
    left = anchors.toDF(*anchors.columns).select("*", block(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
    right = rows.select("*", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        if not len(some) or not len(others):
            return _table(names, [])
        return find(Block(others, size), some)

    return (
        left.repartition(parts, *keys)
        .groupBy(*keys)
        .cogroup(right.repartition(parts, *keys).groupBy(*keys))
        .applyInArrow(compare, ", ".join(f"{n} long" for n in names))
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    band: tuple[int, int] = (LOWEST, HIGHEST),
) -> DataFrame:
    """Hard negatives for the rows that ``is_anchor`` selects.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Scores are inner products of the scaled vectors, and
    equal ones go to the smaller id.  They are exact up to 2^53.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part; shorter vectors count as filled up with zeros.
    Repeated ids are separate rows.  An anchor without positives, or a positive
    without rows in its band, has no row in the result.
    """
    v = F.col(vector)
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    given = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("long").alias("label"),
        v.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    size = max(vectors.agg(F.max(F.size(v))).first()[0] or 0, 1)
    index = write_and_read(
        given.withColumn("coded", encoder(size)(F.col("vector"))).select(*given.columns, "coded.*"),
        "vector-codes",
    )
    counts = index.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    rows = index.drop("is_anchor")
    anchors = index.where("is_anchor").select("row", "label", "vector")

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    positives = materialize(
        first(
            _search(
                rows, anchors, size, counts,
                lambda block, some: find_positives(block, some, n_positives),
                ["anchor", "row", "id", "score"],
            ),
            ["anchor"],
            n_positives,
        )
    )
    theirs = positives.groupBy("anchor").agg(F.collect_list(F.struct("row", "score")).alias("positives"))
    with_positives = anchors.join(theirs, anchors["row"] == theirs["anchor"]).drop("anchor")
    negatives = first(
        _search(
            rows, with_positives, size, counts,
            lambda block, some: find_negatives(block, some, n_negatives, band),
            ["anchor", "positive", "row", "id", "score"],
        ),
        ["anchor", "positive"],
        n_negatives,
    )
    ids = index.where("is_anchor").select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    pairs = positives.join(ids, "anchor").select(
        "anchor", "anchor_id", F.col("row").alias("positive"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return negatives.join(pairs, ["anchor", "positive"]).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
