"""Pearson weights from whole rating profiles, without a row per co-rated pair.

A profile is one entity with all its ratings.  Pairs of profiles grow with the
square of the ratings of the most popular business, so their sums are never
shuffled.  Instead the profiles are dealt into tiles, every tile meets all
profiles in the order of their ids, and a task adds up the sums of its pairs in
arrays of bounded size.  What is shuffled is the profiles, once for each tile.

A neighbor list needs few of the pairs.  No weight is above 1, and equal ones
go to the smaller id, so a list with k weights of 1 is complete, and its entity
meets no further profiles.

Nothing is sampled or capped: lists and graphs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateweave.operators.encoding import dense_index

# Profiles in one tile at most; each tile costs one more copy of all profiles.
TILE_MEMBERS = 65536
# Fewer profiles than that are not dealt further; their tile is split by whom it meets.
SMALL_TILE = 32
# Pairs of profiles, and co-ratings, that a task holds at once.
PAIRS_AT_ONCE = 1 << 21

GRAPH = "a int, b int, a_id string, b_id string, n_corated long, weight double"
LISTS = "id string, neighbor_id string, weight double, rank int"


def pearson(n, sx, sy, sxy, sxx, syy) -> np.ndarray:
    """The weights that ``pearson_weight`` gives for these sums; NaN for none."""
    c, vx, vy = n * sxy - sx * sy, n * sxx - sx * sx, n * syy - sy * sy
    some = (c != 0) & (vx > 0) & (vy > 0)
    ratio = np.divide(c * c, vx * vy, out=np.full(len(c), np.nan), where=some)
    # Whole numbers divide exactly where doubles no longer hold the products.
    for i in np.flatnonzero(some & (vx * vy >= 2.0**53)):
        ratio[i] = round(abs(c[i])) ** 2 / (round(vx[i]) * round(vy[i]))
    return np.sign(c) * np.minimum(np.sqrt(ratio), 1.0)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Profiles:
    """Some profiles as flat arrays: members, and their ratings in one run each."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        idx, self.id, vias, stars = (table.column(c).combine_chunks() for c in ("idx", "id", "vias", "stars"))
        self.idx = idx.to_numpy(zero_copy_only=False)
        self.via = vias.flatten().to_numpy(zero_copy_only=False)
        self.stars = stars.flatten().to_numpy(zero_copy_only=False)
        self.length = vias.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.length) - self.length


class Tile:
    """The profiles of one tile, which meet all others in the order of their ids."""

    def __init__(self, own: Profiles, forward: bool, k: int | None, enough: int | None):
        self.own, self.forward, self.k, self.enough = own, forward, k, enough
        n = len(own.idx)
        self.unfinished = np.ones(n, bool)
        self.compared = np.zeros(n, np.int64)
        self.weights = np.full((n, k or 0), -np.inf)
        self.names = np.full((n, k or 0), None, object)

    def _look_up(self, last: int) -> None:
        """Sort the ratings of the members that can still use profiles up to ``last``."""
        own = self.own
        self.open = np.flatnonzero(self.unfinished & (own.idx < last) if self.forward else self.unfinished)
        cells = ranges(own.start[self.open], own.length[self.open])
        order = np.argsort(own.via[cells], kind="stable")
        self.member = np.repeat(np.arange(len(self.open)), own.length[self.open])[order]
        self.stars = own.stars[cells][order]
        self.via, self.first, self.count = np.unique(own.via[cells][order], return_index=True, return_counts=True)

    def meet(self, others: Profiles) -> Iterator[pa.RecordBatch]:
        """Compare with the next profiles, a bounded number of pairs at a time."""
        at, n = 0, len(others.idx)
        self._look_up(others.idx[-1])
        while at < n and len(self.open):
            to = min(n, at + max(1, PAIRS_AT_ONCE // len(self.open)))
            yield from self._compare(others, at, to)
            at = to
            if np.count_nonzero(self.unfinished[self.open]) < 0.8 * len(self.open):
                self._look_up(others.idx[-1])

    def _shared(self, others: Profiles, at: int, to: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Every co-rating with the profiles from ``at`` to ``to``: its pair and both stars."""
        cells = slice(others.start[at], others.start[to - 1] + others.length[to - 1])
        place = np.minimum(np.searchsorted(self.via, others.via[cells]), len(self.via) - 1)
        known = self.via[place] == others.via[cells]
        column = np.repeat(np.arange(to - at), others.length[at:to])[known]
        place, stars = place[known], others.stars[cells][known]
        first, count = self.first[place], self.count[place]
        part = np.cumsum(count) // PAIRS_AT_ONCE
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(place)]
        for i, j in zip(bounds, bounds[1:]):
            found = ranges(first[i:j], count[i:j])
            pair = self.member[found] * (to - at) + np.repeat(column[i:j], count[i:j])
            yield pair, self.stars[found], np.repeat(stars[i:j], count[i:j])

    def _compare(self, others: Profiles, at: int, to: int) -> Iterator[pa.RecordBatch]:
        width = to - at
        n = np.zeros(len(self.open) * width, np.int64)
        for pair, _, _ in self._shared(others, at, to):
            n += np.bincount(pair, minlength=len(n))
        # One common rating gives no weight.
        pairs = np.flatnonzero(n > 1)
        mine, theirs = self.own.idx[self.open[pairs // width]], others.idx[at + pairs % width]
        pairs = pairs[mine < theirs if self.forward else mine != theirs]
        place = np.full(len(n), -1, np.int32)
        place[pairs] = np.arange(len(pairs))
        sums = np.zeros((5, len(pairs)))
        for pair, x, y in self._shared(others, at, to):
            p = place[pair]
            p, x, y = p[p >= 0], x[p >= 0], y[p >= 0]
            for total, term in zip(sums, (x, y, x * y, x * x, y * y)):
                total += np.bincount(p, term, len(pairs))
        n = n[pairs]
        weight = pearson(n.astype(float), *sums)
        some = ~np.isnan(weight)
        member, other, weight = self.open[pairs[some] // width], at + pairs[some] % width, weight[some]
        if self.k is not None:
            self._rank(member, other, weight, others)
        elif len(weight):
            ends = self.own.idx[member], others.idx[other]
            names = self.own.id.take(pa.array(member)), others.id.take(pa.array(other))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, ends), *names, pa.array(n[some]), pa.array(weight)],
                ["a", "b", "a_id", "b_id", "n_corated", "weight"],
            )

    def _rank(self, member: np.ndarray, other: np.ndarray, weight: np.ndarray, others: Profiles) -> None:
        """Put new neighbors into the lists, behind equal ones, whose ids are smaller."""
        k = self.k
        if self.enough is not None:
            self.compared += np.bincount(member, minlength=len(self.compared))
            self.unfinished &= self.compared < self.enough
        better = weight > self.weights[member, -1]
        member, other, weight = member[better], other[better], weight[better]
        # The first k of each member are enough, so few names are looked up.
        order = np.lexsort((-weight, member))
        member, other, weight = member[order], other[order], weight[order]
        lists, first, count = np.unique(member, return_index=True, return_counts=True)
        best = ranges(first, np.minimum(count, k))
        names = others.id.take(pa.array(other[best])).to_numpy(zero_copy_only=False)
        member = np.concatenate([np.repeat(lists, k), member[best]])
        weight = np.concatenate([self.weights[lists].ravel(), weight[best]])
        names = np.concatenate([self.names[lists].ravel(), names])
        order = np.lexsort((-weight, member))
        best = order[ranges(np.searchsorted(member[order], lists), np.full(len(lists), k))].reshape(-1, k)
        self.weights[lists], self.names[lists] = weight[best], names[best]
        self.unfinished[lists] &= self.weights[lists, -1] < 1.0

    def lists(self) -> pa.RecordBatch:
        """The neighbor lists, once all profiles were met."""
        member, rank = np.nonzero(self.weights > -np.inf)
        return pa.RecordBatch.from_arrays(
            [
                self.own.id.take(pa.array(member)),
                pa.array(self.names[member, rank], pa.string()),
                pa.array(self.weights[member, rank]),
                pa.array((rank + 1).astype(np.int32)),
            ],
            ["id", "neighbor_id", "weight", "rank"],
        )


def rating_profiles(cells: DataFrame, entity: str, via: str) -> DataFrame:
    """One row per entity that can have a weight: ``idx``, ``id``, ``vias`` and ``stars``.

    ``idx`` follows the binary order of the ids.  An entity whose ratings are
    all equal has no weight with any other.
    """
    places = dense_index(cells, via).select(via, F.col("idx").alias("via"))
    rated = F.collect_list(F.struct("via", "stars"))
    return (
        cells.join(places, via)
        .groupBy(entity)
        .agg(rated.alias("rated"), F.min("stars").alias("low"), F.max("stars").alias("high"))
        .where("low < high")
        .join(dense_index(cells, entity), entity)
        .select("idx", F.col(entity).alias("id"), F.col("rated.via").alias("vias"), F.col("rated.stars").alias("stars"))
    )


def compare_profiles(
    profiles: DataFrame,
    own: DataFrame | None = None,
    forward: bool = True,
    k: int | None = None,
    tile_members: int = TILE_MEMBERS,
    enough: int | None = None,
) -> DataFrame:
    """The similarity graph of ``profiles``, or with ``k`` their neighbor lists.

    ``own`` are the profiles to find neighbors for, all by default; ``forward``
    compares them with larger ids only.  With ``enough``, a list may end once
    its owner has a weight with that many others, so it is approximate.
    ``profiles`` is read several times.
    """
    own = profiles if own is None else own
    spark, members = profiles.sparkSession, own.count()
    busy = 2 * spark.sparkContext.defaultParallelism
    tiles = max(1, min(busy, -(-members // SMALL_TILE)), -(-members // tile_members))
    shares = -(-busy // tiles)
    columns = ["idx", "id", "vias", "stars"]
    # Every share of a tile has all its members, and meets its part of the others.
    mine = F.transform(F.sequence(F.lit(0), F.lit(shares - 1)), lambda s: s * tiles + F.pmod("idx", F.lit(tiles)))
    theirs = F.transform(
        F.sequence(F.lit(0), F.lit(tiles - 1)), lambda t: F.pmod(F.xxhash64("idx"), F.lit(shares)).cast("int") * tiles + t
    )
    dealt = own.select(F.explode(mine).alias("tile"), F.lit(False).alias("met"), *columns).unionByName(
        profiles.select(F.explode(theirs).alias("tile"), F.lit(True).alias("met"), *columns)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tile = [], None
        for batch in batches:
            n_own = len(batch) - batch.column("met").true_count
            if n_own:
                own.append(batch.slice(0, n_own))
            if n_own < len(batch) and own:
                tile = tile or Tile(Profiles(own), forward, k, enough)
                yield from tile.meet(Profiles([batch.slice(n_own)]))
        if tile and k is not None:
            yield tile.lists()

    met = dealt.repartitionById(tiles * shares, "tile").sortWithinPartitions("met", "idx")
    if k is None:
        return met.mapInArrow(compare, GRAPH)
    lists = met.mapInArrow(compare, LISTS)
    if shares == 1:
        return lists
    order = Window.partitionBy("id").orderBy(F.desc("weight"), "neighbor_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
