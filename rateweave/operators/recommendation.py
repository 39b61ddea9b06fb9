"""Businesses to recommend to each user, from item-based neighbors.

A prediction for (user, business) needs a neighbor of the business that the
user has rated.  Read backwards, that gives the candidates: every business that
has one of the user's rated businesses among its neighbors.  They grow with the
square of the data, because a popular business has many raters and is a neighbor
of many others, so no row is made for each of them.  Instead the users are dealt
into tiles, every tile meets the neighbor lists of all businesses, and a task
keeps the best candidates of its users.

The businesses come in the order of their means.  A prediction is at most the
mean plus the user's largest deviation, so a user whose worst kept candidate is
above that needs no further businesses.  Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateweave.functions.expressions import ITEM_AXIS
from rateweave.operators.encoding import business_index
from rateweave.operators.profiles import PAIRS_AT_ONCE, SMALL_TILE, TILE_MEMBERS, Profiles, ranges
from rateweave.operators.ratings import item_means, matrix_cells
from rateweave.operators.similarity import DEFAULT_K, FORWARD, materialize, neighbors

DEFAULT_LIST_LENGTH = 10

# Predictions are compared after rounding to that many decimals.
DECIMALS = 9

RECOMMENDATIONS = "user_id string, business_id string, rank int, prediction double, n_used int"


class UserTile:
    """The users of one tile, each with its best candidates so far.

    The ``stars`` of their profiles are deviations from the businesses' means.
    """

    def __init__(self, own: Profiles, n: int):
        self.own, self.n = own, n
        users = len(own.length)
        self.reach = np.maximum.reduceat(np.abs(own.stars), own.start)
        self.rated = np.sort(self._pair(np.repeat(np.arange(users), own.length), own.via))
        self.compared = np.full((users, n), -np.inf)
        self.business = np.zeros((users, n), np.int64)
        self.prediction = np.zeros((users, n))
        self.n_used = np.zeros((users, n), np.int32)
        self.name = np.full((users, n), None, object)
        self._look_up(np.arange(users))

    @staticmethod
    def _pair(user: np.ndarray, business: np.ndarray) -> np.ndarray:
        return (user.astype(np.int64) << 32) | business

    def _look_up(self, users: np.ndarray) -> None:
        """Sort the ratings of the users that can still use further businesses."""
        own, self.open = self.own, users
        cells = ranges(own.start[users], own.length[users])
        order = np.argsort(own.via[cells], kind="stable")
        self.user = np.repeat(users, own.length[users])[order]
        self.deviation = own.stars[cells][order]
        self.via, self.first, self.count = np.unique(own.via[cells][order], return_index=True, return_counts=True)

    def _can_use(self, users: np.ndarray, means: np.ndarray) -> np.ndarray:
        """Whether a business with that mean may still enter the user's list."""
        return means + self.reach[users] >= self.compared[users, -1] - 2 * 10.0**-DECIMALS

    def meet(self, lists: Profiles, means: np.ndarray) -> None:
        """Score the next businesses, a bounded number of candidates at a time."""
        useful = self._can_use(self.open, means[0])
        if np.count_nonzero(useful) < 0.8 * len(self.open):
            self._look_up(self.open[useful])
        if not len(self.open):
            return
        place = np.minimum(np.searchsorted(self.via, lists.via), len(self.via) - 1)
        raters = np.where(self.via[place] == lists.via, self.count[place], 0)
        # A business is scored at once, with all its neighbors.
        part = np.cumsum(raters)[lists.start + lists.length - 1] // PAIRS_AT_ONCE
        cuts = lists.start[np.flatnonzero(np.diff(part)) + 1]
        column = np.repeat(np.arange(len(means)), lists.length)
        for i, j in zip([0, *cuts], [*cuts, len(place)]):
            found = ranges(self.first[place[i:j]], raters[i:j])
            edge = np.repeat(np.arange(i, j), raters[i:j])
            useful = self._can_use(self.user[found], means[column[edge]])
            found, edge = found[useful], edge[useful]
            if len(found):
                self._score(self.user[found], column[edge], self.deviation[found], lists.stars[edge], lists, means)

    def _score(self, user, column, deviation, weight, lists: Profiles, means: np.ndarray) -> None:
        """Predict every candidate from its neighbors, and keep the best unrated ones."""
        pair = user * len(means) + column
        order = np.argsort(pair, kind="stable")
        first = np.flatnonzero(np.diff(pair[order], prepend=-1))
        user, column = user[order][first], column[order][first]
        n_used = np.diff(first, append=len(order)).astype(np.int32)
        adjustment = np.add.reduceat((weight * deviation)[order], first) / np.add.reduceat(np.abs(weight)[order], first)
        prediction = means[column] + adjustment
        compared = np.round(prediction, DECIMALS)
        good = np.flatnonzero(compared >= self.compared[user, -1])
        known = self._pair(user[good], lists.idx[column[good]])
        place = np.minimum(np.searchsorted(self.rated, known), len(self.rated) - 1)
        good = good[self.rated[place] != known]
        # The first n of each user are enough, so few names are looked up.
        good = good[np.lexsort((lists.idx[column[good]], -compared[good], user[good]))]
        users, first, count = np.unique(user[good], return_index=True, return_counts=True)
        good = good[ranges(first, np.minimum(count, self.n))]
        self._keep(
            users,
            user[good],
            compared=compared[good],
            business=lists.idx[column[good]],
            prediction=prediction[good],
            n_used=n_used[good],
            name=lists.id.take(pa.array(column[good])).to_numpy(zero_copy_only=False),
        )

    def _keep(self, users: np.ndarray, user: np.ndarray, **new: np.ndarray) -> None:
        """Merge new candidates into the lists of ``users``; equal ones go by business."""
        user = np.concatenate([np.repeat(users, self.n), user])
        merged = {name: np.concatenate([getattr(self, name)[users].ravel(), values]) for name, values in new.items()}
        order = np.lexsort((merged["business"], -merged["compared"], user))
        starts = np.searchsorted(user[order], users)
        best = order[ranges(starts, np.full(len(users), self.n))].reshape(-1, self.n)
        for name, values in merged.items():
            getattr(self, name)[users] = values[best]

    def lists(self) -> pa.RecordBatch:
        """The recommendations, once all businesses were met."""
        user, rank = np.nonzero(self.compared > -np.inf)
        return pa.RecordBatch.from_arrays(
            [
                self.own.id.take(pa.array(user)),
                pa.array(self.name[user, rank], pa.string()),
                pa.array((rank + 1).astype(np.int32)),
                pa.array(self.prediction[user, rank]),
                pa.array(self.n_used[user, rank]),
            ],
            ["user_id", "business_id", "rank", "prediction", "n_used"],
        )


def best_candidates(
    cells: DataFrame, topk: DataFrame, means: DataFrame, n: int = DEFAULT_LIST_LENGTH, block_size: int = TILE_MEMBERS
) -> DataFrame:
    """The n unrated businesses of highest prediction of every user that has one.

    ``topk`` holds each business's neighbors.  A task keeps the lists of at most
    about ``block_size`` users; each tile of users costs one copy of ``topk``.
    """
    places = materialize(business_index(cells).join(means, "business_id"))
    place = places.select("business_id", F.col("idx").alias("via"), "mean_stars")
    rated = F.collect_list(F.struct("via", (F.col("stars") - F.col("mean_stars")).alias("stars")))
    users = materialize(cells.join(place, "business_id").groupBy("user_id").agg(rated.alias("rated")))
    near = topk.select("business_id", "neighbor_id", F.col("weight").alias("stars")).join(
        place.select(F.col("business_id").alias("neighbor_id"), "via"), "neighbor_id"
    )
    near = near.groupBy("business_id").agg(F.collect_list(F.struct("via", "stars")).alias("rated"))

    spark, members = cells.sparkSession, users.count()
    busy = 2 * spark.sparkContext.defaultParallelism
    tiles = max(1, min(busy, -(-members // SMALL_TILE)), -(-members // block_size))
    flat = [F.col("rated.via").alias("vias"), F.col("rated.stars").alias("stars")]
    dealt = users.select(
        F.pmod(F.xxhash64("user_id"), F.lit(tiles)).cast("int").alias("tile"),
        F.lit(False).alias("met"),
        F.lit(0).alias("idx"),
        F.col("user_id").alias("id"),
        F.lit(0.0).alias("mean"),
        *flat,
    ).unionByName(
        near.join(places, "business_id").select(
            F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
            F.lit(True).alias("met"),
            "idx",
            F.col("business_id").alias("id"),
            F.col("mean_stars").alias("mean"),
            *flat,
        )
    )

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tile = [], None
        for batch in batches:
            n_own = len(batch) - batch.column("met").true_count
            if n_own:
                own.append(batch.slice(0, n_own))
            if n_own < len(batch) and own:
                tile = tile or UserTile(Profiles(own), n)
                lists = batch.slice(n_own)
                tile.meet(Profiles([lists]), lists.column("mean").to_numpy())
        if tile:
            yield tile.lists()

    met = dealt.repartitionById(tiles, "tile").sortWithinPartitions("met", F.desc("mean"), "idx")
    return met.mapInArrow(recommend, RECOMMENDATIONS)


def recommend_businesses(
    ratings: DataFrame,
    n: int = DEFAULT_LIST_LENGTH,
    k: int = DEFAULT_K,
    direction: str = FORWARD,
    block_size: int = TILE_MEMBERS,
) -> DataFrame:
    """The n businesses of highest prediction that each user has not rated.

    ``ratings`` is a rating log.  Returns user_id, business_id, rank (from 1),
    prediction and n_used, the neighbors behind it.  Predictions are compared
    after rounding to 9 decimals, and equal ones go to the smaller id.  Users
    without a candidate have no row.
    """
    means = materialize(item_means(ratings).select("business_id", "mean_stars"))
    cells = materialize(matrix_cells(ratings))
    topk = materialize(neighbors(cells, ITEM_AXIS, direction, k))
    return best_candidates(cells, topk, means, n, block_size)
