"""Co-rated pairs, Pearson similarity graphs and top-k neighbor lists.

Graphs and neighbor lists compare whole rating profiles
(``operators.profiles``), so no row per co-rated pair is shuffled for them.

Where the co-rated pairs themselves are wanted, they are joined.  A business with
d raters gives d(d-1)/2 user pairs.  A plain self-join on the business id would
put all of a hot business's pairs into one task, and AQE cannot see that skew,
because the join *input* of that key is small.  So every group is split into
``ceil(d / block_size)`` blocks by a hash of the member, and the join key
becomes (group, block i, block j) with i <= j.  Each join key pairs at most
``block_size`` members with at most ``block_size`` others, and the quadratic
work of a hot group spreads over ``B(B+1)/2`` keys.

Nothing is sampled or capped: every pair is formed exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateweave.functions.expressions import ITEM_AXIS, USER_AXIS, Axis
from rateweave.operators.profiles import TILE_MEMBERS, compare_profiles, rating_profiles
from rateweave.session import checkpointed

# Members per block of one co-rating group.  A join key forms at most
# block_size^2 pairs, whatever the size of the group; each member of a group
# of d is copied about d / block_size times, which is 2 / block_size of the
# pairs the group forms.
DEFAULT_BLOCK_SIZE = 256

# Neighbors kept per entity.
DEFAULT_K = 5


FORWARD = "forward"
SYMMETRIC = "symmetric"


def pair_partitions(spark, num_partitions: int | None = None) -> int:
    """Partitions of a pair join: explicit, else the session's shuffle setting."""
    if num_partitions is not None:
        return int(num_partitions)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_pairs(
    base: DataFrame,
    member: str,
    via: str,
    block_size: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Pairs of members sharing a ``via`` value, each unordered pair once.

    ``base`` has ``member``, ``via`` and ``stars``.  Returns ``m_a`` < ``m_b``
    (in the member column's own order), ``via``, ``stars_a``, ``stars_b``.

    Both sides are hash-partitioned on the block key with a fixed partition
    count before the join.  The join's input is small next to its output,
    so left to itself AQE would coalesce it into a few partitions and form
    every pair in a handful of tasks; a count given explicitly is kept.
    """
    parts = pair_partitions(base.sparkSession, num_partitions)
    sizes = base.groupBy(via).agg(F.count(F.lit(1)).alias("n_members"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_members") / F.lit(block_size)))
    blocked = base.join(sizes, via).select(
        member,
        via,
        "stars",
        blocks.cast("int").alias("n_blocks"),
        F.pmod(F.xxhash64(member), blocks.cast("long")).cast("int").alias("blk"),
    )
    # Left members in block i meet right members of every block j >= i.
    left = blocked.select(
        F.col(member).alias("m_l"),
        via,
        F.col("stars").alias("s_l"),
        F.col("blk").alias("bi"),
        F.explode(F.sequence(F.col("blk"), F.col("n_blocks") - 1)).alias("bj"),
    )
    right = blocked.select(
        F.col(member).alias("m_r"),
        via,
        F.col("stars").alias("s_r"),
        F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("bi"),
        F.col("blk").alias("bj"),
    )
    key = [via, "bi", "bj"]
    joined = (
        left.repartition(parts, *key)
        .join(right.repartition(parts, *key), key)
        .where((F.col("bi") != F.col("bj")) | (F.col("m_l") < F.col("m_r")))
    )
    first = F.col("m_l") < F.col("m_r")
    return joined.select(
        F.when(first, F.col("m_l")).otherwise(F.col("m_r")).alias("m_a"),
        F.when(first, F.col("m_r")).otherwise(F.col("m_l")).alias("m_b"),
        via,
        F.when(first, F.col("s_l")).otherwise(F.col("s_r")).alias("stars_a"),
        F.when(first, F.col("s_r")).otherwise(F.col("s_l")).alias("stars_b"),
    )


def corated_pairs(
    cells: DataFrame, axis: Axis, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Every two members of each co-rating group, with both cells.

    ``cells`` has one row per (user_id, business_id) with ``stars``.  The
    result has one row per (a, b, via) with a < b (binary string order):
    ``<entity>_a``, ``<entity>_b``, the via id, ``stars_a`` and ``stars_b``.
    """
    base = cells.select(axis.entity, axis.via, "stars")
    return block_pairs(base, axis.entity, axis.via, block_size).select(
        F.col("m_a").alias(axis.a),
        F.col("m_b").alias(axis.b),
        axis.via,
        "stars_a",
        "stars_b",
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for the rating matrix, which the similarity join, its size check
    and the neighbor lookups all read: it is computed once, and the lineage
    of later stages starts at the written files, so a lost executor does
    not send them back to the raw reviews.
    """
    return checkpointed(df)


def axis_profiles(cells: DataFrame, axis: Axis) -> DataFrame:
    """The rating profiles of one axis, made once."""
    return materialize(rating_profiles(cells, axis.entity, axis.via))


@dataclass
class CodedGraph:
    """A similarity graph whose edges hold both the ids and dense codes of them.

    ``edges`` has the codes ``a`` and ``b``, the ids ``a_id`` and ``b_id``,
    ``n_corated`` and ``weight``, with a < b unless the graph was built both
    ways for some entities only.  ``codes`` maps the entity id to ``idx``; codes
    follow the binary order of the ids, so comparing codes compares ids.
    """

    edges: DataFrame
    codes: DataFrame
    axis: Axis

    def decode(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Replace code column ``column`` with the id, named ``name``."""
        table = self.codes.select(F.col("idx").alias("__code"), F.col(self.axis.entity).alias("__id"))
        cols = [F.col("__id").alias(name) if c == column else F.col(c) for c in df.columns]
        return df.withColumnRenamed(column, "__code").join(table, "__code").select(*cols)


def _profiles_of(profiles: DataFrame, sources: DataFrame | None) -> DataFrame | None:
    """The profiles of the entities in the one column of ``sources``."""
    if sources is None:
        return None
    return materialize(profiles.join(sources.toDF("id"), "id", "left_semi"))


def coded_similarity(
    cells: DataFrame,
    axis: Axis,
    block_size: int = TILE_MEMBERS,
    sources: DataFrame | None = None,
    both_ways: bool = False,
) -> CodedGraph:
    """The Pearson similarity graph of one axis.

    With ``sources`` (a one-column DataFrame of entity ids), only the edges
    whose smaller end is a source are formed.  ``both_ways`` forms every edge of
    a source, from the source ``a`` to the other end ``b``, whichever is smaller.
    A task compares at most ``block_size`` entities with the others.
    """
    profiles = axis_profiles(cells, axis)
    edges = compare_profiles(profiles, _profiles_of(profiles, sources), not both_ways, tile_members=block_size)
    return CodedGraph(edges, profiles.select("idx", F.col("id").alias(axis.entity)), axis)


def similarity(
    cells: DataFrame,
    axis: Axis,
    block_size: int = TILE_MEMBERS,
) -> DataFrame:
    """Pearson similarity graph over co-rated cells.

    Weights centre on the means of the co-rated cells only.  One row per
    pair a < b with a non-zero numerator: ``<entity>_a``, ``<entity>_b``,
    ``n_corated`` and ``weight`` in [-1, 1].
    """
    return coded_similarity(cells, axis, block_size).edges.select(
        F.col("a_id").alias(axis.a), F.col("b_id").alias(axis.b), "n_corated", "weight"
    )


def user_similarity(cells: DataFrame, **kw) -> DataFrame:
    """The user-user Pearson graph (``user_a``, ``user_b``, ...)."""
    return similarity(cells, USER_AXIS, **kw)


def item_similarity(cells: DataFrame, **kw) -> DataFrame:
    """The business-business Pearson graph (``business_a``, ``business_b``, ...)."""
    return similarity(cells, ITEM_AXIS, **kw)


def similarity_edges(sims: DataFrame, axis: Axis, direction: str = FORWARD) -> DataFrame:
    """Orient the similarity graph into directed edges.

    ``forward`` gives each pair one edge, from the smaller id to the larger:
    an entity only sees neighbors with a larger id.  ``symmetric`` gives
    both edges, emitted from one pass over the graph (a two-element array
    per pair, exploded) rather than a union that would compute the graph
    twice.  Columns: entity id, ``neighbor_id``, ``weight``.
    """
    forward = sims.select(
        F.col(axis.a).alias(axis.entity),
        F.col(axis.b).alias("neighbor_id"),
        "weight",
    )
    if direction == FORWARD:
        return forward
    if direction == SYMMETRIC:
        both = F.array(
            F.struct(F.col(axis.a).alias("e"), F.col(axis.b).alias("n"), F.col("weight").alias("w")),
            F.struct(F.col(axis.b).alias("e"), F.col(axis.a).alias("n"), F.col("weight").alias("w")),
        )
        return sims.select(F.explode(both).alias("edge")).select(
            F.col("edge.e").alias(axis.entity),
            F.col("edge.n").alias("neighbor_id"),
            F.col("edge.w").alias("weight"),
        )
    raise ValueError(f"direction must be {FORWARD!r} or {SYMMETRIC!r}, not {direction!r}")


def top_k_neighbors(edges: DataFrame, axis: Axis, k: int = DEFAULT_K) -> DataFrame:
    """The k edges of largest signed weight per entity, ties to the smaller id.

    A rank filter over a window plans as a ``WindowGroupLimit``: each map
    task keeps only its local top k per entity before the shuffle, so a
    heavy entity ships at most k rows per task rather than all its edges.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = Window.partitionBy(axis.entity).orderBy(
        F.col("weight").desc(), F.col("neighbor_id").asc()
    )
    return (
        edges.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(axis.entity, "neighbor_id", "weight", F.col("rank").cast("int"))
    )


def neighbor_lists(
    profiles: DataFrame,
    axis: Axis,
    direction: str = FORWARD,
    k: int = DEFAULT_K,
    block_size: int = TILE_MEMBERS,
    sources: DataFrame | None = None,
    enough: int | None = None,
) -> DataFrame:
    """The top k neighbors of every profile, or of those in ``sources``.

    Columns: entity id, ``neighbor_id``, ``weight`` and ``rank``.
    """
    if direction not in (FORWARD, SYMMETRIC):
        raise ValueError(f"direction must be {FORWARD!r} or {SYMMETRIC!r}, not {direction!r}")
    if k < 1:
        raise ValueError("k must be at least 1")
    own = _profiles_of(profiles, sources)
    lists = compare_profiles(profiles, own, direction == FORWARD, k, block_size, enough)
    return lists.withColumnRenamed("id", axis.entity)


def neighbors(
    cells: DataFrame,
    axis: Axis,
    direction: str = FORWARD,
    k: int = DEFAULT_K,
    block_size: int = TILE_MEMBERS,
    sources: DataFrame | None = None,
    few_sources: bool = False,
) -> DataFrame:
    """The k neighbors of largest signed weight per entity, ties to the smaller id.

    ``sources`` limits the result to the neighbor lists of those entities,
    which are the same as without it.  ``few_sources`` says that they are few
    among all: ratings of what none of them rated are then left out first.
    """
    if sources is not None:
        sources = sources.toDF(axis.entity).distinct()
        if few_sources:
            shared = cells.join(sources, axis.entity, "left_semi").select(axis.via).distinct()
            cells = cells.join(shared, axis.via, "left_semi")
    return neighbor_lists(axis_profiles(cells, axis), axis, direction, k, block_size, sources)


def corated_pair_counts(cells: DataFrame) -> DataFrame:
    """Members and implied pairs per business and per user.

    A business with d raters drives d(d-1)/2 user pairs, and a user with d
    rated businesses drives as many business pairs; this exposes the skew
    before any pair is formed.
    """
    def side(key: str, entity: str) -> DataFrame:
        return (
            cells.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_members"))
            .select(
                F.lit(entity).alias("entity"),
                F.col(key).alias("id"),
                "n_members",
                F.expr("n_members * (n_members - 1) div 2").alias("n_pairs"),
            )
        )

    return side("business_id", "business").unionByName(side("user_id", "user"))
