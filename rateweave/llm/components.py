"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateweave.llm.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with its component's smallest node.

    Alternates two steps until nothing changes: every node connects its
    larger neighbors to its smallest one, then its smaller neighbors to the
    smallest of them.  Each step is a grouped minimum and a join, so no
    node's neighbor list is ever gathered in one place, and chains shrink
    geometrically.  Returns (node, component); nodes without edges are absent.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    edges, seen = materialize(edges.distinct()), None
    while (state := _signature(edges)) != seen:
        seen = state
        both = edges.select(
            F.explode(
                F.array(
                    F.struct(F.col("u"), F.col("v")),
                    F.struct(F.col("v").alias("u"), F.col("u").alias("v")),
                )
            ).alias("e")
        ).select("e.u", "e.v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        stars = (
            both.where("v > u")
            .join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        parents = stars.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(
            stars.join(parents, "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u <> v")
            .distinct()
        )
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots.distinct())


def _signature(edges: DataFrame) -> tuple:
    """Row count and two order-free sums of hashes: equal for equal edge sets."""
    low = F.xxhash64("u", "v").bitwiseAND(F.lit(0xFFFFFFFF))
    other = F.hash("v", "u").cast("long")
    return tuple(edges.agg(F.count("*"), F.sum(low), F.sum(other)).first())
