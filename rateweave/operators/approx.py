"""Approximate user neighbors without all pairs of a popular business's raters.

The exact lists compare a user with all others until the list can no longer
change, which is late for a user without k equally rated neighbors.  Here a
user's search also ends after weights with a fixed number of others, so the
comparisons of a user do not grow with the raters of a popular business.
Every weight is exact, over all businesses that both rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rateweave.functions.expressions import USER_AXIS
from rateweave.operators.similarity import DEFAULT_K, SYMMETRIC, axis_profiles, neighbor_lists

# Others that a user has a weight with before its search may end.  Larger
# numbers find more of the exact neighbors and cost as much more.
DEFAULT_GROUP_SIZE = 2048


def approx_user_neighbors(
    cells: DataFrame,
    k: int = DEFAULT_K,
    group_size: int = DEFAULT_GROUP_SIZE,
    direction: str = SYMMETRIC,
) -> DataFrame:
    """Top-k neighbors per user among the first ``group_size`` comparable users.

    Returns ``user_id``, ``neighbor_id``, ``weight`` and ``rank``; every
    weight is the exact Pearson weight of that pair.
    """
    return neighbor_lists(axis_profiles(cells, USER_AXIS), USER_AXIS, direction, k, enough=group_size)
