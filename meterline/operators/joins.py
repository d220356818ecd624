"""Joins of a large table with a table of one row per group."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most groups a caller may promise for the per-group table to be sent to every task.
BROADCAST_MAX_GROUPS = 1_000_000


def join_per_group(
    large: DataFrame, per_group: DataFrame, on: list[str], groups_at_most: int | None = None
) -> DataFrame:
    """Inner join of ``large`` with a table of one row per group; NULL is a group like any other.

    Where the groups are bounded by what they mean (``groups_at_most``, such as 24 pickup
    hours), the small table is broadcast, so a hot group in ``large`` is never shuffled into
    one task.  Otherwise both sides are shuffled and adaptive execution splits skewed partitions.
    """
    side = per_group.withColumnsRenamed({c: f"_group_{c}" for c in on})
    same_group = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_group_{c}")) for c in on], F.lit(True))
    if groups_at_most is not None and groups_at_most <= BROADCAST_MAX_GROUPS:
        side = F.broadcast(side)
    return large.join(side, same_group).drop(*[f"_group_{c}" for c in on])
