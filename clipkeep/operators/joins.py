"""Skew-tolerant joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipkeep.session import checkpoint

# Up to this many rows, comparing a group's rows pairwise in a single join is cheaper than the
# extra shuffles needed to index them.
SMALL_GROUP_ROWS = 4_096
MAX_BROADCAST_GROUPS = 100_000

PairingFunction = Callable[[DataFrame, DataFrame], DataFrame]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` with a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) broadcasts a side that it measures to be small, and otherwise
    splits skewed partitions across tasks. However, it only splits them if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. A table that was
    just aggregated by the join key does not qualify, so the hot key stays in one task. Adding a hash
    of the key to the join keys forces dedicated shuffles for the join. The hash is also the leading
    sort key, where it resolves nearly every comparison that would tie on account id.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_cols := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"the join columns {mismatched_cols} differ in type, so their hashes would too"
        )
    key_hash = F.xxhash64(*on)
    left = df.withColumn("_route", key_hash)
    right = lookup_df.withColumn("_route", key_hash)
    return left.join(right, ["_route", *on], how).drop("_route")


@dataclass(frozen=True)
class GroupKeys:
    """A set of groups identified by ``keys``, which are broadcast when ``are_few`` is true."""

    keys: DataFrame
    are_few: bool

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to these groups (semi join)."""
        return self._join(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to these groups (anti join)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.are_few:
            return df.join(F.broadcast(self.keys), self.keys.columns, how)
        return lookup_join(df, self.keys, self.keys.columns, how)


def find_large_groups(
    df: DataFrame, group_cols: Sequence[str], limit: int
) -> GroupKeys | None:
    """Return the keys of the groups with more than ``limit`` rows, or None if there are none."""
    keys = df.groupBy(*group_cols).count().where(F.col("count") > limit).drop("count")
    collected_keys = keys.limit(MAX_BROADCAST_GROUPS + 1).toArrow()
    if collected_keys.num_rows == 0:
        return None
    if collected_keys.num_rows <= MAX_BROADCAST_GROUPS:
        return GroupKeys(df.sparkSession.createDataFrame(collected_keys), are_few=True)
    return GroupKeys(checkpoint(keys), are_few=False)


def dispatch_by_group_size(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    join_small: PairingFunction,
    join_large: PairingFunction,
) -> DataFrame:
    """Apply ``join_small`` to groups of up to ``SMALL_GROUP_ROWS`` rows, ``join_large`` to the rest.

    Both must produce the same result. ``join_small`` may process a group in a single task, whereas
    ``join_large`` must not. Nearly all libraries are small, so the more expensive strategy only
    runs for the few that need it.
    """
    large_groups = find_large_groups(
        left.select(*group_cols).union(right.select(*group_cols)),
        group_cols,
        SMALL_GROUP_ROWS,
    )
    if large_groups is None:
        return join_small(left, right)
    small_result = join_small(large_groups.outside(left), large_groups.outside(right))
    return small_result.unionByName(
        join_large(large_groups.inside(left), large_groups.inside(right))
    )
