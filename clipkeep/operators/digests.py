"""Diff consecutive snapshots with a Merkle-style digest tree, shuffling only ranges that differ.

A snapshot's items are ordered by the hash of their names. The root digest covers all of them, and
each level splits a range into 64. A digest is a sum of row hashes, so it is aggregated map-side and
only partial sums are shuffled. Ranges with equal digests are *settled*: their rows are pruned
without a shuffle. The rest stay *open* and are split until they are small. The probability of a
digest collision between two different ranges is about 2^-64.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.snapshots import compare_with_previous, build_snapshot_sequence
from clipkeep.session import checkpoint

# A range is compared row by row once either side has at most this many rows.
LEAF_ROWS = 64
# Maximum number of ranges broadcast per level, largest first. The rest are compared row by row.
MAX_BROADCAST_RANGES = 250_000

_BITS_PER_LEVEL = 6


@dataclass(frozen=True)
class DigestTree:
    """Diff snapshots keyed by ``snapshot`` and sorted by ``order``, on each ``item``'s ``values``."""

    snapshot: Sequence[str]
    order: Sequence[Column]
    item: str
    values: Sequence[str]

    def compare(self, df: DataFrame, predicate: Column, min_rows: int = 0) -> DataFrame:
        """Return the output of :func:`compare_with_previous` with most unchanged rows pruned.

        ``predicate`` selects the snapshots to compare and may reference the snapshot columns and
        ``previous``. If ``df`` has fewer than ``min_rows`` rows, all are compared without digests.
        """
        if min_rows and df.count() < min_rows:
            sequence = build_snapshot_sequence(df, self.snapshot, self.order)
            return compare_with_previous(df, sequence, self.item, self.values).where(
                predicate
            )
        remaining, sequence = self.unsettled(df, predicate)
        side_flags = F.col("_as_old"), F.col("_as_new")
        diff = compare_with_previous(
            remaining, sequence, self.item, self.values, side_flags
        )
        return diff.where(predicate)

    def unsettled(
        self, df: DataFrame, predicate: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows left to compare (``_as_old`` or ``_as_new``) and the snapshot sequence."""
        flagged = df.withColumns(
            dict.fromkeys(("_as_old", "_as_new", "_is_open"), F.lit(True))
        )
        roots = checkpoint(self._digests(flagged, 0))
        sequence = checkpoint(build_snapshot_sequence(roots, self.snapshot, self.order))
        for level in range(64 // _BITS_PER_LEVEL + 1):
            if level:
                range_statuses = self._verdicts(
                    self._digests(flagged, level), sequence, predicate
                )
            else:
                range_statuses = self._root_verdicts(roots, sequence, predicate)
            largest_ranges, has_open_ranges = _select_largest_ranges(
                checkpoint(range_statuses)
            )
            flagged = self._marked(flagged, largest_ranges, level)
            if not has_open_ranges:
                break
        return flagged.where("_as_old OR _as_new"), sequence

    def _range(self, level: int) -> Column:
        prefix = F.shiftrightunsigned(
            F.xxhash64(self.item), 64 - _BITS_PER_LEVEL * level
        )
        return (prefix if level else F.lit(0).cast("long")).alias("_range")

    def _digests(self, flagged: DataFrame, level: int) -> DataFrame:
        # xxhash64 skips nulls, so hash a null indicator for each value as well.
        row_hash = F.xxhash64(self.item, *self.values, *map(F.isnull, self.values))
        hash_sums = F.sum(F.shiftright(row_hash, 32)), F.sum(
            F.shiftright(F.shiftleft(row_hash, 32), 32)
        )
        return (
            flagged.where("_is_open")
            .withColumn("_range", self._range(level))
            .groupBy(*ACCOUNT, *self.snapshot, "_range")
            .agg(F.count("*").alias("size"), F.xxhash64(*hash_sums).alias("digest"))
        )

    def _root_verdicts(
        self, roots: DataFrame, sequence: DataFrame, predicate: Column
    ) -> DataFrame:
        """Classify the root ranges. An account's last snapshot is always settled as the old side."""
        last_snapshots = lookup_join(
            roots, sequence.where(F.isnull("next")), [*ACCOUNT, *self.snapshot]
        ).select(
            *ACCOUNT,
            "_range",
            F.struct(*self.snapshot).alias("old"),
            "size",
            F.lit(True).alias("is_settled"),
        )
        range_statuses = self._verdicts(roots, sequence, predicate)
        return range_statuses.unionByName(last_snapshots, allowMissingColumns=True)

    def _verdicts(
        self, digests: DataFrame, sequence: DataFrame, predicate: Column
    ) -> DataFrame:
        """Return the ranges of each ``old``/``new`` pair that are settled or need splitting."""
        sizes = F.zeroifnull("old_size"), F.zeroifnull("new_size")
        is_settled = F.col("old_digest").eqNullSafe(F.col("new_digest")) | ~predicate
        return (
            compare_with_previous(digests, sequence, "_range", ["size", "digest"])
            .where(is_settled | (F.least(*sizes) > LEAF_ROWS))
            .select(
                *ACCOUNT,
                "_range",
                F.col("previous").alias("old"),
                F.struct(*self.snapshot).alias("new"),
                (sizes[0] + sizes[1]).alias("size"),
                is_settled.alias("is_settled"),
            )
        )

    def _marked(
        self, flagged: DataFrame, range_statuses: DataFrame, level: int
    ) -> DataFrame:
        join_key = [*ACCOUNT, *self.snapshot, "_range"]
        is_old = F.col("is_old")
        is_settled = F.col("is_settled")
        range_flags = (
            range_statuses.withColumn("is_old", F.explode(F.lit([False, True])))
            .withColumn("own", F.when(is_old, F.col("old")).otherwise(F.col("new")))
            .select("*", "own.*")
            .groupBy(join_key)
            .agg(
                F.bool_or(is_settled & is_old).alias("_old_is_settled"),
                F.bool_or(is_settled & ~is_old).alias("_new_is_settled"),
                F.bool_or(~is_settled).alias("_is_open"),
            )
        )
        updated_flags = {
            f"_as_{side}": F.col(f"_as_{side}")
            & ~F.col(f"_{side}_is_settled").eqNullSafe(True)
            for side in ("old", "new")
        }
        with_range = flagged.drop("_is_open").withColumn("_range", self._range(level))
        return (
            with_range.join(F.broadcast(range_flags), join_key, "left")
            .withColumns(updated_flags)
            .select(flagged.columns)
        )


def _select_largest_ranges(range_statuses: DataFrame) -> tuple[DataFrame, bool]:
    """Return the largest ranges within the broadcast limit, and whether any of them is open."""
    log_size = F.floor(F.log2("size"))
    histogram = (
        range_statuses.groupBy(log_size)
        .agg(F.count("*"), F.bool_and("is_settled"))
        .collect()
    )
    min_bucket = 64
    capacity = MAX_BROADCAST_RANGES
    has_open_ranges = False
    for bucket, count, all_settled in sorted(histogram, reverse=True):
        if count > capacity:
            break
        min_bucket = bucket
        capacity = capacity - count
        has_open_ranges = has_open_ranges or not all_settled
    return range_statuses.where(log_size >= min_bucket), has_open_ranges
