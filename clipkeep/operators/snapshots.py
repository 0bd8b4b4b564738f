"""Sequence and diff an account's snapshots, such as its folder scans or per-run libraries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import add_row_numbers


def build_snapshot_sequence(
    df: DataFrame, snapshot_keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return one row per account and snapshot, linked to the previous and next snapshots.

    ``step`` numbers the account's snapshots from 1. ``previous`` and ``next`` are structs of the
    ``snapshot_keys`` columns, null at the ends. Each snapshot is replicated to the adjacent steps
    and aggregated, which avoids the window over a whole account that ``lag`` and ``lead`` require.
    """
    numbered = add_row_numbers(
        df.select(*ACCOUNT, *snapshot_keys).distinct(), ACCOUNT, order_by, "step"
    )
    step_offsets = {"this": 0, "previous": 1, "next": -1}
    offset = F.col("offset")
    return (
        numbered.withColumn("offset", F.explode(F.lit(list(step_offsets.values()))))
        .groupBy(*ACCOUNT, (F.col("step") + offset).alias("step"))
        .agg(
            *(
                F.max(F.when(offset == step_offset, F.struct(*snapshot_keys))).alias(
                    name
                )
                for name, step_offset in step_offsets.items()
            )
        )
        .where(F.isnotnull("this"))
        .select(*ACCOUNT, "this.*", "step", "previous", "next")
    )


def compare_with_previous(
    df: DataFrame,
    sequence: DataFrame,
    item_key: str,
    value_columns: Sequence[str],
    side_filters: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Return one row per snapshot and item present in that snapshot or the previous one.

    The result has the snapshot keys, ``previous``, the ``item_key`` column, ``was_there``,
    ``is_there``, and an ``old_`` and a ``new_`` column for each of ``value_columns``. Every row is
    emitted as new in its own snapshot and as old in the next; a single aggregation then combines
    both sides and merges duplicates. ``side_filters`` is an optional (old, new) pair of predicates
    that restricts the rows emitted on each side.
    """
    snapshot_keys = sequence.schema["next"].dataType.names
    current = F.struct(*snapshot_keys)
    is_old = F.col("is_old")
    sides = {"old": is_old, "new": ~is_old}
    old_filter, new_filter = side_filters or (F.lit(True), F.lit(True))
    return (
        lookup_join(df, sequence, [*ACCOUNT, *snapshot_keys])
        .withColumn("is_old", F.explode(F.lit([False, True])))
        .where(F.when(is_old, old_filter & F.isnotnull("next")).otherwise(new_filter))
        .groupBy(
            *ACCOUNT,
            F.when(is_old, F.col("next")).otherwise(current).alias("this"),
            F.when(is_old, current).otherwise(F.col("previous")).alias("previous"),
            item_key,
        )
        .agg(
            F.bool_or(is_old).alias("was_there"),
            F.bool_or(~is_old).alias("is_there"),
            *(
                F.max(F.when(condition, F.col(column))).alias(f"{side}_{column}")
                for column in value_columns
                for side, condition in sides.items()
            ),
        )
        .select("*", "this.*")
        .drop("this")
    )
