"""Skew-tolerant row numbers, running totals and top-n per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipkeep.session import checkpoint


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    row_number_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add a 1-based ``row_number_col`` per group and, optionally, the group size as ``count_col``.

    A window function would sort a whole group in one task. Instead, the rows are range-partitioned
    evenly, which splits a large group into slices, and only one row per slice goes through a window
    to compute the slice's offset. The checkpoint pins the sampled range boundaries so that retried
    tasks see the same slices. ``order_by`` must be unique within a group, and ``group_cols`` must
    not be null.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last_place")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = slice_stats.select(
        *group_cols,
        "_slice",
        (
            F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_last_place")
        ).alias("_shift"),
        F.sum("_size").over(group_window).alias("_count"),
    )
    return partitioned_df.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns,
        (F.col("_place") + F.col("_shift")).alias(row_number_col),
        *([F.col("_count").alias(count_col)] if count_col else []),
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total per group for each of the numeric or boolean ``measures``.

    Groups are split into slices as in :func:`add_row_numbers`, with the same requirements on
    ``group_cols`` and ``order_by``.
    """
    measure_exprs = {
        name: F.zeroifnull(measure.cast("long")) for name, measure in measures.items()
    }
    repartitioned_df = df.withColumns(measure_exprs).repartitionByRange(
        *group_cols, *order_by
    )
    partitioned_df = checkpoint(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    slice_key = [*group_cols, "_slice"]
    frame_start = Window.unboundedPreceding
    prior_slices_window = (
        Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(frame_start, -1)
    )
    offsets = partitioned_df.groupBy(slice_key).agg(
        *(
            F.sum(F.sum(name)).over(prior_slices_window).alias(f"_{name}_before")
            for name in measures
        )
    )
    slice_window = (
        Window.partitionBy(slice_key).orderBy(*order_by).rowsBetween(frame_start, 0)
    )
    totals = {
        name: F.zeroifnull(f"_{name}_before") + F.sum(name).over(slice_window)
        for name in measures
    }
    return (
        partitioned_df.join(offsets, slice_key)
        .withColumns(totals)
        .select(*df.columns, *measures)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group.

    Spark applies the limit in every task before the shuffle, so a hot group shuffles only ``limit``
    rows per task. This optimization only applies up to a threshold, 1000 rows by default; larger
    limits fall back to :func:`add_row_numbers`.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = add_row_numbers(df, group_cols, order_by, "_number")
        return numbered_df.where(F.col("_number") <= limit).drop("_number")
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .where(F.col("_place") <= limit)
        .drop("_place")
    )


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, using partial aggregation."""
    value_struct = F.struct(*(name for name in df.columns if name not in group_cols))
    first_rows = df.groupBy(*group_cols).agg(
        F.min_by(value_struct, F.struct(*order_by)).alias("_row")
    )
    return first_rows.select(*group_cols, "_row.*")
