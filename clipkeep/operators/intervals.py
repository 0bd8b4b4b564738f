"""Compute minimum values over an interval-point range join without materializing every pair.

Intervals span ``start`` to ``end`` inclusive, and points are positioned by ``at``; all are longs.
The axis is bucketed into a hierarchical grid of increasing cell size. Any point in an interval
falls in a fully covered cell whose parent contains an endpoint of the interval, so an interval only
needs the children of at most two cells per level. The cost stays linear even when thousands of
intervals overlap or one spans years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.operators.joins import find_large_groups, lookup_join

# Each grid cell consists of 2 ** _LEVEL_BITS cells of the level below.
_LEVEL_BITS = 7
_GRID_COLUMNS = ("_bits", "_parent")

# Up to this many intervals and points, a scope has no more pairs per row than a cell has children.
SMALL_SCOPE_ROWS = 4 * 2**_LEVEL_BITS


def find_min_per_interval(
    intervals: DataFrame, points: DataFrame, scope: Sequence[str], value_col: str
) -> DataFrame:
    """Return distinct ``intervals`` with the minimum ``value_col`` of the points they contain.

    Only points in the same scope match, and intervals without a match are dropped. The grid join
    shuffles every row once or twice per level, so small scopes use a plain range join. Both inputs
    are read more than once, so checkpoint them if they are expensive to compute.
    """
    scope_keys = intervals.select(*scope).union(points.select(*scope))
    large_scopes = find_large_groups(scope_keys, scope, SMALL_SCOPE_ROWS)
    if large_scopes is None:
        return _find_min_by_range_join(intervals, points, scope, value_col)
    small_result = _find_min_by_range_join(
        large_scopes.outside(intervals), large_scopes.outside(points), scope, value_col
    )
    large_result = _find_min_by_grid_join(
        large_scopes.inside(intervals), large_scopes.inside(points), scope, value_col
    )
    return small_result.unionByName(large_result)


def find_min_per_point(
    points: DataFrame, intervals: DataFrame, scope: Sequence[str], value_col: str
) -> DataFrame:
    """Return distinct ``points`` with the minimum ``value_col`` of the intervals containing them.

    Only intervals in the same scope match, and points without a match are dropped.
    """
    grouped_spans = _explode_interval_spans(intervals).groupBy(
        *scope, *_GRID_COLUMNS, "_first", "_last"
    )
    min_per_span = grouped_spans.agg(F.min(value_col).alias(value_col))
    joined_df = lookup_join(
        _explode_point_cells(points, intervals), min_per_span, [*scope, *_GRID_COLUMNS]
    )
    return _aggregate_min(joined_df, points.columns, value_col)


def _find_min_by_range_join(
    intervals: DataFrame, points: DataFrame, scope: Sequence[str], value_col: str
) -> DataFrame:
    point_values = points.select(*scope, F.col("at").alias("_at"), value_col)
    matched_df = lookup_join(intervals, point_values.hint("merge"), scope).where(
        "_at BETWEEN start AND end"
    )
    return matched_df.groupBy(*intervals.columns).agg(F.min(value_col).alias(value_col))


def _find_min_by_grid_join(
    intervals: DataFrame, points: DataFrame, scope: Sequence[str], value_col: str
) -> DataFrame:
    grouped_cells = _explode_point_cells(points, intervals).groupBy(
        *scope, *_GRID_COLUMNS, "_cell"
    )
    joined_df = lookup_join(
        _explode_interval_spans(intervals),
        grouped_cells.agg(F.min(value_col).alias(value_col)),
        [*scope, *_GRID_COLUMNS],
    )
    return _aggregate_min(joined_df, intervals.columns, value_col)


def _grid_levels(length: Column) -> Column:
    """Explode to one row per grid level whose cells fit in ``length``, as log2 of the cell size."""
    level_bits = F.sequence(F.lit(0), F.lit(63 - _LEVEL_BITS), F.lit(_LEVEL_BITS))
    return F.explode(
        F.filter(
            level_bits, lambda bits: F.call_function("shiftright", length, bits) > 0
        )
    )


def _explode_point_cells(points: DataFrame, intervals: DataFrame) -> DataFrame:
    max_length = intervals.agg(F.max(F.expr("end - start + 1"))).scalar()
    return (
        points.where(F.isnotnull("at"))
        .withColumn("_longest", max_length)
        .withColumn("_bits", _grid_levels(F.col("_longest")))
        .withColumn("_cell", F.expr("at >> _bits"))
        .withColumn("_parent", F.shiftright("_cell", _LEVEL_BITS))
    )


def _explode_interval_spans(intervals: DataFrame) -> DataFrame:
    """Explode each interval to one row per grid level and parent cell containing an endpoint.

    ``_first`` and ``_last`` bound the child cells that the interval fully covers.
    """
    parents = (
        F.shiftright(F.expr(f"{endpoint} >> _bits"), _LEVEL_BITS)
        for endpoint in ("start", "end")
    )
    first_child = F.shiftleft("_parent", _LEVEL_BITS)
    child_bounds = {
        "_first": F.greatest(F.expr("((start - 1) >> _bits) + 1"), first_child),
        "_last": F.least(
            F.expr("((end + 1) >> _bits) - 1"), first_child + 2**_LEVEL_BITS - 1
        ),
    }
    return (
        intervals.withColumn("_bits", _grid_levels(F.expr("end - start + 1")))
        .withColumn("_parent", F.explode(F.array_distinct(F.array(*parents))))
        .withColumns(child_bounds)
    )


def _aggregate_min(
    joined_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    matched_df = joined_df.where("_cell BETWEEN _first AND _last")
    return matched_df.groupBy(*group_cols).agg(F.min(value_col).alias(value_col))
