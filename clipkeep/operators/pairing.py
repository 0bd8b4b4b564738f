"""Compute a maximum one-to-one matching between intervals and points.

Processing the points in order and assigning each to the open interval that ends first is optimal
(Glover, "Maximum Matching in a Convex Bipartite Graph", 1967). That sweep is sequential, so the
points of a scope are numbered and split into slices, which are swept in parallel. Intervals still
open at the end of a slice carry over to the next, and a slice is swept again whenever its carry-over
changes. At convergence, the result equals that of a single sequential sweep.

A task only keeps the currently open intervals in memory. A slice's incoming carry-over rarely
affects its outgoing one, so a scope of many slices takes two or three passes, at worst one per slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.batches import rows_to_batches, iter_rows
from clipkeep.operators.joins import GroupKeys
from clipkeep.operators.ranking import add_running_totals
from clipkeep.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_POINTS = 100_000

# Sort order for events at the same position: interval starts, then points, then interval ends.
_OPENS, _POINT, _CLOSES = range(3)
_UNASSIGNED = -1


def pair_one_to_one(
    intervals: DataFrame, points: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return ``id``, ``fit_count`` and any matched ``name`` for each interval containing a point.

    Intervals have a unique ``id`` and span ``start`` to ``end`` inclusive. Points have a position
    ``at`` and a ``name`` that is unique within their scope. All columns but the name are longs, and
    rows with a null never match. Ties are broken by the lowest name and id, so the result does not
    depend on row order.
    """
    endpoints = (("start", _OPENS), ("end", _CLOSES))
    endpoint_structs = F.array(
        *(
            F.struct(F.col(col_name).alias("at"), F.lit(kind).alias("kind"))
            for col_name, kind in endpoints
        )
    )
    interval_events = intervals.where("start <= end").select(
        *scope, "id", F.inline(endpoint_structs)
    )
    point_events = points.select(
        *scope, "name", "at", F.lit(_POINT).alias("kind")
    ).dropna()
    events = checkpoint(
        interval_events.unionByName(point_events, allowMissingColumns=True)
    )
    is_point = F.col("kind") == _POINT
    running_counts = checkpoint(
        add_running_totals(
            events, scope, ["at", "kind", "name", "id"], {"points": is_point}
        )
    )

    # Points are indexed from 0, and an interval covers the half-open index range [first, stop).
    spans = checkpoint(
        running_counts.where(~is_point)
        .groupBy(*scope, "id")
        .agg(F.min("points").alias("first"), F.max("points").alias("stop"))
        .where("first < stop")
    )
    point_names = running_counts.where(is_point).select(
        *scope, (F.col("points") - 1).alias("point"), "name"
    )
    pairs = _sweep_until_converged(spans, scope, SLICE_POINTS).join(
        point_names, [*scope, "point"]
    )
    return spans.join(pairs.select("id", "name"), "id", "left").select(
        "id", (F.col("stop") - F.col("first")).alias("fit_count"), "name"
    )


def sweep_spans(
    spans: Iterable[tuple[int, int, int]], end: int
) -> Iterator[tuple[int, int, int]]:
    """Assign the points before ``end`` to ``(first, stop, id)`` spans sorted by ``first``.

    Yields ``(point, stop, id)`` for each match, and ``(-1, stop, id)`` for each span left open.
    """
    open_spans, point = [], 0
    for first, *span in chain(spans, [(end,)]):
        while open_spans and point < first:
            stop, span_id = heappop(open_spans)
            if point < stop:
                yield point, stop, span_id
                point += 1
        point = first
        if span:
            heappush(open_spans, span)
    yield from (
        (_UNASSIGNED, stop, span_id) for stop, span_id in open_spans if stop > end
    )


def _sweep_until_converged(
    spans: DataFrame, scope: Sequence[str], size: int
) -> DataFrame:
    key_cols = [*scope, "slice"]
    span_cols = ["first", "stop", "id"]
    output_cols = [*key_cols, "point", "stop", "id"]

    def sweep_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for slice_key, rows in groupby(
            iter_rows(batches), lambda row: row[: len(key_cols)]
        ):
            assignments = sweep_spans(
                (row[len(key_cols) :] for row in rows), (slice_key[-1] + 1) * size
            )
            yield from (slice_key + row for row in assignments)

    def run_sweep(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition(*key_cols).sortWithinPartitions(*key_cols, "first")
        return sorted_df.mapInArrow(
            lambda batches: rows_to_batches(sweep_slices(batches), output_cols),
            ", ".join(f"{name} bigint" for name in output_cols),
        )

    initial_spans = spans.withColumn("slice", F.expr(f"first div {size}")).select(
        *key_cols, *span_cols
    )
    results = checkpoint(run_sweep(initial_spans))
    carryover = initial_spans.limit(0)
    while True:
        next_slice_exprs = {
            "slice": F.col("slice") + 1,
            "first": (F.col("slice") + 1) * size,
        }
        open_spans = results.where(F.col("point") == _UNASSIGNED)
        previous_carryover = carryover
        carryover = open_spans.withColumns(next_slice_exprs).select(
            *key_cols, *span_cols
        )
        carryover_diff = (
            carryover.union(previous_carryover)
            .groupBy(*key_cols, "id")
            .count()
            .where("count = 1")
        )
        changed_slices = GroupKeys(
            checkpoint(carryover_diff.select(*key_cols).distinct()), are_few=False
        )
        if changed_slices.keys.isEmpty():
            return results.where(F.col("point") != _UNASSIGNED)
        recomputed = run_sweep(
            changed_slices.inside(initial_spans.union(carryover)).select(
                *key_cols, *span_cols
            )
        )
        results = checkpoint(
            changed_slices.outside(results).unionByName(recomputed).hint("rebalance")
        )
