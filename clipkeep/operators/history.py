"""Track file history as *intervals*: sequences of consecutive scans that contain a file name.

Windows are partitioned by account and file name after deduplication, so each window partition has
at most one row per scan, regardless of folder size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT, FILE, SCAN
from clipkeep.operators.graphs import find_path_ends
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import first_row_per_group
from clipkeep.operators.scans import (
    scan_order,
    build_scan_sequence,
    filter_scanned_entries,
)
from clipkeep.session import checkpoint


def compute_changed_intervals(
    history: DataFrame | None, entries: DataFrame
) -> DataFrame:
    """Return the intervals that a batch of complete scans opens, extends or closes in ``history``.

    An interval has a number (``stay_no``), the scans in which the file appeared (``came``) and
    disappeared (``gone``), the sort key of the last scan containing it (``last_seen``), a
    ``scan_count`` and the last known ``size_bytes``. Stale scans (see :func:`find_stale_scans`) are
    ignored, so replaying a batch is idempotent.
    """
    batch = filter_scanned_entries(entries).select(*SCAN).distinct()
    if history is not None:
        batch = batch.join(find_stale_scans(batch, history), list(SCAN), "left_anti")
    scans = checkpoint(build_scan_sequence(batch))

    segments = (
        lookup_join(entries, scans, SCAN)
        .select(
            *FILE,
            "step",
            F.lit(None).cast("int").alias("stay_no"),
            F.struct("run_no", "phase").alias("came"),
            F.col("next").alias("gone"),
            F.struct(*scan_order()).alias("last_seen"),
            F.lit(1).cast("long").alias("scan_count"),
            "size_bytes",
        )
        .distinct()
    )
    if history is not None:
        segments = segments.unionByName(_carry_forward_intervals(history, scans))

    step_with_size = F.when(F.isnotnull("size_bytes"), F.col("step"))
    return (
        segments.withColumn("stay_no", _interval_number(F.col("stay_no")))
        .groupBy(*FILE, "stay_no")
        .agg(
            F.min_by("came", "step").alias("came"),
            F.max_by("gone", "step").alias("gone"),
            F.max("last_seen").alias("last_seen"),
            F.sum("scan_count").alias("scan_count"),
            F.max_by("size_bytes", step_with_size).alias("size_bytes"),
            F.max("step").alias("last_step"),
        )
        .where(F.col("last_step") >= 0)
        .drop("last_step")
    )


def find_stale_scans(scans: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``scans`` at or before their account's watermark, its last scan in ``history``."""
    watermarks = history.groupBy(*ACCOUNT).agg(F.max("last_seen").alias("merged_until"))
    with_watermark = lookup_join(
        scans.withColumn("place", F.struct(*scan_order())), watermarks, ACCOUNT
    )
    return with_watermark.where("place <= merged_until").select(scans.columns)


def trace_renames(entries: DataFrame) -> DataFrame:
    """Return each file name no longer in its folder, with ``current_name`` and ``rename_count``.

    A rename preserves size and modification time, so those two values serve as a fingerprint. If
    exactly one file with a fingerprint disappears and exactly one appears between consecutive scans,
    they are the same file. ``current_name`` is null if the rename chain ends before the last scan.
    """
    has_fingerprint = (
        F.col("is_file") & F.isnotnull("size_bytes") & F.isnotnull("modified_at")
    )
    fingerprint = F.when(has_fingerprint, F.struct("size_bytes", "modified_at"))
    intervals = (
        lookup_join(entries, build_scan_sequence(entries), SCAN)
        .select(
            *FILE,
            "step",
            fingerprint.alias("mark"),
            F.isnull("next").alias("is_current"),
        )
        .distinct()
        .withColumn("stay_no", _interval_number(F.lit(None)))
        .groupBy(*FILE, "stay_no")
        .agg(
            F.min(F.struct("step", "mark")).alias("arrival"),
            F.max(F.struct((F.col("step") + 1).alias("step"), "mark")).alias(
                "departure"
            ),
            F.bool_or("is_current").alias("is_current"),
        )
        .withColumn("last_stay_no", F.max("stay_no").over(Window.partitionBy(*FILE)))
        .withColumn("stay", F.struct(*FILE, "stay_no", "is_current"))
        .transform(checkpoint)
    )

    is_removal = F.col("leaves")
    renames = (
        intervals.withColumn("leaves", F.explode(F.lit([False, True])))
        .withColumn(
            "event", F.when(is_removal, F.col("departure")).otherwise(F.col("arrival"))
        )
        .where(F.isnotnull("event.mark"))
        .groupBy(*ACCOUNT, "event")
        .agg(
            ((F.count_if(is_removal) == 1) & (F.count_if(~is_removal) == 1)).alias(
                "is_rename"
            ),
            F.max(F.when(is_removal, F.col("stay"))).alias("start"),
            F.max(F.when(~is_removal, F.col("stay"))).alias("end"),
        )
        .where("is_rename")
    )
    removed = intervals.where(
        (F.col("stay_no") == F.col("last_stay_no")) & ~F.col("is_current")
    )
    rename_chains = find_path_ends(renames).withColumnRenamed("start", "stay")
    return removed.join(rename_chains, "stay", "left").select(
        *FILE,
        F.when(F.col("end.is_current"), F.col("end.file_name")).alias("current_name"),
        F.coalesce("length", F.lit(0)).alias("rename_count"),
    )


def _interval_number(initial_number: Column) -> Column:
    """Number a file's intervals by gaps in ``step``, continuing from ``initial_number`` if set."""
    window = Window.partitionBy(*FILE).orderBy("step")
    is_consecutive = F.lag("step").over(window).eqNullSafe(F.col("step") - 1)
    return (
        F.sum(F.coalesce(initial_number, (~is_consecutive).cast("int")))
        .over(window)
        .cast("int")
    )


def _carry_forward_intervals(history: DataFrame, scans: DataFrame) -> DataFrame:
    """Return each file's latest stored interval, with a ``step`` that sorts before the batch.

    An open interval gets step 0, so it is either extended by step 1 or closed at that scan. A closed
    interval gets step -1 and only seeds the numbering.
    """
    first_scans = scans.where(F.col("step") == 1).select(
        *ACCOUNT, F.struct("run_no", "phase").alias("first_scan")
    )
    latest_intervals = first_row_per_group(
        lookup_join(history, first_scans, ACCOUNT), FILE, [-F.col("stay_no")]
    )
    return latest_intervals.withColumns(
        {
            "step": F.when(F.isnull("gone"), 0).otherwise(-1).cast("long"),
            "gone": F.coalesce("gone", "first_scan"),
        }
    ).drop("first_scan")
