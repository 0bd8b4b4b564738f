"""Sessionize the visits of running backups to expose stalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipkeep.functions.text import is_blank
from clipkeep.functions.units import MICROS_PER_MINUTE, micros
from clipkeep.keys import RUN
from clipkeep.session import resolve_output_folder
from clipkeep.sources.store import KeyedTable, StoredTable, read_output
from clipkeep.streaming.inputs import BATCH_COUNT, replay_table
from clipkeep.streaming.runtime import await_all, start, to_batches

SESSION_GAP_MINUTES = 5


def start_visit_sessions(
    visits: DataFrame,
    out_dir: str,
    stall_minutes: int = SESSION_GAP_MINUTES,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the query that incrementally updates each run's sessions in ``visit_sessions``.

    Spark's session windows would sort a whole run in one task and, without a watermark, rewrite all
    sessions in every batch. Instead, visits are pre-aggregated into time buckets (``visit_slots``)
    as wide as the session gap. A gap cannot fit inside a bucket, so sessions consist of whole
    buckets, and at the default gap a run has at most 288 buckets per day regardless of the number
    of browsers. Each micro-batch's buckets are then merged with the stored sessions of their runs.
    """
    spark = visits.sparkSession
    gap_micros = stall_minutes * MICROS_PER_MINUTE
    buckets_table = StoredTable(spark, f"{out_dir}/visit_slots")
    sessions_table = KeyedTable(
        spark, f"{out_dir}/visit_sessions", RUN, by_account=True
    )

    def upsert_sessions(batch_df: DataFrame, batch_label: str) -> None:
        intervals = buckets_table.replace(
            _aggregate_time_buckets(batch_df, gap_micros), batch_label
        )
        if sessions_table.has_writes():
            intervals = intervals.unionByName(
                sessions_table.rows_for(intervals.select(*RUN))
            )
        sessions_table.upsert(_merge_intervals(intervals, gap_micros), batch_label)

    writer = to_batches(
        visits.dropDuplicates(["visit_id"]), buckets_table, upsert_sessions
    )
    return [start(spark, writer, out_dir, "visit_sessions", trigger_interval)]


def stream_visit_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stall_minutes: int = SESSION_GAP_MINUTES,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Stream all visits and return each run's sessions, split at gaps of ``stall_minutes`` or more.

    A late-arriving visit is assigned by event time and may merge two sessions. Writes
    ``visit_slots`` and ``visit_sessions``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    visits = replay_table(spark, data_dir, "video_visits", output_dir, batch_count)
    await_all(start_visit_sessions(visits, output_dir, stall_minutes))
    return read_output(spark, f"{output_dir}/visit_sessions")


def _aggregate_time_buckets(visits: DataFrame, gap_micros: int) -> DataFrame:
    visited_micros = micros("visited_at")
    return _aggregate_interval_groups(
        visits.select(
            *RUN,
            (visited_micros - F.pmod(visited_micros, gap_micros)).alias("group"),
            F.col("visited_at").alias("started_at"),
            F.col("visited_at").alias("ended_at"),
            F.lit(1).alias("visit_count"),
            is_blank("title").cast("int").alias("no_title_count"),
        )
    )


def _merge_intervals(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each run's intervals that overlap or are less than ``gap_micros`` apart."""
    run_window = Window.partitionBy(*RUN).orderBy("started_at")
    max_prior_end = F.max(micros("ended_at")).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_index = F.count_if(micros("started_at") - max_prior_end >= gap_micros).over(
        run_window
    )
    return _aggregate_interval_groups(intervals.withColumn("group", session_index))


def _aggregate_interval_groups(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy(*RUN, "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("visit_count").alias("visit_count"),
            F.sum("no_title_count").alias("no_title_count"),
        )
        .drop("group")
    )
