"""Determine the outcome of each run's downloads from the modification times of its new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.units import micros
from clipkeep.keys import RUN, RUN_VIDEO
from clipkeep.operators.intervals import find_min_per_point, find_min_per_interval
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.matching import Matcher
from clipkeep.operators.scans import (
    filter_post_run_entries,
    find_new_entries,
    find_new_files,
)
from clipkeep.operators.videos import get_saved_videos
from clipkeep.plans.backups import Backups
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint
from clipkeep.sources.tables import read_pages, read_table


def same_run_skips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find videos unmatched at the start of a run that match a file it wrote before their visit.

    The browser rescans the folder for each video, so the second of two similarly named videos is
    skipped and never saved. ``source_url`` is the video whose download window contains the file's
    modification time, with ties broken by lowest ``request_id``; it is null if no window does.
    """
    backups = Backups(spark, data_dir, rules)
    first_visits = backups.visits.groupBy(*RUN_VIDEO).agg(
        F.min("visited_at").alias("visited_at")
    )
    unmatched = (
        backups.run_matches().where(F.isnull("method")).select(*RUN_VIDEO, "title")
    )
    pre_visit_bounds = {
        "start": F.lit(None).cast("long"),
        "end": micros("visited_at") - 1,
    }
    videos = checkpoint(
        unmatched.join(first_visits, list(RUN_VIDEO)).withColumns(pre_visit_bounds)
    )
    files = checkpoint(
        find_new_entries(backups.entries).withColumn("at", micros("modified_at"))
    )

    best_matches = Matcher(RUN, rules.names).best_in_time(
        videos, files, F.struct("offer", "modified_at"), backups.pairs
    )
    skips = checkpoint(
        videos.join(best_matches, list(RUN_VIDEO)).select(
            *RUN_VIDEO,
            "title",
            "visited_at",
            "best.offer.method",
            "best.offer.file_name",
            "best.modified_at",
        )
    )
    download_windows = read_table(spark, data_dir, "download_requests").select(
        *RUN,
        micros("clicked_at").alias("start"),
        micros("checked_at").alias("end"),
        F.struct("request_id", "url").alias("request"),
    )
    timestamped = skips.withColumn("at", micros("modified_at"))
    sources = find_min_per_point(
        timestamped.select(*RUN, "at").distinct(), download_windows, RUN, "request"
    )
    return lookup_join(timestamped, sources, [*RUN, "at"], "left").select(
        *skips.columns, F.col("request.url").alias("source_url")
    )


def verify_downloads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether each requested download produced a complete file within its download window.

    ``file_name`` is the first new file after the click that matches an id or title rule, and
    ``delay_micros`` is the time from the click to that file. Without a match, ``status`` is
    'missing' if no file was written during the window and 'unconfirmed' if only other files were.
    With a match it is 'partial', 'empty', 'late' (after the window) or 'arrived'. Runs without a
    post-run scan get 'no_scan'.
    """
    backups = Backups(spark, data_dir, rules)
    videos = checkpoint(_get_requested_videos(backups))
    name = F.col("file_name")
    suffix = rules.names.partial_suffix
    completed_name = F.when(
        name.endswith(suffix), F.left(name, F.length(name) - len(suffix))
    )
    files = checkpoint(
        find_new_files(backups.entries)
        .where("is_file")
        .select(
            *RUN,
            name.alias("name"),
            completed_name.otherwise(name).alias("file_name"),
            "size_bytes",
            micros("modified_at").alias("at"),
        )
    )
    open_ended = videos.withColumn("end", F.lit(None).cast("long"))
    sort_key = F.struct("at", "name", "size_bytes")
    matches = Matcher(RUN, rules.names).best_in_time(open_ended, files, sort_key)
    window_files = find_min_per_interval(videos, files, RUN, "name").select(
        *RUN_VIDEO, "name"
    )
    scans = (
        filter_post_run_entries(backups.entries)
        .select(*RUN, F.lit(True).alias("has_scan"))
        .distinct()
    )

    status = (
        F.when(F.isnull("has_scan"), "no_scan")
        .when(F.isnull("best") & F.isnull("name"), "missing")
        .when(F.isnull("best"), "unconfirmed")
        .when(F.col("best.name").endswith(suffix), "partial")
        .when(F.col("best.size_bytes") == 0, "empty")
        .when(F.col("best.at") > F.col("end"), "late")
        .otherwise("arrived")
    )
    joined = videos.join(matches, list(RUN_VIDEO), "left").join(
        window_files, list(RUN_VIDEO), "left"
    )
    return lookup_join(joined, scans, RUN, "left").select(
        *RUN_VIDEO,
        status.alias("status"),
        F.col("best.name").alias("file_name"),
        (F.col("best.at") - F.col("start")).alias("delay_micros"),
    )


def _get_requested_videos(backups: Backups) -> DataFrame:
    """Return each run's requested urls with their ``title``, first click and last check time."""
    spark, data_dir = backups.spark, backups.data_dir
    pages = get_saved_videos(read_pages(spark, data_dir, "video_pages"), backups.rules)
    return (
        read_table(spark, data_dir, "download_requests")
        .groupBy(*RUN_VIDEO)
        .agg(
            F.min(micros("clicked_at")).alias("start"),
            F.max(micros("checked_at")).alias("end"),
        )
        .join(backups.run_videos, list(RUN_VIDEO), "left")
        .join(pages.withColumnRenamed("title", "page_title"), list(RUN_VIDEO), "left")
        .select(
            *RUN_VIDEO, "start", "end", F.coalesce("title", "page_title").alias("title")
        )
    )
