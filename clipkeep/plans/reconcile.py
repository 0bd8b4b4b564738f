"""Reconcile videos against existing files using :mod:`clipkeep.operators.matching`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.names import MATCH_METHODS, is_generic
from clipkeep.functions.text import is_blank, strip
from clipkeep.functions.urls import video_id
from clipkeep.keys import ACCOUNT, RUN, RUN_VIDEO, VIDEO
from clipkeep.operators.assignment import assign
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.matching import Matcher
from clipkeep.operators.ranking import add_row_numbers
from clipkeep.operators.videos import (
    OUTCOMES,
    classify_outcome,
    get_saved_videos,
    filter_valid_links,
)
from clipkeep.plans.backups import Backups
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint, resolve_output_folder
from clipkeep.sources.store import KeyedTable, publish
from clipkeep.sources.tables import read_pages, read_table
from clipkeep.sources.totals import count_by_value


def reconcile_library(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the matching file and match method for every video visited in each run.

    Matches by video ID, then ledger, then title against the folder contents before the run.
    ``method`` and ``file_name`` are null for videos that needed downloading. Upserts into
    ``matched_videos`` and ``pending_videos``, replacing only the runs present in the input.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    matches = Backups(spark, data_dir, rules).run_matches()
    columns = (
        *RUN_VIDEO,
        video_id("url").alias("video_id"),
        "title",
        "method",
        "file_name",
    )
    videos = checkpoint(matches.select(*columns))
    matched = videos.where(F.isnotnull("method"))
    pending = videos.where(F.isnull("method"))
    for table_name, df, totals in (
        ("matched_videos", matched, count_by_value("method", MATCH_METHODS)),
        ("pending_videos", pending, {"pending": F.isnotnull("url")}),
    ):
        KeyedTable(spark, f"{output_dir}/{table_name}", RUN, totals=totals).upsert(
            df, clear=videos
        )
    return videos


def reconcile_saved_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify videos as 'skipped', 'downloaded' or 'failed' from their raw pages.

    Uses each video's last page in the run. A video is skipped if it is already in the folder;
    otherwise it fails if the page has no download control. Writes ``page_outcomes`` and
    ``failed_videos``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    videos = get_saved_videos(read_pages(spark, data_dir, "video_pages"), rules)
    matches = Backups(spark, data_dir, rules).match_in_runs(videos)
    classified = matches.withColumn(
        "outcome", classify_outcome(F.col("has_control"))
    ).drop("has_control")
    outcomes = publish(
        classified,
        f"{output_dir}/page_outcomes",
        totals=count_by_value("outcome", OUTCOMES),
    )
    publish(outcomes.where(F.col("outcome") == "failed"), f"{output_dir}/failed_videos")
    return outcomes


def pending_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a numbered list of pending downloads per account, with the destination folder.

    Videos from the latest run are matched against the current folder contents. ``reason`` is
    'no_id', 'no_title' or 'generic' if match rules could not be applied, otherwise 'no_file'.
    Writes ``pending_downloads``.
    """
    unmatched = (
        Backups(spark, data_dir, rules).current_matches().where(F.isnull("method"))
    )
    numbered = add_row_numbers(
        unmatched, ACCOUNT, ["first_visit_id"], "item_no", "item_count"
    )
    reason = (
        F.when(video_id("url") == "", "no_id")
        .when(is_blank("title"), "no_title")
        .when(is_generic("title", rules.names), "generic")
        .otherwise("no_file")
    )
    pending = lookup_join(
        numbered, read_table(spark, data_dir, "accounts"), ACCOUNT, "left"
    ).select(
        *VIDEO, "title", reason.alias("reason"), "item_no", "item_count", "download_dir"
    )
    return publish(
        pending, f"{resolve_output_folder(spark, out_dir)}/pending_downloads"
    )


def match_by_id(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all files whose name contains a discovered video's ID, without reading any pages.

    ``match_no`` ranks each video's files in the ID rule's order: by extension, then by name.
    """
    links = filter_valid_links(read_table(spark, data_dir, "found_links"), rules.urls)
    videos = checkpoint(links.select(*RUN_VIDEO).distinct())
    files = Backups(spark, data_dir, rules).files_before_runs
    matches = Matcher(RUN, rules.names).all_by_id(videos, files)
    numbered = add_row_numbers(
        matches, RUN_VIDEO, ["preference", "file_name"], "match_no"
    )
    return numbered.select(
        *RUN_VIDEO, "file_name", video_id("url").alias("video_id"), "match_no"
    )


def match_by_title(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each title rule's file match count and the best match, per run and usable title.

    Rules are evaluated independently. High counts for a weak rule indicate false positives.
    """
    backups = Backups(spark, data_dir, rules)
    titles = checkpoint(
        backups.visits.select(*RUN, strip("title").alias("title")).distinct()
    )
    return Matcher(RUN, rules.names).count_by_title(titles, backups.files_before_runs)


def assign_files_one_to_one(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each run so that each file is assigned to at most one video.

    Higher-priority methods are assigned first. If a file goes to another video, the video falls
    back to its other candidates. Unassigned videos have a null ``method`` and ``file_name``.
    """
    backups = Backups(spark, data_dir, rules)
    videos = checkpoint(backups.run_videos)
    matcher = Matcher(RUN, rules.names)
    candidates = matcher.offers(videos, backups.files_before_runs, backups.pairs)
    assignments = assign(matcher.claims(videos), candidates)
    return videos.select(*RUN_VIDEO).join(assignments, list(RUN_VIDEO), "left")
