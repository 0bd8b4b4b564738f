"""Reports derived from match results: run outcomes, backup coverage and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.names import MATCH_METHODS
from clipkeep.functions.text import rank_in, strip
from clipkeep.functions.units import bytes_to_gib, total
from clipkeep.keys import ACCOUNT, FILE, RUN, RUN_FILE, RUN_VIDEO, VIDEO
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.matching import Matcher
from clipkeep.operators.scans import (
    filter_post_run_entries,
    sum_file_bytes,
    filter_media_entries,
    aggregate_media_totals,
)
from clipkeep.operators.videos import OUTCOMES, classify_outcome, count_outcomes
from clipkeep.plans.backups import Backups
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint, resolve_output_folder
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_table

KEYED_METHODS = ("id", "ledger")
HIGH_CONFIDENCE_METHODS = ("id", "ledger", "exact")


def run_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "parquet",
) -> DataFrame:
    """Summarize outcome counts and post-run media totals for every run with visits.

    Matched videos count as skipped. Unmatched videos count as downloaded if a download was
    requested, and as failed otherwise. Overwrites ``run_report`` as 'parquet', 'json' or 'csv'.
    """
    backups = Backups(spark, data_dir, rules)
    request_counts = _count_requests(read_table(spark, data_dir, "download_requests"))
    outcomes = (
        backups.run_matches()
        .join(request_counts, list(RUN_VIDEO), "left")
        .withColumn("outcome", classify_outcome(F.isnotnull("request_count")))
    )
    report = (
        count_outcomes(outcomes)
        .join(
            aggregate_media_totals(
                filter_post_run_entries(backups.entries), RUN, rules.names
            ),
            list(RUN),
            "left",
        )
        .join(read_table(spark, data_dir, "sync_runs"), list(RUN), "left")
        .fillna(0, ["media_files", "media_bytes"])
        .select(
            *RUN,
            F.isnotnull("ended_at").alias("is_finished"),
            *OUTCOMES,
            "processed",
            "media_files",
            "media_bytes",
            bytes_to_gib(F.col("media_bytes")).alias("media_gib"),
        )
    )
    totals = {name: F.col(name) for name in OUTCOMES}
    return publish(
        report,
        f"{resolve_output_folder(spark, out_dir)}/run_report",
        file_format,
        totals,
    )


def backup_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute backup coverage of each account's latest library, by match confidence.

    ID, ledger and exact-name matches are high confidence (``sure_count``), partial title matches
    are low confidence (``weak_count``), and unmatched videos are pending. ``saved_bytes`` counts
    each matched file once, even if several videos match it.
    """
    backups = Backups(spark, data_dir, rules)
    method = F.col("method")
    counts = {
        "video_count": F.count("*"),
        "sure_count": F.count_if(method.isin(*HIGH_CONFIDENCE_METHODS)),
        "weak_count": F.count_if(~method.isin(*HIGH_CONFIDENCE_METHODS)),
        "pending_count": F.count_if(method.isNull()),
    }
    file_sizes = backups.current_files.select(*FILE, "is_file", "size_bytes")
    account_totals = (
        backups.current_matches()
        .groupBy(*FILE)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(file_sizes, list(FILE), "left")
        .groupBy(*ACCOUNT)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            sum_file_bytes().alias("saved_bytes"),
        )
    )
    saved_count = F.col("sure_count") + F.col("weak_count")
    return (
        read_table(spark, data_dir, "accounts")
        .select(*ACCOUNT)
        .join(account_totals, list(ACCOUNT), "left")
        .fillna(0)
        .withColumn("coverage", F.try_divide(saved_count, "video_count"))
    )


def stuck_videos(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find videos unmatched in at least their last two runs, and count requests in that streak.

    ``lost_file_name`` is the most recently matched file, or null if the video never matched.
    """
    matches = checkpoint(
        Backups(spark, data_dir, rules).run_matches().drop("title", "method")
    )
    last_matches = (
        matches.where(F.isnotnull("file_name"))
        .groupBy(*VIDEO)
        .agg(F.max(F.struct("run_no", "file_name")).alias("last"))
    )
    request_counts = _count_requests(read_table(spark, data_dir, "download_requests"))
    return (
        lookup_join(matches.where(F.isnull("file_name")), last_matches, VIDEO, "left")
        .where(F.isnull("last") | (F.col("run_no") > F.col("last.run_no")))
        .join(request_counts, list(RUN_VIDEO), "left")
        .groupBy(*VIDEO)
        .agg(
            F.count("*").alias("streak_runs"),
            F.min("run_no").alias("since_run_no"),
            F.max("run_no").alias("last_run_no"),
            total("request_count").alias("request_count"),
            F.max("last.file_name").alias("lost_file_name"),
        )
        .where(F.col("streak_runs") >= 2)
    )


def shared_file_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find files that matched multiple videos in a run, causing all of them to be skipped.

    A file can contain only one video. ``likely_url`` is the video with the highest-priority match;
    the others are probably not saved.
    """
    matches = Backups(spark, data_dir, rules).run_matches().where(F.isnotnull("method"))
    is_keyed = F.col("method").isin(*KEYED_METHODS)
    best_match = F.min(F.struct(rank_in("method", MATCH_METHODS), "url", "method"))
    return (
        matches.groupBy(*RUN_FILE)
        .agg(
            F.count("*").alias("video_count"),
            F.count_if(is_keyed).alias("keyed_count"),
            F.count_if(~is_keyed).alias("title_count"),
            best_match["url"].alias("likely_url"),
            best_match["method"].alias("likely_method"),
        )
        .where(F.col("video_count") >= 2)
    )


def orphan_files(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find current video files that match none of their account's visits under any rule."""
    backups = Backups(spark, data_dir, rules)
    media_files = filter_media_entries(
        backups.current_files.where("is_file"), rules.names.title_extensions
    )
    files = checkpoint(media_files.select(*FILE, "size_bytes", "modified_at"))
    videos = checkpoint(
        backups.visits.select(*VIDEO, strip("title").alias("title")).distinct()
    )
    matched_files = Matcher(ACCOUNT, rules.names).claimed_files(
        videos, files, backups.pairs
    )
    return files.join(matched_files, list(FILE), "left_anti")


def _count_requests(requests: DataFrame) -> DataFrame:
    return requests.groupBy(*RUN_VIDEO).agg(
        F.count_distinct("request_id").alias("request_count")
    )
