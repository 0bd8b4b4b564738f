"""Analyze library videos and their titles, independently of the download folders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipkeep.functions.names import LONG_TRUNCATION_LENGTH, is_generic
from clipkeep.functions.text import head, is_blank, strip, strip_to_null
from clipkeep.functions.units import month_start
from clipkeep.keys import ACCOUNT, RUN, RUN_VIDEO, VIDEO
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.snapshots import compare_with_previous, build_snapshot_sequence
from clipkeep.operators.videos import filter_valid_links, get_visited_videos
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import resolve_output_folder
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_table

# HyperLogLog sketches with 2 ** 14 registers have a standard error of about 0.8 percent.
SKETCH_BITS = 14


def library_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos 'added', 'removed' or 'retitled' between an account's consecutive finished runs.

    Stopped runs are skipped, since they cover only part of the library. An unreadable title does
    not count as a change.
    """
    visits = read_table(spark, data_dir, "video_visits").where(F.isnotnull("url"))
    finished_runs = read_table(spark, data_dir, "sync_runs").where(
        F.isnotnull("ended_at")
    )
    run_sequence = build_snapshot_sequence(
        lookup_join(visits, finished_runs, RUN, "left_semi"),
        ["run_no"],
        [F.col("run_no")],
    )
    videos = get_visited_videos(visits).withColumn("title", strip_to_null("title"))
    change_kind = (
        F.when(~F.col("was_there"), "added")
        .when(~F.col("is_there"), "removed")
        .when(F.col("old_title") != F.col("new_title"), "retitled")
    )
    return (
        compare_with_previous(videos, run_sequence, "url", ["title"])
        .where(F.isnotnull("previous") & change_kind.isNotNull())
        .select(
            *RUN_VIDEO,
            F.col("previous.run_no").alias("previous_run_no"),
            change_kind.alias("change_kind"),
            "old_title",
            "new_title",
        )
    )


def title_collisions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find videos within an account whose latest titles truncate to the same file name.

    Once one of them is saved, the title rules also match its file to all the others.
    """
    visits = read_table(spark, data_dir, "video_visits")
    return (
        visits.where(F.isnotnull("url") & ~is_blank("title"))
        .groupBy(*VIDEO)
        .agg(strip(F.max_by("title", "visit_id")).alias("title"))
        .where(~is_generic("title", rules.names))
        .groupBy(*ACCOUNT, head("title", LONG_TRUNCATION_LENGTH).alias("name_key"))
        .agg(
            F.count("*").alias("video_count"),
            F.count_distinct("title").alias("title_count"),
            F.min("url").alias("first_url"),
        )
        .where(F.col("video_count") >= 2)
    )


def generic_title_redownloads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find videos requested in two or more runs with a title too generic to match a file."""
    requested_videos = (
        read_table(spark, data_dir, "download_requests").select(*RUN_VIDEO).distinct()
    )
    return (
        get_visited_videos(read_table(spark, data_dir, "video_visits"))
        .where((F.col("title") != "") & is_generic("title", rules.names))
        .join(requested_videos, list(RUN_VIDEO))
        .groupBy(*VIDEO)
        .agg(
            F.max_by("title", "run_no").alias("title"),
            F.count("*").alias("run_count"),
            F.min("run_no").alias("first_run_no"),
            F.max("run_no").alias("last_run_no"),
        )
        .where(F.col("run_count") >= 2)
    )


def frequent_titles(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_share: float = 0.0015,
) -> DataFrame:
    """Return the lowercased titles that account for at least ``min_share`` of all titled visits.

    Titles not yet flagged ``is_generic`` are candidates for the generic title list. Counts are
    exact: deduplicating visits already requires a shuffle, so a sketch would save little.
    """
    visits = (
        read_table(spark, data_dir, "video_visits")
        .where(~is_blank("title"))
        .select("visit_id", F.lower(strip("title")).alias("title_key"))
        .distinct()
    )
    title_counts = visits.groupBy("title_key").agg(F.count("*").alias("visit_estimate"))
    total_visits = title_counts.agg(F.sum("visit_estimate")).scalar()
    frequent = title_counts.where(F.col("visit_estimate") >= total_visits * min_share)
    return frequent.withColumn("is_generic", is_generic("title_key", rules.names))


def approx_distinct_videos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the distinct valid URLs and accounts per month, and the cumulative distinct URLs.

    Writes the sketches to ``monthly_sketches``, so :func:`estimate_distinct_counts` can query any
    range of months without rereading the links.
    """
    sketches = (
        filter_valid_links(read_table(spark, data_dir, "found_links"), rules.urls)
        .groupBy(month_start("seen_at").alias("month_start"))
        .agg(
            F.hll_sketch_agg("url", SKETCH_BITS).alias("urls"),
            F.hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts"),
        )
    )
    stored_sketches = publish(
        sketches, f"{resolve_output_folder(spark, out_dir)}/monthly_sketches"
    )
    urls_to_date = F.hll_union_agg("urls").over(Window.orderBy("month_start"))
    return stored_sketches.select(
        "month_start",
        F.hll_sketch_estimate("urls").alias("videos"),
        F.hll_sketch_estimate("accounts").alias("active_accounts"),
        F.hll_sketch_estimate(urls_to_date).alias("videos_to_date"),
    )


def estimate_distinct_counts(
    spark: SparkSession, out_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct videos and accounts across the months starting in a range, as one row."""
    sketches = spark.read.parquet(f"{out_dir}/monthly_sketches")
    return sketches.where(F.col("month_start").between(start_date, end_date)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("videos"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
    )
