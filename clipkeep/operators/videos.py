"""Aggregate raw links, visits and saved pages to one row per video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.text import strip
from clipkeep.functions.urls import is_valid, classify_link
from clipkeep.keys import ACCOUNT, RUN, RUN_VIDEO
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.pages import parse_video_pages
from clipkeep.rules import Rules, UrlRules

OUTCOMES = ("downloaded", "skipped", "failed")


def filter_valid_links(links: DataFrame, rules: UrlRules) -> DataFrame:
    """Return the rows whose ``url`` passes both loose and strict validation."""
    return links.where(is_valid(classify_link("url", rules)))


def get_visited_videos(visits: DataFrame) -> DataFrame:
    """Return the latest stripped title and the ``first_visit_id`` per run and non-null url."""
    return (
        visits.where(F.isnotnull("url"))
        .groupBy(*RUN_VIDEO)
        .agg(
            strip(F.max_by("title", "visit_id")).alias("title"),
            F.min("visit_id").alias("first_visit_id"),
        )
    )


def get_latest_run_videos(visits: DataFrame) -> DataFrame:
    """Return :func:`get_visited_videos` for each account's latest run that visited a video."""
    visits_with_url = visits.where(F.isnotnull("url"))
    latest_runs = visits_with_url.groupBy(*ACCOUNT).agg(F.max("run_no").alias("run_no"))
    return get_visited_videos(
        lookup_join(visits_with_url, latest_runs, RUN, "left_semi")
    )


def get_saved_videos(video_pages: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest page's ``page_id``, ``title`` and ``has_control`` per run and non-null url.

    Pages are parsed before the aggregation, so only the extracted fields are shuffled.
    """
    pages = video_pages.where(F.isnotnull("url")).select(*RUN_VIDEO, "page_id", "html")
    return (
        parse_video_pages(pages, rules)
        .groupBy(*RUN_VIDEO)
        .agg(F.max(F.struct("page_id", "title", "has_control")).alias("last"))
        .select(*RUN_VIDEO, "last.*")
    )


def classify_outcome(is_downloadable: Column) -> Column:
    """Return 'skipped' if the row has a match ``method``, otherwise 'downloaded' or 'failed'."""
    return (
        F.when(F.isnotnull("method"), "skipped")
        .when(is_downloadable, "downloaded")
        .otherwise("failed")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count each run's videos by ``outcome``, with the total as ``processed``."""
    counts = (F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES)
    return outcomes.groupBy(*RUN).agg(*counts, F.count("*").alias("processed"))
