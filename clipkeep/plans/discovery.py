"""Identify each run's library listing among its saved pages and extract its video urls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.urls import video_id
from clipkeep.keys import RUN, RUN_VIDEO
from clipkeep.operators.discovery import PAGE_COLUMNS, choose_listings, discover_links
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.pages import parse_listing_pages
from clipkeep.operators.ranking import add_row_numbers
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import resolve_output_folder
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_pages


def choose_listing_page(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select the listing page to collect videos from for each run.

    ``status`` is 'signed_out' if the landing page was served to an unauthenticated user, 'landing'
    if that page is the library, 'fallback' if one of the library urls loaded and lists videos
    (``priority`` identifies which), and 'none' otherwise.
    """
    pages = read_pages(spark, data_dir, "listing_pages").select(*PAGE_COLUMNS, "html")
    listings = choose_listings(parse_listing_pages(pages, rules.pages), rules.pages)
    return listings.withColumn(
        "priority", F.when(F.col("status") == "fallback", F.col("priority"))
    )


def discover_videos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Extract a numbered list of distinct video urls from each run's selected listing.

    Valid urls are numbered by first occurrence, ordered by selector, page and position on the page.
    Urls that pass only loose validation have a null ``item_no``. Writes ``discovered_videos``,
    ``invalid_urls`` and ``runs_without_videos``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    listings, candidates = discover_links(
        read_pages(spark, data_dir, "listing_pages"), rules
    )
    columns = (
        *RUN_VIDEO,
        video_id("url").alias("video_id"),
        "is_valid",
        "item_no",
        "item_count",
    )

    is_valid = F.col("is_valid")
    numbered = add_row_numbers(
        candidates.where(is_valid), RUN, ["first_hit"], "item_no", "item_count"
    )
    valid = publish(numbered.select(*columns), f"{output_dir}/discovered_videos")

    counts = valid.where(F.col("item_no") == 1).select(*RUN, "item_count")
    unnumbered = (
        lookup_join(candidates.where(~is_valid), counts, RUN, "left")
        .fillna(0, "item_count")
        .withColumn("item_no", F.lit(None).cast("long"))
    )
    invalid = publish(unnumbered.select(*columns), f"{output_dir}/invalid_urls")

    empty_runs = listings.join(counts, list(RUN), "left_anti").select(
        *RUN, "status", "page_url"
    )
    publish(empty_runs, f"{output_dir}/runs_without_videos")
    return valid.unionByName(invalid)
