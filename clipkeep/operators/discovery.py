"""Discover the videos in each run's library from its saved listing pages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.text import contains_any, rank_in
from clipkeep.functions.urls import is_candidate, is_valid, classify_link
from clipkeep.keys import RUN, RUN_VIDEO
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.pages import (
    FLAG_COLUMNS,
    explode_link_matches,
    link_matches,
    parse_listing_pages,
)
from clipkeep.operators.ranking import first_row_per_group
from clipkeep.rules import PageRules, Rules
from clipkeep.session import checkpoint

PAGE_COLUMNS = (*RUN, "page_id", "requested_url", "page_url")
_LANDING_PRIORITY = 0


class DiscoveryResult(NamedTuple):
    """The listing selected for each run, and the distinct candidate URLs on its pages."""

    choices: DataFrame
    candidates: DataFrame


def choose_listings(flagged_pages: DataFrame, rules: PageRules) -> DataFrame:
    """Return one row per run with its ``status`` and the selected listing's first page and page count.

    A listing is the set of pages for one requested URL and is classified by its first page. The
    landing listing (``priority`` 0) takes precedence, followed by the library URLs in order.
    """
    listings = (
        flagged_pages.groupBy(*RUN, _listing_priority(rules).alias("priority"))
        .agg(
            F.min(F.struct("page_id", "page_url", *FLAG_COLUMNS)).alias("first"),
            F.count("*").alias("page_count"),
        )
        .select(*RUN, "priority", "first.*", "page_count")
    )
    is_landing = F.col("priority") == _LANDING_PRIORITY
    has_videos = F.col("has_videos")
    is_usable = (F.col("is_listing_url") & has_videos) | contains_any(
        "page_url", rules.library_urls
    )
    status = (
        F.when(is_landing & ~F.col("is_signed_in"), "signed_out")
        .when(is_landing & is_usable, "landing")
        .when(~is_landing & has_videos & ~F.col("is_error"), "fallback")
        .otherwise("none")
    )
    top_listings = first_row_per_group(
        listings.withColumn("status", status),
        RUN,
        [F.col("status") == "none", "priority"],
    )
    is_selected = F.col("status").isin("landing", "fallback")
    listing_cols = ("priority", "page_id", "page_url")
    return top_listings.select(
        *RUN,
        "status",
        *(F.when(is_selected, F.col(name)).alias(name) for name in listing_cols),
        F.when(is_selected, F.col("page_count")).otherwise(0).alias("page_count"),
    )


def discover_links(listing_pages: DataFrame, rules: Rules) -> DiscoveryResult:
    """Select each run's listing and extract its candidate URLs, with ``is_valid`` and ``first_hit``.

    Flags and links are extracted in a single parse and checkpointed, keeping HTML out of the joins.
    """
    parsed = parse_listing_pages(
        listing_pages.select(*PAGE_COLUMNS, "html"), rules.pages
    )
    pages = checkpoint(
        parsed.select(
            *PAGE_COLUMNS, *FLAG_COLUMNS, link_matches(rules.pages).alias("hits")
        )
    )
    choices = checkpoint(choose_listings(pages, rules.pages))
    with_priority = pages.withColumn("priority", _listing_priority(rules.pages))
    selected_pages = lookup_join(
        with_priority, choices, [*RUN, "priority"], "left_semi"
    )
    # Checkpointing before the filter also stops Spark from re-resolving each URL per predicate.
    urls = checkpoint(
        explode_link_matches(selected_pages, F.col("hits"))
        .groupBy(*RUN_VIDEO)
        .agg(F.min(F.struct("selector_rank", "page_id", "node_no")).alias("first_hit"))
        .withColumn("verdict", classify_link("url", rules.urls))
    )
    classification = F.col("verdict")
    candidates = urls.where(is_candidate(classification)).withColumn(
        "is_valid", is_valid(classification)
    )
    return DiscoveryResult(choices, candidates.drop("verdict"))


def _listing_priority(rules: PageRules) -> Column:
    """Return 0 for the landing listing, a 1-based rank for library URLs, and null if ineligible."""
    requested_url = F.col("requested_url")
    return F.when(requested_url.isNull(), _LANDING_PRIORITY).otherwise(
        rank_in(requested_url, rules.library_urls)
    )
