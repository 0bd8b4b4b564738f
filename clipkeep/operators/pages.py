"""Extract titles, controls, flags and links from saved pages, without any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipkeep.functions import paths, selectors, styles
from clipkeep.functions.markup import PARSED_SCHEMA, parse_batches
from clipkeep.functions.text import contains_any, strip
from clipkeep.functions.urls import resolve
from clipkeep.rules import PageRules, Rules

FLAG_COLUMNS = ("is_error", "has_videos", "is_listing_url", "is_signed_in")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``elements`` and ``page_text``, tolerating null or malformed HTML.

    All other columns are serialized through the Python worker, so select only the needed ones first.
    """
    schema = StructType(
        [*pages.drop("html").schema, *StructType.fromDDL(PARSED_SCHEMA)]
    )
    binary_pages = pages.withColumn("html", F.make_valid_utf8("html").cast("binary"))
    return binary_pages.mapInArrow(parse_batches, schema)


def page_title() -> Column:
    """Return the text of a parsed page's first ``title`` element, or an empty string if absent."""
    first_title = F.slice(selectors.elements_by_tag("title"), 1, 1)
    return F.array_join(F.transform(first_title, selectors.full_text), "")


def href(element: Column) -> Column:
    """Return an element's stripped href, or null if it has none."""
    return strip(element["attrs"]["href"])


def is_valid_title(text: Column, rules: Rules) -> Column:
    """Check that ``text`` is long enough for a video title, not all digits and has no banned words."""
    return (
        (F.length(text) >= rules.names.min_title_length)
        & ~contains_any(text, rules.pages.banned_title_words)
        & text.rlike(r"\P{Nd}")
    )


def best_title_match(rules: Rules) -> Column:
    """Return ``struct<rank, element>`` for the best selector matching a valid title, or null."""
    return selectors.select_best(
        rules.pages.title_selectors,
        lambda element: is_valid_title(selectors.full_text(element), rules),
    )


def best_control_match(rules: PageRules) -> Column:
    """Return ``struct<rank, element>`` for the best selector matching a download control, or null."""
    return selectors.select_best(rules.control_selectors)


def with_title(parsed_pages: DataFrame, rules: Rules) -> DataFrame:
    """Add ``title`` and its selector's ``rule_rank`` to parsed video pages, null if none matches."""
    title_match = F.col("_hit")
    title_exprs = {
        "title": selectors.full_text(title_match["element"]),
        "rule_rank": title_match["rank"],
    }
    return (
        parsed_pages.withColumn("_hit", best_title_match(rules))
        .withColumns(title_exprs)
        .drop("_hit")
    )


def parse_video_pages(pages: DataFrame, rules: Rules) -> DataFrame:
    """Parse video pages and add ``title``, ``rule_rank`` and ``has_control``."""
    pages_with_title = with_title(parse_pages(pages), rules)
    return pages_with_title.withColumn(
        "has_control", best_control_match(rules.pages).isNotNull()
    )


def parse_rendered_pages(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return the hidden element count, visible title and usable download control per ``page_id``."""
    hidden_roots = F.col("hidden")
    title_match = F.col("title")

    def is_usable_control(element: Column) -> Column:
        is_disabled = (element["tag"] == "button") & element["attrs"][
            "disabled"
        ].isNotNull()
        return (
            element.isNotNull()
            & styles.is_visible(element, hidden_roots)
            & ~is_disabled
        )

    def has_visible_title(element: Column) -> Column:
        visible_text = styles.visible_text(element, hidden_roots)
        return element.isNotNull() & selectors.let(
            visible_text, lambda text: is_valid_title(text, rules)
        )

    derived_exprs = {
        "styled_away": paths.find(F.from_json("hiding", paths.PATHS_TYPE)),
        "hidden": styles.hidden_subtree_roots(F.col("styled_away")),
        "title": selectors.select_best(rules.pages.title_selectors, has_visible_title),
        "control": selectors.select_best(
            rules.pages.control_selectors, is_usable_control
        ),
    }
    hidden_paths = styles.extract_hidden_paths(F.col("html")).alias("hiding")
    parsed_pages = parse_pages(pages.select("page_id", "html", hidden_paths))
    for name, expr in derived_exprs.items():
        # Unlike a projection, a generator is never inlined into the lambdas that use its result.
        parsed_pages = parsed_pages.withColumn(name, F.explode_outer(F.array(expr)))
    subtree_sizes = F.transform(
        hidden_roots, lambda root: root["last_no"] - root["node_no"] + 1
    )
    return parsed_pages.select(
        "page_id",
        F.aggregate(subtree_sizes, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "hidden_count"
        ),
        F.when(
            title_match.isNotNull(),
            styles.visible_text(title_match["element"], hidden_roots),
        ).alias("title"),
        title_match["rank"].alias("title_rank"),
        F.col("control.rank").alias("control_rank"),
        F.col("control.element.node_no").alias("control_node_no"),
    )


def parse_listing_pages(pages: DataFrame, rules: PageRules) -> DataFrame:
    """Parse listing pages and add ``page_title`` and the ``FLAG_COLUMNS``, all non-null."""
    has_error_in_source = contains_any(
        F.lower(F.nvl("html", F.lit(""))), rules.error_source_words
    )
    parsed_pages = parse_pages(pages.withColumn("is_error", has_error_in_source))
    has_error_in_title = contains_any(F.lower("page_title"), rules.error_title_words)
    is_signed_in_url = contains_any("page_url", rules.signed_in_url_parts)
    return parsed_pages.withColumn("page_title", page_title()).withColumns(
        {
            "is_error": F.col("is_error") | has_error_in_title,
            "has_videos": selectors.has_matching_element(rules.video_signs),
            "is_listing_url": contains_any("page_url", rules.listing_url_parts),
            "is_signed_in": is_signed_in_url
            | selectors.has_matching_element(rules.signed_in_signs),
        }
    )


def link_matches(rules: PageRules) -> Column:
    """Return all link selector matches on a page as ``array<struct<selector_rank, node_no, href>>``."""

    def build_match_struct(rank: Column, element: Column) -> Column:
        node_no = element["node_no"].alias("node_no")
        return F.struct(
            rank.alias("selector_rank"), node_no, href(element).alias("href")
        )

    return selectors.select_all(rules.link_selectors, build_match_struct)


def explode_link_matches(pages: DataFrame, matches: Column) -> DataFrame:
    """Explode ``matches`` to one row each, resolving the href against ``page_url`` as ``url``."""
    links = pages.select("*", F.inline(matches))
    return links.withColumn("url", resolve(F.col("page_url"), F.col("href"))).drop(
        "href"
    )
