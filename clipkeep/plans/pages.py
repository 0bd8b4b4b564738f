"""Extract elements, links, flags, titles and download controls from individual saved pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions import selectors
from clipkeep.functions.text import head
from clipkeep.functions.urls import is_candidate, classify_link, resolve, video_id
from clipkeep.operators import pages
from clipkeep.rules import DEFAULT_RULES, Rules, Selector
from clipkeep.session import resolve_output_folder
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_pages

MAX_SAMPLE_LINKS = 10
LINK_TEXT_LENGTH = 50
VIDEO_LINK_TEXT_LENGTH = 30


def page_elements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten video pages into one row per start tag, for ad hoc queries on their markup.

    ``node_no`` numbers a page's elements in source order and ``parent_no`` identifies the parent.
    ``full_text`` is all descendant text, stripped; ``lead_text`` is the first direct text node.
    Writes ``page_elements``.
    """
    parsed = pages.parse_pages(
        read_pages(spark, data_dir, "video_pages").select("page_id", "html")
    )
    element = F.col("element")
    elements = parsed.withColumn("element", F.explode("elements")).select(
        "page_id",
        *(
            element[field].alias(field)
            for field in ("node_no", "parent_no", "tag", "attrs")
        ),
        selectors.full_text(element).alias("full_text"),
        "element.lead_text",
    )
    return publish(elements, f"{resolve_output_folder(spark, out_dir)}/page_elements")


def listing_link_hits(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every link selector match on each listing page, with its absolute URL.

    Results are not filtered or deduplicated: a link appears once per matching selector, with a null
    URL if it has no href.
    """
    listings = read_pages(spark, data_dir, "listing_pages").select(
        "page_id", "page_url", "html"
    )
    matches = pages.explode_link_matches(
        pages.parse_pages(listings), pages.link_matches(rules.pages)
    )
    return matches.select("page_id", "selector_rank", "node_no", "url")


def page_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute flags for each listing page: error page, has videos, library URL and signed in."""
    listings = read_pages(spark, data_dir, "listing_pages").select(
        "page_id", "page_url", "html"
    )
    flagged = pages.parse_listing_pages(listings, rules.pages)
    return flagged.select("page_id", "page_title", *pages.FLAG_COLUMNS)


def video_titles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each video page's title and the rank of the selector that matched it, or nulls.

    Only each selector's first match is considered. If its text is too short, is numeric or contains
    a banned word, the next selector is tried.
    """
    parsed = pages.parse_pages(
        read_pages(spark, data_dir, "video_pages").select("page_id", "html")
    )
    return pages.with_title(parsed, rules).select("page_id", "title", "rule_rank")


def download_controls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each video page's download control: the first match in selector priority order."""
    return _find_controls(
        read_pages(spark, data_dir, "video_pages"), rules.pages.control_selectors
    )


def rendered_page_readings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each video page's title and download control as a browser would render them.

    An element and its descendants are hidden by the ``hidden`` attribute, or by ``display: none``
    or ``visibility: hidden`` in an inline style or a style element. Selectors still match hidden
    elements, but hidden text is excluded from titles, and a selector yields no control if its first
    match is hidden or a disabled button.
    """
    return pages.parse_rendered_pages(read_pages(spark, data_dir, "video_pages"), rules)


def confirmation_controls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the confirmation button, if any, on each page saved after a download click.

    Only each selector's first match is considered, and it is rejected if it is the control that was
    already clicked.
    """

    def is_unclicked(element: Column) -> Column:
        return ~F.map_contains_key(element["attrs"], rules.pages.pressed_attribute)

    saved_pages = read_pages(spark, data_dir, "confirmation_pages").select(
        "page_id", "html"
    )
    best_match = selectors.select_best(rules.pages.confirmation_selectors, is_unclicked)
    return (
        pages.parse_pages(saved_pages)
        .withColumn("hit", best_match)
        .select(
            "page_id",
            F.isnotnull("hit").alias("has_confirmation"),
            F.col("hit.rank").alias("rule_rank"),
            "hit.element.node_no",
            "hit.element.tag",
            selectors.full_text(F.col("hit.element")).alias("full_text"),
        )
    )


def sign_in_controls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each listing page's sign-in link, button or form field, if any.

    Distinguishes runs that landed on the sign-in page, and need a new session, from runs that were
    signed out for another reason.
    """
    return _find_controls(
        read_pages(spark, data_dir, "listing_pages"), rules.pages.sign_in_selectors
    )


def empty_listing_diagnostics(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return diagnostics for listing pages where no selector finds a candidate URL.

    Includes the title, counts of links, '/video/' links and images, and the first ten links of each
    kind with truncated text. This helps distinguish an empty library from a layout change.
    """
    listings = read_pages(spark, data_dir, "listing_pages").select(
        "page_id", "page_url", "html"
    )
    page_url = F.col("page_url")

    def build_link_struct(link: Column) -> Column:
        url = selectors.let(pages.href(link), lambda href: resolve(page_url, href))
        return F.struct(url.alias("url"), link.alias("element"))

    def get_sample_texts(links_column: str, max_length: int) -> Column:
        sample_links = F.slice(F.col(links_column)["element"], 1, MAX_SAMPLE_LINKS)
        return F.transform(
            sample_links, lambda link: head(selectors.full_text(link), max_length)
        )

    hrefs = F.array_distinct(pages.link_matches(rules.pages)["href"])
    urls = F.transform(hrefs, lambda href: resolve(page_url, href))
    video_texts = get_sample_texts("video_links", VIDEO_LINK_TEXT_LENGTH)
    return (
        pages.parse_pages(listings)
        .where(
            ~F.exists(urls, lambda url: is_candidate(classify_link(url, rules.urls)))
        )
        .withColumn("links", F.transform(selectors.link_elements(), build_link_struct))
        .withColumn(
            "video_links",
            F.filter("links", lambda link: link["url"].contains("/video/")),
        )
        .select(
            "page_id",
            pages.page_title().alias("page_title"),
            F.size("links").cast("long").alias("link_count"),
            F.size("video_links").cast("long").alias("video_link_count"),
            F.size(selectors.elements_by_tag("img")).cast("long").alias("image_count"),
            F.slice("links.url", 1, MAX_SAMPLE_LINKS).alias("first_urls"),
            get_sample_texts("links", LINK_TEXT_LENGTH).alias("first_texts"),
            F.slice("video_links.url", 1, MAX_SAMPLE_LINKS).alias("first_video_urls"),
            F.transform(
                video_texts, lambda text: F.when(text == "", "No text").otherwise(text)
            ).alias("first_video_texts"),
        )
    )


def web_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each link's href, absolute URL, last segment and truncated text from saved pages."""
    parsed = pages.parse_pages(read_pages(spark, data_dir, "pages"))
    link = F.col("link")
    return (
        parsed.withColumn("links", selectors.link_elements())
        .select("*", F.posexplode("links").alias("position", "link"))
        .withColumn("href", pages.href(link))
        .withColumn("link_url", resolve(F.col("url"), F.col("href")))
        .select(
            "page_id",
            (F.col("position") + 1).alias("link_no"),
            "href",
            "link_url",
            video_id("link_url").alias("last_segment"),
            head(selectors.full_text(link), LINK_TEXT_LENGTH).alias("link_text"),
        )
    )


def _find_controls(
    saved_pages: DataFrame, ranked_selectors: Sequence[Selector]
) -> DataFrame:
    parsed = pages.parse_pages(saved_pages.select("page_id", "html"))
    return parsed.withColumn("hit", selectors.select_best(ranked_selectors)).select(
        "page_id",
        F.isnotnull("hit").alias("has_control"),
        F.col("hit.rank").alias("rule_rank"),
        "hit.element.node_no",
        "hit.element.tag",
    )
