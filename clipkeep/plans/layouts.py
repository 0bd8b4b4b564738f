"""Detect changes in the site's page layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipkeep.functions import selectors
from clipkeep.functions.units import total, week_start
from clipkeep.operators import pages
from clipkeep.operators.clustering import (
    merge_small_clusters,
    assign_cluster_centres,
    drop_common_tokens,
)
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint
from clipkeep.sources.tables import read_all_pages, read_pages

# Page boilerplate, which varies by visitor rather than by content layout.
BOILERPLATE_TAGS = ("head", "nav", "aside", "footer")
# These tags only format text, unless they have a class or data attribute.
INLINE_TAGS = (
    "b",
    "br",
    "em",
    "i",
    "mark",
    "s",
    "small",
    "span",
    "strong",
    "sub",
    "sup",
    "u",
)


def page_layout_drift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the video pages missing a title or control per week, and measure title rule drift.

    ``drift`` is the total variation distance, from 0 to 1, between this week's and the previous
    week's distribution of matched title rules, where rule 0 means no title. A spike indicates a
    redesign.
    """
    dated_pages = (
        read_pages(spark, data_dir, "video_pages")
        .dropna(subset=["html", "fetched_at"])
        .select(week_start("fetched_at").alias("week_start"), "html")
    )
    weekly_stats = (
        pages.parse_video_pages(dated_pages, rules)
        .groupBy("week_start", F.coalesce("rule_rank", F.lit(0)).alias("rule"))
        .agg(
            F.count("*").alias("pages"),
            F.count_if(~F.col("has_control")).alias("no_control"),
        )
        .groupBy("week_start")
        .agg(
            F.sum("pages").alias("page_count"),
            total(F.when(F.col("rule") == 0, F.col("pages"))).alias("no_title_count"),
            F.sum("no_control").alias("no_control_count"),
            F.min(F.struct(-F.col("pages"), "rule"))["rule"].alias("top_title_rule"),
            F.map_from_entries(F.collect_list(F.struct("rule", "pages"))).alias(
                "shares"
            ),
        )
        .withColumn(
            "shares", F.transform_values("shares", lambda _, n: n / F.col("page_count"))
        )
    )
    # The unpartitioned window contains only one row per calendar week.
    previous_shares = F.lag("shares").over(Window.orderBy("week_start"))
    zero = F.lit(0.0)
    share_diffs = F.map_zip_with(
        "shares",
        "earlier",
        lambda _, curr, prev: F.abs(F.nvl(curr, zero) - F.nvl(prev, zero)),
    )
    # Sort before summing so that floating-point rounding is deterministic.
    l1_distance = F.aggregate(
        F.sort_array(F.map_values(share_diffs)), zero, lambda acc, x: acc + x
    )
    drift = F.when(F.isnotnull("earlier"), F.least(l1_distance / 2, F.lit(1.0)))
    with_previous = weekly_stats.withColumn("earlier", previous_shares)
    return with_previous.withColumn("drift", drift).drop("shares", "earlier")


def page_layout_clusters(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Cluster all saved pages by DOM structure and return an example page for each layout.

    A page's structure is its set of parent-child edges, such as 'div.grid > a', so text, formatting
    and the number of videos have no effect. Rare variants are merged into the nearest common
    layout. ``telling_steps`` lists the example's edges that most pages of its kind lack, or all its
    edges if it is the usual layout. ``gap`` is what the selectors fail to match: 'no_links',
    'no_title', 'no_control', 'no_title_or_control' or 'none'. Pages are clustered separately per
    gap, so a layout that breaks the selectors is never merged with a similar one that works, and
    ``first_seen_at`` shows when it appeared.
    """
    parsed_pages = pages.parse_pages(
        read_all_pages(spark, data_dir).where(F.isnotnull("html"))
    )
    group_cols = ("page_kind", "gap")
    structures = checkpoint(
        parsed_pages.groupBy(
            "page_kind",
            _selector_coverage_gap(rules).alias("gap"),
            _structure_tokens().alias("tokens"),
        )
        .agg(
            F.count("*").alias("weight"),
            F.min("page_id").alias("page_id"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .withColumn("shape_id", F.xxhash64(*group_cols, "tokens"))
    )
    pruned_structures = checkpoint(drop_common_tokens(structures, ["page_kind"]))
    centres = checkpoint(
        assign_cluster_centres(pruned_structures, group_cols, min_similarity)
    )
    distinctive_tokens = pruned_structures.select(
        "shape_id", F.col("tokens").alias("telling")
    )
    example_tokens = F.expr("if(size(telling) > 0, telling, tokens)").alias("tokens")
    top_variant = F.min(F.struct(-F.col("weight"), "page_id", example_tokens))
    return (
        structures.join(
            merge_small_clusters(structures, centres, group_cols, min_similarity),
            "shape_id",
        )
        .join(distinctive_tokens, "shape_id")
        .groupBy(F.col("centre_id").alias("layout_id"), *group_cols)
        .agg(
            F.sum("weight").alias("page_count"),
            F.count("*").alias("variant_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            top_variant["page_id"].alias("example_page_id"),
            top_variant["tokens"].alias("telling_steps"),
        )
    )


def _selector_coverage_gap(rules: Rules) -> Column:
    """Return a label for what the selectors fail to match on a parsed page."""
    is_video = F.col("page_kind") == "video"
    missing = F.concat_ws(
        "_or_",
        F.when(
            ~is_video & selectors.select_best(rules.pages.link_selectors).isNull(),
            "links",
        ),
        F.when(is_video & pages.best_title_match(rules).isNull(), "title"),
        F.when(is_video & pages.best_control_match(rules.pages).isNull(), "control"),
    )
    return selectors.let(
        missing,
        lambda label: F.when(label == "", "none").otherwise(
            F.concat(F.lit("no_"), label)
        ),
    )


def _structure_tokens() -> Column:
    """Return the sorted, distinct 'parent > child' edges of a parsed page, excluding boilerplate.

    Edges to a formatting-only element are dropped, and edges from one omit the parent.
    """

    def build_signature(element: Column) -> Column:
        attrs = element["attrs"]
        classes = selectors.words(F.regexp_replace(attrs["class"], "[0-9]+", "0"))
        data_attrs = F.filter(F.map_keys(attrs), lambda name: name.startswith("data-"))
        tag_and_classes = F.concat_ws(".", element["tag"], F.sort_array(classes))
        return F.concat_ws("@", tag_and_classes, F.sort_array(data_attrs))

    def build_edges(signatures: Column) -> Column:
        def format_edge(element: Column) -> Column:
            endpoints = (
                F.get(signatures, element[field] - 1)
                for field in ("parent_no", "node_no")
            )
            return F.concat_ws(" > ", *endpoints)

        def is_structural(element: Column) -> Column:
            return F.get(signatures, element["node_no"] - 1).isNotNull()

        return F.transform(
            F.filter(selectors.outside(BOILERPLATE_TAGS), is_structural), format_edge
        )

    all_signatures = F.transform("elements", build_signature)
    structural_signatures = F.transform(
        all_signatures, lambda sig: F.when(~sig.isin(*INLINE_TAGS), sig)
    )
    return F.sort_array(
        F.array_distinct(selectors.let(structural_signatures, build_edges))
    )
