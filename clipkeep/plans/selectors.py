"""Maintain selectors as the site changes: measure existing ones, evaluate and learn new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions import paths, selectors
from clipkeep.functions.path_syntax import RuleError, read_rule
from clipkeep.functions.units import month_start, total
from clipkeep.operators import pages, selector_learning
from clipkeep.operators.ranking import first_row_per_group
from clipkeep.operators.rule_tables import RULES_PER_PASS, apply_rules
from clipkeep.rules import (
    ATTRIBUTE_KINDS,
    DEFAULT_RULES,
    Match,
    Rules,
    Selector,
    of_class,
)
from clipkeep.session import resolve_output_folder
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_all_pages, read_pages, read_table

_USER_RULE_TYPE = f"struct<rule_id:bigint,selector:{selectors.SELECTOR_TYPE}>"
_RULE_SET_TYPE = f"struct<rule_set:string,rules:array<{_USER_RULE_TYPE}>>"


def page_selector_hits(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the matched links and distinct hrefs per listing page and link selector."""
    listings = read_pages(spark, data_dir, "listing_pages").select("page_id", "html")

    def count_hits(selector: Column) -> Column:
        def build_counts(elements: Column) -> Column:
            hrefs = F.array_distinct(F.array_compact(F.transform(elements, pages.href)))
            return F.struct(
                selector["rank"].alias("selector_rank"),
                F.size(elements).cast("long").alias("hit_count"),
                F.size(hrefs).cast("long").alias("href_count"),
            )

        return selectors.let(selectors.select(selector), build_counts)

    link_selectors = selectors.constant_array(
        rules.pages.link_selectors, selectors.SELECTOR_TYPE
    )
    hit_counts = F.inline(F.transform(link_selectors, count_hits))
    return (
        pages.parse_pages(listings)
        .select("page_id", hit_counts)
        .where(F.col("hit_count") > 0)
    )


def selector_yield(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each link selector's hits by month, including URLs that only it matches on a page.

    A selector with no hits is unused; one with a zero ``sole_url_count`` is redundant. Every rank
    up to the maximum gets a row for every month that has pages.
    """
    listings = (
        read_pages(spark, data_dir, "listing_pages")
        .where(F.isnotnull("fetched_at"))
        .select(
            "page_id",
            "page_url",
            "html",
            month_start("fetched_at").alias("fetch_month"),
        )
    )
    hits = pages.explode_link_matches(
        pages.parse_pages(listings), pages.link_matches(rules.pages)
    )
    group_keys = ("fetch_month", "selector_rank")
    # Repartition by page so that all three per-page aggregations share one shuffle.
    page_counts = (
        hits.select("fetch_month", "page_id", "selector_rank", "url")
        .repartition("page_id")
        .groupBy("fetch_month", "page_id", "url", "selector_rank")
        .agg(F.count("*").alias("hits"))
        .groupBy("fetch_month", "page_id", "url")
        .agg(F.collect_list(F.struct("selector_rank", "hits")).alias("finders"))
        .select("*", F.inline("finders"))
        .groupBy(*group_keys, "page_id")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("url").alias("urls"),
            F.count_if(F.isnotnull("url") & (F.size("finders") == 1)).alias(
                "sole_urls"
            ),
        )
    )
    max_rank = max(
        (selector.rank for selector in rules.pages.link_selectors), default=1
    )
    ranks = F.explode(F.sequence(F.lit(1), F.lit(max_rank)))
    month_rank_grid = (
        listings.select("fetch_month").distinct().withColumn("selector_rank", ranks)
    )
    return (
        page_counts.unionByName(month_rank_grid, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            total("hits").alias("hit_count"),
            F.count("page_id").alias("page_count"),
            total("urls").alias("url_count"),
            total("sole_urls").alias("sole_url_count"),
        )
    )


def custom_selector_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Evaluate user-defined selector sets against all saved pages.

    Returns one row per page and matching set, with the set's top-ranked matching rule, its hit
    count and its first hit. Writes skipped rules, each with a reason, to ``unusable_rules``.
    """
    skip_reason = (
        F.when(F.isnull("attr"), "no_attr")
        .when(F.isnull("needle"), "no_needle")
        .when(~F.nvl("match_kind", F.lit("")).isin(*ATTRIBUTE_KINDS), "unknown_kind")
    )
    user_rules = read_table(spark, data_dir, "selector_rules").withColumn(
        "reason", skip_reason
    )
    invalid_rules = user_rules.where(F.isnotnull("reason"))
    publish(invalid_rules, f"{resolve_output_folder(spark, out_dir)}/unusable_rules")

    parsed_pages = pages.parse_pages(read_all_pages(spark, data_dir).drop("fetched_at"))
    valid_rules = user_rules.where(F.isnull("reason"))
    group_keys = ("page_kind", "page_id", "rule_set")
    return apply_rules(
        valid_rules.withColumns({"tag": F.lower("tag"), "attr": F.lower("attr")}),
        lambda batch: parsed_pages.select(
            "page_kind", "page_id", F.inline(_best_rule_matches(batch))
        ),
        lambda hits: first_row_per_group(hits, group_keys, ["rule_rank", "rule_id"]),
        rules_per_pass,
    ).drop("rule_rank")


def path_selector_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the elements each CSS or XPath rule in ``rules.pages.path_rules`` matches per page.

    A rule may have any number of child, descendant, parent, ancestor and sibling steps. ``hit_no``
    numbers its matches on a page in document order. A rule that fails to parse matches nothing and
    is written to ``skipped_rules`` with the reason.
    """
    valid_rules, skipped_rules = [], []
    for rank, rule in enumerate(rules.pages.path_rules, 1):
        try:
            valid_rules.append({"rule_rank": rank, "paths": read_rule(rule)})
        except RuleError as error:
            skipped_rules.append(
                {"rule_rank": rank, "rule": rule, "reason": str(error)}
            )
    report = selectors.constant_array(
        skipped_rules, "struct<rule_rank:int,rule:string,reason:string>"
    )
    publish(
        spark.tvf.inline(report),
        f"{resolve_output_folder(spark, out_dir)}/skipped_rules",
    )

    def find_hits(rule: Column) -> Column:
        def build_hit(node_no: Column, index: Column) -> Column:
            element = paths.element(node_no)
            return F.struct(
                rule["rule_rank"].alias("rule_rank"),
                node_no.alias("node_no"),
                (index + 1).alias("hit_no"),
                element["tag"].alias("tag"),
                selectors.full_text(element).alias("full_text"),
            )

        return F.transform(paths.find(rule["paths"]), build_hit)

    ranked_rules = selectors.constant_array(
        valid_rules, f"struct<rule_rank:int,paths:{paths.PATHS_TYPE}>"
    )
    parsed_pages = pages.parse_pages(read_all_pages(spark, data_dir).drop("fetched_at"))
    return parsed_pages.select(
        "page_kind",
        "page_id",
        F.inline(F.flatten(F.transform(ranked_rules, find_hits))),
    )


def learn_title_selectors(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_examples: int = 3,
    min_precision: float = 0.6,
) -> DataFrame:
    """Learn ranked title selectors, using the video link texts on library pages as labels.

    The first eight columns match the ``selector_rules`` schema, so the result can be evaluated with
    :func:`custom_selector_hits`. The others are described in
    :func:`clipkeep.operators.selector_learning.learn`; a high ``rescued_count`` indicates a
    selector for a layout that the current rules do not handle.
    """
    examples = selector_learning.extract_link_texts(
        read_pages(spark, data_dir, "listing_pages"), rules
    )
    candidates = selector_learning.extract_title_candidates(
        read_pages(spark, data_dir, "video_pages"), rules
    )
    return selector_learning.learn(candidates, examples, min_examples, min_precision)


def _best_rule_matches(user_rules: list[Row]) -> Column:
    """Build an array of each set's top-ranked matching rule, if any, for a parsed page."""
    rules_by_set: dict[str, list[dict]] = {}
    for rule in sorted(user_rules, key=lambda rule: (rule.rule_rank, rule.rule_id)):
        match = Match(rule.tag, rule.match_kind, rule.attr, rule.needle)
        landmark = None if rule.inside_class is None else of_class(rule.inside_class)
        selector = Selector(rule.rule_rank, match, landmark)
        rules_by_set.setdefault(rule.rule_set, []).append(
            {"rule_id": rule.rule_id, "selector": selector}
        )

    def find_best_match(rule_set: Column) -> Column:
        def evaluate_rule(rule: Column) -> Column:
            def build_hit(elements: Column) -> Column:
                hit = F.struct(
                    rule_set["rule_set"].alias("rule_set"),
                    rule["selector"]["rank"].alias("rule_rank"),
                    rule["rule_id"].alias("rule_id"),
                    F.size(elements).cast("long").alias("hit_count"),
                    elements[0]["node_no"].alias("node_no"),
                    selectors.full_text(elements[0]).alias("full_text"),
                )
                return F.when(F.size(elements) > 0, hit)

            return selectors.let(selectors.select(rule["selector"]), build_hit)

        return F.get(F.array_compact(F.transform(rule_set["rules"], evaluate_rule)), 0)

    rule_sets = (
        {"rule_set": name, "rules": set_rules}
        for name, set_rules in rules_by_set.items()
    )
    return F.array_compact(
        F.transform(
            selectors.constant_array(rule_sets, _RULE_SET_TYPE), find_best_match
        )
    )
