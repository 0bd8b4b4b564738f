"""Learn title selectors by weak supervision, using library link texts as noisy title labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions import selectors
from clipkeep.functions.urls import resolve
from clipkeep.keys import VIDEO
from clipkeep.operators import pages
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import first_row_per_group, add_row_numbers
from clipkeep.rules import Rules
from clipkeep.session import checkpoint

RULE_SET = "learned_titles"
HOLDOUT_MODULUS = 5

_SELECTOR_COLUMNS = ("tag", "attr", "match_kind", "needle")
# Attributes other than class that identify an element's role rather than its content.
_IDENTIFYING_ATTRIBUTE_PATTERN = r"^(id|itemprop|role|data-.*)\z"


def extract_link_texts(listing_pages: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct account, url and ``text`` of links whose text is a valid title."""
    link = F.col("link")
    return (
        pages.parse_pages(listing_pages.select("account_id", "page_url", "html"))
        .withColumn("links", selectors.link_elements())
        .withColumn("link", F.explode("links"))
        .withColumns({"href": pages.href(link), "text": selectors.full_text(link)})
        .where(pages.is_valid_title(F.col("text"), rules))
        .select(
            "account_id", resolve(F.col("page_url"), F.col("href")).alias("url"), "text"
        )
        .distinct()
    )


def extract_title_candidates(video_pages: DataFrame, rules: Rules) -> DataFrame:
    """Return, per page, every simple selector whose first match has a valid title as ``text``.

    A simple selector combines a tag with one of its classes or identifying attribute values.
    ``is_unread`` flags pages for which the current rules extract no title.
    """
    parsed = pages.parse_pages(video_pages.select("page_id", *VIDEO, "html"))
    sorted_matches = F.sort_array(
        F.flatten(F.transform("elements", _candidate_selectors))
    )

    def first_match_per_selector(matches: Column) -> Column:
        def is_first(entry: Column, index: Column) -> Column:
            return ~F.get(matches, index - 1)["selector"].eqNullSafe(entry["selector"])

        def to_candidate(entry: Column) -> Column:
            text = selectors.full_text(F.get("elements", entry["node_no"] - 1))
            return F.struct(entry["selector"].alias("selector"), text.alias("text"))

        return F.transform(F.filter(matches, is_first), to_candidate)

    return (
        parsed.select(
            "page_id",
            *VIDEO,
            pages.best_title_match(rules).isNull().alias("is_unread"),
            selectors.let(sorted_matches, first_match_per_selector).alias("offers"),
        )
        .select("page_id", *VIDEO, "is_unread", F.inline_outer("offers"))
        .where(pages.is_valid_title(F.col("text"), rules))
        .select("page_id", *VIDEO, "is_unread", "selector.*", "text")
    )


def learn(
    candidates: DataFrame, examples: DataFrame, min_examples: int, min_precision: float
) -> DataFrame:
    """Rank the selectors whose extracted texts match the link texts, and drop redundant ones.

    ``example_count`` is the number of training pages on which a selector could be evaluated and
    ``precision_share`` is its precision on them. Selectors are ranked by the Wilson lower bound of
    that precision. About one in five urls is held out by hash to compute ``held_out_precision``.
    Applied in rank order, a selector provides the title for ``page_count`` pages, of which
    ``rescued_count`` have no title under the current rules.
    """
    examples = checkpoint(examples)
    labelled = examples.select(*VIDEO, F.lit(True).alias("has_example")).distinct()
    positives = examples.withColumn("agrees", F.lit(True))
    evaluated = checkpoint(
        lookup_join(
            lookup_join(candidates, labelled, VIDEO, "left"),
            positives,
            [*VIDEO, "text"],
            "left",
        )
    )

    is_holdout = F.pmod(F.xxhash64("url"), HOLDOUT_MODULUS) == 0

    def precision(in_split: Column) -> Column:
        correct_count = F.count_if(in_split & F.col("agrees"))
        return F.try_divide(correct_count, F.count_if(in_split & F.col("has_example")))

    train_precision = F.col("precision_share")
    train_count = F.col("example_count")
    qualified = (
        evaluated.groupBy(*_SELECTOR_COLUMNS)
        .agg(
            F.count_if(~is_holdout & F.col("has_example")).alias("example_count"),
            precision(~is_holdout).alias("precision_share"),
            precision(is_holdout).alias("held_out_precision"),
        )
        .where(
            (train_count >= max(min_examples, 1)) & (train_precision >= min_precision)
        )
        .withColumn("doubt", 1 - _wilson_lower_bound(train_precision, train_count))
    )
    # Break ties in favour of the longer class or attribute value, which is less likely to be reused.
    order_by = ["doubt", -F.length("needle"), *_SELECTOR_COLUMNS]
    selected = (
        first_row_per_group(
            lookup_join(evaluated, qualified, _SELECTOR_COLUMNS), ["page_id"], order_by
        )
        .groupBy(*qualified.columns)
        .agg(
            F.count("*").alias("page_count"),
            F.count_if("is_unread").alias("rescued_count"),
            F.min("page_id").alias("example_page_id"),
            F.min_by("text", "page_id").alias("example_title"),
        )
    )
    return add_row_numbers(selected, (), order_by, "rule_id").select(
        "rule_id",
        F.lit(RULE_SET).alias("rule_set"),
        F.col("rule_id").cast("int").alias("rule_rank"),
        *_SELECTOR_COLUMNS,
        F.lit(None).cast("string").alias("inside_class"),
        *selected.drop("doubt", *_SELECTOR_COLUMNS).columns,
    )


def _candidate_selectors(element: Column) -> Column:
    """Return the simple selectors matching an element, as ``array<struct<selector, node_no>>``."""

    def build_entry(attr: Column, match_kind: str, needle: Column) -> Column:
        fields = (element["tag"], attr, F.lit(match_kind), needle)
        selector = F.struct(
            *(field.alias(name) for field, name in zip(fields, _SELECTOR_COLUMNS))
        )
        return F.struct(selector.alias("selector"), element["node_no"].alias("node_no"))

    classes = F.nvl(selectors.words(element["attrs"]["class"]), F.array())
    id_attrs = F.map_filter(
        element["attrs"], lambda name, _: name.rlike(_IDENTIFYING_ATTRIBUTE_PATTERN)
    )
    return F.concat(
        F.transform(
            classes, lambda class_name: build_entry(F.lit("class"), "word", class_name)
        ),
        F.map_values(
            F.transform_values(
                id_attrs, lambda name, value: build_entry(name, "equals", value)
            )
        ),
    )


def _wilson_lower_bound(proportion: Column, n: Column, z: float = 1.96) -> Column:
    """Return the Wilson interval's lower bound (95% by default), which penalises small samples."""
    margin = z * F.sqrt(proportion * (1 - proportion) / n + z**2 / (4 * n**2))
    return (proportion + z**2 / (2 * n) - margin) / (1 + z**2 / n)
