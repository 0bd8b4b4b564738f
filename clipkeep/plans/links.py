"""Validate the raw links reported by browsers and build numbered work lists from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.selectors import constant_array
from clipkeep.functions.urls import (
    is_candidate,
    is_valid,
    classify_link,
    slash_count,
    video_id,
)
from clipkeep.keys import RUN, RUN_VIDEO, VIDEO
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import top_n_per_group, add_row_numbers
from clipkeep.operators.rule_tables import RULES_PER_PASS, apply_rules
from clipkeep.operators.videos import filter_valid_links
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint, resolve_output_folder
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_table

MAX_SAMPLE_URLS = 5

_PATTERNS_TYPE = "array<struct<pattern_id:bigint,needle:string>>"
_PATTERN_SET_TYPE = (
    f"struct<pattern_set:string,allow:{_PATTERNS_TYPE},deny:{_PATTERNS_TYPE}>"
)


def validate_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify every found link as 'valid' or with the reason it is dropped.

    See :func:`clipkeep.functions.urls.classify_link` for the reasons. Writes ``valid_links`` and
    ``dropped_links``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    links = (
        read_table(spark, data_dir, "found_links")
        .select(*RUN, "link_no", "url")
        .distinct()
    )
    classified_links = checkpoint(links).withColumns(
        {
            "video_id": video_id("url"),
            "slash_count": slash_count("url"),
            "verdict": classify_link("url", rules.urls),
        }
    )
    is_valid_link = is_valid(F.col("verdict"))
    valid_links = publish(
        classified_links.where(is_valid_link), f"{output_dir}/valid_links"
    )
    dropped_links = publish(
        classified_links.where(~is_valid_link), f"{output_dir}/dropped_links"
    )
    return valid_links.unionByName(dropped_links)


def numbered_work_list(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each run's distinct valid URLs, numbered 'i of n' in discovery order."""
    videos = (
        filter_valid_links(read_table(spark, data_dir, "found_links"), rules.urls)
        .groupBy(*RUN_VIDEO)
        .agg(
            F.min("link_no").alias("first_link_no"),
            F.min_by("selector_rank", "link_no").alias("selector_rank"),
            F.count_distinct("link_no").alias("link_count"),
        )
    )
    return add_row_numbers(videos, RUN, ["first_link_no"], "item_no", "item_count")


def link_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count links by funnel stage per run, with up to five candidate and five rejected URLs."""
    links = (
        read_table(spark, data_dir, "found_links")
        .select(*RUN_VIDEO, "link_no")
        .distinct()
    )
    urls = (
        links.groupBy(*RUN_VIDEO)
        .agg(F.min("link_no").alias("link_no"), F.count("*").alias("links"))
        .withColumn("verdict", classify_link("url", rules.urls))
    )
    verdict = F.col("verdict")
    is_rejected = verdict == "rejected"
    counts = urls.groupBy(*RUN).agg(
        F.sum("links").alias("link_count"),
        F.count_if(is_candidate(verdict)).alias("candidate_count"),
        F.count_if(is_valid(verdict)).alias("valid_count"),
        F.count_if(is_rejected).alias("rejected_count"),
    )

    def collect_first_urls(condition: Column) -> Column:
        sorted_links = F.sort_array(
            F.collect_list(F.when(condition, F.struct("link_no", "url")))
        )
        return F.slice(sorted_links["url"], 1, MAX_SAMPLE_URLS)

    samples = (
        top_n_per_group(
            urls.where(is_candidate(verdict)),
            [*RUN, "verdict"],
            ["link_no"],
            MAX_SAMPLE_URLS,
        )
        .groupBy(*RUN)
        .agg(
            collect_first_urls(F.lit(True)).alias("candidates"),
            collect_first_urls(is_rejected).alias("rejected"),
        )
    )
    return counts.join(samples, list(RUN), "left").select(
        *counts.columns,
        F.coalesce("candidates", F.array()).alias("first_candidates"),
        F.greatest(F.col("candidate_count") - MAX_SAMPLE_URLS, F.lit(0)).alias(
            "more_count"
        ),
        F.coalesce("rejected", F.array()).alias("first_rejected"),
    )


def url_pattern_verdicts(
    spark: SparkSession, data_dir: str, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Evaluate every distinct found URL against each user-defined set of allow and deny patterns.

    A set accepts a URL that contains none of its deny substrings and at least one of its allow
    substrings, if it has any. ``allow_id`` and ``deny_id`` are the lowest matching pattern IDs.
    Patterns with a null or empty ``needle`` or an unknown ``effect`` are ignored.
    """
    urls = read_table(spark, data_dir, "found_links").select("url").dropna().distinct()

    def find_first_match_id(patterns_col: str) -> Column:
        matching_patterns = F.filter(
            patterns_col, lambda pattern: F.col("url").contains(pattern["needle"])
        )
        return F.array_min(matching_patterns["pattern_id"])

    def evaluate_batch(pattern_rows: list[Row]) -> DataFrame:
        pattern_sets = F.inline(
            constant_array(_group_pattern_sets(pattern_rows), _PATTERN_SET_TYPE)
        )
        return urls.select("url", pattern_sets).select(
            "pattern_set",
            "url",
            find_first_match_id("allow").alias("allow_id"),
            find_first_match_id("deny").alias("deny_id"),
            (F.size("allow") == 0).alias("allows_all"),
        )

    def merge_batches(batch_results: DataFrame) -> DataFrame:
        min_exprs = (
            F.min(name).alias(name) for name in ("allow_id", "deny_id", "allows_all")
        )
        return batch_results.groupBy("pattern_set", "url").agg(*min_exprs)

    patterns = read_table(spark, data_dir, "url_patterns")
    match_results = apply_rules(patterns, evaluate_batch, merge_batches, rules_per_pass)
    is_accepted = F.isnull("deny_id") & (F.isnotnull("allow_id") | F.col("allows_all"))
    return match_results.withColumn("is_accepted", is_accepted).drop("allows_all")


def resume_stopped_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the valid URLs found by a stopped run that neither it nor a later run finished.

    A run finishes a URL by opening it and leaving none of its downloads unchecked. ``reason``
    distinguishes an 'interrupted' download from a video that was 'not_reached'. Writes
    ``remaining_work``.
    """
    links = filter_valid_links(read_table(spark, data_dir, "found_links"), rules.urls)
    stopped_runs = read_table(spark, data_dir, "sync_runs").where(F.isnull("ended_at"))
    requests = read_table(spark, data_dir, "download_requests")
    visits, pages = (
        read_table(spark, data_dir, name) for name in ("video_visits", "video_pages")
    )

    def to_events(df: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
        return df.select(*RUN_VIDEO, F.lit(kind).alias("kind"), *extra_cols)

    run_url_status = (
        to_events(visits, "opened")
        .unionByName(to_events(pages, "opened"))
        .unionByName(to_events(requests.where(F.isnull("checked_at")), "interrupted"))
        .unionByName(
            to_events(
                lookup_join(links, stopped_runs, RUN, "left_semi"), "found", "link_no"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*RUN_VIDEO)
        .agg(
            F.min("link_no").alias("link_no"),
            F.bool_or(F.col("kind") == "opened").alias("opened"),
            F.bool_or(F.col("kind") == "interrupted").alias("interrupted"),
        )
    )
    finished_urls = (
        run_url_status.where(F.col("opened") & ~F.col("interrupted"))
        .groupBy(*VIDEO)
        .agg(F.max("run_no").alias("finished_in"))
    )
    pending_urls = (
        lookup_join(
            run_url_status.where(F.isnotnull("link_no")), finished_urls, VIDEO, "left"
        )
        .where(F.isnull("finished_in") | (F.col("finished_in") < F.col("run_no")))
        .withColumn(
            "reason",
            F.when(F.col("interrupted"), "interrupted").otherwise("not_reached"),
        )
        .select(*RUN_VIDEO, "reason", "link_no")
    )
    work_list = add_row_numbers(
        pending_urls, RUN, ["link_no"], "resume_no", "remaining"
    ).drop("link_no")
    return publish(work_list, f"{resolve_output_folder(spark, out_dir)}/remaining_work")


def _group_pattern_sets(patterns: list[Row]) -> list[dict]:
    """Group the valid patterns by set and effect, keeping sets that have no valid patterns."""
    sets_by_name: dict[str, dict] = {}
    for pattern in patterns:
        name = pattern.pattern_set
        pattern_set = sets_by_name.setdefault(
            name, {"pattern_set": name, "allow": [], "deny": []}
        )
        if pattern.needle and pattern.effect in ("allow", "deny"):
            pattern_set[pattern.effect].append(pattern.asDict())
    return list(sets_by_name.values())
