"""Load, update, audit and repair the ledgers: each account's list of ``url|file name`` lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.ledger import format_line, has_separator, parse_line
from clipkeep.functions.names import stem
from clipkeep.functions.text import is_blank
from clipkeep.functions.urls import video_id
from clipkeep.keys import ACCOUNT, FILE, PAIR, RUN, RUN_FILE, VIDEO
from clipkeep.operators.bloom import probe_bloom_filter, build_bloom_filter
from clipkeep.operators.graphs import connected_groups
from clipkeep.operators.history import trace_renames
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ledger import (
    match_requests_to_new_files,
    match_requests_one_to_one,
    aggregate_ledger_pairs,
    find_unrecorded_pairs,
)
from clipkeep.operators.matching import Matcher
from clipkeep.operators.ranking import first_row_per_group, add_row_numbers
from clipkeep.operators.scans import find_new_files, filter_scanned_entries
from clipkeep.operators.videos import filter_valid_links
from clipkeep.plans.backups import Backups
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import alongside, checkpoint, resolve_output_folder
from clipkeep.sources.ledger import StoredLedger, read_ledger_files, write_ledger_files
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_table


def import_ledger_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Read the ledger text files ``folder/<account_id>.txt`` into a table of distinct pairs.

    ``pair_no`` preserves the order of first appearance, which lookups depend on. Writes
    ``ledger_pairs``, and ``malformed_lines`` with the non-blank lines that lack a separator.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    lines = checkpoint(read_ledger_files(spark, folder).hint("rebalance"))
    malformed = lines.where(~has_separator("line") & ~is_blank("line")).select(
        *ACCOUNT, "line"
    )
    publish(malformed, f"{output_dir}/malformed_lines", totals={"malformed": F.lit(1)})
    pairs = add_row_numbers(
        aggregate_ledger_pairs(lines), ACCOUNT, ["line_no"], "pair_no"
    )
    return publish(
        pairs.select(*PAIR, "pair_no", "line_count"), f"{output_dir}/ledger_pairs"
    )


def load_ledger_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the collected ledgers as text files in ``ledger_files``, and import those files."""
    output_dir = resolve_output_folder(spark, out_dir)
    lines = Backups(spark, data_dir).lines.dropna()
    return import_ledger_files(
        spark, write_ledger_files(lines, f"{output_dir}/ledger_files"), output_dir
    )


def update_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each download with the file that appeared in its wait window; return the new lines.

    Appends to ``ledger`` in request order. Existing lines are skipped, so a second call returns no
    rows.
    """
    backups = Backups(spark, data_dir)
    pairs = match_requests_to_new_files(
        read_table(spark, data_dir, "download_requests"), backups.entries
    )
    ledger = StoredLedger.open(backups.lines, resolve_output_folder(spark, out_dir))
    return ledger.append_missing(pairs, ["request_id"]).select(
        *ACCOUNT, "line", "line_no", "run_no", "request_id", "url", "file_name"
    )


def pair_downloads_one_to_one(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each download to at most one new file, and each new file to at most one download.

    When wait windows overlap, ``update_ledger`` may record one file for several videos, masking all
    but one of them. This job instead finds a maximum matching per run, of size ``run_pair_count``;
    ``fit_count`` is the number of candidate files for a request. Appends the missing lines to
    ``ledger`` and writes the unmatched new files to ``unpaired_files``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    backups = Backups(spark, data_dir)
    with alongside(
        spark, lambda: StoredLedger.open(backups.lines, output_dir)
    ) as ledger_future:
        new_files = checkpoint(find_new_files(backups.entries))
        requests = read_table(spark, data_dir, "download_requests")
        match_results = checkpoint(match_requests_one_to_one(requests, new_files))
    pairs = match_results.where(F.isnotnull("file_name"))
    publish(
        new_files.join(pairs, list(RUN_FILE), "left_anti"),
        f"{output_dir}/unpaired_files",
    )
    ledger_future.result().append_missing(pairs, ["request_id"])
    pair_counts = match_results.groupBy(*RUN).agg(
        F.count("file_name").alias("run_pair_count")
    )
    return lookup_join(match_results, pair_counts, RUN).select(
        *match_results.columns, "run_pair_count"
    )


def backfill_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill missing ledger lines by matching each run's videos to the files that it added.

    Does not require download timestamps. Each pair includes the first run that matched it and the
    match method used in that run. Appends the pairs to ``ledger``, so a second call returns no
    rows.
    """
    backups = Backups(spark, data_dir, rules)
    new_files = checkpoint(find_new_files(backups.entries).select(*RUN_FILE))
    matches = Matcher(RUN, rules.names).best_files(
        checkpoint(backups.run_videos), new_files
    )
    candidates = first_row_per_group(
        matches.where(F.isnotnull("method")).drop("title"), PAIR, ["run_no"]
    )
    ledger = StoredLedger.open(backups.lines, resolve_output_folder(spark, out_dir))
    missing = checkpoint(
        find_unrecorded_pairs(candidates, ledger.lines()).select(
            *PAIR, "run_no", "method"
        )
    )
    ledger.append_missing(missing, ["run_no", "url", "file_name"])
    return missing


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every ledger line against the other lines and the current folder.

    ``status`` is the first of 'blank', 'no_separator', 'empty_side', 'repeat', 'file_missing' and
    'file_shared' (another URL is recorded with the same file) that applies, otherwise 'ok'.
    """
    backups = Backups(spark, data_dir)
    urls_per_file = (
        backups.pairs.where(F.col("url") != "")
        .groupBy(*FILE)
        .agg(F.count("*").alias("urls"))
    )
    status = F.coalesce(
        "fault", F.when(F.col("urls") > 1, "file_shared").otherwise("ok")
    )
    return lookup_join(_with_error_reason(backups), urls_per_file, FILE, "left").select(
        *ACCOUNT, "line_no", "url", "file_name", status.alias("status")
    )


def misnoted_ledger_pairs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find ledger pairs whose file name contains another known video's ID but not the URL's own.

    This happens when a slow download finishes during the next request's wait window. While the file
    ``is_present`` in the current folder, the recorded video is skipped although it was never saved.
    ``owner_url`` is the minimum URL with a matching ID among the videos that the account found,
    visited, saved a page of or requested.
    """
    backups = Backups(spark, data_dir, rules)
    candidates = checkpoint(
        backups.pairs.where(~stem("file_name").contains(video_id("url")))
    )
    table_names = ("found_links", "video_visits", "video_pages", "download_requests")
    url_dfs = (read_table(spark, data_dir, name).select(*VIDEO) for name in table_names)
    videos = checkpoint(
        filter_valid_links(reduce(DataFrame.union, url_dfs), rules.urls).distinct()
    )
    owners = Matcher(ACCOUNT, rules.names).owners_by_id(
        videos, candidates.select(*FILE).distinct()
    )
    owners_with_files = owners.join(backups.current_files, list(FILE), "left")
    return lookup_join(candidates, owners_with_files, FILE).select(
        *PAIR, "line_no", "owner_url", F.isnotnull("is_file").alias("is_present")
    )


def compact_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite each ledger without malformed, duplicate and stale lines, preserving line order.

    An account that was never scanned keeps all its pairs, since its files cannot be confirmed
    missing. Writes the text files ``compacted_ledgers`` and the table ``dropped_lines``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    backups = Backups(spark, data_dir)
    scanned_accounts = (
        filter_scanned_entries(backups.entries)
        .select(*ACCOUNT, F.lit(True).alias("has_scan"))
        .distinct()
    )
    is_confirmed_error = (F.col("fault") != "file_missing") | F.col("has_scan")
    lines = checkpoint(
        lookup_join(
            _with_error_reason(backups), scanned_accounts, ACCOUNT, "left"
        ).select(
            *PAIR,
            F.col("line_no").alias("old_line_no"),
            "line",
            F.when(is_confirmed_error, F.col("fault")).alias("reason"),
        )
    )
    dropped_lines = lines.where(F.isnotnull("reason")).drop("url", "file_name")
    publish(dropped_lines, f"{output_dir}/dropped_lines")

    valid_lines = lines.where(F.isnull("reason")).select(*PAIR, "old_line_no")
    renumbered = add_row_numbers(valid_lines, ACCOUNT, ["old_line_no"], "line_no")
    new_lines = renumbered.withColumn("line", format_line("url", "file_name"))
    write_ledger_files(new_lines, f"{output_dir}/compacted_ledgers")
    return renumbered.select(*ACCOUNT, "line_no", "url", "file_name", "old_line_no")


def follow_renamed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the current file name of each stale ledger pair through any number of renames.

    ``current_name`` is null if the file could not be traced. Appends a line with the current name
    of each traced file to ``ledger``, unless that line already exists.
    """
    backups = Backups(spark, data_dir)
    traced = lookup_join(backups.pairs, trace_renames(backups.entries), FILE)
    stale_pairs = checkpoint(traced.select(*PAIR, "current_name", "rename_count"))
    repaired_pairs = stale_pairs.select(
        *VIDEO, F.col("current_name").alias("file_name")
    ).dropna()
    ledger = StoredLedger.open(backups.lines, resolve_output_folder(spark, out_dir))
    ledger.append_missing(repaired_pairs, ["url", "file_name"])
    return stale_pairs


def ledger_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the URLs and files linked by ledger lines.

    A valid component has one URL. ``is_tangled`` flags those with more, where downloads were
    recorded against the wrong file. URLs are shared across accounts; files are not. ``group_url``
    is the component's minimum URL.
    """
    pairs = Backups(spark, data_dir).pairs
    links = checkpoint(
        pairs.select(*PAIR).where((F.col("url") != "") & (F.col("file_name") != ""))
    )
    # An edge from each URL to its file's minimum URL connects them without enumerating all pairs.
    min_urls = links.groupBy(*FILE).agg(F.min("url").alias("least_url"))
    edges = lookup_join(links, min_urls, FILE).where(F.col("url") != F.col("least_url"))
    roots = connected_groups(edges.select("url", "least_url")).withColumnRenamed(
        "node", "url"
    )

    labeled_links = lookup_join(links, roots, ["url"], "left").withColumn(
        "group_url", F.nvl("root", "url")
    )
    group_stats = labeled_links.groupBy("group_url").agg(
        F.count_distinct("url").alias("url_count"),
        F.count_distinct(*FILE).alias("file_count"),
        F.count_distinct(*ACCOUNT).alias("account_count"),
    )
    urls = labeled_links.select("url", "group_url").distinct()
    has_multiple_urls = (F.col("url_count") > 1).alias("is_tangled")
    return lookup_join(urls, group_stats, ["group_url"]).select(
        "url", *group_stats.columns, has_multiple_urls
    )


def ledger_membership_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test each account's visited URLs against a Bloom filter of all ledgers.

    ``maybe_noted`` is true for every URL in the account's ledger and for a few false positives, so
    only those rows need an exact lookup. Writes the filter to ``ledger_filter`` and computes the
    result from the filter alone.
    """
    backups = Backups(spark, data_dir)
    parsed_lines = backups.lines.where(has_separator("line")).withColumns(
        parse_line("line")
    )
    path = f"{resolve_output_folder(spark, out_dir)}/ledger_filter"
    filter_blocks = publish(build_bloom_filter(parsed_lines.select(*VIDEO)), path)
    videos = backups.visits.select(*VIDEO).dropna().distinct()
    return probe_bloom_filter(videos, VIDEO, filter_blocks, "maybe_noted")


def _with_error_reason(backups: Backups) -> DataFrame:
    """Return the parsed ledger lines with their error reason in ``fault``, or null if valid."""
    first_occurrences = backups.pairs.select(
        *PAIR, F.col("line_no").alias("first_line_no")
    )
    current_files = backups.current_files.select(*FILE, F.lit(True).alias("is_present"))
    lines = backups.lines.withColumns(parse_line("line"))
    error_reason = (
        F.when(is_blank("line"), "blank")
        .when(F.isnull("url"), "no_separator")
        .when((F.col("url") == "") | (F.col("file_name") == ""), "empty_side")
        .when(F.col("line_no") > F.col("first_line_no"), "repeat")
        .when(F.isnull("is_present"), "file_missing")
    )
    joined = lookup_join(
        lookup_join(lines, first_occurrences, PAIR, "left"), current_files, FILE, "left"
    )
    return joined.select(*lines.columns, error_reason.alias("fault"))
