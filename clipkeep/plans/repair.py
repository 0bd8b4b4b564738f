"""Repair ledgers in which a slow download was attributed to the following video."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.ledger import format_line, parse_line
from clipkeep.functions.text import is_blank, strip
from clipkeep.keys import ACCOUNT, FILE, PAIR, VIDEO
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.matching import Matcher
from clipkeep.operators.videos import filter_valid_links
from clipkeep.plans.backups import Backups
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import alongside, checkpoint, resolve_output_folder
from clipkeep.sources.ledger import write_ledger_files
from clipkeep.sources.store import publish


def repair_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate each ledger (URL, file) pair against its file name and rewrite the ledgers.

    A URL matches a file name if its video ID or any of its recorded titles does. A pair is
    'confirmed' if its own URL matches its file. Otherwise the verdict depends on how many of the
    account's valid, visited URLs match: 'unproven' (kept as is) for none, 'moved' to that
    ``new_url`` for one, and 'dropped' for several. A moved or dropped pair is flagged
    ``needs_download`` unless the current folder has a file that its video matches or is still
    paired with.

    Writes ``repaired_ledgers`` (text files), ``changed_lines`` (moved, dropped and malformed lines)
    and ``needed_downloads``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    backups = Backups(spark, data_dir, rules)
    pairs = checkpoint(
        backups.pairs.where((F.col("url") != "") & (F.col("file_name") != ""))
    )
    visited_flag = F.lit(True).alias("seen")
    visited = backups.visits.select(*VIDEO, strip("title").alias("title"), visited_flag)
    videos = checkpoint(
        visited.unionByName(pairs.select(*VIDEO), allowMissingColumns=True).distinct()
    )
    classified = checkpoint(_classify_pairs(pairs, videos, rules))
    repaired = (
        classified.where(F.isnotnull("new_url"))
        .groupBy(*ACCOUNT, F.col("new_url").alias("url"), "file_name")
        .agg(F.min("line_no").alias("line_no"))
    )
    is_removed = F.col("verdict").isin("moved", "dropped")

    def write_ledgers() -> None:
        lines = repaired.withColumn("line", format_line("url", "file_name"))
        publish(
            _find_changed_lines(backups.lines, classified),
            f"{output_dir}/changed_lines",
        )
        write_ledger_files(lines, f"{output_dir}/repaired_ledgers")

    with alongside(spark, write_ledgers):
        affected = lookup_join(
            videos,
            classified.where(is_removed).select(*VIDEO).distinct(),
            VIDEO,
            "left_semi",
        )
        affected_titles = checkpoint(affected.select(*VIDEO, "title").distinct())
        current_files = backups.current_files
        unmatched = (
            Matcher(ACCOUNT, rules.names)
            .best_files(affected_titles, current_files)
            .groupBy(*VIDEO)
            .agg(F.count("method").alias("matches"))
            .where(F.col("matches") == 0)
        )
        still_paired = (
            lookup_join(repaired, current_files, FILE, "left_semi")
            .select(*VIDEO)
            .distinct()
        )
        missing = unmatched.join(still_paired, list(VIDEO), "left_anti").select(*VIDEO)
        needed_downloads = publish(
            missing, f"{output_dir}/needed_downloads"
        ).withColumn("is_needed", F.lit(True))
    return lookup_join(classified, needed_downloads, VIDEO, "left").select(
        *PAIR,
        "verdict",
        "new_url",
        (is_removed & F.isnotnull("is_needed")).alias("needs_download"),
    )


def _classify_pairs(pairs: DataFrame, videos: DataFrame, rules: Rules) -> DataFrame:
    """Classify pairs, comparing each file's min and max matching URL to avoid collecting them."""
    own_file_matches = Matcher((*ACCOUNT, "noted_url"), rules.names).claimant_ranges(
        videos.withColumn("noted_url", F.col("url")),
        pairs.withColumnRenamed("url", "noted_url"),
    )
    confirmed = own_file_matches.select(
        *FILE, F.col("noted_url").alias("url"), "noted_url"
    )
    candidate_ranges = Matcher(ACCOUNT, rules.names).claimant_ranges(
        filter_valid_links(videos.where("seen"), rules.urls),
        pairs.select(*FILE).distinct(),
    )
    verdict = (
        F.when(F.isnotnull("noted_url"), "confirmed")
        .when(F.isnull("least_url"), "unproven")
        .when(F.col("least_url") == F.col("greatest_url"), "moved")
        .otherwise("dropped")
    )
    retained_url = F.when(verdict != "dropped", F.col("url"))
    new_url = F.when(verdict == "moved", F.col("least_url")).otherwise(retained_url)
    return lookup_join(
        pairs.join(confirmed, list(PAIR), "left"), candidate_ranges, FILE, "left"
    ).select(*PAIR, "line_no", verdict.alias("verdict"), new_url.alias("new_url"))


def _find_changed_lines(lines: DataFrame, classified_pairs: DataFrame) -> DataFrame:
    parsed = lines.where(F.isnull("line") | ~is_blank("line")).withColumns(
        parse_line("line")
    )
    reason = F.coalesce("verdict", F.lit("malformed")).alias("reason")
    return (
        lookup_join(parsed, classified_pairs.drop("line_no"), PAIR, "left")
        .select(*ACCOUNT, "line_no", "line", reason, "new_url")
        .where(~F.col("reason").isin("confirmed", "unproven"))
    )
