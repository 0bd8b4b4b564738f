"""The end-to-end backup pipeline, from saved pages to the final report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.keys import RUN, RUN_VIDEO
from clipkeep.operators.discovery import discover_links
from clipkeep.operators.ledger import match_requests_to_new_files
from clipkeep.operators.scans import filter_post_run_entries, aggregate_media_totals
from clipkeep.operators.videos import (
    OUTCOMES,
    classify_outcome,
    count_outcomes,
    get_saved_videos,
)
from clipkeep.plans.backups import Backups
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import alongside, resolve_output_folder
from clipkeep.sources.ledger import StoredLedger
from clipkeep.sources.store import KeyedTable
from clipkeep.sources.tables import read_pages, read_table
from clipkeep.sources.totals import Totals, count_by_value


def sync_saved_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay every run that has saved pages end to end, and return a report per run.

    Selects the library, discovers and validates its videos, classifies each as skipped, downloaded
    or failed, records downloads in the ledger and computes folder totals. A video whose page was
    not saved can still be skipped by id or ledger, and fails otherwise.

    Writes ``rejected_urls``, ``video_outcomes``, ``ledger`` and ``sync_report``. Rows are upserted
    by run and ledger lines are appended only if missing, so an interrupted job is safe to rerun.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    backups = Backups(spark, data_dir, rules)
    listing_pages = read_pages(spark, data_dir, "listing_pages")
    video_pages = read_pages(spark, data_dir, "video_pages")
    downloads = match_requests_to_new_files(
        read_table(spark, data_dir, "download_requests"), backups.entries
    )

    def upsert_by_run(
        table_name: str, df: DataFrame, counters: Totals | None = None
    ) -> DataFrame:
        return KeyedTable(
            spark, f"{output_dir}/{table_name}", RUN, totals=counters
        ).upsert(df, clear=library_choices)

    # Videos are matched against the input ledger, so its copy can be appended to concurrently.
    with alongside(
        spark, partial(_record_downloads, downloads, backups.lines, output_dir)
    ) as ledger_future:
        library_choices, candidates = discover_links(listing_pages, rules)
        invalid_urls = candidates.where(~F.col("is_valid")).select(*RUN_VIDEO)
        rejected_urls = upsert_by_run(
            "rejected_urls", invalid_urls, {"rejected": F.isnotnull("url")}
        )

        videos = candidates.where("is_valid").select(*RUN_VIDEO)
        enriched = videos.join(
            get_saved_videos(video_pages, rules), list(RUN_VIDEO), "left"
        )
        classified = backups.match_in_runs(enriched).withColumn(
            "outcome", classify_outcome(F.col("has_control"))
        )
        outcomes = upsert_by_run(
            "video_outcomes", classified, count_by_value("outcome", OUTCOMES)
        )

    report = library_choices.select(*RUN, "status")
    for run_totals in (
        rejected_urls.groupBy(*RUN).agg(F.count("*").alias("rejected")),
        count_outcomes(outcomes),
        ledger_future.result(),
        aggregate_media_totals(
            filter_post_run_entries(backups.entries), RUN, rules.names
        ),
    ):
        report = report.join(run_totals, list(RUN), "left")
    return upsert_by_run("sync_report", report.fillna(0))


def _record_downloads(
    downloads: DataFrame, collected: DataFrame, out_dir: str
) -> DataFrame:
    """Append to the stored ledger and count added lines per run, including earlier attempts."""
    ledger = StoredLedger.open(collected, out_dir)
    ledger.append_missing(downloads, ["request_id"])
    return (
        ledger.appended_pairs()
        .groupBy(*RUN)
        .agg(F.count("request_id").alias("ledger_added"))
    )
