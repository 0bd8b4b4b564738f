"""Ingest the data collected by the browsers and report row counts per output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.plans.merges import ingest_page_snapshots
from clipkeep.plans.reports import run_report
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import alongside, resolve_output_folder
from clipkeep.sources.totals import read_totals
from clipkeep.streaming.arrivals import stream_discover_links


def intake_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run link discovery, page ingestion and the run report, and return their counter totals.

    Returns one row per ``output`` and ``counter`` with a positive ``total``: videos queued, links
    and pages quarantined by reason, and videos by outcome. Totals are observed during the writes,
    so no output is rescanned, and rerunning the job does not double count.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    with alongside(
        spark, partial(stream_discover_links, spark, data_dir, output_dir, rules)
    ):
        with alongside(
            spark, partial(ingest_page_snapshots, spark, data_dir, output_dir)
        ):
            run_report(spark, data_dir, output_dir, rules)
    totals_df = (
        read_totals(spark, output_dir)
        .groupBy("output", "counter")
        .agg(F.sum("total").alias("total"))
    )
    return totals_df.where(F.col("total") > 0)
