"""Streaming joins and aggregations over download requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipkeep.functions.names import is_hidden
from clipkeep.functions.units import MICROS_PER_HOUR, hour_start, micros
from clipkeep.keys import ACCOUNT, RUN, RUN_FILE, RUN_VIDEO
from clipkeep.operators.scans import filter_post_run_entries
from clipkeep.session import resolve_output_folder
from clipkeep.sources.store import read_output
from clipkeep.streaming.inputs import BATCH_COUNT, replay_table
from clipkeep.streaming.runtime import (
    await_all,
    start,
    build_parquet_writer,
    build_upsert_writer,
)

# Range join bins (cells) span 2 ** bits microseconds: about a minute, five hours and seven weeks.
CELL_BITS = (26, 34, 42)


def start_pair_downloads(
    requests: DataFrame, entries: DataFrame, out_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Join requests to the files modified in their wait windows and append to ``download_pairs``.

    Joining on the run alone would cross join a run's requests and files in a single task, so the
    join key also includes a time bin (``cell``). Each file is assigned to one bin of every size.
    Each wait window is assigned to the bins it overlaps, using the largest bin size that does not
    exceed its duration, or the smallest size for shorter windows.
    """
    duration = F.col("end") - F.col("start")
    candidate_bits = (
        F.when(duration >= 2**bits, bits) for bits in reversed(CELL_BITS[1:])
    )
    wait_windows = (
        requests.select(
            "request_id",
            *RUN_VIDEO,
            micros("clicked_at").alias("start"),
            micros("checked_at").alias("end"),
        )
        .where(duration >= 0)
        .dropDuplicates(["request_id"])
        .withColumn("bits", F.coalesce(*candidate_bits, F.lit(CELL_BITS[0])))
        .withColumn("cell", F.explode(F.expr("sequence(start >> bits, end >> bits)")))
    )
    files = (
        filter_post_run_entries(entries)
        .where(~is_hidden("file_name") & F.isnotnull("modified_at"))
        .select(*RUN_FILE, "size_bytes", micros("modified_at").alias("at"))
        .dropDuplicates(list(RUN_FILE))
        .withColumn("bits", F.explode(F.lit(list(CELL_BITS))))
        .withColumn("cell", F.expr("at >> bits"))
    )
    delay = (F.col("at") - F.col("start")).alias("delay_micros")
    pairs = (
        wait_windows.join(files, [*RUN, "bits", "cell"])
        .where(F.col("at").between(F.col("start"), F.col("end")))
        .select("request_id", "file_name", *RUN_VIDEO, delay, "size_bytes")
    )
    writer = build_parquet_writer(pairs, f"{out_dir}/download_pairs")
    return [start(requests.sparkSession, writer, out_dir, "download_pairs", interval)]


def stream_pair_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Join the request and folder entry streams and return the files modified in each wait window.

    Either side may arrive first. Writes ``download_pairs``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    requests = replay_table(
        spark, data_dir, "download_requests", output_dir, batch_count
    )
    entries = replay_table(spark, data_dir, "folder_entries", output_dir, batch_count)
    await_all(start_pair_downloads(requests, entries, output_dir))
    return read_output(spark, f"{output_dir}/download_pairs")


def start_download_rate(
    requests: DataFrame, out_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert request totals per clock hour into ``hourly_downloads``.

    Streaming aggregations do not support distinct counts, so requests and each hour's accounts are
    deduplicated as separate streams, then unioned and counted.
    """
    spark = requests.sparkSession
    requests_with_hour = requests.withColumn("hour_start", hour_start("clicked_at"))
    distinct_requests = requests_with_hour.dropDuplicates(["request_id"]).select(
        "hour_start",
        "request_id",
        "had_popup",
        F.isnull("checked_at").alias("is_unchecked"),
        (micros("received_at") - micros("clicked_at") > MICROS_PER_HOUR).alias(
            "is_late"
        ),
    )
    distinct_accounts = requests_with_hour.select("hour_start", *ACCOUNT).distinct()
    hourly_totals = (
        distinct_requests.unionByName(distinct_accounts, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            F.count("request_id").alias("request_count"),
            F.count("account_id").alias("account_count"),
            F.count_if("had_popup").alias("popup_count"),
            F.count_if("is_unchecked").alias("unchecked_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )
    writer = build_upsert_writer(
        hourly_totals, f"{out_dir}/hourly_downloads", ["hour_start"]
    )
    return [start(spark, writer, out_dir, "hourly_downloads", interval)]


def stream_download_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Stream all download requests and return totals by the hour they were made.

    Counts requests, accounts, confirmation popups, unchecked requests and rows that arrived more
    than an hour late. Writes ``hourly_downloads``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    requests = replay_table(
        spark, data_dir, "download_requests", output_dir, batch_count
    )
    await_all(start_download_rate(requests, output_dir))
    return read_output(spark, f"{output_dir}/hourly_downloads")
