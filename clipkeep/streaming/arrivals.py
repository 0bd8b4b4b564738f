"""Deduplicate the link and folder entry streams to emit each video and file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipkeep.functions.names import is_hidden, is_media
from clipkeep.functions.urls import (
    INVALID_LINK_STATUSES,
    is_valid,
    classify_link,
    video_id,
)
from clipkeep.keys import FILE, VIDEO
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import resolve_output_folder
from clipkeep.sources.store import read_output
from clipkeep.sources.totals import count_by_value
from clipkeep.streaming.inputs import BATCH_COUNT, replay_table
from clipkeep.streaming.runtime import (
    await_all,
    start,
    build_parquet_writer,
    build_upsert_writer,
)


def start_discover_links(
    links: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each account's new valid URLs to ``video_queue`` and quarantine invalid links."""
    classified = links.withColumn("verdict", classify_link("url", rules.urls))
    is_valid_link = is_valid(F.col("verdict"))
    queue = (
        classified.where(is_valid_link)
        .select(*VIDEO)
        .distinct()
        .withColumn("video_id", video_id("url"))
    )
    outputs = (
        ("video_queue", queue, {"queued": F.lit(1)}),
        (
            "quarantined_links",
            classified.where(~is_valid_link),
            count_by_value("verdict", INVALID_LINK_STATUSES),
        ),
    )
    spark = links.sparkSession
    return [
        start(
            spark,
            build_parquet_writer(df, f"{out_dir}/{name}", totals),
            out_dir,
            name,
            interval,
        )
        for name, df, totals in outputs
    ]


def stream_discover_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Stream all found links through validation and return the deduplicated video queue.

    Writes ``video_queue`` and ``quarantined_links``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    links = replay_table(spark, data_dir, "found_links", output_dir, batch_count)
    await_all(start_discover_links(links, output_dir, rules))
    return read_output(spark, f"{output_dir}/video_queue")


def start_new_files(
    entries: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each non-hidden file once to ``announced_files`` and upsert into ``file_register``.

    A late-arriving earlier scan updates ``file_register``; ``announced_files`` is append-only.
    """
    spark = entries.sparkSession
    visible_entries = entries.where(~is_hidden("file_name"))
    first_seen = (
        visible_entries.groupBy(*FILE)
        .agg(
            F.min("listed_at").alias("first_listed_at"),
            F.min("run_no").alias("first_run_no"),
        )
        .withColumn("is_media", is_media("file_name", rules.names.media_extensions))
    )
    writers = {
        "announced_files": build_parquet_writer(
            visible_entries.select(*FILE).distinct(), f"{out_dir}/announced_files"
        ),
        "file_register": build_upsert_writer(
            first_seen, f"{out_dir}/file_register", FILE
        ),
    }
    return [
        start(spark, writer, out_dir, name, interval)
        for name, writer in writers.items()
    ]


def stream_new_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Stream all folder entries and return when each file name was first seen.

    Writes ``announced_files`` and ``file_register``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    entries = replay_table(spark, data_dir, "folder_entries", output_dir, batch_count)
    await_all(start_new_files(entries, output_dir, rules))
    return read_output(spark, f"{output_dir}/file_register")
