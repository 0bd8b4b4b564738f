"""Streaming sources: incoming Parquet files, watched folders and replayed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.units import micros
from clipkeep.plans.folders import list_account_folders
from clipkeep.session import checkpoint
from clipkeep.sources.deliveries import build_range_predicates
from clipkeep.sources.files import with_file_metadata
from clipkeep.sources.folder_stream import WatchedFolders
from clipkeep.sources.paths import SharedPath
from clipkeep.sources.tables import enforce_schema, read_table, get_schema

BATCH_COUNT = 3

ARRIVAL_TIME_COLUMNS = {
    "found_links": "seen_at",
    "video_visits": "received_at",
    "download_requests": "received_at",
    "folder_entries": "listed_at",
}


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, using the table's declared schema."""
    reader = spark.readStream.schema(get_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_folder_stream(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Stream the ``root/<account_id>`` folders as folder entries that belong to no sync run.

    Every micro-batch contains a full listing, with no filtering by name or size. As with any folder
    scan, duplicate rows are possible.
    """
    polls = WatchedFolders.plan(list_account_folders(spark, root), out_dir).looks()
    entries = with_file_metadata(polls.where(F.isnotnull("file_name")))
    scan_columns = {"run_no": F.lit(0), "phase": F.lit("watch")}
    return enforce_schema(entries.withColumns(scan_columns), "folder_entries")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Replay a stored table as a stream by staging it in ``<out_dir>/incoming`` in arrival order.

    Only rows not yet visible to the stream are staged, so rerunning after an interruption or after
    the table has grown never delivers a row twice.
    """
    staging_dir = f"{out_dir}/incoming/{table}"
    source_df = read_table(spark, data_dir, table)
    delivered_df = _read_delivered_rows(spark, staging_dir, table)
    if delivered_file_count := len(delivered_df.inputFiles()):
        source_df = checkpoint(source_df.exceptAll(delivered_df))
    for predicate in build_range_predicates(
        source_df, micros(ARRIVAL_TIME_COLUMNS[table]), batch_count
    ):
        source_df.where(predicate).write.parquet(staging_dir, mode="append")
    new_file_count = (
        len(_read_delivered_rows(spark, staging_dir, table).inputFiles())
        - delivered_file_count
    )
    return read_stream(spark, staging_dir, table, new_file_count // batch_count)


def _read_delivered_rows(
    spark: SparkSession, staging_dir: str, table: str
) -> DataFrame:
    SharedPath(spark, staging_dir).make_folder()
    return spark.read.schema(get_schema(table)).parquet(staging_dir)
