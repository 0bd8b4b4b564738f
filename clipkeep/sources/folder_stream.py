"""A streaming data source that polls folders: each micro-batch is a full listing of all of them.

Spark's file source is unsuitable here. It lists in a single process, skips empty files, subfolders
and names starting with '_', and never reports the same name twice. This source lists on the
executors and uses the start time of each poll as its offset.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clipkeep.session import register_pickle_by_value
from clipkeep.sources.files import (
    FILE_METADATA_SCHEMA,
    expand_ranges_to_entries,
    resolve_filesystem,
    split_folders_into_ranges,
)
from clipkeep.sources.store import StoredFolder

register_pickle_by_value(__name__)

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class WatchedFolders:
    """Persisted listing ranges for a set of folders. A large folder has multiple ranges."""

    spark: SparkSession
    table: str

    @classmethod
    def plan(cls, accounts_df: DataFrame, out_dir: str) -> WatchedFolders:
        """Split each account's ``download_dir`` into ranges saved in ``<out_dir>/watched_folders``.

        A stream uses the same ranges until it restarts. They still cover a folder that grows.
        """
        spark = accounts_df.sparkSession
        folder_col = F.col("download_dir").alias("folder")
        folders_df = (
            accounts_df.select(F.col("account_id").cast("long"), folder_col)
            .dropna()
            .distinct()
        )
        writer = split_folders_into_ranges(folders_df).write.format("parquet")
        range_store = StoredFolder(spark, f"{out_dir}/watched_folders")
        return cls(spark, range_store.save(writer, is_full=True))

    def entry_count(self) -> int:
        """Return the approximate number of entries in the folders when they were split."""
        return (
            self.spark.read.parquet(self.table).agg(F.sum("entry_count")).first()[0]
            or 0
        )

    def looks(self) -> DataFrame:
        """Return a stream in which every micro-batch is a non-recursive listing of all folders.

        Rows contain the poll's ``listed_at``, ``account_id``, ``folder``, ``file_name`` and the
        metadata from ``expand_ranges_to_entries``. Large folders may produce duplicates, and a
        missing folder is treated as empty. Each poll also emits a heartbeat row with a null
        ``file_name``, so the poll is visible even when all folders are empty.
        """
        self.spark.dataSource.register(FolderSource)
        return self.spark.readStream.format(FolderSource.name()).load(self.table)


def await_next_poll(query: StreamingQuery) -> datetime:
    """Block until a poll started after this call is committed, and return its ``listed_at``."""
    called_at = _now_micros()
    while not query.awaitTermination(_POLL_SECONDS):
        if (progress := query.lastProgress) and progress.numInputRows:
            if (
                polled_at := json.loads(progress.json)["sources"][0]["endOffset"]["at"]
            ) > called_at:
                return datetime(1970, 1, 1) + timedelta(microseconds=polled_at)
    raise RuntimeError("the stream ended before its next look")


class FolderSource(DataSource):
    """Data source that lists the ranges in a :class:`WatchedFolders` table, one task per file."""

    @classmethod
    def name(cls) -> str:
        return "download_folders"

    def schema(self) -> str:
        entry_schema = "account_id bigint, folder string, file_name string"
        return f"listed_at timestamp_ntz, {entry_schema}, {FILE_METADATA_SCHEMA}"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderReader(self.options["path"], to_arrow_schema(schema))


@dataclass
class _FolderPartition(InputPartition):
    """One task of a poll: list the ranges in ``file``, or emit the heartbeat row if it is None."""

    at: int
    file: str | None


@dataclass
class _FolderReader(DataSourceStreamReader):
    """Stream reader for folders. They have no history, so a replayed poll sees current contents."""

    table: str
    schema: pa.Schema

    def initialOffset(self) -> dict:
        return {"at": 0}

    def latestOffset(self) -> dict:
        return {"at": _now_micros()}

    def partitions(self, start: dict, end: dict) -> Sequence[_FolderPartition]:
        filesystem, path = resolve_filesystem(self.table)
        files = filesystem.get_file_info(fs.FileSelector(path))
        range_files = [file.path for file in files if file.extension == "parquet"]
        return [
            _FolderPartition(end["at"], range_file)
            for range_file in (*range_files, None)
        ]

    def read(self, partition: _FolderPartition) -> Iterator[pa.RecordBatch]:
        if partition.file is None:
            heartbeat = {"listed_at": partition.at, "account_id": 0}
            yield pa.RecordBatch.from_pylist([heartbeat], self.schema)
            return
        listed_at = pa.scalar(partition.at, pa.timestamp("us"))
        with pq.ParquetFile(
            partition.file, filesystem=resolve_filesystem(self.table)[0]
        ) as file:
            range_batches = file.iter_batches(use_threads=False)
            yield from expand_ranges_to_entries(
                batch.add_column(0, "listed_at", pa.repeat(listed_at, len(batch)))
                for batch in range_batches
            )


def _now_micros() -> int:
    return time.time_ns() // 1000
