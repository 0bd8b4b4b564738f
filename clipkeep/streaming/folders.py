"""Poll live download folders and emit the files that are new since the previous poll."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from clipkeep.keys import FILE
from clipkeep.session import (
    resolve_output_folder,
    register_pickle_by_value,
    get_parallelism,
)
from clipkeep.sources.files import FILE_METADATA_SCHEMA, with_file_metadata
from clipkeep.sources.folder_stream import WatchedFolders, await_next_poll
from clipkeep.sources.paths import SharedPath
from clipkeep.sources.tables import read_table
from clipkeep.streaming.runtime import start, build_parquet_writer

register_pickle_by_value(__name__)

SLICES_PER_TASK = 4
# Approximate initial cap on file names per slice (hash bucket), leaving headroom for 100x growth.
NAMES_PER_SLICE = 10_000

_OUTPUT_TABLE = "appeared_files"
_APPEARED_FILES_SCHEMA = f"account_id bigint, file_name string, {FILE_METADATA_SCHEMA}, listed_at timestamp_ntz"


def start_watch_folders(
    accounts: DataFrame, out_dir: str, interval: str = "1 minute"
) -> list[StreamingQuery]:
    """Poll each account's ``download_dir`` every ``interval`` and append to ``appeared_files``.

    Every entry without a leading '.' is included, regardless of type, size or age. An entry that
    disappears and returns is emitted again; one that is only modified is not. The previous poll's
    names are held in Spark state, which is committed together with the output, so a restart or
    batch retry never emits a file twice or misses one that still exists.
    """
    spark = accounts.sparkSession
    watched_folders = WatchedFolders.plan(accounts, out_dir)
    new_files = _detect_new_files(
        watched_folders.looks(), _get_slice_count(watched_folders, out_dir)
    )
    # On a mounted file system, metadata costs one call per file, so fetch it only for new files.
    output_df = with_file_metadata(new_files).select(
        *StructType.fromDDL(_APPEARED_FILES_SCHEMA).names
    )
    return [
        start(
            spark,
            build_parquet_writer(output_df, f"{out_dir}/{_OUTPUT_TABLE}"),
            out_dir,
            _OUTPUT_TABLE,
            interval,
        )
    ]


def read_appeared_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all files detected so far, each with the ``listed_at`` of the poll that found it."""
    return spark.read.schema(_APPEARED_FILES_SCHEMA).parquet(
        f"{out_dir}/{_OUTPUT_TABLE}"
    )


def stream_watch_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    looks: int = 1,
    interval: str = "1 minute",
) -> DataFrame:
    """Watch each account's ``download_dir`` and return every file detected so far.

    Stops after ``looks`` polls, or runs indefinitely if ``looks`` is 0. A later call resumes from
    the checkpoint. Writes ``appeared_files`` and ``watched_folders``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    (query,) = start_watch_folders(
        read_table(spark, data_dir, "accounts"), output_dir, interval
    )
    try:
        for _ in range(looks) if looks else count():
            await_next_poll(query)
    finally:
        query.stop()
    return read_appeared_files(spark, output_dir)


def _get_slice_count(watched_folders: WatchedFolders, out_dir: str) -> int:
    """Return the slice count, which is fixed on first start like Spark's state partition count."""
    count_file = SharedPath(
        watched_folders.spark, f"{out_dir}/progress/{_OUTPUT_TABLE}_slices"
    )
    if not count_file.exists():
        min_slices = SLICES_PER_TASK * get_parallelism(watched_folders.spark)
        count_file.write_text(
            str(max(min_slices, watched_folders.entry_count() // NAMES_PER_SLICE))
        )
    return int(count_file.read_text())


def _detect_new_files(looks: DataFrame, slice_count: int) -> DataFrame:
    """Return the entries that were absent from the previous poll.

    Files are hash-partitioned into slices so that a large folder cannot cause skew. The poll marker
    row (null ``file_name``) is replicated to every slice; otherwise a slice whose last file was
    deleted would receive no input and keep stale state.
    """
    file_name = F.col("file_name")
    all_slices = F.sequence(F.lit(0), F.lit(slice_count - 1))
    hashed_slice = F.array(F.pmod(F.hash(*FILE), slice_count))
    return (
        looks.where(file_name.isNull() | ~file_name.startswith("."))
        .withColumn(
            "slice",
            F.explode(F.when(file_name.isNull(), all_slices).otherwise(hashed_slice)),
        )
        .groupBy("slice")
        .applyInPandasWithState(
            _detect_new_files_in_slice,
            looks.schema,
            "digests string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _detect_new_files_in_slice(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a slice's new entries and replace its state with the current digests.

    Digests do not compress, so they are computed here to keep them out of the shuffle.
    """
    previous_digests = state.get[0].split() if state.exists else []
    entries = (
        pd.concat(frames)
        .dropna(subset="file_name")
        .assign(digest=_digests)
        .drop_duplicates("digest")
    )
    new_entries = entries[~entries["digest"].isin(previous_digests)]
    if len(new_entries) or len(entries) != len(previous_digests):
        state.update((" ".join(entries["digest"]),))
    if len(new_entries):
        yield new_entries.drop(columns=["digest", "slice"])


def _digests(entries: pd.DataFrame) -> list[str]:
    paths = map("{}/{}".format, entries["account_id"], entries["file_name"])
    return [md5(path.encode(), usedforsecurity=False).hexdigest() for path in paths]
