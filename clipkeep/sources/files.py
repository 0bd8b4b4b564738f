"""Distributed folder listing on the executors.

Spark's built-in file sources are unsuitable here: they collect the full listing in one process and
skip empty files and names starting with '_', which is valid in a video ID. A folder can be a
mounted path or any URI that Arrow supports, such as hdfs://, s3:// or gs://.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import islice
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipkeep.functions.batches import ROWS_PER_BATCH
from clipkeep.session import checkpoint, register_pickle_by_value, get_parallelism
from clipkeep.sources.folder_ranges import (
    Entry,
    ListingRange,
    by_name,
    by_position,
    decode_entry_name,
    s3_client,
)

register_pickle_by_value(__name__)

FILE_METADATA_SCHEMA = "is_file boolean, size_bytes bigint, modified_at timestamp_ntz"

# Approximate number of entries a task lists before splitting off the rest, if the store allows it.
ENTRIES_PER_RANGE = 10_000

_RANGE_BOUND_COLUMNS = ("_after", "_until")


def list_folders(
    folders_df: DataFrame,
    wanted: Column | None = None,
    connect: Callable[[], Any] = s3_client,
) -> DataFrame:
    """List each ``folder`` non-recursively, returning one row per entry without opening any files.

    Adds ``file_name``, ``is_file``, ``size_bytes`` and ``modified_at``. A missing folder is treated
    as empty. Sizes and timestamps come from the listing where available, as on HDFS and object
    stores. Mounted folders return only names, which are streamed, filtered by ``wanted`` and
    repartitioned so that metadata lookups stay balanced even if one folder holds most files.

    Large folders are listed in parallel if the store supports it (see ``folder_ranges``).
    ``connect`` creates the S3 client for each task.
    """
    num_partitions = get_parallelism(folders_df.sparkSession)
    pending_df = folders_df.withColumns(
        dict.fromkeys(_RANGE_BOUND_COLUMNS, F.lit(None).cast("string"))
    )
    schema = StructType(
        [
            *pending_df.schema,
            *StructType.fromDDL(f"file_name string, {FILE_METADATA_SCHEMA}"),
        ]
    )
    list_fn = partial(_list_ranges, connect, ENTRIES_PER_RANGE)
    is_range = F.isnull("file_name")
    entry_dfs: list[DataFrame] = []
    while not entry_dfs or not pending_df.isEmpty():
        listing_df = pending_df.repartition(
            num_partitions, "folder", *_RANGE_BOUND_COLUMNS
        ).mapInArrow(list_fn, schema)
        # Folder contents can change, so checkpoint to avoid relisting after an executor is lost.
        filtered_df = checkpoint(
            listing_df if wanted is None else listing_df.where(is_range | wanted)
        )
        entry_dfs.append(filtered_df.where(~is_range).drop(*_RANGE_BOUND_COLUMNS))
        pending_df = filtered_df.where(is_range).select(pending_df.columns)
    entries_df = reduce(DataFrame.union, entry_dfs).repartition(
        num_partitions, "folder", "file_name"
    )
    return checkpoint(
        with_file_metadata(
            entries_df.dropDuplicates([*folders_df.columns, "file_name"])
        )
    )


def split_folders_into_ranges(
    folders_df: DataFrame, connect: Callable[[], Any] = s3_client
) -> DataFrame:
    """Return one row per listing range of each ``folder``, with its ``entry_count``.

    The result is the input to :func:`expand_ranges_to_entries`, and matches the ranges that
    :func:`list_folders` would currently use. The ranges have no gaps, so they also cover entries
    added later and can be listed repeatedly in parallel. A small or missing folder has one range.
    """
    num_partitions = get_parallelism(folders_df.sparkSession)
    pending_df = folders_df.withColumns(
        dict.fromkeys(_RANGE_BOUND_COLUMNS, F.lit(None).cast("string"))
    )
    schema = StructType([*pending_df.schema, *StructType.fromDDL("entry_count bigint")])
    count_fn = partial(_measure_ranges, connect, ENTRIES_PER_RANGE)
    is_pending = F.isnull("entry_count")
    counted_dfs: list[DataFrame] = []
    while not counted_dfs or not pending_df.isEmpty():
        ranges_df = checkpoint(
            pending_df.repartition(
                num_partitions, "folder", *_RANGE_BOUND_COLUMNS
            ).mapInArrow(count_fn, schema)
        )
        counted_dfs.append(ranges_df.where(~is_pending))
        pending_df = ranges_df.where(is_pending).select(pending_df.columns)
    return reduce(DataFrame.union, counted_dfs).repartition(
        num_partitions, "folder", *_RANGE_BOUND_COLUMNS
    )


def with_file_metadata(entries_df: DataFrame) -> DataFrame:
    """Fill in the file metadata that :func:`expand_ranges_to_entries` left null.

    The metadata columns must be the last columns in the schema.
    """
    return entries_df.mapInArrow(_fill_missing_metadata, entries_df.schema)


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a folder and the folder's path within it."""
    if "://" in folder or folder.startswith("file:"):
        # Spark paths are not percent-encoded, and use Hadoop's s3a scheme for S3.
        return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe="/:@"))
    return fs.LocalFileSystem(), os.path.abspath(folder)


def _iter_entries(folder: str) -> Iterator[Entry]:
    filesystem, path = resolve_filesystem(folder)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from ((decode_entry_name(entry), None) for entry in entries)
    else:
        yield from (
            (info.base_name, info)
            for info in filesystem.get_file_info(fs.FileSelector(path))
        )


def _append_metadata(
    batch: pa.RecordBatch, infos: Sequence[fs.FileInfo | None]
) -> pa.RecordBatch:
    is_file = [info and info.type != fs.FileType.Directory for info in infos]
    mtimes_us = [info and info.mtime_ns and info.mtime_ns // 1000 for info in infos]
    return (
        batch.append_column("is_file", pa.array(is_file, pa.bool_()))
        .append_column(
            "size_bytes", pa.array([info and info.size for info in infos], pa.int64())
        )
        .append_column("modified_at", pa.array(mtimes_us, pa.timestamp("us")))
    )


def expand_ranges_to_entries(
    batches: Iterator[pa.RecordBatch], connect: Callable[[], Any] = s3_client
) -> Iterator[pa.RecordBatch]:
    """Yield one row per entry in each range, with any metadata the listing provides.

    Runs inside a task, on rows from :func:`split_folders_into_ranges`. Entries near a range
    boundary may be duplicated.
    """
    get_client = cache(connect)
    for batch in batches:
        listings = enumerate(_iter_listings(get_client, sys.maxsize, batch))
        entries = (
            (row_index, *entry) for row_index, listing in listings for entry in listing
        )
        folders = batch.drop_columns([*_RANGE_BOUND_COLUMNS, "entry_count"])
        while chunk := list(islice(entries, ROWS_PER_BATCH)):
            row_indices, names, infos = zip(*chunk)
            entry_batch = folders.take(list(row_indices)).append_column(
                "file_name", pa.array(names)
            )
            yield _append_metadata(entry_batch, infos)


def _iter_listings(
    get_client: Callable[[], Any], limit: int, batch: pa.RecordBatch
) -> Iterator[Iterator[Entry | ListingRange]]:
    """Yield a listing per row, in order: about ``limit`` entries, then the remaining ranges."""
    for folder, *bounds in zip(
        *(batch[name].to_pylist() for name in ("folder", *_RANGE_BOUND_COLUMNS))
    ):
        if re.match("s3a?://", folder) and get_client():
            yield by_name(get_client(), folder, ListingRange(*bounds), limit)
            continue
        filesystem, path = resolve_filesystem(folder)
        can_seek = (
            isinstance(filesystem, fs.LocalFileSystem) and sys.platform == "linux"
        )
        # Tracking the directory offset costs a syscall per entry, which a full listing can avoid.
        is_full_listing = limit == sys.maxsize and not any(bounds)
        if can_seek and not is_full_listing and os.path.isdir(path):
            yield by_position(path, ListingRange(*bounds), limit)
        else:
            yield _iter_entries(folder)


def _measure_ranges(
    connect: Callable[[], Any], limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each range's entries, truncating it at about ``limit``.

    Any remainder is emitted as additional ranges with a null ``entry_count``.
    """
    get_client = cache(connect)
    for batch in batches:
        ranges = []
        for row, listing in zip(
            batch.to_pylist(), _iter_listings(get_client, limit, batch)
        ):
            count, remaining_ranges = 0, []
            for item in listing:
                if isinstance(item, ListingRange):
                    remaining_ranges.append(row | dict(zip(_RANGE_BOUND_COLUMNS, item)))
                else:
                    count += 1
            until = remaining_ranges[0]["_after"] if remaining_ranges else row["_until"]
            ranges += [row | {"_until": until, "entry_count": count}, *remaining_ranges]
        schema = batch.schema.append(pa.field("entry_count", pa.int64()))
        yield pa.RecordBatch.from_pylist(ranges, schema)


def _list_ranges(
    connect: Callable[[], Any], limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`expand_ranges_to_entries`, but stop at about ``limit`` entries per range.

    Ranges that still need listing are emitted as rows with a null ``file_name``.
    """
    get_client = cache(connect)
    for batch in batches:
        items = (
            (
                (row_index, *item, None, None)
                if isinstance(item, ListingRange)
                else (row_index, None, None, *item)
            )
            for row_index, listing in enumerate(
                _iter_listings(get_client, limit, batch)
            )
            for item in listing
        )
        while chunk := list(islice(items, ROWS_PER_BATCH)):
            row_indices, *string_columns, infos = zip(*chunk)
            output_batch = batch.drop_columns(_RANGE_BOUND_COLUMNS).take(
                list(row_indices)
            )
            for name, values in zip(
                (*_RANGE_BOUND_COLUMNS, "file_name"), string_columns
            ):
                output_batch = output_batch.append_column(
                    name, pa.array(values, pa.string())
                )
            yield _append_metadata(output_batch, infos)


def _fill_missing_metadata(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch["is_file"].is_valid())
        incomplete = batch.filter(batch["is_file"].is_null()).select(
            batch.column_names[:-3]
        )
        local_paths = {
            folder: resolve_filesystem(folder)[1]
            for folder in incomplete["folder"].unique().to_pylist()
        }
        entries = zip(
            incomplete["folder"].to_pylist(), incomplete["file_name"].to_pylist()
        )
        paths = [f"{local_paths[folder]}/{name}" for folder, name in entries]
        yield _append_metadata(incomplete, fs.LocalFileSystem().get_file_info(paths))
