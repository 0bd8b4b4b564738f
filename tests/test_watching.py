"""Tests for streams that poll on-disk folders while their contents change."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from clipkeep.sources import files
from clipkeep.sources.folder_ranges import is_hash_ordered
from clipkeep.sources.folder_stream import WatchedFolders, await_next_poll
from clipkeep.sources.tables import read_table
from clipkeep.streaming import folders as watching
from clipkeep.streaming.folders import (
    read_appeared_files,
    start_watch_folders,
    stream_watch_folders,
)
from clipkeep.streaming.runtime import MOUNTED_STORAGE_SETTINGS, STATE_STORE_SETTINGS
from tests.support import assert_rows, write_tables


def test_each_file_arrival_is_emitted_once_across_restarts(spark, tmp_path, out_dir):
    def read_arrivals():
        df = read_appeared_files(spark, out_dir)
        return df.select("account_id", "file_name", "is_file", "size_bytes")

    video_dir = tmp_path / "my videos"
    late_dir = tmp_path / "made later"
    large_id = 2**60 + 1
    (video_dir / "old.mp4").mkdir(parents=True)
    for name, size in {
        "_a b%20é.mp4": 3,
        "empty": 0,
        ".hidden": 1,
        "old.mp4/inner": 1,
    }.items():
        (video_dir / name).write_bytes(bytes(size))
    folders = {1: video_dir, large_id: late_dir}
    accounts = [
        {"account_id": key, "download_dir": str(path)} for key, path in folders.items()
    ]
    data_dir = write_tables(tmp_path / "data", accounts=accounts)
    expected = [
        (1, "_a b%20é.mp4", True, 3),
        (1, "empty", True, 0),
        (1, "old.mp4", False, None),
    ]

    (query,) = start_watch_folders(
        read_table(spark, data_dir, "accounts"), out_dir, "0 seconds"
    )
    try:
        await_next_poll(query)
        assert_rows(read_arrivals(), expected)
        (video_dir / "_a b%20é.mp4").unlink()
        (video_dir / "empty").write_bytes(b"merely changed")
        late_dir.mkdir()
        (late_dir / "b.mp4.crdownload").touch()
        await_next_poll(query)
    finally:
        query.stop()
    expected.append((large_id, "b.mp4.crdownload", True, 0))
    assert_rows(read_arrivals(), expected)

    (video_dir / "_a b%20é.mp4").write_bytes(b"back again")
    stream_watch_folders(spark, data_dir, out_dir, interval="0 seconds")
    assert_rows(read_arrivals(), [*expected, (1, "_a b%20é.mp4", True, 10)])


def test_replayed_poll_neither_duplicates_nor_drops_files(
    spark, tmp_path, out_dir, configure
):
    video_dir = tmp_path / "videos"
    video_dir.mkdir()
    data_dir = write_tables(
        tmp_path / "data", accounts=[{"download_dir": str(video_dir)}]
    )
    (video_dir / "a.mp4").touch()
    configure({"spark.sql.shuffle.partitions": "2"})
    stream_watch_folders(spark, data_dir, out_dir, interval="100 days")

    # Simulate a crash after the poll's output was written but before the checkpoint commit.
    Path(out_dir, "progress/appeared_files/commits/0").unlink()
    (video_dir / "b.mp4").touch()
    configure({"spark.sql.shuffle.partitions": "50"})
    appeared_df = stream_watch_folders(spark, data_dir, out_dir, interval="0 seconds")
    assert_rows(appeared_df.select("file_name"), [("a.mp4",), ("b.mp4",)])


def test_large_folder_is_partitioned_into_ranges_and_slices(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(files, "ENTRIES_PER_RANGE", 1_000)
    monkeypatch.setattr(watching, "NAMES_PER_SLICE", 50)
    video_dir = tmp_path / "videos"
    names = [f"{i}.mp4" for i in range(8_000)]
    video_dir.mkdir()
    for name in names[:6_000]:
        (video_dir / name).touch()
    data_dir = write_tables(
        tmp_path / "data", accounts=[{"download_dir": str(video_dir)}]
    )
    accounts_df = read_table(spark, data_dir, "accounts")

    (query,) = start_watch_folders(accounts_df, out_dir, "0 seconds")
    try:
        await_next_poll(query)
        for name in names[6_000:]:
            (video_dir / name).touch()
        await_next_poll(query)
    finally:
        query.stop()
    assert_rows(
        read_appeared_files(spark, out_dir).select("file_name"), list(zip(names))
    )
    assert (
        int(Path(out_dir, "progress/appeared_files_slices").read_text()) >= 6_000 // 50
    )
    if is_hash_ordered(str(video_dir)):
        ranges_df = spark.read.parquet(WatchedFolders.plan(accounts_df, out_dir).table)
        assert (
            len(ranges_df.inputFiles()) > 1
            and ranges_df.where("entry_count > 3000").isEmpty()
        )


def test_full_folder_listing_makes_no_lseek_calls(tmp_path, monkeypatch):
    names = sorted(f"{i}.mp4" for i in range(50))
    seek_calls = []
    original_lseek = os.lseek
    for name in names:
        (tmp_path / name).touch()
    monkeypatch.setattr(
        os, "lseek", lambda *args: seek_calls.append(args) or original_lseek(*args)
    )
    full_range = {
        "folder": str(tmp_path),
        "_after": None,
        "_until": None,
        "entry_count": 50,
    }
    (listing,) = files.expand_ranges_to_entries(
        [pa.RecordBatch.from_pylist([full_range])]
    )
    assert sorted(listing["file_name"].to_pylist()) == names and not seek_calls


def test_poll_shuffles_only_listing_and_slice_columns(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data", accounts=[{"download_dir": str(tmp_path / "data")}]
    )
    accounts_df = read_table(spark, data_dir, "accounts")
    (query,) = start_watch_folders(accounts_df, out_dir, "100 days")
    try:
        await_next_poll(query)
        node = query._jsq.streamingQuery().lastExecution().executedPlan()
    finally:
        query.stop()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    listing_columns = WatchedFolders.plan(accounts_df, out_dir).looks().columns
    assert list(node.schema().fieldNames()) == [*listing_columns, "slice"]


def test_state_digests_are_stable_for_edge_case_accounts_and_names(
    spark, tmp_path, out_dir, configure
):
    video_dir = tmp_path / "videos"
    other_dir = tmp_path / "more"
    large_id = 2**60 + 1
    names = [
        "a b.mp4",
        "A b.mp4",
        "\u00e9.mp4",
        "e\u0301.mp4",
        "\U0001f3ac",
        " ",
        "None",
        "nan",
    ]
    for folder in (video_dir, other_dir):
        folder.mkdir()
        for name in names:
            (folder / name).touch()
    folders = [
        (-1, video_dir),
        (-1, video_dir),
        (-1, other_dir),
        (large_id, video_dir),
        (None, video_dir),
        (2, None),
    ]
    accounts = [
        {"account_id": key, "download_dir": path and str(path)} for key, path in folders
    ]
    data_dir = write_tables(tmp_path / "data", accounts=accounts)

    appeared_df = stream_watch_folders(
        spark, data_dir, out_dir, looks=2, interval="0 seconds"
    )
    expected = [(key, name) for key in (-1, large_id) for name in names]
    assert_rows(appeared_df.select("account_id", "file_name"), expected)

    configure(STATE_STORE_SETTINGS | MOUNTED_STORAGE_SETTINGS)
    state_df = spark.read.format("statestore").load(
        f"{out_dir}/progress/appeared_files"
    )
    digests_df = state_df.select(F.explode(F.split("value.groupState.digests", " ")))
    digest = F.md5(F.concat_ws("/", "account_id", "file_name"))
    assert_rows(digests_df, appeared_df.select(digest).collect())
