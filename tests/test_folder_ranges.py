"""Tests for range-based listing of large folders, compared with a plain listing."""

import os
import random
from datetime import UTC, datetime
from functools import partial

import pytest

from clipkeep.plans.roots import audit_download_roots
from clipkeep.session import register_pickle_by_value
from clipkeep.sources import files, folder_ranges
from clipkeep.sources.folder_ranges import (
    ListingRange,
    by_name,
    by_position,
    is_hash_ordered,
)
from tests.support import assert_rows, write_tables

register_pickle_by_value(__name__)


class FakeS3Bucket:
    """Fake S3 client that returns listings in pages of 50 entries."""

    def __init__(self, keys):
        self.keys = sorted(keys)

    def get_paginator(self, operation):
        return self

    def paginate(self, **request):
        prefix, names = request["Prefix"], {}
        for key in self.keys:
            if key.startswith(prefix) and key > request["StartAfter"]:
                names[prefix + "".join(key.removeprefix(prefix).partition("/")[:2])] = (
                    None
                )
        names, metadata = list(names), {
            "Size": 3,
            "LastModified": datetime(2024, 1, 2, tzinfo=UTC),
        }
        for page in (
            names[offset : offset + 50] for offset in range(0, len(names), 50)
        ):
            yield {
                "Contents": [
                    {"Key": key, **metadata} for key in page if not key.endswith("/")
                ],
                "CommonPrefixes": [
                    {"Prefix": key} for key in page if key.endswith("/")
                ],
            }


def read_ranges_in_rounds(read_range):
    """Read ranges until none remain; return the names per range and the number of rounds."""
    pending, names_per_range, rounds = [ListingRange()], [], 0
    while pending:
        results = [list(read_range(listing_range)) for listing_range in pending]
        names_per_range += (
            [item[0] for item in items if not isinstance(item, ListingRange)]
            for items in results
        )
        pending = [
            item
            for items in results
            for item in items
            if isinstance(item, ListingRange)
        ]
        rounds += 1
    return names_per_range, rounds


@pytest.fixture(scope="module")
def large_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("root")
    for number in range(20_000):
        (root / str(number)).touch()
    return str(root)


def test_mounted_folder_is_split_by_position(large_root):
    if not is_hash_ordered(large_root):
        pytest.skip("this file system has no positions to seek to")
    names_per_range, rounds = read_ranges_in_rounds(
        partial(by_position, large_root, limit=2_000)
    )
    assert {name for names in names_per_range for name in names} == set(
        os.listdir(large_root)
    )
    assert (
        len(names_per_range) > 10
        and max(map(len, names_per_range)) < 4_000
        and rounds == 2
    )


def test_non_seekable_folder_is_streamed_as_one_range(large_root, monkeypatch):
    monkeypatch.setattr(folder_ranges, "HASH_ORDERED", ())
    (names,), _ = read_ranges_in_rounds(partial(by_position, large_root, limit=2_000))
    assert sorted(names) == sorted(os.listdir(large_root))


@pytest.mark.parametrize("alphabet", ["0123456789", "ab .-é🎬"])
def test_bucket_is_split_by_name(alphabet):
    rng = random.Random(0)
    names = {"".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5_000)}
    keys = [f"all/{name}{rng.choice(['', '/a', '/b/c'])}" for name in names]
    bucket = FakeS3Bucket([*keys, "all/", "alll/x", "other"])
    names_per_range, rounds = read_ranges_in_rounds(
        partial(by_name, bucket, "s3a://videos/all/", limit=100)
    )
    assert sorted(
        name for range_names in names_per_range for name in range_names
    ) == sorted(names)
    assert max(map(len, names_per_range)) == 100 and rounds <= 6


def test_parallel_listing_returns_each_entry_once(spark, large_root, monkeypatch):
    monkeypatch.setattr(files, "ENTRIES_PER_RANGE", 120)
    bucket = FakeS3Bucket(
        [*(f"all/{number}/a.mp4" for number in range(500)), "all/note"]
    )
    folders_df = spark.createDataFrame(
        [(large_root,), ("s3://videos/all",)], "folder string"
    )
    entries_df = files.list_folders(folders_df, connect=lambda: bucket)
    expected = [(large_root, name, True, 0) for name in os.listdir(large_root)]
    expected += [("s3://videos/all", str(number), False, None) for number in range(500)]
    assert_rows(
        entries_df.drop("modified_at"),
        [*expected, ("s3://videos/all", "note", True, 3)],
    )
    assert entries_df.where("file_name = 'note'").first().modified_at == datetime(
        2024, 1, 2
    )


def test_audit_reconciles_download_roots_with_accounts(spark, tmp_path):
    root = tmp_path / "root"
    for name in ("own", "both", "left"):
        (root / name).mkdir(parents=True)
    for name in ("file", "notes"):
        (root / name).touch()
    paths = [
        *(f"{root}/{name}" for name in ("own/", "both", "both", "file", "gone")),
        "D:\\v",
    ]
    accounts = [{"account_id": n, "download_dir": path} for n, path in enumerate(paths)]
    assert_rows(
        audit_download_roots(
            spark, write_tables(tmp_path / "in", accounts=accounts)
        ).drop("root"),
        [
            ("own", 0, "present"),
            ("both", 1, "shared"),
            ("both", 2, "shared"),
            ("file", 3, "not_a_folder"),
            ("gone", 4, "missing"),
            ("D:\\v", 5, "missing"),
            ("left", None, "unclaimed"),
            ("notes", None, "stray_file"),
        ],
    )


def test_ranges_cover_entries_added_after_splitting(spark, monkeypatch):
    monkeypatch.setattr(files, "ENTRIES_PER_RANGE", 100)
    initial_names = [f"{number}.mp4" for number in range(400)]
    updated_names = [
        *initial_names[::2],
        "!first",
        "17.mp4.crdownload",
        "zz",
        "é",
        *map(str, range(400)),
    ]
    connect_initial, connect_updated = (
        partial(FakeS3Bucket, [f"a/{n}" for n in names])
        for names in (initial_names, updated_names)
    )
    folders_df = spark.createDataFrame([("s3://made-up/a",)], "folder string")
    ranges = files.split_folders_into_ranges(folders_df, connect_initial).toArrow()
    counts = ranges["entry_count"].to_pylist()
    assert sum(counts) == 400 and max(counts) == 100
    batches = files.expand_ranges_to_entries(ranges.to_batches(), connect_updated)
    assert sorted(
        n for batch in batches for n in batch["file_name"].to_pylist()
    ) == sorted(updated_names)
