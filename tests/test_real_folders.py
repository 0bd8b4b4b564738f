"""Tests for ledger files and scans of on-disk download folders. All ledger data is synthetic."""

import os
from datetime import datetime

import pytest

from clipkeep.plans.folder_ledgers import LEDGER_NAME, extend_folder_ledgers
from clipkeep.plans.folders import snapshot_folders
from clipkeep.sources.store import read_output
from clipkeep.sources.tables import get_schema
from clipkeep.sources.text_files import append_lines, read_lines
from tests.support import assert_rows, at, write_tables


def make_accounts(tmp_path, *account_ids):
    for account_id in account_ids:
        (tmp_path / f"my videos {account_id}").mkdir()
    return [
        {"account_id": n, "download_dir": f"{tmp_path}/my videos {n}"}
        for n in account_ids
    ]


def test_appends_to_ledger_files_in_place(spark, tmp_path, out_dir):
    accounts = make_accounts(tmp_path, 1, 2, 3)
    ledger_paths = [
        tmp_path / account["download_dir"] / LEDGER_NAME for account in accounts
    ]
    initial_content = b" a|0.mp4\r\n\rbroken \xff\nlast|without an ending"
    ledger_paths[0].write_bytes(initial_content)
    ledger_paths[2].mkdir()
    downloads = [
        (1, "a", "0"),
        (1, "z", "é"),
        (1, "c", "x\ny"),
        (1, "b", "3"),
        (2, "d", "4"),
    ]
    downloads += [(3, "e", "5"), (4, "f", "6")]
    input_dir = write_tables(
        tmp_path / "data",
        copies=2,
        accounts=[*accounts, {"account_id": 4, "download_dir": f"{tmp_path}/missing"}],
        download_requests=[
            {
                "account_id": account_id,
                "url": url,
                "clicked_at": at(n),
                "checked_at": at(n),
            }
            for n, (account_id, url, _) in enumerate(downloads)
        ],
        folder_entries=[
            {
                "account_id": account_id,
                "phase": "after",
                "file_name": f"{stem}.mp4",
                "modified_at": at(n),
            }
            for n, (account_id, _, stem) in enumerate(downloads)
        ],
    )
    expected_lines = [
        " a|0.mp4",
        "",
        "broken �",
        "last|without an ending",
        "z|é.mp4",
        "b|3.mp4",
    ]
    for is_first_run in (True, False):
        expected = [
            (1, n, line, is_first_run and n > 4)
            for n, line in enumerate(expected_lines, 1)
        ]
        expected.append((2, 1, "d|4.mp4", is_first_run))
        assert_rows(extend_folder_ledgers(spark, input_dir, out_dir), expected)
        assert (
            ledger_paths[0].read_bytes()
            == initial_content + "\nz|é.mp4\nb|3.mp4\n".encode()
        )
        assert ledger_paths[1].read_bytes() == b"d|4.mp4\n"
    assert_rows(
        read_output(spark, f"{out_dir}/set_aside_lines").select("line"),
        [("c|x\ny.mp4",)],
    )
    assert_rows(
        read_output(spark, f"{out_dir}/failed_ledgers").select("account_id"),
        [(3,), (4,)],
    )


def test_retried_append_writes_only_missing_bytes(spark, tmp_path):
    contents = {"fresh": b"old", "half": b"old\none\ntw", "done": b"old\none\ntwo\n"}
    contents |= {"changed": b"old\nother\n", "cut": b"o"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = [
        (f"{tmp_path}/{name}", 3, *line)
        for name in contents
        for line in ((2, "two"), (1, "one"))
    ]
    lines_df = spark.createDataFrame(
        rows, "path string, size long, line_no long, line string"
    )
    rejected = ("changed", "cut")
    assert_rows(
        append_lines(lines_df).select("path"),
        ((f"{tmp_path}/{name}",) for name in rejected),
    )
    for name, content in contents.items():
        assert (tmp_path / name).read_bytes() == (
            content if name in rejected else contents["done"]
        )


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 100])
def test_reads_each_line_once_across_split_boundaries(spark, tmp_path, split_bytes):
    content = "é\r\n\r\r\nlonger line\n\nend".encode()
    (tmp_path / "file").write_bytes(content + b"ing, added after the file was measured")
    files_df = spark.createDataFrame(
        [(f"{tmp_path}/file", len(content))], "path string, size long"
    )
    lines = read_lines(files_df, split_bytes).orderBy("offset").collect()
    assert [row.line for row in lines] == ["é", "", "", "longer line", "", "end"]


def test_folder_snapshot_is_complete_and_idempotent(spark, tmp_path, out_dir):
    accounts = make_accounts(tmp_path, 1)
    download_dir = tmp_path / accounts[0]["download_dir"]
    file_sizes = {"_a: *%20é .mp4": 3, ".hidden": 1, "empty": 0}
    for name, size in file_sizes.items():
        (download_dir / name).write_bytes(bytes(size))
    (download_dir / "old").mkdir()
    (download_dir / "old" / "inner.mp4").touch()
    for entry in download_dir.iterdir():
        os.utime(entry, (0, 86_400))
    accounts.append({"account_id": 2, "download_dir": f"{tmp_path}/missing"})
    input_dir = write_tables(tmp_path / "data", accounts=accounts)
    entries = [(name, True, size) for name, size in file_sizes.items()] + [
        ("old", False, None)
    ]
    for _ in range(2):
        snapshot_df = snapshot_folders(
            spark, input_dir, out_dir, run_no=7, phase="after"
        )
        expected = ((1, 7, "after", *entry, datetime(1970, 1, 2)) for entry in entries)
        assert_rows(snapshot_df.drop("listed_at"), expected)
    snapshot_folders(spark, input_dir, out_dir, run_no=8)
    stored_df = read_output(spark, f"{out_dir}/folder_entries")
    assert stored_df.columns == get_schema("folder_entries").names
    assert_rows(
        stored_df.groupBy("run_no", "phase").count(),
        [(7, "after", 4), (8, "before", 4)],
    )
