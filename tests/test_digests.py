"""Test digest-based diffing of folder scans against a full row-by-row comparison."""

import pytest
from pyspark.sql import functions as F

from clipkeep.operators import digests
from clipkeep.plans import folders
from clipkeep.sources.tables import read_table
from tests.support import assert_matches_reference_sql, assert_rows, write_tables


@pytest.fixture(scope="module")
def large_folder(tmp_path_factory):
    """Write three scans of 10,000 files. Run 1 changes nothing; three files change before run 2."""
    initial_files = {f"{i}.mp4": i for i in range(10_000)}
    updated_files = [
        *(initial_files | {"7.mp4": 8}).items(),
        ("new.mp4", 1),
        ("new.mp4", 1),
    ]
    updated_files.remove(("9.mp4", 9))
    scans = {
        (1, "before"): initial_files.items(),
        (1, "after"): initial_files.items(),
        (2, "before"): updated_files,
    }
    rows = [
        {"run_no": run_no, "phase": phase, "file_name": name, "size_bytes": size}
        for (run_no, phase), files in scans.items()
        for name, size in files
    ]
    return write_tables(tmp_path_factory.mktemp("large"), folder_entries=rows)


def test_only_mismatched_ranges_are_shuffled(spark, large_folder, like_a_cluster):
    entries_df = read_table(spark, large_folder, "folder_entries")
    candidates_df, _ = folders.build_scan_digest_tree().unsettled(
        entries_df, F.isnotnull("previous")
    )
    assert 5 <= candidates_df.count() < 40
    assert (
        "SortMergeJoin"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(folders.folder_drift(spark, large_folder), [(1, 2, 1, 1, 1, 1, 9)])


@pytest.mark.parametrize(
    ("leaf_rows", "ranges"), [(64, 250_000), (4, 250_000), (4, 40), (64, 0)]
)
def test_diff_is_independent_of_tree_depth_and_broadcast_limit(
    spark, data_dir, monkeypatch, leaf_rows, ranges
):
    monkeypatch.setattr(folders, "MIN_DIGESTED_ENTRIES", 0)
    monkeypatch.setattr(digests, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(digests, "MAX_BROADCAST_RANGES", ranges)
    assert_matches_reference_sql(
        folders.folder_diff(spark, data_dir), data_dir, "folder_diff"
    )
