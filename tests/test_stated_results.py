"""Tests shared by all jobs: parity with the reference SQL and handling of empty input."""

import pytest

from clipkeep.jobs import JOBS
from clipkeep.operators import matching
from clipkeep.sql import load_statements
from tests.support import assert_matches_reference_sql

SQL_JOB_NAMES = sorted(load_statements())
MATCHING_JOB_NAMES = (
    "reconcile_library",
    "match_by_id",
    "match_by_title",
    "orphan_files",
    "misnoted_ledger_pairs",
    "repair_ledger",
)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(spark, data_dir, name):
    rows = assert_matches_reference_sql(JOBS[name](spark, data_dir), data_dir, name)
    assert rows, "the comparison proves nothing without rows"


@pytest.mark.parametrize("name", MATCHING_JOB_NAMES)
def test_job_matches_reference_sql_for_large_libraries(
    spark, data_dir, like_a_cluster, small_group_rows, monkeypatch, name
):
    small_group_rows(25)
    monkeypatch.setattr(matching, "URLS_PER_FILE", 1)
    assert_matches_reference_sql(JOBS[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in SQL_JOB_NAMES:
        assert_matches_reference_sql(result_df, empty_dir, name)
    else:
        assert result_df.count() == 0
