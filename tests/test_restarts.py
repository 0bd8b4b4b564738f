"""Tests that jobs produce complete, duplicate-free output after failures, reruns and new input."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from clipkeep.jobs import JOBS
from clipkeep.plans import reconcile, sync
from clipkeep.plans.merges import merge_scans, merge_visits
from clipkeep.sources.ledger import StoredLedger
from clipkeep.sources.store import StoredFolder, read_output
from clipkeep.sources.tables import read_table
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    at,
    read_rows,
    run_reference_sql,
    video,
    write_tables,
)


class Stopped(Exception):
    pass


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that fails a job just before the given writes commit, then completes it.

    Writes are numbered from 1, and the count carries over between restarts.
    """

    def run_with_failures(job, *failure_points):
        original_save = StoredFolder.save
        written_paths = []

        class FailingWriter:
            def __init__(self, writer):
                self.writer = writer

            def save(self, path):
                totals = self.writer.save(path)
                written_paths.append(path)
                if len(written_paths) in failure_points:
                    raise Stopped
                return totals

        def failing_save(folder, writer, *args, **kwargs):
            return original_save(folder, FailingWriter(writer), *args, **kwargs)

        monkeypatch.setattr(StoredFolder, "save", failing_save)
        for failure_point in failure_points:
            with pytest.raises((Stopped, StreamingQueryException)):
                job()
            assert len(written_paths) == failure_point
        return job()

    return run_with_failures


def read_ledger_rows(spark, out_dir):
    return StoredLedger(spark, out_dir).lines().select("account_id", "line_no", "line")


def test_sync_recovers_after_failure(spark, awkward_dir, out_dir, with_stops):
    expected = sync.sync_saved_runs(spark, awkward_dir).collect()
    assert_rows(
        with_stops(lambda: sync.sync_saved_runs(spark, awkward_dir, out_dir), 5),
        expected,
    )
    assert_rows(read_output(spark, f"{out_dir}/sync_report"), expected)
    for name, count_col in (
        ("video_outcomes", "processed"),
        ("rejected_urls", "rejected"),
    ):
        stored_df = read_output(spark, f"{out_dir}/{name}")
        assert stored_df.count() == sum(row[count_col] for row in expected) > 0
    lines = [
        *read_rows(awkward_dir, "ledger_lines"),
        *run_reference_sql(awkward_dir, "update_ledger"),
    ]
    assert_rows(
        read_ledger_rows(spark, out_dir),
        ((r.account_id, r.line_no, r.line) for r in lines),
    )


@pytest.mark.parametrize(
    ("name", "stops"),
    [
        ("ingest_page_snapshots", (7, 9)),
        ("merge_video_catalog", (6, 9)),
        ("merge_file_history", (6,)),
        ("stream_new_files", (2,)),
        ("stream_download_rate", (1, 3)),
        ("stream_visit_sessions", (3, 5)),
    ],
)
def test_restart_resumes_incomplete_batch(
    spark, awkward_dir, out_dir, with_stops, name, stops
):
    result_df = with_stops(lambda: JOBS[name](spark, awkward_dir, out_dir), *stops)
    assert_matches_reference_sql(result_df, awkward_dir, name)


def test_retried_micro_batch_does_not_duplicate_ledger_lines(
    spark, tmp_path, out_dir, with_stops
):
    input_dir = write_tables(
        tmp_path,
        video_visits=[{"url": video("abcde"), "title": "Trip"}],
        folder_entries=[{"file_name": "Trip.mp4"}],
    )
    # Fail on the writes of the video states and the new ledger lines.
    job = JOBS["stream_reconcile"]
    failure_points = (7, 9)
    states_df = with_stops(
        lambda: job(spark, input_dir, out_dir, batch_count=1), *failure_points
    )
    assert_rows(states_df, [(1, video("abcde"), "title", "Trip.mp4", True, 1)])
    assert_rows(
        read_ledger_rows(spark, out_dir), [(1, 1, f"{video('abcde')}|Trip.mp4")]
    )


@pytest.mark.parametrize(
    "name",
    [
        "update_ledger",
        "pair_downloads_one_to_one",
        "backfill_ledger",
        "follow_renamed_files",
    ],
)
def test_ledger_jobs_append_idempotently_after_existing_lines(
    spark, awkward_dir, out_dir, name
):
    old_rows = [
        (r.account_id, r.line_no, r.line)
        for r in read_rows(awkward_dir, "ledger_lines")
    ]
    old_lines = {(account_id, (line or "").strip()) for account_id, _, line in old_rows}
    file_col = "current_name" if name == "follow_renamed_files" else "file_name"
    result = JOBS[name](spark, awkward_dir, out_dir).dropna(subset=file_col).collect()
    expected_new_lines = {
        (row.account_id, f"{row.url}|{row[file_col]}".strip()) for row in result
    } - old_lines

    stored_rows = list(map(tuple, read_ledger_rows(spark, out_dir).collect()))
    new_rows = set(stored_rows) - set(old_rows)
    assert len(stored_rows) == len(old_rows) + len(expected_new_lines) > len(old_rows)
    assert {
        (account_id, line) for account_id, _, line in new_rows
    } == expected_new_lines
    assert all(
        new[1] > old[1] for new in new_rows for old in old_rows if old[0] == new[0]
    )

    JOBS[name](spark, awkward_dir, out_dir)
    assert_rows(read_ledger_rows(spark, out_dir), stored_rows)


def test_stored_ledger_merges_new_source_lines(spark, out_dir):
    def create_ledger_df(*lines):
        rows = [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
        return spark.createDataFrame(rows, "account_id long, line_no long, line string")

    pair_df = spark.createDataFrame(
        [(1, "b", "2")], "account_id long, url string, file_name string"
    )
    StoredLedger.open(create_ledger_df("a|1"), out_dir).append(pair_df, ["url"])
    StoredLedger.open(create_ledger_df("a|1", "c|3", "b|2\r"), out_dir)
    assert_rows(
        read_ledger_rows(spark, out_dir), [(1, 1, "a|1"), (1, 2, "b|2"), (1, 3, "c|3")]
    )


@pytest.mark.parametrize(
    ("merge", "table"),
    [(merge_visits, "video_visits"), (merge_scans, "folder_entries")],
)
def test_replaying_batch_with_new_label_is_noop(
    spark, awkward_dir, out_dir, merge, table
):
    source_df = read_table(spark, awkward_dir, table)
    expected = merge(source_df, out_dir, "all").read().collect()
    assert_rows(
        merge(source_df.where("run_no <= 2"), out_dir, "again").read(), expected
    )


def test_visits_without_a_url_are_quarantined(spark, awkward_dir, out_dir):
    visits_df = read_table(spark, awkward_dir, "video_visits")
    merge_visits(visits_df, out_dir, "all")
    quarantined_df = read_output(spark, f"{out_dir}/quarantined_visits")
    assert_rows(quarantined_df, visits_df.where("url IS NULL").collect())


def test_reconcile_overwrites_only_the_reprocessed_run(spark, tmp_path, out_dir):
    visits = [{"run_no": run_no, "url": video("abcde")} for run_no in (1, 2)]
    reconcile.reconcile_library(
        spark, write_tables(tmp_path / "a", video_visits=visits), out_dir
    )
    entries = [{"run_no": 2, "file_name": "abcde.mp4"}]
    rerun_dir = write_tables(
        tmp_path / "b", video_visits=visits[1:], folder_entries=entries
    )
    reconcile.reconcile_library(spark, rerun_dir, out_dir)
    for name, run_no in (("pending_videos", 1), ("matched_videos", 2)):
        stored_df = read_output(spark, f"{out_dir}/{name}")
        assert_rows(stored_df.select("run_no"), [(run_no,)])


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("merge_file_history", "folder_entries", {"file_name": "a.mp4"}),
        ("merge_video_catalog", "video_visits", {"url": video("abcde")}),
        (
            "ingest_page_snapshots",
            "video_pages",
            {"url": "u", "html": "x", "fetched_at": at(0)},
        ),
        ("stream_discover_links", "found_links", {"url": video("abcde")}),
    ],
)
def test_ingests_distinct_inputs_with_same_range_and_count(
    spark, tmp_path, out_dir, name, table, row
):
    for account_id in (1, 2):
        input_dir = write_tables(
            tmp_path / str(account_id), **{table: [{**row, "account_id": account_id}]}
        )
        result_df = JOBS[name](spark, input_dir, out_dir, batch_count=1)
    assert_rows(result_df.select("account_id"), [(1,), (2,)])


def test_links_are_quarantined_once_after_failure_and_new_input(
    spark, tmp_path, out_dir, monkeypatch
):
    links = [
        {"url": "bad", "seen_at": at(0)},
        {"url": video("abcde"), "seen_at": at(9)},
    ]
    input_dir = write_tables(tmp_path / "data", found_links=links)
    original_write = DataFrameWriter.parquet

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        JOBS["stream_discover_links"](spark, input_dir, out_dir)
    write_tables(input_dir, found_links=[*links, {"url": "worse", "seen_at": at(5)}])
    JOBS["stream_discover_links"](spark, input_dir, out_dir, batch_count=1)
    assert_rows(
        read_output(spark, f"{out_dir}/quarantined_links").select("link_no"),
        [(1,), (3,)],
    )


def test_visits_are_quarantined_once_when_source_table_grows(spark, tmp_path, out_dir):
    for count in (1, 2):
        input_dir = write_tables(
            tmp_path / str(count), video_visits=[{"url": None}] * count
        )
        JOBS["merge_video_catalog"](spark, input_dir, out_dir, batch_count=1)
    quarantined_df = read_output(spark, f"{out_dir}/quarantined_visits")
    assert_rows(quarantined_df.select("visit_id"), [(1,), (2,)])


def test_late_scan_is_reported_once_and_replays_are_ignored(spark, tmp_path, out_dir):
    entries = [
        {"run_no": 1, "file_name": "early.mp4"},
        {"run_no": 2, "file_name": "later.mp4"},
    ]
    entries_df = read_table(
        spark, write_tables(tmp_path, folder_entries=entries), "folder_entries"
    )
    for label, batch_filter in enumerate(["run_no = 2", "run_no = 1", "true"]):
        history = merge_scans(entries_df.where(batch_filter), out_dir, str(label))
    assert_rows(history.read().select("file_name"), [("later.mp4",)])
    assert_rows(
        read_output(spark, f"{out_dir}/late_entries").select("file_name"),
        [("early.mp4",)],
    )
