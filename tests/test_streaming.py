"""Streaming tests that add input files manually, usually restarting the query for each batch."""

import os
import re
from itertools import count
from pathlib import Path

import pytest

from clipkeep.keys import PAIR
from clipkeep.operators.scans import current_folders
from clipkeep.sources.ledger import StoredLedger
from clipkeep.sources.store import StoredFolder, read_output
from clipkeep.streaming import arrivals, downloads, reconcile, sessions
from clipkeep.streaming.inputs import read_stream, read_folder_stream
from clipkeep.streaming.runtime import STATE_STORE_SETTINGS, await_all
from clipkeep.streaming.summaries import AccountSummary
from tests import brute_force as slow
from tests.support import (
    START,
    assert_rows,
    at,
    read_rows,
    video,
    write_table,
    write_tables,
)

DAY = 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new file in a table's input directory and return a stream over it."""
    file_numbers = count()

    def add_batch(table, *rows):
        write_table(
            tmp_path / "inbox" / table / f"{next(file_numbers)}.parquet", table, rows
        )
        return read_stream(spark, str(tmp_path / "inbox" / table), table)

    return add_batch


def corrupt_file(path):
    """Overwrite a file with zeros, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_video_is_queued_once_per_account(spark, deliver, out_dir):
    link = {"url": video("abcde")}
    late = {**link, "seen_at": at(-90 * DAY)}
    other_account = {**link, "account_id": 2}
    for rows in ([link, link, {"url": None}], [late, other_account]):
        await_all(arrivals.start_discover_links(deliver("found_links", *rows), out_dir))
    assert_rows(
        read_output(spark, f"{out_dir}/video_queue").select("account_id"), [(1,), (2,)]
    )
    assert_rows(
        read_output(spark, f"{out_dir}/quarantined_links").select("verdict"),
        [("empty",)],
    )
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_SETTINGS)


def test_late_scan_updates_file_register_without_emitting_again(
    spark, deliver, out_dir
):
    entry = {"file_name": "_a.mp4", "run_no": 5}
    for rows in (
        [entry, {"file_name": ".b"}],
        [{**entry, "run_no": 2, "listed_at": at(-DAY)}],
    ):
        await_all(arrivals.start_new_files(deliver("folder_entries", *rows), out_dir))
    assert_rows(read_output(spark, f"{out_dir}/announced_files"), [(1, "_a.mp4")])
    assert_rows(
        read_output(spark, f"{out_dir}/file_register"),
        [(1, "_a.mp4", at(-DAY), 2, True)],
    )


def test_folder_stream_detects_new_entries_on_disk(spark, tmp_path, out_dir):
    folder = tmp_path / "folders" / "7"
    (folder / "old").mkdir(parents=True)
    (folder / "old" / "deeper.mp4").write_bytes(b"1")
    names = ["a b+c%20é.mp4", "_b.mp4", "empty.mp4", "notes.txt"]
    for new_names in (names[:3], names[3:]):
        for name in new_names:
            (folder / name).write_bytes(b"" if name == "empty.mp4" else b"1")
        entries_df = read_folder_stream(spark, str(folder.parent), out_dir)
        await_all(arrivals.start_new_files(entries_df, out_dir))
    announced_df = read_output(spark, f"{out_dir}/announced_files")
    assert_rows(announced_df, [(7, name) for name in (*names, "old")])


def test_summary_reads_only_new_files_across_restarts(spark, tmp_path, out_dir):
    def write_part(part_no, *rows):
        path = tmp_path / "folder_entries.parquet" / f"{part_no}.parquet"
        write_table(path, "folder_entries", rows)
        return path

    def read_file_names():
        summary = AccountSummary(
            spark, str(tmp_path), "folder_entries", out_dir, current_folders
        )
        return summary.rows_for(spark.range(3).toDF("account_id")).select("file_name")

    first_part = write_part(
        2, {"file_name": "old"}, {"account_id": 2, "file_name": "other"}
    )
    assert_rows(read_file_names(), [("old",), ("other",)])
    corrupt_file(first_part)
    write_part(
        1,
        {"run_no": 2, "file_name": "new"},
        {"account_id": 2, "run_no": 0, "file_name": "late"},
    )
    for _ in range(2):
        assert_rows(read_file_names(), [("new",), ("other",)])
    assert len(StoredFolder(spark, out_dir).live_parts()) == 2
    first_part.unlink()
    assert_rows(read_file_names(), [("new",), ("late",)])


def test_requests_join_files_regardless_of_arrival_order(spark, deliver, out_dir):
    short_request = {
        "request_id": 1,
        "url": "u",
        "clicked_at": START,
        "checked_at": at(100),
    }
    long_request = {
        "request_id": 2,
        "url": "v",
        "clicked_at": at(101),
        "checked_at": at(300 * DAY),
    }
    early_file = {"phase": "after", "file_name": "a", "modified_at": at(100)}
    late_file = {"phase": "after", "file_name": "b", "modified_at": at(200 * DAY)}
    for requests, entries in (
        ([short_request], [late_file]),
        ([short_request, long_request], [early_file, late_file]),
    ):
        streams = deliver("download_requests", *requests), deliver(
            "folder_entries", *entries
        )
        await_all(downloads.start_pair_downloads(*streams, out_dir))
    pairs_df = read_output(spark, f"{out_dir}/download_pairs").select(
        "request_id", "file_name"
    )
    assert_rows(pairs_df, [(1, "a"), (2, "b")])


def test_download_rate_uses_event_time_and_deduplicates_requests(
    spark, deliver, out_dir
):
    first = {"request_id": 1, "url": "u", "clicked_at": START, "had_popup": True}
    late = {
        "request_id": 2,
        "url": "u",
        "clicked_at": at(3599),
        "received_at": at(9 * DAY),
    }
    for rows in ([first], [first, late]):
        await_all(
            downloads.start_download_rate(deliver("download_requests", *rows), out_dir)
        )
    assert_rows(
        read_output(spark, f"{out_dir}/hourly_downloads"), [(START, 2, 1, 1, 2, 1)]
    )


def test_late_visit_merges_two_sessions(spark, deliver, out_dir):
    def sessionize_visits(*seconds):
        rows = ({"visit_id": second, "visited_at": at(second)} for second in seconds)
        await_all(
            sessions.start_visit_sessions(deliver("video_visits", *rows), out_dir)
        )
        sessions_df = read_output(spark, f"{out_dir}/visit_sessions")
        return sessions_df.select("started_at", "ended_at", "visit_count")

    assert_rows(
        sessionize_visits(0, 299, 599), [(at(0), at(299), 2), (at(599), at(599), 1)]
    )
    assert_rows(sessionize_visits(300, 599), [(at(0), at(599), 4)])


def test_each_batch_reads_latest_folder_and_ledger(spark, deliver, tmp_path, out_dir):
    def write_inputs(*names, lines=()):
        entries = [{"file_name": name} for name in names]
        ledger_rows = [{"line": line} for line in lines]
        return write_tables(
            tmp_path / "data", folder_entries=entries, ledger_lines=ledger_rows
        )

    trip, hike = video("11111"), video("22222")
    visits_df = deliver("video_visits", {"url": trip, "title": "Trip"}, {"url": hike})
    (query,) = reconcile.start_reconcile(
        visits_df, write_inputs("Trip.mp4"), out_dir, interval="1 second"
    )
    try:
        query.processAllAvailable()
        write_inputs("Trip.mp4", "x.mp4", "Other.mp4", lines=[f"{hike}|x.mp4"])
        revisits = [
            {"visit_id": 3, "url": trip, "title": "Other"},
            {"visit_id": 4, "url": hike},
        ]
        deliver("video_visits", *revisits, *revisits)
        query.processAllAvailable()
    finally:
        query.stop()
    states_df = read_output(spark, f"{out_dir}/video_states")
    assert_rows(
        states_df.select("url", "basis", "file_name", "visit_count"),
        [(trip, "title", "Trip.mp4", 2), (hike, "ledger", "x.mp4", 2)],
    )
    assert_rows(
        StoredLedger(spark, out_dir).lines().select("line"), [(f"{trip}|Trip.mp4",)]
    )


def test_restart_recovers_from_state_store_only(spark, deliver, tmp_path, out_dir):
    input_dir = write_tables(
        tmp_path / "data", folder_entries=[{"file_name": "Trip|1.mp4"}]
    )
    first_visit = {"visit_id": 1, "url": video("a|b"), "title": "Trip"}
    await_all(
        reconcile.start_reconcile(
            deliver("video_visits", first_visit), input_dir, out_dir
        )
    )
    states_dir = Path(out_dir, "video_states")
    for file in (
        *states_dir.rglob("*.parquet"),
        Path(input_dir, "folder_entries.parquet"),
    ):
        corrupt_file(file)

    visits_df = deliver(
        "video_visits", first_visit, {**first_visit, "visit_id": 2, "title": None}
    )
    await_all(reconcile.start_reconcile(visits_df, input_dir, out_dir))
    latest_df = spark.read.parquet(
        StoredFolder(spark, str(states_dir)).live_parts()[-1]
    )
    state_df = latest_df.select("basis", "file_name", "was_appended", "visit_count")
    assert_rows(state_df, [("title", "Trip|1.mp4", True, 2)])
    assert StoredLedger(spark, out_dir).lines().count() == 1


def test_batch_of_edge_case_visits_is_scanned_twice(
    spark, deliver, tmp_path, out_dir, monkeypatch
):
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "toArrow", capture_plan(df_class.toArrow))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))

    trip, hike = video("11111"), video("22222")
    entries = [{"file_name": name} for name in ("Trip.mp4", "Trip.mp4", "x.mp4")]
    lines = [{"line": line} for line in (None, f"{hike}|x.mp4", f"{hike}|x.mp4")]
    input_dir = write_tables(
        tmp_path / "data", folder_entries=entries, ledger_lines=lines
    )
    visits = [
        {"visit_id": 1, "url": trip, "title": " Trip "},
        {"visit_id": 2, "url": trip, "title": ""},
        {"visit_id": 3, "url": hike, "title": None},
        {"visit_id": 4, "url": None, "title": "Trip"},
        {"visit_id": 5, "url": trip, "title": "Trip", "account_id": None},
        {"visit_id": 6, "url": "", "title": "Trip", "account_id": 2},
    ]
    await_all(
        reconcile.start_reconcile(
            deliver("video_visits", *visits * 2), input_dir, out_dir
        )
    )
    assert len(re.findall(r"is_total#.*\] parquet", "".join(plans))) == 2
    # Range partitioning samples its input, which would compute the states a second time.
    (states_plan,) = (plan for plan in plans if plan.startswith("CollectMetrics"))
    assert "Repartition" not in states_plan

    # Replaying the same visits leaves an empty batch after deduplication.
    await_all(
        reconcile.start_reconcile(deliver("video_visits", *visits), input_dir, out_dir)
    )
    assert_rows(
        read_output(spark, f"{out_dir}/video_states").drop("is_new_line"),
        [
            (1, trip, "title", "Trip.mp4", True, 2),
            (1, hike, "ledger", "x.mp4", False, 1),
            (None, trip, "pending", None, False, 1),
            (2, "", "pending", None, False, 1),
        ],
    )


def test_stream_reconcile_matches_brute_force(spark, data_dir, out_dir):
    folder_index = slow.Folders(data_dir)
    scan_keys = [key for key in folder_index.scans if key[2] in ("before", "after")]
    for key in sorted(scan_keys, key=lambda key: (key[1], key[2] == "after")):
        folder_index.scans[key[0], "now", "before"] = folder_index.scans[key]
    visits = [
        visit for visit in read_rows(data_dir, "video_visits") if visit.url is not None
    ]
    visits_by_video = slow.group_rows(visits, "account_id", "url")

    rows = reconcile.stream_reconcile(spark, data_dir, out_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(visits_by_video)
    for row in rows:
        video_visits = visits_by_video[row[:2]]
        titles = {visit.title and visit.title.strip() for visit in video_visits}
        matches = {
            folder_index.match((row.account_id, "now"), row.url, title)
            for title in titles
        }
        valid_matches = {
            (method if method in ("id", "ledger") else "title", name)
            for method, name in matches - {(None, None)}
        }
        assert (row.basis, row.file_name) in (valid_matches or {("pending", None)})
        is_in_ledger = (*row[:2], row.file_name) in folder_index.line_nos
        assert row.was_appended == (bool(valid_matches) and not is_in_ledger)
        assert row.visit_count == len({visit.visit_id for visit in video_visits})
    appended_df = StoredLedger(spark, out_dir).appended_pairs().select(*PAIR)
    assert_rows(
        appended_df, ((*row[:2], row.file_name) for row in rows if row.was_appended)
    )
