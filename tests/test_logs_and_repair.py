"""Tests for log parsing and ledger repair, using synthetic lines and hand-computed results."""

from datetime import timedelta
from pathlib import Path

from clipkeep.plans.logs import load_run_logs
from clipkeep.plans.repair import repair_ledger
from clipkeep.sources.store import read_output
from tests.support import START, assert_rows, video, write_tables

LOG_TIMESTAMP = "2024-03-10 02:00:00,007"


def make_log(*messages):
    return "".join(
        f"{LOG_TIMESTAMP} - INFO - {message}\n" for message in messages
    ).encode()


def test_visits_are_parsed_from_log(spark, tmp_path, out_dir):
    (log_dir := tmp_path / "logs").mkdir()
    (log_dir / "notes.log").write_bytes(make_log("Visiting no account"))
    (log_dir / "-7.log").write_bytes(
        b"the end of a cut record\n"
        + make_log(
            "Clicked Download button...", "Visiting early", "Clicked Download button..."
        )
        + make_log("🚀 Starting login process...", "Clicked Download button...")
        + make_log(
            "   📝 Found video name: ' it's\r\n\ntwo lines '",
            "[4/5] (3/20) Visiting  u\r\n",
        )
        + make_log(
            *["     → Clicked Download button..."] * 2,
            "Found video name: 'Not directly'",
        )
        + f"{LOG_TIMESTAMP} - ERROR - Not Visiting x\nTraceback\n".encode()
        + make_log("Visiting v", "[5/5] ✅ COMPLETED! Totals:", "Visiting ")
    )
    expected_visits = [
        (1, 0, "early", None, 1, False),
        (2, 1, " u\r\n", " it's\r\n\ntwo lines ", 2, True),
        (3, 1, "v", None, 0, True),
        (4, 1, "", None, 0, False),
    ]
    logged_at = START + timedelta(milliseconds=7)
    for _ in range(2):
        visits_df = load_run_logs(spark, str(log_dir), out_dir)
    assert_rows(
        visits_df,
        ((-7, *visit[:2], logged_at, *visit[2:]) for visit in expected_visits),
    )
    records_df = read_output(spark, f"{out_dir}/log_records")
    assert records_df.count() == 14
    assert (
        records_df.where("level = 'ERROR'").first().message
        == "Not Visiting x\nTraceback"
    )
    assert_rows(
        read_output(spark, f"{out_dir}/stray_log_lines"),
        [(-7, "the end of a cut record")],
    )


def test_large_log_is_parsed_across_partitions(
    spark, tmp_path, configure, like_a_cluster
):
    visit_logs = (
        make_log(f"Found video name: '{n}\n{n}'", f"Visiting {n}")
        for n in range(1, 301)
    )
    (tmp_path / "1.log").write_bytes(b"".join(visit_logs) + make_log("COMPLETED!"))
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    visits_df = load_run_logs(spark, str(tmp_path)).select(
        "visit_no", "url", "title", "is_completed"
    )
    assert_rows(visits_df, ((n, str(n), f"{n}\n{n}", True) for n in range(1, 301)))


def test_repair_reassigns_files_to_videos_by_name(spark, tmp_path, out_dir):
    trip, hike, swim, swim_duplicate, unvisited = map(
        video, ("aaaaa", "bbbbb", "ccccc", "ddddd", "eeeee")
    )
    titles = {
        trip: "Trip",
        hike: " Hike ",
        swim: "Swim",
        swim_duplicate: "Swim",
        "/not/valid": "Hike",
    }
    cases = [
        (hike, "Trip.mp4", "moved", trip, False),
        (swim, "Hike.mp4", "moved", hike, True),
        (trip, "Trip.mp4", "confirmed", trip, False),
        (unvisited, "Swim.mp4", "dropped", None, True),
        (swim_duplicate, "x aaaaa.mov", "moved", trip, False),
        (swim_duplicate, "odd.bin", "unproven", swim_duplicate, False),
    ]
    lines = [
        *(f"{url}|{name}" for url, name, *_ in cases),
        "no separator",
        f"{trip}|",
        " ",
    ]
    input_dir = write_tables(
        tmp_path,
        copies=2,
        ledger_lines=[{"line": line} for line in lines],
        video_visits=[{"url": url, "title": title} for url, title in titles.items()],
        folder_entries=[
            {"file_name": name} for name in ("Trip.mp4", "Hike.mp4", "odd.bin")
        ],
    )
    assert_rows(
        repair_ledger(spark, input_dir, out_dir), ((1, *case) for case in cases)
    )
    expected_ledger = f"{trip}|Trip.mp4\n{hike}|Hike.mp4\n{trip}|x aaaaa.mov\n{swim_duplicate}|odd.bin\n"
    assert Path(out_dir, "repaired_ledgers/1.txt").read_text() == expected_ledger
    changed_df = read_output(spark, f"{out_dir}/changed_lines").select(
        "line_no", "reason"
    )
    reasons = {
        1: "moved",
        2: "moved",
        4: "dropped",
        5: "moved",
        7: "malformed",
        8: "malformed",
    }
    assert_rows(changed_df, reasons.items())
    assert_rows(
        read_output(spark, f"{out_dir}/needed_downloads"), [(1, swim), (1, unvisited)]
    )
