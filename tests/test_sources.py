"""Tests for input schema validation, output storage and file I/O."""

import json
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clipkeep.plans import folders, ledger, merges, reports
from clipkeep.rules import NameRules, Rules
from clipkeep.session import get_shared_folder
from clipkeep.sources import store
from clipkeep.sources.ledger import read_ledger_files, write_ledger_files
from clipkeep.sources.paths import SharedPath
from clipkeep.sources.store import (
    KeyedTable,
    StoredFolder,
    StoredTable,
    publish,
    read_output,
)
from clipkeep.sources.tables import SchemaError, enforce_schema, get_schema
from tests.support import assert_rows, run_reference_sql, video, write_tables


def table(spark, *rows):
    return spark.createDataFrame(rows, "key long, value string")


def uri_to_path(uri):
    return Path(uri.removeprefix("file:"))


def test_enforce_schema_reports_all_mismatches(spark):
    df = spark.createDataFrame([], "account_id string, line string, extra int")
    error_message = (
        "account_id must be bigint but is string; line_no must be bigint but is missing"
    )
    with pytest.raises(SchemaError, match=error_message):
        enforce_schema(df, "ledger_lines")


def test_enforce_schema_applies_lossless_casts(spark):
    ts_literal = "TIMESTAMP '2024-03-10 02:00:00.000001Z'"
    df = spark.sql(
        f"SELECT 1 account_id, 2L run_no, {ts_literal} started_at, {ts_literal} ended_at"
    )
    validated_df = enforce_schema(df, "sync_runs")
    assert validated_df.schema.simpleString() == get_schema("sync_runs").simpleString()
    assert validated_df.first().ended_at == datetime(2024, 3, 10, 2, 0, 0, 1)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_stored_folder_path_is_fully_qualified_uri(spark, out_dir):
    assert StoredFolder(spark, out_dir).path == f"file:{out_dir}"


def test_failed_replace_preserves_existing_data(spark, out_dir):
    stored_table = StoredTable(spark, out_dir)
    stored_table.replace(table(spark, (1, "old")))
    with pytest.raises(Exception, match="stopped"):
        stored_table.replace(
            table(spark, (2, "new")).where(F.raise_error("stopped").isNull())
        )
    assert_rows(read_output(spark, out_dir), [(1, "old")])
    stored_table.replace(table(spark, (2, "new")))
    assert_rows(read_output(spark, out_dir), [(2, "new")])


def test_append_is_idempotent_per_label_after_compaction(spark, out_dir):
    stored_table = StoredTable(spark, out_dir)
    stored_table.append(table(spark, (1, "a")), "first")
    stored_table.append(table(spark, (2, "b")), "second")
    stored_table.compact()
    assert_rows(stored_table.append(table(spark, (3, "c")), "first"), [(1, "a")])
    assert_rows(stored_table.read(), [(1, "a"), (2, "b")])
    assert len(stored_table.live_parts()) == 1


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    keyed_table = KeyedTable(spark, out_dir, ["key"])
    keyed_table.upsert(table(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    keyed_table.upsert(table(spark, (1, "e")), clear=table(spark, (1, ""), (2, "")))
    assert_rows(read_output(spark, out_dir), [(1, "e"), (3, "d")])
    keyed_table.upsert(table(spark, (4, "f")))
    assert_rows(keyed_table.read(), [(1, "e"), (3, "d"), (4, "f")])
    assert len(keyed_table.live_parts()) == 1


def test_write_cost_stays_nearly_constant_as_history_grows(spark, out_dir, monkeypatch):
    folder = StoredFolder(spark, out_dir)
    noop_writer = SimpleNamespace(save=lambda path: None)
    init_calls = []
    original_init = SharedPath.__init__
    monkeypatch.setattr(
        SharedPath, "__init__", lambda *args: init_calls.append(original_init(*args))
    )
    call_counts = []
    for batch_no in range(40):
        init_calls.clear()
        part = folder.save(noop_writer, is_full=True, label=f"batch_{batch_no}")
        call_counts.append(len(init_calls))
        assert folder.live_parts() == [part]
    assert call_counts[-1] <= call_counts[9] + 4


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_spark_reader_loads_only_latest_report(
    spark, awkward_dir, out_dir, file_format
):
    expected = [
        tuple(vars(row).values())
        for row in run_reference_sql(awkward_dir, "run_report")
    ]
    path = f"{out_dir}/run_report"
    publish(table(spark, (1, "an earlier report")), path)
    report_df = reports.run_report(spark, awkward_dir, out_dir, file_format=file_format)
    assert_rows(report_df, expected)
    loaded_df = spark.read.load(path, file_format, header=True, inferSchema=True)
    assert_rows(loaded_df.select(report_df.columns), expected)
    assert_rows(spark.read.parquet(f"{path}.earlier/*"), [(1, "an earlier report")])


def test_failed_publish_preserves_existing_data(spark, out_dir):
    publish(table(spark, (1, "old")), out_dir)
    with pytest.raises(Exception, match="stopped"):
        publish(
            table(spark, (2, "new")).where(F.raise_error("stopped").isNull()), out_dir
        )
    assert_rows(spark.read.parquet(out_dir), [(1, "old")])


@pytest.mark.parametrize(
    ("can_swap", "moves", "found"),
    [(True, 0, "new"), (False, 0, "old"), (False, 1, "old"), (False, 2, "new")],
)
def test_interrupt_between_renames_leaves_complete_output(
    spark, out_dir, monkeypatch, can_swap, moves, found
):
    def make_ledger_df(line):
        return spark.sql(f"SELECT 1L AS account_id, 1L AS line_no, '{line}' AS line")

    def move_or_interrupt(path, target):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move(path, target)

    write_ledger_files(make_ledger_df("old"), out_dir)
    original_move = SharedPath.move_to
    allowed_moves = iter(range(moves))
    if not can_swap:
        monkeypatch.setattr(SharedPath, "swap_with", lambda *_: False)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "move_to", move_or_interrupt)
        write_ledger_files(make_ledger_df("new"), out_dir)
    assert_rows(read_ledger_files(spark, out_dir).select("line"), [(found,)])
    assert not can_swap or Path(out_dir, "1.txt").read_text() == "new\n"

    write_ledger_files(make_ledger_df("newer"), out_dir)
    assert (
        Path(out_dir, "1.txt").read_text() == "newer\n"
        and not Path(f"{out_dir}.next").exists()
    )


def test_publish_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(table(spark, (1, "a")), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_scan_media_folders(spark, tmp_path):
    root = tmp_path / "all folders"
    media_sizes = {
        "7/a b%20#:*.mp4": 3,
        "7/_x.y.mov": 2,
        "7/empty.webm": 0,
        "-8/é.avi": 1,
    }
    ignored_paths = [
        "7/.a.mp4",
        "7/a.MP4",
        "7/a.wmv",
        "7/old.mp4/a.mp4",
        "misc/a.mp4",
        "9",
        "a.mp4",
    ]
    for name in (*media_sizes, *ignored_paths):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(bytes(media_sizes.get(name, 5)))
    expected = [
        (
            int(path.parent.name),
            path.name,
            path.stem,
            path.suffix[1:],
            media_sizes[str(path)],
        )
        for path in map(Path, media_sizes)
    ]
    assert_rows(folders.scan_media_folders(spark, str(root)), expected)
    rules = Rules(names=NameRules(media_extensions=("wmv",)))
    uri_scan_df = folders.scan_media_folders(spark, f"file://{root}", rules=rules)
    assert_rows(uri_scan_df, [(7, "a.wmv", "a", "wmv", 5)])
    assert folders.scan_media_folders(spark, str(tmp_path / "missing")).count() == 0


def test_scan_folders_lists_all_entries(spark, tmp_path):
    (tmp_path / "old.mp4").mkdir()
    (tmp_path / ".hidden").write_bytes(b"12")
    for entry in tmp_path.iterdir():
        os.utime(entry, (0, 86_400.5))
    runs = [(1, 2, str(tmp_path)), (3, 4, str(tmp_path / "missing"))]
    runs_df = spark.createDataFrame(
        runs, "account_id long, run_no long, download_dir string"
    )
    modified_at = datetime(1970, 1, 2, microsecond=500_000)
    assert_rows(
        folders.scan_folders(runs_df, "after").drop("listed_at"),
        [
            (1, 2, "after", "old.mp4", False, None, modified_at),
            (1, 2, "after", ".hidden", True, 2, modified_at),
        ],
    )


def test_import_ledger_files(spark, tmp_path, out_dir):
    # Synthetic ledgers with mixed line endings and an undecodable byte.
    (tmp_path / "1.txt").write_bytes(
        b' b|2\r\n\r\n"a",#|1|x\rno separator\nb|2\n  \nc|\xff'
    )
    (tmp_path / "-2.txt").write_bytes(b"|\n")
    (tmp_path / "notes.txt").write_bytes(b"not|a ledger\n")
    assert_rows(
        ledger.import_ledger_files(spark, str(tmp_path), out_dir),
        [
            (1, "b", "2", 1, 2),
            (1, '"a",#', "1|x", 2, 1),
            (1, "c", "\N{REPLACEMENT CHARACTER}", 3, 1),
            (-2, "", "", 1, 1),
        ],
    )
    assert_rows(read_output(spark, f"{out_dir}/malformed_lines"), [(1, "no separator")])
    assert ledger.import_ledger_files(spark, str(tmp_path / "missing")).count() == 0


def test_large_ledger_writes_single_file_and_preserves_order_across_splits(
    spark, out_dir, configure
):
    urls = [f"\N{BYTE ORDER MARK}{i * 7919 % 1201}" for i in range(1200)]
    lines = [(5, line_no, f"{url}|f") for line_no, url in enumerate(urls, 1)]
    lines_df = spark.createDataFrame(
        lines, "account_id long, line_no long, line string"
    )
    folder = write_ledger_files(lines_df, out_dir)
    assert [file.name for file in uri_to_path(folder).glob("*.txt")] == ["5.txt"]
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    pairs_df = ledger.import_ledger_files(spark, folder)
    assert_rows(pairs_df.select("pair_no", "url"), enumerate(urls, 1))


def test_compact_ledger_writes_text_files_and_dropped_lines(spark, tmp_path, out_dir):
    lines = ["b|2.mp4\r", "a|gone.mp4", "b|2.mp4", None, "é|1.mp4"]
    folder = write_tables(
        tmp_path,
        ledger_lines=[{"line": line} for line in lines],
        folder_entries=[{"file_name": "1.mp4"}, {"file_name": "2.mp4"}],
    )
    ledger.compact_ledger(spark, folder, out_dir)
    assert (
        Path(out_dir, "compacted_ledgers/1.txt").read_bytes()
        == "b|2.mp4\né|1.mp4\n".encode()
    )
    dropped_df = read_output(spark, f"{out_dir}/dropped_lines").select(
        "old_line_no", "reason"
    )
    assert_rows(dropped_df, [(2, "file_missing"), (3, "repeat"), (4, "blank")])


def test_merge_page_delivery_handles_late_duplicate_and_invalid_records(
    spark, tmp_path, out_dir
):
    def record(page_id, day, **overrides):
        page = {
            "account_id": 1,
            "run_no": 1,
            "url": video("a"),
            "html": f"<p>\n🎬{page_id}",
        }
        fetched_at = f"2024-01-0{day}T00:00:00.000001"
        return json.dumps(
            {**page, "page_id": page_id, "fetched_at": fetched_at, **overrides}
        )

    # The first two are synthetic corrupt records.
    bad_records = [
        '{"page_id": 1, "html',
        record("x", 1),
        record(3, 1, url=" "),
        record(4, 1, html=None),
    ]
    bad_records.append(record(5, 1, fetched_at=None))
    (tmp_path / "new.json").write_text("\n".join([record(1, 5), *bad_records]))
    (tmp_path / "old.json").write_text(record(2, 3))
    for label, name in enumerate(["new", "old", "old"]):
        pages_table = merges.merge_page_delivery(
            spark, f"{tmp_path}/{name}.json", out_dir, str(label)
        )
    first_fetches_df = pages_table.read().select("page_id", "first_fetched_at")
    assert_rows(first_fetches_df, [(1, datetime(2024, 1, 3, microsecond=1))])
    stored_df = read_output(spark, f"{out_dir}/newest_pages")
    assert_rows(stored_df.select("page_id", "html"), [(1, "<p>\n🎬1")])
    reason_counts_df = (
        read_output(spark, f"{out_dir}/quarantined_pages").groupBy("reason").count()
    )
    assert_rows(
        reason_counts_df,
        [("unparsable", 2), ("no_url", 1), ("no_html", 1), ("no_time", 1)],
    )


def test_merge_page_delivery_does_not_read_stored_html(spark, tmp_path, out_dir):
    def merge_page(page_id):
        page = {
            "account_id": 1,
            "run_no": 1,
            "url": "u",
            "fetched_at": "2024-01-01T00:00:00",
        }
        delivery_path = tmp_path / f"{page_id}.json"
        delivery_path.write_text(
            json.dumps({**page, "page_id": page_id, "html": "x" * page_id})
        )
        return merges.merge_page_delivery(
            spark, str(delivery_path), out_dir, str(page_id)
        )

    merge_page(1)
    for file in Path(out_dir, "newest_pages").rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert_rows(merge_page(2).read().select("page_id", "html_length"), [(2, 2)])
