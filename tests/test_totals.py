"""Tests for the totals collected as observed metrics while outputs are written."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clipkeep.plans.reconcile import reconcile_library
from clipkeep.sources.paths import SharedPath
from clipkeep.sources.store import StoredTable, publish, read_output
from clipkeep.sources.totals import read_totals
from clipkeep.streaming.arrivals import stream_discover_links
from clipkeep.streaming.reconcile import stream_reconcile
from tests.support import assert_rows, at, video, write_tables


def sums(spark, out_dir):
    return (
        read_totals(spark, out_dir)
        .where("total > 0")
        .groupBy("output", "counter")
        .sum("total")
    )


def test_totals_add_no_spark_jobs_and_overwritten_output_counts_once(spark, out_dir):
    def count_publish_jobs(job_group, totals):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", out_dir + job_group)
        publish(spark.range(10), f"{out_dir}/numbers", totals=totals)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(out_dir + job_group)
        )

    totals = {"odd": F.col("id") % 2 == 1, "sum": F.col("id"), "none": F.lit(None)}
    assert (
        count_publish_jobs("plain", None)
        == count_publish_jobs("counted", totals)
        == count_publish_jobs("again", totals)
        > 0
    )
    for file in Path(out_dir).rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    expected = [
        ("numbers", 1, *metric) for metric in (("odd", 5), ("sum", 45), ("none", 0))
    ]
    assert_rows(read_totals(spark, out_dir), expected)
    assert_rows(read_totals(spark, f"{out_dir}/missing"), [])


def test_interruptions_retries_and_compaction_do_not_double_count(
    spark, out_dir, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = StoredTable(
        spark, f"{out_dir}/rows", by_account=True, totals={"all": F.lit(1)}
    )
    df = spark.range(500).toDF("account_id")
    table.append(df, "first")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "write_text", raise_interrupt)
        table.append(df.limit(7), "second")
    for label, row_count in (("second", 7), ("second", 7), ("third", 0)):
        table.append(df.limit(row_count), label)
    table.compact()
    assert_rows(
        read_totals(spark, out_dir).select("write_no", "total"),
        [(1, 500), (2, 7), (3, 0)],
    )


def test_restarted_stream_counts_each_link_once(spark, tmp_path, out_dir):
    urls = [video("abcde"), None, video("abcde"), video("abcd"), video("fghij"), ""]
    links = [{"url": url, "seen_at": at(i)} for i, url in enumerate(urls)]
    for link_count in (3, 6, 6):
        input_dir = write_tables(tmp_path / "in", found_links=links[:link_count])
        stream_discover_links(spark, input_dir, out_dir)
    quarantined = [
        ("quarantined_links", "empty", 2),
        ("quarantined_links", "rejected", 1),
    ]
    assert_rows(sums(spark, out_dir), [("video_queue", "queued", 2), *quarantined])


def test_batch_and_stream_reconcile_record_outcome_totals(spark, tmp_path, out_dir):
    visits = [
        {"url": video(video_id), "title": "Lake"} for video_id in ("abcde", "fghij")
    ]
    input_dir = write_tables(
        tmp_path,
        video_visits=[*visits, {"url": video("klmno")}],
        folder_entries=[{"file_name": "abcde.mp4"}, {"file_name": "Lake.mp4"}],
    )
    reconcile_library(spark, input_dir, out_dir)
    stream_reconcile(spark, input_dir, out_dir, batch_count=1)
    batch_counters = [
        ("pending_videos", "pending"),
        *product(["matched_videos"], ["id", "exact"]),
    ]
    stream_counters = [("video_states", basis) for basis in ("id", "title", "pending")]
    new_lines = (
        "video_states",
        "new_lines",
        read_output(spark, f"{out_dir}/ledger").count(),
    )
    assert_rows(
        sums(spark, out_dir),
        [*((*counter, 1) for counter in batch_counters + stream_counters), new_lines],
    )
