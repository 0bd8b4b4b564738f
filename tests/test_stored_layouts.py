"""Tests for data skipping and shuffle avoidance when reading stored tables."""

import json
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clipkeep.keys import VIDEO
from clipkeep.plans import merges
from clipkeep.sources import skipping, store
from clipkeep.sources.store import BucketedTable, KeyedTable, read_output
from tests import brute_force
from tests.support import assert_rows, read_rows, run_reference_sql


def create_accounts_df(spark, account_ids):
    return spark.createDataFrame(
        [(account_id,) for account_id in account_ids], "account_id long"
    )


def test_merging_few_accounts_skips_most_stored_data(spark, out_dir, configure):
    def create_visits_df(ids_df):
        timestamp = F.lit("2024-01-01").cast("timestamp_ntz")
        return ids_df.select(
            F.col("id").alias("visit_id"),
            (F.col("id") % 2_000).alias("account_id"),
            F.lit(1).cast("long").alias("run_no"),
            F.sha1((F.col("id") % 200_000).cast("string")).alias("url"),
            F.md5(F.col("id").cast("string")).alias("title"),
            *(timestamp.alias(name) for name in ("visited_at", "received_at")),
        )

    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Hadoop's statistics exclude vectored reads and include the 64 kB read-ahead of regular reads.
    configure(
        {"parquet.hadoop.vectored.io.enabled": "false", "io.file.buffer.size": "512"}
    )
    configure({"fs.file.impl.disable.cache": "true"})
    merges.merge_visits(create_visits_df(spark.range(200_000)), out_dir, "history")
    stored_bytes = sum(file.stat().st_size for file in Path(out_dir).rglob("*.parquet"))
    updated_accounts = random.Random(0).sample(range(2_000), 20)
    ids_df = create_accounts_df(spark, (200_000 + n for n in updated_accounts)).toDF(
        "id"
    )
    bytes_before = get_bytes_read()
    catalog = merges.merge_visits(create_visits_df(ids_df), out_dir, "day")
    fraction_read = (get_bytes_read() - bytes_before) / stored_bytes
    assert 0.01 < fraction_read < 0.1
    assert_rows(
        catalog.read().where("visit_count = 2").select("account_id"),
        zip(updated_accounts),
    )


@pytest.mark.parametrize(
    ("max_accounts", "max_gaps"), [(1_000, 255), (1_000, 3), (5, 255)]
)
def test_account_pushdown_filter_has_no_false_negatives(
    spark, monkeypatch, max_accounts, max_gaps
):
    monkeypatch.setattr(skipping, "MAX_ACCOUNTS", max_accounts)
    monkeypatch.setattr(skipping, "MAX_GAPS", max_gaps)
    all_ids = [-(2**63), *range(-3_000, 3_000), 2**63 - 1]
    target_ids = {all_ids[0], all_ids[-1], *random.Random(0).sample(all_ids, 250)}
    filtered_df = create_accounts_df(spark, all_ids).where(
        skipping.account_pushdown_filter(create_accounts_df(spark, [*target_ids, None]))
    )
    matched_ids = {row.account_id for row in filtered_df.collect()}
    assert matched_ids >= target_ids and (matched_ids == target_ids) == (
        min(max_accounts, max_gaps) > 250
    )


def test_data_skipping_returns_latest_rows_per_key(spark, out_dir):
    keyed_table = KeyedTable(spark, out_dir, ["account_id"], by_account=True)
    for value, count in (("old", 40), ("new", 20)):
        keyed_table.upsert(
            create_accounts_df(spark, range(count)).withColumn("value", F.lit(value))
        )
    assert_rows(
        keyed_table.rows_for(create_accounts_df(spark, [19, 20])),
        [(19, "new"), (20, "old")],
    )
    assert_rows(keyed_table.rows_for(create_accounts_df(spark, [])), [])


def test_reads_legacy_layout_partitioned_by_account_bucket(spark, out_dir):
    df = create_accounts_df(spark, [1, 2])
    df.withColumn("_bucket", df.account_id).write.parquet(
        f"{out_dir}/a", partitionBy="_bucket"
    )
    layout = {"schema": df.schema.jsonValue(), "buckets": 8, "key": []}
    Path(out_dir, "_layout").write_text(json.dumps(layout))
    Path(out_dir, "_log").mkdir()
    Path(out_dir, "_log/000001").write_text('{"name": "a", "first_live": 1}')
    assert_rows(read_output(spark, out_dir), [(1,), (2,)])


def test_bucketed_read_does_not_shuffle_html(
    spark, tmp_path, like_a_cluster, configure, monkeypatch
):
    def upsert_pages(urls, html):
        rows = [(1, str(url), html) for url in urls]
        pages_table.upsert(
            spark.createDataFrame(rows, "account_id long, url string, html string")
        )

    def get_shuffled_columns(df):
        explain = spark._jvm.PythonSQLUtils.explainString
        plan = explain(df._jdf.queryExecution(), "formatted")
        return " ".join(re.findall(r"\) Exchange\nInput .*", plan))

    configure({"spark.sql.shuffle.partitions": "13", store.NUM_BUCKETS_KEY: "3"})
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    path = str(tmp_path / "it's 100% stored")
    pages_table = BucketedTable(spark, path, VIDEO)
    for urls, html in ((range(30), "a"), (range(20), "b"), (range(10), "c")):
        upsert_pages(urls, html)
    expected = [(1, str(url), "cba"[url // 10]) for url in range(30)]
    stored_df = read_output(spark, path)
    assert_rows(stored_df, expected)
    assert "html" not in get_shuffled_columns(stored_df)
    assert "html" in get_shuffled_columns(KeyedTable(spark, path, VIDEO).read())

    upsert_pages([30], "d")
    assert len(pages_table.live_parts()) == 1 and not spark.catalog.listTables(
        pattern="clipkeep*"
    )
    assert_rows(read_output(spark, path), [*expected, (1, "30", "d")])


def test_current_video_pages_match_brute_force(spark, awkward_dir):
    html_by_page_id = {
        page.page_id: page.html for page in read_rows(awkward_dir, "video_pages")
    }
    expected = []
    for page in run_reference_sql(awkward_dir, "ingest_page_snapshots"):
        nodes = brute_force.parse_nodes(html_by_page_id[page.page_id])
        extracted_fields = (
            brute_force.title(nodes)[0],
            brute_force.control(nodes)[0] is not None,
        )
        expected.append(
            (page.account_id, page.url, page.page_id, page.run_no, *extracted_fields)
        )
    assert {row[-1] for row in expected} == {False, True}
    assert_rows(merges.current_video_pages(spark, awkward_dir), expected)
