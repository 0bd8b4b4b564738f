"""Incremental batch merges into stored tables.

Each table has a function that merges one batch, and a job that processes a whole input table in
several batches. A batch skips stored data for other accounts and writes only the affected keys.
Merges are idempotent. A batch whose label is already stored is skipped, so each label must uniquely
identify one set of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.text import is_blank, strip
from clipkeep.functions.units import micros
from clipkeep.functions.urls import video_id
from clipkeep.keys import ACCOUNT, FILE, SCAN, VIDEO
from clipkeep.operators.history import compute_changed_intervals, find_stale_scans
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.pages import parse_video_pages
from clipkeep.operators.scans import filter_scanned_entries
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint, resolve_output_folder
from clipkeep.sources.deliveries import (
    CORRUPT_RECORD_COLUMN,
    split_into_batches,
    build_labelled_batches,
    read_json_delivery,
    write_json_delivery,
)
from clipkeep.sources.store import (
    MAX_PARTS,
    BucketedTable,
    KeyedTable,
    StoredFolder,
    StoredTable,
)
from clipkeep.sources.tables import read_table
from clipkeep.sources.totals import count_by_value


def merge_page_delivery(
    spark: SparkSession, path: str, out_dir: str, label: str
) -> KeyedTable:
    """Upsert a JSON Lines delivery of video pages into ``newest_pages``, including their HTML.

    Returns ``page_index``, which holds the same pages without HTML and is used to select the latest
    page per video; stored HTML is read only during compaction. Invalid records are written to
    ``quarantined_pages`` with a reason.
    """
    index = KeyedTable(spark, f"{out_dir}/page_index", VIDEO, by_account=True)
    if index.find(label):
        return index
    error_conditions = {
        "unparsable": F.isnotnull(CORRUPT_RECORD_COLUMN),
        "no_key": F.isnull("page_id") | F.isnull("account_id") | F.isnull("run_no"),
        "no_url": is_blank("url"),
        "no_html": is_blank("html"),
        "no_time": F.isnull("fetched_at"),
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    raw_records = read_json_delivery(spark, path, "video_pages")
    records = checkpoint(raw_records.withColumn("reason", reason))
    invalid = records.where(F.isnotnull("reason"))
    valid = records.where(F.isnull("reason"))
    reason_counts = count_by_value("reason", error_conditions)
    StoredTable(spark, f"{out_dir}/quarantined_pages", totals=reason_counts).append_new(
        invalid, label
    )

    html_metadata = {
        "html_length": F.length("html").cast("long"),
        "html_sha256": F.sha2("html", 256),
    }
    page_columns = ("fetched_at", "page_id", "run_no", *html_metadata)
    pages = valid.withColumns(html_metadata).select(*VIDEO, *page_columns, "html")
    candidates = checkpoint(
        pages.drop("html").withColumn("first_fetched_at", F.col("fetched_at"))
    )
    if index.has_writes():
        candidates = candidates.unionByName(index.rows_for(candidates.select(*VIDEO)))
    latest = checkpoint(
        candidates.groupBy(*VIDEO)
        .agg(
            F.max(F.struct(*page_columns)).alias("page"),
            F.min("first_fetched_at").alias("first"),
        )
        .select(*VIDEO, "page.*", F.col("first").alias("first_fetched_at"))
    )
    updates = pages.join(latest, [*VIDEO, *page_columns], "left_semi").dropDuplicates(
        [*VIDEO, *page_columns]
    )
    BucketedTable(spark, f"{out_dir}/newest_pages", VIDEO).upsert(updates, label)
    index.upsert(latest, label)
    return index


def ingest_page_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_count: int = 2
) -> DataFrame:
    """Ingest saved video pages as JSON Lines deliveries, keeping the latest page per video.

    Returns that page's IDs, fetch time, length and SHA-256, and the video's first fetch time.
    Writes ``page_deliveries``, ``newest_pages``, ``page_index`` and ``quarantined_pages``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    landing_folder = StoredFolder(spark, f"{output_dir}/page_deliveries")
    pages = read_table(spark, data_dir, "video_pages")
    for batch in split_into_batches(pages, F.col("page_id"), batch_count):
        delivery_path = write_json_delivery(batch, landing_folder)
        index = merge_page_delivery(spark, delivery_path, output_dir, batch.label)
    return index.read().select(
        *VIDEO,
        "page_id",
        "run_no",
        "fetched_at",
        "first_fetched_at",
        "html_length",
        "html_sha256",
    )


def current_video_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each video's current title and download availability, based on its latest page.

    First updates ``newest_pages`` using :func:`ingest_page_snapshots`. The tasks that read the
    table then filter out superseded pages and parse the rest.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    ingest_page_snapshots(spark, data_dir, output_dir)
    pages = BucketedTable(spark, f"{output_dir}/newest_pages", VIDEO).read()
    id_columns = (*VIDEO, "page_id", "run_no")
    parsed = parse_video_pages(pages.select(*id_columns, "html"), rules)
    return parsed.select(*id_columns, "title", "has_control")


def merge_visits(visits: DataFrame, out_dir: str, label: str) -> KeyedTable:
    """Merge a batch of visits into ``video_catalog``, quarantining those without a URL.

    Min and max aggregates are idempotent under repeated merges, but counts are not. Visit IDs are
    therefore stored in ``counted_visits`` and used to recompute counts for the batch's videos.
    """
    spark = visits.sparkSession
    catalog = KeyedTable(spark, f"{out_dir}/video_catalog", VIDEO, by_account=True)
    if catalog.find(label):
        return catalog
    quarantine = StoredTable(
        spark, f"{out_dir}/quarantined_visits", totals={"no_url": F.lit(1)}
    )
    quarantine.append_new(visits.where(F.isnull("url")), label)
    visits = visits.where(F.isnotnull("url"))
    counted_visits = StoredTable(spark, f"{out_dir}/counted_visits", by_account=True)
    video_keys = counted_visits.append(visits.select(*VIDEO, "visit_id"), label).select(
        *VIDEO
    )
    counted_visits.compact(MAX_PARTS)

    title_struct = F.struct("visited_at", "visit_id", strip("title").alias("title"))
    facts = visits.select(
        *VIDEO,
        "visit_id",
        F.when(~is_blank("title"), title_struct).alias("last_titled"),
        F.col("visited_at").alias("first_visited_at"),
        F.col("visited_at").alias("last_visited_at"),
        F.col("run_no").alias("last_run_no"),
    )
    if catalog.has_writes():
        for existing in (
            catalog.rows_for(video_keys).drop("visit_count"),
            counted_visits.rows_for(video_keys),
        ):
            facts = facts.unionByName(existing, allowMissingColumns=True)
    merged = facts.groupBy(*VIDEO).agg(
        F.max("last_titled").alias("last_titled"),
        F.min("first_visited_at").alias("first_visited_at"),
        F.max("last_visited_at").alias("last_visited_at"),
        F.max("last_run_no").alias("last_run_no"),
        F.count_distinct("visit_id").alias("visit_count"),
    )
    catalog.upsert(merged, label)
    return catalog


def merge_video_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_count: int = 3
) -> DataFrame:
    """Build the video catalog for all accounts by merging visits in arrival order.

    Each video keeps its latest non-blank title by visit time, even with late or duplicate rows.
    Writes ``video_catalog``, ``counted_visits`` and ``quarantined_visits``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    visits = read_table(spark, data_dir, "video_visits")
    for batch in split_into_batches(visits, micros("received_at"), batch_count):
        catalog = merge_visits(batch.rows, output_dir, batch.label)
    return _select_catalog_entries(catalog.read())


def refresh_video_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest day's visits into the catalog and return the affected entries.

    Earlier days are backfilled as one batch, unless the catalog already holds exactly that batch.
    A single day affects few accounts, so its merge reads little unrelated data. Writes the same
    tables as :func:`merge_video_catalog`.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    visits = read_table(spark, data_dir, "video_visits")
    received_date = F.to_date("received_at")
    (latest_date,) = visits.where(F.isnotnull("url")).agg(F.max(received_date)).first()
    is_latest_date = received_date.eqNullSafe(latest_date)
    for batch in build_labelled_batches(visits, [~is_latest_date, is_latest_date]):
        catalog = merge_visits(batch.rows, output_dir, batch.label)
    return _select_catalog_entries(
        catalog.rows_for(visits.where(is_latest_date).select(*VIDEO))
    )


def _select_catalog_entries(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        *VIDEO,
        video_id("url").alias("video_id"),
        "last_titled.title",
        "first_visited_at",
        "last_visited_at",
        "last_run_no",
        "visit_count",
    )


def merge_scans(entries: DataFrame, out_dir: str, label: str) -> KeyedTable:
    """Merge a batch of complete scans into ``file_history`` and record them in ``received_scans``.

    A scan that first arrives after a newer scan of the same account cannot be merged incrementally.
    Its rows are written to ``late_entries``; a full rebuild of the history includes them.
    """
    spark = entries.sparkSession
    history_table = KeyedTable(
        spark, f"{out_dir}/file_history", [*FILE, "stay_no"], by_account=True
    )
    if history_table.find(label):
        return history_table
    received_scans = StoredTable(spark, f"{out_dir}/received_scans", by_account=True)
    scans = checkpoint(filter_scanned_entries(entries).select(*SCAN).distinct())
    history, late_entries = None, entries.limit(0)
    if history_table.has_writes():
        history = checkpoint(history_table.rows_for(scans.select(*ACCOUNT)))
        new_scans = scans.join(received_scans.read_near(scans), list(SCAN), "left_anti")
        late_entries = lookup_join(
            entries, find_stale_scans(new_scans, history), SCAN, "left_semi"
        )
    late_table = StoredTable(
        spark, f"{out_dir}/late_entries", totals={"late": F.lit(1)}
    )
    late_table.append(late_entries.select(entries.columns), label)
    received_scans.append(scans, label)
    received_scans.compact(MAX_PARTS)
    history_table.upsert(compute_changed_intervals(history, entries), label)
    return history_table


def merge_file_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_count: int = 2
) -> DataFrame:
    """Build the history of when each file was present in its folder, in batches of runs.

    Returns one row per presence interval (consecutive scans containing the file name), with its
    first scan, the first scan without the file (null while still present) and the last known size.
    Writes ``file_history``, ``received_scans`` and ``late_entries``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    entries = read_table(spark, data_dir, "folder_entries")
    for batch in split_into_batches(entries, F.col("run_no"), batch_count):
        history_table = merge_scans(batch.rows, output_dir, batch.label)
    return history_table.read().select(
        *FILE,
        "stay_no",
        F.col("came.run_no").alias("from_run_no"),
        F.col("came.phase").alias("from_phase"),
        F.col("gone.run_no").alias("gone_run_no"),
        F.col("gone.phase").alias("gone_phase"),
        "scan_count",
        "size_bytes",
    )
