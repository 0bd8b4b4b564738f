"""Scan the download folders and analyze their contents and changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipkeep.functions import names
from clipkeep.functions.units import bytes_to_gib, to_utc_ntz, month_start, total
from clipkeep.keys import ACCOUNT, FILE, RUN, RUN_FILE, SCAN
from clipkeep.operators import scans
from clipkeep.operators.digests import DigestTree
from clipkeep.operators.joins import lookup_join
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint, resolve_output_folder
from clipkeep.sources.files import list_folders
from clipkeep.sources.paths import SharedPath
from clipkeep.sources.store import StoredTable, publish
from clipkeep.sources.tables import enforce_schema, read_table

QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
# Most runs modify their folder, so below this row count computing digests costs more than it saves.
MIN_DIGESTED_ENTRIES = 1_000_000


def scan_media_folders(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the video files directly under each ``root/<account_id>`` folder, without reading them.

    A missing root is treated as empty. Writes ``media_files``.
    """
    folders = list_account_folders(spark, root).withColumnRenamed(
        "download_dir", "folder"
    )
    entries = list_folders(
        folders, names.is_media("file_name", rules.names.media_extensions)
    )
    files = entries.where("is_file").select(
        *FILE,
        names.stem("file_name").alias("stem"),
        names.extension("file_name").alias("extension"),
        "size_bytes",
    )
    return publish(files, f"{resolve_output_folder(spark, out_dir)}/media_files")


def list_account_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``account_id`` and ``download_dir`` of each ``root/<account_id>`` folder."""
    account_id = F.col("file_name").try_cast("long")
    root_df = spark.range(1).select(F.lit(SharedPath(spark, root).uri).alias("folder"))
    folders = list_folders(root_df, account_id.isNotNull()).where(~F.col("is_file"))
    path = F.concat_ws("/", "folder", "file_name")
    return folders.select(account_id.alias("account_id"), path.alias("download_dir"))


def snapshot_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_no: int = 1,
    phase: str = "before",
) -> DataFrame:
    """Scan each account's ``download_dir`` and append every entry to ``folder_entries``.

    Includes empty files, hidden files and subfolders; no file is opened. Returns the stored scan.
    """
    runs = read_table(spark, data_dir, "accounts").withColumn("run_no", F.lit(run_no))
    return store_scan(runs, phase, resolve_output_folder(spark, out_dir))


def store_scan(runs: DataFrame, phase: str, out_dir: str) -> DataFrame:
    """Append :func:`scan_folders` output to ``folder_entries`` and return the scans of ``runs``.

    Scans that are already stored are skipped, so retries are idempotent.
    """
    table = StoredTable(runs.sparkSession, f"{out_dir}/folder_entries", by_account=True)
    key_cols = (F.col(name).cast("long").alias(name) for name in RUN)
    pending = requested = checkpoint(
        runs.select(*key_cols, F.lit(phase).alias("phase"), "download_dir")
    )
    if table.has_writes():
        pending = lookup_join(
            requested,
            table.read_near(requested).select(*SCAN).distinct(),
            SCAN,
            "left_anti",
        )
    table.append(scan_folders(pending.distinct(), phase))
    return table.rows_for(requested.select(*SCAN))


def scan_folders(runs: DataFrame, phase: str) -> DataFrame:
    """List each run's ``download_dir`` on the file system, in the ``folder_entries`` schema."""
    folders = runs.select(*RUN, F.col("download_dir").alias("folder"))
    scan_cols = {"phase": F.lit(phase), "listed_at": to_utc_ntz(F.current_timestamp())}
    return enforce_schema(
        list_folders(folders.withColumns(scan_cols)), "folder_entries"
    )


def folder_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries 'added', 'removed' or 'changed' between an account's consecutive scans.

    Changes in an 'after' scan were made by the run; those in a 'before' scan happened between runs.
    Scanning an empty folder produces no rows, so if an account's first scan is an 'after' scan, all
    its entries count as added. Hidden files are ignored, and an unreadable size or modification
    time does not count as a change.
    """
    has_baseline = F.isnotnull("previous") | (F.col("phase") == "after")
    entries = read_table(spark, data_dir, "folder_entries")
    return compute_scan_changes(entries, has_baseline, MIN_DIGESTED_ENTRIES)


def folder_drift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the runs whose folder was modified externally since the previous scan.

    Counts the ``added``, ``removed`` and ``changed`` entries, as defined by :func:`folder_diff`,
    and reports the number and size of the removed videos. An unmodified folder needs only a single
    digest comparison.
    """
    is_between_runs = F.isnotnull("previous") & (F.col("phase") == "before")
    changes = compute_scan_changes(
        read_table(spark, data_dir, "folder_entries"), is_between_runs
    )
    change_kind = F.col("change_kind")
    is_removed_video = (change_kind == "removed") & names.is_media(
        "file_name", rules.names.media_extensions
    )
    return changes.groupBy(*RUN).agg(
        *(
            F.count_if(change_kind == kind).alias(kind)
            for kind in ("added", "removed", "changed")
        ),
        F.count_if(is_removed_video).alias("lost_videos"),
        total(F.when(is_removed_video, F.col("old_bytes"))).alias("lost_bytes"),
    )


def build_scan_digest_tree() -> DigestTree:
    """Build the digest tree used to compare folder scans."""
    value_cols = ["size_bytes", "modified_at"]
    return DigestTree(["run_no", "phase"], scans.scan_order(), "file_name", value_cols)


def compute_scan_changes(
    entries: DataFrame, scan_filter: Column, min_rows: int = 0
) -> DataFrame:
    """Compute :func:`folder_diff` rows for the scans selected as in :meth:`DigestTree.compare`."""
    compared = build_scan_digest_tree().compare(
        scans.filter_scanned_entries(entries), scan_filter, min_rows
    )

    def has_changed(col_name: str) -> Column:
        return F.col(f"old_{col_name}") != F.col(f"new_{col_name}")

    change_kind = (
        F.when(~F.col("was_there"), "added")
        .when(~F.col("is_there"), "removed")
        .when(has_changed("size_bytes") | has_changed("modified_at"), "changed")
    )
    return compared.where(
        ~names.is_hidden("file_name") & change_kind.isNotNull()
    ).select(
        *SCAN,
        "file_name",
        change_kind.alias("change_kind"),
        F.col("old_size_bytes").alias("old_bytes"),
        F.col("new_size_bytes").alias("new_bytes"),
    )


def folder_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the count and size of the videos in the current folders by account and extension.

    Subtotal rows have the extension 'all' or a null account. The grand total row is returned even
    if there are no videos.
    """
    current_entries = scans.current_folders(
        read_table(spark, data_dir, "folder_entries")
    )
    base_totals = (
        scans.filter_media_entries(current_entries, rules.names.media_extensions)
        .groupBy(*ACCOUNT, names.extension("file_name").alias("extension"))
        .agg(
            F.count("*").alias("file_count"),
            scans.sum_file_bytes().alias("total_bytes"),
        )
    )
    sum_exprs = [total(name).alias(name) for name in ("file_count", "total_bytes")]
    grouping_sets = [["account_id", "extension"], ["account_id"], ["extension"]]
    return (
        base_totals.groupingSets(grouping_sets, "account_id", "extension")
        .agg(*sum_exprs)
        .unionByName(base_totals.agg(*sum_exprs), allowMissingColumns=True)
        .fillna("all", "extension")
        .withColumn("total_gib", bytes_to_gib(F.col("total_bytes")))
    )


def duplicate_media_files(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group a folder's current files that differ only in extension, quality marker or copy suffix.

    Returns the largest file of each group and the bytes that deleting the others would free.
    Generic names are excluded, since those files are different videos.
    """
    current_entries = scans.current_folders(
        read_table(spark, data_dir, "folder_entries")
    )
    base_name = names.strip_quality_markers(
        names.strip_copy_suffix(names.stem("file_name")), rules.names
    )
    size = F.coalesce("size_bytes", F.lit(0))
    return (
        scans.filter_media_entries(
            current_entries.where("is_file"), rules.names.title_extensions
        )
        .groupBy(*ACCOUNT, base_name.alias("base_name"))
        .agg(
            F.count("*").alias("file_count"),
            F.min(F.struct(-size, "file_name"))["file_name"].alias("keep_file_name"),
            (F.sum(size) - F.max(size)).alias("spare_bytes"),
        )
        .where((F.col("file_count") >= 2) & ~names.is_generic("base_name", rules.names))
    )


def unfinished_downloads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the downloads that a run started but did not finish, with their next scan's status.

    ``fate`` is 'hanging', 'completed' or 'vanished', or 'unknown' if there is no next scan yet.
    """
    entries = read_table(spark, data_dir, "folder_entries")
    suffix = rules.names.partial_suffix
    partial_files = (
        scans.find_new_entries(entries.where(F.col("file_name").endswith(suffix)))
        .withColumn("phase", F.lit("after"))
        .withColumn(
            "target_name", F.left("file_name", F.length("file_name") - len(suffix))
        )
        .withColumnRenamed("size_bytes", "partial_bytes")
    )
    candidates = checkpoint(
        lookup_join(partial_files, scans.build_scan_sequence(entries), SCAN)
    ).withColumn("name", F.explode(F.array("file_name", "target_name")))
    scan_entries = entries.select(
        *ACCOUNT,
        F.struct("run_no", "phase").alias("next"),
        F.col("file_name").alias("name"),
        F.lit(True).alias("is_held"),
        "size_bytes",
    )
    is_partial = F.col("name") == F.col("file_name")
    status = (
        F.when(F.isnull("next"), "unknown")
        .when(F.bool_or(is_partial & F.col("is_held")), "hanging")
        .when(F.bool_or("is_held"), "completed")
        .otherwise("vanished")
    )
    final_bytes = F.when(status == "completed", F.max("size_bytes"))
    join_keys = [*ACCOUNT, "next", "name"]
    matches = lookup_join(
        scan_entries, candidates.select(*join_keys), join_keys, "left_semi"
    ).distinct()
    return (
        candidates.join(matches, join_keys, "left")
        .groupBy(*RUN_FILE, "target_name", "partial_bytes", "next")
        .agg(status.alias("fate"), final_bytes.alias("final_bytes"))
        .drop("next")
    )


def storage_growth(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the monthly video count and size across all folders, for capacity planning.

    Each account contributes its latest scan as of that month. Instead of forward-filling every
    account across months, the job sums the per-account deltas and takes a running total. The
    windows contain one row per calendar month.
    """
    entries = scans.filter_scanned_entries(
        read_table(spark, data_dir, "folder_entries")
    )
    metrics = ("account_count", "media_files", "media_bytes")
    latest_monthly_scans = (
        entries.groupBy(*SCAN)
        .agg(month_start(F.max("listed_at")).alias("month"))
        .join(
            scans.aggregate_media_totals(entries, SCAN, rules.names), list(SCAN), "left"
        )
        .fillna(0)
        .withColumn("account_count", F.lit(1))
        .groupBy(*ACCOUNT, "month")
        .agg(F.max(F.struct(*scans.scan_order(), *metrics)).alias("scan"))
    )
    account_window = Window.partitionBy(*ACCOUNT).orderBy("month")
    global_window = Window.orderBy("month")

    def compute_delta(metric: str) -> Column:
        value = F.col("scan")[metric]
        return (value - F.lag(value, 1, 0).over(account_window)).alias(metric)

    end_month = F.coalesce(
        F.add_months(F.lead("month").over(global_window), -1), "month"
    )
    monthly_totals = (
        latest_monthly_scans.withColumn("scan", F.max("scan").over(account_window))
        .select("month", *map(compute_delta, metrics))
        .groupBy("month")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .select(
            F.sequence("month", end_month, F.expr("INTERVAL 1 MONTH")).alias("months"),
            *(F.sum(metric).over(global_window).alias(metric) for metric in metrics),
        )
        .select(F.explode("months").alias("month_start"), *metrics)
    )
    previous_bytes = F.lag("media_bytes").over(Window.orderBy("month_start"))
    return monthly_totals.withColumn(
        "growth_bytes", F.col("media_bytes") - previous_bytes
    )


def approx_file_size_quantiles(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile size of current video files by quality marker.

    Each estimate is an observed size with a rank error of at most ``file_count / accuracy``.
    """
    current_entries = scans.current_folders(
        read_table(spark, data_dir, "folder_entries")
    )
    files = current_entries.where(F.col("is_file") & F.isnotnull("size_bytes"))
    percentiles = F.percentile_approx("size_bytes", list(QUANTILES.values()), accuracy)
    return (
        scans.filter_media_entries(files, rules.names.media_extensions)
        .groupBy(names.quality(names.stem("file_name"), rules.names).alias("quality"))
        .agg(
            F.count("*").alias("file_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
