"""Filters and aggregations over the folder scans taken before and after each run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.names import is_hidden, is_media
from clipkeep.functions.units import total
from clipkeep.keys import ACCOUNT, RUN_FILE, SCAN
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.snapshots import build_snapshot_sequence
from clipkeep.rules import NameRules


def filter_scanned_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that belong to a 'before' or 'after' scan."""
    return entries.where(F.col("phase").isin("before", "after"))


def filter_pre_run_entries(entries: DataFrame) -> DataFrame:
    """Return the folder entries scanned before each run."""
    return entries.where(F.col("phase") == "before")


def filter_post_run_entries(entries: DataFrame) -> DataFrame:
    """Return the folder entries scanned after each run."""
    return entries.where(F.col("phase") == "after")


def scan_order() -> list[Column]:
    """Return the sort keys for an account's scans: by run, then 'before' ahead of 'after'."""
    return [F.col("run_no"), F.col("phase") == "after"]


def build_scan_sequence(entries: DataFrame) -> DataFrame:
    """Return one row per scan with its ``step`` and its ``previous`` and ``next`` scan."""
    return build_snapshot_sequence(
        filter_scanned_entries(entries), ["run_no", "phase"], scan_order()
    )


def current_folders(entries: DataFrame) -> DataFrame:
    """Return the entries of each account's latest scan, without deduplicating them."""
    latest_run_no = F.max("run_no")
    latest_after_run_no = F.max(F.when(F.col("phase") == "after", F.col("run_no")))
    latest_scans = (
        filter_scanned_entries(entries)
        .groupBy(*ACCOUNT)
        .agg(
            latest_run_no.alias("run_no"),
            F.when(latest_after_run_no == latest_run_no, "after")
            .otherwise("before")
            .alias("phase"),
        )
    )
    return lookup_join(entries, latest_scans, SCAN, "left_semi")


def find_new_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct names found only in each run's 'after' scan, with type, size and mtime."""
    return (
        filter_scanned_entries(entries)
        .groupBy(*RUN_FILE)
        .agg(
            F.bool_and(F.col("phase") == "after").alias("is_new"),
            F.bool_and("is_file").alias("is_file"),
            F.max("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
        .where("is_new")
        .drop("is_new")
    )


def find_new_files(entries: DataFrame) -> DataFrame:
    """Return :func:`find_new_entries` without hidden entries, which cannot be downloads."""
    return find_new_entries(entries.where(~is_hidden("file_name")))


def filter_media_entries(entries: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Return the distinct non-hidden entries with one of ``extensions``, including subfolders."""
    return entries.where(is_media("file_name", extensions)).drop("listed_at").distinct()


def sum_file_bytes() -> Column:
    """Return an aggregate that sums the non-null sizes of file entries, or 0 if there are none."""
    return total(F.when(F.col("is_file"), F.col("size_bytes")))


def aggregate_media_totals(
    entries: DataFrame, group_cols: Sequence[str], rules: NameRules
) -> DataFrame:
    """Return ``media_files`` and ``media_bytes`` for each group that has media entries."""
    return (
        filter_media_entries(entries, rules.media_extensions)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("media_files"), sum_file_bytes().alias("media_bytes"))
    )
