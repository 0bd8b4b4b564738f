"""Audit the parent folders of the accounts' download folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT
from clipkeep.operators.joins import lookup_join
from clipkeep.session import resolve_output_folder
from clipkeep.sources.files import list_folders
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_table
from clipkeep.sources.totals import count_by_value

FINDINGS = ("present", "shared", "not_a_folder", "missing", "unclaimed", "stray_file")


def audit_download_roots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the parents of all download folders and reconcile their entries with the accounts.

    An account's folder is 'present', 'shared' with another account, 'not_a_folder' or 'missing';
    a path without '/' has no parent and counts as missing. Any other entry is an 'unclaimed' folder
    (e.g. one left by a closed account) or a 'stray_file'. Writes ``root_entries``.
    """
    return audit_roots(
        read_table(spark, data_dir, "accounts"), resolve_output_folder(spark, out_dir)
    )


def audit_roots(accounts: DataFrame, out_dir: str) -> DataFrame:
    """Audit each ``download_dir``, returning ``root``, ``name``, ``account_id`` and ``finding``."""
    path = F.regexp_replace("download_dir", r"/+\z", "")
    entry_key = ["folder", "file_name"]
    account_dirs = accounts.select(
        *ACCOUNT,
        F.regexp_extract(path, r"(?s)^(.*/)", 1).alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
    )
    listing = list_folders(
        account_dirs.select("folder").where("folder != ''").distinct()
    )
    entries = (
        listing.unionByName(account_dirs, allowMissingColumns=True)
        .groupBy(entry_key)
        .agg(F.max("is_file").alias("is_file"), F.count("account_id").alias("owners"))
    )
    is_file = F.col("is_file")
    owner_count = F.col("owners")
    finding = (
        F.when(is_file.isNull(), "missing")
        .when(owner_count == 0, F.when(is_file, "stray_file").otherwise("unclaimed"))
        .when(is_file, "not_a_folder")
        .when(owner_count > 1, "shared")
        .otherwise("present")
    )
    reconciled = lookup_join(account_dirs, entries, entry_key).unionByName(
        entries.where(owner_count == 0), allowMissingColumns=True
    )
    report = reconciled.select(*entry_key, *ACCOUNT, finding).toDF(
        "root", "name", *ACCOUNT, "finding"
    )
    return publish(
        report, f"{out_dir}/root_entries", totals=count_by_value("finding", FINDINGS)
    )
