"""Read folders that contain one text file per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.sources.store import resolve_published_path
from clipkeep.sources.tables import get_schema


def read_account_files(
    spark: SparkSession, folder: str, extension: str, **options: str
) -> DataFrame:
    """Read ``<account_id>.<extension>`` files as ``account_id``, ``line_no`` and ``line``.

    ``line_no`` is a struct that sorts in file order, even when a file spans multiple splits.
    Missing and corrupt files are treated as empty. ``options`` are passed to Spark's text source.
    """
    if not (published_path := resolve_published_path(spark, folder)).exists():
        return spark.createDataFrame([], get_schema("ledger_lines"))
    reader = spark.read.options(
        ignoreMissingFiles=True, ignoreCorruptFiles=True, **options
    )
    account_id = F.regexp_extract(
        "_metadata.file_name", rf"^(-?[0-9]+)\.{extension}\z", 1
    )
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    lines = reader.text(published_path.uri).select(
        account_id.try_cast("long").alias("account_id"),
        line_position.alias("line_no"),
        F.make_valid_utf8("value").alias("line"),
    )
    return lines.where(F.isnotnull("account_id"))
