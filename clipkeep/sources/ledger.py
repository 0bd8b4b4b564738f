"""Read and write ledger text files, and maintain the ledger table that jobs append to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.ledger import format_line
from clipkeep.functions.text import is_blank, strip
from clipkeep.keys import ACCOUNT
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ledger import find_unrecorded_pairs
from clipkeep.operators.ranking import first_row_per_group, add_row_numbers
from clipkeep.sources.account_files import read_account_files
from clipkeep.sources.store import MAX_PARTS, StoredTable, publish_folder
from clipkeep.sources.text_files import TextFileWriter

# Lineage columns record why a line was appended. All are null for lines ingested from ledger files.
_LINEAGE_COLUMN_TYPES = {
    "url": "string",
    "file_name": "string",
    "run_no": "bigint",
    "request_id": "bigint",
    "basis": "string",
}


def write_ledger_files(lines_df: DataFrame, path: str) -> str:
    """Publish each account's ledger lines to the folder ``path``, and return the folder's URI.

    Each ledger is written as a single UTF-8 file, ``<account_id>.txt``, regardless of size.
    """
    output_df = lines_df.withColumn(
        "file_name", F.concat_ws(".", "account_id", F.lit("txt"))
    )
    return publish_folder(lines_df.sparkSession, TextFileWriter(output_df), path)


def read_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the ``<account_id>.txt`` files in ``folder`` (see :func:`write_ledger_files`).

    Lines may end in LF, CR or CRLF. Missing and unreadable files are treated as empty.
    """
    return read_account_files(spark, folder, "txt")


class StoredLedger:
    """Append-only table of all ledgers: ``account_id``, ``line_no``, ``line`` and lineage columns."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.table = StoredTable(spark, f"{out_dir}/ledger", by_account=True)

    @classmethod
    def open(cls, source_df: DataFrame, out_dir: str) -> StoredLedger:
        """Open the ledger in ``out_dir``, creating it from ``source_df`` or adding missing lines."""
        ledger = cls(source_df.sparkSession, out_dir)
        if not ledger.table.has_writes():
            ledger._store(source_df)
            return ledger
        join_keys = [*ACCOUNT, "text"]
        existing_df = (
            ledger.lines().select(*ACCOUNT, strip("line").alias("text")).distinct()
        )
        lines_df = source_df.where(~is_blank("line")).withColumn("text", strip("line"))
        missing_df = first_row_per_group(
            lookup_join(lines_df, existing_df, join_keys, "left_anti"),
            join_keys,
            ["line_no"],
        )
        if not missing_df.isEmpty():
            ledger._extend(missing_df, ["line_no"], ledger.lines())
        return ledger

    def lines(self) -> DataFrame:
        """Return a snapshot of all ledger lines."""
        return self.table.read()

    def appended_pairs(self) -> DataFrame:
        """Return the lines appended by jobs, with their original ``url`` and ``file_name``."""
        return self.lines().where(F.isnotnull("url"))

    def append(
        self, pairs_df: DataFrame, order_by: Sequence[str], label: str = ""
    ) -> DataFrame:
        """Append one line per pair, sorted by ``order_by``, and return the new rows."""
        lines_df = pairs_df.withColumn("line", format_line("url", "file_name"))
        return self._extend(lines_df, order_by, self.table.read_near(pairs_df), label)

    def append_missing(self, pairs_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Like :meth:`append`, but deduplicate lines and skip those already in the ledger."""
        existing_df = self.lines()
        lines_df = first_row_per_group(
            find_unrecorded_pairs(pairs_df, existing_df), [*ACCOUNT, "line"], order_by
        )
        return self._extend(lines_df, order_by, existing_df)

    def _extend(
        self,
        lines_df: DataFrame,
        order_by: Sequence[str],
        existing_df: DataFrame,
        label: str = "",
    ) -> DataFrame:
        """Append ``lines_df``, continuing each account's line numbers from ``existing_df``.

        ``existing_df`` must contain all earlier lines for those accounts.
        """
        numbered_df = add_row_numbers(lines_df, ACCOUNT, order_by, "new_no")
        offsets_df = existing_df.groupBy(*ACCOUNT).agg(
            F.max("line_no").alias("last_no")
        )
        joined_df = lookup_join(numbered_df, offsets_df, ACCOUNT, "left")
        line_no = F.coalesce("last_no", F.lit(0)) + F.col("new_no")
        return self._store(joined_df.withColumn("line_no", line_no), label)

    def _store(self, lines_df: DataFrame, label: str = "") -> DataFrame:
        lineage_cols = (
            (F.col(name) if name in lines_df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in _LINEAGE_COLUMN_TYPES.items()
        )
        written_df = self.table.append(
            lines_df.select(*ACCOUNT, "line_no", "line", *lineage_cols), label
        )
        self.table.compact(MAX_PARTS)
        return written_df
