"""Materialized summaries of input tables that avoid a full table scan in every micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT
from clipkeep.sources.store import KeyedTable, StoredTable
from clipkeep.sources.tables import enforce_schema


class AccountSummary:
    """An incrementally refreshed subset of an input table, stored by account.

    ``select_rows`` defines the subset. It must treat each account independently, and must return
    the same result for the full table as for its own previous output plus the newly added rows and
    any other rows of the table. Processed files are tracked in a manifest table, ``<path>_files``,
    so refreshes stay incremental across batches and restarts. The summary is fully rebuilt only
    when a file was modified or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        path: str,
        select_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._table = table_name
        self._keep = select_rows
        self._source = f"{data_dir}/{table_name}.parquet"
        self._stored = KeyedTable(spark, path, ACCOUNT, by_account=True)
        self._files = StoredTable(spark, f"{path}_files")

    def rows_for(
        self, accounts: DataFrame, row_filter: Column | None = None
    ) -> DataFrame:
        """Refresh the summary from the input table and return the rows for the given accounts."""
        self._catch_up()
        return self._stored.rows_for(accounts.select(*ACCOUNT), row_filter)

    def _catch_up(self) -> None:
        listing = self._spark.read.format("binaryFile").load(self._source)
        current_files = listing.select(
            "path", "length", F.unix_micros("modificationTime").alias("at")
        )
        needs_rebuild, min_new_mtime = (
            self._compare(current_files) if self._files.has_writes() else (True, None)
        )
        if needs_rebuild:
            self._stored.replace(self._keep(self._read(F.lit(True))))
        elif min_new_mtime is not None:
            modified_since = F.timestamp_micros(F.lit(min_new_mtime))
            new_rows = self._read(
                F.col("_metadata.file_modification_time") >= modified_since
            )
            existing_rows = self._stored.rows_for(new_rows.select(*ACCOUNT))
            self._stored.upsert(
                self._keep(new_rows.unionByName(existing_rows).distinct())
            )
        else:
            return
        self._files.replace(current_files)

    def _compare(self, current_files: DataFrame) -> tuple[bool, int | None]:
        """Return whether a processed file was modified or deleted, and the oldest new file's mtime."""
        processed_files = self._files.read().withColumn("was_read", F.lit(True))
        joined = current_files.withColumn("is_there", F.lit(True)).join(
            processed_files, current_files.columns, "full"
        )
        min_new_mtime = F.min(F.when(F.isnull("was_read"), F.col("at")))
        return joined.agg(F.bool_or(F.isnull("is_there")), min_new_mtime).first()

    def _read(self, file_filter: Column) -> DataFrame:
        return enforce_schema(
            self._spark.read.parquet(self._source).where(file_filter), self._table
        )
