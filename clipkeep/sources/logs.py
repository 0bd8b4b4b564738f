"""Parse backup run logs: one append-only file per account, with multi-line records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT
from clipkeep.operators.ranking import add_running_totals
from clipkeep.session import checkpoint
from clipkeep.sources.account_files import read_account_files

# Capture groups: timestamp (to the second), milliseconds, level and message.
_RECORD_PATTERN = r"(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d),(\d{3}) - ([A-Z]+) - (.*)"


def read_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the records in the ``<account_id>.log`` files, and any lines before a file's first record.

    Records have ``account_id``, a 1-based ``record_no``, ``logged_at``, ``level`` and ``message``.
    Only LF ends a line, and a line that does not match the record pattern continues the previous
    record. Large logs are read and numbered in parallel.
    """
    lines_df = checkpoint(
        read_account_files(spark, folder, "log", lineSep="\n").hint("rebalance")
    )
    is_record_start = F.col("line").rlike(_RECORD_PATTERN)
    numbered_df = checkpoint(
        add_running_totals(
            lines_df, ACCOUNT, ["line_no"], {"record_no": is_record_start}
        )
    )
    record_key = [*ACCOUNT, "record_no"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))[
        "line"
    ].alias("rest")
    continuations_df = (
        numbered_df.where(~is_record_start & (F.col("record_no") > 0))
        .groupBy(record_key)
        .agg(sorted_lines)
    )

    def extract_group(group: int) -> Column:
        return F.regexp_extract("line", _RECORD_PATTERN, group)

    records_df = (
        numbered_df.where(is_record_start)
        .join(continuations_df, record_key, "left")
        .select(
            *record_key,
            F.concat_ws(".", extract_group(1), extract_group(2))
            .try_cast("timestamp_ntz")
            .alias("logged_at"),
            extract_group(3).alias("level"),
            F.concat_ws("\n", extract_group(4), "rest").alias("message"),
        )
    )
    return records_df, numbered_df.where(F.col("record_no") == 0).select(
        *ACCOUNT, "line"
    )
