"""Maintain each account's ledger as a text file in its download folder, where users keep it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ledger import match_requests_to_new_files, find_unrecorded_pairs
from clipkeep.operators.ranking import first_row_per_group, add_row_numbers
from clipkeep.session import checkpoint, resolve_output_folder
from clipkeep.sources.store import publish
from clipkeep.sources.tables import read_table
from clipkeep.sources.text_files import append_lines, get_file_sizes, read_lines

LEDGER_NAME = "download_mapping.txt"


def extend_folder_ledgers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ledger_name: str = LEDGER_NAME,
) -> DataFrame:
    """Append lines for new downloads to the ledger file in each account's ``download_dir``.

    Returns all lines of the updated ledgers. Writes ``set_aside_lines`` and ``failed_ledgers``.
    """
    tables = ("accounts", "download_requests", "folder_entries")
    accounts, requests, entries = (
        read_table(spark, data_dir, table) for table in tables
    )
    return append_to_ledgers(
        accounts, requests, entries, resolve_output_folder(spark, out_dir), ledger_name
    )


def append_to_ledgers(
    accounts: DataFrame,
    requests: DataFrame,
    entries: DataFrame,
    out_dir: str,
    ledger_name: str = LEDGER_NAME,
) -> DataFrame:
    """Record each download with the file written during its window, unless already in the ledger.

    Writes are append-only and idempotent, and a missing ledger is created. Lines containing CR or
    LF would be split when read back, so they are quarantined in ``set_aside_lines``. Ledgers that
    cannot be read or written are reported in ``failed_ledgers`` without affecting the others.
    Returns ``account_id``, ``line_no``, ``line`` and ``is_new`` for every line of the updated files.
    """
    path = F.concat_ws("/", "download_dir", F.lit(ledger_name))
    ledger_paths = accounts.select(*ACCOUNT, path.alias("path"))
    initial_sizes = get_file_sizes(ledger_paths)
    ledgers = checkpoint(lookup_join(ledger_paths, initial_sizes, ["path"]))

    existing_lines = lookup_join(read_lines(initial_sizes), ledger_paths, ["path"])
    unrecorded = find_unrecorded_pairs(
        match_requests_to_new_files(requests, entries), existing_lines
    )
    new_lines = checkpoint(
        first_row_per_group(unrecorded, [*ACCOUNT, "line"], ["request_id"])
    )
    has_line_break = F.col("line").rlike("[\r\n]")
    publish(new_lines.where(has_line_break), f"{out_dir}/set_aside_lines")

    pending_lines = lookup_join(
        new_lines.where(~has_line_break), ledgers.where(F.isnull("error")), ACCOUNT
    )
    write_errors = append_lines(
        pending_lines.withColumnRenamed("request_id", "line_no")
    )
    errors = write_errors.union(
        initial_sizes.where(F.isnotnull("error")).select("path", "error")
    )
    publish(lookup_join(ledger_paths, errors, ["path"]), f"{out_dir}/failed_ledgers")

    lines = checkpoint(
        lookup_join(read_lines(get_file_sizes(ledger_paths)), ledgers, ["path"]).select(
            *ACCOUNT,
            "offset",
            "line",
            (F.col("offset") >= F.col("size")).alias("is_new"),
        )
    )
    numbered = add_row_numbers(lines, ACCOUNT, ["offset"], "line_no")
    return numbered.select(*ACCOUNT, "line_no", "line", "is_new")
