"""Derive URL-file pairs from ledger lines and from download requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.ledger import format_line, has_separator, parse_line
from clipkeep.functions.text import strip
from clipkeep.functions.units import micros
from clipkeep.keys import ACCOUNT, PAIR, RUN, RUN_FILE, RUN_VIDEO
from clipkeep.operators.intervals import find_min_per_interval
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.pairing import pair_one_to_one
from clipkeep.operators.scans import find_new_files
from clipkeep.session import checkpoint


def aggregate_ledger_pairs(lines: DataFrame) -> DataFrame:
    """Return each account's distinct pairs with their first ``line_no`` and ``line_count``."""
    return (
        lines.where(has_separator("line"))
        .withColumns(parse_line("line"))
        .groupBy(*PAIR)
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("line_count"))
    )


def find_unrecorded_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a formatted ``line`` to ``pairs`` and keep those not in the account's stripped ``lines``."""
    recorded_lines = lines.select(*ACCOUNT, strip("line").alias("line")).distinct()
    candidate_lines = pairs.withColumn("line", format_line("url", "file_name"))
    return lookup_join(candidate_lines, recorded_lines, [*ACCOUNT, "line"], "left_anti")


def match_requests_to_new_files(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each download request to the first new file, by name, written in its wait interval.

    Only files from the same run match, and requests without a match are dropped.
    """
    wait_intervals = requests.select(
        *RUN_VIDEO,
        "request_id",
        micros("clicked_at").alias("start"),
        micros("checked_at").alias("end"),
    )
    new_files = checkpoint(
        find_new_files(entries).select(*RUN_FILE, micros("modified_at").alias("at"))
    )
    return find_min_per_interval(wait_intervals, new_files, RUN, "file_name").drop(
        "start", "end"
    )


def match_requests_one_to_one(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each distinct request at most one ``file_name``, using each file at most once.

    A request's candidates are the ``files`` of its run that were modified during its wait interval.
    ``fit_count`` is the number of candidates.
    """
    distinct_requests = requests.select(
        "request_id", *RUN_VIDEO, "clicked_at", "checked_at"
    ).distinct()
    wait_intervals = distinct_requests.select(
        *RUN,
        F.col("request_id").alias("id"),
        micros("clicked_at").alias("start"),
        micros("checked_at").alias("end"),
    )
    points = files.select(
        *RUN, F.col("file_name").alias("name"), micros("modified_at").alias("at")
    )
    assignments = pair_one_to_one(wait_intervals, points, RUN).toDF(
        "request_id", "fit_count", "file_name"
    )
    return distinct_requests.join(assignments, "request_id", "left").select(
        "request_id",
        *RUN_VIDEO,
        F.zeroifnull("fit_count").alias("fit_count"),
        "file_name",
    )
