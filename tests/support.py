"""Test helpers for building small input tables and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clipkeep.sources.tables import SCHEMAS
from clipkeep.sql import load_statements

SITE = "https://www.reelquay.example"
# This hour falls in the daylight saving time gap of the session time zone.
START = datetime(2024, 3, 10, 2, 0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_AUTO_INCREMENT_COLUMNS = (
    "page_id",
    "link_no",
    "visit_id",
    "request_id",
    "line_no",
    "review_id",
)
_TABLES_ALLOWING_DUPLICATES = (
    "found_links",
    "video_visits",
    "download_requests",
    "folder_entries",
)
_DEFAULTS = {
    "account_id": 1,
    "run_no": 1,
    "phase": "before",
    "is_file": True,
    "selector_rank": 1,
    **dict.fromkeys(
        ("seen_at", "visited_at", "received_at", "listed_at", "started_at"), START
    ),
}


def video(video_id):
    return f"{SITE}/video/{video_id}"


def at(seconds):
    return START + timedelta(seconds=seconds)


def write_table(path, table_name, rows, copies=1):
    """Write dicts as Parquet. Omitted IDs auto-increment, required columns get defaults, others are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    rows_with_defaults = [
        {**_DEFAULTS, **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_number), **row}
        for row_number, row in enumerate(rows, 1)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults * copies, schema), path)


def write_tables(folder, copies=1, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty.

    In tables that allow duplicates, each row is written ``copies`` times.
    """
    for table_name in SCHEMAS:
        num_copies = copies if table_name in _TABLES_ALLOWING_DUPLICATES else 1
        write_table(
            f"{folder}/{table_name}.parquet",
            table_name,
            tables.pop(table_name, []),
            num_copies,
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_rows(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def run_reference_sql(data_dir, job_name):
    """Run a job's reference SQL and return the rows."""
    columns, rows = run_sql(data_dir, load_statements()[job_name])
    return [SimpleNamespace(**dict(zip(columns, row))) for row in rows]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 10)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the ``expected`` tuples, in any order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows)) for rows in (df.collect(), expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"missing {list(expected_counts - actual_counts)[:5]}, surplus {list(actual_counts - expected_counts)[:5]}"


def assert_matches_reference_sql(df, data_dir, job_name):
    """Assert that a DataFrame's columns and rows match the result of a job's reference SQL."""
    columns, rows = run_sql(data_dir, load_statements()[job_name])
    assert df.columns == columns
    assert_rows(df, rows)
    return rows
