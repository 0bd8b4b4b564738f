"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipkeep.functions.units import to_utc_ntz

SCHEMAS = {
    "accounts": "account_id bigint, download_dir string, browser_type string",
    "sync_runs": (
        "account_id bigint, run_no bigint, started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
    "listing_pages": (
        "page_id bigint, account_id bigint, run_no bigint, requested_url string, page_url string, "
        "fetched_at timestamp_ntz, html string"
    ),
    "video_pages": (
        "page_id bigint, account_id bigint, run_no bigint, url string, fetched_at timestamp_ntz, "
        "html string"
    ),
    "confirmation_pages": (
        "page_id bigint, account_id bigint, run_no bigint, url string, fetched_at timestamp_ntz, "
        "html string"
    ),
    "found_links": (
        "account_id bigint, run_no bigint, link_no bigint, selector_rank int, url string, "
        "link_text string, seen_at timestamp_ntz"
    ),
    "video_visits": (
        "visit_id bigint, account_id bigint, run_no bigint, url string, title string, "
        "visited_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "download_requests": (
        "request_id bigint, account_id bigint, run_no bigint, url string, "
        "clicked_at timestamp_ntz, checked_at timestamp_ntz, had_popup boolean, "
        "received_at timestamp_ntz"
    ),
    "folder_entries": (
        "account_id bigint, run_no bigint, phase string, file_name string, is_file boolean, "
        "size_bytes bigint, modified_at timestamp_ntz, listed_at timestamp_ntz"
    ),
    "ledger_lines": "account_id bigint, line_no bigint, line string",
    "match_reviews": (
        "review_id bigint, account_id bigint, url string, title string, file_name string, "
        "is_same boolean"
    ),
    "selector_rules": (
        "rule_id bigint, rule_set string, rule_rank int, tag string, attr string, "
        "match_kind string, needle string, inside_class string"
    ),
    "url_patterns": "pattern_id bigint, pattern_set string, effect string, needle string",
    "pages": "page_id bigint, url string, html string",
}

_SAFE_CASTS = {"bigint": ("int", "smallint"), "timestamp_ntz": ("timestamp",)}


class SchemaError(ValueError):
    """Raised when an input table has a missing column or an incompatible column type."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table])


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` and return the declared columns, cast to the declared types.

    Extra columns are dropped and lossless casts are applied, since upstream writers vary in both
    respects. Any other mismatch raises :class:`SchemaError`.
    """
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in get_schema(table)
    }
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) not in (dtype, *_SAFE_CASTS.get(dtype, ()))
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")

    def cast_column(name: str) -> Column | str:
        if actual_types[name] == expected_types[name]:
            return name
        value = to_utc_ntz(name) if actual_types[name] == "timestamp" else F.col(name)
        return value.cast(expected_types[name]).alias(name)

    return df.select(*map(cast_column, expected_types))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and validate ``<data_dir>/<table>.parquet``, a Parquet file or directory."""
    return enforce_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def read_pages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of HTML pages.

    HTML compresses so well that a few megabytes take seconds to parse, so a table with fewer
    partitions than cores is repartitioned. Larger tables are not shuffled.
    """
    pages = read_table(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        pages.repartition(num_cores, "page_id")
        if pages.rdd.getNumPartitions() < num_cores
        else pages
    )


def read_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of listing and video pages, with ``page_kind`` 'listing' or 'video'."""
    listing_pages, video_pages = (
        read_pages(spark, data_dir, f"{kind}_pages").select(
            F.lit(kind).alias("page_kind"), "page_id", "fetched_at", "html"
        )
        for kind in ("listing", "video")
    )
    return listing_pages.unionByName(video_pages)
