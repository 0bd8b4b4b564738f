"""Archive web pages in WARC files, deduplicating identical payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.llm.expressions import bind
from clipkeep.llm.frames import deduplicate_by_key, anti_join_ids
from clipkeep.llm.warc import read_warc, write_warc
from clipkeep.operators.joins import lookup_join
from clipkeep.session import checkpoint

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    return F.translate(
        bind(F.sha1(payload), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id`` to ``path``, with its ``url`` and UTF-8 ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a response and the others as revisits that refer to it. Null html becomes an
    empty payload, and a null url becomes 'about:blank'. Rows with a null ID are dropped; for
    duplicate IDs, the html that sorts first is kept. Pages are never split across records, other
    columns are ignored, and empty input produces an empty archive. ``captured_at`` defaults to the
    current time.
    """
    date = F.lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = deduplicate_by_key(pages, "page_id", "html", "url").select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.octet_length(payload).alias("payload_length"),
        F.concat(F.lit("sha1:"), base32_sha1(payload)).alias("payload_digest"),
        payload.alias("payload"),
    )

    # SHA-1 collisions can be forged, so use SHA-256 as the deduplication key.
    content_hashes = checkpoint(
        records.where(F.col("payload_length") >= min_revisit_bytes)
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .drop("payload")
    )
    originals = (
        content_hashes.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "target_uri")).alias("original"),
            F.count("*").alias("uses"),
        )
        .where(F.col("uses") > 1)
    )
    duplicates = checkpoint(
        lookup_join(content_hashes, originals, ["content"]).where(
            "page_id != original.page_id"
        )
    )
    revisits = duplicates.select(
        *records.drop("payload").columns,
        F.lit("revisit").alias("record_type"),
        F.lit(_REVISIT_PROFILE).alias("profile"),
        _record_id(F.col("original.page_id"), date).alias("refers_to"),
        F.col("original.page_id").alias("refers_to_page_id"),
        F.col("original.target_uri").alias("refers_to_target_uri"),
        date.alias("refers_to_date"),
    )
    responses = anti_join_ids(records, duplicates.select("page_id")).withColumn(
        "record_type", F.lit("response")
    )
    common_cols = {
        "record_id": _record_id(F.col("page_id"), date),
        "date": date,
        "content_type": F.lit("application/http; msgtype=response"),
        "http_headers": F.format_string(_HTTP_HEADERS, "payload_length"),
    }
    write_warc(
        responses.unionByName(revisits, allowMissingColumns=True).withColumns(
            common_cols
        ),
        path,
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id``, ``target_uri`` and ``payload`` from the archive's response records."""
    return _read(spark, path, "response", "payload binary")


def read_revisits(spark: SparkSession, path: str) -> DataFrame:
    """Read the headers of the archive's revisit records, including payload length and digest."""
    extra_fields = (
        "refers_to_page_id bigint, payload_length bigint, payload_digest string"
    )
    return _read(spark, path, "revisit", extra_fields)


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every archived page, resolving revisits."""
    responses = read_responses(spark, path)
    originals = responses.select(F.col("page_id").alias("refers_to_page_id"), "payload")
    revisits = lookup_join(read_revisits(spark, path), originals, ["refers_to_page_id"])
    return responses.union(revisits.select(responses.columns)).select(
        "page_id",
        F.col("target_uri").alias("url"),
        F.col("payload").cast("string").alias("html"),
    )


def _read(
    spark: SparkSession, path: str, record_type: str, extra_fields: str
) -> DataFrame:
    schema = f"record_type string, page_id bigint, target_uri string, {extra_fields}"
    return read_warc(spark, path, schema, F.col("record_type") == record_type).drop(
        "record_type"
    )


def _record_id(page_id: Column, date: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat_ws(" ", page_id, date, "payload_digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
