"""Test the WARC format, data source and page archive. All records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clipkeep.llm.page_archive import archive_pages, restore_pages
from clipkeep.llm.warc import HEADER_SCHEMA, read_warc, write_warc
from clipkeep.llm.warc_records import (
    WarcError,
    encode_record,
    encode_gzip_member,
    scan_records,
)
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
COMPRESSORS = {
    "plain": bytes,
    "foreign": gzip.compress,
    "own": lambda record: encode_gzip_member(record, 1),
}


def make_record(record_type, block, *headers):
    return encode_record([("WARC-Type", record_type), *headers], block)


@pytest.mark.parametrize("pack", COMPRESSORS.values(), ids=COMPRESSORS)
def test_blocks_can_be_read_or_skipped_with_any_compression(pack):
    blocks = [b"", b"WARC/1.1\r\n\r\n", random.Random(0).randbytes(300_000), b"last"]
    data = b"".join(pack(make_record("resource", block)) for block in blocks)
    assert [record.read_block() for record in scan_records(io.BytesIO(data))] == blocks
    indexed_records = enumerate(scan_records(io.BytesIO(data)))
    assert [record.read_block() for i, record in indexed_records if i % 2] == blocks[
        1::2
    ]
    with pytest.raises((WarcError, EOFError)):
        list(scan_records(io.BytesIO(data[:-1000])))


def test_members_are_readable_by_standard_gzip():
    raw_record = make_record(
        "resource", b"text", ("WARC-Target-URI", "a\r\nWARC-Type: forged")
    )
    assert gzip.decompress(encode_gzip_member(raw_record, 6) * 2) == raw_record * 2
    assert next(scan_records(io.BytesIO(raw_record))).headers["warc-type"] == "resource"


def test_header_filter_pushdown_skips_payload_decompression(spark, tmp_path):
    corrupt_member = bytearray(
        encode_gzip_member(make_record("request", random.Random(1).randbytes(9_000)), 1)
    )
    corrupt_member[-2_000:-1_000] = bytes(1_000)
    uris = [("WARC-Target-URI", f"https://{host}.example") for host in "ab"]
    responses = [
        make_record("response", b"a", uris[0]),
        make_record("response", b"b", uris[1]),
    ]
    (tmp_path / "1.warc.gz").write_bytes(
        corrupt_member[:-8] + bytes(8) + encode_gzip_member(responses[0], 1)
    )
    (tmp_path / "2.warc").write_bytes(responses[1] + make_record("response", b"no uri"))
    (tmp_path / ".draft.warc").write_bytes(responses[0])

    condition = "record_type IN ('response', 'revisit') AND target_uri NOT LIKE '%//b%'"
    filtered_df = read_warc(
        spark, str(tmp_path), where=f"{condition} AND content_length < 2"
    )
    assert_rows(filtered_df.select(F.col("payload").cast("string")), [("a",)])
    assert read_warc(spark, str(tmp_path), HEADER_SCHEMA).count() == 4
    with pytest.raises(Exception, match="1.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    for record_type, count in (("request", 1), ("response", 2)):
        (tmp_path / f"{record_type}.warc").write_bytes(
            make_record(record_type, b"") * count
        )
    records_df = read_warc(spark, str(tmp_path), "record_type string")
    requests_df, responses_df = (
        records_df.where(f"record_type {op} 'request'") for op in ("=", "!=")
    )
    assert_rows(
        requests_df.union(responses_df), [("request",), ("response",), ("response",)]
    )
    assert records_df.count() == 3 and records_df.rdd.getNumPartitions() == 2


def test_records_round_trip_through_size_limited_files(spark, tmp_path):
    schema = "record_type string, record_id string, date string, ip_address string, payload binary"
    rows = [
        ("resource", f"<urn:x:{n}>", "2024-01-01T00:00:00Z", None, bytes(n))
        for n in range(9)
    ]
    records_df = spark.createDataFrame(rows, schema).coalesce(1)
    write_warc(records_df, str(tmp_path), file_bytes=300, gzip_level=0)
    assert len(list(tmp_path.glob("*.warc"))) == 3
    assert sorted(map(tuple, read_warc(spark, str(tmp_path), schema).collect())) == rows


@pytest.mark.parametrize(
    ("min_bytes", "revisits"), [(0, {1: 9, -3: 9, 2: 4}), (1, {1: 9, -3: 9})]
)
def test_identical_payloads_are_deduplicated_and_restored(
    spark, out_dir, min_bytes, revisits
):
    shared_html = "é🎬\r\n\r\nWARC/1.1"
    rows = [
        (1, "a", shared_html),
        (9, "b", shared_html),
        (-3, "c", shared_html),
        (2, "d", None),
        (4, None, ""),
    ]
    rows += [(5, "e", generate_text(0, 200_000))] * 2 + [(None, "f", "no id")]
    archive_pages(
        add_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        out_dir,
        min_bytes,
    )
    expected_pages = {
        (n, url or "about:blank", html or "") for n, url, html in rows if n is not None
    }
    assert_rows(restore_pages(spark, out_dir), expected_pages)

    records = read_warc(spark, out_dir, f"{HEADER_SCHEMA}, page_id long").collect()
    page_id_by_record_id = {row.record_id: row.page_id for row in records}
    assert {
        r.page_id: page_id_by_record_id[r.refers_to]
        for r in records
        if r.record_type == "revisit"
    } == revisits
    assert {row.page_id: row.payload_digest for row in records} == {
        n: f"sha1:{base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()}"
        for n, _, html in expected_pages
    }


def test_empty_input_writes_empty_archive(spark, out_dir):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), out_dir)
    assert read_warc(spark, out_dir).count() == 0


def test_raw_archive_stores_each_payload_once_with_revisits_for_duplicates(
    spark, out_dir
):
    pages = [
        (n, f"https://a.example/{n}", generate_text(n % 7, 9 * (n % 7)) or None)
        for n in range(40)
    ]
    archive_pages(spark.createDataFrame(pages, PAGES_SCHEMA), out_dir)
    records = {}
    for file in Path(out_dir).glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header_bytes, _, remaining = remaining.partition(b"\r\n\r\n")
            headers = dict(
                line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
            )
            size = int(headers["Content-Length"])
            records[headers["WARC-Target-URI"]], remaining = (
                headers,
                remaining[:size],
            ), remaining[size + 4 :]

    assert len(records) == len(pages)
    last_url_by_html = {html: url for _, url, html in pages}
    for _, url, html in pages:
        (headers, block), payload = records[url], (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        if url == last_url_by_html[html]:
            assert headers["WARC-Type"] == "response" and block.endswith(payload)
        else:
            assert headers["WARC-Type"] == "revisit" and not (
                payload and payload in block
            )
            assert (
                headers["WARC-Refers-To"]
                == records[last_url_by_html[html]][0]["WARC-Record-ID"]
            )
