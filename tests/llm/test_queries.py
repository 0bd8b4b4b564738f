"""Test the columns that report queries derive from operator output. All values are synthetic."""

import base64
import hashlib
import zlib

import duckdb
import numpy as np
import pytest
import xxhash

from clipkeep.llm import queries
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows

PII_TEXT = "é 10.0.0.1 a@b.example GB82WEST12345698765432"
PASSWORD = "Tr0ub4dor&3x"
REPEATED_TEXT = f"<{'=' * 401}>"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [(1, PII_TEXT, "b"), (2, REPEATED_TEXT, "a"), (3, None, None)]
    pages = [(1, "u", "é"), (2, "v", None), (3, None, "é")]
    vectors = [(50, [1.0, 0.0]), (51, [3.0, 4.0]), (52, [0.0, 2.0])]
    tables = {
        "documents": create_documents_df(spark, texts),
        "pages": spark.createDataFrame(pages, "page_id long, url string, html string"),
        "embeddings": spark.createDataFrame(
            vectors, "vec_id long, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_labelled_text(doc_id):
    """Generate a text that is spam for odd IDs and ends in an insult for every fifth ID."""
    body = (
        "click here buy now $$$ " * (9 + doc_id % 7)
        if doc_id % 2
        else generate_text(doc_id, 80)
    )
    return f"{body} {doc_id}{'. You idiot' * (doc_id % 5 == 0)}"


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory):
    """Write a labelled corpus. The held-out third has inverted labels, which must not leak into training."""
    data_dir = tmp_path_factory.mktemp("labelled")
    labels = [
        (n, *((n % step == 0) != is_held_out(n) for step in (2, 5))) for n in range(600)
    ]
    texts = [
        *((n, make_labelled_text(n)) for n in range(600)),
        (600, f"pwd={PASSWORD}"),
        (601, None),
    ]
    tables = {
        "documents": create_documents_df(spark, texts),
        "labels": spark.createDataFrame(
            [tuple(map(int, row)) for row in labels],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [(7, generate_text(4, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_source_mix(spark, corpus_dir):
    assert_rows(
        queries.source_mix(spark, corpus_dir).drop("source", "shards"),
        [(1, 4, 4, 2.0, 2), (2, 1, 1, 3.0, 3), (3, 0, 0, 0.0, 0)],
    )


def test_warc_round_trip(spark, corpus_dir):
    payload_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("é", "")
    )
    responses = [
        (2, 0, empty_digest, "response", None),
        (3, 2, payload_digest, "response", None),
    ]
    records_df = queries.warc_round_trip(spark, corpus_dir)
    assert_rows(records_df, [(1, 2, payload_digest, "revisit", 3), *responses])


def test_embedding_neighbours(spark, corpus_dir):
    neighbours_df = queries.embedding_neighbours(spark, corpus_dir)
    assert_rows(neighbours_df, [(50, 1, 51, 0.6), (50, 2, 52, 0.0)])


def test_simhash_groups(spark, corpus_dir):
    assert_rows(
        queries.simhash_groups(spark, corpus_dir).where("doc_id > 1"),
        [(2, xxhash.xxh64_hexdigest(REPEATED_TEXT.encode(), 42), 2), (3, "0" * 16, 3)],
    )


@pytest.mark.parametrize(
    ("report", "threshold", "step"),
    [(queries.quality_scores, 0.5, 2), (queries.toxicity_scores, 0.7, 5)],
)
def test_scores(spark, labelled_dir, report, threshold, step):
    rows = report(spark, labelled_dir).orderBy("doc_id").collect()
    assert [row[:2] for row in rows] == [(n, is_held_out(n)) for n in range(602)]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    assert [row.predicted for row in rows[:600]] == [n % step == 0 for n in range(600)]
    assert min(row.score for row in rows[:600:step]) > 0.8


def test_benchmark_leaks(spark, labelled_dir):
    assert_rows(queries.benchmark_leaks(spark, labelled_dir), [(4, 7, 0, 0, 1.0)])


def test_secret_findings(spark, labelled_dir):
    assert_rows(
        queries.secret_findings(spark, labelled_dir).where(
            "n_secrets > 0 OR doc_id = 601"
        ),
        [(600, 1, 1, "4:16", sha256("pwd=[SECRET]")), (601, 0, 0, "", None)],
    )


def test_repeat_removal(spark, corpus_dir):
    assert_rows(
        queries.repeat_removal(spark, corpus_dir),
        [
            (1, 46, 0, 0, sha256(PII_TEXT), 0),
            (2, 403, 401, 1, sha256("<>"), 0),
            (3, 0, 0, 0, sha256(""), 0),
        ],
    )


def test_repeat_removal_reports_passage_below_removal_threshold(spark, tmp_path):
    passage = " ".join(map(str, range(51)))
    texts = [f"first {passage}", f"{passage} second", "third"]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.repeat_removal(spark, str(tmp_path))
    assert_rows(
        report_df.select("doc_id", "n_removed", "n_passage_bytes"),
        [(0, 0, len(passage)), (1, 0, len(passage)), (2, 0, 0)],
    )


def test_personal_data_findings(spark, corpus_dir):
    base_spans = "email:11:22,ip:2:10"
    assert_rows(
        queries.personal_data_findings(spark, corpus_dir).where("doc_id != 2"),
        [
            (1, 1, 1, 0, 0, sha256(base_spans), f"{base_spans},iban:23:45"),
            (3, 0, 0, 0, 0, sha256(""), ""),
        ],
    )


def test_whitened_embeddings(spark, corpus_dir):
    rows = (
        queries.whitened_embeddings(spark, corpus_dir)
        .orderBy("vec_id", "component")
        .collect()
    )
    deviations = {50: 37, 51: 61, 52: 16}
    assert [row[:4] for row in rows] == [
        (vec_id, component, 3, 256**2 * deviation)
        for vec_id, deviation in deviations.items()
        for component in (1, 2)
    ]
    whitened = np.reshape([row.whitened for row in rows], (3, 2))
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(2))
    assert (
        rows[0].explained == pytest.approx(1 - rows[1].explained)
        and rows[0].explained > 0.5
    )
    assert all(row.identity_error < 1e-12 for row in rows)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.shared_line_removal, queries.SHARED_LINE_REMOVAL_SQL),
        (queries.top_collocations, queries.TOP_COLLOCATIONS_SQL),
    ],
    ids=["lines", "collocations"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        columns = expected.columns
        rows = expected.fetchall()
    result_df = report(spark, sample_dir)
    assert result_df.columns == columns and rows
    assert_rows(result_df, rows)
