"""Test the compression-based quality classifier on held-out texts."""

import zlib

import numpy as np
import pytest
import zstandard

from clipkeep.llm.learning import fit_isotonic, labelled_sample, training_labels
from clipkeep.llm.quality import score_quality, train_quality_model
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, label int"


def make_text(seed):
    """Generate a text, corrupting it in one of three ways for every fourth seed."""
    words = generate_text(seed, 40 + seed % 200).split()
    corrupted = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:9] * 15)),
    )
    return corrupted[seed % 3] if seed % 4 == 0 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(400)], LABELS_SCHEMA
    )
    return train_quality_model(
        create_documents_df(spark, [(n, make_text(n)) for n in range(400)]), labels_df
    )


def test_classifies_held_out_texts_with_calibrated_scores(spark, model):
    scores_df = score_quality(
        create_documents_df(spark, [(n, make_text(n)) for n in range(400, 700)]), model
    )
    errors = [abs(row.score - (row.doc_id % 4 > 0)) for row in scores_df.collect()]
    assert (
        sum(error >= 0.5 for error in errors) <= 6 and sum(errors) / len(errors) < 0.05
    )
    assert "Exchange" not in get_physical_plan(scores_df)


def test_scores_match_reference_compression(spark, model):
    def get_compressed_size(text, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_dict_id=False)
        return sum(
            len(compressor.compress(text[i : i + 4096]))
            for i in range(0, len(text), 4096)
        )

    texts = [make_text(n) * (1 + n % 9) for n in range(700, 760)]
    dictionaries = model.dictionaries
    for doc_id, score in score_quality(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        text = texts[doc_id].encode()
        savings = (
            get_compressed_size(text, dictionaries.bad)
            - get_compressed_size(text, dictionaries.good)
        ) / len(text)
        assert score == pytest.approx(
            np.interp(savings, model.savings, model.chances), abs=0.001
        )


def test_isotonic_calibration_matches_max_min_formula():
    values = np.arange(60) / 60
    rng = np.random.default_rng(0)
    labels = (rng.random(60) < values).astype(int)
    reference_fit = [
        max(
            min(labels[low : high + 1].mean() for high in range(i, 60))
            for low in range(i + 1)
        )
        for i in range(60)
    ]
    min_prob = 1 / (62 - labels.sum())
    max_prob = 1 - 1 / (labels.sum() + 2)
    fitted = np.interp(values, *fit_isotonic(values, labels))
    assert np.allclose(
        fitted, min_prob + (max_prob - min_prob) * np.array(reference_fit)
    )


def test_end_of_long_text_affects_score(spark, model):
    prefix = generate_text(1, 2_000)
    rows = [(1, prefix), (2, prefix + " | ".join(generate_text(2, 60_000).split()))]
    scores = dict(score_quality(create_documents_df(spark, rows), model).collect())
    assert scores[1] > 0.5 > scores[2]


def test_scores_every_edge_case_row(spark, model):
    rows = score_quality(
        create_documents_df(spark, make_edge_case_rows(0)), model
    ).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in make_edge_case_rows(0)]
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score
    assert score_quality(create_documents_df(spark, []), model).count() == 0


def test_scores_are_neutral_without_usable_labels(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows(0))
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 0), (3, 1), (4, 0), (4, 1), (5, None)], LABELS_SCHEMA
    )
    scores_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, max_bytes=1_000)
    )
    assert_rows(scores_df.select("score").distinct(), [(0.5,)])


def test_training_sample_is_bounded_and_excludes_held_out_rows(spark):
    labels_df = training_labels(
        spark.range(300).selectExpr("id AS doc_id", "id % 2 AS good"), "good"
    )
    sample_df = labelled_sample(
        create_documents_df(spark, [(n, str(n)) for n in range(300)]), labels_df, 150
    )
    texts = [row.text for row in sample_df.collect()]
    assert len(texts) == 150 and all(
        zlib.crc32(text.encode()) % 3 != 1 for text in texts
    )
