"""End-to-end tests for the pipeline and full-corpus reports. Toxic text and credentials are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clipkeep.llm import queries, simhash
from clipkeep.llm.secret_scan import REDACTION_MARKER
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text(77, 30)


def write_corpus(spark, data_dir, rows):
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_pipeline_applies_every_stage(spark, tmp_path, out_dir):
    secret_text = (
        f'{generate_text(3, 40)} token = "{hashlib.sha1(b"made up").hexdigest()}"'
    )
    toxic_text = f"{generate_text(1, 900)}. You idiot"
    duplicate_text = generate_text(2, 80)
    texts = [
        toxic_text,
        generate_text(1, 900),
        duplicate_text,
        duplicate_text.replace(" ", "\n"),
        f"{duplicate_text} {BENCHMARK_ITEM}",
        secret_text,
    ]
    docs_df = write_corpus(
        spark, tmp_path, [*enumerate(texts), *make_edge_case_rows(10)]
    )
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path), out_dir).collect()

    doc_ids_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{out_dir}/{name}")
        assert stage_df.dtypes == docs_df.dtypes
        doc_ids_by_stage[name] = [
            row.doc_id for row in stage_df.orderBy("doc_id").collect()
        ]
    assert doc_ids_by_stage == {
        "toxicity": [None, 1, 2, 3, 4, 5, 10, 11, 12, 13, 14, 14, 15],
        "near_duplicates": [1, 2, 4, 5, 10, 13, 14, 15],
        "decontamination": [1, 2, 5, 10, 13, 14, 15],
        "secrets": [1, 2, 5, 10, 13, 14, 15],
    }
    redacted = stage_df.where("doc_id = 5").first()
    assert redacted.text.endswith(
        f'token = "{REDACTION_MARKER}"'
    ) and redacted.n_chars == len(redacted.text)
    assert [row.doc_id for row in mixed_rows].count(15) == 3
    assert {row.doc_id for row in mixed_rows} <= set(doc_ids_by_stage["secrets"]) - {10}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("report", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_a_realistic_corpus(spark, sample_dir, report, column):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    predictions_df = report(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col(column)).cast("int")
    assert predictions_df.where("held_out").agg(F.avg(is_correct)).first()[0] >= 0.98


def test_removes_near_duplicates_without_broadcasting_signatures(
    spark, configure, monkeypatch
):
    def spy_connected_groups(edges_df):
        edges_df.collect()
        plans.append(edges_df._jdf.queryExecution().executedPlan().toString())
        return connected_groups(edges_df)

    plans = []
    connected_groups = simhash.connected_groups
    monkeypatch.setattr(simhash, "connected_groups", spy_connected_groups)
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 200, 30)) for doc_id in range(250)]
    )
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, "unused")
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(200))
    assert len(plans) == 1 and "BroadcastExchange" not in plans[0]
