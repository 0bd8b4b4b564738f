"""Build a mixed and shuffled training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns. Texts are never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.llm.decontamination import drop_contaminated
from clipkeep.llm.frames import read_corpus_table, spread, materialize
from clipkeep.llm.learning import training_labels
from clipkeep.llm.mixing import mix_documents
from clipkeep.llm.queries import MIX_CONFIG
from clipkeep.llm.secret_examples import generate_synthetic_findings
from clipkeep.llm.secret_scan import redact_secrets, train_secret_model
from clipkeep.llm.simhash import drop_near_duplicates
from clipkeep.llm.toxicity import filter_toxic_documents, train_toxicity_model
from clipkeep.session import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null and empty texts, null ids and duplicate rows are kept."""
    labels = training_labels(read_corpus_table(spark, sf_dir, "labels"), "toxic")
    return filter_toxic_documents(spread(docs), train_toxicity_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster. Null and blank texts form one cluster; null ids are dropped."""
    return drop_near_duplicates(spread(docs), shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of each id whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        spread(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars``. All rows are kept."""
    model = train_secret_model(generate_synthetic_findings(spark))
    return _refresh_char_counts(redact_secrets(spread(docs), model, path="source"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy with its shard and position. Texts with no words are dropped."""
    return _refresh_char_counts(mix_documents(spread(docs), MIX_CONFIG))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    char_count = F.length("text").cast("bigint")
    return docs.withColumn("n_chars", char_count) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in a new ``<out_dir>/<stage>``."""
    output_dir = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), output_dir, stage_name)
    return docs
