"""Sample matches for manual review, and evaluate and train on the resulting labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.names import evaluate_name_rules
from clipkeep.functions.text import any_of, strip
from clipkeep.functions.urls import video_id
from clipkeep.keys import RUN_VIDEO
from clipkeep.operators import scoring
from clipkeep.operators.ranking import top_n_per_group
from clipkeep.plans.backups import Backups
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint, resolve_output_folder
from clipkeep.sources.store import publish, publish_folder
from clipkeep.sources.tables import read_table

HOLDOUT_MODULUS = 5


def match_review_sample(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    per_method: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified sample of up to ``per_method`` matches per method for manual review.

    ``weight`` is the number of matches each sampled row represents. Rows are sampled by a hash of
    their key, so the sample depends on ``seed`` but not on row order, partitioning or retries.
    """
    matches = checkpoint(
        Backups(spark, data_dir, rules).run_matches().where(F.isnotnull("method"))
    )
    stratum_sizes = matches.groupBy("method").agg(F.count("*").alias("stratum_size"))
    sample_hash = F.xxhash64(F.lit(seed), *RUN_VIDEO)
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_method))
    return (
        top_n_per_group(matches, ["method"], [sample_hash, *RUN_VIDEO], per_method)
        .join(stratum_sizes, "method")
        .select(*matches.columns, "stratum_size", weight.alias("weight"))
    )


def match_rule_precision(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall on labeled pairs per file name rule and for 'any' rule."""
    reviews = read_table(spark, data_dir, "match_reviews").where(F.isnotnull("is_same"))
    rule_results = evaluate_name_rules(
        video_id("url"), F.col("title"), F.col("file_name"), rules.names
    )
    predictions = (
        reviews.withColumn("title", strip("title"))
        .withColumns(rule_results)
        .withColumn("any", any_of(map(F.col, rule_results)))
    )
    method_counts = (
        F.struct(
            F.lit(method).alias("method"),
            F.count_if(method).alias("accepted"),
            F.count_if(F.col(method) & F.col("is_same")).alias("correct"),
        )
        for method in (*rule_results, "any")
    )
    return (
        predictions.agg(
            F.array(*method_counts).alias("tallies"),
            F.count_if("is_same").alias("same"),
        )
        .select(F.inline("tallies"), "same")
        .withColumn("precision_share", F.try_divide("correct", "accepted"))
        .withColumn("recall_share", F.try_divide("correct", "same"))
        .drop("same")
    )


def learned_match_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a file-to-video match classifier on labeled pairs and score the remaining pairs.

    Every fifth review is held out of training. Holdout and unlabeled pairs are scored with the
    reloaded model. Writes ``match_model`` and the holdout metrics ``match_model_quality``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    reviews = read_table(spark, data_dir, "match_reviews")
    pairs = checkpoint(
        scoring.with_features(reviews, rules.names).select(
            "review_id", "is_same", "features"
        )
    )
    is_holdout = F.col("review_id") % HOLDOUT_MODULUS == 0
    model = scoring.fit(
        pairs.withColumn("is_same", F.when(~is_holdout, F.col("is_same")))
    )
    model_path = publish_folder(spark, model, f"{output_dir}/match_model")

    pairs_to_score = pairs.where(is_holdout | F.isnull("is_same"))
    scored_pairs = scoring.score(
        pairs_to_score, LogisticRegressionModel.load(model_path)
    )
    publish(scoring.quality(scored_pairs), f"{output_dir}/match_model_quality", "json")
    return scored_pairs.drop("is_same")
