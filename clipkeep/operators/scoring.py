"""Logistic regression model that predicts whether a file matches a video by url, title and name."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions import names
from clipkeep.functions.text import jaccard, strip, trigrams
from clipkeep.functions.urls import video_id
from clipkeep.rules import NameRules
from clipkeep.session import checkpoint

MATCH_THRESHOLD = 0.5


def with_features(pairs: DataFrame, rules: NameRules) -> DataFrame:
    """Add ``features``: the name rule results and title-to-stem similarities rounded to 0.1.

    Every feature has low cardinality, which bounds the number of distinct feature vectors.
    """

    def normalize(text: Column) -> Column:
        return F.regexp_replace(F.lower(F.nvl(text, F.lit(""))), r"[^\p{L}\p{N}]+", "")

    clean_stem = names.strip_quality_markers(
        names.strip_copy_suffix(names.stem("file_name")), rules
    )
    title = F.col("_title")
    norm_title = F.col("_title_letters")
    norm_stem = F.col("_stem_letters")
    title_grams = F.col("_title_grams")
    stem_grams = F.col("_stem_grams")
    prepared = pairs.withColumns(
        {
            "_title": strip("title"),
            "_title_letters": normalize(F.col("title")),
            "_stem_letters": normalize(clean_stem),
        }
    ).withColumns(
        {"_title_grams": trigrams(norm_title), "_stem_grams": trigrams(norm_stem)}
    )

    is_generic = names.is_generic(title, rules)
    overlap = F.size(F.array_intersect(title_grams, stem_grams))
    stem_coverage = F.round(F.try_divide(overlap, F.size(stem_grams)), 1)
    features = [
        *names.evaluate_name_rules(
            video_id("url"), title, F.col("file_name"), rules
        ).values(),
        norm_title == "",
        is_generic,
        (norm_stem != "") & norm_title.startswith(norm_stem),
        stem_coverage,
        F.when(is_generic, stem_coverage),
        F.round(jaccard(title_grams, stem_grams), 1),
    ]
    vector = F.array(
        *(F.nvl(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
    return prepared.select(*pairs.columns, vector.alias("features"))


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Train a model that predicts ``is_same`` from ``features``.

    Examples are aggregated into one weighted row per feature vector and label. The optimiser
    iterates over that bounded table in a fixed order, so training is deterministic. A zero vector
    with weight 0.5 is added for each label as a prior, which keeps the fit defined on any input.
    """
    num_features = F.coalesce(F.max(F.size("features")), F.lit(1))
    zero_vector = F.array_repeat(F.lit(0.0), num_features).alias("features")
    labels = F.explode(F.lit([False, True])).alias("is_same")
    prior = examples.agg(zero_vector).select("*", labels, F.lit(0.5).alias("weight"))
    weights = (
        examples.where(F.isnotnull("is_same"))
        .groupBy("features", "is_same")
        .agg(F.count("*").cast("double").alias("weight"))
        .unionByName(prior)
    )
    training_df = checkpoint(
        weights.repartition(1).sortWithinPartitions(*weights.columns)
    ).select(
        array_to_vector("features").alias("vector"),
        F.col("is_same").cast("double").alias("label"),
        "weight",
    )
    return LogisticRegression(
        featuresCol="vector", weightCol="weight", regParam=0.003, maxIter=30, tol=1e-4
    ).fit(training_df)


def score(pairs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with the match probability ``score`` and the prediction ``is_match``."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(
        pairs.withColumn("vector", array_to_vector("features"))
    ).select(
        *pairs.drop("features").columns,
        probability.alias("score"),
        (probability >= MATCH_THRESHOLD).alias("is_match"),
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled pairs: counts, accuracy, Brier score, ROC AUC."""
    labelled = scored.withColumn("label", F.col("is_same").cast("double")).dropna(
        subset="label"
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("review_count"),
        F.count_if("is_same").alias("same_count"),
        F.avg((F.col("is_match") == F.col("is_same")).cast("int")).alias("accuracy"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier_score"),
        F.when(F.min("label") < F.max("label"), roc_auc).alias("roc_area"),
    )
