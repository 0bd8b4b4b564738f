"""Cluster weighted token sets around the most frequent ones, in linear time.

A *shape* is a row with a unique ``shape_id``, distinct ``tokens`` and a ``weight``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.text import jaccard
from clipkeep.operators.joins import lookup_join

# Sets with a Jaccard similarity of 0.5 collide in at least one LSH band with 99% probability.
BANDS = 16
HASHES_PER_BAND = 2

# Minimum fraction of its group's total weight for a cluster to count as large.
LARGE_CLUSTER_RATIO = 0.05


def drop_common_tokens(shapes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop tokens that occur in over half of a group by weight, as they inflate similarity."""
    totals = shapes.groupBy(*group_cols).agg(F.sum("weight").alias("total"))
    token_weights = (
        shapes.withColumn("token", F.explode("tokens"))
        .groupBy(*group_cols, "token")
        .agg(F.sum("weight").alias("weight"))
    )
    # The collected list is bounded by twice the average number of tokens per shape.
    common_tokens = (
        lookup_join(token_weights, totals, group_cols)
        .where(F.col("weight") * 2 > F.col("total"))
        .groupBy(*group_cols)
        .agg(F.collect_list("token").alias("common"))
    )
    filtered_tokens = F.array_except("tokens", F.coalesce("common", F.array()))
    return (
        lookup_join(shapes, common_tokens, group_cols, "left")
        .withColumn("tokens", filtered_tokens)
        .drop("common")
    )


def assign_cluster_centres(
    shapes: DataFrame, group_cols: Sequence[str], min_similarity: float
) -> DataFrame:
    """Map each ``shape_id`` to a ``centre_id``, the highest-weight similar shape found in its group.

    MinHash LSH buckets similar shapes, and each bucket is represented by its highest-weight shape.
    Shapes are compared only with these representatives, never pairwise. Clusters do not chain
    transitively: every shape has a Jaccard similarity of at least ``min_similarity`` to its centre.
    """
    shape = F.struct("weight", "shape_id", "tokens")
    buckets = shapes.withColumn("bucket", F.explode(_minhash_bands()))
    representatives = buckets.groupBy("bucket", *group_cols).agg(
        F.max(shape).alias("head")
    )
    is_similar = (
        F.coalesce(jaccard("tokens", "head.tokens"), F.lit(1.0)) >= min_similarity
    )
    centre = F.max(F.when(is_similar, F.col("head")).otherwise(shape))
    return (
        lookup_join(buckets, representatives, ["bucket", *group_cols])
        .groupBy("shape_id")
        .agg(centre["shape_id"].alias("centre_id"))
    )


def merge_small_clusters(
    shapes: DataFrame, centres: DataFrame, group_cols: Sequence[str], min_overlap: float
) -> DataFrame:
    """Return ``centres`` with small clusters merged into the large one with the most similar centre.

    A cluster is merged only if its centre contains at least a ``min_overlap`` fraction of the large
    centre's tokens, as a mixture of large clusters would. A group has at most
    ``1 / LARGE_CLUSTER_RATIO`` large clusters, so each small one can be compared with all of them.
    """
    weights = shapes.join(centres, "shape_id").groupBy("centre_id").agg(F.sum("weight"))
    clusters = weights.toDF("shape_id", "weight").join(
        shapes.drop("weight"), "shape_id"
    )
    totals = shapes.groupBy(*group_cols).agg(F.sum("weight").alias("total"))
    is_large = (F.col("weight") > 1) & (
        F.col("weight") >= F.col("total") * LARGE_CLUSTER_RATIO
    )
    with_totals = lookup_join(clusters, totals, group_cols)
    centre = F.struct("weight", "shape_id", "tokens")
    large_clusters = (
        with_totals.where(is_large)
        .groupBy(*group_cols)
        .agg(F.collect_list(centre).alias("large"))
    )

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            jaccard("tokens", candidate["tokens"]).alias("similarity"),
            candidate.alias("to"),
        )

    overlap_count = F.size(F.array_intersect("tokens", "nearest.tokens"))
    reassignments = (
        lookup_join(with_totals.where(~is_large), large_clusters, group_cols)
        .withColumn("nearest", F.array_max(F.transform("large", score_candidate))["to"])
        .where(overlap_count >= F.size("nearest.tokens") * min_overlap)
        .select(
            F.col("shape_id").alias("centre_id"),
            F.col("nearest.shape_id").alias("new_id"),
        )
    )
    return lookup_join(centres, reassignments, ["centre_id"], "left").select(
        "shape_id", F.coalesce("new_id", "centre_id").alias("centre_id")
    )


def _minhash_bands() -> Column:
    def hash_band(band_no: Column) -> Column:
        def min_hash(row: int) -> Column:
            hashes = F.transform(
                "tokens", lambda token: F.xxhash64(band_no, F.lit(row), token)
            )
            return F.array_min(hashes)

        return F.xxhash64(band_no, *map(min_hash, range(HASHES_PER_BAND)))

    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), hash_band)
