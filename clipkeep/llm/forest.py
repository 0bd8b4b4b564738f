"""A random forest trained with Spark ML and evaluated as a column expression.

As an expression, the forest can score array elements in place. A model's ``transform`` would
require exploding them into rows, then a shuffle to regroup them by document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.expressions import bind, nested_literal
from clipkeep.llm.frames import scratch_folder
from clipkeep.session import checkpoint

_TREES_TYPE = "array<array<struct<feature: int, bound: double, low: int, high: int, share: double>>>"


@dataclass(frozen=True)
class Forest:
    """Trees stored as node lists, root first. A leaf's ``low`` and ``high`` point to itself."""

    trees: Sequence[Sequence[dict]]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array, averaged over all trees."""

        def find_leaf(nodes: Column, values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                is_left = values[node["feature"]] <= node["bound"]
                return nodes[F.when(is_left, node["low"]).otherwise(node["high"])]

            return F.aggregate(
                F.array_repeat(F.lit(0), self.depth), nodes[0], select_child
            )

        def sum_probabilities(values: Column) -> Column:
            trees = nested_literal(self.trees, _TREES_TYPE)
            return F.aggregate(
                trees,
                F.lit(0.0),
                lambda acc, nodes: acc + find_leaf(nodes, values)["share"],
            )

        return bind(features, sum_probabilities) / len(self.trees)


def train_forest(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
) -> Forest:
    """Fit a forest on ``features`` (an array of doubles) and a 0/1 ``label`` with both classes."""
    vectors = checkpoint(
        examples.select(array_to_vector("features").alias("features"), "label")
    )
    if {row.label for row in vectors.select("label").distinct().limit(3).collect()} != {
        0,
        1,
    }:
        raise ValueError(
            "a forest needs examples with label 0, with label 1 and with no other"
        )
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(vectors)

    spark = examples.sparkSession
    is_leaf = F.col("leftChild") < 0
    class_counts = F.col("impurityStats")
    node_struct = F.struct(
        F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("bound"),
        F.when(is_leaf, F.col("id")).otherwise(F.col("leftChild")).alias("low"),
        F.when(is_leaf, F.col("id")).otherwise(F.col("rightChild")).alias("high"),
        F.coalesce(
            F.try_divide(class_counts[1], class_counts[0] + class_counts[1]), F.lit(0.5)
        ).alias("share"),
    )
    # Spark ML only exposes tree nodes as data through a saved model.
    with scratch_folder(spark) as folder:
        model.save(f"{folder}/forest")
        saved_nodes = spark.read.parquet(f"{folder}/forest/data").select(
            "treeID", "nodeData.*"
        )
        nodes = sorted(saved_nodes.select("treeID", "id", node_struct).collect())
    trees = [
        [node.asDict() for tree_id, _, node in nodes if tree_id == i]
        for i in range(num_trees)
    ]
    return Forest(trees, max_depth)
