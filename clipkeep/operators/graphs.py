"""Connected components and path traversal in a logarithmic number of checkpointed iterations."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.batches import rows_to_batches, iter_rows
from clipkeep.operators.joins import lookup_join
from clipkeep.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_IN_MEMORY_NODES = 500_000


def find_path_ends(edges: DataFrame) -> DataFrame:
    """For each edge's ``start``, return the ``end`` of its path and the ``length`` in edges.

    The graph must be acyclic, with at most one incoming and one outgoing edge per node. Uses
    pointer jumping: each iteration self-joins the paths end to start, doubling the length covered.
    """
    paths = checkpoint(edges.select("start", "end", F.lit(1).alias("length")))
    max_length = 1
    while not paths.where(F.col("length") == max_length).isEmpty():
        next_paths = paths.toDF("end", "further_end", "further_length")
        paths = checkpoint(
            paths.join(next_paths, "end", "left").select(
                "start",
                F.coalesce("further_end", "end").alias("end"),
                (F.col("length") + F.coalesce("further_length", F.lit(0))).alias(
                    "length"
                ),
            )
        )
        max_length *= 2
    return paths


def connected_groups(
    edges: DataFrame, nodes_in_memory: int = MAX_IN_MEMORY_NODES
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns, both strings or both integers. Large-star and small-star steps
    alternate until each component is a star (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). Each step is an aggregation and a lookup join, so node degree is not limited.
    As a map-side combiner, each task first runs union-find on its own partition,
    ``nodes_in_memory`` nodes at a time.
    """
    node_type = "string" if edges.dtypes[0][1] == "string" else "bigint"
    links = edges.toDF("node", "root")
    while True:
        combined = links.mapInArrow(
            lambda batches: rows_to_batches(
                _union_find(iter_rows(batches), nodes_in_memory), ["node", "root"]
            ),
            f"node {node_type}, root {node_type}",
        )
        links = checkpoint(combined.distinct())
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, with a merge hint to avoid a broadcast via the driver."""
    return links.groupBy("node").agg(F.min("root").alias("least")).hint("merge")


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each edge's larger endpoint to the smallest neighbour of its smaller endpoint."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    joined = lookup_join(links, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(links, _find_min_neighbours(links), ["node"])
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("uses"), F.min("side").alias("side")
    )
    return degrees.where((F.col("side") == 0) & (F.col("uses") > 1)).isEmpty()


def _union_find(
    edges: Iterator[tuple[str, str]], limit: int
) -> Iterator[tuple[str, str]]:
    """Yield ``(node, root)`` pairs, where the root is the smallest connected node seen so far."""
    parents: dict[str, str] = {}

    def find(node: str) -> str:
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        if min_root != max_root:
            parents[max_root] = min_root
        if len(parents) >= limit:
            yield from zip(parents, map(find, parents))
            parents.clear()
    yield from zip(parents, map(find, parents))
