"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree hashes every vector with random hyperplanes and keeps the hashes sorted, so a prefix
lookup is a range scan (Bawa et al., "LSH Forest", 2005). A search starts at the longest prefix
matched by any tree, then shortens it across all trees in lockstep. It stops once any closer vector
would have been found with high probability (Aumueller et al., "PUFFINN", 2019), so recall holds for
any data size or distribution; harder data only requires scoring more candidates.

All trees share a common hash prefix, the *trunk*, which range-partitions the vectors into shards. A
query first probes the few shards closest to its own hash. Those results bound the angle to its
neighbours, which determines the other shards that may contain them (Lv et al., "Multi-Probe LSH",
2007). A second pass probes only those shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipkeep.llm.frames import deduplicate_by_key
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import top_n_per_group, add_row_numbers
from clipkeep.session import checkpoint, register_pickle_by_value, get_parallelism

register_pickle_by_value(__name__)

_HASH_BITS = 32
# The first pass probes the shards most likely to contain a neighbour with this cosine similarity.
_NEAR_THRESHOLD = 0.9
_SHARD_KEY = ["length", "shard"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "scored": pa.int64()}
    | {"vec_id": pa.list_(pa.int64()), "score": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest neighbour search.

    Each true neighbour is found with a probability of about ``recall`` or more. Each shard has at
    most ``shard_rows`` vectors and its own forest. A shard's queries are split across multiple
    tasks when there are more than ``block_rows`` of them.
    """

    recall: float = 0.95
    trees: int = 128
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall <= 1
            or min(self.trees, self.shard_rows, self.block_rows) < 1
        ):
            raise ValueError(
                "recall must be in (0, 1], and trees and row counts positive"
            )

    @property
    def risk(self) -> float:
        """The miss probability allowed in each stage: shard selection and search within a shard."""
        return (1 - self.recall) / 2

    def trunk_margins(self, vectors: pa.Array) -> np.ndarray:
        """Project each L2-normalized vector onto the normals of the trunk hyperplanes."""
        dims = vectors.value_lengths().to_numpy()
        margins = np.empty((len(vectors), _HASH_BITS))
        for dim in np.unique(dims):
            planes = np.random.default_rng([self.seed, 1]).standard_normal(
                (dim, _HASH_BITS)
            )
            matrix = _to_scaled_matrix(vectors.filter(dims == dim))
            unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            # Use einsum so that a vector's margins do not depend on its batch.
            margins[dims == dim] = np.einsum("ij,jk->ik", unit_vectors, planes)
        return margins


@dataclass(frozen=True)
class ShardBounds:
    """The minimum and maximum trunk hash of each shard, for vectors of one dimensionality."""

    firsts: np.ndarray
    lasts: np.ndarray

    def nearest(self, margins: np.ndarray) -> np.ndarray:
        """Return the shards to probe first: about sqrt(n) / 2 of the n shards."""
        return (-self._shares(margins, _NEAR_THRESHOLD)).argsort()[
            : (math.isqrt(len(self.lasts)) + 1) // 2
        ]

    def likely(
        self, margins: np.ndarray, cosine: float, miss_prob: float
    ) -> np.ndarray:
        """Return the shards likely to contain a neighbour with the given cosine similarity.

        The least likely shards are pruned while their total probability is below ``miss_prob``.
        """
        if cosine <= 0:
            return np.arange(len(self.lasts))
        shard_probs = self._shares(margins, cosine)
        order = shard_probs.argsort()
        return order[shard_probs[order].cumsum() >= miss_prob]

    def _shares(self, margins: np.ndarray, cosine: float) -> np.ndarray:
        """Return the probability that a neighbour with this cosine similarity is in each shard.

        A neighbour's margin is normally distributed with mean ``cosine`` times the query's margin.
        """
        scale = math.sqrt(2 * max(1 - cosine**2, 1e-12))
        bit_probs = np.array(
            [math.erfc(-margin * cosine / scale) / 2 for margin in margins]
        )
        return (
            sum(_comparison_probabilities(self.lasts, bit_probs))
            - _comparison_probabilities(self.firsts, bit_probs)[0]
        ).clip(min=0)


class PrefixForest:
    """An LSH forest stored as one sorted array of hashes, each prefixed with its tree index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        shape = (trees, vectors.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape)
        hashes = self.hash(vectors)
        order = hashes.argsort(axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.ravel().astype(np.int32)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hashes of ``vectors``, with one row per tree."""
        hashes = np.array([_strings(vectors @ planes) for planes in self._planes])
        return hashes | np.arange(len(hashes))[:, None] << _HASH_BITS

    def search(
        self,
        query: np.ndarray,
        hashes: np.ndarray,
        exclude_mask: np.ndarray,
        k: int,
        recall: float,
        lower_bound: float = -1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate row indices and their cosine similarities to ``query``.

        Starts at the longest prefix match of ``hashes`` and shortens it until ``recall`` is met.
        ``lower_bound`` is a similarity that ``k`` vectors in other shards are known to reach.
        """
        seen = exclude_mask.copy()
        norm = np.linalg.norm(query)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        low = high = self._strings.searchsorted(hashes)
        for depth in range(self._longest_match(hashes, low), -1, -1):
            span = 1 << (_HASH_BITS - depth)
            prefixes = hashes & -span
            new_low, new_high = self._strings.searchsorted([prefixes, prefixes + span])
            matched = np.zeros_like(seen)
            matched[
                self._rows[
                    _expand_ranges(np.append(new_low, high), np.append(low, new_high))
                ]
            ] = True
            new_rows = np.flatnonzero(matched & ~seen)
            seen[new_rows], low, high = True, new_low, new_high
            # Unlike a matrix product, einsum gives equal vectors exactly equal scores.
            cosines = np.einsum("ij,j->i", self._vectors[new_rows], query) / (
                self._norms[new_rows] * norm
            )
            rows = np.append(rows, new_rows)
            scores = np.append(scores, cosines)
            if len(rows) >= k:
                lower_bound = max(lower_bound, np.partition(scores, -k)[-k])
            collision_prob = 1 - math.acos(min(max(lower_bound, -1), 1)) / math.pi
            if (1 - collision_prob**depth) ** len(hashes) <= 1 - recall:
                break
        return rows, scores

    def _longest_match(self, hashes: np.ndarray, positions: np.ndarray) -> int:
        adjacent_hashes = self._strings.take([positions - 1, positions], mode="clip")
        return max(0, _HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length())


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (one-based),
    ``vec_id`` and ``score``, the exact cosine similarity in double precision. Ties go to the
    smaller id. Candidates are all vectors with the query's dimensionality, excluding its own id.
    A query gets fewer than ``k`` rows only if there are fewer than ``k`` candidates.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Duplicate ids keep the smallest vector. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    return _rank_top_k(search_shards(queries, vectors, k, config), k)


def search_shards(
    queries: DataFrame, vectors: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    """Return the top ``k`` matches and number of vectors ``scored`` per query and probed shard."""
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    sharded_df = _assign_shards(_filter_valid_vectors(vectors), k, config)
    bounds = (
        sharded_df.groupBy(_SHARD_KEY)
        .agg(F.min("trunk"), F.max("trunk"))
        .orderBy(_SHARD_KEY)
        .toArrow()
    )
    dims, _, min_hashes, max_hashes = (column.to_numpy() for column in bounds.columns)
    bounds_by_dim = {
        dim: ShardBounds(min_hashes[dims == dim], max_hashes[dims == dim])
        for dim in set(dims)
    }

    @F.arrow_udf("array<bigint>")
    def route_queries(embeddings: pa.Array, lower_bounds: pa.Array) -> pa.Array:
        """Return each query's nearest shards or, given a lower bound, its other likely shards."""

        def iter_shard_ids() -> Iterator[list[int]]:
            query_dims = embeddings.value_lengths().to_pylist()
            margins = config.trunk_margins(embeddings)
            for dim, query_margins, lower_bound in zip(
                query_dims, margins, lower_bounds.to_pylist()
            ):
                shard_ids = bounds_by_dim[dim].nearest(query_margins)
                if lower_bound is not None:
                    shard_ids = np.setdiff1d(
                        bounds_by_dim[dim].likely(
                            query_margins, lower_bound, config.risk
                        ),
                        shard_ids,
                    )
                yield shard_ids.tolist()

        return pa.array(iter_shard_ids(), pa.list_(pa.int64()))

    def search(query_df: DataFrame) -> DataFrame:
        routed_df = checkpoint(
            query_df.withColumn("shard", route_queries("embedding", "floor"))
        )
        return _search_cogrouped(
            routed_df.withColumn("shard", F.explode("shard")), sharded_df, k, config
        )

    valid_queries = _filter_valid_vectors(queries).where(
        F.col("length").isin(list(map(int, bounds_by_dim)))
    )
    first_pass = checkpoint(
        search(valid_queries.withColumn("floor", F.lit(None).cast("double")))
    )
    kth_scores = (
        _rank_top_k(first_pass, k).where(F.col("rank") == k).select("query_id", "score")
    )
    bounded_queries = valid_queries.join(
        kth_scores.toDF("vec_id", "floor"), "vec_id", "left"
    ).fillna(-1.0, "floor")
    return first_pass.union(search(bounded_queries))


def _assign_shards(vectors: DataFrame, k: int, config: SearchConfig) -> DataFrame:
    """Add the ``trunk`` hash and ``shard`` columns.

    Keeps only the first ``k + 1`` of any identical vectors, since the rest can never be returned.
    """

    @F.arrow_udf("bigint")
    def compute_trunk_hash(embeddings: pa.Array) -> pa.Array:
        return pa.array(_strings(config.trunk_margins(embeddings)))

    candidates = top_n_per_group(vectors, ["embedding"], ["vec_id"], k + 1)
    hashed_df = candidates.withColumn("trunk", compute_trunk_hash("embedding"))
    shard = F.floor((F.col("shard") - 1) / config.shard_rows)
    numbered_df = add_row_numbers(hashed_df, ["length"], ["trunk", "vec_id"], "shard")
    return checkpoint(numbered_df.withColumn("shard", shard))


def _search_cogrouped(
    queries: DataFrame, vectors: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    block_counts = queries.groupBy(_SHARD_KEY).agg(
        F.ceil(F.count("*") / config.block_rows).alias("blocks")
    )
    block_counts, group_cols = checkpoint(block_counts), [*_SHARD_KEY, "block"]

    def group_by_block(df: DataFrame, block: Column):
        salted_df = lookup_join(df, block_counts, _SHARD_KEY).withColumn("block", block)
        # Both sides derive from ``block_counts``, so re-alias the columns to avoid ambiguity.
        aliased_df = salted_df.toDF(*salted_df.columns)
        return aliased_df.repartition(
            get_parallelism(df.sparkSession), *group_cols
        ).groupBy(group_cols)

    return (
        group_by_block(queries, F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .cogroup(
            group_by_block(
                vectors, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
            )
        )
        .applyInArrow(
            lambda query_block, shard: _search_shard(query_block, shard, k, config),
            "query_id bigint, scored bigint, vec_id array<bigint>, score array<double>",
        )
    )


def _rank_top_k(shard_results: DataFrame, k: int) -> DataFrame:
    candidates = shard_results.select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    dim = F.size("embedding").alias("length")
    vectors = df.select(F.col("vec_id").cast("bigint"), "embedding", dim)
    return deduplicate_by_key(vectors, "vec_id", "embedding").where(
        F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, config: SearchConfig
) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return _RESULT_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    query_matrix = _to_scaled_matrix(queries["embedding"])
    forest = PrefixForest(
        _to_scaled_matrix(shard["embedding"]), config.trees, config.seed
    )
    query_ids = queries["vec_id"].to_pylist()
    lower_bounds = queries["floor"].to_pylist()
    results = []
    for query_id, lower_bound, query, hashes in zip(
        query_ids, lower_bounds, query_matrix, forest.hash(query_matrix).T
    ):
        search_args = k, 1 - config.risk, -1.0 if lower_bound is None else lower_bound
        rows, scores = forest.search(query, hashes, ids == query_id, *search_args)
        scored_count = len(rows)
        if scored_count > k:
            top_mask = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[top_mask], scores[top_mask]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        results.append((query_id, scored_count, ids[rows[top_k]], scores[top_k]))
    return pa.table(list(map(list, zip(*results))), schema=_RESULT_SCHEMA)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    The scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _strings(margins: np.ndarray) -> np.ndarray:
    return np.packbits(margins > 0, axis=1).view(">u4")[:, 0].astype(np.int64)


def _comparison_probabilities(
    hashes: np.ndarray, bit_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(X < h) and P(X == h) for each hash h, where ``bit_probs[i]`` is P(X's bit i = 1)."""
    bits = (hashes[:, None] >> np.arange(_HASH_BITS)[::-1] & 1).astype(bool)
    prefix_probs = np.insert(
        np.where(bits, bit_probs, 1 - bit_probs), 0, 1, axis=1
    ).cumprod(axis=1)
    return (prefix_probs[:, :-1] * bits) @ (1 - bit_probs), prefix_probs[:, -1]


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers in each half-open range ``[start, end)``."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - lengths.cumsum(), lengths)
