"""Mix corpus sources according to target weights and partition the result into shuffled shards.

Each source's documents are put in a seeded random order, repeated as needed to reach the source's
target, and split into blocks with a fixed word count. A binary tree over the shards divides the
exact per-source block counts using multivariate hypergeometric sampling. Each shard therefore has
the same source distribution as under a global shuffle of all blocks, and can compute its blocks
independently of other shards. The mix consists of the words in the sampled blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipkeep.functions.units import total
from clipkeep.llm.expressions import nested_literal
from clipkeep.llm.frames import broadcast_if_small, deduplicate_by_key
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import add_row_numbers
from clipkeep.session import checkpoint, register_pickle_by_value, get_parallelism

register_pickle_by_value(__name__)

# Maximum number of hypergeometric categories (colours), normally one per source. Additional sources
# share colours; each still gets its exact quota as a subset of the colour's permuted blocks.
COLOURS = 4_096

_WORD = r"[^\x20\x09-\x0D]++"
_SPACE = r"[\x20\x09-\x0D]*+"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    ``weights`` maps sources to weights; unlisted sources default to 0. A sequence of weights is
    instead cycled over the sources in code point order, nulls last. The mix targets ``share`` times
    the corpus word count and includes each document at most ``max_repeats`` times.
    """

    weights: Weights
    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 2_048
    blocks_per_shard: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.seed) < 0:
            raise ValueError(
                "give at least one weight, and no negative weight, share or seed"
            )
        if min(self.max_repeats, self.block_words, self.blocks_per_shard) < 1:
            raise ValueError(
                "max_repeats, block_words and blocks_per_shard must be positive"
            )

    def weight(self, source: Column, source_index: Column) -> Column:
        """Return the weight of ``source``, given its zero-based index in source order."""
        if not isinstance(self.weights, Mapping):
            weight_index = (source_index % len(self.weights)).cast("int")
            return nested_literal(list(self.weights), "array<double>")[weight_index]
        weights_by_name = {
            name: weight for name, weight in self.weights.items() if name is not None
        }
        source_weight = F.zeroifnull(
            nested_literal(weights_by_name, "map<string, double>")[source]
        )
        return F.when(source.isNull(), float(self.weights.get(None, 0))).otherwise(
            source_weight
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each document's shard assignments without shuffling its text.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
    words ``taken`` across all copies, and ``shards``, with one entry per copy. Each source's last
    copy is truncated to meet the target within half a word, regardless of text length. The result
    depends only on the input rows and the config.

    A null source is treated like any other. Null and blank texts have size 0 and are never sampled.
    Rows with a null id are dropped, and duplicate ids keep the smallest text. Other columns are
    ignored, and empty input gives empty output.
    """
    return _build_plan(deduplicate_by_key(docs, "doc_id", "text", "source"), config)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per copy selected by ``plan_mix``, shuffling each shard within one partition.

    Adds ``copy`` (zero-based), ``shard``, ``position`` in the shard (one-based) and ``cut_after``,
    the number of words kept if the text was truncated. Columns with these names are overwritten.
    """
    deduped_docs = deduplicate_by_key(docs, "doc_id", "text", "source")
    remaining = F.col("taken") - F.col("copy") * F.col("size")
    cut_after = F.col("cut_after")
    assignments = (
        _build_plan(deduped_docs, config)
        .select("*", F.posexplode("shards").alias("copy", "shard"))
        .select(
            "doc_id",
            "copy",
            "shard",
            F.when(remaining < F.col("size"), remaining).alias("cut_after"),
        )
    )
    base_df = deduped_docs.drop("copy", "shard", "cut_after", "position")
    prefix_pattern = F.format_string(f"^(?:{_SPACE}{_WORD}){{%d}}+", cut_after)
    text = F.when(cut_after.isNull(), F.col("text")).otherwise(
        F.regexp_substr("text", prefix_pattern)
    )
    sort_keys = F.xxhash64("doc_id", "copy", F.lit(config.seed)), "doc_id", "copy"
    position = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys))
    copies = base_df.join(broadcast_if_small(assignments), "doc_id")
    return copies.withColumn("text", text).withColumn("position", position)


def with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    Words are allocated in proportion to weight, and any shortfall is redistributed to the other
    sources the same way. Assumes few distinct weights, as they are collected to the driver.
    """
    capacity = F.col("source_size") * max_repeats
    allocation = F.lit(0.0)
    prev_weight = math.inf
    while True:
        is_capped = capacity < allocation
        aggs = (
            F.count_if(~is_capped),
            F.sum("source_size"),
            total(F.when(is_capped, capacity)),
        )
        weight_groups = sources.groupBy("weight").agg(*aggs).collect()
        remaining_weight = sum(
            Fraction(weight) * uncapped_count
            for weight, uncapped_count, _, _ in weight_groups
        )
        if not 0 < remaining_weight < prev_weight:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), allocation)
            )
        remaining_words = sum(
            Fraction(share) * words - capped_words
            for _, _, words, capped_words in weight_groups
        )
        allocation = float(remaining_words) * F.col("weight") / float(remaining_weight)
        prev_weight = remaining_weight


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], shard_count: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each ``colour``, given the block count per colour.

    Shards differ in size by at most one block.
    """

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.array(quotas, np.int64)
        strides, shifts = _permutation_params(quotas, seed)
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_slots(totals, shard, shard_count, seed)
                colours = np.repeat(np.arange(len(totals)), counts)
                slots = (
                    np.arange(len(colours))
                    + (offsets - (counts.cumsum() - counts))[colours]
                )
                # Use Python integers, since the product may overflow 64 bits.
                permuted = slots.astype(object) * strides[colours] + shifts[colours]
                block_ids = (permuted % totals[colours]).astype(np.int64)
                columns = [colours, block_ids, np.full(len(colours), shard)]
                yield pa.record_batch(columns, names=["colour", "block", "shard"])

    shards = spark.range(
        shard_count, numPartitions=max(1, min(shard_count, get_parallelism(spark)))
    )
    # Force a sort-merge join: Spark estimates the size from the shard list and would broadcast it.
    return shards.mapInArrow(
        generate_blocks, "colour bigint, block bigint, shard bigint"
    ).hint("merge")


def compute_shard_slots(
    quotas: np.ndarray, shard: int, shard_count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the tree from the root to a shard and return its slot offset and count per colour.

    Sampling is seeded per node, so all shards below a node compute the same split.
    """
    total_blocks = int(quotas.sum())
    low = 0
    high = shard_count
    offsets = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_size = (
            total_blocks * middle // shard_count - total_blocks * low // shard_count
        )
        left_counts = _sample_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, left_size
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count per colour.

    NumPy's own sampler is limited to a billion items. Bernoulli sampling gives a uniform subset of
    roughly the right size, which stays uniform when random items are added or removed to match it.
    """
    sampled = rng.binomial(counts, size / max(counts.sum(), 1))
    deficit = size - int(sampled.sum())
    pool = counts - sampled if deficit > 0 else sampled
    indices = rng.choice(int(pool.sum()), abs(deficit), replace=False)
    adjustment = np.bincount(
        pool.cumsum().searchsorted(indices, side="right"), minlength=len(counts)
    )
    return sampled + np.sign(deficit) * adjustment


def _permutation_params(
    quotas: Sequence[int], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stride and shift of each colour's affine permutation from slots to blocks."""
    starts, shifts = np.random.default_rng(seed).integers(1, 2**62, (2, len(quotas)))
    strides = [
        next(stride for stride in count(start) if math.gcd(stride, max(quota, 1)) == 1)
        for start, quota in zip(starts.tolist(), quotas)
    ]
    return np.array(strides, np.int64), shifts


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.zeroifnull(F.regexp_count("text", F.lit(_WORD))).cast("bigint")
    doc_sizes = checkpoint(
        docs.select("doc_id", F.col("source").cast("string"), size.alias("size"))
    )
    # Encode the source as JSON to get a null-safe join key.
    join_key = F.to_json(F.array("source"))
    sources = checkpoint(
        _compute_source_quotas(doc_sizes, config)
        .withColumn("name", join_key)
        .drop("source")
    )
    quotas = [
        blocks
        for _, blocks in sorted(sources.groupBy("colour").sum("blocks").collect())
    ]
    shard_count = -(-sum(quotas) // config.blocks_per_shard)

    enriched_df = lookup_join(
        doc_sizes.withColumn("name", join_key), broadcast_if_small(sources), ["name"]
    )
    # Each copy is assigned to the shard of the block that contains its first word.
    copies = F.collect_list(F.when(F.col("is_first"), F.struct("copy", "shard")))
    assignments = (
        _compute_block_overlaps(
            _with_cumulative_words(enriched_df.where(F.col("size") > 0), config.seed),
            config,
        )
        .join(
            assign_blocks_to_shards(
                docs.sparkSession, quotas, shard_count, config.seed
            ),
            ["colour", "block"],
        )
        .groupBy("doc_id")
        .agg(
            F.sum("words").alias("taken"), F.sort_array(copies)["shard"].alias("shards")
        )
    )
    return enriched_df.join(assignments, "doc_id", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        F.coalesce("shards", F.array()).alias("shards"),
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, word ``quota``, block count and offset within its colour."""
    source_totals = doc_sizes.groupBy(F.lit(True).alias("corpus"), "source").agg(
        F.sum("size").alias("source_size"),
        F.floor(F.sqrt(F.count("*"))).alias("stretches"),
    )
    numbered_df = add_row_numbers(
        source_totals, ["corpus"], [F.isnull("source"), "source"], "source_no"
    )
    source_index = F.col("source_no") - 1
    source_cols = {
        "weight": config.weight(F.col("source"), source_index),
        "colour": source_index % COLOURS,
    }
    cumulative_blocks = F.sum("blocks").over(
        Window.partitionBy("colour").orderBy("source_no")
    )
    return (
        with_targets(
            checkpoint(numbered_df.withColumns(source_cols)),
            config.share,
            config.max_repeats,
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "blocks",
            _int_div(F.col("quota") + config.block_words - 1, config.block_words),
        )
        .withColumn("first_block", cumulative_blocks - F.col("blocks"))
    )


def _compute_block_overlaps(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Count the ``words`` that each document ``copy`` has in each ``block`` of its ``colour``."""
    block_size = config.block_words
    block = F.col("block")
    end = F.col("copy") * F.col("source_size") + F.col("end")
    start = end - F.col("size")
    overlap = F.least(end, (block + 1) * block_size, "quota") - F.greatest(
        start, block * block_size
    )
    last_copy = _int_div(F.greatest(F.col("quota") - 1, F.lit(0)), F.col("source_size"))
    return (
        docs.withColumn("copy", F.explode(F.sequence(F.lit(0), last_copy)))
        .withColumn(
            "block",
            F.explode(
                F.sequence(_int_div(start, block_size), _int_div(end - 1, block_size))
            ),
        )
        .withColumns({"words": overlap, "is_first": start >= block * block_size})
        .where(F.col("words") > 0)
        .withColumn("block", F.col("first_block") + block)
        .select("doc_id", "copy", "colour", "block", "words", "is_first")
    )


def _int_div(number: Column, divisor: Column | int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def _with_cumulative_words(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``end``, the inclusive running word count per source, in seeded random order.

    A source with n documents is summed in sqrt(n) hash buckets (``stretch``), which limits each
    window partition to roughly sqrt(n) rows.
    """
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    bucketed_df = docs.withColumn("stretch", F.pmod(doc_hash, F.col("stretches")))
    bucket_cols = ["source_no", "stretch"]
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("stretch")
    )
    bucket_offsets = (
        bucketed_df.groupBy(bucket_cols)
        .agg(F.sum("size").alias("words"))
        .select(*bucket_cols, (cumulative_words - F.col("words")).alias("start"))
    )
    end_in_bucket = F.sum("size").over(
        Window.partitionBy(bucket_cols).orderBy(doc_hash, "doc_id")
    )
    return bucketed_df.join(bucket_offsets, bucket_cols).withColumn(
        "end", F.col("start") + end_in_bucket
    )
