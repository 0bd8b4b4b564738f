"""Detect benchmark contamination in documents, using only DataFrame functions.

A window is a sequence of consecutive word shingles in a document, with the length of some benchmark
item. Windows and items get a weighted SimHash fingerprint, and multi-index hashing over its bit
blocks finds all pairs within a Hamming radius (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Each pair is then verified by exact weighted shingle similarity.

Windows start at every word. To limit the cost, a window is fingerprinted only if enough of its
shingles occur in the benchmark, and an item is indexed only if enough of its shingles occur in
those windows. Pruned windows and items could not pass verification.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm import frames
from clipkeep.llm.expressions import bit_ranges, nested_literal, to_signed_int64
from clipkeep.llm.frames import broadcast_if_small, semi_join_ids, anti_join_ids
from clipkeep.operators.bloom import keep_possible
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import first_row_per_group
from clipkeep.session import checkpoint

_WORD = r"[\p{L}\p{M}\p{N}]+"
_EPSILON = 1e-9


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a document window to a benchmark item.

    Shingles are weighted by TF-IDF over the items, which down-weights templates shared by many
    items. Similarity is the shared weight divided by the larger total weight. An exact copy has
    distance 0 and similarity 1. The default radius gives over 99.9% recall at similarity 0.9, and
    over 97% at 0.8.

    Items shorter than ``min_item_words`` are skipped because they also occur in unrelated text.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    blocks: int = 5
    min_item_words: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.min_item_words) < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "numbers of words must be positive and min_similarity in (0, 1]"
            )
        if self.radius < 0 or not 1 <= self.blocks <= 64:
            raise ValueError("radius must not be negative, and blocks be from 1 to 64")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the most similar window for each matching ``doc_id`` and ``item_id`` pair.

    Each row has the window's 0-based ``start_word``, ``distance`` and ``similarity``; ties go to
    the earliest window. Matching ignores case, punctuation and whitespace. An item shorter than a
    shingle must match exactly, and a document shorter than an item is treated as a single window.
    Null texts, texts without words and items reported by :func:`find_short_items` never match.
    Long texts are never truncated. Rows with a duplicate or null id are searched separately and
    reported together. Other columns are ignored, and the result is empty if either input is.
    """
    items = checkpoint(
        benchmark.select("item_id", _tokenize(F.col("text")).alias("words"))
        .where(F.size("words") >= rules.min_item_words)
        .withColumn("width", F.least(F.size("words"), F.lit(rules.shingle_words)))
    )
    widths = [row.width for row in items.select("width").distinct().collect()]
    texts = docs.select("doc_id", "text")
    matches = (
        _find_matching_windows(
            texts, items.where(F.col("width") == width), width, rules
        )
        for width in widths or [rules.shingle_words]
    )
    order = [-F.col("similarity"), "start_word", "distance"]
    return first_row_per_group(
        reduce(DataFrame.union, matches), ["doc_id", "item_id"], order
    )


def find_short_items(
    benchmark: DataFrame, rules: ContaminationConfig = ContaminationConfig()
) -> DataFrame:
    """Return the ``item_id`` and ``word_count`` of items that are too short to search for."""
    word_count = F.size(_tokenize(F.nvl("text", F.lit("")))).alias("word_count")
    item_lengths = benchmark.select("item_id", word_count)
    return item_lengths.where(F.col("word_count") < rules.min_item_words)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows whose id is flagged by ``find_contamination``, preserving all columns."""
    return anti_join_ids(
        docs, find_contamination(docs, benchmark, rules).select("doc_id")
    )


def within_radius(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Return ``passage``, ``item`` and ``distance`` for equal-size pairs within a Hamming ``radius``.

    Both inputs have ``passage``, ``size`` and ``fingerprint`` columns. A matching pair differs by
    at most ``radius // blocks`` bits in some block, so items are indexed under every block value
    within that distance.
    """

    def explode_block_keys(fingerprints: DataFrame, max_flips: int) -> DataFrame:
        probes = [
            {"mask": _bits(block), "flips": _bits(flipped)}
            for block in bit_ranges(blocks)
            for flip_count in range(max_flips + 1)
            for flipped in combinations(block, flip_count)
        ]
        probe = F.inline(
            nested_literal(probes, "array<struct<mask: bigint, flips: bigint>>")
        )
        block_value = (
            F.col("fingerprint").bitwiseXOR(F.col("flips")).bitwiseAND(F.col("mask"))
        )
        return fingerprints.select("*", probe).select(
            F.xxhash64("size", "mask", block_value).alias("key"),
            "passage",
            "fingerprint",
        )

    index = explode_block_keys(items, radius // blocks).toDF(
        "key", "item", "item_fingerprint"
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    pairs = (
        explode_block_keys(windows, 0)
        .join(broadcast_if_small(index), "key")
        .where(distance <= radius)
    )
    return pairs.select("passage", "item", distance.alias("distance")).distinct()


def _find_matching_windows(
    texts: DataFrame, items: DataFrame, width: int, rules: ContaminationConfig
) -> DataFrame:
    """Return the verified window matches for items whose shingles have ``width`` words."""
    items = _with_content_hash(items.withColumn("size", _shingle_count(width)))
    item_shingles = checkpoint(_shingle_frequencies(items, width))
    item_count = items.select("passage").distinct().count()
    idf_weights = broadcast_if_small(
        item_shingles.groupBy("shingle").agg(
            _idf_weight(item_count, F.count("*")).alias("rarity")
        )
    )

    def build_weighted_sketches(shingles: DataFrame) -> DataFrame:
        weight = F.col("count") * F.coalesce(
            "rarity", _idf_weight(item_count, F.lit(1))
        )
        weighted = lookup_join(shingles, idf_weights, ["shingle"], "left").withColumn(
            "weight", weight
        )
        return _build_sketches(weighted)

    windows = checkpoint(
        _with_content_hash(
            _candidate_windows(texts, item_shingles, width, rules.min_similarity)
        )
    )
    window_sketches = build_weighted_sketches(_shingle_frequencies(windows, width))
    item_sketches = _candidate_item_sketches(
        build_weighted_sketches(item_shingles), window_sketches, rules.min_similarity
    )
    candidate_pairs = within_radius(
        window_sketches, item_sketches, rules.radius, rules.blocks
    )

    # Hint sort-merge joins: Spark estimates these tables' sizes from the far smaller benchmark file.
    sketches_with_ids = item_sketches.join(items.hint("merge"), "passage")
    item_bags = sketches_with_ids.select("passage", "item_id", "bag", "total").hint(
        "merge"
    )
    pairs = lookup_join(
        candidate_pairs,
        item_bags.toDF("item", "item_id", "item_bag", "item_total"),
        ["item"],
    )
    intersection = F.map_zip_with(
        "bag",
        "item_bag",
        lambda _, left, right: F.least(F.zeroifnull(left), F.zeroifnull(right)),
    )
    shared_weight = F.aggregate(
        F.map_values(intersection), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    verified = (
        pairs.join(window_sketches, "passage")
        .withColumn("similarity", shared_weight / F.greatest("total", "item_total"))
        .where(F.col("similarity") >= rules.min_similarity - _EPSILON)
    )
    return lookup_join(windows, verified, ["passage"]).select(
        "doc_id", "item_id", "start_word", "distance", "similarity"
    )


def _candidate_item_sketches(
    items: DataFrame, windows: DataFrame, min_overlap: float
) -> DataFrame:
    """Keep item sketches with at least ``min_overlap`` of their weight in the windows' shingles."""
    window_shingles = windows.select(
        F.explode(F.map_keys("bag")).alias("shingle")
    ).distinct()
    item_shingles = items.select(
        "passage", "total", F.explode("bag").alias("shingle", "weight")
    )
    candidates = (
        lookup_join(item_shingles, window_shingles, ["shingle"], "left_semi")
        .groupBy("passage", "total")
        .agg(F.sum("weight").alias("seen"))
        .where(F.col("seen") / F.col("total") >= min_overlap - _EPSILON)
    )
    return semi_join_ids(items, candidates.select("passage"))


def _candidate_windows(
    texts: DataFrame, item_shingles: DataFrame, width: int, min_overlap: float
) -> DataFrame:
    """Return windows where at least ``min_overlap`` of the shingles occur in items of that size.

    Unseen shingles get the highest weight, so the overlap is an upper bound on the similarity.
    """
    words = _tokenize(F.col("text")).alias("words")
    row_hash = F.xxhash64("doc_id", "text").alias("row")
    shingles = _with_shingles(texts.select("doc_id", row_hash, words), width).select(
        "doc_id",
        "row",
        "place",
        "shingle",
        _shingle_count(width).alias("shingle_count"),
    )
    match_positions = (
        _join_item_shingles(
            shingles, item_shingles.select("shingle", "size").distinct()
        )
        .groupBy("doc_id", "row", "size", "shingle_count")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    window_length = F.least("size", "shingle_count")
    min_matches = F.greatest(
        F.ceil(window_length * min_overlap - _EPSILON).cast("int"), F.lit(1)
    )

    def get_window_starts(first_match: Column, index: Column) -> Column:
        """Return the starts of windows with enough matches, the first being at ``first_match``."""
        last_match = F.get("places", index + min_matches - 1)
        earliest = F.greatest(
            last_match - window_length + 1, F.get("places", index - 1) + 1, F.lit(0)
        )
        latest = F.least(first_match, F.col("shingle_count") - window_length)
        is_valid = last_match.isNotNull() & (earliest <= latest)
        return F.when(is_valid, F.sequence(earliest, latest)).otherwise(F.array())

    starts = F.flatten(F.transform("places", get_window_starts)).alias("starts")
    with_starts = match_positions.select("doc_id", "row", "size", starts)
    candidates = checkpoint(with_starts.where(F.size("starts") > 0))
    return (
        semi_join_ids(texts.select(row_hash, "text"), candidates.select("row"))
        .select("row", words)
        .join(candidates, "row")
        .select("doc_id", "size", "words", F.explode("starts").alias("start_word"))
        .withColumn(
            "words",
            F.slice("words", F.col("start_word") + 1, F.col("size") + width - 1),
        )
    )


def _join_item_shingles(shingles: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """Join corpus shingles to item shingles, using a Bloom filter if too large to broadcast."""
    lookup = checkpoint(item_shingles)
    if lookup.count() <= frames.MAX_BROADCAST_ROWS:
        return shingles.join(F.broadcast(lookup), "shingle")
    prefiltered = keep_possible(shingles, lookup.select("shingle"))
    return lookup_join(prefiltered, lookup.hint("merge"), ["shingle"])


def _build_sketches(shingles: DataFrame) -> DataFrame:
    """Build each passage's ``bag`` of shingle weights, their ``total`` and its SimHash fingerprint."""
    bag = F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("bag")
    bit_weights = (
        F.expr(f"sum(weight * getbit(shingle, {bit})) AS bit{bit}") for bit in range(64)
    )
    aggregated = shingles.groupBy("passage", "size").agg(
        bag, F.sum("weight").alias("total"), *bit_weights
    )
    fingerprint_sql = " | ".join(
        f"if(2 * bit{bit} > total, shiftleft(1L, {bit}), 0L)" for bit in range(64)
    )
    fingerprint = F.expr(fingerprint_sql).alias("fingerprint")
    return checkpoint(aggregated.select("passage", "size", "bag", "total", fingerprint))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _with_content_hash(passages: DataFrame) -> DataFrame:
    """Key items and windows by content hash, so that duplicates are fingerprinted only once."""
    return passages.withColumn("passage", F.xxhash64("size", "words"))


def _shingle_count(width: int) -> Column:
    return F.greatest(F.size("words") - width + 1, F.lit(1))


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    with_positions = df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), _shingle_count(width) - 1))
    )
    return with_positions.withColumn(
        "shingle", F.xxhash64(F.slice("words", F.col("place") + 1, width))
    )


def _shingle_frequencies(passages: DataFrame, width: int) -> DataFrame:
    """Count the occurrences of each shingle in each distinct passage."""
    distinct = (
        passages.select("passage", "size", "words").repartition("passage").distinct()
    )
    return _with_shingles(distinct, width).groupBy("passage", "size", "shingle").count()


def _idf_weight(item_count: int, items_with_shingle: Column) -> Column:
    """Return the IDF weight, scaled to an integer so that sums are order-independent."""
    return F.round(1000 * F.log1p(item_count / items_with_shingle)).cast("bigint")


def _bits(positions: tuple[int, ...] | range) -> int:
    return to_signed_int64(sum(1 << position for position in positions))
