"""Express 'contains' and 'starts with' matching as equi-joins.

Comparing every key with every text in its group is quadratic in the size of a library. Instead,
each text generates a few candidate substrings, and the caller joins them to the keys on equality.

Each key is indexed by an *anchor*, or minimizer: the k-mer with the smallest hash in the key's first
*span* of characters (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). A text that contains the key has the same anchor in that span, and adjacent
spans usually share an anchor. A text therefore probes only a few anchors regardless of the number
of keys, and the index is an ordinary table that can be partitioned by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.selectors import let
from clipkeep.operators.joins import lookup_join
from clipkeep.session import checkpoint, get_parallelism

# Anchor width by span length. Each key uses the longest span that fits within it.
ANCHOR_WIDTHS = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 8: 5, 12: 7, 16: 8}
# Prefix keys are anchored at the start of the text, using up to this many characters.
START_SPAN = 5
MAX_BROADCAST_ANCHORS = 500_000

_POSITION_MASK = 2**31 - 1


def find_candidate_keys(
    texts: DataFrame, text_col: str, keys: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return rows of ``texts`` with each ``rule`` and substring ``key`` that may be in ``keys``.

    ``keys`` has the ``scope`` columns, a ``rule`` label, a non-empty ``key`` and ``anywhere``,
    which is false for keys that must match as a prefix. Every occurrence of a key in the same
    scope is returned, along with false positives that share only its anchor and length.

    Keys with the same anchor and length collapse into one index row, so many similar keys and
    texts cost no more than distinct ones.
    """
    group_columns = [*scope, "anywhere", "_span"]
    length = F.length("key")
    max_span = F.when(F.col("anywhere"), length).otherwise(
        F.least(length, F.lit(START_SPAN))
    )
    span = F.greatest(
        *(F.when(max_span >= span_size, span_size) for span_size in ANCHOR_WIDTHS)
    )
    index = checkpoint(
        _explode_anchors(keys.withColumn("_span", span), "key", F.lit(1), group_columns)
        .select(
            *group_columns,
            "_anchor",
            "rule",
            F.col("_place").alias("_offset"),
            length.alias("_length"),
        )
        .distinct()
    )
    key_groups = index.groupBy(*group_columns).agg(F.min("_length").alias("_shortest"))
    if scope:
        probes = lookup_join(texts, key_groups, scope)
    else:
        # Without a scope there are at most two key groups per span, so they fit in a scalar subquery.
        group_array = key_groups.agg(
            F.collect_list(F.struct(*key_groups.columns))
        ).scalar()
        probes = texts.withColumn("_kinds", group_array).select("*", F.inline("_kinds"))

    start_count = F.length(text_col) - F.col("_shortest") + 1
    last_start = F.when(F.col("anywhere"), start_count).otherwise(1)
    # Repartition: a scope's texts are co-located, and anchoring costs far more than their size suggests.
    repartitioned = probes.where(start_count >= 1).repartition(
        get_parallelism(texts.sparkSession), *texts.columns
    )
    anchors = _prefilter_anchors(
        _explode_anchors(repartitioned, text_col, last_start, group_columns), index
    )
    start = F.col("_place") - F.col("_offset") + 1
    return (
        lookup_join(
            anchors.select(*texts.columns, "_anchor", "_place"),
            index.drop(*group_columns),
            ["_anchor"],
        )
        .where(start.between(1, F.length(text_col) - F.col("_length") + 1))
        .select(
            *texts.columns, "rule", F.substr(text_col, start, "_length").alias("key")
        )
    )


def _explode_anchors(
    df: DataFrame, text_col: str, last_start: Column, group_columns: Sequence[str]
) -> DataFrame:
    """Return one row per distinct anchor of the spans that start at or before ``last_start``.

    Adds ``_place``, its position, and ``_anchor``, a hash of its characters and ``group_columns``.
    """
    span, width = F.col("_span"), F.col("_width")
    starts = F.sequence(F.lit(1), last_start)

    def pack_hash(position: Column) -> Column:
        """Pack the substring's hash and position into one value that sorts in that order."""
        return (
            F.xxhash64(F.substr(text_col, position, width))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(position)
        )

    def minimizer_positions(hashes: Column) -> Column:
        minimizers = F.transform(
            starts, lambda start: F.array_min(F.slice(hashes, start, span - width + 1))
        )
        return F.transform(
            F.array_distinct(minimizers),
            lambda packed: packed.bitwiseAND(_POSITION_MASK),
        )

    hashes = F.transform(F.sequence(F.lit(1), last_start + span - width), pack_hash)
    positions = F.when(span == width, starts).otherwise(
        let(hashes, minimizer_positions).cast("array<int>")
    )
    widths = (
        F.when(span == span_size, anchor_width)
        for span_size, anchor_width in ANCHOR_WIDTHS.items()
    )
    return (
        df.withColumn("_width", F.coalesce(*widths))
        .withColumn("_place", F.explode(positions))
        .withColumn(
            "_anchor", F.xxhash64(*group_columns, F.substr(text_col, "_place", width))
        )
    )


def _prefilter_anchors(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Drop unindexed anchors before the shuffle, for spans whose anchors fit the broadcast limit.

    Short spans take priority: they produce a probe at nearly every position, and few keys use them.
    """
    broadcast_spans = []
    remaining_budget = MAX_BROADCAST_ANCHORS
    for span, count in sorted(index.groupBy("_span").count().collect()):
        if count <= remaining_budget:
            broadcast_spans.append(span)
            remaining_budget -= count
    is_broadcast = F.col("_span").isin(broadcast_spans)
    known_anchors = (
        index.where(is_broadcast)
        .select("_anchor", F.lit(True).alias("_is_known"))
        .distinct()
    )
    flagged = probes.join(F.broadcast(known_anchors), "_anchor", "left")
    return flagged.where(~is_broadcast | F.col("_is_known"))
