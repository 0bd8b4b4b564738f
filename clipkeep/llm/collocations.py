"""Exact frequent phrase mining, and collocation ranking by association strength.

Candidate phrases are mined from a sample at a lowered support threshold. One pass over the corpus
then counts them along with their negative border: the non-candidates whose subphrases are all
candidates. If no border phrase is frequent, no phrase beyond the border can be. Frequent border
phrases become candidates, and another pass counts only those and their new border (Toivonen,
"Sampling Large Databases for Association Rules", 1996). The sample affects only how much is
counted, never which phrases are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.frames import scratch_folder, materialize
from clipkeep.llm.phrase_counts import BIT_SHIFTS, CandidateFilter, TokenizedBatch
from clipkeep.llm.tallies import BatchCounter, totals
from clipkeep.llm.tasks import ensure_batch_limit
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import add_row_numbers
from clipkeep.session import checkpoint, register_pickle_by_value, get_parallelism

register_pickle_by_value(__name__)

UNKNOWN_LANGUAGE = "und"
# Every task loads the candidate filter, so it is capped at 128 MB. Beyond about 50 million
# candidates it prunes less and less, but the counts stay exact.
MAX_FILTER_WORDS = 2**24

_MIN_FILTER_WORDS = 2**16
# Each task aggregates roughly the counts produced by this many bytes of text.
_BYTES_PER_RANGE = 2**22
_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class MiningConfig:
    """Support threshold and sampling settings for frequent phrase mining.

    ``sample_share`` is the fraction of documents sampled. A phrase becomes a candidate if its
    sample count reaches ``slack`` times the expected sample count of a phrase at ``min_count``.
    """

    min_count: int = 100
    max_words: int = 5
    sample_share: float = 0.1
    slack: float = 0.4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or not 0 <= self.sample_share <= 1:
            raise ValueError(
                "min_count must be positive, max_words above 1, sample_share a share"
            )


def frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return each frequent ``phrase`` with its ``lang``, length in ``words`` and exact ``count``.

    Phrases are counted per language, including overlapping occurrences (see ``phrase_counts``).
    Single words are included, and the empty phrase carries the total word count. ``pass_no`` is the
    1-based corpus pass that counted the phrase.

    A null language becomes 'und'. Null and empty texts have no words, and long texts are never
    truncated. Every row is counted, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives an empty result.
    """
    ensure_batch_limit(docs.sparkSession)
    sample_key = F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), F.lit(2**30)) / 2**30
    with scratch_folder(docs.sparkSession) as folder:
        new_candidates = materialize(
            _generate_candidates(
                _prepare_texts(docs.where(sample_key < config.sample_share)), config
            ),
            folder,
        )
        filter_words = max(1 << new_candidates.count().bit_length(), _MIN_FILTER_WORDS)
        candidate_filter, previous_filter, frequent = (
            CandidateFilter(min(filter_words, MAX_FILTER_WORDS), ()),
            None,
            None,
        )
        texts = _prepare_texts(docs)
        # Terminates because each frequent border phrase is longer than the one that led to it.
        while frequent is None or not new_candidates.isEmpty():
            candidate_filter = _add_filter_layer(
                candidate_filter, new_candidates, folder
            )
            if previous_filter:
                texts = materialize(
                    _filter_by_new_candidates(
                        texts, config, candidate_filter, previous_filter
                    ),
                    folder,
                )
            counts = materialize(
                _count(texts, config, candidate_filter, previous_filter), folder
            )
            phrase = F.col("phrase")
            pass_phrases = counts.where(phrase.isNotNull()).select(
                "lang",
                phrase,
                F.regexp_count(phrase, F.lit("[^ ]+")).alias("words"),
                "count",
                F.lit(len(candidate_filter.layers)).alias("pass_no"),
            )
            frequent = (
                pass_phrases if frequent is None else frequent.union(pass_phrases)
            )
            new_candidates, previous_filter = (
                counts.where(phrase.isNull()),
                candidate_filter,
            )
        return checkpoint(frequent.hint("rebalance"))


def collocations(
    docs: DataFrame,
    config: MiningConfig = MiningConfig(),
    subsumption_percent: int = 100,
) -> DataFrame:
    """Return the frequent phrases of two or more words, with a 1-based ``rank`` per ``lang``.

    Splitting a phrase with ``count`` a into parts with ``left_count`` l and ``right_count`` r, in a
    language with ``word_count`` n, scores exactly floor(1000 a n / (l r)). The split with the
    lowest ``score`` is used, with ties going to the first. A phrase is dropped if a longer frequent
    phrase containing it has at least ``subsumption_percent`` percent of its count. Ranking is by
    score descending, count descending, then phrase byte order. Input rows are handled as in
    ``frequent_phrases``.
    """
    frequent = frequent_phrases(docs, config).drop("pass_no")
    multiword = frequent.where(F.col("words") >= 2)

    # No phrase is more frequent than its subphrases, so checking one-word extensions is enough.
    subphrases = F.explode(
        F.array(_slice_words(F.col("words") - 1), _slice_words(1 - F.col("words")))
    )
    superphrase_counts = (
        multiword.select("lang", subphrases.alias("phrase"), "count")
        .groupBy(_PHRASE_KEY)
        .agg(F.max("count").alias("held"))
    )
    not_subsumed = (
        _to_decimal(F.zeroifnull("held")) * 100
        < _to_decimal(F.col("count")) * subsumption_percent
    )
    splits = (
        multiword.join(superphrase_counts, _PHRASE_KEY, "left")
        .where(not_subsumed | F.isnull("held"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    )
    sides = {
        "left_count": _slice_words(F.col("cut")),
        "right_count": _slice_words(F.col("cut") - F.col("words")),
    }
    for name, side in sides.items():
        counts = frequent.select(*_PHRASE_KEY, "count").toDF("lang", "side", name)
        splits = lookup_join(splits.withColumn("side", side), counts, ["lang", "side"])
    word_counts = frequent.where(F.col("words") == 0).select(
        "lang", F.col("count").alias("word_count")
    )

    numerator = _to_decimal(F.col("count")) * _to_decimal(F.col("word_count")) * 1000
    denominator = _to_decimal(F.col("left_count")) * _to_decimal(F.col("right_count"))
    weakest_split = F.min(
        F.struct(
            F.call_function("div", numerator, denominator).alias("score"), "cut", *sides
        )
    )
    scored = checkpoint(
        lookup_join(splits, word_counts, ["lang"])
        .groupBy(*_PHRASE_KEY, "count", "word_count")
        .agg(weakest_split.alias("weakest"))
        .select(*_PHRASE_KEY, "count", "word_count", "weakest.*")
    )
    return add_row_numbers(
        scored, ["lang"], [-F.col("score"), -F.col("count"), "phrase"], "rank"
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    lang = F.nvl(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    return docs.where(F.col("text") != "").select(lang, F.col("text").cast("binary"))


def _generate_candidates(sample: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the ``hash`` of each phrase that meets the lowered threshold in the sample."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenized in map(TokenizedBatch, batches):
            for level in tokenized.levels(
                config.max_words, lambda hashes: np.ones(len(hashes), bool), None
            ):
                yield level.tallies(level.is_new)

    min_sample_count = config.min_count * config.sample_share * config.slack
    return _totals(sample, count_phrases, min_sample_count).select("hash")


def _add_filter_layer(
    candidate_filter: CandidateFilter, hashes: DataFrame, folder: str
) -> CandidateFilter:
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in BIT_SHIFTS
        )
    )
    word_index = (
        F.col("hash").bitwiseAND(candidate_filter.word_count - 1).alias("place")
    )
    name = f"proposals-{len(candidate_filter.layers)}"
    materialize(
        hashes.groupBy(word_index).agg(F.bit_or(bits).alias("bits")), folder, name
    )
    return replace(
        candidate_filter, layers=(*candidate_filter.layers, f"{folder}/{name}")
    )


def _filter_by_new_candidates(
    texts: DataFrame,
    config: MiningConfig,
    candidate_filter: CandidateFilter,
    previous_filter: CandidateFilter,
) -> DataFrame:
    """Keep only the text segments that contain a newly added candidate.

    Every frequent phrase not yet found contains one, so later passes need no other text.
    """

    def filter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predicates = candidate_filter.open(), previous_filter.open()
        for tokenized in map(TokenizedBatch, batches):
            yield tokenized.pieces_with(tokenized.levels(config.max_words, *predicates))

    return texts.mapInArrow(filter_segments, "lang string, text binary")


def _count(
    texts: DataFrame,
    config: MiningConfig,
    candidate_filter: CandidateFilter,
    previous_filter: CandidateFilter | None,
) -> DataFrame:
    """Count frequent candidates and border phrases, excluding those covered by ``previous_filter``.

    The negative border is by far the larger set, so it is shuffled as hashes with a null
    ``phrase``. A hash collision can only add unnecessary candidates, and candidates are counted by
    their text.
    """

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predicates = candidate_filter.open(), previous_filter and previous_filter.open()
        for tokenized in map(TokenizedBatch, batches):
            for level in tokenized.levels(config.max_words, *predicates):
                yield level.tallies(level.is_new, tokenized.new_names(level))
                yield level.tallies(level.is_border)

    name_parts = F.split(F.col("name").cast("string"), " ", 2)
    return _totals(texts, count_phrases, config.min_count).select(
        "hash",
        F.unhex(name_parts[0]).cast("string").alias("lang"),
        F.array_join(F.slice(name_parts, 2, 1), "").alias("phrase"),
        "count",
    )


def _totals(texts: DataFrame, count: BatchCounter, least: float) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_count = max(
        total_bytes // _BYTES_PER_RANGE, get_parallelism(texts.sparkSession)
    )
    return totals(texts, count, range_count, least)


def _slice_words(count: Column) -> Column:
    """Return the first ``count`` words of the phrase, or the last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18,0)")
