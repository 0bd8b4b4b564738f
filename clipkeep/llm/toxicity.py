"""Score texts for toxicity by matching their clauses against a weighted finite-state grammar.

Training on labelled documents learns additional insult terms, in any language, and the weight of
each grammar pattern.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.learning import fit_logistic, labelled_sample, probability
from clipkeep.llm.tasks import map_texts
from clipkeep.llm.toxicity_grammar import (
    PRIOR_BIAS,
    PRIOR_WEIGHTS,
    COUNT_ONCE_PATTERNS,
    Lexicon,
    match_patterns,
    extract_stems,
    tokens,
)
from clipkeep.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

TOXICITY_THRESHOLD = 0.7

_MIN_TOXIC_DOCUMENTS = 3
_MIN_TOXIC_RATIO = 0.8
# A stem is redundant if a single longer term covers this fraction of its toxic documents.
_STEM_COVERAGE_RATIO = 0.8
_BANDS, _HASHES_PER_BAND = 8, 8


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the log-odds of each pattern. The defaults work for English, untrained."""

    lexicon: Lexicon = Lexicon()
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    bias: float = PRIOR_BIAS

    def patterns(self, text: Column) -> Column:
        """Return a map from each pattern found in the full text to its match count."""
        match = partial(match_patterns, lexicon=self.lexicon)
        return map_texts(match, text, pa.map_(pa.string(), pa.int32()))

    def score(self, patterns: Column) -> Column:
        """Return the probability that a text with these ``patterns`` is toxic."""
        counts = {name: F.zeroifnull(patterns[name]) for name in PRIOR_WEIGHTS}
        counts |= {name: F.sign(counts[name]) for name in COUNT_ONCE_PATTERNS}
        weighted_counts = (
            counts[name] * weight for name, weight in self.weights.items()
        )
        return probability(sum(weighted_counts, F.lit(self.bias)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    lexicon: Lexicon = Lexicon(),
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``label``: 1 is toxic) and at most ``max_rows`` full texts.

    Exact and near duplicates are dropped; otherwise every word of a heavily duplicated toxic text
    would look like an insult. Weights are fitted on a held-out quarter of the sample, using insults
    learnt from the rest. Patterns absent from the sample keep their weight relative to the others.
    If there are no usable labels, the untrained model is returned.
    """
    sample_df = _drop_near_duplicates(labelled_sample(docs, labels, max_rows))
    sample_df = checkpoint(sample_df.withColumn("tunes", F.pmod("draw", F.lit(4)) == 0))
    all_insults, train_insults = _learn_insult_terms(sample_df)
    tuning_model = ToxicityModel(
        replace(lexicon, insult=lexicon.insult | train_insults)
    )
    rows = (
        sample_df.where("tunes")
        .select(tuning_model.patterns(F.col("text")), "label")
        .collect()
    )
    weights, bias = _fit_weights([row[0] for row in rows], [row[1] for row in rows])
    return ToxicityModel(
        replace(lexicon, insult=lexicon.insult | all_insults), weights, bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and the matched ``patterns`` for every row, without a shuffle.

    Duplicate rows and null ids are scored like any other. Null and empty texts match no pattern,
    and long texts are never truncated. Other columns are ignored; empty input gives empty output.
    """
    matched_df = docs.select("doc_id", model.patterns(F.col("text")).alias("patterns"))
    return matched_df.select(
        "doc_id", model.score(F.col("patterns")).alias("score"), "patterns"
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, min_score: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below ``min_score``, preserving all columns."""
    return docs.where(model.score(model.patterns(F.col("text"))) < min_score)


def _compute_minhash_bands(texts: list[str]) -> Iterator[np.ndarray]:
    """Yield the MinHash bands of each text's word set."""
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=(_BANDS, _HASHES_PER_BAND, 1)) | 1
    )
    for text in texts:
        words = map(str.encode, set(text.split()) or {text})
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(
            np.int64
        )
        yield np.array([(band * hashes).min(axis=1) for band in multipliers]).sum(
            axis=1
        )


def _extract_terms(texts: list[str]) -> Iterator[set[str]]:
    """Yield the distinct words and stems of each text."""
    for text in texts:
        words = set(filter(str.isalpha, tokens(text)))
        yield words | extract_stems(words)


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop rows that share a MinHash band with a row of the same label and a lower ``draw``."""
    bands = map_texts(_compute_minhash_bands, F.col("text"), pa.list_(pa.int64()))
    bands_df = sample_df.select(
        "draw", "label", F.posexplode(bands).alias("band", "value")
    )
    min_draw_df = bands_df.groupBy("label", "band", "value").agg(
        F.min("draw").alias("draw")
    )
    unique_df = min_draw_df.groupBy("draw").count().where(F.col("count") == _BANDS)
    return sample_df.join(F.broadcast(unique_df), "draw", "left_semi")


def _learn_insult_terms(sample_df: DataFrame) -> list[frozenset[str]]:
    """Return the words and stems that indicate toxicity, for all rows and for non-tuning rows."""

    def count_docs(condition: Column) -> Column:
        toxic = F.count_if(condition & (F.col("label") == 1))
        return F.struct(toxic.alias("toxic"), F.count_if(condition).alias("total"))

    def is_mostly_toxic(split: str) -> Column:
        cutoff = F.greatest(
            F.col(split)["total"] * _MIN_TOXIC_RATIO, F.lit(_MIN_TOXIC_DOCUMENTS)
        )
        return F.col(split)["toxic"] >= cutoff

    aggs = [
        count_docs(F.lit(True)).alias("whole"),
        count_docs(~F.col("tunes")).alias("rest"),
    ]
    split_sizes = sample_df.agg(*aggs).first()
    terms = map_texts(_extract_terms, F.col("text"), pa.list_(pa.string()))
    terms_df = sample_df.select("label", "tunes", F.explode(terms).alias("term"))
    counts_df = terms_df.groupBy("term").agg(*aggs)
    candidates = counts_df.where(
        is_mostly_toxic("whole") | is_mostly_toxic("rest")
    ).collect()
    return [
        _select_significant_terms(
            {row.term: row[split] for row in candidates}, *split_sizes[split]
        )
        for split in ("whole", "rest")
    ]


def _select_significant_terms(
    term_counts: Mapping[str, tuple[int, int]], num_toxic: int, num_docs: int
) -> frozenset[str]:
    """Select terms with significant (toxic, total) document counts, excluding redundant stems."""

    def log_likelihood_ratio(toxic: int, total: int) -> float:
        """Return the log-likelihood ratio of the term's toxic rate against the sample's."""
        cells = ((toxic, num_toxic), (total - toxic, num_docs - num_toxic))
        return sum(
            n * math.log(n * num_docs / total / class_size)
            for n, class_size in cells
            if n
        )

    # Correct for multiple comparisons: a sample has several rare terms per document, and any of
    # them may look toxic by chance.
    significant = {
        term: toxic
        for term, (toxic, total) in term_counts.items()
        if toxic >= max(total * _MIN_TOXIC_RATIO, _MIN_TOXIC_DOCUMENTS)
        and toxic * num_docs > total * num_toxic
        and log_likelihood_ratio(toxic, total) >= math.log(5 * num_docs)
    }
    max_covered = defaultdict(int)
    for term, toxic in significant.items():
        for stem in extract_stems([term.rstrip("*")]) - {term}:
            max_covered[stem] = max(max_covered[stem], toxic)
    return frozenset(
        t
        for t, toxic in significant.items()
        if max_covered[t] < toxic * _STEM_COVERAGE_RATIO
    )


def _fit_weights(
    matches: list[Mapping[str, int]], labels: list[int]
) -> tuple[dict[str, float], float]:
    """Fit the weights and bias as the priors times a shared scale, plus a correction for each."""
    prior = np.array([*PRIOR_WEIGHTS.values(), PRIOR_BIAS])
    counts = [
        [*(doc_matches.get(name, 0) for name in PRIOR_WEIGHTS), 1]
        for doc_matches in matches
    ]
    counts = np.array(counts, float).reshape(-1, len(prior))
    binary_indices = [
        i for i, name in enumerate(PRIOR_WEIGHTS) if name in COUNT_ONCE_PATTERNS
    ]
    counts[:, binary_indices] = np.sign(counts[:, binary_indices])
    features = np.column_stack([counts @ prior, counts])
    prior_coeffs = np.array([1.0, *np.zeros(len(prior))])
    scale, *corrections = fit_logistic(
        features, np.array(labels, int), prior_coeffs, 1.0
    )
    *weights, bias = (scale * prior + corrections).tolist()
    return dict(zip(PRIOR_WEIGHTS, weights)), bias
