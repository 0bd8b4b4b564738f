"""Score text quality with a compression-based classifier.

One zstandard dictionary is trained on good texts and one on bad texts. A text compresses better
with the dictionary of the class it resembles, and the bytes saved per input byte are calibrated to
a probability by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.expressions import nested_literal
from clipkeep.llm.learning import fit_isotonic, labelled_sample
from clipkeep.llm.tasks import map_texts
from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# In a long text, back-references soon outweigh the dictionary. Chunking weights all parts equally.
_CHUNK_BYTES = 4_096
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
# Weight of the uncalibrated savings in the score, to break ties where the curve is flat.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries of the two classes."""

    bad: bytes
    good: bytes

    @classmethod
    def build(
        cls, texts: Sequence[bytes], labels: np.ndarray, size: int
    ) -> CompressionDictionaries:
        """Train one dictionary of at most ``size`` bytes per label (0 bad, 1 good)."""
        texts_by_class = (
            [text for text, label in zip(texts, labels) if label == target]
            for target in (0, 1)
        )
        return cls(*(_train_dictionary(examples, size) for examples in texts_by_class))

    def savings(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Return bytes saved per input byte by the good vs. bad dictionary; 0 for empty texts."""
        bad = _build_compressor(self.bad)
        good = _build_compressor(self.good)
        ratios = (
            (
                (_compressed_size(bad, text) - _compressed_size(good, text)) / len(text)
                if text
                else 0.0
            )
            for text in texts
        )
        return np.fromiter(ratios, float)


@dataclass(frozen=True)
class QualityModel:
    """Class dictionaries and a monotonic calibration curve from ``savings`` to ``chances``."""

    dictionaries: CompressionDictionaries
    savings: Sequence[float]
    chances: Sequence[float]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good quality.

        Null and empty texts are scored as having zero savings.
        """
        return map_texts(self._scores, text.cast("binary"), pa.float64())

    def _scores(self, texts: list[bytes | None]) -> np.ndarray:
        raw_savings = self.dictionaries.savings(texts)
        calibrated = np.interp(raw_savings, self.savings, self.chances)
        return calibrated + _TIE_BREAK * ((1 + np.tanh(raw_savings)) / 2 - calibrated)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``: 1 good, 0 bad) and the texts of ``docs``.

    Only a random sample of untruncated texts, capped at ``max_rows`` and ``max_bytes``, is
    collected to the driver. The calibration curve is fitted on out-of-fold savings.
    With no usable labels, every text scores 0.5.
    """
    rows = _collect_within_budget(labelled_sample(docs, labels, max_rows), max_bytes)
    texts = np.array([bytes(row.text) for row in rows], object)
    targets = np.array([row.label for row in rows], int)
    savings = np.zeros(len(rows))
    for fold in range(_NUM_FOLDS):
        held_out = np.arange(len(rows)) % _NUM_FOLDS == fold
        fold_dictionaries = CompressionDictionaries.build(
            texts[~held_out], targets[~held_out], dictionary_bytes
        )
        savings[held_out] = fold_dictionaries.savings(texts[held_out])
    dictionaries = CompressionDictionaries.build(texts, targets, dictionary_bytes)
    return QualityModel(dictionaries, *fit_isotonic(savings, targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null IDs.

    Runs without a shuffle. Null and empty texts are scored as having zero savings, and long texts
    are not truncated. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    return docs.select("doc_id", model.score(F.col("text")).alias("score"))


def _collect_within_budget(sample: DataFrame, max_bytes: int) -> list:
    """Collect sampled rows in ``draw`` order, skipping texts that exceed the remaining budget."""
    skipped_draws = []
    for draw, size in sorted(sample.select("draw", F.octet_length("text")).collect()):
        if size <= max_bytes:
            max_bytes -= size
        else:
            skipped_draws.append(draw)
    selected = sample.where(
        ~F.array_contains(nested_literal(skipped_draws, "array<bigint>"), sample.draw)
    )
    return sorted(
        selected.select("draw", "label", F.col("text").cast("binary")).collect()
    )


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, texts, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so fall back to a raw-content dictionary.
        return b"".join(texts)[-size:]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    offsets = range(0, len(text), _CHUNK_BYTES)
    return sum(
        len(compressor.compress(text[offset : offset + _CHUNK_BYTES]))
        for offset in offsets
    )
