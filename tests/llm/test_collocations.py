"""Test phrase mining against brute-force n-gram counts."""

import random
import re
import string
from collections import Counter

import pytest

from clipkeep.llm import collocations as mining
from clipkeep.llm.collocations import MiningConfig, collocations, frequent_phrases
from tests.llm.corpus import make_edge_case_rows, add_conflicting_columns
from tests.support import assert_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
STOCK_PHRASES = [
    "New York",
    "new\tyork  city",
    "one two three four five six",
    "la la la la",
    "É é\xa0x",
]
COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "word_count",
    "score",
)


def make_text(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choices([*STOCK_PHRASES, *"abcdefg", *".,;:!?\n\r\x0b\x0c"], k=40)
    )


ROWS = [(n, make_text(n), ["en", "en", "de", None, "und"][n % 5]) for n in range(150)]
ROWS += [*make_edge_case_rows(200), (300, "all in just one single text. " * 12, "rare")]


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def reference_counts(rows, min_count):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 5, len(words)) + 1):
                    counts[lang or "und", " ".join(words[start:end]), end - start] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_ranking(rows, min_count, subsumption_percent):
    counts = reference_counts(rows, min_count)
    scored_phrases = []
    for (lang, phrase, size), count in counts.items():
        longer_keys = (key for key in counts if key[0] == lang and key[2] > size)
        superphrase_counts = (
            counts[key] for key in longer_keys if f" {phrase} " in f" {key[1]} "
        )
        if size < 2 or any(
            100 * super_count >= subsumption_percent * count
            for super_count in superphrase_counts
        ):
            continue
        words = phrase.split(" ")
        total = counts[lang, "", 0]
        splits = []
        for split_index in range(1, size):
            parts = words[:split_index], words[split_index:]
            left_count, right_count = (
                counts[lang, " ".join(part), len(part)] for part in parts
            )
            splits.append(
                (
                    1000 * count * total // (left_count * right_count),
                    split_index,
                    left_count,
                    right_count,
                )
            )
        score, _, left_count, right_count = min(splits)
        scored_phrases.append(
            (lang, -score, -count, phrase.encode(), left_count, right_count, total)
        )
    ranks = Counter()
    for lang, score, count, phrase, *marginal_counts in sorted(scored_phrases):
        ranks[lang] += 1
        yield lang, ranks[lang], phrase.decode(), -count, *marginal_counts, -score


@pytest.mark.parametrize(
    ("sample_share", "slack", "passes"),
    [(1, 1, {1}), (0.3, 1.2, range(2, 7)), (0, 1, {6})],
)
def test_sampling_affects_number_of_passes_but_not_counts(
    spark, sample_share, slack, passes
):
    phrases_df = frequent_phrases(
        table(spark, ROWS), MiningConfig(10, 5, sample_share, slack)
    )
    assert_rows(
        phrases_df.drop("pass_no"),
        ((*key, n) for key, n in reference_counts(ROWS, 10).items()),
    )
    assert phrases_df.groupBy().max("pass_no").first()[0] in passes


def test_saturated_filter_does_not_drop_or_duplicate_phrases(spark, monkeypatch):
    monkeypatch.setattr(mining, "MAX_FILTER_WORDS", 32)
    phrases_df = frequent_phrases(
        table(spark, ROWS), MiningConfig(10, 5, sample_share=0.3, slack=1.5)
    )
    assert_rows(
        phrases_df.drop("pass_no"),
        ((*key, n) for key, n in reference_counts(ROWS, 10).items()),
    )


@pytest.mark.parametrize("percent", [100, 40])
def test_scores_tie_breaking_and_subsumption_match_reference(spark, percent):
    ranked_df = collocations(
        table(spark, ROWS), MiningConfig(10, sample_share=1), percent
    )
    assert_rows(ranked_df.select(*COLUMNS), reference_ranking(ROWS, 10, percent))


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total = 10**15 + 1
    left_count = 3 * 10**12 + 7
    right_count = 10**13 - 1
    joint_count = 10**12 + 3
    counts = [
        ("", 0, total),
        ("a", 1, left_count),
        ("b", 1, right_count),
        ("a b", 2, joint_count),
    ]
    phrases_df = spark.createDataFrame(
        [("en", *row) for row in counts],
        "lang string, phrase string, words int, count long",
    )
    monkeypatch.setattr(mining, "frequent_phrases", lambda *_: phrases_df)
    assert collocations(
        table(spark, [])
    ).first().score == 1000 * joint_count * total // (left_count * right_count)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .\n", "en"), (3, "word", "en")]]
)
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert (
        collocations(table(spark, rows), MiningConfig(1, sample_share=1)).count() == 0
    )
