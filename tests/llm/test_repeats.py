"""Test column-wise suffix array construction and substring deduplication against brute-force references."""

import random
import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipkeep.llm import repeats
from clipkeep.llm.bwt import sort_suffixes
from clipkeep.llm.repeats import remove_repeats, find_repeated_passages
from tests.llm.corpus import (
    create_documents_df,
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
)

COLLECTIONS = st.lists(
    st.lists(st.sampled_from([1, 2, 300]), max_size=9), min_size=1, max_size=6
)


@settings(max_examples=150, deadline=None)
@given(COLLECTIONS, st.sampled_from([1, 2, 5, 1000]))
def test_sort_suffixes_matches_naive_sort(tmp_path_factory, strings, chunk_rows):
    suffixes = []
    for string in strings:
        for i, prev_symbol in enumerate([0, *string]):
            suffixes.append((string[i:], len(suffixes), prev_symbol))
    suffixes.sort()
    expected = [
        (symbol, len(commonprefix([suffix, prev_entry[0]])), position)
        for (suffix, position, symbol), prev_entry in zip(suffixes, [([],), *suffixes])
    ]
    work_dir = tmp_path_factory.mktemp("passes")
    chunks = sort_suffixes(
        [np.array(symbols, np.uint16) for symbols in strings], str(work_dir), chunk_rows
    )
    assert np.concatenate(list(chunks)).tolist() == expected
    assert not list(work_dir.iterdir())


def reference_substring_dedup(rows, window):
    texts = {
        doc_id: (text or "").encode() for doc_id, text in get_texts_by_id(rows).items()
    }
    starts = {doc_id: range(len(text) - window + 1) for doc_id, text in texts.items()}
    counts = Counter(
        text[start : start + window] for n, text in texts.items() for start in starts[n]
    )
    for doc_id, text in texts.items():
        duplicate_mask = np.zeros(len(text), bool)
        for start in starts[doc_id]:
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(text)), duplicate_mask.item)
            if is_duplicate
        )
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def assert_dedup_matches_reference(spark, rows, window):
    actual = remove_repeats(create_documents_df(spark, rows), window).collect()
    assert sorted(map(tuple, actual)) == sorted(reference_substring_dedup(rows, window))


def test_dedup_handles_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text(0, 150)
    at_threshold = "x" + "0123456789" * 2
    below_threshold = "y"
    at_threshold += random.Random(0).randbytes(200).hex()[: 400 - len(at_threshold)]
    below_threshold += random.Random(1).randbytes(199).hex()
    texts = [
        f"{generate_text(n, n * 9)} {passage[n:]} {generate_text(-n, 40)}"
        for n in range(5, 25)
    ]
    texts += [generate_text(30, 300)] * 3 + [
        generate_text(30, 300).replace(" ", "é", 150)
    ]
    texts += [
        f"é{at_threshold}é",
        f"ö{at_threshold}ö",
        f"a{below_threshold}b",
        f"c{below_threshold}d",
    ]
    texts += [
        "z" * 400,
        "w" * 401,
        "abc" * 200,
        f"{generate_text(31, 120)}|{generate_text(31, 120)}",
    ]
    texts.append(generate_text(-1, 70_000)[50_000:70_000])
    assert_dedup_matches_reference(
        spark, [*enumerate(texts), *make_edge_case_rows(100)], 400
    )


@pytest.mark.parametrize("window", [1, 13])
def test_dedup_with_short_windows_and_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("abé", [5, 5, 1], k=rng.randint(0, 90))) for _ in range(60)
    ]
    assert_dedup_matches_reference(spark, [*enumerate([*texts, "q"])], window)


def test_frequent_passage_is_split_across_indexes_without_missing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "PIECES_PER_INDEX", 8)
    texts = (
        f"{generate_text(n, 6)} {generate_text(0, 14)} {generate_text(-n, 6)}"
        for n in range(1, 200)
    )
    assert_dedup_matches_reference(spark, [*enumerate(texts)], 48)


def reference_passages(rows, ngram_size):
    def iter_ngrams(text):
        matches = list(re.finditer(rb"[^ \t-\r]+", (text or "").encode()))
        tokens = [match[0] for match in matches]
        for i, last_match in enumerate(matches[ngram_size - 1 :]):
            yield b" ".join(tokens[i : i + ngram_size]), matches[
                i
            ].start(), last_match.end()

    texts = get_texts_by_id(rows)
    counts = Counter(
        ngram for text in texts.values() for ngram, _, _ in iter_ngrams(text)
    )
    for doc_id, text in texts.items():
        spans = []
        for ngram, start, end in iter_ngrams(text):
            if counts[ngram] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] > start else start, end)
                )
        if spans:
            yield doc_id, spans


def assert_passages_match_reference(spark, rows, ngram_size):
    actual = sorted(
        map(
            tuple,
            find_repeated_passages(
                create_documents_df(spark, rows), ngram_size
            ).collect(),
        )
    )
    assert actual == sorted(reference_passages(rows, ngram_size))
    return dict(actual)


def test_finds_passages_regardless_of_byte_length_or_whitespace(spark):
    at_threshold = [f"é{n}" for n in range(51)]
    below_threshold = [f"b{n}" for n in range(50)]
    texts = [" ".join(["one", *at_threshold]), "\r\n\t".join([*at_threshold, "two"])]
    texts += [
        " ".join(["one", *below_threshold, "two"]),
        " ".join(["three", *below_threshold, "four"]),
    ]
    texts += [
        f"{generate_text(n, n * 9)} {generate_text(0, 90)[n:]} {generate_text(-n, 40)}"
        for n in range(5, 25)
    ]
    texts += [generate_text(30, 300)] * 3 + [
        "z " * 51,
        "w " * 52,
        f"{generate_text(31, 60)} | {generate_text(31, 60)}",
    ]
    long_text = generate_text(32, 70_000)
    texts += [long_text, " ".join(long_text.split()[65_450:65_600])]
    spans_by_doc = assert_passages_match_reference(
        spark, [*enumerate(texts), *make_edge_case_rows(100)], 51
    )
    assert (
        spans_by_doc[0] == [(4, 248)]
        and 1 in spans_by_doc
        and not {2, 3} & set(spans_by_doc)
    )


@pytest.mark.parametrize("size", [1, 2, 9])
def test_finds_passages_with_small_vocabulary(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "PIECES_PER_INDEX", 8)
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices(["a", "ab", "é"], k=rng.randint(0, 60))) for _ in range(60)
    ]
    assert_passages_match_reference(spark, [*enumerate([*texts, "q r"])], size)


def test_empty_table_has_no_repeats(spark):
    assert_dedup_matches_reference(spark, [], 400)
    assert not assert_passages_match_reference(spark, [], 51)
