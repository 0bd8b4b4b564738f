"""Test PII detection against reference regexes, and PII masking. All numbers and addresses are synthetic."""

import random
import re

from clipkeep.llm.personal_data import (
    BASE_RECOGNISERS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    uses_python_udf,
)
from tests.support import assert_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a é 🎬 @ . - + _ ( ) 0 7 255 256 00000000000001 99999999999 b@c.example 10.0.0.1".split(),
    *(
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
        " ",
        " ",
        "\n",
        " order ",
    ),
]


def collect_spans(spark, texts, *args):
    spans_df = find_personal_data(create_documents_df(spark, enumerate(texts)), *args)
    assert not uses_python_udf(spans_df) and "Exchange" not in get_physical_plan(
        spans_df
    )
    return [row.spans for row in spans_df.collect()]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(3_000)
    ]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        assert [span[:4] for span in spans if span.kind in REFERENCE_RULES] == [
            (kind, *match.span(), match[0])
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 0.8)],
        "my VISA is 4111 1111 1111 1111": [("card", 1.0)],
        "4111 1111 1111 1111 is an example": [("card", 0.6)],
        f"card {'x' * 40} 4111 1111 1111 1111 discarded": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "IBAN GB83WEST12345698765432": [],
        "IBAN BE68 5390 0754 7034 BIC TESTBEBB": [("iban", 1.0)],
        "NL91ABNA0417164300 BE68539007547034 EUR": [("iban", 0.8), ("iban", 0.8)],
        "BE685390075470341": [],
        "amex 3782 822463 10005": [("short_card", 0.8)],
        "SSN: 123-45-6789": [("ssn", 0.6)],
        "part 123-45-6789": [],
        "SSN 000-45-6789": [],
        "call (555) 010-9999": [("local_phone", 0.6)],
        "call +1 (555) 010-9999": [("phone", 1.0)],
    }
    actual = (
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, expected)
    )
    assert dict(zip(expected, actual)) == expected


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    spans_per_doc = collect_spans(
        spark, [*long_runs, "é a@b.example" * 20_000], BASE_RECOGNISERS
    )
    assert list(map(len, spans_per_doc)) == [0, 0, 0, 1, 20_000]
    assert spans_per_doc[-1][-1].end == 13 * 20_000


def test_edge_case_rows_have_no_spans(spark):
    actual = find_personal_data(
        create_documents_df(spark, make_edge_case_rows(0))
    ).collect()
    assert actual == [(row[0], []) for row in make_edge_case_rows(0)]
    assert find_personal_data(create_documents_df(spark, [])).count() == 0


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "🎬 10.0.0.1, é a@b.example": "🎬 [IP], é [EMAIL]",
        "x10.0.0.1@b.example or +1 10.0.0.1 2345 6789!": "[EMAIL] or [PHONE]!",
        "100% of 4111 1111 1111 1112": "100% of 4111 1111 1111 1112",
    }
    input_rows, expected = (
        [*make_edge_case_rows(10), *enumerate(texts)]
        for texts in (cases, cases.values())
    )
    assert_rows(
        mask_personal_data(create_documents_df(spark, input_rows)),
        create_documents_df(spark, expected).collect(),
    )
