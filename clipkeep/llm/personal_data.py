"""Detect personally identifiable information (PII) using only DataFrame functions and no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
around each span raise or lower its score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.expressions import bind, find_matches, contains_any_word, prefix_scan

MIN_SCORE = 0.5
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby value is a placeholder or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)

# Codes of the countries that issue IBANs, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    ``score`` is the base score of a valid span with no context words. ``needs`` is a cheap
    prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    needs: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check that an IBAN, with its first four characters moved to the end, equals 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: bind(
        _extract_digits(value),
        lambda digits: digits.rlike(pattern) & passes_luhn(digits),
    )


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    """Build an IBAN regex with per-country lengths, so a following uppercase word is excluded."""
    patterns = (
        rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(patterns)})\b"


# The possessive quantifiers and lookbehinds do not change what matches here. They keep matching
# linear and avoid stack overflows on very long runs of digits or letters.
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_LOCAL_PHONE = (
    r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"(?![0-9])"
)

_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_BANK_WORDS = ("account", "bank", "compte", "cuenta", "iban", "konto")

# These reach MIN_SCORE even with the negative context penalty.
BASE_RECOGNISERS = (
    Recogniser(
        "email", _EMAIL, lambda _: F.lit(True), 0.9, ("contact", "email", "mail"), "@"
    ),
    Recogniser(
        "ip", _IP, _is_valid_ipv4, 0.7, ("address", "client", "host", "ip", "server")
    ),
    Recogniser("card", _CARD, _card_validator("^[0-9]{16,19}$"), 0.8, _CARD_WORDS),
    Recogniser(
        "phone",
        _PHONE,
        lambda v: F.length(_extract_digits(v)).between(8, 15),
        0.7,
        _PHONE_WORDS,
    ),
)
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser("iban", _iban_pattern(), passes_mod_97, 0.8, _BANK_WORDS),
    Recogniser(
        "short_card",
        _CARD,
        _card_validator("^(?:3[0-9]{13,14}|4[0-9]{12})$"),
        0.5,
        _CARD_WORDS,
    ),
    Recogniser("ssn", _SSN, _is_valid_ssn, 0.3, ("social security", "ssn", "taxpayer")),
    Recogniser(
        "local_phone", _LOCAL_PHONE, lambda v: v.rlike(r"^\(?[2-9]"), 0.3, _PHONE_WORDS
    ),
)


def detect_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the valid PII spans scoring at least ``min_score``, ordered by recogniser and start.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive),
    ``value`` and ``score``. Spans of the same kind never overlap, and substrings of an invalid
    match are not retried. Null and empty texts have no spans.
    """

    def detect_with_prefilter(prefilter: str, group: Sequence[Recogniser]) -> Column:
        spans = F.concat(*(_valid_spans(text, recogniser) for recogniser in group))
        return F.when(text.rlike(prefilter), spans).otherwise(F.array())

    groups = groupby(recognisers, attrgetter("needs"))
    all_spans = F.concat(
        *(detect_with_prefilter(prefilter, list(group)) for prefilter, group in groups)
    )
    return F.filter(all_spans, lambda span: span["score"] >= min_score)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of every row, including duplicates and null IDs.

    See ``detect_pii_spans`` for the span schema. Null and empty texts have no spans, and long texts
    are not truncated. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    spans = detect_pii_spans(F.col("text"), recognisers, min_score)
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span found by ``detect_pii_spans`` with a placeholder such as '[EMAIL]'.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans are
    unchanged, and all rows and columns are preserved.
    """
    text = F.col("text")
    spans = detect_pii_spans(text, recognisers, min_score)
    fields = ("start", "end", "kind")
    ranges = F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    masked = bind(
        F.sort_array(ranges),
        lambda ordered: F.when(F.size(ordered) > 0, _mask_spans(text, ordered)),
    )
    return docs.withColumn("text", F.coalesce(masked, text))


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(chars: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            gap = F.concat_ws(
                "", F.slice(chars, prev_end + 1, span["start"] - prev_end)
            )
            return F.when(
                span["start"] >= prev_end, F.format_string("%s[%S]", gap, span["kind"])
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat_ws("", F.transform(spans, render_segment), suffix)

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    return bind(
        F.split(text, ""),
        lambda chars: bind(
            running_max_ends, lambda ends: build_masked_text(chars, ends)
        ),
    )


def _valid_spans(text: Column, recogniser: Recogniser) -> Column:
    def score_match(match: Column) -> Column:
        context = F.concat_ws(" ", match["before"], match["after"])
        bonus = (
            contains_any_word(context, recogniser.supporting_words).cast("int")
            * POSITIVE_CONTEXT_BONUS
        )
        penalty = (
            contains_any_word(context, NEGATIVE_CONTEXT_WORDS).cast("int")
            * NEGATIVE_CONTEXT_PENALTY
        )
        return F.struct(
            F.lit(recogniser.kind).alias("kind"),
            *(match[name].alias(name) for name in ("start", "end", "value")),
            F.round(F.least(bonus - penalty + recogniser.score, F.lit(1.0)), 6).alias(
                "score"
            ),
        )

    candidates = find_matches(text, recogniser.pattern)
    valid_matches = F.filter(
        candidates, lambda match: recogniser.is_valid(match["value"])
    )
    return F.transform(valid_matches, score_match)
