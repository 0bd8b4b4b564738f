"""Detect and redact credentials in text, using only DataFrame functions and no shuffle.

A high-recall regex extracts candidates. A random forest then filters out false positives based on
each candidate's length, character transitions, dictionary coverage, file path and surrounding
words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.expressions import (
    CONTEXT_CHARS,
    bind,
    find_matches,
    contains_any_word,
    replace_matches,
)
from clipkeep.llm.forest import Forest, train_forest

MIN_SCORE = 0.5
REDACTION_MARKER = "[SECRET]"

_QUOTED_VALUE = r"""(?:(?<=[=:]["'])|(?<=[=:] ["']))[^\s"']{8,}+(?=["'])"""
_URL_PASSWORD = r"(?<=:)[^\s/@:]{6,}+(?=@)"
_PASSWORD_NAME = r"(?i:password|passwd|passphrase|pwd|secret)"
_BARE_PASSWORD = rf"""(?<={_PASSWORD_NAME} ?[=:] ?)(?![$<%{{])[^\s"';]{{8,}}+"""
_DELIMITED_VALUE = (
    rf"""(?<=["':=]|[:=] )(?:{_QUOTED_VALUE}|{_URL_PASSWORD}|{_BARE_PASSWORD})"""
)
_JWT = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
# A token may contain slashes unless it would start in a URL's host. URLs are scored per segment.
_LONG_TOKEN = r"(?<![./])(?!//|[0-9]{2,5}/)[\w+/-]{16,}+={0,2}"
_URL_SEGMENT = r"(?<=[./])[\w+-]{16,}+={0,2}"
# The leading lookbehind rejects most positions early: a candidate never starts inside a word.
CANDIDATE_PATTERN = (
    rf"(?<![\w+-])(?:{_DELIMITED_VALUE}|{_JWT}|{_LONG_TOKEN}|{_URL_SEGMENT})"
)

# Words commonly found in identifiers, paths and placeholders.
DICTIONARY = """
    able abstract access account action adapter address after application auth base before buffer
    build cache change check class client code common component config connection content context
    control count create current data default delete detail document dummy element enter error event
    example factory fake field file format from function generate group handler header here home
    image index info ing input insert instance inter item key length level library line list load
    local main manager ment message method model module name ness network node number object option
    order output over package page parse password path placeholder process project property provider
    public query read record redacted replace request resource response result sample search secret
    server service session setting share source state static store stream string system table test
    text that the this time tion token type under update user util value version view with word work
    write your
""".split()

# Context keywords that indicate a credential, and those that indicate a harmless lookalike.
SECRET_WORDS = """
    apikey auth bearer credential key passphrase passwd password pwd secret token
""".split()
HARMLESS_WORDS = (
    "checksum commit digest etag hash id integrity md revision sha trace uuid".split()
)

# Key prefixes of widely used services.
_KNOWN_PREFIX = (
    r"^(?:A[KS]IA|AIza|eyJ|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abprs]-)"
)
_SAMPLE_PATH = (
    r"(?i)(?<![a-z])(?:docs?|examples?|fixtures?|lock|readme|samples?|tests?)(?![a-z])"
)
_SETTINGS_PATH = (
    r"(?i)(?<![a-z])(?:conf|config|credentials|deploy|env|secrets|settings)(?![a-z])"
)
# Patterns for the text preceding a value in a URL, and preceding a URL's password. The start of
# the URL may fall outside the context window.
_TRUNCATED_URL_MIN_CHARS = CONTEXT_CHARS - len("://")
_URL_CONTEXT = rf"""(?:://|www\.)[^\s"'<>]*$|^(?=.*[/&])[^\s"'<>]{{{_TRUNCATED_URL_MIN_CHARS},}}$"""
_URL_USERNAME_CONTEXT = rf"(?:://[^\s/:@]*|[^\s/:@]{{{_TRUNCATED_URL_MIN_CHARS}}}):$"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]

    def score(self, finding: Column, path: Column) -> Column:
        """Return the probability that ``value``, given ``before`` and ``after``, is a credential."""
        return self.forest.probability(_build_features(finding, path, self.dictionary))

    def candidates(self, text: Column, path: Column) -> Column:
        """Return all matches of ``CANDIDATE_PATTERN`` in the text, each with its ``score``."""
        return F.transform(
            find_matches(text, CANDIDATE_PATTERN),
            lambda match: match.withField("score", self.score(match, path)),
        )


def train_secret_model(
    findings: DataFrame,
    max_rows: int = 100_000,
    trees: int = 24,
    depth: int = 9,
    dictionary: Sequence[str] = tuple(DICTIONARY),
) -> SecretModel:
    """Train a model on a random sample of at most ``max_rows`` reviewed findings.

    Each finding has a file ``path``, the ``value``, the text ``before`` and ``after`` it, and a
    ``label``: 1 for a credential, 0 for a false positive. Findings with a null label or a null or
    empty value are dropped; other nulls are treated as empty. Fails unless both labels are present.
    """
    columns = ["path", "before", "value", "after", "label"]
    valid_findings = findings.select(columns).where(
        F.col("label").isNotNull() & (F.col("value") != "")
    )
    sample = valid_findings.orderBy(F.xxhash64(*columns)).limit(max_rows)
    features = _build_features(
        F.struct("before", "value", "after"), F.col("path"), dictionary
    )
    examples = sample.select(features.alias("features"), F.col("label").cast("int"))
    return SecretModel(train_forest(examples, trees, depth), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``candidate_count``, ``secrets`` and the ``redacted`` text for each row.

    ``path`` is the name of an optional source path column. Each secret has ``start`` and ``end``
    (zero-based code point offsets, end exclusive) and ``score``; its value is not included. Null
    and empty texts have no secrets and are returned unchanged, and texts are never truncated.
    Duplicate rows and null IDs are scanned like any other row, and a null path is treated as
    empty. Other columns are ignored, and empty input gives empty output.
    """
    scanned = docs.select(
        "doc_id", "text", _score_candidates(model, path).alias("candidates")
    )
    secrets = F.transform(
        F.filter("candidates", lambda match: match["score"] >= min_score),
        lambda match: F.struct(
            *(match[name].alias(name) for name in ("start", "end", "score"))
        ),
    )
    return scanned.select(
        "doc_id",
        F.size("candidates").alias("candidate_count"),
        secrets.alias("secrets"),
        _redact_text(F.col("candidates"), min_score).alias("redacted"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each secret ``scan_secrets`` finds with ``REDACTION_MARKER``, keeping all other data."""
    text = bind(
        _score_candidates(model, path),
        lambda candidates: _redact_text(candidates, min_score),
    )
    return docs.withColumn("text", text)


def _score_candidates(model: SecretModel, path: str | None) -> Column:
    return model.candidates(F.col("text"), F.col(path) if path else F.lit(""))


def _redact_text(candidates: Column, min_score: float) -> Column:
    return replace_matches(
        F.col("text"),
        candidates,
        lambda match: F.when(match["score"] >= min_score, REDACTION_MARKER).otherwise(
            match["value"]
        ),
    )


def _build_features(finding: Column, path: Column, dictionary: Sequence[str]) -> Column:
    value = finding["value"]
    length = F.length(finding["value"])
    before = F.substring_index(finding["before"], "\n", -1)
    after = F.substring_index(finding["after"], "\n", 1)
    preceding_words = F.regexp_replace(
        F.right(before, F.lit(24)), "(?<=[a-z])(?=[A-Z])", " "
    )
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    is_url_password = before.rlike(_URL_USERNAME_CONTEXT) & after.startswith("@")

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "letter_digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        "spoken_transitions": match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length,
        "known_prefix": value.rlike(_KNOWN_PREFIX),
        "in_sample_file": path.rlike(_SAMPLE_PATH),
        "in_settings_file": path.rlike(_SETTINGS_PATH),
        "after_secret_word": contains_any_word(preceding_words, SECRET_WORDS)
        | is_url_password,
        "after_harmless_word": contains_any_word(preceding_words, HARMLESS_WORDS),
        "before_secret_word": contains_any_word(after, SECRET_WORDS),
        "in_link_or_data": before.rlike(_URL_CONTEXT) & ~is_url_password
        | before.endswith(";base64,"),
        "in_address": after.startswith("@") & ~is_url_password,
        "is_code": value.rlike(r"^[A-Za-z_.]+[(\[]"),
        "is_assigned": before.rlike(r"""[=:]\s*["']?$"""),
    }
    return F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features.values())
    )
