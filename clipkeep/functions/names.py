"""File name parsing and the rules for matching video titles to file names."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from clipkeep.functions.text import head
from clipkeep.rules import NameRules

# The site truncates long titles to about LONG_TRUNCATION_LENGTH characters, and never to fewer
# than SHORT_TRUNCATION_LENGTH.
LONG_TRUNCATION_LENGTH = 20
SHORT_TRUNCATION_LENGTH = 15

# Methods for matching a video to a file, highest priority first.
MATCH_METHODS = ("id", "ledger", "exact", "prefix", "trunc20", "trunc15")

# Characters that some operating systems or browsers replace with '_' in file names.
_UNSAFE_FILENAME_CHARS = ' /\\:*?"<>|'


def base_name(path: Column | str) -> Column:
    """Return the last component of a '/'-separated path."""
    return F.substring_index(path, "/", -1)


def extension(name: Column | str) -> Column:
    """Return the text after the last '.', or an empty string if there is no '.'."""
    return F.when(
        F.contains(name, F.lit(".")), F.substring_index(name, ".", -1)
    ).otherwise("")


def stem(name: Column | str) -> Column:
    """Return the text before the last '.', or the whole name if there is no '.'."""
    suffix_len = F.when(
        F.contains(name, F.lit(".")), F.length(F.substring_index(name, ".", -1)) + 1
    )
    return F.left(name, F.length(name) - suffix_len.otherwise(0))


def is_hidden(name: Column | str) -> Column:
    """Return whether the name starts with a dot."""
    return F.startswith(name, F.lit("."))


def is_media(name: Column | str, extensions: Sequence[str]) -> Column:
    """Return whether the name is not hidden and has one of ``extensions`` (case-sensitive)."""
    return ~is_hidden(name) & extension(name).isin(*extensions)


def strip_quality_markers(text: Column, rules: NameRules) -> Column:
    """Remove quality markers in order. Removing one may create a match for a later one."""
    for marker in rules.quality_markers:
        text = F.replace(text, F.lit(marker))
    return text


def strip_copy_suffix(file_stem: Column) -> Column:
    """Remove the trailing ' (n)' that browsers append to duplicate file names."""
    return F.regexp_replace(file_stem, r" \([0-9]+\)\z", "")


def quality(file_stem: Column, rules: NameRules) -> Column:
    """Return the first configured quality marker that the stem contains, or 'none'."""
    matches = (
        F.when(file_stem.contains(marker), marker) for marker in rules.quality_markers
    )
    return F.coalesce(*matches, F.lit("none"))


def is_generic(title: Column | str, rules: NameRules) -> Column:
    """Return whether a stripped title is too short or common to identify a file; null if null."""
    return (F.length(title) < rules.min_title_length) | F.lower(title).isin(
        *rules.generic_titles
    )


def truncate_title(title: Column | str, length: int) -> Column:
    """Truncate a title to ``length`` characters, or return null if it already fits."""
    return F.when(F.length(title) > length, head(title, length))


def short_truncation_length(file_stem: Column, rules: NameRules) -> Column:
    """Return the minimum title length for the stem to match under the 'trunc15' rule.

    This is the stem's length without quality markers. It is null if removing them changes the
    stem's prefix, since that prefix is what the title was compared with.
    """
    stripped = strip_quality_markers(file_stem, rules)
    return F.when(
        F.lower(stripped).startswith(F.lower(head(file_stem, SHORT_TRUNCATION_LENGTH))),
        F.length(stripped),
    )


def evaluate_name_rules(
    video_id: Column, title: Column, file_name: Column, rules: NameRules
) -> dict[str, Column]:
    """Evaluate each name rule independently for a video and file. Results are never null."""
    file_stem = stem(file_name)
    title_eligible = ~is_generic(title, rules) & extension(file_name).isin(
        *rules.title_extensions
    )
    is_prefix = title_eligible & file_stem.startswith(title)
    conditions = {
        "id": is_media(file_name, rules.media_extensions)
        & file_stem.contains(video_id),
        "exact": is_prefix
        & F.substr(file_stem, F.length(title) + 1).isin(*rules.exact_suffixes),
        "prefix": is_prefix,
        "trunc20": title_eligible
        & file_stem.startswith(truncate_title(title, LONG_TRUNCATION_LENGTH)),
        "trunc15": title_eligible
        & file_stem.startswith(truncate_title(title, SHORT_TRUNCATION_LENGTH))
        & (short_truncation_length(file_stem, rules) <= F.length(title)),
    }
    return {
        method: F.coalesce((video_id != "") & condition, F.lit(False))
        for method, condition in conditions.items()
    }


def normalize_name(text: Column) -> Column:
    """Normalize a name across file systems: NFC, lowercase, unsafe characters replaced by '_'.

    Spark has no Unicode normalization, so non-ASCII values are normalized in a pandas UDF.
    """

    @F.pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    nfc_text = F.coalesce(
        to_nfc(F.when(F.octet_length(text) > F.length(text), text)), text
    )
    return F.translate(
        F.lower(nfc_text), _UNSAFE_FILENAME_CHARS, "_" * len(_UNSAFE_FILENAME_CHARS)
    )
