"""Text helpers. Matching is literal and case-sensitive, with no wildcards."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace. Never null."""
    return F.coalesce(strip(text) == "", F.lit(True))


def head(text: Column | str, length: int) -> Column:
    """Return the first ``length`` characters."""
    return F.substring(text, 1, length)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of ``substrings``."""
    return any_of(F.contains(text, F.lit(substring)) for substring in substrings)


def rank_in(text: Column | str, choices: Sequence[str]) -> Column:
    """Return the 1-based position of the text in ``choices``, or null if it is not found."""
    ranks = {choice: choices.index(choice) + 1 for choice in choices}
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(ranks)), "map<string,int>"), text
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the text, without padding."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard index of two arrays of distinct values, or null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
