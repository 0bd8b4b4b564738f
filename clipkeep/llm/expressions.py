"""Column expressions that find regex matches and their offsets without exploding rows."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40

# This many matches on either side, plus the gaps between them, always fill the context, provided
# that a match and its separator span at least three characters.
_CONTEXT_MATCHES = CONTEXT_CHARS // 3 + 1


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal in a single JVM call, whereas ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def to_signed_int64(bits: int) -> int:
    """Reinterpret an unsigned 64-bit integer as signed."""
    return bits - (bits >> 63 << 64)


def bit_ranges(count: int) -> list[range]:
    """Split the 64 bit positions into ``count`` contiguous ranges of nearly equal length."""
    return [
        range(64 * part // count, 64 * (part + 1) // count) for part in range(count)
    ]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of non-negative numbers, doubling the stride each pass."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            totals, lambda x, i: combine(x, F.zeroifnull(F.get(totals, i - stride)))
        )

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(steps, items, scan_step)

    return bind(numbers, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern that cannot match an empty string.

    Each match has its ``value``, its ``start`` and ``end`` in code points (0-based, end exclusive),
    the ``gap`` since the previous match, and the ``CONTEXT_CHARS`` characters ``before`` and
    ``after`` it. Taking a substring scans the text from the start, so these fields are derived from
    the segments of a single split instead. A null text has no matches.
    """

    def build_match(segments: Column, ends: Column, index: Column) -> Column:
        context_size = F.lit(2 * _CONTEXT_MATCHES)
        preceding = F.slice(
            segments,
            F.greatest(index - context_size, F.lit(0)) + 1,
            F.least(index, context_size),
        )
        return F.struct(
            ends[index - 1].alias("start"),
            ends[index].alias("end"),
            segments[index].alias("value"),
            segments[index - 1].alias("gap"),
            F.substring(
                F.concat_ws("", preceding), -CONTEXT_CHARS, CONTEXT_CHARS
            ).alias("before"),
            F.substring(
                F.concat_ws("", F.slice(segments, index + 2, context_size)),
                1,
                CONTEXT_CHARS,
            ).alias("after"),
        )

    def build_matches(segments: Column) -> Column:
        match_indices = F.sequence(F.lit(1), F.size(segments) - 3, F.lit(2))
        ends = prefix_scan(
            F.transform(segments, lambda segment: F.length(segment)), operator.add
        )
        return bind(
            ends,
            lambda ends: F.transform(
                match_indices, lambda index: build_match(segments, ends, index)
            ),
        )

    def locate_matches(values: Column) -> Column:
        pairs = F.zip_with(
            F.split(text, pattern), values, lambda gap, value: F.array(gap, value)
        )
        return F.when(
            F.size(values) > 0, bind(F.flatten(pairs), build_matches)
        ).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_matches(
    text: Column, matches: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each match from ``find_matches`` in ``text`` with ``replacement(match)``."""
    replaced = F.transform(
        matches, lambda match: F.concat(match["gap"], replacement(match))
    )
    last_end = F.zeroifnull(F.try_element_at(matches, F.lit(-1))["end"])
    return F.concat(F.concat_ws("", replaced), F.substr(text, last_end + 1))


def contains_any_word(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text contains any of ``words`` as a whole word, ignoring case."""
    alternation = "|".join(map(re.escape, words))
    return (
        text.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")
        if alternation
        else F.lit(False)
    )
