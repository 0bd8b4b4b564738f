"""Element selectors as Spark array expressions over a parsed page.

A parsed page is a single row with the columns ``elements`` and ``page_text``, so selection needs no
shuffle. Selectors are passed as one literal array and evaluated by one expression, so the query
plan does not grow with the number of selectors.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipkeep.functions.markup import ELEMENT_TYPE
from clipkeep.functions.text import WHITE_SPACE, strip
from clipkeep.rules import Match, Selector

_MATCH_TYPE = "struct<tag:string,kind:string,attr:string,needle:string,min_length:int>"
SELECTOR_TYPE = (
    f"struct<rank:int,match:{_MATCH_TYPE},landmark:{_MATCH_TYPE},place:string>"
)
_NODE_LIMIT = 2**31


def constant_array(items: Iterable[Any], item_type: str) -> Column:
    """Convert dataclasses or dicts to a literal array of structs."""
    return F.from_json(
        F.lit(json.dumps(list(items), default=asdict)), f"array<{item_type}>"
    )


def full_text(element: Column) -> Column:
    """Return all text inside an element, stripped, or null for a null element."""
    start = element["text_from"]
    return strip(
        F.substring("page_text", start + 1, element["text_to"] - start).cast("string")
    )


def words(value: Column) -> Column:
    """Split an attribute value into whitespace-separated words."""
    return F.regexp_extract_all(value, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def parent(element: Column) -> Column:
    """Return the element's parent, or null for a top-level element."""
    return F.get("elements", element["parent_no"] - 1)


def elements_by_tag(tag: str) -> Column:
    """Return the elements with the given tag, in document order."""
    return F.filter("elements", lambda element: element["tag"] == tag)


def link_elements() -> Column:
    """Return the ``a`` elements that have an href, in document order."""
    return F.filter(
        elements_by_tag("a"), lambda element: element["attrs"]["href"].isNotNull()
    )


def outside(tags: Sequence[str]) -> Column:
    """Return all elements except those with one of ``tags`` and their descendants."""
    candidates = F.filter("elements", lambda element: ~element["tag"].isin(*tags))
    containers = F.filter("elements", lambda element: element["tag"].isin(*tags))
    return let(candidates, lambda elements: _below(elements, containers, wanted=False))


def has_matching_element(matches: Iterable[Match]) -> Column:
    """Return whether any element of the page satisfies one of ``matches``."""
    return F.exists(
        constant_array(matches, _MATCH_TYPE),
        lambda match: F.size(_matching_elements(match)) > 0,
    )


def select(selector: Column) -> Column:
    """Return the distinct elements matched by a ``SELECTOR_TYPE`` struct, in document order."""
    matched = _matching_elements(selector["match"])

    def filter_within(containers: Column) -> Column:
        descendants = let(matched, lambda elements: _below(elements, containers))
        return F.when(F.size(containers) > 0, descendants).otherwise(F.array())

    has_landmark = selector["landmark"].isNotNull()
    return F.when(has_landmark, let(_containers(selector), filter_within)).otherwise(
        matched
    )


def select_all(
    selectors: Iterable[Selector], map_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``map_fn(rank, element)`` for each selector and element it matches."""

    def map_matches(selector: Column) -> Column:
        return F.transform(
            select(selector), lambda element: map_fn(selector["rank"], element)
        )

    return F.flatten(F.transform(constant_array(selectors, SELECTOR_TYPE), map_matches))


def select_best(
    selectors: Iterable[Selector], predicate: Callable[[Column], Column] = F.isnotnull
) -> Column:
    """Return ``struct<rank, element>`` for the lowest rank whose first match passes ``predicate``.

    The result is null if none passes. Evaluation short-circuits at the first selector that does.
    """

    def try_selector(best: Column, selector: Column) -> Column:
        def to_result(element: Column) -> Column:
            result = F.struct(selector["rank"].alias("rank"), element.alias("element"))
            return F.when(predicate(element), result)

        return F.coalesce(best, let(F.get(select(selector), 0), to_result))

    ranked = constant_array(
        sorted(selectors, key=lambda selector: selector.rank), SELECTOR_TYPE
    )
    no_match = F.lit(None).cast(f"struct<rank:int,element:{ELEMENT_TYPE}>")
    return F.aggregate(ranked, no_match, try_selector)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), body)[0]


def _matching_elements(match: Column) -> Column:
    """Return the elements that satisfy a ``_MATCH_TYPE`` struct."""
    kind, needle = match["kind"], match["needle"]

    def is_match(element: Column) -> Column:
        value = element["attrs"][match["attr"]]
        lead_text = element["lead_text"]
        attribute_matches = value.contains(needle) & (
            F.when(kind == "equals", value == needle)
            .when(kind == "word", F.array_contains(words(value), needle))
            .otherwise(kind == "contains")
        )
        condition = (
            F.when(match["attr"].isNotNull(), value.isNotNull() & attribute_matches)
            .when(kind == "text", lead_text.contains(needle))
            .when(kind == "long_text", F.length(lead_text) >= match["min_length"])
            .otherwise(kind.isNull())
        )
        return (match["tag"].isNull() | (element["tag"] == match["tag"])) & condition

    return F.filter("elements", is_match)


def _containers(selector: Column) -> Column:
    """Return the elements whose descendants are searched by a selector with a landmark."""
    place = selector["place"]

    def find_siblings(parents: Column) -> Column:
        """Find siblings on one side, a contiguous range when sorted by (parent_no, node_no)."""
        keys = F.transform(parents, _sibling_sort_key)
        base_keys = F.transform(keys, lambda key: key - key % _NODE_LIMIT)
        starts = F.when(place == "before", base_keys).otherwise(keys)
        ends = F.when(
            place == "before", F.transform(keys, lambda key: key - 1)
        ).otherwise(F.transform(base_keys, lambda key: key + _NODE_LIMIT - 1))

        def lookup_in_ranges(sorted_keys: Column) -> Column:
            sibling_keys = _filter_by_mask(
                sorted_keys, _in_intervals(sorted_keys, starts, ends)
            )
            return F.transform(
                sibling_keys,
                lambda key: F.get("elements", (key % _NODE_LIMIT - 1).cast("int")),
            )

        all_keys = F.sort_array(F.transform("elements", _sibling_sort_key))
        return F.when(F.size(parents) > 0, let(all_keys, lookup_in_ranges)).otherwise(
            F.array()
        )

    def resolve_containers(landmarks: Column) -> Column:
        parents = F.array_compact(F.transform(landmarks, parent))
        return (
            F.when(place == "inside", landmarks)
            .when(place == "around", F.array_compact(F.transform(parents, parent)))
            .otherwise(let(parents, find_siblings))
        )

    return let(_matching_elements(selector["landmark"]), resolve_containers)


def _below(elements: Column, containers: Column, wanted: bool = True) -> Column:
    """Keep ``elements`` with an ancestor in ``containers`` (without one if ``wanted`` is false)."""
    mask = _in_intervals(
        elements["node_no"], containers["node_no"], containers["last_no"]
    )
    return _filter_by_mask(
        elements, F.transform(mask, lambda is_inside: is_inside == wanted)
    )


def _in_intervals(positions: Column, starts: Column, ends: Column) -> Column:
    """Return whether each of the sorted ``positions`` lies in any interval ``(start, end]``.

    A position does if more intervals have started than ended before it. Counting both with a
    sort-merge avoids comparing every link on a long library page with every card.
    """

    def merged_indices(bounds: Column) -> Column:
        position_keys = F.transform(positions, lambda position: position * 2)
        bound_keys = F.transform(bounds, lambda bound: bound * 2 + 1)
        merged = F.sort_array(F.concat(position_keys, bound_keys))
        return F.array_compact(
            F.transform(merged, lambda key, idx: F.when(key % 2 == 0, idx))
        )

    return F.zip_with(
        merged_indices(starts),
        merged_indices(ends),
        lambda started, ended: started > ended,
    )


def _filter_by_mask(items: Column, mask: Column) -> Column:
    return F.array_compact(
        F.zip_with(mask, items, lambda keep, item: F.when(keep, item))
    )


def _sibling_sort_key(element: Column) -> Column:
    return (
        F.zeroifnull(element["parent_no"]).cast("long") * _NODE_LIMIT
        + element["node_no"]
    )
