"""Evaluate element paths of any length as a single Spark array expression over a parsed page.

Paths are passed as data, so they can come from a user's rule or from the page's own style sheet,
and the query plan does not grow with them. The expression folds over the steps, accumulating the
sorted numbers of the current context nodes; node 0 is the document root.

Each step is a structural join. When keyed by document order, or by parent and then document order,
the nodes on an axis of any node form a contiguous range. A candidate lies in some range if more
ranges start at or before it than end before it, which takes two binary searches to check. The cost
of a step is therefore independent of how many routes reach an element, and it avoids comparing
every card on a page with every link.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from clipkeep.functions.selectors import let

_PREDICATE_TYPE = (
    "struct<subject:string,comparison:string,value:string,attribute:string,number:int,stride:int,"
    "squeezed:boolean,negated:boolean>"
)
_STEP_TYPE = f"struct<axis:string,tag:string,clauses:array<array<{_PREDICATE_TYPE}>>,position:int>"
PATHS_TYPE = f"array<array<{_STEP_TYPE}>>"

_NODE_LIMIT = 2**31

# A key is a weighted sum of node_no, parent_no, last_no and the constant 1.
_NODE, _PARENT, _LAST, _ONE = np.eye(4, dtype=np.int64)
_PARENT_KEY_WEIGHTS = _NODE_LIMIT * _PARENT
_SIBLING = _PARENT_KEY_WEIGHTS + _NODE
_BEYOND = (_NODE_LIMIT - 1) * _ONE
# Key weights per axis: first and last key of a context node's range, then a candidate's low and
# high key.
_AXES = {
    "self": (_NODE, _NODE, _NODE, _NODE),
    "parent": (_PARENT, _PARENT, _NODE, _NODE),
    "child": (_NODE_LIMIT * _NODE, _NODE_LIMIT * _NODE + _BEYOND, _SIBLING, _SIBLING),
    "descendant": (_NODE + _ONE, _LAST, _NODE, _NODE),
    "descendant-or-self": (_NODE, _LAST, _NODE, _NODE),
    "ancestor": (_NODE, _NODE, _NODE + _ONE, _LAST),
    "ancestor-or-self": (_NODE, _NODE, _NODE, _LAST),
    "following-sibling": (
        _SIBLING + _ONE,
        _PARENT_KEY_WEIGHTS + _BEYOND,
        _SIBLING,
        _SIBLING,
    ),
    "preceding-sibling": (_PARENT_KEY_WEIGHTS, _SIBLING - _ONE, _SIBLING, _SIBLING),
    "following": (_LAST + _ONE, _BEYOND, _NODE, _NODE),
    "preceding": (0 * _ONE, _NODE - _ONE, _LAST, _LAST),
}
_FIRST_KEY, _LAST_KEY, _LOW_KEY, _HIGH_KEY = range(4)


def find(paths: Column) -> Column:
    """Return the sorted, distinct node numbers of the elements matched by any of ``paths``."""
    matched_nodes = F.flatten(F.transform(paths, _evaluate_steps))
    return F.sort_array(F.array_except(matched_nodes, F.array(F.lit(0))))


def element(node: Column) -> Column:
    """Look up an element by node number. Return null for the document root."""
    return F.get("elements", node - 1)


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the entries of a sorted array that are less than ``value``, using binary search."""

    def bisect_step(count: Column, exponent: Column) -> Column:
        probe = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_values, probe - 1) < value, probe).otherwise(count)

    max_exponent = F.log2(F.size(sorted_values) + 1).cast("int")
    return F.aggregate(
        F.sequence(max_exponent, F.lit(0), F.lit(-1)), F.lit(0), bisect_step
    )


def _evaluate_steps(steps: Column) -> Column:
    axes_json = json.dumps(_AXES, default=np.ndarray.tolist)
    axes = F.from_json(F.lit(axes_json), "map<string,array<array<bigint>>>")

    def apply_step(nodes: Column, step: Column) -> Column:
        def join(axis: Column, candidates: Column) -> Column:
            position = step["position"]
            selected = _select_at_position(nodes, axis, candidates, position)
            return F.when(
                position == 0, _filter_by_axis(nodes, axis, candidates)
            ).otherwise(selected)

        joined = F.zip_with(
            F.array(axes[step["axis"]]), F.array(_candidate_nodes(step)), join
        )[0]
        return F.when(F.size(nodes) > 0, joined).otherwise(nodes)

    return F.aggregate(steps, F.array(F.lit(0)).cast("array<int>"), apply_step)


def _filter_by_axis(nodes: Column, axis: Column, candidates: Column) -> Column:
    def join(range_starts: Column, range_ends: Column) -> Column:
        def is_on_axis(candidate: Column) -> Column:
            start_count = count_below(
                range_starts, _key(candidate, axis[_HIGH_KEY]) + 1
            )
            return start_count > count_below(
                range_ends, _key(candidate, axis[_LOW_KEY])
            )

        return F.filter(candidates, is_on_axis)

    bounds = (
        F.array(_sorted_keys(nodes, axis[bound])) for bound in (_FIRST_KEY, _LAST_KEY)
    )
    return F.zip_with(*bounds, join)[0]


def _select_at_position(
    nodes: Column, axis: Column, candidates: Column, position: Column
) -> Column:
    low, high = axis[_LOW_KEY], axis[_HIGH_KEY]

    def select_per_node(keys: Column) -> Column:
        def select_in_range(first: Column, last: Column) -> Column:
            def is_on_axis(candidate: Column) -> Column:
                return (first <= _key(candidate, high)) & (_key(candidate, low) <= last)

            boundary_idx = count_below(
                keys, F.when(position > 0, first).otherwise(last + 1)
            )
            key = F.get(keys, boundary_idx + position - (position > 0).cast("int"))
            by_search = let(
                key, lambda k: F.when(k.between(first, last), k % _NODE_LIMIT)
            )
            # Keys based on last_no are not in document order, so fall back to a linear scan.
            by_scan = F.try_element_at(F.filter(candidates, is_on_axis), position)
            return F.when(high[2] == 0, by_search.cast("int")).otherwise(by_scan)

        return F.zip_with(
            _node_keys(nodes, axis[_FIRST_KEY]),
            _node_keys(nodes, axis[_LAST_KEY]),
            select_in_range,
        )

    selected = let(_sorted_keys(candidates, low), select_per_node)
    return F.sort_array(F.array_distinct(F.array_compact(selected)))


def _sorted_keys(nodes: Column, weights: Column) -> Column:
    return F.sort_array(_node_keys(nodes, weights))


def _node_keys(nodes: Column, weights: Column) -> Column:
    return F.transform(nodes, lambda node: _key(node, weights))


def _key(node: Column, weights: Column) -> Column:
    elem = element(node)
    parent_no = F.coalesce(elem["parent_no"], F.least(node - 1, F.lit(0)))
    last_no = F.coalesce(elem["last_no"], F.size("elements"))
    return (
        weights[0] * node + weights[1] * parent_no + weights[2] * last_no + weights[3]
    )


def _candidate_nodes(step: Column) -> Column:
    tag = step["tag"]

    def matches_step(elem: Column) -> Column:
        def matches_clause(clause: Column) -> Column:
            return F.exists(
                clause, lambda pred: _evaluate_predicate(elem, pred) != pred["negated"]
            )

        return ((elem["tag"] == tag) | (tag == "*")) & F.forall(
            step["clauses"], matches_clause
        )

    all_nodes = F.sequence(F.lit(0), F.size("elements"))
    return F.when(tag.isNull(), all_nodes).otherwise(
        F.filter("elements", matches_step)["node_no"]
    )


def _evaluate_predicate(elem: Column, predicate: Column) -> Column:
    subject = predicate["subject"]
    comparison = predicate["comparison"]
    value = predicate["value"]
    start = elem["text_from"]
    length = elem["text_to"] - elem["text_from"]
    subjects = {
        "attribute": elem["attrs"][predicate["attribute"]],
        "text": F.when(elem["lead_text"] != "", elem["lead_text"]),
        "string": F.substring("page_text", start + 1, length).cast("string"),
    }
    raw_value = _case_when(subject, subjects, elem["tag"])
    normalized = F.trim(
        F.regexp_replace(F.coalesce(raw_value, F.lit("")), "[ \t\n\r]+", " ")
    )

    def is_counted_sibling(other: Column) -> Column:
        offset = other["node_no"] - elem["node_no"]
        return (
            other["parent_no"].eqNullSafe(elem["parent_no"])
            & F.when(comparison == "nth", offset <= 0).otherwise(offset >= 0)
            & ((subject != "tag") | (other["tag"] == elem["tag"]))
        )

    def matches_nth(delta: Column) -> Column:
        stride = predicate["stride"].cast("long")
        return (delta == 0) | ((delta * stride > 0) & (F.try_mod(delta, stride) == 0))

    def compare(actual: Column) -> Column:
        text = F.coalesce(actual, F.lit(""))
        results = {
            "contains": text.contains(value),
            "word": text.contains(value)
            & F.array_contains(F.split(text, "[ \t\n\f\r]"), value),
            "equals": actual.eqNullSafe(value),
            "longer": F.length(text) > predicate["number"],
            "starts": text.startswith(value),
            "ends": text.endswith(value),
            "differs": actual.isNotNull() & (actual != value),
            "root": elem["parent_no"].isNull(),
            "empty": (elem["last_no"] == elem["node_no"]) & (length == 0),
        }
        return _case_when(comparison, results, actual.isNotNull())

    nth_match = let(
        F.size(F.filter("elements", is_counted_sibling)) - predicate["number"],
        matches_nth,
    )
    value_match = let(
        F.when(predicate["squeezed"], normalized).otherwise(raw_value), compare
    )
    return F.when(comparison.startswith("nth"), nth_match).otherwise(value_match)


def _case_when(key: Column, cases: Mapping[str, Column], default: Column) -> Column:
    expr = F
    for case, result in cases.items():
        expr = expr.when(key == case, result)
    return expr.otherwise(default)
