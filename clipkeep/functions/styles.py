"""Detect the hidden elements of a parsed page and extract its visible text."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import asdict
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clipkeep.functions import paths
from clipkeep.functions.markup import extract_style_sheets
from clipkeep.functions.path_syntax import RuleError, Step, read_css
from clipkeep.functions.selectors import let
from clipkeep.functions.text import strip
from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# These two patterns behave the same in Python's and Spark's regex engines.
_COMMENT = r"(?s)/\*.*?(?:\*/|$)"
_HIDDEN_DECLARATION = r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\s*(?:!\s*important\s*)?(?:;|$)"
_CSS_TOKEN = re.compile(r""""[^"\n]*"|'[^'\n]*'|\\.|[^{};"'\\]+|.""", re.DOTALL)
_SCREEN_MEDIA_QUERY = re.compile(r"(?i)\s*@media\s+(?:only\s+)?(?:all|screen)\s*")


def extract_hidden_paths(html: Column) -> Column:
    """Return the paths hidden by a page's ``style`` elements, as JSON.

    Only pages with a ``style`` element have their HTML sent to the Python UDF.
    """

    @F.arrow_udf("string")
    def parse_styles(pages: pa.Array) -> pa.Array:
        @cache
        def to_paths_json(sheets: tuple[str, ...]) -> str:
            hidden_paths = [
                path for sheet in sheets for path in parse_hidden_selectors(sheet)
            ]
            return json.dumps(hidden_paths, default=asdict)

        return pa.array(
            [to_paths_json(extract_style_sheets(page)) for page in pages.to_pylist()],
            pa.string(),
        )

    styled_html = F.when(html.rlike("(?i)<style"), F.make_valid_utf8(html)).otherwise(
        ""
    )
    return parse_styles(styled_html.cast("binary"))


def parse_hidden_selectors(sheet: str) -> Iterator[list[Step]]:
    """The selectors of a style sheet that set ``display: none`` or ``visibility: hidden``.

    A rule that cannot be read is passed over, as are at-rules other than a plain ``@media screen``.
    """
    preludes, buffer = [], ""
    # Append "}" because the end of a style sheet implicitly closes an unterminated rule.
    for token in (*_CSS_TOKEN.findall(re.sub(_COMMENT, "", sheet)), "}"):
        if token == "{":
            preludes.append(buffer)
        elif token == "}" and preludes:
            selectors = preludes.pop()
            if re.search(_HIDDEN_DECLARATION, buffer) and all(
                map(_SCREEN_MEDIA_QUERY.fullmatch, preludes)
            ):
                with suppress(RuleError):
                    yield from read_css(selectors)
        is_boundary = token in "{}" or (
            token == ";" and buffer.lstrip().startswith("@")
        )
        buffer = "" if is_boundary else buffer + token


def hidden_subtree_roots(css_hidden_nodes: Column) -> Column:
    """Return the hidden elements whose parent is not hidden, in document order.

    An element is hidden by the ``hidden`` attribute, by its inline style, or if its node number is
    in ``css_hidden_nodes``. All its descendants are hidden too, and no rule can override that.
    """

    def is_hidden_by_attribute(element: Column) -> Column:
        style = F.regexp_replace(element["attrs"]["style"], _COMMENT, "")
        return element["attrs"]["hidden"].isNotNull() | style.rlike(_HIDDEN_DECLARATION)

    def find_roots(hidden_nodes: Column) -> Column:
        def drop_nested(ends: Column) -> Column:
            return F.filter(
                hidden_nodes, lambda node, idx: paths.count_below(ends, node) == idx
            )

        ends = F.sort_array(F.transform(hidden_nodes, paths.element)["last_no"])
        return F.transform(let(ends, drop_nested), paths.element)

    attr_hidden_nodes = F.filter("elements", is_hidden_by_attribute)["node_no"]
    return let(
        F.sort_array(F.array_union(attr_hidden_nodes, css_hidden_nodes)), find_roots
    )


def is_visible(element: Column, hidden_roots: Column) -> Column:
    """Return whether an element is outside every hidden subtree (:func:`hidden_subtree_roots`)."""
    node_no = element["node_no"]
    return ~F.exists(
        hidden_roots, lambda root: node_no.between(root["node_no"], root["last_no"])
    )


def visible_text(element: Column, hidden_roots: Column) -> Column:
    """Return an element's stripped text without hidden subtrees (:func:`hidden_subtree_roots`)."""

    def join_visible_parts(inner_roots: Column) -> Column:
        starts = F.array_prepend(inner_roots["text_to"], element["text_from"])
        ends = F.array_append(inner_roots["text_from"], element["text_to"])
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring("page_text", start + 1, end - start),
        )
        return strip(F.array_join(parts.cast("array<string>"), ""))

    def is_inside(root: Column) -> Column:
        return root["node_no"].between(element["node_no"], element["last_no"])

    text = let(F.filter(hidden_roots, is_inside), join_visible_parts)
    return F.when(is_visible(element, hidden_roots), text).otherwise("")
