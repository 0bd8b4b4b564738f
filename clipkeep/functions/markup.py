"""Parse HTML into elements. This is the only parsing step that needs a stack, so it runs in Python.

All downstream page queries are Spark expressions over the two columns produced here (see
:mod:`clipkeep.functions.selectors`). Each element stores offsets into the page text instead of a
copy, so the output size stays proportional to the page size regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from html.entities import html5

import pyarrow as pa

from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# last_no is the last descendant's node_no; text_from and text_to are byte offsets in page_text.
ELEMENT_TYPE = (
    "struct<tag:string,attrs:map<string,string>,node_no:int,parent_no:int,last_no:int,"
    "text_from:int,text_to:int,lead_text:string>"
)
PARSED_SCHEMA = f"elements array<{ELEMENT_TYPE}>, page_text binary"

# Elements that never have content in HTML.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_TAG_BODY = rb"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rb"""(<(?:
        (?i:script)(?=[\s/>])%(body)b(?<!/)> .*? (?=</(?i:script)[\s/>]|\Z)
      | (?i:style)(?=[\s/>])%(body)b(?<!/)> .*? (?=</(?i:style)[\s/>]|\Z)
      | [A-Za-z]%(body)b>?
      | !--(?:-?>|.*?(?:-->|\Z))
      | [/!?][^>]*>?
    ))""" % {b"body": _TAG_BODY},
    re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(rb"<(/?)([A-Za-z][^\s/>]*+)(%b)>" % _TAG_BODY)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)", re.ASCII)
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{64,};?")

_START_TAG = pa.struct(
    [("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string()))]
)
_OPENS, _EMPTY, _CLOSES, _IGNORED = range(4)
_PAGES_PER_BATCH = 512


def _decode(text: str) -> str:
    return html.unescape(_OVERLONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", text))


def _decode_attribute_entity(entity: re.Match[str]) -> str:
    """Decode an entity in an attribute. Unlike in text, query params like '&copy=1' are kept."""
    return (
        _decode(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]
    )


class _TagCache(dict):
    """Cache of markup token to (token type, tag, ``start_tags`` index); each is parsed once."""

    def __init__(self) -> None:
        self.start_tags: list[tuple[str, list[tuple[str, str]]]] = []

    def __missing__(self, token: bytes) -> tuple[int, str, int]:
        self[token] = parsed = self._read(token)
        return parsed

    def _read(self, token: bytes) -> tuple[int, str, int]:
        match = _TAG.match(token)
        if not match:
            return _IGNORED, "", 0
        tag = match[2].decode().lower()
        body = match[3].decode()
        if match[1]:
            return _CLOSES, tag, 0
        attrs: dict[str, str] = {}
        unquoted = ""
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(body):
            value = double_quoted or single_quoted or unquoted
            attrs.setdefault(name.lower(), _ENTITY.sub(_decode_attribute_entity, value))
        self_closing = body.endswith("/") and not (unquoted and body.endswith(unquoted))
        self.start_tags.append((tag, list(attrs.items())))
        return (
            _EMPTY if self_closing or tag in _VOID_TAGS else _OPENS,
            tag,
            len(self.start_tags) - 1,
        )


def _parse_pages(pages: list[bytes | None]) -> list[pa.Array]:
    """Parse a batch of HTML pages into the ``PARSED_SCHEMA`` columns."""
    tag_cache = _TagCache()
    tag_ids, node_nos, parent_nos, last_nos, text_starts, text_ends, lead_texts = (
        [] for _ in range(7)
    )
    offsets, page_texts = [0], []
    for page in pages:
        base_idx = len(tag_ids) - 1
        text = bytearray()
        node_count = 0
        node_stack = []
        tag_stack = []
        open_counts = defaultdict(int)
        tokens = iter(_MARKUP.split(page or b""))
        next(tokens)
        for markup, text_chunk in zip(tokens, tokens):
            token_type, tag, tag_id = tag_cache[markup]
            if token_type <= _EMPTY:
                node_count += 1
                tag_ids.append(tag_id)
                node_nos.append(node_count)
                parent_nos.append(node_stack[-1] if node_stack else None)
                last_nos.append(node_count)
                text_starts.append(len(text))
                text_ends.append(len(text))
                lead_texts.append(b"")
                if token_type == _OPENS:
                    node_stack.append(node_count)
                    tag_stack.append(tag)
                    open_counts[tag] += 1
            elif token_type == _CLOSES and open_counts[tag]:
                closed_tag = None
                while closed_tag != tag:
                    closed_tag = tag_stack.pop()
                    idx = base_idx + node_stack.pop()
                    last_nos[idx], text_ends[idx] = node_count, len(text)
                    open_counts[closed_tag] -= 1
            if text_chunk and node_stack:
                if b"&" in text_chunk:
                    text_chunk = _decode(text_chunk.decode()).encode()
                text += text_chunk
                idx = base_idx + node_stack[-1]
                lead_texts[idx] = lead_texts[idx] or text_chunk
        for node_no in node_stack:
            last_nos[base_idx + node_no], text_ends[base_idx + node_no] = (
                node_count,
                len(text),
            )
        offsets.append(len(tag_ids))
        page_texts.append(text)

    start_tags = pa.array(tag_cache.start_tags, _START_TAG).take(
        pa.array(tag_ids, pa.int32())
    )
    fields = {
        "tag": start_tags.field("tag"),
        "attrs": start_tags.field("attrs"),
        "node_no": pa.array(node_nos, pa.int32()),
        "parent_no": pa.array(parent_nos, pa.int32()),
        "last_no": pa.array(last_nos, pa.int32()),
        "text_from": pa.array(text_starts, pa.int32()),
        "text_to": pa.array(text_ends, pa.int32()),
        "lead_text": pa.array(lead_texts, pa.string()),
    }
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [
        pa.ListArray.from_arrays(offsets, elements),
        pa.array(page_texts, pa.binary()),
    ]


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the UTF-8 bytes in ``html`` with the ``PARSED_SCHEMA`` columns, for ``mapInArrow``."""
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH)
            elements, page_text = _parse_pages(pages["html"].to_pylist())
            parsed = pages.append_column("elements", elements).append_column(
                "page_text", page_text
            )
            yield parsed.drop_columns("html")


def extract_style_sheets(page: bytes) -> tuple[str, ...]:
    """Return the content of each ``style`` element in the page."""
    tags = (
        _TAG.match(markup) for markup in _MARKUP.findall(page) if markup[1] in b"sS"
    )
    style_tags = (tag for tag in tags if tag and tag[2].lower() == b"style")
    return tuple(tag.string[tag.end() :].decode() for tag in style_tags)
