"""Unit tests for the HTML parser. All malformed markup here is synthetic."""

import subprocess
import sys
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from clipkeep.functions.markup import parse_batches


def parse(html):
    batch = pa.record_batch({"html": pa.array([html and html.encode()], pa.binary())})
    (page,) = next(parse_batches([batch])).to_pylist()
    for element in page["elements"]:
        element["attrs"] = dict(element["attrs"])
        element["text"] = page["page_text"][
            element["text_from"] : element["text_to"]
        ].decode()
    return page["elements"]


def parse_outline(html):
    return [
        (element["tag"], element["parent_no"], element["text"])
        for element in parse(html)
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, []),
        ("only text", []),
        ("<P>a<p>b", [("p", None, "ab"), ("p", 1, "b")]),
        ("<a><b>x</a>y</b><i>", [("a", None, "x"), ("b", 1, "x"), ("i", None, "")]),
        ("<p><br>a</br><b/>c", [("p", None, "ac"), ("br", 1, ""), ("b", 1, "")]),
        ("<a href=/x/>y", [("a", None, "y")]),
        ("<p>a<!-- <b> -->c<!-->d<!-- <i>", [("p", None, "acd")]),
        ("<p><script>'</p><b>'</SCRIPT >a", [("p", None, "a"), ("script", 1, "")]),
        ("<p><script/><b>a", [("p", None, "a"), ("script", 1, ""), ("b", 1, "a")]),
        ("<p><style><b>", [("p", None, ""), ("style", 1, "")]),
        ("<p>1 < 2 &amp;lt; <3", [("p", None, "1 < 2 &lt; <3")]),
        ('<p>a<a href="/cut', [("p", None, "a")]),
    ],
)
def test_nesting_and_text(html, expected):
    assert parse_outline(html) == expected


def test_attributes():
    (link,) = parse(
        """<a ID=1 id=2 hidden title = "a > 'b'" href='?a&amp;b&copy=1&#65;&lt'>"""
    )
    assert link["attrs"] == {
        "id": "1",
        "hidden": "",
        "title": "a > 'b'",
        "href": "?a&b&copy=1A<",
    }


def test_lead_text_is_the_first_direct_text_node():
    lead_texts = [
        element["lead_text"] for element in parse("<p><i></i> a <!---->b<b>c</b>d</p>")
    ]
    assert lead_texts == [" a ", "", "c"]


def test_invalid_character_references_are_replaced():
    assert parse_outline(f"<p>&#{'9' * 5000};&#xD800;") == [
        ("p", None, "\N{REPLACEMENT CHARACTER}" * 2)
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"<<>>/=\"' &#;!-aé1", "script", "</a>", "<a>"]), max_size=30
    )
)
def test_arbitrary_input_produces_a_well_formed_tree(tokens):
    elements = parse("".join(tokens))
    for node_no, element in enumerate(elements, 1):
        assert element["node_no"] == node_no <= element["last_no"] <= len(elements)
        if element["parent_no"]:
            parent = elements[element["parent_no"] - 1]
            assert (
                parent["node_no"] < node_no and element["last_no"] <= parent["last_no"]
            )
            assert element["text"] in parent["text"]


def test_parser_unpickles_without_clipkeep_installed():
    script = "import pickle, sys; sys.modules['clipkeep'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(parse_batches),
        check=True,
    )


def test_unmatched_end_tags_do_not_slow_down_parsing():
    def measure_cpu_seconds(end_tag):
        start_time = time.process_time()
        assert len(parse("<li>" * 40_000 + end_tag * 40_000)) == 40_000
        return time.process_time() - start_time

    assert measure_cpu_seconds("</x>") < 3 * measure_cpu_seconds("</li>")
