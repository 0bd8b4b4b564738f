"""Tests for CSS and XPath selector matching and for visibility-aware page parsing."""

import random
from types import SimpleNamespace

import pytest
from clipkeep.plans.pages import rendered_page_readings
from clipkeep.plans.selectors import path_selector_hits
from clipkeep.rules import PageRules, Rules
from clipkeep.sources.store import read_output
from tests import brute_force as slow
from tests.support import assert_rows, read_rows, write_tables

PAGE = (
    '<ul id="top" class="a\tb\xa0c" lang=en-GB><li>one</li><li data-x="">  two  words </li><p></p>'
    '<li><a href="/x.mp4">it\'s</a> four</li></ul><button disabled>5</button><B class="x:y"></B>'
)
# Node numbers in PAGE: 1 ul, 2 li, 3 li, 4 p, 5 li, 6 a, 7 button, 8 b.
EXPECTED_MATCHES = {
    "UL > LI": [2, 3, 5],
    "#top a, ul + *": [6, 7],
    "li + li": [3],
    "ul ~ *": [7, 8],
    ".a": [1],
    ".b": [],
    r".x\:y": [8],
    "[lang|=en][class~='a']": [1],
    '[href$=".mp4"][href^="/"]': [6],
    "[href*='X']": [],
    "[data-x]": [3],
    "[data-x=''], [data-x^=''] ~ p": [3],
    "ul :not(li):not([href])": [4],
    "li:nth-child(even)": [3, 5],
    "ul > :nth-last-child(-n + 2)": [4, 5],
    "li:nth-of-type(3) > :only-child": [6],
    ":root:last-child, p:empty": [4, 8],
    "button:disabled, a:link, li:hover, li::before": [6, 7],
    " ".join(["*"] * 300): [],
    "/ul/li[2]": [3],
    "//li[last()]/a | //p": [4, 6],
    "//li[@data-x or text()='one'][2]": [3],
    "//li[2][text()='one']": [],
    "//*[normalize-space()='two words']": [3],
    "//li[not(text()='one' or @data-x) and contains(., \"it's\")]": [5],
    "//*[@class!='x:y']": [1],
    "//*[starts-with(@href, '/') or string-length(text()) = 1]": [6, 7],
    "//*[not(text())]": [1, 4, 8],
    "//a/../../../button": [7],
    "//ul/..": [],
    "//a" + "/../a" * 100: [6],
}
INVALID_SELECTORS = [
    *[
        "",
        "a >",
        "> a",
        "a,,b",
        "a[href!='x']",
        "a[href=/x]",
        "a:not(b c)",
        "a:made-up",
        ".1",
    ],
    *["//", "//a[", "//a[@b=]", "//a/sideways::b", "//a/@href", "//a[" + "(" * 5_000],
]


def make_path_rules(selectors):
    return Rules(pages=PageRules(path_rules=tuple(selectors)))


def add_root_node(nodes):
    root = SimpleNamespace(number=0, tag=None, ancestors=[])
    for node in nodes:
        node.ancestors = [*node.ancestors, root]
    return [root, *nodes]


def make_tag_predicate(tag, predicate=bool):
    return (
        lambda node: node.tag is not None and tag in ("*", node.tag) and predicate(node)
    )


def test_valid_selectors_match_and_invalid_selectors_are_reported(
    spark, tmp_path, out_dir
):
    input_dir = write_tables(
        tmp_path, video_pages=[{"html": PAGE}, {"html": None}, {"html": "<a <"}]
    )
    hits_df = path_selector_hits(
        spark,
        input_dir,
        out_dir,
        make_path_rules([*EXPECTED_MATCHES, *INVALID_SELECTORS]),
    )
    hits_by_rank = slow.group_rows(hits_df.where("page_id = 1").collect(), "rule_rank")
    matched_nodes = (
        [hit.node_no for hit in hits_by_rank.pop((n + 1,), [])]
        for n in range(len(EXPECTED_MATCHES))
    )
    assert (
        dict(zip(EXPECTED_MATCHES, matched_nodes)) == EXPECTED_MATCHES
        and not hits_by_rank
    )
    skipped_df = read_output(spark, f"{out_dir}/skipped_rules").where("reason <> ''")
    assert_rows(
        skipped_df.select("rule_rank", "rule"),
        enumerate(INVALID_SELECTORS, len(EXPECTED_MATCHES) + 1),
    )


def test_title_and_control_extraction_ignores_hidden_elements(spark, tmp_path):
    body = "<h1 class=x>First</h1><h2>Second</h2>"
    # Some of these stylesheets are deliberately malformed.
    expected_by_html = {
        None: (0, None, None, None, None),
        "<h1> Tri<i hidden>cky <b>bit</b></i>p<br hidden> é </h1>": (
            3,
            "Trip é",
            1,
            None,
            None,
        ),
        '<p style="a:b; DISPLAY : none !important"><h1>No</h1></p>': (
            2,
            None,
            None,
            None,
            None,
        ),
        '<h1 style="x-display:none;/*;display:none*/">Trip</h1>': (
            0,
            "Trip",
            1,
            None,
            None,
        ),
        f"<style>@import 'a';a:hover,.x{{visibility:hidden}}</style>{body}": (
            1,
            "Second",
            2,
        ),
        f"<style>}} h2[{{display:none}} /*}}*/ h1{{display:none</style>{body}": (
            1,
            "Second",
            2,
        ),
        f"<style>@media screen{{h1{{content:'}}';display:none}}}}</style>{body}": (
            1,
            "Second",
            2,
        ),
        f"<style>@media print{{h1{{display:none}}}}</style>{body}": (0, "First", 1),
        f"<!--<style>h1{{display:none}}</style>-->{body}": (0, "First", 1),
        "<span hidden>Download</span><span>Download</span><a>Download</a>": (
            1,
            None,
            None,
            4,
            3,
        ),
        "<button disabled>Download</button><a disabled>download</a>": (
            0,
            None,
            None,
            5,
            2,
        ),
    }
    input_dir = write_tables(
        tmp_path, video_pages=[{"html": html} for html in expected_by_html]
    )
    expected = (
        (page_id, *row, None, None)[:6]
        for page_id, row in enumerate(expected_by_html.values(), 1)
    )
    assert_rows(rendered_page_readings(spark, input_dir), expected)


def test_rendered_page_readings_match_brute_force(spark, data_dir):
    pages = read_rows(data_dir, "video_pages")
    expected = [
        (page.page_id, *slow.analyze_visible_content(page.html)) for page in pages
    ]
    assert any(row[1] for row in expected)
    assert_rows(rendered_page_readings(spark, data_dir), expected)
