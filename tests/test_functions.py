"""Edge-case tests for column expressions."""

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from clipkeep.functions import ledger, names, text, units, urls
from clipkeep.rules import NameRules, UrlRules
from tests import brute_force as slow
from tests.support import SITE, START, assert_rows, at, video


def assert_expression_results(spark, expression, cases, data_type="string"):
    """Assert that ``expression`` over column ``x`` maps each key of ``cases`` to its value."""
    df = spark.createDataFrame([(case,) for case in cases], f"x {data_type}")
    assert_rows(df.select("x", expression), cases.items())


def test_strip_removes_only_unicode_whitespace(spark):
    padded = "\t\r \N{NO-BREAK SPACE}a  b\N{IDEOGRAPHIC SPACE}\n"
    unchanged = "\N{ZERO WIDTH SPACE}a"
    assert_expression_results(
        spark,
        text.strip("x"),
        {padded: "a  b", unchanged: unchanged, " ": "", None: None},
    )
    assert_expression_results(
        spark, text.is_blank("x"), {padded: False, " ": True, "": True, None: True}
    )


def test_empty_rule_lists_match_nothing(spark):
    assert_expression_results(spark, text.contains_any("x", ()), {"a": False})
    assert_expression_results(spark, text.rank_in("x", ()), {"a": None})
    assert_expression_results(spark, names.is_media("x", ()), {"a.mp4": False})


def test_trigrams_count_code_points(spark):
    cases = {
        "ab": [],
        "aaaa": ["aaa"],
        "a🎬b\n": ["a🎬b", "🎬b\n"],
        "🎬🎬ab": ["🎬🎬a", "🎬ab"],
    }
    assert_expression_results(spark, text.trigrams("x"), cases)


def test_video_id_and_slash_count(spark):
    cases = {
        video("a?b=c#d"): ("a?b=c#d", 4),
        "a/": ("", 1),
        "a": ("a", 0),
        None: (None, None),
    }
    assert_expression_results(
        spark, F.struct(urls.video_id("x"), urls.slash_count("x")), cases
    )


def test_classify_link(spark):
    cases = {
        None: "empty",
        "": "empty",
        " ": "not_video",
        f"{SITE}/VIDEO/abcde": "not_video",
        f"{SITE}/videos/abcde": "not_video",
        video("mine"): "listing",
        f"{SITE}/dashboard/video/abcde": "listing",
        video("abcde/"): "no_id",
        video("abc"): "no_id",
        video("abcd"): "rejected",
        f"{SITE}/watch/mine1": "rejected",
        "a/b/video/abcde": "rejected",
        "a/b/c/video/abcde": "valid",
        video("ab?c="): "valid",
    }
    assert_expression_results(spark, urls.classify_link("x", UrlRules()), cases)


def test_link_rules_are_configurable(spark):
    rules = UrlRules(video_paths=("/clip/",), min_id_length=6, min_slashes=2)
    cases = {
        "/clip/abcdef": "valid",
        "/clip/abcde": "rejected",
        video("abcdef"): "not_video",
    }
    assert_expression_results(spark, urls.classify_link("x", rules), cases)


def test_resolve_matches_rfc_3986_examples(spark):
    cases = {
        "g:h": "g:h",
        "http:g": "http:g",
        "g": "http://a/b/c/g",
        "./g/.": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/./x": "http://a/b/c/g#s/./x",
        None: None,
    }
    assert_expression_results(
        spark, urls.resolve(F.lit("http://a/b/c/d;p?q"), F.col("x")), cases
    )


def test_resolve_matches_reference_on_random_links(spark):
    rng = random.Random(3)
    tokens = ["/", "/", "/", ".", "..", "a", "É", "?", "#", ":", " ", "\n", "%2f"]

    def make_random_link():
        return "".join(rng.choices(tokens, k=rng.randint(0, 7)))

    pairs = [
        (
            rng.choice(["Ht://h", "x://h/", "x://", ""]) + make_random_link(),
            make_random_link(),
        )
        for _ in range(4000)
    ]
    df = spark.createDataFrame(pairs, "base string, href string")
    assert_rows(
        df.select("*", urls.resolve(F.col("base"), F.col("href"))),
        ((base, href, slow.resolve_url(base, href)) for base, href in pairs),
    )


def test_file_name_parts(spark):
    cases = {
        "a.b.mp4": ("a.b", "mp4"),
        "mp4": ("mp4", ""),
        ".mp4": ("", "mp4"),
        "a.": ("a", ""),
    }
    assert_expression_results(
        spark, F.struct(names.stem("x"), names.extension("x")), cases
    )
    assert_expression_results(
        spark, names.base_name("x"), {"/v/a b.mp4": "a b.mp4", "a": "a"}
    )


def test_quality_markers_are_stripped_sequentially(spark):
    cases = {
        "a_FULL_HD": "a",
        "a_HD_b": "a_b",
        "a_FU_HQLL": "a",
        "a_H_FULLD": "a_HD",
        "a_hd": "a_hd",
    }
    assert_expression_results(
        spark, names.strip_quality_markers(F.col("x"), NameRules()), cases
    )


def test_only_one_trailing_copy_suffix_is_stripped(spark):
    cases = {
        "a (1) (22)": "a (1)",
        "a(1)": "a(1)",
        "a (1) b": "a (1) b",
        "a (1)\n": "a (1)\n",
    }
    assert_expression_results(spark, names.strip_copy_suffix(F.col("x")), cases)


def test_generic_titles(spark):
    cases = {
        "BEZ NÁZVU": True,
        "ab": True,
        "🎬🎬": True,
        "abc": False,
        "Videos": False,
        None: None,
    }
    assert_expression_results(spark, names.is_generic("x", NameRules()), cases)


def test_normalize_name(spark):
    decomposed = "CAFE\N{COMBINING ACUTE ACCENT}"
    cases = {decomposed: "café", 'A /\\:*?"<>|b': "a" + "_" * 10 + "b", None: None}
    assert_expression_results(spark, names.normalize_name(F.col("x")), cases)


def test_ledger_lines_split_at_the_first_separator(spark):
    cases = {
        " u | f|g\r": ("u ", " f|g"),
        "|": ("", ""),
        "u": (None, None),
        None: (None, None),
    }
    assert_expression_results(spark, F.struct(*ledger.parse_line("x").values()), cases)


def test_bytes_to_gib_rounds_half_to_even(spark):
    eighth_gib, one_eib = 2**27, 2**60
    cases = {0: 0.0, eighth_gib: 0.12, eighth_gib + 1: 0.13, 3 * eighth_gib: 0.38}
    cases[one_eib + eighth_gib + 1] = 2**30 + 0.13
    assert_expression_results(spark, units.bytes_to_gib(F.col("x")), cases, "bigint")


def test_time_functions_ignore_session_time_zone(spark):
    time_funcs = (units.micros, units.hour_start, units.week_start, units.month_start)
    end_of_1969 = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    cases = {
        at(1800): (1_710_037_800_000_000, START, date(2024, 3, 4), date(2024, 3, 1)),
        end_of_1969: (
            -1,
            datetime(1969, 12, 31, 23),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ),
    }
    assert_expression_results(
        spark, F.struct(*(func("x") for func in time_funcs)), cases, "timestamp_ntz"
    )
