"""Test sketches, samples and models against error bounds or held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date
from operator import attrgetter
from pathlib import Path

import pytest

from clipkeep.plans import folders, layouts, ledger, library, reviews, selectors
from clipkeep.sources.store import read_output
from clipkeep.sources.tables import get_schema
from tests import brute_force as slow
from tests.support import (
    SITE,
    assert_rows,
    at,
    read_rows,
    run_reference_sql,
    video,
    write_tables,
)


def test_distinct_video_estimates(spark, data_dir, out_dir):
    links = [
        (link.seen_at.date().replace(day=1), link.url, link.account_id)
        for link in read_rows(data_dir, "found_links")
        if slow.is_candidate(link.url) and slow.is_valid(link.url)
    ]

    def expected_distinct(column_index, start_month, end_month):
        exact_count = len(
            {
                link[column_index]
                for link in links
                if start_month <= link[0] <= end_month
            }
        )
        return pytest.approx(exact_count, rel=0.03, abs=1)

    rows = library.approx_distinct_videos(spark, data_dir, out_dir).collect()
    assert sorted(row.month_start for row in rows) == sorted(
        {link[0] for link in links}
    )
    for month, videos, accounts, cumulative_videos in rows:
        assert (videos, accounts) == (
            expected_distinct(1, month, month),
            expected_distinct(2, month, month),
        )
        assert cumulative_videos == expected_distinct(1, date.min, month)
    month_range = date(2024, 6, 1), date(2024, 8, 1)
    assert library.estimate_distinct_counts(
        spark, out_dir, *month_range
    ).first().videos == expected_distinct(1, *month_range)


def test_file_size_quantiles(spark, data_dir):
    scans = slow.group_rows(
        read_rows(data_dir, "folder_entries"), "account_id", "run_no", "phase"
    )
    sorted_keys = sorted(scans, key=lambda key: (key[1], key[2] == "after"))
    latest_scans = {
        key[0]: scans[key] for key in sorted_keys if key[2] in ("before", "after")
    }
    sizes_by_quality = {}
    for entries in latest_scans.values():
        for name, entry in {entry.file_name: entry for entry in entries}.items():
            stem, _, extension = name.rpartition(".")
            is_video = (
                extension in slow.MEDIA_EXTENSIONS and name[0] != "." and entry.is_file
            )
            if is_video and entry.size_bytes is not None:
                quality_tags = [
                    tag for tag in ("_FULL_HD", "_HD", "_HQ", "_FULL") if tag in stem
                ]
                sizes_by_quality.setdefault([*quality_tags, "none"][0], []).append(
                    entry.size_bytes
                )
    rows = folders.approx_file_size_quantiles(spark, data_dir).collect()
    assert {row.quality: row.file_count for row in rows} == {
        q: len(s) for q, s in sizes_by_quality.items()
    }
    for quality, file_count, *estimates in rows:
        sorted_sizes = sorted(sizes_by_quality[quality])
        tolerance = 0.005 * file_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_sizes, estimate) + 1
            max_rank = bisect_right(sorted_sizes, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * file_count
                <= max_rank + tolerance
            )


def test_membership_filter(spark, data_dir, out_dir):
    ledger_keys = {key[:2] for key in slow.Folders(data_dir).line_nos}
    visited_keys = {
        (row.account_id, row.url)
        for row in run_reference_sql(data_dir, "merge_video_catalog")
    }
    rows = ledger.ledger_membership_filter(spark, data_dir, out_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(visited_keys)
    positives = {row[:2] for row in rows if row.maybe_noted}
    assert visited_keys & ledger_keys <= positives and len(
        positives - ledger_keys
    ) <= 0.01 * len(visited_keys - ledger_keys)
    stored_bytes = sum(file.stat().st_size for file in Path(out_dir).rglob("*.parquet"))
    assert stored_bytes < 4 * len(ledger_keys) + 10_000


def test_review_sample_is_uniform_per_stratum_and_independent_of_row_order(
    spark, data_dir, tmp_path
):
    matched_rows = [
        row for row in run_reference_sql(data_dir, "reconcile_library") if row.method
    ]
    sampled_rows = reviews.match_review_sample(spark, data_dir).collect()
    for (method,), rows in slow.group_rows(matched_rows, "method").items():
        stratum = sorted(map(attrgetter(*sampled_rows[0].__fields__[:6]), rows))
        sample = {row[:6]: row[6:] for row in sampled_rows if row.method == method}
        assert len(sample) == min(100, len(rows)) and set(sample) <= set(stratum)
        assert set(sample.values()) == {(len(rows), len(rows) / len(sample))}
        if len(rows) > 100:
            assert 28 <= len(set(sample) & set(stratum[: len(rows) // 2])) <= 72

    tables = {
        name: [vars(row) for row in reversed(read_rows(data_dir, name))] * copies
        for name, copies in (
            ("video_visits", 2),
            ("folder_entries", 2),
            ("ledger_lines", 1),
        )
    }
    assert_rows(
        reviews.match_review_sample(spark, write_tables(tmp_path, **tables)),
        sampled_rows,
    )


def test_learned_scores_rank_held_out_pairs_without_label_leakage(
    spark, sample_dir, tmp_path, out_dir
):
    pairs = read_rows(sample_dir, "match_reviews")
    held_out = [pair for pair in pairs if pair.review_id % 5 == 0]
    rows = reviews.learned_match_scores(spark, sample_dir, out_dir).collect()
    scores = {row.review_id: row.score for row in rows}
    assert set(scores) == {
        p.review_id for p in pairs if p.is_same is None or p.review_id % 5 == 0
    }
    assert all(
        0 <= row.score <= 1 and row.is_match == (row.score >= 0.5) for row in rows
    )

    positives, negatives = (
        [scores[p.review_id] for p in held_out if p.is_same is label]
        for label in (True, False)
    )
    roc_auc = (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )
    assert roc_auc >= 0.86
    metrics = read_output(spark, f"{out_dir}/match_model_quality", "json").first()
    assert metrics.roc_area == pytest.approx(roc_auc)

    for pair in held_out:
        pair.is_same = not pair.is_same
    flipped_labels_dir = write_tables(
        tmp_path, match_reviews=[vars(pair) for pair in reversed(pairs)]
    )
    assert sorted(
        reviews.learned_match_scores(spark, flipped_labels_dir).collect()
    ) == sorted(rows)


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    input_dir = write_tables(tmp_path, match_reviews=[{"url": "", "file_name": ""}])
    assert_rows(reviews.learned_match_scores(spark, input_dir), [(1, 0.5, True)])


def test_layout_clusters_isolate_unhandled_layouts(spark, tmp_path):
    control_html = "<div class=bar><button>Download</button></div>"
    old_layout = "<section><h1>Trip {0}</h1></section>"
    new_layout = "<figure class=hero{0}><figcaption><b data-name>Trip {0}</b></figcaption></figure>"
    templates = (
        [old_layout] * 12
        + [new_layout] * 5
        + [new_layout + "<hr>"] * 2
        + ["<form><input></form>"] * 6
    )
    pages = [
        {
            "fetched_at": at(i),
            "html": f"<nav><i{i}></nav><main>{control_html}{template.format(i)}",
        }
        for i, template in enumerate(templates)
    ]
    clusters_df = layouts.page_layout_clusters(
        spark, write_tables(tmp_path, video_pages=[*pages, {}])
    )
    assert_rows(
        clusters_df.select(
            "gap", "page_count", "variant_count", "first_seen_at", "example_page_id"
        ),
        [
            ("none", 12, 1, at(0), 1),
            ("no_title", 7, 2, at(12), 13),
            ("no_title", 6, 1, at(19), 20),
        ],
    )


def test_formatting_and_rare_variants_do_not_form_separate_clusters(spark, tmp_path):
    template = "<main><section><h1>{}</h1><p>x</p></section><div><button>Download</button></div>{}"
    titles = ["Trip", "<em>Trip</em>", "<b>A <i>trip</i></b>", "A<br>trip"]
    html_pages = [template.format(title, "") for title in titles] * 10 + [
        template.format("Trip", "<hr>")
    ]
    input_dir = write_tables(
        tmp_path, video_pages=[{"html": html} for html in html_pages]
    )
    (cluster,) = layouts.page_layout_clusters(spark, input_dir).collect()
    assert (cluster.page_count, cluster.variant_count) == (41, 2)
    assert "section > h1" in cluster.telling_steps


def test_layout_clusters_cover_every_page(spark, data_dir):
    expected_gaps = {}
    for page in slow.read_parsed_pages(data_dir, "listing_pages"):
        if page.html is not None:
            expected_gaps["listing", page.page_id] = (
                "none" if slow.find_link_matches(page) else "no_links"
            )
    for page in slow.read_parsed_pages(data_dir, "video_pages"):
        missing = [
            f.__name__ for f in (slow.title, slow.control) if f(page.nodes)[0] is None
        ]
        if page.html is not None:
            expected_gaps["video", page.page_id] = (
                f"no_{'_or_'.join(missing)}" if missing else "none"
            )
    rows = layouts.page_layout_clusters(spark, data_dir).collect()
    assert all(
        expected_gaps[row.page_kind, row.example_page_id] == row.gap for row in rows
    )
    actual_gaps = [
        (row.page_kind, row.gap) for row in rows for _ in range(row.page_count)
    ]
    assert sorted(actual_gaps) == sorted(
        (kind, gap) for (kind, _), gap in expected_gaps.items()
    )


def test_learned_selector_extracts_titles_from_unlisted_pages(spark, tmp_path):
    template = "<p class=crumb>Your videos</p><div data-qa=name>Trip {0}</div><i class=x>Trip {1}</i>"
    pages = [
        {"url": video(f"id{n:04}"), "html": template.format(n, n // 3 * 3)}
        for n in range(40)
    ]
    links = (
        f"<a href=/video/id{n:04}>Trip {n}</a><a href=id{n:04}>Edit</a>"
        for n in range(30)
    )
    listing = {"page_url": f"{SITE}/video/mine", "html": "".join(links)}
    tables = {"video_pages": [*pages, {}], "listing_pages": [listing]}
    rules_df = selectors.learn_title_selectors(
        spark, write_tables(tmp_path / "before", **tables)
    )
    (rule,) = rules_df.collect()
    assert rule[:8] == (
        1,
        "learned_titles",
        1,
        "div",
        "data-qa",
        "equals",
        "name",
        None,
    )
    assert (rule.precision_share, rule.held_out_precision, rule.rescued_count) == (
        1,
        1,
        40,
    )

    assert rules_df.columns[:8] == get_schema("selector_rules").names
    input_dir = write_tables(
        tmp_path / "after", **tables, selector_rules=[rule.asDict()]
    )
    hits_df = selectors.custom_selector_hits(spark, input_dir).select(
        "page_id", "full_text"
    )
    assert_rows(hits_df, ((n + 1, f"Trip {n}") for n in range(40)))


def test_learned_selectors_generalize_to_held_out_pages(spark, sample_dir):
    rules = selectors.learn_title_selectors(spark, sample_dir).collect()
    assert sorted(rule.rule_rank for rule in rules) == list(range(1, len(rules) + 1))
    assert all(rule.held_out_precision >= 0.8 for rule in rules)
    assert sum(rule.rescued_count for rule in rules) > 0
