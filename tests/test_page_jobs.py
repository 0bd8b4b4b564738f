"""Tests for the HTML jobs, compared with a reference tree from the standard library's parser."""

import time
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest

from clipkeep.plans import discovery, layouts, pages, reconcile, selectors, sync
from clipkeep.rules import DEFAULT_RULES, PageRules
from clipkeep.sources.store import read_output
from tests import brute_force as slow
from tests.support import assert_rows, read_rows, run_reference_sql, video, write_tables


@pytest.fixture(scope="module")
def listings(data_dir):
    return slow.read_parsed_pages(data_dir, "listing_pages")


@pytest.fixture(scope="module")
def video_pages(data_dir):
    return slow.read_parsed_pages(data_dir, "video_pages")


@pytest.fixture(scope="module")
def runs(listings):
    return slow.group_rows(listings, "account_id", "run_no")


def get_links(page):
    return [node for node in page.nodes if node.tag == "a" and "href" in node.attrs]


def resolve_video_outcome(folders, run_key, url, nodes):
    nodes = nodes or []
    title = slow.title(nodes)[0]
    method, file_name = folders.match(run_key, url, title)
    outcome = (
        "skipped" if method else "downloaded" if slow.control(nodes)[0] else "failed"
    )
    return title, method, file_name, outcome


def test_page_elements(spark, data_dir, video_pages):
    assert_rows(
        pages.page_elements(spark, data_dir),
        (
            (
                page.page_id,
                n.number,
                n.parent and n.parent.number,
                n.tag,
                n.attrs,
                n.text,
                n.lead,
            )
            for page in video_pages
            for n in page.nodes
        ),
    )


def test_listing_link_hits(spark, data_dir, listings):
    assert_rows(
        pages.listing_link_hits(spark, data_dir),
        (
            (page.page_id, rank, node.number, slow.get_link_url(node, page.page_url))
            for page in listings
            for rank, node in slow.find_link_matches(page)
        ),
    )


def test_page_selector_hits(spark, data_dir, listings):
    hrefs_by_key = defaultdict(list)
    for page in listings:
        for rank, node in slow.find_link_matches(page):
            hrefs_by_key[page.page_id, rank].append(slow.get_link_url(node, None))
    assert_rows(
        selectors.page_selector_hits(spark, data_dir),
        (
            (*key, len(hrefs), len(set(hrefs) - {None}))
            for key, hrefs in hrefs_by_key.items()
        ),
    )


def test_page_flags(spark, data_dir, listings):
    assert_rows(
        pages.page_flags(spark, data_dir),
        (
            (page.page_id, slow.get_page_title(page), *slow.compute_page_flags(page))
            for page in listings
        ),
    )


def test_video_titles(spark, data_dir, video_pages):
    expected = [(page.page_id, *slow.title(page.nodes)) for page in video_pages]
    assert {1, 13, 14, None} <= {rank for *_, rank in expected}
    assert_rows(pages.video_titles(spark, data_dir), expected)


def test_banned_title_words_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, video_pages=[{"html": "<h1>Trip</h1><h2>Day 1: sea</h2>"}]
    )
    rules = replace(DEFAULT_RULES, pages=PageRules(banned_title_words=("Trip",)))
    assert_rows(pages.video_titles(spark, input_dir, rules), [(1, "Day 1: sea", 2)])


def find_controls(parsed_pages, find_control):
    for page in parsed_pages:
        rank, node = find_control(page.nodes)
        yield page.page_id, bool(node), rank, node and node.number, node and node.tag


def test_download_controls(spark, data_dir, video_pages):
    assert_rows(
        pages.download_controls(spark, data_dir),
        find_controls(video_pages, slow.control),
    )


def test_sign_in_controls(spark, data_dir, listings):
    assert_rows(
        pages.sign_in_controls(spark, data_dir),
        find_controls(listings, slow.sign_in_control),
    )


def test_empty_listing_diagnostics(spark, data_dir, listings):
    def build_diagnostics(page):
        links = [
            (slow.get_link_url(node, page.page_url), node.text)
            for node in get_links(page)
        ]
        video_links = [(url, text) for url, text in links if "/video/" in url]
        return (
            page.page_id,
            slow.get_page_title(page),
            len(links),
            len(video_links),
            sum(node.tag == "img" for node in page.nodes),
            [url for url, _ in links[:10]],
            [text[:50] for _, text in links[:10]],
            [url for url, _ in video_links[:10]],
            [text[:30] or "No text" for _, text in video_links[:10]],
        )

    def is_empty(page):
        urls = (
            slow.get_link_url(node, page.page_url)
            for _, node in slow.find_link_matches(page)
        )
        return not any(map(slow.is_candidate, urls))

    expected = map(build_diagnostics, filter(is_empty, listings))
    assert_rows(pages.empty_listing_diagnostics(spark, data_dir), expected)


def test_web_page_links(spark, data_dir):
    expected = []
    for page in slow.read_parsed_pages(data_dir, "pages"):
        for link_no, node in enumerate(get_links(page), 1):
            href = node.attrs["href"].strip()
            url = slow.get_link_url(node, page.url)
            expected.append(
                (page.page_id, link_no, href, url, url.split("/")[-1], node.text[:50])
            )
    assert_rows(pages.web_page_links(spark, data_dir), expected)


def test_choose_listing_page(spark, data_dir, runs):
    expected = []
    for run_key, run_pages in runs.items():
        status, priority, selected_pages = slow.choose_listing(run_pages)
        first_page = (
            (selected_pages[0].page_id, selected_pages[0].page_url)
            if selected_pages
            else (None, None)
        )
        expected.append((*run_key, status, priority, *first_page, len(selected_pages)))
    assert {row[2] for row in expected} == {"signed_out", "landing", "fallback", "none"}
    assert_rows(discovery.choose_listing_page(spark, data_dir), expected)


def test_discover_videos(spark, data_dir, out_dir, runs):
    expected, empty_runs = [], []
    for run_key, run_pages in runs.items():
        urls = slow.candidates(run_pages)
        position_by_url = {
            url: position for position, url in enumerate(filter(slow.is_valid, urls), 1)
        }
        empty_runs += [] if position_by_url else [run_key]
        expected += [
            (
                *run_key,
                url,
                url.rpartition("/")[2],
                url in position_by_url,
                position_by_url.get(url),
                len(position_by_url),
            )
            for url in urls
        ]
    assert_rows(discovery.discover_videos(spark, data_dir, out_dir), expected)
    invalid_df = read_output(spark, f"{out_dir}/invalid_urls")
    assert_rows(invalid_df, (row for row in expected if not row[4]))
    empty_runs_df = read_output(spark, f"{out_dir}/runs_without_videos")
    assert_rows(empty_runs_df.select("account_id", "run_no"), empty_runs)


def test_reconcile_saved_pages(spark, data_dir, out_dir, video_pages):
    folders = slow.Folders(data_dir)
    expected = [
        (
            *key,
            snapshots[-1].page_id,
            *resolve_video_outcome(folders, key[:2], key[2], snapshots[-1].nodes),
        )
        for key, snapshots in slow.group_rows(
            video_pages, "account_id", "run_no", "url"
        ).items()
        if key[2] is not None
    ]
    assert_rows(reconcile.reconcile_saved_pages(spark, data_dir, out_dir), expected)
    failed_df = read_output(spark, f"{out_dir}/failed_videos")
    assert_rows(failed_df, (row for row in expected if row[-1] == "failed"))


def test_sync_saved_runs(spark, data_dir, runs, video_pages):
    folders = slow.Folders(data_dir)
    nodes_by_video = {
        (page.account_id, page.run_no, page.url): page.nodes for page in video_pages
    }
    ledger_additions = slow.group_rows(
        run_reference_sql(data_dir, "update_ledger"), "account_id", "run_no"
    )
    expected = []
    for run_key, run_pages in runs.items():
        urls = slow.candidates(run_pages)
        valid_urls = list(filter(slow.is_valid, urls))
        outcomes = Counter(
            resolve_video_outcome(
                folders, run_key, url, nodes_by_video.get((*run_key, url))
            )[-1]
            for url in valid_urls
        )
        media_sizes = {
            entry.file_name: (entry.size_bytes or 0) * entry.is_file
            for entry in folders.scans[(*run_key, "after")]
            if entry.file_name.endswith(
                tuple(f".{extension}" for extension in slow.MEDIA_EXTENSIONS)
            )
            and not entry.file_name.startswith(".")
        }
        expected.append(
            (
                *run_key,
                slow.choose_listing(run_pages)[0],
                len(urls) - len(valid_urls),
                *(outcomes[name] for name in ("downloaded", "skipped", "failed")),
                len(valid_urls),
                len(ledger_additions[run_key]),
                len(media_sizes),
                sum(media_sizes.values()),
            )
        )
    assert_rows(sync.sync_saved_runs(spark, data_dir), expected)


def test_selector_yield(spark, data_dir, listings):
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for page in (page for page in listings if page.fetched_at):
        hits = [
            (rank, slow.get_link_url(node, page.page_url))
            for rank, node in slow.find_link_matches(page)
        ]
        for rank in range(1, 15):
            selector_hits = [url for hit_rank, url in hits if hit_rank == rank]
            distinct_urls = set(selector_hits) - {None}
            exclusive_urls = distinct_urls - {
                url for hit_rank, url in hits if hit_rank != rank
            }
            for index, count in enumerate(
                (
                    len(selector_hits),
                    bool(selector_hits),
                    len(distinct_urls),
                    len(exclusive_urls),
                )
            ):
                totals[page.fetched_at.date().replace(day=1), rank][index] += count
    expected = ((*key, *counts) for key, counts in totals.items())
    assert_rows(selectors.selector_yield(spark, data_dir), expected)


@pytest.mark.parametrize("rules_per_pass", [1000, 12])
def test_custom_selector_hits(
    spark, data_dir, out_dir, listings, video_pages, rules_per_pass
):
    predicates = {
        "equals": lambda value, needle: value == needle,
        "contains": lambda value, needle: needle in value,
        "word": lambda value, needle: needle in value.split(),
    }
    rules = sorted(
        read_rows(data_dir, "selector_rules"), key=lambda r: (r.rule_rank, r.rule_id)
    )
    valid_rules = [
        r
        for r in rules
        if None not in (r.attr, r.needle) and r.match_kind in predicates
    ]

    def matches_rule(node, rule):
        return (
            (rule.tag is None or node.tag == rule.tag.lower())
            and rule.attr.lower() in node.attrs
            and predicates[rule.match_kind](node.attrs[rule.attr.lower()], rule.needle)
            and (
                rule.inside_class is None
                or any(
                    ancestor.of_class(rule.inside_class) for ancestor in node.ancestors
                )
            )
        )

    best_hits = {}
    for page_kind, parsed_pages in (("listing", listings), ("video", video_pages)):
        for page in parsed_pages:
            for rule in valid_rules:
                if matches := [node for node in page.nodes if matches_rule(node, rule)]:
                    hit = (
                        rule.rule_id,
                        len(matches),
                        matches[0].number,
                        matches[0].text,
                    )
                    best_hits.setdefault((page_kind, page.page_id, rule.rule_set), hit)
    result_df = selectors.custom_selector_hits(spark, data_dir, out_dir, rules_per_pass)
    assert_rows(result_df, ((*key, *hit) for key, hit in best_hits.items()))
    skipped_df = read_output(spark, f"{out_dir}/unusable_rules").select("rule_id")
    assert_rows(
        skipped_df, ((rule.rule_id,) for rule in rules if rule not in valid_rules)
    )


def test_page_layout_drift(spark, data_dir, video_pages):
    pages_by_week = defaultdict(list)
    for page in video_pages:
        if page.html is not None and page.fetched_at:
            pages_by_week[
                page.fetched_at.date() - timedelta(page.fetched_at.weekday())
            ].append(page)
    expected, previous_shares = [], None
    for week, week_pages in sorted(pages_by_week.items()):
        rank_counts = Counter(slow.title(page.nodes)[1] or 0 for page in week_pages)
        shares = [rank_counts[rank] / len(week_pages) for rank in range(15)]
        drift = (
            previous_shares
            and sum(
                abs(current - previous)
                for current, previous in zip(shares, previous_shares)
            )
            / 2
        )
        no_control_count = sum(
            slow.control(page.nodes)[0] is None for page in week_pages
        )
        expected.append(
            (
                week,
                len(week_pages),
                rank_counts[0],
                no_control_count,
                shares.index(max(shares)),
                drift,
            )
        )
        previous_shares = shares
    assert_rows(layouts.page_layout_drift(spark, data_dir), expected)


@pytest.mark.parametrize("closing", ["</div>", ""], ids=["flat", "unclosed"])
def test_large_page_is_parsed_without_truncation(spark, tmp_path, closing):
    card_count = 30_000
    html = "".join(
        f'<div class="video-card"><a href="../video/id{number:06}">Trip {number}</a>{closing}'
        for number in range(card_count)
    )
    page = {"page_url": video("mine"), "url": video("mine"), "html": html}
    input_dir = write_tables(tmp_path, listing_pages=[page], pages=[page])
    hits_by_rank = pages.listing_link_hits(spark, input_dir).groupBy("selector_rank")
    assert_rows(hits_by_rank.count(), [(4, card_count), (10, card_count)])
    last_link_df = pages.web_page_links(spark, input_dir).where(
        f"link_no = {card_count}"
    )
    assert_rows(
        last_link_df.select("link_url", "link_text"),
        [(video("id029999"), "Trip 29999")],
    )


def test_title_extraction_scales_linearly_with_download_labels(spark, tmp_path):
    def measure_seconds(label_count):
        labels = "<div><p><span>Download</span></p></div>" * label_count
        html = f"{labels}<div><p><b>My trip</b></p><p><span>Download</span></p></div>"
        input_dir = write_tables(
            tmp_path / str(label_count), video_pages=[{"html": html}]
        )
        start_time = time.perf_counter()
        assert_rows(pages.video_titles(spark, input_dir), [(1, "My trip", 13)])
        return time.perf_counter() - start_time

    # Comparing every element with every label is quadratic and would take 400 times as long.
    assert 20 * measure_seconds(1_000) > measure_seconds(20_000)
