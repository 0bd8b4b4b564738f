"""Small inputs with hand-computed results. Rows that may have duplicates are written twice."""

from datetime import date, datetime

import pytest

from clipkeep.jobs import JOBS
from tests.support import SITE, assert_rows, at, video, write_tables

A, B, C, D, E = (video(letter * 5) for letter in "abcde")
LONG_TITLE = "Summer holiday at the seaside"
GIB = 1024**3


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **tables):
        assert_rows(
            JOBS[job_name](spark, write_tables(tmp_path, copies=2, **tables)), expected
        )

    return assert_job_output


def make_link_rows(*urls, **common_fields):
    return [{"url": url, **common_fields} for url in urls]


def visits(*url_title_pairs, **common_fields):
    return [
        {"url": url, "title": title, **common_fields} for url, title in url_title_pairs
    ]


def make_file_rows(*names, **common_fields):
    return [{"file_name": name, **common_fields} for name in names]


def make_sized_file_rows(sizes, **common_fields):
    return [
        {"file_name": name, "size_bytes": size, **common_fields}
        for name, size in sizes.items()
    ]


def lines(*texts, **common_fields):
    return [{"line": text, **common_fields} for text in texts]


def test_numbered_work_list(check):
    links = make_link_rows(
        B, None, video("abcd"), A, f"{A}?x", f"{SITE}/video/mine/12345"
    )
    links += make_link_rows(B, selector_rank=4) + make_link_rows("junk", run_no=2)
    expected = [
        (1, 1, B, 1, 1, 2, 1, 3),
        (1, 1, A, 4, 1, 1, 2, 3),
        (1, 1, f"{A}?x", 5, 1, 1, 3, 3),
    ]
    check("numbered_work_list", expected, found_links=links)


def test_link_funnel(check):
    short_id_url = video("abcd")
    links = make_link_rows(
        None, E, short_id_url, D, E, video("abc"), C, B, A
    ) + make_link_rows("junk", run_no=2)
    expected = [
        (1, 1, 9, 6, 5, 1, [E, short_id_url, D, C, B], 1, [short_id_url]),
        (1, 2, 1, 0, 0, 0, [], 0, []),
    ]
    check("link_funnel", expected, found_links=links)


def test_url_pattern_verdicts(check):
    patterns = [
        (1, "strict", "allow", "a.b"),
        (2, "strict", "allow", "."),
        (3, "strict", "deny", "%"),
        (4, "open", "allow", ""),
        (5, "open", "deny", "X"),
        (6, "open", "warn", "a"),
    ]
    expected = [
        ("strict", "a.b", 1, None, True),
        ("strict", "aXb", None, None, False),
        ("strict", ".x%", 2, 3, False),
        ("open", "a.b", None, None, True),
        ("open", "aXb", None, 5, False),
        ("open", ".x%", None, None, True),
    ]
    columns = ("pattern_id", "pattern_set", "effect", "needle")
    check(
        "url_pattern_verdicts",
        expected,
        found_links=make_link_rows("a.b", "aXb", ".x%", None),
        url_patterns=[dict(zip(columns, pattern)) for pattern in patterns],
    )


def test_resume_stopped_runs(check):
    check(
        "resume_stopped_runs",
        [(1, 2, D, "not_reached", 1, 2), (1, 2, B, "interrupted", 2, 2)],
        sync_runs=[
            {"ended_at": at(1)},
            {"run_no": 2},
            {"run_no": 3, "ended_at": at(3)},
        ],
        found_links=make_link_rows(E) + make_link_rows(D, A, B, C, "junk", run_no=2),
        video_visits=make_link_rows(D) + make_link_rows(A, B, run_no=2),
        video_pages=make_link_rows(C, run_no=3),
        download_requests=make_link_rows(B, run_no=2, clicked_at=at(2)),
    )


def test_pending_downloads(check):
    latest_visits = visits(
        (B, "x"), (video(""), "Trip"), (A, "Trip"), (C, " "), (D, "Untitled"), run_no=2
    )
    check(
        "pending_downloads",
        [
            (1, B, "Hike", "no_file", 1, 4, "/videos"),
            (1, video(""), "Trip", "no_id", 2, 4, "/videos"),
            (1, C, "", "no_title", 3, 4, "/videos"),
            (1, D, "Untitled", "generic", 4, 4, "/videos"),
            (2, A, "Trip", "no_file", 1, 1, None),
        ],
        accounts=[{"download_dir": "/videos"}],
        video_visits=visits((E, "Gone"))
        + latest_visits
        + visits((B, " Hike "), run_no=2)
        + visits((None, "No url"), run_no=3)
        + visits((A, "Trip"), account_id=2),
        folder_entries=make_file_rows("Hike.mp4")
        + make_file_rows("Trip.mp4", "Untitled.mp4", phase="after"),
    )


def test_match_by_id(check):
    matching_names = ["b aaaaa.mp4", "xaaaaay.mp4", "aaaaa.mov"]
    check(
        "match_by_id",
        [(1, 1, A, name, "aaaaa", rank) for rank, name in enumerate(matching_names, 1)],
        found_links=make_link_rows(A, B, video("aaaa")),
        folder_entries=make_file_rows(
            *matching_names, ".aaaaa.mp4", "aaaaa.wmv", "AAAAA.mp4", "aaaaa.MP4"
        )
        + make_file_rows("bbbbb.mp4", phase="after"),
    )


def test_match_by_title(check):
    truncated_names = [
        f"{LONG_TITLE[:20]}.mov",
        f"{LONG_TITLE[:15]}_HD.mp4",
        f"{LONG_TITLE[:15]}{'x' * 20}.mp4",
    ]
    check(
        "match_by_title",
        [
            (1, 1, "Trip", 1, 2, 0, 0, "prefix", "Trip 2.mp4"),
            (1, 1, LONG_TITLE, 0, 0, 1, 2, "trunc20", truncated_names[0]),
            (1, 1, "trip", 0, 0, 0, 0, None, None),
        ],
        video_visits=visits(
            (None, " Trip"), (A, LONG_TITLE), (B, "trip"), (C, "My Video"), (D, "Tr")
        ),
        folder_entries=make_file_rows(
            "Trip_HD.avi", "Trip 2.mp4", "Trip.txt", "My Video.mp4", *truncated_names
        ),
    )


def test_portable_name_matches(check):
    decomposed = "cafe\N{COMBINING ACUTE ACCENT}__paris.MP4"
    check(
        "portable_name_matches",
        [(1, 1, A, "café__paris", decomposed, 2)],
        video_visits=visits(
            (A, "Café: Paris"), (B, "Trip"), (C, "Untitled"), (video(""), "TRIP")
        ),
        folder_entries=make_file_rows(
            decomposed, "CAFÉ_ PARIS 2.avi", "Trip.mp4", "untitled.mp4"
        ),
    )


def test_videos_saved_elsewhere(check):
    check(
        "videos_saved_elsewhere",
        [(1, A, 2, 2, "ledger", "x.txt"), (1, B, 1, 3, "id", "bbbbb.mov")],
        video_visits=visits((A, None), (B, None), (C, "Trip"), (video("dddd"), None)),
        folder_entries=make_file_rows("x.txt", "Trip.mp4", "dddd.mp4", account_id=2)
        + make_file_rows(
            "aaaaa.mp4", "bbbbb.mov", "bbbbb.mp4", "a", account_id=3, run_no=2
        )
        + make_file_rows("ccccc.mp4", account_id=3),
        ledger_lines=lines(f"{A}|x.txt", f"{C}|gone", account_id=2)
        + lines(f"{B}|a", account_id=3),
    )


def test_backup_coverage(check):
    check(
        "backup_coverage",
        [(1, 4, 2, 1, 1, 30, 0.75), (2, 0, 0, 0, 0, 0, None)],
        accounts=[{"download_dir": "/one"}, {"account_id": 2, "download_dir": "/two"}],
        video_visits=visits((A, None), (B, "Trip 2"), (C, "Trip"), (D, "Hike"))
        + visits((A, None), account_id=3),
        folder_entries=make_sized_file_rows(
            {"aaaaa.mp4": 10, "Trip 2.mp4": 20, "Other.mp4": 40}
        ),
    )


def test_stuck_videos(check):
    urls_by_run = {1: (A, B, C, D), 2: (A, C), 4: (A, B, C, D)}
    check(
        "stuck_videos",
        [(1, A, 2, 2, 4, 2, "aaaaa.mp4"), (1, B, 2, 1, 4, 0, None)],
        video_visits=[
            row
            for run_no, urls in urls_by_run.items()
            for row in make_link_rows(*urls, run_no=run_no)
        ],
        folder_entries=make_file_rows("aaaaa.mp4", "ddddd.mp4")
        + make_file_rows("ccccc.mp4", run_no=4),
        download_requests=[
            {"url": A, "run_no": n, "clicked_at": at(n)} for n in (1, 2, 3, 4)
        ],
    )


def test_shared_file_conflicts(check):
    check(
        "shared_file_conflicts",
        [
            (1, 1, "Trip ccccc.mp4", 3, 1, 2, C, "id"),
            (1, 2, "Trip.mp4", 2, 0, 2, A, "exact"),
        ],
        video_visits=visits((A, "Trip"), (B, "Trip c"), (C, None), (D, "Trip"))
        + visits((B, "Trip"), (A, "Trip"), run_no=2),
        folder_entries=make_file_rows("Trip ccccc.mp4", "ddddd.mp4")
        + make_file_rows("Trip.mp4", run_no=2),
    )


def test_orphan_files(check):
    check(
        "orphan_files",
        [
            (1, "Untitled.mp4", 3, None),
            (1, "Hike.wmv", None, None),
            (2, "Trip.mp4", None, at(0)),
        ],
        video_visits=visits(
            (A, "Trip"), (B, "Untitled"), (video(""), "Hike"), run_no=0
        ),
        folder_entries=make_file_rows(
            "aaaaa.mp4", "Trip 2.avi", "x.mp4", "Hike.wmv", ".y.mp4", "y.txt"
        )
        + make_sized_file_rows({"Untitled.mp4": 3})
        + make_file_rows("folder.mp4", is_file=False)
        + make_file_rows("Trip.mp4", account_id=2, modified_at=at(0)),
        ledger_lines=lines(f"{A}|x.mp4"),
    )


def test_match_rule_precision(check):
    review_labels = {
        "aaaaa.mp4": True,
        "Trip.mp4": True,
        "Trip 2.mp4": False,
        "x.mp4": True,
    }
    review_labels["Trip 3.mp4"] = None
    check(
        "match_rule_precision",
        [
            ("id", 1, 1, 1.0, 1 / 3),
            ("exact", 1, 1, 1.0, 1 / 3),
            ("prefix", 2, 1, 0.5, 1 / 3),
            ("trunc20", 0, 0, None, 0.0),
            ("trunc15", 0, 0, None, 0.0),
            ("any", 3, 2, 2 / 3, 2 / 3),
        ],
        match_reviews=[
            {"url": A, "title": " Trip ", "file_name": name, "is_same": is_same}
            for name, is_same in review_labels.items()
        ],
    )


def test_audit_ledger(check):
    check(
        "audit_ledger",
        [
            (1, 1, None, None, "blank"),
            (1, 2, None, None, "no_separator"),
            (1, 3, "", "own", "empty_side"),
            (1, 4, "a", "own", "ok"),
            (1, 5, "a", "own", "repeat"),
            (1, 6, "a ", " own", "file_missing"),
            (1, 7, "b", "x|y", "file_shared"),
            (1, 8, "c", "x|y", "file_shared"),
        ],
        ledger_lines=lines(
            None, "a", "|own", "a|own", " a|own\r", "a | own", "b|x|y", "c|x|y"
        ),
        folder_entries=make_file_rows("own", "x|y", is_file=False),
    )


def test_misnoted_ledger_pairs(check):
    check(
        "misnoted_ledger_pairs",
        [(1, A, "bbbbb.mp4", 1, B, True), (2, A, "ccccc.mp4", 5, C, False)],
        ledger_lines=lines(
            f"{A}|bbbbb.mp4", f"{A}|aaaaa bbbbb.mp4", f"{A}|ccccc.mp4", f"{B}|bbbbb"
        )
        + lines(f"{A}|ccccc.mp4", account_id=2),
        video_visits=make_link_rows(B),
        video_pages=make_link_rows(C, account_id=2),
        folder_entries=make_file_rows("bbbbb.mp4"),
    )


def test_ledger_link_groups(check):
    check(
        "ledger_link_groups",
        [(url, "a", 3, 2, 2, True) for url in "abc"] + [("x", "x", 1, 1, 1, False)],
        ledger_lines=lines("b|x", "a|x", "a|x", "d|", None)
        + lines("b|y", "c|y", "x|x", account_id=2),
    )


def test_folder_diff(check):
    check(
        "folder_diff",
        [
            (1, 1, "after", "new", "added", None, 4),
            (1, 1, "after", "old", "removed", 1, None),
            (1, 1, "after", "grown", "changed", 2, 3),
            (2, 1, "after", "first", "added", None, None),
            (2, 2, "before", "first", "changed", None, None),
        ],
        folder_entries=make_sized_file_rows({"old": 1, "grown": 2, "unread": None})
        + make_sized_file_rows(
            {"new": 4, "grown": 3, "unread": 5, ".hidden": 6}, phase="after"
        )
        + make_file_rows("first", account_id=2, phase="after", modified_at=at(0))
        + make_file_rows("first", account_id=2, run_no=2, modified_at=at(1)),
    )


def test_folder_totals(check):
    eighth_gib = GIB // 8
    check(
        "folder_totals",
        [
            (1, "mp4", 2, eighth_gib, 0.12),
            (1, "mov", 1, 0, 0.0),
            (1, "all", 3, eighth_gib, 0.12),
            (2, "mp4", 1, 2 * eighth_gib, 0.25),
            (2, "all", 1, 2 * eighth_gib, 0.25),
            (None, "mp4", 3, 3 * eighth_gib, 0.38),
            (None, "mov", 1, 0, 0.0),
            (None, "all", 4, 3 * eighth_gib, 0.38),
        ],
        folder_entries=make_sized_file_rows(
            {"a.mp4": eighth_gib, "b.mov": None, "c.wmv": GIB, ".d.mp4": GIB}
        )
        + make_sized_file_rows({"folder.mp4": GIB}, is_file=False)
        + make_sized_file_rows({"earlier.mp4": GIB}, run_no=0)
        + make_sized_file_rows({"a.mp4": 2 * eighth_gib}, account_id=2),
    )


def test_duplicate_media_files(check):
    sizes = {
        "Trip.mp4": 5,
        "Trip_HD (2).wmv": 9,
        "Tr_HQip.avi": 9,
        "Trip_FULL.mov": None,
    }
    non_duplicates = [
        "trip.mp4",
        "Trip (1) (2).mp4",
        "Trip.txt",
        "Video.mp4",
        "Video (1).mp4",
    ]
    check(
        "duplicate_media_files",
        [(1, "Trip", 4, "Tr_HQip.avi", 14)],
        folder_entries=make_sized_file_rows(sizes) + make_file_rows(*non_duplicates),
    )


def test_unfinished_downloads(check):
    partial_sizes = {f"{name}.crdownload": size for size, name in enumerate("abcd")}
    check(
        "unfinished_downloads",
        [
            (1, 1, "b.crdownload", "b", 1, "hanging", None),
            (1, 1, "c.crdownload", "c", 2, "completed", 20),
            (1, 1, "d.crdownload", "d", 3, "vanished", None),
            (1, 3, "e.crdownload", "e", None, "unknown", None),
        ],
        folder_entries=make_file_rows("a.crdownload")
        + make_sized_file_rows(partial_sizes, phase="after")
        + make_sized_file_rows({"b.crdownload": 1, "b": 10, "c": 20}, run_no=3)
        + make_file_rows("d", "e.crdownload", "f.CRDOWNLOAD", run_no=3, phase="after"),
    )


def test_storage_growth(check):
    january = datetime(2024, 1, 31)
    march = datetime(2024, 3, 1)
    check(
        "storage_growth",
        [
            (date(2024, 1, 1), 2, 2, 30, None),
            (date(2024, 2, 1), 2, 2, 30, 0),
            (date(2024, 3, 1), 2, 1, 10, -20),
        ],
        folder_entries=make_sized_file_rows(
            {"a.mp4": 10, "b.mov": 20}, listed_at=january
        )
        + make_sized_file_rows({"a.mp4": 10}, run_no=2, listed_at=january)
        + make_sized_file_rows({"c.wmv": 40}, run_no=2, listed_at=march)
        + make_sized_file_rows({"notes.txt": 80}, account_id=2, listed_at=january),
    )


def test_library_changes(check):
    check(
        "library_changes",
        [
            (1, 3, A, 1, "retitled", "Trip", "trip"),
            (1, 3, B, 1, "removed", "Hike", None),
            (1, 3, E, 1, "added", None, None),
        ],
        sync_runs=[
            {"ended_at": at(1)},
            {"run_no": 2},
            {"run_no": 3, "ended_at": at(3)},
        ],
        video_visits=visits((A, "Trip"), (B, "Hike"), (C, "Swim"), (D, "Ride"))
        + visits((E, "Stopped"), run_no=2)
        + visits((A, "Trip"), (A, "trip"), (C, " Swim "), (D, " "), (E, ""), run_no=3),
    )


def test_title_collisions(check):
    check(
        "title_collisions",
        [(1, LONG_TITLE[:20], 3, 2, A)],
        video_visits=visits(
            (C, LONG_TITLE),
            (B, f" {LONG_TITLE}"),
            (A, "Old"),
            (D, "Video"),
            (E, "Video"),
        )
        + visits((A, LONG_TITLE[:20]), (A, " "), run_no=2)
        + visits((D, LONG_TITLE), account_id=2),
    )


def test_generic_title_redownloads(check):
    titles_by_run = {
        1: ("Untitled", ""),
        2: ("Trip", ""),
        3: (" Ab ", "video"),
        4: ("VIDEO", "video"),
    }
    check(
        "generic_title_redownloads",
        [(1, A, "Ab", 2, 1, 3)],
        video_visits=[
            row
            for run_no, titles in titles_by_run.items()
            for row in visits(*zip((A, B), titles), run_no=run_no)
        ],
        download_requests=[
            row
            for run_no in (1, 1, 2, 3)
            for row in make_link_rows(A, B, run_no=run_no, clicked_at=at(0))
        ],
    )


def test_frequent_titles(check):
    titles = [" Trip", "TRIP ", "trip", "trip", *["My Video"] * 5, *[" ", None] * 9]
    titles += [f"Once {number}" for number in range(1500)]
    check(
        "frequent_titles",
        [("trip", 4, False), ("my video", 5, True)],
        video_visits=[{"title": title} for title in titles],
    )


def test_same_run_skips(check):
    truncated_name = f"{LONG_TITLE[:20]}.mp4"
    visits_by_time = {
        0: (A, f"{LONG_TITLE} 1"),
        10: (B, f"{LONG_TITLE} 2"),
        11: (C, f"{LONG_TITLE} 3"),
        70: (D, "Hike"),
    }
    visits_by_time |= {80: (E, "Trip"), 99: (A, f"{LONG_TITLE} 1")}
    check(
        "same_run_skips",
        [
            (1, 1, C, f"{LONG_TITLE} 3", at(11), "trunc20", truncated_name, at(10), A),
            (1, 1, D, "Hike", at(70), "prefix", "Hike 2.mp4", at(60), None),
        ],
        video_visits=[
            visits(visit, visited_at=at(time))[0]
            for time, visit in visits_by_time.items()
        ],
        folder_entries=make_file_rows("Trip.mp4")
        + [
            make_file_rows(name, phase="after", modified_at=at(time))[0]
            for time, name in {
                10: truncated_name,
                50: "Trip 2.mp4",
                60: "Hike 2.mp4",
                75: "ddddd.mp4",
            }.items()
        ],
        download_requests=make_link_rows(A, B, clicked_at=at(1), checked_at=at(10))
        + make_link_rows(E, clicked_at=at(55)),
    )


def test_verify_downloads(check):
    late_url = video("fffff")
    unconfirmed_url = video("ggggg")
    file_stats = {
        "aaaaa.mp4": (5, 1),
        "aaaaa (1).mp4": (7, 1),
        "Trip.mp4.crdownload": (0, 1),
        "Hike.mp4": (10, 0),
        "fffff.mp4": (11, None),
        "ggggg.mp4": (-1, 1),
    }
    check(
        "verify_downloads",
        [
            (1, 1, A, "arrived", "aaaaa.mp4", 5_000_000),
            (1, 1, B, "partial", "Trip.mp4.crdownload", 0),
            (1, 1, C, "empty", "Hike.mp4", 10_000_000),
            (1, 1, late_url, "late", "fffff.mp4", 11_000_000),
            (1, 1, unconfirmed_url, "unconfirmed", None, None),
            (1, 1, D, "missing", None, None),
            (1, 2, E, "no_scan", None, None),
        ],
        download_requests=make_link_rows(
            A, B, C, late_url, unconfirmed_url, clicked_at=at(0), checked_at=at(10)
        )
        + make_link_rows(A, D, clicked_at=at(6))
        + make_link_rows(E, run_no=2, clicked_at=at(0)),
        video_visits=visits((B, "Trip"), (C, None)),
        video_pages=make_link_rows(B, C, html="<h1>Hike</h1>"),
        folder_entries=[
            make_sized_file_rows({name: size}, phase="after", modified_at=at(time))[0]
            for name, (time, size) in file_stats.items()
        ],
    )


def test_confirmation_controls(check):
    pressed_button = "<button data-pressed>Download</button>"
    pages = [
        "<button>Yes</button><button> Download now </button>",
        f"{pressed_button}<button>Download</button><button>BOOK</button>",
        f"{pressed_button}<div class=popup><p><button>Download <b>HD</b></button></div>",
        f"{pressed_button}<div class='modal open'><button>Download</button></div><a>Confirm</a>",
        None,
    ]
    check(
        "confirmation_controls",
        [
            (1, True, 1, 2, "button", "Download now"),
            (2, True, 4, 3, "button", "BOOK"),
            (3, True, 7, 4, "button", "Download HD"),
            (4, False, None, None, None, None),
            (5, False, None, None, None, None),
        ],
        confirmation_pages=[{"html": html} for html in pages],
    )
