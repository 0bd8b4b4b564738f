"""Random input tables sampled from small pools of edge-case values, so rare combinations are common.

All values are synthetic, including the malformed markup and ledger lines.
"""

import random
import unicodedata
from itertools import count

from tests.support import SITE, at, video

NBSP = "\N{NO-BREAK SPACE}"
DAY = 86_400
ACCOUNTS = (-3, 0, 1, 2, 7, 2**40)
RUNS = (-1, 1, 2, 3, 5, 40)

VIDEO_IDS = [
    "a",
    "ab",
    "abc",
    "abcd",
    "abcde",
    "abcdef",
    "abcdeX",
    "bcdef",
    "_x.y%z",
    "日本語の動画🎬",
    "aaaaa",
]
URLS = [
    *map(video, VIDEO_IDS),
    *(video(f"plain{number}") for number in range(14)),
    f"{SITE}/watch/abcde",
    f"{SITE}/video/abcde?from=a|b",
    f"{SITE}/video/abcde/",
    f"{SITE}/video/mine?page=2",
    f"{SITE}/view/miner1",
    f"{SITE}/VIDEO/abcde",
    f" {SITE}/movie/padded",
    "/video/short_path",
    "no slash",
    "",
]
TITLES = [
    "Trip",
    "Tri",
    "Tr",
    "trip",
    f"{NBSP}Trip\t",
    "Trip 2",
    "Trip_HD",
    "a.mp4",
    ".hidden",
    "Untitled",
    "BEZ NÁZVU",
    "Fifteen letters",
    "Fifteen letters!",
    "Fifteen letters more",
    "Fifteen letters more!",
    "Fifteen letters more and more and more",
    "Cut in a mark_HD of a long title",
    "Café: été / 2020",
    "🎬🎬🎬 [clip]* of the year?",
    " ",
    "",
    None,
]
FILE_NAME_SUFFIXES = [
    "",
    "",
    "_HD",
    "_FULL_HD",
    "_HQ",
    "_FULL",
    "_FU_HQLL",
    " (1)",
    "_HD (2)",
    " and a tail",
]
FILE_EXTENSIONS = [
    *[".mp4"] * 4,
    ".mov",
    ".avi",
    ".mkv",
    ".wmv",
    ".webm",
    ".MP4",
    ".mp4.crdownload",
    "",
]

HREFS = [
    *URLS[:12],
    *"/video/abcde ../movie/x/../abcde //cdn.example/watch/abcde abcde ./ .. ?p=2 #top".split(),
    *"/video/tour /view/miner1 /video/mine /my-movies javascript:void(0) /a/./b//c/..".split(),
    " /watch/padded ",
    "/video/abcde?a=1&amp;b=2",
    "",
]
OPENING_TAGS = [
    *"div section article p span a button h1 h2 h3 H1 li title".split(),
    *["div", "span"] * 4,
    'div class="video-card"',
    "DIV CLASS='x\tmovie-card' class=other",
    'p class="video-cards thumbnails"',
    "figure class=thumbnail",
    'span class="video-thumbnail"',
    'section data-test="old-video-row"',
    'div data-test="movie" hidden',
    'p class="big video-title"',
    'span class="title"',
    'p class="video-name"',
    'p class="media-title"',
    'p data-test-id="video-title"',
    'p data-testid="video-title"',
    'button class="xdownload"',
    'div class="download-btn"',
    'div data-testid="download"',
    'div class="top-user-menu"',
]
CLASS_NAMES = ["", "video", "video-card", "title", "big video-title"]
LINK_ATTRIBUTES = [
    "",
    "",
    'data-test-id="movie-card"',
    "data-testid=movie-video",
    'title="a > b"',
]
TEXTS = [
    *filter(None, TITLES),
    *["Download"] * 3,
    *"download Profile Dashboard 2024 ٢٠٢٤ 1:23 Reelquay ERROR".split(),
    "Tom &amp;amp; Jerry &#127916;&nbsp;",
    "I <3 &copy you",
    "Log in",
    "Sign in",
]
LEAF_FRAGMENTS = [
    "<br>",
    "<img src=a.jpg alt>",
    "<div/>",
    "</nothing>",
    "</br>",
    "<!-- <h1>Old</h1> -->",
    "<script>x = '<a href=\"/video/script\">' < 1</script>",
    "<STYLE>a > b {}</STYLE>",
    "<div><span>Download</span></div>",
    "<div><span>Download</span></div>",
]


def random_markup(rng, depth=0):
    """Generate an HTML fragment with unclosed and unmatched tags, each individually well-formed."""
    parts = []
    for _ in range(rng.randint(1, 4)):
        draw = rng.random()
        if draw < 0.1 + 0.15 * depth:
            parts.append(rng.choice(TEXTS))
        elif draw < 0.25 + 0.15 * depth:
            parts.append(rng.choice(LEAF_FRAGMENTS))
        else:
            link_tag = f'a {rng.choice(LINK_ATTRIBUTES)} href="{rng.choice(HREFS)}"'
            opening_tag = link_tag if rng.random() < 0.25 else rng.choice(OPENING_TAGS)
            closing_tag = f"</{opening_tag.split()[0]}>" if rng.random() < 0.9 else ""
            parts.append(f"<{opening_tag}>{random_markup(rng, depth + 1)}{closing_tag}")
    return "".join(parts)


def random_file_name(rng):
    title = rng.choice([title for title in TITLES if title]).strip()
    stem = rng.choice(
        [
            title,
            title,
            title[: rng.randint(14, 21)],
            title[: rng.randint(14, 21)],
            unicodedata.normalize("NFD", title.upper()).replace("/", "_"),
            f"{rng.choice(['', 'x', '.'])}{rng.choice(VIDEO_IDS)}",
        ]
    )
    return stem + rng.choice(FILE_NAME_SUFFIXES) + rng.choice(FILE_EXTENSIONS)


def generate_edge_case_tables(seed):
    """Generate rows for all input tables, guaranteeing only each table's data contract."""
    rng = random.Random(seed)
    runs = [
        {"account_id": account, "run_no": run} for account in ACCOUNTS for run in RUNS
    ]
    file_names = {
        account: [random_file_name(rng) for _ in range(45)] for account in ACCOUNTS
    }
    ids = count(-(2**40), 7)

    def nullable(value, non_null_rate=0.85):
        return value if rng.random() < non_null_rate else None

    def random_timestamp():
        return at(
            rng.randint(-40, 200) * DAY * rng.randint(0, 1) + rng.randint(0, 40) * 150
        )

    def generate_per_run(max_rows, make_row):
        sampled_runs = rng.sample(runs, len(runs) * 4 // 5)
        return [
            {**run, **make_row()}
            for run in sampled_runs
            for _ in range(rng.randint(1, max_rows))
        ]

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_page():
        html = nullable(
            random_markup(rng) + rng.choice([""] * 9 + ["<!-- Not Found -->"]), 0.95
        )
        return {
            "page_id": next(ids),
            "fetched_at": nullable(random_timestamp()),
            "html": html,
        }

    def make_listing():
        paths = [
            "/video/mine",
            "/videos",
            "/home",
            "/u/mine?x=1#y",
            "/other",
            "/profile/",
            "",
        ]
        requested_url = nullable(SITE + rng.choice(paths), 0.8)
        return {
            **make_page(),
            "requested_url": requested_url,
            "page_url": SITE + rng.choice(paths),
        }

    def make_link():
        fields = {
            "link_no": next(ids),
            "selector_rank": rng.randint(1, 14),
            "seen_at": random_timestamp(),
        }
        return {**fields, "url": nullable(rng.choice(URLS), 0.95)}

    def make_visit():
        timestamps = {
            "visited_at": random_timestamp(),
            "received_at": random_timestamp(),
        }
        url = nullable(rng.choice(URLS), 0.95)
        title = rng.choice(["Untitled", "Tr", "Trip"] if url in URLS[-6:-2] else TITLES)
        return {"visit_id": next(ids), "url": url, "title": title, **timestamps}

    def make_request():
        click_seconds = rng.randint(0, 30) * 10
        wait_seconds = rng.choice([-10, 0, 10, 20, 19.999999, 3600, DAY, 400 * DAY])
        return {
            "request_id": next(ids),
            "url": rng.choice(URLS),
            "clicked_at": at(click_seconds),
            "checked_at": nullable(at(click_seconds + wait_seconds)),
            "had_popup": nullable(rng.random() < 0.5),
            "received_at": at(
                click_seconds + rng.choice([1, 3600, 3600.000001, 3 * DAY])
            ),
        }

    def make_ledger_line(account):
        url = rng.choice(URLS)
        name = rng.choice(file_names[account])
        edge_cases = [
            f" {url}|{name}\r",
            f"{url} | {name}",
            f"|{name}",
            f"{url}|",
            url,
            " ",
            None,
        ]
        edge_cases += [
            f"{url}|{name}|x",
            f"{url}|{name}\r{url}|other.mp4",
            f'"{url}",#|{name}',
        ]
        edge_cases += [f"{video(next(ids))}|{next(ids)}.mp4"] * 2
        return f"{url}|{name}" if rng.random() < 0.6 else rng.choice(edge_cases)

    return {
        "accounts": [
            {"account_id": n, "download_dir": f"/v/{n}"} for n in (*ACCOUNTS[1:], 99)
        ],
        "sync_runs": generate_per_run(
            1, lambda: {"ended_at": nullable(random_timestamp(), 0.7)}
        ),
        "listing_pages": generate_per_run(7, make_listing),
        "video_pages": generate_per_run(
            20, lambda: {**make_page(), "url": nullable(rng.choice(URLS), 0.95)}
        ),
        "pages": [
            {
                **make_page(),
                "url": rng.choice([None, "x/y", "HTTP://Host", f"{SITE}/a/b?c/d#e"]),
            }
            for _ in range(40)
        ],
        "found_links": add_duplicates(generate_per_run(40, make_link)),
        "video_visits": add_duplicates(generate_per_run(50, make_visit)),
        "download_requests": add_duplicates(generate_per_run(40, make_request)),
        "folder_entries": add_duplicates(
            [
                row
                for account in ACCOUNTS[:-1]
                for row in _generate_folder_scans(
                    rng, account, file_names[account], random_timestamp
                )
            ]
        ),
        "ledger_lines": [
            {
                "account_id": account,
                "line_no": next(ids),
                "line": make_ledger_line(account),
            }
            for account in ACCOUNTS[1:]
            for _ in range(50)
        ],
        "match_reviews": [
            {
                "review_id": next(ids),
                "url": rng.choice(URLS),
                "title": rng.choice(TITLES),
                "file_name": random_file_name(rng),
                "is_same": nullable(rng.random() < 0.5),
            }
            for _ in range(2000)
        ],
        "selector_rules": [
            {
                "rule_id": -rule_id,
                "rule_set": f"set {rule_id % 7}",
                "rule_rank": rng.randint(1, 3),
                "tag": nullable(rng.choice(["A", "p", "div"]), 0.3),
                "attr": nullable(rng.choice(["CLASS", "class", "href", "alt"])),
                "match_kind": nullable(
                    rng.choice(["equals", "contains", "contains", "word", "text"])
                ),
                "needle": nullable(rng.choice(CLASS_NAMES)),
                "inside_class": nullable(
                    rng.choice(["thumbnail", "movie-card", ""]), 0.3
                ),
            }
            for rule_id in range(70)
        ],
        "url_patterns": [
            {
                "pattern_id": -pattern_id,
                "pattern_set": f"set {pattern_id % 9}",
                "effect": rng.choice(["allow", "deny", "ALLOW"]),
                "needle": nullable(
                    rng.choice(["", "%", "_", ".*", "?", "/video/", "abcde"])
                ),
            }
            for pattern_id in range(24)
        ],
    }


def _generate_folder_scans(rng, account, file_names, random_timestamp):
    """Yield scan rows for a folder whose files are added, deleted, modified, completed and renamed."""

    def random_metadata():
        return {
            "is_file": rng.random() < 0.9,
            "size_bytes": rng.choice([None, 0, 2**27, *range(1, 12)]),
            "modified_at": rng.choice([None, *(at(10 * step) for step in range(30))]),
        }

    folder = {name: random_metadata() for name in rng.sample(file_names, 20)}
    for run in RUNS:
        for phase in ("before", "during", "after"):
            for name in rng.sample(sorted(folder), 6):
                old_metadata = folder.pop(name)
                completed_name = name.removesuffix(".crdownload")
                if rng.random() < 0.6:
                    folder[
                        (
                            completed_name
                            if completed_name != name
                            else rng.choice(file_names)
                        )
                    ] = old_metadata
            folder.update(
                {name: random_metadata() for name in rng.sample(file_names, 8)}
            )
            if rng.random() < (0.1 if phase == "during" else 0.8):
                scan = {
                    "account_id": account,
                    "run_no": run,
                    "phase": phase,
                    "listed_at": random_timestamp(),
                }
                yield from (
                    {**scan, "file_name": name, **metadata}
                    for name, metadata in folder.items()
                )
