"""Brute-force reference implementations of page parsing, URL resolution and file matching."""

import re
from collections import defaultdict
from html.parser import HTMLParser

from tests.support import SITE, read_rows

VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
LIBRARY_PATHS = [
    "/video/mine",
    "/my-movies",
    "/videos",
    "/dashboard",
    "/library",
    "/home",
]
LIBRARY_URLS = [SITE + path for path in LIBRARY_PATHS]
MEDIA_EXTENSIONS = ["mp4", "mov", "avi", "mkv", "webm"]
TITLE_MATCH_EXTENSIONS = ["mp4", "avi", "mov", "mkv", "wmv", "webm"]
QUALITY_SUFFIXES = ["", "_HD", "_FULL_HD", "_HQ", "_FULL"]
GENERIC_TITLES = (
    "untitled,bez názvu,no title,no name,untitled video,new video,video,my video".split(
        ","
    )
)


class Node:
    def __init__(self, number, tag, attrs, parent):
        self.number = number
        self.tag = tag
        self.parent = parent
        self.attrs = {name: value or "" for name, value in reversed(attrs)}
        self.ancestors = [parent, *parent.ancestors] if parent else []
        self.raw_text = ""
        self.stretches = []
        self.pieces = []

    @property
    def text(self):
        return self.raw_text.strip()

    @property
    def lead(self):
        return self.stretches[0] if self.stretches else ""

    def has(self, attr, substring):
        return attr in self.attrs and substring in self.attrs[attr]

    def of_class(self, class_name):
        return class_name in self.attrs.get("class", "").split()


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.nodes = []
        self.open = []
        self.in_stretch = False

    def handle_startendtag(self, tag, attrs):
        self.in_stretch = False
        parent = self.open[-1] if self.open else None
        self.nodes.append(Node(len(self.nodes) + 1, tag, attrs, parent))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(self.nodes[-1])

    def handle_endtag(self, tag):
        self.in_stretch = False
        indices = [index for index, node in enumerate(self.open) if node.tag == tag]
        if indices:
            del self.open[indices[-1] :]

    def handle_comment(self, data):
        self.in_stretch = False

    def handle_data(self, data):
        if not self.open or self.open[-1].tag in self.CDATA_CONTENT_ELEMENTS:
            return
        for node in self.open:
            node.raw_text += data
            node.pieces.append((self.open[-1], data))
        if not self.in_stretch:
            self.open[-1].stretches.append("")
        self.open[-1].stretches[-1] += data
        self.in_stretch = True


def parse_nodes(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.nodes


def read_parsed_pages(data_dir, table_name):
    """Return a page table's rows sorted by ``page_id``, each with its parsed ``nodes``."""
    pages = sorted(read_rows(data_dir, table_name), key=lambda page: page.page_id)
    for page in pages:
        page.nodes = parse_nodes(page.html)
    return pages


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, column) for column in columns)].append(row)
    return groups


def resolve_url(base_url, href):
    """Resolve ``href`` per RFC 3986, section 5.2. Components keep their delimiter or are empty."""
    if (
        href is None
        or base_url is None
        or not re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", base_url)
    ):
        return href
    url_pattern = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.S
    )
    scheme, host, path, query, fragment = url_pattern.match(href).groups("")
    base_scheme, base_host, base_path, base_query, _ = url_pattern.match(
        base_url
    ).groups("")
    if not scheme and not host:
        if not path:
            return (
                base_scheme + base_host + base_path + (query or base_query) + fragment
            )
        host = base_host
        path = (
            path if path.startswith("/") else f"{base_path.rpartition('/')[0]}/{path}"
        )
    if path.startswith("/"):
        resolved_segments = []
        segments = path.split("/")[1:]
        for segment in segments:
            if segment == "..":
                del resolved_segments[-1:]
            elif segment != ".":
                resolved_segments.append(segment)
        path = "/".join(
            ["", *resolved_segments, *([""] if segments[-1] in (".", "..") else [])]
        )
    return (scheme or base_scheme) + host + path + query + fragment


def get_link_url(node, base_url):
    return (
        resolve_url(base_url, node.attrs["href"].strip())
        if "href" in node.attrs
        else None
    )


def find_link_matches(page):
    """Return (selector rank, node) for every match of a link selector on the page."""
    matches = []
    for link in (node for node in page.nodes if node.tag == "a"):
        ancestors = link.ancestors
        selector_results = {
            1: link.attrs.get("data-test-id") == "movie-card",
            2: link.has("data-testid", "movie"),
            3: link.has("data-testid", "video"),
            4: any(node.of_class("video-card") for node in ancestors),
            5: any(node.of_class("movie-card") for node in ancestors),
            8: any(node.has("data-test", "video") for node in ancestors),
            9: any(node.has("data-test", "movie") for node in ancestors),
            10: any(
                node.tag == "div" and node.has("class", "video") for node in ancestors
            ),
            11: any(
                node.tag == "div" and node.has("class", "movie") for node in ancestors
            ),
            12: link.has("href", "/video/")
            and any(node.tag == "article" for node in ancestors),
            13: any(node.of_class("thumbnail") for node in ancestors),
            14: any(node.of_class("video-thumbnail") for node in ancestors),
        }
        matches += [
            (rank, link) for rank, is_match in selector_results.items() if is_match
        ]
    return matches


def is_candidate(url):
    return bool(
        url
        and re.search("/(video|movie|watch|view)/", url)
        and not re.search("/video/mine|/my-movies|/videos|/dashboard", url)
        and len(url.rpartition("/")[2]) > 3
    )


def is_valid(url):
    return (
        url.count("/") >= 4 and "/mine" not in url and len(url.rpartition("/")[2]) >= 5
    )


def get_page_title(page):
    return next((node.text for node in page.nodes if node.tag == "title"), "")


def compute_page_flags(page):
    """Return (is_error, has_videos, is_listing_url, is_signed_in) for a page."""

    def is_video_element(node):
        return any(
            node.of_class(f"{keyword}-card")
            or node.has("data-test", keyword)
            or (node.tag == "a" and node.has("data-testid", keyword))
            or (node.tag == "a" and node.has("href", f"/{keyword}/"))
            for keyword in ("video", "movie")
        ) or (node.tag == "a" and node.attrs.get("data-test-id") == "movie-card")

    def indicates_signed_in(node):
        links_to_library = node.has("href", "/video/mine") or node.has(
            "href", "/my-movies"
        )
        matches_by_tag = {
            "a": links_to_library
            or "My Videos" in node.lead
            or "Dashboard" in node.lead,
            "button": "Profile" in node.lead,
            "div": node.has("class", "user-menu"),
        }
        has_user_attribute = node.has("data-test-id", "user") or node.of_class(
            "user-avatar"
        )
        return matches_by_tag.get(node.tag) or has_user_attribute

    return (
        "error" in get_page_title(page).lower()
        or "not found" in (page.html or "").lower(),
        any(map(is_video_element, page.nodes)),
        bool(re.search("/video/|/my-movies|mine", page.page_url)),
        bool(re.search("/dashboard|/video/|/my-movies|/profile", page.page_url))
        or any(map(indicates_signed_in, page.nodes)),
    )


def choose_listing(pages):
    """Return the listing status, fallback priority and selected pages for one run."""
    listings = group_rows(pages, "requested_url")
    if landing_pages := listings[(None,)]:
        _, has_videos, is_listing_url, is_signed_in = compute_page_flags(
            landing_pages[0]
        )
        if not is_signed_in:
            return "signed_out", None, []
        if (has_videos and is_listing_url) or any(
            url in landing_pages[0].page_url for url in LIBRARY_URLS
        ):
            return "landing", None, landing_pages
    for priority, url in enumerate(LIBRARY_URLS, 1):
        if listings[(url,)] and compute_page_flags(listings[(url,)][0])[:2] == (
            False,
            True,
        ):
            return "fallback", priority, listings[(url,)]
    return "none", None, []


def candidates(pages):
    """Return one run's distinct candidate URLs, ordered by their first selector match."""
    matches = sorted(
        (rank, page.page_id, node.number, get_link_url(node, page.page_url))
        for page in choose_listing(pages)[2]
        for rank, node in find_link_matches(page)
    )
    return list(dict.fromkeys(url for *_, url in matches if is_candidate(url)))


def title(nodes):
    """Return the video title and the rank of the rule that matched it."""
    download_labels = [
        node for node in nodes if node.tag == "span" and "Download" in node.lead
    ]
    containers = [label.parent for label in download_labels if label.parent]

    def evaluate_rules(node):
        is_near_download = any(
            container.parent in node.ancestors for container in containers
        )
        sibling_offsets = [
            ancestor.number - container.number
            for container in containers
            for ancestor in node.ancestors
            if ancestor.parent is container.parent and len(node.lead) > 3
        ]
        return [
            *(node.tag == tag for tag in ("h1", "h2", "h3")),
            *map(node.of_class, ("video-title", "title", "video-name", "media-title")),
            *(
                node.attrs.get(attr) == "video-title"
                for attr in ("data-test-id", "data-testid")
            ),
            *(is_near_download and node.tag == tag for tag in ("h1", "h2", "h3")),
            any(offset < 0 for offset in sibling_offsets),
            any(offset > 0 for offset in sibling_offsets),
        ]

    for rank, node in _find_first_match_per_rule(nodes, evaluate_rules):
        is_denylisted = re.search("Reelquay|Download|Page not Found|:", node.text)
        if len(node.text) > 2 and not node.text.isdecimal() and not is_denylisted:
            return node.text, rank
    return None, None


def control(nodes, is_usable=bool):
    """Return (rule rank, node) for the download control."""

    def evaluate_rules(node):
        return [
            node.tag == "span" and "Download" in node.lead,
            *(
                node.tag == tag and keyword in node.lead
                for tag in ("button", "a")
                for keyword in ("Download", "download")
            ),
            *(
                node.tag == tag and node.has("class", "download")
                for tag in ("button", "a", "span")
            ),
            *(node.has(attr, "download") for attr in ("data-test-id", "data-testid")),
            *map(node.of_class, ("download-btn", "download-button")),
        ]

    usable_matches = (
        match
        for match in _find_first_match_per_rule(nodes, evaluate_rules)
        if is_usable(match[1])
    )
    return next(usable_matches, (None, None))


def analyze_visible_content(html, is_hidden_by_css=None):
    """Return (hidden node count, visible title, title rank, usable control's rank, its node number)."""
    nodes = parse_nodes(html)
    directly_hidden = {
        node
        for node in nodes
        if "hidden" in node.attrs
        or node.attrs.get("style") in ("display:none", "visibility:hidden")
        or (is_hidden_by_css and is_hidden_by_css(node))
    }
    hidden = {
        node for node in nodes if directly_hidden.intersection([node, *node.ancestors])
    }
    for node in nodes:
        node.raw_text = "".join(
            text for owner, text in node.pieces if owner not in hidden
        )

    def is_usable(node):
        return node not in hidden and not (
            node.tag == "button" and "disabled" in node.attrs
        )

    rank, node = control(nodes, is_usable)
    return len(hidden), *title(nodes), rank, node and node.number


def sign_in_control(nodes):
    """Return (rule rank, node) for the sign-in control."""

    def evaluate_rules(node):
        return [
            *(
                node.tag == tag and label in node.lead
                for tag in ("a", "button")
                for label in ("Log in", "Sign in")
            ),
            node.of_class("login-btn"),
            node.attrs.get("data-test-id") == "login-button",
            node.tag == "input" and node.attrs.get("name") == "email",
        ]

    return next(_find_first_match_per_rule(nodes, evaluate_rules), (None, None))


def _find_first_match_per_rule(nodes, evaluate_rules):
    for rank, match_flags in enumerate(zip(*map(evaluate_rules, nodes)), 1):
        if any(match_flags):
            yield rank, nodes[match_flags.index(True)]


def normalize_stem(stem):
    for quality_marker in ("_FULL_HD", "_HD", "_HQ", "_FULL"):
        stem = "".join(stem.split(quality_marker))
    return stem


def is_usable_title(text):
    return text is not None and len(text) >= 3 and text.lower() not in GENERIC_TITLES


class Folders:
    """In-memory index for matching videos against a dataset's 'before' scans and ledgers."""

    def __init__(self, data_dir):
        self.scans = group_rows(
            read_rows(data_dir, "folder_entries"), "account_id", "run_no", "phase"
        )
        self.line_nos = {}
        for row in sorted(
            read_rows(data_dir, "ledger_lines"), key=lambda row: -row.line_no
        ):
            url, separator, name = (row.line or "").strip().partition("|")
            if separator:
                self.line_nos[row.account_id, url, name] = row.line_no

    def names(self, run_key):
        return {entry.file_name for entry in self.scans[(*run_key, "before")]}

    def fits(self, run_key, url, video_title):
        """Yield (priority, file name, method) for every matching rule and file."""
        video_id = url.rpartition("/")[2]
        for name in self.names(run_key) if video_id else ():
            stem, _, extension = name.rpartition(".") if "." in name else (name, "", "")
            if extension in MEDIA_EXTENSIONS and video_id in stem and name[0] != ".":
                yield (1, MEDIA_EXTENSIONS.index(extension)), name, "id"
            if (run_key[0], url, name) in self.line_nos:
                yield (2, self.line_nos[run_key[0], url, name]), name, "ledger"
            if extension not in TITLE_MATCH_EXTENSIONS or not is_usable_title(
                video_title
            ):
                continue
            extension_rank = TITLE_MATCH_EXTENSIONS.index(extension)
            if stem.startswith(video_title):
                yield (3, extension_rank, len(QUALITY_SUFFIXES)), name, "prefix"
                if stem[len(video_title) :] in QUALITY_SUFFIXES:
                    yield (
                        3,
                        extension_rank,
                        QUALITY_SUFFIXES.index(stem[len(video_title) :]),
                    ), name, "exact"
            if video_title[20:] and stem[:20] == video_title[:20]:
                yield (4, extension_rank), name, "trunc20"
            if (
                video_title[15:]
                and stem[:15] == video_title[:15]
                and len(normalize_stem(stem)) <= len(video_title)
            ):
                if normalize_stem(stem).lower().startswith(video_title[:15].lower()):
                    yield (5, extension_rank), name, "trunc15"

    def match(self, run_key, url, video_title):
        """Return the method and file name of the highest-priority match."""
        _, name, method = min(
            self.fits(run_key, url, video_title), default=(None, None, None)
        )
        return method, name
