"""Rule configuration for all jobs, with defaults for the Reelquay site.

All classes are immutable. Override a list with ``dataclasses.replace`` or load overrides from JSON
with :meth:`Rules.from_json`.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, is_dataclass
from typing import Any, get_args, get_origin, get_type_hints

ATTRIBUTE_KINDS = ("equals", "contains", "word")
_MATCH_FIELDS = {
    None: set(),
    **{kind: {"attr", "needle"} for kind in ATTRIBUTE_KINDS},
    "text": {"needle"},
    "long_text": {"min_length"},
}
_RELATIVE_POSITIONS = ("inside", "around", "before", "after")


@dataclass(frozen=True)
class UrlRules:
    """Rules for identifying single-video URLs. All paths are literal substrings."""

    # Candidate filter: requires a video path, no listing path and a minimum id length.
    video_paths: tuple[str, ...] = ("/video/", "/movie/", "/watch/", "/view/")
    listing_paths: tuple[str, ...] = (
        "/video/mine",
        "/my-movies",
        "/videos",
        "/dashboard",
    )
    min_candidate_id_length: int = 4
    # Strict validation, applied to candidates.
    rejected_paths: tuple[str, ...] = ("/mine", "/my-movies", "/videos", "/dashboard")
    min_id_length: int = 5
    min_slashes: int = 4


@dataclass(frozen=True)
class NameRules:
    """File naming rules for saved videos. When a list breaks ties, earlier entries win."""

    # Extensions treated as videos in totals and when matching by id.
    media_extensions: tuple[str, ...] = ("mp4", "mov", "avi", "mkv", "webm")
    # Extensions tried when matching by title.
    title_extensions: tuple[str, ...] = ("mp4", "avi", "mov", "mkv", "wmv", "webm")
    # Suffixes allowed after the title in an exact file name match.
    exact_suffixes: tuple[str, ...] = ("", "_HD", "_FULL_HD", "_HQ", "_FULL")
    # Quality markers, in the order they are stripped from a name.
    quality_markers: tuple[str, ...] = ("_FULL_HD", "_HD", "_HQ", "_FULL")
    # Lowercase placeholder titles that are too generic to identify a video.
    generic_titles: tuple[str, ...] = (
        "untitled",
        "bez názvu",
        "no title",
        "no name",
        "untitled video",
        "new video",
        "video",
        "my video",
    )
    min_title_length: int = 3
    # File suffix of an in-progress browser download.
    partial_suffix: str = ".crdownload"


@dataclass(frozen=True)
class Match:
    """A predicate on one element: its ``tag`` (any if None) and an optional condition.

    The ``kind`` values 'equals', 'contains' and 'word' compare attribute ``attr`` with ``needle``;
    'text' searches the element's first direct text node for ``needle``, and 'long_text' requires
    that text to have at least ``min_length`` characters.
    """

    tag: str | None = None
    kind: str | None = None
    attr: str | None = None
    needle: str | None = None
    min_length: int | None = None

    def __post_init__(self) -> None:
        if self.kind not in _MATCH_FIELDS:
            raise ValueError(
                f"kind must be one of {list(_MATCH_FIELDS)}, not {self.kind!r}"
            )
        provided_fields = {
            name for name, value in vars(self).items() if value is not None
        } - {"tag", "kind"}
        if provided_fields != _MATCH_FIELDS[self.kind]:
            raise ValueError(
                f"kind {self.kind!r} takes exactly {sorted(_MATCH_FIELDS[self.kind])}"
            )


@dataclass(frozen=True)
class Selector:
    """A ranked rule for elements that satisfy ``match``, optionally relative to a ``landmark``.

    ``place`` selects descendants of the landmark ('inside'), of its grandparent ('around'), or of
    a preceding ('before') or following ('after') sibling of its parent.
    """

    rank: int
    match: Match
    landmark: Match | None = None
    place: str = "inside"

    def __post_init__(self) -> None:
        if self.place not in _RELATIVE_POSITIONS:
            raise ValueError(
                f"place must be one of {_RELATIVE_POSITIONS}, not {self.place!r}"
            )


def attr_equals(attr: str, value: str, tag: str | None = None) -> Match:
    """Match elements whose attribute equals ``value``."""
    return Match(tag, "equals", attr, value)


def attr_contains(attr: str, substring: str, tag: str | None = None) -> Match:
    """Match elements whose attribute contains ``substring``."""
    return Match(tag, "contains", attr, substring)


def of_class(class_name: str) -> Match:
    """Match elements that have the CSS class ``class_name``."""
    return Match(None, "word", "class", class_name)


def text_contains(substring: str, tag: str) -> Match:
    """Match elements whose first direct text node contains ``substring``."""
    return Match(tag, "text", None, substring)


LINK = Match("a")

# Selectors for video links on a library page. Ranks 6 and 7 are skipped because the browser reports
# assign them to rules that never match.
LINK_SELECTORS = (
    Selector(1, attr_equals("data-test-id", "movie-card", "a")),
    Selector(2, attr_contains("data-testid", "movie", "a")),
    Selector(3, attr_contains("data-testid", "video", "a")),
    Selector(4, LINK, of_class("video-card")),
    Selector(5, LINK, of_class("movie-card")),
    Selector(8, LINK, attr_contains("data-test", "video")),
    Selector(9, LINK, attr_contains("data-test", "movie")),
    Selector(10, LINK, attr_contains("class", "video", "div")),
    Selector(11, LINK, attr_contains("class", "movie", "div")),
    Selector(12, attr_contains("href", "/video/", "a"), Match("article")),
    Selector(13, LINK, of_class("thumbnail")),
    Selector(14, LINK, of_class("video-thumbnail")),
)

# Elements indicating that a page lists videos.
VIDEO_INDICATORS = (
    attr_equals("data-test-id", "movie-card", "a"),
    attr_contains("data-testid", "movie", "a"),
    attr_contains("data-testid", "video", "a"),
    of_class("video-card"),
    of_class("movie-card"),
    attr_contains("href", "/video/", "a"),
    attr_contains("href", "/movie/", "a"),
    attr_contains("data-test", "video"),
    attr_contains("data-test", "movie"),
)

# Elements indicating that a page was served to a signed-in user.
SIGNED_IN_INDICATORS = (
    attr_contains("href", "/video/mine", "a"),
    attr_contains("href", "/my-movies", "a"),
    text_contains("Profile", "button"),
    attr_contains("class", "user-menu", "div"),
    attr_contains("data-test-id", "user"),
    of_class("user-avatar"),
    text_contains("My Videos", "a"),
    text_contains("Dashboard", "a"),
)

# Selectors for sign-in controls.
SIGN_IN_SELECTORS = (
    Selector(1, text_contains("Log in", "a")),
    Selector(2, text_contains("Sign in", "a")),
    Selector(3, text_contains("Log in", "button")),
    Selector(4, text_contains("Sign in", "button")),
    Selector(5, of_class("login-btn")),
    Selector(6, attr_equals("data-test-id", "login-button")),
    Selector(7, attr_equals("name", "email", "input")),
)

DOWNLOAD_LABEL = text_contains("Download", "span")
LONG_TEXT = Match(kind="long_text", min_length=4)

# Selectors for the title on a video page.
TITLE_SELECTORS = (
    Selector(1, Match("h1")),
    Selector(2, Match("h2")),
    Selector(3, Match("h3")),
    Selector(4, of_class("video-title")),
    Selector(5, of_class("title")),
    Selector(6, of_class("video-name")),
    Selector(7, of_class("media-title")),
    Selector(8, attr_equals("data-test-id", "video-title")),
    Selector(9, attr_equals("data-testid", "video-title")),
    Selector(10, Match("h1"), DOWNLOAD_LABEL, "around"),
    Selector(11, Match("h2"), DOWNLOAD_LABEL, "around"),
    Selector(12, Match("h3"), DOWNLOAD_LABEL, "around"),
    Selector(13, LONG_TEXT, DOWNLOAD_LABEL, "before"),
    Selector(14, LONG_TEXT, DOWNLOAD_LABEL, "after"),
)

# Selectors for the download control on a video page.
CONTROL_SELECTORS = (
    Selector(1, DOWNLOAD_LABEL),
    Selector(2, text_contains("Download", "button")),
    Selector(3, text_contains("download", "button")),
    Selector(4, text_contains("Download", "a")),
    Selector(5, text_contains("download", "a")),
    Selector(6, attr_contains("class", "download", "button")),
    Selector(7, attr_contains("class", "download", "a")),
    Selector(8, attr_contains("class", "download", "span")),
    Selector(9, attr_contains("data-test-id", "download")),
    Selector(10, attr_contains("data-testid", "download")),
    Selector(11, of_class("download-btn")),
    Selector(12, of_class("download-button")),
)

# Selectors for the confirmation control in a download dialog.
CONFIRMATION_SELECTORS = (
    Selector(1, text_contains("Download", "button")),
    Selector(2, DOWNLOAD_LABEL),
    Selector(3, text_contains("Confirm", "button")),
    Selector(4, text_contains("OK", "button")),
    Selector(5, text_contains("Yes", "button")),
    Selector(
        6, text_contains("Download", "button"), attr_equals("class", "modal", "div")
    ),
    Selector(
        7, text_contains("Download", "button"), attr_equals("class", "popup", "div")
    ),
    Selector(
        8, text_contains("Download", "button"), attr_equals("class", "dialog", "div")
    ),
)

# CSS or XPath rules to evaluate on all pages, in priority order. The fourth and the last are
# deliberately invalid, to demonstrate how invalid rules are reported.
PATH_RULES = (
    "main > section > h1",
    "div.grid article > header > a[href*='/video/']",
    "div.meta + div.actions ~ div p",
    "a[href*='/video/'][href!='/video/mine']",
    ".video-card > a:not([href^='/'])",
    "//span[contains(text(),'Download')]/../preceding-sibling::*//*[string-length(text()) > 3]",
    "//span[contains(text(),'Download')]/../..//h2",
    "//div[@class='actions']/following-sibling::*[1]",
    "//a/img/ancestor::figure/figcaption",
    "//a[contains(@href",
)


@dataclass(frozen=True)
class PageRules:
    """Rules for parsing and classifying the site's pages."""

    site: str = "https://www.reelquay.example"
    # Candidate library paths, in priority order.
    library_paths: tuple[str, ...] = (
        "/video/mine",
        "/my-movies",
        "/videos",
        "/dashboard",
        "/library",
        "/home",
    )
    # URL substrings that identify a library page and a signed-in page, respectively.
    listing_url_parts: tuple[str, ...] = ("/video/", "/my-movies", "mine")
    signed_in_url_parts: tuple[str, ...] = (
        "/dashboard",
        "/video/",
        "/my-movies",
        "/profile",
    )
    # Lowercase keywords that identify an error page by its title or its source, respectively.
    error_title_words: tuple[str, ...] = ("error",)
    error_source_words: tuple[str, ...] = ("not found",)
    # Text containing any of these is site boilerplate or a timecode, not a title.
    banned_title_words: tuple[str, ...] = (
        "Reelquay",
        "Download",
        "Page not Found",
        ":",
    )
    # Attribute that browsers set on the control they clicked.
    pressed_attribute: str = "data-pressed"
    link_selectors: tuple[Selector, ...] = LINK_SELECTORS
    title_selectors: tuple[Selector, ...] = TITLE_SELECTORS
    control_selectors: tuple[Selector, ...] = CONTROL_SELECTORS
    confirmation_selectors: tuple[Selector, ...] = CONFIRMATION_SELECTORS
    sign_in_selectors: tuple[Selector, ...] = SIGN_IN_SELECTORS
    path_rules: tuple[str, ...] = PATH_RULES
    video_signs: tuple[Match, ...] = VIDEO_INDICATORS
    signed_in_signs: tuple[Match, ...] = SIGNED_IN_INDICATORS

    @property
    def library_urls(self) -> tuple[str, ...]:
        """The absolute library URLs, in priority order."""
        return tuple(self.site + path for path in self.library_paths)


@dataclass(frozen=True)
class Rules:
    """The complete rule configuration for a job."""

    urls: UrlRules = UrlRules()
    names: NameRules = NameRules()
    pages: PageRules = PageRules()

    @classmethod
    def from_json(cls, document: str) -> Rules:
        """Apply JSON overrides such as ``{"urls": {"min_id_length": 8}}`` to the defaults."""
        return _from_json_value(cls, json.loads(document))


def _from_json_value(target_type: Any, value: Any) -> Any:
    """Deserialize a JSON value into an instance of the annotated type ``target_type``."""
    if get_origin(target_type) is tuple:
        if not isinstance(value, list):
            raise ValueError(f"expected a list, got {value!r}")
        return tuple(_from_json_value(get_args(target_type)[0], item) for item in value)
    dataclass_type = next(
        filter(is_dataclass, (target_type, *get_args(target_type))), None
    )
    if dataclass_type is None or not isinstance(value, dict):
        if not isinstance(value, target_type):
            raise ValueError(f"expected {target_type}, got {value!r}")
        return value
    field_types = get_type_hints(dataclass_type)
    if unknown_keys := sorted(set(value) - set(field_types)):
        raise ValueError(
            f"{dataclass_type.__name__} has no setting {', '.join(unknown_keys)}"
        )
    return dataclass_type(
        **{
            name: _from_json_value(field_types[name], item)
            for name, item in value.items()
        }
    )


DEFAULT_RULES = Rules()
