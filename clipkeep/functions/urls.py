"""Extract video IDs, classify links and resolve relative URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipkeep.functions.text import contains_any
from clipkeep.rules import UrlRules

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
# Groups: scheme with authority, path, query with fragment (RFC 3986, appendix B).
_URL_PARTS = f"(?s)^((?:{_SCHEME})?(?://[^/?#]*)?)([^?#]*)(.*)"

# Statuses assigned to links that are not valid video links.
INVALID_LINK_STATUSES = ("empty", "not_video", "listing", "no_id", "rejected")


def video_id(url: Column | str) -> Column:
    """Return the text after the last '/' including query and fragment, or the whole URL if none."""
    return F.substring_index(url, "/", -1)


def slash_count(url: Column | str) -> Column:
    """Count the '/' characters in the URL."""
    return F.octet_length(url) - F.octet_length(F.replace(url, F.lit("/")))


def classify_link(url: Column | str, rules: UrlRules) -> Column:
    """Return 'valid', or the status of the first check that the URL fails. Never null.

    'empty', 'not_video', 'listing' and 'no_id' fail the loose check; a 'rejected' URL passes the
    loose check but fails the strict one.
    """
    id_length = F.length(video_id(url))
    fails_strict_check = (
        (id_length < rules.min_id_length)
        | contains_any(url, rules.rejected_paths)
        | (slash_count(url) < rules.min_slashes)
    )
    return (
        F.when(F.coalesce(url, F.lit("")) == "", "empty")
        .when(~contains_any(url, rules.video_paths), "not_video")
        .when(contains_any(url, rules.listing_paths), "listing")
        .when(id_length < rules.min_candidate_id_length, "no_id")
        .when(fails_strict_check, "rejected")
        .otherwise("valid")
    )


def is_valid(status: Column) -> Column:
    """Return whether a :func:`classify_link` status means the link passed both checks."""
    return status == "valid"


def is_candidate(status: Column) -> Column:
    """Return whether a :func:`classify_link` status means the link passed the loose check."""
    return status.isin("valid", "rejected")


def resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` per RFC 3986, without re-encoding or lowercasing.

    ``href`` is returned unchanged if the base is null or does not start with a scheme and '://'.
    """
    origin, path, suffix = (
        F.regexp_extract(href, _URL_PARTS, group) for group in (1, 2, 3)
    )
    base_origin, base_path = (
        F.regexp_extract(base, _URL_PARTS, group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(
        F.nvl(F.nullif(base_path, F.lit("")), F.lit("/")), "(?s)^.*/", 0
    )
    base_document = F.substring_index(base, "#", 1)

    target_origin = (
        F.when(href.startswith("//"), F.concat(F.substring_index(base, "/", 1), origin))
        .when(origin != "", origin)
        .otherwise(base_origin)
    )
    is_absolute = href.startswith("/") | (origin != "")
    target_path = F.when(is_absolute, path).otherwise(F.concat(base_dir, path))
    is_plain_path = href.startswith("/") & ~href.startswith("//") & ~href.contains("/.")
    return (
        F.when(href.isNull() | base.isNull() | ~base.rlike(f"^{_SCHEME}//"), href)
        .when(is_plain_path, F.concat(base_origin, href))
        .when((href == "") | href.startswith("#"), F.concat(base_document, href))
        .when(
            href.startswith("?"),
            F.concat(F.substring_index(base_document, "?", 1), href),
        )
        .otherwise(F.concat(target_origin, _remove_dot_segments(target_path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the '.' and '..' segments of a path that starts with '/'."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A path that ends in a dot segment refers to a directory, so it needs a trailing slash.
    padded_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    segments = F.split(F.substr(padded_path, F.lit(2)), "/")
    needs_normalization = path.rlike(r"(?s)^(?=/).*/\.")
    return F.when(
        needs_normalization, F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)
