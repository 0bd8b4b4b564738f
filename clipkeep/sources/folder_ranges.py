"""List one range of a folder, splitting anything beyond the per-task limit into further ranges.

This requires a store with a stable listing order that can start from any point. S3 lists by name.
Some mounted file systems order directory entries by a hash of the name, which serves as a seekable
offset. Adjacent ranges on those file systems may overlap by one page.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any, NamedTuple

from pyarrow import fs

from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Mounted file systems whose directory offsets are hashes between _FIRST_HASH and _END.
HASH_ORDERED = ("ext3", "ext4")
_FIRST_HASH, _END = 2**32, 2**63 - 1

_MAX_SPLIT_POINTS = 64

# An entry name and its metadata, if the listing provides any.
Entry = tuple[str, fs.FileInfo | None]


class ListingRange(NamedTuple):
    """A slice of a listing between two names or offsets. None means unbounded."""

    after: str | None = None
    until: str | None = None


def s3_client() -> Any:
    """Return a boto3 S3 client, or None if boto3 is not installed.

    Unlike Arrow's client, it can start a listing at a given key.
    """
    try:
        import boto3
    except ImportError:
        return None
    return boto3.client("s3")


def decode_entry_name(entry: os.DirEntry) -> str:
    """Decode a directory entry's name as UTF-8, replacing invalid bytes."""
    return os.fsencode(entry.name).decode(errors="replace")


def is_hash_ordered(path: str) -> bool:
    """Return whether a mounted folder is on one of the ``HASH_ORDERED`` file systems."""
    mountinfo = Path("/proc/self/mountinfo")
    device = os.stat(path).st_dev
    lines = (
        mountinfo.read_text(errors="replace").splitlines() if mountinfo.exists() else []
    )
    return any(
        fields[2] == f"{os.major(device)}:{os.minor(device)}"
        and fields[fields.index("-") + 1] in HASH_ORDERED
        for fields in map(str.split, lines)
    )


def by_position(
    path: str, part: ListingRange, limit: int
) -> Iterator[Entry | ListingRange]:
    """Yield about ``limit`` entries of a mounted folder, then ranges covering the remainder.

    If the listing cannot be split, yield all of its entries.
    """
    start = int(part.after or 0)
    end = int(part.until or _END)
    fd = os.open(path, os.O_RDONLY)
    try:
        page_offset, can_split = os.lseek(fd, start, os.SEEK_SET), True
        with os.scandir(fd) as entries:
            for count, entry in enumerate(entries):
                # The offset advances once per page, to the start of the next page.
                if (next_offset := os.lseek(fd, 0, os.SEEK_CUR)) != page_offset:
                    if part.until and page_offset >= end:
                        return
                    if count >= limit and page_offset >= _FIRST_HASH and can_split:
                        if can_split := is_hash_ordered(path):
                            estimated_remaining = (
                                count * (end - page_offset) / (page_offset - start)
                            )
                            yield from _split_range_evenly(
                                page_offset,
                                end,
                                math.ceil(2 * estimated_remaining / limit),
                            )
                            return
                    page_offset = next_offset
                yield decode_entry_name(entry), None
    finally:
        os.close(fd)


def by_name(
    client: Any, uri: str, part: ListingRange, limit: int
) -> Iterator[Entry | ListingRange]:
    """Yield at most ``limit`` entries of an S3 folder, then ranges covering the remainder."""
    bucket, _, folder = uri.partition("://")[2].rstrip("/").partition("/")
    prefix = folder and f"{folder}/"
    after = part.after or ""
    keys = []
    pages = client.get_paginator("list_objects_v2").paginate(
        Bucket=bucket, Prefix=prefix, Delimiter="/", StartAfter=prefix + after
    )
    for page in pages:
        for info in sorted(_iter_file_infos(page), key=lambda info: info.path):
            key = info.path.removeprefix(prefix)
            if part.until is not None and key > part.until:
                return
            if len(keys) == limit:
                boundaries = [
                    keys[-1],
                    *_estimate_split_points(keys, part.until),
                    part.until,
                ]
                yield from (ListingRange(*bounds) for bounds in pairwise(boundaries))
                return
            if key > after:
                keys.append(key)
                yield key.removesuffix("/"), info


def _split_range_evenly(start: int, end: int, count: int) -> Iterator[ListingRange]:
    boundaries = (str(start + (end - start) * i // count) for i in range(count + 1))
    return (ListingRange(*bounds) for bounds in pairwise(boundaries))


def _iter_file_infos(page: dict) -> Iterator[fs.FileInfo]:
    for folder in page.get("CommonPrefixes", ()):
        yield fs.FileInfo(folder["Prefix"], fs.FileType.Directory)
    for file in page.get("Contents", ()):
        metadata = {"size": file["Size"], "mtime": file["LastModified"]}
        yield fs.FileInfo(file["Key"], fs.FileType.File, **metadata)


def _estimate_split_points(keys: Sequence[str], until: str | None) -> list[str]:
    """Estimate split points by extending prefixes of the last key with characters seen so far."""
    last_key = keys[-1]
    alphabet = set("".join(keys)) - {"/"}
    prefix_lengths = range(
        len(os.path.commonprefix([keys[0], last_key.removesuffix("/")])) + 1
    )
    candidates = {
        last_key[:length] + character
        for length in prefix_lengths
        for character in alphabet
    }
    split_points = sorted(
        point
        for point in candidates
        if point > last_key and (until is None or point < until)
    )
    return split_points[:: len(split_points) // _MAX_SPLIT_POINTS + 1]
