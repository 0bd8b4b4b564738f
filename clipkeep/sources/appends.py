"""Append to a file exactly once, even when task attempts run concurrently or fail midway.

Each attempt knows the file's ``size`` when it was read and the bytes to append. It first acquires
exclusive write access, then writes only the bytes that are still missing. A file with conflicting
content beyond ``size`` is left unchanged.

Mounted files are locked; on HDFS, opening the file acquires its lease. Stores without append
support use a two-phase commit: the attempt *prepares* a full staged copy, marks it as *committing*,
and fences all other writers by resetting their copies to *prepared*. Only then does it verify the
file and rename its copy over it. Of two concurrent attempts, the one that entered *committing*
first therefore cannot commit after the other has verified the file.
"""

from __future__ import annotations

import fcntl
import random
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import chain
from posixpath import split

from pyarrow import fs

from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# How long an attempt waits for concurrent writers before it reports the write as failed.
PATIENCE_SECONDS = 120

_BUFFER_BYTES = 2**16
_COPY_BYTES = 2**22
_PREPARED = ".prepared"
_COMMITTING = ".committing"


def append_once(
    system: fs.FileSystem, path: str, size: int, lines: Iterator[bytes]
) -> None:
    """Idempotently append ``lines`` at offset ``size``, adding LF first if a line ending is missing.

    Creates the file if needed. Raises ``OSError`` if the file cannot be written or has changed.
    """
    with _file_lock(system, path):
        try:
            stream = system.open_append_stream(
                path, compression=None, buffer_size=_BUFFER_BYTES
            )
        except NotImplementedError:
            staging_path = _prepare_append(system, path, size, lines)
            _commit_append(system, path, size, staging_path)
            return
        with stream:
            for chunk in _iter_unwritten_bytes(
                system,
                path,
                size,
                chain([_get_missing_newline(system, path, size)], lines),
            ):
                stream.write(chunk)


def file_size(system: fs.FileSystem, path: str) -> int:
    """Open the file and return its size in bytes, or return 0 if it does not exist."""
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return 0
    with system.open_input_file(path) as file:
        return file.size()


@contextmanager
def _file_lock(system: fs.FileSystem, path: str) -> Iterator[None]:
    """Hold an exclusive lock if the file is local. The OS releases it if the process dies."""
    if not isinstance(system, fs.LocalFileSystem):
        yield
        return
    with open(path, "ab") as file:
        for _ in _retry_with_backoff():
            with suppress(BlockingIOError):
                fcntl.flock(file, fcntl.LOCK_EX | fcntl.LOCK_NB)
                break
        yield


def _prepare_append(
    system: fs.FileSystem, path: str, size: int, lines: Iterator[bytes]
) -> str:
    folder, name = split(path)
    if system.get_file_info(folder).type != fs.FileType.Directory:
        raise FileNotFoundError(f"there is no folder {folder}")
    chunks = chain(
        _read_chunks(system, path, 0, size),
        [_get_missing_newline(system, path, size)],
        lines,
    )
    system.create_dir(f"{folder}/.{name}.drafts")
    staging_path = f"{folder}/.{name}.drafts/{uuid.uuid4().hex}"
    with system.open_output_stream(
        staging_path + _PREPARED, None, _BUFFER_BYTES
    ) as stream:
        stream.writelines(chunks)
    return staging_path


def _commit_append(
    system: fs.FileSystem, path: str, size: int, staging_path: str
) -> None:
    committing_path = staging_path + _COMMITTING
    staged_size = file_size(system, staging_path + _PREPARED)
    try:
        for _ in _retry_with_backoff():
            system.move(staging_path + _PREPARED, committing_path)
            for entry in system.get_file_info(fs.FileSelector(split(staging_path)[0])):
                if (
                    entry.path.endswith(_COMMITTING)
                    and entry.base_name != split(committing_path)[1]
                ):
                    with suppress(FileNotFoundError):
                        system.move(
                            entry.path, entry.path.removesuffix(_COMMITTING) + _PREPARED
                        )
            # If another attempt has fenced this one, the staged copy has been renamed, so retry.
            with suppress(FileNotFoundError):
                if any(
                    _iter_unwritten_bytes(
                        system,
                        path,
                        size,
                        _read_chunks(system, committing_path, size, staged_size),
                    )
                ):
                    system.move(committing_path, path)
                return
    finally:
        for state_suffix in (_COMMITTING, _PREPARED):
            with suppress(FileNotFoundError):
                system.delete_file(staging_path + state_suffix)


def _iter_unwritten_bytes(
    system: fs.FileSystem, path: str, size: int, wanted: Iterator[bytes]
) -> Iterator[bytes]:
    """Yield the bytes of ``wanted`` that have not yet been written after offset ``size``."""
    if bytes_to_verify := _get_appended_size(system, path, size):
        with system.open_input_file(path) as file:
            file.seek(size)
            while bytes_to_verify and (chunk := next(wanted, None)) is not None:
                written = file.read(min(len(chunk), bytes_to_verify))
                if not chunk.startswith(written):
                    raise OSError("the file was changed after it was read")
                bytes_to_verify -= len(written)
                yield chunk[len(written) :]
    yield from wanted


def _get_appended_size(system: fs.FileSystem, path: str, size: int) -> int:
    if (appended_size := file_size(system, path) - size) < 0:
        raise OSError("the file was cut after it was read")
    return appended_size


def _get_missing_newline(system: fs.FileSystem, path: str, size: int) -> bytes:
    _get_appended_size(system, path, size)
    return (
        b""
        if b"".join(_read_chunks(system, path, max(size - 1, 0), size)) in b"\r\n"
        else b"\n"
    )


def _read_chunks(
    system: fs.FileSystem, path: str, start: int, end: int
) -> Iterator[bytes]:
    if start < end:
        with system.open_input_file(path) as file:
            for offset in range(start, end, _COPY_BYTES):
                yield file.read_at(min(_COPY_BYTES, end - offset), offset)


def _retry_with_backoff() -> Iterator[None]:
    """Yield once per try, using exponential backoff with jitter to reduce writer contention."""
    deadline = time.monotonic() + PATIENCE_SECONDS
    backoff = 0.05
    while time.monotonic() < deadline:
        yield
        time.sleep(random.uniform(0, backoff))
        backoff = min(2 * backoff, 10)
    raise TimeoutError("another writer holds the file")
