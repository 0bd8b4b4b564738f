"""Test concurrent attempts to append to one file. All ledgers are synthetic."""

from concurrent.futures import ThreadPoolExecutor, wait
from threading import Event

import pytest
from pyarrow import fs

from clipkeep.sources import appends
from clipkeep.sources.appends import append_once


class FakeObjectStore:
    """A local filesystem that mimics an object store and calls the ``before_commit`` hook once."""

    def __init__(self, before_commit=None):
        self._local = fs.LocalFileSystem()
        self._before_commit = before_commit

    def __getattr__(self, name):
        return getattr(self._local, name)

    def open_append_stream(self, *args, **kwargs):
        raise NotImplementedError

    def move(self, source, target):
        if target.endswith("ledger") and self._before_commit:
            hook, self._before_commit = self._before_commit, None
            hook()
        self._local.move(source, target)


STORES = [fs.LocalFileSystem, FakeObjectStore]


@pytest.fixture
def ledger(tmp_path):
    (tmp_path / "ledger").write_bytes(b"a|1")
    return tmp_path / "ledger"


def extend(system, ledger, *lines, size=3):
    append_once(system, str(ledger), size, iter(lines))


def test_second_attempt_waits_for_active_writer(ledger):
    def generate_lines_with_pause():
        yield b"b|2\n"
        write_started.set()
        resume_write.wait(10)
        yield b"c|3\n"

    write_started = Event()
    resume_write = Event()
    filesystem = fs.LocalFileSystem()
    with ThreadPoolExecutor(2) as pool:
        first_attempt = pool.submit(
            append_once, filesystem, str(ledger), 3, generate_lines_with_pause()
        )
        write_started.wait(10)
        second_attempt = pool.submit(extend, filesystem, ledger, b"b|2\n", b"c|3\n")
        wait([second_attempt], timeout=0.3)
        resume_write.set()
    assert first_attempt.exception() is None and second_attempt.exception() is None
    assert ledger.read_bytes() == b"a|1\nb|2\nc|3\n"


@pytest.mark.parametrize("store", STORES)
def test_concurrent_attempts_append_each_line_exactly_once(ledger, store):
    lines = [b"url|%d\n" % i for i in range(20_000)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda _: extend(store(), ledger, *lines), range(6)))
    assert ledger.read_bytes() == b"".join([b"a|1\n", *lines])
    assert [file for file in ledger.parent.rglob("*") if file.is_file()] == [ledger]


def test_fenced_attempt_cannot_overwrite_later_job(ledger):
    def run_retry_and_next_job():
        extend(FakeObjectStore(), ledger, b"b|2\n")
        extend(FakeObjectStore(), ledger, b"c|3\n", size=8)

    extend(FakeObjectStore(run_retry_and_next_job), ledger, b"b|2\n")
    assert ledger.read_bytes() == b"a|1\nb|2\nc|3\n"


def test_conflicting_concurrent_write_is_rejected(ledger):
    preempted_store = FakeObjectStore(
        lambda: extend(FakeObjectStore(), ledger, b"other|9\n")
    )
    with pytest.raises(OSError, match="changed"):
        extend(preempted_store, ledger, b"b|2\n")
    assert ledger.read_bytes() == b"a|1\nother|9\n"


@pytest.mark.parametrize("store", STORES)
def test_creates_missing_file_but_rejects_missing_directory_or_truncated_file(
    tmp_path, store
):
    extend(store(), tmp_path / "ledger", b"b|2\n", size=0)
    assert (tmp_path / "ledger").read_bytes() == b"b|2\n"
    with pytest.raises(OSError):
        extend(store(), tmp_path / "missing" / "ledger", b"b|2\n", size=0)
    with pytest.raises(OSError, match="cut"):
        extend(store(), tmp_path / "ledger", b"c|3\n", size=9)


def test_times_out_waiting_for_stalled_writer(ledger, monkeypatch):
    def generate_lines_with_competing_write():
        with pytest.raises(TimeoutError):
            extend(fs.LocalFileSystem(), ledger, b"b|2\n")
        yield b"b|2\n"

    monkeypatch.setattr(appends, "PATIENCE_SECONDS", 0.2)
    append_once(
        fs.LocalFileSystem(), str(ledger), 3, generate_lines_with_competing_write()
    )
    assert ledger.read_bytes() == b"a|1\nb|2\n"
