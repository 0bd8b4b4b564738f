"""Test the jobs that use file modification times against brute-force implementations."""

from datetime import timedelta

import pytest

from clipkeep.plans.downloads import same_run_skips, verify_downloads
from tests import brute_force as slow
from tests.support import assert_rows, read_rows, run_reference_sql

RUN_KEY = ("account_id", "run_no")
parametrize_library_sizes = pytest.mark.parametrize(
    "limit", [0, 100_000], ids=["large", "small"]
)


class FileMatcherHarness(slow.Folders):
    """Apply the matching rules to arbitrary file names instead of a run's 'before' scan."""

    def entries(self, run_key):
        existing_names = super().names(run_key)
        return [
            entry
            for entry in self.scans[(*run_key, "after")]
            if entry.file_name not in existing_names
        ]

    def match_among(self, file_names, run_key, url, title):
        self.names = lambda _: file_names
        return self.match(run_key, url, title)


@parametrize_library_sizes
def test_same_run_skips_match_brute_force(spark, data_dir, small_group_rows, limit):
    matcher = FileMatcherHarness(data_dir)
    visits = slow.group_rows(read_rows(data_dir, "video_visits"), *RUN_KEY, "url")
    requests = slow.group_rows(read_rows(data_dir, "download_requests"), *RUN_KEY)
    expected = []
    for row in run_reference_sql(data_dir, "reconcile_library"):
        run_key = (row.account_id, row.run_no)
        visited_at = min(visit.visited_at for visit in visits[(*run_key, row.url)])
        mtimes = {
            entry.file_name: entry.modified_at
            for entry in matcher.entries(run_key)
            if entry.modified_at
        }
        earlier_names = {name for name, mtime in mtimes.items() if mtime < visited_at}
        method, name = matcher.match_among(earlier_names, run_key, row.url, row.title)
        if method and not row.method:
            checked_requests = (req for req in requests[run_key] if req.checked_at)
            active_requests = [
                req
                for req in checked_requests
                if req.clicked_at <= mtimes[name] <= req.checked_at
            ]
            _, source_url = min(
                ((req.request_id, req.url) for req in active_requests),
                default=(0, None),
            )
            best_match = (method, name, mtimes[name], source_url)
            expected.append((*run_key, row.url, row.title, visited_at, *best_match))
    small_group_rows(limit)
    assert expected
    assert_rows(same_run_skips(spark, data_dir), expected)


@parametrize_library_sizes
def test_verified_downloads_match_brute_force(spark, data_dir, small_group_rows, limit):
    matcher = FileMatcherHarness(data_dir)
    titles = {}
    expected = []
    # Ignore the ledger: it only records which file arrived during the wait, so it is not independent evidence.
    matcher.line_nos.clear()
    for page in sorted(
        slow.read_parsed_pages(data_dir, "video_pages"), key=lambda page: page.page_id
    ):
        titles[page.account_id, page.run_no, page.url] = slow.title(page.nodes)[0]
    for row in run_reference_sql(data_dir, "reconcile_library"):
        if row.title is not None:
            titles[row.account_id, row.run_no, row.url] = row.title

    for key, requests in slow.group_rows(
        read_rows(data_dir, "download_requests"), *RUN_KEY, "url"
    ).items():
        run_key, clicked_at = key[:2], min(request.clicked_at for request in requests)
        checked_at = max(
            (request.checked_at for request in requests if request.checked_at),
            default=None,
        )
        new_files = [
            f
            for f in matcher.entries(run_key)
            if f.is_file and not f.file_name.startswith(".")
        ]
        new_files = [
            file
            for file in new_files
            if file.modified_at and file.modified_at >= clicked_at
        ]
        new_files.sort(key=lambda file: (file.modified_at, file.file_name))
        candidates = (
            ({file.file_name.removesuffix(".crdownload")}, file) for file in new_files
        )
        match_args = (run_key, key[2], titles.get(key))
        matched_file = next(
            (
                file
                for names, file in candidates
                if matcher.match_among(names, *match_args)[0]
            ),
            None,
        )
        statuses = {
            "no_scan": not matcher.scans[(*run_key, "after")],
            "missing": not matched_file
            and not (
                checked_at and new_files and new_files[0].modified_at <= checked_at
            ),
            "unconfirmed": not matched_file,
            "partial": matched_file and matched_file.file_name.endswith(".crdownload"),
            "empty": matched_file and matched_file.size_bytes == 0,
            "late": matched_file
            and checked_at
            and matched_file.modified_at > checked_at,
            "arrived": True,
        }
        delay_micros = matched_file and (
            matched_file.modified_at - clicked_at
        ) // timedelta(microseconds=1)
        expected.append(
            (
                *key,
                next(filter(statuses.get, statuses)),
                matched_file and matched_file.file_name,
                delay_micros,
            )
        )
    small_group_rows(limit)
    assert_rows(verify_downloads(spark, data_dir), expected)
