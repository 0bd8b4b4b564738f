"""Tests for one-to-one pairing of downloads and files, against an augmenting-path reference."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from clipkeep.operators import pairing
from clipkeep.plans.ledger import pair_downloads_one_to_one
from clipkeep.sources.store import read_output
from tests.brute_force import group_rows
from tests.support import assert_rows, read_rows


def max_matching_size(candidates):
    """Return the size of a maximum bipartite matching, given each left node's candidates."""
    left_by_right = {}

    def try_augment(left, visited):
        for right in candidates[left]:
            if right not in visited:
                visited.add(right)
                if right not in left_by_right or try_augment(
                    left_by_right[right], visited
                ):
                    left_by_right[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in candidates)


def assert_maximum_matching(pairs, candidates):
    assert all(right in candidates[left] for left, right in pairs.items())
    assert len(set(pairs.values())) == len(pairs) == max_matching_size(candidates)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 6)), max_size=16))
def test_sweep_finds_a_maximum_matching(span_specs):
    spans = sorted(
        (start, start + size, span_id)
        for span_id, (start, size) in enumerate(span_specs)
    )
    pairs = {span_id: point for point, _, span_id in pairing.sweep_spans(spans, 20)}
    assert_maximum_matching(
        pairs, {span_id: range(start, stop) for start, stop, span_id in spans}
    )


def test_sliced_pairing_matches_single_sweep(spark, monkeypatch, like_a_cluster):
    rng = random.Random(3)
    points = [(number % 2, f"p{number}", rng.randrange(150)) for number in range(160)]
    starts = [rng.randrange(-5, 155) for _ in range(200)]
    intervals = [
        (n % 2, n, start, start + rng.choice([-1, 0, 3, 9, 90]))
        for n, start in enumerate(starts)
    ]

    def run_pairing(step):
        return pairing.pair_one_to_one(
            spark.createDataFrame(
                intervals[::step], "run long, id long, start long, end long"
            ),
            spark.createDataFrame(points[::step], "run long, name string, at long"),
            ["run"],
        )

    candidates = {
        interval_id: [
            name
            for point_run, name, position in points
            if point_run == run and start <= position <= end
        ]
        for run, interval_id, start, end in intervals
    }
    unsliced_rows = run_pairing(1).collect()
    assert {row.id: row.fit_count for row in unsliced_rows} == {
        n: len(candidates[n]) for n in candidates if candidates[n]
    }
    assert_maximum_matching(
        {row.id: row.name for row in unsliced_rows if row.name}, candidates
    )
    monkeypatch.setattr(pairing, "SLICE_POINTS", 21)
    assert_rows(run_pairing(-1), unsliced_rows)


def test_pairing_finds_a_maximum_matching_per_run(spark, data_dir, out_dir):
    scans = group_rows(
        read_rows(data_dir, "folder_entries"), "account_id", "run_no", "phase"
    )
    new_files = {
        (*scan_key[:2], entry.file_name): entry.modified_at
        for scan_key in list(scans)
        for entry in scans[scan_key]
        if scan_key[2] == "after" and not entry.file_name.startswith(".")
    }
    for scan_key in (scan_key for scan_key in scans if scan_key[2] == "before"):
        for entry in scans[scan_key]:
            new_files.pop((*scan_key[:2], entry.file_name), None)

    result = pair_downloads_one_to_one(spark, data_dir, out_dir).collect()
    rows_by_run = group_rows(result, "account_id", "run_no")
    requests_by_run = group_rows(
        read_rows(data_dir, "download_requests"), "account_id", "run_no"
    )
    assert set(rows_by_run) == set(requests_by_run)
    for run_key, rows in rows_by_run.items():
        mtimes = {
            file_key[2]: mtime
            for file_key, mtime in new_files.items()
            if file_key[:2] == run_key and mtime
        }
        candidates = {
            request.request_id: [
                name
                for name, mtime in mtimes.items()
                if request.checked_at
                and request.clicked_at <= mtime <= request.checked_at
            ]
            for request in requests_by_run[run_key]
        }
        counts = sorted((row.request_id, row.fit_count) for row in rows)
        assert counts == sorted(
            (request_id, len(names)) for request_id, names in candidates.items()
        )
        pairs = {
            row.request_id: row.file_name for row in rows if row.file_name is not None
        }
        assert_maximum_matching(pairs, candidates)
        assert {row.run_pair_count for row in rows} == {len(pairs)}

    paired_files = {(row.account_id, row.run_no, row.file_name) for row in result}
    unpaired_df = read_output(spark, f"{out_dir}/unpaired_files")
    assert_rows(
        unpaired_df.select("account_id", "run_no", "file_name"),
        set(new_files) - paired_files,
    )
