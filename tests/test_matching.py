"""Tests for each matching rule, and for matching jobs with more than one valid result."""

import time

import pytest
from pyspark.sql import functions as F

from clipkeep.functions.names import MATCH_METHODS
from clipkeep.operators import similarity
from clipkeep.operators.matching import Matcher
from clipkeep.plans import reconcile, recovery
from clipkeep.plans.backups import Backups
from clipkeep.rules import NameRules, Rules
from tests import brute_force as slow
from tests.support import assert_rows, run_reference_sql, video, write_tables

VIDEO_ID = "Qx7Lm2"
LONG_NAME = "a-rather-long-name-for-the-summer-of-2021"
SIXTEEN_CHAR_TITLE = "Sixteen letters!"

# Each case: video ID, title, files in the folder, files in the ledger for the URL, expected match.
CASES = [
    (
        VIDEO_ID,
        "Trip",
        [f"x_{VIDEO_ID}_y.mov", "Trip.mp4"],
        ["Trip.mp4"],
        ("id", f"x_{VIDEO_ID}_y.mov"),
    ),
    (
        VIDEO_ID,
        None,
        [f"b{VIDEO_ID}.mov", f"a{VIDEO_ID}.avi"],
        [],
        ("id", f"b{VIDEO_ID}.mov"),
    ),
    (
        VIDEO_ID,
        None,
        [
            f"{VIDEO_ID}.wmv",
            f".{VIDEO_ID}.mp4",
            f"{VIDEO_ID}.MP4",
            f"{VIDEO_ID.lower()}.mp4",
        ],
        [],
        None,
    ),
    ("7", None, ["x7y.mp4"], [], ("id", "x7y.mp4")),
    ("mp4", None, ["a.mp4"], [], None),
    ("", "Trip", ["Trip.mp4"], ["Trip.mp4"], None),
    (VIDEO_ID, "Untitled", ["Untitled.mp4"], [], None),
    (VIDEO_ID, "Untitled", ["notes.txt"], ["notes.txt"], ("ledger", "notes.txt")),
    (
        VIDEO_ID,
        "Trip",
        ["a.mp4", "b.mp4"],
        ["gone.mp4", "b.mp4", "a.mp4"],
        ("ledger", "b.mp4"),
    ),
    (VIDEO_ID, " Trip ", ["Trip.mp4"], ["gone.mp4"], ("exact", "Trip.mp4")),
    (
        VIDEO_ID,
        "Trip",
        ["Trip_FULL_HD.mp4", "Trip_HD.mp4", "Trip 2.mp4"],
        [],
        ("exact", "Trip_HD.mp4"),
    ),
    (VIDEO_ID, "Trip", ["Trip 2.mp4", "Trip.avi"], [], ("prefix", "Trip 2.mp4")),
    (VIDEO_ID, "Trip", ["Trip.mov", "Trip 2.avi"], [], ("prefix", "Trip 2.avi")),
    (VIDEO_ID, "Tr", ["Tr.mp4"], [], None),
    (VIDEO_ID, "T?i*", ["Trip.mp4"], [], None),
    (VIDEO_ID, "a.mp4", ["a.mp4"], [], None),
    (
        VIDEO_ID,
        LONG_NAME[:21],
        [f"{LONG_NAME[:20]}ZZZ.wmv"],
        [],
        ("trunc20", f"{LONG_NAME[:20]}ZZZ.wmv"),
    ),
    (
        VIDEO_ID,
        LONG_NAME[:20],
        [f"{LONG_NAME[:17]}_HQ.mp4"],
        [],
        ("trunc15", f"{LONG_NAME[:17]}_HQ.mp4"),
    ),
    (
        VIDEO_ID,
        LONG_NAME,
        [f"{LONG_NAME[:19]}_FULL_HD.mp4"],
        [],
        ("trunc15", f"{LONG_NAME[:19]}_FULL_HD.mp4"),
    ),
    (
        VIDEO_ID,
        LONG_NAME,
        [f"{LONG_NAME[:15]}.mp4", f"{LONG_NAME[:20]}.webm"],
        [],
        ("trunc20", f"{LONG_NAME[:20]}.webm"),
    ),
    (VIDEO_ID, SIXTEEN_CHAR_TITLE[:15], [f"{SIXTEEN_CHAR_TITLE[:14]}.mp4"], [], None),
    (VIDEO_ID, SIXTEEN_CHAR_TITLE, [f"{SIXTEEN_CHAR_TITLE[:15]}ab.mp4"], [], None),
    (
        VIDEO_ID,
        SIXTEEN_CHAR_TITLE,
        [f"{SIXTEEN_CHAR_TITLE[:15]}a_HD.mp4"],
        [],
        ("trunc15", f"{SIXTEEN_CHAR_TITLE[:15]}a_HD.mp4"),
    ),
    (VIDEO_ID, "Holiday_HD by the sea", ["Holiday_HD by th.mp4"], [], None),
]


@pytest.mark.parametrize("limit", [0, 1000], ids=["indexed", "direct"])
def test_rule_cases(spark, tmp_path, small_group_rows, limit):
    small_group_rows(limit)
    visits, entries, lines, expected = [], [], [], []
    for case_id, (video_id, title, folder_files, ledger_files, match) in enumerate(
        CASES
    ):
        visits.append({"account_id": case_id, "url": video(video_id), "title": title})
        entries += [{"account_id": case_id, "file_name": name} for name in folder_files]
        lines += [
            {"account_id": case_id, "line": f"{video(video_id)}|{name}"}
            for name in ledger_files
        ]
        expected.append((case_id, *(match or (None, None))))
    input_dir = write_tables(
        tmp_path, video_visits=visits, folder_entries=entries, ledger_lines=lines
    )
    result_df = reconcile.reconcile_library(spark, input_dir)
    assert_rows(result_df.select("account_id", "method", "file_name"), expected)


def test_name_rules_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        video_visits=[
            {"url": video(title), "title": title} for title in ("Untitled", "Draft")
        ],
        folder_entries=[
            {"file_name": name} for name in ("Untitled-4K.m4v", "Draft.m4v")
        ],
    )
    rules = NameRules(
        title_extensions=("m4v",), exact_suffixes=("-4K",), generic_titles=("draft",)
    )
    result_df = reconcile.reconcile_library(spark, input_dir, rules=Rules(names=rules))
    assert_rows(
        result_df.select("title", "method"), [("Untitled", "exact"), ("Draft", None)]
    )


def test_skewed_title_with_similar_ids_avoids_cross_join(spark):
    row_count = 60_000
    skewed_df = spark.range(row_count).withColumn("account_id", F.col("id") * 0)
    videos_df = skewed_df.select(
        "account_id",
        F.format_string(video("clip%08d"), "id").alias("url"),
        F.lit(LONG_NAME).alias("title"),
    )
    file_name_col = F.format_string(f"{LONG_NAME} clip%08d.mp4", F.col("id") * 2).alias(
        "file_name"
    )
    start_time = time.monotonic()
    matches_df = Matcher(["account_id"], NameRules()).best_files(
        videos_df, skewed_df.select("*", file_name_col)
    )
    assert_rows(
        matches_df.groupBy("method").count(),
        [("id", row_count // 2), ("prefix", row_count // 2)],
    )
    assert (
        time.monotonic() - start_time < 120
    ), "3.6 billion pairs would take far longer"


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1g"])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, configure, small_group_rows, broadcast_bytes
):
    small_group_rows(25)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        }
    )
    execution = Backups(spark, awkward_dir).run_matches()._jdf.queryExecution()
    stages = execution.debug().codegenToSeq()
    method_sizes = [
        stages.apply(stage)._3().maxMethodCodeSize() for stage in range(stages.size())
    ]
    assert (
        0 < max(method_sizes) < 8000
    ), "the JVM interprets longer methods, many times more slowly"


@pytest.fixture(scope="module")
def folders(data_dir):
    return slow.Folders(data_dir)


@pytest.fixture(scope="module")
def videos(data_dir):
    rows = run_reference_sql(data_dir, "reconcile_library")
    return {(row.account_id, row.run_no, row.url): row for row in rows}


def assert_valid_assignment(rows, videos, folders):
    assert sorted(row[:3] for row in rows) == sorted(videos)
    assigned_rows = [row for row in rows if row.method or row.file_name]
    rank_by_video = {row[:3]: MATCH_METHODS.index(row.method) for row in assigned_rows}
    rank_by_file = {
        (*row[:2], row.file_name): MATCH_METHODS.index(row.method)
        for row in assigned_rows
    }
    assert len(rank_by_file) == len(assigned_rows)
    for row in rows:
        run_key, candidate_ranks = row[:2], {}
        for _, name, method in folders.fits(run_key, row.url, videos[row[:3]].title):
            candidate_ranks[name] = min(
                candidate_ranks.get(name, 9), MATCH_METHODS.index(method)
            )
        assert candidate_ranks.get(row.file_name) == rank_by_video.get(row[:3])
        for name, rank in candidate_ranks.items():
            assert (
                min(
                    rank_by_video.get(row[:3], 9), rank_by_file.get((*run_key, name), 9)
                )
                <= rank
            )


def test_assignment_is_valid_and_deterministic(
    spark, data_dir, videos, folders, configure
):
    rows = reconcile.assign_files_one_to_one(spark, data_dir).collect()
    assert_valid_assignment(rows, videos, folders)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows(reconcile.assign_files_one_to_one(spark, data_dir), rows)


def test_assignment_is_independent_of_small_group_threshold(
    spark, awkward_dir, small_group_rows
):
    rows = reconcile.assign_files_one_to_one(spark, awkward_dir).collect()
    small_group_rows(0)
    assert_rows(reconcile.assign_files_one_to_one(spark, awkward_dir), rows)


def test_duplicate_rows_do_not_affect_assignment(spark, tmp_path):
    def run_assignment(copies):
        visits = [
            {"url": video(f"id{n}xyz"), "title": "a" * 20 + "b" * n} for n in (1, 2)
        ]
        entries = [{"file_name": "a" * 20 + ".mp4"}] * copies
        input_dir = write_tables(
            tmp_path / str(copies), video_visits=visits, folder_entries=entries
        )
        return reconcile.assign_files_one_to_one(spark, input_dir)

    rows = run_assignment(1).collect()
    assert sorted(str(row.method) for row in rows) == ["None", "trunc20"]
    assert_rows(run_assignment(250_001), rows)


def test_similarity_search_supports_in_memory_dataframes(spark):
    queries_df = spark.range(2).selectExpr(
        "1 AS scope", "concat('holiday number ', id) AS text"
    )
    schema = "scope int, text string, label string"
    names_df = spark.createDataFrame([(1, "holiday number 1", "a")], schema)
    matches_df = similarity.find_most_similar(queries_df, names_df, ["scope"], 0.9)
    assert_rows(matches_df, [(1, "holiday number 1", "a", 1.0)])


def jaccard_similarity(title, file_name):
    texts = title.lower(), slow.normalize_stem(file_name.rpartition(".")[0]).lower()
    left, right = ({text[i : i + 3] for i in range(len(text) - 2)} for text in texts)
    return len(left & right) / len(left | right)


def test_similarity_search_scales_partitions_with_trigram_count(spark, monkeypatch):
    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if "holders" in df.columns:
            partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    partition_counts = []
    original_checkpoint = similarity.checkpoint
    monkeypatch.setattr(similarity, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(similarity, "GRAMS_PER_TASK", 100, raising=False)
    stems = [f"holiday number {number}" for number in range(100, 200)]
    titles = [f"holiday number {number}" for number in range(190, 220)]
    queries_df = spark.createDataFrame(
        [(1, title) for title in titles], "scope int, text string"
    )
    files = [(1, stem, f"{stem}.mp4") for stem in stems]
    names_df = spark.createDataFrame(files, "scope int, text string, label string")
    best_matches = {
        title: max((jaccard_similarity(title, name), name) for *_, name in files)
        for title in titles
    }
    assert_rows(
        similarity.find_most_similar(queries_df, names_df, ["scope"], 0.5),
        ((1, title, name, score) for title, (score, name) in best_matches.items()),
    )
    assert (
        min(partition_counts) >= 20
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def test_similar_name_matches_have_the_highest_similarity(
    spark, data_dir, videos, folders, monkeypatch
):
    monkeypatch.setattr(similarity, "NAMES_PER_KEY", 3)
    extensions = tuple(f".{extension}" for extension in slow.TITLE_MATCH_EXTENSIONS)
    expected = {}
    for key, row in videos.items():
        if row.method is None and slow.is_usable_title(row.title):
            media_files = (
                n
                for n in folders.names(key[:2])
                if n.endswith(extensions) and n[0] != "."
            )
            if (
                best_score := max(
                    (jaccard_similarity(row.title, name) for name in media_files),
                    default=0,
                )
            ) >= 0.5:
                expected[key] = best_score
    rows = recovery.similar_name_matches(spark, data_dir).collect()
    assert sorted((row[:3], row.similarity) for row in rows) == sorted(expected.items())
    for row in rows:
        assert row.file_name in folders.names(row[:2])
        assert (
            jaccard_similarity(videos[row[:3]].title, row.file_name) == row.similarity
        )


def test_current_matches_does_not_rescan_folder_entries(spark, awkward_dir):
    input_files = Backups(spark, awkward_dir).current_matches().inputFiles()
    assert input_files and not any("folder_entries" in file for file in input_files)
