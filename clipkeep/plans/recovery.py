"""Fallback matching for unmatched videos, to avoid unnecessary re-downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions import names
from clipkeep.functions.text import head, rank_in
from clipkeep.functions.urls import video_id
from clipkeep.keys import ACCOUNT, FILE, RUN, RUN_FILE, RUN_VIDEO, VIDEO
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.similarity import find_most_similar
from clipkeep.operators.substrings import find_candidate_keys
from clipkeep.plans.backups import Backups
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint


def portable_name_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find unmatched videos whose file exists under a name altered by the operating system.

    Title and stem are compared after normalizing case, accents, spaces and forbidden characters.
    The stem must start with ``name_key``, the normalized title limited to the truncation length.
    """
    backups = Backups(spark, data_dir, rules)
    videos = checkpoint(
        _find_unmatched_titled_videos(backups)
        .where(video_id("url") != "")
        .select(
            *RUN_VIDEO,
            head(
                names.normalize_name(F.col("title")), names.LONG_TRUNCATION_LENGTH
            ).alias("key"),
        )
    )
    extension_rank = rank_in(
        F.lower(names.extension("file_name")), rules.names.title_extensions
    )
    files = (
        backups.files_before_runs.select(*RUN_FILE, extension_rank.alias("preference"))
        .where(F.isnotnull("preference"))
        .distinct()
        .withColumn("stem", names.normalize_name(names.stem("file_name")))
    )
    prefix_keys = videos.withColumns(
        {"rule": F.lit("portable"), "anywhere": F.lit(False)}
    )
    matches = (
        find_candidate_keys(checkpoint(files), "stem", prefix_keys, RUN)
        .groupBy(*RUN, "key")
        .agg(
            F.min(F.struct("preference", "file_name")).alias("best"),
            F.count("*").alias("files"),
        )
    )
    return lookup_join(videos, matches, [*RUN, "key"]).select(
        *RUN_VIDEO,
        F.col("key").alias("name_key"),
        "best.file_name",
        F.col("files").alias("file_count"),
    )


def similar_name_matches(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Fuzzy-match unmatched videos to the closest file name, to find renamed or misspelled copies.

    ``similarity`` is the trigram Jaccard index of the title and the stem without quality markers,
    both lowercased. Videos with no file at or above ``threshold`` are omitted.
    """
    backups = Backups(spark, data_dir, rules)
    videos = checkpoint(
        _find_unmatched_titled_videos(backups).select(
            *RUN_VIDEO, F.lower("title").alias("text")
        )
    )
    cleaned_stem = names.strip_quality_markers(names.stem("file_name"), rules.names)
    is_media = names.is_media("file_name", rules.names.title_extensions)
    media_files = backups.files_before_runs.where(is_media)
    files = lookup_join(
        media_files, videos.select(*RUN).distinct(), RUN, "left_semi"
    ).select(
        *RUN, F.lower(cleaned_stem).alias("text"), F.col("file_name").alias("label")
    )
    best_matches = find_most_similar(videos, files, RUN, threshold)
    return lookup_join(videos, best_matches, [*RUN, "text"]).select(
        *RUN_VIDEO, F.col("label").alias("file_name"), "similarity"
    )


def videos_saved_elsewhere(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pending videos that could be copied from another account, matching by ID or ledger.

    Returns the number of accounts that have the video and the file from the lowest account ID.
    Accounts are pre-aggregated per video ID and per URL before the join to avoid fan-out, so a
    video in a million libraries still produces one row per library. Self-matches cannot occur: a
    video is pending only if its own account has no match.
    """
    backups = Backups(spark, data_dir, rules)
    pending = checkpoint(
        backups.current_matches()
        .where(F.isnull("method"))
        .select(*VIDEO, video_id("url").alias("key"))
        .where(F.length("key") >= max(rules.urls.min_id_length, 1))
    )
    files = backups.current_files.select(*FILE)
    stems = files.where(
        names.is_media("file_name", rules.names.media_extensions)
    ).withColumn("stem", names.stem("file_name"))
    id_keys = pending.withColumns({"rule": F.lit("id"), "anywhere": F.lit(True)})
    id_matches = checkpoint(
        find_candidate_keys(stems, "stem", id_keys, scope=())
        .groupBy(*ACCOUNT, "key")
        .agg(F.min("file_name").alias("file_name"))
    )
    ledger_matches = lookup_join(backups.pairs, files, FILE, "left_semi")
    ledger_only_matches = lookup_join(
        ledger_matches.withColumn("key", video_id("url")),
        id_matches,
        [*ACCOUNT, "key"],
        "left_anti",
    )

    def join_account_totals(
        matches: DataFrame, method: str, join_key: str
    ) -> DataFrame:
        source_file = F.struct("account_id", F.lit(method).alias("method"), "file_name")
        totals = matches.groupBy(join_key).agg(
            F.count_distinct("account_id").alias("holders"),
            F.min(source_file).alias("first"),
        )
        return lookup_join(pending, totals, [join_key])

    return (
        join_account_totals(id_matches, "id", "key")
        .unionByName(join_account_totals(ledger_only_matches, "ledger", "url"))
        .groupBy(*VIDEO)
        .agg(F.sum("holders").alias("holder_count"), F.min("first").alias("first"))
        .select(
            *VIDEO,
            "holder_count",
            F.col("first.account_id").alias("holder_account_id"),
            "first.method",
            "first.file_name",
        )
    )


def _find_unmatched_titled_videos(backups: Backups) -> DataFrame:
    has_usable_title = ~names.is_generic("title", backups.rules.names)
    return backups.match_in_runs(backups.run_videos.where(has_usable_title)).where(
        F.isnull("method")
    )
