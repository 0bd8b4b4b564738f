"""Match videos to files one-to-one, preferring stronger match methods.

Candidate pairs are never materialized. Instead, each video and file emits a *bid*, a candidate row,
per match key (run, method and key). A video and a file with the same match key are compatible if
the file's ``size`` (its minimum title length) is at most the video's. Each pass pairs videos and
files by rank within a match key, distributed across all tasks, until no bid has a compatible
counterpart. Runs of all sizes use the same code path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.names import MATCH_METHODS
from clipkeep.functions.text import rank_in
from clipkeep.keys import RUN
from clipkeep.operators.joins import lookup_join
from clipkeep.operators.ranking import first_row_per_group, add_row_numbers
from clipkeep.session import checkpoint

_MATCH_KEY_COLUMNS = (*RUN, "strength", "key")
_BIDDER_COLUMNS = (*RUN, "is_video", "name")
_PAIR_COLUMNS = (*RUN, "strength", "url", "file_name")


def assign(video_keys: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Return the matched pairs of each run: ``url``, ``method`` and ``file_name``.

    A compatible pair is omitted only if its video or its file is matched by an equal or stronger
    method. The result is deterministic for a given set of input rows.
    """
    file_keys = checkpoint(file_keys)
    join_key = ["key", *RUN, "rule"]
    matchable_videos = lookup_join(
        video_keys, file_keys.select(*join_key).distinct(), join_key, "left_semi"
    )
    bids = checkpoint(
        _filter_matchable_bids(_build_bids(matchable_videos, file_keys).distinct())
    )
    pairs_by_pass = []
    while not pairs_by_pass or not bids.isEmpty():
        pairs = checkpoint(_pair_by_rank(bids, attempt=len(pairs_by_pass)))
        pairs_by_pass.append(pairs)
        matched = pairs.select(*RUN, F.expr("stack(2, true, url, false, file_name)"))
        bids = checkpoint(
            _filter_matchable_bids(
                lookup_join(
                    bids, matched.toDF(*_BIDDER_COLUMNS), _BIDDER_COLUMNS, "left_anti"
                )
            )
        )
    method = F.lit(list(MATCH_METHODS))[F.col("strength") - 1]
    return reduce(DataFrame.unionByName, pairs_by_pass).select(
        *RUN, "url", method.alias("method"), "file_name"
    )


def _build_bids(video_keys: DataFrame, file_keys: DataFrame) -> DataFrame:
    rule = F.col("rule")
    methods = F.when(rule == "title", F.lit(["exact", "prefix"])).otherwise(
        F.array(rule)
    )
    videos = video_keys.withColumn("method", F.explode(methods)).withColumns(
        {"is_video": F.lit(True), "name": F.col("url"), "size": F.col("title_length")}
    )
    files = file_keys.withColumns(
        {
            "is_video": F.lit(False),
            "name": F.col("file_name"),
            "size": F.col("min_title_length"),
        }
    )
    strength = rank_in("method", MATCH_METHODS).cast("long").alias("strength")
    columns = (*RUN, strength, "key", "size", "is_video", "name")
    return videos.select(*columns).unionByName(files.select(*columns))


def _filter_matchable_bids(bids: DataFrame) -> DataFrame:
    """Keep the bids that have at least one compatible bid on the other side."""
    is_video, size = F.col("is_video"), F.col("size")
    size_bounds = bids.groupBy(*_MATCH_KEY_COLUMNS).agg(
        F.min(F.when(~is_video, size)).alias("smallest_file"),
        F.max(F.when(is_video, size)).alias("largest_video"),
    )
    is_matchable = size.between(F.col("smallest_file"), F.col("largest_video"))
    return (
        lookup_join(bids, size_bounds, _MATCH_KEY_COLUMNS)
        .where(is_matchable)
        .select(*bids.columns)
    )


def _pair_by_rank(bids: DataFrame, attempt: int) -> DataFrame:
    """Keep one strongest bid per video and file, then pair the n-th video with the n-th file.

    A weaker method is never used while a stronger one is available, so one pass can handle all
    methods. Videos are ranked by descending size and files by ascending size, so once a pair is
    incompatible, all later pairs for that match key are too.
    """
    tiebreaker = F.xxhash64("name", "key", F.lit(attempt))
    is_video, size = F.col("is_video"), F.col("size")
    best_bids = first_row_per_group(
        bids, _BIDDER_COLUMNS, ["strength", tiebreaker, "key"]
    )
    ranked = add_row_numbers(
        best_bids,
        [*_MATCH_KEY_COLUMNS, "is_video"],
        [F.when(is_video, -size).otherwise(size), "name"],
        "place",
    )
    videos = ranked.where(is_video).withColumnsRenamed(
        {"name": "url", "size": "video_size"}
    )
    files = ranked.where(~is_video).withColumnsRenamed(
        {"name": "file_name", "size": "file_size"}
    )
    return (
        videos.join(files, [*_MATCH_KEY_COLUMNS, "place"])
        .where(F.col("file_size") <= F.col("video_size"))
        .select(*_PAIR_COLUMNS)
    )
