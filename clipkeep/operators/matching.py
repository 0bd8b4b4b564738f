"""Match videos to the files already in a folder, using these rules in priority order.

1. ``id``: the file's stem contains the video id.
2. ``ledger``: a ledger line pairs the URL with an existing file.
3. ``exact`` and ``prefix``, extension by extension: the stem is the title with an optional quality
   suffix, or starts with the title.
4. ``trunc20``: the stem starts with the first 20 characters of a longer title.
5. ``trunc15``: likewise with 15, if the stem without quality markers is no longer than the title.

A video without an id matches nothing, and one with a missing or generic title stops after step 2.

A video has one match key per rule (``claims``), and a file is a candidate for each key it satisfies
(``offers``). Small folders are searched for the match keys directly, in a single join. Large folders
avoid a pairwise join: candidates are indexed and aggregated per key before the lookup, so a million
videos and a million files with the same title cost two million rows, not their Cartesian product.

``scope`` lists the columns on which a video and a file must agree: a run key or an account key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.functions import names
from clipkeep.functions.text import head, rank_in
from clipkeep.functions.units import total
from clipkeep.functions.urls import video_id
from clipkeep.keys import FILE, VIDEO
from clipkeep.operators.intervals import find_min_per_interval
from clipkeep.operators.joins import (
    PairingFunction,
    dispatch_by_group_size,
    find_large_groups,
    lookup_join,
)
from clipkeep.operators.substrings import find_candidate_keys
from clipkeep.rules import NameRules
from clipkeep.session import checkpoint

# Rules in priority order. 'title' covers the methods 'exact' and 'prefix', which share a key.
MATCH_METHOD_ORDER = ("id", "ledger", "title", "trunc20", "trunc15")

# Files with more ledger URLs than this are joined starting from the videos, to limit fan-out.
URLS_PER_FILE = 64

# Within a rule, the file with the lowest preference wins. Only 'trunc15' sets a minimum title length.
_FILE_CANDIDATE_COLUMNS = (
    "rule",
    "key",
    "file_name",
    "method",
    "preference",
    "min_title_length",
)


@dataclass(frozen=True)
class Matcher:
    """Applies the match rules to videos (``url``, stripped ``title``) and files (``file_name``).

    A ``ledger`` contains each account's distinct URL-file pairs with their first ``line_no``. Videos
    are read more than once, so checkpoint them if they are expensive to compute.
    """

    scope: Sequence[str]
    rules: NameRules

    def best_files(
        self, videos: DataFrame, files: DataFrame, ledger: DataFrame | None = None
    ) -> DataFrame:
        """Return distinct ``videos`` with the best ``method`` and ``file_name``, null if unmatched."""
        video_cols = videos.columns
        name_matches = self._accepted(self._with_keys(videos), files).select(
            *video_cols, "offer"
        )
        if ledger is not None:
            ledger_matches = (
                self._ledger_offers(videos, files, ledger)
                .groupBy(*self.scope, F.col("key").alias("url"))
                .agg(F.min(_file_candidate_struct()).alias("offer"))
            )
            videos = videos.join(ledger_matches, [*self.scope, "url"], "left")
        return (
            name_matches.unionByName(videos, allowMissingColumns=True)
            .groupBy(*video_cols)
            .agg(F.min("offer").alias("offer"))
            .select(*video_cols, "offer.method", "offer.file_name")
        )

    def count_by_title(self, titles: DataFrame, files: DataFrame) -> DataFrame:
        """Return each distinct non-generic ``title`` with its file count per rule and best match."""

        def count_files_matched_by(*methods: str) -> Column:
            return total(F.when(F.col("method").isin(*methods), F.col("files")))

        count_exprs = {
            "exact_count": count_files_matched_by("exact"),
            "prefix_count": count_files_matched_by("exact", "prefix"),
            "trunc20_count": count_files_matched_by("trunc20"),
            "trunc15_count": count_files_matched_by("trunc15"),
        }
        valid_titles = titles.where(~names.is_generic("title", self.rules))
        keyed_titles = valid_titles.withColumns(
            {"id_key": _null_key(), "title_key": F.col("title")}
        )
        return (
            self._accepted(
                keyed_titles, files.select(*self.scope, "file_name").distinct()
            )
            .unionByName(valid_titles, allowMissingColumns=True)
            .groupBy(*titles.columns)
            .agg(
                F.min("offer").alias("offer"),
                *(expr.alias(name) for name, expr in count_exprs.items()),
            )
            .select(*titles.columns, *count_exprs, "offer.method", "offer.file_name")
        )

    def all_by_id(self, videos: DataFrame, files: DataFrame) -> DataFrame:
        """Return distinct ``videos`` with every ``file_name`` matched by id and its ``preference``."""
        output_cols = (*videos.columns, "file_name", "preference")

        def join_indexed(keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
            candidates = self._indexed_offers(keyed_videos, stems).distinct()
            return lookup_join(
                _explode_match_keys(keyed_videos), candidates, self._key
            ).select(*output_cols)

        def join_direct(keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
            return (
                self._fitting_pairs(keyed_videos, stems).select(*output_cols).distinct()
            )

        return self._by_size(
            _with_id_key_only(videos), files, join_direct, join_indexed
        )

    def owners_by_id(self, videos: DataFrame, files: DataFrame) -> DataFrame:
        """Return the files matched by video id, with the minimum matching URL as ``owner_url``."""
        matches = self._claimants(_with_id_key_only(videos), files)
        return matches.groupBy(*self.scope, "file_name").agg(
            F.min("url").alias("owner_url")
        )

    def claimant_ranges(self, videos: DataFrame, files: DataFrame) -> DataFrame:
        """Return the files matched by a name rule, with their ``least_url`` and ``greatest_url``."""
        matches = self._claimants(self._with_keys(videos), files)
        url_bounds = F.min("url").alias("least_url"), F.max("url").alias("greatest_url")
        return matches.groupBy(*self.scope, "file_name").agg(*url_bounds)

    def claimed_files(
        self, videos: DataFrame, files: DataFrame, ledger: DataFrame
    ) -> DataFrame:
        """Return the distinct scope and ``file_name`` of files that match any video by any rule."""
        file_key = (*self.scope, "file_name")
        urls = videos.select(*self.scope, F.col("url").alias("key")).distinct()
        ledger_matches = lookup_join(
            self._ledger_offers(videos, files, ledger), urls, urls.columns, "left_semi"
        )
        name_matches = self._claimants(self._with_keys(videos), files)
        return (
            name_matches.select(*file_key)
            .union(ledger_matches.select(*file_key))
            .distinct()
        )

    def claims(self, videos: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per video and match key.

        The columns are the scope, ``url``, ``extra_cols``, ``rule``, ``key`` and ``title_length``.
        """
        name_keys = _explode_match_keys(self._with_keys(videos))
        ledger_key_exprs = {
            "rule": F.lit("ledger"),
            "key": F.col("url"),
            "title_length": F.lit(0),
        }
        output_cols = (*self.scope, "url", *extra_cols, *ledger_key_exprs)
        return name_keys.select(*output_cols).unionByName(
            videos.withColumns(ledger_key_exprs).select(*output_cols)
        )

    def offers(
        self, videos: DataFrame, files: DataFrame, ledger: DataFrame | None
    ) -> DataFrame:
        """Return file candidates for at least all keys in :meth:`claims`, possibly with duplicates."""

        def join_direct(keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
            return (
                self._fitting_pairs(keyed_videos, stems)
                .select(*self.scope, *_FILE_CANDIDATE_COLUMNS)
                .distinct()
            )

        name_candidates = self._by_size(
            self._with_keys(videos), files, join_direct, self._indexed_offers
        )
        if ledger is None:
            return name_candidates
        return name_candidates.unionByName(self._ledger_offers(videos, files, ledger))

    def best_in_time(
        self,
        videos: DataFrame,
        files: DataFrame,
        order: Column,
        ledger: DataFrame | None = None,
    ) -> DataFrame:
        """Return the scope and ``url`` of videos that match a file written in their time interval.

        An interval spans ``start`` to ``end``, where null means unbounded, and ``at`` is a file's
        write time. ``best`` is the minimum ``order`` over the matches. ``order`` may reference the
        file's columns and ``offer``, a struct that sorts by match priority.
        """
        file_candidates = lookup_join(
            self.offers(videos, files, ledger), files, [*self.scope, "file_name"]
        )
        group_cols = [*self._key, "min_title_length"]
        candidates = checkpoint(
            file_candidates.withColumn("offer", _file_candidate_struct()).select(
                *group_cols, "at", order.alias("best")
            )
        )
        time_bounds = candidates.groupBy(*group_cols).agg(
            F.min("at").alias("first"), F.max("at").alias("last")
        )
        match_keys = self.claims(videos, "start", "end")
        intervals = checkpoint(
            lookup_join(match_keys, time_bounds, self._key)
            .where(_meets_min_title_length())
            .select(
                *group_cols,
                "url",
                F.greatest("start", "first").alias("start"),
                F.least("end", "last").alias("end"),
            )
        )
        matches = find_min_per_interval(intervals, candidates, group_cols, "best")
        return matches.groupBy(*self.scope, "url").agg(F.min("best").alias("best"))

    @property
    def _key(self) -> list[str]:
        return ["key", *self.scope, "rule"]

    def _with_keys(self, videos: DataFrame) -> DataFrame:
        can_match_by_title = _id_key().isNotNull() & ~names.is_generic(
            "title", self.rules
        )
        title_key = F.when(can_match_by_title, F.col("title"))
        return videos.withColumns({"id_key": _id_key(), "title_key": title_key})

    def _by_size(
        self,
        keyed_videos: DataFrame,
        files: DataFrame,
        join_direct: PairingFunction,
        join_indexed: PairingFunction,
    ) -> DataFrame:
        """Apply ``join_direct`` to small scopes and ``join_indexed`` to large ones.

        ``keyed_videos`` has nullable ``id_key`` and ``title_key`` columns. Expressions that depend
        only on the file are computed before the join. Evaluated after it, they make the join's
        generated loop too large for the JVM to compile.
        """
        stem = names.stem("file_name")
        extension = names.extension("file_name")
        id_rank = rank_in(extension, self.rules.media_extensions)
        stems = files.select(
            *self.scope,
            "file_name",
            stem.alias("stem"),
            F.when(~names.is_hidden("file_name"), id_rank).alias("id_rank"),
            rank_in(extension, self.rules.title_extensions).alias("title_rank"),
            names.short_truncation_length(stem, self.rules).alias("short_cut_length"),
        )
        return dispatch_by_group_size(
            keyed_videos, stems, self.scope, join_direct, join_indexed
        )

    def _accepted(self, keyed_videos: DataFrame, files: DataFrame) -> DataFrame:
        """Return matched videos with ``method``, a partial count in ``files`` and its best ``offer``."""
        output_cols = (*keyed_videos.columns, "method", "offer", "files")

        def join_indexed(keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
            best_candidates = (
                self._indexed_offers(keyed_videos, stems)
                .groupBy(*self._key, "method", "min_title_length")
                .agg(
                    F.min(_file_candidate_struct()).alias("offer"),
                    F.count("*").alias("files"),
                )
            )
            return (
                lookup_join(
                    _explode_match_keys(keyed_videos), best_candidates, self._key
                )
                .where(_meets_min_title_length())
                .select(*output_cols)
            )

        def join_direct(keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
            pairs = self._fitting_pairs(keyed_videos, stems)
            return pairs.withColumns(
                {"offer": _file_candidate_struct(), "files": F.lit(1)}
            ).select(*output_cols)

        return self._by_size(keyed_videos, files, join_direct, join_indexed)

    def _claimants(self, keyed_videos: DataFrame, files: DataFrame) -> DataFrame:
        """Return file-URL matches by name rule, including at least each file's min and max URL."""
        output_cols = (*self.scope, "file_name", "url")

        def join_indexed(keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
            url_bounds = F.explode(
                F.array_distinct(F.array(F.min("url"), F.max("url")))
            ).alias("url")
            match_keys = (
                _explode_match_keys(keyed_videos)
                .groupBy(*self._key, "title_length")
                .agg(url_bounds)
            )
            candidates = lookup_join(
                self._indexed_offers(keyed_videos, stems), match_keys, self._key
            )
            return candidates.where(_meets_min_title_length()).select(*output_cols)

        def join_direct(keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
            return self._fitting_pairs(keyed_videos, stems).select(*output_cols)

        return self._by_size(keyed_videos, files, join_direct, join_indexed)

    def _fitting_pairs(self, keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
        """Return one row per video, file and matching name rule. Used for small folders."""
        stem, key = F.col("stem"), F.col("key")
        candidate_pairs = (
            keyed_videos.withColumn(
                "shortest_key", head("title_key", names.SHORT_TRUNCATION_LENGTH)
            )
            .join(stems.hint("merge"), list(self.scope))
            .where(F.startswith(stem, "shortest_key") | F.contains(stem, "id_key"))
        )
        has_key = F.when(F.col("rule") == "id", stem.contains(key)).otherwise(
            stem.startswith(key)
        )
        return self._as_offers(
            _explode_match_keys(candidate_pairs).where(has_key)
        ).where(_meets_min_title_length())

    def _indexed_offers(self, keyed_videos: DataFrame, stems: DataFrame) -> DataFrame:
        """Return file candidates for all match keys, plus a few extras. Used for large folders."""
        search_keys = _explode_match_keys(keyed_videos).withColumn(
            "anywhere", F.col("rule") == "id"
        )
        key_matches = find_candidate_keys(stems, "stem", search_keys, self.scope)
        return self._as_offers(key_matches).select(
            *self.scope, *_FILE_CANDIDATE_COLUMNS
        )

    def _as_offers(self, key_matches: DataFrame) -> DataFrame:
        """Apply each ``rule``'s remaining conditions to rows whose ``stem`` matches the ``key``."""
        rule = F.col("rule")
        title_rank = F.col("title_rank")
        suffixes = self.rules.exact_suffixes
        extension_rank = F.when(rule == "id", F.col("id_rank")).otherwise(title_rank)
        suffix = F.when(rule == "title", F.substr("stem", F.length("key") + 1))
        default_suffix_rank = F.lit(len(suffixes) + 1)
        min_title_length = F.when(
            rule == "trunc15", F.col("short_cut_length")
        ).otherwise(0)
        title_method = F.when(F.isnull("suffix_rank"), "prefix").otherwise("exact")
        return (
            key_matches.withColumn("min_title_length", min_title_length)
            .where(extension_rank.isNotNull() & F.isnotnull("min_title_length"))
            .withColumn("suffix_rank", rank_in(suffix, suffixes))
            .withColumns(
                {
                    "method": F.when(rule == "title", title_method).otherwise(rule),
                    "preference": extension_rank * default_suffix_rank
                    + F.nvl("suffix_rank", default_suffix_rank),
                }
            )
        )

    def _ledger_offers(
        self, videos: DataFrame, files: DataFrame, ledger: DataFrame
    ) -> DataFrame:
        """Return ledger candidates for existing files, covering at least the URLs in ``videos``.

        A ledger is shared by all runs of its account. A file recorded for many URLs would fan out to
        all of them in every run, so its pairs are joined starting from each run's videos instead.
        """
        existing_files = files.select(*self.scope, "file_name").distinct()
        pairs = ledger.where(_id_key().isNotNull())
        hot_files = (
            find_large_groups(pairs, FILE, URLS_PER_FILE)
            if "run_no" in self.scope
            else None
        )
        if hot_files is None:
            ledger_matches = lookup_join(existing_files, pairs, FILE)
        else:
            hot_pairs = lookup_join(
                videos.select(*self.scope, "url"), hot_files.inside(pairs), VIDEO
            )
            ledger_matches = lookup_join(
                existing_files, hot_files.outside(pairs), FILE
            ).unionByName(
                lookup_join(
                    hot_pairs, existing_files, existing_files.columns, "left_semi"
                )
            )
        return ledger_matches.select(
            *self.scope,
            F.lit("ledger").alias("rule"),
            F.col("url").alias("key"),
            "file_name",
            F.lit("ledger").alias("method"),
            F.col("line_no").alias("preference"),
            F.lit(0).alias("min_title_length"),
        )


def _id_key() -> Column:
    return F.nullif(video_id("url"), F.lit(""))


def _null_key() -> Column:
    return F.lit(None).cast("string")


def _with_id_key_only(videos: DataFrame) -> DataFrame:
    return videos.withColumns({"id_key": _id_key(), "title_key": _null_key()})


def _explode_match_keys(keyed_videos: DataFrame) -> DataFrame:
    """Explode ``id_key`` and ``title_key`` to one row per name ``rule`` with a non-null ``key``."""
    keys_by_rule = {
        "id": F.col("id_key"),
        "title": F.col("title_key"),
        "trunc20": names.truncate_title("title_key", names.LONG_TRUNCATION_LENGTH),
        "trunc15": names.truncate_title("title_key", names.SHORT_TRUNCATION_LENGTH),
    }
    key_structs = (
        F.struct(F.lit(rule).alias("rule"), key.alias("key"))
        for rule, key in keys_by_rule.items()
    )
    with_title_length = keyed_videos.withColumn(
        "title_length", F.coalesce(F.length("title_key"), F.lit(0))
    )
    return with_title_length.select("*", F.inline(F.array(*key_structs))).where(
        F.isnotnull("key")
    )


def _meets_min_title_length() -> Column:
    return F.col("min_title_length") <= F.col("title_length")


def _file_candidate_struct() -> Column:
    """Return a file candidate as a struct that sorts by match priority."""
    rule_rank = rank_in("rule", MATCH_METHOD_ORDER)
    preference = F.col("preference").cast("long")
    return F.struct(
        rule_rank.alias("step"), preference.alias("preference"), "file_name", "method"
    )
