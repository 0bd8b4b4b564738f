"""Shared access to the three inputs of most jobs: visits, folder entries and ledger lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clipkeep.keys import ACCOUNT, FILE, RUN
from clipkeep.operators.ledger import aggregate_ledger_pairs
from clipkeep.operators.matching import Matcher
from clipkeep.operators.scans import filter_pre_run_entries, current_folders
from clipkeep.operators.videos import get_latest_run_videos, get_visited_videos
from clipkeep.rules import DEFAULT_RULES, Rules
from clipkeep.session import checkpoint
from clipkeep.sources.tables import read_table


@dataclass
class Backups:
    """Views of the tables in ``data_dir``. Each table is loaded and validated on first access."""

    spark: SparkSession
    data_dir: str
    rules: Rules = DEFAULT_RULES

    @cached_property
    def visits(self) -> DataFrame:
        """The ``video_visits`` table."""
        return read_table(self.spark, self.data_dir, "video_visits")

    @cached_property
    def entries(self) -> DataFrame:
        """The ``folder_entries`` table."""
        return read_table(self.spark, self.data_dir, "folder_entries")

    @cached_property
    def lines(self) -> DataFrame:
        """The ``ledger_lines`` table."""
        return read_table(self.spark, self.data_dir, "ledger_lines")

    @cached_property
    def pairs(self) -> DataFrame:
        """The distinct (url, file) pairs recorded in the ledgers."""
        return aggregate_ledger_pairs(self.lines)

    @cached_property
    def run_videos(self) -> DataFrame:
        """The distinct videos that each run visited, with their titles."""
        return get_visited_videos(self.visits).drop("first_visit_id")

    @cached_property
    def files_before_runs(self) -> DataFrame:
        """The folder entries at the start of each run."""
        return filter_pre_run_entries(self.entries)

    @cached_property
    def current_files(self) -> DataFrame:
        """Each account's distinct current folder entries, with type, size and modification time."""
        columns = (*FILE, "is_file", "size_bytes", "modified_at")
        return checkpoint(current_folders(self.entries).select(*columns).distinct())

    def match_in_runs(self, videos: DataFrame) -> DataFrame:
        """Match distinct ``videos`` against the folder entries at the start of their run."""
        matcher = Matcher(RUN, self.rules.names)
        return matcher.best_files(
            checkpoint(videos), self.files_before_runs, self.pairs
        )

    def run_matches(self) -> DataFrame:
        """Return every run's visited videos with their match ``method`` and ``file_name``."""
        return self.match_in_runs(self.run_videos)

    def current_matches(self) -> DataFrame:
        """Match the videos of each account's latest run against its current folder."""
        videos = checkpoint(get_latest_run_videos(self.visits).drop("run_no"))
        return Matcher(ACCOUNT, self.rules.names).best_files(
            videos, self.current_files, self.pairs
        )
