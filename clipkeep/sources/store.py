"""Crash-safe job outputs. Outputs are never deleted, and each supports one writer at a time.

Results that a job overwrites in full are *published* as plain folders that any reader can use.

State that grows incrementally is *stored* with a commit log. Each write goes to a new subfolder
(a part) and becomes visible only once a numbered entry in ``_log`` references it, so readers always
see a consistent snapshot. A write can have a label, which acts as an idempotency key: repeating a
label is a no-op, so batches are safe to retry.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipkeep.operators.joins import lookup_join
from clipkeep.sources import skipping
from clipkeep.sources.buckets import BucketSpec
from clipkeep.sources.paths import SharedPath
from clipkeep.sources.totals import CountedWrite, Totals, record_totals

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {"header": "true", "inferSchema": "true"},
}

# Tables that are read for every batch are compacted once they have more parts than this.
MAX_PARTS = 32

# Number of buckets for a new bucketed table.
NUM_BUCKETS_KEY = "spark.clipkeep.stateBuckets"
DEFAULT_NUM_BUCKETS = 8

_PUBLISHED = "_PUBLISHED"


class Savable(Protocol):
    """An object that can be saved to a new folder, such as a DataFrameWriter or an ML model."""

    def save(self, path: str) -> dict[str, int] | None:
        """Write to ``path``, and return the totals for the write if any were collected."""


def publish(
    df: DataFrame, path: str, file_format: str = "parquet", totals: Totals | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` via :func:`publish_folder`, and read it back."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"format must be one of {sorted(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    spark = df.sparkSession
    options = FORMAT_OPTIONS[file_format]
    writer = CountedWrite(
        df,
        lambda output_df, output_path: output_df.write.save(
            output_path, file_format, **options
        ),
        totals,
    )
    uri = publish_folder(spark, writer, path)
    return spark.read.load(uri, file_format, df.schema, **options)


def publish_folder(spark: SparkSession, writer: Savable, path: str) -> str:
    """Write to a staging folder, rename it to ``path`` once complete, and return its URI.

    The previously published output is archived in ``<path>.earlier``. If ``path`` is a non-empty
    folder that was not published by a job, it is left untouched and the call fails. On file systems
    that support an atomic swap, ``path`` always holds either the old or the new output. Otherwise
    the new output is held in ``<path>.next`` while the old one is archived. If the job crashes at
    that point, :func:`resolve_published_path` falls back to that location.
    """
    target = SharedPath(spark, path)
    if not (target / _PUBLISHED).exists() and target.names():
        raise FileExistsError(
            f"{target.uri} holds something that was not published by a job"
        )
    staging_dir, pending_dir, archive_dir = (
        SharedPath(spark, f"{target.uri}.{suffix}")
        for suffix in (f"draft-{_generate_timestamped_id()}", "next", "earlier")
    )

    def archive(old_output: SharedPath) -> None:
        if old_output.exists():
            archive_dir.make_folder()
            old_output.move_to(archive_dir / f"until-{_generate_timestamped_id()}")

    def promote_pending() -> None:
        if pending_dir.exists():
            archive(target)
            pending_dir.move_to(target)

    if totals := writer.save(staging_dir.uri):
        record_totals(staging_dir, 1, totals)
    (staging_dir / _PUBLISHED).touch()
    promote_pending()
    if not target.exists():
        staging_dir.move_to(target)
    elif staging_dir.swap_with(target):
        archive(staging_dir)
    else:
        staging_dir.move_to(pending_dir)
        promote_pending()
    return target.uri


def resolve_published_path(spark: SparkSession, path: str) -> SharedPath:
    """Return the published output's location: ``path``, or ``<path>.next`` if only that exists."""
    target = SharedPath(spark, path)
    pending_dir = SharedPath(spark, f"{target.uri}.next")
    return pending_dir if not target.exists() and pending_dir.exists() else target


def _generate_timestamped_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class _CommitEntry(NamedTuple):
    """A commit log entry: the part's name and the first commit number included in its snapshot."""

    name: str
    first_live: int
    totals: dict[str, int] | None = None


class StoredFolder:
    """A folder of committed parts in any format. Writing never requires listing earlier parts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = SharedPath(spark, path)
        self._known_entries: dict[int, _CommitEntry] = {}
        self.path = self._root.uri

    def live_parts(self) -> list[str]:
        """Return the parts in the current snapshot, oldest first. All others are safe to expire."""
        return [
            f"{self.path}/{self._entry(number).name}" for number in self._live_numbers()
        ]

    def has_writes(self) -> bool:
        """Return whether any write has been committed."""
        return self._entry(1) is not None

    def find(self, label: str) -> str | None:
        """Return the path of the committed part with this label, or None if there is none."""
        for name in (self._root / f"_labels/{label}").names():
            if (
                entry := self._entry(int(name.partition("-")[0]))
            ) and entry.name == name:
                return f"{self.path}/{name}"
        return None

    def save(self, writer: Savable, is_full: bool, label: str = "") -> str:
        """Write and commit a new part, unless one with the same non-empty label already exists.

        If ``is_full`` is true, the part supersedes all earlier ones.
        """
        if not re.fullmatch(r"\w*", label):
            raise ValueError(
                f"a label holds only letters, digits and '_', not {label!r}"
            )
        if label and (existing_part := self.find(label)):
            return existing_part
        live_commits = self._live_numbers()
        name = f"{live_commits.stop:06d}-{uuid.uuid4().hex[:8]}"
        totals = writer.save(f"{self.path}/{name}")
        if label:
            (self._root / f"_labels/{label}/{name}").touch()
        entry = _CommitEntry(
            name, live_commits.stop if is_full else live_commits.start, totals
        )
        (self._root / f"_log/{live_commits.stop:06d}").write_text(
            json.dumps(entry._asdict())
        )
        return f"{self.path}/{name}"

    def _entry(self, number: int) -> _CommitEntry | None:
        if number not in self._known_entries:
            if (file := self._root / f"_log/{number:06d}").exists():
                self._known_entries[number] = _CommitEntry(
                    **json.loads(file.read_text())
                )
        return self._known_entries.get(number)

    def _live_numbers(self) -> range:
        """Return the commit numbers in the current snapshot.

        Commits are numbered consecutively from 1, so a binary search finds the latest.
        """
        upper_bound = 1
        while self._entry(upper_bound):
            upper_bound *= 2
        next_number = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._entry(n),
        )
        return range(
            self._entry(next_number - 1).first_live if next_number > 1 else 1,
            next_number,
        )


class _TableLayout(NamedTuple):
    """The schema, key and bucket count, fixed by a table's first write."""

    schema: dict
    key: list[str]
    key_buckets: int = 0


class StoredTable(StoredFolder):
    """A Parquet table that supports append and overwrite.

    With ``by_account``, parts are sorted by account, so a batch reads little more than the pages
    containing its accounts. Every append records its ``totals`` in the commit log.
    """

    key: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_account: bool = False,
        totals: Totals | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._by_account = by_account
        self._totals = totals
        self._known_layout: _TableLayout | None = None

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later writes do not affect the result."""
        return self._load(self._parts(), F.lit(True))

    def read_near(
        self, df: DataFrame, account_filter: Column | None = None
    ) -> DataFrame:
        """Read all rows for the accounts in ``df``. Rows for other accounts may be included.

        To read several tables for the same accounts, compute ``account_pushdown_filter`` once and
        pass it as ``account_filter``.
        """
        return self._load(
            self._parts(),
            (
                skipping.account_pushdown_filter(df)
                if account_filter is None
                else account_filter
            ),
        )

    def rows_for(
        self, keys: DataFrame, account_filter: Column | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``keys``, using a semi join on all of its columns."""
        return lookup_join(
            self.read_near(keys, account_filter),
            keys.distinct(),
            keys.columns,
            "left_semi",
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df``, and return the written rows."""
        return self._write(df, is_full=True, label=label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df``, and return the written rows."""
        return self._write(df, is_full=False, label=label)

    def append_new(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append the rows of ``df`` not already stored, preserving duplicates as in EXCEPT ALL."""
        written_df = self.append(
            df.exceptAll(self.read()) if self.has_writes() else df, label
        )
        self.compact(MAX_PARTS)
        return written_df

    def compact(self, max_parts: int = 1) -> None:
        """Rewrite the table as a single part if it has more than ``max_parts`` parts."""
        if len(self._live_numbers()) > max_parts:
            self.replace(self.read())

    def _parts(self) -> list[str]:
        if not (parts := self.live_parts()):
            raise FileNotFoundError(f"no finished write in {self.path}")
        return parts

    def _layout(self) -> _TableLayout:
        if self._known_layout is None:
            if not (self._root / "_layout").exists():
                raise FileNotFoundError(f"no table is stored in {self.path}")
            metadata = json.loads((self._root / "_layout").read_text())
            self._known_layout = _TableLayout(
                *(
                    metadata[field]
                    for field in _TableLayout._fields
                    if field in metadata
                )
            )
        return self._known_layout

    def _first_layout(self, df: DataFrame) -> _TableLayout:
        return _TableLayout(df.schema.jsonValue(), list(self.key))

    def _write(self, df: DataFrame, is_full: bool, label: str = "") -> DataFrame:
        if self._known_layout is None and not (self._root / "_layout").exists():
            (self._root / "_layout").write_text(
                json.dumps(self._first_layout(df)._asdict())
            )
        writer = self._writer(df, None if is_full else self._totals)
        return self._load([self.save(writer, is_full, label)], F.lit(True))

    def _writer(self, df: DataFrame, totals: Totals | None) -> Savable:
        options = skipping.WRITE_OPTIONS if self._by_account else {}
        prepared_df = skipping.sort_by_account(df) if self._by_account else df
        return CountedWrite(
            prepared_df,
            lambda output_df, path: output_df.write.save(path, "parquet", **options),
            totals,
        )

    def _load(self, parts: Sequence[str], wanted: Column) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._layout().schema))
        return reader.parquet(*parts, recursiveFileLookup=True).where(wanted)


class KeyedTable(StoredTable):
    """A merge-on-read table in which each key's rows come from the latest write with that key.

    An upsert writes only the affected keys, so its cost scales with the batch, not the table.
    The key need not be unique: in a table keyed by run, an upsert replaces entire runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        by_account: bool = False,
        totals: Totals | None = None,
    ) -> None:
        super().__init__(spark, path, by_account, totals)
        self.key = list(key)

    def upsert(
        self, df: DataFrame, label: str = "", clear: DataFrame | None = None
    ) -> DataFrame:
        """Insert or replace the rows for each key in ``df``, and return the written rows.

        Existing rows for keys in ``clear`` are deleted even if ``df`` has no replacements for them.
        """
        if clear is not None and self.has_writes():
            tombstones_df = (
                clear.select(*self.key).distinct().withColumn("_cleared", F.lit(True))
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        written_df = self.append(df, label)
        self.compact(MAX_PARTS)
        return written_df

    def _write(self, df: DataFrame, is_full: bool, label: str = "") -> DataFrame:
        if "_cleared" not in df.columns:
            df = df.withColumn("_cleared", F.lit(None).cast("boolean"))
        versioned_df = df.withColumn("_part", F.lit(self._live_numbers().stop))
        return super()._write(versioned_df, is_full, label)

    def _load(self, parts: Sequence[str], wanted: Column) -> DataFrame:
        df = self._with_newest_part(parts, wanted)
        is_live = F.isnull("_cleared") & (
            F.col("_part") == F.coalesce("_newest", "_part")
        )
        columns = StructType.fromJson(self._layout().schema).names
        return df.where(is_live).select(columns).drop("_cleared", "_part")

    def _with_newest_part(self, parts: Sequence[str], wanted: Column) -> DataFrame:
        """Load rows with ``_newest``: the latest part containing their key, ignoring the first."""
        df = super()._load(parts, wanted)
        if len(parts) == 1:
            return df.withColumn("_newest", F.lit(None))
        return lookup_join(
            df, self._newest(super()._load(parts[1:], wanted)), self.key, "left"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).agg(F.max("_part").alias("_newest"))


class BucketedTable(KeyedTable):
    """A bucketed keyed table for large rows, such as pages. Reads shuffle at most the keys."""

    def _first_layout(self, df: DataFrame) -> _TableLayout:
        num_buckets = int(
            self.spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_NUM_BUCKETS))
        )
        return super()._first_layout(df)._replace(key_buckets=num_buckets)

    def _writer(self, df: DataFrame, totals: Totals | None) -> Savable:
        bucket_spec = BucketSpec(self.key, self._layout().key_buckets)
        return CountedWrite(bucket_spec.deal(df), bucket_spec.write, totals)

    def _with_newest_part(self, parts: Sequence[str], wanted: Column) -> DataFrame:
        layout = self._layout()
        bucket_spec = BucketSpec(self.key, layout.key_buckets)
        schema = StructType.fromJson(layout.schema)
        *earlier_dfs, last_df = (
            bucket_spec.read(self.spark, part, schema).where(wanted) for part in parts
        )
        delta_keys_df = reduce(DataFrame.union, earlier_dfs[1:], last_df).select(
            *self.key, "_part"
        )
        latest_parts_df = self._newest(bucket_spec.deal(delta_keys_df)).hint(
            "shuffle_hash"
        )
        joined_dfs = (df.join(latest_parts_df, self.key, "left") for df in earlier_dfs)
        return reduce(
            DataFrame.unionByName,
            joined_dfs,
            last_df.withColumn("_newest", F.lit(None)),
        )


def read_output(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current rows of any job output, whether published, stored or appended by a stream."""
    table = StoredTable(spark, path)
    if not (SharedPath(spark, path) / "_layout").exists():
        uri = resolve_published_path(spark, path).uri
        return spark.read.load(uri, file_format, **FORMAT_OPTIONS[file_format])
    _, key, key_buckets = table._layout()
    table_cls = BucketedTable if key_buckets else KeyedTable
    return (table_cls(spark, path, key) if key else table).read()
