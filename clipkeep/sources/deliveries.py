"""Split a table into batches in arrival order, and read and write them as JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.sources.store import StoredFolder
from clipkeep.sources.tables import get_schema

# Holds the raw text of a record that does not match the declared schema, and null otherwise.
CORRUPT_RECORD_COLUMN = "unparsable_record"


class Batch(NamedTuple):
    """A subset of a table's rows, labeled with an order-independent checksum of those rows."""

    label: str
    rows: DataFrame


def build_range_predicates(
    df: DataFrame, position: Column, batch_count: int
) -> list[Column]:
    """Return predicates that split a non-null integer ``position`` into equal-width ranges."""
    if batch_count < 1:
        raise ValueError(f"batch_count must be at least 1, not {batch_count}")
    low, high = (
        bound or 0 for bound in df.agg(F.min(position), F.max(position)).first()
    )
    boundaries = [
        low + (high + 1 - low) * i // batch_count for i in range(batch_count + 1)
    ]
    return [position.between(start, end - 1) for start, end in pairwise(boundaries)]


def split_into_batches(
    df: DataFrame, position: Column, batch_count: int
) -> list[Batch]:
    """Return one labeled batch per range from :func:`build_range_predicates`."""
    return build_labelled_batches(df, build_range_predicates(df, position, batch_count))


def build_labelled_batches(df: DataFrame, predicates: Sequence[Column]) -> list[Batch]:
    """Return one labeled batch per predicate, containing the rows that satisfy it."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")
    hash_cols = [F.when(predicate, row_hash) for predicate in predicates]
    labels = df.agg(
        *(F.concat_ws("_", F.count(col), F.sum(col)) for col in hash_cols)
    ).first()
    return [
        Batch(label.replace("-", "m"), df.where(predicate))
        for label, predicate in zip(labels, predicates)
    ]


def write_json_delivery(batch: Batch, inbox: StoredFolder) -> str:
    """Write a batch to ``inbox`` as JSON Lines unless it already exists, and return its path."""
    writer = batch.rows.write.format("json").options(
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    return inbox.save(writer, is_full=False, label=batch.label)


def read_json_delivery(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read JSON Lines with a table's declared schema plus ``CORRUPT_RECORD_COLUMN``."""
    schema = get_schema(table).add(CORRUPT_RECORD_COLUMN, "string")
    return spark.read.json(
        path, schema, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )
