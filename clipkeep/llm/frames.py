"""Helpers to read corpus tables, filter rows by id and materialize large intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.session import checkpoint, resolve_output_folder, setting
from clipkeep.sources.paths import SharedPath

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a Parquet file or folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def spread(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a single-file input across all cores, since it may have only one row group."""
    if len(df.inputFiles()) != 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if its row count is small enough.

    Larger tables get a sort-merge join hint, since Spark's size estimate may be far too low.
    """
    checkpointed = checkpoint(table)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= MAX_BROADCAST_ROWS
        else checkpointed.hint("merge")
    )


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose id is in the single-column table ``ids``, using a null-safe join."""
    return _join_ids(df, ids, "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose id is not in the single-column table ``ids``, using a null-safe join."""
    return _join_ids(df, ids, "left_anti")


def deduplicate_by_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Keep the first row per ``key``, sorted by ``order``, and drop rows with a null key.

    Remaining ties are broken by all other columns. Only rows with duplicate keys are shuffled.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    duplicate_keys = (
        non_null_df.groupBy(key).count().where(F.col("count") > 1).select(key)
    )
    if duplicate_keys.isEmpty():
        return non_null_df
    first_row = F.min_by(
        F.struct("*"), F.struct(*order, F.to_json(F.struct("*")))
    ).alias("first")
    deduped_df = (
        semi_join_ids(non_null_df, duplicate_keys)
        .groupBy(key)
        .agg(first_row)
        .select("first.*")
    )
    return anti_join_ids(non_null_df, duplicate_keys).union(deduped_df)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the URI of a temporary folder shared by all executors, and delete it on exit."""
    folder = SharedPath(spark, resolve_output_folder(spark))
    folder.make_folder()
    try:
        yield folder.uri
    finally:
        folder.remove()


def materialize(df: DataFrame, folder: str, name: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table in ``folder`` and read it back.

    Unlike a checkpoint, this uses columnar storage and frees upstream shuffle files immediately
    instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = f"{folder}/{name or uuid.uuid4().hex}"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _join_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    (key,) = ids.columns
    lookup_df = broadcast_if_small(ids.toDF("wanted_id"))
    return df.join(lookup_df, df[key].eqNullSafe(lookup_df["wanted_id"]), how)
