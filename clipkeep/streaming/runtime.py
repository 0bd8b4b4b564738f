"""Helpers for building stream writers and starting and awaiting streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clipkeep.sources.paths import SharedPath
from clipkeep.sources.store import KeyedTable, StoredTable
from clipkeep.sources.totals import Totals, record_totals, observe_totals

# Query defaults; values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a mounted file system, Hadoop already writes its own checksums, and Spark's default checkpoint
# file manager spawns several shell processes per rename.
MOUNTED_STORAGE_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_QUERY_START_LOCK = Lock()
# Observation names consist of this prefix followed by the output path.
_TOTALS_PREFIX = "totals of "


def build_parquet_writer(
    stream: DataFrame, path: str, totals: Totals | None = None
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet directory using Spark's exactly-once file sink.

    :func:`await_all` persists each micro-batch's ``totals`` within seconds of its completion. If
    the process is killed in that window, the totals are lost but the rows are not.
    """
    observed_stream = (
        observe_totals(stream, _TOTALS_PREFIX + path, totals) if totals else stream
    )
    return observed_stream.writeStream.format("parquet").option("path", path)


def to_batches(
    stream: DataFrame,
    target_table: StoredTable,
    handler: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a writer that calls ``handler(batch_df, label)`` for each micro-batch.

    The handler must evaluate ``batch_df`` exactly once, by writing it to ``target_table``. A retried
    batch has the same label, so committed writes are skipped. Its rows are still evaluated through
    the noop sink, because Spark only commits streaming state as a side effect of evaluation.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch_{batch_id}"
        if target_table.find(label):
            batch_df.write.format("noop").mode("append").save()
        handler(batch_df, label)

    return stream.writeStream.outputMode("update").foreachBatch(handle_batch)


def build_upsert_writer(
    aggregation: DataFrame, path: str, key: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the rows updated by each micro-batch."""
    table = KeyedTable(aggregation.sparkSession, path, key)
    return to_batches(aggregation, table, table.upsert)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    is_mounted = SharedPath(spark, out_dir).is_mounted()
    settings = STATE_STORE_SETTINGS | (MOUNTED_STORAGE_SETTINGS if is_mounted else {})
    with _QUERY_START_LOCK, _use_default_settings(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{out_dir}/progress/{name}"
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = dict.fromkeys(queries, "")
    try:
        while running := [
            query for query in queries if query.isActive or query.exception()
        ]:
            for query in running:
                query.awaitTermination(timeout=1)
                queries[query] = _store_totals(query, queries[query])
    finally:
        for query in queries:
            query.stop()
        for query, last_stored_at in queries.items():
            _store_totals(query, last_stored_at)


def _store_totals(query: StreamingQuery, last_stored_at: str) -> str:
    """Persist the totals of batches after ``last_stored_at`` and return the latest timestamp."""
    if (
        not (last_progress := query.lastProgress)
        or last_progress.timestamp == last_stored_at
    ):
        return last_stored_at
    for progress in (json.loads(update.json) for update in query.recentProgress):
        had_input = any(source["numInputRows"] for source in progress["sources"])
        if had_input and progress["timestamp"] > last_stored_at:
            for name, totals in progress.get("observedMetrics", {}).items():
                if name.startswith(_TOTALS_PREFIX):
                    output_path = SharedPath(
                        SparkSession.active(), name.removeprefix(_TOTALS_PREFIX)
                    )
                    record_totals(output_path, progress["batchId"] + 1, totals)
    return last_progress.timestamp


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session.

    A query copies the session config when it starts, so they can be unset afterwards.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
