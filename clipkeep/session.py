"""Spark session setup and the shared folder for intermediate results."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("clipkeep").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="clipkeep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/clipkeep-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def alongside(spark: SparkSession, work: Callable[[], object]) -> Iterator[Future]:
    """Run ``work`` in a background thread during the block to improve cluster utilization.

    Its Spark jobs inherit the caller's job group. The block waits for ``work`` on exit, even after
    an error, so no write is left running. It raises if ``work`` failed.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield future
    future.result()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def tasks_for(spark: SparkSession, work: int, per_task: int) -> Iterator[None]:
    """Temporarily use one shuffle partition per ``per_task`` units of ``work``, at least one per core.

    AQE would otherwise coalesce partitions by input size, ignoring how much it expands in a task.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(work / per_task)
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
