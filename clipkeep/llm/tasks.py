"""Shared helpers for Python tasks that process full texts: batch size limits and table reads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clipkeep.session import register_pickle_by_value
from clipkeep.sources.files import resolve_filesystem

register_pickle_by_value(__name__)

# Applied unless the session already sets a value. Spark's default allows batches of up to 64 MB,
# and the JVM and Python each hold several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "2m"

_TEXTS_PER_BATCH = 128


def ensure_batch_limit(spark: SparkSession) -> None:
    """Set ``BATCH_SETTING`` if it is unset. It must stay set, because plans are executed lazily."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def map_texts(
    func: Callable[[list], Iterable], text: Column, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to small batches of texts (strings or bytes), giving one result per text."""
    ensure_batch_limit(SparkSession.active())

    @F.arrow_udf(from_arrow_type(return_type))
    def map_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[i : i + _TEXTS_PER_BATCH]
            for i in range(0, len(texts), _TEXTS_PER_BATCH)
        )
        results = [pa.array(func(chunk.to_pylist()), return_type) for chunk in chunks]
        return pa.chunked_array(results, return_type).combine_chunks()

    return map_batch(text)


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Yield batches of consecutive items, flushing each once it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def read_parquet_batches(directory: str) -> Iterable[pa.RecordBatch]:
    """Yield batches from a Parquet directory that Spark wrote to shared storage, if it exists."""
    filesystem, path = resolve_filesystem(directory)
    for file in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=filesystem) as parquet_file:
                yield from parquet_file.iter_batches(use_threads=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
