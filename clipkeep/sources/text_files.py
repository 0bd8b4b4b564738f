"""Read, write and append to text files at arbitrary paths from the executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipkeep.functions.batches import rows_to_batches, iter_rows
from clipkeep.session import checkpoint, register_pickle_by_value, get_parallelism
from clipkeep.sources.appends import append_once, file_size
from clipkeep.sources.files import resolve_filesystem

register_pickle_by_value(__name__)

SPLIT_BYTES = 32 * 2**20

# Spark strips a leading BOM on read, so a first line that starts with one needs an extra BOM.
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BUFFER_BYTES = 2**16


@dataclass
class TextFileWriter:
    """Writes each ``line`` to its ``file_name`` as UTF-8, ordered by ``line_no``."""

    lines: DataFrame

    def save(self, path: str) -> None:
        """Write the files to the new directory ``path``."""
        sorted_lines = _partition_by_file(self.lines, "file_name").select(
            "file_name", "line"
        )
        sorted_lines.mapInArrow(
            lambda batches: _write(path, batches), "file_count bigint"
        ).count()


def get_file_sizes(paths: DataFrame) -> DataFrame:
    """Return each distinct ``path`` with its current ``size`` and any ``error`` from opening it.

    A missing file has size 0 and no error.
    """

    def stat_file(path: str) -> tuple[str, int, str]:
        try:
            return path, file_size(*resolve_filesystem(path)), ""
        except (OSError, pa.ArrowInvalid) as error:
            return path, 0, repr(error)

    columns = ["path", "size", "error"]
    sizes = (
        paths.select("path")
        .repartition(get_parallelism(paths.sparkSession), "path")
        .distinct()
        .mapInArrow(
            lambda batches: rows_to_batches(
                (stat_file(*row) for row in iter_rows(batches)), columns
            ),
            "path string, size bigint, error string",
        )
    )
    return checkpoint(sizes.withColumn("error", F.nullif("error", F.lit(""))))


def read_lines(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the first ``size`` bytes of each file as ``path``, byte ``offset`` and ``line`` rows.

    Lines end with LF, CR or CRLF. Large files are split across tasks.
    """
    split_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes)
    )
    splits = files.where("size > 0").select(
        "path", "size", F.explode(split_starts).alias("start")
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            (path, offset, line.decode(errors="replace"))
            for path, size, start in iter_rows(batches)
            for offset, line in _read_split_lines(
                path, start, min(start + split_bytes, size), size
            )
        )
        return rows_to_batches(lines, ["path", "offset", "line"])

    partitioned = splits.repartition(
        get_parallelism(files.sparkSession), "path", "start"
    )
    # Spark estimates the output size from the file list and would broadcast the lines in a join.
    return partitioned.mapInArrow(
        read_splits, "path string, offset bigint, line string"
    ).hint("merge")


def append_lines(lines: DataFrame) -> DataFrame:
    """Append each ``line`` to its ``path``, ordered by ``line_no``.

    ``size`` is the file's length in bytes when it was read. Returns the ``path`` and ``error`` of
    each file that could not be written. A missing trailing newline is added before appending.
    Appends are idempotent across retried and concurrent task attempts (see
    :mod:`clipkeep.sources.appends`).
    """

    def append_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str]]:
        for (path, size), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            try:
                append_once(
                    *resolve_filesystem(path),
                    size,
                    (f"{row[2]}\n".encode() for row in rows),
                )
            except OSError as error:
                yield path, repr(error)

    sorted_lines = _partition_by_file(lines, "path").select("path", "size", "line")
    return checkpoint(
        sorted_lines.mapInArrow(
            lambda batches: rows_to_batches(
                append_partition(batches), ["path", "error"]
            ),
            "path string, error string",
        )
    )


def _partition_by_file(lines: DataFrame, file_column: str) -> DataFrame:
    partitioned = lines.repartition(get_parallelism(lines.sparkSession), file_column)
    return partitioned.sortWithinPartitions(file_column, "line_no")


def _read_split_lines(
    location: str, start: int, end: int, size: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each line that starts in ``[start, end)``.

    Reading begins one byte early to detect whether a line starts exactly at ``start``.
    """
    fs, path = resolve_filesystem(location)
    offset = max(start - 1, 0)
    with fs.open_input_file(path) as file:
        chunks = [file.read_at(end - offset, offset)]
        for position in range(end, size, _BUFFER_BYTES):
            chunks.append(file.read_at(min(_BUFFER_BYTES, size - position), position))
            if b"\n" in chunks[-1] or b"\r" in chunks[-1]:
                break
    for line in b"".join(chunks).splitlines(keepends=True):
        if start <= offset < end:
            yield offset, line.rstrip(b"\r\n")
        offset += len(line)


def _write(
    directory: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(directory)
    fs.create_dir(path)
    file_count = 0
    for file_name, lines in groupby(iter_rows(batches), itemgetter(0)):
        # Write to a temporary file and rename it, so two task attempts cannot interleave output.
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for index, (_, line) in enumerate(lines):
                if index == 0 and line.startswith(_BYTE_ORDER_MARK):
                    file.write(_BYTE_ORDER_MARK.encode())
                file.write(f"{line}\n".encode())
        fs.move(temp_path, f"{path}/{file_name}")
        file_count += 1
    yield pa.record_batch({"file_count": [file_count]})
