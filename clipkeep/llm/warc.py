"""A Spark data source for WARC files.

Columns map to WARC headers: ``record_type`` to WARC-Type, ``content_type`` to Content-Type,
``content_length`` to Content-Length, and any other name, such as ``ip_address``, to that name
prefixed with 'WARC-'. Three columns are not headers: ``http_headers`` and ``payload`` are the two
parts of a record's content block, and ``file`` is the source path. Header filters are applied
before a block is read, and blocks are skipped entirely if the schema has no block columns.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from clipkeep.llm.warc_records import (
    WarcError,
    encode_record,
    encode_gzip_member,
    scan_records,
    split_block,
)
from clipkeep.session import register_pickle_by_value
from clipkeep.sources.files import resolve_filesystem
from clipkeep.sources.paths import SharedPath

register_pickle_by_value(__name__)

HEADER_SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, refers_to string, "
    "payload_digest string, content_type string, content_length bigint, file string"
)
SCHEMA = f"{HEADER_SCHEMA}, http_headers string, payload binary"

_BLOCK_COLUMNS = ("http_headers", "payload")
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 512
_BUFFER_BYTES = 2**18

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    **options: int,
) -> DataFrame:
    """Read records from a file, or recursively from a directory's '.warc' and '.warc.gz' files.

    Header predicates in ``where`` are pushed down to the reader. Missing headers are null. A
    directory with no matching files returns no rows; a corrupt file raises an error that names it.
    Files are never split, and are packed into partitions of at most ``partition_bytes``, or smaller
    ones if cores would otherwise be idle.
    """
    _register_data_source(spark)
    read_options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    df = spark.read.load(
        SharedPath(spark, path).uri, "warc", schema, **read_options
    ).where(where)
    # In Spark 4.1, all scans of one load share the most recently pushed filters, which loses rows.
    # This non-deterministic filter blocks further pushdown, so every scan pushes the same filters.
    return df.where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append ``records`` to the directory ``path``, in files of up to roughly ``file_bytes``.

    Every row requires ``record_type``, ``record_id`` and ``date``. Other null headers are omitted,
    and a null payload is written as empty. ``gzip_level`` 0 disables compression. Files stay hidden
    until all tasks have succeeded, so task retries do not create duplicate records.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    records.write.save(SharedPath(spark, path).uri, "warc", "append", **options)


def get_header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    words = (
        w.upper() if w in ("id", "ip", "uri") else w.title() for w in column.split("_")
    )
    return _HEADER_NAMES.get(column, "-".join(("WARC", *words)))


class WarcSource(datasource.DataSource):
    """The data source for the 'warc' format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode 'append'")
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Packs whole files into partitions and reads the records that match the header filters."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._path = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 128 * 2**20))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._schema = schema
        self._headers = {
            field.name: (
                get_header_name(field.name).lower(),
                int if isinstance(field.dataType, IntegralType) else str,
            )
            for field in schema
            if field.name not in (*_BLOCK_COLUMNS, "file")
        }
        self._filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._filters = [f for f in filters if _get_filter_column(f) in self._headers]
        return [f for f in filters if _get_filter_column(f) not in self._headers]

    def partitions(self) -> list[datasource.InputPartition]:
        files = _list_archives(self._path)
        target_bytes = sum(file.size for file in files) / self._min_partitions
        max_bytes = min(self._partition_bytes, target_bytes)
        file_groups, remaining_bytes = [[]], max_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = max_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return list(map(datasource.InputPartition, file_groups))

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self._path)
        needs_block = not set(_BLOCK_COLUMNS).isdisjoint(self._schema.names)
        try:
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                for headers, read_block in scan_records(file):
                    row = {
                        column: convert(headers[name]) if name in headers else None
                        for column, (name, convert) in self._headers.items()
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        if needs_block:
                            row.update(
                                zip(_BLOCK_COLUMNS, split_block(headers, read_block()))
                            )
                        yield row | {"file": path}
        except (WarcError, EOFError, zlib.error) as error:
            raise WarcError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The names of the files a task has staged. They are prefixed with '.' until committed."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Streams each task's rows to separate WARC files."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 * 2**20))
        self._level = int(options.get("gzip_level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, root = resolve_filesystem(self._path)
        filesystem.create_dir(root)
        records = chain.from_iterable(map(self._encode, iterator))
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}")
            with filesystem.open_output_stream(
                f"{root}/.{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(names)

    def commit(self, messages: Sequence[WarcCommitMessage]) -> None:
        filesystem, root = resolve_filesystem(self._path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: Sequence[WarcCommitMessage | None]) -> None:
        filesystem, root = resolve_filesystem(self._path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{root}/.{name}")

    def _encode(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        excluded = (*_BLOCK_COLUMNS, "file", "content_length")
        names = {
            col: get_header_name(col)
            for col in batch.column_names
            if col not in excluded
        }
        for row in batch.to_pylist():
            if missing := [
                column for column in _REQUIRED_COLUMNS if row.get(column) is None
            ]:
                raise WarcError(f"a record lacks {missing}")
            block = row.get("payload") or b""
            if row.get("http_headers") is not None:
                block = f"{row['http_headers']}\r\n\r\n".encode() + block
            headers = (
                (name, str(row[col]))
                for col, name in names.items()
                if row[col] is not None
            )
            record = encode_record(headers, block)
            yield encode_gzip_member(record, self._level) if self._level else record


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _list_archives(location: str) -> list[fs.FileInfo]:
    filesystem, path = resolve_filesystem(location)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [file_info]
    return [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if entry.is_file
        and entry.base_name.endswith((".warc", ".warc.gz"))
        and not entry.base_name.startswith(".")
    ]


def _get_filter_column(condition: datasource.Filter) -> str | None:
    """Return the column a filter references, or None if the filter type cannot be pushed down."""
    if isinstance(condition, datasource.Not):
        return _get_filter_column(condition.child)
    can_push = isinstance(
        condition, (*_FILTER_OPERATORS, datasource.IsNull, datasource.IsNotNull)
    )
    return ".".join(condition.attribute) if can_push else None


def _evaluate_filter(
    condition: datasource.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if type(condition) is datasource.Not:
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if compare := _FILTER_OPERATORS.get(type(condition)):
        return None if value is None else compare(value, condition.value)
    return (value is None) == (type(condition) is datasource.IsNull)
