"""Aggregate exact counts for high-cardinality keys, about as many as a corpus has words.

Most such keys occur once, so partial aggregation saves nothing and each key would be shuffled as a
separate row. Instead, each task sorts and sums its counts and emits them as one packed row per hash
range. The number of ranges grows with the input, which bounds the size of each merge task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clipkeep.llm.tasks import batch_by_size
from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

COUNT_SCHEMA = pa.schema({"hash": pa.int64(), "count": pa.int64(), "name": pa.binary()})

_MAX_BUFFERED_KEYS = 1_500_000
_PACKED_SCHEMA = (
    "range bigint, size bigint, is_named boolean, keys binary, counts binary"
)

BatchCounter = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def totals(
    df: DataFrame, count_fn: BatchCounter, num_ranges: int, least: float
) -> DataFrame:
    """Sum the counts from ``count_fn`` across tasks and keep keys totalling at least ``least``.

    Rows follow ``COUNT_SCHEMA`` and are keyed by ``name`` if it is set, otherwise by ``hash``.
    Names must not contain LF, and named keys are returned with a null hash.
    """

    def count_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in batch_by_size(count_fn(batches), len, _MAX_BUFFERED_KEYS):
            yield from _pack_counts(pa.Table.from_batches(buffered), num_ranges)

    packed_df = df.mapInArrow(count_and_pack, _PACKED_SCHEMA).repartition(
        num_ranges, "range"
    )
    return packed_df.groupBy("range").applyInArrow(
        lambda group: _merge_counts(group, least),
        "hash bigint, count bigint, name binary",
    )


def _pack_counts(table: pa.Table, num_ranges: int) -> Iterator[pa.RecordBatch]:
    is_named = table["name"].is_valid()
    unnamed = table.drop_columns("name").filter(pc.invert(is_named))
    by_name = table.filter(is_named).group_by(["hash", "name"], use_threads=False)
    named = by_name.aggregate([("count", "sum")]).sort_by("hash")
    for hashes, counts, names in (
        (*_sum_by_hash(unnamed["hash"].to_numpy(), unnamed["count"].to_numpy()), None),
        (
            named["hash"].to_numpy(),
            named["count_sum"].to_numpy(),
            named["name"].combine_chunks(),
        ),
    ):
        if not len(hashes):
            continue
        range_ids = (hashes >> 32) * num_ranges >> 32
        splits = np.flatnonzero(np.diff(range_ids)) + 1
        offsets = np.concatenate([[0], splits, [len(hashes)]])
        if names is None:
            keys = [
                _pack_integers(np.diff(chunk, prepend=0))
                for chunk in np.split(hashes, splits)
            ]
        else:
            keys = pc.binary_join(pa.ListArray.from_arrays(offsets, names), b"\n")
        yield pa.record_batch(
            {
                "range": range_ids[offsets[:-1]],
                "size": np.diff(offsets),
                "is_named": np.full(len(keys), names is not None),
                "keys": keys,
                "counts": list(map(_pack_integers, np.split(counts, splits))),
            }
        )


def _merge_counts(packed: pa.Table, least: float) -> pa.Table:
    unnamed = packed.filter(pc.invert(packed["is_named"]))
    named = packed.filter(packed["is_named"])

    def unpack(
        table: pa.Table, column: str, transform: Callable = np.asarray
    ) -> np.ndarray:
        arrays = map(
            _unpack_integers, table[column].to_pylist(), table["size"].to_pylist()
        )
        return np.concatenate([np.empty(0, np.int64), *map(transform, arrays)])

    hashes, counts = _sum_by_hash(
        unpack(unnamed, "keys", np.cumsum), unpack(unnamed, "counts")
    )
    names = pc.list_flatten(pc.split_pattern(named["keys"], b"\n"))
    name_counts = pa.table({"name": names, "count": unpack(named, "counts")})
    sums = name_counts.group_by("name", use_threads=False).aggregate([("count", "sum")])
    to_count_table = partial(pa.table, schema=COUNT_SCHEMA)
    return pa.concat_tables(
        [
            to_count_table([hashes, counts, pa.nulls(len(hashes), pa.binary())]),
            to_count_table(
                [pa.nulls(len(sums), pa.int64()), sums["count_sum"], sums["name"]]
            ),
        ]
    ).filter(pc.field("count") >= np.ceil(least).astype(np.int64))


def _sum_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and the total count for each."""
    order = hashes.argsort()
    sorted_hashes = hashes[order]
    group_starts = np.flatnonzero(np.diff(sorted_hashes, prepend=sorted_hashes[:1] - 1))
    return sorted_hashes[group_starts], np.add.reduceat(counts[order], group_starts)


def _pack_integers(numbers: np.ndarray) -> bytes:
    """Encode integers as byte planes, least significant first, so small values form zero runs."""
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return planes.tobytes().rstrip(b"\0")


def _unpack_integers(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(packed.ljust(8 * size, b"\0"), np.uint8).reshape(8, size)
    return planes.T.copy().view("<i8").ravel()
