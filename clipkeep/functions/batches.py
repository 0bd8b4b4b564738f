"""Convert between Python rows and the Arrow record batches used by ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa

from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_BATCH = 10_000


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows from null-free batches. Converting via NumPy is several times faster."""
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        )


def rows_to_batches(
    rows: Iterator[tuple], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group null-free rows into record batches of at most ``ROWS_PER_BATCH`` rows."""
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), names=columns)
