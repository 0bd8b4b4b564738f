"""Parquet data skipping: sort by account so that reading a few accounts scans very little data.

Parquet stores min/max statistics for every row group and page. Sorting keeps those ranges from
overlapping, so Spark reads only the pages that can match a filter on account.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.keys import ACCOUNT

WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "256",
    # With dictionary encoding, reading any page would load the column's entire dictionary.
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

# Limits on the number of accounts used to build a filter, and on the ID gaps it excludes.
# Beyond these limits the filter is less selective and more data is read.
MAX_ACCOUNTS = 100_000
MAX_GAPS = 255

# Checking every row against the gaps is only worthwhile if they cover this fraction of the ID range.
_MIN_GAP_RATIO = 0.75

Gap = tuple[int, int]


def sort_by_account(df: DataFrame) -> DataFrame:
    """Range-partition evenly and sort by account. A large account spans multiple partitions."""
    partitioned_df = df.repartitionByRange(*ACCOUNT, F.xxhash64(*df.columns))
    return partitioned_df.sortWithinPartitions(*ACCOUNT)


def account_pushdown_filter(df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate matching the accounts in ``df``, and possibly others."""
    accounts = df.select(*ACCOUNT).dropna().distinct().limit(MAX_ACCOUNTS + 1).toArrow()
    ids = sorted(accounts["account_id"].to_pylist())
    if not 0 < len(ids) <= MAX_ACCOUNTS:
        return F.lit(bool(ids))
    gaps = sorted(nlargest(MAX_GAPS, filter(_width, pairwise(ids)), key=_width))
    if sum(map(_width, gaps)) < _MIN_GAP_RATIO * (ids[-1] - ids[0]):
        gaps = []
    return F.expr(
        f"account_id >= {ids[0]}L AND account_id <= {ids[-1]}L AND {_build_gap_exclusion_sql(gaps)}"
    )


def _width(gap: Gap) -> int:
    return gap[1] - gap[0] - 1


def _build_gap_exclusion_sql(gaps: Sequence[Gap]) -> str:
    """Build a SQL predicate that excludes the sorted gaps, structured as a binary search.

    A long IN list would be pushed down to Parquet as only its minimum and maximum.
    """
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    (low, high), left_sql, right_sql = (
        gaps[middle],
        _build_gap_exclusion_sql(gaps[:middle]),
        _build_gap_exclusion_sql(gaps[middle + 1 :]),
    )
    return f"(account_id <= {low}L AND {left_sql} OR account_id >= {high}L AND {right_sql})"
