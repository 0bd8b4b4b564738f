"""Counter totals collected as Spark observed metrics during a write and stored with the output.

They require no extra scan. For published and stored tables, totals are committed atomically with
the rows, so an interrupted or retried write leaves no orphaned or duplicate totals.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clipkeep.functions.units import total
from clipkeep.sources.paths import SharedPath

# Maps each counter name to the expression to sum: a number, or a boolean where true counts as 1.
Totals = Mapping[str, Column]


def count_by_value(column: str, values: Iterable[str]) -> dict[str, Column]:
    """Build one counter per value, counting the rows where ``column`` equals that value."""
    return {value: F.col(column) == value for value in values}


def observe_totals(
    df: DataFrame, observation: Observation | str, totals: Totals
) -> DataFrame:
    """Attach ``totals`` to ``df`` as observed metrics.

    Write the result directly; further transformations may cause rows to be counted twice.
    """
    metrics = (total(expr.cast("long")).alias(name) for name, expr in totals.items())
    return df.observe(observation, *metrics)


@dataclass(frozen=True)
class CountedWrite:
    """A deferred ``write(rows, path)`` call that optionally collects totals."""

    rows: DataFrame
    write: Callable[[DataFrame, str], None]
    totals: Totals | None

    def save(self, path: str) -> dict[str, int] | None:
        """Write the rows and return their totals, if any were requested."""
        if not self.totals:
            return self.write(self.rows, path)
        observation = Observation()
        self.write(observe_totals(self.rows, observation, self.totals), path)
        return observation.get


def record_totals(output: SharedPath, write_no: int, totals: Mapping[str, int]) -> None:
    """Persist a write's totals for an output without a commit log, unless already recorded."""
    if not (file := output / f"_totals/{write_no:06d}").exists():
        file.write_text(json.dumps({"totals": totals}))


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return ``output``, ``write_no``, ``counter`` and ``total`` for writes under ``out_dir``.

    Only metadata is read, and only writes that recorded totals are included. An overwritten output
    reports only its latest write.
    """
    root = SharedPath(spark, out_dir)
    totals_df = spark.createDataFrame(
        [], "output string, write_no long, counter string, total long"
    )
    for name in (name for name in root.names() if "." not in name):
        for metadata_dir in filter(
            SharedPath.exists, (root / name / "_log", root / name / "_totals")
        ):
            entries = spark.read.json(
                f"{metadata_dir.uri}/*", "totals map<string, long>"
            )
            write_no = F.col("_metadata.file_name").try_cast("long")
            totals_df = totals_df.union(
                entries.select(F.lit(name), write_no, F.explode("totals"))
            )
    return totals_df.where(F.isnotnull("write_no"))
