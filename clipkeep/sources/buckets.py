"""Bucketed Parquet folders that can be joined on their bucket key without a shuffle.

Spark reads bucketing metadata only from the catalog. Each folder is therefore registered as an
external table only while it is being written or opened, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned by ``key``."""

    key: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each partition holds one bucket."""
        return df.repartition(self.count, *self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new bucketed folder. Call :meth:`deal` first to get one file per bucket."""
        writer = df.write.bucketBy(self.count, *self.key).sortBy(*self.key)
        with _temp_external_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed folder so that Spark knows its partitioning matches :meth:`deal`."""
        with _temp_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
                " LOCATION {path}",
                path=path,
            )
            return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table does not affect its files or existing plans that read it.
    """
    table_name = f"clipkeep_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
