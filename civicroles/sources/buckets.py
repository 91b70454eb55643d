"""Bucketed Parquet storage, which avoids a shuffle for joins and aggregations on the bucket key.

Spark only tracks bucketing in its catalog, so the files are registered as an external table just long
enough to write them or resolve a scan. Dropping an external table does not delete its files.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

BUCKET_COLUMN = "key_bucket"
# Merging and sorting a bucket can take up to 30 times its on-disk size in task memory.
BUCKET_BYTES = 32 * 1024 * 1024
# Spark's own limit is 100,000.
MAX_BUCKETS = 2**16
# A join's hash table cannot spill to disk. This many narrow rows take about 100 MB.
MAX_HASHED_ROWS = 400_000
# Posting files are about 40% smaller than with Spark's default codec.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing on ``key``. Each bucket is also a partition, so it can be rewritten independently."""

    key: Sequence[str]
    count: int

    @classmethod
    def sized(
        cls, spark: SparkSession, key: Sequence[str], table_bytes: int
    ) -> "Buckets":
        """Choose a power-of-two bucket count that uses every core and keeps buckets below ``BUCKET_BYTES``."""
        min_buckets = max(
            spark.sparkContext.defaultParallelism, table_bytes // BUCKET_BYTES + 1
        )
        return cls(key, min(2 ** (min_buckets - 1).bit_length(), MAX_BUCKETS))

    def number(self) -> Column:
        """Return the bucket ID that Spark assigns to each row."""
        return pmod(F.hash(*self.key), lit(self.count))

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per bucket for a sort-merge join. Already aligned rows are not shuffled."""
        return rows.repartition(self.count, *self.key).hint("merge")

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Like ``align``, for a staged DataFrame from which a join needs only a few narrow columns.

        Uses a shuffled hash join to avoid sorting the other side, unless there are too many rows per bucket.
        """
        fits_in_memory = rows.count() <= self.count * MAX_HASHED_ROWS
        return rows.repartition(self.count, *self.key).hint(
            "shuffle_hash" if fits_in_memory else "merge"
        )

    def portioned(self, scan_df: DataFrame, file_bytes: int) -> DataFrame:
        """Split a scan into tasks of at most about ``BUCKET_BYTES`` so that ``write`` can sort each in memory.

        A scan cannot split a row group, so several tasks read each large split and each keeps a
        different subset of buckets. This needs no shuffle and creates no extra files.
        """
        if file_bytes <= BUCKET_BYTES:
            return scan_df
        partition_counts = scan_df.groupBy(spark_partition_id()).count()
        largest_fraction = (
            partition_counts.agg(F.max("count") / F.sum("count")).first()[0] or 1
        )
        num_slices = min(
            math.ceil(largest_fraction * file_bytes / BUCKET_BYTES), self.count
        )
        return reduce(
            DataFrame.union,
            (
                scan_df.filter(self.number() % num_slices == i)
                for i in range(num_slices)
            ),
        )

    def write(self, rows: DataFrame, path: str, partitioned: bool = True) -> None:
        """Write bucketed rows to a new directory. Unless they are aligned, each task writes one file per bucket."""
        writer = (
            rows.withColumn(BUCKET_COLUMN, self.number()).write.partitionBy(
                BUCKET_COLUMN
            )
            if partitioned
            else rows.write
        )
        writer = writer.option("compression", COMPRESSION)
        with _temp_catalog_table(rows.sparkSession) as table_name:
            writer.bucketBy(self.count, *self.key).sortBy(*self.key).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(self, spark: SparkSession, pattern: str, schema: str) -> DataFrame:
        """Read the bucket directories that match a glob pattern."""
        with _temp_catalog_table(spark) as table_name:
            location = pattern.replace("\\", "\\\\").replace("'", "\\'")
            bucket_clause = (
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
            )
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            df = spark.table(table_name)
            # Strip the table qualifier from the columns, or Spark loses the bucketing at a union and shuffles all rows.
            return df.toDF(*df.columns)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.civicroles_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
