"""Temporary staging in the shared directory for a job's large intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from civicroles.session import get_shared_dir
from civicroles.sources.buckets import COMPRESSION, Buckets
from civicroles.sources.files import Files


class Stage(Protocol):
    """Materialize a DataFrame to shared storage, bucketed if ``buckets`` is given, and read it back."""

    def __call__(
        self, rows: DataFrame, buckets: Buckets | None = None
    ) -> DataFrame: ...


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``Stage`` whose files are deleted on exit.

    Prefer this to a checkpoint for wide rows: downstream steps benefit from column pruning, and no
    copy of the table remains after the job.
    """
    shared_dir = get_shared_dir(spark)
    stage_ids = count()
    fs = Files(spark, shared_dir)
    with fs.own_folder(shared_dir) as staging_dir:

        def stage(rows: DataFrame, buckets: Buckets | None = None) -> DataFrame:
            path = f"{staging_dir}/{next(stage_ids)}"
            if buckets:
                buckets.write(rows, fs.absolute(path), partitioned=False)
                return buckets.read(
                    spark, fs.absolute(path), rows.schema.toNullable().toDDL()
                )
            rows.write.option("compression", COMPRESSION).parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield stage
