"""Compute ranks and running totals without sending an unbounded group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from civicroles.functions.expressions import ColumnOrName
from civicroles.session import checkpoint

SortOrder = Sequence[ColumnOrName]


def top_n(
    rows: DataFrame, order: SortOrder, limit: int, name: str = "pos"
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. The limit is applied before the window."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    rows: DataFrame, keys: SortOrder, order: SortOrder, limit: int, name: str = "pos"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so each task sends few rows even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def first_per_group(rows: DataFrame, keys: SortOrder, order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


def with_row_number(
    rows: DataFrame, order: SortOrder, name: str = "pos", within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in a total order, restarting per ``within`` group (low-cardinality keys only)."""
    partitioned = _sort_into_partitions(rows, [*within, *order])
    partition_stats = partitioned.groupBy(*within, "_slice").agg(
        count("*").alias("_sum"), F.min("_seq").alias("_first")
    )
    return _with_partition_offsets(partitioned, partition_stats, within).select(
        *rows.columns, (col("_offset") + col("_seq") - col("_first") + 1).alias(name)
    )


def with_running_total(
    rows: DataFrame, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row."""
    partitioned = _sort_into_partitions(rows, order)
    partition_stats = partitioned.groupBy("_slice").agg(F.sum(value).alias("_sum"))
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _with_partition_offsets(partitioned, partition_stats, ()).select(
        *rows.columns,
        (col("_offset") + F.sum(value).over(cumulative_window)).alias(name)
    )


def _sort_into_partitions(rows: DataFrame, order: SortOrder) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable across both reads.
    position_columns = {
        "_slice": spark_partition_id(),
        "_seq": monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order).withColumns(position_columns))


def _with_partition_offsets(
    partitioned: DataFrame, partition_stats: DataFrame, within: Sequence[str]
) -> DataFrame:
    # The stats have about one row per shuffle partition, regardless of data size.
    offset_window = Window.partitionBy(*within).orderBy("_slice")
    offsets = partition_stats.withColumn(
        "_offset", F.sum("_sum").over(offset_window) - col("_sum")
    )
    return partitioned.join(broadcast(offsets), [*within, "_slice"])
