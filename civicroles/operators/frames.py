"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, inline, struct

from civicroles.functions.expressions import constant


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows with filter pushdown blocked, so expensive columns are evaluated only once.

    Spark pushes a filter below a projection by copying the projected expression into it, which
    would parse or scan each text twice. It cannot push the filter below a generator.
    """
    return df.select(inline(array(struct("*"))))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as those a report shows even without data."""
    return spark.range(1, numPartitions=1).select(
        inline(constant(list(rows), f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def replace_rows(stored: DataFrame, fresh: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``fresh`` into ``stored``, replacing all rows that match on ``key``."""
    return union_all([stored.join(fresh, list(key), "anti").select(stored["*"]), fresh])


def filter_to_matching_dates(
    df: DataFrame, reference_df: DataFrame, date_col: str = "run_date"
) -> DataFrame:
    """Filter to the dates present in ``reference_df``, using literals to enable partition pruning.

    The distinct dates are few enough to collect to the driver, regardless of row count.
    """
    return df.filter(
        col(date_col).isin(reference_df.agg(collect_set(date_col)).first()[0])
    )
