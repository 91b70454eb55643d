"""Salted joins and aggregations for skewed data.

Each row is salted using a column that varies within its key, then joined on key and salt.
The other side is replicated only for the salts that each key actually uses, so a rare key costs
one row and a hot key is spread across all tasks, with no need to detect hot keys up front.
Rows are pre-aggregated by key and salt before the final aggregation by key, so a hot key's task
receives one row per salt regardless of how many tasks read that key.
Salted joins force a sort-merge join: both sides grow with the data, and Spark's size estimates
ignore exploded rows, so it would otherwise broadcast far too much.

Salting every key shuffles up to three times as much as a plain join or window. For inputs that are cheap to
rescan, ``counted_join`` and ``with_adaptive_group_aggregates`` count rows first and salt only the hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from civicroles.functions.expressions import ColumnOrName, all_of
from civicroles.operators.frames import prevent_filter_pushdown
from civicroles.session import checkpoint
from civicroles.sources.buckets import Buckets

SALTS_PER_PARTITION = 4
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
SLOTS_PER_SALT = 16
MIN_HOT_ROWS = 10_000

_SALT_COLUMN = "_salt"


class Figure(NamedTuple):
    """An aggregate computed as a partial result per salt, then combined across salts."""

    partial: Column
    combine: Callable[[Column], Column]
    alone: Callable[[Column], Column] = lambda partial: partial
    """Computes the final result of an unsalted group from its single ``partial``."""


def lowest(value: ColumnOrName, field: str | None = None) -> Figure:
    """Return a two-phase minimum, optionally extracting ``field`` when the values are structs."""
    if field:
        return Figure(
            F.min(value),
            lambda partials: F.min(partials)[field],
            lambda partial: partial[field],
        )
    return Figure(F.min(value), F.min)


def max_aggregate(value: ColumnOrName) -> Figure:
    """Return a two-phase maximum."""
    return Figure(F.max(value), F.max)


def total(value: ColumnOrName) -> Figure:
    """Return a two-phase sum."""
    return Figure(F.sum(value), F.sum)


def count_aggregate() -> Figure:
    """Return a two-phase row count."""
    return Figure(F.count("*"), F.sum)


def distinct_count_aggregate(value: ColumnOrName) -> Figure:
    """Return a two-phase distinct count. Only suitable for low-cardinality columns."""
    return Figure(
        collect_set(value),
        lambda partials: size(array_distinct(flatten(collect_set(partials)))),
        size,
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Figure],
    spread_by: str,
    min_rows: int = 1,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    The aggregates are null for rows with a null key and for groups with fewer than ``min_rows`` rows.
    """
    salted = _with_salt(rows, spread_by)
    all_aggregates = {"_rows": count_aggregate(), **aggregates}
    aggregated = (
        salted.filter(all_of(col(key).isNotNull() for key in keys))
        .groupBy(*keys, _SALT_COLUMN)
        .agg(*(agg.partial.alias(name) for name, agg in all_aggregates.items()))
        .groupBy(*keys)
        .agg(
            collect_list(_SALT_COLUMN).alias("_salts"),
            *(
                agg.combine(col(name)).alias(name)
                for name, agg in all_aggregates.items()
            ),
        )
        .filter(col("_rows") >= min_rows)
        .select(*keys, *aggregates, explode("_salts").alias(_SALT_COLUMN))
    )
    return salted.join(aggregated.hint("merge"), [*keys, _SALT_COLUMN], "left").select(
        *rows.columns, *aggregates
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join skewed ``rows`` to a ``lookup`` of any size that has few rows per key."""
    salted = _with_salt(rows, spread_by)
    salts_per_key = (
        salted.select(*keys, _SALT_COLUMN)
        .distinct()
        .groupBy(*keys)
        .agg(collect_list(_SALT_COLUMN).alias(_SALT_COLUMN))
    )
    replicated = lookup.join(salts_per_key, list(keys)).withColumn(
        _SALT_COLUMN, explode(_SALT_COLUMN)
    )
    return salted.join(replicated.hint("merge"), [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def adaptive_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
    how: str = "inner",
    buckets: Buckets | None = None,
) -> DataFrame:
    """Materialize and measure ``lookup``, then broadcast-join it if it is small, to avoid shuffling ``rows``.

    A larger lookup uses ``salted_join`` if ``spread_by`` is set. Otherwise ``rows`` should have unique keys
    and a regular join is used, with the lookup partitioned to match the ``buckets`` of ``rows``, if given.
    """
    lookup = checkpoint(lookup)
    if _is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    if spread_by:
        return salted_join(rows, lookup, keys, spread_by, how)
    if buckets:
        return rows.join(buckets.lookup(lookup), list(keys), how)
    # Hide the lookup's output partitioning, or Spark might shuffle bucketed rows to match it.
    return rows.join(prevent_filter_pushdown(lookup).hint("merge"), list(keys), how)


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate for keys whose row count exceeds both ``MIN_HOT_ROWS`` and the average per salt.

    Rows are counted in a bounded number of hash slots, so the few keys that collide with a hot key also match.
    """
    num_salts = _salts(rows)
    # Another table may store the same keys in a wider type, which would hash differently.
    typed_keys = (
        col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys
    )
    slot = pmod(xxhash64(*typed_keys), lit(SLOTS_PER_SALT * num_salts))
    slot_counts = dict(rows.groupBy(slot).count().collect())
    threshold = max(MIN_HOT_ROWS, sum(slot_counts.values()) / num_salts)
    hot_slots = [slot_id for slot_id, count in slot_counts.items() if count > threshold]
    return slot.isin(hot_slots) if hot_slots else lit(False)


def counted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like ``adaptive_join``, but salt only the hot keys of ``rows``."""
    lookup = checkpoint(lookup)
    if _is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    is_hot = is_hot_key(rows, keys)
    unsalted = rows.filter(~is_hot).join(
        lookup.filter(~is_hot).hint("merge"), list(keys), how
    )
    return unsalted.unionByName(
        salted_join(rows.filter(is_hot), lookup.filter(is_hot), keys, spread_by, how)
    )


def with_adaptive_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Figure],
    spread_by: str,
) -> DataFrame:
    """Add group aggregates like ``with_group_aggregates``, but salt only the hot keys."""
    unsalted, salted = split_hot_groups(rows, keys, aggregates, spread_by)
    return unsalted.unionByName(salted)


def split_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Figure],
    spread_by: str,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add group aggregates and return two DataFrames: regular groups, each within one partition, and hot groups."""
    is_hot = is_hot_key(rows, keys)
    window = Window.partitionBy(*keys)
    has_key = all_of(col(key).isNotNull() for key in keys)
    unsalted = (
        rows.filter(~is_hot).repartition(num_partitions, *keys)
        if num_partitions
        else rows.filter(~is_hot)
    )
    window_columns = {
        name: when(has_key, agg.alone(agg.partial.over(window)))
        for name, agg in aggregates.items()
    }
    return unsalted.withColumns(window_columns), with_group_aggregates(
        rows.filter(is_hot), keys, aggregates, spread_by
    )


def _is_broadcastable(lookup: DataFrame) -> bool:
    return (
        lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def _salts(rows: DataFrame) -> int:
    return SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        _SALT_COLUMN, pmod(xxhash64(spread_by), lit(_salts(rows))).cast("int")
    )
