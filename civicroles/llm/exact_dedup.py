"""Exact deduplication by deterministic block ids, using only DataFrame operations.

Each text is split into fixed-size blocks. Sorting assigns each distinct block a unique integer id,
stored in the ``name`` column. Adjacent ids are then paired and assigned new ids in the same way until
each text has a single id (Karp, Miller and Rosenberg, STOC 1972). Hashes only determine which task
sorts a value, so a collision cannot produce a false duplicate. Text is shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from civicroles.llm.corpus import select_texts
from civicroles.operators.frames import union_all
from civicroles.operators.skew import lowest, count_aggregate, with_group_aggregates
from civicroles.session import checkpoint

BLOCK_BYTES = 1024
MAX_FREQUENT_VALUES = 4096

# Matches a run of ASCII whitespace, except a single space, which is already normalised.
_IRREGULAR_WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
# Composite key that distinguishes input documents even if they share an id.
_DOCUMENT_KEYS = ("doc_id", "digest")


def find_exact_duplicates(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    frequent_values: int = MAX_FREQUENT_VALUES,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per document with ``doc_id``, ``keep_id`` (its group's minimum id), ``group_size``,
    ``kept`` and the ``text_sha256`` of the normalised text. Null and empty texts form one group, and
    texts are compared in full regardless of length. Rows with the same id and normalised text are
    deduplicated. A null id is kept only if its group has no other id. Other columns are ignored.

    At each level, values in more than ``1 / frequent_values`` of the rows get their ids from a broadcast
    lookup. It has at most ``frequent_values`` entries, and no task receives more than that fraction
    of the rows for a single value.
    """
    texts = select_texts(docs)
    blocks = _blocks(texts, block_bytes)
    levels = [
        _assign_value_ids(
            blocks, _find_frequent_blocks(texts, blocks, block_bytes, frequent_values)
        )
    ]
    max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        pending = levels[-1].filter("width > 1")
        pairs = _pair_adjacent_ids(pending)
        heavy_hitters = _filter_heavy_hitters(
            pairs.groupBy("value").count(), pending.agg(count("*")), frequent_values
        )
        levels.append(_assign_value_ids(pairs, heavy_hitters))

    text_ids = union_all(
        value_ids.filter("width = 1").select(
            *_DOCUMENT_KEYS, lit(level).alias("level"), "name"
        )
        for level, value_ids in enumerate(levels)
    ).distinct()
    aggregates = {"keep_id": lowest("doc_id"), "group_size": count_aggregate()}
    return with_group_aggregates(
        text_ids, ["level", "name"], aggregates, "doc_id"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split normalised texts into blocks; an empty text yields one block.

    Each row has the block's bytes (``value``), its index (``place``) and the text's block count (``width``).
    """
    normalised = texts.select(
        "doc_id",
        regexp_replace("text", _IRREGULAR_WHITE_SPACE_PATTERN, " ")
        .cast("binary")
        .alias("bytes"),
    )
    n_blocks = greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    positions = posexplode(array_repeat(unhex(sha2("bytes", 256)), n_blocks)).alias(
        "place", "digest"
    )
    return normalised.select("*", positions).select(
        *_DOCUMENT_KEYS,
        "place",
        n_blocks.alias("width"),
        substring("bytes", col("place") * block_bytes + 1, block_bytes).alias("value"),
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into a ``value`` struct, halving the row count; a text's last id may be unpaired."""

    def select_id(parity: int) -> Column:
        return F.max(when(col("place") % 2 == parity, col("name")))

    parent_keys = (
        shiftright("place", 1).alias("place"),
        shiftright(col("width") + 1, 1).alias("width"),
    )
    pair = struct(select_id(0).alias("left"), select_id(1).alias("right"))
    return value_ids.groupBy(*_DOCUMENT_KEYS, *parent_keys).agg(pair.alias("value"))


def _find_frequent_blocks(
    texts: DataFrame, blocks: DataFrame, block_bytes: int, limit: int
) -> DataFrame:
    """Find the most frequent blocks by counting only hashes, then read each block from one text containing it."""
    counts = checkpoint(
        blocks.groupBy(xxhash64("value").alias("hash")).agg(
            count("*").alias("count"), F.min("doc_id").alias("holder")
        )
    )
    heavy_hitters = broadcast(
        checkpoint(_filter_heavy_hitters(counts, counts.agg(F.sum("count")), limit))
    )
    source_texts = texts.join(
        heavy_hitters, col("doc_id").eqNullSafe(col("holder")), "left_semi"
    )
    source_blocks = _blocks(source_texts, block_bytes).select(
        "value", xxhash64("value").alias("hash")
    )
    return (
        source_blocks.join(heavy_hitters, "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("value").alias("value"))
    )


def _filter_heavy_hitters(counts: DataFrame, total: DataFrame, limit: int) -> DataFrame:
    """Keep repeated values with a count above ``total / limit``; ``total`` must be at least the sum of all counts."""
    return counts.filter((col("count") > 1) & (col("count") * limit > total.scalar()))


def _assign_value_ids(df: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer id (``name``) that rows share if and only if their values are equal.

    Values in ``heavy_hitters`` are numbered downwards from -1 in sorted order, and their rows are
    spread across all tasks to avoid skew. Other ids combine the value's shard and its rank in that shard.
    """
    hot_values = heavy_hitters.agg(sort_array(collect_list("value")).alias("values"))
    joined = df.join(
        broadcast(hot_values.select(posexplode("values").alias("listed", "value"))),
        "value",
        "left",
    )
    is_rare = col("listed").isNull()
    row_hash = when(is_rare, xxhash64("value")).otherwise(xxhash64("doc_id", "place"))
    sharded = joined.withColumns(
        {
            "shard": shiftrightunsigned(row_hash, 32),
            "value": when(is_rare, col("value")),
        }
    )
    ranked = sharded.withColumn(
        "rank", dense_rank().over(Window.partitionBy("shard").orderBy("value"))
    )
    value_id = when(is_rare, shiftleft("shard", 31) + col("rank")).otherwise(
        -1 - col("listed")
    )
    return checkpoint(
        ranked.select(*_DOCUMENT_KEYS, "place", "width", value_id.alias("name"))
    )
