"""Pack documents into training sequences with the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so planning only needs a length histogram with at most
``capacity`` entries, regardless of corpus size. For each bin, a bitset subset-sum finds the best fill
from the remaining lengths, and that pattern is repeated as many times as the counts allow (Gupta and
Ho, Production Planning & Control 10, 1999). Spark then assigns row numbers within each length, which
determine each piece's sequence and offset. Any two pieces can therefore share a sequence without
being collected into the same task.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from civicroles.llm.corpus import Columns, map_batches, select_texts
from civicroles.llm.ragged import Ragged
from civicroles.llm.token_counts import ArrayTokenizer
from civicroles.operators.frames import create_literal_df
from civicroles.session import checkpoint

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
MAX_SEEDS = 3
RANGES_PER_PARTITION = 16


class PackingPattern(NamedTuple):
    """A layout shared by ``bins`` sequences, each with ``pieces[length]`` pieces of each length."""

    pieces: Mapping[int, int]
    bins: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields one piece
    containing only ``eos_token_id``, and long texts are never truncated. Every row is processed,
    including duplicates, regardless of its id or other columns.
    """
    tokenizer = ArrayTokenizer(tokenizer_path)

    def split_into_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids = tokenizer.encode(batch["text"])
            num_full_pieces, remainder = np.divmod(ids.lengths, capacity)
            row_indices = np.repeat(np.arange(len(ids)), num_full_pieces + 1)
            piece_indices = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            lengths = np.where(piece_indices == 0, remainder[row_indices] + 1, capacity)
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_token_id).astype(
                "<u4"
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": remainder[row_indices]
                + 1
                + piece_indices * capacity
                - lengths,
                "length": lengths,
                "ids": Ragged.of_lengths(ids_with_eos, lengths).to_binary(),
            }

    return map_batches(
        select_texts(docs),
        split_into_pieces,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and ``length``. All rows, including duplicates, and all other columns
    are preserved; an existing ``sequence_id`` or ``offset`` is overwritten. Pieces of equal length are
    ordered by a hash of ``doc_id`` and ``piece``, so the result does not depend on partitioning.
    Raises ``ValueError`` if any length is null or not between 1 and ``capacity``.
    """
    hashed_pieces = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            "length", xxhash64("doc_id", "piece").alias("lot"), struct("*").alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(hashed_pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slots = create_literal_df(
        pieces.sparkSession,
        _generate_slots(plan_bins(length_counts, capacity)),
        "length: long, first: long, last: long, per_bin: long, first_bin: long, first_offset: long",
    )
    assigned_pieces = (
        _add_row_number_by_length(hashed_pieces)
        .join(broadcast(slots), "length")
        .filter("number between first and last")
    )
    return assigned_pieces.selectExpr(
        "row.*",
        "first_bin + (number - first) div per_bin as sequence_id",
        "first_offset + (number - first) % per_bin * length as offset",
    )


def build_manifest(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split and pack documents, replacing ``ids`` with ``ids_crc32`` to avoid shuffling token ids."""
    pieces = tokenize_and_split(docs, tokenizer_path, capacity, eos_token_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return at most ``4 * capacity`` packing patterns that cover all pieces in ``length_counts``.

    Greedily filling each bin can exhaust the pieces needed to complement long ones. Alternative plans
    therefore seed each bin with the longest remaining pieces before filling it (Fleszar and Hindi,
    Computers & Operations Research 29, 2002). The plan with the fewest bins is returned.
    """
    plans = (
        list(_generate_patterns(Counter(length_counts), capacity, num_seeds))
        for num_seeds in range(MAX_SEEDS + 1)
    )
    return min(plans, key=lambda plan: sum(pattern.bins for pattern in plan))


def find_best_fill(
    length_counts: Mapping[int, int], remaining_capacity: int
) -> Counter:
    """Return the piece counts with the largest total length that fits in ``remaining_capacity``.

    Short pieces are used last because they are the easiest to place.
    """
    reachable_sums = 1
    history = []
    capacity_mask = (1 << remaining_capacity + 1) - 1
    for length in sorted(
        (length for length in length_counts if length <= remaining_capacity),
        reverse=True,
    ):
        for _ in range(min(length_counts[length], remaining_capacity // length)):
            history.append((length, reachable_sums))
            reachable_sums |= reachable_sums << length & capacity_mask
        if reachable_sums >> remaining_capacity:
            break
    selected = Counter()
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _generate_patterns(
    length_counts: Counter, capacity: int, num_seeds: int
) -> Iterator[PackingPattern]:
    while length_counts:
        pieces, available, remaining_capacity = Counter(), dict(length_counts), capacity
        for _ in range(num_seeds):
            if longest := max(
                (
                    length
                    for length in available
                    if length <= remaining_capacity and available[length]
                ),
                default=0,
            ):
                pieces[longest] += 1
                available[longest] -= 1
                remaining_capacity -= longest
        pieces += find_best_fill(available, remaining_capacity)
        num_bins = min(
            length_counts[length] // count for length, count in pieces.items()
        )
        yield PackingPattern(pieces, num_bins)
        for length, count in pieces.items():
            length_counts[length] -= num_bins * count
            if not length_counts[length]:
                del length_counts[length]


def _generate_slots(plan: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the bin and offset assignment for each ``length`` and row number range ``first`` to ``last``."""
    assigned_counts, first_bin = Counter(), 0
    for pieces, num_bins in plan:
        offset = 0
        for length, per_bin in sorted(pieces.items(), reverse=True):
            row_range = {
                "first": assigned_counts[length],
                "last": assigned_counts[length] + per_bin * num_bins - 1,
            }
            yield {
                "length": length,
                **row_range,
                "per_bin": per_bin,
                "first_bin": first_bin,
                "first_offset": offset,
            }
            assigned_counts[length] += per_bin * num_bins
            offset += per_bin * length
        first_bin += num_bins


def _add_row_number_by_length(df: DataFrame) -> DataFrame:
    """Add a zero-based row ``number`` within each length, ordered by the ``lot`` hash.

    Rows are numbered within small hash ranges. Range offsets come from a two-level prefix sum, first
    within bands and then across them, so even for the most frequent length a task handles only about
    the square root of the number of range counts.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (RANGES_PER_PARTITION * num_partitions).bit_length()
    bucketed = df.withColumn("lots", shiftright("lot", 64 - range_bits))
    range_counts = (
        bucketed.groupBy("length", "lots")
        .count()
        .withColumn("band", shiftright("lots", range_bits // 2))
    )
    band_counts = range_counts.groupBy("length", "band").agg(
        F.sum("count").alias("count")
    )
    band_offsets = band_counts.select(
        "length", "band", _preceding_count("band", "length").alias("band_start")
    )
    range_offsets = range_counts.join(
        band_offsets.hint("merge"), ["length", "band"]
    ).select(
        "length",
        "lots",
        (col("band_start") + _preceding_count("lots", "length", "band")).alias(
            "earlier"
        ),
    )
    local_row_number = row_number().over(
        Window.partitionBy("length", "lots").orderBy("lot")
    )
    return bucketed.join(range_offsets.hint("merge"), ["length", "lots"]).withColumn(
        "number", col("earlier") + local_row_number - 1
    )


def _preceding_count(order_col: str, *partition_cols: str) -> Column:
    """Return the sum of ``count`` over the preceding rows of the window partition."""
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("count")
