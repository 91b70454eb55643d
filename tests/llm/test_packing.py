"""Sequence packing preserves all tokens, leaves no gaps, and uses no more sequences than best-fit decreasing."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
import tokenizers

from civicroles.llm import packing, queries
from civicroles.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import create_documents_df
from tests.support import create_df, records, read_parquet_rows, to_tuple_set

TOKENIZER = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_best_fit_decreasing_bins(lengths, capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def count_gapless_sequences(pieces: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(20))
def test_best_fill_matches_brute_force_subset_sum(seed):
    lengths = random.Random(seed).choices(range(8, 45), k=8)
    best_fill = packing.find_best_fill(Counter(lengths), 60)
    sums = (sum(subset) for size in range(9) for subset in combinations(lengths, size))
    assert best_fill <= Counter(lengths) and sum(best_fill.elements()) == max(
        total for total in sums if total <= 60
    )


def test_bin_plan_beats_best_fit_and_stays_compact_at_scale():
    assert count_best_fit_decreasing_bins([4, 4, 3, 3, 3, 3], 10) == 3
    assert sum(pattern.bins for pattern in packing.plan_bins({4: 2, 3: 4}, 10)) == 2
    length_counts = {length: 10**12 // length for length in range(1, 257)}
    packed_counts = Counter()
    for pieces, bins in (plan := packing.plan_bins(length_counts, 256)):
        packed_counts.update({length: count * bins for length, count in pieces.items()})
    assert packed_counts == length_counts and len(plan) <= 4 * 256


def test_splits_only_oversized_documents_and_assembles_token_ids(spark):
    pieces_df = packing.tokenize_and_split(
        create_documents_df(spark, [None, " a" * 3, " a" * 4, " a" * 7]),
        TOKENIZER,
        capacity=4,
    )
    assert to_tuple_set(pieces_df.drop("ids")) == {
        (0, 0, 0, 1),
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    }
    sequences = [
        np.frombuffer(row["ids"], "<u4").tolist()
        for row in records(
            packing.assemble_sequences(packing.pack_pieces(pieces_df, 4))
        )
    ]
    assert sorted(map(sorted, sequences)) == [
        [2, 257],
        *[[2, 257, 257, 257]] * 3,
        [257] * 4,
    ]


def test_packing_is_independent_of_partitioning_and_handles_duplicates(spark):
    rows = [
        (i // 2, 0, length)
        for i, length in enumerate(
            random.Random(0).choices([1, 2, 3, 3, 3, 7, 10], k=2000)
        )
    ]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    baseline, repartitioned = (
        records(packing.pack_pieces(create_df(*args), 10))
        for args in [
            (spark, PIECES_SCHEMA, rows),
            (other_session, PIECES_SCHEMA, rows[::-1]),
        ]
    )
    assert sorted(tuple(row.values()) for row in baseline) == sorted(
        tuple(row.values()) for row in repartitioned
    )
    assert len(baseline) == len(rows)
    assert count_gapless_sequences(baseline, 10) <= count_best_fit_decreasing_bins(
        [length for *_, length in rows], 10
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)


def test_query_matches_reference_on_full_tables(spark, data_dir):
    tokenizer = tokenizers.Tokenizer.from_file(TOKENIZER)
    expected = set()
    for row in read_parquet_rows(data_dir, "documents"):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            chunk = ids[(start := max(end - 1024, 0)) : end]
            expected.add(
                (
                    row["doc_id"],
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed_df = queries.packed_pieces(spark, data_dir)
    assert to_tuple_set(packed_df.drop("sequence_id", "offset")) == expected
    assert count_gapless_sequences(
        records(packed_df), 1024
    ) <= count_best_fit_decreasing_bins([piece[3] for piece in expected], 1024)
