"""Test SimHash fingerprints against a reference implementation and clusters against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, bool_and, col, size, xxhash64

from civicroles.llm import queries, simhash
from tests.llm.support import DOCUMENTS_SCHEMA, find_connected_components, prose
from tests.support import create_df, index_by_key, read_parquet_rows, to_tuple_set


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def cluster_brute_force(fingerprints, max_distance: int) -> list[int]:
    fingerprints = np.array(fingerprints, np.uint64)
    return find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "two\x0bWORDS",
        "a b c d",
        "É\xa0é\x1cx y z z z z",
        prose(0, 500),
    ],
)
def test_fingerprint_matches_reference(text, monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    assert simhash.fingerprint(text.encode()) % 2**64 == compute_reference_simhash(text)


def test_fingerprints_at_hamming_distance_two_share_a_golay_key(spark):
    flip_masks = np.array(
        [1 << a | 1 << b for a, b in combinations(range(64), 2)], np.uint64
    ).view(np.int64)
    pairs_df = create_df(spark, "flip long", zip(flip_masks.tolist())).selectExpr(
        "flip", "explode(sequence(1, 20)) as n"
    )
    fingerprint = xxhash64("flip", "n")
    keys_df = pairs_df.select(
        fingerprint.alias("a"), fingerprint.bitwiseXOR(col("flip")).alias("b")
    ).select(
        simhash.golay_keys(col("a")).alias("a"), simhash.golay_keys(col("b")).alias("b")
    )
    assert to_tuple_set(
        keys_df.agg(bool_and(arrays_overlap("a", "b")), F.max(size("a")))
    ) == {(True, 18)}


@pytest.mark.parametrize(
    "max_distance, crowded_bucket",
    [(0, 64), (1, 2), (2, 10**6), (2, 4), (3, 4), (4, 10**6)],
)
def test_clusters_match_brute_force_for_normal_and_oversized_buckets(
    spark, max_distance, crowded_bucket
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(8)] + [0, 2**64 - 1]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    df = create_df(
        spark,
        "doc_id long, fingerprint long",
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    components = index_by_key(
        simhash.group_fingerprints(df, max_distance, crowded_bucket),
        "doc_id",
        "component_id",
    )
    assert components == dict(
        enumerate(cluster_brute_force(fingerprints, max_distance))
    )


def test_query_matches_reference_on_full_tables(spark, data_dir):
    doc_ids, fingerprints = zip(
        *sorted(
            (row["doc_id"], compute_reference_simhash(row["text"]))
            for row in read_parquet_rows(data_dir, "documents")
        )
    )
    assert to_tuple_set(queries.simhash_duplicates(spark, data_dir)) == {
        (doc_id, f"{fingerprint:016x}", doc_ids[component])
        for doc_id, fingerprint, component in zip(
            doc_ids, fingerprints, cluster_brute_force(fingerprints, 2)
        )
    }


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c, text_d = map(prose, range(4))
    rows = [
        (5, text_a),
        (2, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (None, text_d),
        (8, None),
        (9, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_df(spark, DOCUMENTS_SCHEMA, rows)
    )
    assert to_tuple_set(deduplicated_df) == {
        (2, text_a.upper()),
        (7, text_b),
        (None, text_c),
        (None, text_d),
        (8, None),
    }
