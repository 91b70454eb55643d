"""Test embedding near-duplicate detection against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from civicroles.llm import binary_codes, embedding_dedup, queries
from civicroles.llm.binary_codes import BinaryCoder, l2_normalize
from tests.llm.support import find_connected_components
from tests.support import (
    create_df,
    index_by_key,
    records,
    read_parquet_rows,
    to_tuple_set,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_link_counts_and_components(
    spark, vectors: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    rows = index_by_key(
        embedding_dedup.find_near_duplicates(
            create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), **options
        ),
        "vec_id",
    )
    return np.array(
        [
            (rows[vec_id]["n_links"], rows[vec_id]["component_id"])
            for vec_id in range(len(vectors))
        ]
    ).T


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    sample = l2_normalize(
        rng.standard_normal((2000, 32)) * np.linspace(3, 0.2, 32) + 0.5
    )
    centred = sample - sample.mean(axis=0)
    initial_rotation, learned_rotation = (
        binary_codes.learn_rotation(centred, np.random.default_rng(1), steps)
        for steps in (0, 25)
    )
    assert (
        np.abs(centred @ learned_rotation).sum()
        > np.abs(centred @ initial_rotation).sum()
    )
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(32), abs=1e-9)
    assert (centred @ learned_rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.06)
    assert (
        BinaryCoder.fit(sample, key_bits=16, threshold=0.9, recall=0.99).recall >= 0.99
    )


@pytest.mark.parametrize("common_direction", [0, 1])
def test_high_recall_just_above_threshold_and_no_links_just_below(
    spark, common_direction
):
    rng = np.random.default_rng(0)
    bases = l2_normalize(rng.standard_normal((1000, 64)) + common_direction)
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(bases[:500], 0.900001, rng),
            make_vectors_at_cosine(bases[500:], 0.899999, rng),
        ]
    )
    true_link_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    link_counts, _ = get_link_counts_and_components(
        spark, vectors * rng.uniform(0.1, 9, (2000, 1))
    )
    assert (link_counts <= true_link_counts).all()
    assert link_counts.sum() / true_link_counts.sum() >= 0.95


def test_links_and_components_are_exact_for_duplicates_clusters_and_chains(spark):
    rng = np.random.default_rng(1)
    bases = l2_normalize(rng.standard_normal((100, 16)))
    chain = [bases[3:4]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    clusters = [
        make_vectors_at_cosine(bases[[base] * size], cosine, rng)
        for base, size, cosine in [(0, 200, 0.995), (0, 40, 0.93), (1, 90, 0.95)]
    ]
    vectors = rng.permutation(
        np.vstack([bases, *clusters, bases[[0] * 50 + [2] * 20], *chain])
    )
    adjacency = vectors @ vectors.T >= 0.9
    link_counts, components = get_link_counts_and_components(
        spark, vectors, recall=1 - 1e-7, block_rows=60
    )
    assert link_counts.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert components.tolist() == find_connected_components(adjacency)


def test_fetches_only_vectors_with_similar_binary_codes(spark, monkeypatch):
    rng = np.random.default_rng(2)
    bases = l2_normalize(rng.standard_normal((3000, 64)))
    fetched_ids = []

    def checkpoint_spy(df, checkpoint=embedding_dedup.checkpoint):
        assert "embedding" not in df.columns
        df = checkpoint(df)
        fetched_ids.extend(
            row["node"]
            for row in (records(df.select("node")) if "pack" in df.columns else [])
        )
        return df

    monkeypatch.setattr(embedding_dedup, "checkpoint", checkpoint_spy)
    link_counts, _ = get_link_counts_and_components(
        spark, np.vstack([bases, make_vectors_at_cosine(bases[:50], 0.98, rng)])
    )
    assert (
        sorted(fetched_ids)
        == np.flatnonzero(link_counts).tolist()
        == [*range(50), *range(3000, 3050)]
    )


def test_longer_keys_need_more_hash_tables_but_few_extra_routes():
    sample = l2_normalize(np.random.default_rng(0).standard_normal((500, 64)))
    short_key_coder, long_key_coder = (
        BinaryCoder.fit(sample, key_bits, 0.9, 0.99, route_bits=4)
        for key_bits in (8, 20)
    )
    assert (
        long_key_coder.tables.shape[1] > 5 * short_key_coder.tables.shape[1]
        and len(long_key_coder.routes) <= len(short_key_coder.routes) + 2
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200, 0.0]),
        *[(22, [1.0])] * 2,
        (None, [1.0]),
    ]
    vectors = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 as node", "null as copies", "'x' as keys"
    )
    assert to_tuple_set(embedding_dedup.find_near_duplicates(vectors)) == {
        *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)),
        (20, 1, 20, True),
        (21, 1, 20, False),
    }
    assert embedding_dedup.find_near_duplicates(vectors.limit(0)).isEmpty()


def test_query_matches_brute_force_on_full_tables(spark, data_dir):
    rows = read_parquet_rows(data_dir, "embeddings")
    valid_vectors = {
        row["vec_id"]: row["embedding"]
        for row in rows
        if row["embedding"] and None not in row["embedding"]
    }
    unit_vectors = l2_normalize(np.array(list(valid_vectors.values())))
    link_counts = dict(
        zip(valid_vectors, (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1)
    )
    expected = {row["vec_id"]: link_counts.get(row["vec_id"], 0) for row in rows}
    assert (
        index_by_key(queries.embedding_duplicates(spark, data_dir), "vec_id", "n_links")
        == expected
    )


def test_links_are_counted_once_regardless_of_route_batch_size(spark, monkeypatch):
    rng = np.random.default_rng(7)
    vectors = np.repeat(
        rng.standard_normal((40, 32)), 3, axis=0
    ) + 0.3 * rng.standard_normal((120, 32))
    embeddings = create_df(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )
    results, original_conf = [], spark.conf.getAll
    for route_batch_size in (2, 1000):
        monkeypatch.setattr(embedding_dedup, "ROUTES_AT_ONCE", route_batch_size)
        results.append(
            index_by_key(embedding_dedup.find_near_duplicates(embeddings), "vec_id")
        )
    assert results[0] == results[1] and {
        row["n_links"] for row in results[0].values()
    } == {0, 1, 2}
    assert spark.conf.getAll == original_conf
