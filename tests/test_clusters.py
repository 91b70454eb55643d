"""Test connected components and near-duplicate detection against brute-force results."""

import random
import re
from collections import defaultdict

from civicroles.operators import clusters, components, similarity
from civicroles.queries import reports, reports_sql
from civicroles.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    job,
    index_by_key,
    records,
    run_sql,
    read_parquet_rows,
)


def test_connected_components_handles_long_chain_and_hub_across_tasks(spark):
    chain = [f"chain {i}" for i in random.Random(5).sample(range(1500), 1500)]
    spokes = [f"spoke {i}" for i in range(1000)]
    pairs = [(f"left {i}", f"right {i}") for i in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in spokes),
        *pairs,
        *pairs,
        ("loop", "loop"),
    ]
    components_df = components.connected_components(
        create_df(spark, "node string, other string", edges), edges_per_task=400
    )
    nodes_by_component = defaultdict(set)
    for node, component in index_by_key(components_df, "node", "component").items():
        nodes_by_component[component].add(node)
    expected = [chain, [*spokes, "hub"], ["loop"], *pairs]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_clusters_are_independent_of_task_size(spark, small_dir):
    clusters_df = clusters.cluster_openings(
        Warehouse(spark, small_dir).read("jobs"), edges_per_task=150
    )
    assert_same_rows(
        records(clusters_df),
        run_sql(small_dir, reports_sql.OPENING_CLUSTERS).to_pylist(),
    )


def test_clustering_ignores_blank_values_and_inactive_rows(spark):
    jobs_df = create_df(
        spark,
        "jobs",
        [
            job("a", application_url="u"),
            job("b", application_url="u", fingerprint="f"),
            job("c", fingerprint="f", title="Aide"),
            job("d", title="AIDE!", fingerprint="g"),
            job("e", fingerprint="g", application_url="v", is_active=False),
            job("f", application_url="v", title=" *", fingerprint=""),
            job("g", application_url="f", title=" *", fingerprint=""),
        ],
    )
    assert index_by_key(
        clusters.cluster_openings(jobs_df), column="cluster_id"
    ) == dict(zip("abcdfg", "aaaafg"))


def assert_near_duplicates(matches: dict, jobs: list[dict]):
    shingles_by_id = {}
    for row in sorted(jobs, key=lambda row: row["id"]):
        words = re.findall("[a-z0-9]+", (row["description"] or "").lower())
        if row["is_active"] and len(words) >= 3:
            shingles_by_id[row["id"]] = frozenset(
                map(" ".join, zip(words, words[1:], words[2:]))
            )

    def jaccard(left, right):
        intersection_size = len(left & right)
        return intersection_size / (len(left) + len(right) - intersection_size)

    for job_id, match in matches.items():
        assert match["match_id"] < job_id
        assert (
            match["similarity"]
            == jaccard(shingles_by_id[job_id], shingles_by_id[match["match_id"]])
            >= 0.8
        )
    seen_shingle_sets, false_negatives = set(), 0
    for job_id, shingles in shingles_by_id.items():
        if job_id not in matches:
            assert shingles not in seen_shingle_sets
            false_negatives += any(
                jaccard(shingles, other) >= 0.8 for other in seen_shingle_sets
            )
        seen_shingle_sets.add(shingles)
    assert false_negatives <= 0.01 * len(matches)


def test_near_duplicates_on_sample_dataset(spark, small_dir):
    assert_near_duplicates(
        index_by_key(reports.near_duplicate_postings(spark, small_dir)),
        read_parquet_rows(small_dir, "jobs"),
    )


def test_finds_near_duplicates_despite_shared_boilerplate(spark):
    rng = random.Random(11)
    boilerplate = " ".join(f"common{i}" for i in range(40))
    suffixes = (
        " ".join(rng.choices(["red", "green", "blue"], k=16)) for _ in range(1500)
    )
    jobs = [
        job(f"{n:04d}", description=f"{boilerplate} own{n} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    matches = index_by_key(
        similarity.find_near_duplicates(create_df(spark, "jobs", jobs))
    )
    assert len(matches) > 1000
    assert_near_duplicates(matches, jobs)


def test_near_duplicates_at_threshold_and_in_short_texts(spark):
    descriptions = {
        "a": "a b c d e f",
        "b": "A, b; c D e f g",
        "c": "x y",
        "d": "x y",
        "e": None,
        "f": "x y z",
        "g": "X-Y-Z!",
    }
    jobs = [job(job_id, description=text) for job_id, text in descriptions.items()]
    matches_df = similarity.find_near_duplicates(create_df(spark, "jobs", jobs))
    assert sorted(tuple(row.values()) for row in records(matches_df)) == [
        ("b", "a", 0.8),
        ("g", "f", 1.0),
    ]
    assert similarity.find_near_duplicates(create_df(spark, "jobs", [])).isEmpty()
