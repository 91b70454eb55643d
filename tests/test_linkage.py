"""Test record linkage against brute-force pairwise comparison, and openings against handwritten cases. Postings are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, lower, upper

from civicroles.operators import openings
from civicroles.operators.linkage import RecordLinker, AgreementPattern
from civicroles.plans import maintenance
from civicroles.sources.warehouse import Warehouse
from tests.support import (
    offset_from_now,
    create_df,
    job,
    index_by_key,
    make_warehouse,
    read_parquet_rows,
)

LINKER = RecordLinker(("x", "y", "z"), ("minor", "major"))
RECORDS_SCHEMA = "id int, x int, y int, z int, minor int, major int"


def generate_noisy_duplicates(num_entities: int, num_blocks: int) -> list[tuple]:
    """Generate three records per entity. Each comparison field is correct with probability 0.9; any field but the ID may be null."""
    rng, rows = random.Random(0), []
    for _ in range(num_entities):
        comparison_values, blocking_values = [rng.randrange(20) for _ in range(3)], [
            rng.randrange(num_blocks) for _ in range(2)
        ]
        for _ in range(3):
            values = [
                value if rng.random() < 0.9 else rng.randrange(100, 10**6)
                for value in comparison_values
            ] + blocking_values
            rows.append(
                (
                    len(rows),
                    *(value if rng.random() < 0.93 else None for value in values),
                )
            )
    return rows


def get_candidate_pairs(rows):
    """Yield each pair that agrees on at least one blocking key and conflicts on none, with its agreement pattern."""
    for left, right in combinations(rows, 2):
        non_null_mask = sum(
            1 << bit for bit in range(5) if None not in (left[bit + 1], right[bit + 1])
        )
        agreement_mask = (
            sum(1 << bit for bit in range(5) if left[bit + 1] == right[bit + 1])
            & non_null_mask
        )
        if non_null_mask >> 3 == agreement_mask >> 3 != 0:
            yield left, right, AgreementPattern(non_null_mask, agreement_mask)


def group_by_label(labels: dict) -> set[frozenset]:
    ids_by_label = defaultdict(set)
    for record_id, label in labels.items():
        ids_by_label[label].add(record_id)
    return set(map(frozenset, ids_by_label.values()))


def test_pattern_counts_match_brute_force(spark):
    rows = generate_noisy_duplicates(60, 3)
    expected = Counter()
    for left, _, pattern in get_candidate_pairs(rows):
        blocking_indices = [
            index for index in (4, 5) if pattern.shared >> index - 1 & 1
        ]
        expected[pattern] += 1 / (
            sum(
                all(row[index] == left[index] for index in blocking_indices)
                for row in rows
            )
            - 1
        )
    assert LINKER.count_patterns(
        create_df(spark, RECORDS_SCHEMA, rows)
    ) == pytest.approx(expected)


def test_unsupervised_fit_recovers_known_agreement_probabilities(spark):
    weights = LINKER.fit(
        LINKER.count_patterns(
            create_df(spark, RECORDS_SCHEMA, generate_noisy_duplicates(3000, 25))
        )
    )[0b11000]
    assert weights.matches_agree == pytest.approx([0.9**2] * 3, abs=0.03)
    assert weights.others_agree == pytest.approx([0.9**2 / 20] * 3, abs=0.015)


def test_groups_match_brute_force_and_have_no_conflicting_blocking_keys(spark):
    rows = generate_noisy_duplicates(120, 3)
    df = create_df(spark, RECORDS_SCHEMA, rows)
    weights = LINKER.fit(LINKER.count_patterns(df))
    match_patterns = {
        pattern: log_odds
        for pattern, log_odds in LINKER.log_odds(weights).items()
        if log_odds > -1
    }
    actual_labels = index_by_key(LINKER.group(df, match_patterns), column="group")
    expected_labels, candidates = {row[0]: row[0] for row in rows}, defaultdict(set)
    for left, right, pattern in get_candidate_pairs(rows):
        if pattern in match_patterns and pattern.shared >> 3 == 3:
            old_label, new_label = expected_labels[left[0]], expected_labels[right[0]]
            expected_labels = {
                record_id: new_label if label == old_label else label
                for record_id, label in expected_labels.items()
            }
        elif pattern in match_patterns:
            candidates[left[0]].add(right[0])
            candidates[right[0]].add(left[0])
    complete_key_ids = [row[0] for row in rows if None not in row[4:]]
    assert group_by_label(
        {record_id: actual_labels[record_id] for record_id in complete_key_ids}
    ) == group_by_label(
        {record_id: expected_labels[record_id] for record_id in complete_key_ids}
    )
    for group in group_by_label(actual_labels):
        assert all(
            len({rows[record_id][index] for record_id in group} - {None}) <= 1
            for index in (4, 5)
        )
        for record_id in group.difference(complete_key_ids):
            assert (
                group & candidates[record_id]
                if candidates[record_id]
                else group == {record_id}
            )


def test_skewed_block_produces_linear_number_of_links(spark):
    blocking_key_expr = "if(id % 3 = 0, -1, id)"
    df = spark.range(60_000).selectExpr(
        "id",
        "0 as x",
        "id % 2 as y",
        "id as z",
        "0 as minor",
        f"{blocking_key_expr} as major",
    )
    match_patterns = {
        AgreementPattern(0b11111, 0b11011): 1.0,
        AgreementPattern(0b11111, 0b11111): 2.0,
    }
    assert sum(LINKER.count_patterns(df).values()) == pytest.approx(20_000 / 2)
    assert LINKER._links(df, match_patterns).count() == 20_000 - 2


def test_links_spelling_variants_but_not_different_employers_roles_or_locations(
    spark, tmp_path
):
    def make_posting(
        job_id,
        title="Senior Budget Analyst",
        employer="Department of Parks",
        city="Alton",
        **overrides,
    ):
        return job(
            job_id,
            **{"title": title, "organization": employer, "location_city": city}
            | overrides,
        )

    description = "You will prepare the yearly budget of all parks and pools."
    jobs = [
        make_posting(
            "a1",
            description=description,
            location_state="IL",
            created_at=offset_from_now(days=-9),
        ),
        make_posting(
            "a2",
            "SR. BUDGET ANALYST #40213",
            "The Dept. of Parks",
            " ALTON",
            source="usajobs",
        ),
        make_posting(
            "a3",
            employer="Department of Parks - Hiring Office",
            description=f"<p>{description}</p>",
        ),
        make_posting("a4", city=None, description=description),
        make_posting("a5", employer="", description=description),
        make_posting("other employer", employer="Department of Roads"),
        make_posting(
            "same text", employer="Quillon Bank", description="You will lend money."
        ),
        make_posting("other role", "Senior Budget Director"),
        make_posting("other city", city="Benton", description="Somewhere else."),
        make_posting("b1", "Clerk", "City of Alton", location_state="IL"),
        make_posting("b2", "Clerk", "City of Alton", location_state="Illinois"),
        make_posting("c1", "行政助理", "Große Stadt"),
        make_posting("c2", "行政助理", "GROSSE STADT"),
        make_posting("nothing 1", None, None),
        make_posting("nothing 2", None, None),
        make_posting("inactive", is_active=False),
    ]
    result = maintenance.link_openings(make_warehouse(spark, tmp_path, jobs=jobs))
    linked_postings = index_by_key(result.reports["openings"])
    assert linked_postings.keys() == {row["id"] for row in jobs[:-1]}
    assert {
        job_id: tuple(row.values())[-3:]
        for job_id, row in linked_postings.items()
        if row["opening_size"] > 1
    } == {
        **dict.fromkeys(["a1", "a2", "a3", "a4", "a5"], ("a1", 5, "a2")),
        **dict.fromkeys(["b1", "b2"], ("b1", 2, "b1")),
        **dict.fromkeys(["c1", "c2"], ("c1", 2, "c1")),
    }
    assert sorted(index_by_key(result.rows.filter("not is_active"))) == [
        "a1",
        "a3",
        "a4",
        "a5",
        "b2",
        "c2",
        "inactive",
    ]
    assert result.metrics["deactivated"] == 6


def test_empty_table_has_no_openings(spark, tmp_path):
    result = maintenance.link_openings(make_warehouse(spark, tmp_path))
    assert (
        result.reports["openings"].isEmpty()
        and result.reports["link_quality"].first().link_pairs == 0
    )


def test_linkage_quality_counts_shared_url_pairs_and_mixed_groups(spark):
    titles_by_group = {
        "a": ["x y", "y z", "z x"],
        "b": ["x y", "y z", "z w"],
        "c": ["x", "***", None],
        "d": ["x"],
    }
    rows = [
        (f"{key}{n}", f"{key}0", len(titles), title)
        for key, titles in titles_by_group.items()
        for n, title in enumerate(titles)
    ]
    jobs_df = create_df(
        spark,
        "jobs",
        [
            job(row[0], title=row[3], application_url="u" * (row[0] < "b1"))
            for row in rows
        ],
    )
    postings_df = create_df(
        spark, "id string, opening_id string, opening_size long", rows
    )
    assert tuple(openings.measure_linkage_quality(jobs_df, postings_df).first()) == (
        6,
        3,
        3,
        1,
        0.5,
        1 / 3,
    )


def test_postings_with_same_url_are_linked_without_comparing_urls(spark, data_dir):
    warehouse = Warehouse(spark, data_dir)
    jobs = {
        row["id"]: row
        for row in read_parquet_rows(data_dir, "jobs")
        if row["is_active"]
    }
    perturbed_df = (
        warehouse.read("jobs")
        .repartition(3)
        .withColumns(
            {
                "title": upper("title"),
                "organization": lower("organization"),
                "application_url": lit(""),
            }
        )
    )
    result = maintenance.link_openings(warehouse)
    opening_ids = index_by_key(result.reports["openings"], column="opening_id")
    assert opening_ids.keys() == jobs.keys()
    assert opening_ids == index_by_key(
        openings.link_openings(perturbed_df, warehouse.states).postings,
        column="opening_id",
    )

    def has_disjoint_tokens(group, column: str) -> bool:
        token_sets = filter(
            None,
            (
                set(re.findall("[a-z0-9]+", (jobs[job_id][column] or "").lower()))
                for job_id in group
            ),
        )
        return any(not left & right for left, right in combinations(token_sets, 2))

    url_groups = group_by_label(
        {
            job_id: row["application_url"]
            for job_id, row in jobs.items()
            if row["application_url"]
        }
    )
    pair_is_linked = [
        opening_ids[left] == opening_ids[right]
        for group in url_groups
        for left, right in combinations(group, 2)
    ]
    groups = [group for group in group_by_label(opening_ids) if len(group) > 1]
    mixed_group_count = sum(
        has_disjoint_tokens(group, "title")
        or has_disjoint_tokens(group, "organization")
        for group in groups
    )
    assert sum(pair_is_linked) >= 0.9 * len(
        pair_is_linked
    ) and mixed_group_count <= 0.01 * len(groups)
    assert result.reports["link_quality"].first()[:4] == (
        len(pair_is_linked),
        sum(pair_is_linked),
        len(groups),
        mixed_group_count,
    )
    for group in groups:
        assert (
            len(
                {
                    (jobs[job_id]["location_city"] or "").strip().lower()
                    for job_id in group
                }
                - {""}
            )
            <= 1
        )
