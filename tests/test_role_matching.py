"""Check learned matches against brute-force scoring and held-out actions. Vectors and preferences are synthetic."""

import random

import numpy as np
import pytest

from civicroles.operators import role_matching
from civicroles.queries import engagement as queries
from tests.support import (
    NOW,
    offset_from_now,
    create_df,
    job,
    index_by_key,
    make_warehouse,
    records,
    to_tuple_set,
)


@pytest.mark.parametrize("postings, most_scored", [(300, 0.5), (7, 1)])
def test_top_k_matches_brute_force(spark, monkeypatch, postings, most_scored):
    monkeypatch.setattr(role_matching, "LOT_SUBSCRIBERS", 16)
    rng = np.random.default_rng(0)
    # Small integers keep the floating-point scores exact and produce many ties.
    subscriber_vectors = rng.integers(-1, 3, (60, 4))
    job_vectors = rng.integers(-1, 3, (postings, 4)) * rng.choice(
        [1, 1, 1, 1, 30], (postings, 1)
    )
    interactions = {(0, f"{n:03}") for n in range(postings - 3)}
    interactions |= {
        (int(subscriber_id), f"{n:03}")
        for subscriber_id, n in rng.integers(0, (60, postings), (400, 2))
    }
    expected = set()
    for subscriber_id, scores in enumerate(
        (subscriber_vectors @ job_vectors.T).tolist()
    ):
        ranked = sorted(
            (-score, f"{n:03}")
            for n, score in enumerate(scores)
            if (subscriber_id, f"{n:03}") not in interactions
        )
        expected |= {
            (subscriber_id, pos, job_id, -neg_score)
            for pos, (neg_score, job_id) in enumerate(ranked[:10], 1)
        }

    matches = role_matching.top_k_by_inner_product(
        create_df(
            spark,
            "subscriber_id long, vector array<float>",
            enumerate(subscriber_vectors.tolist()),
        ),
        create_df(
            spark,
            "job_id string, vector array<float>",
            ((f"{n:03}", v) for n, v in enumerate(job_vectors.tolist())),
        ),
        create_df(spark, "subscriber_id long, job_id string", interactions),
        block=24,
    )
    assert to_tuple_set(matches.lists) == expected
    assert matches.scored_share <= most_scored


def test_matches_reflect_similar_subscribers_and_exclude_closed_or_saved_jobs(
    spark, tmp_path
):
    rng, states = random.Random(0), ["IL", "TX"]
    jobs = [
        job(
            f"{state}{n}",
            location_state=state,
            closing_date=offset_from_now(days=n - 1),
        )
        for state in states
        for n in range(30)
    ]
    subscribers = [
        {"subscriber_id": n, "is_active": n != 1, "gov_levels": [states[n % 2], None]}
        for n in range(202)
    ]
    interactions = {
        (n, f"{states[n % 2]}{rng.randrange(30)}")
        for n in range(200)
        for _ in range(10)
    }
    actions = [
        {"subscriber_id": n, "job_id": job_id, "action": "saved", "acted_at": NOW}
        for n, job_id in interactions
    ]
    warehouse = make_warehouse(
        spark, tmp_path, jobs=jobs, subscribers=subscribers, job_actions=actions * 2
    )
    matches = records(queries.learned_matches(spark, warehouse))
    assert {row["subscriber_id"] for row in matches} == set(range(202)) - {1}
    assert not any(
        (row["subscriber_id"], row["job_id"]) in interactions
        or int(row["job_id"][2:]) < 2
        for row in matches
    )
    is_relevant = [
        row["job_id"][:2] == states[row["subscriber_id"] % 2]
        for row in matches
        if row["pos"] <= 5
    ]
    assert sum(is_relevant) >= 0.95 * len(is_relevant)


def test_no_matches_without_actions(spark, tmp_path):
    assert queries.learned_matches(
        spark, make_warehouse(spark, tmp_path, jobs=[job("a")])
    ).isEmpty()


def test_learned_matches_have_higher_holdout_recall_than_baselines(spark, data_root):
    recall = index_by_key(
        queries.match_recall(spark, str(data_root / "sf0.1")), "method", "recall"
    )
    assert (
        recall["learned_matches"]
        > recall["suggested_postings"]
        > recall["job_fit_score"]
        > 0
    )


def test_top_k_over_many_blocks_takes_two_passes_and_breaks_ties_by_id(
    spark, monkeypatch
):
    job_vectors = np.random.default_rng(1).integers(-3, 4, (600, 3))
    subscribers_df = create_df(
        spark,
        "subscriber_id long, vector array<float>",
        [(0, [0, 0, 0]), (1, [1, -1, 2])],
    )
    job_rows = ((f"{n:03}", vector) for n, vector in enumerate(job_vectors.tolist()))
    jobs_df = create_df(spark, "job_id string, vector array<float>", job_rows)
    calls = []

    def top_per_group_spy(*args, original=role_matching.top_per_group):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(role_matching, "top_per_group", top_per_group_spy)
    matches = role_matching.top_k_by_inner_product(
        subscribers_df,
        jobs_df,
        create_df(spark, "subscriber_id long, job_id string", []),
        block=1,
    )
    assert len(calls) == 2
    assert to_tuple_set(matches.lists) == {
        (subscriber_id, pos, f"{n:03}", scores[n])
        for subscriber_id, scores in enumerate(
            [np.zeros(600), job_vectors @ [1, -1, 2]]
        )
        for pos, n in enumerate(np.argsort(-scores, kind="stable")[:10], 1)
    }
