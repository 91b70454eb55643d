"""Test suggestions against reference results and check their hit rate on held-out actions."""

import random
from collections import Counter

from civicroles.operators import engagement
from civicroles.queries import engagement as queries
from civicroles.sources.warehouse import Warehouse
from tests.support import NOW, STATES, job, make_warehouse, records, to_tuple_set


def test_suggestions_are_open_unseen_and_ranked_by_affinity_and_popularity(
    spark, tmp_path
):
    def make_posting(job_id, sector="legal", state="IL", **columns):
        return job(job_id, sector=sector, location_state=state, **columns)

    jobs = [
        make_posting("saved"),
        make_posting("closed", closing_date=NOW),
        make_posting("also saved", "finance", "Illinois"),
        make_posting("same"),
        make_posting("popular"),
        make_posting("second choice", "finance"),
        make_posting("elsewhere", state="TX"),
        make_posting("inactive", is_active=False),
    ]
    saved_pairs = [
        (1, "saved"),
        (1, "saved"),
        (1, "closed"),
        (1, "also saved"),
        (2, "popular"),
        (3, "same"),
    ]
    actions = [
        {
            "subscriber_id": subscriber_id,
            "job_id": job_id,
            "action": "saved",
            "acted_at": NOW,
        }
        for subscriber_id, job_id in saved_pairs
    ]
    subscribers = [
        {"subscriber_id": subscriber_id, "is_active": subscriber_id != 3}
        for subscriber_id in (1, 2, 3, 4)
    ]
    warehouse = make_warehouse(
        spark, tmp_path, jobs=jobs, job_actions=actions, subscribers=subscribers
    )
    assert to_tuple_set(
        queries.suggested_postings(spark, warehouse).select(
            "subscriber_id", "pos", "job_id", "score"
        )
    ) == {
        (1, 1, "popular", 12),
        (1, 2, "same", 6),
        (1, 3, "second choice", 3),
        (2, 1, "saved", 2),
        (2, 2, "same", 1),
    }


def test_suggestions_match_brute_force_scoring(spark, tmp_path):
    rng = random.Random(0)
    sectors = ["finance", "legal", "policy", "technology", None]
    states = [*STATES, None]
    hot_key_jobs = {f"a{n:02}": ("legal", "IL") for n in range(50)}
    job_features = hot_key_jobs | {
        f"b{n:03}": (rng.choice(sectors), rng.choice(states)) for n in range(200)
    }
    closed_ids = set(list(job_features)[::9])
    saved_by_subscriber = {
        subscriber_id: rng.sample(list(job_features), subscriber_id)
        for subscriber_id in range(1, 25)
    }
    saved_by_subscriber |= {
        25: list(hot_key_jobs)[:36],
        26: list(job_features)[:-5],
        27: list(job_features),
    }
    popularity = Counter(
        job_id for saved_ids in saved_by_subscriber.values() for job_id in saved_ids
    )
    expected = set()
    for subscriber_id, saved_ids in saved_by_subscriber.items():
        sector_counts, state_counts = (
            Counter(filter(None, values))
            for values in zip(*map(job_features.get, saved_ids))
        )
        ranked = sorted(
            (
                -sector_counts[sector] * state_counts[state] * (popularity[job_id] + 1),
                job_id,
            )
            for job_id, (sector, state) in job_features.items()
            if job_id not in closed_ids and job_id not in saved_ids
        )
        expected |= {
            (subscriber_id, pos, job_id, -neg_score)
            for pos, (neg_score, job_id) in enumerate(ranked[:10], 1)
            if neg_score
        }

    jobs = [
        job(
            job_id,
            sector=sector,
            location_state=state,
            is_active=job_id not in closed_ids,
        )
        for job_id, (sector, state) in job_features.items()
    ]
    actions = [
        {
            "subscriber_id": subscriber_id,
            "job_id": job_id,
            "action": "saved",
            "acted_at": NOW,
        }
        for subscriber_id, saved_ids in saved_by_subscriber.items()
        for job_id in saved_ids
    ]
    subscribers = [
        {"subscriber_id": subscriber_id, "is_active": True}
        for subscriber_id in saved_by_subscriber
    ]
    warehouse = make_warehouse(
        spark, tmp_path, jobs=jobs, job_actions=actions, subscribers=subscribers
    )
    suggestions = queries.suggested_postings(spark, warehouse)
    assert (
        to_tuple_set(suggestions.select("subscriber_id", "pos", "job_id", "score"))
        == expected
    )


def test_suggestions_outperform_popularity_baseline_on_held_out_actions(
    spark, data_root
):
    warehouse = Warehouse(spark, data_root / "sf0.1")
    actions, subscribers, jobs = map(
        warehouse.read, ("job_actions", "subscribers", "jobs")
    )
    train_actions = actions.filter("pmod(hash(subscriber_id, job_id), 5) > 0")
    train_pairs, all_pairs = (
        to_tuple_set(df.select("subscriber_id", "job_id").distinct())
        for df in (train_actions, actions)
    )
    suggestions = records(
        engagement.suggest_postings(
            train_actions, subscribers, jobs, warehouse.states, NOW
        )
    )

    suggested_ids = {row["job_id"] for row in suggestions}
    held_out_pairs = all_pairs - train_pairs
    most_popular_ids = [
        job_id
        for job_id, _ in Counter(
            job_id for _, job_id in sorted(train_pairs) if job_id in suggested_ids
        ).most_common(10)
    ]
    hits = sum(
        (row["subscriber_id"], row["job_id"]) in held_out_pairs for row in suggestions
    )
    assert hits >= 3 * sum(
        (row["subscriber_id"], most_popular_ids[row["pos"] - 1]) in held_out_pairs
        for row in suggestions
    )
