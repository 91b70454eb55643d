"""Check cell-based preference matching against a brute-force comparison of all subscriber-posting pairs."""

import random

import pytest

from civicroles.operators import preferences
from civicroles.queries import digest, digest_sql
from tests.support import (
    NOW,
    assert_same_rows,
    offset_from_now,
    job,
    make_warehouse,
    records,
    run_sql,
)

LEVELS = ["federal", "state", "fellowship", "Federal", "", None]
AREAS = [
    "comms",
    "Comms",
    "finance",
    "HEALTH",
    "c++",
    "%",
    "é",
    "public health policy",
    "",
    None,
]
TITLES = [
    "Budget Fellow",
    "Communications Aide",
    "C++ Café Cook",
    "Public Health Policy Aide",
    "Public Health Aide",
    "",
    None,
]


def sample(rare_areas: int):
    rng = random.Random(3)
    subscribers = [
        {
            "subscriber_id": i,
            "is_active": rng.choice([True, True, True, False, None]),
            "gov_levels": rng.choice(
                [None, *(rng.choices(LEVELS, k=size) for size in range(4))]
            ),
            "func_areas": rng.choice(
                [None, *(rng.choices(AREAS, k=size) for size in range(4))]
            ),
        }
        for i in range(120)
    ]
    rare_area_names = [f"area {n}" for n in range(rare_areas)]
    subscribers.append(
        {
            "subscriber_id": -1,
            "is_active": True,
            "gov_levels": [],
            "func_areas": rare_area_names,
        }
    )
    jobs = [
        job(
            f"{i:03d}",
            title=rng.choice(TITLES),
            description=rng.choice(
                [None, "Runs the budget.", "In area 17\nof public health"]
            ),
            organization_type=rng.choice(["federal", "state", "fellowship", "", None]),
            is_remote=rng.choice([True, True, None]),
            is_entry_level=rng.choice([True, None]),
            salary_max=rng.choice([None, 0.0, 5.0]),
            posted_date=rng.choice(
                [
                    None,
                    offset_from_now(days=3),
                    offset_from_now(days=-15),
                    offset_from_now(days=-30),
                    offset_from_now(days=-90),
                ]
            ),
            closing_date=rng.choice(
                [None, NOW, offset_from_now(days=1), offset_from_now(days=2)]
            ),
        )
        for i in range(150)
    ]
    return subscribers, jobs


def fit_score(subscriber, posting) -> float:
    title, description = (
        (posting[name] or "").lower() for name in ("title", "description")
    )
    levels, areas = (
        [pref for pref in subscriber[name] or [] if pref]
        for name in ("gov_levels", "func_areas")
    )
    level_matches = any(
        (
            "fellow" in title
            if level == "fellowship"
            else level == posting["organization_type"]
        )
        for level in levels
    )
    keywords = [preferences.AREA_KEYWORDS.get(area, area.lower()) for area in areas]
    area_score = max(
        (
            45 if kw in title else 20 * (kw in f"{title} {description}")
            for kw in keywords
        ),
        default=45,
    )
    freshness = (
        min(1, max(0, 1 - (NOW - posting["posted_date"]).days / 60))
        if posting["posted_date"]
        else 0
    )
    bonus = (
        6 * bool(posting["is_entry_level"])
        + 5 * bool(posting["is_remote"])
        + 3 * bool(posting["salary_max"])
    )
    return 35 * (level_matches or not levels) + area_score + bonus + 6 * freshness


parametrize_keyword_counts = pytest.mark.parametrize(
    "rare_areas", [20, preferences.MAX_INLINE_KEYWORDS + 20]
)


@parametrize_keyword_counts
def test_subscriber_digest_matches_reference_sql(spark, tmp_path, rare_areas):
    subscribers, jobs = sample(rare_areas)
    warehouse = make_warehouse(spark, tmp_path, subscribers=subscribers, jobs=jobs)
    expected = run_sql(warehouse.data_dir, digest_sql.SUBSCRIBER_LISTS).to_pylist()
    assert expected
    assert_same_rows(records(digest.subscriber_digest(spark, warehouse)), expected)


@parametrize_keyword_counts
def test_top_fit_scores_match_brute_force(spark, tmp_path, rare_areas):
    subscribers, jobs = sample(rare_areas)
    open_jobs = [posting for posting in jobs if posting["closing_date"] != NOW]
    expected = [
        {
            "subscriber_id": subscriber["subscriber_id"],
            "pos": pos,
            "id": job_id,
            "fit_score": -neg_score,
        }
        for subscriber in subscribers
        if subscriber["is_active"]
        for pos, (neg_score, job_id) in enumerate(
            sorted((-fit_score(subscriber, p), p["id"]) for p in open_jobs)[:10], 1
        )
    ]
    scores_df = digest.job_fit_score(
        spark, make_warehouse(spark, tmp_path, subscribers=subscribers, jobs=jobs)
    )
    assert_same_rows(
        records(scores_df.select("subscriber_id", "pos", "id", "fit_score")), expected
    )


def test_single_long_area_is_matched_without_substring_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(preferences, "_matches_by_join")
    long_area = "x" * preferences.MAX_INLINE_LENGTH + " aide"
    subscribers = [
        {"subscriber_id": i, "is_active": True, "func_areas": [area]}
        for i, area in enumerate([long_area, "cook"])
    ]
    titles = {"whole": long_area, "start only": long_area.replace("aide", "cook")}
    jobs = [
        job(job_id, title=title, is_remote=True) for job_id, title in titles.items()
    ]
    digest_df = digest.subscriber_digest(
        spark, make_warehouse(spark, tmp_path, subscribers=subscribers, jobs=jobs)
    )
    assert {(row["subscriber_id"], row["id"]) for row in records(digest_df)} == {
        (0, "whole"),
        (1, "start only"),
    }
