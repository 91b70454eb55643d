"""Test reports and classifiers on small inputs with manually computed expected results."""

import hashlib

import pytest

from civicroles.queries import (
    board,
    digest,
    engagement,
    feeds,
    maintenance,
    reports,
    sync,
)
from tests.support import (
    NOW,
    offset_from_now,
    day,
    make_incoming_row,
    make_feed_item,
    job,
    index_by_key,
    make_warehouse,
    make_rule,
    to_tuple_set,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, make_warehouse(spark, tmp_path, **tables)
    )


def make_unclassified_job(job_id, **columns):
    return job(job_id, **{"organization_type": "unknown", **columns})


def test_infers_entry_level_for_incoming_rows(run):
    cases = [
        (True, {"title": "Senior Director", "employment_type": "internship"}),
        (True, {"title": "Director of International Affairs"}),
        (None, {"employment_type": "Internship"}),
        (False, {"title": "Senior Coordinator", "pay_grade": "GS-5"}),
        (True, {"pay_grade": "GS-07", "salary_max": 200_000.0}),
        (True, {"pay_grade": "GS-9 to GS-13"}),
        (None, {"pay_grade": "GS-10"}),
        (True, {"pay_grade": "GS-11", "title": "Trainee"}),
        (False, {"pay_grade": "GS-12", "title": "Trainee"}),
        (None, {"pay_grade": "gs-5", "title": "Senior"}),
        (True, {"title": "Policy Fellow", "salary_max": 130_000.0}),
        (True, {"salary_max": 25.0, "salary_basis": "hourly"}),
        (None, {"salary_max": 0.0}),
        (None, {"salary_max": 70_000.0}),
        (None, {"salary_max": 120_000.0}),
        (False, {"salary_max": 120_000.5}),
        (None, {}),
    ]
    rows = [
        make_incoming_row(row_no, 14, "p", **columns)
        for row_no, (_, columns) in enumerate(cases)
    ]
    flags = index_by_key(
        run(feeds.infer_entry_level, incoming_jobs=rows * 2), "row_no", "is_entry_level"
    )
    assert flags == {row_no: flag for row_no, (flag, _) in enumerate(cases)}


def test_classifies_entry_level_for_stored_rows(run):
    cases = [
        (True, 1, {"title": "Internal Auditor", "pay_grade": "GS-15"}),
        (True, 2, {"pay_grade": "GS-4", "title": "Chief Clerk"}),
        (False, 2, {"pay_grade": "GS-10", "title": "Trainee"}),
        (False, 6, {"pay_grade": "GS-07", "salary_max": 120_001.0}),
        (True, 3, {"title": "Senior Analyst I"}),
        (True, 3, {"title": "Entry\nLevel"}),
        (False, 4, {"title": "Senior Analyst I\n"}),
        (
            False,
            4,
            {"title": "Art Director", "salary_max": 1.0, "salary_basis": "annual"},
        ),
        (True, 5, {"title": "Director", "salary_max": 0.0, "salary_basis": "annual"}),
        (True, 7, {"salary_max": 50_000.0, "salary_basis": "Per Year"}),
        (True, 7, {"salary_max": 72_000.0, "salary_basis": "annual"}),
        (True, 7, {}),
        (False, None, {"title": "Intern", "is_entry_level": False}),
        (None, None, {"title": "Intern", "is_active": None}),
    ]
    jobs = [job(str(index), **columns) for index, (*_, columns) in enumerate(cases)]
    expected = {
        (str(index), flag, rule_no) for index, (flag, rule_no, _) in enumerate(cases)
    }
    assert to_tuple_set(run(maintenance.classify_entry_levels, jobs=jobs)) == expected


def test_no_location_cleanup_requires_empty_state_and_null_country(run):
    jobs = [
        job("nowhere", location_state=""),
        job("null state"),
        job("empty country", location_state="", location_country=""),
        job("undecided", location_state="", is_active=None),
    ]
    assert to_tuple_set(run(maintenance.cleanup_no_location, jobs=jobs)) == {
        ("nowhere", False, "no_location"),
        ("null state", True, None),
        ("empty country", True, None),
        ("undecided", None, None),
    }


def test_upsert_outcomes(run):
    merge_defaults = {"sector": "government"}
    jobs = [
        job("same", **merge_defaults),
        job("asleep", **merge_defaults, is_active=None),
        job("retitled", **merge_defaults, title="Old"),
    ]
    incoming_rows = [
        make_incoming_row(1, 14, None, organization="Acme Staffing"),
        make_incoming_row(2, 14, ""),
        make_incoming_row(3, 14, "new", organization=" ACME staffing"),
        make_incoming_row(4, 14, "new"),
        make_incoming_row(5, 14, "new", title="Lost"),
        make_incoming_row(6, 14, "same"),
        make_incoming_row(6, 14, "same"),
        make_incoming_row(7, 14, "asleep"),
        make_incoming_row(8, 14, "retitled", title=""),
        make_incoming_row(9, 15, "new"),
        make_incoming_row(10, 15, "asleep", title="Cook"),
        make_incoming_row(11, 15, "new", source="adzuna"),
    ]
    assert to_tuple_set(
        run(sync.upsert_outcomes, jobs=jobs, incoming_jobs=incoming_rows)
    ) == {
        (day(14), "jooble", 8, 2, 1, 1, 1, 2, 1, 1),
        (day(15), "jooble", 2, 0, 0, 0, 0, 1, 1, 0),
        (day(15), "adzuna", 1, 0, 0, 0, 1, 0, 0, 0),
    }


def test_job_stats(run):
    jobs = [
        job("now", closing_date=NOW, location_state="IL", organization_type="local"),
        job(
            "in a week",
            closing_date=offset_from_now(days=7),
            location_state="IL",
            source="adzuna",
        ),
        job(
            "just later",
            closing_date=offset_from_now(days=7, microseconds=1),
            location_state="",
        ),
        job("inactive", closing_date=NOW, location_state="TX", is_active=None),
        *(job(letter, location_state=letter) for letter in "abcdefghijklmno"),
    ]
    log_rows = [
        {"source": source, "completed_at": completed_at, "jobs_fetched": fetched_count}
        for source, completed_at, fetched_count in [
            ("a", offset_from_now(days=-1), 9),
            ("c", NOW, 8),
            ("b", NOW, 1),
            ("b", NOW, 2),
        ]
    ]
    counts = {
        ("total_jobs", "", 19),
        ("active_jobs", "", 18),
        ("closing_within_7_days", "", 2),
        ("by_source", "jooble", 17),
        ("by_source", "adzuna", 1),
        ("by_org_type", "local", 1),
        ("by_org_type", None, 17),
        ("by_state", "IL", 2),
        *(("by_state", letter, 1) for letter in "abcdefghijklmn"),
    }
    expected = {("last_sync", "b", 2, NOW), *((*count, None) for count in counts)}
    assert (
        to_tuple_set(run(reports.job_stats, jobs=jobs, sync_log=log_rows)) == expected
    )


def test_harvest_coverage(run):
    searches = [(1, "jooble", "policy", None), (2, "usajobs", None, None)]
    items = [
        *[make_feed_item(1, "jooble", None)] * 2,
        make_feed_item(2, "jooble", "{}"),
        make_feed_item(3, "jooble", "{}", page=3),
        make_feed_item(4, "usajobs", "{}", 15, query_no=2),
    ]
    search = ("jooble", "policy", None)
    assert to_tuple_set(
        run(feeds.harvest_coverage, harvest_queries=searches, feed_items=items)
    ) == {
        (day(14), 1, 1, *search, 2, False, 3),
        (day(14), 1, 2, *search, 0, True, 3),
        (day(15), 1, 1, *search, 0, True, 0),
        (day(15), 1, 2, *search, 0, True, 0),
    }


def test_rule_hits(run):
    rules = [
        make_rule(1, "local", org_names=["Town"]),
        make_rule(2, "deactivate", sources=["adzuna"]),
        make_rule(3, "state", no_location=True),
    ]
    jobs = [
        make_unclassified_job("first", organization="Town"),
        make_unclassified_job("both", organization="Town", source="adzuna"),
        make_unclassified_job("second", source="adzuna"),
        make_unclassified_job("none"),
        job("typed", source="adzuna", organization_type="state"),
    ]
    assert to_tuple_set(run(reports.rule_hits, jobs=jobs, cleanup_rules=rules)) == {
        (1, 1, "local", 2, 2, 1),
        (2, 1, "deactivate", 2, 1, 1),
        (3, 1, "state", 0, 0, 0),
    }


def test_keyword_audit(run):
    terms = [
        (1, "org_type", "federal", "epa"),
        (2, "org_type", "local", "city "),
        (3, "org_type", "state", "x"),
        (4, "public", None, "epa"),
    ]
    jobs = [
        job(
            "a",
            organization="EPA",
            title="Department",
            organization_type="federal",
            is_active=False,
        ),
        job("b", organization="Department", title="Electricity"),
        job("c", description="Big City", organization_type="local"),
    ]
    assert to_tuple_set(run(reports.keyword_audit, jobs=jobs, keyword_terms=terms)) == {
        (1, "federal", "epa", 2, 1, 1),
        (2, "local", "city ", 1, 0, 0),
        (3, "state", "x", 0, 0, 0),
    }


def test_blocklist_report(run):
    terms = [
        (1, "blocklist", None, "acme"),
        (2, "blocklist", None, "acme"),
        (3, "blocklist", None, "nobody"),
    ]
    jobs = [
        job("a", organization="\xa0ACME"),
        job("b", organization="acme", is_active=None),
        job("c", organization="Acme Inc"),
        job("d"),
    ]
    incoming_rows = [
        *[make_incoming_row(1, 14, "p", organization="Acme")] * 2,
        make_incoming_row(2, 14, "", organization="Acme"),
    ]
    assert to_tuple_set(
        run(
            reports.blocklist_report,
            jobs=jobs,
            incoming_jobs=incoming_rows,
            keyword_terms=terms,
        )
    ) == {
        ("acme", 1, 2, 1),
        ("nobody", 0, 0, 0),
    }


DUPLICATE_JOBS = [
    job(
        "undated", title="Nurse", location_state="IL", organization="A", fingerprint="f"
    ),
    job(
        "dated",
        title="NURSE!",
        location_state="il",
        organization="a",
        fingerprint="",
        created_at=NOW,
    ),
    job(
        "earliest",
        title="nurse",
        location_state="IL",
        organization="",
        source="adzuna",
        created_at=offset_from_now(days=-9),
    ),
    job(
        "inactive",
        title="Nurse",
        location_state="IL",
        source="usajobs",
        is_active=False,
    ),
    job("padded", title="Nurse ", location_state="IL"),
]


def test_duplicate_groups(run):
    group_key = hashlib.md5(b"nurse|il").hexdigest()
    assert to_tuple_set(run(reports.duplicate_groups, jobs=DUPLICATE_JOBS)) == {
        (group_key, 3, ("adzuna", "jooble"), 2, 1, "dated", "jooble"),
    }


def test_source_overlap(run):
    assert to_tuple_set(run(reports.source_overlap, jobs=DUPLICATE_JOBS)) == {
        ("jooble", "adzuna", 1, 2, 0.5),
        ("adzuna", "jooble", 1, 1, 1.0),
    }


def test_employer_aliases(run):
    jobs = [
        job("1", organization="C", application_url="u", organization_type="state"),
        job("2", organization=" c", application_url=""),
        job(
            "3",
            organization="B",
            application_url="u",
            organization_type="local",
            is_active=False,
        ),
        job("4", organization="b", application_url="v", organization_type="unknown"),
        job("5", organization="A", application_url="v"),
        job("6", organization="Alone", application_url=""),
        job("7", organization=" ", application_url="u"),
    ]
    assert to_tuple_set(run(reports.employer_aliases, jobs=jobs)) == {
        ("a", 1, "b", 3, "local"),
        ("b", 2, "b", 3, "local"),
        ("c", 2, "b", 3, "local"),
        ("alone", 1, "alone", 1, "unknown"),
    }


def test_frequent_unknown_phrases(run):
    descriptions = ["Night-shift, NIGHT shift", "night\nshift work", *[None] * 198]
    jobs = [
        *(
            make_unclassified_job(str(n), description=text)
            for n, text in enumerate(descriptions)
        ),
        job("typed", description="shift work"),
    ]
    assert to_tuple_set(run(reports.frequent_unknown_phrases, jobs=jobs)) == {
        ("night shift", 2)
    }


UNCLASSIFIED_JOBS = [
    *(
        make_unclassified_job(str(n), organization=name)
        for n, name in enumerate(["b", "b", "a", "B", "", "", ""])
    ),
    make_unclassified_job("elsewhere", organization="z", source="adzuna"),
    make_unclassified_job("small feed", organization="y", source="jobicy"),
    make_unclassified_job("inactive", organization="a", is_active=False),
]


def test_top_unknown_employers(run):
    assert to_tuple_set(run(reports.top_unknown_employers, jobs=UNCLASSIFIED_JOBS)) == {
        (1, "b", 2),
        (2, "B", 1),
        (3, "a", 1),
        (4, "y", 1),
        (5, "z", 1),
    }


def test_unknown_employers_by_source(run):
    assert to_tuple_set(
        run(reports.unknown_employers_by_source, jobs=UNCLASSIFIED_JOBS)
    ) == {
        (1, "adzuna", "z", 1),
        (2, "jooble", "", 3),
        (3, "jooble", "b", 2),
        (4, "jooble", "B", 1),
        (5, "jooble", "a", 1),
    }


def test_subscriber_stats(run):
    subscribers = [
        {
            "subscriber_id": 1,
            "is_active": True,
            "gov_levels": ["state", "state", None],
            "func_areas": [],
            "school": "U",
        },
        {
            "subscriber_id": 2,
            "is_active": True,
            "gov_levels": ["State"],
            "func_areas": [""],
            "school": "",
        },
        {"subscriber_id": 3, "is_active": None, "gov_levels": ["state"], "school": "U"},
    ]
    assert to_tuple_set(run(digest.subscriber_stats, subscribers=subscribers)) == {
        ("total", "", 2),
        ("gov_level", "state", 2),
        ("gov_level", "State", 1),
        ("gov_level", None, 1),
        ("func_area", "", 1),
        ("school", "U", 1),
    }


def test_network_picks_week(run):
    dates_by_pick = {
        "undated": (16, None),
        "b": (16, NOW),
        "a": (16, NOW),
        "first": (16, offset_from_now(days=-1)),
        "tuesday": (17, NOW),
        "old": (9, NOW),
    }
    picks = [
        {
            "id": pick_id,
            "digest_week": day(day_of_month),
            "created_at": created_at,
            "included": True,
        }
        for pick_id, (day_of_month, created_at) in dates_by_pick.items()
    ]
    assert index_by_key(
        run(digest.network_picks_week, network_picks=picks), column="pos"
    ) == {
        "first": 1,
        "a": 2,
        "b": 3,
        "undated": 4,
    }


def make_candidate_job(job_id, title="Policy Aide", state="IL", **columns):
    return job(
        job_id,
        **{
            "title": title,
            "location_state": state,
            "organization_type": "federal",
            **columns,
        },
    )


CANDIDATE_JOBS = [
    make_candidate_job("open-ended", "BUDGET policy"),
    make_candidate_job("b", closing_date=offset_from_now(days=1)),
    make_candidate_job("a", closing_date=offset_from_now(days=1)),
    make_candidate_job(
        "remote", state="TX", is_remote=True, closing_date=offset_from_now(days=2)
    ),
    make_candidate_job("far away", state="TX"),
    make_candidate_job("closing now", closing_date=NOW),
    make_candidate_job("other word", "Finance"),
    make_candidate_job("charity", organization_type="nonprofit"),
    *(
        make_candidate_job(f"law {n:02d}", "Attorney", organization_type="state")
        for n in range(11)
    ),
]


def test_preference_top_picks(run):
    assert to_tuple_set(
        run(digest.preference_top_picks, jobs=CANDIDATE_JOBS).drop(
            "title", "closing_date"
        )
    ) == {
        *(
            ("federal", "policy", "IL", pos, job_id)
            for pos, job_id in enumerate(["a", "b", "open-ended"], 1)
        ),
        ("federal", "policy", "TX", 1, "remote"),
        ("federal", "finance", "IL", 1, "open-ended"),
        *(("state", "legal", "IL", n + 1, f"law {n:02d}") for n in range(10)),
    }


def test_preference_shortlist(run):
    assert index_by_key(
        run(digest.preference_shortlist, jobs=CANDIDATE_JOBS), column="pos"
    ) == {
        "remote": 1,
        "a": 2,
        "b": 3,
        "open-ended": 4,
    }


def test_board_sort_pages(run):
    jobs = [
        job(
            "low",
            posted_date=offset_from_now(days=-2),
            closing_date=offset_from_now(days=1),
            salary_max=0.0,
        ),
        job(
            "high",
            posted_date=offset_from_now(days=-1),
            closing_date=offset_from_now(days=2),
            salary_max=9.0,
        ),
        job("inactive", is_active=False),
        *(job(f"blank {n:02d}") for n in range(24)),
    ]
    positions_df = run(board.board_sort_pages, jobs=jobs).filter(
        "id in ('low', 'high', 'inactive', 'blank 00', 'blank 23')"
    )
    assert to_tuple_set(positions_df) == {
        *(
            (sort_key, *position)
            for sort_key in ("newest", "salary")
            for position in [
                ("blank 00", 1, 1),
                ("blank 23", 24, 1),
                ("high", 25, 1),
                ("low", 26, 2),
            ]
        ),
        *(
            ("closing", *position)
            for position in [
                ("low", 1, 1),
                ("high", 2, 1),
                ("blank 00", 3, 1),
                ("blank 23", 26, 2),
            ]
        ),
    }


def test_regex_search_returns_leftmost_match_in_first_matching_field(run):
    jobs = [
        job(
            "two fields",
            organization="Harbor CLINICS of Storm Water",
            description="flood-control",
        ),
        job("far down", description="x" * 70_000 + "STORMwater"),
        job("across fields", title="Flood", organization="Control"),
    ]
    assert to_tuple_set(run(board.search_regex, jobs=jobs).drop("title")) == {
        ("two fields", ("organization", "description"), "Harbor CLINICS"),
        ("far down", ("description",), "STORMwater"),
    }


def make_subscriber_action(subscriber_id, job_id, action, **offset):
    return {
        "subscriber_id": subscriber_id,
        "job_id": job_id,
        "action": action,
        "acted_at": offset_from_now(**offset),
    }


def test_application_tracker(run):
    jobs = [
        job("closed", closing_date=offset_from_now(microseconds=-1), is_active=False),
        job("inactive", closing_date=NOW, is_active=None),
        job("closing_soon", closing_date=offset_from_now(days=7)),
        job("open"),
    ]
    actions = [
        *(
            make_subscriber_action(1, status, "saved")
            for status in ("gone", "closed", "inactive", "open")
        ),
        make_subscriber_action(1, "open", "saved", days=-1),
        make_subscriber_action(1, "open", "applied", days=-2),
        make_subscriber_action(1, "closing_soon", "applied"),
        make_subscriber_action(1, "ignored", "Saved"),
        make_subscriber_action(2, "open", "saved"),
    ]
    tracker_df = run(
        engagement.application_tracker,
        jobs=jobs,
        job_actions=actions * 2,
        subscribers=[{"subscriber_id": 1}],
    )
    assert to_tuple_set(
        tracker_df.filter("job_id = posting_status").select(
            "job_id", "stage", "saved_at", "applied_at"
        )
    ) == {
        *((status, "saved", NOW, None) for status in ("gone", "closed", "inactive")),
        ("open", "applied", offset_from_now(days=-1), offset_from_now(days=-2)),
        ("closing_soon", "applied", None, NOW),
    }
    assert tracker_df.count() == 5


def test_school_engagement(run):
    monday = offset_from_now(days=-2, hours=-12)
    subscribers = [
        {"subscriber_id": 1, "school": "U"},
        {"subscriber_id": 2, "school": "U", "created_at": monday},
        {"subscriber_id": 3, "created_at": offset_from_now(days=30)},
    ]
    actions = [
        make_subscriber_action(1, "a", "saved", days=-7),
        make_subscriber_action(1, "a", "saved"),
        make_subscriber_action(1, "a", "applied"),
        make_subscriber_action(2, "a", "applied", days=-1),
        make_subscriber_action(2, "a", "saved"),
        make_subscriber_action(3, "a", "saved"),
        make_subscriber_action(3, "a", "applied"),
    ]
    assert to_tuple_set(
        run(engagement.school_engagement, job_actions=actions, subscribers=subscribers)
    ) == {
        ("U", day(9), 1, 1, 1, 0, 1),
        ("U", day(16), 2, 2, 1, 2, 0),
        ("", day(16), 0, 1, 1, 1, 1),
    }
