"""Job board search filters, pagination and facets."""

import pytest

from civicroles.operators import search
from civicroles.operators.search import Filters
from tests.support import (
    NOW,
    STATES,
    offset_from_now,
    create_df,
    job,
    index_by_key,
    records,
)

JOBS = [
    job(
        "a",
        title="100% Policy Fellow",
        sector="policy",
        location_state="IL",
        organization_type="state",
        closing_date=NOW,
    ),
    job(
        "b",
        title="Clerk",
        organization="Policy Lab",
        location_state="Illinois",
        is_remote=True,
        employment_type=" Part-Time",
    ),
    job(
        "c",
        title="Senior Clerk",
        location_state="il",
        experience_level="senior",
        closing_date=offset_from_now(days=7),
    ),
    job(
        "d",
        is_entry_level=True,
        description="x" * 60_000 + "FLOOD",
        closing_date=offset_from_now(days=7, microseconds=1),
    ),
    job("e", title="Policy Fellow", location_state="IL", is_active=None),
]


@pytest.mark.parametrize(
    "filters, expected",
    [
        (Filters(), "abcd"),
        (Filters(text="POLICY"), "ab"),
        (Filters(text="%"), "a"),
        (Filters(text="clerk policy"), ""),
        (Filters(sector="policy"), "a"),
        (Filters(state="IL"), "ab"),
        (Filters(state="Illinois"), "ab"),
        (Filters(state="il"), "ab"),
        (Filters(state="Guam"), ""),
        (Filters(org_types=["state", "local"]), "a"),
        (Filters(fellowship=True), "a"),
        (Filters(employment_type="part time"), "b"),
        (Filters(experience="entry"), "d"),
        (Filters(experience="senior"), "c"),
        (Filters(closing_soon_from=NOW), "ac"),
        (Filters(pattern="flo+d$"), "d"),
        (Filters(text="policy", state="IL", remote=True), "b"),
    ],
)
def test_filters(spark, filters, expected):
    assert (
        "".join(
            sorted(
                index_by_key(
                    search.filter_postings(
                        create_df(spark, "jobs", JOBS), filters, STATES
                    )
                )
            )
        )
        == expected
    )


def test_pages_have_no_gaps_or_overlaps_across_deep_pagination_threshold(spark):
    page_size = search.MAX_SHALLOW_ROWS // 2
    total = search.MAX_SHALLOW_ROWS + 17
    rows = [(f"{i:05d}", None if i % 7 == 0 else float(i % 5)) for i in range(total)]
    matches_df = create_df(spark, "id string, salary_max double", rows)
    paged_rows = [
        row
        for page_no in (1, 2, 3, 4)
        for row in records(search.page(matches_df, "salary", page_no, page_size))
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is not None, -(row[1] or 0), row[0])
    )
    assert sorted(
        (row["pos"], row["id"], row["total_count"]) for row in paged_rows
    ) == [(pos, job_id, total) for pos, (job_id, _) in enumerate(sorted_rows, 1)]


@pytest.mark.parametrize("sort, page_no", [("cheapest", 1), ("newest", 0)])
def test_invalid_sort_or_page_number_raises(spark, sort, page_no):
    with pytest.raises(ValueError):
        search.page(create_df(spark, "jobs", JOBS), sort, page_no)


def test_facet_counts_apply_non_facet_filters(spark):
    counts_df = search.count_facets(
        create_df(spark, "jobs", JOBS), Filters(text="policy", sector="legal"), STATES
    )
    assert records(counts_df) == [
        {"facet": "sector", "facet_value": "policy", "postings": 1, "selected": False}
    ]
