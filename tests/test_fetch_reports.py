"""Test outage and search completeness reports against known results and Python's parsers. Malformed bodies are synthetic."""

import json
from collections import defaultdict
from itertools import count
from xml.etree import ElementTree

from civicroles.plans import sync
from civicroles.queries import feeds
from civicroles.sources.feeds import get_feed_by_name
from tests.support import (
    NOW,
    offset_from_now,
    day,
    make_feed_item,
    index_by_key,
    make_warehouse,
    read_parquet_rows,
    to_tuple_set,
)


def make_response(response_id, source, query_no, page, body, status=200):
    fetch_metadata = {
        "run_date": day(14),
        "query_no": query_no,
        "page": page,
        "fetched_at": offset_from_now(seconds=response_id),
    }
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "response_id": response_id,
        "source": source,
        **fetch_metadata,
        "http_status": status,
        "body": body_text,
    }


def parse_response_counts(row) -> tuple[int, int | None] | None:
    """Return the item count and reported total, or None if the response failed or is malformed."""
    feed = get_feed_by_name(row["source"])
    if row["http_status"] != 200:
        return None
    try:
        if feed.is_rss:
            root = ElementTree.fromstring(row["body"] or "")
            return (
                (len(root.findall("channel/item")), None) if root.tag == "rss" else None
            )
        document = json.loads(row["body"] or "")
    except (ValueError, ElementTree.ParseError):
        return None
    if feed.name == "usajobs":
        document = document.get("SearchResult") or {}
    items, total = (
        document.get(path.split(".")[-1]) for path in (feed.items_at, feed.total_at)
    )
    return len(items or []), total if type(total) is int else None


def test_outages_are_classified_and_logged_idempotently(spark, tmp_path):
    sources = ["usajobs", "jooble", "jobicy", "adzuna", "adzuna", "findwork"]
    responses = [
        make_response(1, "jooble", 1, 1, '{"jobs": ['),
        make_response(2, "jooble", 1, 1, {}, status=None),
        make_response(3, "jobicy", 2, 1, "<rss><channel/></rss>"),
        make_response(4, "adzuna", 3, 1, {"results": [{}, {}]}),
        *[make_response(5, "findwork", 5, 1, {"results": [{}]})] * 2,
        make_response(6, "findwork", 5, 1, {"results": [{}]}),
        make_response(7, "findwork", 5, 2, "[]"),
        make_response(8, "careerjet", 9, 1, {"jobs": [{}]}),
        make_response(9, "jobicy", 2, 1, "<html><body>Busy</body></html>"),
    ]
    searches = [
        {"query_no": query_no, "source": source}
        for query_no, source in enumerate(sources)
    ]
    existing_log_row = {"source": "jooble", "jobs_fetched": 7, "errors": []}
    warehouse = make_warehouse(
        spark,
        tmp_path,
        harvest_queries=searches,
        feed_pages=responses,
        sync_log=[existing_log_row] * 2,
    )
    for _ in range(2):
        assert to_tuple_set(
            feeds.feed_outage_log(spark, warehouse).drop("run_date")
        ) == {
            ("usajobs", 1, 1, 0, 0, 0, 0, "silent"),
            ("jooble", 1, 1, 2, 2, 0, 0, "down"),
            ("jobicy", 1, 0, 2, 1, 1, 0, "empty"),
            ("adzuna", 2, 1, 1, 0, 0, 2, "partial"),
            ("findwork", 1, 0, 3, 0, 1, 2, "ok"),
        }
    log_df = warehouse.read("sync_log")
    assert log_df.filter("run_date is null").count() == 2
    assert index_by_key(log_df.filter("jobs_fetched = 0"), "source", "errors") == {
        "usajobs": ["no response"],
        "jooble": ["every response failed"],
        "jobicy": [],
    }


def test_outage_log_annotates_empty_runs_and_preserves_nonempty_runs(spark, tmp_path):
    searches = [
        {"query_no": 1, "source": "adzuna"},
        {"query_no": 2, "source": "jooble"},
    ]
    tables = {
        "feed_items": [make_feed_item(1, "adzuna", '{"id":"a"}')],
        "feed_pages": [make_response(1, "jooble", 2, 1, None, 503)],
    }
    warehouse = make_warehouse(spark, tmp_path, harvest_queries=searches, **tables)
    sync.sync(warehouse, NOW)
    feeds.feed_outage_log(spark, warehouse)
    log_df = warehouse.read("sync_log").filter(
        "run_date = date'2026-03-14' and source in ('adzuna', 'jooble', 'jobicy')"
    )
    assert to_tuple_set(log_df.select("source", "jobs_fetched", "errors")) == {
        ("adzuna", 1, ()),
        ("jooble", 0, ("every response failed",)),
        ("jobicy", 0, ()),
    }


def test_search_is_complete_at_reported_total_or_empty_page(spark, tmp_path):
    pages = [
        (1, 1, "{"),
        (2, 1, {"results": [{}] * 3, "count": 9}),
        (2, 1, {"results": [{}], "count": 9}),
        (2, 1, ""),
        (2, 3, {"results": [{}], "count": 5}),
        (2, 4, {"results": [], "count": "2"}),
        (3, 1, {"results": [{}, {}], "count": 1}),
        (4, 1, {"results": [{}], "count": 7.0}),
        (5, 1, {"results": [{}], "count": 7}),
        (5, 2, {}),
    ]
    responses = [
        make_response(response_id, "adzuna", *page)
        for response_id, page in enumerate(pages)
    ]
    completeness_df = feeds.search_completeness(
        spark, make_warehouse(spark, tmp_path, feed_pages=responses * 2)
    )
    assert to_tuple_set(completeness_df.drop("run_date", "source")) == {
        (1, 0, 0, None, None, 1, "failed"),
        (2, 3, 2, 5, 3, 2, "cut_off"),
        (3, 1, 2, 1, 0, 2, "finished"),
        (4, 1, 1, None, None, 2, "unknown"),
        (5, 2, 1, 7, 6, 3, "finished"),
    }


def test_outage_and_completeness_reports_match_python_parsers(spark, data_dir):
    responses = {
        row["response_id"]: row for row in read_parquet_rows(data_dir, "feed_pages")
    }.values()
    counts_by_run = defaultdict(list)
    pages_by_search = defaultdict(dict)
    for row in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        counts_by_run[row["run_date"], row["source"]].append(
            counts := parse_response_counts(row)
        )
        pages_by_search[row["run_date"], row["source"], row["query_no"]].update(
            {row["page"]: counts} if counts else {}
        )

    outages_df = (
        feeds.feed_outage_log(spark, data_dir)
        .filter("responses > 0")
        .drop("planned_searches", "unanswered_searches", "status")
    )
    page_sizes_by_run = {
        run_key: [counts and counts[0] for counts in run_counts]
        for run_key, run_counts in counts_by_run.items()
    }
    assert to_tuple_set(outages_df) == {
        (
            *run_key,
            len(sizes),
            sizes.count(None),
            sizes.count(0),
            sum(filter(None, sizes)),
        )
        for run_key, sizes in page_sizes_by_run.items()
    }
    assert to_tuple_set(
        feeds.search_completeness(spark, data_dir).drop("missing_items", "status")
    ) == {
        (
            *search_key,
            len(pages),
            sum(item_count for item_count, _ in pages.values()),
            next(
                (
                    pages[page][1]
                    for page in sorted(pages, reverse=True)
                    if pages[page][1] is not None
                ),
                None,
            ),
            next(page for page in count(1) if page not in pages),
        )
        for search_key, pages in pages_by_search.items()
    }
