"""Tests for fetching from providers, using fake providers instead of network calls."""

import json
import re
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

from civicroles.plans import landing, sync
from civicroles.sources.feeds import ALL_FEEDS
from civicroles.sources.providers import Endpoint, read_endpoints
from tests.support import NOW, day, index_by_key, make_warehouse, records

SEARCHES = [
    (1, "adzuna", "two", "Illinois"),
    (2, "adzuna", "many", None),
    (3, "jooble", "down", None),
    (4, "jobicy", None, None),
]
ENDPOINTS = {
    "adzuna": Endpoint("https://provider.example/$keyword/$page", pages=4, pause=0.05),
    "jooble": Endpoint("https://provider.example/$keyword/$page", pages=4, pause=0),
}


def make_fake_provider(down: bool):
    def handle_request(request):
        keyword, page = request.full_url.split("/")[-2:]
        if keyword == "down":
            return (503, None) if down else (200, "{}")
        results = (
            []
            if keyword == "two" and int(page) > 2
            else [{"id": keyword + page, "title": keyword + page}]
        )
        return 200, json.dumps({"results": results})

    return handle_request


def test_harvest_paginates_rate_limits_and_resumes(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, harvest_queries=SEARCHES, feed_pages=None
    )
    result = landing.harvest(
        warehouse, ENDPOINTS, day(18), make_fake_provider(down=True)
    )
    pages = records(result.rows)
    assert result.metrics == {"responses": 8, "failed": 1, "cut_off": 1}
    assert sorted(
        (row["query_no"], row["page"], row["http_status"]) for row in pages
    ) == [
        *((1, page, 200) for page in (1, 2, 3)),
        *((2, page, 200) for page in (1, 2, 3, 4)),
        (3, 1, 503),
    ]
    fetch_times = sorted(
        row["fetched_at"] for row in pages if row["source"] == "adzuna"
    )
    assert min(
        later - earlier for earlier, later in pairwise(fetch_times)
    ) >= timedelta(seconds=0.05)

    retried_pages = records(
        landing.harvest(
            warehouse, ENDPOINTS, day(18), make_fake_provider(down=False)
        ).rows
    )
    assert [(row["query_no"], row["http_status"]) for row in retried_pages] == [
        (3, 200)
    ]

    higher_limit_endpoints = {"adzuna": replace(ENDPOINTS["adzuna"], pages=6)}
    resumed_pages = records(
        landing.harvest(
            warehouse, higher_limit_endpoints, day(18), make_fake_provider(down=False)
        ).rows
    )
    assert sorted((row["query_no"], row["page"]) for row in resumed_pages) == [
        (2, 5),
        (2, 6),
    ]


def test_unlimited_pagination_stops_at_total_count_or_repeated_page(spark, tmp_path):
    def handle_request(request):
        keyword, page = request.full_url.split("/")[-2:]
        return 200, json.dumps(
            {"results": [{"id": page}], "count": 30}
            if keyword == "many"
            else {"results": [{}]}
        )

    unlimited_endpoints = {
        "adzuna": Endpoint("https://provider.example/$keyword/$page", pause=0)
    }
    result = landing.harvest(
        make_warehouse(spark, tmp_path, harvest_queries=SEARCHES),
        unlimited_endpoints,
        day(18),
        handle_request,
    )
    assert index_by_key(
        result.rows.groupBy("query_no").count(), "query_no", "count"
    ) == {1: 1, 2: 30}
    assert result.metrics["cut_off"] == 0


def test_truncated_body_counts_as_failure_and_is_refetched(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, harvest_queries=SEARCHES[2:])
    endpoints = {
        name: Endpoint("https://provider.example/", pause=0)
        for name in ("jooble", "jobicy")
    }
    # The truncated body is synthetic test data.
    truncated_result = landing.harvest(
        warehouse, endpoints, day(18), lambda _: (200, '{"jobs": [{"id')
    )
    assert truncated_result.metrics == {"responses": 2, "failed": 2, "cut_off": 0}
    for expected in ({"responses": 2, "failed": 1}, {"responses": 1, "failed": 1}):
        result = landing.harvest(
            warehouse, endpoints, day(18), lambda _: (200, '{"jobs": [{"id": 1}]}')
        )
        assert result.metrics == {**expected, "cut_off": 0}


def test_retries_transient_errors_but_not_permanent_errors(spark, tmp_path):
    statuses = {"two": [429, None, 200], "many": [403, 200], "down": [500, 200]}

    def handle_request(request):
        return statuses[request.full_url.split("/")[-2]].pop(0), "{}"

    missing_key_endpoint = Endpoint(
        "https://provider.example/$NO_SUCH_KEY", pages=1, pause=0
    )
    warehouse = make_warehouse(spark, tmp_path, harvest_queries=SEARCHES)
    result = landing.harvest(
        warehouse,
        {**ENDPOINTS, "jobicy": missing_key_endpoint},
        day(18),
        handle_request,
    )
    assert index_by_key(result.rows, "query_no", "http_status") == {
        1: 200,
        2: 403,
        3: 200,
        4: None,
    }
    assert result.metrics == {"responses": 4, "failed": 2, "cut_off": 0}


def test_initial_load_populates_jobs_end_to_end(spark, tmp_path):
    missing_tables = dict.fromkeys(["jobs", "feed_pages", "feed_items", "sync_log"])
    warehouse = make_warehouse(
        spark, tmp_path, harvest_queries=SEARCHES, **missing_tables
    )
    landing.harvest(warehouse, ENDPOINTS, day(18), make_fake_provider(down=True))
    landing.land_pages(warehouse)
    titles = sorted(row["title"] for row in records(sync.sync(warehouse, NOW).rows))
    assert titles == ["many1", "many2", "many3", "many4", "two1", "two2"]


def test_request_escapes_template_values(monkeypatch):
    # The API key is a dummy value.
    monkeypatch.setenv("PROVIDER_KEY", "not-a-key")
    config = {
        "url": "https://provider.example/?q=$keyword",
        "body": '{"in":"$location"}',
        "headers": {"K": "$PROVIDER_KEY"},
    }
    endpoint = read_endpoints(json.dumps({"findwork": config}))["findwork"]
    request = endpoint.request("a&b c", 'The "City"', 1)
    assert (endpoint.pages, request.get_method(), request.headers) == (
        None,
        "POST",
        {"K": "not-a-key"},
    )
    assert request.full_url == "https://provider.example/?q=a%26b%20c"
    assert json.loads(request.data) == {"in": 'The "City"'}


def test_example_config_builds_request_for_every_feed(monkeypatch):
    config_json = (
        Path(__file__).parents[1] / "docs" / "endpoints.example.json"
    ).read_text("utf-8")
    # The API keys are dummy values.
    for env_var in re.findall(r"\$([A-Z_]+)", config_json):
        monkeypatch.setenv(env_var, "not-a-key")
    requests = {
        name: endpoint.request("policy", None, 2)
        for name, endpoint in read_endpoints(config_json).items()
    }
    assert list(requests) == [feed.name for feed in ALL_FEEDS]
    assert not any("$" in request.full_url for request in requests.values())
    assert json.loads(requests["jooble"].data) == {
        "keywords": "policy",
        "location": "",
        "page": "2",
    }
