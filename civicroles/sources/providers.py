"""Fetch the planned searches from providers, with pagination and rate limiting."""

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from http.client import HTTPException
from itertools import count
from string import Template
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, try_element_at, xxhash64

from civicroles.functions.expressions import constant
from civicroles.sources.feeds import Feed, get_feed_by_name

TIMEOUT_SECONDS = 30
MAX_ATTEMPTS = 3

# Default delay between requests to each provider; an endpoint can override it.
REQUEST_DELAY_SECONDS = {
    "usajobs": 1.0,
    "jooble": 0.5,
    "adzuna": 0.3,
    "google_jobs": 1.0,
    "findwork": 0.5,
    "jobicy": 0.5,
    "idealist": 0.5,
    "careerjet": 0.5,
}

_RESPONSE_SCHEMA = "source string, query_no bigint, page int, fetched_at timestamp, http_status int, body string"

HttpResponse = tuple[int | None, str | None]
"""HTTP status and response body; both are None if no response was received."""


@dataclass(frozen=True)
class _PageInfo:
    items: list
    total: int | None


@dataclass(frozen=True)
class Endpoint:
    """HTTP request configuration for one provider.

    ``url``, ``body`` and header values are templates that can reference ``$keyword``, ``$location``, ``$page``
    and executor environment variables, which keeps API keys out of settings, query plans and tables.
    """

    url: str
    pause: float
    pages: int | None = None
    """Last page to fetch; by default all pages are fetched."""
    headers: Mapping[str, str] = field(default_factory=dict)
    body: str | None = None
    """JSON body to POST; if omitted, the request is a GET."""
    lanes: int = 1
    """Number of concurrent fetch tasks. Each multiplies its delay by this to stay within the overall rate limit."""

    @property
    def is_paged(self) -> bool:
        """Whether any template references ``$page``. If not, the first response holds all results."""
        templates = (self.url, self.body or "", *self.headers.values())
        return any(
            "page" in Template(template).get_identifiers() for template in templates
        )

    def request(self, keyword: str | None, location: str | None, page: int) -> Request:
        """Build the request for one page of a search, escaping values for the URL or JSON body."""
        values = {
            **os.environ,
            "keyword": keyword or "",
            "location": location or "",
            "page": str(page),
        }

        def render(template: str, escape: Callable[[str], str] = str) -> str:
            placeholders = Template(template).get_identifiers()
            return Template(template).substitute(
                {name: escape(values[name]) for name in placeholders}
            )

        return Request(
            render(self.url, lambda value: quote(value, safe="")),
            self.body
            and render(self.body, lambda value: json.dumps(value)[1:-1]).encode(),
            {name: render(value) for name, value in self.headers.items()},
        )


def read_endpoints(config_json: str) -> dict[str, Endpoint]:
    """Parse endpoints from JSON keyed by feed name. ``pause`` defaults to the feed's ``REQUEST_DELAY_SECONDS`` entry."""
    config = json.loads(config_json)
    return {
        name: Endpoint(
            **{
                "pause": REQUEST_DELAY_SECONDS[get_feed_by_name(name).name],
                **config[name],
            }
        )
        for name in config
    }


def send(request: Request) -> HttpResponse:
    """Send an HTTP request. HTTP and connection errors are reported in the return value instead of raised."""
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def fetch_searches(
    searches: DataFrame,
    endpoints: Mapping[str, Endpoint],
    run_date: date,
    transport: Callable[[Request], HttpResponse] = send,
) -> DataFrame:
    """Fetch the searches of every feed with an endpoint and return the responses as ``feed_pages`` rows.

    Pagination starts at each search's ``next_page``. It stops at the provider's reported total, at a failed
    or empty page, at a duplicate of the previous page, or at the endpoint's page limit. Failures are returned
    as rows so that one provider cannot block another. Every action on the result refetches, so write it once.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for search in (search for batch in batches for search in batch.itertuples()):
            endpoint = endpoints[search.source]
            previous_items = None
            fetched_count = 0
            last_page = endpoint.pages if endpoint.is_paged else 1
            for page in (
                count(search.next_page)
                if last_page is None
                else range(search.next_page, last_page + 1)
            ):
                status, body, page_info = _fetch_page_with_retries(
                    endpoint, search, page, transport
                )
                if page_info and page_info.items == previous_items:
                    break
                yield pd.DataFrame(
                    [
                        (
                            search.source,
                            search.query_no,
                            page,
                            datetime.now(timezone.utc),
                            status,
                            body,
                        )
                    ]
                )
                if not (page_info and page_info.items):
                    break
                previous_items = page_info.items
                fetched_count = fetched_count + len(page_info.items)
                if page_info.total is not None and fetched_count >= page_info.total:
                    break

    tasks_per_source = {name: endpoint.lanes for name, endpoint in endpoints.items()}
    task_index = pmod(
        "query_no",
        try_element_at(constant(tasks_per_source, "map<string,int>"), "source"),
    )
    responses = (
        searches.where(col("source").isin(list(endpoints)))
        .repartitionByRange(
            max(1, sum(tasks_per_source.values())), "source", task_index
        )
        .sortWithinPartitions("query_no")
        .mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
    )
    response_id = xxhash64("query_no", "page", "fetched_at")
    return responses.withColumns(
        {"response_id": response_id, "run_date": lit(run_date)}
    )


def _fetch_page_with_retries(
    endpoint: Endpoint,
    search: tuple,
    page: int,
    transport: Callable[[Request], HttpResponse],
) -> tuple[int | None, str | None, _PageInfo | None]:
    """Fetch one page, retrying with exponential backoff on connection errors, 429, 5xx or a malformed body."""
    try:
        request = endpoint.request(search.keyword, search.location, page)
    except KeyError as missing_var:
        return None, f"the environment variable {missing_var} is not set", None
    for attempt in range(MAX_ATTEMPTS):
        time.sleep(endpoint.pause * endpoint.lanes * 4**attempt)
        status, body = transport(request)
        page_info = (
            _parse_page_info(get_feed_by_name(search.source), body or "")
            if status == 200
            else None
        )
        if page_info or status not in (None, 200, 429) and status < 500:
            break
    return status, body, page_info


def _parse_page_info(feed: Feed, body: str) -> _PageInfo | None:
    """Extract the items and total count used for pagination, or return None if the body is malformed."""
    try:
        if feed.is_rss:
            expat.ParserCreate().Parse(body, True)
            return _PageInfo(body.split("<item")[1:], None)
        document = json.loads(body)
    except (ValueError, expat.ExpatError):
        return None

    def get_by_path(path: str, expected_type: type):
        value = document
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) is expected_type else None

    return _PageInfo(
        get_by_path(feed.items_at, list) or [], get_by_path(feed.total_at, int)
    )
