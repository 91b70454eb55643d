"""Tests for feed ingestion: filtering, deduplication, edge case payloads and response parsing."""

import hashlib
import json
import random
from xml.etree import ElementTree
from xml.parsers import expat

import pytest

from civicroles.plans import landing
from civicroles.queries import feeds
from civicroles.sources.feeds import get_feed_by_name
from tests.support import (
    offset_from_now,
    day,
    make_feed_item,
    index_by_key,
    make_warehouse,
    records,
    read_parquet_rows,
)


def md5_hex(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def make_json_item(item_id, source, run=14, **payload):
    return make_feed_item(item_id, source, json.dumps(payload), run)


def make_usajobs_item(item_id, details=None, **position):
    return make_json_item(
        item_id,
        "usajobs",
        MatchedObjectDescriptor={**position, "UserArea": {"Details": details}},
    )


LONG_TEXT = "x" * 2500

# The malformed payloads in this list are synthetic test data.
ITEMS = [
    make_json_item(1, "jooble", link="a", title="Barista"),
    make_json_item(
        2,
        "jooble",
        link="a",
        title="Civic Aide",
        id=-9007199254740993,
        type="",
        location="Remote",
    ),
    make_json_item(3, "jooble", link="a", title="Civic Chief"),
    make_json_item(
        4,
        "jooble",
        link="b",
        title="Clerk, City",
        company="of",
        snippet=None,
        salary="9 an hour",
    ),
    make_json_item(5, "jooble", link="c", title="Civic Aide", id=-9007199254740993),
    make_json_item(
        6, "jooble", link="d", title="Civic Aide", id=7, company=" ACME Staffing\xa0"
    ),
    make_json_item(7, "jooble", link="e", title="Civic Aide", id=7),
    make_json_item(8, "jooble", run=15, link="a", title="Civic Chief"),
    make_feed_item(9, "jooble", '{"link":"f","title":"Civic'),
    make_feed_item(10, "jooble", None),
    make_json_item(
        11,
        "adzuna",
        id=5,
        title="<i>Intern</i> ",
        salary_min=0,
        location={"area": ["TX", None, " virginia"]},
    ),
    make_json_item(
        12, "adzuna", id="6", title="Aide", company="wrong type", salary_max="much"
    ),
    make_json_item(
        13,
        "google_jobs",
        title="A",
        company_name="BC",
        location="X",
        description=f"<p>{LONG_TEXT} federal",
    ),
    make_json_item(14, "google_jobs", title="AB", company_name="C", location="Y"),
    make_json_item(15, "findwork", id=1, country_iso="USA"),
    make_json_item(
        16, "findwork", id=1, country_iso="us", employment_type="Part-Time Temp"
    ),
    make_usajobs_item(
        17,
        {
            "HiringPath": "public",
            "PositionSchedule": ["PART"],
            "TeleworkEligible": "Yes",
        },
        PositionID="p",
    ),
    make_usajobs_item(
        18,
        PositionID="p",
        PositionRemuneration=[{"MinimumRange": "5d", "MaximumRange": "1e999"}],
        ApplyURI=[],
    ),
    make_usajobs_item(19, PositionID=""),
    make_feed_item(
        20,
        "jobicy",
        f"<item><description>{LONG_TEXT} civic</description><category/><category>a</category></item>",
    ),
    make_feed_item(
        21,
        "idealist",
        "<item><title> Civic Intern | Unit | Trust </title><link>l</link></item>",
    ),
    make_feed_item(22, "idealist", "<html><body>Busy</body></html>"),
    make_json_item(
        23, "careerjet", url="u", description="federal", locations="Remote", salary="5"
    ),
    make_json_item(24, "themuse", url="u"),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return make_warehouse(
        spark, tmp_path_factory.mktemp("ingest"), feed_items=[*reversed(ITEMS), *ITEMS]
    )


@pytest.fixture(scope="module")
def postings(warehouse):
    return index_by_key(landing.ingest_all_feeds(warehouse).rows, "item_id")


@pytest.mark.parametrize(
    "item_id, expected",
    {
        2: {
            "source_id": "-9007199254740993",
            "employment_type": "",
            "is_remote": True,
            "salary_basis": None,
        },
        4: {
            "source_id": md5_hex("b"),
            "organization_type": "unknown",
            "salary_max": 9,
            "salary_basis": "hourly",
        },
        11: {
            "title": "Intern",
            "location_state": "VA",
            "employment_type": "internship",
            "salary_min": 0,
            "fingerprint": md5_hex("<i>intern</i>||va"),
        },
        12: {"title": "Aide", "organization": "", "salary_max": None},
        13: {
            "source_id": md5_hex("ABCX"),
            "organization_type": "federal",
            "description": f"<p>{LONG_TEXT}"[:2000],
        },
        16: {
            "source_id": "findwork_1",
            "location_country": "us",
            "employment_type": "part_time_temp",
        },
        17: {
            "hiring_path": ["public"],
            "employment_type": "part_time",
            "is_remote": True,
            "pay_grade": None,
        },
        18: {
            "salary_min": None,
            "salary_max": None,
            "salary_basis": "Per Year",
            "application_url": "",
            "is_remote": False,
        },
        20: {
            "source_id": f"jobicy_{md5_hex('')}",
            "categories": ["a"],
            "description": LONG_TEXT[:2000],
            "fingerprint": md5_hex("||"),
        },
        21: {
            "title": "Civic Intern",
            "organization": "Trust",
            "employment_type": "internship",
        },
        23: {
            "organization_type": "unknown",
            "is_remote": False,
            "salary_max": None,
            "raw_data": ITEMS[22]["payload"],
        },
    }.items(),
)
def test_normalizes_edge_case_items_into_postings(postings, item_id, expected):
    assert {column: postings[item_id][column] for column in expected} == expected


def test_assigns_expected_outcome_to_each_item(spark, warehouse):
    expected_outcomes = {
        9: "unreadable",
        10: "unreadable",
        22: "unreadable",
        1: "rejected",
        15: "rejected",
        19: "rejected",
    }
    expected_outcomes |= {
        3: "repeated",
        14: "repeated",
        6: "blocked",
        5: "duplicate",
        18: "duplicate",
    }
    outcomes = index_by_key(
        feeds.feed_item_outcomes(spark, warehouse), "item_id", "outcome"
    )
    assert outcomes == {
        item_id: expected_outcomes.get(item_id, "written") for item_id in range(1, 24)
    }


def test_malformed_items_are_quarantined_once(warehouse, postings):
    landing.ingest_feed(warehouse, "jooble")
    assert index_by_key(warehouse.read("quarantined_items"), "item_id", "payload") == {
        item_id: ITEMS[item_id - 1]["payload"] for item_id in (9, 10, 22)
    }


def test_unknown_feed_raises_value_error(warehouse):
    with pytest.raises(ValueError, match="unknown feed 'themuse'"):
        landing.ingest_feed(warehouse, "themuse")


def is_well_formed(source: str, payload: str) -> bool:
    """Return whether the standard library parsers accept the payload as a single item."""
    try:
        if not get_feed_by_name(source).is_rss:
            return isinstance(json.loads(payload), dict)
        elements, parser = [], expat.ParserCreate()
        parser.StartElementHandler = lambda name, _: elements.append(name)
        parser.Parse(payload.encode(), True)
        return elements[0] == "item"
    except (ValueError, expat.ExpatError):
        return False


def test_fuzzed_payloads_are_quarantined_if_malformed_without_failing_job(
    spark, small_dir, tmp_path
):
    # Deliberately corrupt each payload by replacing up to two characters with one of these tokens.
    fuzz_tokens = [
        *"<>&\"'\\{}[],:\n\x00",
        "",
        "<!-- c -->",
        "]]>",
        "<b/>",
        "</item>",
        "</_outer>",
        "&#0;",
        "\\ud800",
    ]
    rng, items = random.Random(4), []
    for item_id, row in enumerate(
        rng.choices(read_parquet_rows(small_dir, "feed_items"), k=20_000)
    ):
        payload = row["payload"] or ""
        offset = rng.choice(
            [0, len(payload), *rng.choices(range(len(payload) + 1), k=6)]
        )
        fuzzed_payload = (
            payload[:offset]
            + rng.choice(fuzz_tokens)
            + payload[offset + rng.randrange(3) :]
        )
        items.append(make_feed_item(item_id, row["source"], fuzzed_payload))
    warehouse = make_warehouse(spark, tmp_path, feed_items=items)
    landing.ingest_all_feeds(warehouse)
    assert set(index_by_key(warehouse.read("quarantined_items"), "item_id")) == {
        row["item_id"]
        for row in items
        if not is_well_formed(row["source"], row["payload"])
    }


def element_to_tuple(element):
    return (
        element.tag,
        element.attrib,
        element.text,
        [element_to_tuple(child) for child in element],
    )


def parse_response(page) -> list:
    """Extract the items from a response using the standard library parsers."""
    feed = get_feed_by_name(page["source"])
    try:
        if feed.is_rss:
            root = ElementTree.fromstring(page["body"])
            return (
                [element_to_tuple(element) for element in root.findall("channel/item")]
                if root.tag == "rss"
                else []
            )
        node = json.loads(page["body"])
        for key in feed.items_at.split("."):
            node = node[key]
        return list(node)
    except (ValueError, KeyError, TypeError, ElementTree.ParseError):
        return []


def assert_round_trip(unpacked_rows, pages):
    expected = {
        (page["response_id"], pos): parsed
        for page in pages
        if page["http_status"] == 200
        for pos, parsed in enumerate(parse_response(page), 1)
    }
    assert len(unpacked_rows) == len(expected) > 0
    for row in unpacked_rows:
        if get_feed_by_name(row["source"]).is_rss:
            element = ElementTree.fromstring(row["payload"])
            parsed, title = element_to_tuple(element), element.findtext("title")
        else:
            parsed = json.loads(row["payload"])
            position = parsed.get("MatchedObjectDescriptor") or {}
            title = (
                parsed.get("title")
                or parsed.get("role")
                or position.get("PositionTitle")
            )
        assert (parsed, row["title"]) == (
            expected[row["response_id"], row["pos"]],
            title or "",
        )


def test_unpacked_items_match_source_responses(spark, data_dir):
    assert_round_trip(
        records(feeds.unpack_feed_pages(spark, data_dir)),
        read_parquet_rows(data_dir, "feed_pages"),
    )


def page(response_id, source, body, http_status=200):
    fetch_metadata = {
        "run_date": day(14),
        "query_no": 20 - response_id,
        "page": 1,
        "fetched_at": offset_from_now(days=-4),
    }
    return {
        "response_id": response_id,
        "source": source,
        **fetch_metadata,
        "http_status": http_status,
        "body": body,
    }


EDGE_CASE_RSS = """<?xml version="1.0"?><!-- <rss> -->
<rss xmlns:job="urn:outer" xmlns:m='urn:m'><item><title>not in the channel</title></item><channel>
  <image><item><title>too deep</title></item></image><!-- <item><title>comment</title></item> --><items/>
  <item a="x>y"><title> A &amp; B </title><job:location>X, IL</job:location><m:extra>kept</m:extra></item>
  <item xmlns:job="urn:own"><description><![CDATA[</item><item>]]></description><job:location/></item >
  <item/><item>only text</item>stray text
</channel></rss>"""

# The malformed bodies in this list are synthetic test data.
PAGES = [
    page(1, "idealist", EDGE_CASE_RSS),
    page(2, "jobicy", EDGE_CASE_RSS[:-3]),
    page(
        3,
        "jooble",
        '{"jobs":[{"id":9223372036854775807,"title":"\\u00e9\\"","pay":[0.1,1e21]},{},{}]}',
    ),
    page(4, "jooble", '{"jobs":[{"title":"whole"},{"title":"cut'),
    page(5, "adzuna", '{"results":[{"title":"x"}]}', 503),
    page(6, "usajobs", '{"SearchResult":null}'),
    page(7, "findwork", None, None),
    page(8, "careerjet", ""),
    page(
        9,
        "jobicy",
        "<rss><channel>" + "<item><title>t</title></item>" * 5000 + "</channel></rss>",
    ),
]


def test_unpacks_edge_case_responses_and_quarantines_failures(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, feed_pages=PAGES * 2)
    assert_round_trip(records(landing.unpack_pages(warehouse).rows), PAGES)
    assert index_by_key(
        warehouse.read("quarantined_pages"), "response_id", "reason"
    ) == {
        2: "malformed body",
        4: "malformed body",
        5: "status 503",
        7: "no answer",
        8: "blank body",
    }


def test_landing_assigns_ids_in_fetch_order_and_is_idempotent(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        feed_pages=PAGES[:4],
        feed_items=[make_feed_item(40, "jooble", "{}")],
    )
    assert feeds.land_feed_pages(spark, warehouse).count() == 7
    assert feeds.land_feed_pages(spark, warehouse).count() == 0
    items_by_id = index_by_key(warehouse.read("feed_items"), "item_id")
    assert [
        (items_by_id[item_id]["response_id"], items_by_id[item_id]["pos"])
        for item_id in range(41, 48)
    ] == [
        (3, 1),
        (3, 2),
        (3, 3),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
    ]


def test_location_is_resolved_by_xml_namespace_regardless_of_prefix(spark, tmp_path):
    def make_item_with_location(item_id, prefix, namespace):
        location_xml = f"<{prefix}:location>Varwick, IL</{prefix}:location>"
        return make_feed_item(
            item_id,
            "idealist",
            f"<item xmlns:{prefix}='{namespace}'><title>Civic</title><link>{item_id}</link>{location_xml}</item>",
        )

    items = [
        make_item_with_location(1, "job", "http://feeds.example/ns/"),
        make_item_with_location(2, "j", "http://feeds.example/ns/"),
        make_item_with_location(3, "j", "urn:other"),
    ]
    postings_df = feeds.ingest_idealist(
        spark, make_warehouse(spark, tmp_path, feed_items=items)
    )
    assert index_by_key(postings_df, "item_id", "location_state") == {
        1: "IL",
        2: "IL",
        3: "",
    }
