"""Test parse errors and undeclared fields against known results and Python's parsers. Invalid items are synthetic."""

import json
import re
from datetime import datetime
from xml.etree import ElementTree

from civicroles.plans import landing
from civicroles.queries import feeds
from tests.support import (
    make_feed_item,
    make_warehouse,
    read_parquet_rows,
    to_tuple_set,
)

POSITION_KEY = "MatchedObjectDescriptor"
DATE_FIELDS = {
    "jooble": "updated",
    "adzuna": "created",
    "findwork": "date_posted",
    "careerjet": "date",
}


def is_date(text: str) -> bool:
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", text
        ):
            return bool(datetime.fromisoformat(text))
        return text[3:5] == ", " and bool(
            datetime.strptime(text[5:].replace("GMT", "+0000"), "%d %b %Y %H:%M:%S %z")
        )
    except ValueError:
        return False


def get_converted_values(source: str, payload: str):
    """Yield (field, error type, raw value, validator) for each payload value converted during ingestion."""
    if source in ("jobicy", "idealist"):
        if (element := ElementTree.fromstring(payload)).tag == "item":
            yield "pubDate", "bad_date", element.findtext("pubDate"), is_date
    elif isinstance(fields := json.loads(payload), dict):
        if source in DATE_FIELDS:
            yield DATE_FIELDS[source], "bad_date", fields.get(
                DATE_FIELDS[source]
            ), is_date
        if source in ("jooble", "careerjet"):
            yield "salary", "bad_amount", fields.get("salary"), re.compile(
                "[0-9]"
            ).search
        if source == "usajobs" and (position := fields.get(POSITION_KEY)):
            for name in ("PublicationStartDate", "ApplicationCloseDate"):
                yield f"{POSITION_KEY}.{name}", "bad_date", position.get(name), is_date
            remuneration = (position.get("PositionRemuneration") or [{}])[0]
            is_number = re.compile(r"\s*\d+(\.\d+)?\s*\Z").match
            for name in ("MinimumRange", "MaximumRange") if remuneration else ():
                yield f"{POSITION_KEY}.PositionRemuneration.{name}", "bad_amount", remuneration.get(
                    name
                ), is_number


def test_parse_errors_match_python_parsers(spark, data_dir):
    expected = set()
    for row in read_parquet_rows(data_dir, "feed_items"):
        try:
            expected |= {
                (
                    row["item_id"],
                    field,
                    error_type,
                    row["source"],
                    row["run_date"],
                    value,
                )
                for field, error_type, value, is_valid in get_converted_values(
                    row["source"], row["payload"] or ""
                )
                if isinstance(value, str) and value and not is_valid(value)
            }
        except (ValueError, ElementTree.ParseError):
            continue
    assert (
        expected and to_tuple_set(feeds.feed_field_errors(spark, data_dir)) == expected
    )


def test_reports_each_error_type_without_false_positives(spark, tmp_path):
    details = {
        "PositionSchedule": ["x", {"Name": "y", "Code": 1}],
        "PositionOfferingType": "z",
        "HiringPath": [{"a": 1}],
    }
    position = {
        "PositionRemuneration": [
            {"MinimumRange": " 5d", "MaximumRange": "\xa00.0 "},
            {"MinimumRange": "x", "Unit": 0},
        ],
        "PositionLocation": [{"Lat": 1}, None, {"Lat": 2}],
        "ApplicationCloseDate": " 2026-03-02",
        "PublicationStartDate": 20260302,
        "UserArea": {"Details": details},
    }
    payloads = [
        ("usajobs", json.dumps({POSITION_KEY: position, "Extra": {"Inside": 1}})),
        (
            "jooble",
            '{"Title": null, "a.b": "", "salary": "neg\\u00e9", "updated": "", "title": {"x": 1}}',
        ),
        ("jooble", '{"updated": "2026-03-02", "updated": "soon", "salary": "$0"}'),
        (
            "adzuna",
            '{"company": [{"x": 1}], "location": {"area": [], "zip": "1"}, "created": "2026-02-30"}',
        ),
        ("careerjet", '{"salary": true, "date": "Mon, 02 Mar 2026 10:15:00 -0500"}'),
        ("careerjet", '{"date": "never", "cut'),
        (
            "jobicy",
            "<!-- <c/> --><item xmlns:j='u'><j:location/><Title>t</Title><pubDate>a &amp; b </pubDate></item>",
        ),
        (
            "idealist",
            "<item><job:location/><guid><x/></guid><guid/><title><![CDATA[<b>]]><i/></title></item>",
        ),
        ("idealist", "<html><pubDate>never</pubDate></html>"),
        ("themuse", '{"anything": 1}'),
    ]
    items = [
        make_feed_item(item_id, *payload) for item_id, payload in enumerate(payloads)
    ]
    result = landing.trace_field_errors(
        make_warehouse(spark, tmp_path, feed_items=items * 2)
    )
    assert to_tuple_set(result.rows.drop("source", "run_date")) == {
        (0, f"{POSITION_KEY}.PositionRemuneration.MinimumRange", "bad_amount", " 5d"),
        (0, f"{POSITION_KEY}.PositionRemuneration.Unit", "undeclared", None),
        (0, f"{POSITION_KEY}.PositionLocation.Lat", "undeclared", None),
        (0, f"{POSITION_KEY}.ApplicationCloseDate", "bad_date", " 2026-03-02"),
        (
            0,
            f"{POSITION_KEY}.UserArea.Details.PositionSchedule.Code",
            "undeclared",
            None,
        ),
        (0, "Extra", "undeclared", None),
        (1, "Title", "undeclared", None),
        (1, "a.b", "undeclared", None),
        (1, "salary", "bad_amount", "negé"),
        (2, "updated", "bad_date", "soon"),
        (3, "location.zip", "undeclared", None),
        (3, "created", "bad_date", "2026-02-30"),
        (6, "location", "undeclared", None),
        (6, "Title", "undeclared", None),
        (6, "pubDate", "bad_date", "a & b "),
        (7, "guid", "undeclared", None),
    }
    error_counts_df = (
        result.reports["field_error_counts"]
        .filter("source = 'adzuna'")
        .drop("source", "run_date")
    )
    assert to_tuple_set(error_counts_df) == {
        ("location.zip", "undeclared", 1, None),
        ("created", "bad_date", 1, "2026-02-30"),
    }


def test_ingest_attaches_field_errors_when_requested(spark, tmp_path):
    items = [
        make_feed_item(1, "adzuna", '{"id": "a", "created": "soon"}'),
        make_feed_item(2, "adzuna", '{"id": "b"}'),
    ]
    result = landing.ingest_feed(
        make_warehouse(spark, tmp_path, feed_items=items * 2),
        "adzuna",
        with_errors=True,
    )
    assert to_tuple_set(
        result.rows.select("source_id", "posted_date", "_errors.raw_value")
    ) == {
        ("a", None, ("soon",)),
        ("b", None, ()),
    }
