"""Edge case tests for row-level column functions."""

import re
from datetime import date, datetime, timezone

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, sort_array, struct

from civicroles.functions import dates, matching, pay, payloads, places, text
from tests.support import STATES, evaluate_expression


def assert_evaluates_to(spark, expression, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def make_utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_strip_markup(spark):
    assert_evaluates_to(
        spark,
        text.strip_markup,
        {
            None: "",
            "<p>One</p>\n<p>Two</p>\n": "One\nTwo",
            "<div\n id='a'>\xa0Text\t</div>\u3000": "Text",
            "a&nbsp;<script>b</script>": "a&nbsp;b",
            "a <> b": "a <> b",
            "<><b>x": "<>x",
            "Travel < 10% and > 2 days": "Travel  2 days",
            "<b>$1</b> < $2\\": "$1 < $2\\",
            "<" * 60_000: "<" * 60_000,
        },
    )


def test_word_ngrams_ignore_case_and_punctuation(spark):
    assert_evaluates_to(
        spark,
        lambda value: text.word_ngrams(text.words(value), 2),
        {
            "Public -- WORKS, café 2": ["public works", "works caf", "caf 2"],
            "one": [],
            "": [],
            None: None,
        },
    )


def test_safe_link_drops_script_urls(spark):
    # The script URLs are synthetic test data.
    cases = {
        " Java\tScript:x()": "",
        "data:text/html,x": "",
        "https://a.example": "https://a.example",
    }
    assert_evaluates_to(spark, text.safe_link, cases)


def test_parse_feed_date(spark):
    invalid_dates = [
        None,
        "",
        "soon",
        "2026",
        "2026-3-2",
        "2026-02-30",
        "2026-03-02 10:15:00",
        "2026-03-02T10:15",
        "03/02/26",
        "2026-03-02T24:00:00",
        "2026-03-02\n",
        " 2026-03-02",
        "2026-03-02T10:15:00+25:00",
        "Mon, 31 Feb 2026 10:15:00 GMT",
        "Mon, 02 Xyz 2026 10:15:00 GMT",
        "Mon, 02 Mar 2026 10:15:00 CET",
    ]
    assert_evaluates_to(
        spark,
        dates.parse_feed_date,
        {
            "2026-03-02": make_utc_datetime(2026, 3, 2),
            "2026-03-02T10:15:00": make_utc_datetime(2026, 3, 2, 10, 15),
            "2026-03-02T10:15:00.9999999Z": make_utc_datetime(
                2026, 3, 2, 10, 15, 0, 999_999
            ),
            "2026-03-02T10:15:00.5-05:00": make_utc_datetime(
                2026, 3, 2, 15, 15, 0, 500_000
            ),
            "Fri, 02 Mar 2026 10:15:00 GMT": make_utc_datetime(2026, 3, 2, 10, 15),
            "Thu, 31 Dec 2026 22:15:00 -0530": make_utc_datetime(2027, 1, 1, 3, 45),
            **dict.fromkeys(invalid_dates),
        },
    )


def test_date_formatting_and_truncation_use_utc(spark):
    end_of_day = make_utc_datetime(2026, 3, 5, 23, 59, 59, 999_999)
    assert_evaluates_to(
        spark,
        dates.short_date,
        {
            end_of_day: "Mar 05",
            make_utc_datetime(1969, 12, 31, 23): "Dec 31",
            None: None,
        },
        "timestamp",
    )
    assert_evaluates_to(
        spark,
        dates.utc_hour,
        {
            end_of_day: make_utc_datetime(2026, 3, 5, 23),
            make_utc_datetime(2026, 3, 6): make_utc_datetime(2026, 3, 6),
        },
        "timestamp",
    )
    assert dates.to_utc_week_start(
        datetime.fromisoformat("2026-03-16T01:00+05:00")
    ) == date(2026, 3, 9)


def test_extract_city_and_state(spark):
    assert_evaluates_to(
        spark,
        lambda location: array(
            places.place_city(location), places.extract_state(location, STATES)
        ),
        {
            " Varwick ,\til\xa0": ["Varwick", "IL"],
            "Varwick, Cook County, virginia, TX": ["Varwick", "VA"],
            "Varwick, IL 00417": ["Varwick", None],
            "Illinois": ["Illinois", None],
            ",TX,": ["", "TX"],
            None: ["", None],
        },
    )


@pytest.mark.parametrize(
    "periods, per_week",
    [(pay.PAY_PERIODS, "annual"), (pay.PAY_PERIODS_WITH_WEEKS, "weekly")],
)
def test_parse_pay_range(spark, periods, per_week):
    cases = {
        "$61,500 - $52,000.50": (52_000.5, 61_500, "annual"),
        "-$55k": (55, 55, "annual"),
        "20. an HOUR, paid monthly": (20, 20, "hourly"),
        "1.2.3 a month": (1.2, 3, "monthly"),
        "900 a week,.5": (0.5, 900, per_week),
        "Competitive, hourly": (None, None, None),
        None: (None, None, None),
    }
    parsed = evaluate_expression(
        spark,
        lambda value: struct(
            *pay.parse_pay_range(
                value, pay.extract_pay_amounts(value), periods
            ).values()
        ),
        cases,
    )
    assert [tuple(result.values()) for result in parsed] == list(cases.values())


def test_format_pay_range(spark):
    cases = {
        (52_000.9, 1_061_500.5): "$52,000 - $1,061,500",
        (0.5, 18.0): "$0 - $18",
        (0.0, 9.0): "",
        (9.0, None): "",
    }
    assert_evaluates_to(
        spark,
        lambda bounds: pay.format_pay_range(bounds[0], bounds[1]),
        cases,
        "array<double>",
    )


def test_is_json_object_requires_single_well_formed_object(spark):
    # The invalid payloads are synthetic test data.
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[{}]",
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":"x\ny"}',
        '{"a":"\\q"}',
        "<html></html>",
    ]
    valid_payloads = ["{}", ' {"a":[1,{"b":null}]}\n', '{"a":1,"a":2}']
    assert_evaluates_to(
        spark,
        payloads.is_json_object,
        {
            **dict.fromkeys(invalid_payloads, False),
            **dict.fromkeys(valid_payloads, True),
        },
    )


def test_parse_xml_requires_single_well_formed_item(spark):
    # The invalid payloads are synthetic test data.
    invalid_payloads = [
        None,
        "",
        "<item><title>a</title>",
        "<item/>x",
        "<item/><item/>",
        "<item/><other/>",
        "<html></html>",
        "<item><title>&nbsp;</title></item>",
        "<item><x>a & b</x></item>",
        "<item><title>a</titl></item>",
        "{}",
        "<item></it<item/>",
        "<item/><item>\x0b</item>",
        '<!DOCTYPE item [<!ENTITY e SYSTEM "file:///nowhere">]><item><title>&e;</title></item>',
    ]
    assert_evaluates_to(
        spark,
        lambda value: payloads.parse_xml(value, "item", "title array<string>"),
        {
            "<item/>": {"title": None},
            '<?xml version="1.0"?>\n<item><title lang="en"> a &amp; <![CDATA[<b>]]></title></item>\n': {
                "title": [" a & <b>"]
            },
            "<!-- c --><item><x><title>no</title></x><title>a</title><title/></item>": {
                "title": ["a", ""]
            },
            **dict.fromkeys(invalid_payloads),
        },
    )


def test_rejects_payload_truncated_at_any_offset(spark):
    validators = {
        '{"a":[1,{"b":"}"}],"c":{}}': payloads.is_json_object,
        "<item><title><![CDATA[</item>]]></title><x a='1'/></item>": (
            lambda value: payloads.parse_xml(
                value, "item", "title array<string>"
            ).isNotNull()
        ),
    }
    for payload, is_valid in validators.items():
        truncated_payloads = [payload[:length] for length in range(len(payload))]
        assert_evaluates_to(
            spark, is_valid, {**dict.fromkeys(truncated_payloads, False), payload: True}
        )


FRAGMENT_STRATEGY = st.text("ab .[]^$\\_&-\né🚀", max_size=4)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=3).map("".join), min_size=1, max_size=30
)
hypothesis_settings = settings(
    max_examples=25, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@example(
    terms=["state", "state of ", "statehouse", "house", "tat"],
    texts=["statehouse", "state o", "state of x"],
)
@given(terms=st.lists(FRAGMENT_STRATEGY, max_size=8), texts=TEXTS_STRATEGY)
def test_term_search_matches_python_substring_search(spark, terms, texts):
    texts = [*texts, *(f"a{term}b" for term in terms), "".join(terms)]
    results = evaluate_expression(
        spark,
        lambda value: struct(
            matching.contains_any(value, terms).alias("any"),
            sort_array(matching.find_terms(value, terms)).alias("all"),
        ),
        texts,
    )
    expected = [sorted({term for term in terms if term in value}) for value in texts]
    assert results == [
        {"any": bool(matched_terms), "all": matched_terms} for matched_terms in expected
    ]


@hypothesis_settings
@given(
    patterns=st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=4).map("%".join), max_size=4
    ),
    texts=TEXTS_STRATEGY,
)
def test_like_any_treats_only_percent_as_wildcard(spark, patterns, texts):
    texts = [
        *texts,
        *(
            pattern.replace("%", replacement)
            for pattern in patterns
            for replacement in ("", "x\n")
        ),
    ]
    regexes = [".*".join(map(re.escape, pattern.split("%"))) for pattern in patterns]
    expected = [
        any(re.fullmatch(regex, value, re.DOTALL) for regex in regexes)
        for value in texts
    ]
    assert (
        evaluate_expression(
            spark,
            lambda value: matching.like_any(value, map(str.upper, patterns)),
            texts,
        )
        == expected
    )


@pytest.mark.parametrize(
    "pattern", ["(front.?end|tor$|tax )", "(front.?end|(tor)$)|tax "]
)
def test_regex_dot_matches_newline_and_dollar_matches_only_end_of_input(spark, pattern):
    cases = {
        "front\nend": True,
        "tutor": True,
        "tutor\n": False,
        "tax aide": True,
        "taxi": False,
        None: None,
    }
    assert_evaluates_to(
        spark, lambda value: matching.contains_pattern(value, pattern), cases
    )
