"""Small random tables in which nearly every value is an edge case.

All data is synthetic, including the e-mail addresses and malformed payloads.
"""

import json
import random
from xml.sax.saxutils import escape

from civicroles.sources.feeds import ALL_FEEDS
from tests.support import NOW, TERMS, offset_from_now, day, make_rule

BLANKS = [None, ""]
FLAGS = [True, True, False, None]
SOURCES = [*(feed.name for feed in ALL_FEEDS), "themuse", "Jooble"]
TIMESTAMPS = [
    None,
    *(
        offset_from_now(days=days, microseconds=micros)
        for days in (-7, 0, 7, 60)
        for micros in (-1, 0, 1)
    ),
]
AMOUNTS = [
    None,
    0.0,
    0.4,
    -1500.7,
    69_999.5,
    70_000.0,
    72_000.0,
    120_000.0,
    120_000.5,
    1e15,
]

TITLES = [
    *BLANKS,
    " ",
    "Nurse",
    "NURSE*",
    " Nurse",
    "行政",
    "🚀 Policy Fellow",
    "～ Policy Intern",
    "Intern Attorney",
    "Budget Analyst I",
    "Budget Analyst I\n",
    "Entry\nLevel Developer",
    "Sr. Civic Lead ",
    "Director",
    "City",
    "Tax",
    "Head of Food Safety",
    "Communications_Manager 100%",
    "<b>Remote</b> Clerk",
    "A | Civic | B",
    " | ",
    "PMF (C++)",
]
EMPLOYERS = [
    *BLANKS,
    "\xa0",
    "of Varwick",
    "City of Varwick",
    "CITY OF VARWICK\t",
    "Acme Staffing",
    "\u3000ACME staffing",
    "Acme Staffing Inc",
    "Metro Security",
    "Food Security Trust",
    "Café\\Fund",
    "🚀",
    "～",
    "Federal PAC",
]
DESCRIPTIONS = [
    *BLANKS,
    "civic",
    "Storm-water and\nFLOOD control, harbor clinics",
    " <p>A < b &amp; c</p>\xa0",
    "a <> b <",
    "Write to Ann@Mail.example or x@y.example.",
    "🚀" * 2100 + " federal civic remote",
    "c++ [x] (501(c))",
]
STATE_TEXTS = [*BLANKS, "IL", "IL", "VA", "il", " Illinois\n", "Illinois", "TX", "Guam"]
LINKS = [*BLANKS, *(f"https://a.example/{number}" for number in range(40))]

POSTING_VALUES = {
    "title": TITLES,
    "organization": EMPLOYERS,
    "organization_type": [
        *BLANKS,
        *["unknown"] * 4,
        "federal",
        "state",
        "local",
        "nonprofit",
        "Federal",
        "fellowship",
    ],
    "description": DESCRIPTIONS,
    "qualifications": DESCRIPTIONS,
    "location_city": [*BLANKS, "Varwick", "New LONDON", "Montréal"],
    "location_state": STATE_TEXTS,
    "location_country": [*BLANKS, "US", "US", "usa", " US", "Canada"],
    "is_remote": [True, False, None],
    "employment_type": [
        *BLANKS,
        "internship",
        "Internship",
        "\xa0Full-Time ",
        "full  time",
        "PART TIME",
    ],
    "salary_min": AMOUNTS,
    "salary_max": AMOUNTS,
    "salary_basis": [*BLANKS, "annual", "Per Year", "hourly"],
    "pay_grade": [
        *BLANKS,
        None,
        "GS-3",
        "GS-07",
        "GS-9",
        "GS-9\n",
        "GS-10",
        "GS-x GS-12",
        "gs-5",
        "GS-" + "9" * 30,
    ],
    "hiring_path": [None, [], ["public"], ["public", None]],
    "application_url": LINKS,
    "posted_date": TIMESTAMPS,
    "closing_date": TIMESTAMPS,
    "fingerprint": [*BLANKS * 10, *"abcdefgABC"],
}

SUBSCRIBER_VALUES = {
    "email": [*BLANKS, " ANN@mail.example\xa0", "other@mail.example"],
    "is_active": FLAGS,
    "gov_levels": [
        None,
        [],
        [None, ""],
        ["federal", "federal"],
        ["fellowship"],
        ["state", "Federal"],
    ],
    "func_areas": [
        None,
        [],
        [""],
        ["legal", "finance", None],
        ["POLICY"],
        ["c++", "%"],
        [" "],
        ["行"],
    ],
    "school": [*BLANKS, " ", "Varwick College"],
}

PICK_VALUES = {
    "title": TITLES[1:],
    "agency_org": EMPLOYERS[1:],
    "location": STATE_TEXTS,
    "url": LINKS,
    "notes": DESCRIPTIONS,
    "source_note": [*BLANKS, "a friend"],
    "digest_week": [day(9), day(16), day(17)],
    "included": [True, False, None],
    "created_at": TIMESTAMPS[:4],
    "updated_at": TIMESTAMPS,
}

WEEK_BOUNDARIES = [
    None,
    *(
        offset_from_now(days=days, hours=-12, microseconds=micros)
        for days in (-9, -2)
        for micros in (-1, 0)
    ),
]

ACTION_VALUES = {
    "subscriber_id": range(-2, 14),
    "action": [*BLANKS, "Saved", *["saved", "applied"] * 3],
    "acted_at": WEEK_BOUNDARIES[1:],
}

LOG_RECORD_VALUES = {
    "source": SOURCES[:3],
    "started_at": TIMESTAMPS[1:],
    "completed_at": TIMESTAMPS[1:4],
    "jobs_fetched": [0, 1],
    "jobs_new": [0],
    "jobs_updated": [0],
    "errors": [[], [""], [None]],
}

IDS = ["", 0, 7, "7", -(2**63), *range(100, 130)]
LOCATIONS = [
    "",
    "Remote",
    "Illinois",
    " Varwick ,\til\xa0",
    "Varwick, IL 00417",
    ",,texas",
    "A, B, va, IL",
]
SALARY_TEXTS = ["", ",", "$0", "55k-1,200.50 a Month", "9. per week", "by the hour"]
DATES = [
    "",
    "soon",
    "2026-03-18",
    "2026-02-30",
    "2026-03-18T12:00:00.0000009",
    "2026-03-18T07:00:01-05:00",
    "Mon, 18 Mar 2026 11:59:59 GMT",
    "Wed, 18 Mar 2026 17:30:00 +0530",
]

# A list holds candidate values, a dict defines an object, and a one-element tuple defines an array of that element.
PAYLOAD_FIELD_VALUES = {
    "usajobs": {
        "MatchedObjectDescriptor": {
            "PositionID": LINKS,
            "PositionTitle": TITLES,
            "OrganizationName": EMPLOYERS,
            "QualificationSummary": DESCRIPTIONS,
            "ApplyURI": (LINKS,),
            "PositionRemuneration": (
                {
                    "MinimumRange": ["", "0.0", "5.5", "n/a"],
                    "MaximumRange": ["130000"],
                    "Description": ["", "Per Hour"],
                },
            ),
            "PositionLocation": (
                {"CityName": LOCATIONS, "CountrySubDivisionCode": STATE_TEXTS},
            ),
            "PublicationStartDate": DATES,
            "ApplicationCloseDate": DATES,
            "UserArea": {
                "Details": {
                    "LowGrade": ["", "07", "13"],
                    "HiringPath": ["", "public", [], ["a", "a"]],
                    "PositionSchedule": (
                        ["Part", "Intermittent", {"Name": "INTERN"}, {"Code": "part"}],
                    ),
                    "TeleworkEligible": [True, False, "YES", "1", " true"],
                    "PositionOfferingType": ["Term", [{"Name": "N"}]],
                }
            },
        }
    },
    "jooble": {
        "id": IDS,
        "link": LINKS,
        "title": TITLES,
        "company": EMPLOYERS,
        "location": LOCATIONS,
        "salary": SALARY_TEXTS,
        "snippet": DESCRIPTIONS,
        "type": POSTING_VALUES["employment_type"],
        "updated": DATES,
    },
    "adzuna": {
        "id": IDS,
        "title": TITLES,
        "description": DESCRIPTIONS,
        "company": {"display_name": EMPLOYERS},
        "location": {"display_name": LOCATIONS, "area": (STATE_TEXTS,)},
        "category": {"label": ["", "Care"]},
        "salary_min": AMOUNTS,
        "salary_max": AMOUNTS,
        "contract_time": ["part_time", "Part_time"],
        "contract_type": ["", "term"],
        "redirect_url": LINKS,
        "created": DATES,
    },
    "google_jobs": {
        "title": TITLES,
        "company_name": EMPLOYERS,
        "location": LOCATIONS,
        "description": DESCRIPTIONS,
        "detected_extensions": {
            "schedule_type": ["", "PART"],
            "work_from_home": FLAGS,
            "salary_min": AMOUNTS,
            "salary_max": AMOUNTS,
        },
    },
    "findwork": {
        "id": IDS,
        "role": TITLES,
        "company_name": EMPLOYERS,
        "location": LOCATIONS,
        "text": DESCRIPTIONS,
        "country_iso": ["", "us", "United States", "USA"],
        "remote": FLAGS,
        "employment_type": POSTING_VALUES["employment_type"],
        "url": LINKS,
        "date_posted": DATES,
    },
    "jobicy": {
        "title": TITLES,
        "link": LINKS,
        "description": DESCRIPTIONS,
        "pubDate": DATES,
        "category": EMPLOYERS,
    },
    "idealist": {
        "title": TITLES,
        "link": LINKS,
        "description": DESCRIPTIONS,
        "pubDate": DATES,
        "job:location": LOCATIONS,
    },
    "careerjet": {
        "url": LINKS,
        "title": TITLES,
        "company": EMPLOYERS,
        "locations": LOCATIONS,
        "description": DESCRIPTIONS,
        "salary": SALARY_TEXTS,
        "date": DATES,
    },
}

EXTRA_TERMS = [
    ("public", None, "civic"),
    ("public", None, "501(c)"),
    ("public", "x", "i"),
    ("blocklist", None, "acme staffing"),
    ("blocklist", None, "nobody"),
    ("org_type", "state", " c++ "),
    ("org_type", "nonprofit", "\\fund"),
    ("org_type", "state", "federal"),
    ("org_type", "other", "🚀"),
    ("sector", "government", "nurse"),
]


def _field_condition(field: str, pattern: str, *unless: str) -> dict:
    return {"field": field, "pattern": pattern, "unless": list(unless)}


RULES = [
    make_rule(2**40, "deactivate", pass_no=5, sources=["themuse", "jooble"]),
    make_rule(
        -1,
        "local",
        any_of=[
            _field_condition("organization", "city%varwick"),
            _field_condition("title", "%_manager%"),
        ],
    ),
    make_rule(
        0,
        "nonprofit",
        any_of=[
            _field_condition("organization", "%\\fund"),
            _field_condition("description", "storm%control%"),
        ],
    ),
    make_rule(3, "deactivate", pass_no=2, no_location=True),
    make_rule(
        4,
        "deactivate",
        pass_no=3,
        sources=["adzuna"],
        none_of=[
            _field_condition("title", "%civic%"),
            _field_condition("description", ""),
        ],
    ),
    make_rule(
        5,
        "state",
        pass_no=4,
        org_names=["", "🚀"],
        any_of=[_field_condition("title", "%")],
    ),
    make_rule(
        6,
        "deactivate",
        pass_no=4,
        any_of=[_field_condition("organization", "%SECURITY%", "food%", "%trust")],
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for each table. Landing tables are shuffled, with 10% of their rows duplicated."""
    rng = random.Random(seed)

    def generate_row(choices: dict, **overrides) -> dict:
        return {
            **{name: rng.choice(values) for name, values in choices.items()},
            **overrides,
        }

    def generate_value(spec):
        if rng.random() < 0.04:
            return None
        if isinstance(spec, dict):
            return {
                name: generate_value(field_spec)
                for name, field_spec in spec.items()
                if rng.random() > 0.05
            }
        if isinstance(spec, tuple):
            return [generate_value(spec[0]) for _ in range(rng.randrange(4))]
        return rng.choice(spec)

    def generate_payload(feed) -> str:
        fields = generate_value(PAYLOAD_FIELD_VALUES[feed.name])
        if feed.is_rss:
            elements = (
                f"<{name}>{escape(text or '')}</{name}>"
                for name, text in (fields or {}).items()
            )
            text = f"<item>{''.join(elements)}</item>"
        else:
            text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        return text[: rng.randrange(len(text))] if rng.random() < 0.05 else text

    def generate_fetch_metadata(row_index: int) -> dict:
        return {
            "run_date": day(14 + row_index // 150),
            "fetched_at": rng.choice([NOW, *TIMESTAMPS[1:4]]),
        }

    def shuffle_with_duplicates(rows: list) -> list:
        return rng.sample(rows + rows[::10], len(rows) + len(rows[::10]))

    state_values = {
        "source": SOURCES,
        "is_active": [True, *FLAGS],
        "sector": [*BLANKS, None, "public_health", "legal"],
        "is_entry_level": [None, None, True, False],
        "experience_level": [*BLANKS, "mid"],
        "created_at": TIMESTAMPS[:3],
        "updated_at": TIMESTAMPS[:3],
    }
    sparse_values = {
        name: [*values, *[None] * 2 * len(values)]
        for name, values in POSTING_VALUES.items()
    }
    key_values = {
        "source": SOURCES[:3],
        "source_id": [*BLANKS, " ", *map(str, range(60))],
    }
    search_values = {"query_no": range(5), "page": range(4), "pos": [1]}
    tables = {
        "jobs": [
            generate_row(
                POSTING_VALUES | state_values,
                id=f"{rng.getrandbits(40):x}",
                source_id=str(n),
            )
            for n in range(600)
        ],
        "incoming_jobs": shuffle_with_duplicates(
            [
                generate_row(
                    sparse_values | key_values, row_no=n, **generate_fetch_metadata(n)
                )
                for n in range(450)
            ]
        ),
        "feed_items": shuffle_with_duplicates(
            [
                generate_row(
                    search_values,
                    item_id=n,
                    source=feed.name,
                    payload=generate_payload(feed),
                    **generate_fetch_metadata(n),
                )
                for n, feed in enumerate(rng.choices(ALL_FEEDS, k=600))
            ]
        ),
        "subscribers": [
            generate_row(SUBSCRIBER_VALUES, subscriber_id=n) for n in range(60)
        ],
        "network_picks": [generate_row(PICK_VALUES, id=str(n)) for n in range(40)],
        "sync_log": shuffle_with_duplicates(
            [generate_row(LOG_RECORD_VALUES) for _ in range(150)]
        ),
        "harvest_queries": [
            generate_row({"source": SOURCES[:3], "keyword": BLANKS}, query_no=n)
            for n in range(1, 8)
        ],
        "keyword_terms": [
            (number, *term) for number, term in enumerate(TERMS + EXTRA_TERMS)
        ],
        "sector_rules": [
            (9, "finance", "title", "(budget|tax$| i$)"),
            (2, "politics", "organization", "pac$|(of|the) varwick"),
            (5, "technology", "title", "(entry.?level)"),
        ],
        "cleanup_rules": RULES,
    }
    job_action_values = ACTION_VALUES | {
        "job_id": ["gone", *(posting["id"] for posting in tables["jobs"][:40])]
    }
    return tables | {
        "subscribers": [
            generate_row({"created_at": WEEK_BOUNDARIES}, **subscriber)
            for subscriber in tables["subscribers"]
        ],
        "job_actions": shuffle_with_duplicates(
            [generate_row(job_action_values, action_id=n) for n in range(900)]
        ),
    }
