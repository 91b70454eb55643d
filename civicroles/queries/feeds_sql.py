"""DuckDB SQL equivalents of the queries in ``queries.feeds``.

DuckDB has no XML parser, so RSS is parsed with regular expressions that only support flat items.
"""

from civicroles.queries.common_sql import (
    IS_BLOCKLISTED,
    INCOMING_ENTRY_LEVEL,
    TITLE_SECTOR,
    concat_lower,
    org_type,
    state_code,
    trim_whitespace,
)

IS_PARSEABLE = """coalesce(CASE
    WHEN source IN ('jobicy', 'idealist') THEN regexp_full_match(payload, '(?s)<item>.*</item>')
    WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)"""


def _select_feed_items(feed: str) -> str:
    return f"""(SELECT DISTINCT item_id, source, run_date, fetched_at, CASE WHEN {IS_PARSEABLE} THEN payload END AS p
        FROM feed_items WHERE source = '{feed}' AND {IS_PARSEABLE})"""


def _json_value(path: str) -> str:
    return f"json_extract_string(p, '$.{path}')"


def _json_value_or_empty(path: str) -> str:
    return f"coalesce({_json_value(path)}, '')"


def _decode_xml(xml: str) -> str:
    return f"""CASE WHEN starts_with({xml}, '<![CDATA[') THEN {xml}[10:-4] ELSE
        replace(replace(replace(replace({xml}, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') END"""


def _extract_xml_element(tag: str) -> str:
    return _decode_xml(f"regexp_extract(p, '(?s)<{tag}(?: [^>]*)?>(.*?)</{tag}>', 1)")


def _strip_html(html: str) -> str:
    return trim_whitespace(f"regexp_replace({html}, '<[^>]+>', '', 'g')")


def _parse_city(location: str) -> str:
    return trim_whitespace(f"split_part({location}, ',', 1)")


def _parse_state(parts: str) -> str:
    return f"""(SELECT arg_min(code, place) FROM (
        SELECT place, {state_code("piece")} AS code FROM unnest({parts}) WITH ORDINALITY AS u(piece, place)
        WHERE place > 1))"""


def _parse_location(location: str, fallback_state: str = "NULL") -> str:
    state = _parse_state(f"string_split({location}, ',')")
    return f"{_parse_city(location)} AS location_city, coalesce({state}, {fallback_state}, '') AS location_state"


def _parse_salary(text: str, weeks: bool = False) -> str:
    amounts = rf"""list_transform(
        list_filter(regexp_extract_all({text}, '[0-9,]+\.?[0-9]*'), lambda a: regexp_matches(a, '[0-9]')),
        lambda a: CAST(replace(a, ',', '') AS DOUBLE))"""
    return f"""list_min({amounts}) AS salary_min, list_max({amounts}) AS salary_max,
        CASE WHEN len({amounts}) = 0 THEN NULL WHEN {text} ILIKE '%hour%' THEN 'hourly'
            WHEN {text} ILIKE '%month%' THEN 'monthly' WHEN {weeks} AND {text} ILIKE '%week%' THEN 'weekly'
            ELSE 'annual' END AS salary_basis"""


def _parse_timestamp(text: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"T\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{date_pattern}({time_pattern})?') THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMP))
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)') THEN TRY_CAST({text} AS TIMESTAMPTZ)
        ELSE try_strptime(replace(({text})[6:], 'GMT', '+0000'), '%d %b %Y %H:%M:%S %z') END"""


def _has_public_sector_term(text: str) -> str:
    return f"EXISTS (SELECT 1 FROM keyword_terms WHERE list_name = 'public' AND contains({text}, term))"


_IS_PUBLIC_SECTOR = _has_public_sector_term(
    concat_lower("raw_title", "organization", "whole")
)
_ORG_TYPE_TEXT = concat_lower("organization", "raw_title", "whole")
_EMPLOYMENT_TYPE_FROM_TITLE = (
    "CASE WHEN raw_title ILIKE '%intern%' THEN 'internship' ELSE 'full_time' END"
)
_FINGERPRINT = (
    "md5("
    + " || '|' || ".join(
        f"lower({trim_whitespace(column)})"
        for column in ("raw_title", "organization", "location_state")
    )
    + ")"
)


def _postings(
    feed: str, columns: str, predicate: str, dedup_key: str, org_type_expr: str
) -> str:
    return f"""SELECT * EXCLUDE (raw_title, whole), {org_type_expr} AS organization_type, {_FINGERPRINT} AS fingerprint
        FROM (SELECT item_id, source, run_date, fetched_at, {columns} FROM {_select_feed_items(feed)})
        WHERE {predicate} QUALIFY item_id = min(item_id) OVER (PARTITION BY run_date, {dedup_key})"""


def _usajobs() -> str:
    job = "MatchedObjectDescriptor"
    details = "MatchedObjectDescriptor.UserArea.Details"
    pay = f"{job}.PositionRemuneration[0]"
    hiring_path = f"{details}.HiringPath"
    schedule = f"""CASE json_type(p, '$.{details}.PositionSchedule[0]')
        WHEN 'OBJECT' THEN {_json_value(f"{details}.PositionSchedule[0].Name")}
        ELSE {_json_value(f"{details}.PositionSchedule[0]")} END"""
    columns = f"""{_json_value_or_empty(f"{job}.PositionID")} AS source_id,
        {_json_value_or_empty(f"{job}.PositionTitle")} AS raw_title, raw_title AS title,
        {_json_value_or_empty(f"{job}.OrganizationName")} AS organization,
        {_strip_html(_json_value_or_empty(f"{job}.QualificationSummary"))} AS whole, whole AS description, whole AS qualifications,
        {_json_value_or_empty(f"{job}.PositionLocation[0].CityName")} AS location_city,
        {_json_value_or_empty(f"{job}.PositionLocation[0].CountrySubDivisionCode")} AS location_state, 'US' AS location_country,
        lower({_json_value_or_empty(f"{details}.TeleworkEligible")}) IN ('true', 'yes', '1') AS is_remote,
        CASE WHEN {schedule} ILIKE '%part%' THEN 'part_time' WHEN {schedule} ILIKE '%intern%' THEN 'internship'
            ELSE 'full_time' END AS employment_type,
        nullif(TRY_CAST({_json_value(f"{pay}.MinimumRange")} AS DOUBLE), 0) AS salary_min,
        nullif(TRY_CAST({_json_value(f"{pay}.MaximumRange")} AS DOUBLE), 0) AS salary_max,
        coalesce({_json_value(f"{pay}.Description")}, 'Per Year') AS salary_basis,
        'GS-' || nullif({_json_value(f"{details}.LowGrade")}, '') AS pay_grade,
        coalesce({_json_value(f"{details}.PositionOfferingType[0].Name")},
            {_json_value_or_empty(f"{details}.PositionOfferingType")}) AS schedule,
        CASE WHEN {_json_value_or_empty(hiring_path)} IN ('', '[]') THEN NULL
            WHEN json_type(p, '$.{hiring_path}') = 'ARRAY' THEN {_json_value(f"{hiring_path}[*]")}
            ELSE [{_json_value(hiring_path)}] END AS hiring_path,
        {_json_value_or_empty(f"{job}.ApplyURI[0]")} AS application_url,
        {_parse_timestamp(_json_value_or_empty(f"{job}.PublicationStartDate"))} AS posted_date,
        {_parse_timestamp(_json_value_or_empty(f"{job}.ApplicationCloseDate"))} AS closing_date"""
    return _postings("usajobs", columns, "source_id <> ''", "item_id", "'federal'")


def _jooble(org_type_list: str = "org_type", legacy: bool = False) -> str:
    columns = f"""{_json_value_or_empty("link")} AS application_url,
        coalesce(nullif({_json_value_or_empty("id")}, ''), md5(application_url)) AS source_id,
        {_json_value_or_empty("title")} AS raw_title, raw_title AS title, {_json_value_or_empty("company")} AS organization,
        {_strip_html(_json_value_or_empty("snippet"))} AS whole, whole AS description,
        {_parse_location(_json_value_or_empty("location"))}, 'US' AS location_country,
        raw_title ILIKE '%remote%' OR {_json_value_or_empty("location")} ILIKE '%remote%' AS is_remote,
        coalesce({_json_value("type")}, 'full_time') AS employment_type, {_parse_salary(_json_value_or_empty("salary"), legacy)},
        {_parse_timestamp(_json_value_or_empty("updated"))} AS posted_date"""
    predicate = f"application_url <> '' AND ({legacy} OR {_IS_PUBLIC_SECTOR})"
    return _postings(
        "jooble",
        columns,
        predicate,
        "application_url",
        org_type(_ORG_TYPE_TEXT, org_type_list),
    )


def _adzuna(org_type_list: str = "org_type") -> str:
    location = _json_value_or_empty("location.display_name")
    columns = f"""{_json_value_or_empty("id")} AS source_id, {_json_value_or_empty("title")} AS raw_title, {_strip_html("raw_title")} AS title,
        {_json_value_or_empty("company.display_name")} AS organization,
        {_strip_html(_json_value_or_empty("description"))} AS whole, whole AS description,
        {_parse_location(location, _parse_state(_json_value("location.area[*]")))}, 'US' AS location_country,
        raw_title ILIKE '%remote%' OR {location} ILIKE '%remote%' AS is_remote,
        CASE WHEN {_json_value_or_empty("contract_time")} = 'part_time' THEN 'part_time' ELSE {_EMPLOYMENT_TYPE_FROM_TITLE} END AS employment_type,
        CAST({_json_value("salary_min")} AS DOUBLE) AS salary_min, CAST({_json_value("salary_max")} AS DOUBLE) AS salary_max,
        'annual' AS salary_basis, {_json_value_or_empty("category.label")} AS job_category,
        nullif({_json_value_or_empty("contract_type")}, '') AS schedule, {_json_value_or_empty("redirect_url")} AS application_url,
        {_parse_timestamp(_json_value_or_empty("created"))} AS posted_date"""
    return _postings(
        "adzuna",
        columns,
        "source_id <> ''",
        "source_id",
        org_type(_ORG_TYPE_TEXT, org_type_list),
    )


def _google_jobs(org_type_list: str = "org_type") -> str:
    columns = f"""{_json_value_or_empty("title")} AS raw_title, raw_title AS title, {_json_value_or_empty("company_name")} AS organization,
        md5(raw_title || organization || {_json_value_or_empty("location")}) AS source_id,
        {_json_value_or_empty("description")} AS whole, left(whole, 2000) AS description,
        {_parse_location(_json_value_or_empty("location"))}, 'US' AS location_country,
        {_json_value_or_empty("detected_extensions.work_from_home")} = 'true' AS is_remote,
        CASE WHEN {_json_value_or_empty("detected_extensions.schedule_type")} ILIKE '%part%' THEN 'part_time'
            ELSE {_EMPLOYMENT_TYPE_FROM_TITLE} END AS employment_type,
        CAST({_json_value("detected_extensions.salary_min")} AS DOUBLE) AS salary_min,
        CAST({_json_value("detected_extensions.salary_max")} AS DOUBLE) AS salary_max,
        CASE WHEN salary_min <> 0 THEN 'annual' END AS salary_basis"""
    return _postings(
        "google_jobs",
        columns,
        "true",
        "raw_title || organization",
        org_type(_ORG_TYPE_TEXT, org_type_list),
    )


def _findwork() -> str:
    columns = f"""'findwork_' || {_json_value_or_empty("id")} AS source_id, {_json_value_or_empty("role")} AS raw_title, raw_title AS title,
        {_json_value_or_empty("company_name")} AS organization, {_strip_html(_json_value_or_empty("text"))} AS whole, left(whole, 2000) AS description,
        {_parse_location(_json_value_or_empty("location"))}, coalesce({_json_value("country_iso")}, 'US') AS location_country,
        {_json_value_or_empty("remote")} = 'true' AS is_remote,
        coalesce(regexp_replace(lower({_json_value("employment_type")}), '[- ]', '_', 'g'), 'full_time') AS employment_type,
        {_json_value_or_empty("url")} AS application_url, {_parse_timestamp(_json_value_or_empty("date_posted"))} AS posted_date"""
    predicate = "source_id <> 'findwork_' AND upper(location_country) IN ('US', 'UNITED STATES', '')"
    return _postings(
        "findwork", columns, predicate, "source_id", org_type(_ORG_TYPE_TEXT)
    )


def _jobicy() -> str:
    columns = f"""{_extract_xml_element("link")} AS application_url, 'jobicy_' || md5(application_url) AS source_id,
        {_extract_xml_element("title")} AS raw_title, raw_title AS title, '' AS organization,
        {_strip_html(_extract_xml_element("description"))} AS whole, left(whole, 2000) AS description,
        '' AS location_city, '' AS location_state, 'US' AS location_country, true AS is_remote,
        'full_time' AS employment_type, {_parse_timestamp(_extract_xml_element("pubDate"))} AS posted_date,
        list_filter(list_transform(regexp_extract_all(p, '(?s)<category>(.*?)</category>', 1),
            lambda c: {_decode_xml("c")}), lambda c: c <> '') AS categories"""
    return _postings(
        "jobicy",
        columns,
        _IS_PUBLIC_SECTOR,
        "item_id",
        org_type(concat_lower("raw_title", "whole")),
    )


def _idealist() -> str:
    title_parts = f"string_split({_extract_xml_element('title')}, ' | ')"
    columns = f"""{_extract_xml_element("link")} AS application_url, 'idealist_' || md5(application_url) AS source_id,
        CASE WHEN len({title_parts}) > 1 THEN {trim_whitespace(f"{title_parts}[1]")} ELSE {title_parts}[1] END AS raw_title,
        CASE WHEN len({title_parts}) > 1 THEN {trim_whitespace(f"{title_parts}[-1]")} ELSE '' END AS organization,
        raw_title AS title, {_strip_html(_extract_xml_element("description"))} AS whole, left(whole, 2000) AS description,
        {_parse_location(_extract_xml_element("job:location"))}, 'US' AS location_country,
        raw_title ILIKE '%remote%' OR whole ILIKE '%remote%' AS is_remote, {_EMPLOYMENT_TYPE_FROM_TITLE} AS employment_type,
        {_parse_timestamp(_extract_xml_element("pubDate"))} AS posted_date"""
    predicate = f"application_url <> '' AND {_IS_PUBLIC_SECTOR}"
    return _postings(
        "idealist", columns, predicate, "application_url", org_type(_ORG_TYPE_TEXT)
    )


def _careerjet(org_type_list: str = "org_type", legacy: bool = False) -> str:
    columns = f"""{_json_value_or_empty("url")} AS application_url, md5(application_url) AS source_id,
        {_json_value_or_empty("title")} AS raw_title, raw_title AS title, {_json_value_or_empty("company")} AS organization,
        {_strip_html(_json_value_or_empty("description"))} AS whole, whole AS description,
        {_parse_location(_json_value_or_empty("locations"))}, 'US' AS location_country,
        raw_title ILIKE '%remote%' OR ({legacy} AND {_json_value_or_empty("locations")} ILIKE '%remote%') AS is_remote,
        'full_time' AS employment_type, {_parse_timestamp(_json_value_or_empty("date"))} AS posted_date"""
    if legacy:
        columns += ", " + _parse_salary(_json_value_or_empty("salary"), weeks=True)
    org_type_expr = org_type(
        _ORG_TYPE_TEXT if legacy else concat_lower("organization", "raw_title"),
        org_type_list,
    )
    return _postings(
        "careerjet", columns, "application_url <> ''", "application_url", org_type_expr
    )


def _union_by_name(*feeds: str) -> str:
    return " UNION ALL BY NAME ".join(f"({feed_sql})" for feed_sql in feeds)


def _select_single_feed(feed_sql: str, extra_columns: str) -> str:
    return f"""SELECT item_id, run_date, source_id, title, organization, organization_type, description,
            location_city, location_state, location_country, is_remote, employment_type, {extra_columns}, fingerprint
        FROM ({feed_sql})"""


_SALARY_COLUMNS = "salary_min, salary_max, salary_basis"
_LINK_COLUMNS = "application_url, posted_date"

USAJOBS_POSTINGS = _select_single_feed(
    _usajobs(),
    f"{_SALARY_COLUMNS}, qualifications, pay_grade, schedule, hiring_path, {_LINK_COLUMNS}, closing_date",
)
JOOBLE_POSTINGS = _select_single_feed(_jooble(), f"{_SALARY_COLUMNS}, {_LINK_COLUMNS}")
ADZUNA_POSTINGS = _select_single_feed(
    _adzuna(), f"{_SALARY_COLUMNS}, job_category, schedule, {_LINK_COLUMNS}"
)
GOOGLE_JOBS_POSTINGS = _select_single_feed(_google_jobs(), _SALARY_COLUMNS)
FINDWORK_POSTINGS = _select_single_feed(_findwork(), _LINK_COLUMNS)
JOBICY_POSTINGS = _select_single_feed(_jobicy(), f"{_LINK_COLUMNS}, categories")
IDEALIST_POSTINGS = _select_single_feed(_idealist(), _LINK_COLUMNS)
CAREERJET_POSTINGS = _select_single_feed(_careerjet(), _LINK_COLUMNS)

ON_DEMAND_POSTINGS = _careerjet()
DAILY_POSTINGS = _union_by_name(
    _usajobs(),
    _jooble(),
    _adzuna(),
    _google_jobs(),
    _findwork(),
    _jobicy(),
    _idealist(),
)
ALL_POSTINGS = f"""
    SELECT item_id, run_date, source, fetched_at, source_id, title, organization, organization_type, description,
        qualifications, location_city, location_state, location_country, is_remote, employment_type, {_SALARY_COLUMNS},
        pay_grade, schedule, job_category, hiring_path, {_LINK_COLUMNS}, closing_date, fingerprint, categories
    FROM ({_union_by_name(DAILY_POSTINGS, ON_DEMAND_POSTINGS)})"""
LEGACY_POSTINGS = _union_by_name(
    _usajobs(),
    _jooble("org_type_old", legacy=True),
    _adzuna("org_type_old"),
    _google_jobs("org_type_old"),
    _careerjet("org_type_old", legacy=True),
)

# All items that pass their feed's filter, before deduplication.
_ACCEPTED_POSTINGS = ALL_POSTINGS.replace("QUALIFY item_id =", "QUALIFY item_id >=")

ITEM_OUTCOMES = f"""
    WITH firsts AS (SELECT item_id, source, run_date, source_id, {IS_BLOCKLISTED} AS blocked FROM ({ALL_POSTINGS}))
    SELECT i.item_id, i.source, i.run_date, a.source_id, CASE
        WHEN NOT i.readable THEN 'unreadable' WHEN a.item_id IS NULL THEN 'rejected'
        WHEN f.item_id IS NULL THEN 'repeated' WHEN f.blocked THEN 'blocked'
        WHEN EXISTS (SELECT 1 FROM firsts e WHERE NOT e.blocked AND e.item_id < f.item_id
            AND e.source = f.source AND e.run_date = f.run_date AND e.source_id = f.source_id) THEN 'duplicate'
        ELSE 'written' END AS outcome
    FROM (SELECT DISTINCT item_id, source, run_date, {IS_PARSEABLE} AS readable FROM feed_items) i
    LEFT JOIN ({_ACCEPTED_POSTINGS}) a ON a.item_id = i.item_id
    LEFT JOIN firsts f ON f.item_id = i.item_id"""


def _count_field_values(alias: str, fields: list[tuple[str, str]]) -> str:
    values_sql = " UNION ALL ".join(
        f"SELECT item_id, {expr} AS {alias} FROM {_select_feed_items(feed)}"
        for feed, expr in fields
    )
    return f"(SELECT {alias}, count(DISTINCT item_id) AS item_count FROM ({values_sql}) WHERE {alias} <> '' GROUP BY 1)"


_LOCATION_TEXTS = _count_field_values(
    "place_text",
    [
        *(
            (feed, _json_value_or_empty("location"))
            for feed in ("jooble", "google_jobs", "findwork")
        ),
        ("careerjet", _json_value_or_empty("locations")),
        ("adzuna", _json_value_or_empty("location.display_name")),
    ],
)
PARSED_LOCATIONS = f"""
    SELECT place_text, location_city AS city, location_state AS state, item_count
    FROM (SELECT *, {_parse_location("place_text")} FROM {_LOCATION_TEXTS})"""

PARSED_SALARIES = f"""
    SELECT salary_text, {_parse_salary("salary_text")}, item_count
    FROM {_count_field_values("salary_text", [("jooble", _json_value_or_empty("salary")), ("careerjet", _json_value_or_empty("salary"))])}"""

_DATE_TEXTS = _count_field_values(
    "date_text",
    [
        (
            "usajobs",
            _json_value_or_empty("MatchedObjectDescriptor.PublicationStartDate"),
        ),
        (
            "usajobs",
            _json_value_or_empty("MatchedObjectDescriptor.ApplicationCloseDate"),
        ),
        ("jooble", _json_value_or_empty("updated")),
        ("adzuna", _json_value_or_empty("created")),
        ("findwork", _json_value_or_empty("date_posted")),
        ("jobicy", _extract_xml_element("pubDate")),
        ("idealist", _extract_xml_element("pubDate")),
        ("careerjet", _json_value_or_empty("date")),
    ],
)
PARSED_DATES = f"SELECT date_text, {_parse_timestamp('date_text')} AS parsed_at, item_count FROM {_DATE_TEXTS}"

PLAIN_DESCRIPTIONS = " UNION ALL ".join(
    f"SELECT item_id, source, {_strip_html(_json_value_or_empty(path))} AS plain_text FROM {_select_feed_items(feed)}"
    for feed, path in [
        ("usajobs", "MatchedObjectDescriptor.QualificationSummary"),
        ("jooble", "snippet"),
        ("adzuna", "description"),
        ("careerjet", "description"),
        ("findwork", "text"),
    ]
)

PUBLIC_TERM_COUNTS = f"""
    SELECT id, term_count > 0 AS is_public, term_count FROM (
        SELECT id, (SELECT count(DISTINCT term) FROM keyword_terms WHERE list_name = 'public'
            AND contains({concat_lower("title", "organization", "description")}, term)) AS term_count
        FROM jobs)"""

INFERRED_ORG_TYPES = f"""
    SELECT id, inferred_type, organization_type IS DISTINCT FROM inferred_type AS differs
    FROM (SELECT *, {org_type(concat_lower("organization", "title", "description"))} AS inferred_type FROM jobs)"""

INFERRED_SECTORS = (
    f"SELECT DISTINCT row_no, {TITLE_SECTOR} AS sector FROM incoming_jobs"
)

INFERRED_ENTRY_LEVELS = f"SELECT DISTINCT row_no, {INCOMING_ENTRY_LEVEL} AS is_entry_level FROM incoming_jobs"

HARVEST_COVERAGE = """
    WITH planned AS (
        SELECT *, unnest((SELECT list(DISTINCT run_date) FROM feed_items)) AS run_date
        FROM harvest_queries WHERE source IN ('jooble', 'adzuna', 'careerjet'))
    SELECT g.run_date, g.query_no, g.page, g.source, g.keyword, g.location,
        count(DISTINCT i.item_id) FILTER (i.page = g.page) AS item_count, item_count = 0 AS is_gap,
        count(DISTINCT i.item_id) AS search_items
    FROM (SELECT *, unnest([1, 2]) AS page FROM planned) g
    LEFT JOIN feed_items i ON i.run_date = g.run_date AND i.query_no = g.query_no
    GROUP BY 1, 2, 3, 4, 5, 6"""
