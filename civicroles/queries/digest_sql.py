"""DuckDB SQL equivalents of the queries in ``queries.digest``."""

from civicroles.queries.common_sql import NOW, IS_OPEN_AND_COVERED

_ELIGIBLE_JOBS = f"(SELECT * FROM jobs WHERE is_active AND {IS_OPEN_AND_COVERED})"
_PICK_ORDER = "closing_date DESC NULLS LAST, id"


def _row_number(order_by: str, partition_by: str = "true") -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER)"


def _area_to_keyword(area: str) -> str:
    return f"""CASE {area} WHEN 'comms' THEN 'communications' WHEN 'finance' THEN 'budget'
        WHEN 'legal' THEN 'attorney' ELSE lower({area}) END"""


_RADAR = f"""(SELECT {_row_number("closing_date, id")} AS pos, * FROM {_ELIGIBLE_JOBS}
    WHERE regexp_matches(lower(title), 'fellow|intern(ship| )') AND closing_date < {NOW} + INTERVAL 1440 HOURS
    QUALIFY pos <= 4)"""

_LATEST_PICKS = f"""(SELECT {_row_number("created_at DESC NULLS FIRST, id")} AS pos, *
    FROM network_picks WHERE NOT included QUALIFY pos <= 5)"""

_QUOTA_PICKS = " UNION ALL ".join(
    f"""(SELECT '{segment}' AS segment, {quota_index} AS quota, * FROM {_ELIGIBLE_JOBS}
        WHERE {condition} ORDER BY {_PICK_ORDER} LIMIT {limit})"""
    for quota_index, (segment, condition, limit) in enumerate(
        [
            ("federal", "organization_type = 'federal'", 10),
            ("state_local", "organization_type = 'state'", 5),
            ("state_local", "organization_type = 'local'", 5),
            ("all", "true", 10),
        ]
    )
)
_TOP_PICKS = f"""(SELECT {_row_number(f"quota, {_PICK_ORDER}", "segment")} AS pos, * FROM ({_QUOTA_PICKS}) q
    WHERE NOT EXISTS (SELECT 1 FROM {_RADAR} r WHERE r.application_url IS NOT DISTINCT FROM q.application_url))"""

RADAR = (
    f"SELECT pos, id, title, organization, closing_date, application_url FROM {_RADAR}"
)

TOP_PICKS = f"SELECT segment, pos, id, title, organization_type, closing_date, application_url FROM {_TOP_PICKS}"

LATEST_PICKS = f"SELECT pos, id, title, agency_org, location, url, notes, source_note, created_at FROM {_LATEST_PICKS}"

PICKS_OF_THE_WEEK = """
    SELECT id, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS pos, title, agency_org, location,
        source_note, url
    FROM network_picks WHERE digest_week = DATE '2026-03-16'"""

PICKS_AFTER_SEND = f"""
    SELECT id, marked OR included AS included, CASE WHEN marked THEN {NOW} ELSE updated_at END AS updated_at, marked
    FROM (SELECT *, id IN (SELECT id FROM {_LATEST_PICKS}) AS marked FROM network_picks)"""

FORMATTED_LINES = """
    SELECT id, location_text, salary_text, closing_text,
        concat(organization, ' — ', location_text, ' | ' || nullif(salary_text, ''), ' | ' || nullif(closing_text, ''))
            AS detail
    FROM (SELECT id, organization,
            concat_ws(', ', nullif(location_city, ''), coalesce(code, nullif(location_state, ''))) AS location_text,
            CASE WHEN salary_min <> 0 AND salary_max <> 0 THEN format('${:,} - ${:,}',
                CAST(trunc(salary_min) AS BIGINT), CAST(trunc(salary_max) AS BIGINT)) ELSE '' END AS salary_text,
            coalesce(strftime(timezone('UTC', closing_date), 'Closes %b %d'), '') AS closing_text
        FROM jobs LEFT JOIN us_states ON code = upper(location_state) WHERE is_active)"""

_SEGMENTS = "unnest(['federal', 'state_local', 'all'])"
_HEADING_NO = """CASE WHEN organization_type = 'federal' THEN 1
    WHEN organization_type IN ('state', 'local') THEN 2 ELSE 3 END"""

DIGEST_ENTRIES = f"""
    WITH lines AS ({FORMATTED_LINES})
    SELECT segment, 'top_picks' AS section_name, {_row_number(f"{_HEADING_NO}, t.pos", "segment")} AS pos,
        ['Federal', 'State & Local', 'Other'][{_HEADING_NO}] AS heading, id, coalesce(title, '') AS title, detail,
        coalesce(application_url, '') AS url
    FROM {_TOP_PICKS} t JOIN lines USING (id)
    UNION ALL SELECT {_SEGMENTS}, 'network', pos, '', id, title, concat(agency_org, ' — ' || nullif(location, '')),
        coalesce(url, '')
    FROM {_LATEST_PICKS}
    UNION ALL SELECT {_SEGMENTS}, 'radar', pos, '', id, title,
        concat(organization, ' — ', location_text, ' | ', closing_text), coalesce(application_url, '')
    FROM {_RADAR} JOIN lines USING (id)"""

PLACEHOLDER_VALUES = f"""
    WITH postings AS (
        SELECT * FROM {_TOP_PICKS} JOIN ({FORMATTED_LINES}) USING (id) WHERE pos <= 2 AND segment <> 'all'),
    slots(slot, fields, slot_values) AS (
        SELECT if(segment = 'federal', 'S1_F', 'S1_L') || pos,
            ['TITLE', 'URL', 'AGENCY', 'SNIPPET', 'LOCATION', 'SALARY', 'DEADLINE',
                if(segment = 'federal', 'GRADE', 'LEVEL')],
            [title, application_url, organization, left(description, 120), location_text, salary_text,
                closing_text[8:], if(segment = 'federal', pay_grade, organization_type)]
        FROM postings
        UNION ALL SELECT 'S2_' || pos, ['TITLE', 'URL', 'ORG', 'LOCATION', 'SNIPPET', 'SOURCE_NOTE'],
            [title, url, agency_org, location, notes, source_note]
        FROM {_LATEST_PICKS} WHERE pos <= 3
        UNION ALL SELECT 'S3_' || pos, ['TITLE', 'URL', 'ORG', 'BODY'],
            [title, application_url, organization, left(description, 120)]
        FROM {_RADAR} WHERE pos <= 2)
    SELECT slot || '_' || unnest(fields) AS placeholder, coalesce(unnest(slot_values), '') AS slot_value FROM slots
    UNION ALL SELECT 'WEEK_OF', 'March 16, 2026'
    UNION ALL SELECT 'S1_COUNT', CAST(count(*) AS VARCHAR) FROM postings
    UNION ALL SELECT 'S1_TOTAL_COUNT', CAST(count(*) AS VARCHAR) FROM jobs
        WHERE is_active AND posted_date BETWEEN {NOW} - INTERVAL 168 HOURS AND {NOW}"""

SUBSCRIBER_COUNTS = """
    WITH active AS (SELECT * FROM subscribers WHERE is_active)
    SELECT 'total' AS dimension, '' AS label, count(*) AS n FROM active
    UNION ALL SELECT 'gov_level', label, count(*) FROM (SELECT unnest(gov_levels) AS label FROM active) GROUP BY 2
    UNION ALL SELECT 'func_area', label, count(*) FROM (SELECT unnest(func_areas) AS label FROM active) GROUP BY 2
    UNION ALL SELECT 'school', school, count(*) FROM active WHERE school <> '' GROUP BY 2"""

SUBSCRIBER_LISTS = f"""
    SELECT subscriber_id, {_row_number(_PICK_ORDER, "subscriber_id")} AS pos, id, title, closing_date
    FROM (SELECT subscriber_id, list_filter(coalesce(gov_levels, []), lambda l: l <> '') AS levels,
            list_filter(coalesce(func_areas, []), lambda a: a <> '') AS areas
        FROM subscribers WHERE is_active)
    JOIN {_ELIGIBLE_JOBS}
        ON (len(levels) = 0 OR len(list_filter(levels, lambda l:
            if(l = 'fellowship', title ILIKE '%fellow%', l = organization_type))) > 0)
        AND (len(areas) = 0 OR len(list_filter(areas, lambda a: contains(lower(title), {_area_to_keyword("a")}))) > 0)
    QUALIFY pos <= 10"""

LISTS_PER_PREFERENCE = f"""
    SELECT organization_type AS gov_level, func_area, code AS state_code,
        {_row_number(_PICK_ORDER, "organization_type, func_area, code")} AS pos, id, title, closing_date
    FROM (SELECT *, unnest(['policy', 'operations', 'technology', 'comms', 'finance', 'legal']) AS func_area
        FROM {_ELIGIBLE_JOBS} WHERE organization_type IN ('federal', 'state', 'local'))
    JOIN us_states ON code = location_state
    WHERE contains(lower(title), {_area_to_keyword("func_area")}) QUALIFY pos <= 10"""

FEDERAL_POLICY_SHORTLIST = f"""
    SELECT {_row_number(_PICK_ORDER)} AS pos, id, title, organization, location_state, closing_date, application_url
    FROM {_ELIGIBLE_JOBS} WHERE organization_type = 'federal' AND title ILIKE '%policy%' QUALIFY pos <= 10"""
