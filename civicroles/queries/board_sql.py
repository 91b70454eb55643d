"""DuckDB reference SQL for the queries in ``queries.board`` with their default arguments."""

from civicroles.queries.common_sql import NOW, concat_lower, trim_whitespace

_FILTERS = {
    "organization_type": "organization_type IN ('federal', 'state', 'local')",
    "sector": "sector = 'public_health'",
    "state": "state = 'IL'",
}
_JOBS_WITH_STATE = """(SELECT *, (SELECT code FROM us_states WHERE location_state IN (code, state_name)) AS state
    FROM jobs WHERE is_active)"""

THIRD_PAGE_BY_CLOSING = """
    SELECT id, row_number() OVER (ORDER BY closing_date NULLS LAST, id) AS pos, title, organization,
        location_city, location_state, closing_date, count(*) OVER () AS total_count
    FROM jobs WHERE is_active QUALIFY pos BETWEEN 51 AND 75"""

FIRST_FILTERED_PAGE = f"""
    SELECT id, row_number() OVER (ORDER BY posted_date DESC NULLS FIRST, id) AS pos, title, organization,
        location_city, location_state, organization_type, salary_min, salary_max, posted_date, closing_date,
        count(*) OVER () AS total_count
    FROM {_JOBS_WITH_STATE} WHERE {" AND ".join(_FILTERS.values())} QUALIFY pos <= 25"""

FACET_COUNTS = " UNION ALL ".join(
    f"""SELECT '{facet}' AS facet, {facet} AS facet_value, count(*) AS postings, {facet_filter} AS selected
        FROM {_JOBS_WITH_STATE}
        WHERE {facet} IS NOT NULL AND {" AND ".join(condition for condition in _FILTERS.values() if condition != facet_filter)}
        GROUP BY {facet}"""
    for facet, facet_filter in _FILTERS.items()
)

PHRASE_MATCHES = f"""
    SELECT id, title, organization, contains({concat_lower("title")}, 'food s') AS in_title,
        contains({concat_lower("organization")}, 'food s') AS in_organization
    FROM jobs WHERE is_active AND (in_title OR in_organization)"""

EARLY_CAREER_POSTINGS = f"""
    SELECT id, title, organization, regexp_matches({concat_lower("title")}, 'fellow|pmf') AS is_fellowship,
        (is_entry_level OR employment_type = 'internship'
            OR regexp_matches(lower(title), 'entry[ -]level|junior|trainee|intern')) IS true AS is_entry
    FROM jobs WHERE is_active AND (is_fellowship OR is_entry)"""

REMOTE_FULL_TIME_POSTINGS = f"""
    SELECT id, title, organization, employment_type, location_state FROM jobs
    WHERE is_active AND is_remote AND regexp_full_match(lower({trim_whitespace("employment_type")}), 'full[-_ ]time')"""

CLOSING_SOON = f"""
    SELECT id, row_number() OVER (ORDER BY closing_date, id) AS pos, title, organization, closing_date
    FROM jobs WHERE is_active AND closing_date BETWEEN {NOW} AND {NOW} + INTERVAL 168 HOURS"""

PATTERN_MATCHES = """
    WITH fields AS (
        SELECT id, title, unnest([1, 2, 3, 4, 5]) AS place,
            unnest(['title', 'organization', 'description', 'location_city', 'location_state']) AS field,
            regexp_extract(unnest([title, organization, description, location_city, location_state]),
                '(?i)(flood|storm)[ -]?(control|water)|harbor (authority|clinics?)') AS found
        FROM jobs WHERE is_active)
    SELECT id, title, list(field ORDER BY place) AS matched_fields, arg_min(found, place) AS first_match
    FROM fields WHERE found <> '' GROUP BY id, title"""

POSITIONS_BY_SORT_ORDER = " UNION ALL ".join(
    f"""SELECT '{name}' AS sort_name, id, row_number() OVER (ORDER BY {order}, id) AS pos, (pos + 24) // 25 AS page_no
        FROM jobs WHERE is_active"""
    for name, order in [
        ("newest", "posted_date DESC NULLS FIRST"),
        ("closing", "closing_date NULLS LAST"),
        ("salary", "salary_max DESC NULLS FIRST"),
    ]
)
