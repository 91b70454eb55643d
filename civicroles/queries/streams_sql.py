"""DuckDB SQL equivalents of the final results of ``queries.streams``."""

from civicroles.queries.common_sql import IS_OPEN_AND_COVERED, OPENING_KEY, SOURCE_RANK
from civicroles.queries.feeds_sql import IS_PARSEABLE
from civicroles.queries.sync_sql import (
    AFTER_DAILY_SYNC,
    DEDUPLICATED_DAILY_POSTINGS,
    MERGED_WITH_DAILY_FEEDS,
    NEW_LOG_RECORDS,
)

MERGED_JOBS = f"""
    SELECT source, source_id, title, organization, organization_type, location_state, employment_type,
        salary_max, closing_date, sector, is_entry_level, is_active, created_at
    FROM {MERGED_WITH_DAILY_FEEDS}"""

RUN_METRICS = f"""
    WITH written AS (SELECT run_date, source, source_id FROM ({DEDUPLICATED_DAILY_POSTINGS})),
    fates AS (
        SELECT run_date, source, is_active, NOT EXISTS (
                SELECT 1 FROM (SELECT * FROM written UNION ALL SELECT DATE '0001-01-01', source, source_id FROM jobs) e
                WHERE e.source = w.source AND e.source_id = w.source_id AND e.run_date < w.run_date) AS is_first
        FROM written w JOIN ({AFTER_DAILY_SYNC}) USING (source, source_id))
    SELECT run_date, source, jobs_fetched, jobs_new, unreadable,
        count(*) FILTER (is_first) AS first_seen, count(*) FILTER (is_active) AS still_active
    FROM ({NEW_LOG_RECORDS}) LEFT JOIN fates USING (run_date, source) WHERE source <> 'careerjet' GROUP BY ALL"""

FIRST_FETCHES = """
    SELECT DISTINCT ON (run_date, source, source_id)
        run_date, source, source_id, row_no, fetched_at, title, organization
    FROM incoming_jobs WHERE source_id <> '' ORDER BY row_no"""

HOURLY_VOLUME = f"""
    SELECT source, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
        count(*) AS deliveries, count(DISTINCT item_id) AS item_count,
        count(DISTINCT item_id) FILTER (NOT {IS_PARSEABLE}) AS unreadable
    FROM feed_items GROUP BY 1, 2"""

DEDUPLICATED_POSTINGS = f"""
    SELECT md5({OPENING_KEY}) AS group_key, source, source_id, row_no,
        max(fetched_at) OVER (PARTITION BY group_key) AS last_seen_at
    FROM incoming_jobs WHERE source_id <> ''
    QUALIFY row_number() OVER (PARTITION BY group_key ORDER BY {SOURCE_RANK}, fetched_at, row_no) = 1"""

LEVEL_TOP_PICKS = f"""
    SELECT organization_type, CAST(row_number() OVER (
            PARTITION BY organization_type ORDER BY closing_date DESC NULLS LAST, source, source_id) AS INTEGER) AS pos,
        source, source_id, title, closing_date
    FROM (SELECT * FROM incoming_jobs WHERE source_id <> ''
        QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY run_date DESC, row_no) = 1)
    WHERE organization_type IN ('federal', 'state', 'local') AND {IS_OPEN_AND_COVERED}
    QUALIFY pos <= 10"""
