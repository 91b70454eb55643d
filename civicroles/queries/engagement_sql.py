"""DuckDB SQL equivalents of the queries in ``queries.engagement``."""

from civicroles.queries.common_sql import NOW

_FIRST_ACTIONS = """(
    SELECT subscriber_id, job_id, coalesce(school, '') AS school,
        min(acted_at) FILTER (action = 'saved') AS saved_at, min(acted_at) FILTER (action = 'applied') AS applied_at
    FROM job_actions JOIN subscribers USING (subscriber_id) WHERE action IN ('saved', 'applied') GROUP BY 1, 2, 3)"""

TRACKED_APPLICATIONS = f"""
    SELECT subscriber_id, job_id, CASE WHEN applied_at IS NULL THEN 'saved' ELSE 'applied' END AS stage,
        saved_at, applied_at, title, organization, closing_date, CASE
            WHEN id IS NULL THEN 'gone' WHEN closing_date < {NOW} THEN 'closed'
            WHEN is_active IS NOT true THEN 'inactive'
            WHEN closing_date <= {NOW} + INTERVAL 168 HOUR THEN 'closing_soon' ELSE 'open' END AS posting_status
    FROM {_FIRST_ACTIONS} LEFT JOIN jobs ON id = job_id"""

WEEKLY_ENGAGEMENT = f"""
    WITH events AS (
        SELECT school, subscriber_id, saved_at AS acted_at, true AS is_save, applied_at >= saved_at AS converted
        FROM {_FIRST_ACTIONS}
        UNION ALL SELECT school, subscriber_id, applied_at, false, false FROM {_FIRST_ACTIONS}),
    weeks AS (
        SELECT school, CAST(date_trunc('week', make_timestamp(epoch_us(acted_at))) AS DATE) AS week_start,
            count(DISTINCT subscriber_id) AS engaged, count(*) FILTER (is_save) AS saves,
            count(*) FILTER (NOT is_save) AS applications, count(*) FILTER (converted) AS converted_saves
        FROM events WHERE acted_at IS NOT NULL GROUP BY 1, 2)
    SELECT school, week_start, (
            SELECT count(*) FROM subscribers s WHERE coalesce(s.school, '') = w.school
                AND (created_at IS NULL OR make_timestamp(epoch_us(created_at)) < week_start + 7)) AS signed_up,
        engaged, saves, applications, converted_saves
    FROM weeks w"""
