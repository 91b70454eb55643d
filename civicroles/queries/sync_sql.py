"""DuckDB SQL equivalents of ``queries.sync``."""

from civicroles.queries.common_sql import (
    IS_BLOCKLISTED,
    INCOMING_ENTRY_LEVEL,
    TITLE_SECTOR,
)
from civicroles.queries.feeds_sql import (
    ALL_POSTINGS,
    DAILY_POSTINGS,
    LEGACY_POSTINGS,
    ON_DEMAND_POSTINGS,
    IS_PARSEABLE,
)
from civicroles.queries.maintenance_sql import (
    AFTER_LEGACY_SYNC_STEPS,
    AFTER_SYNC_STEPS,
    chain_steps,
)

_MERGE_COLUMNS = """title organization organization_type description qualifications location_city location_state
    location_country is_remote employment_type salary_min salary_max salary_basis pay_grade schedule job_category
    hiring_path application_url posted_date closing_date raw_data fingerprint is_active sector is_entry_level""".split()

_QUALIFY_FIRST_PER_RUN = (
    "QUALIFY row_no = min(row_no) OVER (PARTITION BY run_date, source, source_id)"
)


def _to_incoming_schema(postings: str) -> str:
    return f"""((SELECT * FROM incoming_jobs LIMIT 0)
        UNION ALL BY NAME (SELECT *, item_id AS row_no FROM ({postings})))"""


def _winners(incoming: str) -> str:
    return f"""SELECT *, true AS is_active, {TITLE_SECTOR} AS sector, {INCOMING_ENTRY_LEVEL} AS is_entry_level
        FROM (SELECT DISTINCT * FROM {incoming}) WHERE source_id <> '' AND NOT {IS_BLOCKLISTED} {_QUALIFY_FIRST_PER_RUN}"""


def _union_stored_and_incoming(deduped_incoming: str) -> str:
    """Union stored and deduplicated incoming rows, giving stored rows a sentinel date earlier than any run."""
    return f"((SELECT *, DATE '0001-01-01' AS run_date FROM jobs) UNION ALL BY NAME ({deduped_incoming}))"


def _merged(deduped_incoming: str) -> str:
    latest_exprs = ", ".join(
        f"arg_max({column}, run_date) AS {column}" for column in _MERGE_COLUMNS
    )
    return f"""(SELECT source, source_id, {latest_exprs}, max(experience_level) AS experience_level,
            coalesce(max(id), CAST(CAST(md5(concat_ws(':', length(source), source, source_id)) AS UUID) AS VARCHAR))
                AS id,
            CASE WHEN count(id) > 0 THEN max(created_at) ELSE arg_min(fetched_at, run_date) END AS created_at,
            max(updated_at) AS updated_at
        FROM {_union_stored_and_incoming(deduped_incoming)} GROUP BY source, source_id)"""


def _latest_values(condition: str) -> str:
    return (
        "row("
        + ", ".join(
            f"arg_max(l.{column}, l.run_date) FILTER ({condition})"
            for column in _MERGE_COLUMNS
        )
        + ")"
    )


# The upsert outcome (inserted, updated or unchanged) of each valid, deduplicated row in incoming_jobs.
_UPSERT_EFFECTS = f"""(
    SELECT w.source, w.source_id, w.run_date, w.fetched_at, CASE
            WHEN count(*) = 1 THEN 'inserted'
            WHEN {_latest_values("l.run_date < w.run_date")} IS DISTINCT FROM {_latest_values("true")} THEN 'updated'
            ELSE 'unchanged' END AS effect,
        arg_max(l.is_active, l.run_date) FILTER (l.run_date < w.run_date) AS was_active
    FROM ({_winners("incoming_jobs")}) w JOIN {_union_stored_and_incoming(_winners("incoming_jobs"))} l
        ON l.source = w.source AND l.source_id = w.source_id AND l.run_date <= w.run_date
    GROUP BY 1, 2, 3, 4)"""

UPSERTED_JOBS = f"""
    SELECT source, source_id, id, title, organization, organization_type, description, location_state,
        employment_type, salary_min, salary_max, application_url, closing_date, fingerprint, sector,
        is_entry_level, experience_level, is_active, created_at, coalesce(changed_at, updated_at) AS updated_at
    FROM {_merged(_winners("incoming_jobs"))} LEFT JOIN (
        SELECT source, source_id, arg_max(fetched_at, run_date) AS changed_at
        FROM {_UPSERT_EFFECTS} WHERE effect <> 'unchanged' GROUP BY 1, 2) USING (source, source_id)"""

UPSERT_OUTCOMES = f"""
    WITH fates AS (
        SELECT run_date, source, was_active, CASE
            WHEN coalesce(source_id, '') = '' THEN 'no_id' WHEN blocked THEN 'blocked'
            WHEN row_no > min(row_no) OVER (PARTITION BY run_date, source, source_id, blocked) THEN 'duplicate'
            ELSE effect END AS fate
        FROM (SELECT DISTINCT run_date, source, source_id, row_no, {IS_BLOCKLISTED} AS blocked FROM incoming_jobs)
        LEFT JOIN {_UPSERT_EFFECTS} USING (run_date, source, source_id))
    SELECT run_date, source, count(*) AS received,
        count(*) FILTER (fate = 'no_id') AS no_id, count(*) FILTER (fate = 'blocked') AS blocked,
        count(*) FILTER (fate = 'duplicate') AS duplicate, count(*) FILTER (fate = 'inserted') AS inserted,
        count(*) FILTER (fate = 'updated') AS updated, count(*) FILTER (fate = 'unchanged') AS unchanged,
        count(*) FILTER (fate = 'updated' AND was_active IS NOT true) AS reactivated
    FROM fates GROUP BY run_date, source"""

DEDUPLICATED_DAILY_POSTINGS = _winners(_to_incoming_schema(DAILY_POSTINGS))

MERGED_WITH_DAILY_FEEDS = _merged(DEDUPLICATED_DAILY_POSTINGS)

_SYNC_RESULT_COLUMNS = """source, source_id, title, organization, organization_type, location_state, employment_type,
    salary_max, closing_date, sector, is_entry_level, experience_level, is_active, created_at"""

AFTER_DAILY_SYNC = chain_steps(
    AFTER_SYNC_STEPS, _SYNC_RESULT_COLUMNS, MERGED_WITH_DAILY_FEEDS
)

TABLE_AFTER_DAILY_SYNC = chain_steps(
    AFTER_SYNC_STEPS,
    f"id, source, source_id, {', '.join(_MERGE_COLUMNS)}, experience_level, created_at, updated_at",
    MERGED_WITH_DAILY_FEEDS,
)

CHANGED_BY_ON_DEMAND_SYNC = f"""
    SELECT *, CASE WHEN EXISTS (SELECT 1 FROM jobs j WHERE j.source = c.source AND j.source_id = c.source_id)
        THEN 'updated' ELSE 'inserted' END AS change_type
    FROM (({chain_steps(AFTER_SYNC_STEPS, _SYNC_RESULT_COLUMNS, _merged(_winners(_to_incoming_schema(ON_DEMAND_POSTINGS))))})
        EXCEPT SELECT {_SYNC_RESULT_COLUMNS} FROM jobs) c"""

AFTER_LEGACY_SYNC = chain_steps(
    AFTER_LEGACY_SYNC_STEPS,
    """source, source_id, title, organization, organization_type, location_state, is_remote, employment_type,
        salary_max, salary_basis, sector, experience_level, is_active, created_at""",
    _merged(
        f"SELECT * EXCLUDE (fingerprint), true AS is_active FROM {_to_incoming_schema(LEGACY_POSTINGS)} {_QUALIFY_FIRST_PER_RUN}"
    ),
)

NEW_LOG_RECORDS = f"""
    SELECT run_date, source, started_at, completed_at, coalesce(jobs_fetched, 0) AS jobs_fetched,
        coalesce(jobs_new, 0) AS jobs_new, CAST(0 AS BIGINT) AS jobs_updated, unreadable,
        CASE WHEN unreadable > 0 THEN ['unreadable items: ' || unreadable] ELSE [] END AS errors
    FROM (SELECT run_date, source, min(fetched_at) AS started_at, max(fetched_at) AS completed_at,
            count(DISTINCT item_id) FILTER (NOT {IS_PARSEABLE}) AS unreadable
        FROM feed_items
        WHERE source IN ('usajobs', 'jooble', 'adzuna', 'google_jobs', 'findwork', 'jobicy', 'idealist', 'careerjet')
        GROUP BY 1, 2)
    LEFT JOIN (SELECT run_date, source, count(*) AS jobs_fetched,
            count(DISTINCT source_id) FILTER (NOT blocked) AS jobs_new
        FROM (SELECT *, {IS_BLOCKLISTED} AS blocked FROM ({ALL_POSTINGS})) GROUP BY 1, 2) USING (run_date, source)"""

FEED_HEALTH = """
    WITH runs AS (SELECT DISTINCT *, len(errors) > 0 AS failed FROM sync_log)
    SELECT source, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
        count(*) FILTER (NOT failed AND runs.jobs_fetched = 0) AS empty_runs,
        CAST(sum(jobs_fetched) AS BIGINT) AS jobs_fetched,
        sum(epoch_us(completed_at) - epoch_us(started_at)) / count(*) / 1e6 AS mean_seconds,
        list_max(list_transform(string_split(
            string_agg(CASE WHEN failed THEN 'x' ELSE ' ' END, '' ORDER BY started_at, completed_at, failed), ' '),
            lambda streak: length(streak))) AS longest_failure_streak,
        max(completed_at) FILTER (NOT failed) AS last_success_at
    FROM runs GROUP BY source"""

POSTING_VERSIONS = f"""
    WITH runs AS (SELECT DISTINCT * FROM incoming_jobs WHERE source_id <> '' {_QUALIFY_FIRST_PER_RUN}),
    states AS (
        SELECT r.source, r.source_id, r.run_date, arg_max(e.title, e.run_date) AS title,
            arg_max(e.salary_max, e.run_date) AS salary_max, arg_max(e.closing_date, e.run_date) AS closing_date
        FROM runs r JOIN runs e ON e.source = r.source AND e.source_id = r.source_id AND e.run_date <= r.run_date
        GROUP BY 1, 2, 3),
    starts AS (
        SELECT * FROM states QUALIFY row(true, title, salary_max, closing_date) IS DISTINCT FROM
            lag(row(true, title, salary_max, closing_date)) OVER (PARTITION BY source, source_id ORDER BY run_date))
    SELECT source, source_id, CAST(row_number() OVER by_run AS INTEGER) AS version_no, title, salary_max,
        closing_date, run_date AS valid_from, lead(run_date) OVER by_run AS valid_to
    FROM starts WINDOW by_run AS (PARTITION BY source, source_id ORDER BY run_date)"""
