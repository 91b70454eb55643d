"""DuckDB SQL equivalents of ``queries.reports``."""

from civicroles.queries.common_sql import (
    INCOMING_ENTRY_LEVEL,
    DEDUP_ORDER,
    NOW,
    OPENING_KEY,
    RULE_MATCH_CONDITION,
    TITLE_SECTOR,
    IS_ACTIVE_UNKNOWN_TYPE,
    concat_lower,
    org_type,
    trim_whitespace,
)
from civicroles.queries.maintenance_sql import AFTER_SYNC_STEPS, chain_steps

JOB_STATS = f"""
    SELECT 'total_jobs' AS metric, '' AS label, count(*) AS n, CAST(NULL AS TIMESTAMPTZ) AS completed_at FROM jobs
    UNION ALL SELECT 'active_jobs', '', count(*), NULL FROM jobs WHERE is_active
    UNION ALL SELECT 'closing_within_7_days', '', count(*), NULL FROM jobs
        WHERE is_active AND closing_date BETWEEN {NOW} AND {NOW} + INTERVAL 168 HOURS
    UNION ALL SELECT 'by_source', source, count(*), NULL FROM jobs WHERE is_active GROUP BY 2
    UNION ALL SELECT 'by_org_type', organization_type, count(*), NULL FROM jobs WHERE is_active GROUP BY 2
    UNION ALL (SELECT 'by_state', location_state, count(*), NULL FROM jobs
        WHERE is_active AND location_state <> '' GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 15)
    UNION ALL (SELECT 'last_sync', source, jobs_fetched, completed_at FROM sync_log
        ORDER BY 4 DESC, 2, 3 DESC LIMIT 1)"""

_TYPE_COUNTS = ", ".join(
    f"count(*) FILTER (is_active AND organization_type = '{org_type}') AS {org_type}_jobs"
    for org_type in ("federal", "state", "local", "nonprofit")
)
STATUS_COUNTS = f"""
    SELECT count(*) AS total_rows, count(*) FILTER (is_active) AS total_active,
        count(*) FILTER (NOT is_active) AS total_inactive, count(*) FILTER ({IS_ACTIVE_UNKNOWN_TYPE}) AS remaining_unknown,
        {_TYPE_COUNTS}, count(fingerprint) AS with_fingerprint, total_rows - with_fingerprint AS without_fingerprint,
        count(sector) FILTER (is_active) AS with_sector, count(*) FILTER (is_active AND is_entry_level) AS entry_level,
        remaining_unknown < 500 AS target_met
    FROM jobs"""

ACTIVE_BY_SOURCE = (
    "SELECT source, count(*) AS active_jobs FROM jobs WHERE is_active GROUP BY ALL"
)

TOP_COUNTRIES = """
    SELECT ifnull(upper(location_country), 'NULL/EMPTY') AS country, count(*) AS job_count
    FROM jobs WHERE is_active GROUP BY ALL ORDER BY job_count DESC, country LIMIT 20"""

UNKNOWN_SHARE = f"""
    SELECT source, count(*) AS unknown_count,
        floor(1000 * unknown_count / (SELECT count(*) FROM jobs WHERE {IS_ACTIVE_UNKNOWN_TYPE}) + 0.5) / 10 AS pct
    FROM jobs WHERE {IS_ACTIVE_UNKNOWN_TYPE} GROUP BY source"""

TOP_UNKNOWN_EMPLOYERS = f"""
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, organization) AS INTEGER) AS pos,
        organization, count(*) AS unknown_count
    FROM jobs WHERE {IS_ACTIVE_UNKNOWN_TYPE} AND organization <> '' GROUP BY organization QUALIFY pos <= 40"""

UNKNOWN_EMPLOYERS_BY_SOURCE = f"""
    SELECT CAST(row_number() OVER (ORDER BY source, count(*) DESC, organization NULLS FIRST) AS INTEGER) AS pos,
        source, organization, count(*) AS unknown_count
    FROM jobs WHERE {IS_ACTIVE_UNKNOWN_TYPE} AND source IN ('jooble', 'adzuna') GROUP BY 2, 3 QUALIFY pos <= 60"""

FREQUENT_PHRASES = f"""
    WITH texts AS (SELECT id, regexp_extract_all(lower(description), '[a-z0-9]+') AS words FROM jobs WHERE {IS_ACTIVE_UNKNOWN_TYPE})
    SELECT phrase, count(DISTINCT id) AS postings
    FROM (SELECT id, unnest(words) || ' ' || unnest(words[2:]) AS phrase FROM texts)
    WHERE phrase IS NOT NULL GROUP BY phrase HAVING 100 * postings >= (SELECT count(*) FROM texts)"""

RULE_HITS = f"""
    WITH fits AS (
        SELECT rule_no, id, min(rule_no) OVER (PARTITION BY id) AS first_rule, count(*) OVER (PARTITION BY id) AS rules
        FROM (SELECT * FROM jobs WHERE {IS_ACTIVE_UNKNOWN_TYPE}) j JOIN cleanup_rules r ON {RULE_MATCH_CONDITION})
    SELECT rule_no, pass_no, outcome, count(id) AS fitted,
        count(id) FILTER (first_rule = rule_no) AS decided, count(id) FILTER (rules = 1) AS sole
    FROM cleanup_rules LEFT JOIN fits USING (rule_no) GROUP BY 1, 2, 3"""

TERM_HITS = f"""
    SELECT term_no, label, term, count(text) AS hits,
        count(text) FILTER (regexp_matches(
            text, '(^|[^a-z0-9])' || regexp_escape(trim(term, ' ')) || '($|[^a-z0-9])')) AS word_hits,
        count(text) FILTER (organization_type = label) AS agreeing_hits
    FROM (SELECT * FROM keyword_terms WHERE list_name = 'org_type')
    LEFT JOIN (SELECT organization_type, {concat_lower("organization", "title", "description")} AS text FROM jobs)
        ON contains(text, term)
    GROUP BY 1, 2, 3"""

_NORMALIZED_EMPLOYER = f"lower({trim_whitespace('organization')})"

BLOCKED_EMPLOYERS = f"""
    SELECT DISTINCT term,
        (SELECT count(DISTINCT row_no) FROM incoming_jobs WHERE {_NORMALIZED_EMPLOYER} = term AND source_id <> '')
            AS incoming_rows,
        (SELECT count(*) FROM jobs WHERE {_NORMALIZED_EMPLOYER} = term) AS stored_rows,
        (SELECT count(*) FROM jobs WHERE {_NORMALIZED_EMPLOYER} = term AND is_active) AS still_active
    FROM keyword_terms WHERE list_name = 'blocklist'"""

DUPLICATE_GROUPS = f"""
    SELECT md5({OPENING_KEY}) AS group_key, count(*) AS postings, list(DISTINCT source ORDER BY source) AS sources,
        count(DISTINCT nullif(organization, '')) AS employers, count(DISTINCT nullif(fingerprint, '')) AS fingerprints,
        first(id ORDER BY {DEDUP_ORDER}) AS kept_id, first(source ORDER BY {DEDUP_ORDER}) AS kept_source
    FROM jobs WHERE is_active GROUP BY 1 HAVING postings > 1"""

SOURCE_OVERLAP = f"""
    WITH carried AS (SELECT DISTINCT source, {OPENING_KEY} AS opening FROM jobs WHERE is_active)
    SELECT *, shared_openings / source_openings AS overlap_share
    FROM (SELECT a.source, b.source AS other_source, count(*) AS shared_openings
        FROM carried a JOIN carried b ON a.opening = b.opening AND a.source <> b.source GROUP BY 1, 2)
    JOIN (SELECT source, count(*) AS source_openings FROM carried GROUP BY 1) USING (source)"""

# Connected components: label each node in ``memberships`` with the smallest node reachable from it.
_CONNECTED_COMPONENTS_CTES = """
    spokes AS (SELECT DISTINCT node, min(node) OVER (PARTITION BY link) AS hub FROM memberships WHERE link IS NOT NULL),
    edges AS (SELECT node, hub AS other FROM spokes UNION SELECT hub, node FROM spokes),
    reached(node, origin) AS (
        SELECT node, node FROM memberships
        UNION SELECT e.other, r.origin FROM reached r JOIN edges e ON e.node = r.node AND r.origin < e.other),
    components AS (SELECT node, min(origin) AS lowest FROM reached GROUP BY node)"""

OPENING_CLUSTERS = f"""
    WITH RECURSIVE memberships AS (
        SELECT id AS node, unnest([
            'u' || nullif(application_url, ''), 'f' || nullif(fingerprint, ''),
            CASE WHEN regexp_matches(lower(title), '[a-z0-9]') THEN 't' || {OPENING_KEY} END]) AS link
        FROM jobs WHERE is_active), {_CONNECTED_COMPONENTS_CTES}
    SELECT id, lowest AS cluster_id, count(*) OVER (PARTITION BY lowest) AS cluster_size,
        count(DISTINCT source) OVER (PARTITION BY lowest) AS source_count
    FROM jobs JOIN components ON node = id"""

EMPLOYER_GROUPS = f"""
    WITH RECURSIVE memberships AS (
        SELECT {_NORMALIZED_EMPLOYER} AS node, nullif(application_url, '') AS link, organization_type FROM jobs WHERE node <> ''),
    {_CONNECTED_COMPONENTS_CTES},
    names AS (SELECT lowest, node, count(*) AS postings FROM memberships JOIN components USING (node) GROUP BY 1, 2),
    types AS (
        SELECT lowest, organization_type FROM memberships JOIN components USING (node)
        WHERE organization_type IN ('federal', 'state', 'local', 'nonprofit') GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY lowest ORDER BY count(*) DESC, organization_type) = 1)
    SELECT node AS employer_name, postings,
        first_value(node) OVER (PARTITION BY lowest ORDER BY postings DESC, node) AS main_name,
        count(*) OVER (PARTITION BY lowest) AS alias_count, coalesce(organization_type, 'unknown') AS group_type
    FROM names LEFT JOIN types USING (lowest)"""

PUBLIC_POSTINGS = """
    SELECT id, title, organization, organization_type, sector, location_city, location_state, employment_type,
        experience_level, is_entry_level, is_remote, is_active, salary_min, salary_max, pay_grade, closing_date,
        posted_date, application_url, description
    FROM jobs WHERE is_active"""

EXPOSED_ADDRESSES = " UNION ALL ".join(
    rf"""SELECT '{column}' AS column_name, count(DISTINCT id) AS rows_with_address,
            count(DISTINCT address) AS distinct_addresses,
            count(DISTINCT id) FILTER (address IN (SELECT lower({trim_whitespace("email")}) FROM subscribers))
                AS rows_with_subscriber
        FROM (SELECT id, lower(unnest(regexp_extract_all(
            {column}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}'))) AS address FROM jobs)"""
    for column in (
        "title",
        "organization",
        "description",
        "qualifications",
        "application_url",
        "raw_data",
    )
)

LABEL_DRIFT = f"""
    SELECT source, count(*) AS active_jobs,
        count(*) FILTER (organization_type IS DISTINCT FROM new_type) AS other_type,
        count(*) FILTER (sector <> new_sector) AS other_sector,
        count(*) FILTER (is_entry_level <> new_level) AS other_level,
        count(*) FILTER (NOT has_sign) AS without_public_sign
    FROM (SELECT *, {org_type(concat_lower("organization", "title", "description"))} AS new_type,
            {TITLE_SECTOR} AS new_sector, {INCOMING_ENTRY_LEVEL} AS new_level,
            EXISTS (SELECT 1 FROM keyword_terms WHERE list_name = 'public'
                AND contains({concat_lower("title", "organization", "description")}, term)) AS has_sign
        FROM ({chain_steps(AFTER_SYNC_STEPS, "*")}) WHERE is_active)
    GROUP BY source"""
