"""DuckDB SQL equivalents of ``queries.maintenance``.

Each step is a query over ``previous``, a placeholder for the preceding step's output.
"""

from civicroles.queries.common_sql import (
    DEDUP_ORDER,
    NOW,
    OPENING_KEY,
    RULE_MATCH_CONDITION,
    IS_SENIOR_TITLE,
    IS_ACTIVE_UNKNOWN_TYPE,
    state_code,
    trim_whitespace,
)


def chain_steps(steps: list[str], columns: str, table: str = "jobs") -> str:
    """Build a query that chains ``steps`` as CTEs over ``table`` and selects ``columns`` from the last one."""
    ctes = [
        f"step0 AS (SELECT *, CAST(NULL AS VARCHAR) AS deactivated_by FROM {table})"
    ]
    for index, step in enumerate(steps):
        ctes.append(
            f"step{index + 1} AS MATERIALIZED ({step.replace('previous', f'step{index}')})"
        )
    return f"WITH {', '.join(ctes)} SELECT {columns} FROM step{len(steps)}"


def _deactivate_where(relation: str, condition: str, step_name: str) -> str:
    return f"""SELECT * REPLACE (
        CASE WHEN is_active AND {condition} THEN '{step_name}' ELSE deactivated_by END AS deactivated_by,
        CASE WHEN is_active AND {condition} THEN false ELSE is_active END AS is_active) FROM {relation}"""


def _select_except(*audit_columns: str) -> str:
    return f"(SELECT COLUMNS(lambda c: c NOT IN {list(audit_columns)}) FROM previous)"


def _apply_rules(step_name: str, pass_no: int | None = None) -> str:
    first_matches = f"""SELECT id, min(r.rule_no) AS rule_no, arg_min(r.outcome, r.rule_no) AS outcome
        FROM (SELECT * FROM previous WHERE {IS_ACTIVE_UNKNOWN_TYPE}) j
        JOIN (SELECT * FROM cleanup_rules WHERE pass_no = {pass_no or "pass_no"}) r ON {RULE_MATCH_CONDITION} GROUP BY id"""
    classified = f"""(SELECT * REPLACE (coalesce(nullif(outcome, 'deactivate'), organization_type) AS organization_type)
        FROM {_select_except("rule_no", "outcome")} LEFT JOIN ({first_matches}) USING (id))"""
    return _deactivate_where(classified, "outcome = 'deactivate'", step_name)


def _dedup(key: str, step_name: str) -> str:
    canonical_ids = f"""SELECT id, first_value(id) OVER (PARTITION BY {key} ORDER BY {DEDUP_ORDER}) AS kept_id
        FROM previous WHERE is_active AND {key} <> ''"""
    return _deactivate_where(
        f"{_select_except('kept_id')} LEFT JOIN ({canonical_ids}) USING (id)",
        "kept_id <> id",
        step_name,
    )


def _fill_nulls(column: str, fill_expr: str) -> str:
    return f"""SELECT * REPLACE (CASE WHEN is_active THEN coalesce({column}, {fill_expr}) ELSE {column} END AS {column}),
        coalesce(is_active AND {column} IS NULL, false) AS assigned FROM {_select_except("assigned")}"""


def _normalize_column(column: str, normalized_expr: str) -> str:
    return f"""SELECT * REPLACE (coalesce({normalized_expr}, {column}) AS {column}),
        coalesce({normalized_expr} <> {column}, false) AS changed FROM {_select_except("changed")}"""


_EXPIRE = _deactivate_where(
    f"(SELECT *, coalesce(is_active AND closing_date < {NOW}, false) AS expired FROM previous)",
    "expired",
    "expired",
)

_DEACTIVATE_FOREIGN = _deactivate_where(
    """(SELECT *, CASE WHEN is_active IS NOT true THEN NULL
        WHEN upper(location_country) NOT IN ('', 'US', 'USA', 'UNITED STATES', 'UNITED STATES OF AMERICA')
            THEN 'country'
        WHEN coalesce(location_state, '') = '' AND regexp_matches(lower(location_city),
            'london|manchester|birmingham|edinburgh|glasgow|toronto|vancouver|montreal|ottawa|calgary'
            || '|sydney|melbourne|brisbane|berlin|paris|amsterdam|dublin') THEN 'city' END AS reason
        FROM previous)""",
    "reason IS NOT NULL",
    "cleanup_non_us",
)

_DEACTIVATE_MISSING_LOCATION = _deactivate_where(
    "previous", "location_state = '' AND location_country IS NULL", "no_location"
)

_BACKFILL_FINGERPRINTS = """SELECT * REPLACE (
        coalesce(fingerprint, md5(lower(concat(title, '|', organization, '|', location_state)))) AS fingerprint),
    fingerprint IS NULL AS backfilled FROM previous"""

_FILL_SECTORS = _fill_nulls(
    "sector",
    """(
    SELECT coalesce(arg_min(s.sector, s.rule_no), 'government') FROM sector_rules s
    WHERE regexp_matches(lower(CASE s.field WHEN 'title' THEN title ELSE organization END), s.pattern, 's'))""",
)

_FILL_EXPERIENCE_LEVELS = _fill_nulls(
    "experience_level",
    f"CASE WHEN {IS_SENIOR_TITLE} THEN 'senior' WHEN is_entry_level THEN 'entry' ELSE 'mid' END",
)

_FILL_ENTRY_LEVELS = r"""
    SELECT * REPLACE (coalesce(is_entry_level,
        CASE WHEN test_no = 2 THEN length(pay_grade) = 4 ELSE test_no % 2 = 1 END) AS is_entry_level)
    FROM (SELECT *, CASE WHEN is_active AND is_entry_level IS NULL THEN list_position([
        employment_type = 'internship' OR title ILIKE '%intern%',
        pay_grade IN (SELECT 'GS-' || range FROM range(4, 16)),
        regexp_matches(lower(title), 'entry.?level|junior |associate |trainee| i$| i |recent graduate'
            || '|early career| fellow | fellowship |pathways|summer associate', 's'),
        regexp_matches(lower(title), 'senior |sr\. | sr | director| manager|chief |principal |lead |head of '
            || '|superintendent|commissioner|president|deputy secretary'),
        salary_max < 72000 AND salary_basis = 'annual',
        salary_max > 120000,
        true], true) END AS test_no FROM previous)"""

_NORMALIZE_EMPLOYMENT_TYPES = _normalize_column(
    "employment_type",
    f"""nullif(regexp_extract(
    regexp_replace(lower({trim_whitespace("employment_type")}), '[- ]', '_', 'g'),
    '^(full_time|part_time|internship)$'), '')""",
)

_NORMALIZE_STATES = _normalize_column("location_state", state_code("location_state"))

_NORMALIZATION_STEPS = [
    _EXPIRE,
    _FILL_EXPERIENCE_LEVELS,
    _NORMALIZE_EMPLOYMENT_TYPES,
    _NORMALIZE_STATES,
    _apply_rules("rule"),
]
AFTER_SYNC_STEPS = [
    *_NORMALIZATION_STEPS,
    _FILL_SECTORS,
    _FILL_ENTRY_LEVELS,
    _dedup(OPENING_KEY, "duplicate"),
]
AFTER_LEGACY_SYNC_STEPS = [*_NORMALIZATION_STEPS, _DEACTIVATE_MISSING_LOCATION]

CLEANED_AFTER_SYNC = chain_steps(
    AFTER_SYNC_STEPS,
    """id, is_active, organization_type, location_state, employment_type, experience_level, sector,
        is_entry_level, deactivated_by""",
)

AFTER_FULL_CLEANUP = chain_steps(
    [
        _apply_rules("cleanup_by_employer_name", 1),
        _BACKFILL_FINGERPRINTS,
        _dedup("fingerprint", "dedup_fingerprint"),
        _DEACTIVATE_FOREIGN,
        _apply_rules("cleanup_by_description", 2),
        _dedup(OPENING_KEY, "dedup_title_state"),
        _apply_rules("cleanup_without_signal", 3),
        _apply_rules("cleanup_rescue_and_block", 4),
        _apply_rules("cleanup_final_pass", 5),
        _FILL_SECTORS,
        _FILL_ENTRY_LEVELS,
    ],
    "id, organization_type, is_active, fingerprint, sector, is_entry_level, deactivated_by",
)

_RULE_RESULT_COLUMNS = "id, organization_type, is_active, rule_no"
AFTER_EMPLOYER_NAME_PASS = chain_steps([_apply_rules("rule", 1)], _RULE_RESULT_COLUMNS)
AFTER_DESCRIPTION_PASS = chain_steps([_apply_rules("rule", 2)], _RULE_RESULT_COLUMNS)
AFTER_SIGNAL_PASS = chain_steps([_apply_rules("rule", 3)], _RULE_RESULT_COLUMNS)
AFTER_RESCUE_PASS = chain_steps([_apply_rules("rule", 4)], _RULE_RESULT_COLUMNS)
AFTER_FINAL_PASS = chain_steps([_apply_rules("rule", 5)], _RULE_RESULT_COLUMNS)
AFTER_ALL_RULES = chain_steps([_apply_rules("rule")], _RULE_RESULT_COLUMNS)

EXPIRED = chain_steps([_EXPIRE], "id, is_active, expired")
AFTER_FOREIGN_DEACTIVATION = chain_steps([_DEACTIVATE_FOREIGN], "id, is_active, reason")
AFTER_MISSING_LOCATION_DEACTIVATION = chain_steps(
    [_DEACTIVATE_MISSING_LOCATION], "id, is_active, deactivated_by"
)
BACKFILLED_FINGERPRINTS = chain_steps(
    [_BACKFILL_FINGERPRINTS], "id, fingerprint, backfilled"
)
DEDUPLICATED_BY_FINGERPRINT = chain_steps(
    [_dedup("fingerprint", "duplicate")], "id, is_active, kept_id"
)
DEDUPLICATED_BY_OPENING = chain_steps(
    [_dedup(OPENING_KEY, "duplicate")], "id, is_active, kept_id"
)
FILLED_SECTORS = chain_steps([_FILL_SECTORS], "id, sector, assigned")
FILLED_ENTRY_LEVELS = chain_steps([_FILL_ENTRY_LEVELS], "id, is_entry_level, test_no")
FILLED_EXPERIENCE_LEVELS = chain_steps(
    [_FILL_EXPERIENCE_LEVELS], "id, experience_level, assigned"
)
NORMALIZED_EMPLOYMENT_TYPES = chain_steps(
    [_NORMALIZE_EMPLOYMENT_TYPES], "id, employment_type, changed"
)
NORMALIZED_STATES = chain_steps([_NORMALIZE_STATES], "id, location_state, changed")
