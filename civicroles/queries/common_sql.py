"""DuckDB SQL fragments shared by the reference queries. They are independent of the Spark code."""

NOW = "TIMESTAMPTZ '2026-03-18 12:00:00+00'"

IS_ACTIVE_UNKNOWN_TYPE = "is_active AND organization_type = 'unknown'"

IS_OPEN_AND_COVERED = f"""(closing_date IS NULL OR closing_date > {NOW})
    AND (location_state IN ('IL', 'DC', 'VA', 'MD', 'NY', 'CA') OR is_remote)"""

OPENING_KEY = """regexp_replace(lower(coalesce(title, '')), '[^a-z0-9 ]', '', 'g')
    || '|' || lower(coalesce(location_state, ''))"""

SOURCE_RANK = """coalesce(list_position(
    ['usajobs', 'jooble', 'adzuna', 'google_jobs', 'findwork', 'jobicy', 'careerjet'], source), 99)"""

DEDUP_ORDER = f"{SOURCE_RANK}, created_at NULLS LAST, source, source_id"

IS_SENIOR_TITLE = r"""regexp_matches(lower(coalesce(title, '')),
    'senior |sr\. | sr |director| manager|chief |principal |lead |head of|superintendent'
    || '|commissioner|president|deputy secretary')"""


def trim_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def concat_lower(*exprs: str) -> str:
    """Return SQL that joins the expressions with single spaces and lowercases them, treating nulls as ''."""
    return (
        "lower(" + " || ' ' || ".join(f"coalesce({expr}, '')" for expr in exprs) + ")"
    )


def state_code(expr: str) -> str:
    """Return SQL that looks up a state code by name or code, ignoring case and surrounding whitespace."""
    return f"(SELECT code FROM us_states WHERE lower({trim_whitespace(expr)}) IN (lower(code), lower(state_name)))"


def first_matching_label(
    expr: str, list_name: str, labels: list[str], default: str
) -> str:
    """Return SQL for the first label with a ``list_name`` keyword in ``expr``, or ``default`` if none matches."""
    return f"""coalesce((
        SELECT {labels}[min(list_position({labels}, label))] FROM keyword_terms
        WHERE list_name = '{list_name}' AND contains({expr}, term)), '{default}')"""


def org_type(expr: str, list_name: str = "org_type") -> str:
    """Return SQL that infers the organization type from lowercased text."""
    return first_matching_label(
        expr, list_name, ["federal", "local", "state", "nonprofit"], "unknown"
    )


IS_BLOCKLISTED = f"""coalesce(lower({trim_whitespace("organization")})
    IN (SELECT term FROM keyword_terms WHERE list_name = 'blocklist'), false)"""

TITLE_SECTOR = first_matching_label(
    concat_lower("title"),
    "sector",
    [
        "politics",
        "technology",
        "social_services",
        "public_health",
        "education",
        "environment",
        "legal",
        "finance",
        "communications",
        "policy",
    ],
    "government",
)

INCOMING_ENTRY_LEVEL = f"""CASE
    WHEN employment_type = 'internship' OR title ILIKE '%intern%' THEN true
    WHEN {IS_SENIOR_TITLE} THEN false
    WHEN TRY_CAST(regexp_extract(pay_grade, 'GS-([0-9]+)', 1) AS DOUBLE) <= 9 THEN true
    WHEN TRY_CAST(regexp_extract(pay_grade, 'GS-([0-9]+)', 1) AS DOUBLE) >= 12 THEN false
    WHEN regexp_matches(lower(title), 'entry[ -]level|junior |associate |trainee|assistant |coordinator'
        || '|(analyst|specialist|officer) i|recent graduate|early career| fellow|fellowship|pathways'
        || '|summer associate') THEN true
    WHEN salary_max <> 0 AND salary_max < 70000 THEN true
    WHEN salary_max > 120000 THEN false END"""


def _like(pattern: str) -> str:
    field = "CASE e.field WHEN 'title' THEN j.title WHEN 'organization' THEN j.organization ELSE j.description END"
    return rf"(lower({field}) LIKE replace(replace(lower({pattern}), '\', '\\'), '_', '\_') ESCAPE '\')"


# True if cleanup rule r matches posting j.
RULE_MATCH_CONDITION = f"""(len(r.sources) = 0 OR list_contains(r.sources, j.source))
    AND (len(r.org_names) = 0 OR list_contains(r.org_names, j.organization))
    AND (len(r.any_of) = 0 OR len(list_filter(r.any_of, lambda e:
        {_like("e.pattern")} AND len(list_filter(e.unless, lambda u: {_like("u")})) = 0)) > 0)
    AND len(list_filter(r.none_of, lambda e: NOT {_like("e.pattern")})) = len(r.none_of)
    AND (NOT r.no_location OR (
        coalesce(j.location_city, '') = '' AND coalesce(j.location_state, '') = '' AND NOT j.is_remote))"""
