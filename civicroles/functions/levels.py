"""Seniority classification and employment type normalization.

The two entry-level rule sets differ intentionally. The ingestion rules leave ambiguous
postings null, while the rules for the stored table classify all remaining postings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, regexp_extract, struct, translate

from civicroles.functions.expressions import ColumnOrName, first_match
from civicroles.functions.matching import contains_any, contains_pattern
from civicroles.functions.text import fold, build_search_text

EMPLOYMENT_TYPES = ("full_time", "part_time", "internship")

# Title keywords for senior and entry-level roles at ingestion. Leading and trailing spaces are significant.
SENIOR_TERMS = (
    "senior ",
    "sr. ",
    " sr ",
    "director",
    " manager",
    "chief ",
    "principal ",
    "lead ",
    "head of",
    "superintendent",
    "commissioner",
    "president",
    "deputy secretary",
)
ENTRY_TERMS = (
    "entry level",
    "entry-level",
    "junior ",
    "associate ",
    "trainee",
    "assistant ",
    "coordinator",
    "analyst i",
    "specialist i",
    "officer i",
    "recent graduate",
    "early career",
    " fellow",
    "fellowship",
    "pathways",
    "summer associate",
)

# Title patterns for entry-level and senior roles in the stored table.
STORED_ENTRY_PATTERN = (
    "(entry.?level|junior |associate |trainee| i$| i |recent graduate|early career| fellow "
    "| fellowship |pathways|summer associate)"
)
STORED_SENIOR_TERMS = (
    "senior ",
    "sr. ",
    " sr ",
    " director",
    " manager",
    "chief ",
    "principal ",
    "lead ",
    "head of ",
    "superintendent",
    "commissioner",
    "president",
    "deputy secretary",
)

# Thresholds on salary_max: entry-level below the first two (ingestion and stored table), senior above the third.
ENTRY_SALARY_THRESHOLD = 70_000
STORED_ENTRY_SALARY_THRESHOLD = 72_000
SENIOR_SALARY_THRESHOLD = 120_000


def employment_spelling(employment_type: ColumnOrName) -> Column:
    """Normalize an employment type for comparison, e.g. ' Full-Time' becomes 'full_time'."""
    return translate(fold(employment_type), "- ", "__")


def inferred_entry_level() -> Column:
    """Infer whether an incoming posting is entry-level. Return null if title, grade and pay are inconclusive."""
    title = build_search_text("title")
    salary_max = col("salary_max")
    grade = regexp_extract("pay_grade", r"GS-([0-9]+)", 1).try_cast("double")
    return first_match(
        [
            (_is_internship(title), True),
            (contains_any(title, SENIOR_TERMS), False),
            (grade <= 9, True),
            (grade >= 12, False),
            (contains_any(title, ENTRY_TERMS), True),
            ((salary_max != 0) & (salary_max < ENTRY_SALARY_THRESHOLD), True),
            (salary_max > SENIOR_SALARY_THRESHOLD, False),
        ]
    )


def classify_entry_level() -> Column:
    """Classify a stored posting, returning a struct of the matched rule (``test_no``) and ``is_entry_level``."""
    title = lower("title")
    salary_max = col("salary_max")
    grade = col("pay_grade")

    def build_result(rule_number: int, is_entry_level: bool) -> Column:
        return struct(
            lit(rule_number).alias("test_no"),
            lit(is_entry_level).alias("is_entry_level"),
        )

    rules = [
        (_is_internship(title), build_result(1, True)),
        (grade.rlike(r"\AGS-[4-9]\z"), build_result(2, True)),
        (grade.rlike(r"\AGS-1[0-5]\z"), build_result(2, False)),
        (contains_pattern(title, STORED_ENTRY_PATTERN), build_result(3, True)),
        (contains_any(title, STORED_SENIOR_TERMS), build_result(4, False)),
        (
            (salary_max < STORED_ENTRY_SALARY_THRESHOLD)
            & (col("salary_basis") == "annual"),
            build_result(5, True),
        ),
        (salary_max > SENIOR_SALARY_THRESHOLD, build_result(6, False)),
    ]
    return first_match(rules, build_result(7, True))


def experience_level() -> Column:
    """Return 'senior' for a senior title, else 'entry' if ``is_entry_level`` is true, else 'mid'."""
    is_senior = contains_any(lower("title"), SENIOR_TERMS)
    return first_match([(is_senior, "senior"), (col("is_entry_level"), "entry")], "mid")


def _is_internship(title: Column) -> Column:
    return (col("employment_type") == "internship") | title.contains("intern")
