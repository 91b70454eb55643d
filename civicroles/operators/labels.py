"""Transformations that backfill or normalize columns of the jobs table.

Each is a projection without a shuffle, so any chain of them runs in one pass over the table. Each
is idempotent and adds an audit column that marks the affected rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, lower, size, when

from civicroles.functions.expressions import first_match
from civicroles.functions.keys import fingerprint
from civicroles.functions.levels import (
    EMPLOYMENT_TYPES,
    employment_spelling,
    classify_entry_level,
    experience_level,
)
from civicroles.functions.matching import (
    contains_pattern,
    first_matching_label,
    find_terms,
)
from civicroles.functions.places import States, state_code
from civicroles.functions.status import is_active
from civicroles.functions.text import build_search_text
from civicroles.sources.schemas import JOB_COLUMN_TYPES


def classify_sectors(jobs: DataFrame, sector_rules: Sequence[Row]) -> DataFrame:
    """Fill null sectors on active rows from the first matching rule, defaulting to 'government'."""
    lowercase_cols = {f"_{field}": lower(field) for field in ("title", "organization")}
    branches = (
        (contains_pattern(col(f"_{rule.field}"), rule.pattern), rule.sector)
        for rule in sector_rules
    )
    return _fill_missing_for_active(
        jobs.withColumns(lowercase_cols), "sector", first_match(branches, "government")
    ).drop(*lowercase_cols)


def classify_experience_levels(jobs: DataFrame) -> DataFrame:
    """Fill null experience levels on active rows with 'entry', 'mid' or 'senior'."""
    return _fill_missing_for_active(jobs, "experience_level", experience_level())


def classify_entry_levels(jobs: DataFrame) -> DataFrame:
    """Fill null entry-level flags on active rows, recording the deciding rule in ``test_no``."""
    classification = when(
        is_active() & col("is_entry_level").isNull(), classify_entry_level()
    )
    return (
        _ensure_column(jobs, "is_entry_level")
        .withColumn("_verdict", classification)
        .withColumns(
            {
                "is_entry_level": coalesce("is_entry_level", "_verdict.is_entry_level"),
                "test_no": col("_verdict.test_no"),
            }
        )
        .drop("_verdict")
    )


def backfill_fingerprints(jobs: DataFrame) -> DataFrame:
    """Backfill null fingerprints on all rows. Unlike during ingestion, the inputs are not trimmed."""
    computed = fingerprint("title", "organization", "location_state", trimmed=False)
    return _ensure_column(jobs, "fingerprint").withColumns(
        {
            "backfilled": col("fingerprint").isNull(),
            "fingerprint": coalesce("fingerprint", computed),
        }
    )


def normalize_employment_types(jobs: DataFrame) -> DataFrame:
    """Normalize the three employment types that the job board filters on; leave other values unchanged."""
    normalized = employment_spelling("employment_type")
    return _normalize_column(
        jobs, "employment_type", when(normalized.isin(*EMPLOYMENT_TYPES), normalized)
    )


def normalize_states(jobs: DataFrame, states: States) -> DataFrame:
    """Normalize recognized states to their codes; leave other values unchanged."""
    return _normalize_column(
        jobs, "location_state", state_code("location_state", states)
    )


def infer_org_types(
    jobs: DataFrame, org_type_terms: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``inferred_type`` using the current ingestion rules, and flag whether the stored type ``differs``."""
    return (
        jobs.withColumn(
            "_text", build_search_text("organization", "title", "description")
        )
        .withColumn(
            "inferred_type",
            first_matching_label(col("_text"), org_type_terms, "unknown"),
        )
        .withColumn(
            "differs", ~col("organization_type").eqNullSafe(col("inferred_type"))
        )
        .drop("_text")
    )


def screen_public_sector(jobs: DataFrame, public_terms: Sequence[str]) -> DataFrame:
    """Add ``term_count``, the number of public-sector terms matched, and an ``is_public`` flag."""
    matched_terms = find_terms(
        build_search_text("title", "organization", "description"), public_terms
    )
    return jobs.withColumn("term_count", size(matched_terms).cast("bigint")).withColumn(
        "is_public", col("term_count") > 0
    )


def _ensure_column(jobs: DataFrame, col_name: str) -> DataFrame:
    """Add the column as a typed null if the table was written without it."""
    return (
        jobs
        if col_name in jobs.columns
        else jobs.withColumn(col_name, lit(None).cast(JOB_COLUMN_TYPES[col_name]))
    )


def _fill_missing_for_active(
    jobs: DataFrame, col_name: str, value: Column
) -> DataFrame:
    should_fill = is_active() & col(col_name).isNull()
    return _ensure_column(jobs, col_name).withColumns(
        {
            "assigned": should_fill,
            col_name: when(should_fill, value).otherwise(col(col_name)),
        }
    )


def _normalize_column(jobs: DataFrame, col_name: str, normalized: Column) -> DataFrame:
    return (
        jobs.withColumn("_spelling", coalesce(normalized, col_name))
        .withColumns(
            {
                "changed": ~col(col_name).eqNullSafe(col("_spelling")),
                col_name: col("_spelling"),
            }
        )
        .drop("_spelling")
    )
