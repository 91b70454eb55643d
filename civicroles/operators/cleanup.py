"""Cleanup pipelines for the jobs table. The order of the steps affects the result."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, when

from civicroles.functions.expressions import constant
from civicroles.functions.keys import opening_key
from civicroles.functions.places import States
from civicroles.operators import dedup, labels
from civicroles.operators.deactivation import (
    deactivate_foreign,
    deactivate_placeless,
    expire,
)
from civicroles.operators.rules import apply_outcomes, apply_rules
from civicroles.session import checkpoint
from civicroles.sources.buckets import Buckets
from civicroles.sources.schemas import AUDIT_COLUMNS
from civicroles.sources.scratch import Stage

# Cleanup pass names, keyed by the pass_no of their rules.
CLEANUP_PASSES = {
    1: "cleanup_by_employer_name",
    2: "cleanup_by_description",
    3: "cleanup_without_signal",
    4: "cleanup_rescue_and_block",
    5: "cleanup_final_pass",
}

_SYNC_AUDIT_COLUMNS = ("deactivated_by", "earlier")


def after_sync(
    jobs: DataFrame,
    now: datetime,
    states: States,
    cleanup_rules: Sequence[Row],
    sector_rules: Sequence[Row],
    buckets: Buckets | None = None,
) -> DataFrame:
    """Expire, normalise, classify and deduplicate postings, optionally bucketed as described by ``buckets``.

    A first pass evaluates the cleanup rules and finds duplicates. Its results are joined back, so each
    rule is matched against a text only once, and full rows are read and written only once.
    """
    normalized = _expire_and_normalize(jobs, now, states).drop("rule_no")
    findings = dedup.find_duplicates(
        apply_rules(normalized, cleanup_rules), opening_key(), "rule_no"
    )
    return (
        dedup.join_findings(normalized, findings, buckets)
        .transform(apply_outcomes, cleanup_rules)
        .transform(labels.classify_sectors, sector_rules)
        .transform(labels.classify_entry_levels)
        .transform(dedup.deactivate_losers)
        .transform(_select_audit_columns, *_SYNC_AUDIT_COLUMNS)
    )


def run_legacy_post_sync_cleanup(
    jobs: DataFrame, now: datetime, states: States, cleanup_rules: Sequence[Row]
) -> DataFrame:
    """Run the legacy cleanup: skip sectors, entry flags and deduplication, but deactivate postings with no location."""
    classified = apply_rules(_expire_and_normalize(jobs, now, states), cleanup_rules)
    return _select_audit_columns(deactivate_placeless(classified), *_SYNC_AUDIT_COLUMNS)


def apply_pass(
    jobs: DataFrame, cleanup_rules: Sequence[Row], pass_no: int
) -> DataFrame:
    """Apply only the rules for the given pass in ``CLEANUP_PASSES``."""
    return apply_rules(
        jobs,
        [rule for rule in cleanup_rules if rule.pass_no == pass_no],
        CLEANUP_PASSES[pass_no],
    )


def run_full_cleanup(
    jobs: DataFrame,
    cleanup_rules: Sequence[Row],
    sector_rules: Sequence[Row],
    stage: Stage = checkpoint,
) -> DataFrame:
    """Run a one-off cleanup of an existing table, applying each maintenance step once in numbered order."""
    audit_columns = ("deactivated_by", "typed_by")
    return (
        apply_pass(jobs, cleanup_rules, 1)
        .transform(labels.backfill_fingerprints)
        .transform(dedup.dedup_by_fingerprint, "dedup_fingerprint")
        .transform(deactivate_foreign, "cleanup_non_us")
        .transform(apply_pass, cleanup_rules, 2)
        .transform(_select_audit_columns, *audit_columns)
        .transform(stage)
        .transform(dedup.dedup_by_opening, "dedup_title_state")
        .transform(apply_pass, cleanup_rules, 3)
        .transform(apply_pass, cleanup_rules, 4)
        .transform(apply_pass, cleanup_rules, 5)
        .transform(labels.classify_sectors, sector_rules)
        .transform(labels.classify_entry_levels)
        .transform(_select_audit_columns, *audit_columns)
    )


def types_after_each_pass(cleaned_jobs: DataFrame) -> DataFrame:
    """Count active postings by employer type after each pass of ``run_full_cleanup``, using its audit columns."""
    initial_steps = [
        CLEANUP_PASSES[1],
        "dedup_fingerprint",
        "cleanup_non_us",
        CLEANUP_PASSES[2],
        "dedup_title_state",
    ]
    steps = constant(
        [*initial_steps, CLEANUP_PASSES[3], CLEANUP_PASSES[4], CLEANUP_PASSES[5]],
        "array<string>",
    )
    deactivated_later, classified_later = (
        array_position(steps, col(audit_column))
        > array_position(steps, col("cleanup_pass"))
        for audit_column in ("deactivated_by", "typed_by")
    )
    type_after_pass = when(classified_later, "unknown").otherwise(
        col("organization_type")
    )
    return (
        cleaned_jobs.groupBy(
            "organization_type", "is_active", "deactivated_by", "typed_by"
        )
        .count()
        .withColumn(
            "cleanup_pass",
            explode(constant(list(CLEANUP_PASSES.values()), "array<string>")),
        )
        .filter(col("is_active") | deactivated_later)
        .groupBy("cleanup_pass", type_after_pass.alias("organization_type"))
        .agg(F.sum("count").alias("postings"))
    )


def _expire_and_normalize(jobs: DataFrame, now: datetime, states: States) -> DataFrame:
    return (
        expire(jobs, now)
        .transform(labels.classify_experience_levels)
        .transform(labels.normalize_employment_types)
        .transform(labels.normalize_states, states)
    )


def _select_audit_columns(jobs: DataFrame, *kept: str) -> DataFrame:
    return jobs.drop(*(name for name in AUDIT_COLUMNS if name not in kept))
