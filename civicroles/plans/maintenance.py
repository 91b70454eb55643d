"""Maintenance jobs that update the stored table in place. Each rewrites the buckets of ``jobs`` that it changes.

Metrics are collected during the write. Reports that need a grouped aggregation are
stored under ``reports/``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from civicroles.operators import (
    cleanup,
    deactivation,
    dedup,
    diagnostics,
    labels,
    openings,
    rules,
    stats,
)
from civicroles.plans.rewriting import TransformStep, write_changes
from civicroles.sources.buckets import Buckets
from civicroles.sources.schemas import BUCKET_KEYS
from civicroles.sources.scratch import staging
from civicroles.sources.tables import Table, Written
from civicroles.sources.warehouse import Warehouse

# From this pass on, the cleanup removes postings that lack a signal and reports the remaining unknowns.
FIRST_STRICT_PASS = 3


def transform_jobs_table(
    warehouse: Warehouse, tag: str, step: TransformStep, **metrics: Column
) -> Written:
    """Apply ``step`` to the jobs table, collecting status counts and any extra ``metrics`` during the write.

    Undeclared columns are preserved. Raises ``StaleWriteError`` if another job commits concurrently.
    """
    return write_changes(_get_jobs_table(warehouse), step, tag, metrics)


def rebucket(warehouse: Warehouse) -> Written:
    """Rebucket ``jobs`` and the other bucketed tables. Use this after they have grown severalfold."""
    for name in BUCKET_KEYS.keys() - {"jobs"}:
        if (table := warehouse.table(name)).exists():
            table.rebucket()
    return _get_jobs_table(warehouse).rebucket()


def deactivated_by(step: str) -> Column:
    """Count the rows deactivated by ``step``."""
    return count_if(col("deactivated_by") == step)


def expire(warehouse: Warehouse, now: datetime) -> Written:
    """Deactivate postings whose closing date has passed."""
    return transform_jobs_table(
        warehouse,
        "expire",
        partial(deactivation.expire, now=now),
        expired=deactivated_by("expired"),
    )


def classify_sectors(warehouse: Warehouse) -> Written:
    """Fill the missing sectors of active postings."""
    return transform_jobs_table(
        warehouse,
        "sectors",
        lambda jobs: labels.classify_sectors(jobs, warehouse.sector_rules),
    )


def classify_entry_levels(warehouse: Warehouse) -> Written:
    """Fill the missing entry-level flags of active postings."""
    return transform_jobs_table(warehouse, "entry_levels", labels.classify_entry_levels)


def classify_experience_levels(warehouse: Warehouse) -> Written:
    """Fill the missing experience levels of active postings."""
    return transform_jobs_table(
        warehouse, "experience_levels", labels.classify_experience_levels
    )


def normalize_employment_types(warehouse: Warehouse) -> Written:
    """Normalize employment types to the canonical values that the board filters on."""
    return transform_jobs_table(
        warehouse,
        "employment_types",
        labels.normalize_employment_types,
        changed=count_if("changed"),
    )


def normalize_states(warehouse: Warehouse) -> Written:
    """Replace state names with their codes."""
    step = partial(labels.normalize_states, states=warehouse.states)
    return transform_jobs_table(warehouse, "states", step, changed=count_if("changed"))


def backfill_fingerprints(warehouse: Warehouse) -> Written:
    """Compute a fingerprint for every row that is missing one."""
    return transform_jobs_table(
        warehouse,
        "fingerprints",
        labels.backfill_fingerprints,
        backfilled=count_if("backfilled"),
    )


def dedup_by_fingerprint(warehouse: Warehouse) -> Written:
    """Keep one active posting per fingerprint."""
    return transform_jobs_table(
        warehouse,
        "dedup_fingerprint",
        dedup.dedup_by_fingerprint,
        deactivated=deactivated_by("duplicate"),
    )


def dedup_by_opening(warehouse: Warehouse) -> Written:
    """Keep one active posting per normalized title and state."""
    result = transform_jobs_table(
        warehouse,
        "dedup_opening",
        dedup.dedup_by_opening,
        deactivated=deactivated_by("duplicate"),
    )
    return warehouse.with_reports(
        result, active_by_source=stats.count_active_by_source(result.rows)
    )


def link_openings(warehouse: Warehouse) -> Written:
    """Keep one active posting per opening using record linkage, and report the groups, weights and quality."""
    table = _get_jobs_table(warehouse)
    jobs = table.read_spread()
    linkage = openings.link_openings(jobs, warehouse.states)
    duplicates = linkage.postings.filter("kept_id != id").drop(
        "opening_id", "opening_size"
    )

    def deactivate_duplicates(df: DataFrame) -> DataFrame:
        return deactivation.deactivate(
            dedup.join_findings(df, duplicates), col("kept_id").isNotNull(), "duplicate"
        )

    with staging(warehouse.spark) as stage:
        metrics = {"deactivated": deactivated_by("duplicate")}
        result = write_changes(
            table.with_dealt_seed(stage), deactivate_duplicates, "openings", metrics
        )
    quality = openings.measure_linkage_quality(jobs, linkage.postings)
    return warehouse.with_reports(
        result,
        openings=linkage.postings,
        link_weights=linkage.weights,
        link_quality=quality,
    )


def deactivate_foreign(warehouse: Warehouse) -> Written:
    """Deactivate postings outside the United States."""
    result = transform_jobs_table(
        warehouse,
        "foreign",
        deactivation.deactivate_foreign,
        deactivated=deactivated_by("foreign"),
    )
    return warehouse.with_reports(
        result, top_countries=stats.get_top_countries(result.rows)
    )


def deactivate_placeless(warehouse: Warehouse) -> Written:
    """Deactivate postings with an empty state and no country."""
    step = "no_location"
    return transform_jobs_table(
        warehouse,
        step,
        deactivation.deactivate_placeless,
        deactivated=deactivated_by(step),
    )


def reclassify(warehouse: Warehouse) -> Written:
    """Apply all cleanup rules, in priority order, to postings with an unknown employer type."""
    return transform_jobs_table(
        warehouse,
        "reclassify",
        lambda jobs: rules.apply_rules(jobs, warehouse.cleanup_rules),
    )


def cleanup_pass(warehouse: Warehouse, pass_no: int) -> Written:
    """Apply one pass of the cleanup rules. Before the final pass, report the unknown employers it may affect."""
    pre_pass_reports = {}
    if pass_no == max(cleanup.CLEANUP_PASSES):
        unknown_employers = diagnostics.list_unknown_employers_by_source(
            warehouse.read("jobs")
        )
        pre_pass_reports["unknown_employers"] = warehouse.report(
            "unknown_employers", unknown_employers
        )
    step = partial(
        cleanup.apply_pass, cleanup_rules=warehouse.cleanup_rules, pass_no=pass_no
    )
    result = transform_jobs_table(
        warehouse, cleanup.CLEANUP_PASSES[pass_no], step, decided=count("rule_no")
    )
    result.reports.update(pre_pass_reports)
    if pass_no < FIRST_STRICT_PASS:
        return result
    return warehouse.with_reports(
        result, unknown_by_source=diagnostics.unknown_by_source(result.rows)
    )


def after_sync(warehouse: Warehouse, now: datetime) -> Written:
    """Run the cleanup that ends every sync: expire, normalize, classify and deduplicate."""
    return transform_jobs_table(
        warehouse,
        "after_sync",
        lambda jobs: apply_post_sync_cleanup(warehouse, jobs, now),
        **cleanup_metrics(),
    )


def apply_post_sync_cleanup(
    warehouse: Warehouse, jobs: DataFrame, now: datetime, buckets: Buckets | None = None
) -> DataFrame:
    """Apply the post-sync cleanup to ``jobs`` using the warehouse's rules."""
    return cleanup.after_sync(
        jobs,
        now,
        warehouse.states,
        warehouse.cleanup_rules,
        warehouse.sector_rules,
        buckets,
    )


def cleanup_metrics() -> dict[str, Column]:
    """Return metrics that count expired and duplicate rows after the post-sync cleanup."""
    return {
        "expired": deactivated_by("expired"),
        "duplicates": deactivated_by("duplicate"),
    }


def overhaul(warehouse: Warehouse) -> Written:
    """Run every maintenance step once, in order, in a single commit so an interruption leaves the table unchanged."""
    with staging(warehouse.spark) as stage:
        table = _get_jobs_table(warehouse)
        jobs = cleanup.run_full_cleanup(
            table.read_spread(), warehouse.cleanup_rules, warehouse.sector_rules, stage
        )
        result = table.replace(jobs, "overhaul", stats.status_metrics())
    return warehouse.with_reports(
        result, types_after_each_pass=cleanup.types_after_each_pass(result.rows)
    )


def _get_jobs_table(warehouse: Warehouse) -> Table:
    return warehouse.table("jobs").required().with_all_columns()
