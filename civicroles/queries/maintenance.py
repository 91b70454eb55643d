"""Maintenance queries on the jobs table. Each returns every row's id and the columns it may update."""

from pyspark.sql import DataFrame, SparkSession

from civicroles.plans import maintenance
from civicroles.queries import AS_OF
from civicroles.sources.warehouse import DataLocation, Warehouse

_RULE_RESULT_COLUMNS = ("id", "organization_type", "is_active", "rule_no")


def post_sync_cleanup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run the cleanup that follows every sync: expire, normalise, classify and deduplicate."""
    return maintenance.after_sync(Warehouse.of(spark, data), AS_OF).rows.select(
        "id",
        "is_active",
        "organization_type",
        "location_state",
        "employment_type",
        "experience_level",
        "sector",
        "is_entry_level",
        "deactivated_by",
    )


def cleanup_in_script_order(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run all maintenance steps in numbered order as a one-off cleanup of a legacy table."""
    return maintenance.overhaul(Warehouse.of(spark, data)).rows.select(
        "id",
        "organization_type",
        "is_active",
        "fingerprint",
        "sector",
        "is_entry_level",
        "deactivated_by",
    )


def expire_jobs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deactivate postings whose closing date has passed."""
    return maintenance.expire(Warehouse.of(spark, data), AS_OF).rows.select(
        "id", "is_active", "expired"
    )


def cleanup_by_employer_name(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run pass 1: classify unknown-type postings by employer name and deactivate those from large private firms."""
    return _run_cleanup_pass(spark, data, 1)


def cleanup_by_description(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run pass 2: classify unknown-type postings by description and deactivate aggregator postings with no location."""
    return _run_cleanup_pass(spark, data, 2)


def cleanup_without_signal(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run pass 3: deactivate unknown-type aggregator postings with no public-sector signal."""
    return _run_cleanup_pass(spark, data, 3)


def cleanup_rescue_and_block(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run pass 4: reclassify known local employers, then deactivate blocked and likely private ones."""
    return _run_cleanup_pass(spark, data, 4)


def cleanup_final_pass(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run pass 5: deactivate unknown-type postings that do not match their feed's broad allowlist."""
    return _run_cleanup_pass(spark, data, 5)


def reclassify_org_types(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Apply all five passes as one ordered rule set to postings of unknown employer type."""
    return maintenance.reclassify(Warehouse.of(spark, data)).rows.select(
        *_RULE_RESULT_COLUMNS
    )


def cleanup_non_us(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deactivate postings whose country or city is outside the United States."""
    return maintenance.deactivate_foreign(Warehouse.of(spark, data)).rows.select(
        "id", "is_active", "reason"
    )


def cleanup_no_location(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deactivate postings with an empty state and a null country, as in the legacy sync's final step."""
    jobs = maintenance.deactivate_placeless(Warehouse.of(spark, data)).rows
    return jobs.select("id", "is_active", "deactivated_by")


def fingerprint_backfill(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Backfill missing fingerprints."""
    return maintenance.backfill_fingerprints(Warehouse.of(spark, data)).rows.select(
        "id", "fingerprint", "backfilled"
    )


def dedup_fingerprint(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate active postings by fingerprint, preferring the highest-priority source."""
    return maintenance.dedup_by_fingerprint(Warehouse.of(spark, data)).rows.select(
        "id", "is_active", "kept_id"
    )


def dedup_title_state(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate active postings by normalised title and state, preferring the highest-priority source."""
    return maintenance.dedup_by_opening(Warehouse.of(spark, data)).rows.select(
        "id", "is_active", "kept_id"
    )


def link_openings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Link active postings by role, employer and location across spellings, keeping one by source priority."""
    postings = maintenance.link_openings(Warehouse.of(spark, data)).reports["openings"]
    return postings.select("id", "opening_id", "opening_size", "kept_id")


def classify_sectors(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fill missing sectors on active postings using ordered title and employer patterns."""
    return maintenance.classify_sectors(Warehouse.of(spark, data)).rows.select(
        "id", "sector", "assigned"
    )


def classify_entry_levels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fill missing entry-level flags on active postings from employment type, pay grade, title and salary."""
    return maintenance.classify_entry_levels(Warehouse.of(spark, data)).rows.select(
        "id", "is_entry_level", "test_no"
    )


def classify_experience_levels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fill missing experience levels on active postings with entry, mid or senior."""
    jobs = maintenance.classify_experience_levels(Warehouse.of(spark, data)).rows
    return jobs.select("id", "experience_level", "assigned")


def normalize_employment_types(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Normalise employment types to the three values that the job board filters on."""
    jobs = maintenance.normalize_employment_types(Warehouse.of(spark, data)).rows
    return jobs.select("id", "employment_type", "changed")


def normalize_states(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Replace state names with codes so that filters and deduplication use consistent values."""
    return maintenance.normalize_states(Warehouse.of(spark, data)).rows.select(
        "id", "location_state", "changed"
    )


def _run_cleanup_pass(
    spark: SparkSession, data: DataLocation, pass_no: int
) -> DataFrame:
    return maintenance.cleanup_pass(Warehouse.of(spark, data), pass_no).rows.select(
        *_RULE_RESULT_COLUMNS
    )
