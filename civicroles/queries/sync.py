"""Queries that ingest new postings into the jobs table and track sync history."""

from pyspark.sql import DataFrame, SparkSession

from civicroles.operators import monitoring, upsert
from civicroles.plans import logbook, publishing, sync
from civicroles.queries import AS_OF
from civicroles.sources.schemas import POSTING_KEY, TRACKED_COLUMNS
from civicroles.sources.warehouse import DataLocation, Warehouse

_SYNC_RESULT_COLUMNS = (*TRACKED_COLUMNS, "created_at")


def daily_sync(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Merge the seven raw daily feeds, run cleanup, log the sync and return the jobs table."""
    return sync.sync(Warehouse.of(spark, data), AS_OF).rows.select(
        *POSTING_KEY, *_SYNC_RESULT_COLUMNS
    )


def sync_one_source(
    spark: SparkSession, data: DataLocation, source: str = "careerjet"
) -> DataFrame:
    """Sync one feed on demand and return the inserted or updated rows, including those changed by cleanup."""
    jobs = sync.sync(Warehouse.of(spark, data), AS_OF, source, track_changes=True).rows
    return jobs.filter("change_type is not null").selectExpr(
        *POSTING_KEY,
        *_SYNC_RESULT_COLUMNS,
        "if(change_type = 'inserted', change_type, 'updated') as change_type",
    )


def incremental_sync(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run each daily sync on its new items only and report its inserts, reactivations, deactivations and updates."""
    return sync.backfill_daily_syncs(Warehouse.of(spark, data))


def legacy_sync(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the jobs table after the legacy sync, which has looser filters and no deduplication step."""
    return sync.legacy_sync(Warehouse.of(spark, data), AS_OF).rows.select(
        *POSTING_KEY,
        "title",
        "organization",
        "organization_type",
        "location_state",
        "is_remote",
        "employment_type",
        "salary_max",
        "salary_basis",
        "sector",
        "experience_level",
        "is_active",
        "created_at",
    )


def upsert_jobs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Upsert the normalised incoming rows from all runs and return the jobs table."""
    return sync.upsert_incoming(Warehouse.of(spark, data)).rows.select(
        *POSTING_KEY,
        "id",
        "title",
        "organization",
        "organization_type",
        "description",
        "location_state",
        "employment_type",
        "salary_min",
        "salary_max",
        "application_url",
        "closing_date",
        "fingerprint",
        "sector",
        "is_entry_level",
        "experience_level",
        "is_active",
        "created_at",
        "updated_at",
    )


def upsert_outcomes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count incoming rows per run and source by upsert outcome: dropped, inserted, updated or unchanged."""
    warehouse = Warehouse.of(spark, data)
    return upsert.count_merge_outcomes(
        warehouse.read("jobs"),
        warehouse.read("incoming_jobs"),
        warehouse.blocklist,
        warehouse.keywords.sectors,
    )


def sync_run_log(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Write and return one sync log record per feed and landed run, skipping those already logged."""
    return logbook.log_runs(Warehouse.of(spark, data)).rows


def sync_health(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarise each feed's reliability from the sync log."""
    return monitoring.summarize_sync_health(Warehouse.of(spark, data).read("sync_log"))


def posting_history(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the version history (SCD Type 2) of each posting's title, maximum salary and closing date across runs."""
    return publishing.write_history(Warehouse.of(spark, data)).rows
