"""The sync log: one record per feed and run, updated when late-arriving items change its counts."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, when

from civicroles.operators import ingest, monitoring, pages
from civicroles.operators.frames import create_literal_df, union_all
from civicroles.operators.ingest import RUN_KEY
from civicroles.operators.ranking import first_per_group
from civicroles.session import checkpoint
from civicroles.sources.feeds import ALL_FEEDS
from civicroles.sources.tables import Written
from civicroles.sources.warehouse import Warehouse


def log_runs(warehouse: Warehouse) -> Written:
    """Log item counts for every landed run of every feed. The result's rows are the new or updated records."""
    screened = ingest.screen_items(
        warehouse.read_spread("feed_items"), ALL_FEEDS, warehouse.keywords.public
    )
    records = ingest.run_records(ingest.trace(screened, warehouse.blocklist))
    changed_records = checkpoint(
        records.subtract(warehouse.read_or_empty("sync_log").select(records.columns))
    )
    return Written(
        changed_records, upsert_log_records(warehouse, counted=[changed_records]).path
    )


def log_outages(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Report failed and empty fetches per feed and run, and log the runs that returned no items."""
    responses = pages.summarize_responses(
        warehouse.read_spread("feed_pages"), ALL_FEEDS
    )
    report = warehouse.report(
        "feed_outages",
        monitoring.detect_feed_outages(responses, warehouse.read("harvest_queries")),
    )
    status = col("status")
    error = when(status == "silent", "no response").when(
        status == "down", "every response failed"
    )
    upsert_log_records(
        warehouse,
        blank=[build_empty_run_records(report.filter("item_count = 0"), now, error)],
    )
    return report


def build_empty_run_records(
    runs: DataFrame, now: datetime, error: Column | None = None
) -> DataFrame:
    """Build a zero-count log record for each ``run_date`` and ``source`` row in ``runs``."""
    counts = dict.fromkeys(
        ("jobs_fetched", "jobs_new", "jobs_updated", "unreadable"),
        lit(0).cast("bigint"),
    )
    errors = array_compact(array(lit(error).cast("string"))).alias("errors")
    return runs.select(*RUN_KEY, errors).withColumns(
        {"started_at": lit(now), "completed_at": lit(now), **counts}
    )


def build_failure_records(
    warehouse: Warehouse, failures: Mapping[str, str], now: datetime
) -> DataFrame:
    """Build log records for feeds that could not be read. They have no run date, so they are never replaced."""
    rows = ({"source": source, "error": error} for source, error in failures.items())
    failed_feeds = create_literal_df(
        warehouse.spark, rows, "run_date date, source string, error string"
    )
    return build_empty_run_records(failed_feeds, now, col("error"))


def upsert_log_records(
    warehouse: Warehouse,
    counted: Sequence[DataFrame] = (),
    blank: Sequence[DataFrame] = (),
) -> Written:
    """Upsert records into the sync log, keeping one per feed and run across reruns.

    A ``counted`` record replaces the stored one. A ``blank`` record is used only if the run has no record,
    or to add an error to a run with no items and no errors. Records without a run date are all kept.
    """
    table = warehouse.table("sync_log").with_all_columns()
    dfs_by_rank = {0: counted, 1: [table.read_or_empty()], 2: blank}
    records = union_all(
        df.withColumn("_rank", lit(rank))
        for rank, dfs in dfs_by_rank.items()
        for df in dfs
    )
    is_empty = (col("jobs_fetched") == 0) & (size("errors") == 0)
    deduplicated = first_per_group(
        records.filter("run_date is not null"),
        RUN_KEY,
        [col("_rank") > 0, is_empty, "_rank"],
    )
    return table.replace(
        deduplicated.union(records.filter("run_date is null and _rank > 0")).drop(
            "_rank"
        )
    )
