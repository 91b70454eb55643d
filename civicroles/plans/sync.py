"""Incremental sync: merge newly landed items into ``jobs``, run cleanup, and write the log and statistics.

A ledger tracks merged items, so each is parsed and merged once, however late it arrives.
A sync first records its items in ``pending_items`` and then writes ``jobs`` under the same tag. All later
steps can be replayed from those two tables, which is how the next sync recovers from an interrupted one.
"""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime, time, timezone
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from civicroles.functions.dates import to_utc_date
from civicroles.operators import cleanup, stats, upsert
from civicroles.operators.deactivation import deactivate
from civicroles.operators.frames import filter_to_matching_dates
from civicroles.operators.skew import adaptive_join
from civicroles.plans import logbook
from civicroles.plans.landing import quarantine_unreadable_items, screen
from civicroles.plans.maintenance import apply_post_sync_cleanup, cleanup_metrics
from civicroles.plans.merging import ITEM_KEY, LEGACY, SYNCED, SyncMerger
from civicroles.plans.rewriting import write_changes
from civicroles.session import checkpoint, run_concurrently
from civicroles.sources.buckets import Buckets
from civicroles.sources.feeds import DAILY_FEEDS, LEGACY_FEEDS, Feed, get_feed_by_name
from civicroles.sources.schemas import POSTING_KEY, SCHEMAS, TRACKED_COLUMNS
from civicroles.sources.scratch import Stage, staging
from civicroles.sources.tables import TableVersion, Written
from civicroles.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NOON_UTC = time(12, tzinfo=timezone.utc)


def sync(
    warehouse: Warehouse,
    now: datetime,
    source: str | None = None,
    since: date | None = None,
    until: date | None = None,
    track_changes: bool = False,
) -> Written:
    """Merge the unmerged items of all daily feeds, or only of the feed named ``source``.

    Runs before ``since`` or after ``until`` are left for a later sync. With ``track_changes``, inserted
    and updated rows get a ``change_type`` and are recorded in ``sync_changes`` under the date of ``now``.
    Rows are never deleted: a posting is deactivated if a late-arriving item displaces its only item.
    """
    merger = SyncMerger(
        warehouse, SYNCED, [get_feed_by_name(source)] if source else DAILY_FEEDS
    )
    return _run_sync(merger, now, since, until, track_changes)


def legacy_sync(
    warehouse: Warehouse,
    now: datetime,
    source: str | None = None,
    since: date | None = None,
) -> Written:
    """Run the legacy sync: five feeds, looser filtering, and no blocklist, enrichment or deduplication."""
    merger = SyncMerger(
        warehouse,
        LEGACY,
        [get_feed_by_name(source, LEGACY_FEEDS)] if source else LEGACY_FEEDS,
    )
    return _run_sync(merger, now, since)


def backfill_daily_syncs(warehouse: Warehouse) -> DataFrame:
    """Backfill one sync at noon UTC for each date that has unmerged items, and return ``sync_changes``.

    Late items for an already recorded date go into the first unrecorded date, or else the last recorded one.
    """
    _recover_incomplete_sync(warehouse)
    unmerged = _get_unmerged_items(
        SyncMerger(warehouse, SYNCED), warehouse.read("feed_items")
    )
    run_dates = sorted(unmerged.agg(collect_set("run_date")).first()[0])
    latest_version = warehouse.table("sync_changes").latest()
    last_tracked_date = (
        _parse_tracked_date(latest_version) if latest_version else date.min
    )
    for day in [day for day in run_dates if day > last_tracked_date] or [
        last_tracked_date
    ] * bool(run_dates):
        sync(warehouse, datetime.combine(day, NOON_UTC), until=day, track_changes=True)
    return warehouse.read_or_empty("sync_changes").drop("earlier")


def upsert_incoming(warehouse: Warehouse) -> Written:
    """Upsert the already normalized rows of ``incoming_jobs`` into the affected buckets of ``jobs``."""
    table = warehouse.table("jobs").with_all_columns()
    deduplicated = upsert.deduplicate_incoming(
        warehouse.read("incoming_jobs"), warehouse.blocklist
    )
    enriched = upsert.enrich(deduplicated, warehouse.keywords.sectors)
    write_result = table.merge(
        enriched, upsert.merge_runs, "upsert", check_unique_postings
    )
    return replace(write_result, rows=table.read())


def check_unique_postings(jobs: DataFrame) -> None:
    """Raise if two rows share a source and source id."""
    if (
        duplicate := jobs.groupBy(*POSTING_KEY)
        .count()
        .filter("count > 1")
        .orderBy(*POSTING_KEY)
        .first()
    ):
        raise ValueError(
            f"{duplicate.source} posting {duplicate.source_id} is stored {duplicate['count']} times"
        )


def write_stats_report(
    warehouse: Warehouse, now: datetime, table: str = "jobs"
) -> DataFrame:
    """Compute and save the statistics report for the current version of the table."""
    report = stats.job_stats(
        warehouse.read(table), warehouse.read_or_empty("sync_log"), now
    )
    return warehouse.report("job_stats", report)


def _run_sync(
    merger: SyncMerger,
    now: datetime,
    since: date | None,
    until: date | None = None,
    track_changes: bool = False,
) -> Written:
    """Run the pipeline shared by the daily and legacy syncs."""
    warehouse = merger.warehouse
    _recover_incomplete_sync(warehouse)
    tag = (
        f"{merger.kind}.{to_utc_date(now) if track_changes else ''}.{uuid.uuid4().hex}"
    )
    items = warehouse.read_spread("feed_items")
    if since:
        items = items.filter(col("run_date") >= since)
    if until:
        items = items.filter(col("run_date") <= until)
    with staging(warehouse.spark) as stage:
        (screened, failures), table, _ = run_concurrently(
            lambda: _screen_readable_feeds(merger, items, stage),
            lambda: warehouse.table("jobs").with_all_columns().with_dealt_seed(stage),
            lambda: (warehouse.states, warehouse.cleanup_rules),
        )
        merged, pending, _ = run_concurrently(
            lambda: merger.merged_postings(table, screened, stage),
            lambda: warehouse.table("pending_items")
            .replace(merger.trace(screened), tag)
            .rows,
            lambda: quarantine_unreadable_items(warehouse, screened),
        )
        # Displacing an item also reverts its timestamp, but readers rely on updated_at never decreasing.
        timestamped = merged.withColumn(
            "updated_at", greatest("updated_at", "earlier_stamp")
        )
        merged = deactivate(timestamped, col("withdrawn"), "displaced").drop(
            "withdrawn", "earlier_stamp"
        )
        cleanup_step = partial(
            _clean_and_track_changes,
            merger=merger,
            now=now,
            track_changes=track_changes,
            buckets=table.buckets,
        )
        write_result, run_records, fallback_records = run_concurrently(
            lambda: write_changes(table, cleanup_step, tag, cleanup_metrics(), merged),
            lambda: checkpoint(merger.run_records(pending)),
            lambda: checkpoint(
                _build_fallback_log_records(merger, pending, failures, now)
            ),
        )
    _write_log_and_changes(warehouse, table.latest(tag), run_records, fallback_records)
    _, write_result.reports["job_stats"] = run_concurrently(
        lambda: merger.remember(pending, tag),
        lambda: write_stats_report(warehouse, now),
    )
    write_result.metrics["failed_feeds"] = sorted(failures)
    return write_result


def _build_fallback_log_records(
    merger: SyncMerger, pending: DataFrame, failures: Mapping[str, str], now: datetime
) -> DataFrame:
    """Build a failure record per failed feed, and an empty record per other feed and date in case it had no items."""
    successful_feeds = [feed.name for feed in merger.feeds if feed.name not in failures]
    run_dates = pending.agg(
        array_append(collect_set("run_date"), lit(to_utc_date(now))).alias("days")
    )
    runs = run_dates.select(explode("days").alias("run_date")).withColumn(
        "source", explode(lit(successful_feeds))
    )
    return logbook.build_empty_run_records(runs, now).unionByName(
        logbook.build_failure_records(merger.warehouse, failures, now)
    )


def _clean_and_track_changes(
    jobs: DataFrame,
    merger: SyncMerger,
    now: datetime,
    track_changes: bool,
    buckets: Buckets,
) -> DataFrame:
    warehouse = merger.warehouse
    if merger.kind == LEGACY:
        return cleanup.run_legacy_post_sync_cleanup(
            jobs.drop("earlier"), now, warehouse.states, warehouse.cleanup_rules
        )
    if not track_changes:
        return apply_post_sync_cleanup(warehouse, jobs.drop("earlier"), now, buckets)
    previous_values = when(col("_merged"), col("earlier")).otherwise(
        struct(*TRACKED_COLUMNS)
    )
    return upsert.with_change_type(
        apply_post_sync_cleanup(
            warehouse, jobs.withColumn("earlier", previous_values), now, buckets
        )
    )


def _recover_incomplete_sync(warehouse: Warehouse) -> None:
    """If the last sync wrote ``jobs`` but is not yet in its ledger, write its changes, log and ledger records."""
    pending_table = warehouse.table("pending_items")
    if not (pending_version := pending_table.latest()):
        return
    merger = SyncMerger(warehouse, pending_version.tag.partition(".")[0])
    if merger.ledger.latest(pending_version.tag) or not (
        jobs_version := warehouse.table("jobs").latest(pending_version.tag)
    ):
        return
    items = pending_table.read()
    _write_log_and_changes(warehouse, jobs_version, merger.run_records(items))
    merger.remember(items, jobs_version.tag)


def _write_log_and_changes(
    warehouse: Warehouse, merged: TableVersion, counted: DataFrame, *blank: DataFrame
) -> None:
    run_concurrently(
        lambda: logbook.upsert_log_records(warehouse, [counted], blank),
        lambda: _record_changes(warehouse, merged),
    )


def _record_changes(warehouse: Warehouse, merged: TableVersion) -> None:
    if tracked_date := _parse_tracked_date(merged):
        flagged = warehouse.spark.read.schema(SCHEMAS["sync_changes"]).parquet(
            merged.path
        )
        changes = flagged.filter("change_type is not null").withColumn(
            "run_date", lit(tracked_date)
        )
        warehouse.table("sync_changes").merge(changes, upsert.net_changes, merged.tag)


def _parse_tracked_date(version: TableVersion) -> date | None:
    date_str = version.tag.split(".")[1]
    return date.fromisoformat(date_str) if date_str else None


def _get_unmerged_items(merger: SyncMerger, items: DataFrame) -> DataFrame:
    """Return the feeds' items that are not in the ledger. For dates with no new items, only key columns are read."""
    items = items.filter(col("source").isin([feed.name for feed in merger.feeds]))
    ledger = merger.ledger
    if not ledger.exists():
        return items
    new_keys = checkpoint(
        items.select(*ITEM_KEY).subtract(ledger.read().select(*ITEM_KEY))
    )
    return adaptive_join(filter_to_matching_dates(items, new_keys), new_keys, ITEM_KEY)


def _screen_readable_feeds(
    merger: SyncMerger, items: DataFrame, stage: Stage
) -> tuple[DataFrame, dict[str, str]]:
    """Return the screened new items and the error message of each feed whose files could not be read.

    All feeds share one scan. Only if that fails is each feed read separately, so that the unreadable
    ones can be skipped. Any other error, such as a failed write, aborts the sync.
    """
    warehouse, feeds = merger.warehouse, merger.feeds
    try:
        return screen(warehouse, _get_unmerged_items(merger, items), feeds, stage), {}
    except (PySparkException, Py4JJavaError) as error:
        failures = {
            feed.name: read_error
            for feed in feeds
            if (read_error := _get_read_error(items, feed))
        }
        if not failures:
            raise
        if len(failures) == len(feeds):
            raise ValueError(f"no feed could be read: {failures}") from error
    log.error("feeds are left out of this sync: %s", failures)
    readable = [feed for feed in feeds if feed.name not in failures]
    return (
        screen(
            warehouse,
            _get_unmerged_items(replace(merger, feeds=readable), items),
            readable,
            stage,
        ),
        failures,
    )


def _get_read_error(items: DataFrame, feed: Feed) -> str | None:
    try:
        items.filter(col("source") == feed.name).write.format("noop").mode(
            "append"
        ).save()
    except Py4JJavaError as error:
        return error.java_exception.toString().strip().partition("\n")[0]
    except PySparkException as error:
        return str(error).strip().partition("\n")[0]
    return None
