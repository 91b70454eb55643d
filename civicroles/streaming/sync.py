"""Streaming version of the daily sync, which merges feed items as they land.

Each batch reads and rewrites only the ``jobs`` buckets that its postings map to, and reads only its own
dates from the ledger. The stream archives payloads to reprocess the rare posting affected by a late item;
see ``plans.merging``. The query itself is stateless.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civicroles.operators import ingest, monitoring, pages, stats
from civicroles.operators.frames import replace_rows
from civicroles.plans import logbook, maintenance
from civicroles.plans.landing import (
    quarantine_unreadable_items,
    quarantine_pages,
    screen,
)
from civicroles.plans.merging import STREAMED, SyncMerger
from civicroles.plans.sync import write_stats_report
from civicroles.session import run_concurrently
from civicroles.sources.feeds import DAILY_FEEDS
from civicroles.sources.raw_files import stream_files
from civicroles.sources.schemas import POSTING_KEY
from civicroles.sources.scratch import staging
from civicroles.sources.tables import StaleWriteError, Written
from civicroles.sources.warehouse import Warehouse
from civicroles.streaming.runner import (
    Intake,
    with_batch_metrics,
    read_stream,
    run_stream,
)

log = logging.getLogger(__name__)

STREAM_TAG = "stream_sync"
MAX_ATTEMPTS = 3
ITEM_IDS_PER_RESPONSE = 2**26


def stream_sync(
    warehouse: Warehouse,
    intake: Intake = Intake(),
    clean_every: int | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Merge the daily feeds' items into ``jobs`` as they land, log their runs, and return the table.

    A posting that reappears is reactivated. A concurrent cleanup would lose a write conflict to every batch,
    so the stream runs it inline every ``clean_every`` batches, as of ``now`` or the current time.
    """
    stream_df, merge_fn = _build_landing_stream(warehouse, intake)

    def merge_and_clean(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(warehouse, batch_df)
        if clean_every and (batch_id + 1) % clean_every == 0:
            maintenance.after_sync(warehouse, now or datetime.now(timezone.utc))

    run_stream(warehouse, STREAM_TAG, stream_df, merge_and_clean, intake)
    return warehouse.read_or_empty("jobs")


def continuous_sync(
    warehouse: Warehouse, intake: Intake = Intake(), now: datetime | None = None
) -> Written:
    """Run the sync as a long-running service: merge like ``stream_sync`` while periodically calling ``publish``.

    Merging and publishing write different tables, so neither blocks or overwrites the other, and each cleanup
    is independent of earlier ones. Return the result of the final publish, after the last batch.
    Publishing is skipped if the source versions and the as-of time are unchanged.
    """
    source_tables = [
        warehouse.table("jobs"),
        warehouse.table("sync_log"),
        _create_merger(warehouse).ledger,
    ]
    last_state, last_result = None, None

    def publish_if_changed() -> Written:
        nonlocal last_state, last_result
        as_of = now or datetime.now(timezone.utc)
        if (
            state := (as_of, [table.latest() for table in source_tables])
        ) != last_state:
            last_state, last_result = state, publish(warehouse, as_of)
        return last_result

    stream_df, merge_fn = _build_landing_stream(warehouse, intake)
    run_stream(
        warehouse,
        STREAM_TAG,
        stream_df,
        lambda batch_df, _: merge_fn(warehouse, batch_df),
        intake,
        publish_if_changed,
    )
    return publish_if_changed()


def publish(warehouse: Warehouse, now: datetime) -> Written:
    """Write a cleaned snapshot of ``jobs`` to ``published_jobs``, with the ``job_stats`` and ``run_yields`` reports."""
    merger = _create_merger(warehouse)
    # A batch commits the ledger last, so reading it first ensures the other tables contain everything it lists.
    ledger_df = merger.ledger.read_or_empty()
    origins_df = merger.origins.read_or_empty()
    metrics = {**maintenance.cleanup_metrics(), **stats.status_metrics()}
    with staging(warehouse.spark) as stage:
        jobs_df = (
            warehouse.table("jobs")
            .with_all_columns()
            .with_dealt_seed(stage)
            .read_spread()
        )
        result = warehouse.table("published_jobs").replace(
            maintenance.apply_post_sync_cleanup(warehouse, jobs_df, now),
            metrics=metrics,
        )
    yields_df = monitoring.run_yields(
        ingest.run_records(ledger_df),
        ingest.get_written_items(ledger_df),
        origins_df.filter("origin is not null"),
        result.rows,
    )
    result.reports["job_stats"], result.reports["run_yields"] = run_concurrently(
        lambda: write_stats_report(warehouse, now, "published_jobs"),
        lambda: warehouse.report("run_yields", yields_df),
    )
    return result


def merge_batch(warehouse: Warehouse, items: DataFrame) -> None:
    """Merge and log one batch of feed items. The merge is idempotent, even after a failure at any point."""
    merger = _create_merger(warehouse)
    items = warehouse.table(merger.landed).append(items).rows
    for attempts_left in reversed(range(MAX_ATTEMPTS)):
        try:
            return _merge_items(merger, items)
        except StaleWriteError as error:
            if not attempts_left:
                raise
            log.warning("merging the batch again: %s", error)


def merge_files(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Merge one batch of raw responses. Each item's id is derived from its response id and position."""
    with staging(warehouse.spark) as stage:
        pages_df = stage(pages.open_files(parsed))
        quarantine_pages(warehouse, pages_df)
        item_id = col("response_id") * ITEM_IDS_PER_RESPONSE + col("pos")
        merge_batch(
            warehouse, pages.explode_items(pages_df).withColumn("item_id", item_id)
        )


def _merge_items(merger: SyncMerger, items: DataFrame) -> None:
    warehouse = merger.warehouse
    jobs_table = warehouse.table("jobs").with_all_columns()

    def apply_changes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            replace_rows(existing_df, updates_df, POSTING_KEY)
            .filter("withdrawn is not true")
            .drop("withdrawn")
        )

    with staging(warehouse.spark) as stage:
        screened_items, _ = run_concurrently(
            lambda: screen(warehouse, items, merger.feeds, stage),
            lambda: jobs_table.with_dealt_seed(stage),
        )
        merged_df, _ = run_concurrently(
            lambda: merger.merged_postings(jobs_table, screened_items, stage),
            lambda: quarantine_unreadable_items(warehouse, screened_items),
        )
        jobs_table.merge(
            merged_df.drop("earlier", "earlier_stamp"), apply_changes, STREAM_TAG
        )
        pending_entries = merger.trace(screened_items)
        logbook.upsert_log_records(warehouse, [merger.run_records(pending_entries)])
        merger.remember(pending_entries)


def _create_merger(warehouse: Warehouse) -> SyncMerger:
    return SyncMerger(warehouse, STREAMED, landed="streamed_payloads")


def _build_landing_stream(
    warehouse: Warehouse, intake: Intake
) -> tuple[DataFrame, Callable[[Warehouse, DataFrame], None]]:
    """Return the landing stream and the function that merges each of its batches."""
    if not intake.raw:
        return read_stream(warehouse, "feed_items", intake, heavy=True), merge_batch
    if not intake.folder:
        raise ValueError("name the folder in which the raw responses land")
    return (
        with_batch_metrics(
            stream_files(
                warehouse.spark, str(intake.folder), DAILY_FEEDS, intake.files_per_batch
            )
        ),
        merge_files,
    )
