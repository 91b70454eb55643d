"""Merge feed items into ``jobs`` with the same result regardless of arrival order or batching.

Most items are simply upserted over the stored row. A late-arriving item, however, may belong to an old run,
or precede and so displace an item that is already merged. To handle this, each sync kind persists a ledger
with the few columns that determine whether an item is written, and each posting's origin: a snapshot of its
row before the sync first merged it. An affected posting is replayed from its origin with and without the new
items, and the diff is applied to its current row. Changes made by other jobs in between are preserved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    struct,
)

from civicroles.functions.pay import PAY_PERIODS_WITH_WEEKS
from civicroles.operators import ingest, upsert
from civicroles.operators.frames import (
    filter_to_matching_dates,
    replace_rows,
    union_all,
)
from civicroles.operators.skew import is_hot_key, adaptive_join
from civicroles.session import run_concurrently
from civicroles.sources.buckets import Buckets
from civicroles.sources.feeds import DAILY_FEEDS, Feed
from civicroles.sources.schemas import JOB_COLUMN_TYPES, POSTING_KEY
from civicroles.sources.scratch import Stage
from civicroles.sources.tables import Table
from civicroles.sources.warehouse import Warehouse

ITEM_KEY = ("item_id", *ingest.RUN_KEY)
SYNCED = "synced"
LEGACY = "legacy"
STREAMED = "streamed"

_KEY_COLUMNS = list(POSTING_KEY)


@dataclass(frozen=True)
class SyncMerger:
    """Merges items for one sync ``kind``. Kinds filter and parse items differently, so each keeps its own state."""

    warehouse: Warehouse
    kind: str
    feeds: Sequence[Feed] = DAILY_FEEDS
    landed: str = "feed_items"
    """The landing table from which previously merged items can be re-read."""

    @property
    def ledger(self) -> Table:
        """The table holding the ``trace`` of every merged item, by run date."""
        return self.warehouse.table(f"{self.kind}_items")

    @property
    def origins(self) -> Table:
        """The table holding each posting's ``origin`` snapshot (null if it was not stored) and run dates (``days``)."""
        return self.warehouse.table(f"{self.kind}_origins")

    def trace(self, screened: DataFrame) -> DataFrame:
        """Convert screened items to ledger records."""
        return ingest.trace(screened, self._blocklist)

    def merged_postings(
        self, jobs: Table, screened: DataFrame, stage: Stage
    ) -> DataFrame:
        """Return the merged rows of all postings affected by these items, with their ``earlier`` tracked values.

        A posting is flagged ``withdrawn`` if all of its source items have been displaced.
        """

        def stage_bucketed(df: DataFrame) -> DataFrame:
            return stage(jobs.buckets.align(df), jobs.buckets)

        pending = self.trace(screened)
        if not self.origins.exists():
            written = stage_bucketed(ingest.get_written_items(pending))
            affected = _aggregate_by_posting(written.withColumn("lost", lit(False)))
            stored, incoming = jobs.read_or_empty(), self._winners(
                screened, written, jobs.buckets
            )
            # Both joins below sort full rows, so pre-filter to the rows that will match.
            stored = stored.join(
                jobs.buckets.lookup(written), _KEY_COLUMNS, "semi"
            ).select(stored["*"])
            merged = upsert.merge_touched(
                upsert.snapshot_tracked_values(stored), incoming
            ).withColumn("withdrawn", lit(False))
            return run_concurrently(
                lambda: stage_bucketed(merged),
                lambda: self._note_origins(jobs.buckets.align(affected), stored),
            )[0]

        changed_items = stage_bucketed(
            self._contest(pending, pending).filter("not was_written or not is_written")
        )
        affected = _aggregate_by_posting(
            changed_items.withColumn("lost", ~col("is_written"))
        )
        current = jobs.touched_by(affected).join(
            jobs.buckets.align(affected), _KEY_COLUMNS, "semi"
        )
        current = upsert.snapshot_tracked_values(stage_bucketed(current))
        is_late = array_min("new_days") < array_max(array_except("days", "new_days"))
        to_replay = stage(
            self._note_origins(affected, current)
            .join(affected, _KEY_COLUMNS)
            .filter(col("lost") | is_late)
        )
        if not to_replay.isEmpty():
            replayed = self._revised(
                current.join(to_replay, _KEY_COLUMNS, "semi"), to_replay, pending, stage
            )
            current = jobs.buckets.align(
                replace_rows(current, stage(replayed), _KEY_COLUMNS)
            )
        merged = upsert.merge_runs(
            current,
            self._winners(screened, changed_items.filter("is_written"), jobs.buckets),
        )
        is_withdrawn = (
            col("withdrawn").eqNullSafe(True)
            if "withdrawn" in merged.columns
            else lit(False)
        )
        # The full outer join leaves each row in its bucket, although Spark no longer tracks the partitioning.
        return stage(merged.withColumn("withdrawn", is_withdrawn), jobs.buckets)

    def run_records(self, pending: DataFrame) -> DataFrame:
        """Build log records for the pending items' runs, including previously merged items in the counts."""
        return ingest.run_records(union_all([pending, self.ledger.touched_by(pending)]))

    def remember(self, pending: DataFrame, tag: str = "") -> None:
        """Append pending records to the ledger. Call this only after their items are written to ``jobs``."""
        self.ledger.append(pending.hint("rebalance", "run_date"), tag=tag)

    @property
    def _blocklist(self) -> DataFrame | None:
        return None if self.kind == LEGACY else self.warehouse.blocklist

    def _winners(
        self, screened: DataFrame, written: DataFrame, buckets: Buckets
    ) -> DataFrame:
        """Return the rows to merge, one per ``written`` item. Full rows are shuffled once, directly to their buckets.

        Only rows with hot posting keys are pre-filtered, as they would otherwise skew a single task.
        """
        admitted = screened.filter(col("status") == "admitted")
        item_key = struct("run_date", "item_id")
        is_hot = is_hot_key(admitted, _KEY_COLUMNS)
        items = admitted.filter(~is_hot).unionByName(
            admitted.filter(is_hot).join(written.filter(is_hot), list(ITEM_KEY), "semi")
        )
        written_keys = (
            buckets.align(written)
            .groupBy(_KEY_COLUMNS)
            .agg(collect_list(item_key).alias("wanted"))
        )
        selected = (
            buckets.align(items)
            .join(written_keys, _KEY_COLUMNS)
            .filter(array_contains("wanted", item_key))
        )
        return upsert.deduplicate_incoming(
            self._postings(selected), order="item_id"
        ).hint("merge")

    def _postings(self, admitted: DataFrame) -> DataFrame:
        keywords = self.warehouse.keywords
        states = self.warehouse.states
        if self.kind != LEGACY:
            postings = ingest.to_postings(
                admitted, self.feeds, keywords.org_types(), states
            )
            return upsert.enrich(postings, keywords.sectors)
        org_types = keywords.org_types("org_type_old")
        return ingest.to_postings(
            admitted, self.feeds, org_types, states, PAY_PERIODS_WITH_WEEKS
        ).drop("fingerprint")

    def _contest(self, pending: DataFrame, run_dates: DataFrame) -> DataFrame:
        """Return the items written without (``was_written``) or with (``is_written``) the pending ones on these dates."""
        ledger_items = self.ledger.touched_by(run_dates)
        before = ingest.get_written_items(ledger_items).withColumn(
            "was_written", lit(True)
        )
        after = ingest.get_written_items(union_all([ledger_items, pending])).withColumn(
            "is_written", lit(True)
        )
        return before.join(after, [*ITEM_KEY, "source_id"], "full").fillna(False)

    def _note_origins(self, affected: DataFrame, stored: DataFrame) -> DataFrame:
        """Upsert new run dates into ``origins``, and snapshot the stored rows of postings new to this sync kind."""

        def merge_origins(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, _KEY_COLUMNS, "full").selectExpr(
                *_KEY_COLUMNS,
                "sort_array(array_union(coalesce(days, array()), coalesce(new_days, array()))) as days",
                "if(days is null, found, origin) as origin",
            )

        snapshots = upsert.with_last_run(stored).select(
            *_KEY_COLUMNS, struct(*JOB_COLUMN_TYPES, "last_run").alias("found")
        )
        return self.origins.merge(
            affected.join(snapshots, _KEY_COLUMNS, "left"), merge_origins
        ).rows

    def _revised(
        self, current: DataFrame, to_replay: DataFrame, pending: DataFrame, stage: Stage
    ) -> DataFrame:
        """Recompute the current rows of the ``to_replay`` postings as if the pending items had arrived on time."""
        run_dates = to_replay.select(explode("days").alias("run_date")).union(
            pending.select("run_date")
        )
        write_flags = stage(
            self._contest(pending, run_dates)
            .join(to_replay, _KEY_COLUMNS, "semi")
            .drop("source_id")
        )
        landed = filter_to_matching_dates(
            self.warehouse.table(self.landed).touched_by(write_flags), write_flags
        )
        items = adaptive_join(
            landed, write_flags.select(*ITEM_KEY), ITEM_KEY
        ).dropDuplicates(["item_id"])
        parsed = stage(
            ingest.screen_items(items, self.feeds, self.warehouse.keywords.public)
        )
        postings = stage(self._postings(parsed).join(write_flags, list(ITEM_KEY)))
        origins = to_replay.filter("origin is not null").select("origin.*")
        before, after = (
            upsert.merge_runs(origins, postings.filter(flag))
            for flag in ("was_written", "is_written")
        )
        return upsert.apply_merge_diff(current, before, after)


def _aggregate_by_posting(items: DataFrame) -> DataFrame:
    """Aggregate items by posting into their run dates (``new_days``) and whether any was displaced (``lost``)."""
    return items.groupBy(_KEY_COLUMNS).agg(
        collect_set("run_date").alias("new_days"), bool_or("lost").alias("lost")
    )
