"""Incremental materialized views over the landing zone. Each view function runs its stream and returns the table.

Rows are deduplicated by taking the min or max of a struct. The result is independent of arrival order,
and partial aggregation runs before the shuffle, so a hot key costs one row per task.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    least,
    md5,
    struct,
    timestamp_seconds,
    unix_date,
)

from civicroles.functions.dates import utc_date, utc_hour
from civicroles.functions.keys import opening_key, source_rank
from civicroles.functions.status import (
    GOVERNMENT_LEVELS,
    has_source_id,
    in_digest_area,
    is_open,
)
from civicroles.operators.frames import replace_rows, union_all
from civicroles.operators.ingest import is_readable
from civicroles.operators.preferences import MAX_LIST_LENGTH
from civicroles.operators.ranking import top_per_group
from civicroles.operators.skew import adaptive_join
from civicroles.session import checkpoint
from civicroles.sources.schemas import POSTING_KEY
from civicroles.sources.warehouse import Warehouse
from civicroles.streaming.runner import Intake, read_stream, run_stream

# Number of days after a run for which its postings are retained in streaming state.
WATERMARK_DAYS = 5

_FETCH_KEY = ["run_date", *POSTING_KEY]


def first_fetches(
    warehouse: Warehouse, intake: Intake = Intake(), open_days: int = WATERMARK_DAYS
) -> DataFrame:
    """Maintain the first fetch of each posting in each run, even if fetches arrive out of order.

    For runs in the last ``open_days``, streaming state counts each posting's fetches, so new postings are
    appended and later duplicates dropped without reading the table. A watermark evicts older runs. Because
    it would also drop their late rows, the raw stream is unioned with the aggregate, and rows with no state
    are looked up in the table. A date partition is rewritten only if one of its rows is superseded.
    """
    fetch_struct = struct("row_no", "fetched_at", "title", "organization").alias(
        "fetch"
    )
    fetches_df = _read_incoming_stream(
        warehouse, intake, "fetched_at", "title", "organization"
    ).select(*_FETCH_KEY, fetch_struct)
    state_df = (
        fetches_df.withColumn(
            "day", timestamp_seconds(unix_date("run_date").cast("long") * 86400)
        )
        .withWatermark("day", f"{open_days} days")
        .groupBy("day", *_FETCH_KEY)
        .agg(F.min("fetch.row_no").alias("lowest"), count("*").alias("so_far"))
        .drop("day")
    )

    def upsert_first_fetches(batch_df: DataFrame, batch_id: int) -> None:
        is_new = F.max("so_far").eqNullSafe(count("fetch"))
        candidates_df = checkpoint(
            batch_df.groupBy(_FETCH_KEY)
            .agg(
                F.min("fetch").alias("fetch"),
                F.min("lowest").alias("lowest"),
                is_new.alias("is_new"),
            )
            .filter("lowest is null or lowest = fetch.row_no")
            .select(*_FETCH_KEY, "fetch.*", "is_new")
        )
        table = warehouse.table("first_fetches")
        tag = f"batch_{batch_id}"
        if table.latest(tag) or candidates_df.isEmpty():
            return
        lookup_df = table.touched_by(candidates_df.filter("not is_new")).selectExpr(
            *_FETCH_KEY, "row_no as rival"
        )
        changes_df = candidates_df.join(lookup_df, _FETCH_KEY, "left").filter(
            "rival is null or row_no < rival"
        )
        upserts_df = changes_df.drop("is_new", "rival")
        table.merge(
            changes_df.filter("rival is not null"),
            lambda existing_df, _: replace_rows(existing_df, upserts_df, _FETCH_KEY),
            tag,
        )

    run_stream(
        warehouse,
        "first_fetches",
        union_all([fetches_df, state_df]),
        upsert_first_fetches,
        intake,
    )
    return warehouse.read_or_empty("first_fetches")


def kept_postings(warehouse: Warehouse, intake: Intake = Intake()) -> DataFrame:
    """Deduplicate by job opening, keeping the fetch from the highest-priority source and the last-seen time."""
    fetch_struct = struct(
        source_rank().alias("rank"), "fetched_at", "row_no", *POSTING_KEY
    )

    def merge_best_fetches(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        joined_df = existing_df.select(
            "group_key", fetch_struct.alias("kept"), "last_seen_at"
        ).join(updates_df, "group_key", "full")
        return joined_df.withColumn("kept", least("kept", "best")).select(
            "group_key",
            "kept.source",
            "kept.source_id",
            "kept.row_no",
            greatest("last_seen_at", "seen_at").alias("last_seen_at"),
            "kept.fetched_at",
        )

    def upsert_openings(batch_df: DataFrame, _: int) -> None:
        openings_df = batch_df.groupBy(md5(opening_key()).alias("group_key")).agg(
            F.min(fetch_struct).alias("best"), F.max("fetched_at").alias("seen_at")
        )
        warehouse.table("kept_postings").merge(
            checkpoint(openings_df), merge_best_fetches
        )

    fetches_df = _read_incoming_stream(
        warehouse, intake, "fetched_at", "title", "location_state"
    )
    run_stream(warehouse, "kept_postings", fetches_df, upsert_openings, intake)
    return warehouse.read_or_empty("kept_postings").drop("fetched_at")


def feed_volume(warehouse: Warehouse, intake: Intake = Intake()) -> DataFrame:
    """Count deliveries, distinct items and distinct unreadable items per feed and UTC hour.

    The stream is stateless. Deliveries are partitioned by day, and each batch recomputes only the hours it affects.
    """

    def update_hourly_volume(batch_df: DataFrame, batch_id: int) -> None:
        item_counts_df = checkpoint(
            batch_df.groupBy(
                "source", utc_hour("fetched_at").alias("hour_start"), "item_id"
            )
            .agg(
                count("*").alias("deliveries"),
                bool_and(is_readable()).alias("readable"),
            )
            .withColumn("day", utc_date("hour_start"))
        )
        deliveries_table = warehouse.table("item_deliveries")
        tag = f"batch_{batch_id}"
        if not deliveries_table.latest(tag):
            deliveries_table.append(item_counts_df, tag=tag)
        hourly_df = checkpoint(
            recompute_hourly_volume(
                deliveries_table.touched_by(item_counts_df), item_counts_df
            )
        )
        warehouse.table("feed_volume").merge(
            hourly_df, partial(replace_rows, key=["source", "hour_start"])
        )

    run_stream(
        warehouse,
        "feed_volume",
        read_stream(warehouse, "feed_items", intake, heavy=True),
        update_hourly_volume,
        intake,
    )
    return warehouse.read_or_empty("feed_volume").drop("day")


def recompute_hourly_volume(
    deliveries_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Recompute the volume for each feed and hour present in ``updates_df``."""
    hour_key = ["day", "source", "hour_start"]
    affected_df = adaptive_join(
        deliveries_df, updates_df.select(hour_key).distinct(), hour_key, "item_id"
    )
    return (
        affected_df.groupBy(*hour_key, "item_id", "readable")
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy(hour_key)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("item_count"),
            count_if(~col("readable")).alias("unreadable"),
        )
    )


def level_top_picks(
    warehouse: Warehouse, now: datetime | None = None, intake: Intake = Intake()
) -> DataFrame:
    """Maintain the digest's top postings per government level, as of ``now`` or each batch's processing time.

    A batch is usually ranked against the current picks only. The latest row of every posting is also
    stored, so the ranking can be fully recomputed when a pick changes or closes.
    """
    posting_columns = (
        "organization_type",
        "title",
        "closing_date",
        "location_state",
        "is_remote",
    )
    latest_row = F.max(
        struct("run_date", bitwise_not("row_no").alias("earliness"), *posting_columns)
    )

    def merge_latest_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(POSTING_KEY), "full").selectExpr(
            *POSTING_KEY, "greatest(row, latest) as row"
        )

    def update_top_picks(batch_df: DataFrame, _: int) -> None:
        postings_table = warehouse.table("current_postings")
        picks_table = warehouse.table("level_top_picks")
        is_still_open = is_open(now or datetime.now(timezone.utc))
        is_eligible = (
            col("organization_type").isin(*GOVERNMENT_LEVELS)
            & is_still_open
            & in_digest_area()
        )
        updates_df = checkpoint(
            batch_df.groupBy(*POSTING_KEY).agg(latest_row.alias("latest"))
        )
        changed_df = (
            postings_table.merge(updates_df, merge_latest_rows)
            .rows.join(updates_df, list(POSTING_KEY), "semi")
            .select(*POSTING_KEY, "row.*")
        )
        if picks_table.exists() and _all_picks_still_valid(
            picks_table.read(), changed_df, is_still_open
        ):
            candidates_df = union_all(
                [picks_table.read(), changed_df.filter(is_eligible)]
            )
        else:
            candidates_df = (
                postings_table.read().select(*POSTING_KEY, "row.*").filter(is_eligible)
            )
        sort_order = [desc_nulls_last("closing_date"), *POSTING_KEY]
        top_picks_df = top_per_group(
            candidates_df, ["organization_type"], sort_order, MAX_LIST_LENGTH
        )
        picks_table.replace(
            top_picks_df.select(
                "organization_type", "pos", *POSTING_KEY, "title", "closing_date"
            )
        )

    run_stream(
        warehouse,
        "level_top_picks",
        _read_incoming_stream(warehouse, intake, *posting_columns),
        update_top_picks,
        intake,
    )
    return warehouse.read_or_empty("level_top_picks")


def _all_picks_still_valid(
    picks_df: DataFrame, changed_df: DataFrame, is_still_open: Column
) -> bool:
    """Return True if no pick has closed or appears among the changed postings."""
    return (
        picks_df.filter(~is_still_open).isEmpty()
        and changed_df.join(picks_df, list(POSTING_KEY), "left_semi").isEmpty()
    )


def _read_incoming_stream(
    warehouse: Warehouse, intake: Intake, *columns: str
) -> DataFrame:
    return read_stream(
        warehouse, "incoming_jobs", intake, *_FETCH_KEY, "row_no", *columns
    ).filter(has_source_id())
