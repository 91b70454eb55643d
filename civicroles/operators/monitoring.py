"""Feed health monitoring: coverage gaps in the planned searches, outages, and failures in the sync log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    unix_micros,
    when,
)

from civicroles.functions.expressions import first_match
from civicroles.operators.ranking import with_running_total
from civicroles.session import checkpoint
from civicroles.sources.schemas import POSTING_KEY

# The feeds that are searched by keyword and state, and the pages planned for each search.
GRID_SOURCES = ("jooble", "adzuna", "careerjet")
GRID_PAGES = (1, 2)

SEARCH_KEY = ("run_date", "source", "query_no")


def compute_harvest_coverage(
    searches: DataFrame,
    items: DataFrame,
    sources: Sequence[str] = GRID_SOURCES,
    pages: Sequence[int] = GRID_PAGES,
) -> DataFrame:
    """Count ingested items per run, planned search and page, flagging pages with no items as gaps."""
    join_keys = ["run_date", "query_no"]
    ingested_counts = (
        items.select(*join_keys, "page", "item_id")
        .distinct()
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("search_items"),
            array(*(count_if(col("page") == page) for page in pages)).alias(
                "page_items"
            ),
        )
    )
    # The set of distinct run dates stays small regardless of the number of items.
    run_dates = items.agg(collect_set("run_date")).scalar()
    planned = (
        searches.filter(col("source").isin(*sources))
        .withColumn("run_dates", run_dates)
        .withColumn("run_date", explode("run_dates"))
    )
    item_count = coalesce(get("page_items", "place"), lit(0))
    return (
        planned.join(ingested_counts, join_keys, "left")
        .select("*", posexplode(lit(list(pages))).alias("place", "page"))
        .select(
            *join_keys,
            "page",
            "source",
            "keyword",
            "location",
            item_count.alias("item_count"),
            (item_count == 0).alias("is_gap"),
            coalesce("search_items", lit(0)).alias("search_items"),
        )
    )


def detect_feed_outages(responses: DataFrame, searches: DataFrame) -> DataFrame:
    """Count unanswered searches and failed and empty responses per run and planned feed, and assign a ``status``.

    The status is 'silent' with no responses, 'down' if all failed, 'empty' with no items, 'partial' if any
    search had no successful response, and 'ok' otherwise. ``responses`` comes from ``pages.summarize_responses``.
    """
    run_keys = ["run_date", "source"]
    item_count = col("item_count")
    counts = {
        "responses": F.count("*"),
        "failed_responses": count_if(item_count.isNull()),
        "empty_responses": count_if(item_count == 0),
        "item_count": F.sum(item_count),
    }
    per_search = checkpoint(
        responses.groupBy(*SEARCH_KEY).agg(
            *(count.alias(name) for name, count in counts.items())
        )
    )
    planned = searches.select("source", "query_no", lit(True).alias("planned"))
    per_run = (
        per_search.join(planned, ["source", "query_no"], "left")
        .groupBy(run_keys)
        .agg(
            count_if(col("planned") & item_count.isNotNull()).alias("answered"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )
    expected_runs = (
        searches.groupBy("source")
        .agg(F.count("*").alias("planned_searches"))
        .withColumn("run_dates", per_search.agg(collect_set("run_date")).scalar())
        .withColumn("run_date", explode("run_dates"))
    )
    unanswered = col("planned_searches") - col("answered")
    status = first_match(
        [
            (col("responses") == 0, "silent"),
            (col("responses") == col("failed_responses"), "down"),
            (item_count == 0, "empty"),
            (unanswered > 0, "partial"),
        ],
        "ok",
    )
    return (
        expected_runs.join(per_run, run_keys, "left")
        .fillna(0)
        .select(
            *run_keys,
            "planned_searches",
            unanswered.alias("unanswered_searches"),
            *counts,
            status.alias("status"),
        )
    )


def check_search_completeness(responses: DataFrame) -> DataFrame:
    """Report pagination progress and the ``next_page`` per run and search, from each page's latest successful response.

    The ``status`` is 'failed' if no page succeeded, 'finished' once the provider's total or an empty
    page is reached, 'unknown' if no total was reported, and 'cut_off' otherwise.
    """
    page = col("page")
    total = col("reported_total")
    item_count = col("item_count")
    valid_response = when(
        item_count.isNotNull(), struct("fetched_at", "response_id", item_count, total)
    )
    is_fetched = col("kept").isNotNull()
    latest_total = col("kept.reported_total")
    # A search's pages are fetched sequentially, so each window partition is small enough for one task.
    running_page_count = count_if(is_fetched & (page > 0)).over(
        Window.partitionBy(*SEARCH_KEY).orderBy("page")
    )
    searches = (
        responses.groupBy(*SEARCH_KEY, "page")
        .agg(F.max(valid_response).alias("kept"))
        .withColumn("gapless", is_fetched & (running_page_count == page) & (page > 0))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.count("kept").alias("good_pages"),
            coalesce(F.sum("kept.item_count"), lit(0)).alias("item_count"),
            max_by(latest_total, when(latest_total.isNotNull(), page)).alias(
                "reported_total"
            ),
            (count_if("gapless") + 1).cast("int").alias("next_page"),
            F.min(when(col("kept.item_count") == 0, page)).alias("first_empty"),
        )
    )
    status = first_match(
        [
            (col("good_pages") == 0, "failed"),
            (
                (total <= item_count) | (col("first_empty") < col("next_page")),
                "finished",
            ),
            (total.isNull(), "unknown"),
        ],
        "cut_off",
    )
    missing = (
        when(total <= item_count, 0)
        .otherwise(total - item_count)
        .alias("missing_items")
    )
    return searches.select(
        *SEARCH_KEY,
        "good_pages",
        item_count,
        total,
        missing,
        "next_page",
        status.alias("status"),
    )


def run_yields(
    sync_log: DataFrame, written: DataFrame, initial: DataFrame, published: DataFrame
) -> DataFrame:
    """Return each sync log record's counts, plus how many postings ``written`` by its run are new or still active.

    A posting counts as ``first_seen`` unless it is in the ``initial`` table or an earlier run wrote it, and as
    ``still_active`` if it is active in the ``published`` table. Expects at most one row per posting and run.
    """
    posting_keys = list(POSTING_KEY)
    run_keys = ["run_date", "source"]
    is_first = col("run_date") == F.min("run_date").over(
        Window.partitionBy(posting_keys)
    )
    per_run = (
        written.withColumn("is_first", is_first)
        .join(
            initial.select(*posting_keys, lit(True).alias("was_given")),
            posting_keys,
            "left",
        )
        .join(published.select(*posting_keys, "is_active"), posting_keys, "left")
        .groupBy(run_keys)
        .agg(
            expr("count_if(is_first and was_given is null) first_seen"),
            expr("count_if(is_active) still_active"),
        )
    )
    return (
        sync_log.select(*run_keys, "jobs_fetched", "jobs_new", "unreadable")
        .join(per_run, run_keys, "left")
        .fillna(0)
    )


def summarize_sync_health(sync_log: DataFrame) -> DataFrame:
    """Summarize each feed's failed and empty runs, mean duration, longest failure streak and last success.

    Streaks are found as gaps and islands: consecutive failures share the same running count of successes.
    That count is distributed, so a feed with most of the records is not sorted in a single task.
    """
    failed = col("failed")
    runs = sync_log.distinct().select(
        "source",
        "started_at",
        "completed_at",
        "jobs_fetched",
        (size("errors") > 0).alias("failed"),
    )
    order_by = ["source", "started_at", "completed_at", "failed", "jobs_fetched"]
    duration_micros = (unix_micros("completed_at") - unix_micros("started_at")).cast(
        "decimal(28, 0)"
    )
    streaks = (
        with_running_total(runs, order_by, (~failed).cast("bigint"), "successes")
        .groupBy("source", "successes")
        .agg(
            F.count("*").alias("runs"),
            count_if(failed).alias("failures"),
            count_if(~failed & (col("jobs_fetched") == 0)).alias("empty"),
            F.sum("jobs_fetched").alias("fetched"),
            F.sum(duration_micros).alias("micros"),
            F.max(when(~failed, col("completed_at"))).alias("success_at"),
        )
    )
    return streaks.groupBy("source").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failed_runs"),
        F.sum("empty").alias("empty_runs"),
        F.sum("fetched").alias("jobs_fetched"),
        (F.sum("micros").cast("double") / F.sum("runs") / 1e6).alias("mean_seconds"),
        F.max("failures").alias("longest_failure_streak"),
        F.max("success_at").alias("last_success_at"),
    )
