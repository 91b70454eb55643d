"""Ingestion jobs: fetch responses, split them into items, and parse the items into postings."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from civicroles.functions.expressions import any_of
from civicroles.operators import field_errors, ingest, monitoring, pages
from civicroles.operators.frames import replace_rows, union_all
from civicroles.operators.ranking import with_row_number
from civicroles.session import temporary_defaults, run_concurrently
from civicroles.sources import providers
from civicroles.sources.feeds import ALL_FEEDS, Feed, get_feed_by_name
from civicroles.sources.raw_files import read_files, small_file_settings
from civicroles.sources.scratch import Stage, staging
from civicroles.sources.tables import Written
from civicroles.sources.warehouse import Warehouse

FETCH_ORDER = ("run_date", "query_no", "page", "fetched_at", "response_id", "pos")


def harvest(
    warehouse: Warehouse,
    endpoints: Mapping[str, providers.Endpoint],
    run_date: date,
    transport: Callable = providers.send,
) -> Written:
    """Fetch the planned searches into ``feed_pages``. A rerun resumes unfinished searches.

    The metrics count all responses, ``failed`` responses, and searches stopped by a page limit (``cut_off``).
    """

    def get_search_progress() -> DataFrame:
        responses = warehouse.read_or_empty("feed_pages").filter(
            col("run_date") == run_date
        )
        return monitoring.check_search_completeness(
            pages.summarize_responses(responses, ALL_FEEDS)
        )

    is_unfinished = ~col("status").eqNullSafe("finished")
    searches = (
        warehouse.read("harvest_queries")
        .join(get_search_progress(), ["source", "query_no"], "left")
        .filter(is_unfinished)
    )
    responses = providers.fetch_searches(
        searches.fillna({"next_page": 1}), endpoints, run_date, transport
    )
    result = warehouse.table("feed_pages").append(responses, {"responses": count("*")})
    at_page_limit = any_of(
        (col("source") == name) & (col("next_page") > endpoint.pages)
        for name, endpoint in endpoints.items()
        if endpoint.is_paged and endpoint.pages is not None
    )
    result.metrics["failed"] = (
        pages.summarize_responses(result.rows, ALL_FEEDS)
        .filter("item_count is null")
        .count()
    )
    result.metrics["cut_off"] = (
        get_search_progress().filter(is_unfinished & at_page_limit).count()
    )
    return result


def unpack_pages(warehouse: Warehouse) -> Written:
    """Explode all of ``feed_pages`` into ``page_items`` and quarantine failed responses."""
    with staging(warehouse.spark) as stage:
        parsed = stage(pages.open_responses(warehouse.read("feed_pages"), ALL_FEEDS))
        quarantine_pages(warehouse, parsed)
        return warehouse.table("page_items").replace(
            pages.explode_items_with_titles(parsed, ALL_FEEDS)
        )


def land_pages(warehouse: Warehouse) -> Written:
    """Append the items of responses not yet landed to ``feed_items``, where the sync reads them.

    Item ids continue from the current maximum, in fetch order. This job is idempotent.
    """
    return _land_responses(
        warehouse,
        warehouse.read("feed_pages"),
        partial(pages.open_responses, feeds=ALL_FEEDS),
    )


def land_files(warehouse: Warehouse, folder: str) -> Written:
    """Like ``land_pages``, for responses stored in a folder as JSON and XML files; see ``raw_files``."""
    spark = warehouse.spark
    with staging(spark) as stage:
        with temporary_defaults(spark, small_file_settings(spark)):
            parsed = union_all(map(stage, read_files(spark, str(folder), ALL_FEEDS)))
        return _land_responses(warehouse, parsed, pages.open_files)


def trace_field_errors(warehouse: Warehouse) -> Written:
    """Write field-level parse errors in readable items to ``field_errors`` and report counts per run."""
    with temporary_defaults(warehouse.spark, field_errors.VARIANT_SETTINGS):
        errors = field_errors.list_errors(
            warehouse.read_spread("feed_items"), ALL_FEEDS
        )
        result = warehouse.table("field_errors").replace(
            errors, metrics={"errors": count("*")}
        )
    return warehouse.with_reports(
        result, field_error_counts=field_errors.count_errors(result.rows)
    )


def screen(
    warehouse: Warehouse, items: DataFrame, feeds: Sequence[Feed], stage: Stage
) -> DataFrame:
    """Parse and screen items, staging the result so it is computed only once."""
    public_terms = (
        warehouse.keywords.public if any(feed.screened for feed in feeds) else []
    )
    return stage(ingest.screen_items(items, feeds, public_terms))


def quarantine_unreadable_items(warehouse: Warehouse, screened: DataFrame) -> None:
    """Upsert unreadable items into ``quarantined_items`` by ``item_id``."""
    unreadable = ingest.get_unreadable_items(screened)
    warehouse.table("quarantined_items").merge(
        unreadable, partial(replace_rows, key=["item_id"])
    )


def quarantine_pages(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Upsert failed responses into ``quarantined_pages`` by ``response_id``."""
    failed = pages.get_failed_responses(parsed)
    warehouse.table("quarantined_pages").merge(
        failed, partial(replace_rows, key=["response_id"])
    )


def ingest_feed(warehouse: Warehouse, name: str, with_errors: bool = False) -> Written:
    """Convert one feed's landed items to the common posting schema and write them to ``postings/<name>``.

    ``with_errors`` adds each item's ``_errors`` to its row, which requires a second parse.
    """
    return _ingest_feeds(
        warehouse, [get_feed_by_name(name)], f"postings/{name}", with_errors
    )


def ingest_all_feeds(warehouse: Warehouse, with_errors: bool = False) -> Written:
    """Convert the landed items of every feed to postings in ``postings/all``, in one pass."""
    return _ingest_feeds(warehouse, ALL_FEEDS, "postings/all", with_errors)


def _ingest_feeds(
    warehouse: Warehouse, feeds: Sequence[Feed], table: str, with_errors: bool
) -> Written:
    org_types = (
        {}
        if all("organization_type" in feed.fields for feed in feeds)
        else warehouse.keywords.org_types()
    )
    states = warehouse.states if any("place" in feed.fields for feed in feeds) else {}
    items = warehouse.read_spread("feed_items").filter(
        col("source").isin([feed.name for feed in feeds])
    )
    with staging(warehouse.spark) as stage, temporary_defaults(
        warehouse.spark, field_errors.VARIANT_SETTINGS
    ):
        screened = screen(warehouse, items, feeds, stage)
        postings = ingest.to_postings(
            ingest.deduplicate_listings(screened), feeds, org_types, states
        ).drop("feed_key")
        if with_errors:
            errors = (
                field_errors.with_field_errors(items, feeds)
                .select("item_id", "_errors")
                .distinct()
            )
            postings = postings.join(errors.hint("merge"), "item_id")
        return run_concurrently(
            lambda: warehouse.table(table).replace(postings),
            lambda: quarantine_unreadable_items(warehouse, screened),
        )[0]


def _land_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    parse_responses: Callable[[DataFrame], DataFrame],
) -> Written:
    table = warehouse.table("feed_items")
    landed = table.read_or_empty()
    new_responses = responses.join(
        landed.select("response_id").distinct(), "response_id", "left_anti"
    )
    max_item_id = landed.agg(coalesce(F.max("item_id"), lit(0))).scalar()
    with staging(warehouse.spark) as stage:
        parsed = stage(parse_responses(new_responses))
        quarantine_pages(warehouse, parsed)
        numbered = with_row_number(pages.explode_items(parsed), FETCH_ORDER, "place")
        items = numbered.withColumn("item_id", col("place") + max_item_id).select(
            landed.columns
        )
        return table.append(items, {"items": count("*")})
