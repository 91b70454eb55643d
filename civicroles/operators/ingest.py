"""Transform raw feed items into rows of the common posting schema.

All feeds share one scan and one query plan: ``parse_items`` parses, ``screen_items`` validates,
``deduplicate_listings`` drops duplicates and ``to_postings`` normalizes the remaining rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    element_at,
    explode,
    format_string,
    get,
    lit,
    lower,
    min_by,
    split,
    when,
)

from civicroles.functions.dates import parse_feed_date
from civicroles.functions.expressions import any_of, first_match, holds
from civicroles.functions.keys import fingerprint
from civicroles.functions.matching import contains_any, first_matching_label
from civicroles.functions.pay import (
    PAY_PERIODS,
    finite_or_null,
    extract_pay_amounts,
    parse_pay_range,
)
from civicroles.functions.payloads import (
    is_json_object,
    parse_json,
    parse_xml,
    normalize_namespace_prefix,
)
from civicroles.functions.places import (
    States,
    find_state_code_after_first,
    place_city,
    extract_state,
)
from civicroles.functions.text import or_empty, build_search_text, strip_markup, trim
from civicroles.operators.frames import prevent_filter_pushdown
from civicroles.operators.ranking import first_per_group
from civicroles.operators.upsert import with_blocked_flag
from civicroles.session import checkpoint
from civicroles.sources.feeds import (
    ALL_FEEDS,
    MAX_DESCRIPTION_LENGTH,
    DEFAULT_FIELD_EXPRS,
    Feed,
)
from civicroles.sources.schemas import POSTING_COLUMN_TYPES

RUN_KEY = ("run_date", "source")
LANDING_COLUMNS = ("item_id", *RUN_KEY, "fetched_at")
LISTING_KEY = (*RUN_KEY, "feed_key")


def is_readable() -> Column:
    """Check whether the payload is a single well-formed RSS item or, for non-RSS sources, a single JSON object."""
    payload = col("payload")
    return when(
        _is_from_feeds(ALL_FEEDS, lambda feed: feed.is_rss),
        parse_xml(payload, "item", "title array<string>").isNotNull(),
    ).otherwise(is_json_object(payload))


def parse_items(
    items: DataFrame, feeds: Sequence[Feed], fields: Iterable[str] = DEFAULT_FIELD_EXPRS
) -> DataFrame:
    """Parse the items from ``feeds``, adding a ``readable`` flag and the mapped payload ``fields``."""
    feed_names = [feed.name for feed in feeds]
    parsed = items.filter(col("source").isin(feed_names)).withColumns(
        {
            feed.name: when(col("source") == feed.name, _parse_payload(feed))
            for feed in feeds
        }
    )
    readable_sql = " or ".join(f"{name} is not null" for name in feed_names)
    return parsed.selectExpr(
        *items.columns,
        f"{readable_sql} as readable",
        *(_field_mapping_sql(f, feeds) for f in fields),
    )


def screen_items(
    items: DataFrame, feeds: Sequence[Feed], public_terms: Sequence[str]
) -> DataFrame:
    """Parse items, clean their text fields, and assign a ``status``: unreadable, rejected or admitted.

    Only unreadable items keep their ``payload``.
    """
    title_parts = split("title", r" \| ")
    has_employer_in_title = _is_from_feeds(
        feeds, lambda feed: feed.employer_in_title
    ) & col("title").contains(" | ")
    cleaned = parse_items(items.select(*LANDING_COLUMNS, "payload"), feeds).withColumns(
        {
            "title": when(has_employer_in_title, trim(get(title_parts, 0))).otherwise(
                or_empty("title")
            ),
            "organization": when(
                has_employer_in_title, trim(element_at(title_parts, -1))
            ).otherwise(or_empty("organization")),
            "description": _strip_feed_markup("description", feeds),
            "payload": when(~col("readable"), col("payload")),
        }
    )
    is_public = contains_any(
        build_search_text("title", "organization", "description"), public_terms
    )
    status = first_match(
        [
            (~col("readable"), "unreadable"),
            (col("feed_key").isNull(), "rejected"),
            (
                _is_from_feeds(feeds, lambda feed: feed.screened) & ~is_public,
                "rejected",
            ),
        ],
        "admitted",
    )
    return cleaned.withColumn("status", status).drop("readable")


def get_unreadable_items(screened: DataFrame) -> DataFrame:
    """Return the distinct unreadable items to quarantine, each with a ``reason``."""
    unreadable = screened.filter(col("status") == "unreadable")
    reason = when(or_empty("payload") == "", "blank payload").otherwise(
        "malformed payload"
    )
    return unreadable.select(
        *LANDING_COLUMNS, "payload", reason.alias("reason")
    ).distinct()


def deduplicate_listings(screened: DataFrame) -> DataFrame:
    """Keep the first admitted item per listing and run. Rejected items do not affect deduplication."""
    return first_per_group(
        screened.filter(col("status") == "admitted"), LISTING_KEY, ["item_id"]
    )


def to_postings(
    listings: DataFrame,
    feeds: Sequence[Feed],
    org_type_terms: Mapping[str, Sequence[str]],
    states: States,
    pay_periods: Mapping[str, str] = PAY_PERIODS,
) -> DataFrame:
    """Convert screened items to postings, deriving employer type, location, pay, dates and fingerprint."""
    org_type_inputs = (
        when(_is_from_feeds(feeds, lambda feed: field in feed.typed_on), col(field))
        for field in ("organization", "title", "description")
    )
    prepared = listings.withColumns(
        {
            "typed_text": when(
                col("organization_type").isNull(),
                lower(concat_ws(" ", *org_type_inputs)),
            ),
            "amounts": extract_pay_amounts(col("pay")),
            "location_state": coalesce(
                "location_state",
                extract_state("place", states),
                find_state_code_after_first(col("areas"), states),
                lit(""),
            ),
        }
    )
    mentions_remote = any_of(
        _is_from_feeds(feeds, lambda feed: field in feed.remote_in)
        & lower(field).contains("remote")
        for field in ("title", "place", "description")
    )
    mentions_intern = _is_from_feeds(feeds, lambda feed: feed.intern_by_title) & lower(
        "title"
    ).contains("intern")
    should_truncate = _is_from_feeds(feeds, lambda feed: feed.short_description)
    parsed_pay = parse_pay_range(col("pay"), col("amounts"), pay_periods)
    description = col("description")
    postings = prepared.withColumns(
        {
            "title": _strip_feed_markup("title", feeds),
            "organization_type": coalesce(
                "organization_type",
                first_matching_label(col("typed_text"), org_type_terms, "unknown"),
            ),
            "description": when(
                should_truncate, description.substr(1, MAX_DESCRIPTION_LENGTH)
            ).otherwise(description),
            "qualifications": when(
                _is_from_feeds(feeds, lambda feed: feed.describes_qualifications),
                description,
            ),
            "location_city": coalesce("location_city", place_city("place")),
            "is_remote": holds(col("is_remote") | mentions_remote),
            "employment_type": coalesce(
                "employment_type",
                when(mentions_intern, "internship").otherwise("full_time"),
            ),
            "salary_min": finite_or_null(
                coalesce("salary_min", parsed_pay["salary_min"])
            ),
            "salary_max": finite_or_null(
                coalesce("salary_max", parsed_pay["salary_max"])
            ),
            "salary_basis": coalesce("salary_basis", parsed_pay["salary_basis"]),
            "posted_date": parse_feed_date(col("posted")),
            "closing_date": parse_feed_date(col("closing")),
            "fingerprint": fingerprint("title", "organization", "location_state"),
        }
    )
    return postings.select(
        *LANDING_COLUMNS,
        "feed_key",
        "source_id",
        *POSTING_COLUMN_TYPES,
        "fingerprint",
        "categories",
    )


def trace(screened: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Add the ``blocked`` flag and select only the columns that determine each item's outcome."""
    return with_blocked_flag(screened, blocklist).select(
        *LANDING_COLUMNS, "feed_key", "source_id", "status", "blocked"
    )


def get_written_items(item_statuses: DataFrame) -> DataFrame:
    """Return the ``item_id`` upserted per run and posting: the first deduplicated listing that is not blocked."""
    return (
        deduplicate_listings(item_statuses)
        .filter("not blocked")
        .groupBy(*RUN_KEY, "source_id")
        .agg(F.min("item_id").alias("item_id"))
    )


def classify_item_outcomes(screened: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each item's sync outcome: unreadable, rejected, repeated, blocked, duplicate or written.

    Retained items are found by aggregation and joined back on ``item_id``, so a heavily
    repeated listing does not skew a single task.
    """
    is_blocked = col("blocked")
    is_admitted = col("status") == "admitted"
    items = checkpoint(trace(screened, blocklist).distinct())
    first_items = deduplicate_listings(items).withColumn("first", lit(True))
    written_items = get_written_items(items)
    outcome = first_match(
        [
            (~is_admitted, col("status")),
            (col("first").isNull(), "repeated"),
            (is_blocked, "blocked"),
            (col("written"), "written"),
        ],
        "duplicate",
    )
    source_id = when(is_admitted, col("source_id"))
    return (
        items.join(first_items.select("item_id", "first"), "item_id", "left")
        .join(
            written_items.select("item_id", lit(True).alias("written")),
            "item_id",
            "left",
        )
        .select(
            "item_id",
            "source",
            "run_date",
            source_id.alias("source_id"),
            outcome.alias("outcome"),
        )
    )


def run_records(item_statuses: DataFrame) -> DataFrame:
    """Build one sync log record per feed and run, timed from its first fetch to its last."""
    is_admitted = col("status") == "admitted"
    is_unreadable = col("status") == "unreadable"
    listing_key = when(is_admitted, col("feed_key")).when(
        is_unreadable, col("item_id").cast("string")
    )
    listings = item_statuses.groupBy(
        *RUN_KEY, "status", listing_key.alias("listing")
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("completed_at"),
        min_by(when(is_admitted & ~col("blocked"), col("source_id")), "item_id").alias(
            "written_id"
        ),
    )
    runs = listings.groupBy(*RUN_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.max("completed_at").alias("completed_at"),
        count_if(is_admitted).alias("jobs_fetched"),
        count_distinct("written_id").alias("jobs_new"),
        lit(0).cast("bigint").alias("jobs_updated"),
        count_if(is_unreadable).alias("unreadable"),
    )
    error_message = when(
        col("unreadable") > 0, format_string("unreadable items: %s", "unreadable")
    )
    return runs.withColumn("errors", array_compact(array(error_message)))


def count_field_values(
    items: DataFrame, feeds: Sequence[Feed], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Count the items containing each distinct non-empty value of the mapped ``fields``."""
    values = parse_items(items, feeds, fields).select(
        "item_id", explode(array(*fields)).alias(output_col)
    )
    return (
        values.filter(col(output_col) != "")
        .groupBy(output_col)
        .agg(count_distinct("item_id").alias("item_count"))
    )


def extract_plain_descriptions(items: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the full description of each readable item, with markup stripped."""
    parsed = parse_items(items.dropDuplicates(["item_id"]), feeds, ["description"])
    stripped = parsed.select(
        "item_id", "source", "readable", strip_markup("description").alias("plain_text")
    )
    return prevent_filter_pushdown(stripped).filter("readable").drop("readable")


def _parse_payload(feed: Feed) -> Column:
    payload = col("payload")
    if feed.is_rss:
        for element, namespace in feed.namespaced.items():
            payload = normalize_namespace_prefix(payload, namespace, element)
        return parse_xml(payload, "item", feed.schema)
    return when(is_json_object(payload), parse_json(payload, feed.schema))


def _field_mapping_sql(field: str, feeds: Sequence[Feed]) -> str:
    branches = " ".join(
        f"when '{feed.name}' then {feed.fields[field]}"
        for feed in feeds
        if field in feed.fields
    )
    default = DEFAULT_FIELD_EXPRS[field]
    return (
        f"case source {branches} else {default} end as {field}"
        if branches
        else f"{default} as {field}"
    )


def _is_from_feeds(feeds: Sequence[Feed], predicate: Callable[[Feed], bool]) -> Column:
    return col("source").isin([feed.name for feed in feeds if predicate(feed)])


def _strip_feed_markup(field: str, feeds: Sequence[Feed]) -> Column:
    has_markup = _is_from_feeds(feeds, lambda feed: field in feed.markup_in)
    return when(has_markup, strip_markup(field)).otherwise(or_empty(field))
