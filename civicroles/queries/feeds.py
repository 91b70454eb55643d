"""Queries for ingesting provider feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civicroles.functions.dates import parse_feed_date
from civicroles.functions.levels import inferred_entry_level
from civicroles.functions.pay import extract_pay_amounts, parse_pay_range
from civicroles.functions.places import place_city, extract_state
from civicroles.functions.text import or_empty
from civicroles.operators import ingest, labels, monitoring, pages, upsert
from civicroles.plans import landing, logbook
from civicroles.queries import AS_OF
from civicroles.sources import feeds
from civicroles.sources.warehouse import DataLocation, Warehouse

_COMMON_COLUMNS = (
    "item_id",
    "run_date",
    "source_id",
    "title",
    "organization",
    "organization_type",
    "description",
    "location_city",
    "location_state",
    "location_country",
    "is_remote",
    "employment_type",
)
_SALARY_COLUMNS = ("salary_min", "salary_max", "salary_basis")
_LINK_COLUMNS = ("application_url", "posted_date")


def unpack_feed_pages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Split raw JSON and RSS responses into individual items, quarantining failed responses."""
    items = landing.unpack_pages(Warehouse.of(spark, data)).rows
    return items.select(
        "response_id",
        "pos",
        "source",
        "run_date",
        "query_no",
        "page",
        "title",
        "payload",
    )


def land_feed_pages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign IDs to response items in fetch order and append them to the items to sync."""
    items = landing.land_pages(Warehouse.of(spark, data)).rows
    return items.select(
        "item_id",
        "response_id",
        "source",
        "run_date",
        "query_no",
        "page",
        "pos",
        "fetched_at",
    )


def feed_field_errors(spark: SparkSession, data: DataLocation) -> DataFrame:
    """For parseable items, report undeclared fields and the dates and amounts that ingestion converts to null."""
    return landing.trace_field_errors(Warehouse.of(spark, data)).rows


def feed_outage_log(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report failed and empty fetches per feed and run, and record runs with no items in the sync log."""
    return logbook.log_outages(Warehouse.of(spark, data), AS_OF)


def search_completeness(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report whether each provider search completed or was truncated, with the page to resume from."""
    responses = Warehouse.of(spark, data).read_spread("feed_pages")
    return monitoring.check_search_completeness(
        pages.summarize_responses(responses, feeds.ALL_FEEDS)
    )


def ingest_usajobs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest postings from the nested USAJOBS feed, including grade, hiring paths and closing date."""
    extra_columns = ("qualifications", "pay_grade", "schedule", "hiring_path")
    return _postings(
        spark,
        data,
        "usajobs",
        *_SALARY_COLUMNS,
        *extra_columns,
        *_LINK_COLUMNS,
        "closing_date"
    )


def ingest_jooble(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest public-sector Jooble postings, deduplicating by link and parsing free-text location and salary."""
    return _postings(spark, data, "jooble", *_SALARY_COLUMNS, *_LINK_COLUMNS)


def ingest_adzuna(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest Adzuna postings, falling back to the area list when the location string has no state."""
    return _postings(
        spark,
        data,
        "adzuna",
        *_SALARY_COLUMNS,
        "job_category",
        "schedule",
        *_LINK_COLUMNS
    )


def ingest_google_jobs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest Google Jobs search results, deriving IDs from their text because the feed provides none."""
    return _postings(spark, data, "google_jobs", *_SALARY_COLUMNS)


def ingest_findwork(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest US postings from Findwork, keeping the first per ID."""
    return _postings(spark, data, "findwork", *_LINK_COLUMNS)


def ingest_jobicy(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest public-sector postings and their categories from the Jobicy remote-work RSS feed."""
    return _postings(spark, data, "jobicy", *_LINK_COLUMNS, "categories")


def ingest_idealist(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest postings from the Idealist nonprofit RSS feed, extracting the employer from the title."""
    return _postings(spark, data, "idealist", *_LINK_COLUMNS)


def ingest_careerjet(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest postings from the on-demand Careerjet feed, keeping the first per URL."""
    return _postings(spark, data, "careerjet", *_LINK_COLUMNS)


def ingest_all_feeds(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest all eight feeds into the common schema in a single pass over the items."""
    return landing.ingest_all_feeds(Warehouse.of(spark, data)).rows.drop("raw_data")


def feed_item_outcomes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report whether the sync writes each landed item, or at which stage it is dropped."""
    warehouse = Warehouse.of(spark, data)
    screened = ingest.screen_items(
        warehouse.read_spread("feed_items"), feeds.ALL_FEEDS, warehouse.keywords.public
    )
    return ingest.classify_item_outcomes(screened, warehouse.blocklist)


def parse_locations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse each distinct location string in the JSON feeds into city and state, with its item count."""
    warehouse = Warehouse.of(spark, data)
    location_feeds = [
        feed for feed in feeds.ALL_FEEDS if "place" in feed.fields and not feed.is_rss
    ]
    value_counts = ingest.count_field_values(
        warehouse.read_spread("feed_items"), location_feeds, ["place"], "place_text"
    )
    state = or_empty(extract_state("place_text", warehouse.states))
    return value_counts.select(
        "place_text",
        place_city("place_text").alias("city"),
        state.alias("state"),
        "item_count",
    )


def parse_salaries(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse each distinct salary string into minimum, maximum and pay period, with its item count."""
    salary_text = col("salary_text")
    return (
        ingest.count_field_values(
            _read_feed_items(spark, data),
            [feeds.JOOBLE, feeds.CAREERJET_FULL],
            ["pay"],
            "salary_text",
        )
        .withColumn("amounts", extract_pay_amounts(salary_text))
        .withColumns(parse_pay_range(salary_text, col("amounts")))
        .select(salary_text, *_SALARY_COLUMNS, "item_count")
    )


def parse_feed_dates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Parse each distinct date string into a timestamp (null if invalid), with its item count."""
    date_feeds = [feed for feed in feeds.ALL_FEEDS if "posted" in feed.fields]
    value_counts = ingest.count_field_values(
        _read_feed_items(spark, data), date_feeds, ["posted", "closing"], "date_text"
    )
    return value_counts.select(
        "date_text", parse_feed_date(col("date_text")).alias("parsed_at"), "item_count"
    )


def strip_markup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return untruncated descriptions from the JSON feeds that contain HTML, with tags stripped."""
    html_feeds = [
        feed
        for feed in feeds.ALL_FEEDS
        if "description" in feed.markup_in and not feed.is_rss
    ]
    return ingest.extract_plain_descriptions(
        Warehouse.of(spark, data).read("feed_items"), html_feeds
    )


def public_sector_screen(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Check each stored posting against the current public-sector keyword list."""
    warehouse = Warehouse.of(spark, data)
    screened = labels.screen_public_sector(
        warehouse.read_spread("jobs"), warehouse.keywords.public
    )
    return screened.select("id", "is_public", "term_count")


def infer_org_type(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Infer each posting's organization type from the current keywords and flag mismatches with the stored type."""
    warehouse = Warehouse.of(spark, data)
    inferred = labels.infer_org_types(
        warehouse.read_spread("jobs"), warehouse.keywords.org_types()
    )
    return inferred.select("id", "inferred_type", "differs")


def infer_sector(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Infer each incoming posting's sector from its title."""
    warehouse = Warehouse.of(spark, data)
    enriched = upsert.enrich(
        warehouse.read("incoming_jobs"), warehouse.keywords.sectors
    )
    return enriched.select("row_no", "sector").distinct()


def infer_entry_level(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Infer whether each incoming posting is entry-level from its title, grade and salary; null if unknown."""
    incoming = Warehouse.of(spark, data).read("incoming_jobs")
    return incoming.select(
        "row_no", inferred_entry_level().alias("is_entry_level")
    ).distinct()


def harvest_coverage(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare the expected run, search and page combinations with the landed items and flag gaps."""
    warehouse = Warehouse.of(spark, data)
    return monitoring.compute_harvest_coverage(
        warehouse.read("harvest_queries"), warehouse.read("feed_items")
    )


def _read_feed_items(spark: SparkSession, data: DataLocation) -> DataFrame:
    return Warehouse.of(spark, data).read_spread("feed_items")


def _postings(
    spark: SparkSession, data: DataLocation, feed: str, *columns: str
) -> DataFrame:
    return landing.ingest_feed(Warehouse.of(spark, data), feed).rows.select(
        *_COMMON_COLUMNS, *columns, "fingerprint"
    )
