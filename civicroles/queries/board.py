"""Job board search queries. The default arguments of each represent a typical request."""

from pyspark.sql import DataFrame, SparkSession

from civicroles.functions.status import GOVERNMENT_LEVELS
from civicroles.operators import search
from civicroles.operators.ranking import with_row_number
from civicroles.operators.search import Filters
from civicroles.queries import AS_OF
from civicroles.sources.warehouse import DataLocation, Warehouse

ILLINOIS_HEALTH_FILTERS = Filters(
    org_types=GOVERNMENT_LEVELS, state="IL", sector="public_health"
)
WATER_AND_HARBORS_PATTERN = (
    "(flood|storm)[ -]?(control|water)|harbor (authority|clinics?)"
)

_CARD_COLUMNS = (
    "id",
    "pos",
    "title",
    "organization",
    "location_city",
    "location_state",
)


def search_page(
    spark: SparkSession, data: DataLocation, sort: str = "closing", page_no: int = 3
) -> DataFrame:
    """Return one page of the unfiltered job board, with the exact total count."""
    return search.page(_filter_jobs(spark, data), sort, page_no).select(
        *_CARD_COLUMNS, "closing_date", "total_count"
    )


def search_faceted(
    spark: SparkSession,
    data: DataLocation,
    filters: Filters = ILLINOIS_HEALTH_FILTERS,
    sort: str = "newest",
    page_no: int = 1,
) -> DataFrame:
    """Return one page of the postings that match the given filters, with the exact total count."""
    warehouse = Warehouse.of(spark, data)
    matches = search.filter_postings(warehouse.read("jobs"), filters, warehouse.states)
    return search.page(matches, sort, page_no).select(
        *_CARD_COLUMNS,
        "organization_type",
        "salary_min",
        "salary_max",
        "posted_date",
        "closing_date",
        "total_count"
    )


def search_text(
    spark: SparkSession, data: DataLocation, text: str = "Food S"
) -> DataFrame:
    """Return postings whose title or organization contains a phrase, with a match flag for each field."""
    return _filter_jobs(spark, data, text=text).select(
        "id",
        "title",
        "organization",
        search.has_phrase("title", text).alias("in_title"),
        search.has_phrase("organization", text).alias("in_organization"),
    )


def search_early_career(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return postings that match the fellowship filter, the entry-level filter or both."""
    flagged = _filter_jobs(spark, data).select(
        "id",
        "title",
        "organization",
        search.is_fellowship().alias("is_fellowship"),
        search.is_early_career().alias("is_entry"),
    )
    return flagged.filter("is_fellowship or is_entry")


def search_remote_by_type(
    spark: SparkSession, data: DataLocation, employment_type: str = "full_time"
) -> DataFrame:
    """Return remote postings of the given employment type, matching any of its spelling variants."""
    matches = _filter_jobs(spark, data, remote=True, employment_type=employment_type)
    return matches.select(
        "id", "title", "organization", "employment_type", "location_state"
    )


def search_closing_soon(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return postings that close within seven days, ranked by earliest closing date."""
    matches = _filter_jobs(spark, data, closing_soon_from=AS_OF).select(
        "id", "title", "organization", "closing_date"
    )
    ranked = with_row_number(matches, search.sort_order("closing"))
    return ranked.select("id", "pos", "title", "organization", "closing_date")


def search_regex(
    spark: SparkSession, data: DataLocation, pattern: str = WATER_AND_HARBORS_PATTERN
) -> DataFrame:
    """Return postings whose text fields match a regular expression, with the matched fields and first match."""
    active = search.filter_postings(Warehouse.of(spark, data).read_spread("jobs"))
    return search.find_pattern_matches(active, pattern)


def board_sort_pages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return every active posting's position and page number under each of the three sort orders."""
    return search.rank_by_each_sort(_filter_jobs(spark, data))


def search_facet_counts(
    spark: SparkSession, data: DataLocation, filters: Filters = ILLINOIS_HEALTH_FILTERS
) -> DataFrame:
    """Count the results for each facet value, with the other facets' filters still applied."""
    warehouse = Warehouse.of(spark, data)
    return search.count_facets(warehouse.read("jobs"), filters, warehouse.states)


def _filter_jobs(spark: SparkSession, data: DataLocation, **filters) -> DataFrame:
    return search.filter_postings(
        Warehouse.of(spark, data).read("jobs"), Filters(**filters)
    )
