"""Job board search: filtering, sorting, pagination and facet counts over active postings."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_last,
    bool_or,
    col,
    count,
    desc_nulls_first,
    explode,
    get,
    inline,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    when,
)

from civicroles.functions.expressions import all_of, any_of, first_match, holds
from civicroles.functions.levels import employment_spelling
from civicroles.functions.matching import contains_any
from civicroles.functions.places import States, exact_state_code
from civicroles.functions.status import closes_soon, is_active
from civicroles.functions.text import build_search_text
from civicroles.operators.frames import prevent_filter_pushdown
from civicroles.operators.ranking import with_row_number, top_n

PAGE_SIZE = 25
MAX_SHALLOW_ROWS = 10_000

# Column and direction per sort option. Nulls sort as the largest value; ties are broken by ascending id.
SORT_OPTIONS = {
    "newest": ("posted_date", desc_nulls_first),
    "closing": ("closing_date", asc_nulls_last),
    "salary": ("salary_max", desc_nulls_first),
}

# Title keywords for the fellowship and entry-level filters.
FELLOWSHIP_TERMS = ("fellow", "pmf")
EARLY_CAREER_TERMS = ("entry level", "entry-level", "junior", "trainee", "intern")

PATTERN_FIELDS = (
    "title",
    "organization",
    "description",
    "location_city",
    "location_state",
)


def has_phrase(field: str, phrase: str) -> Column:
    """Return whether the field contains the literal phrase, ignoring case. Never null."""
    return holds(lower(field).contains(phrase.lower()))


def has_pattern(field: str, pattern: str) -> Column:
    """Return whether the field contains a match for the regex, ignoring case."""
    return col(field).rlike(f"(?iu){pattern}")


def is_fellowship() -> Column:
    """Return whether the title contains a fellowship keyword. Never null."""
    return contains_any(build_search_text("title"), FELLOWSHIP_TERMS)


def is_early_career() -> Column:
    """Return whether a posting is flagged entry-level, is an internship or has an early-career title keyword."""
    title_matches = contains_any(build_search_text("title"), EARLY_CAREER_TERMS)
    return holds(
        col("is_entry_level") | (col("employment_type") == "internship") | title_matches
    )


@dataclass(frozen=True)
class Filters:
    """Optional search filters. A posting must match every filter that is set."""

    text: str | None = None
    """Phrase to search for in the title or organization."""
    sector: str | None = None
    state: str | None = None
    """Case-insensitive state code or name. Matches postings that store the exact spelling of either."""
    org_types: Sequence[str] = ()
    fellowship: bool = False
    employment_type: str | None = None
    """Employment type. Both this value and the stored one are normalized before comparison."""
    experience: str | None = None
    """'entry' matches any early-career indicator; 'mid' and 'senior' match the stored level."""
    remote: bool = False
    closing_soon_from: datetime | None = None
    """Restricts results to postings that close within seven days of this timestamp."""
    pattern: str | None = None
    """Regex that must match at least one of the ``PATTERN_FIELDS``."""

    def conditions(self, states: States) -> dict[str, Column]:
        """Return a predicate for each filter that is set, keyed by facet name."""
        conditions = {}
        if self.sector:
            conditions["sector"] = col("sector") == self.sector
        if self.state:
            matching_states = (
                pair
                for pair in states.items()
                if self.state.lower() in map(str.lower, pair)
            )
            conditions["state"] = col("location_state").isin(
                *next(matching_states, [self.state])
            )
        if self.org_types:
            conditions["organization_type"] = col("organization_type").isin(
                *self.org_types
            )
        if self.remote:
            conditions["remote"] = col("is_remote")
        if self.closing_soon_from:
            conditions["closing"] = closes_soon(self.closing_soon_from)
        if self.employment_type:
            requested_type = employment_spelling(lit(self.employment_type))
            conditions["employment_type"] = (
                employment_spelling("employment_type") == requested_type
            )
        if self.experience:
            level_matches = col("experience_level") == self.experience
            conditions["experience"] = (
                is_early_career() if self.experience == "entry" else level_matches
            )
        if self.fellowship:
            conditions["fellowship"] = is_fellowship()
        if self.text:
            conditions["text"] = has_phrase("title", self.text) | has_phrase(
                "organization", self.text
            )
        if self.pattern:
            conditions["pattern"] = any_of(
                has_pattern(field, self.pattern) for field in PATTERN_FIELDS
            )
        return conditions


def filter_postings(
    jobs: DataFrame, filters: Filters = Filters(), states: States | None = None
) -> DataFrame:
    """Return the active postings that match the filters."""
    return jobs.filter(
        all_of([is_active(), *filters.conditions(states or {}).values()])
    )


def sort_order(sort_name: str) -> list[Column]:
    """Return the sort expressions for one of the ``SORT_OPTIONS``, with ``id`` as the tiebreaker."""
    if sort_name not in SORT_OPTIONS:
        raise ValueError(
            f"unknown sort {sort_name!r}; choose from {', '.join(SORT_OPTIONS)}"
        )
    column, direction = SORT_OPTIONS[sort_name]
    return [direction(column), asc("id")]


def page(
    matches: DataFrame,
    sort_name: str = "newest",
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of results, with each row's overall position (``pos``) and the ``total_count``.

    Shallow pages only need the top N rows of each partition. Deep pages require a distributed sort.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError("page number and page size start at 1")
    order_by = sort_order(sort_name)
    end_pos = page_no * page_size
    ranked = (
        top_n(matches, order_by, end_pos)
        if end_pos <= MAX_SHALLOW_ROWS
        else with_row_number(matches, order_by)
    )
    return ranked.filter(
        col("pos").between(end_pos - page_size + 1, end_pos)
    ).withColumns(
        {
            "pos": col("pos").cast("bigint"),
            "total_count": matches.agg(count("*")).scalar(),
        }
    )


def rank_by_each_sort(matches: DataFrame) -> DataFrame:
    """Compute each result's position and page number for all ``SORT_OPTIONS`` in a single distributed sort."""
    sort_keys = {
        column: when(col("sort_name") == name, col(column))
        for name, (column, _) in SORT_OPTIONS.items()
    }
    exploded = matches.select(
        explode(lit(list(SORT_OPTIONS))).alias("sort_name"), "id", *sort_keys
    ).withColumns(sort_keys)
    order_by = [
        *(direction(column) for column, direction in SORT_OPTIONS.values()),
        "id",
    ]
    return with_row_number(exploded, order_by, within=["sort_name"]).selectExpr(
        "sort_name", "id", "pos", f"(pos - 1) div {PAGE_SIZE} + 1 as page_no"
    )


def count_facets(jobs: DataFrame, filters: Filters, states: States) -> DataFrame:
    """Count results per facet value in a single scan, applying every filter except the facet's own."""
    facet_columns = {
        "organization_type": col("organization_type"),
        "sector": col("sector"),
        "state": exact_state_code("location_state", states),
    }
    conditions = filters.conditions(states)
    passes_other_filters = {
        facet: all_of(
            condition for name, condition in conditions.items() if name != facet
        )
        for facet in facet_columns
    }
    facet_structs = (
        struct(
            lit(facet).alias("facet"),
            when(passes_other_filters[facet], value).alias("facet_value"),
            holds(conditions.get(facet, lit(False))).alias("selected"),
        )
        for facet, value in facet_columns.items()
    )
    return (
        jobs.filter(is_active() & any_of(passes_other_filters.values()))
        .select(inline(array(*facet_structs)))
        .filter(col("facet_value").isNotNull())
        .groupBy("facet", "facet_value")
        .agg(count("*").alias("postings"), bool_or("selected").alias("selected"))
    )


def find_pattern_matches(postings: DataFrame, pattern: str) -> DataFrame:
    """Return postings matching the regex, with their ``matched_fields`` and the first such field's ``first_match``."""
    matched_fields = array_compact(
        array(*(when(has_pattern(field, pattern), field) for field in PATTERN_FIELDS))
    )
    annotated = prevent_filter_pushdown(
        postings.select("id", *PATTERN_FIELDS, matched_fields.alias("matched_fields"))
    )
    first_field_text = first_match(
        (get("matched_fields", 0) == field, col(field)) for field in PATTERN_FIELDS
    )
    return annotated.filter(size("matched_fields") > 0).select(
        "id",
        "title",
        "matched_fields",
        regexp_extract(first_field_text, f"(?iu){pattern}", 0).alias("first_match"),
    )
