"""Content selection for the weekly digest: top picks per segment, network picks and the radar section."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    concat,
    concat_ws,
    desc_nulls_last,
    explode,
    get,
    inline,
    lit,
    lower,
    row_number,
    when,
)

from civicroles.functions.dates import short_date
from civicroles.functions.expressions import constant
from civicroles.functions.matching import contains_any
from civicroles.functions.pay import format_pay_range
from civicroles.functions.places import States, format_location
from civicroles.functions.status import in_digest_area, is_active, is_open
from civicroles.functions.text import null_if_empty, or_empty
from civicroles.operators.picks import get_latest_unsent_picks
from civicroles.operators.ranking import top_n, top_per_group
from civicroles.session import checkpoint

# Radar section settings: title terms for early-career programs, lookahead window and maximum entries.
RADAR_TERMS = ("fellow", "internship", "intern ")
RADAR_HORIZON = timedelta(days=60)
RADAR_SIZE = 4

HEADINGS = ("Federal", "State & Local", "Other")

DISPLAY_COLUMNS = (
    "id",
    "title",
    "organization",
    "organization_type",
    "location_city",
    "location_state",
    "salary_min",
    "salary_max",
    "pay_grade",
    "closing_date",
    "application_url",
)


@dataclass(frozen=True)
class Segment:
    """A digest edition. ``quotas`` defines its top picks as (employer type or None for any, max postings) pairs."""

    name: str
    label: str
    quotas: Sequence[tuple[str | None, int]]


FEDERAL = Segment("federal", "Federal Focus", [("federal", 10)])
STATE_LOCAL = Segment(
    "state_local", "State & Local Focus", [("state", 5), ("local", 5)]
)
SEGMENTS = (FEDERAL, STATE_LOCAL, Segment("all", "All Government Levels", [(None, 10)]))


def get_segments(name: str | None) -> Sequence[Segment]:
    """Return the segment matching ``name``, or all segments if it is None."""
    matches = [segment for segment in SEGMENTS if name in (None, segment.name)]
    if not matches:
        raise ValueError(
            f"unknown segment {name!r}; choose from {', '.join(s.name for s in SEGMENTS)}"
        )
    return matches


def filter_eligible_postings(jobs: DataFrame, now: datetime) -> DataFrame:
    """Return active, open postings that are in the digest's states or are remote."""
    return jobs.filter(is_active() & is_open(now) & in_digest_area())


def pick_sort_order() -> list[Column]:
    """Order by latest closing date first, which gives readers the most time to apply."""
    return [desc_nulls_last("closing_date"), asc("id")]


def select_radar_postings(jobs: DataFrame, now: datetime) -> DataFrame:
    """Return the fellowships and internships that close soonest, with their rank in ``pos``."""
    programs = filter_eligible_postings(jobs, now).filter(
        (col("closing_date") < now + RADAR_HORIZON)
        & contains_any(lower("title"), RADAR_TERMS)
    )
    return top_n(programs.select(*DISPLAY_COLUMNS), ["closing_date", "id"], RADAR_SIZE)


def top_picks(
    jobs: DataFrame,
    now: datetime,
    radar_postings: DataFrame,
    segments: Sequence[Segment] = SEGMENTS,
) -> DataFrame:
    """Select each segment's top postings in one scan, then drop those whose URL is in the radar section."""
    quotas = [
        {
            "segment": segment.name,
            "quota_no": quota_no,
            "level": level,
            "places": max_postings,
        }
        for segment in segments
        for quota_no, (level, max_postings) in enumerate(segment.quotas)
    ]
    quota_cols = inline(
        constant(
            quotas,
            "array<struct<segment string, quota_no int, level string, places int>>",
        )
    )
    candidates = (
        filter_eligible_postings(jobs, now)
        .select(*DISPLAY_COLUMNS, quota_cols)
        .filter("level is null or level = organization_type")
    )
    max_quota = max(quota["places"] for quota in quotas)
    selected = top_per_group(
        candidates, ["segment", "quota_no"], pick_sort_order(), max_quota
    ).filter("pos <= places")
    radar_urls = radar_postings.limit(RADAR_SIZE).select(
        col("application_url").alias("shown_url")
    )
    top_picks = selected.join(
        broadcast(radar_urls),
        col("application_url").eqNullSafe(col("shown_url")),
        "left_anti",
    )
    position = row_number().over(
        Window.partitionBy("segment").orderBy("quota_no", "pos")
    )
    return top_picks.select("segment", position.alias("pos"), *DISPLAY_COLUMNS)


def with_display_columns(
    postings: DataFrame, states: States, show_salary: bool = True
) -> DataFrame:
    """Add formatted location, salary and closing date columns, and a ``detail`` line combining them."""
    formatted = postings.withColumns(
        {
            "location_text": format_location(
                col("location_city"), col("location_state"), states
            ),
            "salary_text": (
                format_pay_range(col("salary_min"), col("salary_max"))
                if show_salary
                else lit("")
            ),
            "closing_text": or_empty(
                concat(lit("Closes "), short_date("closing_date"))
            ),
        }
    )
    employer_and_location = concat_ws(" — ", or_empty("organization"), "location_text")
    return formatted.withColumn(
        "detail",
        concat_ws(
            " | ",
            employer_and_location,
            null_if_empty("salary_text"),
            null_if_empty("closing_text"),
        ),
    )


def build_digest_entries(
    jobs: DataFrame,
    picks: DataFrame,
    states: States,
    now: datetime,
    segments: Sequence[Segment] = SEGMENTS,
) -> DataFrame:
    """Return one row per entry in each segment's digest: a few dozen rows, regardless of input size."""
    radar_postings = checkpoint(select_radar_postings(jobs, now))
    org_type = col("organization_type")
    heading_index = (
        when(org_type == "federal", 0)
        .when(org_type.isin("state", "local"), 1)
        .otherwise(2)
    )
    top_pick_entries = with_display_columns(
        top_picks(jobs, now, radar_postings, segments), states
    ).select(
        "segment",
        lit("top_picks").alias("section_name"),
        row_number()
        .over(Window.partitionBy("segment").orderBy(heading_index, "pos"))
        .alias("pos"),
        get(lit(list(HEADINGS)), heading_index).alias("heading"),
        "id",
        "title",
        "detail",
        col("application_url").alias("url"),
    )
    network_entries = get_latest_unsent_picks(picks).select(
        lit("network").alias("section_name"),
        "pos",
        "id",
        "title",
        "url",
        "source_note",
        "notes",
        concat_ws(" — ", "agency_org", null_if_empty("location")).alias("detail"),
    )
    radar_entries = with_display_columns(
        radar_postings, states, show_salary=False
    ).select(
        lit("radar").alias("section_name"),
        "pos",
        "id",
        "title",
        "detail",
        col("application_url").alias("url"),
    )
    shared_entries = network_entries.unionByName(
        radar_entries, allowMissingColumns=True
    ).withColumn("segment", explode(lit([segment.name for segment in segments])))
    return top_pick_entries.unionByName(
        shared_entries, allowMissingColumns=True
    ).fillna("")
