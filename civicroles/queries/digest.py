"""Queries for the weekly digest, its sections and its subscribers."""

from pyspark.sql import DataFrame, SparkSession

from civicroles.functions.status import is_active
from civicroles.operators import digest, picks, preferences, stats
from civicroles.plans import mailing
from civicroles.queries import AS_OF
from civicroles.sources.warehouse import DataLocation, Warehouse


def weekly_digest_text(
    spark: SparkSession, data: DataLocation, segment: str | None = None
) -> DataFrame:
    """Write the plain-text digest for one or all segments and return its entries."""
    entries = mailing.write_digest(
        Warehouse.of(spark, data), AS_OF, "text", segment
    ).reports["entries"]
    return entries.select(
        "segment", "section_name", "pos", "heading", "id", "title", "detail", "url"
    )


def weekly_digest_html(
    spark: SparkSession, data: DataLocation, segment: str | None = None
) -> DataFrame:
    """Write the HTML digest for one or all segments and return the documents."""
    documents = mailing.write_digest(
        Warehouse.of(spark, data), AS_OF, "html", segment
    ).rows
    return documents.withColumnRenamed("document", "html")


def digest_top_picks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each segment's top postings, latest deadline first, excluding those in the radar section."""
    jobs = Warehouse.of(spark, data).read("jobs")
    return digest.top_picks(
        jobs, AS_OF, digest.select_radar_postings(jobs, AS_OF)
    ).select(
        "segment",
        "pos",
        "id",
        "title",
        "organization_type",
        "closing_date",
        "application_url",
    )


def fellowship_radar(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the four fellowships or internships that close soonest."""
    programs = digest.select_radar_postings(
        Warehouse.of(spark, data).read("jobs"), AS_OF
    )
    return programs.select(
        "pos", "id", "title", "organization", "closing_date", "application_url"
    )


def format_digest_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Format the location, salary and deadline of every active posting for the digest."""
    warehouse = Warehouse.of(spark, data)
    formatted = digest.with_display_columns(
        warehouse.read_spread("jobs").filter(is_active()), warehouse.states
    )
    return formatted.select(
        "id", "location_text", "salary_text", "closing_text", "detail"
    )


def email_slots(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Write the templated weekly newsletter and return its placeholder values."""
    return mailing.write_newsletter(Warehouse.of(spark, data), AS_OF).rows


def subscriber_stats(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count active subscribers by preferred government level, functional area and school."""
    return stats.compute_subscriber_stats(Warehouse.of(spark, data).read("subscribers"))


def network_picks_latest(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the five latest manually entered roles not yet included in a digest."""
    return picks.get_latest_unsent_picks(
        Warehouse.of(spark, data).read("network_picks")
    ).select(
        "pos",
        "id",
        "title",
        "agency_org",
        "location",
        "url",
        "notes",
        "source_note",
        "created_at",
    )


def network_picks_week(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the curator view of the picks scheduled for the current week."""
    weekly_picks = picks.get_picks_for_week(
        Warehouse.of(spark, data).read("network_picks"), AS_OF
    )
    return weekly_picks.select(
        "id", "pos", "title", "agency_org", "location", "source_note", "url"
    )


def mark_picks_sent(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Mark the picks in a sent digest as included and set their ``updated_at`` timestamp."""
    updated_picks = mailing.mark_picks_sent(Warehouse.of(spark, data), AS_OF).rows
    return updated_picks.select("id", "included", "updated_at", "marked")


def subscriber_digest(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the top ten postings matching each active subscriber's government levels and functional areas."""
    return mailing.write_subscriber_lists(Warehouse.of(spark, data), AS_OF).rows


def preference_top_picks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the top ten postings for every combination of government level, functional area and state."""
    warehouse = Warehouse.of(spark, data)
    return preferences.rank_for_all_preferences(
        warehouse.read("jobs"), warehouse.states, AS_OF
    )


def preference_shortlist(
    spark: SparkSession,
    data: DataLocation,
    gov_level: str | None = "federal",
    func_area: str | None = "policy",
    state: str | None = None,
) -> DataFrame:
    """Return the top ten postings for one set of preference filters, each of which is optional."""
    jobs = Warehouse.of(spark, data).read("jobs")
    return preferences.rank_for_preference(
        jobs, AS_OF, gov_level, func_area, state
    ).select(
        "pos",
        "id",
        "title",
        "organization",
        "location_state",
        "closing_date",
        "application_url",
    )


def job_fit_score(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each active subscriber's top ten open postings by fit score, with the score components."""
    return mailing.write_best_fits(Warehouse.of(spark, data), AS_OF).rows
