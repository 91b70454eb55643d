"""Soft-delete postings: rows are marked inactive with a recorded reason and are never removed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from civicroles.functions.expressions import holds
from civicroles.functions.places import foreign_reason
from civicroles.functions.status import is_active


def build_audit_column(
    jobs: DataFrame, column: str, condition: Column, step: str
) -> Column:
    """Return an audit column set to ``step`` where the condition is true, preserving existing values elsewhere."""
    return when(condition, step).otherwise(
        col(column) if column in jobs.columns else None
    )


def deactivate(jobs: DataFrame, condition: Column, step: str) -> DataFrame:
    """Deactivate active rows that match the condition and set their ``deactivated_by`` to ``step``."""
    should_deactivate = is_active() & condition
    return jobs.withColumns(
        {
            "deactivated_by": build_audit_column(
                jobs, "deactivated_by", should_deactivate, step
            ),
            "is_active": when(should_deactivate, False).otherwise(col("is_active")),
        }
    )


def expire(jobs: DataFrame, now: datetime) -> DataFrame:
    """Deactivate postings whose closing date has passed, and flag them as ``expired``."""
    flagged = jobs.withColumn(
        "expired", holds(is_active() & (col("closing_date") < now))
    )
    return deactivate(flagged, col("expired"), "expired")


def deactivate_foreign(jobs: DataFrame, step: str = "foreign") -> DataFrame:
    """Deactivate postings outside the United States and set ``reason`` to 'country' or 'city'."""
    reason = foreign_reason("location_country", "location_state", "location_city")
    return deactivate(
        jobs.withColumn("reason", when(is_active(), reason)),
        col("reason").isNotNull(),
        step,
    )


def deactivate_placeless(jobs: DataFrame) -> DataFrame:
    """Deactivate postings with an empty state and a null country."""
    return deactivate(
        jobs,
        (col("location_state") == "") & col("location_country").isNull(),
        "no_location",
    )
