"""Filter predicates for postings, shared across jobs."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

GOVERNMENT_LEVELS = ("federal", "state", "local")
ORGANIZATION_TYPES = (*GOVERNMENT_LEVELS, "nonprofit")

# States covered by the digest, in addition to remote postings.
DIGEST_STATES = ("IL", "DC", "VA", "MD", "NY", "CA")

CLOSING_SOON_WINDOW = timedelta(days=7)


def is_active() -> Column:
    """Match active postings. The predicate is never null and supports pushdown to the scan."""
    return col("is_active").eqNullSafe(True)


def is_unknown() -> Column:
    """Match active postings whose organization type is 'unknown'."""
    return is_active() & col("organization_type").eqNullSafe("unknown")


def has_source_id() -> Column:
    """Match incoming rows with a non-empty ``source_id``, which identifies them within their feed."""
    return col("source_id") != ""


def closes_soon(now: datetime) -> Column:
    """Match postings that close within the next seven days, inclusive of both bounds."""
    return col("closing_date").between(now, now + CLOSING_SOON_WINDOW)


def is_open(now: datetime) -> Column:
    """Match postings that close after ``now`` or have no closing date."""
    return col("closing_date").isNull() | (col("closing_date") > now)


def in_digest_area() -> Column:
    """Match postings that are remote or in a state covered by the digest."""
    return col("location_state").isin(*DIGEST_STATES) | col("is_remote")
