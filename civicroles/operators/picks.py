"""Select, update and validate network picks: roles entered manually by curators."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    count,
    desc_nulls_first,
    lit,
    when,
)

from civicroles.functions.dates import to_utc_week_start
from civicroles.functions.expressions import any_of, holds
from civicroles.operators.ranking import with_row_number, top_n

PICKS_PER_DIGEST = 5
REQUIRED_COLUMNS = ("id", "title", "agency_org", "digest_week")


def get_latest_unsent_picks(picks: DataFrame) -> DataFrame:
    """Return the latest picks not yet included in a digest, with their rank in ``pos``."""
    return top_n(
        picks.filter(~col("included")),
        [desc_nulls_first("created_at"), "id"],
        PICKS_PER_DIGEST,
    )


def get_picks_for_week(picks: DataFrame, now: datetime) -> DataFrame:
    """Return all picks for the current week (starting Monday), with ``pos`` in creation order."""
    return with_row_number(
        picks.filter(col("digest_week") == to_utc_week_start(now)),
        [asc_nulls_last("created_at"), "id"],
    )


def mark_sent(picks: DataFrame, now: datetime, ids: Sequence[str] = ()) -> DataFrame:
    """Set ``included``, ``updated_at`` and ``marked`` on unsent picks in ``ids`` (default: ``get_latest_unsent_picks``)."""
    picks_to_mark = (
        picks.filter(col("id").isin(list(ids)) & ~holds("included"))
        if ids
        else get_latest_unsent_picks(picks)
    )
    sent_ids = picks_to_mark.select("id", lit(True).alias("marked"))
    is_marked = holds("marked")
    return picks.join(broadcast(sent_ids), "id", "left").withColumns(
        {
            "included": when(is_marked, True).otherwise(col("included")),
            "updated_at": when(is_marked, now).otherwise(col("updated_at")),
            "marked": is_marked,
        }
    )


def validate_picks(picks: DataFrame) -> None:
    """Raise ``ValueError`` if a pick has a null required column or a duplicate id."""
    is_incomplete = any_of(col(name).isNull() for name in REQUIRED_COLUMNS)
    stats_by_id = picks.groupBy("id").agg(
        count("*").alias("rows"), bool_or(is_incomplete).alias("incomplete")
    )
    if invalid_pick := stats_by_id.filter("rows > 1 or incomplete").first():
        reason = (
            f"needs {', '.join(REQUIRED_COLUMNS)}"
            if invalid_pick.incomplete
            else "is entered more than once"
        )
        raise ValueError(f"network pick {invalid_pick.id} {reason}")
