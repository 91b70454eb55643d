"""Keys for postings and job openings, and the sort order used for deduplication."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    md5,
    regexp_replace,
    struct,
    try_element_at,
)

from civicroles.functions.expressions import ColumnOrName, constant
from civicroles.functions.text import ALPHANUMERIC, fold, or_empty, build_search_text

# Sources from most to least trusted. Unlisted sources share the lowest priority.
SOURCE_PRIORITY = (
    "usajobs",
    "jooble",
    "adzuna",
    "google_jobs",
    "findwork",
    "jobicy",
    "careerjet",
)


def posting_id() -> Column:
    """Derive a UUID-formatted ID from ``source`` and ``source_id``, so it is stable across task retries."""
    digest = md5(concat_ws(":", length("source").cast("string"), "source", "source_id"))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def fingerprint(*cols: ColumnOrName, trimmed: bool = True) -> Column:
    """Return the MD5 hash of the lowercased columns joined by '|', treating nulls as ''."""
    normalize = fold if trimmed else lower
    return md5(concat_ws("|", *(normalize(or_empty(col)) for col in cols)))


def normalized_title() -> Column:
    """Lowercase the title and remove everything except a-z, 0-9 and spaces."""
    return regexp_replace(build_search_text("title"), f"[^{ALPHANUMERIC} ]+", "")


def opening_key() -> Column:
    """Build the cross-feed deduplication key from normalized title and state, ignoring the employer."""
    return concat_ws("|", normalized_title(), build_search_text("location_state"))


def source_rank() -> Column:
    """Return the rank of the row's source in ``SOURCE_PRIORITY``; lower is better."""
    ranks = constant(
        {source: rank for rank, source in enumerate(SOURCE_PRIORITY)}, "map<string,int>"
    )
    return coalesce(try_element_at(ranks, "source"), lit(len(SOURCE_PRIORITY)))


def dedup_sort_key() -> Column:
    """Build a struct whose minimum within a duplicate group identifies the row to keep.

    Rows sort by source priority, then creation time (oldest first, nulls last), then source and source ID.
    """
    is_undated = F.col("created_at").isNull()
    return struct(
        source_rank().alias("rank"),
        is_undated.alias("undated"),
        "created_at",
        "source",
        "source_id",
        "id",
    )
