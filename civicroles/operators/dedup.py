"""Cross-source deduplication, and reports that preview its effect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    map_from_entries,
    md5,
    nullif,
    sort_array,
    struct,
    try_element_at,
    when,
)

from civicroles.functions.expressions import any_of
from civicroles.functions.keys import dedup_sort_key, opening_key
from civicroles.functions.status import is_active
from civicroles.functions.text import null_if_empty
from civicroles.operators.deactivation import deactivate
from civicroles.operators.frames import prevent_filter_pushdown
from civicroles.operators.skew import (
    with_adaptive_group_aggregates,
    lowest,
    adaptive_join,
)
from civicroles.session import checkpoint
from civicroles.sources.buckets import Buckets
from civicroles.sources.schemas import POSTING_KEY


def deactivate_duplicates(
    jobs: DataFrame, key: Column, step: str = "duplicate"
) -> DataFrame:
    """Deactivate all but the top-ranked active row per non-null key, and add the group's ``kept_id``.

    Duplicates are found on a narrow projection, and only they are joined back. This reads
    ``jobs`` twice, so materialize it first if it is expensive to compute.
    """
    kept_id = when(is_active() & key.isNotNull(), coalesce("_kept", "id"))
    return deactivate_losers(
        join_findings(jobs, find_duplicates(jobs, key)).withColumn("kept_id", kept_id),
        step,
    )


def find_duplicates(jobs: DataFrame, key: Column, *extra_cols: str) -> DataFrame:
    """Return a finding for each active duplicate by ``key``, with the id of the retained row in ``_kept``.

    Rows with a non-null value in ``extra_cols`` are also returned with it, to avoid recomputing expensive columns.
    """
    keyed = prevent_filter_pushdown(
        jobs.select(
            "id",
            *POSTING_KEY,
            "created_at",
            when(is_active(), key).alias("key"),
            *extra_cols
        )
    )
    candidates = checkpoint(keyed.filter(any_of(map(isnotnull, ["key", *extra_cols]))))
    grouped = with_adaptive_group_aggregates(
        candidates, ["key"], {"_kept": lowest(dedup_sort_key(), "id")}, "id"
    )
    findings = grouped.select(
        "id", *POSTING_KEY, nullif("_kept", "id").alias("_kept"), *extra_cols
    )
    return findings.filter(any_of(map(isnotnull, ["_kept", *extra_cols])))


def deactivate_losers(marked: DataFrame, step: str = "duplicate") -> DataFrame:
    """Deactivate the rows flagged by ``find_duplicates``. Expects the output of ``join_findings``."""
    return deactivate(marked, col("_kept").isNotNull(), step).drop("_kept")


def join_findings(
    jobs: DataFrame, findings: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    """Left join the non-key columns of ``findings`` onto ``jobs``, matching by id, source and source id.

    The join key is the table's bucketing key, which avoids shuffling full rows.
    For narrow findings, pass the table's ``buckets`` to avoid sorting full rows as well.
    """
    value_cols = findings.drop("id", *POSTING_KEY).columns
    by_id = map_from_entries(collect_set(struct("id", struct(*value_cols)))).alias(
        "_by_id"
    )
    by_key = (
        (buckets.align(findings) if buckets else findings)
        .groupBy(*POSTING_KEY)
        .agg(by_id)
    )
    joined = adaptive_join(jobs, by_key, POSTING_KEY, how="left", buckets=buckets)
    return joined.select(
        jobs["*"],
        *(try_element_at("_by_id", "id")[name].alias(name) for name in value_cols)
    )


def dedup_by_fingerprint(jobs: DataFrame, step: str = "duplicate") -> DataFrame:
    """Deduplicate postings by stored fingerprint. Misses duplicates whose employer is spelled differently."""
    return deactivate_duplicates(jobs, null_if_empty("fingerprint"), step)


def dedup_by_opening(jobs: DataFrame, step: str = "duplicate") -> DataFrame:
    """Deduplicate postings by normalized title and state, regardless of employer."""
    return deactivate_duplicates(jobs, opening_key(), step)


def summarize_duplicate_groups(jobs: DataFrame) -> DataFrame:
    """Return one row per group of two or more postings that ``dedup_by_opening`` would deduplicate."""
    groups = (
        jobs.filter(is_active())
        .groupBy(opening_key().alias("key"))
        .agg(
            count("*").alias("postings"),
            sort_array(collect_set("source")).alias("sources"),
            count_distinct(null_if_empty("organization")).alias("employers"),
            count_distinct(null_if_empty("fingerprint")).alias("fingerprints"),
            F.min(dedup_sort_key()).alias("kept"),
        )
    )
    return groups.filter("postings > 1").select(
        md5("key").alias("group_key"),
        "postings",
        "sources",
        "employers",
        "fingerprints",
        col("kept.id").alias("kept_id"),
        col("kept.source").alias("kept_source"),
    )


def measure_feed_overlap(jobs: DataFrame) -> DataFrame:
    """For each ordered pair of feeds, compute the share of the first feed's openings also found in the second.

    Openings are pre-aggregated per set of feeds, so only feeds are paired, never individual postings.
    """
    sources_by_opening = (
        jobs.filter(is_active())
        .groupBy(opening_key())
        .agg(sort_array(collect_set("source")).alias("sources"))
    )
    overlap_counts = (
        sources_by_opening.groupBy("sources")
        .count()
        .withColumn("source", explode("sources"))
        .withColumn("other_source", explode("sources"))
        .groupBy("source", "other_source")
        .agg(F.sum("count").alias("shared_openings"))
    )
    # A feed overlaps fully with itself, so its maximum overlap is its total number of openings.
    return (
        overlap_counts.withColumn(
            "source_openings",
            F.max("shared_openings").over(Window.partitionBy("source")),
        )
        .filter(col("source") != col("other_source"))
        .withColumn("overlap_share", col("shared_openings") / col("source_openings"))
    )
