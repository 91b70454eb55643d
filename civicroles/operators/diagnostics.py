"""Diagnostic reports that help curators update cleanup rules and term lists."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    when,
    xxhash64,
)

from civicroles.functions.expressions import first_match
from civicroles.functions.matching import find_terms
from civicroles.functions.status import has_source_id, is_active, is_unknown
from civicroles.functions.text import (
    fold,
    build_search_text,
    snippet,
    word_ngrams,
    words,
)
from civicroles.operators.frames import create_literal_df
from civicroles.operators.ranking import top_n, top_per_group

# The two feeds that produce most of the unknown postings.
LARGE_AGGREGATORS = ("jooble", "adzuna")


def unknown_by_source(jobs: DataFrame) -> DataFrame:
    """Count unknown postings per source, with their percentage of all unknowns rounded half up to one decimal."""
    counts = (
        jobs.filter(is_unknown())
        .groupBy("source")
        .agg(count("*").alias("unknown_count"))
    )
    return counts.withColumn(
        "total", F.sum("unknown_count").over(Window.partitionBy())
    ).selectExpr(
        "source",
        "unknown_count",
        "((2000 * unknown_count + total) div (2 * total)) / 10 as pct",
    )


def sample_unknowns(
    jobs: DataFrame, sources: Sequence[str] = LARGE_AGGREGATORS, sample_size: int = 20
) -> DataFrame:
    """Sample unknown postings from each source deterministically, using a hash of their id."""
    unknowns = jobs.filter(is_unknown() & col("source").isin(*sources)).withColumn(
        "snippet", snippet("description")
    )
    return top_per_group(
        unknowns, ["source"], [xxhash64("id"), "id"], sample_size, "sample_no"
    ).select(
        "source",
        "sample_no",
        "id",
        "title",
        "organization",
        "location_state",
        "snippet",
    )


def get_top_unknown_employers(jobs: DataFrame, limit: int = 40) -> DataFrame:
    """Return the employers with the most unknown postings, excluding null and empty names."""
    named_unknowns = jobs.filter(is_unknown() & (col("organization") != ""))
    counts = named_unknowns.groupBy("organization").agg(
        count("*").alias("unknown_count")
    )
    return top_n(counts, [desc("unknown_count"), "organization"], limit).select(
        "pos", *counts.columns
    )


def list_unknown_employers_by_source(
    jobs: DataFrame, sources: Sequence[str] = LARGE_AGGREGATORS, limit: int = 60
) -> DataFrame:
    """Return the first ``limit`` unknown employers, ordered by source and then by descending count."""
    counts = (
        jobs.filter(is_unknown() & col("source").isin(*sources))
        .groupBy("source", "organization")
        .agg(count("*").alias("unknown_count"))
    )
    return top_n(
        counts, ["source", desc("unknown_count"), "organization"], limit
    ).select("pos", *counts.columns)


def find_frequent_unknown_phrases(jobs: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the bigrams found in at least ``min_percent`` of unknown postings, with exact counts."""
    unknowns = jobs.filter(is_unknown())
    return (
        unknowns.select(words("description").alias("words"))
        .select(explode(array_distinct(word_ngrams(col("words"), 2))).alias("phrase"))
        .groupBy("phrase")
        .agg(count("*").alias("postings"))
        .filter(
            col("postings") * 100 >= unknowns.agg(count("*")).scalar() * min_percent
        )
    )


def audit_terms(jobs: DataFrame, term_rows: Sequence[Row]) -> DataFrame:
    """Count each employer-type term's matches, whole-word matches, and matches that agree with its label."""
    terms = sorted({row.term for row in term_rows})
    text_col, term_col = col("text"), col("term")
    matches = jobs.select(
        "organization_type",
        build_search_text("organization", "title", "description").alias("text"),
    ).select(
        "organization_type", "text", explode(find_terms(text_col, terms)).alias("term")
    )
    is_whole_word = first_match(
        (
            (term_col == term, text_col.rlike(_whole_word_pattern(term)))
            for term in terms
        ),
        False,
    )
    counts = matches.groupBy("term", "organization_type").agg(
        count("*").alias("hits"), count_if(is_whole_word).alias("word_hits")
    )
    term_labels = create_literal_df(
        jobs.sparkSession,
        map(Row.asDict, term_rows),
        "term_no bigint, label string, term string",
    )
    agreeing_hits = when(col("organization_type") == col("label"), col("hits"))
    return (
        term_labels.join(counts, "term", "left")
        .groupBy("term_no", "label", "term")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("word_hits").alias("word_hits"),
            F.sum(agreeing_hits).alias("agreeing_hits"),
        )
        .fillna(0)
    )


def build_blocklist_report(
    jobs: DataFrame, incoming: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Count the incoming, stored and still active rows for each blocklisted employer."""

    def filter_blocked(df: DataFrame) -> DataFrame:
        return df.withColumn("term", fold("organization")).join(
            blocklist, "term", "left_semi"
        )

    incoming_counts = (
        filter_blocked(incoming.filter(has_source_id()))
        .groupBy("term")
        .agg(count_distinct("row_no").alias("incoming_rows"))
    )
    stored_counts = (
        filter_blocked(jobs)
        .groupBy("term")
        .agg(
            count("*").alias("stored_rows"), count_if(is_active()).alias("still_active")
        )
    )
    return (
        blocklist.join(incoming_counts, "term", "left")
        .join(stored_counts, "term", "left")
        .fillna(0)
    )


def _whole_word_pattern(term: str) -> str:
    # Put the literal before the lookbehind so the regex engine can skip ahead to candidate matches.
    word = re.escape(term.strip(" "))
    return f"{word}(?<![a-z0-9]{word})(?![a-z0-9])"
