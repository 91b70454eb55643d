"""Match postings to subscriber preferences without a cross join.

A subscriber's preferences are a set of (government level, keyword) keys. The top postings for
that set are among the top postings for its individual keys, so postings are ranked once per key
and a few top-N lists are merged for each subscriber.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    asc,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    substring,
    transform,
    try_element_at,
    unix_seconds,
    when,
)

from civicroles.functions.expressions import constant, holds
from civicroles.functions.matching import find_terms
from civicroles.functions.places import States
from civicroles.functions.status import (
    GOVERNMENT_LEVELS,
    in_digest_area,
    is_active,
    is_open,
)
from civicroles.functions.text import build_search_text
from civicroles.operators.digest import filter_eligible_postings, pick_sort_order
from civicroles.operators.ranking import first_per_group, top_n, top_per_group
from civicroles.operators.search import has_phrase, is_early_career
from civicroles.operators.skew import adaptive_join

# Title keyword for each function area. Unlisted areas use the area name as the keyword.
AREA_KEYWORDS = {
    "policy": "policy",
    "operations": "operations",
    "technology": "technology",
    "comms": "communications",
    "finance": "budget",
    "legal": "attorney",
}

MAX_LIST_LENGTH = 10
FELLOWSHIP = "fellowship"
WILDCARD = ""
PREFERENCE_KEY = ("level", "keyword")
PREFERENCES_PER_TASK = 20_000

# Count and prefix-length limits for inline keyword matching. Remaining keywords are joined on a short prefix (anchor).
MAX_INLINE_KEYWORDS = 5000
MAX_INLINE_LENGTH = 100
ANCHOR_LENGTH = 8

# Fit score components. The maximum score is 100.
LEVEL_POINTS = 35
AREA_POINTS_IN_TITLE = 45
AREA_POINTS_IN_TEXT = 20
EARLY_CAREER_POINTS = 6
NEARBY_POINTS = 5
STATED_PAY_POINTS = 3
FRESHNESS_POINTS = 6
FRESHNESS_WINDOW_DAYS = 60


def rank_for_preference(
    jobs: DataFrame,
    now: datetime,
    gov_level: str | None = None,
    func_area: str | None = None,
    state: str | None = None,
    limit: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Return the top eligible postings for one preference. Filters set to None are skipped."""
    postings = filter_eligible_postings(jobs, now)
    if gov_level:
        postings = postings.filter(col("organization_type") == gov_level)
    if state:
        postings = postings.filter(col("location_state") == state)
    if func_area:
        postings = postings.filter(
            has_phrase("title", AREA_KEYWORDS.get(func_area, func_area))
        )
    return top_n(postings, pick_sort_order(), limit)


def rank_for_all_preferences(
    jobs: DataFrame, states: States, now: datetime
) -> DataFrame:
    """Return the top postings for each combination of government level, function area and state with matches."""
    areas = array(
        *(
            when(has_phrase("title", keyword), area)
            for area, keyword in AREA_KEYWORDS.items()
        )
    )
    candidates = (
        filter_eligible_postings(jobs, now)
        .filter(
            col("organization_type").isin(*GOVERNMENT_LEVELS)
            & col("location_state").isin(list(states))
        )
        .withColumnsRenamed(
            {"organization_type": "gov_level", "location_state": "state_code"}
        )
        .withColumn("func_area", explode(array_compact(areas)))
    )
    group_keys = ["gov_level", "func_area", "state_code"]
    return top_per_group(
        candidates, group_keys, pick_sort_order(), MAX_LIST_LENGTH
    ).select(*group_keys, "pos", "id", "title", "closing_date")


def rank_for_subscribers(
    subscribers: DataFrame, jobs: DataFrame, now: datetime
) -> DataFrame:
    """Return each active subscriber's top postings that match one of their levels and one of their areas."""
    profiles = _build_subscriber_profiles(subscribers)
    preferences = _explode_preferences(
        profiles.withColumns(
            {
                name: when(size(name) > 0, col(name)).otherwise(lit([WILDCARD]))
                for name in ("levels", "keywords")
            }
        )
    )
    postings = filter_eligible_postings(jobs, now).select(
        "id",
        "title",
        "closing_date",
        _matching_levels().alias("levels"),
        build_search_text("title").alias("text"),
    )
    top_matches = _top_candidates_per_subscriber(
        preferences, _build_candidates(postings, profiles), pick_sort_order()
    )
    return top_matches.select("subscriber_id", "pos", "id", "title", "closing_date")


def rank_by_fit_score(
    subscribers: DataFrame, jobs: DataFrame, now: datetime
) -> DataFrame:
    """Return each active subscriber's top open postings, ranked by a ``fit_score`` from 0 to 100.

    Unlike in the digest lists, a posting can rank without matching every preference. The score sums
    ``level_points`` for a preferred government level, ``area_points`` for a preferred function area
    (title matches outweigh description matches) and ``appeal_points`` for early-career roles,
    nearby or remote locations, a listed salary, and recency. An empty level or area preference
    matches all postings. The result is identical to scoring every subscriber-posting pair.
    """
    profiles = _build_subscriber_profiles(subscribers)
    preferences = _explode_preferences(
        profiles.withColumns(
            {
                "any_level": size("levels") == 0,
                "any_area": size("keywords") == 0,
                **{
                    name: array_append(name, WILDCARD)
                    for name in ("levels", "keywords")
                },
            }
        )
    )
    postings = jobs.filter(is_active() & is_open(now)).select(
        "id",
        "title",
        "organization",
        "closing_date",
        _base_score(now).alias("appeal_points"),
        _matching_levels().alias("levels"),
        build_search_text("title", "description").alias("text"),
    )
    in_title = lower("title").contains(col("keyword"))
    area_points = when(in_title, AREA_POINTS_IN_TITLE).otherwise(AREA_POINTS_IN_TEXT)
    candidates = _build_candidates(postings, profiles).withColumns(
        {
            "level_points": when(col("level") == WILDCARD, 0).otherwise(LEVEL_POINTS),
            "area_points": when(col("keyword") == WILDCARD, 0).otherwise(area_points),
        }
    )
    score = col("level_points") + col("area_points") + col("appeal_points")
    top_matches = _top_candidates_per_subscriber(
        preferences, candidates, [score.desc(), asc("id")]
    ).withColumns(
        {
            "level_points": when(col("any_level"), LEVEL_POINTS).otherwise(
                col("level_points")
            ),
            "area_points": when(col("any_area"), AREA_POINTS_IN_TITLE).otherwise(
                col("area_points")
            ),
        }
    )
    return top_matches.select(
        "subscriber_id",
        "pos",
        "id",
        "title",
        "organization",
        "closing_date",
        score.alias("fit_score"),
        "level_points",
        "area_points",
        "appeal_points",
    )


def _match_keywords(postings: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per posting and ``keyword`` found in its ``text``.

    Keywords are free text from subscribers. Up to ``MAX_INLINE_KEYWORDS`` are matched in a single
    scan (long ones by prefix); only the remainder use the more expensive ``_matches_by_join``.
    """
    keywords_with_prefix = keywords.withColumn(
        "head", substring("keyword", 1, MAX_INLINE_LENGTH)
    )
    prefixes = [
        row.head
        for row in keywords_with_prefix.select("head")
        .distinct()
        .orderBy("head")
        .take(MAX_INLINE_KEYWORDS)
    ]
    matches = postings.withColumn("keyword", explode(find_terms(col("text"), prefixes)))
    if MAX_INLINE_LENGTH in map(len, prefixes):
        prefix_matches = adaptive_join(
            matches.withColumnRenamed("keyword", "head"),
            keywords_with_prefix,
            ["head"],
            "id",
        )
        matches = prefix_matches.filter(col("text").contains(col("keyword"))).drop(
            "head"
        )
    if len(prefixes) < MAX_INLINE_KEYWORDS:
        return matches
    return matches.unionByName(
        _matches_by_join(
            postings,
            keywords_with_prefix.filter(col("head") > prefixes[-1]).drop("head"),
        )
    )


def _matches_by_join(postings: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join keyword prefixes to each posting's character n-grams, then check the candidates for the full keyword."""
    anchors = keywords.withColumn("anchor", substring("keyword", 1, ANCHOR_LENGTH))
    anchor_lengths = anchors.agg(collect_set(length("anchor"))).first()[0] or [
        ANCHOR_LENGTH
    ]
    ngrams = concat(
        *(
            regexp_extract_all("text", lit(f"(?s)(?=(.{{{n}}}))"), 1)
            for n in anchor_lengths
        )
    )
    posting_ngrams = postings.select(
        "id", explode(array_distinct(ngrams)).alias("anchor")
    )
    candidates = adaptive_join(posting_ngrams, anchors, ["anchor"], "id").drop("anchor")
    return postings.join(candidates, "id").filter(col("text").contains(col("keyword")))


def _build_subscriber_profiles(subscribers: DataFrame) -> DataFrame:
    """Return active subscribers with non-null arrays of distinct ``levels`` and lowercase ``keywords``."""

    def distinct_non_empty(values: Column) -> Column:
        return array_except(coalesce(values, array()), lit([WILDCARD, None]))

    keyword_by_area = constant(AREA_KEYWORDS, "map<string,string>")
    keywords = transform(
        "func_areas",
        lambda area: coalesce(try_element_at(keyword_by_area, area), lower(area)),
    )
    return subscribers.filter(is_active()).select(
        "subscriber_id",
        distinct_non_empty(col("gov_levels")).alias("levels"),
        distinct_non_empty(keywords).alias("keywords"),
    )


def _explode_preferences(profiles: DataFrame) -> DataFrame:
    by_level = profiles.withColumn("level", explode("levels"))
    return by_level.withColumn("keyword", explode("keywords")).drop(
        "levels", "keywords"
    )


def _matching_levels() -> Column:
    org_type = col("organization_type")
    return array_compact(
        array(
            lit(WILDCARD),
            when(~org_type.isin(WILDCARD, FELLOWSHIP), org_type),
            when(has_phrase("title", "fellow"), FELLOWSHIP),
        )
    )


def _build_candidates(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per posting and matching (level, keyword) key. ``WILDCARD`` matches every text."""
    keywords = profiles.select(
        explode(array_append("keywords", WILDCARD)).alias("keyword")
    ).distinct()
    return (
        _match_keywords(postings, keywords)
        .withColumn("level", explode("levels"))
        .drop("levels", "text")
    )


def _top_candidates_per_subscriber(
    preferences: DataFrame, candidates: DataFrame, order: Sequence[Column]
) -> DataFrame:
    top_per_key = top_per_group(
        candidates, PREFERENCE_KEY, order, MAX_LIST_LENGTH
    ).drop("pos")
    # Repartition the narrow preference rows by subscriber first so both windows run without a shuffle.
    # The join fans each one out into wide rows, so partitions sized by shuffle bytes would be far too large.
    num_partitions = preferences.count() // PREFERENCES_PER_TASK + 1
    matches = adaptive_join(
        preferences.repartition(num_partitions, "subscriber_id"),
        top_per_key,
        PREFERENCE_KEY,
        "subscriber_id",
    )
    deduplicated = first_per_group(matches, ["subscriber_id", "id"], order)
    return top_per_group(deduplicated, ["subscriber_id"], order, MAX_LIST_LENGTH)


def _base_score(now: datetime) -> Column:
    age = (now.timestamp() - unix_seconds("posted_date")) / (
        FRESHNESS_WINDOW_DAYS * 86400
    )
    freshness = least(greatest(1 - age, lit(0.0)), lit(1.0))
    return (
        EARLY_CAREER_POINTS * is_early_career().cast("int")
        + NEARBY_POINTS * holds(in_digest_area()).cast("int")
        + STATED_PAY_POINTS * holds(col("salary_max") > 0).cast("int")
        + FRESHNESS_POINTS * freshness
    )
