"""Subscriber engagement on the job board: saved postings and applications.

Actions can be heavily skewed toward one subscriber or posting, so they are first aggregated to
one row per subscriber and posting, and joins on either key alone are salted with the other.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from civicroles.functions.dates import utc_week_start
from civicroles.functions.expressions import first_match
from civicroles.functions.places import States, state_code
from civicroles.functions.status import closes_soon, is_active, is_open
from civicroles.functions.text import or_empty
from civicroles.operators.ranking import with_row_number, top_per_group
from civicroles.operators.skew import counted_join, adaptive_join, salted_join
from civicroles.session import checkpoint

SAVED, APPLIED = "saved", "applied"

MAX_SUGGESTIONS = 10


def get_first_actions(actions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return the earliest ``saved_at`` and ``applied_at`` per subscriber and posting, inner joined to ``subscribers``."""
    first_actions = (
        actions.filter(col("action").isin(SAVED, APPLIED))
        .groupBy("subscriber_id", "job_id")
        .agg(
            *(
                F.min(when(col("action") == action, col("acted_at"))).alias(
                    f"{action}_at"
                )
                for action in (SAVED, APPLIED)
            )
        )
    )
    return adaptive_join(first_actions, subscribers, ["subscriber_id"], "job_id")


def track_applications(
    actions: DataFrame, subscribers: DataFrame, jobs: DataFrame, now: datetime
) -> DataFrame:
    """Return the application stage and posting status for each posting a subscriber saved or applied to."""
    postings = jobs.select(
        col("id").alias("job_id"),
        "title",
        "organization",
        "closing_date",
        is_active().alias("is_active"),
    )
    first_actions = checkpoint(
        get_first_actions(actions, subscribers.select("subscriber_id"))
    )
    status = first_match(
        [
            (col("is_active").isNull(), "gone"),
            (col("closing_date") < now, "closed"),
            (~col("is_active"), "inactive"),
            (closes_soon(now), "closing_soon"),
        ],
        "open",
    )
    stage = when(col("applied_at").isNull(), SAVED).otherwise(APPLIED)
    return salted_join(
        first_actions, postings, ["job_id"], "subscriber_id", "left"
    ).select(
        "subscriber_id",
        "job_id",
        stage.alias("stage"),
        "saved_at",
        "applied_at",
        "title",
        "organization",
        "closing_date",
        status.alias("posting_status"),
    )


def compute_school_engagement(actions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Count cumulative sign-ups, engaged subscribers, saves and applications per school and UTC week with activity.

    A save counts as converted if the subscriber applied to the same posting at the same time or any time later.
    """
    subscriber_schools = subscribers.select(
        "subscriber_id", or_empty("school").alias("school"), "created_at"
    )
    events = (
        get_first_actions(actions, subscriber_schools.drop("created_at"))
        .withColumn("converted", col("applied_at") >= col("saved_at"))
        .unpivot(
            ["school", "subscriber_id", "converted"],
            ["saved_at", "applied_at"],
            "kind",
            "acted_at",
        )
        .filter("acted_at is not null")
    )
    is_save = col("kind") == "saved_at"
    activity = events.groupBy(
        "school", utc_week_start("acted_at").alias("week_start")
    ).agg(
        count_distinct("subscriber_id").alias("engaged"),
        count_if(is_save).alias("saves"),
        count_if(~is_save).alias("applications"),
        count_if(is_save & col("converted")).alias("converted_saves"),
    )
    sign_ups = subscriber_schools.groupBy(
        "school", utc_week_start("created_at").alias("week_start")
    ).count()
    # Window partitions stay small: at most two rows per school and week, regardless of subscriber count.
    school_window = Window.partitionBy("school").orderBy(asc_nulls_first("week_start"))
    cumulative_sign_ups = coalesce(F.sum("count").over(school_window), lit(0))
    weekly_stats = activity.unionByName(sign_ups, allowMissingColumns=True).withColumn(
        "signed_up", cumulative_sign_ups
    )
    return weekly_stats.filter("engaged > 0").select(
        "school", "week_start", "signed_up", *activity.columns[2:]
    )


def suggest_postings(
    actions: DataFrame,
    subscribers: DataFrame,
    jobs: DataFrame,
    states: States,
    now: datetime,
) -> DataFrame:
    """Recommend other open postings similar to those each active subscriber saved or applied to.

    Sign-up collects no location, so state and sector preferences are inferred from actions. A posting's
    ``score`` is (subscriber's postings in its sector) * (subscriber's postings in its state) *
    (subscribers who interacted with it + 1). Postings are ranked once per sector and state. For every
    combination of a subscriber's sectors and states, enough of that ranking is read to fill the list
    after excluding their past interactions, so the result is equivalent to scoring all postings.
    """
    feature_cols = ("sector", "state")
    postings = checkpoint(
        jobs.select(
            col("id").alias("job_id"),
            "title",
            "sector",
            state_code("location_state", states).alias("state"),
            (is_active() & is_open(now)).alias("is_open"),
        )
    )
    active_subscribers = subscribers.filter(is_active()).select("subscriber_id")
    interactions = checkpoint(
        get_first_actions(actions, active_subscribers).select("subscriber_id", "job_id")
    )
    enriched = checkpoint(
        counted_join(interactions, postings.drop("title"), ["job_id"], "subscriber_id")
    )

    def count_by_feature(feature: str) -> DataFrame:
        return (
            enriched.dropna(subset=feature)
            .groupBy("subscriber_id", feature)
            .agg(count("*").alias(f"in_{feature}"))
        )

    excluded_counts = (
        enriched.filter("is_open")
        .groupBy("subscriber_id", *feature_cols)
        .agg(count("*").alias("taken"))
    )
    preferences = checkpoint(
        count_by_feature("sector")
        .join(count_by_feature("state"), "subscriber_id")
        .join(excluded_counts, ["subscriber_id", *feature_cols], "left")
        .withColumn("depth", coalesce("taken", lit(0)) + MAX_SUGGESTIONS)
    )
    popularity = interactions.groupBy("job_id").agg(count("*").alias("chosen_by"))
    open_postings = (
        postings.filter("is_open")
        .dropna(subset=feature_cols)
        .join(popularity, "job_id", "left")
        .fillna({"chosen_by": 0})
    )
    candidates = (
        with_row_number(
            open_postings, [desc("chosen_by"), "job_id"], "place", within=feature_cols
        )
        .join(
            broadcast(
                preferences.groupBy(*feature_cols).agg(F.max("depth").alias("deepest"))
            ),
            list(feature_cols),
        )
        .filter("place <= deepest")
        .select(*feature_cols, "place", "job_id", "title", "chosen_by")
    )

    def score_candidates(df: DataFrame, rank_expr: str) -> DataFrame:
        joined = counted_join(
            df.withColumn("place", expr(rank_expr)),
            candidates,
            [*feature_cols, "place"],
            "subscriber_id",
        )
        return joined.withColumn(
            "score", expr("in_sector * in_state * (chosen_by + 1)")
        )

    # A ranking with at least ``depth`` rows fills the list alone, so scores below the one at that rank can be pruned.
    score_thresholds = (
        score_candidates(preferences, "depth")
        .groupBy("subscriber_id")
        .agg(F.max("score").alias("bar"))
    )
    scored = (
        score_candidates(
            preferences.join(score_thresholds, "subscriber_id", "left"),
            "explode(sequence(1, depth))",
        )
        .filter("bar is null or score >= bar")
        .join(interactions, ["subscriber_id", "job_id"], "left_anti")
    )
    return top_per_group(
        scored, ["subscriber_id"], [desc("score"), "job_id"], MAX_SUGGESTIONS
    ).select("subscriber_id", "pos", "job_id", "title", *feature_cols, "score")
