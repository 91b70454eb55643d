"""Weekly digest jobs: render documents and the newsletter, build personalized lists, and record sends."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from civicroles.functions.dates import to_utc_date
from civicroles.operators import (
    digest,
    engagement,
    newsletter,
    picks,
    preferences,
    rendering,
    role_matching,
)
from civicroles.operators.privacy import check_no_private_columns
from civicroles.session import checkpoint
from civicroles.sources.tables import Written
from civicroles.sources.warehouse import Warehouse


def write_digest(
    warehouse: Warehouse,
    now: datetime,
    output_format: str = "text",
    segment: str | None = None,
) -> Written:
    """Write a dated 'text' or 'html' digest for the given segment, or for every segment by default.

    The result holds the documents as its rows, the output folder as its path, and the entries as a report.
    """
    layout = rendering.LAYOUTS[output_format]
    segments = digest.get_segments(segment)
    entries = checkpoint(
        digest.build_digest_entries(
            warehouse.read("jobs"),
            warehouse.read("network_picks"),
            warehouse.states,
            now,
            segments,
        )
    )
    documents = checkpoint(rendering.render_digests(entries, segments, now, layout))
    files = {
        f"{to_utc_date(now)}-{row.segment}.{layout.extension}": row.document
        for row in documents.take(len(segments))
    }
    return Written(
        documents,
        warehouse.save_documents(f"digest_{output_format}", files),
        reports={"entries": entries},
    )


def write_newsletter(
    warehouse: Warehouse, now: datetime, template: str = newsletter.DEFAULT_TEMPLATE
) -> Written:
    """Render and write the email template. The result's rows are the placeholder values."""
    slot_values = checkpoint(
        newsletter.build_slot_values(
            warehouse.read("jobs"),
            warehouse.read("network_picks"),
            warehouse.states,
            now,
        )
    )
    files = {
        f"{to_utc_date(now)}-newsletter.html": newsletter.fill_template(
            slot_values, template
        )
        .first()
        .html
    }
    return Written(slot_values, warehouse.save_documents("newsletter", files))


def write_subscriber_lists(warehouse: Warehouse, now: datetime) -> Written:
    """Write each active subscriber's postings for the mailing tool. Only that tool has their email addresses."""
    ranked_postings = preferences.rank_for_subscribers(
        warehouse.read("subscribers"), warehouse.read("jobs"), now
    )
    return warehouse.table("subscriber_lists").replace(
        check_no_private_columns(ranked_postings)
    )


def write_best_fits(warehouse: Warehouse, now: datetime) -> Written:
    """Write each active subscriber's best-fitting open postings with their scores."""
    best_fits = preferences.rank_by_fit_score(
        warehouse.read("subscribers"), warehouse.read_spread("jobs"), now
    )
    return warehouse.table("subscriber_fits").replace(
        check_no_private_columns(best_fits)
    )


def write_suggestions(warehouse: Warehouse, now: datetime) -> Written:
    """Write, for each active subscriber, open postings similar to those they saved or applied to."""
    tables = map(warehouse.read, ("job_actions", "subscribers", "jobs"))
    suggestions = engagement.suggest_postings(*tables, warehouse.states, now)
    return warehouse.table("subscriber_suggestions").replace(
        check_no_private_columns(suggestions)
    )


def write_matches(warehouse: Warehouse, now: datetime) -> Written:
    """Write, for each active subscriber, the open postings that similar subscribers chose."""
    tables = map(warehouse.read, ("job_actions", "subscribers", "jobs"))
    matches = role_matching.match_postings(*tables, warehouse.states, now)
    metrics = {
        "subscribers": count_if(col("pos") == 1),
        "scored_share": lit(matches.scored_share),
    }
    return warehouse.table("subscriber_matches").replace(
        check_no_private_columns(matches.lists), metrics=metrics
    )


def compare_matching(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Report recall@10 on held-out subscriber actions for each recommendation method."""
    actions, subscribers, jobs = map(
        warehouse.read, ("job_actions", "subscribers", "jobs")
    )
    common_args = subscribers, jobs, warehouse.states, now
    methods = {
        "learned_matches": lambda train_actions: role_matching.match_postings(
            train_actions, *common_args
        ).lists,
        "suggested_postings": lambda train_actions: engagement.suggest_postings(
            train_actions, *common_args
        ),
        "job_fit_score": lambda _: preferences.rank_by_fit_score(
            subscribers, jobs, now
        ).withColumnRenamed("id", "job_id"),
    }
    return warehouse.report(
        "match_recall",
        role_matching.evaluate_holdout_recall(actions, subscribers, jobs, now, methods),
    )


def mark_picks_sent(
    warehouse: Warehouse, now: datetime, ids: Sequence[str] = ()
) -> Written:
    """Mark the network picks with these ids, or the latest by default, as sent in this day's digest.

    Passing ids avoids marking a pick added after the digest was built. Without ids, the date is the
    idempotency key, so a rerun does not mark the next five picks.
    """
    table = warehouse.table("network_picks").with_all_columns()
    commit_tag = f"sent-{to_utc_date(now)}"
    if not ids and (previous_result := table.written(commit_tag)):
        return previous_result
    stored = table.read()
    picks.validate_picks(stored)
    if ids and (
        unknown_ids := set(ids)
        - {row.id for row in stored.filter(col("id").isin(list(ids))).take(len(ids))}
    ):
        raise ValueError(f"no network pick has the id {', '.join(sorted(unknown_ids))}")
    return table.replace(
        picks.mark_sent(stored, now, ids), commit_tag, {"marked": count_if("marked")}
    )
