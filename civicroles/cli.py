"""Command-line interface: ``python -m civicroles --data DIR --warehouse DIR COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civicroles.functions.dates import to_utc_date
from civicroles.operators import (
    cleanup,
    digest,
    learning,
    picks,
    preferences,
    search,
    stats,
)
from civicroles.plans import (
    landing,
    logbook,
    mailing,
    maintenance,
    models,
    publishing,
    sql,
    sync,
)
from civicroles.queries import engagement, reports
from civicroles.queries import feeds as feed_queries
from civicroles.queries import models as model_queries
from civicroles.queries import sync as sync_queries
from civicroles.session import build_session
from civicroles.sources import providers
from civicroles.sources.feeds import ALL_FEEDS
from civicroles.sources.tables import Written
from civicroles.sources.warehouse import Warehouse
from civicroles.streaming import views
from civicroles.streaming.runner import Intake
from civicroles.streaming.sync import continuous_sync, stream_sync

Arguments = argparse.Namespace
Result = Written | DataFrame

# Exit code that alerts the scheduler to a partial failure even though the job committed.
EXIT_PARTIAL_SUCCESS = 3

FEED_NAMES = [feed.name for feed in ALL_FEEDS]

MAINTENANCE_STEPS = {
    "after_sync": maintenance.after_sync,
    "overhaul": maintenance.overhaul,
    "rebucket": maintenance.rebucket,
    "expire": maintenance.expire,
    "reclassify": maintenance.reclassify,
    **{
        name: partial(maintenance.cleanup_pass, pass_no=number)
        for number, name in cleanup.CLEANUP_PASSES.items()
    },
    "deactivate_foreign": maintenance.deactivate_foreign,
    "deactivate_placeless": maintenance.deactivate_placeless,
    "backfill_fingerprints": maintenance.backfill_fingerprints,
    "dedup_by_fingerprint": maintenance.dedup_by_fingerprint,
    "dedup_by_opening": maintenance.dedup_by_opening,
    "link_openings": maintenance.link_openings,
    "classify_sectors": maintenance.classify_sectors,
    "classify_entry_levels": maintenance.classify_entry_levels,
    "classify_experience_levels": maintenance.classify_experience_levels,
    "normalize_employment_types": maintenance.normalize_employment_types,
    "normalize_states": maintenance.normalize_states,
}

STREAMS = {
    "sync": stream_sync,
    "continuous_sync": continuous_sync,
    "first_fetches": views.first_fetches,
    "kept_postings": views.kept_postings,
    "feed_volume": views.feed_volume,
    "level_top_picks": views.level_top_picks,
}

# Predefined read-only queries that do not depend on the current time.
REPORTS = {
    query.__name__: query
    for query in (
        reports.status_counts,
        reports.active_by_source,
        reports.top_countries,
        reports.approx_distinct_counts,
        reports.salary_quantiles,
        reports.unknown_share,
        reports.unknown_samples,
        reports.top_unknown_employers,
        reports.unknown_employers_by_source,
        reports.frequent_unknown_phrases,
        reports.rule_hits,
        reports.keyword_audit,
        reports.blocklist_report,
        reports.duplicate_groups,
        reports.source_overlap,
        reports.duplicate_clusters,
        reports.employer_aliases,
        reports.near_duplicate_postings,
        reports.pii_audit,
        feed_queries.feed_item_outcomes,
        feed_queries.harvest_coverage,
        feed_queries.parse_locations,
        feed_queries.parse_salaries,
        feed_queries.parse_feed_dates,
        feed_queries.public_sector_screen,
        feed_queries.infer_org_type,
        sync_queries.upsert_outcomes,
        sync_queries.sync_health,
        feed_queries.search_completeness,
        engagement.school_engagement,
        model_queries.cluster_unknown_postings,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its metrics and reports."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO if args.verbose else logging.WARNING)
    args.fixed_now, args.now = args.now, args.now or datetime.now(timezone.utc)
    if not spark:
        spark = build_session(args.master)
        spark.sparkContext.setLogLevel("WARN" if args.verbose else "FATAL")
    try:
        result = args.run(
            Warehouse(spark, args.data, args.warehouse, args.published), args
        )
        _print_result(result, args.rows)
    except (ValueError, FileNotFoundError, SparkRuntimeException) as error:
        if args.verbose:
            raise
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if isinstance(result, Written) and any(
        map(result.metrics.get, ("failed_feeds", "failed", "cut_off"))
    ):
        parser.exit(
            EXIT_PARTIAL_SUCCESS,
            f"{parser.prog}: some feeds failed or were cut off; the rest is written\n",
        )


def _print_result(result: Result, limit: int) -> None:
    if isinstance(result, DataFrame):
        result.show(limit, truncate=60)
        return
    print(f"written to {result.path}")
    for name, value in result.metrics.items():
        print(f"{name}: {value}")
    for name, report_df in result.reports.items():
        print(name)
        _sort_report(report_df).show(limit, truncate=60)


def _sort_report(report_df: DataFrame) -> DataFrame:
    return report_df.orderBy(report_df.columns[:3])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to a handler that takes ``(store, args)``."""
    parser = argparse.ArgumentParser(
        prog="civicroles", description="Spark jobs behind a public-sector job board."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of input tables as <name>.parquet; only read",
    )
    parser.add_argument(
        "--warehouse", help="folder for all that is written; without it, a trial run"
    )
    parser.add_argument(
        "--published",
        action="store_true",
        help="read the table that the continuous sync publishes",
    )
    parser.add_argument(
        "--now",
        type=_instant,
        help="the moment to work as of, in ISO 8601 (default: the present)",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--rows", type=int, default=60, help="rows of each result to print"
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="show each commit, Spark's warnings and tracebacks",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable[[Warehouse, Arguments], Result]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    _add_ingestion_commands(add_command)
    _add_table_commands(add_command)
    _add_search_command(add_command)
    _add_mailing_commands(add_command)
    return parser


def _add_ingestion_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    harvest_parser = add_command(
        "harvest", "fetch the planned searches from the providers", _harvest
    )
    harvest_parser.add_argument(
        "--endpoints",
        type=Path,
        required=True,
        help="JSON file that says how to ask each provider",
    )
    land_parser = add_command(
        "land", "split fetched responses into items for the sync", _land
    )
    land_parser.add_argument(
        "--files",
        help="a folder of JSON and XML responses (default: the harvested ones)",
    )
    add_command(
        "field-errors",
        "trace what the ingest loses",
        lambda store, _: landing.trace_field_errors(store),
    )
    add_command(
        "outages",
        "report failed and empty fetches, and log feeds that delivered nothing",
        _outages,
    )
    ingest_parser = add_command(
        "ingest", "turn landed items into postings without merging them", _ingest
    )
    ingest_parser.add_argument(
        "--source", choices=FEED_NAMES, help="one feed (default: all)"
    )
    ingest_parser.add_argument(
        "--errors",
        action="store_true",
        help="give each row its lost values and undeclared fields",
    )

    sync_parser = add_command(
        "sync",
        "merge newly landed items into the table, clean it up and log the runs",
        _sync,
    )
    sync_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="leave out runs before this date (default: none)",
    )
    sync_parser.add_argument(
        "--legacy", action="store_true", help="the older, looser sync"
    )
    scope_group = sync_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--source", choices=FEED_NAMES, help="one feed (default: all but careerjet)"
    )
    scope_group.add_argument(
        "--day-by-day",
        action="store_true",
        help="catch up with one sync for each waiting day",
    )
    scope_group.add_argument(
        "--stats", action="store_true", help="only write the statistics report"
    )
    scope_group.add_argument(
        "--expire", action="store_true", help="only deactivate expired postings"
    )

    add_command(
        "upsert",
        "merge already normalised rows into the table",
        lambda store, _: sync.upsert_incoming(store),
    )
    stream_parser = add_command(
        "stream",
        "follow a landing folder, resuming where the last run stopped",
        _stream,
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--folder", help="where the files land (default: the input table)"
    )
    stream_parser.add_argument(
        "--raw",
        action="store_true",
        help="for the syncs: the files are JSON and XML responses",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, like '1 minute'"
    )
    stream_parser.add_argument(
        "--pause",
        type=float,
        default=Intake.pause,
        help="seconds between two publications",
    )
    stream_parser.add_argument(
        "--clean-every",
        type=int,
        help="for sync: run the cleanup after so many batches",
    )


def _add_table_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    maintain_parser = add_command(
        "maintain",
        "rework the stored table",
        lambda store, args: _run_job(MAINTENANCE_STEPS[args.step], store, args.now),
    )
    maintain_parser.add_argument("step", choices=MAINTENANCE_STEPS)
    report_parser = add_command("report", "write a diagnostic report", _report)
    report_parser.add_argument("name", choices=REPORTS)
    sql_parser = add_command(
        "sql",
        "run a statement",
        lambda store, args: sql.run(store, args.statement, args.now),
    )
    sql_parser.add_argument(
        "statement",
        help="Spark SQL that may name the tables and the library's functions",
    )
    add_command(
        "export",
        "publish the active postings",
        lambda store, _: publishing.export(store),
    )
    add_command(
        "history",
        "write the versions of each posting",
        lambda store, _: publishing.write_history(store),
    )
    for name, summary, job in [
        (
            "train",
            "train and save a model, and report its held-out quality",
            models.train,
        ),
        ("score", "predict with the model that was saved last", models.score),
    ]:
        model_parser = add_command(
            name,
            summary,
            lambda store, args, job=job: job(store, learning.LEARNERS[args.model]),
        )
        model_parser.add_argument("model", choices=learning.LEARNERS)


def _add_search_command(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    search_parser = add_command("search", "show one page of the board", _search)
    search_parser.add_argument("--text", help="a phrase in title or employer")
    search_parser.add_argument("--sector")
    search_parser.add_argument("--state", help="a state's code or name")
    search_parser.add_argument(
        "--org-type",
        dest="org_types",
        action="append",
        default=[],
        help="may be repeated",
    )
    search_parser.add_argument("--fellowship", action="store_true")
    search_parser.add_argument("--employment-type")
    search_parser.add_argument("--experience", choices=["entry", "mid", "senior"])
    search_parser.add_argument("--remote", action="store_true")
    search_parser.add_argument(
        "--closing-soon", action="store_true", help="closing within seven days"
    )
    search_parser.add_argument(
        "--pattern", help="a regular expression in any text field"
    )
    search_parser.add_argument("--sort", choices=search.SORT_OPTIONS, default="newest")
    search_parser.add_argument("--page", type=int, default=1)
    search_parser.add_argument(
        "--facets",
        action="store_true",
        help="count the results of other choices instead",
    )


def _add_mailing_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    digest_parser = add_command("digest", "write the weekly digest", _digest)
    digest_parser.add_argument(
        "--segment",
        choices=[segment.name for segment in digest.SEGMENTS],
        help="default: each",
    )
    digest_parser.add_argument(
        "--html", action="store_true", help="HTML instead of plain text"
    )
    digest_parser.add_argument(
        "--stats", action="store_true", help="only count the subscribers' preferences"
    )
    newsletter_parser = add_command(
        "newsletter", "fill the e-mail template", _newsletter
    )
    newsletter_parser.add_argument(
        "--template",
        type=Path,
        help="an HTML file with {{PLACEHOLDERS}} (default: a plain one)",
    )
    shortlist_parser = add_command(
        "shortlist", "show the best postings for one preference", _shortlist
    )
    for option in ("--gov-level", "--func-area", "--state"):
        shortlist_parser.add_argument(option)
    mark_sent_parser = add_command(
        "mark-sent", "mark the network picks of today's digest as sent", _mark_sent
    )
    mark_sent_parser.add_argument(
        "--id",
        dest="ids",
        action="append",
        default=[],
        help="may be repeated (default: the latest)",
    )
    for name, summary, job in [
        (
            "lists",
            "write each subscriber's postings for the mail tool",
            mailing.write_subscriber_lists,
        ),
        (
            "fits",
            "write each subscriber's best-fitting postings",
            mailing.write_best_fits,
        ),
        (
            "suggest",
            "write postings like those that each subscriber saved or applied to",
            mailing.write_suggestions,
        ),
        (
            "match",
            "write the postings that subscribers like each one chose",
            mailing.write_matches,
        ),
        (
            "match-recall",
            "compare the ways of choosing postings on hidden choices",
            mailing.compare_matching,
        ),
        (
            "tracker",
            "write each subscriber's saved and applied postings for the dashboard",
            publishing.write_tracker,
        ),
        ("picks", "show this week's network picks", _picks_of_week),
    ]:
        add_command(name, summary, lambda store, args, job=job: job(store, args.now))


def _harvest(store: Warehouse, args: Arguments) -> Result:
    return landing.harvest(
        store,
        providers.read_endpoints(args.endpoints.read_text("utf-8")),
        to_utc_date(args.now),
    )


def _land(store: Warehouse, args: Arguments) -> Result:
    return (
        landing.land_files(store, args.files)
        if args.files
        else landing.land_pages(store)
    )


def _ingest(store: Warehouse, args: Arguments) -> Result:
    if args.source:
        return landing.ingest_feed(store, args.source, args.errors)
    return landing.ingest_all_feeds(store, args.errors)


def _sync(store: Warehouse, args: Arguments) -> Result:
    if args.stats:
        return _sort_report(sync.write_stats_report(store, args.now))
    if args.expire:
        return maintenance.expire(store, args.now)
    if args.day_by_day:
        return _sort_report(
            sync.backfill_daily_syncs(store).groupBy("run_date", "change_type").count()
        )
    if args.legacy:
        return sync.legacy_sync(store, args.now, args.source, args.since)
    return sync.sync(store, args.now, args.source, args.since, track_changes=True)


def _outages(store: Warehouse, args: Arguments) -> Result:
    return _sort_report(logbook.log_outages(store, args.now))


def _stream(store: Warehouse, args: Arguments) -> Result:
    source_config = Intake(
        args.folder, args.files_per_batch, args.interval, args.pause, args.raw
    )
    if args.clean_every and args.name != "sync":
        raise ValueError("only the sync stream takes --clean-every")
    options = {"clean_every": args.clean_every} if args.clean_every else {}
    return _run_job(
        partial(STREAMS[args.name], intake=source_config, **options),
        store,
        args.fixed_now,
    )


def _report(store: Warehouse, args: Arguments) -> Result:
    return _sort_report(store.report(args.name, REPORTS[args.name](store.spark, store)))


def _search(store: Warehouse, args: Arguments) -> Result:
    if args.pattern:
        # Validate the regex up front so an invalid one fails with a clear error instead of in every task.
        store.spark.range(1).select(lit("").rlike(args.pattern)).first()
    args.closing_soon_from = args.now if args.closing_soon else None
    filters = search.Filters(
        **{field.name: getattr(args, field.name) for field in fields(search.Filters)}
    )
    if args.facets:
        return search.count_facets(store.read("jobs"), filters, store.states).orderBy(
            "facet", "facet_value"
        )
    page_df = search.page(
        search.filter_postings(store.read("jobs"), filters, store.states),
        args.sort,
        args.page,
    )
    return page_df.orderBy("pos").select(
        "pos",
        "total_count",
        "id",
        "title",
        "organization",
        "location_state",
        "salary_max",
        "posted_date",
        "closing_date",
    )


def _digest(store: Warehouse, args: Arguments) -> Result:
    if args.stats:
        return stats.compute_subscriber_stats(store.read("subscribers")).orderBy(
            "dimension", "n", ascending=[True, False]
        )
    return mailing.write_digest(
        store, args.now, "html" if args.html else "text", args.segment
    )


def _newsletter(store: Warehouse, args: Arguments) -> Result:
    templates = [args.template.read_text("utf-8")] if args.template else []
    return mailing.write_newsletter(store, args.now, *templates)


def _shortlist(store: Warehouse, args: Arguments) -> Result:
    ranked_df = preferences.rank_for_preference(
        store.read("jobs"), args.now, args.gov_level, args.func_area, args.state
    )
    return ranked_df.select(
        "pos",
        "title",
        "organization",
        "location_state",
        "closing_date",
        "application_url",
    )


def _mark_sent(store: Warehouse, args: Arguments) -> Result:
    return mailing.mark_picks_sent(store, args.now, args.ids)


def _picks_of_week(store: Warehouse, now: datetime) -> Result:
    picks_df = picks.get_picks_for_week(store.read("network_picks"), now)
    return picks_df.orderBy("pos").select(
        "pos", "title", "agency_org", "location", "source_note", "url"
    )


def _run_job(
    job: Callable[..., Result], store: Warehouse, now: datetime | None
) -> Result:
    """Run a job, passing ``now`` if its signature has that parameter."""
    return (
        job(store, now=now)
        if "now" in inspect.signature(job).parameters
        else job(store)
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
