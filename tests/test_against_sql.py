"""Check that every query expressible in SQL returns the same schema and rows as its reference SQL."""

import pyarrow as pa
import pytest

from civicroles.queries import (
    board,
    board_sql,
    digest,
    digest_sql,
    engagement,
    engagement_sql,
    feeds,
    feeds_sql,
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    sync,
    sync_sql,
)
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, make_warehouse, run_sql

REFERENCE_SQL = {
    feeds.ingest_usajobs: feeds_sql.USAJOBS_POSTINGS,
    feeds.ingest_jooble: feeds_sql.JOOBLE_POSTINGS,
    feeds.ingest_adzuna: feeds_sql.ADZUNA_POSTINGS,
    feeds.ingest_google_jobs: feeds_sql.GOOGLE_JOBS_POSTINGS,
    feeds.ingest_findwork: feeds_sql.FINDWORK_POSTINGS,
    feeds.ingest_jobicy: feeds_sql.JOBICY_POSTINGS,
    feeds.ingest_idealist: feeds_sql.IDEALIST_POSTINGS,
    feeds.ingest_careerjet: feeds_sql.CAREERJET_POSTINGS,
    feeds.ingest_all_feeds: feeds_sql.ALL_POSTINGS,
    feeds.feed_item_outcomes: feeds_sql.ITEM_OUTCOMES,
    feeds.parse_locations: feeds_sql.PARSED_LOCATIONS,
    feeds.parse_salaries: feeds_sql.PARSED_SALARIES,
    feeds.parse_feed_dates: feeds_sql.PARSED_DATES,
    feeds.strip_markup: feeds_sql.PLAIN_DESCRIPTIONS,
    feeds.public_sector_screen: feeds_sql.PUBLIC_TERM_COUNTS,
    feeds.infer_org_type: feeds_sql.INFERRED_ORG_TYPES,
    feeds.infer_sector: feeds_sql.INFERRED_SECTORS,
    feeds.infer_entry_level: feeds_sql.INFERRED_ENTRY_LEVELS,
    feeds.harvest_coverage: feeds_sql.HARVEST_COVERAGE,
    sync.daily_sync: sync_sql.AFTER_DAILY_SYNC,
    sync.sync_one_source: sync_sql.CHANGED_BY_ON_DEMAND_SYNC,
    sync.legacy_sync: sync_sql.AFTER_LEGACY_SYNC,
    sync.upsert_jobs: sync_sql.UPSERTED_JOBS,
    sync.upsert_outcomes: sync_sql.UPSERT_OUTCOMES,
    sync.sync_run_log: sync_sql.NEW_LOG_RECORDS,
    sync.sync_health: sync_sql.FEED_HEALTH,
    sync.posting_history: sync_sql.POSTING_VERSIONS,
    maintenance.post_sync_cleanup: maintenance_sql.CLEANED_AFTER_SYNC,
    maintenance.cleanup_in_script_order: maintenance_sql.AFTER_FULL_CLEANUP,
    maintenance.expire_jobs: maintenance_sql.EXPIRED,
    maintenance.cleanup_by_employer_name: maintenance_sql.AFTER_EMPLOYER_NAME_PASS,
    maintenance.cleanup_by_description: maintenance_sql.AFTER_DESCRIPTION_PASS,
    maintenance.cleanup_without_signal: maintenance_sql.AFTER_SIGNAL_PASS,
    maintenance.cleanup_rescue_and_block: maintenance_sql.AFTER_RESCUE_PASS,
    maintenance.cleanup_final_pass: maintenance_sql.AFTER_FINAL_PASS,
    maintenance.reclassify_org_types: maintenance_sql.AFTER_ALL_RULES,
    maintenance.cleanup_non_us: maintenance_sql.AFTER_FOREIGN_DEACTIVATION,
    maintenance.cleanup_no_location: maintenance_sql.AFTER_MISSING_LOCATION_DEACTIVATION,
    maintenance.fingerprint_backfill: maintenance_sql.BACKFILLED_FINGERPRINTS,
    maintenance.dedup_fingerprint: maintenance_sql.DEDUPLICATED_BY_FINGERPRINT,
    maintenance.dedup_title_state: maintenance_sql.DEDUPLICATED_BY_OPENING,
    maintenance.classify_sectors: maintenance_sql.FILLED_SECTORS,
    maintenance.classify_entry_levels: maintenance_sql.FILLED_ENTRY_LEVELS,
    maintenance.classify_experience_levels: maintenance_sql.FILLED_EXPERIENCE_LEVELS,
    maintenance.normalize_employment_types: maintenance_sql.NORMALIZED_EMPLOYMENT_TYPES,
    maintenance.normalize_states: maintenance_sql.NORMALIZED_STATES,
    reports.job_stats: reports_sql.JOB_STATS,
    reports.status_counts: reports_sql.STATUS_COUNTS,
    reports.active_by_source: reports_sql.ACTIVE_BY_SOURCE,
    reports.top_countries: reports_sql.TOP_COUNTRIES,
    reports.unknown_share: reports_sql.UNKNOWN_SHARE,
    reports.top_unknown_employers: reports_sql.TOP_UNKNOWN_EMPLOYERS,
    reports.unknown_employers_by_source: reports_sql.UNKNOWN_EMPLOYERS_BY_SOURCE,
    reports.frequent_unknown_phrases: reports_sql.FREQUENT_PHRASES,
    reports.rule_hits: reports_sql.RULE_HITS,
    reports.keyword_audit: reports_sql.TERM_HITS,
    reports.label_drift: reports_sql.LABEL_DRIFT,
    reports.blocklist_report: reports_sql.BLOCKED_EMPLOYERS,
    reports.duplicate_groups: reports_sql.DUPLICATE_GROUPS,
    reports.source_overlap: reports_sql.SOURCE_OVERLAP,
    reports.duplicate_clusters: reports_sql.OPENING_CLUSTERS,
    reports.employer_aliases: reports_sql.EMPLOYER_GROUPS,
    reports.public_export: reports_sql.PUBLIC_POSTINGS,
    reports.pii_audit: reports_sql.EXPOSED_ADDRESSES,
    board.search_page: board_sql.THIRD_PAGE_BY_CLOSING,
    board.search_faceted: board_sql.FIRST_FILTERED_PAGE,
    board.search_text: board_sql.PHRASE_MATCHES,
    board.search_early_career: board_sql.EARLY_CAREER_POSTINGS,
    board.search_remote_by_type: board_sql.REMOTE_FULL_TIME_POSTINGS,
    board.search_closing_soon: board_sql.CLOSING_SOON,
    board.search_regex: board_sql.PATTERN_MATCHES,
    board.board_sort_pages: board_sql.POSITIONS_BY_SORT_ORDER,
    board.search_facet_counts: board_sql.FACET_COUNTS,
    digest.weekly_digest_text: digest_sql.DIGEST_ENTRIES,
    digest.digest_top_picks: digest_sql.TOP_PICKS,
    digest.fellowship_radar: digest_sql.RADAR,
    digest.format_digest_lines: digest_sql.FORMATTED_LINES,
    digest.email_slots: digest_sql.PLACEHOLDER_VALUES,
    digest.subscriber_stats: digest_sql.SUBSCRIBER_COUNTS,
    digest.network_picks_latest: digest_sql.LATEST_PICKS,
    digest.network_picks_week: digest_sql.PICKS_OF_THE_WEEK,
    digest.mark_picks_sent: digest_sql.PICKS_AFTER_SEND,
    digest.subscriber_digest: digest_sql.SUBSCRIBER_LISTS,
    digest.preference_top_picks: digest_sql.LISTS_PER_PREFERENCE,
    digest.preference_shortlist: digest_sql.FEDERAL_POLICY_SHORTLIST,
    engagement.application_tracker: engagement_sql.TRACKED_APPLICATIONS,
    engagement.school_engagement: engagement_sql.WEEKLY_ENGAGEMENT,
    streams.stream_sync: streams_sql.MERGED_JOBS,
    streams.continuous_sync: streams_sql.RUN_METRICS,
    streams.stream_dedup: streams_sql.FIRST_FETCHES,
    streams.stream_feed_volume: streams_sql.HOURLY_VOLUME,
    streams.stream_best_source: streams_sql.DEDUPLICATED_POSTINGS,
    streams.stream_level_top_picks: streams_sql.LEVEL_TOP_PICKS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


def columns(table):
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_matches_sql(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert columns(actual) == columns(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return make_warehouse(spark, tmp_path_factory.mktemp("empty")).data_dir


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return make_warehouse(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    ).data_dir


@parametrize_queries
def test_matches_sql_on_full_tables(spark, data_dir, query):
    assert_matches_sql(spark, data_dir, query)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(spark, empty_dir, query)


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    assert_matches_sql(spark, awkward_dir, query)
