"""Declared schemas of the warehouse tables.

Tables are read with these schemas, so columns missing from older files are read as null. A job
that rewrites a table also preserves any undeclared columns, except the ``AUDIT_COLUMNS``.
"""

# Posting attributes supplied by a feed.
POSTING_COLUMN_TYPES = {
    "title": "string",
    "organization": "string",
    "organization_type": "string",
    "description": "string",
    "qualifications": "string",
    "location_city": "string",
    "location_state": "string",
    "location_country": "string",
    "is_remote": "boolean",
    "employment_type": "string",
    "salary_min": "double",
    "salary_max": "double",
    "salary_basis": "string",
    "pay_grade": "string",
    "schedule": "string",
    "job_category": "string",
    "hiring_path": "array<string>",
    "application_url": "string",
    "posted_date": "timestamp",
    "closing_date": "timestamp",
    "raw_data": "string",
}

JOB_COLUMN_TYPES = {
    "id": "string",
    "source": "string",
    "source_id": "string",
    **POSTING_COLUMN_TYPES,
    "is_active": "boolean",
    "sector": "string",
    "is_entry_level": "boolean",
    "experience_level": "string",
    "fingerprint": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}

POSTING_KEY = ("source", "source_id")

# Audit metadata that a job adds to the table version it writes. It is not passed on to the next job.
AUDIT_COLUMNS = (
    "assigned",
    "backfilled",
    "change_type",
    "changed",
    "deactivated_by",
    "earlier",
    "expired",
    "kept_id",
    "marked",
    "reason",
    "rule_no",
    "test_no",
    "typed_by",
)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_FETCH_DDL = "source string, run_date date, query_no bigint, page int"

# Input tables that a data directory can provide.
INPUT_SCHEMAS = {
    "jobs": _to_ddl(JOB_COLUMN_TYPES),
    "incoming_jobs": f"""
        row_no bigint, run_date date, fetched_at timestamp, source string, source_id string,
        {_to_ddl(POSTING_COLUMN_TYPES)}, fingerprint string""",
    "feed_items": f"item_id bigint, {_FETCH_DDL}, pos int, fetched_at timestamp, payload string, response_id bigint",
    "feed_pages": f"response_id bigint, {_FETCH_DDL}, fetched_at timestamp, http_status int, body string",
    "sync_log": """
        run_date date, source string, started_at timestamp, completed_at timestamp, jobs_fetched bigint,
        jobs_new bigint, jobs_updated bigint, unreadable bigint, errors array<string>""",
    "subscribers": """
        subscriber_id bigint, email string, is_active boolean, gov_levels array<string>,
        func_areas array<string>, school string, created_at timestamp""",
    "network_picks": """
        id string, title string, agency_org string, location string, url string, closing_date date,
        salary_range string, notes string, source_note string, digest_week date, included boolean,
        created_at timestamp, updated_at timestamp""",
    "job_actions": "action_id bigint, subscriber_id bigint, job_id string, action string, acted_at timestamp",
    "us_states": "code string, state_name string",
    "harvest_queries": "query_no bigint, source string, keyword string, location string",
    "keyword_terms": "term_no bigint, list_name string, label string, term string",
    "sector_rules": "rule_no bigint, sector string, field string, pattern string",
    "cleanup_rules": """
        rule_no bigint, pass_no int, outcome string, sources array<string>, org_names array<string>,
        any_of array<struct<field string, pattern string, unless array<string>>>,
        none_of array<struct<field string, pattern string>>, no_location boolean""",
}

# Tables maintained by streaming queries. They can be read before the first file arrives.
STREAM_SCHEMAS = {
    "first_fetches": """
        run_date date, source string, source_id string, row_no bigint, fetched_at timestamp,
        title string, organization string""",
    "kept_postings": """
        group_key string, source string, source_id string, row_no bigint, last_seen_at timestamp,
        fetched_at timestamp""",
    "feed_volume": """
        source string, hour_start timestamp, deliveries bigint, item_count bigint, unreadable bigint, day date""",
    "current_postings": """
        source string, source_id string, row struct<
            run_date date, earliness bigint, organization_type string, title string, closing_date timestamp,
            location_state string, is_remote boolean>""",
    "level_top_picks": """
        organization_type string, pos int, source string, source_id string, title string, closing_date timestamp""",
}

_LEDGER_ITEM_DDL = """
    item_id bigint, run_date date, source string, fetched_at timestamp, feed_key string, source_id string,
    status string, blocked boolean"""
_ORIGIN_DDL = f"source string, source_id string, days array<date>, origin struct<{_to_ddl(JOB_COLUMN_TYPES)}, last_run date>"

_LEDGER_TABLES = ("synced_items", "legacy_items", "streamed_items")
_ORIGIN_TABLES = ("synced_origins", "legacy_origins", "streamed_origins")

# State tables in which syncs and streams track the items they have seen.
LEDGER_SCHEMAS = {
    **dict.fromkeys((*_LEDGER_TABLES, "pending_items"), _LEDGER_ITEM_DDL),
    **dict.fromkeys(_ORIGIN_TABLES, _ORIGIN_DDL),
    "streamed_payloads": INPUT_SCHEMAS["feed_items"],
    "quarantined_items": """
        item_id bigint, run_date date, source string, fetched_at timestamp, payload string, reason string""",
    "quarantined_pages": f"{INPUT_SCHEMAS['feed_pages']}, reason string",
    "item_deliveries": """
        day date, source string, hour_start timestamp, item_id bigint, deliveries bigint, readable boolean""",
}

# Columns of the jobs table for which a sync records changes.
TRACKED_COLUMNS = (
    "title",
    "organization",
    "organization_type",
    "location_state",
    "employment_type",
    "salary_max",
    "closing_date",
    "sector",
    "is_entry_level",
    "experience_level",
    "is_active",
)

_TRACKED_DDL = _to_ddl({name: JOB_COLUMN_TYPES[name] for name in TRACKED_COLUMNS})

SCHEMAS = {
    **INPUT_SCHEMAS,
    **STREAM_SCHEMAS,
    **LEDGER_SCHEMAS,
    "published_jobs": INPUT_SCHEMAS["jobs"],
    "sync_changes": f"""
        run_date date, source string, source_id string, change_type string, {_TRACKED_DDL}, earlier struct<{_TRACKED_DDL}>""",
}

# Bucket key of each bucketed table.
BUCKET_KEYS = {
    **dict.fromkeys(("jobs", "current_postings", *_ORIGIN_TABLES), POSTING_KEY),
    "kept_postings": ("group_key",),
}

# Partition columns of each partitioned table. A merge rewrites entire partitions of the first column.
PARTITION_COLUMNS = {
    **dict.fromkeys(("feed_pages", "feed_items", "page_items"), ("source", "run_date")),
    **dict.fromkeys(
        (*_LEDGER_TABLES, "streamed_payloads", "sync_changes", "first_fetches"),
        ("run_date",),
    ),
    **dict.fromkeys(("quarantined_items", "quarantined_pages"), ("run_date",)),
    **dict.fromkeys(("item_deliveries", "feed_volume"), ("day",)),
}
