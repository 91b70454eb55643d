"""Publishing jobs for downstream consumers: the public table, posting history, dashboard and privacy audit."""

from datetime import datetime

from pyspark.sql import DataFrame

from civicroles.operators import engagement, privacy, upsert
from civicroles.sources.tables import Written
from civicroles.sources.warehouse import Warehouse


def export(warehouse: Warehouse) -> Written:
    """Write ``public/postings``, and export the other tables to ``internal/`` without private columns."""
    for name in ("subscribers", "network_picks"):
        redacted = privacy.drop_private_columns(warehouse.read(name))
        warehouse.table(f"internal/{name}").replace(
            privacy.check_no_private_columns(redacted)
        )
    postings = privacy.select_public_postings(warehouse.read("jobs"))
    return warehouse.table("public/postings").replace(
        privacy.check_no_private_columns(postings)
    )


def audit_privacy(warehouse: Warehouse) -> DataFrame:
    """Count email addresses in the text fields of ``jobs``. Raise if its stored files contain a private column."""
    privacy.check_no_private_columns(warehouse.table("jobs").newest_files())
    return privacy.audit_email_exposure(
        warehouse.read("jobs"), warehouse.read("subscribers")
    )


def write_history(warehouse: Warehouse) -> Written:
    """Write ``posting_history``, the version history of the values that the upsert overwrites between runs."""
    return warehouse.table("posting_history").replace(
        upsert.build_version_history(warehouse.read("incoming_jobs"))
    )


def write_tracker(warehouse: Warehouse, now: datetime) -> Written:
    """Write ``application_tracker`` for the dashboard, identifying subscribers by id only."""
    tracker = engagement.track_applications(
        *map(warehouse.read, ("job_actions", "subscribers", "jobs")), now
    )
    return warehouse.table("application_tracker").replace(
        privacy.check_no_private_columns(tracker)
    )
