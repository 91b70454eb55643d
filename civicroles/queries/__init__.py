"""Predefined queries that run every job and report, each a function of ``(spark, data)``.

``data`` is a directory containing the input tables as ``<name>.parquet``. It is never modified: jobs
write their output to a new directory under ``spark.checkpoint.dir``. Pass an open ``Warehouse``
instead to use its current tables. Each module has a companion ``_sql`` module that computes the same
results in DuckDB SQL as an independent reference.
"""

from datetime import datetime, timezone

AS_OF = datetime(2026, 3, 18, 12, tzinfo=timezone.utc)
"""Fixed as-of timestamp that keeps query results reproducible regardless of when they run."""
