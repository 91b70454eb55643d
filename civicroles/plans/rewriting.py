"""Write a transform step's output to ``jobs`` incrementally, so cost scales with the change, not the table.

A first pass reads only the columns that the step uses and keeps the rows that it changes. Only their buckets
are then rewritten, joining the changes in instead of rerunning the step. A no-op step writes no rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, struct

from civicroles.operators import stats
from civicroles.operators.dedup import join_findings
from civicroles.operators.frames import replace_rows
from civicroles.sources.schemas import AUDIT_COLUMNS, POSTING_KEY
from civicroles.sources.scratch import staging
from civicroles.sources.tables import Table, Written

TransformStep = Callable[[DataFrame], DataFrame]
"""A transform that updates or adds columns but preserves every row, with its id and key."""

# If merged rows affect more than this fraction of the buckets, skipping the unchanged ones is not worth the cost.
MAX_CHANGED_FRACTION = 0.5


def write_changes(
    table: Table,
    step: TransformStep,
    tag: str,
    metrics: Mapping[str, Column],
    merged: DataFrame | None = None,
) -> Written:
    """Upsert any ``merged`` rows, apply ``step`` to all rows, and collect status counts and ``metrics``.

    The step can identify merged rows by the ``_merged`` flag, and the metrics may use the columns that it assigns.
    A table's first write buckets all of its seed data. The result contains all rows, even after a partial write.
    """
    metrics = {**metrics, **stats.status_metrics()}
    flagged = (
        None
        if merged is None
        else table.buckets.lookup(merged.withColumn("_merged", lit(True)))
    )

    def with_merged(stored: DataFrame) -> DataFrame:
        if merged is None:
            return stored.withColumn("_merged", lit(False))
        return replace_rows(stored, flagged, POSTING_KEY)

    stored = table.read_spread()
    if (
        not table.latest()
        or merged is not None
        and table.share_touched_by(merged) > MAX_CHANGED_FRACTION
    ):
        return table.replace(step(with_merged(stored)).drop("_merged"), tag, metrics)

    transformed, assigned_columns = _apply_with_change_flag(with_merged(stored), step)
    observation = Observation()
    # Project first, because Spark does not push column pruning below an observation.
    projected = transformed.select(
        *dict.fromkeys(
            ["id", *POSTING_KEY, *stats.STATUS_COLUMNS, *assigned_columns, "_changed"]
        )
    )
    observed = projected.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    result = transformed.drop("_merged", "_changed")

    def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        joined = join_findings(with_merged(existing), changes)
        updates = {
            name: expr(
                f"if(_new is null, `{name}`, _new.`{name}`)"
                if name in existing.columns
                else f"_new.`{name}`"
            )
            for name in assigned_columns
        }
        return joined.withColumns(updates).select(result.columns)

    with staging(table.spark) as stage:
        changes = stage(
            observed.filter("_changed").select(
                "id", *POSTING_KEY, struct("id", *assigned_columns).alias("_new")
            )
        )
        write_result = table.merge(changes, apply_changes, tag)
    # Merged rows may be backed by staging files, which cannot be read again later.
    all_rows = (
        result
        if merged is None
        else replace_rows(table.read(), write_result.rows, POSTING_KEY)
    )
    return Written(all_rows, write_result.path, observation.get)


def _apply_with_change_flag(
    jobs: DataFrame, step: TransformStep
) -> tuple[DataFrame, list[str]]:
    """Return the step's output with a ``_changed`` flag, and the names of the columns that it assigns.

    Assignments are detected with a metadata marker, which survives only on columns passed through unchanged.
    """
    marked_columns = (
        jobs[f"`{name}`"].alias(name, metadata={"stored": name})
        for name in jobs.columns
    )
    before_columns = {f"_before_{name}": col(f"`{name}`") for name in jobs.columns}
    transformed = step(jobs.select(*marked_columns).withColumns(before_columns))
    assigned_columns = [
        field.name
        for field in transformed.drop(*before_columns).schema
        if field.metadata.get("stored") != field.name
    ]
    change_conditions = (
        f"not `{name}` <=> `_before_{name}`" if name in jobs.columns else "true"
        for name in assigned_columns
        if name not in AUDIT_COLUMNS
    )
    return (
        transformed.withColumn(
            "_changed", expr(" or ".join(["_merged", *change_conditions]))
        ).drop(*before_columns),
        assigned_columns,
    )
