"""Upsert runs of incoming postings into the stored table.

Any number of runs is merged with a single join on the posting key, so a table bucketed by that key
is not shuffled. By then, postings are deduplicated to at most one row per run. Those rows are applied
to the stored row in run order, except that a run older than its ``last_run`` only fills nulls.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from civicroles.functions.expressions import first_match, holds
from civicroles.functions.keys import posting_id
from civicroles.functions.levels import inferred_entry_level
from civicroles.functions.matching import first_matching_label
from civicroles.functions.status import has_source_id
from civicroles.functions.text import fold, build_search_text
from civicroles.operators.frames import union_all
from civicroles.operators.ranking import first_per_group
from civicroles.sources.schemas import (
    JOB_COLUMN_TYPES,
    POSTING_COLUMN_TYPES,
    POSTING_KEY,
    TRACKED_COLUMNS,
)

MERGED_COLUMNS = (
    *POSTING_COLUMN_TYPES,
    "is_active",
    "sector",
    "is_entry_level",
    "fingerprint",
)
VERSIONED_COLUMNS = ("title", "salary_max", "closing_date")

_TRACKED_STRUCT_SQL = f"struct({', '.join(TRACKED_COLUMNS)})"

# A stored row has a null fetched_at, so it sorts before incoming rows from its own last run.
_RUN_WINDOW_SPEC = "partition by source, source_id order by run_date nulls first, fetched_at nulls first"
_PREVIOUS_RUNS_WINDOW = (
    f"({_RUN_WINDOW_SPEC} rows between unbounded preceding and 1 preceding)"
)
_CUMULATIVE_RUNS_WINDOW = (
    f"({_RUN_WINDOW_SPEC} rows between unbounded preceding and current row)"
)
_ALL_RUNS_WINDOW = (
    f"({_RUN_WINDOW_SPEC} rows between unbounded preceding and unbounded following)"
)


def with_blocked_flag(rows: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Add ``blocked``: whether the full employer name matches a blocklist term. Terms must be distinct."""
    if blocklist is None:
        return rows.withColumn("blocked", lit(False))
    matched = rows.join(blocklist, fold("organization") == col("term"), "left")
    return matched.withColumn("blocked", col("term").isNotNull()).drop("term")


def deduplicate_incoming(
    incoming: DataFrame, blocklist: DataFrame | None = None, order: str = "row_no"
) -> DataFrame:
    """Drop rows with a missing id or a blocked employer, then keep the first row per run and posting."""
    valid = (
        with_blocked_flag(incoming.filter(has_source_id()), blocklist)
        .filter("not blocked")
        .drop("blocked")
    )
    return first_per_group(valid, ["run_date", *POSTING_KEY], [order])


def enrich(incoming: DataFrame, sector_terms: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ``sector`` and ``is_entry_level``, inferred from each row's own values."""
    return (
        incoming.withColumn("_title", build_search_text("title"))
        .withColumns(
            {
                "sector": first_matching_label(
                    col("_title"), sector_terms, "government"
                ),
                "is_entry_level": inferred_entry_level(),
            }
        )
        .drop("_title")
    )


def merge_runs(jobs: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert all runs into the jobs table, recording each row's ``last_run`` and preserving extra columns.

    A posting that reappears is reactivated, and incoming nulls do not overwrite stored values.
    ``updated_at`` changes only if a value changed, and never goes back past that of an earlier merge.
    """
    return _merged(jobs, winners, "full")


def merge_touched(jobs: DataFrame, winners: DataFrame) -> DataFrame:
    """Like ``merge_runs``, but return only the rows whose key is in ``winners``."""
    return _merged(jobs, winners, "right")


def with_last_run(jobs: DataFrame) -> DataFrame:
    """Add a null ``last_run`` column if it is missing, as it is before the first merge."""
    return (
        jobs
        if "last_run" in jobs.columns
        else jobs.withColumn("last_run", lit(None).cast("date"))
    )


def apply_merge_diff(
    current: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Apply the diff between two ``merge_touched`` results to the ``current`` rows.

    Values written by other jobs are preserved unless the merge changed them or the posting arrived in
    a newer run. If the current row is from a newer run than both results, only its nulls are filled.
    A posting that is no longer in ``after`` keeps its values and is flagged as ``withdrawn``.
    """
    columns = after.drop(*POSTING_KEY).columns
    joined = after.select(*POSTING_KEY, struct("*").alias("new"))
    for name, snapshot in (
        ("old", before),
        ("now", union_all([after.limit(0), current])),
    ):
        joined = joined.join(
            snapshot.select(*POSTING_KEY, struct("*").alias(name)),
            list(POSTING_KEY),
            "full",
        )
    is_superseded = holds(expr("now.last_run > greatest(old.last_run, new.last_run)"))
    is_refetched = expr(
        "new.last_run > old.last_run or old.last_run is null and new.last_run is not null"
    )

    def resolve_column(name: str) -> Column:
        current_value, old_value, new_value = (
            col(version)[name] for version in ("now", "old", "new")
        )
        if name not in columns:
            return current_value
        cases = [
            (is_superseded | col("new").isNull(), coalesce(current_value, new_value)),
            (col("now").isNull() | ~new_value.eqNullSafe(old_value), new_value),
            (
                is_refetched & lit(name in MERGED_COLUMNS),
                coalesce(new_value, current_value),
            ),
        ]
        return first_match(cases, current_value)

    all_columns = dict.fromkeys([*columns, *current.drop(*POSTING_KEY).columns])
    withdrawn = (col("new").isNull() & ~is_superseded).alias("withdrawn")
    return joined.select(
        *POSTING_KEY,
        *(resolve_column(name).alias(name) for name in all_columns),
        withdrawn,
    )


def count_merge_outcomes(
    jobs: DataFrame,
    incoming: DataFrame,
    blocklist: DataFrame,
    sector_terms: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count incoming rows by merge outcome per run and source. Rows older than the stored row count as unchanged."""
    run_key = ["run_date", "source"]
    reject_reason = when(~holds(has_source_id()), "no_id").when(
        col("blocked"), "blocked"
    )
    input_counts = (
        with_blocked_flag(incoming, blocklist)
        .select(*run_key, "row_no", reject_reason.alias("fate"))
        .distinct()
        .groupBy(run_key)
        .agg(
            count("*").alias("received"),
            count_if(col("fate") == "no_id").alias("no_id"),
            count_if(col("fate") == "blocked").alias("blocked"),
        )
    )
    known = col("known")
    changed = col("changed")
    outdated = col("outdated")
    outcomes = {
        "inserted": ~outdated & ~known,
        "updated": ~outdated & known & changed,
        "unchanged": outdated | known & ~changed,
        "reactivated": ~outdated & known & ~holds("earlier_is_active"),
    }
    matched_jobs = jobs.join(
        incoming.select(*POSTING_KEY).distinct(), list(POSTING_KEY), "semi"
    )
    outcome_counts = (
        _replay_runs(
            matched_jobs,
            enrich(deduplicate_incoming(incoming, blocklist), sector_terms),
        )
        .withColumn(
            "outdated", holds(expr(f"run_date < max(last_run) over {_ALL_RUNS_WINDOW}"))
        )
        .filter("fetched_at is not null")
        .groupBy(run_key)
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
    )
    return (
        input_counts.join(outcome_counts, run_key, "left")
        .fillna(0)
        .selectExpr(
            *run_key,
            "received",
            "no_id",
            "blocked",
            "received - no_id - blocked - inserted - updated - unchanged as duplicate",
            *outcomes,
        )
    )


def snapshot_tracked_values(jobs: DataFrame) -> DataFrame:
    """Copy the tracked values to ``earlier``, and ``updated_at`` to ``earlier_stamp`` for previously merged rows."""
    return with_last_run(jobs).withColumns(
        {
            "earlier": expr(_TRACKED_STRUCT_SQL),
            "earlier_stamp": expr("if(last_run is null, null, updated_at)"),
        }
    )


def with_change_type(rows: DataFrame) -> DataFrame:
    """Classify each row's change against its ``earlier`` snapshot, and null the snapshot for unchanged rows.

    ``change_type`` is 'inserted', 'reactivated', 'deactivated' or 'updated', and null for no change.
    """
    was_active = holds("earlier.is_active")
    is_active = holds("is_active")
    is_unchanged = expr(f"earlier <=> {_TRACKED_STRUCT_SQL}")
    cases = [
        (col("earlier").isNull(), "inserted"),
        (is_active & ~was_active, "reactivated"),
        (was_active & ~is_active, "deactivated"),
        (~is_unchanged, "updated"),
    ]
    return rows.withColumns(
        {
            "change_type": first_match(cases),
            "earlier": when(~is_unchanged, col("earlier")),
        }
    )


def net_changes(recorded: DataFrame, later: DataFrame) -> DataFrame:
    """Collapse two same-day syncs into net changes, comparing the values before the first with the final values."""
    combined = union_all(
        [recorded.withColumn("_turn", lit(0)), later.withColumn("_turn", lit(1))]
    )
    collapsed = combined.groupBy("run_date", *POSTING_KEY).agg(
        min_by("earlier", "_turn").alias("earlier"),
        max_by(expr(_TRACKED_STRUCT_SQL), "_turn").alias("last"),
    )
    changes = with_change_type(collapsed.select("*", "last.*"))
    return changes.filter("change_type is not null").select(recorded.columns)


def build_version_history(incoming: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each posting's title, maximum salary and closing date by run date."""
    runs = deduplicate_incoming(incoming).select(
        "run_date", "fetched_at", *POSTING_KEY, *VERSIONED_COLUMNS
    )
    return (
        _forward_fill(runs, VERSIONED_COLUMNS)
        .filter("changed or not known")
        .selectExpr(
            *POSTING_KEY,
            f"row_number() over ({_RUN_WINDOW_SPEC}) as version_no",
            *VERSIONED_COLUMNS,
            "run_date as valid_from",
            f"lead(run_date) over ({_RUN_WINDOW_SPEC}) as valid_to",
        )
    )


def _merged(jobs: DataFrame, winners: DataFrame, how: str) -> DataFrame:
    source_exprs = {
        name: (
            name
            if name in winners.columns
            else f"cast(null as {JOB_COLUMN_TYPES[name]})"
        )
        for name in MERGED_COLUMNS
    }
    run_sql = _version_sql(
        "run_date", "fetched_at", {**source_exprs, "is_active": "true"}.get
    )
    runs = winners.groupBy(*POSTING_KEY).agg(
        expr(f"sort_array(collect_list({run_sql})) as _runs")
    )
    changed_sql = " or ".join(
        f"run.{name} is not null and not run.{name} <=> row.{name}"
        for name in MERGED_COLUMNS
    )
    fill_nulls_sql = _version_sql(
        "row.last_run", "row.updated_at", "coalesce(row.{0}, run.{0})".format
    )
    update_sql = _version_sql(
        "run.last_run",
        f"if({changed_sql}, run.updated_at, row.updated_at)",
        "coalesce(run.{0}, row.{0})".format,
    )
    # Late-arriving runs only fill nulls, so apply them newest first.
    merge_sql = f"""aggregate(
        reverse(filter(_runs, run -> run.last_run < last_run))
            || filter(_runs, run -> (run.last_run < last_run) is not true),
        {_version_sql("last_run", "updated_at", str)},
        (row, run) -> if(run.last_run < row.last_run, {fill_nulls_sql}, {update_sql}))"""
    stored = with_last_run(jobs)
    output_exprs = {
        **{
            name: expr(f"coalesce(_merged.{name}, {name})")
            for name in (*MERGED_COLUMNS, "last_run")
        },
        "id": coalesce("id", posting_id()),
        "created_at": expr("if(id is null, _runs[0].updated_at, created_at)"),
        "updated_at": expr(
            """if(
            last_run is null, coalesce(_merged.updated_at, updated_at), greatest(_merged.updated_at, updated_at))"""
        ),
    }
    joined = stored.join(runs, list(POSTING_KEY), how).withColumn(
        "_merged", expr(merge_sql)
    )
    return joined.select(
        *(
            output_exprs[name].alias(name) if name in output_exprs else f"`{name}`"
            for name in stored.columns
        )
    )


def _version_sql(
    last_run: str, updated_at: str, column_to_sql: Callable[[str], str]
) -> str:
    """Build the SQL struct for one incoming or merged version of a posting."""
    fields = ", ".join(f"{column_to_sql(name)} as {name}" for name in MERGED_COLUMNS)
    return f"struct({last_run} as last_run, {updated_at} as updated_at, {fields})"


def _replay_runs(jobs: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the stored rows and each posting's state after each run. Only stored rows have ``last_run`` set."""
    stored = with_last_run(jobs).selectExpr(
        *POSTING_KEY, *MERGED_COLUMNS, "last_run as run_date", "last_run"
    )
    runs = union_all([stored, winners.withColumn("is_active", lit(True))])
    return _forward_fill(runs.select(*stored.columns, "fetched_at"), MERGED_COLUMNS)


def _forward_fill(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns`` from a posting's earlier runs.

    Adds ``known`` (there was an earlier run), ``changed`` and ``earlier_<column>``.
    """
    with_previous = runs.withColumns(
        {
            "known": expr(f"count(*) over {_PREVIOUS_RUNS_WINDOW} > 0"),
            **{
                f"earlier_{name}": expr(
                    f"last({name}, true) over {_PREVIOUS_RUNS_WINDOW}"
                )
                for name in columns
            },
        }
    )
    change_conditions = (
        f"{name} is not null and {name} is distinct from earlier_{name}"
        for name in columns
    )
    return with_previous.withColumns(
        {
            "changed": expr(" or ".join(change_conditions)),
            **{name: expr(f"coalesce({name}, earlier_{name})") for name in columns},
        }
    )
