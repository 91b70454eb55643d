"""Exact and approximate statistics for the jobs and subscribers tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    struct,
    upper,
    when,
    xxhash64,
)

from civicroles.functions.expressions import holds
from civicroles.functions.keys import opening_key
from civicroles.functions.pay import yearly_pay
from civicroles.functions.status import (
    ORGANIZATION_TYPES,
    closes_soon,
    is_active,
    is_unknown,
)
from civicroles.functions.text import fold, null_if_empty, or_empty
from civicroles.operators.frames import create_literal_df, union_all

UNKNOWN_TARGET = 500
TOP_STATES_LIMIT = 15
TOP_COUNTRIES_LIMIT = 20

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
HLL_PRECISION_BITS = 14
ESTIMATE_DIMENSIONS = ("source", "organization_type", "location_state", "sector")
# Columns read by the status metrics.
STATUS_COLUMNS = (
    "is_active",
    "organization_type",
    "fingerprint",
    "sector",
    "is_entry_level",
)


def status_metrics() -> dict[str, Column]:
    """Return the aggregate expressions used to validate the jobs table after each change."""
    active = is_active()
    org_type = col("organization_type")
    return {
        "total_rows": count("*"),
        "total_active": count_if(active),
        "total_inactive": count_if(~col("is_active")),
        "remaining_unknown": count_if(is_unknown()),
        **{
            f"{name}_jobs": count_if(active & (org_type == name))
            for name in ORGANIZATION_TYPES
        },
        "with_fingerprint": count("fingerprint"),
        "without_fingerprint": count_if(col("fingerprint").isNull()),
        "with_sector": count_if(active & col("sector").isNotNull()),
        "entry_level": count_if(active & col("is_entry_level")),
        "target_met": count_if(is_unknown()) < UNKNOWN_TARGET,
    }


def compute_status_counts(jobs: DataFrame) -> DataFrame:
    """Compute the ``status_metrics`` as a single row."""
    return jobs.agg(*(agg.alias(name) for name, agg in status_metrics().items()))


def count_active_by_source(jobs: DataFrame) -> DataFrame:
    """Count active postings per source."""
    return (
        jobs.filter(is_active()).groupBy("source").agg(count("*").alias("active_jobs"))
    )


def get_top_countries(jobs: DataFrame) -> DataFrame:
    """Return the countries (uppercased) with the most active postings."""
    country = coalesce(upper("location_country"), lit("NULL/EMPTY"))
    counts = (
        jobs.filter(is_active())
        .groupBy(country.alias("country"))
        .agg(count("*").alias("job_count"))
    )
    return counts.orderBy(desc("job_count"), "country").limit(TOP_COUNTRIES_LIMIT)


def job_stats(jobs: DataFrame, sync_log: DataFrame, now: datetime) -> DataFrame:
    """Build the statistics report, with one row per ``metric`` and ``label``."""
    by_state = (
        jobs.filter(is_active() & (col("location_state") != ""))
        .groupBy(lit("by_state").alias("metric"), col("location_state").alias("label"))
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), "label")
        .limit(TOP_STATES_LIMIT)
    )
    last_sync = (
        sync_log.orderBy(desc("completed_at"), "source", desc("jobs_fetched"))
        .limit(1)
        .selectExpr(
            "'last_sync' as metric",
            "source as label",
            "jobs_fetched as n",
            "completed_at",
        )
    )
    return union_all([_compute_totals_and_breakdowns(jobs, now), by_state, last_sync])


def _compute_totals_and_breakdowns(jobs: DataFrame, now: datetime) -> DataFrame:
    """Count all, active and closing-soon postings (even if zero), plus active postings by source and organization type."""
    active, empty_label = col("active"), lit("")
    group_counts = jobs.groupBy(
        "source",
        "organization_type",
        is_active().alias("active"),
        holds(closes_soon(now)).alias("closing"),
    ).count()
    total_conditions = {
        "total_jobs": lit(True),
        "active_jobs": active,
        "closing_within_7_days": active & col("closing"),
    }
    metric_specs = [
        *(
            (metric, empty_label, condition)
            for metric, condition in total_conditions.items()
        ),
        ("by_source", col("source"), active),
        ("by_org_type", col("organization_type"), active),
    ]
    metric_structs = (
        when(
            condition,
            struct(
                lit(metric).alias("metric"),
                label.alias("label"),
                col("count").alias("n"),
            ),
        )
        for metric, label, condition in metric_specs
    )
    default_rows = (
        {"metric": metric, "label": "", "n": 0} for metric in total_conditions
    )
    return (
        group_counts.select(inline(array_compact(array(*metric_structs))))
        .unionByName(
            create_literal_df(
                jobs.sparkSession, default_rows, "metric string, label string, n bigint"
            )
        )
        .groupBy("metric", "label")
        .agg(F.sum("n").alias("n"))
    )


def estimate_distinct_counts(jobs: DataFrame) -> DataFrame:
    """Count active postings and estimate their distinct employers and openings per dimension and label.

    The table is scanned once, and only HyperLogLog sketches are shuffled.
    """
    employer = null_if_empty(fold("organization"))
    unpivoted = (
        jobs.filter(is_active())
        .select(
            when(employer.isNotNull(), xxhash64(employer)).alias("employer"),
            xxhash64(opening_key()).alias("opening"),
            *(
                or_empty(dimension).alias(dimension)
                for dimension in ESTIMATE_DIMENSIONS
            ),
            lit("").alias("all"),
        )
        .unpivot(["employer", "opening"], None, "dimension", "label")
    )
    default_rows = create_literal_df(
        jobs.sparkSession,
        [{"dimension": "all", "label": ""}],
        "dimension string, label string",
    )
    return (
        unpivoted.unionByName(default_rows, allowMissingColumns=True)
        .groupBy("dimension", "label")
        .agg(
            count("opening").alias("postings"),
            _hll_estimate("employer").alias("employers"),
            _hll_estimate("opening").alias("openings"),
        )
    )


def _hll_estimate(column: str) -> Column:
    # Union the sketch with itself for a deterministic result: its running estimate depends on row order.
    sketch = hll_sketch_agg(column, HLL_PRECISION_BITS)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def compute_pay_quantiles(jobs: DataFrame) -> DataFrame:
    """Estimate quantiles of annualized maximum pay per sector and organization type, within 0.01% rank error."""
    annual_pay = jobs.filter(is_active() & (col("salary_max") > 0)).select(
        or_empty("sector").alias("sector"),
        or_empty("organization_type").alias("organization_type"),
        yearly_pay(col("salary_max"), col("salary_basis")).alias("pay"),
    )
    return (
        annual_pay.filter(col("pay").isNotNull())
        .groupBy("sector", "organization_type")
        .agg(
            count("*").alias("postings"),
            percentile_approx("pay", [0.25, 0.5, 0.9], 10_000).alias("q"),
        )
        .selectExpr(
            "sector",
            "organization_type",
            "postings",
            "q[0] as p25",
            "q[1] as p50",
            "q[2] as p90",
        )
    )


def compute_subscriber_stats(subscribers: DataFrame) -> DataFrame:
    """Count active subscribers overall and by government level, function area and school."""
    dimension_labels = {
        "total": lit([""]),
        "gov_level": col("gov_levels"),
        "func_area": col("func_areas"),
        "school": when(col("school") != "", array("school")),
    }
    dimension_structs = (
        struct(lit(name).alias("dimension"), labels.alias("labels"))
        for name, labels in dimension_labels.items()
    )
    exploded = (
        subscribers.filter(is_active())
        .select(inline(array(*dimension_structs)))
        .select("dimension", explode("labels").alias("label"), lit(1).alias("n"))
    )
    default_rows = [{"dimension": "total", "label": "", "n": 0}]
    return (
        exploded.unionByName(
            create_literal_df(
                subscribers.sparkSession,
                default_rows,
                "dimension string, label string, n int",
            )
        )
        .groupBy("dimension", "label")
        .agg(F.sum("n").alias("n"))
    )
