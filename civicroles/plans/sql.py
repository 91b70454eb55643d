"""SQL interface to the warehouse: exposes its tables as views and the library's rules as SQL functions.

    SELECT infer_sector(title) AS sector, count(*) FROM incoming_jobs GROUP BY ALL
    SELECT source, count_if(deactivated_by = 'duplicate') FROM dedup_by_opening() GROUP BY ALL
    SELECT title FROM search_jobs(phrase => 'analyst', state_name => 'Illinois')

Spark inlines SQL functions, so predicate pushdown still applies and no Python runs on executors. Each is
generated from the expression or transform that the jobs use, so a rule is defined only once. Table functions
preview the result of applying a step to ``jobs`` and write nothing.
"""

import re
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from civicroles.functions import dates, keys, levels, pay, places, text
from civicroles.functions.matching import contains_any, first_matching_label
from civicroles.operators import deactivation, dedup, labels, rules, stats
from civicroles.plans.maintenance import apply_post_sync_cleanup
from civicroles.sources.schemas import SCHEMAS
from civicroles.sources.warehouse import Warehouse

_SEARCH_JOBS_DEFINITION = """search_jobs(
        phrase string DEFAULT NULL, sector_name string DEFAULT NULL, state_name string DEFAULT NULL,
        org_type string DEFAULT NULL, remote_only boolean DEFAULT false)
    RETURNS TABLE RETURN
    SELECT * FROM jobs
    WHERE is_active
        AND (phrase IS NULL OR contains(lower(title), lower(phrase)) OR contains(lower(organization), lower(phrase)))
        AND (sector_name IS NULL OR sector = sector_name)
        AND (state_name IS NULL OR location_state = state_name
            OR array_contains(state_spellings(state_name), location_state))
        AND (org_type IS NULL OR organization_type = org_type)
        AND (NOT remote_only OR is_remote)"""


def run(warehouse: Warehouse, statement: str, now: datetime) -> DataFrame:
    """Run a SQL statement after registering only the tables and functions that it references."""
    register(warehouse, now, set(re.findall(r"\w+", statement.lower())))
    return warehouse.spark.sql(statement)


def register(
    warehouse: Warehouse, now: datetime, names: Collection[str] | None = None
) -> None:
    """Register the named tables and functions (default: all) as of ``now``, using the current table versions.

    Registering a deduplication function computes the duplicates eagerly.
    """
    spark = warehouse.spark

    def should_register(name: str) -> bool:
        return (
            names is None
            or name in names
            or "search_jobs" in names
            and name in ("jobs", "state_spellings")
        )

    for name in filter(should_register, SCHEMAS):
        if warehouse.table(name).exists():
            warehouse.read(name).createOrReplaceTempView(name)
    for name, (parameters, build_expression) in build_scalar_functions(
        warehouse
    ).items():
        if should_register(name):
            body = _expression_to_sql(spark, parameters, build_expression())
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURN {body}"
            )
    for name, step in build_table_functions(warehouse, now).items():
        if should_register(name):
            step(warehouse.read("jobs")).createOrReplaceTempView(f"_{name}")
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE RETURN SELECT * FROM _{name}"
            )
    if should_register("search_jobs"):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {_SEARCH_JOBS_DEFINITION}")


def build_scalar_functions(
    warehouse: Warehouse,
) -> dict[str, tuple[str, Callable[[], Column]]]:
    """Map each scalar function's name to its parameter DDL and a builder for its expression over those parameters."""
    text_parameters = "title string, organization string, description string"
    value = col("value")
    return {
        "strip_markup": ("value string", lambda: text.strip_markup(value)),
        "feed_date": ("value string", lambda: dates.parse_feed_date(value)),
        "place_city": ("value string", lambda: places.place_city(value)),
        "state_code": (
            "value string",
            lambda: places.state_code(value, warehouse.states),
        ),
        "state_spellings": (
            "value string",
            lambda: places.state_spellings(value, warehouse.states),
        ),
        "employment_spelling": (
            "value string",
            lambda: levels.employment_spelling(value),
        ),
        "yearly_pay": (
            "value double, basis string",
            lambda: pay.yearly_pay(value, col("basis")),
        ),
        "source_rank": ("source string", keys.source_rank),
        "opening_key": ("title string, location_state string", keys.opening_key),
        "posting_fingerprint": (
            "title string, organization string, location_state string",
            lambda: keys.fingerprint("title", "organization", "location_state"),
        ),
        "foreign_reason": (
            "location_country string, location_state string, location_city string",
            lambda: places.foreign_reason(
                "location_country", "location_state", "location_city"
            ),
        ),
        "is_public_sector": (
            text_parameters,
            lambda: contains_any(
                text.build_search_text("title", "organization", "description"),
                warehouse.keywords.public,
            ),
        ),
        "infer_org_type": (
            text_parameters,
            lambda: first_matching_label(
                text.build_search_text("organization", "title", "description"),
                warehouse.keywords.org_types(),
                "unknown",
            ),
        ),
        "infer_sector": (
            "title string",
            lambda: first_matching_label(
                text.build_search_text("title"),
                warehouse.keywords.sectors,
                "government",
            ),
        ),
        "infer_entry_level": (
            "title string, employment_type string, pay_grade string, salary_max double",
            levels.inferred_entry_level,
        ),
        "infer_experience_level": (
            "title string, is_entry_level boolean",
            levels.experience_level,
        ),
    }


def build_table_functions(
    warehouse: Warehouse, now: datetime
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Map each parameterless table function's name to the transform that it applies to ``jobs``."""
    return {
        "expire_jobs": partial(deactivation.expire, now=now),
        "deactivate_foreign": deactivation.deactivate_foreign,
        "normalize_employment_types": labels.normalize_employment_types,
        "normalize_states": lambda jobs: labels.normalize_states(
            jobs, warehouse.states
        ),
        "reclassify_org_types": lambda jobs: rules.apply_rules(
            jobs, warehouse.cleanup_rules
        ),
        "classify_sectors": lambda jobs: labels.classify_sectors(
            jobs, warehouse.sector_rules
        ),
        "classify_entry_levels": labels.classify_entry_levels,
        "classify_experience_levels": labels.classify_experience_levels,
        "dedup_by_fingerprint": dedup.dedup_by_fingerprint,
        "dedup_by_opening": dedup.dedup_by_opening,
        "cleaned_jobs": lambda jobs: apply_post_sync_cleanup(warehouse, jobs, now),
        "job_stats": lambda jobs: stats.job_stats(
            jobs, warehouse.read_or_empty("sync_log"), now
        ),
    }


def _expression_to_sql(spark: SparkSession, parameters: str, expression: Column) -> str:
    """Render an expression as Spark SQL after constant folding. The expression must not contain lambdas."""
    projection = spark.createDataFrame([], parameters).select(
        expression.alias("result")
    )
    return (
        projection._jdf.queryExecution()
        .optimizedPlan()
        .expressions()
        .head()
        .child()
        .sql()
    )
