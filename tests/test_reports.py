"""Approximate aggregates, sampling and privacy checks."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, struct

from civicroles.operators import diagnostics, privacy, stats
from civicroles.plans import publishing
from civicroles.queries import reports, reports_sql
from civicroles.queries.common_sql import OPENING_KEY, trim_whitespace
from civicroles.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    job,
    index_by_key,
    make_warehouse,
    records,
    run_sql,
    read_parquet_rows,
)


def test_distinct_estimates_are_within_tolerance(spark, data_dir):
    label_exprs = {
        "all": "''",
        **{name: f"coalesce({name}, '')" for name in stats.ESTIMATE_DIMENSIONS},
    }
    exact_rows = run_sql(
        data_dir,
        " UNION ALL ".join(
            f"""SELECT '{dimension}' AS dimension, {label_expr} AS label, count(*) AS postings,
                count(DISTINCT nullif(lower({trim_whitespace("organization")}), '')) AS employers,
                count(DISTINCT {OPENING_KEY}) AS openings
            FROM jobs WHERE is_active GROUP BY 2"""
            for dimension, label_expr in label_exprs.items()
        ),
    ).to_pylist()
    estimated_rows = records(reports.approx_distinct_counts(spark, data_dir))
    estimates = {(row["dimension"], row["label"]): row for row in estimated_rows}
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["dimension"], expected["label"]]
        assert estimate["postings"] == expected["postings"]
        assert estimate["employers"] == pytest.approx(
            expected["employers"], rel=0.05, abs=2
        )
        assert estimate["openings"] == pytest.approx(
            expected["openings"], rel=0.05, abs=2
        )


def test_estimates_do_not_depend_on_row_order(spark, small_dir):
    jobs_df = Warehouse(spark, small_dir).read("jobs")
    assert_same_rows(
        *(
            records(stats.estimate_distinct_counts(df))
            for df in (jobs_df, jobs_df.repartition(5, "title"))
        )
    )


def test_estimates_are_zero_for_inactive_jobs_and_blank_employers(spark):
    [overall] = records(
        stats.estimate_distinct_counts(
            create_df(spark, "jobs", [job("a", is_active=None)])
        )
    )
    assert tuple(overall.values()) == ("all", "", 0, 0, 0)
    blank_employer_counts = records(
        stats.estimate_distinct_counts(
            create_df(spark, "jobs", [job("a", organization="\xa0")])
        )
    )
    assert [
        (row["postings"], row["employers"], row["openings"])
        for row in blank_employer_counts
    ] == [(1, 0, 1)] * 5


def test_salary_quantiles_are_within_rank_tolerance(spark, data_dir):
    periods_per_year = {
        "annual": 1,
        "Per Year": 1,
        "monthly": 12,
        "weekly": 52,
        "hourly": 2080,
        "Per Hour": 2080,
    }
    salaries_by_group = {}
    for row in read_parquet_rows(data_dir, "jobs"):
        if (
            row["is_active"]
            and (row["salary_max"] or 0) > 0
            and row["salary_basis"] in periods_per_year
        ):
            group = row["sector"] or "", row["organization_type"] or ""
            salaries_by_group.setdefault(group, []).append(
                row["salary_max"] * periods_per_year[row["salary_basis"]]
            )
    for row in records(reports.salary_quantiles(spark, data_dir)):
        salaries = salaries_by_group.pop((row["sector"], row["organization_type"]))
        assert row["postings"] == len(salaries)
        for quantile, value in [
            (0.25, row["p25"]),
            (0.5, row["p50"]),
            (0.9, row["p90"]),
        ]:
            assert value in salaries
            assert (
                sum(salary < value for salary in salaries) / len(salaries)
                <= quantile + 0.01
            )
            assert (
                sum(salary <= value for salary in salaries) / len(salaries)
                >= quantile - 0.01
            )
    assert not salaries_by_group


def test_samples_are_active_unknowns_and_do_not_depend_on_row_order(spark, data_dir):
    samples = index_by_key(reports.unknown_samples(spark, data_dir))
    assert Counter(
        (row["source"], row["sample_no"]) for row in samples.values()
    ) == Counter(
        (source, sample_no)
        for source in ("jooble", "adzuna")
        for sample_no in range(1, 21)
    )
    for row in read_parquet_rows(data_dir, "jobs"):
        if row["id"] in samples:
            assert (row["is_active"], row["organization_type"]) == (True, "unknown")
            assert samples[row["id"]]["snippet"] == (
                row["description"] and row["description"][:120]
            )
    repartitioned_df = Warehouse(spark, data_dir).read("jobs").repartition(5, "title")
    assert index_by_key(diagnostics.sample_unknowns(repartitioned_df)) == samples


def test_percentages_round_half_up(spark):
    jobs = [
        job(str(i), source="a" if i else "b", organization_type="unknown")
        for i in range(16)
    ]
    assert index_by_key(
        diagnostics.unknown_by_source(create_df(spark, "jobs", jobs)), "source", "pct"
    ) == {"a": 93.8, "b": 6.3}


def test_audit_counts_email_addresses_without_exposing_them(spark, tmp_path):
    # These email addresses are synthetic.
    descriptions = [
        "Ann@Mail.example, ann@mail.example.",
        "a@b.example+c@d.example",
        "a" * 60_000 + "@",
        "x@y",
        None,
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        jobs=[job(str(i), description=text) for i, text in enumerate(descriptions)],
        subscribers=[
            {"subscriber_id": i, "email": " ANN@mail.example\t"} for i in range(2)
        ],
    )
    audit = index_by_key(publishing.audit_privacy(warehouse), "column_name")
    assert tuple(audit["description"].values()) == ("description", 2, 3, 1)
    assert_same_rows(
        list(audit.values()),
        run_sql(warehouse.data_dir, reports_sql.EXPOSED_ADDRESSES).to_pylist(),
    )


def test_undeclared_email_column_fails_audit(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, jobs=None)
    contact = struct(lit("").alias("Contact_Email"))
    create_df(spark, "jobs", [job("a")]).withColumn("contact", contact).write.parquet(
        f"{warehouse.data_dir}/jobs.parquet"
    )
    with pytest.raises(privacy.PrivateDataError, match="Contact_Email"):
        publishing.audit_privacy(warehouse)


def test_internal_exports_drop_only_private_columns(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, small_dir, tmp_path)
    publishing.export(warehouse)
    for table, private_col in [
        ("subscribers", "email"),
        ("network_picks", "source_note"),
    ]:
        assert_same_rows(
            records(warehouse.read(f"internal/{table}")),
            records(warehouse.read(table).drop(private_col)),
        )
        with pytest.raises(privacy.PrivateDataError, match=private_col):
            privacy.check_no_private_columns(warehouse.read(table))
