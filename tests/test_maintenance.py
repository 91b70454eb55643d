"""Edge cases and invariants of the maintenance steps."""

import pytest
from pyspark.sql.functions import count, lit

from civicroles.operators import cleanup, deactivation, dedup, labels
from civicroles.plans import maintenance
from civicroles.sources.schemas import JOB_COLUMN_TYPES
from civicroles.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    assert_same_rows,
    offset_from_now,
    create_df,
    job,
    index_by_key,
    make_warehouse,
    records,
    make_rule,
)

# Each maintenance step and the columns it is allowed to modify.
STEPS = {
    "expire": (lambda warehouse: maintenance.expire(warehouse, NOW), ["is_active"]),
    "sectors": (maintenance.classify_sectors, ["sector"]),
    "entry_levels": (maintenance.classify_entry_levels, ["is_entry_level"]),
    "experience_levels": (maintenance.classify_experience_levels, ["experience_level"]),
    "employment_types": (maintenance.normalize_employment_types, ["employment_type"]),
    "states": (maintenance.normalize_states, ["location_state"]),
    "fingerprints": (maintenance.backfill_fingerprints, ["fingerprint"]),
    "by_fingerprint": (maintenance.dedup_by_fingerprint, ["is_active"]),
    "by_opening": (maintenance.dedup_by_opening, ["is_active"]),
    "foreign": (maintenance.deactivate_foreign, ["is_active"]),
    "rules": (maintenance.reclassify, ["is_active", "organization_type"]),
    "overhaul": (
        maintenance.overhaul,
        ["is_active", "organization_type", "fingerprint", "sector", "is_entry_level"],
    ),
    "after_sync": (
        lambda warehouse: maintenance.after_sync(warehouse, NOW),
        [
            "is_active",
            "organization_type",
            "location_state",
            "employment_type",
            "experience_level",
            "sector",
            "is_entry_level",
        ],
    ),
}


@pytest.mark.parametrize("step", STEPS)
def test_step_modifies_only_its_columns_and_is_idempotent(
    spark, data_root, tmp_path, step
):
    run_step, columns = STEPS[step]
    warehouse = Warehouse(spark, data_root / "sf0.001", tmp_path)
    before_df = warehouse.read("jobs")
    assert set(JOB_COLUMN_TYPES) <= set(run_step(warehouse).rows.columns)
    after_df = warehouse.read("jobs")
    assert_same_rows(
        records(after_df.drop(*columns)), records(before_df.drop(*columns))
    )
    assert not after_df.exceptAll(before_df).isEmpty()
    run_step(warehouse)
    assert_same_rows(records(warehouse.read("jobs")), records(after_df))


def test_rules_apply_in_order_and_never_match_null_text(spark, tmp_path):
    security_condition = {
        "field": "organization",
        "pattern": "%Security%",
        "unless": ["%food security%"],
    }
    civic_conditions = [
        {"field": "title", "pattern": "%civic%"},
        {"field": "description", "pattern": "%civic%"},
    ]
    rules = [
        make_rule(40, "deactivate", sources=["adzuna"], none_of=civic_conditions),
        make_rule(10, "local", org_names=["Metro Security"]),
        make_rule(20, "deactivate", any_of=[security_condition]),
        make_rule(30, "deactivate", no_location=True),
    ]
    cases = {
        "rescued": (10, {"organization": "Metro Security"}),
        "other case": (20, {"organization": "METRO SECURITY"}),
        "excepted": (None, {"organization": "Food Security Trust"}),
        "nowhere": (30, {"location_city": "", "is_remote": False}),
        "perhaps remote": (None, {"location_city": ""}),
        "no signal": (40, {"source": "adzuna", "title": "Aide", "description": ""}),
        "no description": (None, {"source": "adzuna", "title": "Aide"}),
        "other source": (None, {"title": "Aide", "description": ""}),
        "not active": (None, {"organization": "Metro Security", "is_active": None}),
    }
    jobs = [
        job(name, organization_type="unknown", **columns)
        for name, (_, columns) in cases.items()
    ]
    result = maintenance.reclassify(
        make_warehouse(spark, tmp_path, jobs=jobs, cleanup_rules=rules)
    )
    assert index_by_key(result.rows, column="rule_no") == {
        name: rule_no for name, (rule_no, _) in cases.items()
    }
    assert [
        result.metrics[name]
        for name in ("local_jobs", "remaining_unknown", "target_met")
    ] == [1, 4, True]


def test_reclassify_handles_hundreds_of_rules_and_thousands_of_patterns(
    spark, tmp_path
):
    def make_title_conditions(*patterns):
        return [
            {"field": "title", "pattern": pattern, "unless": []} for pattern in patterns
        ]

    rules = [
        make_rule(i, "state", any_of=make_title_conditions(f"%<{i}>%", f"{i}%!"))
        for i in range(300)
    ]
    rules.append(
        make_rule(
            300,
            "local",
            any_of=make_title_conditions(*(f"unit {i} %" for i in range(1500))),
        )
    )
    rules.append(
        make_rule(
            301,
            "local",
            any_of=make_title_conditions(*(f"%ward {i}.%" for i in range(5000))),
        )
    )
    expected = {
        "a <299> b": 299,
        "17 open!": 1,
        "Unit 1499 aide": 300,
        "In ward 4999.": 301,
        "Ward 5000.": None,
    }
    jobs = [job(title, title=title, organization_type="unknown") for title in expected]
    result = maintenance.reclassify(
        make_warehouse(spark, tmp_path, jobs=jobs, cleanup_rules=rules)
    )
    assert index_by_key(result.rows, column="rule_no") == expected


def test_rule_with_unknown_field_raises(spark, tmp_path):
    rules = [
        make_rule(1, "deactivate", none_of=[{"field": "employer", "pattern": "%city%"}])
    ]
    with pytest.raises(ValueError, match="'employer'; rules can use title"):
        maintenance.reclassify(make_warehouse(spark, tmp_path, cleanup_rules=rules))


def test_steps_emit_metrics_and_reports(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        jobs=[
            job("a", title="Aide", location_country="us"),
            job("b", title="Aide", source="adzuna"),
            job("c", title="Cook", location_country="Canada"),
        ],
    )
    result = maintenance.deactivate_foreign(warehouse)
    assert (result.metrics["deactivated"], result.metrics["total_active"]) == (1, 2)
    assert index_by_key(
        warehouse.read("reports/top_countries"), "country", "job_count"
    ) == {"US": 1, "NULL/EMPTY": 1}
    assert maintenance.dedup_by_opening(warehouse).metrics["deactivated"] == 1
    assert index_by_key(
        warehouse.read("reports/active_by_source"), "source", "active_jobs"
    ) == {"jooble": 1}


def test_job_closing_exactly_now_is_not_expired(spark):
    closing_dates = {
        "past": offset_from_now(microseconds=-1),
        "now": NOW,
        "never": None,
    }
    jobs_df = create_df(
        spark,
        "jobs",
        [job(job_id, closing_date=ts) for job_id, ts in closing_dates.items()],
    )
    assert index_by_key(deactivation.expire(jobs_df, NOW), column="expired") == {
        "past": True,
        "now": False,
        "never": False,
    }


def test_dedup_prefers_highest_priority_source_then_oldest_row(spark):
    jobs_df = create_df(
        spark,
        "jobs",
        [
            job(
                "a1",
                title="Nurse",
                source="adzuna",
                created_at=offset_from_now(days=-9),
            ),
            job("a2", title="NURSE*"),
            job("a3", title="Nurse", location_state="", created_at=NOW),
            job("a4", title="Nurse", source="usajobs", is_active=False),
            job("b", title="Nurse "),
            job("c1", title=None, source="themuse"),
            job("c2", title="行政", source="idealist"),
        ],
    )
    assert index_by_key(dedup.dedup_by_opening(jobs_df), column="kept_id") == {
        "a1": "a3",
        "a2": "a3",
        "a3": "a3",
        "a4": None,
        "b": "b",
        "c1": "c2",
        "c2": "c2",
    }


def test_steps_add_columns_missing_from_table_schema(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, jobs=None)
    legacy_df = create_df(spark, "jobs", [job("a", title="Budget Intern")]).drop(
        "sector", "is_entry_level", "fingerprint"
    )
    legacy_df.write.parquet(f"{warehouse.data_dir}/jobs.parquet")
    for step in (
        maintenance.classify_sectors,
        maintenance.classify_entry_levels,
        maintenance.backfill_fingerprints,
    ):
        step(warehouse)
    labeled_df = labels.classify_sectors(legacy_df, warehouse.sector_rules)
    labeled_df = labels.backfill_fingerprints(labels.classify_entry_levels(labeled_df))
    for [row] in map(records, (warehouse.read("jobs"), labeled_df)):
        assert (row["sector"], row["is_entry_level"], len(row["fingerprint"])) == (
            "finance",
            True,
            32,
        )


def test_overhaul_matches_running_steps_individually(spark, data_root, tmp_path):
    overhaul_warehouse, stepwise_warehouse = (
        Warehouse(spark, data_root / "sf0.001", tmp_path / name)
        for name in ("at_once", "stepwise")
    )
    steps_after_pass = {
        1: [
            maintenance.backfill_fingerprints,
            maintenance.dedup_by_fingerprint,
            maintenance.deactivate_foreign,
        ],
        2: [maintenance.dedup_by_opening],
        5: [maintenance.classify_sectors, maintenance.classify_entry_levels],
    }
    expected = []
    for pass_no, pass_name in cleanup.CLEANUP_PASSES.items():
        result = maintenance.cleanup_pass(stepwise_warehouse, pass_no)
        counts_df = (
            result.rows.filter("is_active")
            .groupBy("organization_type")
            .agg(count("*").alias("postings"))
        )
        expected += records(counts_df.withColumn("cleanup_pass", lit(pass_name)))
        for step in steps_after_pass.get(pass_no, []):
            step(stepwise_warehouse)
    assert sorted(result.reports) == ["unknown_by_source", "unknown_employers"]
    assert_same_rows(
        records(
            maintenance.overhaul(overhaul_warehouse).reports["types_after_each_pass"]
        ),
        expected,
    )
    assert_same_rows(
        records(overhaul_warehouse.read("jobs")),
        records(stepwise_warehouse.read("jobs")),
    )
