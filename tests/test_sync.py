"""Tests for upsert logic, sync idempotency, and recovery from interruptions and feed failures."""

import json
import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from civicroles.operators import monitoring, upsert
from civicroles.plans import logbook, maintenance, sync
from civicroles.queries import sync as queries
from civicroles.queries import sync_sql
from civicroles.queries.common_sql import NOW as NOW_IN_SQL
from civicroles.sources.schemas import TRACKED_COLUMNS
from civicroles.sources.tables import Table
from civicroles.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    assert_same_rows,
    offset_from_now,
    day,
    create_df,
    make_incoming_row,
    make_feed_item,
    job,
    index_by_key,
    make_warehouse,
    records,
    run_sql,
    read_parquet_rows,
    to_tuple_set,
)


def make_adzuna_item(item_id, source_id, run=14, **fields):
    return make_feed_item(
        item_id,
        "adzuna",
        json.dumps({"id": source_id, "title": source_id, **fields}),
        run,
    )


def append_feed_items(warehouse, *items):
    warehouse.table("feed_items").append(
        create_df(warehouse.spark, "feed_items", items)
    )


def read_sync_log(warehouse, source="adzuna", column="jobs_fetched"):
    return index_by_key(
        warehouse.read("sync_log").filter(f"source = '{source}'"), "run_date", column
    )


def test_upsert_merges_values_and_sets_timestamps(spark, tmp_path):
    existing_fields = {
        "title": "Aide",
        "sector": "government",
        "salary_max": 80_000.0,
        "updated_at": offset_from_now(days=-30),
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        jobs=[
            job("same", **existing_fields),
            job("back", **existing_fields, is_active=False),
            job("blank", **existing_fields),
            job("alone", is_active=None),
        ],
        incoming_jobs=[
            make_incoming_row(1, 14, "same"),
            make_incoming_row(2, 14, "back"),
            make_incoming_row(3, 14, "blank", title=""),
            make_incoming_row(4, 15, "blank", title=""),
            make_incoming_row(
                5, 14, "new", title="Blocked", organization="Acme Staffing "
            ),
            make_incoming_row(7, 14, "new", title="Second"),
            make_incoming_row(6, 14, "new", title="Attorney Intern"),
            make_incoming_row(8, 16, "new", salary_max=90_000.0),
            make_incoming_row(9, 14, ""),
            make_incoming_row(10, 14, None),
        ],
    )
    merged = index_by_key(sync.upsert_incoming(warehouse).rows, "source_id")
    columns = ("title", "salary_max", "is_active", "created_at", "updated_at")
    assert {
        key: tuple(row[name] for name in columns) for key, row in merged.items()
    } == {
        "same": ("Aide", 80_000, True, None, offset_from_now(days=-30)),
        "back": ("Aide", 80_000, True, None, offset_from_now(days=-4, seconds=2)),
        "blank": ("", 80_000, True, None, offset_from_now(days=-4, seconds=3)),
        "alone": (None, None, None, None, None),
        "new": (
            "Attorney Intern",
            90_000,
            True,
            offset_from_now(days=-4, seconds=6),
            offset_from_now(days=-2, seconds=8),
        ),
    }
    assert (merged["new"]["sector"], merged["new"]["is_entry_level"]) == (
        "government",
        True,
    )
    assert merged["back"]["id"] == "back"
    replayed_df = sync.upsert_incoming(warehouse).rows
    assert index_by_key(replayed_df, "source_id", "id") == {
        key: row["id"] for key, row in merged.items()
    }


def test_batch_merge_matches_incremental_merge(spark):
    choose = random.Random(1).choice
    rows = [
        make_incoming_row(
            n,
            choose([14, 15, 16]),
            str(n % 40),
            title=choose([None, "a", ""]),
            salary_max=choose([None, 1.0]),
        )
        for n in range(150)
    ]
    incremental_df = initial_df = create_df(
        spark, "jobs", [job(str(number), title="a") for number in range(0, 60, 2)]
    )
    deduplicated_df = upsert.deduplicate_incoming(
        create_df(spark, "incoming_jobs", rows)
    )
    for run in (14, 15, 16):
        merged_df = upsert.merge_runs(
            incremental_df, deduplicated_df.filter(deduplicated_df.run_date == day(run))
        )
        incremental_df = spark.createDataFrame(merged_df.toArrow())
    assert_same_rows(
        records(upsert.merge_runs(initial_df, deduplicated_df)), records(incremental_df)
    )


def test_table_with_duplicate_keys_is_not_committed(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, jobs=[job("a"), job("b", source_id="a")]
    )
    with pytest.raises(ValueError, match="stored 2 times"):
        sync.upsert_incoming(warehouse)
    assert not warehouse.table("jobs").latest()


def test_reverting_to_earlier_values_creates_new_version(spark):
    titles = {13: None, 14: "A", 15: None, 16: "B", 18: "A"}
    incoming_df = create_df(
        spark,
        "incoming_jobs",
        [
            make_incoming_row(run, run, "p", title=title)
            for run, title in titles.items()
        ],
    )
    versions = index_by_key(upsert.build_version_history(incoming_df), "version_no")
    assert [
        (row["title"], row["valid_from"], row["valid_to"])
        for _, row in sorted(versions.items())
    ] == [
        (None, day(13), day(14)),
        ("A", day(14), day(16)),
        ("B", day(16), day(18)),
        ("A", day(18), None),
    ]


def test_sync_interrupted_before_logging_matches_uninterrupted_sync_after_retry(
    spark, data_root, tmp_path, monkeypatch
):
    baseline, interrupted = (
        Warehouse(spark, data_root / "sf0.001", tmp_path / name)
        for name in ("unbroken", "stopped")
    )
    sync.sync(baseline, NOW)

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", raise_interrupt)
        sync.sync(interrupted, NOW)
    sync.sync(interrupted, NOW)
    sync.sync(interrupted, NOW)
    for table in (
        "jobs",
        "sync_log",
        "quarantined_items",
        "synced_items",
        "reports/job_stats",
    ):
        assert_same_rows(
            records(interrupted.read(table)), records(baseline.read(table))
        )

    sync.sync(interrupted, offset_from_now(seconds=-1))
    assert_same_rows(
        *(records(warehouse.read("jobs")) for warehouse in (interrupted, baseline))
    )
    assert interrupted.read("sync_log").count() == baseline.read("sync_log").count()


def test_failed_feed_does_not_block_other_feeds(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, feed_items=None)
    landing_dir = Path(warehouse.data_dir) / "feed_items.parquet"
    create_df(
        spark, "feed_items", [make_feed_item(1, "adzuna", '{"id":"a"}')]
    ).write.partitionBy("source").parquet(str(landing_dir))
    (landing_dir / "source=jooble").mkdir()
    # Simulate a corrupt Parquet file.
    (landing_dir / "source=jooble" / "part-0.parquet").write_text(
        "this is no Parquet file"
    )

    result = sync.sync(warehouse, NOW)
    log_by_source = index_by_key(
        warehouse.read("sync_log").filter("not run_date <=> date'2026-03-18'"), "source"
    )
    assert result.metrics["failed_feeds"] == ["jooble"]
    assert list(index_by_key(result.rows, "source_id")) == ["a"]
    assert (log_by_source["adzuna"]["jobs_new"], log_by_source["adzuna"]["errors"]) == (
        1,
        [],
    )
    assert (
        log_by_source["jooble"]["jobs_new"],
        len(log_by_source["jooble"]["errors"]),
    ) == (0, 1)
    with pytest.raises(ValueError, match="no feed could be read"):
        sync.sync(warehouse, NOW, "jooble")


def test_write_failure_aborts_sync_and_next_sync_recovers(spark, tmp_path, monkeypatch):
    warehouse = make_warehouse(
        spark, tmp_path, feed_items=[make_feed_item(1, "adzuna", '{"id":"a"}')]
    )

    def raise_storage_error(*_):
        raise PySparkException("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="unavailable"
    ):
        patch.setattr(sync, "screen", raise_storage_error)
        sync.sync(warehouse, NOW, "adzuna")
    assert not warehouse.table("jobs").latest()
    assert list(
        index_by_key(sync.sync(warehouse, NOW, "adzuna").rows, "source_id")
    ) == ["a"]
    warehouse.table("feed_items").append(
        create_df(spark, "feed_items", [make_feed_item(2, "adzuna", '{"id":"b"}')])
    )
    assert sorted(
        index_by_key(sync.sync(warehouse, NOW, "adzuna").rows, "source_id")
    ) == ["a", "b"]


def test_legacy_sync_skips_blocklist_and_enrichment(spark, tmp_path):
    payload = {
        "link": "l",
        "title": "Attorney Intern",
        "company": "Acme Staffing",
        "salary": "900 a week",
    }
    warehouse = make_warehouse(
        spark, tmp_path, feed_items=[make_feed_item(1, "jooble", json.dumps(payload))]
    )
    [row] = records(sync.legacy_sync(warehouse, NOW).rows)
    assert row["salary_basis"] == "weekly"
    assert row["fingerprint"] is row["sector"] is row["is_entry_level"] is None
    assert read_sync_log(warehouse, "jooble", "jobs_new") == {day(14): 1, day(18): 0}


def test_sync_filters_by_source_and_start_date(spark, tmp_path):
    items = [
        make_feed_item(run, "careerjet", json.dumps({"url": str(run)}), run)
        for run in (14, 15)
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        feed_items=[*items, make_feed_item(1, "adzuna", '{"id":"a"}', 15)],
    )
    assert list(
        index_by_key(
            sync.sync(warehouse, NOW, "careerjet", since=day(15)).rows,
            "application_url",
        )
    ) == ["15"]
    assert index_by_key(warehouse.read("sync_log"), "run_date", "source") == {
        day(15): "careerjet",
        day(18): "careerjet",
    }
    assert logbook.log_runs(warehouse).rows.count() == 2
    assert logbook.log_runs(warehouse).rows.count() == 0
    with pytest.raises(ValueError, match="unknown feed"):
        sync.sync(warehouse, NOW, "nowhere")


def test_failure_streak_spans_partitions_but_not_feeds(spark):
    outcomes_by_source = {"a": "." + "x" * 700 + ".xx", "b": "xxx.x", "c": "."}
    log_rows = [
        {
            "source": source,
            "started_at": offset_from_now(minutes=n),
            "completed_at": offset_from_now(minutes=n),
            "jobs_fetched": 0,
            "errors": [None] * (outcome == "x"),
        }
        for source, outcomes in outcomes_by_source.items()
        for n, outcome in enumerate(outcomes)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    health_df = monitoring.summarize_sync_health(
        create_df(session, "sync_log", log_rows * 2)
    )
    assert index_by_key(health_df, "source", "longest_failure_streak") == {
        "a": 700,
        "b": 3,
        "c": 0,
    }


def test_sync_merges_landing_file_overwritten_with_same_size(spark, tmp_path):
    warehouse_a, warehouse_b = (
        make_warehouse(
            spark, tmp_path / name, feed_items=[make_adzuna_item(ord(name), name)]
        )
        for name in "ab"
    )
    files = [
        Path(warehouse.data_dir) / "feed_items.parquet"
        for warehouse in (warehouse_a, warehouse_b)
    ]
    assert files[0].stat().st_size == files[1].stat().st_size
    sync.sync(warehouse_a, NOW, "adzuna")
    files[0].write_bytes(files[1].read_bytes())
    assert sorted(
        index_by_key(sync.sync(warehouse_a, NOW, "adzuna").rows, "source_id")
    ) == ["a", "b"]


def test_syncing_late_items_preserves_newer_values_and_writes_from_other_jobs(
    spark, tmp_path
):
    foreign_item = make_adzuna_item(2, "abroad", location={"display_name": "London"})
    incoming_rows = [
        make_incoming_row(1, 17, "p", source="adzuna", title="Newer"),
        make_incoming_row(2, 17, "x", closing_date=offset_from_now(days=-1)),
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        feed_items=[make_adzuna_item(1, "p"), foreign_item],
        incoming_jobs=incoming_rows,
    )
    sync.sync(warehouse, NOW, "adzuna")
    sync.upsert_incoming(warehouse)
    maintenance.deactivate_foreign(warehouse)
    append_feed_items(
        warehouse, make_adzuna_item(3, "p", run=15, title="Late", salary_max=50_000)
    )

    rows = index_by_key(sync.sync(warehouse, NOW, "adzuna").rows, "source_id")
    assert [rows["p"][name] for name in ("title", "salary_max", "updated_at")] == [
        "Newer",
        50_000,
        offset_from_now(days=-1, seconds=1),
    ]
    assert {name: row["is_active"] for name, row in rows.items()} == {
        "p": True,
        "abroad": False,
        "x": False,
    }
    append_feed_items(warehouse, {**foreign_item, "item_id": 4, "run_date": day(18)})
    assert index_by_key(
        sync.sync(warehouse, NOW, "adzuna").rows, "source_id", "is_active"
    )["abroad"]


def test_late_items_update_run_counts_and_only_lower_item_ids_replace_listings(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark, tmp_path, feed_items=[make_adzuna_item(5, "a"), make_adzuna_item(6, "b")]
    )
    sync.sync(warehouse, NOW, "adzuna")
    assert read_sync_log(warehouse) == {day(14): 2, day(18): 0}
    append_feed_items(
        warehouse,
        make_adzuna_item(1, "a", title="Earlier"),
        make_adzuna_item(7, "b", title="Later"),
        make_adzuna_item(8, "c"),
        make_adzuna_item(5, "a"),
    )
    assert index_by_key(
        sync.sync(warehouse, NOW, "adzuna").rows, "source_id", "title"
    ) == {"a": "Earlier", "b": "b", "c": "c"}
    assert read_sync_log(warehouse) == {day(14): 3, day(18): 0}
    assert sorted(index_by_key(warehouse.read("pending_items"), "item_id")) == [1, 7, 8]

    append_feed_items(warehouse, make_adzuna_item(9, "d"))
    assert index_by_key(
        logbook.log_runs(warehouse).rows, "run_date", "jobs_fetched"
    ) == {day(14): 4}
    assert read_sync_log(warehouse) == {day(14): 4, day(18): 0}


@pytest.mark.parametrize(
    "order", [(sync.sync, sync.legacy_sync), (sync.legacy_sync, sync.sync)]
)
def test_sync_and_legacy_sync_track_processed_items_independently(
    spark, tmp_path, order
):
    titles = {"public": "Civic Aide", "private": "Sales Aide"}
    items = [
        make_feed_item(
            item_id,
            "jooble",
            json.dumps({"id": source_id, "link": source_id, "title": title}),
        )
        for item_id, (source_id, title) in enumerate(titles.items())
    ]
    warehouse = make_warehouse(spark, tmp_path, feed_items=items)
    for run in order:
        run(warehouse, NOW, "jooble")
    fingerprints = index_by_key(warehouse.read("jobs"), "source_id", "fingerprint")
    assert {source_id: bool(value) for source_id, value in fingerprints.items()} == {
        "public": True,
        "private": False,
    }


def test_late_item_corrects_daily_changes_and_preserves_change_type(spark, tmp_path):
    existing_job = job("known", source="adzuna", title="known", is_active=False)
    warehouse = make_warehouse(
        spark,
        tmp_path,
        jobs=[existing_job],
        feed_items=[make_adzuna_item(5, "new"), make_adzuna_item(6, "known")],
    )
    sync.backfill_daily_syncs(warehouse)
    append_feed_items(
        warehouse,
        make_adzuna_item(1, "new", title="Earlier"),
        make_adzuna_item(2, "known", title="Sooner"),
    )
    assert to_tuple_set(
        sync.backfill_daily_syncs(warehouse).select(
            "run_date", "source_id", "change_type", "title"
        )
    ) == {
        (day(14), "new", "inserted", "Earlier"),
        (day(14), "known", "reactivated", "Sooner"),
    }


def test_displaced_item_values_are_retracted(spark, tmp_path):
    def make_listing_item(item_id, link, source_id, run=14, **fields):
        payload = {"link": link, "id": source_id, "title": f"Civic {item_id}", **fields}
        return make_feed_item(item_id, "jooble", json.dumps(payload), run)

    initial_items = [
        make_listing_item(5, "a", "new", salary="200,000"),
        make_listing_item(6, "b", "known", salary="200,000"),
        make_listing_item(7, "c", "loser"),
        make_listing_item(8, "d", "gap", salary="10"),
        make_listing_item(30, "d", "gap", run=17),
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        jobs=[job("known", salary_max=50_000.0)],
        feed_items=initial_items,
    )
    initial_timestamps = index_by_key(
        sync.sync(warehouse, NOW, "jooble").rows, "source_id", "updated_at"
    )
    late_items = [
        make_listing_item(1, "a", "new"),
        make_listing_item(2, "b", "known"),
        make_listing_item(3, "c", "winner"),
    ]
    append_feed_items(
        warehouse, *late_items, make_listing_item(20, "d", "gap", run=15, salary="20")
    )

    jobs_df = sync.sync(warehouse, NOW, "jooble").rows
    assert to_tuple_set(
        jobs_df.select("source_id", "title", "salary_max", "deactivated_by")
    ) == {
        ("new", "Civic 1", None, None),
        ("known", "Civic 2", 50_000, None),
        ("winner", "Civic 3", None, None),
        ("loser", "Civic 7", None, "displaced"),
        ("gap", "Civic 30", 20, None),
    }
    assert all(
        index_by_key(jobs_df, "source_id", "updated_at")[source_id] >= timestamp
        for source_id, timestamp in initial_timestamps.items()
    )


def test_small_sync_rewrites_only_affected_buckets(spark, tmp_path):
    jobs = [
        job(
            str(number),
            title=str(number),
            closing_date=offset_from_now(days=number + 1),
        )
        for number in range(100)
    ]
    warehouse = make_warehouse(spark, tmp_path, jobs=jobs)
    files_before = set(sync.sync(warehouse, NOW, "adzuna").rows.inputFiles())
    append_feed_items(warehouse, make_adzuna_item(1, "new", run=19, title="7"))
    result = sync.sync(
        warehouse, offset_from_now(days=1, hours=1), "adzuna", track_changes=True
    )

    assert (
        len(
            {
                Path(file).parent
                for file in set(warehouse.read("jobs").inputFiles()) - files_before
            }
        )
        <= 2
    )
    assert (
        result.rows.count(),
        result.metrics["expired"],
        result.metrics["duplicates"],
    ) == (101, 1, 1)
    assert sorted(
        index_by_key(warehouse.read("jobs").filter("not is_active"), "source_id")
    ) == ["0", "new"]
    assert index_by_key(warehouse.read("sync_changes"), "source_id", "change_type") == {
        "0": "deactivated",
        "new": "inserted",
    }


def test_upsert_handles_large_blocklist(spark, tmp_path):
    terms = [(number, "blocklist", None, f"firm {number}") for number in range(50_000)]
    incoming_rows = [
        make_incoming_row(n, 14, str(n), organization=f" Firm {n}")
        for n in (49_999, 50_000)
    ]
    warehouse = make_warehouse(
        spark, tmp_path, keyword_terms=terms, incoming_jobs=incoming_rows
    )
    assert list(index_by_key(sync.upsert_incoming(warehouse).rows, "source_id")) == [
        "50000"
    ]


def test_incremental_sync_changes_match_sequential_daily_syncs(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    expected = []
    jobs, items = (
        pq.read_table(f"{data_dir}/{name}.parquet") for name in ("jobs", "feed_items")
    )
    for run in sorted(
        {row["run_date"] for row in read_parquet_rows(data_dir, "feed_items")}
    ):
        previous_by_key = {
            (row["source"], row["source_id"]): row for row in jobs.to_pylist()
        }
        sql = sync_sql.TABLE_AFTER_DAILY_SYNC.replace(
            NOW_IN_SQL, f"TIMESTAMPTZ '{run} 12:00:00+00'"
        )
        jobs = run_sql(
            data_dir,
            sql,
            jobs=jobs,
            feed_items=items.filter(pc.equal(items["run_date"], run)),
        )
        for row in jobs.select(["source", "source_id", *TRACKED_COLUMNS]).to_pylist():
            previous_row = previous_by_key.get((row["source"], row["source_id"]))
            if not previous_row or any(
                previous_row[name] != row[name] for name in TRACKED_COLUMNS
            ):
                status_transitions = {
                    (False, True): "reactivated",
                    (True, False): "deactivated",
                }
                change_type = (
                    status_transitions.get(
                        (bool(previous_row["is_active"]), bool(row["is_active"])),
                        "updated",
                    )
                    if previous_row
                    else "inserted"
                )
                expected.append({"run_date": run, "change_type": change_type, **row})

    def interrupt_on_third_day(warehouse, merged, record_changes=sync._record_changes):
        if str(day(16)) in merged.tag:
            raise KeyboardInterrupt
        record_changes(warehouse, merged)

    warehouse = Warehouse(spark, data_dir, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sync, "_record_changes", interrupt_on_third_day)
        queries.incremental_sync(spark, warehouse)
    for _ in range(2):
        assert_same_rows(records(queries.incremental_sync(spark, warehouse)), expected)
    assert warehouse.table("jobs").latest().number == 5
    assert logbook.log_runs(warehouse).rows.filter("source != 'careerjet'").isEmpty()
