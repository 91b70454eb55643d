"""Test that streams converge to the batch result regardless of arrival order, batch boundaries and restarts."""

import json
import random
import re
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import upper

from civicroles.operators import deactivation
from civicroles.plans import maintenance
from civicroles.queries import streams_sql, sync_sql
from civicroles.sources.tables import StaleWriteError, Table
from civicroles.sources.warehouse import Warehouse
from civicroles.streaming import sync, views
from civicroles.streaming.runner import Intake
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
    to_tuple_set,
)

STREAMS = {
    "sync": (sync.stream_sync, "feed_items", streams_sql.MERGED_JOBS),
    "first_fetches": (views.first_fetches, "incoming_jobs", streams_sql.FIRST_FETCHES),
    "kept_postings": (
        views.kept_postings,
        "incoming_jobs",
        streams_sql.DEDUPLICATED_POSTINGS,
    ),
    "feed_volume": (views.feed_volume, "feed_items", streams_sql.HOURLY_VOLUME),
    "level_top_picks": (
        lambda warehouse, source_config: views.level_top_picks(
            warehouse, NOW, source_config
        ),
        "incoming_jobs",
        streams_sql.LEVEL_TOP_PICKS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_after_crash_and_restarts(
    spark, small_dir, tmp_path, monkeypatch, name
):
    run, table, sql = STREAMS[name]
    rows = pq.read_table(f"{small_dir}/{table}.parquet")
    arrival_order = random.Random(7).sample(range(len(rows)), len(rows))
    warehouse = Warehouse(spark, small_dir, tmp_path / "warehouse")
    source_config = Intake(tmp_path / "landing", 1)
    source_config.folder.mkdir()

    def write_source_files(*parts):
        for part in parts:
            pq.write_table(
                rows.take(arrival_order[part::4]),
                source_config.folder / f"{part}.parquet",
            )

    def crash_after_writing(*args, original=Table.merge, **kwargs):
        written = original(*args, **kwargs)
        if not re.search("quarantined|origins", written.path):
            raise OSError("lost before the batch was committed")
        return written

    write_source_files(0)
    run(warehouse, source_config)
    write_source_files(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(Table, "merge", crash_after_writing)
        run(warehouse, source_config)
    write_source_files(2, 3)
    expected = run_sql(small_dir, sql)
    assert_same_rows(
        records(run(warehouse, source_config).select(expected.column_names)),
        expected.to_pylist(),
    )
    batches = index_by_key(
        warehouse.read(f"stream_batches/{name.replace('sync', sync.STREAM_TAG)}"),
        "batch_no",
    )
    assert sum(batch["landed_rows"] for batch in batches.values()) == len(rows)
    if name == "sync":
        expected_log = run_sql(
            small_dir, f"FROM ({sync_sql.NEW_LOG_RECORDS}) WHERE source <> 'careerjet'"
        )
        assert_same_rows(
            records(warehouse.read("sync_log").filter("run_date is not null")),
            expected_log.to_pylist(),
        )


def make_jooble_item(item_id, link, source_id, title, run=14):
    return make_feed_item(
        item_id,
        "jooble",
        json.dumps({"link": link, "id": source_id, "title": f"Civic {title}"}),
        run,
    )


def test_late_arriving_first_item_reverts_superseded_duplicate(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, jobs=[job("stored", title="As stored")])

    def merge_and_get_titles(*items):
        sync.merge_batch(warehouse, create_df(spark, "feed_items", items))
        return index_by_key(warehouse.read("jobs"), "source_id", "title")

    early_items = [
        make_jooble_item(5, "a", "stored", "A"),
        make_jooble_item(6, "b", "new", "B"),
        make_jooble_item(9, "c", "twice", "Newer", run=15),
    ]
    assert merge_and_get_titles(*early_items) == {
        "stored": "Civic A",
        "new": "Civic B",
        "twice": "Civic Newer",
    }
    late_items = [
        make_jooble_item(1, "a", "other", "C"),
        make_jooble_item(2, "b", "twice", "Older"),
    ]
    expected = {"stored": "As stored", "other": "Civic C", "twice": "Civic Newer"}
    assert merge_and_get_titles(*late_items) == expected
    assert merge_and_get_titles(*early_items) == expected
    assert merge_and_get_titles(make_jooble_item(7, "d", "new", "D")) == {
        **expected,
        "new": "Civic D",
    }


def test_stream_preserves_cleanup_applied_between_batches(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, jobs=None)
    sync.merge_batch(
        warehouse,
        create_df(spark, "feed_items", [make_jooble_item(1, "a", "p", "Director")]),
    )
    maintenance.classify_experience_levels(warehouse)
    sync.merge_batch(
        warehouse,
        create_df(spark, "feed_items", [make_jooble_item(2, "a", "p", "Aide", run=15)]),
    )
    [row] = records(warehouse.read("jobs"))
    assert (row["title"], row["experience_level"]) == ("Civic Aide", "senior")


def test_reverse_arrival_order_produces_same_table_and_log(spark, tmp_path):
    choose = random.Random(2).choice
    items = [
        make_jooble_item(
            n, choose("abcdef"), choose("pqrstuvwxyz"), str(n), run=14 + n // 20
        )
        for n in range(60)
    ]
    stored_jobs = [job(job_id, title="As stored") for job_id in "pqr"]
    batch_warehouse, stream_warehouse = (
        make_warehouse(spark, tmp_path / name, jobs=stored_jobs)
        for name in ("at_once", "streamed")
    )
    sync.merge_batch(batch_warehouse, create_df(spark, "feed_items", items))
    for start in range(50, -1, -10):
        sync.merge_batch(
            stream_warehouse, create_df(spark, "feed_items", items[start : start + 10])
        )
    for table in ("jobs", "sync_log"):
        assert_same_rows(
            records(stream_warehouse.read(table)), records(batch_warehouse.read(table))
        )


def test_top_picks_rerank_when_postings_are_added_or_drop_out(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    source_config = Intake(tmp_path / "landing")
    source_config.folder.mkdir()

    def make_posting(row_no, run=14, is_remote=True):
        return make_incoming_row(
            row_no,
            run,
            str(row_no),
            organization_type="state",
            is_remote=is_remote,
            closing_date=offset_from_now(days=row_no),
        )

    def ingest_and_get_picks(*rows, now=NOW):
        if rows:
            create_df(spark, "incoming_jobs", rows).write.mode("append").parquet(
                str(source_config.folder)
            )
        return sorted(
            map(
                int,
                index_by_key(
                    views.level_top_picks(warehouse, now, source_config), "source_id"
                ),
            )
        )

    assert ingest_and_get_picks() == []
    assert ingest_and_get_picks(*map(make_posting, range(1, 12))) == list(range(2, 12))
    assert ingest_and_get_picks(make_posting(12)) == list(range(3, 13))
    assert ingest_and_get_picks(make_posting(12, run=15, is_remote=False)) == list(
        range(2, 12)
    )
    assert ingest_and_get_picks(make_posting(13), now=offset_from_now(days=9)) == [
        10,
        11,
        13,
    ]


def test_superseded_posting_is_retracted_despite_intervening_write(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        jobs=[job("closed", title="As stored", closing_date=offset_from_now(days=-1))],
    )
    sync.merge_batch(
        warehouse,
        create_df(
            spark,
            "feed_items",
            [
                make_jooble_item(5, "a", "loser", "A"),
                make_jooble_item(6, "b", "closed", "B"),
            ],
        ),
    )
    maintenance.expire(warehouse, NOW)
    sync.merge_batch(
        warehouse,
        create_df(
            spark,
            "feed_items",
            [
                make_jooble_item(1, "a", "winner", "C"),
                make_jooble_item(2, "b", "winner", "D"),
            ],
        ),
    )
    rows = {
        source_id: (row["title"], row["is_active"])
        for source_id, row in index_by_key(warehouse.read("jobs"), "source_id").items()
    }
    assert rows == {"winner": ("Civic C", True), "closed": ("As stored", False)}


def test_stale_write_cannot_overwrite_concurrent_batch(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, jobs=[job("stored")])

    def expire_with_concurrent_write(jobs):
        sync.merge_batch(
            warehouse,
            create_df(spark, "feed_items", [make_jooble_item(1, "a", "streamed", "A")]),
        )
        return deactivation.expire(jobs, NOW)

    with pytest.raises(StaleWriteError):
        maintenance.transform_jobs_table(
            warehouse, "expire", expire_with_concurrent_write
        )
    assert sorted(
        index_by_key(maintenance.expire(warehouse, NOW).rows, "source_id")
    ) == ["stored", "streamed"]


def test_streams_and_rewrites_preserve_undeclared_column(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, jobs=[job(job_id, title=job_id) for job_id in "pqr"]
    )
    warehouse.table("jobs").replace(
        warehouse.read("jobs").withColumn("curator_note", upper("id"))
    )
    sync.merge_batch(
        warehouse, create_df(spark, "feed_items", [make_jooble_item(1, "a", "p", "A")])
    )
    maintenance.after_sync(warehouse, NOW)
    sync.merge_batch(
        warehouse,
        create_df(
            spark,
            "feed_items",
            [make_jooble_item(2, "b", "q", "B"), make_jooble_item(3, "c", "new", "C")],
        ),
    )
    notes = index_by_key(
        maintenance.expire(warehouse, NOW).rows, "source_id", "curator_note"
    )
    assert notes == {"p": "P", "q": "Q", "r": "R", "new": None}


def test_late_batch_reads_only_affected_buckets_and_date_partitions(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, jobs=[job(f"stored {n}") for n in range(200)]
    )
    history = [
        make_jooble_item(
            20 + run, "a", "often" if run in (3, 9) else str(run), "A", run
        )
        for run in range(1, 15)
    ]
    sync.merge_batch(
        warehouse, create_df(spark, "feed_items", history[:8] + history[9:])
    )
    sync.merge_batch(warehouse, create_df(spark, "feed_items", [history[8]]))
    jobs = warehouse.table("jobs")
    [bucket] = (
        jobs.read().filter("source_id = 'often'").select(jobs.buckets.number()).first()
    )
    for file in Path(warehouse.root).rglob("*.parquet"):
        if not re.search(f"sync_log|key_bucket={bucket}/|2026-03-0[39]", str(file)):
            # Deliberately corrupt unaffected partitions so that reading them fails the test.
            file.write_text("no Parquet")
    sync.merge_batch(
        warehouse,
        create_df(
            spark, "feed_items", [make_jooble_item(1, "a", "often", "Late", run=9)]
        ),
    )
    assert (
        index_by_key(warehouse.table("jobs").newest_files(), "source_id", "title")[
            "often"
        ]
        == "Civic Late"
    )


def test_state_stays_bounded_and_very_late_first_fetch_takes_precedence(
    spark, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path)
    source_config = Intake(tmp_path / "landing", files_per_batch=1)

    def write_source_file(*rows):
        create_df(spark, "incoming_jobs", rows).coalesce(1).write.mode(
            "append"
        ).parquet(str(source_config.folder))

    for run in range(1, 11):
        write_source_file(
            *(
                make_incoming_row(1000 * run + 100 + n, run, str(n % 20))
                for n in range(40)
            )
        )
    views.first_fetches(warehouse, source_config, open_days=2)
    initial_files = set(warehouse.read("first_fetches").inputFiles())
    write_source_file(
        make_incoming_row(1000, 1, "0"),
        make_incoming_row(2999, 2, "0"),
        make_incoming_row(3000, 3, "unseen"),
        make_incoming_row(10_000, 10, "0"),
    )
    first_fetches = views.first_fetches(warehouse, source_config, open_days=2)

    expected = {
        (day(run), str(n)): 1000 * run + 100 + n
        for run in range(1, 11)
        for n in range(20)
    }
    expected |= {(day(1), "0"): 1000, (day(3), "unseen"): 3000, (day(10), "0"): 10_000}
    assert to_tuple_set(first_fetches.select("run_date", "source_id", "row_no")) == {
        (*key, row_no) for key, row_no in expected.items()
    }
    batches = records(warehouse.read("stream_batches/first_fetches"))
    assert max(batch["state_rows"] for batch in batches) == 3 * 20
    assert sum(batch["evicted_rows"] for batch in batches) == 8 * 20
    assert set(
        re.findall(
            r"2026-03-(\d+)", str(initial_files - set(first_fetches.inputFiles()))
        )
    ) == {"01", "10"}


def test_cleanup_completes_between_batches_of_busy_stream(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, jobs=[job("closed", closing_date=offset_from_now(days=-1))]
    )
    source_config = Intake(tmp_path / "landing", files_per_batch=1)
    for item_id, source_id in enumerate("abc"):
        items = create_df(
            spark,
            "feed_items",
            [make_jooble_item(item_id, source_id, source_id, source_id)],
        )
        items.coalesce(1).write.mode("append").parquet(str(source_config.folder))
    jobs = sync.stream_sync(warehouse, source_config, clean_every=2, now=NOW)
    assert to_tuple_set(jobs.select("source_id", "is_active", "experience_level")) == {
        ("closed", False, None),
        ("a", True, "mid"),
        ("b", True, "mid"),
        ("c", True, None),
    }


def test_continuous_sync_publishes_while_merging_and_matches_daily_sync(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    published_event = threading.Event()
    warehouse = Warehouse(spark, data_dir, tmp_path / "warehouse")
    source_config = Intake(tmp_path / "landing", 1, pause=4)
    rows = pq.read_table(f"{data_dir}/feed_items.parquet")
    arrival_order = random.Random(1).sample(range(len(rows)), len(rows))
    source_config.folder.mkdir()
    for part in range(3):
        pq.write_table(
            rows.take(arrival_order[part::3]), source_config.folder / f"{part}.parquet"
        )

    def publish_and_signal(*args, original=sync.publish):
        has_items = warehouse.table("streamed_items").exists()
        written = original(*args)
        if has_items:
            published_event.set()
        return written

    def merge_and_wait(*args, original=sync.merge_batch):
        original(*args)
        assert published_event.wait(timeout=300)

    monkeypatch.setattr(sync, "publish", publish_and_signal)
    monkeypatch.setattr(sync, "merge_batch", merge_and_wait)
    expected = run_sql(data_dir, sync_sql.AFTER_DAILY_SYNC)
    for _ in range(2):
        reports = sync.continuous_sync(warehouse, source_config, NOW).reports
        published_jobs = Warehouse(
            spark, data_dir, warehouse.root, published=True
        ).read("jobs")
        assert_same_rows(
            records(published_jobs.select(expected.column_names)), expected.to_pylist()
        )
        assert_same_rows(
            records(reports["run_yields"]),
            run_sql(data_dir, streams_sql.RUN_METRICS).to_pylist(),
        )
    assert (
        reports["job_stats"].filter("metric = 'active_jobs'").first().n
        == published_jobs.filter("is_active").count()
    )


def test_late_item_recomputes_only_its_hourly_window(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    source_config = Intake(tmp_path / "landing")

    def ingest_and_get_volume(*items):
        create_df(spark, "feed_items", items).write.mode("append").parquet(
            str(source_config.folder)
        )
        return index_by_key(
            views.feed_volume(warehouse, source_config), "hour_start", "deliveries"
        )

    ingest_and_get_volume(
        *(make_feed_item(run, "adzuna", "{}", run) for run in range(1, 15))
    )
    for file in Path(warehouse.root, "item_deliveries").rglob("*.parquet"):
        if "2026-03-03" not in str(file):
            # Deliberately corrupt the other date partitions so that reading them fails the test.
            file.write_text("no Parquet")
    volume = ingest_and_get_volume(make_feed_item(20, "adzuna", "{}", 3))
    assert volume == {
        offset_from_now(days=run - 18): 1 + (run == 3) for run in range(1, 15)
    }
