"""Test which data jobs shuffle when nothing is small enough to broadcast. All rows are synthetic."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from civicroles.operators import (
    engagement,
    openings,
    preferences,
    similarity,
    skew,
    topics,
    upsert,
)
from civicroles.plans import sync
from civicroles.sources import buckets
from civicroles.sources.scratch import staging
from civicroles.streaming import sync as streaming
from tests.support import (
    NOW,
    STATES,
    create_df,
    make_feed_item,
    job,
    index_by_key,
    make_warehouse,
    get_query_plan,
    to_tuple_set,
)


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffles(session, monkeypatch) -> list[set[str]]:
    """Capture the input columns of each shuffle upstream of a checkpoint or write."""
    return capture_operator_input_columns("Exchange", session, monkeypatch)


def capture_operator_input_columns(
    operator: str, session, monkeypatch
) -> list[set[str]]:
    column_sets = []

    def spy_on(cls, method_name):
        def wrapper(self, *args, original=getattr(cls, method_name), **kwargs):
            inputs = re.findall(
                rf"\) {operator}\nInput (.*)",
                get_query_plan(self._df if cls is DataFrameWriter else self),
            )
            column_sets.extend(
                set(re.findall(r"(\w+)#", columns)) for columns in inputs
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(session.range(0)), "checkpoint")
    spy_on(DataFrameWriter, "parquet")
    spy_on(DataFrameWriter, "saveAsTable")
    return column_sets


def count_shuffles_with_columns(shuffles, *columns) -> int:
    return sum(shuffled_columns >= set(columns) for shuffled_columns in shuffles)


def test_linkage_shuffles_keys_only_for_skewed_blocks(session, shuffles, monkeypatch):
    rows = [
        job(
            f"{n:02}",
            title=f"Clerk {n % 2}",
            organization="Civic Hall",
            location_city="Varwick" if n else None,
            description=f"text {n % 2}",
        )
        for n in range(20)
    ]
    linker = openings.LINKER
    hashed_df = openings.hash_comparison_fields(
        create_df(session, "jobs", rows), STATES
    ).checkpoint()
    pattern_counts = linker.count_patterns(hashed_df)
    matches = {
        pattern: 1.0 for pattern in pattern_counts if pattern.shared == pattern.agreeing
    }
    links = to_tuple_set(
        linker._links(hashed_df, matches).select("node", "other").checkpoint()
    )
    assert {("00", "02"), ("03", "01")} <= links and not count_shuffles_with_columns(
        shuffles, "key"
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    assert linker.count_patterns(hashed_df) == pytest.approx(pattern_counts)
    assert to_tuple_set(
        linker._links(hashed_df, matches).select("node", "other")
    ) == links and count_shuffles_with_columns(shuffles, "key")


def test_suggestions_skip_salting_without_hot_keys(session, shuffles):
    jobs = create_df(
        session,
        "jobs",
        [job(job_id, sector="legal", location_state="IL") for job_id in "abc"],
    )
    actions = create_df(
        session,
        "job_actions",
        [{"subscriber_id": 1, "job_id": "a", "action": "saved", "acted_at": NOW}],
    )
    subscribers = create_df(
        session, "subscribers", [{"subscriber_id": 1, "is_active": True}]
    )
    suggestions = engagement.suggest_postings(
        actions, subscribers, jobs, STATES, NOW
    ).checkpoint()
    assert index_by_key(suggestions, "pos", "job_id") == {1: "b", 2: "c"}
    assert count_shuffles_with_columns(
        shuffles, "sector"
    ) and not count_shuffles_with_columns(shuffles, "sector", "_salt")


def test_common_terms_bypass_join_without_changing_clusters(spark, monkeypatch):
    rows = [
        job(
            f"{trade} {n}",
            organization=f"Name{trade}x{n} Trade{trade} Works{trade}",
            description=f"the task{n}",
            organization_type="unknown",
        )
        for trade in range(4)
        for n in range(4)
    ]
    rare_term_counts = []

    def nearest_spy(packed, rare_terms, centroids, original=topics._nearest):
        rare_term_counts.append(rare_terms.count())
        return original(packed, rare_terms, centroids)

    monkeypatch.setattr(topics, "_nearest", nearest_spy)
    clustered = index_by_key(topics.cluster_unknowns(create_df(spark, "jobs", rows)))
    assert {row["cluster_size"] for row in clustered.values()} == {4} and set(
        rare_term_counts
    ) == {0}
    monkeypatch.setattr(topics, "COMMON_TERMS", 3)
    assert (
        index_by_key(topics.cluster_unknowns(create_df(spark, "jobs", rows)))
        == clustered
        and rare_term_counts[-1] > 0
    )


def make_seeded_warehouse(session, tmp_path, runs=(14,)):
    """Create a warehouse with 40 stored postings and feed runs that each deliver 20 of them plus 20 new ones."""
    items = [
        make_feed_item(
            100 * run + n,
            "adzuna",
            json.dumps({"id": str(n), "title": f"Clerk {n} {run}"}),
            run,
        )
        for run in runs
        for n in range(20, 60)
    ]
    items.append(
        make_feed_item(1, "careerjet", json.dumps({"url": "u", "title": "Civic Aide"}))
    )
    return make_warehouse(
        session,
        tmp_path,
        jobs=[job(str(n), source="adzuna") for n in range(40)],
        feed_items=items,
    )


def count_full_row_shuffles(shuffles) -> tuple[int, int]:
    """Count shuffles that include descriptions, as (stored, incoming). Incoming rows lack experience_level."""
    stored_count = count_shuffles_with_columns(
        shuffles, "description", "experience_level"
    )
    return (
        stored_count,
        count_shuffles_with_columns(shuffles, "description") - stored_count,
    )


def test_incremental_sync_shuffles_items_once_and_no_stored_rows(
    session, shuffles, tmp_path
):
    warehouse = make_seeded_warehouse(session, tmp_path, runs=(14, 15))
    sync.sync(warehouse, NOW, until=NOW.date().replace(day=14))
    shuffles.clear()
    assert sync.backfill_daily_syncs(warehouse).count() == 40
    assert count_full_row_shuffles(shuffles) == (0, 1)


def test_hot_key_posting_is_merged_like_other_postings(session, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    titles = [
        ("hot", "First"),
        *[("hot", "Later")] * 20,
        ("twin", "First"),
        ("other", "Only"),
    ]
    items = [
        make_feed_item(n, "adzuna", json.dumps({"id": source_id, "title": title}))
        for n, (source_id, title) in enumerate(titles)
    ]
    jobs = sync.sync(
        make_warehouse(session, tmp_path, feed_items=[*items, items[0]]), NOW
    ).rows
    assert to_tuple_set(jobs.select("source_id", "title", "is_active")) == {
        ("hot", "First", True),
        ("twin", "First", False),
        ("other", "Only", True),
    }


def test_near_duplicates_shuffle_shingles_only_for_candidate_matches(
    session, monkeypatch
):
    rows = [
        job(
            f"{n:03}",
            description=" ".join(f"word{n}x{position}" for position in range(30)),
        )
        for n in range(200)
    ]
    rows.append(job("repost", description=f"{rows[7]['description']} again"))
    candidate_counts = []

    def join_spy(pairs, shingle_sets, *args, original=similarity.counted_join):
        if "match_shingles" in shingle_sets.columns:
            candidate_counts.append(shingle_sets.count())
        return original(pairs, shingle_sets, *args)

    monkeypatch.setattr(similarity, "counted_join", join_spy)
    assert to_tuple_set(
        similarity.find_near_duplicates(create_df(session, "jobs", rows))
    ) == {("repost", "007", 28 / 29)}
    assert candidate_counts == [1]


def test_continuous_sync_republishes_only_after_a_change(
    session, shuffles, tmp_path, monkeypatch
):
    warehouse = make_seeded_warehouse(session, tmp_path)
    published_versions = []

    def fake_run_stream(*args):
        for iteration in range(3):
            if iteration == 2:
                assert count_full_row_shuffles(shuffles) == (0, 0)
                warehouse.table("jobs").replace(
                    warehouse.read("jobs").filter("id != '0'")
                )
            args[-1]()
            published_versions.append(warehouse.table("published_jobs").latest().number)

    monkeypatch.setattr(streaming, "run_stream", fake_run_stream)
    assert streaming.continuous_sync(warehouse, now=NOW).rows.count() == 39
    assert published_versions == [1, 1, 2]


def test_initial_sync_shuffles_items_once_and_no_stored_rows(
    session, shuffles, tmp_path
):
    assert sync.sync(make_seeded_warehouse(session, tmp_path), NOW).rows.count() == 60
    assert count_full_row_shuffles(shuffles) == (0, 1)


def test_single_feed_sync_does_not_shuffle_stored_rows(session, shuffles, tmp_path):
    assert (
        sync.sync(
            make_seeded_warehouse(session, tmp_path),
            NOW,
            "careerjet",
            track_changes=True,
        ).rows.count()
        == 41
    )
    assert count_full_row_shuffles(shuffles) == (0, 1)


def test_large_row_group_is_bucketed_in_parallel_without_extra_files(
    session, shuffles, tmp_path, monkeypatch
):
    table = make_warehouse(
        session, tmp_path, jobs=[job(str(n)) for n in range(4000)]
    ).table("jobs")
    monkeypatch.setattr(
        buckets,
        "BUCKET_BYTES",
        (tmp_path / "data" / "jobs.parquet").stat().st_size // 4 + 1,
    )
    with staging(session) as stage:
        bucketed_df = table.with_dealt_seed(stage).read()
        writer_tasks = index_by_key(
            bucketed_df.selectExpr(
                "id", "regexp_extract(input_file_name(), '/part-([0-9]+)') as task"
            )
        )
        assert len(bucketed_df.inputFiles()) == table.buckets.count
    assert set(writer_tasks) == {str(n) for n in range(4000)} and not shuffles
    assert max(Counter(row["task"] for row in writer_tasks.values()).values()) < 1200


def test_sync_sorts_cleaned_rows_only_on_write_unless_lookups_exceed_hash_limit(
    session, tmp_path, monkeypatch
):
    sorts = capture_operator_input_columns("Sort", session, monkeypatch)

    def write_changes(*args, original=sync.write_changes):
        sorts.clear()
        return original(*args)

    def run_sync(folder: str) -> dict:
        return index_by_key(
            sync.sync(
                make_seeded_warehouse(session, tmp_path / folder),
                NOW,
                "adzuna",
                track_changes=True,
            ).rows
        )

    monkeypatch.setattr(sync, "write_changes", write_changes)
    hash_join_rows = run_sync("hashed")
    assert len(hash_join_rows) == 60 and not count_shuffles_with_columns(
        sorts, "description"
    )
    monkeypatch.setattr(buckets, "MAX_HASHED_ROWS", 0)
    assert run_sync("sorted") == hash_join_rows and count_shuffles_with_columns(
        sorts, "description"
    )


def test_first_micro_batch_does_not_shuffle_stored_rows(session, shuffles, tmp_path):
    warehouse = make_seeded_warehouse(session, tmp_path)
    streaming.merge_batch(warehouse, warehouse.read("feed_items"))
    assert warehouse.read("jobs").count() == 60
    assert count_full_row_shuffles(shuffles) == (0, 1)


def test_legacy_sync_does_not_shuffle_stored_rows(session, shuffles, tmp_path):
    assert (
        sync.legacy_sync(make_seeded_warehouse(session, tmp_path), NOW).rows.count()
        == 61
    )
    assert count_full_row_shuffles(shuffles) == (0, 1)


def test_legacy_sync_merges_only_stored_rows_with_incoming_matches(
    session, tmp_path, monkeypatch
):
    merge_calls = []

    def merge_spy(jobs, updates, original=upsert.merge_touched):
        merge_calls.append(
            (set(index_by_key(jobs.select("id"))), "Sort" in get_query_plan(jobs))
        )
        return original(jobs, updates)

    monkeypatch.setattr(upsert, "merge_touched", merge_spy)
    warehouse = make_seeded_warehouse(session, tmp_path)
    matched_ids = {str(n) for n in range(20, 40)}
    assert sync.legacy_sync(warehouse, NOW).rows.count() == 61
    assert merge_calls == [(matched_ids, False)]
    assert (
        set(
            index_by_key(
                warehouse.read("legacy_origins")
                .filter("origin is not null")
                .select("origin.id")
            )
        )
        == matched_ids
    )


def test_fit_ranking_bounds_partition_size_for_many_subscribers(spark):
    subscribers = spark.range(30_000, numPartitions=1).selectExpr(
        "id as subscriber_id",
        "true as is_active",
        "array('state') as gov_levels",
        "array('legal') as func_areas",
    )
    ranked_df = preferences.rank_by_fit_score(
        subscribers, create_df(spark, "jobs", [job("a")]), NOW
    )
    partition_sizes = index_by_key(
        ranked_df.selectExpr("spark_partition_id() as task").groupBy("task").count(),
        "task",
        "count",
    ).values()
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) <= 5_000
