"""Query plan properties that matter on a cluster: pruning, shuffles and partition balance under key skew."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import asc_nulls_last, col, count, desc, spark_partition_id

from civicroles.operators import cleanup, dedup, ingest, ranking, search, skew, upsert
from civicroles.plans import maintenance
from civicroles.queries import board, digest, feeds, reports
from civicroles.sources.buckets import Buckets
from civicroles.sources.feeds import ALL_FEEDS
from civicroles.sources.warehouse import Warehouse
from tests.support import NOW, assert_same_rows, index_by_key, get_query_plan, records

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE and automatic broadcast joins disabled, to simulate plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


@pytest.fixture(scope="module")
def warehouse(session, small_dir):
    return Warehouse(session, small_dir)


@pytest.fixture(scope="module")
def skewed(session):
    """Return a DataFrame where a third of the rows have key 0, a third a null key and the rest unique keys."""
    return session.range(NUM_ROWS).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then id end as key"
    )


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def capture_write_plans(monkeypatch) -> list[str]:
    """Patch Buckets.write and return a list that collects the query plan of each subsequent write."""
    plans = []

    def write_spy(self, rows, path, original=Buckets.write):
        plans.append(get_query_plan(rows))
        original(self, rows, path)

    monkeypatch.setattr(Buckets, "write", write_spy)
    return plans


def get_largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in records(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_post_sync_cleanup_does_not_rescan_descriptions(warehouse):
    cleaned_df = maintenance.apply_post_sync_cleanup(
        warehouse, warehouse.read("jobs"), NOW
    )
    scans = re.findall(
        r"ReadSchema: .*",
        get_query_plan(cleaned_df.select("id", "organization_type", "is_active")),
    )
    assert scans and not any("description" in scan for scan in scans)


def test_group_aggregates_spread_hot_key_across_partitions(skewed):
    aggregated_df = skew.with_group_aggregates(
        skewed, ["key"], {"rows": skew.count_aggregate()}, "id"
    )
    third = NUM_ROWS // 3
    assert index_by_key(aggregated_df.groupBy("rows").count(), "rows", "count") == {
        third: third,
        1: third,
        None: third,
    }
    assert get_largest_partition_fraction(aggregated_df) < 0.1


def test_final_aggregation_of_hot_key_receives_one_partial_per_salt(session):
    df = session.range(NUM_ROWS, numPartitions=60).selectExpr("id", "0 as key")
    aggregates = {
        "values_received": skew.Figure(count("*"), count),
        "rows": skew.count_aggregate(),
    }
    aggregated_df = (
        skew.with_group_aggregates(df, ["key"], aggregates, "id")
        .select(*aggregates)
        .distinct()
    )
    assert records(aggregated_df) == [
        {"values_received": 24 * skew.SALTS_PER_PARTITION, "rows": NUM_ROWS}
    ]


def test_salted_join_matches_plain_join_and_balances_partitions(session, skewed):
    lookup_df = session.range(20).selectExpr("id div 2 as key", "id as value")
    for how in ("inner", "left"):
        salted_df = skew.salted_join(skewed, lookup_df, ["key"], "id", how)
        plain_df = skewed.join(lookup_df, "key", how)
        assert (
            salted_df.exceptAll(plain_df).isEmpty()
            and salted_df.count() == plain_df.count()
        )
        assert (
            get_largest_partition_fraction(salted_df)
            < 0.15
            < get_largest_partition_fraction(plain_df)
        )


def test_row_numbers_and_running_totals_span_partitions(skewed):
    order_by = [asc_nulls_last("key"), desc("id")]
    sorted_ids = sorted(
        range(NUM_ROWS), key=lambda row_id: ((0, row_id, NUM_ROWS)[row_id % 3], -row_id)
    )
    numbered_df = ranking.with_row_number(skewed, order_by)
    assert index_by_key(numbered_df, "pos", "id") == dict(enumerate(sorted_ids, 1))
    assert get_largest_partition_fraction(numbered_df) < 0.1
    totals_df = ranking.with_running_total(skewed, order_by, col("id"), "total")
    assert index_by_key(totals_df, column="total") == dict(
        zip(sorted_ids, accumulate(sorted_ids))
    )


def test_all_feeds_share_one_scan_and_one_shuffle(warehouse):
    screened_df = ingest.screen_items(
        warehouse.read("feed_items"), ALL_FEEDS, warehouse.keywords.public
    )
    assert get_query_plan(screened_df).count("from_xml(") == sum(
        feed.is_rss for feed in ALL_FEEDS
    )
    postings_df = ingest.to_postings(
        ingest.deduplicate_listings(screened_df),
        ALL_FEEDS,
        warehouse.keywords.org_types(),
        warehouse.states,
    )
    operators = get_plan_operators(postings_df)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.fixture(scope="module")
def bucketed(session, small_dir):
    warehouse = Warehouse(session, small_dir)
    maintenance.rebucket(warehouse)
    return warehouse


def shuffles_stored_rows(plan: str) -> bool:
    """Return whether the plan shuffles stored job rows, identified by experience_level, which no feed provides."""
    return bool(re.search(r"\) Exchange\nInput .*experience_level", plan))


@pytest.mark.parametrize("one_in", [1, 1000])
def test_merge_of_any_size_does_not_shuffle_stored_rows(bucketed, monkeypatch, one_in):
    incoming_df = bucketed.read("incoming_jobs").filter(f"row_no % {one_in} = 0")
    plans = capture_write_plans(monkeypatch)
    bucketed.table("jobs").with_all_columns().merge(
        upsert.deduplicate_incoming(incoming_df), upsert.merge_runs
    )
    [plan] = plans
    assert "Bucketed: true" in plan and not shuffles_stored_rows(plan)
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert (
        len(bucketed.read("jobs").inputFiles()) == bucketed.table("jobs").buckets.count
    )


def test_step_prunes_columns_and_rewrites_only_changed_buckets(
    session, small_dir, monkeypatch
):
    warehouse = Warehouse(session, small_dir)
    scans = []
    single_run_df = maintenance.expire(Warehouse(session, small_dir), NOW).rows
    expired_jobs = (
        single_run_df.filter("expired")
        .orderBy(desc("closing_date"), "id")
        .select("id", "closing_date")
        .toArrow()
    )
    maintenance.expire(warehouse, expired_jobs["closing_date"][0].as_py())

    def count_rewritten_buckets(step) -> int:
        files_before = set(warehouse.read("jobs").inputFiles())
        assert step(warehouse, NOW).metrics["total_rows"] == single_run_df.count()
        return len(
            {
                file.rpartition("/")[0]
                for file in set(warehouse.read("jobs").inputFiles()) - files_before
            }
        )

    def parquet_spy(self, path, original=DataFrameWriter.parquet):
        scans.extend(re.findall("ReadSchema: .*", get_query_plan(self._df)))
        original(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    latest_expired_df = single_run_df.filter(
        col("expired")
        & (col("closing_date") == expired_jobs["closing_date"][0].as_py())
    )
    expected = (
        latest_expired_df.select(warehouse.table("jobs").buckets.number())
        .distinct()
        .count()
    )
    assert [count_rewritten_buckets(maintenance.expire) for _ in range(2)] == [
        expected,
        0,
    ]
    assert scans and not re.search("title|description|raw_data", "".join(scans))
    assert_same_rows(
        records(warehouse.read("jobs")),
        records(single_run_df.drop("expired", "deactivated_by")),
    )


def test_cleanup_with_many_duplicates_does_not_shuffle_bucketed_table(
    bucketed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    plans = capture_write_plans(monkeypatch)
    cleaned_df = maintenance.after_sync(bucketed, NOW).rows
    for plan in (*plans, get_query_plan(cleaned_df)):
        assert "SortMergeJoin" in plan and not shuffles_stored_rows(plan)
    assert_same_rows(
        records(bucketed.read("jobs")),
        records(cleaned_df.select(bucketed.read("jobs").columns)),
    )


def test_post_sync_cleanup_reads_stored_files_without_shuffling_full_rows(warehouse):
    reference_data = warehouse.states, warehouse.cleanup_rules, warehouse.sector_rules
    cleaned_df = cleanup.after_sync(warehouse.read("jobs"), NOW, *reference_data)
    assert cleaned_df.inputFiles() == warehouse.read("jobs").inputFiles()
    assert "Exchange" not in get_plan_operators(cleaned_df)


def test_legacy_post_sync_cleanup_does_not_shuffle(warehouse):
    cleaned_df = cleanup.run_legacy_post_sync_cleanup(
        warehouse.read("jobs"), NOW, warehouse.states, warehouse.cleanup_rules
    )
    assert set(get_plan_operators(cleaned_df)) <= {"Scan", "ColumnarToRow", "Project"}
    assert get_query_plan(cleaned_df).count("lower(description") == 1


def test_adaptive_join_broadcasts_only_small_lookups(session, skewed, monkeypatch):
    lookup_df = session.range(20).selectExpr("id as key", "id as value")
    broadcast_join_df = skew.adaptive_join(skewed, lookup_df, ["key"], "id")
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    shuffle_join_df = skew.adaptive_join(skewed, lookup_df, ["key"], "id")
    assert "Exchange" not in get_plan_operators(broadcast_join_df)
    assert (
        "BroadcastExchange" not in get_plan_operators(shuffle_join_df)
        and get_largest_partition_fraction(shuffle_join_df) < 0.15
    )
    assert_same_rows(records(shuffle_join_df), records(broadcast_join_df))


def test_dedup_with_few_duplicates_does_not_shuffle_table(warehouse, monkeypatch):
    broadcast_join_df = dedup.dedup_by_opening(warehouse.read("jobs"))
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    shuffle_join_df = dedup.dedup_by_opening(warehouse.read("jobs"))
    assert "Exchange" not in get_plan_operators(broadcast_join_df)
    assert "BroadcastExchange" not in get_plan_operators(shuffle_join_df)
    assert_same_rows(records(shuffle_join_df), records(broadcast_join_df))


def test_filters_are_pushed_down_to_scan(warehouse):
    matches_df = search.filter_postings(
        warehouse.read("jobs"), board.ILLINOIS_HEALTH_FILTERS, warehouse.states
    )
    [pushed_filters] = re.findall("PushedFilters: .*", get_query_plan(matches_df))
    assert all(
        column in pushed_filters
        for column in ("is_active", "sector", "location_state", "organization_type")
    )


@pytest.mark.parametrize(
    "query",
    [
        board.search_page,
        board.search_facet_counts,
        digest.digest_top_picks,
        digest.preference_top_picks,
        feeds.harvest_coverage,
        feeds.infer_sector,
        reports.job_stats,
        reports.source_overlap,
        reports.approx_distinct_counts,
    ],
    ids=lambda query: query.__name__,
)
def test_query_avoids_large_text_columns_cross_joins_and_python_udfs(
    session, warehouse, query
):
    plan = get_query_plan(query(session, warehouse))
    assert not re.search("ReadSchema: .*(description|payload|raw_data)", plan)
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_counted_join_matches_plain_join_and_salts_only_hot_keys(
    session, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    lookup_df = session.range(20).selectExpr("int(id div 2) as key", "id as value")
    assert (
        2 / 3
        <= skewed.filter(skew.is_hot_key(skewed, ["key"])).count() / NUM_ROWS
        < 0.67
    )
    for how in ("inner", "left"):
        counted_df = skew.counted_join(skewed, lookup_df, ["key"], "id", how)
        plain_df = skewed.join(lookup_df, "key", how)
        assert (
            counted_df.exceptAll(plain_df).isEmpty()
            and counted_df.count() == plain_df.count()
        )
        assert (
            get_largest_partition_fraction(counted_df)
            < 0.15
            < get_largest_partition_fraction(plain_df)
        )
