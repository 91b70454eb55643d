"""Tests for table contents after each type of write, including failed writes."""

from functools import partial
from itertools import repeat
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from civicroles.operators.frames import replace_rows
from civicroles.session import get_shared_dir
from civicroles.sources import buckets, tables, vocabulary
from civicroles.sources.files import Files
from civicroles.sources.scratch import staging
from civicroles.sources.tables import StaleWriteError, Table
from civicroles.sources.warehouse import Warehouse
from tests.support import create_df, job, index_by_key, make_warehouse

SCHEMA = "id string, n int"


def read_values_by_id(table: Table) -> dict:
    return index_by_key(table.read(), column="n")


def upsert(table: Table, *rows):
    return table.merge(
        create_df(table.spark, SCHEMA, rows), partial(replace_rows, key=["id"])
    )


def create_range_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("string(id) as id", "0 as n")


def test_writes_build_on_seed_without_modifying_it(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    create_df(spark, SCHEMA, [("a", 1)]).write.parquet(seed_path)
    table = Table(spark, str(tmp_path / "table"), SCHEMA, seed=seed_path)
    table.append(create_df(spark, SCHEMA, [("b", 2)]))
    result = table.replace(
        table.read().withColumn("n", col("n") * 10), "tenfold", {"total": F.sum("n")}
    )
    table.append(create_df(spark, SCHEMA, [("c", 3)]))

    assert read_values_by_id(table) == {"a": 10, "b": 20, "c": 3}
    assert result.metrics == table.written("tenfold").metrics == {"total": 30}
    assert index_by_key(spark.read.parquet(seed_path), column="n") == {"a": 1}


@pytest.mark.parametrize(
    "layout", [{}, {"bucket_by": ["id"]}, {"partition_by": ["id"]}], ids=str
)
def test_failed_or_rejected_write_preserves_existing_rows(spark, tmp_path, layout):
    table = Table(spark, str(tmp_path), SCHEMA, **layout)
    table.replace(create_df(spark, SCHEMA, [("a", 1)]))

    def reject_write(_):
        raise ValueError("refused")

    with pytest.raises(Exception, match="broken row"):
        table.replace(
            table.read().withColumn("n", raise_error("broken row").cast("int"))
        )
    with pytest.raises(ValueError, match="refused"):
        table.replace(create_df(spark, SCHEMA, [("a", 2)]), check=reject_write)
    assert read_values_by_id(table) == {"a": 1}
    table.replace(create_df(spark, SCHEMA, [("a", 3)]))
    assert read_values_by_id(table) == {"a": 3}


def test_merge_rewrites_only_affected_buckets_and_deletes_no_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a folder's name"), SCHEMA, bucket_by=["id"])
    table.replace(create_range_df(spark, 500))
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*.parquet"))
    upsert(table, ("7", 1))
    assert len(files_before) == table.buckets.count
    assert (
        len(
            {
                Path(file).parent
                for file in set(table.read().inputFiles())
                - set(snapshot_df.inputFiles())
            }
        )
        == 1
    )
    upsert(table, ("8", 2), ("new", 3))
    upsert(table)

    assert read_values_by_id(table) == {str(i): 0 for i in range(500)} | {
        "7": 1,
        "8": 2,
        "new": 3,
    }
    assert files_before < set(tmp_path.rglob("*.parquet")) and set(
        index_by_key(snapshot_df, column="n").values()
    ) == {0}
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_merge_can_move_rows_between_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by=["id"])
    upsert(table, ("a", 1), ("b", 2))
    table.merge(
        create_df(spark, SCHEMA, [("a", 0)]),
        lambda existing_df, _: existing_df.withColumn("id", lit("c")),
    )
    assert read_values_by_id(table) == {"b": 2, "c": 1}
    assert index_by_key(
        table.touched_by(create_df(spark, SCHEMA, [("b", 0), ("z", 0)])), column="n"
    ) == {"b": 2}


def test_rebucket_increases_bucket_count_when_table_grows(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), SCHEMA, bucket_by=["id"])
    table.replace(create_range_df(spark, 500))
    initial_bucket_count = table.buckets.count
    monkeypatch.setattr(
        buckets,
        "BUCKET_BYTES",
        Files(spark, str(tmp_path)).size(str(tmp_path)) // (3 * initial_bucket_count),
    )
    assert table.rebucket().metrics == {"buckets": 4 * initial_bucket_count}
    upsert(table, ("7", 1))
    assert table.buckets.count == 4 * initial_bucket_count
    assert read_values_by_id(table) == {str(i): int(i == 7) for i in range(500)}


def test_stale_merge_or_append_cannot_overwrite_concurrent_write(spark, tmp_path):
    for write in (
        upsert,
        lambda table, row: table.append(create_df(spark, SCHEMA, [row])),
    ):
        stale_writer, concurrent_writer = (
            Table(spark, str(tmp_path / write.__name__), SCHEMA, partition_by=["id"])
            for _ in range(2)
        )
        stale_writer.read_or_empty()
        write(concurrent_writer, ("a", 1))
        with pytest.raises(StaleWriteError):
            write(stale_writer, ("b", 2))
        write(stale_writer, ("b", 2))
        assert read_values_by_id(concurrent_writer) == {"a": 1, "b": 2}


def test_partitioned_appends_read_as_one_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by=["id"])
    for rows in ([("a", 1)], [], [("b", 2)]):
        table.append(create_df(spark, SCHEMA, rows))
    assert read_values_by_id(table) == {"a": 1, "b": 2}


def test_data_sizes_includes_only_data_files(spark, tmp_path):
    create_df(spark, SCHEMA, [("a", 1), ("b", 2)]).write.partitionBy("id").parquet(
        str(tmp_path / "rows")
    )
    part_files = sorted(tmp_path.rglob("*.parquet"))
    fs = Files(spark, str(tmp_path))
    assert sorted(fs.data_sizes(str(tmp_path))) == sorted(
        file.stat().st_size for file in part_files
    )
    assert list(fs.data_sizes(str(part_files[0]))) == [part_files[0].stat().st_size]


def test_large_and_tiny_inputs_are_not_repartitioned(spark):
    df = create_df(spark, SCHEMA, [("a", 1)])
    for sizes in (repeat(tables.ROW_GROUP_BYTES), [2**50], [100]):
        assert tables.repartition_small_input(df, sizes) is df
    assert (tables.repartition_small_input(df, [tables.ROW_GROUP_BYTES]) is df) == (
        spark.sparkContext.defaultParallelism == 1
    )


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="jobs.parquet"):
        Warehouse(spark, tmp_path).read("jobs")


def test_dry_run_writes_only_to_shared_dir(spark, tmp_path):
    data_dir = make_warehouse(spark, tmp_path, jobs=[job("a")]).data_dir
    paths_before = sorted(Path(data_dir).rglob("*"))
    dry_run_warehouse = Warehouse(spark, data_dir)
    assert (
        dry_run_warehouse.table("jobs")
        .replace(dry_run_warehouse.read("jobs"))
        .path.startswith(get_shared_dir(spark))
    )
    assert sorted(Path(data_dir).rglob("*")) == paths_before


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_shared_dir_is_required_for_writes_but_not_reads(spark, tmp_path, monkeypatch):
    data_dir = make_warehouse(spark, tmp_path, jobs=[job("a")]).data_dir
    monkeypatch.setattr(
        "civicroles.sources.warehouse.has_shared_folder", lambda _: False
    )
    cluster_warehouse = Warehouse(spark, data_dir)
    assert list(index_by_key(cluster_warehouse.read("jobs"))) == ["a"]
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cluster_warehouse.report("copy", cluster_warehouse.read("jobs"))


def test_shared_dir_defaults_to_spark_temp_dir_in_local_mode(spark):
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    assert get_shared_dir(SimpleNamespace(conf={}, sparkContext=context)).startswith(
        SparkFiles.getRootDirectory()
    )


def test_oversized_vocabulary_is_rejected_not_truncated(spark):
    with pytest.raises(ValueError, match="vocabulary"):
        vocabulary.collect_vocabulary(spark.range(vocabulary.MAX_VOCABULARY_ROWS + 1))


def test_staging_deletes_only_staged_files_on_exit(spark):
    fs = Files(spark, get_shared_dir(spark))
    names_before = fs.names(get_shared_dir(spark))
    with pytest.raises(ZeroDivisionError), staging(spark) as stage:
        [file] = stage(create_df(spark, SCHEMA, [("a", 1)])).inputFiles()
        assert fs.exists(file)
        raise ZeroDivisionError
    assert not fs.exists(file)
    assert set(names_before) <= set(fs.names(get_shared_dir(spark)))
