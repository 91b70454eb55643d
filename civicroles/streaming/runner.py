"""Helpers for reading a landing directory as a stream and running streaming queries against a warehouse.

Late rows are never dropped, and streaming state stays bounded: anything needed permanently is stored
in the stream's target table. Sinks are idempotent, either upserting by key or tracking batch ids,
so replaying a batch after a restart has no effect.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming.listener import StreamingQueryProgress

from civicroles.operators.frames import create_literal_df
from civicroles.session import is_local_mode, temporary_defaults
from civicroles.sources.files import Files
from civicroles.sources.schemas import SCHEMAS
from civicroles.sources.tables import repartition_small_input
from civicroles.sources.warehouse import Warehouse

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BATCH_LOG_SCHEMA = """
    batch_no bigint, started_at timestamp, seconds double, landed_rows bigint, oldest_run date, newest_run date,
    state_rows bigint, evicted_rows bigint"""


@dataclass(frozen=True)
class Intake:
    """The landing directory, read options and trigger settings of a file stream."""

    folder: str | None = None
    """The landing directory. Defaults to the input table in the warehouse's data directory."""
    files_per_batch: int | None = None
    interval: str | None = None
    """The processing-time trigger interval, e.g. '1 minute'. By default, process the available files and stop."""
    pause: float = 60
    """Seconds between runs of the periodic tasks alongside the stream: progress logging and any publishing."""
    raw: bool = False
    """Whether a sync's landing directory holds raw JSON and XML responses instead of Parquet; see ``raw_files``."""


def read_stream(
    warehouse: Warehouse,
    table_name: str,
    intake: Intake,
    *columns: str,
    heavy: bool = False,
) -> DataFrame:
    """Stream landing files with the table's declared schema, repartitioning small input if per-row work is ``heavy``.

    Pass the required ``columns`` explicitly, because Spark does not prune columns below an observation.
    """
    path = str(intake.folder or warehouse.table(table_name).seed)
    fs, (parent_dir, _, base_name) = Files(warehouse.spark, path), path.rpartition("/")
    reader = warehouse.spark.readStream.schema(SCHEMAS[table_name])
    if intake.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", intake.files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    stream_df = reader.parquet(
        f"{parent_dir or '.'}/{{{base_name}}}" if fs.is_file(path) else path
    )
    stream_df = with_batch_metrics(stream_df.select(*columns or "*"))
    return (
        repartition_small_input(stream_df, fs.data_sizes(path)) if heavy else stream_df
    )


def with_batch_metrics(stream_df: DataFrame) -> DataFrame:
    """Add observed metrics for the row count and ``run_date`` range of each micro-batch."""
    return stream_df.observe(
        "landed",
        count("*").alias("landed_rows"),
        F.min("run_date").cast("string").alias("oldest_run"),
        F.max("run_date").cast("string").alias("newest_run"),
    )


def run_stream(
    warehouse: Warehouse,
    name: str,
    updates_df: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    intake: Intake,
    periodic_task: Callable[[], object] | None = None,
) -> None:
    """Pass each batch of new or updated rows and its id to ``on_batch``, resuming from the checkpoint for ``name``.

    ``on_batch`` must evaluate its batch exactly once. While the stream runs, ``periodic_task`` is called every
    ``intake.pause`` seconds, and Spark's progress report for each batch is appended to ``stream_batches/<name>``.
    """
    trigger = (
        {"processingTime": intake.interval}
        if intake.interval
        else {"availableNow": True}
    )
    writer = (
        updates_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with temporary_defaults(warehouse.spark, _stream_defaults(warehouse.spark)):
        query = writer.start()
    try:
        while not query.awaitTermination(intake.pause):
            _log_batches(warehouse, name, query.recentProgress)
            if periodic_task:
                periodic_task()
    finally:
        query.stop()
        _log_batches(warehouse, name, query.recentProgress)


def _log_batches(
    warehouse: Warehouse, name: str, recent_progress: list[StreamingQueryProgress]
) -> None:
    """Append batches that have not been logged yet. Each write is tagged with its last batch id."""
    table = warehouse.table(f"stream_batches/{name}")
    last_logged_id = (
        int(latest_version.tag) if (latest_version := table.latest()) else -1
    )
    batches = [
        {
            "batch_no": progress.batchId,
            "started_at": progress.timestamp,
            "seconds": progress.batchDuration / 1000,
            **(
                progress.observedMetrics["landed"].asDict()
                if progress.observedMetrics
                else {"landed_rows": 0}
            ),
            "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
            "evicted_rows": sum(
                state.numRowsRemoved for state in progress.stateOperators
            ),
        }
        for progress in recent_progress
        if progress.batchId > last_logged_id and "addBatch" in progress.durationMs
    ]
    if batches:
        table.append(
            create_literal_df(warehouse.spark, batches, BATCH_LOG_SCHEMA),
            tag=str(batches[-1]["batch_no"]),
        )


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark settings that a streaming query copies at startup."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.numRecentProgressUpdates": "10000",
    }
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark cannot coalesce them as it does in a batch job.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
