"""Spark session setup and the shared checkpoint directory that jobs use to truncate lineage."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each sort, aggregation and shuffle in every task first zeroes a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Recording a Python call site for every Column costs more than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single sync generates more classes than the default codegen cache holds, and needs no isolated class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The library's results do not depend on them."""
    builder = SparkSession.builder.appName("civicroles")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def has_shared_folder(spark: SparkSession) -> bool:
    """Return whether ``get_shared_dir`` can resolve a directory."""
    return bool(_get_checkpoint_dir(spark)) or is_local_mode(spark)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to the session's temporary
    directory. Spark deletes that directory when the session stops.
    """
    if not has_shared_folder(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    shared_dir = _get_checkpoint_dir(spark) or f"{SparkFiles.getRootDirectory()}/shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that short stages do not leave cores idle.

    Waits for all steps to finish, then returns their results or raises the first error in argument order.
    """
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
