"""Streaming queries. Each runs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from civicroles.queries import AS_OF
from civicroles.sources.warehouse import DataLocation, Warehouse
from civicroles.streaming import sync, views


def stream_sync(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Upsert daily feed items as they arrive and return the resulting jobs table."""
    return sync.stream_sync(Warehouse.of(spark, data)).select(
        "source",
        "source_id",
        "title",
        "organization",
        "organization_type",
        "location_state",
        "employment_type",
        "salary_max",
        "closing_date",
        "sector",
        "is_entry_level",
        "is_active",
        "created_at",
    )


def continuous_sync(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Upsert items as they arrive, publish a cleaned table and return metrics per feed and run."""
    return sync.continuous_sync(Warehouse.of(spark, data), now=AS_OF).reports[
        "run_yields"
    ]


def stream_dedup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate postings within each run, keeping the first fetch."""
    return views.first_fetches(Warehouse.of(spark, data))


def stream_feed_volume(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count items, duplicate deliveries and malformed payloads per feed and hour."""
    return views.feed_volume(Warehouse.of(spark, data))


def stream_best_source(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Keep one posting per opening, replacing it when one arrives from a higher-priority source."""
    return views.kept_postings(Warehouse.of(spark, data))


def stream_level_top_picks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Maintain the digest's top 10 postings per government level as postings arrive and change."""
    return views.level_top_picks(Warehouse.of(spark, data), AS_OF)
