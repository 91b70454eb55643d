"""Queries based on subscribers' saved postings and applications."""

from pyspark.sql import DataFrame, SparkSession

from civicroles.operators import engagement
from civicroles.plans import mailing, publishing
from civicroles.queries import AS_OF
from civicroles.sources.warehouse import DataLocation, Warehouse


def application_tracker(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the dashboard table of postings each subscriber saved or applied to, with their current status."""
    return publishing.write_tracker(Warehouse.of(spark, data), AS_OF).rows


def school_engagement(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count saves, applications, converted saves and cumulative sign-ups per partner school and week."""
    warehouse = Warehouse.of(spark, data)
    return engagement.compute_school_engagement(
        warehouse.read("job_actions"), warehouse.read("subscribers")
    )


def suggested_postings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Suggest ten open postings per subscriber, based on the sectors and states of their saves and applications."""
    return mailing.write_suggestions(Warehouse.of(spark, data), AS_OF).rows


def learned_matches(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Recommend ten open postings per subscriber, using embeddings learned from all saves and applications."""
    return mailing.write_matches(Warehouse.of(spark, data), AS_OF).rows


def match_recall(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute recall on held-out interactions for learned matches, suggestions and fit scores."""
    return mailing.compare_matching(Warehouse.of(spark, data), AS_OF)
