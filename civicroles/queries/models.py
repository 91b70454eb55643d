"""Machine learning on the jobs table. Each ``learn_`` query trains and saves a model, then scores every row."""

from pyspark.sql import DataFrame, SparkSession

from civicroles.operators import learning, topics
from civicroles.plans import models
from civicroles.sources.warehouse import DataLocation, Warehouse


def learn_org_type(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Train on labelled postings and predict every posting's employer type to help classify the unlabelled backlog."""
    return models.train(Warehouse.of(spark, data), learning.ORG_TYPE_CLASSIFIER).rows


def learn_sector(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Predict every posting's sector so that titles with no keyword match need not fall back to the default."""
    return models.train(Warehouse.of(spark, data), learning.SECTOR_CLASSIFIER).rows


def learn_missing_salary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Predict every posting's maximum annual salary, since many postings omit it."""
    return models.train(Warehouse.of(spark, data), learning.SALARY).rows


def cluster_unknown_postings(
    spark: SparkSession, data: DataLocation, clusters: int | None = None
) -> DataFrame:
    """Cluster postings of unknown employer type by text similarity and report each cluster's top terms."""
    return topics.cluster_unknowns(Warehouse.of(spark, data).read("jobs"), clusters)
