"""Labelled training samples and the holdout split for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from civicroles.llm.corpus import bounded_sample, select_texts
from civicroles.session import checkpoint

NUM_FOLDS = 5
MAX_TRAINING_ROWS = 20_000


def is_held_out() -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is divisible by ``NUM_FOLDS``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents outside the holdout fold.

    Labels come from ``labels[label_col]`` and must be 0 or 1. Other values, null ids and ids with
    conflicting labels are ignored. For duplicate ids, the lexicographically greatest text is used.
    Sampling is by a hash of the id, so it does not depend on row order or partitioning.
    """
    texts = select_texts(docs)
    eligible = checkpoint(
        labels.select(
            col("doc_id").cast("long").alias("doc_id"),
            col(label_col).try_cast("int").alias("label"),
        )
        .filter(col("label").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("rival"))
        .filter("label = rival")
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = texts.join(
        broadcast(bounded_sample(eligible, "doc_id", max_rows)), "doc_id"
    )
    return checkpoint(
        sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
