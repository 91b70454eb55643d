"""Queries that run each operator on a full table in a data directory, reducing texts and token ids to digests."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lower, lpad, sha2, size, transform

from civicroles.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    infilling,
    line_dedup,
    packing,
    personal_data,
    quality,
    simhash,
    toxicity,
)
from civicroles.llm.corpus import read_table
from civicroles.llm.labelled import is_held_out
from civicroles.llm.secret_scan import RULES, SecretScanner
from civicroles.llm.token_counts import count_tokens
from civicroles.llm.vocabularies import resolve_tokenizer_path

CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained after deduplicating on whitespace-normalised text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.QualityModel.train(docs, read_table(spark, data_dir, "labels"))
    return _predictions(model.score(docs), quality.THRESHOLD)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity 0.9 or higher and its near-duplicate cluster."""
    # Read directly: the table is scanned several times, and each scan would repeat the small-file repartition.
    return embedding_dedup.find_near_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped per document and a digest of the remaining text."""
    return line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents")
    ).selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256) as kept_sha256")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all credential spans per document, with counts and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    return _summarize_spans(SecretScanner.train(docs).scan(docs), RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 1,024-token sequences."""
    return packing.build_manifest(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.ToxicityModel.train(docs, read_table(spark, data_dir, "labels"))
    return _predictions(model.score(docs), toxicity.THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII and revealing terms per document, with a digest of the redacted text."""
    sanitised = personal_data.sanitise(read_table(spark, data_dir, "documents"))
    return _summarize_spans(
        sanitised, personal_data.RULES, sha2("text", 256).alias("sanitised_sha256")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with digests of the output and restored text."""
    examples = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(infilling.restore_text(), 256),
    }
    return examples.withColumns(digests).drop("output")


def _summarize_spans(
    annotated_docs: DataFrame, rule_kinds: Collection[str], *extra_cols: Column
) -> DataFrame:
    """Return per-document span counts for ``rule_kinds``, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return annotated_docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *extra_cols,
    )


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
