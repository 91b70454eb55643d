"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
Nulls, duplicate rows and extra columns pass through unless a stage says otherwise, texts are
processed in full, and empty input produces empty output.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, crc32, inline, length, when

from civicroles.llm import line_dedup, packing, simhash
from civicroles.llm.corpus import read_table
from civicroles.llm.quality import QualityModel
from civicroles.llm.queries import PACKING_TOKENIZER
from civicroles.llm.secret_scan import SecretScanner
from civicroles.llm.vocabularies import resolve_tokenizer_path
from civicroles.session import build_session
from civicroles.sources.scratch import staging
from civicroles.sources.tables import Table, Written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. Without labels, keep all rows."""
    model = QualityModel.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.keep(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines. A document whose lines are all removed is kept with empty text."""
    return _apply_text_edits(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, the one with the smallest id. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return _apply_text_edits(SecretScanner.train(docs).redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into pieces of token ``ids`` and assign them to 1,024-token sequences.

    An empty or null text becomes a single end-of-sequence token.
    """
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark) as materialize:
        for _, stage_fn in STAGES[:-1]:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        # Packing checkpoints its pieces, so the result stays valid after the staged documents are deleted.
        return pack_sequences(spark, docs, sf_dir)


def build(
    spark: SparkSession, sf_dir: str, output: str, run_name: str
) -> dict[str, Written]:
    """Like ``run``, but save each stage's output documents, the packed pieces and the token id sequences.

    Each is written as a table under ``output`` with its row count in the ``rows`` metric. Rerunning with the
    same ``run_name`` resumes after the last committed table, so use a new name when the input changes.
    """
    df = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage_fn in [
        *STAGES[:-1],
        ("pieces", pack_sequences),
        ("sequences", _assemble_sequences),
    ]:
        table = Table(spark, f"{output}/{name}")
        result = table.written(run_name) or table.replace(
            stage_fn(spark, df, sf_dir), run_name, {"rows": count("*")}
        )
        df, results[name] = result.rows, result
    return results


def main() -> None:
    """Run ``build`` from the command line, and print one line of JSON per table."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the resulting tables")
    parser.add_argument(
        "run_name", help="a new name, or that of a stopped run to resume"
    )
    args = parser.parse_args()
    for name, result in build(
        build_session(), args.data, args.output, args.run_name
    ).items():
        print(json.dumps({"table": name, "path": result.path, **result.metrics}))


def _assemble_sequences(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    return packing.assemble_sequences(pieces)


def _apply_text_edits(edited_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, applying the edited ``text`` and updating any ``n_chars`` where the text changed."""
    row_schema = edited_df.schema["row"].dataType
    text_changed = col("text") != col("row.text")
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    return edited_df.select(
        inline(array(when(text_changed, updated_row).otherwise(col("row"))))
    )


if __name__ == "__main__":
    main()
