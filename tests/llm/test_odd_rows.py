"""Edge cases for all operators and stages: nulls, empty or long texts, duplicates, column conflicts, empty tables."""

from array import array
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from civicroles.llm import (
    bpe,
    corpus,
    exact_dedup,
    infilling,
    line_dedup,
    packing,
    personal_data,
    queries,
    simhash,
)
from civicroles.llm.quality import QualityModel
from civicroles.llm.secret_scan import SecretScanner
from civicroles.llm.token_counts import count_tokens
from civicroles.llm.toxicity import ToxicityModel
from civicroles.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA, prose
from tests.support import create_arrow_table, create_df, records

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, prose(0)),
    (None, None),
    *[(4, prose(1), "en", "web", 5)] * 2,
    (5, prose(2)),
    (5, prose(3)),
    (-(2**63), prose(4, 40_000)),
    (2**63 - 1, "z" * 100_000),
    (6, "x\n" * 50_000),
    (7, " " * 50_000 + "\x00😀"),
]


def create_labels_df(docs):
    return create_df(
        docs.sparkSession,
        "doc_id long, quality int, toxic int",
        [(1, 1, 0), (4, 1, 1), (5, 1, None), (None, 0, 0)],
    )


OPERATORS = {
    "token counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    ),
    "exact dedup": lambda docs: exact_dedup.find_exact_duplicates(
        docs, block_bytes=100_000
    ).drop("keep_id"),
    "quality": lambda docs: QualityModel.train(docs, create_labels_df(docs)).score(
        docs
    ),
    "round trip": lambda docs: bpe.round_trip(
        docs, resolve_tokenizer_path(queries.WORD_TOKENIZER)
    ),
    "line dedup": lambda docs: line_dedup.drop_repeated_lines(docs).drop("row"),
    "simhash": lambda docs: simhash.near_duplicates(docs).drop("component_id"),
    "secrets": lambda docs: SecretScanner.train(docs).scan(docs),
    "packing": lambda docs: packing.build_manifest(
        docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    ).filter("piece = 0"),
    "toxicity": lambda docs: ToxicityModel.train(docs, create_labels_df(docs)).score(
        docs
    ),
    "personal data": personal_data.sanitise,
    "infilling": lambda docs: infilling.fill_in_middle(docs).drop(
        "prefix_chars", "middle_chars"
    ),
}


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def rows(request):
    return request.param


@pytest.fixture(scope="module")
def docs(spark, rows):
    return (
        create_df(spark, SCHEMA, rows)
        .coalesce(2)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_non_null_result_for_every_row(docs, rows, name):
    results = records(OPERATORS[name](docs))
    expected = set(rows) if name == "exact dedup" else rows
    assert Counter(result.pop("doc_id") for result in results) == Counter(
        row[0] for row in expected
    )
    assert not any(value is None for result in results for value in result.values())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_unaffected_rows(spark, docs, rows, tmp_path, name):
    pq.write_table(create_arrow_table(SCHEMA, rows), tmp_path / "documents.parquet")
    pq.write_table(create_labels_df(docs).toArrow(), tmp_path / "labels.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert result_df.dtypes == docs.dtypes
    before, after = (
        Counter(tuple(row.values()) for row in records(df)) for df in (docs, result_df)
    )
    dropped_ids = Counter(row[0] for row in (before - after).elements())
    assert after <= before
    assert dropped_ids == Counter(
        [2, 3, None, 4] if rows and name == "simhash_near_dedup" else []
    )


def test_packing_stage_preserves_all_tokens(spark, docs, rows):
    pieces = records(corpus_pipeline.pack_sequences(spark, docs, "no folder is read"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = Counter(
        (row[0], token)
        for row in rows
        for token in [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
    )
    assert (
        Counter(
            (piece["doc_id"], token)
            for piece in pieces
            for token in array("I", piece["ids"])
        )
        == expected
    )
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(
        pieces
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("select 1 as doc_id, cast(x'61ff62' as string) as text")
    assert records(OPERATORS["token counts"](docs))[0]["n_bytes"] == len(
        "a\ufffdb".encode()
    )
    assert records(OPERATORS["line dedup"](docs))[0]["text"] == "a\ufffdb"


def test_splits_batches_by_size_without_dropping_rows(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BATCH_BYTES", 10)
    table = create_arrow_table(
        "text string", [("x" * length,) for length in (4, 4, 50, 0, 3, 9)]
    )
    assert [
        batch.num_rows for batch in corpus.split_batches_by_size(table.to_batches())
    ] == [3, 2, 1]


def test_batch_splitting_preserves_row_alignment(spark):
    texts = ["x" * (corpus.BATCH_BYTES // 3 + i) for i in range(8)] + [
        None,
        "",
        "y" * 3 * corpus.BATCH_BYTES,
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(1)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, 16 * corpus.BATCH_BYTES)
    try:
        sizes_df = corpus.map_texts_with_rows(
            docs, lambda batch: {"size": [*map(len, batch.to_pylist())]}, "size long"
        )
        sizes = dict(sizes_df.select("row.doc_id", "size").collect())
    finally:
        spark.conf.unset(config_key)
    assert sizes == {doc_id: len(text or "") for doc_id, text in enumerate(texts)}
