"""End-to-end tests that each stage's output feeds the next. The low-quality texts and credentials are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from civicroles.llm import packing
from civicroles.llm.queries import PACKING_TOKENIZER
from civicroles.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import DOCUMENTS_SCHEMA, prose
from tests.support import create_arrow_table, create_df, records, to_tuple_set

FOOTER = "All rights in these invented words are reserved by nobody."


def test_removes_injected_defects_and_packs_clean_documents_unchanged(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 80) for doc_id in range(60)} | {
        60: prose("long", 3000)
    }
    low_quality = {100 + i: prose(i).replace(" ", "$$$ ") for i in range(20)}
    injected = {
        **{doc_id: f"{clean[doc_id]}\n{FOOTER}" for doc_id in range(5)},
        7: f"{clean[7]} password=a1b2c3d4e5 it ends.",
        119: f"{low_quality[119]}\n{FOOTER}",
        200: clean[9],
        201: clean[60] + " More.",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, (clean | low_quality | injected).items()),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id long, quality int", labels),
        tmp_path / "labels.parquet",
    )

    expected = clean | {4: injected[4], 7: f"{clean[7]} [REDACTED] it ends."}
    manifest_df = packing.build_manifest(
        create_df(spark, DOCUMENTS_SCHEMA, expected.items()),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    assert to_tuple_set(
        corpus_pipeline.run(spark, str(tmp_path)).select(manifest_df.columns)
    ) == to_tuple_set(manifest_df)


def test_run_output_contains_all_token_ids(spark, tmp_path, monkeypatch):
    texts = {1: prose(1), 2: prose("long", 3000), 3: ""}
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, texts.items()),
        tmp_path / "documents.parquet",
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in texts.items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            packing.EOS_TOKEN_ID,
        ]


def test_updates_n_chars_only_for_modified_text(spark):
    docs = create_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, n_chars long",
        [(1, "é token=abcdef", 14), (2, "untouched", None)],
    )
    assert sorted(
        tuple(row.values())
        for row in records(corpus_pipeline.redact_secrets(spark, docs, ""))
    ) == [
        (1, "é [REDACTED]", 12),
        (2, "untouched", None),
    ]


def test_build_resumes_after_failure_and_packs_retained_documents(
    spark, tmp_path, monkeypatch
):
    texts = {1: prose(1), 2: prose(2)}
    calls = []
    output_dir = str(tmp_path / "output")
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, texts.items()),
        tmp_path / "documents.parquet",
    )

    def keep_first_doc_on_first_call(spark, docs, data_dir):
        calls.append("filter")
        return docs.filter("doc_id = 1" if len(calls) == 1 else "doc_id < 0")

    def fail_once(spark, docs, data_dir):
        calls.append("flaky")
        if calls.count("flaky") == 1:
            raise OSError("the job is stopped")
        return docs

    stages = [
        ("filter", keep_first_doc_on_first_call),
        ("flaky", fail_once),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(OSError):
        corpus_pipeline.build(spark, str(tmp_path), output_dir, "monday")
    resumed_run = corpus_pipeline.build(spark, str(tmp_path), output_dir, "monday")
    assert calls == ["filter", "flaky", "flaky"]
    assert [stage_output.metrics for stage_output in resumed_run.values()] == [
        {"rows": 1}
    ] * 4

    ids = (
        Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
        .encode(texts[1], add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(resumed_run["sequences"].rows.first().ids, "<u4").tolist() == [
        *ids,
        packing.EOS_TOKEN_ID,
    ]

    empty_run = corpus_pipeline.build(spark, str(tmp_path), output_dir, "tuesday")
    assert [stage_output.metrics for stage_output in empty_run.values()] == [
        {"rows": 0}
    ] * 4
