"""Test the line deduplication index, its cuckoo filters and the reversibility of incremental updates."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from civicroles.llm import line_dedup, queries, queries_sql
from civicroles.llm.cuckoo import CuckooFilter
from civicroles.llm.line_dedup import LineIndex
from civicroles.operators import skew
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    run_sql_on_documents,
)
from tests.support import (
    assert_same_rows,
    create_df,
    index_by_key,
    records,
    read_parquet_rows,
    to_tuple_set,
)


def deduplicate_lines_brute_force(
    texts: dict[int, str], min_documents: int
) -> dict[int, str]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[line].add(doc_id)
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if len(doc_ids_by_line[line]) < min_documents
            or doc_id == max(doc_ids_by_line[line])
        )
        for doc_id, text in texts.items()
    }


def test_cuckoo_filter_membership_after_insert_and_remove():
    retained_keys, removed_keys, absent_keys = np.random.default_rng(0).integers(
        2**64, size=(3, 20_000), dtype=np.uint64
    )
    cuckoo_filter = CuckooFilter(
        bytes(CuckooFilter.of(np.append(retained_keys, removed_keys)))
    )
    assert cuckoo_filter.holds(removed_keys).all()
    cuckoo_filter.remove(removed_keys)
    assert (
        len(cuckoo_filter) == len(retained_keys)
        and cuckoo_filter.holds(retained_keys).all()
    )
    assert cuckoo_filter.holds(np.append(removed_keys, absent_keys)).mean() < 1 / 2000
    assert not CuckooFilter.of(retained_keys[:3]).add(absent_keys[:20])
    with pytest.raises(KeyError):
        CuckooFilter.of(retained_keys[:3]).remove(absent_keys[:1])


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        records(queries.repeated_lines(spark, data_dir)),
        run_sql_on_documents(data_dir, queries_sql.REPEATED_LINES),
    )


def test_query_digests_match_python_reference(spark, data_dir):
    lines_by_doc = {
        row["doc_id"]: (row["text"] or "").encode().split(b"\n")
        for row in read_parquet_rows(data_dir, "documents")
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id in lines_by_doc:
        for line in lines_by_doc[doc_id]:
            doc_ids_by_line[line.strip().lower()].add(doc_id)

    def should_keep_line(line: bytes, doc_id: int) -> bool:
        key = line.strip().lower()
        return (
            len(key.decode()) < 40
            or len(doc_ids_by_line[key]) < 5
            or doc_id == max(doc_ids_by_line[key])
        )

    assert index_by_key(
        queries.repeated_lines(spark, data_dir), "doc_id", "kept_sha256"
    ) == {
        doc_id: hashlib.sha256(
            b"\n".join(line for line in doc_lines if should_keep_line(line, doc_id))
        ).hexdigest()
        for doc_id, doc_lines in lines_by_doc.items()
    }


def test_applies_key_normalization_and_thresholds_and_keeps_line_in_max_doc_id(spark):
    footer = "é" * 39 + "x"
    short_line = "é" * 39
    infrequent_line = "f" * 40
    texts = [
        f"{footer}\n{short_line}\n\t{footer[:-1]}X \r\n{infrequent_line}\n{infrequent_line}\n",
        *[f"{infrequent_line}\n{short_line}\n{footer}"] * 3,
        footer,
        f"{footer}\n{footer}\n{short_line}",
        footer.upper(),
        None,
    ]
    assert to_tuple_set(
        line_dedup.drop_repeated_lines(create_documents_df(spark, texts)).drop("row")
    ) == {
        (0, f"{short_line}\n{infrequent_line}\n{infrequent_line}\n", 6, 2),
        *((doc_id, f"{infrequent_line}\n{short_line}", 3, 1) for doc_id in (1, 2, 3)),
        (4, "", 1, 1),
        (5, texts[5], 3, 0),
        (6, texts[6], 1, 0),
        (7, "", 1, 0),
    }


def test_duplicate_rows_count_once_and_null_id_sorts_first(spark):
    rows = [
        *[(1, "twice")] * 3,
        (2, "twice"),
        (None, "thrice"),
        (3, "thrice"),
        (3, "own\nthrice"),
    ]
    deduplicated_df = line_dedup.drop_repeated_lines(
        create_df(spark, DOCUMENTS_SCHEMA, rows), min_length=1, min_documents=3
    )
    assert sorted(row["text"] for row in records(deduplicated_df)) == [
        "",
        "own\nthrice",
        "thrice",
        *["twice"] * 4,
    ]


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_incremental_inserts_and_deletes_match_full_rebuild(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    texts = {
        doc_id: "\n".join(f"line {rng.randrange(400)}" for _ in range(20))
        for doc_id in range(80)
    }
    docs = create_df(spark, DOCUMENTS_SCHEMA, texts.items())

    def assert_matches_rebuild(index, doc_ids):
        deduplicated_df = index.apply(docs.filter(docs.doc_id.isin(list(doc_ids))))
        assert index_by_key(
            deduplicated_df, "doc_id", "text"
        ) == deduplicate_lines_brute_force(
            {doc_id: texts[doc_id] for doc_id in doc_ids}, 3
        )
        filter_entry_count = sum(
            len(CuckooFilter(row["filter"])) for row in records(index.filters)
        )
        assert filter_entry_count == index.counts.filter("documents >= 3").count()

    initial_index = LineIndex.build(
        docs.filter("doc_id < 20"), min_length=1, min_documents=3
    )
    index_after_insert = initial_index.insert(docs.filter("doc_id >= 15"))
    assert_matches_rebuild(index_after_insert, range(80))
    index_after_insert.save(str(tmp_path))
    index_after_delete = LineIndex.load(spark, str(tmp_path)).delete(
        spark.range(20, 100).toDF("doc_id")
    )
    assert_matches_rebuild(index_after_delete, range(20))
    assert to_tuple_set(index_after_delete.counts) == to_tuple_set(initial_index.counts)
