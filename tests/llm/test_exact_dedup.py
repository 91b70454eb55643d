"""Test that block-based deduplication groups texts if and only if they are equal."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from civicroles.llm import exact_dedup, queries, queries_sql
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    run_sql_on_documents,
)
from tests.support import assert_same_rows, create_df, records, to_tuple_set


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql_on_documents(data_dir, queries_sql.EXACT_DUPLICATES)
    assert_same_rows(records(queries.exact_duplicates(spark, data_dir)), expected)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_multilevel_grouping_is_exact_regardless_of_hash_collisions(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            exact_dedup.F, "xxhash64", lambda *_: lit(0).cast("long") + 0
        )
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "\xa0",
        *("a" * length for length in range(1, 17)),
        "a" * 15 + "b",
    ]
    texts += [
        "".join(rng.choices(["a", "é", " ", "\t\n", "\x0b"], k=rng.randrange(7)))
        for _ in range(400)
    ]
    normalized = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    group_sizes = Counter(normalized)
    groups_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, texts), block_bytes=2, frequent_values=3
    )
    assert to_tuple_set(groups_df) == {
        (
            doc_id,
            normalized.index(text),
            group_sizes[text],
            doc_id == normalized.index(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(normalized)
    }


def test_duplicate_rows_count_once_and_non_null_id_is_preferred_as_canonical(spark):
    rows = [(7, "a"), (7, "a"), (7, "b"), (None, "a"), (None, "c"), (3, "b")]
    assert to_tuple_set(
        exact_dedup.find_exact_duplicates(
            create_df(spark, DOCUMENTS_SCHEMA, rows)
        ).drop("text_sha256")
    ) == {
        (7, 7, 2, True),
        (None, 7, 2, False),
        (7, 3, 2, False),
        (3, 3, 2, True),
        (None, None, 1, True),
    }
