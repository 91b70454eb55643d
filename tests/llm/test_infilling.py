"""Test fill-in-the-middle examples against Python and SQL reference implementations. The texts are synthetic."""

import hashlib
import re

import numpy as np
import pytest

from civicroles.llm import infilling, queries, queries_sql
from civicroles.llm.roaring import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    RoaringSet,
    RunContainer,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    prose,
    run_sql_on_documents,
    generate_edge_case_texts,
)
from tests.support import assert_same_rows, create_df, get_query_plan, records


def build_reference_example(
    doc_id, text, seed=1, infill_percent=90, suffix_first_percent=20
) -> dict:
    text = text or ""
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    first_split_draw, second_split_draw, infill_draw, order_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    low, high = sorted(
        draw % (len(tokens) + 1) for draw in (first_split_draw, second_split_draw)
    )
    prefix, middle, suffix = map(
        "".join, (tokens[:low], tokens[low:high], tokens[high:])
    )
    row = {"doc_id": doc_id, "n": len(tokens), "restored": text}
    if not text or re.search("<[PSM]>", text) or infill_draw % 100 >= infill_percent:
        return row | {
            "form": "plain",
            "prefix_chars": None,
            "middle_chars": None,
            "output": text,
        }
    row |= {"prefix_chars": len(prefix), "middle_chars": len(middle)}
    if order_draw % 100 < suffix_first_percent:
        return row | {"form": "spm", "output": f"<S>{suffix}<P>{prefix}<M>{middle}"}
    return row | {"form": "psm", "output": f"<P>{prefix}<S>{suffix}<M>{middle}"}


def test_rank_and_select_match_sorted_list_for_each_container_type():
    random_values = np.random.default_rng(0).random(CHUNK_SIZE)
    positions = np.arange(CHUNK_SIZE)
    chunks = [
        random_values < 0.01,
        random_values < 0.4,
        random_values < 0,
        positions // 700 % 2 == 1,
        random_values < 1,
        (random_values < 0.5)[:30_001],
    ]
    is_member = np.concatenate(chunks)
    members = np.flatnonzero(is_member)
    roaring_set = RoaringSet.of(is_member)
    assert [type(container) for container in roaring_set.containers] == [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    all_positions = np.arange(len(is_member) + CHUNK_SIZE)
    assert (roaring_set.select(np.arange(len(members))) == members).all()
    assert (
        roaring_set.rank(all_positions) == np.searchsorted(members, all_positions)
    ).all()


@pytest.mark.parametrize("options", [(), (7, 100, 50)])
def test_examples_match_reference_implementation_and_round_trip(spark, options):
    long_texts = [
        prose(0, 200_000),
        "漢字" * 70_000,
        "a" * CHUNK_SIZE,
        ("x" * 999 + " ") * 300,
    ]
    malformed_sentinels = ["<P", "S>", "<<>>", "<M<M", "P><S", "<p>"] * 20
    texts = [
        None,
        "a<P>b",
        "<S>",
        "<M>",
        *long_texts * 2,
        *malformed_sentinels,
        *generate_edge_case_texts(300),
    ]
    rows = [*enumerate(texts), (None, "no id at all"), (-5, "a b c"), (-5, "a b c")]
    examples = infilling.fill_in_middle(
        create_df(spark, DOCUMENTS_SCHEMA, rows), *options
    )
    assert "Exchange" not in get_query_plan(examples)
    expected = [build_reference_example(*row, *options) for row in rows]
    assert_same_rows(
        records(examples.withColumn("restored", infilling.restore_text())), expected
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql_on_documents(data_dir, queries_sql.INFILLING_EXAMPLES)
    assert_same_rows(records(queries.infilling_examples(spark, data_dir)), expected)
