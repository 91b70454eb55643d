"""Test PII sanitisation against a pure Python reference. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import when

from civicroles.llm import personal_data, queries
from civicroles.llm.personal_data import Policy
from tests.llm.support import create_documents_df, prose
from tests.support import index_by_key, get_query_plan, read_parquet_rows

CARD_NUMBER = "4111 1111 1111 1111"
WORD_PATTERN = r"[^\W\d_]+"


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(int(digit) * (i % 2 + 1), 10))
        for i, digit in enumerate(digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, str.lower),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
        str,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card, digits),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
        digits,
    ),
}


def find_reference_entities(text: str) -> dict[tuple, tuple]:
    return {
        (kind, *match.span()): (kind, normalise(match[0]))
        for kind, (pattern, is_valid, normalise) in ENTITY_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


def find_reference_spans(
    texts: list[str], max_disclosure: float = 0.9
) -> list[list[tuple]]:
    """Return each text's (kind, start, end, replacement) spans, using exhaustive term-entity co-occurrence counts."""
    text_counts = Counter(texts)
    entities = {text: find_reference_entities(text) for text in text_counts}
    marginal_counts = Counter()
    joint_counts = Counter()
    distinct_text_counts = Counter()
    for text, n in text_counts.items():
        words, text_entities = {
            word.lower() for word in re.findall(WORD_PATTERN, text)
        }, set(entities[text].values())
        terms = words | {f"{word[:2]}*" for word in words if len(word) >= 4}
        pairs = [(term, entity) for entity in text_entities for term in terms]
        marginal_counts.update(dict.fromkeys(terms | text_entities, n))
        joint_counts.update(dict.fromkeys(pairs, n))
        distinct_text_counts.update(pairs)

    def discloses_entity(term: str, text: str) -> bool:
        return any(
            distinct_text_counts[term, entity] >= 3
            and marginal_counts[entity] < len(texts)
            and math.log(
                joint_counts[term, entity]
                * len(texts)
                / marginal_counts[term]
                / marginal_counts[entity]
            )
            >= max_disclosure * math.log(len(texts) / marginal_counts[entity])
            for entity in entities[text].values()
        )

    def iter_spans(text: str):
        yield from (
            (kind, start, end, f"[{kind.upper()}]")
            for kind, start, end in entities[text]
        )
        for match in re.finditer(WORD_PATTERN, text if entities[text] else ""):
            term = match[0].lower()
            is_inside_entity = any(
                start <= match.start() and match.end() <= end
                for _, start, end in entities[text]
            )
            if discloses_entity(term, text) and not is_inside_entity:
                can_generalise = len(term) >= 4 and not discloses_entity(
                    f"{term[:2]}*", text
                )
                yield "term", *match.span(), (
                    f"{term[:2]}*" if can_generalise else "[REDACTED]"
                )

    return [list(iter_spans(text)) for text in texts]


def run_sanitiser(spark, texts, column: str, policy: Policy = Policy()) -> list:
    values = index_by_key(
        personal_data.sanitise(create_documents_df(spark, texts), policy),
        "doc_id",
        column,
    )
    return [values[doc_id] for doc_id in range(len(texts))]


def detect_spans(spark, texts, policy: Policy = Policy()) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in run_sanitiser(spark, texts, "spans", policy)
    ]


def test_entity_rules_match_reference_regexes(spark):
    fragments = [
        "a",
        "é",
        "😀",
        "@",
        ".",
        "-",
        "_",
        "+",
        " ",
        "\n",
        "(",
        ")",
        "0",
        "1",
        "25",
        "256",
        "0000000000001",
        "1.2",
        "x@y.z",
        CARD_NUMBER,
        "+1 (555) 010-0199",
        "10.0.0.1",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    expected = find_reference_spans(texts)
    assert {span[0] for spans in expected for span in spans} >= set(ENTITY_RULES)
    assert detect_spans(spark, texts) == expected


@pytest.mark.parametrize("max_disclosure", [0.9, 0.55])
def test_disclosing_terms_match_brute_force_reference(spark, max_disclosure):
    rng = random.Random(1)
    names = [prose(n, 3).split()[1] + "qx" for n in range(30)]
    texts = [
        " ".join(
            [
                prose(n, 8),
                *(
                    f"{name.title()} {name}@example.org"
                    for name in rng.sample(names, rng.randrange(3))
                ),
                *rng.sample(names, rng.random() < 0.3),
            ]
        )
        for n in range(300)
    ]
    texts += texts[:20] * 4
    expected = find_reference_spans(texts, max_disclosure)
    assert any(span[0] == "term" for spans in expected for span in spans)
    assert detect_spans(spark, texts, Policy(max_disclosure)) == expected


def test_generalises_terms_when_safe_and_redacts_otherwise(spark):
    pii_texts = [
        f"The letter {n} from Zyx of Quillon, an Anberton cardiologist: Pat@example.org"
        for n in range(3)
    ]
    clean_texts = [f"The letter from an anvil of a carer {n}" for n in range(40)]
    texts = [*pii_texts, *["A lone Xylograph +1 555 010 0199"] * 5, *clean_texts]
    assert run_sanitiser(spark, texts, "text") == [
        *(
            f"The letter {n} from [REDACTED] of [REDACTED], an an* ca*: [EMAIL]"
            for n in range(3)
        ),
        *["A lone Xylograph [PHONE]"] * 5,
        *clean_texts,
    ]
    taxonomy_policy = Policy(
        generalise=lambda term: when(term == "cardiologist", "carer")
    )
    assert run_sanitiser(spark, texts, "text", taxonomy_policy)[0].endswith(
        "an [REDACTED] carer: [EMAIL]"
    )
    assert index_by_key(
        personal_data.compute_disclosures(create_documents_df(spark, texts)), "term"
    )["anberton"] == {
        "term": "anberton",
        "disclosure": 1,
        "texts": 3,
    }


def test_overlapping_entities_are_fully_redacted(spark):
    texts = ["😀 +4222222222222 é", "1.2.3.4@example.org!", f"a@example.{CARD_NUMBER}."]
    assert run_sanitiser(spark, texts, "text") == [
        "😀 [PHONE] é",
        "[EMAIL]!",
        "[EMAIL][CARD].",
    ]


def test_long_inputs_avoid_stack_overflow_and_quadratic_runtime(spark):
    emails = " ".join(f"u{n}@example.org" for n in range(20_000))
    texts = ["a" * 10**6 + " @", "1" * 10**6, "1 " * 10**5, "a@b" + ".c" * 10**5]
    texts += [f"{n}: {emails}" for n in range(3)]
    assert run_sanitiser(spark, texts, "text") == [
        *texts[:3],
        "[EMAIL]",
        *(f"{n}: {' '.join(['[EMAIL]'] * 20_000)}" for n in range(3)),
    ]


def test_query_plans_avoid_python_udfs_and_cartesian_joins(spark, monkeypatch):
    plans = []
    docs = create_documents_df(
        spark, [f"Zyx {n} pat@example.org" for n in range(3)] + ["other"]
    )

    def record_plan_and_checkpoint(df, checkpoint=type(docs).checkpoint):
        plans.append(get_query_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", record_plan_and_checkpoint)
    plans.append(get_query_plan(personal_data.sanitise(docs)))
    assert len(plans) > 1 and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_query_matches_reference_on_full_tables(spark, data_dir):
    rows = read_parquet_rows(data_dir, "documents")
    results = index_by_key(queries.personal_data_spans(spark, data_dir), "doc_id")
    for row, spans in zip(
        rows, find_reference_spans([row["text"] or "" for row in rows])
    ):
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in spans]
        base_spans = ",".join(
            span for span in formatted_spans if not span.startswith("term")
        )
        assert (
            results.pop(row["doc_id"]).items()
            >= {
                **{f"n_{kind}": base_spans.count(kind) for kind in ENTITY_RULES},
                "base_sha256": hashlib.sha256(base_spans.encode()).hexdigest(),
                "spans": ",".join(formatted_spans),
            }.items()
        )
    assert not results
