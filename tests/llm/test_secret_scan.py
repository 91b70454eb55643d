"""Test secret detection with fixed rules and inferred formats. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
import time
import uuid
from itertools import pairwise

import pyarrow as pa
import pytest

from civicroles.llm import queries
from civicroles.llm.automata import Automaton
from civicroles.llm.ragged import Ragged
from civicroles.llm.secret_scan import SecretScanner
from tests.llm.support import create_documents_df, prose
from tests.support import create_df, index_by_key, read_parquet_rows

HEX_ALPHABET = "0123456789abcdef"
BASE62_ALPHABET = string.ascii_letters + string.digits
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def generate_secrets(prefix: str, alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(prefix)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def scan_spans(scanner, spark, texts) -> list[list[tuple]]:
    spans = index_by_key(
        scanner.scan(create_documents_df(spark, texts)), "doc_id", "spans"
    )
    return [
        [tuple(span.values()) for span in spans[doc_id]] for doc_id in range(len(texts))
    ]


def score_with_automaton(automaton: Automaton, text: str) -> float:
    log_likelihood, state = 0.0, 0
    for symbol in (*text, ""):
        log_probability, state = automaton.moves[state].get(symbol) or (
            automaton.unseen[state],
            state,
        )
        log_likelihood += log_probability
    return log_likelihood


def infer_reference_spans(scanner: SecretScanner, text: str) -> list[tuple]:
    """Score every substring matching a learned format, then greedily select non-overlapping spans by log-odds."""

    def score_background(token: str) -> float:
        return sum(
            scanner.background[bigram] for bigram in pairwise(f" {token} ".encode())
        )

    candidates, selected = [], []
    for fmt in scanner.formats:
        char_class = f"[{re.escape(fmt.alphabet)}]"
        pattern = re.compile(
            f"(?<!{char_class}){char_class}++".join(map(re.escape, fmt.punctuation))
        )
        for match in filter(
            None, (pattern.match(text, start) for start in range(len(text)))
        ):
            token = match[0]
            if fmt.shortest <= len(token) <= fmt.longest and all(
                set(token) & set(charset) for charset in fmt.required
            ):
                words = re.sub("[^a-z0-9]", " ", token.lower())
                background_score = max(
                    score_background(token),
                    score_background(words) - 1.5 * sum(map(str.__ne__, token, words)),
                )
                candidates.append(
                    (
                        background_score - score_with_automaton(fmt.automaton, token),
                        *match.span(),
                    )
                )
    for neg_log_odds, start, end in sorted(candidates):
        if -neg_log_odds >= scanner.min_log_odds and all(
            end <= low or high <= start for _, low, high in selected
        ):
            selected.append(("format", start, end))
    return sorted(selected)


def train_scanner(spark, secrets, *extra_texts) -> SecretScanner:
    assignments = (f"token={secret}" for secret in secrets)
    return SecretScanner.train(
        create_documents_df(
            spark, [*map(prose, range(600)), *assignments, *extra_texts]
        )
    )


def test_automaton_learns_fixed_prefix_and_looping_body():
    *examples, held_out = generate_secrets("KEY-", HEX_ALPHABET, 20, 300)
    automaton = Automaton.infer(examples)
    assert len(automaton.moves) == len("KEY-") + 1
    assert automaton == Automaton.infer(examples[::-1])
    texts = [
        held_out,
        held_out.replace("KEY-", "YEK-"),
        held_out[4:],
        held_out[:-2] + "x😀",
        "",
    ]
    match_score, *mismatch_scores, _ = scores = automaton.log_likelihoods(
        Ragged.of_code_points(pa.array(texts))
    )
    assert scores == pytest.approx(
        [score_with_automaton(automaton, text) for text in texts]
    )
    assert (
        match_score == pytest.approx(-20 * math.log(16), abs=6)
        and max(mismatch_scores) < match_score - 10
    )


def test_fixed_rules_detect_expected_spans(spark):
    cases = {
        '😀 API_KEY\' : "abcdef"': [("assign", 2, 20)],
        "password=short token=secret=x": [("assign", 15, 29)],
        "passwd:token:abcdefgh": [],
        "ſecret=abcdef to\u212aen=abcdef token\t=abcdef": [],
        f"AKIA{'B' * 15} xAKIA{'B' * 16}": [("access", 21, 41)],
        f"{'a' * 23} {'A' * 24} {'0' * 24}": [("hex", 49, 73)],
        f"token={'f' * 24}": [("assign", 0, 30), ("hex", 6, 30)],
        None: [],
    }
    assert scan_spans(
        SecretScanner.train(create_documents_df(spark, [])), spark, list(cases)
    ) == list(cases.values())


def test_learns_formats_from_corpus_without_flagging_words_or_numbers(spark):
    *training_secrets, held_out = generate_secrets("", HEX_ALPHABET, 18, 60)
    corpus = [
        *map(prose, range(600)),
        *(f"{prose(secret)} password={secret}" for secret in training_secrets),
    ]
    texts = [
        f"It is {held_out}.",
        "internationalisation 4676148149599583 ---------------- ANBERTIONMARUSING",
        prose("clean", 900),
    ]
    scanner = SecretScanner.train(create_documents_df(spark, corpus + texts))
    assert scan_spans(scanner, spark, texts) == [[("format", 6, 24)], [], []]
    redacted_df = scanner.redact(
        create_documents_df(
            spark, [f"{held_out} and token={'f' * 24}, token=abcdef", "clean"]
        )
    )
    assert index_by_key(redacted_df.select("row.doc_id", "text"), "doc_id", "text") == {
        0: "[REDACTED] and [REDACTED], [REDACTED]",
        1: "clean",
    }


def test_learns_new_format_from_supplied_credentials(spark):
    keys = generate_secrets("tok_live_", string.ascii_letters + string.digits, 24, 240)
    credentials_df = create_df(
        spark,
        "kind string, secret string",
        [*(("service", key) for key in keys[40:]), (None, "x"), ("x", None)],
    )
    scanner = SecretScanner.train(
        create_documents_df(spark, map(prose, range(300))), credentials_df
    )
    assert scan_spans(scanner, spark, keys[:40]) == [[("format", 0, 33)]] * 40


@pytest.mark.parametrize("layout", ["k{0}", "v2.{0}.{1}", "v2.{0}.{1}=="])
def test_short_and_dotted_credential_spans_exclude_surrounding_text(spark, layout):
    bodies = generate_secrets("", string.ascii_uppercase + string.digits, 20, 210)
    keys = [f"Zq_{layout.format(body[:10], body[10:])}" for body in bodies]
    scanner = SecretScanner.train(
        create_documents_df(
            spark, [*map(prose, range(600)), *(f"token={key}" for key in keys[10:])]
        )
    )
    cases = {
        f"{prefix}{key}{suffix}": [("format", len(prefix), len(prefix) + len(key))]
        for key in keys[:10]
        for prefix, suffix in [
            ("", ""),
            ("It is ", "."),
            ("it...", "..."),
            ("id=", " and"),
        ]
    } | {prose("clean", 900): [], "www.example.org 3.14159265 ========": []}
    assert scan_spans(scanner, spark, list(cases)) == list(cases.values())


def test_format_spans_match_brute_force_reference(spark):
    dotted_keys = [
        f"v2.{body[:9]}.{body[9:18 + i % 3]}=="
        for i, body in enumerate(generate_secrets("", BASE62_ALPHABET, 20, 80))
    ]
    keys_by_format = [
        generate_secrets("sk_", BASE62_ALPHABET, 21, 80),
        generate_secrets("", HEX_ALPHABET, 18, 80),
        dotted_keys,
    ]
    scanner = train_scanner(
        spark, [key for keys in keys_by_format for key in keys[30:]]
    )
    rng = random.Random(0)
    fragments = [key for keys in keys_by_format for key in keys[:30]] + [
        *" .=_-/é😀\n",
        "...",
        "word",
        "v2.",
        "a1",
    ] * 12
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(400)]
    texts = [text for text in texts if not re.search("[0-9a-f]{24}", text)]
    expected = [infer_reference_spans(scanner, text) for text in texts]
    assert sum(map(len, expected)) > 100
    assert scan_spans(scanner, spark, texts) == expected


def test_ignores_noisy_labels_and_does_not_flag_uuids_or_paths(spark):
    *keys, held_out = generate_secrets("", BASE62_ALPHABET + "-/", 36, 100)
    placeholders = [f"Password: {'.' * length}" for length in range(55, 65)] + [
        f"token={'x' * n}" for n in range(20, 30)
    ]
    baseline_scanner = train_scanner(spark, keys)
    noisy_scanner = train_scanner(
        spark, keys, *placeholders, "password=secret", "token=a" + ".b" * 200
    )
    rng = random.Random(0)
    uuids = [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(500)]
    paths = [
        f"/{prose(n, 20).title().replace(' ', '/')[:33]}v{n % 9}" for n in range(500)
    ]
    texts = [
        f"It is {held_out}",
        f"Introduction{'.' * 70}12",
        prose("clean", 900),
        *uuids,
        *map(str.upper, uuids),
        *paths,
    ]
    assert noisy_scanner.formats == baseline_scanner.formats
    assert scan_spans(noisy_scanner, spark, texts) == [[("format", 6, 42)]] + [[]] * (
        len(texts) - 1
    )


def test_scans_long_dotted_input_in_linear_time_with_short_and_dotted_formats(spark):
    keys = generate_secrets("", BASE62_ALPHABET, 6, 30) + [
        ".".join(key) for key in generate_secrets("", string.ascii_lowercase, 8, 30)
    ]
    scanner = train_scanner(spark, keys)
    start_time = time.process_time()
    scanner.find(pa.array(["a." * 500_000, "." * 10**6, prose("clean", 2000) * 60]))
    assert len(scanner.formats) == 2 and time.process_time() - start_time < 20


@pytest.mark.parametrize("length", [308, 5000])
def test_learns_long_credential_formats(spark, length):
    keys = generate_secrets("eyJ", BASE62_ALPHABET, length - 3, 30)
    assert (
        scan_spans(train_scanner(spark, keys[10:]), spark, keys[:10])
        == [[("format", 0, length)]] * 10
    )


def test_query_matches_reference_on_full_tables(spark, data_dir):
    results = index_by_key(queries.secret_spans(spark, data_dir), "doc_id")
    rules = {
        "assign": (ASSIGNMENT_PATTERN, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    for row in read_parquet_rows(data_dir, "documents"):
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        ]
        formatted_spans = ",".join(text for *_, text in sorted(spans))
        assert results.pop(row["doc_id"]) == {
            "doc_id": row["doc_id"],
            **{f"n_{kind}": formatted_spans.count(kind) for kind in rules},
            "base_sha256": hashlib.sha256(formatted_spans.encode()).hexdigest(),
            "spans": formatted_spans,
        }
    assert not results
