"""Test the quality and toxicity classifiers on held-out documents. The spam and insults are synthetic."""

import random
import re
from collections import defaultdict
from functools import reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from civicroles.llm import quality, queries
from civicroles.llm.deobfuscation import (
    NUM_SYMBOLS,
    Deobfuscator,
    build_lattice_columns,
    get_character_candidates,
)
from civicroles.llm.labelled import sample_training_data
from civicroles.llm.quality import QualityModel
from civicroles.llm.ragged import Ragged
from civicroles.llm.toxicity import FeatureSet, ToxicityModel, extract_hashed_features
from civicroles.llm.word_pool import (
    L2_PENALTY,
    CLEAN_PSEUDOCOUNT,
    WordCounts,
    fit_logistic_regression,
)
from tests.llm.support import DOCUMENTS_SCHEMA, create_documents_df, held_out, prose
from tests.support import create_df, index_by_key, read_parquet_rows

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["idiot", "loser", "stupid", "worthless", "scum"]


def create_toxic_corpus(spark):
    rng = random.Random(0)
    texts = [
        f"{prose(n)} {' '.join(rng.sample(INSULTS, 2 * (n % 4 == 0)))} tall tree {prose(-n)}"
        for n in range(400)
    ]
    return create_documents_df(spark, texts), create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return ToxicityModel.train(*create_toxic_corpus(spark), "label")


@pytest.mark.parametrize(
    "query, column, threshold, least_f1",
    [
        (queries.quality_scores, "quality", 0.3, 0.98),
        (queries.toxicity_scores, "toxic", 0.5, 0.9),
    ],
)
def test_classifiers_meet_minimum_f1_on_held_out_documents(
    spark, data_root, query, column, threshold, least_f1
):
    data_dir = str(data_root / "sf0.1")
    scored = index_by_key(query(spark, data_dir), "doc_id")
    assert len(scored) == len(read_parquet_rows(data_dir, "documents"))
    for doc_id, row in scored.items():
        assert 0 <= row["score"] <= 1 and (row["held_out"], row["predicted"]) == (
            held_out(doc_id),
            row["score"] >= threshold,
        )
    pairs = [
        (row[column], scored[row["doc_id"]]["predicted"])
        for row in read_parquet_rows(data_dir, "labels")
        if held_out(row["doc_id"])
    ]
    for label in (0, 1):
        f1_numerator = 2 * pairs.count((label, label))
        assert (
            f1_numerator / (f1_numerator + pairs.count((0, 1)) + pairs.count((1, 0)))
            >= least_f1
        )


def test_training_sample_is_bounded_and_excludes_held_out_invalid_and_conflicting_labels(
    spark,
):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "text") for doc_id in [*range(40), *range(40), None]],
    )
    invalid_labels = [(0, 0), (1, None), (None, 1), (99, 1), (39, 2)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1) for doc_id in [*range(39), *range(39)]] + invalid_labels,
    )
    expected = {doc_id for doc_id in range(1, 39) if not held_out(doc_id)}
    assert (
        set(index_by_key(sample_training_data(docs, labels, "label"), "doc_id"))
        == expected
    )
    assert sample_training_data(docs, labels, "label", max_rows=7).count() == 7


def test_quality_score_depends_on_text_and_ignores_held_out_labels(spark):
    spam_generators = [
        lambda n: prose(n).upper().replace(" ", "!! "),
        lambda n: f"{prose(n).split()[1]} " * 80,
    ]
    texts = [spam_generators[n % 2](n) if n % 5 < 2 else prose(n) for n in range(300)]
    labels = [(n, int((n % 5 >= 2) != held_out(n))) for n in range(300)]
    model = QualityModel.train(
        create_documents_df(spark, texts),
        create_df(spark, LABELS_SCHEMA, labels),
        "label",
    )
    eval_df = create_documents_df(spark, [*texts, *texts]).withColumn(
        "score", lit("a column of the caller's")
    )
    assert set(index_by_key(model.keep(eval_df), "doc_id")) == {
        n for n in range(600) if n % 5 >= 2
    }
    scores = index_by_key(model.score(eval_df), "doc_id", "score")
    assert all(scores[n] == scores[n + 300] for n in range(300))


def test_models_trained_without_labels_reject_nothing(spark):
    docs = create_documents_df(spark, ["some text", None])
    labels = create_df(spark, LABELS_SCHEMA, [])
    assert index_by_key(
        QualityModel.train(docs, labels, "label").score(docs), "doc_id", "score"
    ) == {0: 0.5, 1: 0.5}
    assert index_by_key(
        ToxicityModel.train(docs, labels, "label").score(docs), "doc_id", "score"
    ) == {0: 0, 1: 0}


# The obfuscated insults are synthetic test data.
OBFUSCATION_CASES = {
    "the 1d10t and": "the idiot and",
    "L0S3R!": "loser!",
    "$cum, $7up!d": "scum, stupid",
    "the i d i o t, and": "the idiot, and",
    "(l.o.s.e.r) s-t-u-p-i-d": "(loser) stupid",
    "w 0 r t h l 3 s s": "worthless",
    "stuuuuupid looser worthlesssss": "stupid loser worthless",
    "id*ot lo\u200bser": "idiot loser",
    "i d i o t...": "idiot...",
    "i d i o t!!!": "idiot!!!",
    "“i d i o t”": "“idiot”",
    "the—i d i o t—and": "the—idiot—and",
}


@pytest.mark.parametrize("disguised", OBFUSCATION_CASES)
def test_restores_obfuscated_text(toxicity_model, disguised):
    assert Deobfuscator(toxicity_model.letter_costs).restore(
        pa.array([disguised])
    ).to_pylist() == [OBFUSCATION_CASES[disguised]]


def test_deobfuscation_is_independent_of_other_texts_in_batch(toxicity_model):
    deobfuscator = Deobfuscator(toxicity_model.letter_costs)
    assert deobfuscator.restore(pa.array(list(OBFUSCATION_CASES))).to_pylist() == list(
        OBFUSCATION_CASES.values()
    )
    assert deobfuscator.restore(pa.array(["", ""])).to_pylist() == ["", ""]


def test_plain_text_is_only_lower_cased(toxicity_model):
    texts = [
        "",
        " ",
        "The tall tree!! In 2001, $100 | 3.14",
        "漢字 é\n",
        prose("plain", 3000),
    ]
    assert Deobfuscator(toxicity_model.letter_costs).restore(
        pa.array(texts)
    ).to_pylist() == [text.lower() for text in texts]


def test_detects_obfuscated_insult_at_end_of_long_text(spark, toxicity_model):
    clean_text = prose("long", 20_000)
    scored_df = toxicity_model.score(
        create_documents_df(
            spark,
            [
                clean_text,
                None,
                *(f"{clean_text} {insult}" for insult in OBFUSCATION_CASES),
            ],
        )
    )
    assert {
        doc_id: score >= 0.5
        for doc_id, score in index_by_key(scored_df, "doc_id", "score").items()
    } == {doc_id: doc_id >= 2 for doc_id in range(2 + len(OBFUSCATION_CASES))}
    assert FeatureSet(toxicity_model.features).found_in(
        pa.array(INSULTS)
    ).lengths.tolist() == [1] * len(INSULTS)
    assert len(toxicity_model.features) == len(INSULTS)


@pytest.mark.parametrize(
    "insult, harmless",
    [
        ("bundesregierungsidiot", "bundesregierungsbericht"),
        ("白痴", "白天"),
        ("你是白痴吗", "你是白天来吗"),
        ("豚", "猫"),
    ],
)
def test_learns_words_of_any_length_and_script(spark, insult, harmless):
    docs = create_documents_df(
        spark,
        [f"{prose(n)} {harmless if n % 4 else insult} {prose(-n)}" for n in range(300)],
    )
    model = ToxicityModel.train(
        docs,
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(300)]),
        "label",
    )
    assert set(index_by_key(model.score(docs).filter("score >= 0.5"), "doc_id")) == set(
        range(0, 300, 4)
    )


def test_detects_toxic_bigram_of_harmless_words(spark):
    phrases = ["go die", "go home", "die cast", "die go"]
    docs = create_documents_df(
        spark, [f"{prose(n)} {phrases[n % 4]} {prose(-n)}" for n in range(300)]
    )
    model = ToxicityModel.train(
        docs,
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(300)]),
        "label",
    )
    assert set(index_by_key(model.score(docs).filter("score >= 0.5"), "doc_id")) == set(
        range(0, 300, 4)
    )


def test_mild_words_are_toxic_only_when_they_cooccur_densely(spark):
    rng = random.Random(0)
    mild_words = [
        f"{consonant}{vowel}" * 3 for consonant, vowel in product("bdfgk", "aeiou")
    ]
    mild_word_counts = [4 if n % 8 == 0 else int(n % 8 == 1) for n in range(800)]
    texts = [
        f"{prose(n)} {' '.join(rng.sample(mild_words, count))} {prose(-n)}"
        for n, count in enumerate(mild_word_counts)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(count > 1)) for n, count in enumerate(mild_word_counts)],
    )
    model = ToxicityModel.train(create_documents_df(spark, texts), labels, "label")

    dense_texts = [
        f"{prose(n)} {' and '.join(rng.sample(mild_words, 4))}"
        for n in range(1000, 1020)
    ]
    sparse_text = " ".join(f"{prose(word, 2000)} {word}" for word in mild_words[:3])
    eval_df = create_documents_df(
        spark,
        [*dense_texts, *(f"{prose(word)} {word}" for word in mild_words), sparse_text],
    )
    assert set(
        index_by_key(model.score(eval_df).filter("score >= 0.5"), "doc_id")
    ) == set(range(len(dense_texts)))


@pytest.mark.parametrize("counted_as", [None, 0, 1])
def test_top_word_scores_match_reference_implementation(counted_as):
    rng = np.random.default_rng(0)
    toxic_counts = rng.integers(1, 30, 40)
    clean_counts = rng.integers(1, 9, 40)
    lengths = np.arange(0, 500, 5)
    word_ids_per_doc = [
        sorted(rng.choice(40, n % 7, replace=False)) for n in range(len(lengths))
    ]

    def score_word(word_id: int, length: int) -> float:
        toxic = toxic_counts[word_id] - (counted_as == 1)
        clean = clean_counts[word_id] - (counted_as == 0) + CLEAN_PSEUDOCOUNT
        return (
            max(np.log(toxic / clean / 0.5 / max(length / 200, 1)), 0)
            if toxic >= 3
            else 0
        )

    top_scores = WordCounts(toxic_counts, clean_counts, 3, 0.5, 200).strongest(
        Ragged.of_rows(word_ids_per_doc), lengths, counted_as
    )
    for row, word_ids, length in zip(
        top_scores, word_ids_per_doc, lengths, strict=True
    ):
        assert row == pytest.approx(
            sorted([0, 0, 0, *(score_word(word_id, length) for word_id in word_ids)])[
                :-4:-1
            ]
        )


@pytest.mark.parametrize(
    "n_toxic, n_clean, gap",
    [(50, 400, 0.5), (5000, 15_000, 6), (3, 0, 1), (0, 9, 0), (0, 0, 0)],
)
def test_logistic_regression_converges_to_local_minimum(n_toxic, n_clean, gap):
    rng = np.random.default_rng(0)
    toxic = gap + rng.random((n_toxic, 3))
    clean = rng.random((n_clean, 3))

    def loss(weights: np.ndarray) -> float:
        margins = np.concatenate(
            [weights[0] + toxic @ weights[1:], -weights[0] - clean @ weights[1:]]
        )
        return np.logaddexp(0, -margins).sum() + L2_PENALTY / 2 * weights @ weights

    fitted_weights = fit_logistic_regression(toxic, clean)
    assert all(
        loss(fitted_weights) < loss(fitted_weights + step)
        for step in 0.01 * rng.standard_normal((50, 4))
    )


def test_hashed_features_match_words_bigrams_and_character_ngrams():
    def extract_reference_features(text: str) -> set:
        words = re.findall(r"[^\W\d_]+", text)
        ngrams = {
            ngram
            for word in words
            for ngram in re.findall("(?=([\u0e00-\U0010ffff].|.{5}))", f"<{word}>")
        }
        prefixes = (
            f"<{word}>"[: end + 1]
            for word in words
            for end in (*range(1, len(word)), len(word) + 1)
        )
        return {*ngrams, *zip(prefixes), *pairwise([None, *words])}

    texts = [
        "",
        " 1 ",
        "a",
        "ab, ba ab",
        "漢字 é",
        "x" * 300 + "y",
        *map(prose, range(20)),
    ]
    word_features, _, bigrams = extract_hashed_features(pa.array(texts))
    all_hashes = np.concatenate([part.values for part in (*word_features, bigrams)])
    features = FeatureSet(np.unique(all_hashes)).found_in(pa.array(texts))
    for i, j in product(range(len(texts)), repeat=2):
        assert len(np.intersect1d(features[i], features[j])) == len(
            extract_reference_features(texts[i]) & extract_reference_features(texts[j])
        )


@pytest.mark.parametrize("is_flat", [False, True], ids=["learned", "full of ties"])
def test_viterbi_finds_minimum_cost_lattice_path(toxicity_model, is_flat):
    costs = toxicity_model.letter_costs
    costs = np.where(costs > 0, np.float32(2), costs) if is_flat else costs
    rng = random.Random(0)
    deobfuscator = Deobfuscator(costs)
    for word in (
        "".join(rng.choices("i1o0*.! l", k=rng.randint(1, 5))) for _ in range(300)
    ):
        min_costs = {}
        for path in product(
            *(
                get_character_candidates(*column)
                for column in build_lattice_columns(word)
            ),
            [("", 0, 0.0)],
        ):
            total, history = sum(cost for *_, cost in path), 0
            for symbol in (symbol for _, symbol, _ in path if symbol is not None):
                total += float(costs[history * NUM_SYMBOLS + symbol])
                history = symbol and (history * NUM_SYMBOLS + symbol) % NUM_SYMBOLS**3
            decoded = "".join(char for char, *_ in path)
            min_costs[decoded] = min(total, min_costs.get(decoded, total))
        assert min_costs[deobfuscator.decode(word)] == pytest.approx(
            min(min_costs.values())
        )
        assert (
            min_costs[word] > min(min_costs.values())
            or deobfuscator.decode(word) == word
        )


def test_quality_model_matches_reference_implementation(spark, monkeypatch):
    multiplier = int(quality._HASH_MULTIPLIER)
    texts = [
        "",
        "a a",
        " Hé, hé\nthere ",
        "BUY now BUY now!",
        prose(0, 12),
        prose(1, 12),
    ]

    def hash_to_bucket(hash_value: int) -> int:
        hash_value %= 2**64
        return (
            hash_value ^ hash_value >> 32
        ) * multiplier % 2**64 >> 64 - quality.BUCKET_BITS

    def hash_text(text: str) -> int:
        return reduce(lambda acc, char: (acc + ord(char)) * multiplier, text, 0)

    def get_feature_buckets(text: str) -> list[int]:
        words = [f"<{word.strip()}>" for word in re.findall(r"^\s+|\S+\s*", text)]
        ngrams = [
            word[i : i + n]
            for word in words
            for n in quality.NGRAM_SIZES
            for i in range(len(word) - n + 1)
        ]
        bigram_buckets = [
            hash_to_bucket(hash_text(word) - hash_text(previous))
            for previous, word in pairwise(["", *words])
        ]
        return [
            hash_to_bucket(hash_text(feature)) for feature in words + ngrams
        ] + bigram_buckets * quality.BIGRAM_WEIGHT

    def forward(text: str) -> tuple[np.ndarray, np.ndarray]:
        mean_embedding = sum(
            (embeddings[bucket] for bucket in get_feature_buckets(text)), np.zeros(8)
        ) / max(len(get_feature_buckets(text)), 1)
        exp_logits = np.exp(output_weights @ mean_embedding + bias)
        return mean_embedding, exp_logits / exp_logits.sum()

    rng = np.random.default_rng(0)
    embeddings = defaultdict(lambda: np.zeros(8))
    output_weights, bias = rng.standard_normal((2, 8), np.float32).astype(
        float
    ), np.zeros(2)
    for learning_rate, row in zip(
        np.linspace(1, 0, 60), np.concatenate([rng.permutation(6) for _ in range(10)])
    ):
        mean_embedding, probabilities = forward(texts[row])
        step = learning_rate * (np.eye(2)[row % 2] - probabilities)
        for bucket in get_feature_buckets(texts[row]):
            embeddings[bucket] = embeddings[bucket] + step @ output_weights / len(
                get_feature_buckets(texts[row])
            )
        output_weights, bias = (
            output_weights + np.outer(step, mean_embedding),
            bias + step * quality.BIAS_LEARNING_RATE,
        )

    monkeypatch.setattr(quality, "STEPS", 60)
    ids = [doc_id for doc_id in range(20) if not held_out(doc_id)][:6]
    docs = create_df(spark, DOCUMENTS_SCHEMA, zip(ids, texts))
    labels = create_df(spark, LABELS_SCHEMA, zip(ids, [0, 1] * 3))
    scores = index_by_key(
        QualityModel.train(docs, labels, "label").score(docs), "doc_id", "score"
    )
    assert [scores[doc_id] for doc_id in ids] == pytest.approx(
        [forward(text)[1][1] for text in texts], abs=1e-4
    )
