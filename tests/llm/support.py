"""Helpers for building small test corpora. All texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq

from tests.support import create_df, run_sql

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "score",
    "label",
    "key",
    "value",
    "name",
    "shard",
    "length",
    "lines",
    "dropped",
    "stays",
    "node",
    "fingerprint",
    "component_id",
    "spans",
    "ids",
    "piece",
    "offset",
    "count",
    "_salt",
    "odd.name",
)

# Text fragments that tokenizers tend to handle differently.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "a",
    "e",
    "th",
    "'s",
    "'",
    "▁",
    "é",
    "É",
    "Σ",
    "İ",
    "ß",
    "\u0301",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    "\xad",
    " ",
    "<|endoftext|>",
    "<|startoftext|>",
    "<s>",
    "</w>",
    "1",
    "22",
    "!",
    ".",
    "😀",
    "漢",
]


def create_documents_df(spark, texts):
    """Create a multi-partition documents DataFrame with IDs starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def prose(seed, words: int = 60) -> str:
    """Generate a sentence of random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ti",
        "on",
        "el",
        "mar",
        "us",
        "the",
        "ing",
        "or",
        "st",
        "ve",
        "ca",
        "un",
    ]
    stems = (
        rng.choice(
            ["the", "of", "and", "".join(rng.choices(syllables, k=3))] + syllables[:4]
        )
        for _ in range(words)
    )
    return (
        " ".join(
            stem + "".join(rng.choices(syllables, k=rng.randrange(3))) for stem in stems
        ).capitalize()
        + "."
    )


def generate_edge_case_texts(count: int = 1500) -> list[str]:
    rng = random.Random(1)
    return [
        "",
        " ",
        " " * 40,
        " " * 3000,
        "a" * 5000,
        "ab" * 2000,
        "=" * 700,
        prose(0, 900).replace(" ", ""),
        prose(1, 900),
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(count)
        ),
        *(f"a{char}b {char}{char} 1{char}" for char in map(chr, range(0x400))),
    ]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def run_sql_on_documents(data_dir: str, sql: str) -> list[dict]:
    return run_sql(
        data_dir, sql, documents=pq.read_table(f"{data_dir}/documents.parquet")
    ).to_pylist()
