"""Load BPE merges and pre-tokenisation rules from tokenizer files.

Files are read on the driver and serialised with the tasks. Files that use unsupported features
are rejected, because failing is better than producing subtly wrong token ids.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers

from civicroles.llm.corpus import split_distinct_chunks, is_white_space
from civicroles.llm.ragged import Ragged

# Pre-tokenisation pattern for byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pre-tokenisation pattern and normalisers for vocabularies with an end-of-word suffix.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Matches chunks that both patterns treat as a single pre-token.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
SPACE_MARKER = "▁"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str) -> "ByteVocabulary | PieceVocabulary":
    """Load a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
    return (
        SentencePieceVocabulary(path)
        if str(path).endswith(".model")
        else ByteVocabulary(path)
    )


class ByteVocabulary:
    """A byte-level BPE vocabulary in Hugging Face tokenizers format, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        self.word_end = model.get("end_of_word_suffix") or ""
        if not _is_supported(spec, bool(self.word_end)):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_to_id = model["vocab"]
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self.specials).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = np.array(
            [
                (token_to_id[a], token_to_id[b], rank, token_to_id[a + b])
                for rank, (a, b) in enumerate(pairs)
            ],
            np.int32,
        )
        self.byte_ids = np.array(
            [token_to_id[char] for char in byte_alphabet()], np.int32
        )
        self.last_byte_ids = np.array(
            [token_to_id[char + self.word_end] for char in byte_alphabet()], np.int32
        )
        self._steps = json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
        self._pattern = regex.compile(
            WORD_PATTERN if self.word_end else BYTE_LEVEL_PATTERN
        )
        special_pattern = (
            "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = regex.compile(f"({special_pattern})")
        # Latin letters are stable across Unicode versions. Other text falls back to the tokenizers library.
        self._unusual = regex.compile(rf"[^\t-\r -~\xa0-ɏ]|{special_pattern}")

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct normalised pre-tokens and each text as indices into them.

        Merges never cross pre-token boundaries. Each special token is its own pre-token.
        """
        chunks, chunk_ids = split_distinct_chunks(texts, self._sure_borders)
        is_word = pc.match_substring_regex(chunks, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_word)
        if self.word_end:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        split_chunks = pa.array(
            map(self._split, chunks.filter(~is_word).to_pylist()),
            pa.large_list(words.type),
        )
        encoded = pa.concat_arrays([words, split_chunks.values]).dictionary_encode()
        offsets = np.concatenate(
            [np.arange(len(words)), len(words) + split_chunks.offsets.to_numpy()]
        )
        row_indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return encoded.dictionary, chunk_ids.expand(
            Ragged(encoded.indices.to_numpy(), offsets).take(row_indices)
        )

    def symbols(self, pre_tokens: pa.Array) -> Ragged:
        """Return each pre-token's ids before merging: one per byte, or a single id for a special token."""
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self.specials), pre_tokens.type)
        )
        word_bytes = Ragged.of_bytes(
            pc.if_else(special_indices.is_valid(), "?", pre_tokens)
        )
        ids = self.byte_ids[word_bytes.values]
        last_positions = word_bytes.offsets[1:] - 1
        ids[last_positions] = self.last_byte_ids[word_bytes.values[last_positions]]
        special_ids = np.array(list(self.specials.values()), np.int32)
        ids[last_positions[np.asarray(special_indices.is_valid())]] = special_ids[
            special_indices.drop_null().to_numpy()
        ]
        return word_bytes.with_values(ids)

    def spelling(self, token: str) -> bytes:
        """Decode a token from the byte-level alphabet to raw bytes."""
        return token.translate(self._bytes_by_letter).encode("latin-1")

    @cached_property
    def _bytes_by_letter(self) -> dict[int, int]:
        return {ord(char): byte for byte, char in enumerate(byte_alphabet())}

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._steps)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Lookup table of byte pairs: true for an ASCII letter then an ASCII non-letter, unless in a special token."""
        is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        table = np.outer(is_letter, ~is_letter & (np.arange(256) < 0x80))
        for token in self.specials:
            for pair in pairwise(token.encode()):
                table[pair] = False
        return table.ravel()

    def _sure_borders(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token regardless of the rest of the text."""
        text_bytes = texts.values
        is_visible = np.arange(256) > 0x20
        is_visible[
            [*UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self.specials)]
        ] = False
        ends_whitespace = (
            is_white_space(text_bytes) & is_visible[np.roll(text_bytes, -1)]
        )
        ends_whitespace[texts.offsets[1:][texts.lengths > 0] - 1] = False
        follows_word = self._ends_word[
            np.roll(text_bytes, 1).astype(np.uint16) << 8 | text_bytes
        ]
        return (
            ends_whitespace
            | np.roll(ends_whitespace & (text_bytes != 0x20), 1)
            | follows_word
        )

    def _split(self, chunk: str) -> list[str]:
        if not self._unusual.search(chunk):
            return self._pattern.findall(chunk.lower() if self.word_end else chunk)
        parts = self._special.split(chunk)
        return [
            word
            for part in parts
            for word in (
                [part] if part in self.specials else self._split_by_library(part)
            )
        ]

    def _split_by_library(self, text: str) -> list[str]:
        if self.word_end:
            text = self._library.normalizer.normalize_str(text)
        return [
            self.spelling(word).decode()
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


class SentencePieceVocabulary:
    """A SentencePiece BPE vocabulary with byte fallback, a dummy prefix space and no normalisation."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        }
        self.merges = np.array(list(_merges_by_score(piece_to_id, model)), np.int32)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._letter_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self._letter_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        self._letter_ids[ord(" ")] = piece_to_id.get(SPACE_MARKER, -1)
        probe = " A  \ufb01\t\u00a0e\u0301 "
        if (
            model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER)
            or model.unk_id() in self._byte_ids
            or any(
                SPACE_MARKER in piece.lstrip(SPACE_MARKER)
                or model.get_score(piece_to_id[piece]) % 1
                for piece in piece_to_id
            )
        ):
            raise ValueError(
                f"{path} is not a sentencepiece BPE model of a supported kind"
            )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pre-tokens (words with their leading spaces) and each text as indices into them."""
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.binary_join_element_wise(" ", normalized, ""),
        )
        return split_distinct_chunks(
            prefixed,
            lambda text: (text.values == 0x20) & (np.roll(text.values, 1) != 0x20),
        )

    def symbols(self, pre_tokens: pa.Array) -> Ragged:
        """Return each pre-token's ids before merging: one per known character, otherwise one per byte."""
        text_bytes = Ragged.of_bytes(pre_tokens)
        code_points = Ragged.of_code_points(pre_tokens)
        is_char_start = text_bytes.values & 0xC0 != 0x80
        ids = self._letter_ids.take(code_points.values, mode="clip")[
            np.cumsum(is_char_start) - 1
        ]
        is_symbol = is_char_start | (ids < 0)
        ids = np.where(ids < 0, self._byte_ids[text_bytes.values], ids)[is_symbol]
        return Ragged.of_lengths(ids, text_bytes.with_values(is_symbol).sums())


def byte_alphabet() -> list[str]:
    """Return the character for each byte: visible Latin-1 characters map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _merges_by_score(
    piece_to_id: dict[str, int], model: sentencepiece.SentencePieceProcessor
) -> Iterator[tuple]:
    """Yield a merge for each pair of pieces whose concatenation is also a piece. Equal scores share a rank."""
    for piece, piece_id in piece_to_id.items():
        for split_at in range(1, len(piece)):
            if piece[:split_at] in piece_to_id and piece[split_at:] in piece_to_id:
                yield piece_to_id[piece[:split_at]], piece_to_id[
                    piece[split_at:]
                ], round(-model.get_score(piece_id)), piece_id


def _is_supported(spec: dict, has_word_suffix: bool) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if has_word_suffix:
        is_pipeline_supported = (
            (spec["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and splits
            == [
                {
                    "type": "Split",
                    "pattern": {"Regex": WORD_PATTERN},
                    "behavior": "Removed",
                    "invert": True,
                }
            ]
            and spec["decoder"] is None
        )
    else:
        is_pipeline_supported = (
            spec["normalizer"] is None
            and not splits
            and (spec["decoder"] or {}).get("type") == "ByteLevel"
        )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "single_word",
        "lstrip",
        "rstrip",
        "normalized",
    )
    return (
        is_pipeline_supported
        and model["type"] == "BPE"
        and (byte_level.get("type"), byte_level.get("use_regex"))
        == ("ByteLevel", not has_word_suffix)
        and not byte_level["add_prefix_space"]
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
        and not any(
            config.get(option)
            for config in [model, *spec["added_tokens"]]
            for option in unsupported_options
        )
    )
