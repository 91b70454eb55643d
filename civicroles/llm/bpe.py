"""BPE encoding by dynamic programming over prefixes, and decoding.

Two tokens are compatible if BPE encodes their concatenation as exactly those two, and a sequence is a
valid encoding if and only if all adjacent tokens are compatible (Berglund and van der Merwe, "Formalizing
BPE tokenization", NCMA 2023). Each prefix of a word therefore has one possible last token: the one that
ends there and is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
lists the tokens that are suffixes of each prefix, and backtracking from the end recovers the ids, in
time linear in the word's length.
"""

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from civicroles.llm.corpus import Columns, BoundedCache, map_texts
from civicroles.llm.merging import NO_RANK
from civicroles.llm.ragged import Ragged
from civicroles.llm.vocabularies import ByteVocabulary

_UNMERGED = -1


class PrefixEncoder:
    """Encodes batches of texts. Lookup tables are built lazily in the task that first uses them."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._vocabulary = vocabulary
        self._made_at = [_UNMERGED] * len(vocabulary.tokens)
        for _, _, rank, merged in vocabulary.merges.tolist():
            self._made_at[merged] = rank
        for left, right, rank, merged in vocabulary.merges.tolist():
            if (
                not max(self._made_at[left], self._made_at[right])
                < rank
                == self._made_at[merged]
            ):
                raise ValueError(
                    "each token must be made by one merge, later than its two parts"
                )
        # Words are matched as Latin-1 text. With an end-of-word marker, word-final bytes get distinct characters.
        self._last_letters = [
            chr(byte + 256 * bool(vocabulary.word_end)) for byte in range(256)
        ]

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        words, word_indices = self._vocabulary.pre_tokens(texts)
        return word_indices.expand(
            Ragged.of_rows([*map(self._known_words.__getitem__, words.to_pylist())])
        )

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Return the token ids of one pre-token."""
        if word in self._vocabulary.specials:
            return (self._vocabulary.specials[word],)
        word_bytes = word.encode()
        compatible = self._compatible
        last_token = [None] * (len(word_bytes) + 1)
        for end, match in self._automaton.iter(
            word_bytes[:-1].decode("latin-1") + self._last_letters[word_bytes[-1]]
        ):
            if last_token[end + 1] is None:
                start = end + 1 - match[1]
                if start == 0 or compatible[last_token[start][0] << 32 | match[0]]:
                    last_token[end + 1] = match
        ids, end = [], len(word_bytes)
        while end:
            token, length = last_token[end]
            ids.append(token)
            end -= length
        return tuple(ids[::-1])

    def stay_apart(self, left: int, right: int, until: int = NO_RANK) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two tokens.

        Their merges are undone in reverse order. At each step, the two symbols at the boundary must
        not have been able to merge before the merge that was just undone.
        """
        ranks = self._ranks
        parts = self._parts
        token_ranks = self._made_at
        while ranks.get(left << 32 | right, NO_RANK) >= until:
            if token_ranks[left] > token_ranks[right]:
                until, left = token_ranks[left], parts[left][1]
            elif token_ranks[right] != _UNMERGED:
                # On a rank tie, the boundary pair would have merged first because it is further left.
                until = token_ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False

    @cached_property
    def _known_words(self) -> BoundedCache:
        return BoundedCache(self.encode_word)

    @cached_property
    def _compatible(self) -> BoundedCache:
        return BoundedCache(lambda pair: self.stay_apart(*divmod(pair, 2**32)))

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {
            left << 32 | right: rank
            for left, right, rank, _ in self._vocabulary.merges.tolist()
        }

    @cached_property
    def _parts(self) -> dict[int, tuple[int, int]]:
        return {
            merged: (left, right)
            for left, right, _, merged in self._vocabulary.merges.tolist()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that matches the tokens BPE can actually produce, yielding (id, length)."""
        patterns = dict(zip(self._vocabulary.byte_ids.tolist(), map(chr, range(256))))
        patterns.update(
            zip(self._vocabulary.last_byte_ids.tolist(), self._last_letters)
        )
        for left, right, rank, merged in self._vocabulary.merges.tolist():
            if (
                left in patterns
                and right in patterns
                and self.stay_apart(left, right, until=rank)
            ):
                patterns[merged] = patterns[left] + patterns[right]
        automaton = ahocorasick.Automaton()
        for token, pattern in patterns.items():
            automaton.add_word(pattern, (token, len(pattern)))
        automaton.make_automaton()
        return automaton


class Decoder:
    """Decodes lists of token ids to text, matching the tokenizers library with special tokens kept."""

    def __init__(self, vocabulary: ByteVocabulary):
        # Tokenizer files with an end-of-word marker define no decoder, so their raw tokens are joined with spaces.
        self._separator = b" " if vocabulary.word_end else b""

        def to_bytes(token: str) -> bytes:
            return (
                token.encode()
                if vocabulary.word_end or token in vocabulary.specials
                else vocabulary.spelling(token)
            )

        self._pieces = pa.array(
            [token and to_bytes(token) for token in vocabulary.tokens], pa.binary()
        )

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids. Null lists are treated as empty, and null or unknown ids are skipped."""
        flat_ids = ids.flatten()
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._pieces))
        )
        pieces = self._pieces.take(pc.if_else(in_range, flat_ids, None))
        valid_counts = Ragged.of_lengths(
            pieces.is_valid().to_numpy(zero_copy_only=False), lengths
        ).sums()
        offsets = pa.array([0, *valid_counts.cumsum()], pa.int32())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces.drop_null()), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching the tokenizers library without added special tokens.

    Null and empty texts produce no ids, long texts are not truncated, and rank ties merge left to right.
    Every input row produces one output row, including duplicates, regardless of its id and other columns.
    """
    encoder = PrefixEncoder(ByteVocabulary(tokenizer_path))
    return map_texts(
        docs, lambda texts: {"ids": encoder.encode(texts).to_lists()}, "ids array<int>"
    )


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null lists give empty text; unknown ids are skipped."""
    decoder = Decoder(ByteVocabulary(tokenizer_path))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(decoder.decode(ids), pa.string()) for ids in batches)

    return encoded_docs.select("doc_id", decode_udf("ids").alias("text"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each text in one pass, to inspect what a model will receive.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. Edge cases are handled as in ``encode``.
    """
    vocabulary = ByteVocabulary(tokenizer_path)
    encoder = PrefixEncoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = encoder.encode(texts)
        packed = ids.with_values(ids.values.astype("<u4")).to_binary()
        return {
            "n_tokens": ids.lengths,
            "packed_ids": packed,
            "decoded": decoder.decode(ids.to_lists()),
        }

    return map_texts(
        docs, encode_and_decode, "n_tokens long, packed_ids binary, decoded string"
    )
