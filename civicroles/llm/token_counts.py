"""Token counting with vectorised BPE merges applied in rank order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicroles.llm.corpus import Columns, map_texts
from civicroles.llm.merging import MergeTable
from civicroles.llm.ragged import Ragged
from civicroles.llm.vocabularies import load_vocabulary


class ArrayTokenizer:
    """Tokenises a batch of texts by applying merges to all its distinct pre-tokens at once."""

    def __init__(self, path: str):
        self._vocabulary = load_vocabulary(path)
        self._merges = MergeTable(self._vocabulary.merges)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        token_ids, pre_token_indices = self._merge_pre_tokens(texts)
        return pre_token_indices.with_values(
            token_ids.lengths[pre_token_indices.values]
        ).sums()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        token_ids, pre_token_indices = self._merge_pre_tokens(texts)
        return pre_token_indices.expand(token_ids)

    def _merge_pre_tokens(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        pre_tokens, pre_token_indices = self._vocabulary.pre_tokens(texts)
        return (
            self._merges.merge(self._vocabulary.symbols(pre_tokens)),
            pre_token_indices,
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    Counts match the tokenizer file's native library with no special tokens added. As in that library, a
    special token appearing in a text is one token for a ``.json`` file and plain text for a ``.model``.
    Null and empty texts count as 0, long texts are counted in full, and equal-rank merges apply left to
    right. Every input row, including duplicates, yields a row regardless of its id and other columns.
    """
    tokenizer = ArrayTokenizer(tokenizer_path)

    def count_batch(texts: pa.Array) -> Columns:
        return {"n_bytes": pc.binary_length(texts), "n_tokens": tokenizer.count(texts)}

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long")
