"""Fill-in-the-middle examples (Bavarian et al., 2022): split a text in three and move the middle to the end.

A token is a run of A-Z and a-z, or any other single character. The token boundaries of a batch are stored in
one ``RoaringSet``: rank queries give each text's token count and two select queries give its split points.
All random choices derive from a hash of the seed and the id, so task retries are deterministic. No shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    split,
    substr,
    substring,
    when,
)

from civicroles.functions.expressions import ColumnOrName, any_of, first_match, let
from civicroles.llm.corpus import Columns, map_batches, select_texts
from civicroles.llm.ragged import Ragged
from civicroles.llm.roaring import RoaringSet

SEED = 1
INFILL_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

# The sentinel that precedes each segment, and the segment order for each form.
SENTINELS = {"prefix": "<P>", "middle": "<M>", "suffix": "<S>"}
SEGMENT_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
PLAIN_FORM = "plain"


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    infill_percent: int = INFILL_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Convert documents to fill-in-the-middle examples, one per input row.

    Returns ``doc_id``, ``n`` (token count), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``infill_percent`` of the texts are rearranged, ``suffix_first_percent`` of those as 'spm'. The
    rest stay plain, with null lengths, as do null and empty texts and those containing a sentinel.
    Equal split points give an empty middle, and long texts can be split at any token boundary. A null id
    is hashed as an empty string, and duplicate rows get identical results. Other columns are ignored,
    and empty input gives empty output.
    """
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    draws = {
        name: conv(substring(digest, 8 * index + 1, 8), 16, 10).cast("long")
        for index, name in enumerate(
            ("one_cut", "other_cut", "infill_lot", "order_lot")
        )
    }
    text = col("text")
    start = col("start")
    end = col("end")
    has_sentinel = any_of(map(text.contains, SENTINELS.values()))
    is_plain = (text == "") | has_sentinel | (col("infill_lot") % 100 >= infill_percent)
    form = (
        when(is_plain, PLAIN_FORM)
        .when(col("order_lot") % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    with_form = (
        select_texts(docs)
        .withColumns(draws)
        .select("doc_id", "text", "one_cut", "other_cut", form.alias("form"))
    )
    with_splits = map_batches(
        with_form,
        _add_split_points,
        "doc_id long, text string, form string, n long, start int, end int",
    )

    segments = {
        "prefix": left(text, start),
        "middle": text.substr(start + 1, end - start),
        "suffix": substr(text, end + 1),
    }
    output_cases = (
        (
            col("form") == name,
            concat(*(concat(lit(SENTINELS[part]), segments[part]) for part in order)),
        )
        for name, order in SEGMENT_ORDERS.items()
    )
    is_infill = col("form") != PLAIN_FORM
    return with_splits.select(
        "doc_id",
        "n",
        "form",
        when(is_infill, start).cast("long").alias("prefix_chars"),
        when(is_infill, end - start).cast("long").alias("middle_chars"),
        first_match(output_cases, text).alias("output"),
    )


def restore_text(output: ColumnOrName = "output", form: str = "form") -> Column:
    """Reconstruct the original text using only an example's ``output`` and ``form`` columns."""

    def reorder_segments(segments: Column) -> Column:
        return first_match(
            (
                col(form) == name,
                concat(*(segments[order.index(part) + 1] for part in SENTINELS)),
            )
            for name, order in SEGMENT_ORDERS.items()
        )

    restored = let(split(output, "|".join(SENTINELS.values())), reorder_segments)
    return coalesce(when(col(form) != PLAIN_FORM, restored), output)


def find_token_boundaries(characters: Ragged) -> RoaringSet:
    """Return the offsets in the flattened batch at which a token starts or a row ends."""
    lower_case = characters.values | 0x20
    is_letter = (lower_case >= ord("a")) & (lower_case <= ord("z"))
    is_boundary = np.append(~(is_letter & np.roll(is_letter, 1)), True)
    is_boundary[characters.offsets] = True
    return RoaringSet.of(is_boundary)


def _add_split_points(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        characters = Ragged.of_code_points(batch["text"])
        boundaries = find_token_boundaries(characters)
        token_offsets = boundaries.rank(characters.offsets)
        n_tokens = np.diff(token_offsets)
        split_points = np.sort(
            [
                batch[name].to_numpy() % (n_tokens + 1)
                for name in ("one_cut", "other_cut")
            ],
            axis=0,
        )
        start, end = (
            boundaries.select(token_offsets[:-1] + split_points)
            - characters.offsets[:-1]
        )
        yield {
            **{name: batch[name] for name in ("doc_id", "text", "form")},
            "n": n_tokens,
            "start": start,
            "end": end,
        }
