"""Group spelling variants under a much more frequent word at edit distance 1.

The vocabulary is never collected on one machine. Neighbouring words match before and after the edit, so words
are partitioned by a length and by their letters outside a window of positions. The prefix before the window
determines the partition's initial state in the vocabulary's acceptor, and each task composes the acceptors of
many partitions with the one-edit transducer at once; see ``acceptors``. The initial windows are the two halves
of a word, and the windows of oversized partitions are halved recursively. Each pair is therefore found exactly
once, and a task returns only each word's count and best neighbour.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from civicroles.llm.acceptors import Acceptor
from civicroles.llm.corpus import Columns, map_batches, select_texts
from civicroles.llm.ragged import Ragged
from civicroles.operators.frames import union_all
from civicroles.operators.skew import adaptive_join
from civicroles.session import checkpoint

MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
WORDS_PER_PARTITION = 20_000

LETTERS = "A-Za-zÀ-ÿ"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Null and empty texts yield no words, long texts are read in full, and duplicate rows are each counted.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0)
    token = col("run")
    # Skip translate where possible: it is slow, and most tokens are already lower case.
    word = when(token == lower(token), token).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        select_texts(docs)
        .select("doc_id", explode(tokens).alias("run"))
        .select("doc_id", word.alias("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    words_per_partition: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    ``n_near`` counts its neighbours: words one code point insertion, deletion or substitution away. ``form``
    is the most frequent neighbour, with ties broken by code-point order, provided its count ``form_n`` is at
    least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of forms.
    Null and empty words and other columns are ignored, every row is counted, and empty input gives empty output.
    ``words_per_partition`` bounds task memory and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    vocabulary = checkpoint(
        occurrences.groupBy(make_valid_utf8("word").alias("word"))
        .agg(count("*").alias("n"))
        .filter(when(col("n") >= min_count, F.length("word") >= max(min_length, 1)))
    )
    partitions = _assign_partitions(vocabulary, words_per_partition).withColumnRenamed(
        "word", "text"
    )
    neighbours = map_batches(
        partitions.repartition("partition").sortWithinPartitions("partition", "text"),
        lambda batches: map(_find_neighbours, _align_batches_to_partitions(batches)),
        "word string, n long, n_near long, best string, best_n long",
    )
    word_stats = (
        union_all([vocabulary.withColumn("n_near", lit(0)), neighbours])
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.max("best_n").alias("best_n"),
            F.min(when(col("n_near") > 0, struct(-col("best_n"), "best")))[
                "best"
            ].alias("best"),
        )
    )
    is_variant = col("best_n") >= min_ratio * col("n")
    form_columns = {
        "form": when(is_variant, col("best")),
        "form_n": when(is_variant, col("best_n")),
    }
    with_forms = checkpoint(word_stats.withColumns(form_columns).drop("best", "best_n"))
    return _with_roots(with_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_partitions(vocabulary: DataFrame, words_per_partition: int) -> DataFrame:
    """Assign each word to every ``partition`` where it may be the longer, equal-length or shorter word of a pair.

    A pair belongs to the partition whose ``length`` is that of the longer word and whose window
    ``[low, high)`` contains the first position at which the two differ. A single-position window cannot
    be split, but its partition has only one word per letter of the alphabet.
    """
    length = explode(array(F.length("word"), F.length("word") + 1)).alias("length")
    to_split = vocabulary.select("word", "n", length).withColumns(
        {"low": lit(0), "high": col("length")}
    )
    assigned = []
    while True:
        entries = _split_partitions(to_split)
        splittable_counts = (
            entries.filter("high - low > 1").groupBy("partition").count()
        )
        oversized = checkpoint(
            splittable_counts.filter(col("count") > words_per_partition)
        )
        if oversized.isEmpty():
            return union_all([*assigned, entries])
        with_counts = checkpoint(
            adaptive_join(entries, oversized, ["partition"], "word", "left")
        )
        assigned.append(with_counts.filter("count is null").drop("count"))
        to_split = with_counts.filter("count is not null")


def _split_partitions(entries: DataFrame) -> DataFrame:
    midpoint = expr("int((low + high) div 2)")
    halves = array(
        struct("low", midpoint.alias("high")), struct(midpoint.alias("low"), "high")
    )
    partition_key = expr(
        "concat_ws(':', length, low, high, left(word, low) || right(word, length - high))"
    )
    return (
        entries.select("word", "n", "length", inline(halves))
        .filter("low < high")
        .withColumn("partition", partition_key)
    )


def _align_batches_to_partitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no partition spans batches, dropping single-word partitions."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_start = np.flatnonzero(_is_partition_start(rows))[-1]
        yield from _drop_singleton_partitions(rows.slice(0, last_start))
        carryover = [rows.slice(last_start)]
    for rows in carryover:
        yield from _drop_singleton_partitions(rows)


def _drop_singleton_partitions(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    is_start = _is_partition_start(rows)
    if not is_start.all():
        yield rows.filter(~(is_start & np.roll(is_start, -1)))


def _is_partition_start(rows: pa.RecordBatch) -> np.ndarray:
    return (
        np.diff(rows["partition"].dictionary_encode().indices.to_numpy(), prepend=-1)
        != 0
    )


def _find_neighbours(rows: pa.RecordBatch) -> Columns:
    """For each word with neighbours in its partition, return their number and the most frequent one with its count."""
    n, length, low, high = (
        rows[name].to_numpy() for name in ("n", "length", "low", "high")
    )
    words = Ragged.of_code_points(rows["text"])
    is_start = _is_partition_start(rows)
    is_suffix = np.arange(len(words.values)) >= words.per_value(
        words.offsets[:-1] + low
    )
    acceptor = Acceptor.minimal(
        Ragged.of_lengths(words.values[is_suffix], words.lengths - low), is_start
    )
    pairs = acceptor.near_pairs((high - low)[is_start])
    # Skip pairs of two shorter words, which are counted in a partition of their own length.
    pairs = pairs[:, (words.lengths == length)[pairs[0]]]
    word_idx, neighbour_idx = np.hstack([pairs, pairs[::-1]])
    order = np.lexsort((neighbour_idx, -n[neighbour_idx], word_idx))
    word_idx, first_idx, neighbour_counts = np.unique(
        word_idx[order], return_index=True, return_counts=True
    )
    best_idx = neighbour_idx[order[first_idx]]
    return {
        "word": pc.take(rows["text"], word_idx),
        "n": n[word_idx],
        "n_near": neighbour_counts,
        "best": pc.take(rows["text"], best_idx),
        "best_n": n[best_idx],
    }


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping. Only forms that have a form themselves need to be resolved."""
    forms = (
        words.filter("form is not null").select(col("form").alias("word")).distinct()
    )
    chains = checkpoint(
        words.filter("form is not null")
        .join(forms, "word")
        .selectExpr("word as form", "form as root")
    )
    while True:
        next_hops = chains.selectExpr("form as root", "root as further")
        joined = checkpoint(adaptive_join(chains, next_hops, ["root"], "form", "left"))
        if joined.filter("further is not null").isEmpty():
            break
        chains = joined.select("form", coalesce("further", "root").alias("root"))
    return adaptive_join(words, chains, ["form"], "word", "left").withColumn(
        "root", coalesce("root", "form", "word")
    )
