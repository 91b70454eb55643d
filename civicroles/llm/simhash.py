"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to generate candidates.

The (23, 12) Golay code puts every 23-bit word within three bits of one codeword. Decoding a word
and its 23 neighbours gives at most six codeword indices, and words that differ in at most two bits
always share one (Berkovich and El-Qawasmeh, The Computer Journal 43, 2000).

A fingerprint is split into a ring of ``max_distance + 1`` segments. By the pigeonhole principle, two matching
fingerprints agree in some segment and differ in at most two bits of the next two segments. Each bucket
key therefore combines a whole segment with a codeword index of the following bits, and no match is missed.

Near-duplicate fingerprints create hot buckets. These skip pairwise comparison: fingerprints are
grouped by their Hamming midpoints instead, which finds the same connected components in linear time.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
)

from civicroles.functions.expressions import constant
from civicroles.llm.corpus import (
    KEY_TYPE,
    Columns,
    document_key,
    map_batches,
    sanitize_text,
)
from civicroles.llm.graphs import propagate_min_labels
from civicroles.operators.skew import (
    lowest,
    adaptive_join,
    count_aggregate,
    salted_join,
    with_group_aggregates,
)
from civicroles.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
HOT_BUCKET_SIZE = 64
# Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101
CODE_BITS, CHECK_BITS = 23, 11

_SHINGLES_AT_ONCE = 65_536


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits (0 to 4).

    Returns, for each row, ``doc`` (its ``document_key``), ``doc_id``, ``fingerprint`` (the 64 bits as a
    signed long), ``component_id`` (the component's smallest id) and ``component`` (one of its
    fingerprints, which is unique to the component even if ids are not). Null texts and texts without words
    have fingerprint 0 and are linked as usual. Long texts are hashed in full, and tied bit votes give 0.
    Duplicate rows are preserved. Null ids are never used as labels, so a component with only null ids
    has a null ``component_id``. Other columns are ignored. ``hot_bucket_size`` does not affect the result.
    """

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            yield {
                "doc": batch["doc"],
                "fingerprint": [fingerprint(text, shingle_words) for text in texts],
            }

    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    fingerprints = checkpoint(
        map_batches(texts, fingerprint_batches, f"doc {KEY_TYPE}, fingerprint long")
    )
    return group_fingerprints(
        fingerprints.select("doc", "doc.doc_id", "fingerprint"),
        max_distance,
        hot_bucket_size,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicates`` component, preserving all columns.

    Keeps the row with the smallest id, ordering nulls last. If several rows share that id, only one is kept.
    """
    sort_key = struct(col("doc_id").isNull(), "doc")
    components = checkpoint(near_duplicates(docs, shingle_words, max_distance))
    with_canonical = with_group_aggregates(
        components, ["component"], {"best": lowest(sort_key, "doc")}, "doc", min_rows=2
    )
    duplicates = (
        with_canonical.filter("best is not null")
        .groupBy("doc", expr("doc = best").alias("stays"))
        .count()
        .filter("not stays or count > 1")
    )
    rows = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    flagged = adaptive_join(
        rows, duplicates.select("doc", "stays"), ["doc"], how="left"
    )
    return (
        flagged.filter("stays is null")
        .union(flagged.filter("stays").dropDuplicates(["doc"]))
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    n_shingles = max(len(words) - shingle_words + 1, 1) if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_AT_ONCE):
        shifted_words = (
            words[start + n : start + n + _SHINGLES_AT_ONCE]
            for n in range(min(shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted_words)),
                repeat(HASH_SEED),
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Assign a component to each (``doc_id``, ``fingerprint``) row, searching each distinct fingerprint once."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must lie between 0 and 4")
    nodes = checkpoint(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("label")
        )
    )
    keyed = nodes.select(
        "node", explode(golay_keys(col("node"), max_distance)).alias("key")
    )
    with_bucket_size = with_group_aggregates(
        keyed, ["key"], {"size": count_aggregate()}, "node", min_rows=2
    )
    candidates = checkpoint(with_bucket_size.filter("size > 1"))
    small_buckets = candidates.filter(col("size") <= hot_bucket_size).select(
        "key", "node"
    )
    verified_pairs = small_buckets.join(
        small_buckets.withColumnRenamed("node", "other").hint("merge"), "key"
    ).filter(
        (col("node") < col("other"))
        & (_hamming_distance(col("node"), col("other")) <= max_distance)
    )
    hot_nodes = (
        candidates.filter(col("size") > hot_bucket_size).select("node").distinct()
    )
    edges = (
        verified_pairs.select("node", "other")
        .union(_link_via_midpoints(hot_nodes, max_distance))
        .distinct()
    )
    labels = propagate_min_labels(nodes, edges).selectExpr(
        "node as fingerprint", "label as component_id", "component"
    )
    return salted_join(fingerprints, labels, ["fingerprint"], "doc_id").select(
        *fingerprints.columns, "component_id", "component"
    )


def golay_keys(bits: Column, max_distance: int = MAX_DISTANCE) -> Column:
    """Return a fingerprint's bucket keys. Fingerprints within ``max_distance`` share at least one key."""
    n_segments = max(max_distance + 1, 3)
    corrections = constant(_build_index_corrections(), "array<array<long>>")

    def build_segment_keys(segment: int) -> Column:
        start = 64 * segment // n_segments
        end = 64 * (segment + 1) // n_segments
        word = _circular_bit_slice(bits, end, CODE_BITS)
        key_prefix = shiftleft(
            _circular_bit_slice(bits, start, end - start) * n_segments + segment,
            CODE_BITS - CHECK_BITS,
        )
        uncorrected_key = key_prefix + shiftright(word, CHECK_BITS)
        return transform(corrections[_syndrome(word)], uncorrected_key.bitwiseXOR)

    return concat(*map(build_segment_keys, range(n_segments)))


def _golay_remainder(word: int) -> int:
    for shift in reversed(range(CODE_BITS - CHECK_BITS)):
        if word >> (CHECK_BITS + shift) & 1:
            word ^= GOLAY_POLYNOMIAL << shift
    return word


def _syndrome(word: Column) -> Column:
    """Compute a word's polynomial remainder, which is 0 for codewords. A codeword's index is its upper 12 bits."""
    parity_table = constant(
        [
            _golay_remainder(index << CHECK_BITS)
            for index in range(2 ** (CODE_BITS - CHECK_BITS))
        ],
        "array<int>",
    )
    return parity_table[shiftright(word, CHECK_BITS).cast("int")].bitwiseXOR(
        (word % 2**CHECK_BITS).cast("int")
    )


def _build_index_corrections() -> list[list[int]]:
    """Build, per syndrome, the XOR masks from a word's upper bits to the index of each codeword within four bits."""
    corrections = [[] for _ in range(2**CHECK_BITS)]
    for error in _generate_bit_masks(CODE_BITS, 4):
        corrections[_golay_remainder(error)].append(error >> CHECK_BITS)
    return corrections


def _link_via_midpoints(hot_nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that produce the same connected components as an all-pairs comparison.

    Any two matching fingerprints have a Hamming midpoint, and both are linked to the
    fingerprint nearest to it. The number of fingerprints around a midpoint is bounded.
    """
    masks = np.array(_generate_bit_masks(64, -(-max_distance // 2)), np.uint64).view(
        np.int64
    )
    exploded = hot_nodes.select(
        "node", explode(constant(masks.tolist(), "array<long>")).alias("step")
    )
    midpoints = exploded.groupBy(col("node").bitwiseXOR(col("step"))).agg(
        F.min(struct(bit_count("step"), "node"))["node"].alias("other"),
        collect_list("node").alias("nodes"),
    )
    edges = midpoints.select(
        explode(array_remove("nodes", col("other"))).alias("node"), "other"
    )
    return edges.filter(_hamming_distance(col("node"), col("other")) <= max_distance)


def _generate_bit_masks(n_bits: int, max_set_bits: int) -> list[int]:
    return [
        sum(1 << bit for bit in positions)
        for n in range(max_set_bits + 1)
        for positions in combinations(range(n_bits), n)
    ]


def _circular_bit_slice(bits: Column, start: int, count: int) -> Column:
    rotated = shiftrightunsigned(bits, start % 64).bitwiseOR(
        shiftleft(bits, -start % 64)
    )
    return rotated.bitwiseAND(2**count - 1)


def _hamming_distance(one: Column, other: Column) -> Column:
    return bit_count(one.bitwiseXOR(other))
