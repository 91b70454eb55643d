"""Near-duplicate detection: find postings whose description closely matches one with a lower id.

Similarity is the Jaccard index over sets of three-word shingles. Each posting needs only one
match, so its search stops as soon as one is found. This keeps the cost near linear even when a
third of all postings share the same boilerplate:

1. Identical sets are matched by hash and deduplicated, keeping the lowest id.
2. MinHash LSH banding assigns similar sets to shared buckets. This is the only approximate step.
3. Each set is compared with the lowest-id set and the smallest set in each of its buckets.
4. Unmatched sets search the rest of their buckets exhaustively. Three filters with no false
   negatives prune most candidate pairs: prefix and positional (Xiao, Wang, Lin and Yu,
   "Efficient similarity joins for near duplicate detection", WWW 2008) and bitmap (Sandes,
   Teodoro and Melo, "Bitmap filter", Information Systems 88, 2020).

Internally, ``id`` is an order-preserving numeric surrogate key and ``name`` holds the original id.
Each step shuffles shingles for the sets it compares and very few others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from civicroles.functions.status import is_active
from civicroles.functions.text import words
from civicroles.operators.frames import prevent_filter_pushdown, union_all
from civicroles.operators.ranking import first_per_group
from civicroles.operators.skew import (
    with_adaptive_group_aggregates,
    counted_join,
    max_aggregate,
    lowest,
    count_aggregate,
)
from civicroles.session import checkpoint

# With 12 bands of 5 rows, a pair with similarity 0.8 collides in at least one band with probability 99.1%.
SIMILARITY_THRESHOLD = 0.8
NUM_BANDS = 12
ROWS_PER_BAND = 5

BITMAP_WORDS = 4
BLOOM_FILTER_WORDS = 2**19

# Inverted lists are probed in slices of about SLICE_SIZE sets; coverage grows by PASS_GROWTH_FACTOR per pass.
SLICE_SIZE = 32
PASS_GROWTH_FACTOR = 16

# Floating-point tolerance, so that pairs exactly at the threshold are not pruned.
_EPSILON = 1e-6


def find_near_duplicates(jobs: DataFrame) -> DataFrame:
    """Return ``id``, ``match_id`` and exact ``similarity`` for each active posting with a lower-id near duplicate."""
    ordered = (
        jobs.filter(is_active())
        .select(col("id").alias("name"), "description")
        .dropna()
        .orderBy("name")
    )
    shingle_sets = checkpoint(
        _build_shingle_sets(ordered.withColumn("id", monotonically_increasing_id()))
    )
    signatures = shingle_sets.select("id", "size", "digest", "buckets")
    signatures = checkpoint(
        with_adaptive_group_aggregates(
            signatures, ["digest"], {"match_id": lowest("id")}, "id"
        ).drop("digest")
    )
    exact_duplicates = signatures.filter("match_id < id").select(
        "id", "match_id", lit(1.0).alias("similarity")
    )
    members = checkpoint(_find_shared_buckets(signatures.filter("match_id = id")))
    candidates = members.select(
        "id", explode(array("lowest", "smallest")).alias("match_id")
    )
    matches = _verify_candidates(
        _prepare_candidate_pairs(candidates, shingle_sets, "size", "bitmap").filter(
            _passes_bitmap_filter()
        ),
        shingle_sets,
    )
    index = checkpoint(
        _build_inverted_index(
            checkpoint(_get_unresolved_buckets(members, matches)), shingle_sets
        )
    )
    all_matches = _join_set_columns(
        union_all([exact_duplicates, matches, *_probe_index(index, shingle_sets)]),
        shingle_sets,
        "name",
    )
    return all_matches.filter("match_name < name").selectExpr(
        "name as id", "match_name as match_id", "similarity"
    )


def _build_shingle_sets(postings: DataFrame) -> DataFrame:
    """Compute each posting's hashed ``shingles`` and their ``size``, 128-bit ``digest``, ``buckets`` and ``bitmap``."""
    tokenized = prevent_filter_pushdown(
        postings.select("id", "name", words("description").alias("w"))
    ).filter("size(w) >= 3")
    hashes = expr(
        "transform(sequence(2, size(w) - 1), i -> xxhash64(w[i - 2], w[i - 1], w[i]))"
    )
    return tokenized.select(
        "id", "name", sort_array(array_distinct(hashes)).alias("shingles")
    ).withColumns(
        {
            "size": F.size("shingles"),
            "digest": concat_ws(
                " ", *(F.hex(xxhash64(lit(seed), "shingles")) for seed in range(2))
            ),
            **_build_sketches(col("shingles")),
        }
    )


def _build_sketches(shingles: Column) -> dict[str, Column]:
    """Compute one MinHash bucket per band and an XOR bitmap in which each shingle flips one bit.

    NumPy is much faster here than Spark's higher-order functions. The UDFs are closures so that
    executors do not need to import this package.
    """
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(NUM_BANDS, ROWS_PER_BAND), dtype=np.uint64
        )
        | 1
    )

    def flatten_with_offsets(shingle_sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = shingle_sets.offsets.to_numpy()
        return (
            shingle_sets.flatten().to_numpy().view(np.uint64),
            offsets[:-1] - offsets[0],
        )

    def to_list_array(columns: list[np.ndarray]) -> pa.Array:
        values = np.stack(columns, axis=1).view(np.int64).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(columns), dtype=np.int32), values
        )

    @arrow_udf("array<bigint>")
    def compute_buckets(shingle_sets: pa.Array) -> pa.Array:
        hashes, offsets = flatten_with_offsets(shingle_sets)
        return to_list_array(
            [
                sum(np.minimum.reduceat(hashes * m, offsets) * m for m in band)
                for band in multipliers
            ]
        )

    @arrow_udf("array<bigint>")
    def compute_bitmap(shingle_sets: pa.Array) -> pa.Array:
        hashes, offsets = flatten_with_offsets(shingle_sets)
        bit_mask = np.uint64(1) << (hashes % 64)
        word_index = hashes // 64 % BITMAP_WORDS
        return to_list_array(
            [
                np.bitwise_xor.reduceat(bit_mask * (word_index == i), offsets)
                for i in range(BITMAP_WORDS)
            ]
        )

    return {"buckets": compute_buckets(shingles), "bitmap": compute_bitmap(shingles)}


def _find_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per distinct set and ``bucket``, for buckets with more than one member."""
    banded = distinct_sets.select("id", "size", explode("buckets").alias("bucket"))
    aggregates = {
        "members": count_aggregate(),
        "lowest": lowest("id"),
        "smallest": lowest(struct("size", "id"), "id"),
    }
    return with_adaptive_group_aggregates(banded, ["bucket"], aggregates, "id").filter(
        "members > 1"
    )


def _apply_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, key: str = "id"
) -> DataFrame:
    """Keep rows whose key is in ``filter_keys``, plus a few false positives. A bounded Bloom filter avoids shuffling ``rows``."""
    word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
    bit_mask = expr(f"shiftleft(1L, hash({key})) | shiftleft(1L, hash({key}, 1))")
    bloom_filter = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) == bit_mask),
        "semi",
    )


def _prepare_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, *columns: str
) -> DataFrame:
    """Keep distinct pairs with ``match_id < id`` and add ``columns`` for both sides via ``_join_set_columns``."""
    return _join_set_columns(
        checkpoint(pairs.select("id", "match_id").filter("match_id < id").distinct()),
        shingle_sets,
        *columns,
    )


def _join_set_columns(
    pairs: DataFrame, shingle_sets: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` of both shingle sets onto each pair, naming the ``match_id`` side ``match_<column>``."""
    shingle_sets = shingle_sets.select("id", *columns)
    match_sets = _apply_bloom_filter(
        shingle_sets, pairs.selectExpr("match_id as id")
    ).toDF(*(f"match_{name}" for name in shingle_sets.columns))
    return counted_join(pairs, match_sets, ["match_id"], "id").join(
        _apply_bloom_filter(shingle_sets, pairs).hint("merge"), "id"
    )


def _verify_candidates(pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """For each ``id``, return the lowest-id candidate whose exact Jaccard similarity meets the threshold."""
    overlaps = _prepare_candidate_pairs(pairs, shingle_sets, "shingles").select(
        "id",
        "match_id",
        F.size(array_intersect("shingles", "match_shingles")).alias("shared"),
        (F.size("shingles") + F.size("match_shingles")).alias("sizes"),
    )
    scored = prevent_filter_pushdown(overlaps).selectExpr(
        "id", "match_id", "shared / (sizes - shared) as similarity"
    )
    return checkpoint(
        first_per_group(
            scored.filter(col("similarity") >= SIMILARITY_THRESHOLD),
            ["id"],
            ["match_id"],
        )
    )


def _get_unresolved_buckets(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all members of buckets in which at least one set still needs a match (``searching``)."""
    flagged = (
        members.filter("members > 2")
        .join(matches, "id", "left")
        .selectExpr(
            "id", "bucket", "members", "match_id is null and id > lowest as searching"
        )
    )
    return with_adaptive_group_aggregates(
        checkpoint(flagged), ["bucket"], {"needed": max_aggregate("searching")}, "id"
    ).filter("needed")


def _get_prefix_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's prefix: enough of its rarest shingles that any two matching sets share one."""
    shingles = shingle_sets.select("id", explode("shingles").alias("shingle"))
    rarest_first = sort_array(collect_list(struct("uses", "shingle")))["shingle"]
    prefix_length = (
        floor(count("*") * (1 - SIMILARITY_THRESHOLD) + _EPSILON) + 1
    ).cast("int")
    frequencies = (
        shingles.groupBy("shingle").agg(count("*").alias("uses")).filter("uses > 1")
    )
    with_frequencies = counted_join(shingles, frequencies, ["shingle"], "id", "left")
    return with_frequencies.groupBy("id").agg(
        F.slice(rarest_first, 1, prefix_length).alias("prefix")
    )


def _build_inverted_index(unresolved: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Build an inverted index with one list per small bucket and one per prefix shingle of each large bucket.

    ``room`` is the positional filter bound: the maximum size of a matching set, assuming the list's
    shingle is the rarest one the two sets share.
    """
    is_large_bucket = col("members") > SLICE_SIZE
    size = col("size")
    shingles = when(is_large_bucket, col("prefix")).otherwise(lit([0]))
    large_bucket_sets = _apply_bloom_filter(
        shingle_sets, unresolved.filter(is_large_bucket)
    ).join(unresolved.filter(is_large_bucket), "id", "left_semi")
    entries = checkpoint(
        unresolved.join(
            _get_prefix_shingles(
                checkpoint(large_bucket_sets.select("id", "shingles"))
            ),
            "id",
            "left",
        )
        .join(
            _apply_bloom_filter(shingle_sets, unresolved)
            .select("id", "name", "size", "bitmap")
            .hint("merge"),
            "id",
        )
        .select("*", posexplode(shingles).alias("place", "shingle"))
        .select(
            "id",
            "size",
            "bitmap",
            "searching",
            xxhash64("bucket", "shingle").alias("list"),
            xxhash64("name", xxhash64("bucket", "shingle")).alias("start"),
            floor(
                (size - col("place")) * (1 + 1 / SIMILARITY_THRESHOLD) - size + _EPSILON
            ).alias("room"),
        )
    )
    aggregates = {"listed": count_aggregate(), "least_size": lowest("size")}
    index = with_adaptive_group_aggregates(entries, ["list"], aggregates, "id").filter(
        "listed > 1"
    )
    return index.withColumns(
        {
            "slices": ceil(col("listed") / SLICE_SIZE),
            "searching": expr("searching and room >= least_size"),
        }
    ).drop("listed")


def _probe_index(index: DataFrame, shingle_sets: DataFrame) -> Iterator[DataFrame]:
    """Probe each ``searching`` entry's inverted list slice by slice until it matches or the list is exhausted.

    Each entry starts at its own hash-assigned slice, which balances the load across slices.
    """
    start_slice = pmod("start", "slices")
    match_columns = [
        col(name).alias(f"match_{name}") for name in ("id", "size", "room", "bitmap")
    ]
    pending = index.filter("searching")
    slices_read = 0
    probe_budget = index.count()
    while True:
        remaining_probes, max_slices = pending.agg(
            F.sum(col("slices") - slices_read), F.max("slices")
        ).first()
        if not remaining_probes:
            return
        slice_limit = (
            max_slices
            if remaining_probes <= probe_budget
            else max(1, slices_read * PASS_GROWTH_FACTOR)
        )
        candidates = (
            _apply_bloom_filter(index, pending, "list")
            .select("list", start_slice.alias("slice"), *match_columns)
            .hint("merge")
        )
        probes = pending.withColumn(
            "step",
            explode(sequence(lit(slices_read), least("slices", lit(slice_limit)) - 1)),
        )
        pairs = probes.withColumn(
            "slice", (start_slice + col("step")) % col("slices")
        ).join(candidates, ["list", "slice"])
        matches = _verify_candidates(
            pairs.filter("match_size <= room and size <= match_room").filter(
                _passes_bitmap_filter()
            ),
            shingle_sets,
        )
        yield matches
        if slice_limit >= max_slices:
            return
        pending = checkpoint(
            pending.filter(col("slices") > slice_limit).join(matches, "id", "left_anti")
        )
        slices_read = slice_limit


def _passes_bitmap_filter() -> Column:
    """Return whether a pair can meet the threshold. Bitmap Hamming distance is a lower bound on the symmetric difference."""
    hamming_distance = " + ".join(
        f"bit_count(bitmap[{i}] ^ match_bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    max_distance = (col("size") + col("match_size")) * (
        (1 - SIMILARITY_THRESHOLD) / (1 + SIMILARITY_THRESHOLD)
    ) + _EPSILON
    return expr(hamming_distance) <= max_distance
