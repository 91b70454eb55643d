"""Near-duplicate embedding detection using Hamming search over learned binary codes and exact reranking.

Candidate generation shuffles only ids and short codes, once per route; see ``binary_codes``. Each task searches all
hash tables of one cell of a route for close codes and returns only rows with a candidate match, in packs that
co-locate the matches. Vectors are joined to those rows only and compared in double precision. A pair is counted
on the first route where it collides, and tasks return link counts and a spanning forest instead of the pairs.
Oversized cells are split into blocks, and each pair of blocks is a separate tile. Routes are processed in batches,
and Spark cleans up each batch's shuffle before the next, so disk usage does not grow with the number of routes.

Identical vectors are deduplicated before the search. Dense clusters need no internal comparisons: by the triangle
inequality, all vectors within half the threshold angle of a centre (a ball) are linked. Ball centres are estimated
from the sample, but membership is evaluated for every row.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from civicroles.llm.binary_codes import BinaryCoder, l2_normalize
from civicroles.llm.corpus import bounded_sample
from civicroles.llm.graphs import propagate_min_labels
from civicroles.llm.ragged import Ragged, expand_ranges
from civicroles.operators.frames import union_all
from civicroles.operators.ranking import first_per_group
from civicroles.operators.skew import (
    lowest,
    adaptive_join,
    count_aggregate,
    total,
    with_group_aggregates,
)
from civicroles.session import checkpoint, temporary_defaults

THRESHOLD = 0.9
RECALL = 0.99
SAMPLE_ROWS = 4_096
# Expected rows per hash bucket, expected rows per route cell, and maximum rows per block.
BUCKET_ROWS = 16
CELL_ROWS = 2**16
BLOCK_ROWS = 2**17
MIN_ROUTE_BITS = 4
ROUTES_AT_ONCE = 5
PACK_ROWS = 512
PAIR_BATCH_SIZE = 2**19
MIN_BALL_SAMPLE = 4

_NO_BALL = -1
_TILE_KEYS = ("route", "cell", "low", "high")
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link ``embedding`` vectors with cosine similarity of at least ``threshold``, with no false positives.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether it has that id). The index is fitted on at most ``sample_rows``
    vectors but covers all of them. A pair at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated to one vector, chosen by
    hash. A null id has no links and is kept. Empty input gives empty output; other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    is_valid = (
        col("vec_id").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    digest = when(
        is_valid,
        struct(xxhash64("embedding").alias("one"), F.hash("embedding").alias("other")),
    )
    rows = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), digest.alias("digest"), "embedding"
    )
    id_map = rows.groupBy("vec_id").agg(F.max("digest").alias("digest"))
    aggregates = {"node": lowest("vec_id"), "copies": count_aggregate()}
    id_map = checkpoint(
        with_group_aggregates(id_map, ["digest"], aggregates, "vec_id", min_rows=2)
    )
    id_map = id_map.withColumns(
        {"node": coalesce("node", "vec_id"), "copies": coalesce("copies", lit(1))}
    )

    nodes = id_map.filter("vec_id = node and digest is not null").drop("vec_id")
    vectors = rows.filter("digest is not null").withColumnRenamed("vec_id", "node")
    matches = checkpoint(
        _find_links(nodes, vectors, threshold, recall, sample_rows, block_rows)
    )
    edges = matches.filter("node != other").select("node", "other").distinct()
    links = (
        nodes.filter("copies > 1")
        .selectExpr("node", "copies - 1 as links")
        .union(matches.select("node", "links"))
    )
    linked_nodes = links.groupBy("node").agg(
        F.sum("links").alias("links"), col("node").alias("label")
    )
    components = propagate_min_labels(linked_nodes, edges).drop("component")
    return adaptive_join(
        id_map.select("vec_id", "node"), components, ["node"], "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0L) as n_links",
        "coalesce(label, vec_id) as component_id",
        "vec_id <=> coalesce(label, vec_id) as kept",
    )


def _find_links(
    nodes: DataFrame,
    vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return rows of ``node``, a partial count of its ``links``, and an ``other`` node in its component."""
    if not (n_nodes := nodes.count()):
        return nodes.selectExpr("node", "0L as links", "node as other")

    def fetch_vectors(node_subset: DataFrame) -> DataFrame:
        joined = adaptive_join(
            vectors, node_subset.select("node", "digest"), ["node", "digest"]
        )
        return joined.drop("digest").dropDuplicates(["node"])

    dimensions = max(vectors.agg(F.max(size("embedding"))).first()[0], 2)
    sample_table = (
        fetch_vectors(bounded_sample(nodes, "node", sample_rows))
        .toArrow()
        .sort_by("node")
    )
    sample = _to_unit_vectors(sample_table["embedding"], dimensions)
    route_bits = max(MIN_ROUTE_BITS, (n_nodes // CELL_ROWS).bit_length())
    coder = BinaryCoder.fit(
        sample,
        max(route_bits, (n_nodes // BUCKET_ROWS).bit_length()),
        threshold,
        recall,
        route_bits,
    )
    # The epsilon prevents rounding error from placing a pair just below the threshold in the same ball.
    ball_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    centres = _find_ball_centres(sample, ball_cosine)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, PACK_ROWS)
            for batch in batches
            for row in range(0, len(batch), PACK_ROWS)
        ):
            unit_vectors = _to_unit_vectors(chunk["embedding"], dimensions)
            in_ball = np.column_stack(
                [
                    np.zeros(len(unit_vectors), bool),
                    unit_vectors @ centres.T >= ball_cosine,
                ]
            )
            ball_ids = pa.array(in_ball.argmax(axis=1) + _NO_BALL, pa.int32())
            codes = coder.codes(unit_vectors)
            code_lists = Ragged.of_lengths(
                codes.ravel(), [codes.shape[1]] * len(codes)
            ).to_lists()
            yield chunk.drop_columns("embedding").append_column(
                "code", code_lists
            ).append_column("ball", ball_ids)

    encoded = vectors.mapInArrow(
        encode_batches,
        "node long, digest struct<one long, other int>, code array<long>, ball int",
    )
    deduplicated = first_per_group(encoded, ["node"], [desc("digest")]).drop("digest")
    indexed = checkpoint(
        deduplicated.join(nodes.select("node", "copies").hint("merge"), "node")
    )
    routes = range(len(coder.routes))
    candidates = union_all(
        _generate_candidates(
            indexed, coder, routes[start : start + ROUTES_AT_ONCE], block_rows
        )
        for start in routes[::ROUTES_AT_ONCE]
    )
    candidate_vectors = candidates.join(
        fetch_vectors(nodes.join(candidates, "node", "semi")).hint("merge"), "node"
    )
    reranked = candidate_vectors.groupBy(*_TILE_KEYS, "pack").applyInArrow(
        lambda pack: _rerank(pack, coder, dimensions, threshold),
        "node long, links long, other long",
    )
    members = indexed.filter(col("ball") != _NO_BALL).select("node", "copies", "ball")
    ball_stats = with_group_aggregates(
        members, ["ball"], {"other": lowest("node"), "members": total("copies")}, "node"
    )
    return reranked.union(
        ball_stats.selectExpr("node", "members - copies as links", "other")
    )


def _find_ball_centres(sample: np.ndarray, ball_cosine: float) -> np.ndarray:
    """Return the normalised centroids of the sample's dense clusters, largest cluster first."""
    neighbour_counts = np.array(
        [np.count_nonzero(sample @ vector >= ball_cosine) for vector in sample]
    )
    centres = []
    unassigned = np.ones(len(sample), bool)
    for row in np.argsort(-neighbour_counts, kind="stable")[
        : np.count_nonzero(neighbour_counts >= MIN_BALL_SAMPLE)
    ]:
        if unassigned[row]:
            is_neighbour = sample @ sample[row] >= ball_cosine
            centres.append(sample[is_neighbour].mean(axis=0))
            unassigned &= ~is_neighbour
    return l2_normalize(np.reshape(centres, (-1, sample.shape[1])))


def _generate_candidates(
    indexed: DataFrame, coder: BinaryCoder, routes: Sequence[int], block_rows: int
) -> DataFrame:
    """Build candidate packs for all tiles of ``routes``, checkpointed so that the shuffle files can be deleted."""
    with temporary_defaults(indexed.sparkSession, _SHUFFLE_CLEANUP_CONF):
        tiles, schema = _group_into_tiles(indexed, coder, routes, block_rows)
        return checkpoint(
            tiles.applyInArrow(
                lambda tile: _build_candidate_packs(tile, coder), f"{schema}, pack long"
            )
        )


def _group_into_tiles(
    indexed: DataFrame, coder: BinaryCoder, routes: Sequence[int], block_rows: int
) -> tuple[GroupedData, str]:
    """Return the index entries grouped by route, cell and block pair (``low``, ``high``), and their DDL schema.

    The blocks of a cell's largest ball are numbered last and are not paired with each other.
    """

    def build_cell_key(route: int) -> Column:
        masked = (
            col("code")[word].bitwiseAND(mask)
            for word, mask in enumerate(coder.routes[route].tolist())
        )
        return struct(lit(route).alias("route"), F.hash(*masked).alias("cell"))

    entries = indexed.select("*", inline(array(*map(build_cell_key, routes))))
    ball_stats = when(col("ball") != _NO_BALL, struct("count", "ball"))
    cell_sizes = (
        entries.groupBy("route", "cell", "ball")
        .count()
        .groupBy("route", "cell")
        .agg(F.sum("count").alias("size"), F.max(ball_stats).alias("core"))
    )
    oversized_cells = cell_sizes.filter(col("size") > block_rows).select(
        "route",
        "cell",
        col("core.ball").alias("core_ball"),
        ceil(col("core.count") / block_rows).alias("core_blocks"),
        ceil((col("size") - coalesce("core.count", lit(0))) / block_rows).alias(
            "rest_blocks"
        ),
    )
    with_block_counts = adaptive_join(
        entries, oversized_cells, ["route", "cell"], "node", "left"
    )
    rest_blocks = coalesce("rest_blocks", lit(1))
    core_blocks = coalesce("core_blocks", lit(0))
    in_core = col("ball").eqNullSafe(col("core_ball"))
    salt = xxhash64("node", "route")
    replicas = array_repeat(
        lit(0),
        when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks).cast("int"),
    )
    replicated = with_block_counts.select(
        *entries.columns,
        when(in_core, rest_blocks + pmod(salt, core_blocks))
        .otherwise(pmod(salt, rest_blocks))
        .alias("block"),
        posexplode(replicas).alias("partner", "unused"),
    )
    paired = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    paired = paired.drop("partner", "unused")
    return paired.groupBy(*_TILE_KEYS), paired.schema.toNullable().toDDL()


def _build_candidate_packs(tile: pa.Table, coder: BinaryCoder) -> pa.Table:
    """Return rows that first collide with a close code on this route, assigning matches to the same ``pack``."""
    tile = tile.sort_by("node")
    codes, ball_ids, sides, route = _extract_comparison_columns(tile)
    roots = np.arange(len(tile))
    for keys in coder.keys(codes, route):
        for pairs in _pairs_with_equal_keys(keys, sides):
            pairs = pairs[
                :, np.not_equal(*roots[pairs]) & np.not_equal(*ball_ids[pairs])
            ]
            pairs = pairs[:, coder.are_close(*codes[pairs])]
            roots = _union_components(
                roots, pairs[:, coder.first_route(*codes[pairs]) == route]
            )
    component_sizes = np.bincount(roots, minlength=len(tile))
    component_sizes[component_sizes == 1] = 0
    pack_ids = (np.cumsum(component_sizes) - component_sizes)[roots] // PACK_ROWS
    return tile.append_column("pack", pa.array(pack_ids)).filter(
        component_sizes[roots] > 0
    )


def _rerank(
    pack: pa.Table, coder: BinaryCoder, dimensions: int, threshold: float
) -> pa.Table:
    """Link a pack's vectors by exact cosine similarity, skipping pairs counted in a ball or on an earlier route."""
    pack = pack.sort_by("node")
    codes, ball_ids, sides, route = _extract_comparison_columns(pack)
    nodes = pack["node"].to_numpy()
    copies = pack["copies"].to_numpy()
    vectors = _to_unit_vectors(pack["embedding"], dimensions)
    link_counts = np.zeros(len(pack), np.int64)
    roots = np.arange(len(pack))
    step = PAIR_BATCH_SIZE // len(pack) + 1
    for start in range(0, len(pack), step):
        pairs = start + np.array(
            np.nonzero(
                np.triu(
                    vectors[start : start + step] @ vectors[start:].T >= threshold, 1
                )
            )
        )
        pairs = pairs[:, np.not_equal(*sides[pairs]) & np.not_equal(*ball_ids[pairs])]
        pairs = pairs[:, coder.first_route(*codes[pairs]) == route]
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
        roots = _union_components(roots, pairs)
    return pa.table(
        {"node": nodes, "links": link_counts, "other": nodes[roots]}
    ).filter(link_counts > 0)


def _extract_comparison_columns(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the codes, ball ids, sides and route of a tile's rows. Rows outside all balls get unique ball ids.

    Rows on the same side are not compared. The side is the block id if the tile has two blocks, else the ball id.
    """
    codes = pc.list_flatten(rows["code"]).to_numpy().reshape(len(rows), -1)
    ball_ids = rows["ball"].to_numpy()
    ball_ids = np.where(ball_ids == _NO_BALL, _NO_BALL - np.arange(len(rows)), ball_ids)
    sides = ball_ids if rows["low"][0] == rows["high"][0] else rows["block"].to_numpy()
    return codes, ball_ids, sides, rows["route"][0].as_py()


def _pairs_with_equal_keys(keys: np.ndarray, sides: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row index pairs with equal keys and different sides, in batches of about ``PAIR_BATCH_SIZE``."""
    order = np.lexsort((sides, keys))
    is_key_end = np.append(np.diff(keys[order]) != 0, True)
    is_side_end = is_key_end | np.append(np.diff(sides[order]) != 0, True)
    starts, stops = (
        (np.flatnonzero(is_end) + 1)[np.cumsum(is_end) - is_end]
        for is_end in (is_side_end, is_key_end)
    )
    batch_ids = np.cumsum(stops - starts) // PAIR_BATCH_SIZE
    for rows in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(batch_ids)) + 1):
        left, right = expand_ranges(starts[rows], stops[rows])
        yield order[np.array([rows[left], right])]


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the components connected by ``pairs`` and return each row's root, the minimum index in its component."""
    while (pairs := roots[pairs[:, np.not_equal(*roots[pairs])]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    vectors = np.zeros((len(embeddings), dimensions))
    vectors[
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = pc.list_flatten(embeddings)
    return l2_normalize(vectors)
