"""Connected components by iterative graph contraction.

Each iteration range-partitions the edges by node into tasks of bounded size. Each task contracts
its local components to root nodes, and nodes assigned multiple roots connect those roots in the
next, smaller graph. The root is the node with the lowest hash, reseeded every iteration, so each
iteration removes a constant fraction of the nodes regardless of graph diameter (Bögeholz, Brand
and Todor, "In-database connected component analysis", ICDE 2020).
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    xxhash64,
)

from civicroles.operators.skew import lowest, salted_join, with_group_aggregates
from civicroles.session import checkpoint

EDGES_PER_TASK = 500_000


def group_by_shared_links(
    memberships: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group the ``node`` values that share a ``link``, directly or transitively.

    Returns ``node`` and ``component``, excluding isolated nodes. A link shared by n nodes
    produces n - 1 edges to its minimum node rather than an edge for every pair.
    """
    star_edges = with_group_aggregates(
        memberships, ["link"], {"other": lowest("node")}, "node", min_rows=2
    )
    return connected_components(
        star_edges.filter("node != other").select("node", "other"), edges_per_task
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given (``node``, ``other``) edges with string or integer ids.

    The component id is one of its node ids, but not necessarily the minimum.
    """
    contractions = []
    edges = checkpoint(edges)
    while (edge_count := edges.count()) > edges_per_task:
        symmetric_edges = edges.unionByName(
            edges.select(col("other").alias("node"), col("node").alias("other"))
        )
        ranked = _with_hash_ranks(symmetric_edges, seed=len(contractions))
        # Unlike hash partitioning by node, range partitioning spreads a high-degree node's edges across tasks.
        partitioned = ranked.repartitionByRange(
            math.ceil(2 * edge_count / edges_per_task), "node_rank", "other_rank"
        )
        roots = checkpoint(
            _find_local_components(partitioned)
            .groupBy("node")
            .agg(collect_set("component").alias("roots"))
        )
        contractions.append(roots.select("node", array_min("roots").alias("root")))
        root_edges = roots.select(
            array_min("roots").alias("other"), explode("roots").alias("node")
        )
        edges = checkpoint(root_edges.filter("node != other").distinct())

    # At most edges_per_task edges remain, so it is safe to coalesce to one partition.
    components = checkpoint(
        _find_local_components(
            _with_hash_ranks(edges, seed=len(contractions)).coalesce(1)
        )
    )
    for contraction in reversed(contractions):
        joined = salted_join(
            contraction,
            components.withColumnRenamed("node", "root"),
            ["root"],
            "node",
            "left",
        )
        components = checkpoint(
            joined.select("node", coalesce("component", "root").alias("component"))
        )
    return components


def _with_hash_ranks(edges: DataFrame, seed: int) -> DataFrame:
    return edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(endpoint, lit(seed))
            for endpoint in ("node", "other")
        }
    )


def _find_local_components(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(
        _make_local_component_finder(), f"node {node_type}, component {node_type}"
    )


def _make_local_component_finder() -> Callable:
    """Return a union-find closure. It is pickled by value, so executors do not need this package installed."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "other") for batch in batches]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [
                batch[column]
                for column in ("node_rank", "other_rank")
                for batch in batches
            ]
        )
        rank_order = np.argsort(ranks)
        left, right = np.argsort(rank_order)[codes].reshape(2, -1)
        parent = np.arange(len(ranks))
        while (is_unmerged := parent[left] != parent[right]).any():
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch({"node": nodes, "component": nodes.take(parent)})

    return find_components
