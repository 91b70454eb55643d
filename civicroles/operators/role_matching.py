"""Recommend postings using implicit-feedback collaborative filtering (Hu, Koren and Volinsky, ICDM 2008).

Alternating least squares (ALS) learns a vector for each subscriber and posting from saves and applications.
Most postings have too few interactions, so their states, sectors and employer types are also treated as items.
Sign-up preferences are items too, which handles cold-start subscribers who have no interactions.

A score is bounded by the product of the two vectors' norms (Teflioudi et al., "LEMP", SIGMOD 2015). Postings
are therefore scored in blocks in descending norm order, and a subscriber is pruned as soon as no remaining
posting could enter their top k. The result is identical to scoring all pairs.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from civicroles.functions.places import States, state_code
from civicroles.functions.status import is_active, is_open
from civicroles.operators.engagement import MAX_SUGGESTIONS, get_first_actions
from civicroles.operators.frames import create_literal_df, union_all
from civicroles.operators.learning import HOLDOUT_MODULUS, prefix_terms
from civicroles.operators.ranking import with_row_number, top_per_group
from civicroles.operators.skew import counted_join, adaptive_join
from civicroles.session import checkpoint

ALS_PARAMS = {"rank": 32, "maxIter": 8, "regParam": 0.1, "alpha": 4.0}
# Implicit feedback weights: an application, a save, and each posting attribute or stated preference.
APPLIED_WEIGHT = 1.5
SAVED_WEIGHT = 1.0
TRAIT_WEIGHT = 0.25
RATINGS_PER_BLOCK = 2_000_000
POSTINGS_PER_BLOCK = 512
BLOCKS_PER_SHARD = 256
LOT_SUBSCRIBERS = 65_536

# Tolerance that keeps floating-point error from ending a search too early.
_EPSILON = 1e-9


class LatentFactors(NamedTuple):
    """The learned ``vector`` for each ``subscriber_id`` and each ``job_id`` with at least one interaction."""

    subscribers: DataFrame
    postings: DataFrame


class MatchResult(NamedTuple):
    """The top ``job_id`` values per subscriber with ``pos`` and ``score``, and the fraction of all pairs scored."""

    lists: DataFrame
    scored_share: float


def match_postings(
    actions: DataFrame,
    subscribers: DataFrame,
    jobs: DataFrame,
    states: States,
    now: datetime,
) -> MatchResult:
    """Recommend the top unseen open postings to each active subscriber with an interaction or stated preference.

    Postings without interactions have no vector and are excluded; ``preferences.rank_by_fit_score`` covers those.
    """
    interactions = checkpoint(
        get_first_actions(actions, subscribers.select("subscriber_id"))
    )
    factors = fit_latent_factors(interactions, subscribers, jobs, states)
    subscriber_factors = factors.subscribers.join(
        subscribers.filter(is_active()), "subscriber_id", "semi"
    )
    return top_k_by_inner_product(
        subscriber_factors,
        factors.postings.join(_get_open_job_ids(jobs, now), "job_id"),
        interactions,
    )


def fit_latent_factors(
    interactions: DataFrame, subscribers: DataFrame, jobs: DataFrame, states: States
) -> LatentFactors:
    """Fit ALS on the interactions. Random initialization depends on the block count, which is derived only from the data."""
    traits = array(
        concat(lit("state:"), state_code("location_state", states)),
        *(concat(lit(f"{name}:"), name) for name in ("sector", "organization_type")),
    )
    enriched = counted_join(
        interactions,
        jobs.select(col("id").alias("job_id"), traits.alias("traits")),
        ["job_id"],
        "subscriber_id",
    )
    preference_terms = concat(
        *(
            prefix_terms(name, coalesce(name, array()))
            for name in ("gov_levels", "func_areas")
        )
    )
    weight = when(col("applied_at").isNull(), SAVED_WEIGHT).otherwise(APPLIED_WEIGHT)
    exploded_items = posexplode(
        array_prepend("traits", concat(lit("job:"), "job_id"))
    ).alias("pos", "thing")
    posting_weight = when(col("pos") == 0, weight).alias("weight")
    signals = (
        union_all(
            [
                enriched.select("*", exploded_items).select(
                    "subscriber_id", "thing", posting_weight
                ),
                subscribers.select(
                    "subscriber_id",
                    explode(array_distinct(preference_terms)).alias("thing"),
                ),
            ]
        )
        .dropna(subset="thing")
        .fillna({"weight": TRAIT_WEIGHT})
    )
    ratings = checkpoint(
        signals.groupBy("subscriber_id", "thing").agg(F.sum("weight").alias("rating"))
    )
    users, items = (
        checkpoint(with_row_number(ratings.select(key).distinct(), [key], index_column))
        for key, index_column in (("subscriber_id", "user"), ("thing", "item"))
    )
    if num_blocks := -(-ratings.count() // RATINGS_PER_BLOCK):
        item_indexed = checkpoint(
            counted_join(ratings, items, ["thing"], "subscriber_id").drop("thing")
        )
        indexed_ratings = counted_join(item_indexed, users, ["subscriber_id"], "item")
        # Each vector is sent to every block that needs it; checkpointing lets Spark clean up earlier shuffle files.
        als = ALS(
            implicitPrefs=True, seed=0, checkpointInterval=2, **ALS_PARAMS
        ).setNumBlocks(max(8, num_blocks))
        model = als.fit(
            checkpoint(
                indexed_ratings.select("user", "item", "rating").orderBy("user", "item")
            )
        )
        factors = model.userFactors, model.itemFactors
    else:
        factors = [
            create_literal_df(jobs.sparkSession, [], "id int, features array<float>")
        ] * 2
    postings = items.filter(col("thing").startswith("job:")).selectExpr(
        "substr(thing, 5) as job_id", "item"
    )
    return LatentFactors(
        *(
            checkpoint(
                index_df.join(
                    factors_df.selectExpr(
                        f"id as {index_column}", "features as vector"
                    ),
                    index_column,
                ).drop(index_column)
            )
            for index_df, index_column, factors_df in zip(
                (users, postings), ("user", "item"), factors
            )
        )
    )


def top_k_by_inner_product(
    subscribers: DataFrame,
    postings: DataFrame,
    interactions: DataFrame,
    limit: int = MAX_SUGGESTIONS,
    block: int = POSTINGS_PER_BLOCK,
) -> MatchResult:
    """Return each subscriber's top ``limit`` postings by inner product, excluding ``interactions``; ties break by id.

    Each pass covers twice as many shards of posting blocks as the previous one. A task scores one subscriber bucket
    against one shard and emits only scores that reach the subscriber's threshold (``bar``), their current k-th best score.
    """
    sc = subscribers.sparkSession.sparkContext
    shard_size = block * BLOCKS_PER_SHARD
    ranked = with_row_number(
        postings.withColumn("length", _vector_norm()),
        [desc("length"), "job_id"],
        "place",
    )
    postings = checkpoint(
        ranked.withColumn("shelf", expr(f"(place - 1) div {shard_size}"))
    )
    seen = counted_join(
        interactions,
        postings.select("job_id", "shelf", "place"),
        ["job_id"],
        "subscriber_id",
    )
    seen = checkpoint(
        seen.groupBy("subscriber_id", "shelf").agg(collect_list("place").alias("seen"))
    )
    schema = "subscriber_id bigint, job_id string, score double"
    top_matches = create_literal_df(subscribers.sparkSession, [], f"{schema}, pos int")
    pending = subscribers.withColumn("bar", lit(-np.inf))
    num_subscribers = subscribers.count()
    num_postings = postings.count()
    first_shard, pairs_scored = 0, sc.accumulator(0)
    while first_shard * shard_size < num_postings and (num_pending := pending.count()):
        last_shard = min(2 * first_shard, (num_postings - 1) // shard_size)
        buckets_for_parallelism = min(
            num_pending // block,
            sc.defaultParallelism // (last_shard + 1 - first_shard),
        )
        num_buckets = max(num_pending // LOT_SUBSCRIBERS + 1, buckets_for_parallelism)
        in_shard_range = col("shelf").between(first_shard, last_shard)
        replicated_subscribers = pending.select(
            "*",
            pmod(F.hash("subscriber_id"), lit(num_buckets)).alias("lot"),
            explode(sequence(lit(first_shard).cast("long"), lit(last_shard))).alias(
                "shelf"
            ),
        ).join(
            seen.filter(in_shard_range).hint("merge"),
            ["subscriber_id", "shelf"],
            "left",
        )
        replicated_postings = postings.filter(in_shard_range).withColumn(
            "lot", explode(sequence(lit(0), lit(num_buckets - 1)))
        )
        cogrouped = replicated_subscribers.groupBy("shelf", "lot").cogroup(
            replicated_postings.groupBy("shelf", "lot")
        )
        candidates = top_matches.drop("pos").union(
            cogrouped.applyInArrow(_make_scorer(limit, block, pairs_scored), schema)
        )
        top_matches = checkpoint(
            top_per_group(
                candidates, ["subscriber_id"], [desc("score"), "job_id"], limit
            )
        )
        first_shard = last_shard + 1
        max_remaining_norm = (
            postings.filter(col("shelf") >= first_shard).agg(F.max("length")).first()[0]
            or 0.0
        )
        thresholds = top_matches.filter(col("pos") == limit).select(
            "subscriber_id", "score"
        )
        with_thresholds = pending.join(thresholds, "subscriber_id", "left").withColumn(
            "bar", coalesce("score", "bar")
        )
        pending = checkpoint(
            with_thresholds.filter(
                _vector_norm() * max_remaining_norm * (1 + _EPSILON) >= col("bar")
            ).drop("score")
        )
    return MatchResult(
        top_matches.select("subscriber_id", "pos", "job_id", "score"),
        pairs_scored.value / max(num_subscribers * num_postings, 1),
    )


def evaluate_holdout_recall(
    actions: DataFrame,
    subscribers: DataFrame,
    jobs: DataFrame,
    now: datetime,
    methods: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Hold out a fifth of the interactions, run each ``method`` on the remaining actions, and count its ``hits``.

    ``recall`` is ``hits`` divided by ``hidden``, the number of held-out interactions between active subscribers and open postings.
    """
    is_holdout = pmod(xxhash64("subscriber_id", "job_id"), lit(HOLDOUT_MODULUS)) == 0
    interactions = get_first_actions(
        actions.filter(is_holdout),
        subscribers.filter(is_active()).select("subscriber_id"),
    )
    join_keys = ["subscriber_id", "job_id"]
    holdout = checkpoint(
        adaptive_join(
            interactions, _get_open_job_ids(jobs, now), ["job_id"], "subscriber_id"
        ).select(join_keys)
    )
    # Materialize each method's metrics before starting the next so Spark can free its shuffles and checkpoints.
    return union_all(
        checkpoint(
            holdout.join(
                recommend(actions.filter(~is_holdout)).select(*join_keys, "pos"),
                join_keys,
                "left",
            ).agg(
                lit(name).alias("method"),
                count("*").alias("hidden"),
                count("pos").alias("hits"),
                try_divide(count("pos"), count("*")).alias("recall"),
            )
        )
        for name, recommend in methods.items()
    )


def _get_open_job_ids(jobs: DataFrame, now: datetime) -> DataFrame:
    return jobs.filter(is_active() & is_open(now)).select(col("id").alias("job_id"))


def _vector_norm() -> Column:
    return expr(
        "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * value))"
    )


def _make_scorer(limit: int, block: int, pairs_scored: Accumulator) -> Callable:
    """Build the scoring function. As a closure it is serialized by value, so executors don't need this package installed."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(table["vector"])
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )

    def score_batch(
        subscribers: pa.Table,
        postings: pa.Table,
        posting_vectors: np.ndarray,
        id_ranks: np.ndarray,
    ) -> pa.Table:
        subscriber_vectors = to_matrix(subscribers)
        thresholds = subscribers["bar"].to_numpy().copy()
        seen = subscribers["seen"].combine_chunks()
        seen_rows = seen.value_parent_indices().to_numpy()
        norms = np.linalg.norm(subscriber_vectors, axis=1)
        seen_blocks, seen_offsets = np.divmod(
            seen.flatten().to_numpy() - postings["place"][0].as_py(), block
        )
        top_scores = np.full((len(subscriber_vectors), limit), -np.inf)
        top_indices = np.zeros((len(subscriber_vectors), limit), int)
        for start in range(0, len(posting_vectors), block):
            upper_bounds = norms * postings["length"][start].as_py()
            is_pending = upper_bounds * (1 + _EPSILON) >= thresholds
            if not len(rows := np.flatnonzero(is_pending)):
                break
            products = (
                subscriber_vectors[rows] @ posting_vectors[start : start + block].T
            )
            pairs_scored.add(products.size)
            seen_mask = (seen_blocks == start // block) & is_pending[seen_rows]
            products[
                np.searchsorted(rows, seen_rows[seen_mask]), seen_offsets[seen_mask]
            ] = -np.inf
            has_candidates = (
                products.max(axis=1) >= (thresholds - _EPSILON * upper_bounds)[rows]
            )
            rows, products, kth = (
                rows[has_candidates],
                products[has_candidates],
                max(products.shape[1] - limit, 0),
            )
            cutoffs = (
                np.maximum(thresholds[rows], np.partition(products, kth)[:, kth])
                - _EPSILON * upper_bounds[rows]
            )
            candidate_rows, candidate_offsets = np.nonzero(
                (products >= cutoffs[:, None]) & (products > -np.inf)
            )
            # Sum in a fixed order so identical vectors get identical scores regardless of block shape.
            candidate_scores = (
                subscriber_vectors[rows[candidate_rows]]
                * posting_vectors[start + candidate_offsets]
            ).cumsum(axis=1)[:, -1]
            subscriber_indices = np.append(rows.repeat(limit), rows[candidate_rows])
            scores = np.append(top_scores[rows], candidate_scores)
            posting_indices = np.append(top_indices[rows], start + candidate_offsets)
            order = np.lexsort((id_ranks[posting_indices], -scores, subscriber_indices))
            selected_indices = order[
                np.searchsorted(subscriber_indices[order], rows)[:, None]
                + np.arange(limit)
            ]
            top_scores[rows], top_indices[rows] = (
                scores[selected_indices],
                posting_indices[selected_indices],
            )
            thresholds = np.maximum(thresholds, top_scores[:, -1])
        has_score = top_scores > -np.inf
        subscriber_ids = subscribers["subscriber_id"].take(has_score.nonzero()[0])
        job_ids = postings["job_id"].take(top_indices[has_score])
        return pa.table(
            {
                "subscriber_id": subscriber_ids,
                "job_id": job_ids,
                "score": top_scores[has_score],
            }
        )

    def score_cogroup(subscribers: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(subscribers):
            ids = {
                "subscriber_id": subscribers["subscriber_id"],
                "job_id": postings["job_id"][:0],
            }
            return pa.table({**ids, "score": np.empty(0)})
        postings = postings.sort_by("place").combine_chunks()
        shard = postings, to_matrix(postings), pc.rank(postings["job_id"]).to_numpy()
        return pa.concat_tables(
            score_batch(subscribers.slice(start, block), *shard)
            for start in range(0, len(subscribers), block)
        )

    return score_cogroup
