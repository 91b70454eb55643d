"""Cluster unknown postings by text similarity so a curator can approve or block them in bulk.

Postings are grouped by employer, and employers are then clustered by k-means with cosine similarity. Terms are
never hashed, and centroids are stored as sparse table rows, pruned to the top terms per centroid and the top
centroids per term. An employer is compared only with centroids that share a term with it, so neither the cost
per row nor the feature resolution depends on the number of rows or clusters.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    when,
)

from civicroles.functions.status import is_unknown
from civicroles.functions.text import null_if_empty, or_empty, build_search_text, words
from civicroles.operators.learning import prefix_terms
from civicroles.operators.ranking import (
    first_per_group,
    with_row_number,
    top_n,
    top_per_group,
)
from civicroles.operators.skew import counted_join
from civicroles.session import checkpoint
from civicroles.sources.scratch import Stage, staging

NUM_TOP_TERMS = 8
TERMS_PER_CENTROID = 64
CENTROIDS_PER_TERM = 16
MIN_COSINE_SIMILARITY = 0.25
# Convergence tolerance: stop when an iteration improves total cosine similarity by less than this fraction.
MIN_GAIN = 0.02
# Centroid weights for this many of the most frequent terms are broadcast. The rest are joined.
COMMON_TERMS = 8192

# Whether a posting belongs on the board depends on its employer more than on its duties.
EMPLOYER = "employer"
EMPLOYER_WEIGHT = 4

# Weights are fixed-point integers, so sums do not depend on row order.
_FIXED_POINT_SCALE = 10_000
_SUM_OF_SQUARES_SQL = "sum(cast(weight as decimal(18)) * weight)"


def cluster_unknowns(jobs: DataFrame, clusters: int | None = None) -> DataFrame:
    """Return one row per unknown posting with its ``cluster_no``, ``cluster_size`` and ``top_terms``.

    All words in the employer, title and description are weighted by TF-IDF. Each employer's highest-weighted
    shared term seeds a centroid. If ``clusters`` is set, only that many seeds are kept, ranked by employer count.
    An employer that matches no centroid forms its own cluster, however small. Postings without an employer
    are grouped by title. Clusters are numbered from 1 by descending size. Terms prefixed with 'employer:'
    come from the employer's name. ``shared_terms`` lists the top terms that a posting contains; a posting
    with few of them should be reviewed individually.
    """
    with staging(jobs.sparkSession) as stage:
        return checkpoint(_cluster_postings(jobs, clusters, stage))


def _cluster_postings(jobs: DataFrame, clusters: int | None, stage: Stage) -> DataFrame:
    employer, title = (
        concat_ws(" ", words(name)) for name in ("organization", "title")
    )
    owner = coalesce(null_if_empty(employer), concat(lit("title:"), title)).alias(
        "owner"
    )
    postings = stage(
        jobs.filter(is_unknown()).select(
            "id", "source", "title", "organization", owner, _extract_terms()
        )
    )
    owners = checkpoint(postings.groupBy("owner").agg(count("*").alias("postings")))
    vectors = _build_unit_vectors(postings, owners, stage)
    assignments = owners.join(
        _fit_clusters(vectors.filter("owners > 1"), clusters), "owner", "left"
    )
    assignments = checkpoint(
        assignments.withColumn(
            "cluster", coalesce("cluster", concat(lit("alone:"), "owner"))
        )
    )

    sizes = assignments.groupBy("cluster").agg(F.sum("postings").alias("cluster_size"))
    weights = (
        counted_join(vectors, assignments, ["owner"], "term")
        .groupBy("cluster", "term")
        .agg(F.sum(col("weight") * col("postings")).alias("weight"))
    )
    top_terms = (
        top_per_group(weights, ["cluster"], [desc("weight"), "term"], NUM_TOP_TERMS)
        .groupBy("cluster")
        .agg(sort_array(collect_list(struct("pos", "term")))["term"].alias("top_terms"))
    )
    summaries = with_row_number(
        sizes, [desc("cluster_size"), "cluster"], "cluster_no"
    ).join(top_terms, "cluster", "left")
    owner_clusters = counted_join(assignments, summaries, ["cluster"], "owner").select(
        "owner",
        col("cluster_no").cast("int"),
        "cluster_size",
        coalesce("top_terms", array()).alias("top_terms"),
    )
    return counted_join(postings, owner_clusters, ["owner"], "id").select(
        "id",
        "source",
        "title",
        "organization",
        "cluster_no",
        "cluster_size",
        "top_terms",
        array_intersect("top_terms", "terms").alias("shared_terms"),
    )


def _extract_terms() -> Column:
    """Extract a posting's distinct terms, excluding its city so that clusters do not form by location."""
    city_words = words(or_empty("location_city"))
    employer_terms = prefix_terms(
        EMPLOYER, array_except(words(or_empty("organization")), city_words)
    )
    return concat(
        employer_terms,
        array_except(words(build_search_text("title", "description")), city_words),
    ).alias("terms")


def _build_unit_vectors(
    postings: DataFrame, owners: DataFrame, stage: Stage
) -> DataFrame:
    """Compute the normalized TF-IDF ``weight`` per ``owner`` and ``term``, with document frequency in ``owners``."""
    term_freq = stage(
        postings.select("owner", explode("terms").alias("term"))
        .groupBy("owner", "term")
        .count()
    )
    doc_freq = term_freq.groupBy("term").agg(count("*").alias("owners"))
    term_stats = counted_join(
        stage(counted_join(term_freq, doc_freq, ["term"], "owner")),
        owners,
        ["owner"],
        "term",
    )
    boost = when(col("term").startswith(f"{EMPLOYER}:"), EMPLOYER_WEIGHT).otherwise(1)
    # Downweight both very common and very rare terms, since neither clusters employers well.
    adjusted_idf = log((owners.count() + 1) / col("owners")) * log1p("owners")
    weight = ceil(
        _FIXED_POINT_SCALE * boost * adjusted_idf * col("count") / col("postings")
    )
    weighted = stage(
        term_stats.select("owner", "term", "owners", weight.alias("weight"))
    )
    norms = weighted.groupBy("owner").agg(
        expr(f"sqrt({_SUM_OF_SQUARES_SQL}) as length")
    )
    return stage(_normalize_weights(counted_join(weighted, norms, ["owner"], "term")))


def _fit_clusters(vectors: DataFrame, clusters: int | None) -> DataFrame:
    """Run k-means and return the ``cluster`` of each ``owner`` that meets the similarity threshold."""
    members = first_per_group(vectors, ["owner"], [desc("weight"), "term"]).selectExpr(
        "owner", "term as cluster"
    )
    if clusters:
        largest = (
            members.groupBy("cluster")
            .count()
            .orderBy(desc("count"), "cluster")
            .limit(clusters)
        )
        members = counted_join(
            checkpoint(members), largest.select("cluster"), ["cluster"], "owner"
        )
    terms = vectors.select("term", "owners").distinct()
    common_terms = broadcast(
        checkpoint(
            top_n(terms, [desc("owners"), "term"], COMMON_TERMS, "slot").drop("owners")
        )
    )
    indexed = vectors.join(common_terms, "term", "left")
    common_weights = collect_list(
        when(
            col("slot").isNotNull(),
            struct("slot", col("weight").cast("int").alias("own")),
        )
    )
    packed = checkpoint(
        indexed.groupBy("owner")
        .agg(common_weights.alias("held"))
        .select("owner", "held.slot", "held.own")
    )
    score = 0
    while True:
        centroids = checkpoint(
            _compute_centroids(vectors, members).join(common_terms, "term", "left")
        )
        nearest = _nearest(
            packed, indexed.filter("slot is null").drop("slot"), centroids
        )
        members = nearest.select("owner", "cluster")
        previous_score = score
        score = nearest.agg(F.sum("cosine")).first()[0] or 0
        if score <= previous_score * (1 + MIN_GAIN):
            return members


def _nearest(packed: DataFrame, rare: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each ``owner``'s nearest ``cluster`` and its ``cosine``, if it meets the threshold. Ties break by name.

    Nearly all weight products come from common terms, so those are summed map-side to avoid a shuffle.
    """
    common_centroids = (
        centres.filter("slot is not null")
        .select("slot", "cluster", "centre_weight")
        .toArrow()
    )
    common_centroids = packed.sparkSession.sparkContext.broadcast(
        common_centroids.sort_by("slot")
    )
    rare_matches = counted_join(rare, centres.filter("slot is null"), ["term"], "owner")
    dot_products = rare_matches.groupBy("owner", "cluster").agg(
        expr("sum(weight * centre_weight) as product")
    )
    rare_scores = dot_products.groupBy("owner").agg(
        collect_list(struct("cluster", "product")).alias("further")
    )
    nearest = packed.join(rare_scores.hint("merge"), "owner", "left").mapInArrow(
        _make_cluster_assigner(common_centroids),
        "owner string, cluster string, cosine bigint",
    )
    assignments = checkpoint(
        nearest.filter(col("cosine") >= MIN_COSINE_SIMILARITY * _FIXED_POINT_SCALE**2)
    )
    common_centroids.unpersist()
    return assignments


def _make_cluster_assigner(broadcast_centroids: Broadcast) -> Callable:
    """Build the ``mapInArrow`` function. Closures are pickled by value, so executors do not need this package."""

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = broadcast_centroids.value
        slots = centroids["slot"].to_numpy()
        indices = slots, np.arange(len(slots)) - np.searchsorted(slots, slots)
        cluster_ids, weights = np.zeros(
            (2, COMMON_TERMS + 1, CENTROIDS_PER_TERM), np.int64
        )
        weights[indices] = centroids["centre_weight"].to_numpy()
        for batch in batches:
            rare_scores = batch["further"].flatten()
            cluster_names = (
                pa.concat_arrays(
                    [*centroids["cluster"].chunks, rare_scores.field("cluster")]
                )
                .unique()
                .sort()
            )
            if not len(cluster_names):
                continue
            cluster_ids[indices] = pc.index_in(
                centroids["cluster"], cluster_names
            ).to_numpy()
            rows = zip(
                *(
                    split_by_row(batch[name], batch[name].flatten())
                    for name in ("slot", "own")
                ),
                split_by_row(
                    batch["further"],
                    pc.index_in(rare_scores.field("cluster"), cluster_names),
                ),
                split_by_row(batch["further"], rare_scores.field("product")),
            )
            scores, (nearest, cosines) = np.zeros(
                len(cluster_names), np.int64
            ), np.zeros((2, len(batch)), np.int64)
            for i, (
                term_slots,
                term_weights,
                rare_cluster_ids,
                rare_products,
            ) in enumerate(rows):
                candidates = np.append(cluster_ids[term_slots], rare_cluster_ids)
                np.add.at(
                    scores,
                    candidates,
                    np.append(
                        weights[term_slots] * term_weights[:, None], rare_products
                    ),
                )
                cosines[i] = scores[candidates].max(initial=0)
                nearest[i] = candidates[scores[candidates] == cosines[i]].min(
                    initial=len(cluster_names) - 1
                )
                scores[candidates] = 0
            yield pa.record_batch(
                {
                    "owner": batch["owner"],
                    "cluster": cluster_names.take(nearest),
                    "cosine": cosines,
                }
            )

    def split_by_row(lists: pa.Array, values: pa.Array) -> list[np.ndarray]:
        return np.split(
            values.to_numpy(),
            lists.value_lengths().fill_null(0).to_numpy().cumsum()[:-1],
        )

    return assign_clusters


def _compute_centroids(vectors: DataFrame, members: DataFrame) -> DataFrame:
    member_vectors = counted_join(vectors, members, ["owner"], "term")
    term_weights = member_vectors.groupBy("cluster", "term").agg(
        F.sum("weight").alias("weight")
    )
    top_terms = top_per_group(
        term_weights, ["cluster"], [desc("weight"), "term"], TERMS_PER_CENTROID
    )
    normalized = _normalize_weights(
        top_terms.withColumn(
            "length", expr(f"sqrt({_SUM_OF_SQUARES_SQL} over (partition by cluster))")
        )
    )
    pruned = top_per_group(
        normalized.drop("pos"),
        ["term"],
        [desc("weight"), "cluster"],
        CENTROIDS_PER_TERM,
    )
    return pruned.selectExpr("term", "cluster", "weight as centre_weight")


def _normalize_weights(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "weight", ceil(col("weight") / col("length") * _FIXED_POINT_SCALE)
    ).drop("length")
