"""Probabilistic record linkage (Fellegi and Sunter, 1969) without materializing all pairs in a block.

Records have blocking fields (``anchors``) and comparison fields (``evidence``). A candidate pair must not
disagree on any blocking field and may be missing at most one. Each comparison field is equal, different or
unknown. Since all comparisons test equality, the number of pairs per agreement pattern can be derived from
group sizes by inclusion-exclusion. Expectation maximisation (Winkler, 1988) fits the weights to those counts
without labels. Matching patterns then become join keys, and each record is linked to one representative of
its matches. The cost is therefore linear in the number of records for any block size, and no match is dropped.

Each record has dozens of join keys. They are generated after partitioning by block, so they are only
shuffled for blocks that are too large for one task.

Sets of fields are encoded as bit masks, with the comparison fields in the low bits. A ``probe`` is the mask
of the fields that make up a key.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from civicroles.functions.expressions import constant
from civicroles.operators.components import connected_components
from civicroles.operators.frames import create_literal_df, union_all
from civicroles.operators.ranking import first_per_group
from civicroles.operators.skew import (
    counted_join,
    max_aggregate,
    split_hot_groups,
    count_aggregate,
)
from civicroles.session import checkpoint

# Prior probabilities, and the strength of the priors as a pseudo-count of pairs.
MATCHES_AGREE = 0.9
OTHERS_AGREE = 0.1
MATCH_SHARE = 0.1
BELIEF_PAIRS = 10
TOLERANCE = 1e-6
RECORDS_PER_TASK = 20_000


class AgreementPattern(NamedTuple):
    """Bit masks of the fields that are non-null in both records of a pair, and of those that are equal."""

    shared: int
    agreeing: int


class MatchWeights(NamedTuple):
    """The match rate and per-field m and u probabilities for pairs with the same shared blocking fields."""

    match_share: float
    matches_agree: np.ndarray
    others_agree: np.ndarray

    def log_odds(self, shared: np.ndarray, agreeing: np.ndarray) -> np.ndarray:
        """Return the log odds of a match for patterns encoded as one flag per comparison field."""
        m, u = self.matches_agree, self.others_agree
        prior = np.log(self.match_share / (1 - self.match_share))
        return (
            prior
            + agreeing @ np.log(m / u)
            + (shared - agreeing) @ np.log((1 - m) / (1 - u))
        )


@dataclass(frozen=True)
class RecordLinker:
    """Links records that have a unique ``id`` and the configured columns, with null for missing values."""

    evidence: Sequence[str]
    anchors: Sequence[str]
    """Blocking fields in ascending priority. A cluster never contains two distinct values of the last one."""

    @property
    def fields(self) -> list[str]:
        return [*self.evidence, *self.anchors]

    def names(self, mask: int) -> set[str]:
        """Return the names of the fields set in a bit mask."""
        return {name for bit, name in enumerate(self.fields) if mask >> bit & 1}

    def count_patterns(self, records: DataFrame) -> dict[AgreementPattern, float]:
        """Return the weighted pair count per agreement pattern (fewer than 3 ** len(fields) patterns).

        Each pair in a block of n records has weight 1 / (n - 1). A block's total weight is thus proportional
        to its record count, which keeps one very large block from dominating the counts.
        """
        groups = union_all(map(self._classes, self._blocked(records)))
        pair_count_sql = (
            "one.count / (size - 1) * if(one = other, (one.count - 1) / 2, other.count)"
        )
        inclusive_counts = (
            groups.select("*", explode("classes").alias("one"))
            .select("*", explode("classes").alias("other"))
            .filter("one.known < other.known or one = other and one.count > 1")
            .groupBy("probe", expr("one.known & other.known").alias("shared"))
            .agg(expr(f"sum(cast({pair_count_sql} as decimal(28, 12)))"))
        )
        counts = Counter()
        for probe, shared, pair_count in inclusive_counts.collect():
            if self._block_of(shared) == self._block_of(probe):
                for submask in _submasks(probe & self._evidence_mask):
                    counts[AgreementPattern(shared, probe ^ submask)] += (
                        pair_count * (-1) ** submask.bit_count()
                    )
        return {
            pattern: float(count)
            for pattern, count in counts.items()
            if count > TOLERANCE
        }

    def fit(self, counts: Mapping[AgreementPattern, float]) -> dict[int, MatchWeights]:
        """Fit match weights for each set of shared blocking fields.

        The m probabilities are estimated from the pairs that share all blocking fields. Matches are too rare
        to identify among the other pairs, so only the match rate and u probabilities are fitted for those.
        """
        weights, m_probs = {}, None
        for block in self._blocks():
            patterns = sorted(
                pattern for pattern in counts if self._block_of(pattern.shared) == block
            )
            pair_counts = np.array([counts[pattern] for pattern in patterns], float)
            weights[block] = _fit_weights_em(
                *self._flags(patterns), pair_counts, m_probs
            )
            m_probs = weights[block].matches_agree
        return weights

    def log_odds(
        self, weights: Mapping[int, MatchWeights]
    ) -> dict[AgreementPattern, float]:
        """Return the log odds of a match for every possible agreement pattern of a candidate pair."""
        scores = {}
        for block, block_weights in weights.items():
            patterns = [
                AgreementPattern(block | shared, block | agreeing)
                for shared in _submasks(self._evidence_mask)
                for agreeing in _submasks(shared)
            ]
            scores |= zip(
                patterns, block_weights.log_odds(*self._flags(patterns)).tolist()
            )
        return scores

    def group(
        self, records: DataFrame, match_scores: Mapping[AgreementPattern, float]
    ) -> DataFrame:
        """Cluster records using the matching patterns and return each ``id`` with its ``group``.

        The patterns must be monotonic: a matching pattern must still match when more fields agree.

        Matching records with the same blocking fields are clustered by connected components. A cluster that is
        missing a blocking field could match several clusters that differ on it, so it is merged only into the
        most likely one with higher-priority blocking fields.
        """
        edges = checkpoint(self._links(records, match_scores))
        relabel = _make_relabeler(
            connected_components(
                edges.filter("anchors = other_anchors").select("node", "other")
            )
        )
        candidates = relabel(
            relabel(edges.filter("anchors < other_anchors"), "node", "other"),
            "other",
            "node",
        )
        best_edges = first_per_group(
            candidates, ["node"], [desc("log_odds"), desc("other_anchors"), "partner"]
        )
        merge_clusters = _make_relabeler(
            connected_components(best_edges.select("node", "other"))
        )
        return merge_clusters(
            relabel(records.select("id", col("id").alias("group")), "group", "id"),
            "group",
            "id",
        )

    def _links(
        self, records: DataFrame, match_scores: Mapping[AgreementPattern, float]
    ) -> DataFrame:
        """Build edges from each ``node`` to its lowest-id match per join key and set of non-null fields."""
        probes = {
            agreeing
            for shared, agreeing in match_scores
            if not any(
                (shared, agreeing ^ bit) in match_scores
                for bit in _submasks(agreeing)
                if bit.bit_count() == 1
            )
        }
        with_masks = self._with_known(records)
        regular_keys, hot_keys = (
            self._entries(part, probes) for part in self._blocked(records)
        )
        windowed = regular_keys.withColumn(
            "other", expr("min(id) over (partition by block, key, known)")
        )
        windowed = windowed.withColumn(
            "others", expr("collect_set(other) over (partition by block, key)")
        )
        edges = windowed.filter("at_home").select(
            "id", explode("others").alias("other")
        )
        if not (hot_keys := checkpoint(hot_keys)).isEmpty():
            key_groups = hot_keys.groupBy("key", "known").agg(
                F.min("id").alias("other"),
                F.count("*").alias("records"),
                F.max("at_home").alias("asked"),
            )
            is_needed = expr(
                "sum(records) over (partition by key) > 1 and max(asked) over (partition by key)"
            )
            targets = (
                key_groups.withColumn("needed", is_needed)
                .filter("needed")
                .select("key", "other")
            )
            edges = edges.union(
                counted_join(hot_keys.filter("at_home"), targets, ["key"], "id").select(
                    "id", "other"
                )
            )
        left_df = checkpoint(
            edges.filter("id != other").distinct().join(with_masks.hint("merge"), "id")
        )
        right_df = with_masks.select(
            col("id").alias("other"), struct("known", *self.fields).alias("theirs")
        )
        pairs = counted_join(left_df, right_df, ["other"], "id")
        comparisons = pairs.select(
            col("id").alias("node"),
            "other",
            col("other").alias("partner"),
            shiftright("known", len(self.evidence)).alias("anchors"),
            shiftright("theirs.known", len(self.evidence)).alias("other_anchors"),
            expr("known & theirs.known").alias("shared"),
            self._mask(lambda name: col(name) == col("theirs")[name]).alias("agreeing"),
        )
        rows = (
            {**pattern._asdict(), "log_odds": score}
            for pattern, score in match_scores.items()
        )
        scores_df = create_literal_df(
            records.sparkSession, rows, "shared int, agreeing int, log_odds double"
        )
        return comparisons.join(broadcast(scores_df), ["shared", "agreeing"])

    def _blocked(self, records: DataFrame) -> list[DataFrame]:
        """Return one row per record and block, with the block ``size``, split into single-task and hot blocks.

        ``at_home`` marks a record's primary block, which uses all its non-null blocking fields. A pair is compared
        in the block of its shared blocking fields, which is primary for at least one of the two records, so
        blocks that are not primary for any record are dropped.
        """
        blocked = self._probed(self._with_known(records), self._blocks()).withColumns(
            {
                "block": self._key(),
                "at_home": expr(f"known & {~self._evidence_mask} = probe"),
            }
        )
        num_partitions = max(
            records.sparkSession.sparkContext.defaultParallelism,
            records.count() // RECORDS_PER_TASK,
        )
        aggregates = {"size": count_aggregate(), "is_home": max_aggregate("at_home")}
        parts = split_hot_groups(blocked, ["block"], aggregates, "id", num_partitions)
        return [part.filter("size > 1 and is_home") for part in parts]

    def _classes(self, blocked: DataFrame) -> DataFrame:
        """Count records per ``known`` mask within each group that agrees on the ``probe`` fields."""
        probed = self._probed(blocked, list(_submasks(self._evidence_mask)))
        group_cols = ["block", "probe", "size", "key"]
        counts = (
            probed.withColumn("key", self._key()).groupBy(*group_cols, "known").count()
        )
        return counts.groupBy(group_cols).agg(
            expr("collect_list(struct(known, count)) as classes")
        )

    def _entries(self, blocked: DataFrame, probes: Collection[int]) -> DataFrame:
        """Generate a join ``key`` for each record and each probe with the same blocking fields as its block."""
        probed = self._probed(
            blocked.withColumns({"anchors": col("probe"), "probe": lit(0)}), probes
        )
        in_block = probed.filter(f"probe & {~self._evidence_mask} = anchors")
        return in_block.select(
            "block", self._key().alias("key"), "known", "at_home", "id"
        )

    def _with_known(self, records: DataFrame) -> DataFrame:
        return records.withColumns({"known": self._mask(isnotnull), "probe": lit(0)})

    def _probed(self, records: DataFrame, probes: Collection[int]) -> DataFrame:
        """Explode each record into one row per probe whose fields are non-null, adding those bits to ``probe``."""
        probed = records.withColumn(
            "further", explode(constant(sorted(probes), "array<int>"))
        )
        return (
            probed.withColumn("probe", expr("probe | further"))
            .filter("known & probe = probe")
            .drop("further")
        )

    def _probed_values(self) -> list[Column]:
        return [
            expr(f"if(probe & {1 << bit} > 0, {name}, null) as {name}")
            for bit, name in enumerate(self.fields)
        ]

    def _key(self) -> Column:
        return xxhash64("probe", *self._probed_values())

    def _mask(self, predicate: Callable[[str], Column]) -> Column:
        return sum(
            when(predicate(name), 1 << bit).otherwise(0)
            for bit, name in enumerate(self.fields)
        )

    def _flags(self, patterns: Sequence[AgreementPattern]) -> np.ndarray:
        """Return the shared and agreeing indicator matrices, each of shape (patterns, comparison fields)."""
        return (
            np.array(patterns, int).reshape(-1, 2).T[:, :, None]
            >> np.arange(len(self.evidence))
            & 1
        )

    def _blocks(self) -> list[int]:
        """Return the mask of all blocking fields, followed by each leave-one-out mask."""
        full_mask = self._block_of(2 ** len(self.fields) - 1)
        return [
            full_mask,
            *(
                full_mask ^ 1 << bit
                for bit in range(len(self.evidence), len(self.fields))
            ),
        ]

    def _block_of(self, mask: int) -> int:
        return mask & ~self._evidence_mask

    @property
    def _evidence_mask(self) -> int:
        return 2 ** len(self.evidence) - 1


def _fit_weights_em(
    shared: np.ndarray,
    agreeing: np.ndarray,
    pair_counts: np.ndarray,
    fixed_m: np.ndarray | None,
) -> MatchWeights:
    """Fit match weights by expectation maximisation, holding the m probabilities at ``fixed_m`` if provided."""

    def estimate_agreement(counts: np.ndarray, prior: float) -> np.ndarray:
        return (counts @ agreeing + BELIEF_PAIRS * prior) / (
            counts @ shared + BELIEF_PAIRS
        )

    weights = MatchWeights(
        MATCH_SHARE,
        estimate_agreement(0 * pair_counts, MATCHES_AGREE),
        estimate_agreement(0 * pair_counts, OTHERS_AGREE),
    )
    while True:
        expected_matches = pair_counts / (
            1 + np.exp(-weights.log_odds(shared, agreeing))
        )
        m_probs = (
            estimate_agreement(expected_matches, MATCHES_AGREE)
            if fixed_m is None
            else fixed_m
        )
        # Cap u at m so that agreement never lowers the odds of a match.
        u_probs = np.minimum(
            estimate_agreement(pair_counts - expected_matches, OTHERS_AGREE), m_probs
        )
        match_share = (expected_matches.sum() + BELIEF_PAIRS * MATCH_SHARE) / (
            pair_counts.sum() + BELIEF_PAIRS
        )
        prev_weights = weights
        weights = MatchWeights(float(match_share), m_probs, u_probs)
        if np.abs(np.hstack(weights) - np.hstack(prev_weights)).max() < TOLERANCE:
            return weights


def _make_relabeler(
    components: DataFrame,
) -> Callable[[DataFrame, str, str], DataFrame]:
    """Return a function that replaces node ids with component ids, salting hot keys by another column."""

    def relabel(df: DataFrame, node_col: str, salt_col: str) -> DataFrame:
        lookup = components.withColumnRenamed("node", node_col)
        joined = counted_join(checkpoint(df), lookup, [node_col], salt_col, "left")
        return joined.withColumn(node_col, coalesce("component", node_col)).drop(
            "component"
        )

    return relabel


def _submasks(mask: int) -> Iterator[int]:
    return (subset for subset in range(mask + 1) if subset & mask == subset)
