"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, CVPR 2011).

A learned rotation aligns the centred vectors with the vertices of a hypercube, so that their signs are
balanced bits that are robust to small perturbations. Several rotations combine into one 256-bit code. As in
multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012), each hash table is keyed on a subset of the bits.
Similar codes collide in some table, and candidates are then filtered by Hamming distance on the full codes.

A larger corpus needs longer keys and therefore more tables. The tables of a route share a key prefix, which
identifies a bucket. Each code is thus shuffled once per route and used by all of that route's tables.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256
ITERATIONS = 25
BITS_PER_ROTATION = 64
# Cap on mean centring: a larger shift would inflate the angles between similar vectors.
MAX_SHIFT = 0.5
CALIBRATION_PAIRS = 4_000
# Fraction of the pairs in a bucket that may be missed by all of the route's tables.
ROUTE_LOSS = 0.1


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes unit vectors as binary codes. Each code or bit mask is stored as four 64-bit integers."""

    centre: np.ndarray
    projection: np.ndarray
    routes: np.ndarray
    """For each route, the bit mask that selects its bucket key."""
    tables: np.ndarray
    """For each route, the bit masks that select its hash table keys."""
    max_distance: int
    recall: float
    """Fraction of calibration pairs, exactly at the threshold, that collided and were within ``max_distance``."""

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        key_bits: int,
        threshold: float,
        recall: float,
        route_bits: int = 0,
    ) -> "BinaryCoder":
        """Add routes until pairs with cosine similarity ``threshold`` are found with probability ``recall``.

        The target must hold on the calibration pairs and, as their number is limited, in theory for random directions.
        """
        rng = np.random.default_rng(0)
        mean = sample.mean(axis=0)
        centre = mean * MAX_SHIFT / max(np.linalg.norm(mean), MAX_SHIFT)
        num_rotations = math.ceil(CODE_BITS / min(sample.shape[1], BITS_PER_ROTATION))
        projection = np.hstack(
            [learn_rotation(sample - centre, rng) for _ in range(num_rotations)]
        )[:, :CODE_BITS]
        flips = np.not_equal(
            *(
                (_generate_calibration_pairs(sample, threshold, rng) - centre)
                @ projection
                > 0
            )
        )

        flip_prob = max(math.acos(threshold), 1e-3) / math.pi
        distances = np.arange(CODE_BITS + 1)
        binomial_coeffs = np.array(
            [math.comb(CODE_BITS, distance) for distance in distances], float
        )
        distance_pmf = (
            binomial_coeffs
            * flip_prob**distances
            * (1 - flip_prob) ** (CODE_BITS - distances)
        )
        # The Hamming distance filter gets a tenth of the false-negative budget.
        pass_rate = 1 - (1 - recall) / 10
        empirical_cutoff = np.quantile(flips.sum(axis=1), pass_rate, method="higher")
        max_distance = max(
            np.searchsorted(distance_pmf.cumsum(), pass_rate), empirical_cutoff
        )
        table_bits = key_bits - route_bits
        agreement = 1 - distances / CODE_BITS
        tables_per_route = (
            math.ceil(
                math.log(ROUTE_LOSS) / math.log1p(-((1 - flip_prob) ** table_bits))
            )
            if table_bits
            else 1
        )
        route_recall = agreement**route_bits * (
            1 - (1 - agreement**table_bits) ** tables_per_route
        )

        routes = []
        tables = []
        matched = np.zeros(CALIBRATION_PAIRS, bool)
        while (
            min(
                matched.mean(),
                (distance_pmf * (1 - (1 - route_recall) ** len(routes)))[
                    : max_distance + 1
                ].sum(),
            )
            < recall
        ):
            shared_bits, remaining_bits = np.split(
                rng.permutation(CODE_BITS), [route_bits]
            )
            keys = [
                [*shared_bits, *rng.choice(remaining_bits, table_bits, replace=False)]
                for _ in range(tables_per_route)
            ]
            matched |= ~flips[:, keys].any(axis=2).all(axis=1) & (
                flips.sum(axis=1) <= max_distance
            )
            routes.append(_mask(shared_bits))
            tables.append([*map(_mask, keys)])
        return cls(
            centre,
            projection,
            np.array(routes),
            np.array(tables),
            int(max_distance),
            float(matched.mean()),
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1).view(
            np.int64
        )

    def keys(self, codes: np.ndarray, route: int) -> Iterator[np.ndarray]:
        """Yield the hash keys of the codes for each table of a route."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        for mask in self.tables[route]:
            bit_indices = np.flatnonzero(np.unpackbits(mask.view(np.uint8)))
            yield bits[:, bit_indices] @ (1 << np.arange(len(bit_indices)))

    def are_close(self, left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
        """Return a mask of the code pairs whose Hamming distance is at most ``max_distance``."""
        return (
            np.bitwise_count((left_codes ^ right_codes).view(np.uint64)).sum(axis=1)
            <= self.max_distance
        )

    def first_route(
        self, left_codes: np.ndarray, right_codes: np.ndarray
    ) -> np.ndarray:
        """Return the first route in which each pair of codes collides in some table, or -1 if there is none."""
        first_routes = np.full(len(left_codes), -1)
        diff_bits = left_codes ^ right_codes
        for route, masks in enumerate(self.tables):
            unmatched = np.flatnonzero(first_routes < 0)
            for mask in masks if len(unmatched) else ():
                collides = ~(diff_bits[unmatched] & mask).any(axis=1)
                first_routes[unmatched[collides]], unmatched = (
                    route,
                    unmatched[~collides],
                )
        return first_routes


def learn_rotation(
    centred: np.ndarray, rng: np.random.Generator, iterations: int = ITERATIONS
) -> np.ndarray:
    """Learn an orthonormal projection by alternately optimising the binary codes and the rotation."""
    dimensions = centred.shape[1]
    rotation, _ = np.linalg.qr(
        rng.standard_normal((dimensions, min(dimensions, BITS_PER_ROTATION)))
    )
    for _ in range(iterations):
        # Regularise towards the previous rotation to fix directions that a small sample leaves undetermined.
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-3 * rotation,
            full_matrices=False,
        )
        rotation = u @ vt
    return rotation


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length without overflow. Rows must be non-zero."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _mask(bits: Sequence[int]) -> np.ndarray:
    return np.packbits(np.isin(np.arange(CODE_BITS), bits)).view(np.int64)


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate pairs with exactly this cosine similarity by interpolating sample vectors and their differences."""

    def sample_with_noise() -> np.ndarray:
        noise = rng.standard_normal((CALIBRATION_PAIRS, sample.shape[1]))
        return sample[
            rng.integers(len(sample), size=CALIBRATION_PAIRS)
        ] + 0.1 * l2_normalize(noise)

    anchors = l2_normalize(sample_with_noise() + sample_with_noise())
    orthogonal = sample_with_noise() - sample_with_noise()
    orthogonal = l2_normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    return np.array([anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal])
