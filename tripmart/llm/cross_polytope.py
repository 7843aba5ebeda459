"""Cross-polytope LSH for unit vectors (Andoni et al., 2015), with parameters tuned to the data.

Each hash rotates a vector with three passes of random sign flips and a fast Hadamard transform,
then returns the nearest signed axis. A bucket key combines several hashes. In each table, a vector
is assigned to its own bucket and to the most likely neighbouring buckets (multi-probe).

Many encoders produce vectors in a narrow cone, which would skew the bucket sizes. Vectors are
therefore centred before hashing, and the number of hashes per key is chosen to limit false
positives for the dataset size. Both steps reduce recall, so the number of tables is calibrated
empirically to compensate.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np

from tripmart.llm import tokens

# Shorter vectors are padded to this length, so that a hash has at least 128 values.
MIN_DIMENSIONS = 64

_ROTATION_PASSES = 3
_HASH_COUNTS = range(2, 13)
_TRIAL_PAIRS = 2000

# Approximate cost of one false-positive collision, relative to one bucket entry.
_FALSE_POSITIVE_COST = 100

# Reject a centre if it can reduce the cosine similarity of a matching pair below this value.
_MIN_CENTRED_COSINE = 0.6


@dataclass(frozen=True)
class Index:
    """LSH index parameters. `centre` is only subtracted from vectors of the same dimension."""

    hashes: int
    tables: int
    probes: int = 4
    centre: tuple[float, ...] = ()
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the `probes` most likely bucket keys in every table for each row vector."""
        count, dimensions = unit_vectors.shape
        padded_dimensions = max(1 << (dimensions - 1).bit_length(), MIN_DIMENSIONS)
        padded = np.zeros((padded_dimensions, count), np.float32)
        padded[:dimensions] = (
            unit_vectors - self.centre
            if len(self.centre) == dimensions
            else unit_vectors
        ).T
        rng = np.random.default_rng([self.seed, dimensions])
        return np.hstack([self._table(padded, rng) for _ in range(self.tables)]).view(
            np.int64
        )

    def _table(self, columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Compute one table's bucket keys by summing a pseudorandom value for each hash's axis."""
        keys, gaps = [], []
        for _ in range(self.hashes):
            rotation = rng.choice(
                np.float32([-1, 1]), (_ROTATION_PASSES, len(columns), 1)
            )
            vertices, gap = _find_nearest_vertices(columns, rotation)
            keys.append(
                tokens.splitmix64(vertices + rng.integers(1 << 63, dtype=np.uint64))
            )
            gaps.append(gap)
        nearest, second = np.transpose(keys, (2, 1, 0))
        costs = np.square(gaps).T

        # Each probe uses the second-nearest axis for a subset of the hashes with the smallest gaps.
        probe_hashes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes - 1]
        masks = np.array(
            list(itertools.product((0, 1), repeat=probe_hashes.shape[1])), np.uint64
        ).T
        costs, key_deltas = (
            np.take_along_axis(values, probe_hashes, 1) @ masks
            for values in (costs, second - nearest)
        )
        best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return nearest.sum(axis=1, keepdims=True) + np.take_along_axis(
            key_deltas, best_probes, 1
        )


def fit(
    sample: np.ndarray, count: int, threshold: float, recall: float, seed: int = 0
) -> Index:
    """Return the lowest-cost index for `count` unit vectors distributed like the sample.

    The index achieves `recall` for pairs exactly at the threshold, and higher recall for more
    similar pairs. The sample is only used to choose the index parameters.
    """
    dimensions = sample.shape[1]
    rng = np.random.default_rng(seed)

    def estimate_collision_rate(index: Index, cosine: float) -> float:
        left, right = map(
            index.buckets, generate_random_pairs(_TRIAL_PAIRS, dimensions, cosine, rng)
        )
        collisions = (left[:, :, None] == right[:, None]).any(axis=(1, 2)).sum()
        return (collisions + 0.5) / (_TRIAL_PAIRS + 1)

    grid = np.cos(np.linspace(np.pi / 2, 0, 8))
    log_rates = np.log(
        [estimate_collision_rate(Index(1, 1, probes=1), cosine) for cosine in grid]
    )
    # Exclude pairs just below the threshold, since no index could separate them.
    is_dissimilar = sample @ sample.T < 2 * threshold - 1

    candidates = []
    for centre in (scale * sample.mean(axis=0) for scale in (0, 0.6, 1)):
        distances = np.linalg.norm(sample - centre, axis=1, keepdims=True)
        # Centring reduces similarity the most for pairs closest to the centre.
        centred_threshold = 1 - (1 - threshold) / np.clip(distances.min(), 1e-6, 1) ** 2
        if centred_threshold < _MIN_CENTRED_COSINE and centre.any():
            continue
        centred = (sample - centre) / distances
        pair_log_rates = np.interp(
            (centred @ centred.T)[is_dissimilar], grid, log_rates
        )
        cost = math.inf
        for hashes in _HASH_COUNTS:
            index = Index(hashes, 1, seed=seed)
            tables = math.ceil(
                math.log(1 - recall)
                / math.log(1 - estimate_collision_rate(index, centred_threshold))
            )
            false_positives = (
                index.probes
                * count
                * np.exp(hashes * pair_log_rates).sum()
                / is_dissimilar.size
            )
            cost, previous_cost = (
                tables * (1 + _FALSE_POSITIVE_COST * false_positives),
                cost,
            )
            if cost > previous_cost:
                break
            candidates.append(
                (cost, replace(index, tables=tables, centre=tuple(centre.tolist())))
            )
    return min(candidates, key=lambda candidate: candidate[0])[1]


def generate_random_pairs(
    count: int, dimensions: int, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs of random unit vectors with the given cosine similarity."""
    base, orthogonal = rng.normal(size=(2, count, max(dimensions, MIN_DIMENSIONS)))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(max(1 - cosine**2, 0)) * orthogonal


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    length = len(columns)
    for stage in range(length.bit_length() - 1):
        halves = columns.reshape(1 << stage, 2, -1)
        columns = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=columns[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=columns[:, 1])
    return columns.reshape(length, -1) * length**-0.5


def _find_nearest_vertices(
    columns: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two nearest signed axes after rotation, and the gap between their magnitudes."""
    for signs in rotation:
        columns = hadamard_transform(columns * signs)
    rotated = np.ascontiguousarray(columns.T)
    magnitudes = np.abs(rotated)
    rows = np.arange(len(rotated))
    first = magnitudes.argmax(axis=1)
    max_magnitude = magnitudes[rows, first]
    magnitudes[rows, first] = -1
    second = magnitudes.argmax(axis=1)
    vertices = [2 * axis + (rotated[rows, axis] < 0) for axis in (first, second)]
    return (
        np.stack(vertices, axis=1).astype(np.uint64),
        max_magnitude - magnitudes[rows, second],
    )
