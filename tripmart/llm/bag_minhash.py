"""BagMinHash signatures (Ertl, 2018) over bags of word shingles.

Each unit of a shingle's weight is a Poisson process of rate 1, whose points are assigned to random
signature components. Each component keeps its earliest point. The probability that two signatures
match in a component is then exactly the bags' weighted Jaccard similarity.

Units are grouped into levels: 1, 2, 3-4, 5-8 and so on. Each level runs as one process with the
summed rate, and random bits assign each point to one of its units, so a weight of w needs log w
processes. All stop at a time limit by which the signature is full, so most generate no points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm import tokens

_MAX_STRIDE = 64

# One text's shingle hashes in ascending order, and their weights.
Bag = tuple[np.ndarray, np.ndarray]


class Bags(NamedTuple):
    """Distinct shingles and their counts for a batch of texts, sorted by row and then by hash."""

    rows: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def split(self) -> list[Bag]:
        """Split into one (shingles, weights) pair per row."""
        offsets = np.flatnonzero(np.diff(self.rows)) + 1
        return list(
            zip(np.split(self.shingles, offsets), np.split(self.weights, offsets))
        )


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count the shingles of `width` lowercased words in each text of a chunk.

    A text with fewer words, or none, becomes a single shingle, so no bag is empty.
    """
    word_rows, words = tokens.words(pc.utf8_lower(texts))
    rows, shingles = tokens.ngrams(word_rows, words, width)

    lengths = np.bincount(word_rows, minlength=len(texts))
    short_rows = np.flatnonzero(lengths < width)
    starts = (np.cumsum(lengths) - lengths)[short_rows]
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for i in range(width - 1):
        has_more = lengths[short_rows] > i
        short_hashes[has_more] = tokens.extend_hashes(
            short_hashes[has_more], words[starts[has_more] + i]
        )

    # Pack the row index (12 bits cover a chunk) with 52 bits of hash, so one sort orders by both.
    rows = np.concatenate([rows, short_rows]).astype(np.uint64)
    hashes = np.concatenate([shingles, tokens.splitmix64(short_hashes)]) >> np.uint64(
        12
    )
    keys, counts = np.unique(rows << np.uint64(52) | hashes, return_counts=True)
    return Bags(
        (keys >> np.uint64(52)).astype(np.int64),
        keys & np.uint64((1 << 52) - 1),
        counts,
    )


def weighted_jaccard(bag: Bag, others: Sequence[Bag]) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity, sum(min) / sum(max), to each of `others`."""
    shingles, weights = bag
    all_shingles, all_weights = map(np.concatenate, zip(*others))
    starts = np.cumsum([0, *(len(other[0]) for other in others[:-1])])
    indices = np.minimum(np.searchsorted(shingles, all_shingles), len(shingles) - 1)
    min_weights = np.minimum(weights[indices], all_weights) * (
        shingles[indices] == all_shingles
    )
    intersection, totals = (
        np.add.reduceat(values, starts) for values in (min_weights, all_weights)
    )
    return intersection / (weights.sum() + totals - intersection)


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute each row's signature by hashing the earliest point of `num_hashes` components."""
    total_weights = np.bincount(bags.rows, bags.weights)
    min_times = np.full((len(total_weights), num_hashes), np.inf)
    # About 95% of signatures are full by this time limit. The rest rerun with the limit doubled.
    time_limits = num_hashes * (math.log(num_hashes) + 3) / total_weights
    while (is_incomplete := np.isinf(min_times).any(axis=1)).any():
        pending = Bags(*(column[is_incomplete[bags.rows]] for column in bags))
        _run_poisson_processes(pending, time_limits, min_times)
        time_limits = 2 * time_limits
    return tokens.splitmix64(min_times.view(np.uint64))


def _init_poisson_processes(bags: Bags) -> tuple[np.ndarray, ...]:
    """Return each process's row, seed, rate and number of units within the shingle's weight."""
    levels = [
        (
            bags.rows,
            tokens.splitmix64(bags.shingles),
            *np.ones((2, len(bags.rows)), np.int64),
        )
    ]
    lower_bound = 1
    while (exceeds_bound := bags.weights > lower_bound).any():
        bags = Bags(*(column[exceeds_bound] for column in bags))
        seeds = tokens.splitmix64(
            tokens.extend_hashes(bags.shingles, np.uint64(lower_bound))
        )
        levels.append(
            (
                bags.rows,
                seeds,
                np.full(len(seeds), lower_bound),
                bags.weights - lower_bound,
            )
        )
        lower_bound *= 2
    return tuple(map(np.concatenate, zip(*levels)))


def _run_poisson_processes(
    bags: Bags, time_limits: np.ndarray, min_times: np.ndarray
) -> None:
    """Update `min_times` in place up to each row's time limit. All texts use the same strides."""
    num_hashes = min_times.shape[1]
    rows, seeds, rates, units = _init_poisson_processes(bags)
    last_times = np.zeros(len(rows))
    num_drawn = 0
    while len(rows):
        stride = min(max(num_drawn // 2, 1), _MAX_STRIDE)
        steps = np.arange(num_drawn, num_drawn + stride, dtype=np.uint64)
        bits = tokens.splitmix64(tokens.extend_hashes(steps, seeds[:, None]))
        wait_times = -np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        times = last_times[:, None] + np.cumsum(wait_times, axis=1) / rates[:, None]
        in_limit = times <= time_limits[rows, None]

        process_ids = np.nonzero(in_limit)[0]
        marks = (tokens.splitmix64(bits[in_limit]) >> np.uint64(1)).astype(np.int64)
        is_accepted = (marks >> 31) & (rates[process_ids] - 1) < units[process_ids]
        components = rows[process_ids] * num_hashes + (
            (marks & 0x7FFFFFFF) * num_hashes >> 31
        )
        np.minimum.at(
            min_times.reshape(-1), components[is_accepted], times[in_limit][is_accepted]
        )

        active = np.flatnonzero(in_limit[:, -1])
        rows = rows[active]
        seeds = seeds[active]
        rates = rates[active]
        units = units[active]
        last_times = times[active, -1]
        num_drawn = num_drawn + stride
