"""Vectorised tokenisation and word hashing for Arrow text batches."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size, so the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE, _WORD, _SYMBOL = 0, 1, 2


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, replacing nulls with empty strings."""
    release_memory()
    for array in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if len(array):
            array = array.fill_null("")
            # A fixed per-row overhead bounds the number of empty strings in a chunk.
            chunk_ids = (
                np.cumsum(pc.binary_length(array).to_numpy() + 256) // CHUNK_BYTES
            )
            boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(array)]
            yield from (
                array[start:end] for start, end in zip(boundaries, boundaries[1:])
            )


def release_memory() -> None:
    """Release unused Arrow memory, which a reused worker would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one element."""
    return hashes * np.uint64(_MULTIPLIER) + next_values


def words(
    texts: pa.Array, split_symbols: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the row index and hash of every word, in order.

    With `split_symbols`, each run of ASCII punctuation is treated as a separate word.
    """
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    row_ends = np.cumsum(pc.binary_length(terminated).to_numpy())
    data = np.frombuffer(terminated.buffers()[2], np.uint8, count=row_ends[-1])

    class_lookup = np.full(256, _WORD, np.uint8)
    class_lookup[list(string.whitespace.encode())] = _SPACE
    if split_symbols:
        class_lookup[list(string.punctuation.encode())] = _SYMBOL
    byte_classes = class_lookup[data]
    starts = np.flatnonzero(
        np.concatenate([[True], byte_classes[1:] != byte_classes[:-1]])
    )

    # Compute a polynomial hash over the whole buffer, then divide each word's sum by the power at
    # its start offset to make it position-independent.
    powers = _powers(_MULTIPLIER, len(data))
    sums = np.add.reduceat((data + np.uint64(1)) * powers, starts)
    is_word = byte_classes[starts] != _SPACE
    starts = starts[is_word]
    inverses = _powers(pow(_MULTIPLIER, -1, 1 << 64), len(data))[starts]
    return np.searchsorted(row_ends, starts, side="right"), splitmix64(
        sums[is_word] * inverses
    )


def ngrams(
    row_indices: np.ndarray, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word n-gram. N-grams never span rows."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, n):
        ngram_hashes = extend_hashes(ngram_hashes, hashes[offset : offset + count])
    is_same_row = row_indices[:count] == row_indices[n - 1 :]
    return row_indices[:count][is_same_row], splitmix64(ngram_hashes[is_same_row])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
