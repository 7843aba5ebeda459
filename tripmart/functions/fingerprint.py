"""FarmHash Fingerprint64, used to generate trip ids. Spark has no built-in equivalent.

The published algorithm selects a hash function by input length. Each one is vectorized with NumPy
over the matching strings in an Arrow batch, and reads directly from the batch's byte buffer.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# FarmHash constants: three multipliers and the seed for long inputs.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)
SEED = 81


def fingerprint(text: Column | str) -> Column:
    """Return the signed 64-bit fingerprint of a string's UTF-8 bytes, or null for null input."""
    return F.arrow_udf(_fingerprint_batch, LongType())(text)


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data_buf = filled.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    starts, sizes = offsets[:-1], np.diff(offsets)

    # words[i] is the little-endian 64-bit word that starts at byte i.
    padded = data_buf.to_pybytes() + bytes(8)
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))

    hashes = np.full(len(filled), K2)
    for min_size, max_size, hash_fn in (
        (1, 3, _hash_up_to_3_bytes),
        (4, 7, _hash_up_to_7_bytes),
        (8, 16, _hash_up_to_16_bytes),
        (17, 32, _hash_up_to_32_bytes),
        (33, 64, _hash_up_to_64_bytes),
        (65, np.inf, _hash_over_64_bytes),
    ):
        rows = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
        if rows.size:
            start, size = starts[rows], sizes[rows]
            hashes[rows] = hash_fn(words, start, start + size, size.astype(np.uint64))
    return pa.array(hashes.view(np.int64), mask=np.asarray(texts.is_null()))


def _rotate(value, bits):
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value):
    return value ^ (value >> 47)


def _hash_pair(u, v, mul):
    return _shift_mix((v ^ _shift_mix((u ^ v) * mul)) * mul) * mul


def _hash_up_to_3_bytes(words, start, end, size):
    first, middle, last = (
        words[offset] & 0xFF for offset in (start, (start + end) // 2, end - 1)
    )
    return _shift_mix((first + (middle << 8)) * K2 ^ (size + (last << 2)) * K0) * K2


def _hash_up_to_7_bytes(words, start, end, size):
    head = words[start] & 0xFFFFFFFF
    tail = words[end - 4] & 0xFFFFFFFF
    return _hash_pair(size + (head << 3), tail, K2 + size * 2)


def _hash_up_to_16_bytes(words, start, end, size):
    mul = K2 + size * 2
    a, b = words[start] + K2, words[end - 8]
    return _hash_pair(_rotate(b, 37) * mul + a, (_rotate(a, 25) + b) * mul, mul)


def _mix_four_words(a, b, c, d, salt, mul):
    y = _rotate(a + b, 43) + _rotate(c, 30) + d
    return y, _hash_pair(y, a + _rotate(b + salt, 18) + c, mul)


def _hash_up_to_32_bytes(words, start, end, size):
    mul = K2 + size * 2
    a, b = words[start] * K1, words[start + 8]
    return _mix_four_words(a, b, words[end - 8] * mul, words[end - 16] * K2, K2, mul)[1]


def _hash_up_to_64_bytes(words, start, end, size):
    mul = K2 + size * 2
    a, b = words[start] * K2, words[start + 8]
    y, z = _mix_four_words(a, b, words[end - 8] * mul, words[end - 16] * K2, K2, mul)
    g = (y + words[end - 32]) * mul
    h = (z + words[end - 24]) * mul
    return _mix_four_words(words[start + 16] * mul, words[start + 24], g, h, a, mul)[1]


def _hash_half_block(block, a, b):
    a = a + block[0]
    total = a + block[1] + block[2]
    return total + block[3], _rotate(b + a + block[3], 21) + _rotate(total, 44) + a


def _process_block(state, words, offset, mul, weight):
    """Mix in the 64-byte block at `offset` and return the seven updated state words."""
    x, y, z, v0, v1, w0, w1 = state
    block = words[offset + np.arange(0, 64, 8)[:, None]]
    x = (_rotate(x + y + v0 + block[1], 37) * mul) ^ (w1 * weight)
    y = _rotate(y + v1 + block[6], 42) * mul + v0 * weight + block[5]
    z = _rotate(z + w0, 33) * mul
    v = _hash_half_block(block[:4], v1 * mul, x + w0)
    w = _hash_half_block(block[4:], z + w1, y + block[2])
    return z, y, x, *v, *w


def _hash_over_64_bytes(words, start, end, size):
    seed = np.full(len(start), SEED, np.uint64)
    state = np.zeros((7, len(start)), np.uint64)
    state[0] = seed * K2 + words[start]
    state[1] = seed * K1 + 113
    state[2] = _shift_mix(state[1] * K2 + 113) * K2

    # A row leaves the loop once it has at most 64 unprocessed bytes.
    rows, offset = np.arange(len(start)), 0
    while rows.size:
        state[:, rows] = _process_block(
            state[:, rows], words, start[rows] + offset, K1, 1
        )
        offset += 64
        rows = rows[size[rows] > offset + 64]

    x, y, z, v0, v1, w0, w1 = state
    mul = K1 + ((z & 0xFF) << 1)
    w0 = w0 + ((size - 1) & 63)
    v0 = v0 + w0
    x, y, z, v0, v1, w0, w1 = _process_block(
        (x, y, z, v0, v1, w0 + v0, w1), words, end - 64, mul, 9
    )
    return _hash_pair(
        _hash_pair(v0, w0, mul) + _shift_mix(y) * K0 + z,
        _hash_pair(v1, w1, mul) + x,
        mul,
    )
