"""Per-node column subsampling for tree splits. A given seed selects the same columns as in Spark ML."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

_LCG_MULTIPLIER = 0x5DEECE66D
_NODES_PER_BATCH = 256


def generate_node_seeds(seed: int) -> Iterator[int]:
    """Yield the `nextLong()` sequence of `java.util.Random(seed)` as unsigned 64-bit integers."""
    state = seed ^ _LCG_MULTIPLIER
    while True:
        high = (state * _LCG_MULTIPLIER + 11) % 2**48
        state = (high * _LCG_MULTIPLIER + 11) % 2**48
        yield ((high >> 16 << 32) + (state >> 16) - (state >> 47 << 32)) % 2**64


def make_column_sampler(
    seed: int, n_columns: int, sample_size: int
) -> Callable[[int], np.ndarray]:
    """Return a sampler of columns for a tree's next n nodes. `sample_columns` calls are batched to amortize cost."""

    def iter_node_samples() -> Iterator[np.ndarray]:
        seeds = generate_node_seeds(seed)
        while True:
            yield from sample_columns(
                np.fromiter(seeds, np.uint64, _NODES_PER_BATCH), n_columns, sample_size
            )

    return partial(
        np.fromiter, iter_node_samples(), np.dtype((np.intp, (sample_size,)))
    )


def sample_columns(seeds: np.ndarray, n_columns: int, sample_size: int) -> np.ndarray:
    """Return a reservoir sample of `sample_size` column indices for each seed."""
    reservoirs = np.tile(np.arange(sample_size + 1), (len(seeds), 1))
    for column, uniforms in zip(
        range(sample_size, n_columns), generate_uniforms(seeds)
    ):
        reservoirs[
            np.arange(len(seeds)),
            np.minimum(uniforms * (column + 1), sample_size).astype(np.intp),
        ] = column
    return reservoirs[:, :sample_size]


def generate_uniforms(seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield arrays of uniform random numbers in [0, 1), using one xorshift generator per seed."""
    words = seeds.astype(">u8").view("<u4").reshape(-1, 2).T
    low = _murmur(words, np.uint32(0x3C074A61))
    state = _murmur(words, low).astype(np.uint64) << 32 | low
    while True:
        mantissa = np.zeros_like(state)
        for bits in (26, 27):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            mantissa = mantissa << bits | state & (2**bits - 1)
        yield mantissa / 2**53


def _murmur(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * np.uint32(0xCC9E2D51):
        state = state ^ (word << 15 | word >> 17) * np.uint32(0x1B873593)
        state = (state << 13 | state >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
    state ^= 4 * len(words)
    state = (state ^ state >> 16) * np.uint32(0x85EBCA6B)
    state = (state ^ state >> 13) * np.uint32(0xC2B2AE35)
    return state ^ state >> 16
