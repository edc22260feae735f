"""Bit-parallel longest common subsequence (LCS) over word sequences (Hyyrö, 2004).

Each word of the first sequence maps to one bit, so a single addition updates an entire row of the
dynamic programming table. The LCS length is the number of zero bits in the final row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np


def compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length for each pair of rows. Each row holds 32 word codes; code 0 never matches."""
    is_equal = right[:, :, None] == left[:, None, :]
    masks = np.packbits(is_equal.ravel(), bitorder="little").view("<u4").reshape(
        right.shape
    ) * (right != 0)
    row = ~np.zeros(len(left), np.uint32)
    for mask in masks.T:
        matched = row & mask
        row = (row + matched) | (row - matched)
    return np.bitwise_count(~row)


def find_lcs_span(
    query: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return the LCS length and the inclusive start and end indices of a minimal span of `text` with an LCS."""
    length, end_index = _find_lcs_end(query, text)
    _, reverse_offset = _find_lcs_end(query[::-1], text[end_index::-1])
    return length, end_index - reverse_offset, end_index


def _find_lcs_end(
    query: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    masks: dict[Hashable, int] = defaultdict(int)
    for index, word in enumerate(query):
        masks[word] |= 1 << index
    row = full_mask = (1 << len(query)) - 1
    length = end_index = 0
    for index, word in enumerate(text):
        if matched := row & masks.get(word, 0):
            row = ((row + matched) | (row - matched)) & full_mask
            if len(query) - row.bit_count() > length:
                length, end_index = length + 1, index
    return length, end_index


def has_common_ngram(
    query: Sequence[Hashable], text: Sequence[Hashable], n: int
) -> bool:
    """Return True if `query` and `text` share a word n-gram of length `n`."""
    ngrams = {tuple(query[i : i + n]) for i in range(len(query) - n + 1)}
    return n > 0 and any(
        tuple(text[i : i + n]) in ngrams for i in range(len(text) - n + 1)
    )
