"""Vectorized case folding, word tokenization and hashing for batches of texts, using NumPy."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_WORDS_PER_STEP = 1 << 17


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that the high bits depend on every input bit."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_HASH_BASE)


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position within its segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words of a batch of texts. The words of text i are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def span(self, text_idx: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the half-open code point range covering `first_word` through `last_word` of a text."""
        word_offset = self.offsets[text_idx]
        text_start = self.text_starts[text_idx]
        return int(self.starts[word_offset + first_word] - text_start), int(
            self.ends[word_offset + last_word] - text_start
        )


class WordTokenizer:
    """Split text into words of Unicode letters and, optionally, digits. All other characters are separators."""

    def __init__(self, *, digits: bool):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = code_points.view("U1")
        self._folded = code_points * (np.char.isalnum if digits else np.char.isalpha)(
            characters
        )
        word_code_points = np.flatnonzero(self._folded)
        uppercase = word_code_points[np.char.isupper(characters[word_code_points])]
        self._folded[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def fold(self, text: str) -> np.ndarray:
        """Return one lowercase code point per character, with 0 for separators."""
        return self._folded.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))

    def words(self, texts: Sequence[str]) -> TokenizedTexts:
        code_points = self.fold(" ".join(["", *texts, ""]))
        is_word_char = code_points != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes = np.empty(len(starts), np.uint64)
        for first_word in range(0, len(starts), _WORDS_PER_STEP):
            batch = slice(first_word, first_word + _WORDS_PER_STEP)
            hashes[batch] = self._polynomials(
                code_points[starts[first_word] : ends[batch][-1]],
                starts[batch] - starts[first_word],
            )
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        return TokenizedTexts(
            mix_hashes(hashes),
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            text_starts,
        )

    def _polynomials(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash of each word's code points, modulo 2^64."""
        if len(self._powers) < len(code_points):
            self._powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(len(code_points), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        return (
            np.add.reduceat(code_points * self._powers[: len(code_points)], starts)
            * self._inverse_powers[starts]
        )
