"""Exact word n-gram search that finds every occurrence, regardless of how many n-grams are indexed."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

from clickframe.llm.words import (
    WordTokenizer,
    TokenizedTexts,
    to_buckets,
    mix_hashes,
    sizes_to_offsets,
)

_FILTER_BITS = 22

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[฀-໿က-႟ក-៿" r"々-ㄯㇰ-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff]+"
)


def tokenize_mixed_script(
    tokenizer: WordTokenizer, texts: Sequence[str]
) -> TokenizedTexts:
    """Tokenize texts into words. Each letter of an unspaced script is a token, since a quotation may start at any letter."""
    tokens = tokenizer.words(
        [
            _UNSPACED_SCRIPT_PATTERN.sub(lambda match: f" {' '.join(match[0])} ", text)
            for text in texts
        ]
    )
    char_positions = np.flatnonzero(tokenizer.fold(" ".join(["", *texts, ""])))
    word_offsets = sizes_to_offsets(tokens.ends - tokens.starts)
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        tokens.hashes,
        tokens.offsets,
        char_positions[word_offsets[:-1]],
        char_positions[word_offsets[1:] - 1] + 1,
        text_starts,
    )


def _iter_ngram_hashes(
    words: TokenizedTexts, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the hashes of its n-grams at every position. N-grams may cross text boundaries."""

    def combine_hashes(hashes: np.ndarray, shift: int) -> np.ndarray:
        return (
            mix_hashes(mix_hashes(hashes[:-shift]) + hashes[shift:] + np.uint64(shift))
            if shift
            else hashes
        )

    # Double the n-gram size repeatedly, then combine two overlapping n-grams for lengths between powers of two.
    hashes, size = words.hashes, 1
    for length in sorted(lengths):
        while 2 * size <= length:
            hashes, size = combine_hashes(hashes, size), 2 * size
        yield length, combine_hashes(hashes, length - size)


class NgramIndex:
    """Index of all `lengths[i]`-word n-grams in item i, or just the first if `first_only`. Length 0 skips the item."""

    def __init__(
        self, items: TokenizedTexts, lengths: np.ndarray, *, first_only: bool = False
    ):
        self._lengths = set(lengths.tolist()) - {0}
        item_idx = np.repeat(np.arange(len(lengths)), np.diff(items.offsets))
        remaining_words = items.offsets[item_idx + 1] - np.arange(len(item_idx))
        is_ngram_start = (
            remaining_words
            >= (np.diff(items.offsets) if first_only else lengths)[item_idx]
        )
        ngrams = [np.empty((0, 2), np.uint64)]
        for length, hashes in _iter_ngram_hashes(items, self._lengths):
            positions = np.flatnonzero((lengths[item_idx] == length) & is_ngram_start)
            ngrams.append(
                np.column_stack(
                    [hashes[positions], item_idx[positions].astype(np.uint64)]
                )
            )
        entries = np.concatenate(ngrams)
        entries = entries[np.argsort(entries[:, 0], kind="stable")]
        duplicate_idx = 1 + np.flatnonzero((entries[1:] == entries[:-1]).all(axis=1))
        self._hashes, self._items = np.delete(entries, duplicate_idx, axis=0).T.copy()
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[to_buckets(self._hashes, _FILTER_BITS)] = True

    def hits(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start word index, item index) for each n-gram hash match, ordered by text and word."""
        hits_by_length = [np.empty((0, 4), np.int64)]
        for length, hashes in _iter_ngram_hashes(words, self._lengths):
            positions = np.flatnonzero(self._filter[to_buckets(hashes, _FILTER_BITS)])
            low, high = (
                np.searchsorted(self._hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            text_idx = np.searchsorted(words.offsets, positions, "right") - 1
            is_hit = (low < high) & (positions + length <= words.offsets[text_idx + 1])
            hits_by_length.append(
                np.column_stack(
                    [text_idx, positions - words.offsets[text_idx], low, high]
                )[is_hit]
            )
        hits = np.concatenate(hits_by_length)
        for hit in hits[np.lexsort((hits[:, 1], hits[:, 0]))]:
            text_idx, word_idx, low, high = hit.tolist()
            yield from (
                (text_idx, word_idx, item_idx)
                for item_idx in self._items[low:high].tolist()
            )
