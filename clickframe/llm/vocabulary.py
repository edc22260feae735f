"""Byte-level BPE vocabulary with end-of-word suffixes: pre-tokenizes text and encodes words as token ids."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Required tokenizer pipeline: NFC normalization, lowercasing, splitting on this pattern, byte-level mapping.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Python and the tokenizers library use different Unicode versions. This matches characters outside the
# stable Latin, Greek, Cyrillic, Arabic, punctuation, kana, Han and Hangul ranges on which they agree.
_UNSETTLED = re.compile(
    "[^\0-\x1b -\u0513\u0621-\u0652\u2010-\u205e\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)


def _build_byte_symbols() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and spec["decoder"] is None
        and model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a lower-casing byte-level BPE with word ends"
        )


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. `merges` maps an id pair to (rank, merged id). Word-final bytes have separate ids."""

    tokens: list[str]
    inner_byte_ids: list[int]
    last_byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a Hugging Face tokenizers JSON file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        symbols = _build_byte_symbols()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            sorted(ids, key=ids.get),
            [ids[symbol] for symbol in symbols],
            [ids[symbol + model["end_of_word_suffix"]] for symbol in symbols],
            {
                (ids[left], ids[right]): (rank, ids[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            special_ids,
        )

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into words. Special tokens are preserved verbatim as single words."""
        if not any(special in text for special in self.special_ids):
            return self._ordinary_words(text)
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        parts = re.split(f"({'|'.join(map(re.escape, special_tokens))})", text)
        return [
            word
            for part in parts
            for word in (
                [part] if part in self.special_ids else self._ordinary_words(part)
            )
        ]

    def merge(self, word: str) -> list[int]:
        """Encode a word by repeatedly merging its lowest-rank, leftmost pair. A heap keeps this O(n log n)."""
        if word in self.special_ids:
            return [self.special_ids[word]]
        *inner_bytes, last_byte = word.encode()
        ids = [
            None,
            *(self.inner_byte_ids[byte] for byte in inner_bytes),
            self.last_byte_ids[last_byte],
            None,
        ]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        merges = self.merges
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if merges.get((ids[pos], ids[right])) != merge:
                continue
            ids[pos], ids[right] = merge[1], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (ids[left], ids[next_pos[left]])) in merges:
                    heapq.heappush(heap, (merges[pair], left))
        return [token for token in ids if token is not None]

    def _ordinary_words(self, text: str) -> list[str]:
        if _UNSETTLED.search(text):
            normalizer, pre_tokenizer = self._library_steps
            return [
                word
                for word, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]
        # The tokenizer lowercases per character, so a word-final capital sigma must not become a final sigma.
        return self._word_pattern.findall(
            unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        )

    @cached_property
    def _word_pattern(self) -> regex.Pattern:
        return regex.compile(_WORD)

    @cached_property
    def _library_steps(
        self,
    ) -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        return normalizer, pre_tokenizers.Split(Regex(_WORD), "removed", invert=True)
