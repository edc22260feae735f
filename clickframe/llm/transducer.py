"""A minimal acyclic finite-state transducer (FST) mapping words to id sequences (Mihov and Maurel, 2001).

Each word is a path of byte-labeled arcs. Output ids are pushed as close to the start state as
possible, which lets words share suffixes as well as prefixes. The compiled format is a flat array
of 32-bit integers that is read in place, without deserialization.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickframe.llm.words import sizes_to_offsets, get_ragged_indices

# This byte never occurs in UTF-8, so using it as a terminator ensures no word is a prefix of another.
_END = b"\xff"
_NUMBER = np.dtype("<u4")


@dataclass
class _Arc:
    byte: int
    ids: tuple[int, ...]
    target: int = -1


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )


def compile_lexicon(entries: Iterable[tuple[str, Sequence[int]]]) -> bytes:
    """Compile distinct words and their ids into a serialized FST.

    Words are inserted in sorted order, so only the states on the latest word's path are mutable.
    States that leave this path are frozen and deduplicated against previously frozen states.
    """
    state_ids: dict[tuple, int] = {}
    path: list[list[_Arc]] = [[]]

    def freeze_state() -> int:
        return state_ids.setdefault(
            tuple((arc.byte, arc.ids, arc.target) for arc in path.pop()), len(state_ids)
        )

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state = freeze_state()
            path[-1][-1].target = state

    previous_word = b""
    for word, ids in sorted(
        (word.encode() + _END, tuple(ids)) for word, ids in entries
    ):
        prefix_length = _common_prefix_length(previous_word, word)
        freeze_suffix(prefix_length)
        for state, next_state in zip(path, path[1:]):
            arc = state[-1]
            if arc.ids != ids[: len(arc.ids)]:
                output_prefix_length = _common_prefix_length(arc.ids, ids)
                for next_arc in next_state:
                    next_arc.ids = arc.ids[output_prefix_length:] + next_arc.ids
                arc.ids = arc.ids[:output_prefix_length]
            ids = ids[len(arc.ids) :]
        for byte in word[prefix_length:]:
            path[-1].append(_Arc(byte, ids))
            path.append([])
            ids = ()
        previous_word = word
    freeze_suffix(0)
    start_state = freeze_state()

    arcs = [
        (state << 8 | byte, ids, target)
        for out_arcs, state in state_ids.items()
        for byte, ids, target in out_arcs
    ]
    keys, outputs, targets = zip(*arcs) if arcs else ((), (), ())
    output_offsets = sizes_to_offsets([len(ids) for ids in outputs])
    sections = (
        [start_state, len(arcs)],
        keys,
        targets,
        output_offsets,
        [i for ids in outputs for i in ids],
    )
    return b"".join(np.array(section, _NUMBER).tobytes() for section in sections)


class Lexicon:
    """Reader for a compiled FST. The file is memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _NUMBER, "r"))
        self._start, self.arc_count = data[:2].tolist()
        section_offsets = np.cumsum(
            [self.arc_count, self.arc_count, self.arc_count + 1]
        )
        self._keys, self._targets, self._offsets, self._ids = np.split(
            data[2:], section_offsets
        )

    def look_up(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return each word's ids, or null if it is not in the lexicon. Traversal is vectorized across words."""
        text = np.frombuffer(_END.join([*words, b""]), np.uint8)
        positions = np.append(0, np.flatnonzero(text == _END[0]) + 1)[:-1]
        active_words = np.arange(len(words))
        states = np.full(len(words), self._start, _NUMBER)
        in_lexicon = np.zeros(len(words), bool)
        emissions_by_step = [np.empty((2, 0), np.int64)]
        while len(active_words) and self.arc_count:
            keys = states << 8 | text[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), self.arc_count - 1)
            has_arc = self._keys[arcs] == keys
            is_word_end = text[positions] == _END[0]
            has_output = has_arc & (self._offsets[arcs + 1] > self._offsets[arcs])
            emissions_by_step.append(
                np.stack([active_words[has_output], arcs[has_output]])
            )
            in_lexicon[active_words[has_arc & is_word_end]] = True
            is_active = has_arc & ~is_word_end
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        emissions = np.concatenate(emissions_by_step, axis=1)
        emissions = emissions[:, in_lexicon[emissions[0]]]
        word_idx, arcs = emissions[:, np.argsort(emissions[0], kind="stable")]
        emission_idx, output_idx = get_ragged_indices(
            self._offsets[arcs + 1] - self._offsets[arcs]
        )
        offsets = sizes_to_offsets(
            np.bincount(word_idx[emission_idx], minlength=len(words))
        )
        ids = self._ids[self._offsets[arcs][emission_idx] + output_idx]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=pa.array(~in_lexicon)
        )
