"""Hamming-distance self-join of 64-bit fingerprints using pairwise traversal of binary tries.

If the bits are split into `max_distance + 1` blocks, two fingerprints within that distance share at
least one whole block. Each block is therefore used as a trie prefix, and only fingerprints with the
same prefix are compared. Spark partitions these subtries across tasks. A subtrie too large for one
task is split recursively on its remaining bits, which loses no edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.operators.lookup import Lookup
from clickframe.runtime import collect_bounded, materialize

MAX_SUBTRIE_SIZE = 1 << 16

_BITS = 64
_PAIRS_PER_STEP = 1 << 15
_SUBTRIE_KEY = "named_struct('mask', mask, 'top', fingerprint & mask)"


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_subtrie: int = MAX_SUBTRIE_SIZE
) -> DataFrame:
    """Return edges `a`, `b` between distinct `fingerprint`s with the same connected components as all near pairs.

    Each task reduces its pairs to one edge per fingerprint, so it never emits every pair of a
    dense cluster.
    """
    if not 0 <= max_distance < max_subtrie.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_subtrie must be at least 2 ** max_distance"
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values, starts in _rebatch_by_subtrie(batches):
            roots = np.arange(len(values))
            for left, right in find_near_pairs(values, starts, max_distance):
                _union_sets(roots, left, right)
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"a": values[roots][is_non_root], "b": values[is_non_root]}
            )

    entries = _partition_into_subtries(fingerprints, max_distance, max_subtrie)
    partitioned = entries.selectExpr(
        "mask", "fingerprint & mask AS top", "fingerprint"
    ).repartition("mask", "top")
    return partitioned.sortWithinPartitions("mask", "top", "fingerprint").mapInArrow(
        find_partition_edges, "a long, b long"
    )


def find_near_pairs(
    values: np.ndarray, starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all near pairs in each trie. `starts` splits int64 `values` into one sorted slice per trie.

    A node is an index range that the next bit splits into two children. Nodes are traversed in pairs
    while tracking the Hamming distance of their prefixes; a pair exceeding `max_distance` is pruned
    with all its descendants. When both nodes hold a single value, the values are compared directly.
    """
    paths = values.view(np.uint64) ^ np.uint64(1 << (_BITS - 1))
    cumulative_ones = np.zeros((_BITS, len(paths) + 1), np.int32)
    for bit in range(_BITS):
        cumulative_ones[bit, 1:] = np.cumsum(paths >> np.uint64(bit) & np.uint64(1))
    ends = np.append(starts[1:], len(paths))
    stack = [
        (
            _BITS - 1,
            np.array([starts, ends, starts, ends, np.zeros_like(starts)], np.int32),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1) | (bit < 0)
        left = left[is_leaf_pair]
        right = right[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(paths[left] ^ paths[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        children = _expand_child_pairs(
            pairs[:, ~is_leaf_pair], cumulative_ones[bit], max_distance
        )
        for offset in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((bit - 1, children[:, offset : offset + _PAIRS_PER_STEP]))


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    left, left_end, right, right_end, distances = pairs
    left_split = left_end - (cumulative_ones[left_end] - cumulative_ones[left])
    right_split = right_end - (cumulative_ones[right_end] - cumulative_ones[right])
    children = np.concatenate(
        [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right, right_split, distances + 1],
        ],
        axis=1,
    )
    left, left_end, right, right_end, distances = children
    return children[
        :,
        (left < left_end)
        & (right < right_end)
        & (left <= right)
        & (distances <= max_distance),
    ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every element points to its set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _rebatch_by_subtrie(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted (mask, top, fingerprint) rows so that no subtrie is split across batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [column.to_numpy() for column in batch.columns]], axis=1
        )
        boundaries = np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        if len(boundaries):
            yield buffer[2, : boundaries[-1]], np.append(0, boundaries[:-1])
            buffer = buffer[:, boundaries[-1] :]
    if buffer.size:
        yield buffer[2], np.zeros(1, np.int64)


def _extend_mask(mask: int, max_distance: int) -> Column:
    """Split the unset bits of `mask` into blocks and return one extended mask per block, as an array of signed longs."""
    unset_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    masks = [
        mask % (1 << _BITS) | sum(unset_bits[block :: max_distance + 1])
        for block in range(max_distance + 1)
    ]
    return F.expr(
        f"array({', '.join(f'{signed}L' for signed in np.array(masks, np.uint64).view(np.int64))})"
    )


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_subtrie: int
) -> DataFrame:
    """Return a (`fingerprint`, `mask`) row per subtrie membership, with at most `max_subtrie` distinct values per subtrie."""
    within_limit = []
    entries = fingerprints.select(
        "fingerprint", F.explode(_extend_mask(0, max_distance)).alias("mask")
    )
    while True:
        sizes = entries.groupBy(
            "mask", F.expr("fingerprint & mask").alias("top")
        ).count()
        oversized = Lookup.of(
            sizes.where(F.col("count") > max_subtrie), "struct(mask, top)", "true"
        )
        masks = collect_bounded(
            oversized.entries.select("key.mask").distinct(), "ways of cutting subtries"
        )
        if not masks:
            return reduce(DataFrame.unionByName, within_limit, entries)
        flagged = oversized.attach(
            entries, _SUBTRIE_KEY, "is_oversized", spread_by="fingerprint"
        )
        within_limit.append(flagged.where("is_oversized IS NULL").drop("is_oversized"))
        extended_masks = F.create_map(
            *(
                c
                for (m,) in masks
                for c in (F.expr(f"{m}L"), _extend_mask(m, max_distance))
            )
        )
        split_entries = flagged.where("is_oversized").select(
            "fingerprint", F.explode(extended_masks[F.col("mask")]).alias("mask")
        )
        entries = materialize(split_entries.distinct())
