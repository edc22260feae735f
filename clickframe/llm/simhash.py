"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before comparison. `trie_join` finds edges between the distinct
fingerprints, and each connected component forms a duplicate group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickframe.llm.batches import Kernel, apply_text_kernel
from clickframe.llm.components import connected_components
from clickframe.llm.documents import ROW_KEY, deduplicate_groups
from clickframe.llm.trie_join import find_spanning_edges
from clickframe.operators.lookup import Lookup
from clickframe.runtime import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42

# Matches up to 256 KB of text, extended to the end of the current word.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` (the smallest id in the row's group).

    Fingerprints match if their Hamming distance is at most `max_distance`. Null texts and texts without
    words get fingerprint zero and are matched as usual. A group with only null ids has a null `component_id`.
    """
    return _build_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "row_key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(winner, row_key).doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group. If that row is repeated, keep one copy."""
    return deduplicate_groups(
        docs,
        _build_duplicate_groups(docs, shingle_words, max_distance).where(
            "winner IS NOT NULL"
        ),
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes."""
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield ASCII-lowercased shingles of `length` words, chunk by chunk. A shorter text's words form one shingle."""
    words, word_count = [], 0
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words, word_count = words[
            max(0, len(words) - length + 1) :
        ] + chunk_words, word_count + len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
    if 0 < word_count < length:
        yield iter([b" ".join(words)])


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `row_key`, `fingerprint` and `winner` (the group's smallest row key, or null if there are no duplicates)."""

    def make_kernel() -> Kernel:
        return lambda texts: [
            fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]

    hashed_docs = materialize_as_parquet(
        docs.select(
            F.expr(ROW_KEY).alias("row_key"),
            apply_text_kernel(make_kernel, "long").alias("fingerprint"),
            F.spark_partition_id().alias("origin"),
        )
    )
    fingerprints = materialize_as_parquet(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("row_key").alias("best"), F.count("*").alias("copies")
        )
    )
    components = Lookup.of(
        connected_components(find_spanning_edges(fingerprints, max_distance)),
        "node",
        "component",
    )
    with_component = components.attach(
        fingerprints, "fingerprint", "component", spread_by="fingerprint"
    )
    duplicates = with_component.where("component IS NOT NULL OR copies > 1").selectExpr(
        "fingerprint", "best", "coalesce(component, fingerprint) AS component"
    )
    canonical_keys = Lookup.of(
        duplicates.groupBy("component").agg(F.min("best").alias("winner")),
        "component",
        "winner",
    )
    with_canonical = canonical_keys.attach(
        duplicates, "component", "winner", spread_by="fingerprint"
    )
    return Lookup.of(with_canonical, "fingerprint", "winner").attach(
        hashed_docs, "fingerprint", "winner", spread_by="origin"
    )
