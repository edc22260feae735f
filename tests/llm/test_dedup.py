"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from clickframe.llm import queries, queries_sql
from clickframe.llm.components import connected_components
from clickframe.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_copies,
    misra_gries,
)
from clickframe.llm.simhash import drop_near_duplicates, find_near_copies, fingerprint
from clickframe.llm.trie_join import find_near_pairs, find_spanning_edges
from clickframe.operators.reshape import create_literal_df
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

DUPLICATE_ROWS = [
    *make_edge_case_rows(),
    *((n, "the  hot\ttext") for n in range(10, 70)),
    (10, "the  hot\ttext"),
    (None, "the hot\r\n\x0b\x0ctext"),
    (1, "a pair"),
    (2, "a\npair"),
    (3, "a pair "),
    (4, "a\u00a0pair"),
    (5, "A pair"),
]


def get_min_id(ids):
    return min((n for n in ids if n is not None), default=None)


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return set(components.values())


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = Counter(
        " ".join(words[i : i + 3])
        for i in range(max(min(1, len(words)), len(words) - 2))
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in shingles.elements()
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    centres = [0, *(rng.getrandbits(64) for _ in range(5))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(count)
    )
    return sorted({(rng.choice(centres) ^ mask) - (1 << 63) for mask in flip_masks})


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), max_size=6), st.integers(1, 6)
)
def test_misra_gries_undercount_is_within_error_bound(batches, counters):
    estimates = dict(
        zip(*misra_gries((np.array(batch, np.int64) for batch in batches), counters))
    )
    counts = Counter(value for batch in batches for value in batch)
    assert len(estimates) <= counters
    assert all(
        0 <= n - estimates.get(value, 0) <= counts.total() / (counters + 1)
        for value, n in counts.items()
    )


@pytest.mark.parametrize("counters", [2, 1000])
def test_exact_duplicates_match_brute_force(spark, counters):
    groups = defaultdict(list)
    for doc_id, text in DUPLICATE_ROWS:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    expected = [
        (doc_id, get_min_id(ids), len(ids), i == ids.index(get_min_id(ids)), digest)
        for digest, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]
    assert sort_rows(
        find_exact_copies(
            create_documents_df(spark, DUPLICATE_ROWS), counters
        ).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("large", [False, True])
def test_drop_exact_duplicates_keeps_one_row_per_text(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs_df = create_documents_df(spark, DUPLICATE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, counters=2)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [1, 3, 4, 5, 10, 900, 902, 903, 904, 905, 905, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_exact_duplicates_match_reference_sql(spark, small):
    connection = duckdb.connect()
    connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.EXACT_COPIES).fetchall()
    assert sort_rows(queries.exact_copies(spark, small).collect()) == sort_rows(
        expected
    )


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x1c\u00a0", max_size=25))
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) % (1 << 64) == reference_simhash(text)


@pytest.mark.parametrize("budget", [0, 1, 3, 5])
def test_trie_traversal_finds_each_near_pair_once(budget):
    first = generate_clustered_fingerprints(1, 400)
    second = generate_clustered_fingerprints(2, 300)
    values = first + second
    pair_batches = find_near_pairs(np.array(values), np.array([0, len(first)]), budget)
    expected = [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if (a < len(first)) == (b < len(first))
        and hamming_distance(values[a], values[b]) <= budget
    ]
    assert (
        sorted(pair for left, right in pair_batches for pair in zip(left, right))
        == expected
    )


def test_splitting_oversized_subtries_preserves_connectivity(spark):
    values = generate_clustered_fingerprints(3, 600)
    edges = find_spanning_edges(
        create_literal_df(spark, [(v,) for v in values], "fingerprint long"),
        3,
        max_subtrie=32,
    ).collect()
    near_pairs = [
        (a, b) for a, b in combinations(values, 2) if hamming_distance(a, b) <= 3
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, near_pairs
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(101, 140)),
        (200, 201),
        (201, 200),
    ]
    actual = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in actual) == sorted(nodes)
    assert len({row.component for row in actual}) == 3
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, edges
    )


def test_near_duplicates_match_brute_force(spark):
    edited_rows = [
        (n, f"{generate_text(n // 5, 900)} {generate_text(n, n % 5)}")
        for n in range(25)
    ]
    rows = [*edited_rows, *make_edge_case_rows(), (30, "Two WORDS"), (31, "two words")]
    hashes = [reference_simhash(text) for _, text in rows]
    near_pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if hamming_distance(hashes[a], hashes[b]) <= 3
    ]
    min_ids = {
        group: get_min_id(rows[n][0] for n in group)
        for group in find_connected_components(range(len(rows)), near_pairs)
    }
    assert any(hashes[a] != hashes[b] for a, b in near_pairs)

    docs_df = create_documents_df(spark, rows)
    expected = [
        (rows[n][0], f"{hashes[n]:016x}", min_id)
        for group, min_id in min_ids.items()
        for n in group
    ]
    assert sort_rows(find_near_copies(docs_df).collect()) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_ids.values()
    )


@pytest.mark.parametrize("operator", [find_exact_copies, find_near_copies])
def test_empty_input_has_no_duplicate_groups(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
