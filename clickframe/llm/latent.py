"""Latent semantic analysis (LSA) for short passages: TF-IDF vectors reduced by a randomised SVD.

Texts are split into blocks of 16 words, and a passage is two adjacent blocks. Passages overlap by
50%, so any sequence of 17 words is fully contained in one. Words are hashed to term IDs, which are
deduplicated within each block so that a heavily repeated word cannot dominate the vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickframe.llm.batches import TEXT_BYTES, iter_decoded_chunks, map_batches
from clickframe.llm.words import (
    WordTokenizer,
    TokenizedTexts,
    to_buckets,
    sizes_to_offsets,
    get_ragged_indices,
)
from clickframe.runtime import materialize

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_TERM_BITS = 14
_NO_TERM = 1 << _TERM_BITS
_TERMS = _NO_TERM + 1
_OVERSAMPLING = 16
_POWER_ITERATIONS = 1
_PASSAGES_PER_TASK = 4096
_BLOCKS_PER_STEP = 256
_BLOCKS_PER_SORT = 8192
_BANDS = 32

# Each task emits a multi-megabyte partial product regardless of input size, so coalesce several splits per task.
_SPLITS_PER_TASK = 8

# Takes (batches, product, Q), adds the batches' A'AQ to the product in place, and returns the row count of A.
_GramProductFn = Callable[[Iterator[pa.RecordBatch], np.ndarray, np.ndarray], int]


@dataclass(frozen=True)
class Passages:
    """Passages from a batch of texts. Passage i spans block `block[i]` and the next, and belongs to `text[i]`.

    `codes` holds each block's words in order as 32-bit hashes, zero-padded at the end of a text, and
    `terms` holds each block's distinct term IDs.
    """

    codes: np.ndarray
    terms: np.ndarray
    block: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, tokens: TokenizedTexts) -> Passages:
        word_counts = np.diff(tokens.offsets)
        block_counts = np.maximum(2, -(-word_counts // BLOCK_WORDS))
        block_offsets = sizes_to_offsets(block_counts)
        shifts = block_offsets[:-1] * BLOCK_WORDS - tokens.offsets[:-1]
        flat_indices = np.arange(len(tokens.hashes)) + np.repeat(shifts, word_counts)
        codes = np.zeros((block_offsets[-1], BLOCK_WORDS), np.uint32)
        codes.ravel()[flat_indices] = to_buckets(tokens.hashes, 32) | 1
        terms = np.full(codes.shape, _NO_TERM, np.int32)
        terms.ravel()[flat_indices] = to_buckets(tokens.hashes, _TERM_BITS)
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _NO_TERM
        text_indices, positions = get_ragged_indices(block_counts - 1)
        return cls(
            codes,
            terms,
            block_offsets[text_indices] + positions,
            text_indices,
            positions * BLOCK_WORDS,
        )

    def codes_of(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.hstack(
            [self.codes[self.block[indices]], self.codes[self.block[indices] + 1]]
        )

    def terms_of(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.hstack(
            [self.terms[self.block[indices]], self.terms[self.block[indices] + 1]]
        )

    def embed(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return an L2-normalised embedding for each passage, or a zero vector if it has no words."""
        block_sums = self._block_sums(term_vectors)
        embeddings = (block_sums[:-1] + block_sums[1:])[self.block]
        embeddings /= np.sqrt(
            np.maximum(np.einsum("ij,ij->i", embeddings, embeddings), 1e-20)
        )[:, None]
        return embeddings

    def add_images(
        self, totals: np.ndarray, term_vectors: np.ndarray, idf: np.ndarray
    ) -> None:
        """Add each passage's projection to its terms' rows of `totals`, in place.

        The projection is the sum of the passage's term vectors divided by its squared TF-IDF norm.
        """
        block_sums = self._block_sums(term_vectors)
        squared_norms = np.square(idf)[self.terms].sum(axis=1)
        scales = np.zeros(len(block_sums) - 1, np.float32)
        scales[self.block] = 1 / np.maximum(
            squared_norms[self.block] + squared_norms[self.block + 1], 1e-20
        )
        projections = block_sums[:-1] + block_sums[1:]
        projections *= scales[:, None]
        # A block belongs to up to two passages, so sum their projections before accumulating by term.
        block_sums[0], block_sums[-1] = projections[0], projections[-1]
        np.add(projections[:-1], projections[1:], out=block_sums[1:-1])
        for start in range(0, len(block_sums), _BLOCKS_PER_SORT):
            chunk = slice(start, start + _BLOCKS_PER_SORT)
            _accumulate_by_term(totals, self.terms[chunk], block_sums[chunk])

    def _block_sums(self, term_vectors: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.terms), term_vectors.shape[1]), np.float32)
        for start in range(0, len(sums), _BLOCKS_PER_STEP):
            chunk = slice(start, start + _BLOCKS_PER_STEP)
            for column in self.terms[chunk].T:
                sums[chunk] += term_vectors.take(column, axis=0)
        return sums


def _accumulate_by_term(
    totals: np.ndarray, terms: np.ndarray, vectors: np.ndarray
) -> None:
    """Scatter-add each block's vector to its terms' rows of `totals`.

    Terms with the same frequency are batched together, which is faster than `np.add.at`.
    """
    blocks_by_term = (
        np.argsort(terms.ravel().astype(np.min_scalar_type(_NO_TERM)), kind="stable")
        // BLOCK_WORDS
    )
    counts = np.bincount(terms.ravel())[:_NO_TERM]
    offsets = sizes_to_offsets(counts)
    for count in np.unique(counts[counts > 0]):
        term_ids = np.flatnonzero(counts == count)
        chunk_size = max(1, _BLOCKS_PER_STEP // count)
        block_ids = blocks_by_term[offsets[term_ids] + np.arange(count)[:, None]]
        for start in range(0, len(term_ids), chunk_size):
            chunk = slice(start, start + chunk_size)
            for i in range(0, count, _BLOCKS_PER_STEP):
                totals[term_ids[chunk]] += vectors.take(
                    block_ids[i : i + _BLOCKS_PER_STEP, chunk], axis=0
                ).sum(axis=0)


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's IDF over the blocks of all documents."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(digits=True)
        counts = np.zeros(_TERMS, np.int64)
        for texts in iter_decoded_chunks(batches):
            counts += np.bincount(
                Passages.of(tokenizer.words(texts)).terms.ravel(), minlength=_TERMS
            )
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        map_batches(docs.selectExpr(TEXT_BYTES), count_terms, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        totals.column(0).to_numpy(), totals.column(1).to_numpy(), _TERMS
    )
    num_blocks = counts.sum() / BLOCK_WORDS
    return np.append(np.log((2 + num_blocks) / (1 + counts[:_NO_TERM])), 0).astype(
        np.float32
    )


def compute_corpus_sketch(docs: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Compute a low-rank sketch S of all passages in the corpus in a single scan.

    SS' is the Nystrom approximation of the mean outer product of the passages' unit TF-IDF vectors.
    """
    basis = _init_random_basis(rank)
    product = _compute_corpus_gram_product(docs, idf, basis)
    return product @ _compute_whitening_matrix(basis, product)


def fit_term_vectors(
    passages_df: DataFrame, idf: np.ndarray, rank: int, sketch: np.ndarray | None = None
) -> np.ndarray:
    """Return the top right singular vectors of the passages' TF-IDF matrix, with each term's row scaled by its IDF.

    `passages_df` has `terms` and `weight` columns. An optional `sketch` from `compute_corpus_sketch`
    adds the corpus passages, with squared weights that sum to 1. Uses the subspace iteration of
    Halko, Martinsson and Tropp (2011). The matrix stays distributed; only its products with a thin
    basis are collected to the driver, and their size depends only on the rank.
    """
    num_partitions = max(1, math.ceil(passages_df.count() / _PASSAGES_PER_TASK))
    matrix_df = materialize(
        passages_df.select("terms", "weight").repartition(num_partitions)
    )

    def apply_gram_matrix(basis: np.ndarray) -> np.ndarray:
        product = _compute_gram_product(matrix_df, idf, basis)
        return product if sketch is None else product + sketch @ (sketch.T @ basis)

    basis = _init_random_basis(rank)
    for _ in range(_POWER_ITERATIONS):
        basis = apply_gram_matrix(basis)
        basis = basis @ _compute_whitening_matrix(basis, basis)
    product = apply_gram_matrix(basis)
    # Convert A'(AQ) into A' times an orthonormal basis of AQ, without collecting AQ to the driver.
    product = product @ _compute_whitening_matrix(basis, product)
    return (
        product @ _compute_whitening_matrix(product, product)[:, :rank] * idf[:, None]
    )


def _init_random_basis(rank: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal(
        (_TERMS, rank + _OVERSAMPLING), np.float32
    )


def _compute_whitening_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given left'right = X'X, return the matrix that maps X to its left singular vectors.

    Columns are ordered by descending singular value.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(left.T @ right)
    significant_indices = np.flatnonzero(
        eigenvalues > 1e-6 * eigenvalues.max(initial=0)
    )[::-1]
    return eigenvectors[:, significant_indices] / np.sqrt(
        eigenvalues[significant_indices]
    )


def _compute_gram_product(
    passages_df: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A'AQ, where A is the TF-IDF matrix of the weighted passages and Q is the basis."""

    def accumulate_product(
        batches: Iterator[pa.RecordBatch], product: np.ndarray, vectors: np.ndarray
    ) -> int:
        num_rows = 0
        for batch in batches:
            num_rows += len(batch)
            for chunk in pa.table(batch).to_batches(_BLOCKS_PER_STEP):
                terms = chunk["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
                values = idf[terms]
                values *= (
                    chunk["weight"].to_numpy()
                    / np.maximum(np.linalg.norm(values, axis=1), 1e-10)
                )[:, None]
                projections = np.einsum("pw,pwk->pk", values, vectors[terms])
                np.add.at(product, terms, values[:, :, None] * projections[:, None, :])
        return num_rows

    return _sum_partition_products(passages_df, accumulate_product, basis)[0]


def _compute_corpus_gram_product(
    docs: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A'AQ / n, where the rows of A are all n corpus passages, without materialising the passages."""

    def accumulate_product(
        batches: Iterator[pa.RecordBatch], product: np.ndarray, vectors: np.ndarray
    ) -> int:
        tokenizer = WordTokenizer(digits=True)
        num_rows = 0
        for texts in iter_decoded_chunks(batches):
            passages = Passages.of(tokenizer.words(texts))
            passages.add_images(product, vectors, idf)
            num_rows += len(passages.block)
        return num_rows

    texts_df = docs.selectExpr(TEXT_BYTES)
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        texts_df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    product, num_rows = _sum_partition_products(
        texts_df.coalesce(num_partitions), accumulate_product, basis * idf[:, None]
    )
    return product * (idf / max(1, num_rows))[:, None]


def _sum_partition_products(
    df: DataFrame, product_fn: _GramProductFn, basis: np.ndarray
) -> tuple[np.ndarray, int]:
    """Sum the products and row counts of all partitions. Partial products are reduced on the executors by row band."""
    broadcast_basis = df.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_bands(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        num_rows = product_fn(batches, product, broadcast_basis.value)
        for band, values in enumerate(np.array_split(product, _BANDS)):
            yield pa.record_batch(
                {"band": [band], "n": [num_rows], "numbers": [values.tobytes()]}
            )

    def reduce_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_rows, total = 0, 0
        for batch in batches:
            num_rows += sum(batch["n"].to_pylist())
            for buffer in batch["numbers"]:
                total += np.frombuffer(buffer.as_py(), np.float32).astype(np.float64)
        yield pa.record_batch(
            {
                "band": batch["band"][:1],
                "n": [num_rows],
                "numbers": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "band long, n long, numbers binary"
    try:
        bands = sorted(
            map_batches(df, compute_partial_bands, schema)
            .groupBy("band")
            .applyInArrow(reduce_band, schema)
            .collect()
        )
    finally:
        broadcast_basis.destroy()
    return (
        np.frombuffer(b"".join(band.numbers for band in bands), np.float32).reshape(
            basis.shape
        ),
        bands[0].n,
    )
