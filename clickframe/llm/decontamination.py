"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
space. Because the rest of a passage can dilute a short copy, the items' word n-grams are also
looked up exactly. Both lookups only generate candidates. A candidate is confirmed if the item and
the surrounding text share a long common subsequence of words, with a lower threshold if the item's
answer is also present. The benchmark is broadcast, so the search shuffles no document text.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from unicodedata import east_asian_width

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.llm.alignment import (
    compute_lcs_lengths,
    find_lcs_span,
    has_common_ngram,
)
from clickframe.llm.batches import Kernel, decode_texts, apply_text_kernel
from clickframe.llm.documents import ROW_KEY, TEXT
from clickframe.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    compute_corpus_sketch,
    fit_term_vectors,
    compute_idf,
)
from clickframe.llm.verbatim import NgramIndex, tokenize_mixed_script
from clickframe.llm.words import WordTokenizer, TokenizedTexts
from clickframe.operators.lookup import Lookup
from clickframe.operators.ordering import with_running_totals
from clickframe.runtime import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "array<struct<share double, item_id long, evidence string, has_answer boolean, start int, end int>>"

# Minimum fraction of the item passage that must appear, in order, in the document passage to run a full alignment.
_SEED_FRACTION = 0.3

# Total weight of the benchmark passages relative to the whole corpus when fitting the latent space.
_BENCHMARK_WEIGHT = 4

# A CJK character carries roughly as much information as this many alphabetic letters.
_WIDE_LETTER_WEIGHT = 4

_COSINES_PER_STEP = 1 << 20
_PAIRS_PER_STEP = 1 << 11


@dataclass(frozen=True)
class DecontaminationConfig:
    """Candidate retrieval settings and match thresholds.

    The latent space has `rank` dimensions and is fitted on all benchmark and corpus passages.
    A benchmark larger than `block_bytes` is searched one block at a time.

    An item matches as a 'copy' if at least `copy_share` of its words appear in order, or as a
    'paraphrase' if at least `paraphrase_share` do and its answer appears nearby. Both require
    `min_common_words`, so shorter items must appear verbatim. An item matches as an 'excerpt' if
    `excerpt_words` consecutive words of it appear. If an item has no answer, its last
    `closing_words` words are used instead.

    Items with fewer than `min_item_words` words only match verbatim. If such an item also has fewer
    than `min_item_letters` letters (a CJK character counts as four), it may be a common phrase, so
    its explicit answer must appear within `answer_gap_words` words of it. If it has no answer it is
    skipped, as are items with no words, and the number of skipped items is logged.
    """

    rank: int = 192
    block_bytes: int = 2 << 20
    min_cosine: float = 0.5
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    min_common_words: int = 8
    excerpt_words: int = 13
    closing_words: int = 4
    min_item_words: int = 5
    min_item_letters: int = 30
    answer_gap_words: int = 16


class Match(NamedTuple):
    share: float
    item_id: int | None
    evidence: str
    has_answer: bool
    start: int
    end: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `matches` (the best match per item, sorted best first).

    `benchmark` has `item_id`, `text` and optionally `answer`; duplicate rows are ignored. Each match
    has `share` (the fraction of the item's words found in order), `item_id`, `evidence`, `has_answer`,
    and `start` and `end` offsets in code points. Matching ignores case and punctuation. Null texts
    never match.
    """
    matches_df = _add_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, settings
    )
    return matches_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "sort_array(matches, false) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated."""
    matches_df = _add_benchmark_matches(
        docs.selectExpr("struct(*) AS row", "doc_id", "text"), benchmark, settings
    )
    return matches_df.where("size(matches) = 0").select("row.*")


def _add_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Add a `matches` column. Workers hold one benchmark block at a time, and only its hits are retained."""
    idf = compute_idf(docs)
    corpus_sketch = compute_corpus_sketch(docs, idf, settings.rank)
    previous_hits = []
    matches = F.array().cast(_MATCHES_SCHEMA)
    num_skipped = 0
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, settings.block_bytes)
    ):
        if block_idx:
            previous_hits.append(
                materialize_as_parquet(
                    docs.select(
                        F.expr(ROW_KEY).alias("row_key"),
                        F.explode(matches).alias("hit"),
                    )
                )
            )
        matches = _match_benchmark_block(
            docs.sparkSession, items, corpus_sketch, idf, settings
        )
        num_skipped += _count_skipped(items, settings)
    if num_skipped:
        log.warning(
            "skipped %d benchmark items that are empty, or too short and without an answer",
            num_skipped,
        )
    matches_df = docs.withColumn("matches", matches)
    return (
        _append_matches(matches_df, reduce(DataFrame.unionByName, previous_hits))
        if previous_hits
        else matches_df
    )


def _append_matches(matches_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge `hits_df` into each row's `matches`. A row has at most one hit per item."""
    hits_lookup = Lookup.of(
        hits_df.groupBy("row_key").agg(F.collect_set("hit").alias("hits")),
        "row_key",
        "hits",
    )
    keyed_df = matches_df.selectExpr(
        "*", f"{ROW_KEY} AS row_key", "spark_partition_id() AS origin"
    )
    joined_df = hits_lookup.attach(keyed_df, "row_key", "hits", spread_by="origin")
    return joined_df.withColumn(
        "matches", F.expr("IF(hits IS NULL, matches, concat(hits, matches))")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple]]:
    """Yield blocks of (id, text, answer) tuples. A block may exceed `block_bytes` by less than one item."""
    answer_expr = (
        "coalesce(string(answer), '')" if "answer" in benchmark.columns else "''"
    )
    items_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT} AS text", f"{answer_expr} AS answer"
    ).distinct()
    sized_df = items_df.selectExpr(
        "*", "0 AS whole", "64L + octet_length(text) + octet_length(answer) AS size"
    )
    cumulative_df = with_running_totals(
        sized_df, ["whole"], items_df.columns, {"size_so_far": "size"}
    )
    blocks_df = materialize(
        cumulative_df.selectExpr(
            *items_df.columns, f"(size_so_far - size) DIV {block_bytes} AS block"
        )
    )
    for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
        yield [
            tuple(item)
            for item in blocks_df.where(F.col("block") == block_id)
            .drop("block")
            .collect()
        ]


def _are_distinctive(
    tokenizer: WordTokenizer, texts: Sequence[str], settings: DecontaminationConfig
) -> np.ndarray:
    """Return a mask of the items with enough words or letters to match without their answer."""
    is_distinctive = np.diff(tokenizer.words(texts).offsets) >= settings.min_item_words
    for item_idx in np.flatnonzero(~is_distinctive):
        widths = map(east_asian_width, filter(str.isalnum, texts[item_idx]))
        letter_count = sum(
            _WIDE_LETTER_WEIGHT if width == "W" else 1 for width in widths
        )
        is_distinctive[item_idx] = letter_count >= settings.min_item_letters
    return is_distinctive


def _count_skipped(items: list[tuple], settings: DecontaminationConfig) -> int:
    tokenizer, (_, texts, answers) = WordTokenizer(digits=True), zip(*items)
    has_words, has_answer = (
        np.diff(tokenizer.words(column).offsets) > 0 for column in (texts, answers)
    )
    return len(items) - np.count_nonzero(
        has_words & (has_answer | _are_distinctive(tokenizer, texts, settings))
    )


def _match_benchmark_block(
    spark: SparkSession,
    items: list[tuple],
    corpus_sketch: np.ndarray,
    idf: np.ndarray,
    settings: DecontaminationConfig,
) -> Column:
    terms = Passages.of(
        WordTokenizer(digits=True).words([text for _, text, _ in items])
    ).terms_of(slice(None))
    weight = math.sqrt(_BENCHMARK_WEIGHT / len(terms))
    terms_df = spark.createDataFrame(pa.table({"terms": list(terms)})).withColumn(
        "weight", F.lit(weight)
    )
    term_vectors = fit_term_vectors(terms_df, idf, settings.rank, corpus_sketch)
    block_broadcast = spark.sparkContext.broadcast((items, term_vectors))

    def make_kernel() -> Kernel:
        index = BenchmarkIndex(*block_broadcast.value, settings)
        return lambda texts: index.search(decode_texts(texts))

    return apply_text_kernel(make_kernel, _MATCHES_SCHEMA)


class VerbatimMatcher:
    """Exact matcher for items that word alignment can miss: short items and those in scripts without spaces."""

    def __init__(
        self,
        tokenizer: WordTokenizer,
        items: Sequence[tuple],
        settings: DecontaminationConfig,
    ):
        self._alphabet = tokenizer
        self._gap = settings.answer_gap_words
        self._ids, texts, answers = zip(*items)
        self._words = tokenize_mixed_script(tokenizer, texts)
        self._answers = tokenize_mixed_script(tokenizer, answers)
        self._distinctive = _are_distinctive(tokenizer, texts, settings)
        token_counts = np.diff(self._words.offsets)
        word_counts = np.diff(tokenizer.words(texts).offsets)
        can_match = self._distinctive | (np.diff(self._answers.offsets) > 0)
        should_index = (
            can_match
            & (token_counts > 0)
            & ((word_counts < settings.min_item_words) | (word_counts < token_counts))
        )
        # Each n-gram length costs a pass, so look up items by prefixes of 1, 2, 4, ... words, then compare in full.
        prefix_lengths = 2 ** np.log2(np.maximum(1, token_counts)).astype(np.int64)
        self._runs = (
            NgramIndex(self._words, prefix_lengths * should_index, first_only=True)
            if should_index.any()
            else None
        )

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, Match]]:
        """Yield (text index, item index, match) for each qualifying verbatim copy, in order."""
        if self._runs is None:
            return
        words = tokenize_mixed_script(self._alphabet, texts)
        for text_idx, start, item_idx in self._runs.hits(words):
            doc_words, item_words, answer = (
                words.of_text(text_idx),
                self._words.of_text(item_idx),
                self._answers.of_text(item_idx).tolist(),
            )
            stop = start + len(item_words)
            context_size = self._gap + len(answer)
            if np.array_equal(doc_words[start:stop], item_words):
                contexts = (
                    doc_words[max(0, start - context_size) : start],
                    doc_words[stop : stop + context_size],
                )
                has_answer = not answer or any(
                    has_common_ngram(answer, context.tolist(), len(answer))
                    for context in contexts
                )
                if has_answer or self._distinctive[item_idx]:
                    span = words.span(text_idx, start, stop - 1)
                    yield text_idx, item_idx, Match(
                        1.0, self._ids[item_idx], "copy", has_answer, *span
                    )


class BenchmarkIndex:
    """Search index over one block of benchmark items, using passage embeddings and hashed word n-grams."""

    def __init__(
        self,
        items: Sequence[tuple],
        term_vectors: np.ndarray,
        settings: DecontaminationConfig,
    ):
        self._alphabet = WordTokenizer(digits=True)
        self._term_vectors = term_vectors
        self._settings = settings
        self._ids, texts, answers = zip(*items)
        self._words, self._answers = self._alphabet.words(texts), self._alphabet.words(
            answers
        )
        passages = Passages.of(self._words)
        word_counts = np.diff(self._words.offsets)
        should_align = word_counts >= max(1, settings.min_item_words)
        self._runs = NgramIndex(
            self._words, np.minimum(word_counts, settings.excerpt_words) * should_align
        )
        self._whole_items = VerbatimMatcher(self._alphabet, items, settings)
        passage_indices = np.flatnonzero(should_align[passages.text])
        self._items = passages.text[passage_indices]
        self._codes = passages.codes_of(passage_indices)
        self._vectors = passages.embed(term_vectors)[passage_indices]
        self._seed_words = _SEED_FRACTION * np.count_nonzero(self._codes, axis=1)

    def search(self, texts: Sequence[str]) -> list[list[Match]]:
        words = self._alphabet.words(texts)
        best_matches: list[dict[int, Match]] = [{} for _ in texts]
        self._align(words, self._seeds(Passages.of(words)), best_matches)
        self._align(words, self._runs.hits(words), best_matches)
        for text_idx, item_idx, match in self._whole_items.search(texts):
            if (
                item_idx not in best_matches[text_idx]
                or best_matches[text_idx][item_idx].share < 1
            ):
                best_matches[text_idx][item_idx] = match
        return [list(matches_by_item.values()) for matches_by_item in best_matches]

    def _align(
        self,
        words: TokenizedTexts,
        candidates: Iterator[tuple[int, int, int]],
        best_matches: list[dict[int, Match]],
    ) -> None:
        """Update `best_matches` in place from ordered (text index, word offset, item index) candidates."""
        aligned_up_to: dict[tuple[int, int], int] = {}
        for text_idx, first_word, item_idx in candidates:
            best_share = (
                best_matches[text_idx][item_idx].share
                if item_idx in best_matches[text_idx]
                else 0
            )
            if best_share == 1 or first_word <= aligned_up_to.get(
                (text_idx, item_idx), -1
            ):
                continue
            item_length = len(self._words.of_text(item_idx))
            aligned_up_to[text_idx, item_idx] = first_word + item_length // 4
            window = slice(
                max(0, first_word - item_length),
                first_word + item_length // 4 + PASSAGE_WORDS + item_length,
            )
            if (
                match := self._verify(words, text_idx, window, item_idx)
            ) and match.share > best_share:
                best_matches[text_idx][item_idx] = match

    def _seeds(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, word offset, item index) for passage pairs that meet the cosine and LCS thresholds."""
        vectors = passages.embed(self._term_vectors)
        batch_size = max(1, _COSINES_PER_STEP // max(1, len(self._vectors)))
        for batch_start in range(0, len(vectors), batch_size):
            similar_pairs = np.flatnonzero(
                vectors[batch_start : batch_start + batch_size] @ self._vectors.T
                >= self._settings.min_cosine
            )
            for pair_start in range(0, len(similar_pairs), _PAIRS_PER_STEP):
                doc_rows, item_rows = np.divmod(
                    similar_pairs[pair_start : pair_start + _PAIRS_PER_STEP],
                    len(self._vectors),
                )
                is_seed = (
                    compute_lcs_lengths(
                        self._codes[item_rows],
                        passages.codes_of(batch_start + doc_rows),
                    )
                    >= self._seed_words[item_rows]
                )
                seeds = batch_start + doc_rows[is_seed]
                item_indices = self._items[item_rows[is_seed]]
                yield from zip(
                    passages.text[seeds].tolist(),
                    passages.first_word[seeds].tolist(),
                    item_indices.tolist(),
                )

    def _verify(
        self, words: TokenizedTexts, text_idx: int, window: slice, item_idx: int
    ) -> Match | None:
        settings = self._settings
        item_words = self._words.of_text(item_idx).tolist()
        answer = (
            self._answers.of_text(item_idx).tolist()
            or item_words[-settings.closing_words :]
        )
        window_words = words.of_text(text_idx)[window].tolist()
        lcs_length, first, last = find_lcs_span(item_words, window_words)
        share = lcs_length / len(item_words)
        context = words.of_text(text_idx)[
            window.start : window.stop + len(answer)
        ].tolist()
        has_answer = has_common_ngram(answer, context, len(answer))
        if lcs_length < settings.min_common_words:
            evidence = (
                "copy"
                if has_common_ngram(item_words, window_words, len(item_words))
                else None
            )
        elif share >= settings.copy_share:
            evidence = "copy"
        elif share >= settings.paraphrase_share and has_answer:
            evidence = "paraphrase"
        else:
            evidence = (
                "excerpt"
                if has_common_ngram(item_words, window_words, settings.excerpt_words)
                else None
            )
        span = words.span(text_idx, window.start + first, window.start + last)
        return (
            Match(share, self._ids[item_idx], evidence, has_answer, *span)
            if evidence
            else None
        )
