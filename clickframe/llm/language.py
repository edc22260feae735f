"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a binary classifier on character
n-grams. Codewords are far apart in Hamming distance, so decoding tolerates a few bit errors.
Predictions use the loss-weighted decoding of Escalera, Pujol and Radeva (2008): for each language,
a bit is weighted in proportion to its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, cycle, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.llm.batches import (
    TEXT_BYTES,
    Kernel,
    decode_texts,
    map_batches,
    apply_text_kernel,
)
from clickframe.llm.documents import TEXT
from clickframe.llm.linear import (
    BATCH_ROWS,
    AdaGradOptimizer,
    SparseRows,
    sigmoid,
    softmax,
)
from clickframe.llm.words import WordTokenizer, sizes_to_offsets
from clickframe.runtime import collect_bounded, tree_reduce_depth

UNDETERMINED = "und"
MIN_LEAD = 0.2

_LONGEST_GRAM = 4
_FEATURE_BITS = 17
_MULTIPLIER = np.uint32(0x9E3779B1)
_PIECE_LENGTH = 1 << 16
_SNIPPET_LENGTHS = (12, 48, 300)
_MAX_LANGUAGES = 1000
_MAX_EXHAUSTIVE = 6
_SHUFFLED_SNIPPETS = 1 << 16

# Each shard's classifiers take megabytes regardless of its input size, so both shard size and shard count
# scale with the square root of the corpus size, within these size bounds.
_MIN_SHARD_BYTES = 1 << 20
_MAX_SHARD_BYTES = 1 << 26

_VERDICT = "lang_pred string, score double, runner_up string, ambiguous boolean, accepted boolean"


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    if num_languages <= _MAX_EXHAUSTIVE:
        splits = np.arange(1, 1 << max(1, num_languages - 1))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.resize([1, -1], num_languages)[:, None].repeat(
        math.ceil(10 * math.log2(num_languages)), axis=1
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(50)), key=smallest_distance
    )


def smallest_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(distances[np.triu_indices(len(code), 1)].min(initial=code.shape[1]))


def _extract_ngram_features(
    tokenizer: WordTokenizer, texts: Sequence[str]
) -> SparseRows:
    """Encode each text as a unit vector holding the square roots of its hashed character n-gram frequencies."""
    char_codes = tokenizer.fold(" ".join(["", *texts, ""]))
    is_letter = char_codes != 0
    retained_indices = np.flatnonzero(is_letter[1:] | is_letter[:-1])
    starts = retained_indices.searchsorted(
        sizes_to_offsets([len(text) + 1 for text in texts])
    )
    sizes = np.diff(starts)
    # Each word is followed by one separator; also insert one before the first word of each text.
    char_codes = np.insert(
        char_codes[1:].take(retained_indices), starts[:-1][sizes > 0], 0
    ) + np.uint32(1)
    row_bases = np.arange(len(texts) + 1) << _FEATURE_BITS
    char_row_bases = (
        row_bases[:-1]
        .astype(np.min_scalar_type(row_bases[-1]))
        .repeat(sizes + (sizes > 0))
    )
    hashes = np.zeros(len(char_codes) + 1, np.uint32)
    ngrams = []
    for shift in range(_LONGEST_GRAM):
        hashes = (hashes[:-1] + char_codes[shift:]) * _MULTIPLIER
        flat_indices = char_row_bases[shift:] | hashes >> np.uint32(32 - _FEATURE_BITS)
        ngrams.append(
            flat_indices[char_row_bases[shift:] == char_row_bases[: len(flat_indices)]]
        )
    flat_indices, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    offsets = flat_indices.searchsorted(row_bases.astype(flat_indices.dtype))
    totals = (
        np.maximum(0, sizes[:, None] + 1 - np.arange(_LONGEST_GRAM))
        .sum(axis=1)
        .repeat(np.diff(offsets))
    )
    feature_indices = (flat_indices & (1 << _FEATURE_BITS) - 1).astype(np.int64)
    return SparseRows(
        offsets, feature_indices, np.sqrt(counts / totals, dtype=np.float32)
    )


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle so that heavily duplicated texts do not skew one shard."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _iter_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Split each full text into (snippet, language) pairs of cycling lengths, skipping consecutive duplicate rows."""
    rows = (
        row
        for batch in batches
        for row in zip(decode_texts(batch["text"]), batch["lang"].to_pylist())
    )
    for (text, lang), _ in groupby(rows):
        for start, end in pairwise(accumulate(cycle(_SNIPPET_LENGTHS), initial=0)):
            if start >= len(text):
                break
            yield text[start:end], lang


def _iter_mini_batches(
    snippets: Iterator[tuple[str, str]], min_batches: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield all snippets in shuffled mini-batches, repeating batches if needed to reach `min_batches`."""
    rng, replay_batches = np.random.default_rng(0), []
    for shuffle_buffer in batched(snippets, _SHUFFLED_SNIPPETS):
        for indices in np.array_split(
            rng.permutation(len(shuffle_buffer)),
            math.ceil(len(shuffle_buffer) / BATCH_ROWS),
        ):
            yield (batch := [shuffle_buffer[i] for i in indices.tolist()])
            if len(replay_batches) < min_batches:
                replay_batches.append(batch)
    yield from islice(cycle(replay_batches), min_batches - len(replay_batches))


def _fit_shard(
    labels: dict[str, int],
    code: np.ndarray,
    importance: np.ndarray,
    steps: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield statistics that can be summed across shards.

    These are the classifier weights scaled by each feature's sum of squared gradients, those sums, and
    the correct prediction counts per language and bit. Each snippet is scored before it is trained on.
    """
    tokenizer = WordTokenizer(digits=False)
    correct_counts = np.zeros(code.shape, np.int64)
    optimizer = AdaGradOptimizer(
        (code.shape[1], 1 << _FEATURE_BITS), sigmoid, learning_rate=0.5
    )
    for batch in _iter_mini_batches(_iter_snippets(batches), steps):
        label_ids = np.array([labels[lang] for _, lang in batch])
        margins = optimizer.step(
            _extract_ngram_features(tokenizer, [text for text, _ in batch]),
            code[label_ids] > 0,
            importance[label_ids],
        )
        np.add.at(correct_counts, label_ids, margins * code[label_ids] > 0)
    squared_grads = optimizer.squares.sum(axis=0)
    yield pa.record_batch(
        {
            "sums": [
                pickle.dumps(
                    [optimizer.weights * squared_grads, squared_grads, correct_counts]
                )
            ]
        }
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC model holding the languages, their codewords, one classifier per bit, and per-language bit weights."""

    languages: tuple[str, ...]
    code: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, steps: int = 250) -> LanguageIdentifier:
        """Train on the full `text` and the `lang` of every document, ignoring rows with no letters or no label.

        Texts are hash-partitioned into shards. Each shard trains on all of its texts for at least `steps` steps,
        and each feature's weights are averaged across shards, weighted by squared gradients (Agarwal et al., 2014).
        Languages with more text than the mean are downweighted to the mean. Duplicate rows count only once.
        """
        train_df = labelled.where(
            F.col("lang").isNotNull() & F.expr(TEXT).rlike(r"\p{L}")
        )
        train_df = train_df.selectExpr("string(lang) AS lang", f"{TEXT_BYTES} AS text")
        lang_sizes_df = train_df.groupBy("lang").agg(F.sum(F.octet_length("text")))
        bytes_by_lang = dict(
            sorted(collect_bounded(lang_sizes_df, "languages", _MAX_LANGUAGES))
        )
        code = build_codewords(len(bytes_by_lang))
        sizes = np.array(list(bytes_by_lang.values()))
        if not bytes_by_lang:
            return cls(
                (),
                code,
                np.zeros((1, 1 << _FEATURE_BITS), np.float32),
                np.zeros(code.shape),
            )
        num_shards = math.ceil(
            max(
                math.sqrt(sizes.sum() / _MIN_SHARD_BYTES),
                sizes.sum() / _MAX_SHARD_BYTES,
            )
        )
        deduplicated_df = map_batches(
            train_df, _deduplicate_per_batch, "lang string, text binary"
        )
        sharded_df = deduplicated_df.repartition(
            num_shards, "text"
        ).sortWithinPartitions(F.xxhash64("text", "lang"))
        labels = {lang: label for label, lang in enumerate(bytes_by_lang)}
        fit_shard = partial(
            _fit_shard, labels, code, np.minimum(1, sizes.mean() / sizes), steps
        )
        stats_rdd = map_batches(sharded_df, fit_shard, "sums binary").rdd.map(
            lambda row: pickle.loads(row.sums)
        )
        weighted_sum, squared_grads, correct_counts = stats_rdd.treeReduce(
            lambda a, b: list(map(np.add, a, b)), tree_reduce_depth(stats_rdd)
        )
        return cls(
            tuple(labels),
            code,
            weighted_sum / squared_grads,
            (1 + correct_counts) / (1 + correct_counts).sum(axis=1, keepdims=True),
        )

    def identify(self, docs: DataFrame, min_lead: float = MIN_LEAD) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` (0 to 1), `runner_up`, `ambiguous` and `accepted` for each document.

        A text is ambiguous if its top two scores differ by less than `min_lead`; ties go to the
        language that sorts first. Null texts and texts without letters are labelled 'und' with score
        0. A text is accepted if it has letters and is not ambiguous, so a model fitted without any
        labels predicts 'und' for every text but rejects only those without letters.
        """
        predictions_df = docs.select(
            "doc_id", self._verdict(docs.sparkSession, min_lead).alias("verdict")
        )
        return predictions_df.select("doc_id", "verdict.*")

    def keep_accepted(self, docs: DataFrame, min_lead: float = MIN_LEAD) -> DataFrame:
        """Return the rows that `identify` marks as accepted."""
        return docs.where(self._verdict(docs.sparkSession, min_lead)["accepted"])

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert bit margins to language probabilities using each language's weighted log loss."""
        positive_weights = self.bit_weights * (self.code > 0)
        negative_weights = self.bit_weights * (self.code < 0)
        losses = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Divide by the minimum Hamming distance, since the bits that separate two codewords repeat the same evidence.
        return softmax(
            -losses * self.code.shape[1] / max(1, smallest_distance(self.code))
        )

    def _verdict(self, spark: SparkSession, min_lead: float) -> Column:
        model_broadcast = spark.sparkContext.broadcast(vars(self))

        def make_kernel() -> Kernel:
            identifier = LanguageIdentifier(**model_broadcast.value)
            tokenizer = WordTokenizer(digits=False)
            return lambda texts: identifier._judge(
                tokenizer, decode_texts(texts), min_lead
            )

        return apply_text_kernel(make_kernel, _VERDICT)

    def _margins(
        self, tokenizer: WordTokenizer, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit margins, averaged over chunks for long texts, and a mask of the texts that have letters."""
        chunks_by_text = [
            [
                text[start : start + _PIECE_LENGTH]
                for start in range(0, len(text) or 1, _PIECE_LENGTH)
            ]
            for text in texts
        ]
        features = _extract_ngram_features(
            tokenizer, [chunk for chunks in chunks_by_text for chunk in chunks]
        )
        lengths = np.array(
            [len(chunk) for chunks in chunks_by_text for chunk in chunks]
        ) * (np.diff(features.offsets) > 0)
        text_offsets = sizes_to_offsets([len(chunks) for chunks in chunks_by_text])[:-1]
        total_lengths = np.add.reduceat(lengths, text_offsets)
        weighted_sums = np.add.reduceat(
            features.margins(self.classifiers) * lengths[:, None], text_offsets
        )
        return weighted_sums / np.maximum(1, total_lengths)[:, None], total_lengths > 0

    def _judge(
        self, tokenizer: WordTokenizer, texts: Sequence[str], min_lead: float
    ) -> list[tuple]:
        margins, has_letters = self._margins(tokenizer, texts)
        predictions = [
            (UNDETERMINED, 0.0, None, False, accepted)
            for accepted in has_letters.tolist()
        ]
        if not self.languages:
            return predictions
        languages = (*self.languages, None)
        scores = np.pad(self.decode(margins), ((0, 0), (0, 1)))
        ranking = np.argsort(-scores, axis=1, kind="stable")
        for text_idx in np.flatnonzero(has_letters):
            best, runner_up = ranking[text_idx, :2]
            ambiguous = bool(
                scores[text_idx, best] - scores[text_idx, runner_up] < min_lead
            )
            predictions[text_idx] = (
                languages[best],
                scores[text_idx, best],
                languages[runner_up],
                ambiguous,
                not ambiguous,
            )
        return predictions
