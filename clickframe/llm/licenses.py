"""Licence detection with a trained paragraph classifier.

A multinomial logistic regression on unigrams and bigrams assigns each paragraph a licence
family or 'unknown'. It is trained on synthetic variations of the licence texts, with corpus
paragraphs as negative examples, and is calibrated on held-out examples. A prediction is confirmed
if the paragraph is also similar to one of that family's templates.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.batches import Kernel, decode_texts, apply_text_kernel
from clickframe.llm.documents import TEXT, TEXT_HASH_UNIFORM
from clickframe.llm.license_texts import (
    FAMILIES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    ALL_RIGHTS_RESERVED,
    VERSION_SUFFIXES,
    LicenseFamily,
)
from clickframe.llm.linear import SparseRows, fit_logistic, softmax
from clickframe.llm.words import (
    WordTokenizer,
    TokenizedTexts,
    to_buckets,
    mix_hashes,
    sizes_to_offsets,
    get_ragged_indices,
)

UNKNOWN = "unknown"
SAMPLE_SIZE = 3000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

_FEATURE_BITS = 17
_INTERCEPT, _OTHER_GRAM = 0, 1
_VARIATIONS_PER_FAMILY = 400
_SAMPLED_CHARACTERS = 400

# Score a template fragment as if it had at least this many bigrams, since licences share shorter legal phrases.
_FRAGMENT_BIGRAMS = 16

# Score long paragraphs in overlapping sliding windows so that surrounding text does not dilute a short notice.
_WINDOW_WORDS = 48
_WINDOW_STRIDE = 36

# A newline ends a paragraph unless the sentence continues on the next line, possibly after comment markers.
_PARAGRAPH_END = re.compile(r"\n(?:(?<=[.!?]\n)|(?![ \t#*/;]*+[a-z]))")

_FINDINGS_SCHEMA = "array<struct<start int, end int, family string, probability double, similarity double, confirmed boolean>>"


def _extract_bigrams(hashes: np.ndarray) -> set[tuple[int, int]]:
    return set(pairwise(hashes.tolist()))


class LicenseTemplates:
    """Bigram sets for the names and clauses of each licence family."""

    def __init__(
        self, tokenizer: WordTokenizer, texts_by_family: Mapping[str, Sequence[str]]
    ):
        self._pairs = {
            family: {
                text: _extract_bigrams(tokenizer.words([text]).hashes) for text in texts
            }
            for family, texts in texts_by_family.items()
        }
        self.most_words = int(
            np.diff(
                tokenizer.words(list(chain(*texts_by_family.values()))).offsets
            ).max(initial=0)
        )

    def similarity(
        self, family: str, bigrams: set[tuple[int, int]], without: str | None = None
    ) -> float:
        """Return the highest overlap coefficient between `bigrams` and the family's templates, excluding `without`.

        The input is treated as having at least `_FRAGMENT_BIGRAMS` bigrams.
        """
        templates = [
            template
            for text, template in self._pairs[family].items()
            if template and text != without
        ]
        size = max(_FRAGMENT_BIGRAMS, len(bigrams))
        return max(
            (
                len(template & bigrams) / min(len(template), size)
                for template in templates
            ),
            default=0.0,
        )

    def completed(
        self, family: str, window: set[tuple[int, int]], context: set[tuple[int, int]]
    ) -> dict[str, float]:
        """Map each of the family's templates that overlaps `window` to the fraction of its bigrams in `context`.

        Related licences differ by only a word or two, so a template is excluded if another family's
        template matches a strict superset of its matched bigrams.
        """
        overlaps = {
            text: template & context
            for text, template in self._pairs[family].items()
            if template & window
        }
        other_overlaps = [
            template & context
            for name, templates in self._pairs.items()
            if name != family
            for template in templates.values()
        ]
        return {
            text: len(overlap) / len(self._pairs[family][text])
            for text, overlap in overlaps.items()
            if not any(overlap < other_overlap for other_overlap in other_overlaps)
        }


def _hash_ngrams(hashes: np.ndarray) -> np.ndarray:
    """Return one row per word: its unigram hash and the hash of the bigram ending at that word."""
    return np.column_stack(
        [hashes, mix_hashes(hashes + mix_hashes(np.roll(hashes, 1)))]
    )


def _build_ngram_table(
    tokenizer: WordTokenizer, families: Mapping[str, LicenseFamily]
) -> np.ndarray:
    """Build a hash table of the n-grams in licence statements and hard negatives. Bucket indices are feature IDs."""
    names = [
        name + version
        for family in families.values()
        for name in family.names
        for version in VERSION_SUFFIXES
    ]
    clauses = [clause for family in families.values() for clause in family.clauses]
    notices = [template.format(name) for template in NOTICE_TEMPLATES for name in names]
    ngrams = np.unique(
        _hash_ngrams(tokenizer.words([*notices, *clauses, *HARD_NEGATIVES]).hashes)
    )
    table = np.zeros(1 << _FEATURE_BITS, np.uint64)
    table[to_buckets(ngrams, _FEATURE_BITS)] = ngrams
    table[[_INTERCEPT, _OTHER_GRAM]] = 0
    return table


def _extract_features(
    tokens: TokenizedTexts,
    starts: np.ndarray,
    sizes: np.ndarray,
    ngram_table: np.ndarray,
) -> SparseRows:
    """Build one sparse feature row per window. No bigram ends at the first word, so that slot holds the intercept."""
    window_indices, positions = get_ragged_indices(sizes)
    hashes = tokens.hashes[starts[window_indices] + positions]
    ngrams = _hash_ngrams(hashes)
    features = to_buckets(ngrams, _FEATURE_BITS)
    features[ngram_table[features] != ngrams] = _OTHER_GRAM
    features[(hashes == np.roll(hashes, 1)) & (positions > 0)] = _OTHER_GRAM
    values = np.repeat(
        (np.maximum(1, sizes) ** -0.25).astype(np.float32), 2 * sizes
    ).reshape(-1, 2)
    features[positions == 0, 1], values[positions == 0, 1] = _INTERCEPT, 1
    return SparseRows(2 * sizes_to_offsets(sizes), features.ravel(), values.ravel())


def _sample_corpus_paragraphs(docs: DataFrame, sample_size: int) -> list[str]:
    """Sample one line, starting at a pseudorandom offset, from each of at most `sample_size` distinct documents."""
    fraction = 1.5 * sample_size / max(1, docs.count())
    sampled_df = docs.selectExpr(
        f"{TEXT} AS text", f"{TEXT_HASH_UNIFORM} AS draw"
    ).where(F.col("draw") < fraction)
    snippet_expr = f"substr(text, 1 + pmod(hash(draw), greatest(1, length(text))), {_SAMPLED_CHARACTERS})"
    lines_df = sampled_df.selectExpr(
        "draw", rf"substring_index({snippet_expr}, '\n', 1) AS line"
    ).distinct()
    return [row.line for row in lines_df.orderBy("draw").take(sample_size)]


def _generate_training_examples(
    families: Mapping[str, LicenseFamily], negatives: Sequence[str]
) -> Iterator[tuple[str, int]]:
    """Yield (text, label) pairs: licence statements with random filler, negatives, and notices for fake licences."""
    rng = random.Random(0)

    def sample_filler(max_words: int) -> str:
        return " ".join(rng.choice(negatives).split()[: rng.randint(0, max_words)])

    def make_notice(name: str) -> str:
        return rng.choice(NOTICE_TEMPLATES).format(name + rng.choice(VERSION_SUFFIXES))

    def make_statement(family: LicenseFamily) -> str:
        if rng.random() < 0.6 or not family.clauses:
            return make_notice(rng.choice(family.names))
        words = rng.choice(family.clauses).split()
        return " ".join(
            words[rng.randint(0, max(0, len(words) - 10)) * (rng.random() < 0.5) :]
        )

    def maybe_add_filler(text: str) -> str:
        return (
            text
            if rng.random() < 0.5
            else f"{sample_filler(20)} {text} {sample_filler(20)}"
        )

    for label, family in enumerate(families.values(), start=1):
        yield from (
            (maybe_add_filler(make_statement(family)), label)
            for _ in range(_VARIATIONS_PER_FAMILY)
        )
    yield from ((text, 0) for text in negatives)
    for _ in range(_VARIATIONS_PER_FAMILY):
        random_words = [
            f"{rng.getrandbits(40):x}" for _ in range(rng.randint(1, _WINDOW_WORDS))
        ]
        texts = (
            make_notice(
                f"{random_words[0]} {rng.choice(['License', 'Public License'])}"
            ),
            " ".join(random_words),
        )
        yield from (
            (maybe_add_filler(text), 0) for text in (*texts, rng.choice(HARD_NEGATIVES))
        )


def _fit_calibration(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid search for the margin scale and 'unknown' class bias that minimise held-out log loss.

    Targets are smoothed as in Platt scaling to avoid overconfidence when all held-out predictions are correct.
    """
    num_examples, num_classes = targets.shape
    smoothed_targets = (targets * num_examples + 1) / (num_examples + num_classes)

    def log_loss(params: tuple[float, float]) -> float:
        scale, bias = params
        return -np.sum(
            smoothed_targets
            * np.log(softmax(scale * margins + bias * np.eye(1, num_classes)) + 1e-300)
        )

    return min(
        product(np.geomspace(0.4, 2.5, 13), np.linspace(-3, 3, 13)), key=log_loss
    )


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted model: per-family templates, the n-gram table, and calibrated weights of shape (classes, features).

    Class 0 is 'unknown', and the families follow in order.
    """

    templates: dict[str, tuple[str, ...]]
    known: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, LicenseFamily] = FAMILIES,
        sample_size: int = SAMPLE_SIZE,
        steps: int = 600,
    ) -> LicenseClassifier:
        """Train on variations of the names and clauses in `families`. Each family must have at least one name.

        Negative examples for 'unknown' are lines sampled from at most `sample_size` documents,
        excluding lines that are similar to a template.
        """
        tokenizer = WordTokenizer(digits=True)
        texts_by_family = {
            name: (*family.names, *family.clauses) for name, family in families.items()
        }
        templates = LicenseTemplates(tokenizer, texts_by_family)
        sample_lines = _sample_corpus_paragraphs(docs, sample_size)
        sample_tokens = tokenizer.words(sample_lines)
        negatives = list(HARD_NEGATIVES)
        for i, line in enumerate(sample_lines):
            bigrams = _extract_bigrams(sample_tokens.of_text(i))
            if all(
                templates.similarity(family, bigrams) < MIN_SIMILARITY / 2
                for family in families
            ):
                negatives.append(line)

        texts, labels = zip(*_generate_training_examples(families, negatives))
        tokens = tokenizer.words(texts)
        targets = np.eye(1 + len(families))[list(labels)]
        ngram_table = _build_ngram_table(tokenizer, families)
        features = _extract_features(
            tokens, tokens.offsets[:-1], np.diff(tokens.offsets), ngram_table
        )
        holdout_indices, train_indices = np.split(
            np.random.default_rng(0).permutation(len(texts)), [len(texts) // 5]
        )
        weights = fit_logistic(
            features.select(train_indices),
            targets[train_indices],
            1 << _FEATURE_BITS,
            softmax,
            steps=steps,
            learning_rate=0.5,
        )
        scale, bias = _fit_calibration(
            features.select(holdout_indices).margins(weights), targets[holdout_indices]
        )
        weights *= scale
        weights[0, _INTERCEPT] += bias
        return cls(texts_by_family, ngram_table, weights)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Detect licences and return `doc_id`, the sorted confirmed `families`, `main_family` and all `findings`.

        A finding is a paragraph in which one family is more probable than all other classes
        combined. It has `start` and `end` code point offsets spanning its first to last word, the
        `family`, its `probability`, the template `similarity` and a `confirmed` flag based on that
        similarity. "All rights reserved" alone is not confirmed if the document also states a licence.
        The main family is the first confirmed one, since a licence names itself before any others it
        cites. A null text has no findings, and `main_family` is null if no finding is confirmed.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def make_kernel() -> Kernel:
            classifier = LicenseClassifier(**broadcast_model.value)
            tokenizer = WordTokenizer(digits=True)
            templates = LicenseTemplates(tokenizer, classifier.templates)
            return lambda texts: classifier._findings(
                tokenizer, templates, decode_texts(texts)
            )

        findings_df = docs.select(
            "doc_id", apply_text_kernel(make_kernel, _FINDINGS_SCHEMA).alias("findings")
        )
        confirmed_expr = "filter(findings, finding -> finding.confirmed).family"
        summary_exprs = (
            f"sort_array(array_distinct({confirmed_expr})) AS families",
            f"get({confirmed_expr}, 0) AS main_family",
        )
        return findings_df.selectExpr("doc_id", *summary_exprs, "findings")

    def _findings(
        self,
        tokenizer: WordTokenizer,
        templates: LicenseTemplates,
        texts: Sequence[str],
    ) -> list[list[tuple]]:
        tokens = tokenizer.words(texts)
        text_starts = tokens.text_starts.tolist()
        paragraph_ends = [
            offset + match.end()
            for offset, text in zip(text_starts, texts)
            for match in _PARAGRAPH_END.finditer(text)
        ]
        boundaries = np.union1d(
            tokens.offsets, np.searchsorted(tokens.starts, paragraph_ends)
        )
        extra_windows = -(
            -np.maximum(0, np.diff(boundaries) - _WINDOW_WORDS) // _WINDOW_STRIDE
        )
        paragraph_indices, positions = get_ragged_indices(1 + extra_windows)
        starts = boundaries[paragraph_indices] + positions * _WINDOW_STRIDE
        sizes = np.minimum(_WINDOW_WORDS, boundaries[paragraph_indices + 1] - starts)
        probabilities = softmax(
            _extract_features(tokens, starts, sizes, self.known).margins(self.weights)
        )

        classes = (UNKNOWN, *self.templates)
        explicit_matches = set()
        best_scores: dict[tuple[int, str], tuple[float, float]] = {}
        for window, label in zip(
            *np.nonzero(
                (probabilities > MIN_PROBABILITY) & (np.array(classes) != UNKNOWN)
            )
        ):
            paragraph, family = key = (paragraph_indices[window], classes[label])
            start = starts[window]
            stop = starts[window] + sizes[window]
            context_size = templates.most_words
            bigrams = _extract_bigrams(tokens.hashes[start:stop])
            # A clause may cross the window boundary, so also match against the surrounding words in the paragraph.
            context = tokens.hashes[
                max(boundaries[paragraph], start - context_size) : min(
                    boundaries[paragraph + 1], stop + context_size
                )
            ]
            coverage = (
                templates.completed(family, bigrams, _extract_bigrams(context))
                if len(context) > sizes[window]
                else {}
            )
            similarity = max(
                [templates.similarity(family, bigrams), *coverage.values()]
            )
            best_scores[key] = max(
                best_scores.get(key, (0, 0)), (similarity, probabilities[window, label])
            )
            coverage.pop(ALL_RIGHTS_RESERVED, None)
            if (
                max(
                    [
                        templates.similarity(
                            family, bigrams, without=ALL_RIGHTS_RESERVED
                        ),
                        *coverage.values(),
                    ]
                )
                >= MIN_SIMILARITY
            ):
                explicit_matches.add(key)

        paragraph_to_text = np.searchsorted(tokens.offsets, boundaries, "right") - 1
        licensed_texts = {
            paragraph_to_text[paragraph] for paragraph, _ in explicit_matches
        }
        findings: list[list[tuple]] = [[] for _ in texts]
        for (paragraph, family), (similarity, probability) in best_scores.items():
            text_idx = paragraph_to_text[paragraph]
            start, stop = (
                boundaries[paragraph : paragraph + 2] - tokens.offsets[text_idx]
            )
            confirmed = (
                (paragraph, family) in explicit_matches
                if text_idx in licensed_texts
                else similarity >= MIN_SIMILARITY
            )
            findings[text_idx].append(
                (
                    *tokens.span(text_idx, start, stop - 1),
                    family,
                    probability,
                    similarity,
                    confirmed,
                )
            )
        return findings
