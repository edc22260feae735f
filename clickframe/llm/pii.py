"""Finding personal data by weak supervision, with built-in Spark functions only.

One scan turns every text into candidate spans, on which regex, gazetteer and context labelers
vote. The vote patterns are counted over the whole corpus. From these counts, expectation-
maximisation estimates each labeler's reliability, and a span classifier is fitted to the labels
that result. The classifier is then applied as one more SQL expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.sql import array_of, literal, number_array
from clickframe.llm.documents import TEXT
from clickframe.llm.pii_labelers import PII_RULES, LABELING_FUNCTIONS, PiiRule
from clickframe.llm.spans import matches
from clickframe.llm.weak_labels import SoftLabelClassifier, estimate_reliabilities
from clickframe.runtime import materialize_as_parquet

BASE_KINDS = tuple(kind for kind, rule in PII_RULES.items() if rule.is_base)
MIN_SCORE = 0.6
CONTEXT_FEATURES = 500

_PRECEDING_WORD = (
    f"lower(regexp_extract(m.before, {literal(r'(?<!\p{L})(\p{L}++)\P{L}*+$')}, 1))"
)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return `doc_id` and `findings`: PII spans with `start`, `end`, `kind`, `is_base` and `score`, sorted by start.

    Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are
    base findings and are kept regardless of score. Spans of any other kind are included if they
    score at least `min_score`. Spans of different kinds may overlap. A null text has no findings.
    """
    candidates_df = materialize_as_parquet(find_candidate_spans(docs))
    return SpanClassifier.fit(candidates_df).findings(candidates_df, min_score)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `candidates`, each with its `votes` and `context` (its kind and the preceding word)."""
    texts_df = docs.selectExpr("doc_id", f"{TEXT} AS text").selectExpr(
        "*", "text RLIKE '[0-9]' AS has_digit"
    )
    return texts_df.selectExpr(
        "doc_id",
        f"concat({', '.join(_extract_candidates_with_votes(*item) for item in PII_RULES.items())}) AS candidates",
    )


def _extract_candidates_with_votes(kind: str, rule: PiiRule) -> str:
    return f"""transform({matches("text", rule.pattern, rule.only_if)}, m -> named_struct(
        'start', m.start, 'end', m.end, 'kind', '{kind}', 'is_base', {rule.well_formed if rule.is_base else "false"},
        'votes', {array_of(labeling_fn(rule) for labeling_fn in LABELING_FUNCTIONS.values())},
        'context', '{kind} after ' || {_PRECEDING_WORD}))"""


@dataclass(frozen=True)
class SpanClassifier:
    """A PII span classifier and the estimated labeling function reliabilities used to train it."""

    reliabilities: Mapping[str, float]
    contexts: tuple[str, ...]
    weights: SoftLabelClassifier

    @classmethod
    def fit(
        cls, candidates_df: DataFrame, max_contexts: int = CONTEXT_FEATURES
    ) -> SpanClassifier:
        """Train on all candidates, using the most frequent contexts as features.

        Only vote pattern counts are collected to the driver: at most 3 ** len(LABELING_FUNCTIONS) rows per context.
        """
        spans_df = candidates_df.selectExpr("inline(candidates)")
        top_contexts = (
            spans_df.groupBy("context")
            .count()
            .orderBy(F.desc("count"), "context")
            .take(max_contexts)
        )
        contexts = tuple(row.context for row in top_contexts)
        indexed_df = spans_df.selectExpr(
            "votes", f"{_context_index(contexts, 'context')} AS context_no"
        )
        pattern_counts = sorted(
            indexed_df.groupBy("votes", "context_no").count().collect()
        )
        table = np.array(
            [
                [*votes, context_idx, count]
                for votes, context_idx, count in pattern_counts
            ],
            np.int64,
        ).reshape(-1, len(LABELING_FUNCTIONS) + 2)
        votes = table[:, :-2]
        context_indices = table[:, -2]
        counts = table[:, -1]
        reliabilities = estimate_reliabilities(votes, counts)
        weights = SoftLabelClassifier.fit(votes, context_indices, counts, reliabilities)
        return cls(
            dict(zip(LABELING_FUNCTIONS, reliabilities.tolist())), contexts, weights
        )

    def findings(
        self, candidates_df: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Score the candidates and filter them as described in `find_personal_data`."""
        logit_terms = [
            *(
                f"{literal(weight)} * c.votes[{i}]"
                for i, weight in enumerate(self.weights.votes)
            ),
            f"IF(exists(c.votes, vote -> vote <> 0), 0, {literal(self.weights.silence)})",
            f"{number_array([0, *self.weights.contexts])}[{_context_index(self.contexts, 'c.context')}]",
        ]
        scored_expr = f"""transform(candidates, c -> named_struct('start', c.start, 'end', c.end, 'kind', c.kind,
            'is_base', c.is_base, 'score', 1 / (1 + exp(-({" + ".join(logit_terms)})))))"""
        non_base_filter = (
            f"s.score >= {literal(min_score)} AND s.kind NOT IN {BASE_KINDS}"
        )
        return candidates_df.selectExpr(
            "doc_id",
            f"sort_array(filter({scored_expr}, s -> s.is_base OR {non_base_filter})) AS findings",
        )


def _context_index(contexts: tuple[str, ...], context_expr: str) -> str:
    return (
        f"array_position({array_of(map(literal, contexts), 'STRING')}, {context_expr})"
    )
