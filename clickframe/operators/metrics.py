"""Exact evaluation metrics, computed for any number of models in one pass.

Inputs have a `score` strictly between 0 and 1 and a `positive` flag; see `predictions.with_score_columns`.
Tied scores are aggregated before sorting, and scores are never binned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.operators.lookup import Lookup
from clickframe.operators.ordering import with_running_totals
from clickframe.operators.reshape import aggregate
from clickframe.runtime import materialize

TIE_TOLERANCE = 1e-12


def balanced_mean_expr(loss: str) -> str:
    """Build an aggregate expression for the class-balanced mean loss, or the plain mean if only one class is present."""
    return f"coalesce((avg(IF(positive, {loss}, NULL)) + avg(IF(positive, NULL, {loss}))) / 2, avg({loss}))"


def flag_best_candidates(
    grid_df: DataFrame, keys: Sequence[str], **costs: str
) -> DataFrame:
    """For each `name=cost`, flag the first `grid_no` per group whose cost is within TIE_TOLERANCE of the minimum.

    Each group is one search grid, so its size is fixed by the caller.
    """
    window = f"(PARTITION BY {', '.join(keys)})"
    is_tied_exprs = [
        f"{cost} <= min({cost}) OVER {window} + {TIE_TOLERANCE} AS _tied_{name}"
        for name, cost in costs.items()
    ]
    is_best_exprs = [
        f"grid_no <=> min(IF(_tied_{name}, grid_no, NULL)) OVER {window} AS {name}"
        for name in costs
    ]
    return grid_df.selectExpr("*", *is_tied_exprs).selectExpr(
        *grid_df.columns, *is_best_exprs
    )


def _compute_threshold_counts(
    df: DataFrame, keys: Sequence[str], **group_totals: str
) -> DataFrame:
    """Return one row per group and distinct score, with the counts of rows and positives at or above that score."""
    score_counts_df = aggregate(
        df, [*keys, "score"], n="count(*)", hits="count_if(positive)"
    ).selectExpr("*", "1 AS one")
    running_totals = {"point_no": "one", "n_above": "n", "positives_above": "hits"}
    return with_running_totals(
        score_counts_df, keys, [F.desc("score")], running_totals, group_totals
    )


def precision_recall_curve(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _compute_threshold_counts(df, keys, positives="hits").selectExpr(
        *keys,
        "point_no",
        "score AS threshold",
        "n_above",
        "positives_above",
        "positives_above / n_above AS precision_at",
        "try_divide(positives_above, positives) AS recall_at",
    )


def compute_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute average precision, class-balanced log loss, their composite, log loss and ROC AUC per group.

    With only one class, `ap` is 0, `wll` is the unweighted log loss and `roc_auc` is null.
    """
    sums_df = aggregate(
        _compute_threshold_counts(df, keys),
        keys,
        positives="sum(hits)",
        negatives="sum(n - hits)",
        positive_loss="sum(-hits * ln(score))",
        negative_loss="sum((hits - n) * ln(1 - score))",
        precisions="sum(hits * (positives_above / n_above))",
        won_pairs="sum((n - hits) * (positives_above - hits / 2))",
    )
    metrics_df = sums_df.selectExpr(
        "*",
        "positives + negatives AS n",
        "positives > 0 AND negatives > 0 AS mixed",
        "(positive_loss + negative_loss) / (positives + negatives) AS log_loss",
    ).selectExpr(
        "*",
        "IF(mixed, precisions / positives, 0) AS ap",
        "IF(mixed, (positive_loss / positives + negative_loss / negatives) / 2, log_loss) AS wll",
        "IF(mixed, won_pairs / positives / negatives, NULL) AS roc_auc",
    )
    return metrics_df.selectExpr(
        *keys,
        "n",
        "positives",
        "ap",
        "wll",
        "ap / 2 + 0.5D / (1 + wll) AS composite",
        "log_loss",
        "roc_auc",
    )


def fold_metrics(df: DataFrame) -> DataFrame:
    """Compute all metrics, plus diagnostics of the raw `p`, per `model_name` and `fold`."""
    keys = ["model_name", "fold"]
    fold_and_overall_df = df.selectExpr(
        "model_name", "explode(array(fold, NULL)) AS fold", "score", "positive"
    )
    metrics_df = compute_metrics(fold_and_overall_df, keys).selectExpr(
        "*",
        "max(IF(fold IS NULL, composite, NULL)) OVER (PARTITION BY model_name) AS overall_composite",
    )
    prediction_expr = "nanvl(p, NULL)"
    diagnostics_df = aggregate(
        df,
        keys,
        n_unscored=f"count_if({prediction_expr} IS NULL)",
        min_p=f"min({prediction_expr})",
        max_p=f"max({prediction_expr})",
    )
    return metrics_df.join(diagnostics_df, keys).selectExpr(
        *keys,
        "n",
        "positives / n AS click_rate",
        *(
            "n_unscored",
            "min_p",
            "max_p",
            "ap",
            "wll",
            "composite",
            "log_loss",
            "roc_auc",
            "overall_composite",
        ),
    )


def rank_correlation(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Spearman's `rho` between `score_a` and `score_b` per group; null if either is constant.

    `pairs_df` must have one row per `id` and group, and is read twice.
    """
    scores_df = pairs_df.selectExpr(
        *keys, "posexplode(array(score_a, score_b)) AS (side, score)"
    )
    score_counts_df = aggregate(scores_df, [*keys, "side", "score"], n="count(*)")
    score_counts_df = with_running_totals(
        score_counts_df, [*keys, "side"], ["score"], {"so_far": "n"}, {"total": "n"}
    )

    def build_join_key(side: str, score: str) -> str:
        return f"struct({', '.join([*keys, f'{side} AS side', f'{score} AS score'])})"

    centered_ranks = Lookup.of(
        score_counts_df, build_join_key("side", "score"), "so_far - (n + total) / 2"
    )
    ranked_df = centered_ranks.attach(pairs_df, build_join_key("0", "score_a"), "a")
    ranked_df = centered_ranks.attach(
        ranked_df, build_join_key("1", "score_b"), "b", keys_from=pairs_df
    )
    return aggregate(
        ranked_df, keys, rho="try_divide(sum(a * b), sqrt(sum(a * a) * sum(b * b)))"
    )


def model_rank_correlation(df: DataFrame) -> DataFrame:
    """Compute the rank correlation of each pair of models over the ids that both scored.

    Each id has one row per model, so the self-join's fan-out is bounded by the number of models.
    """
    keys = ["model_a", "model_b"]
    model_a_df = df.selectExpr(
        "id", "model_name AS model_a", "score AS score_a", "y AS y_a"
    )
    model_b_df = df.selectExpr(
        "id", "model_name AS model_b", "score AS score_b", "y AS y_b"
    )
    pairs_df = materialize(model_a_df.join(model_b_df, "id").where("model_a < model_b"))
    overlap_df = aggregate(
        pairs_df, keys, n_common="count(*)", n_label_conflicts="count_if(y_a != y_b)"
    )
    return overlap_df.join(rank_correlation(pairs_df, keys), keys)
