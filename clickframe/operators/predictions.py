"""Prepare model predictions (`id`, `model_name`, `fold`, `p`) for evaluation and blending.

Held-out predictions also have the label `y`. Duplicate rows are always counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickframe.functions.numbers import finite
from clickframe.functions.probability import clip_probability
from clickframe.functions.sql import literal, is_in
from clickframe.operators.reshape import aggregate


def filter_by_model(predictions_df: DataFrame, model_name: str) -> DataFrame:
    return predictions_df.where(f"model_name = {literal(model_name)}")


def with_score_columns(
    df: DataFrame, probability_expr: str = "p", label: str = "label"
) -> DataFrame:
    """Add the columns required by all metrics: `score` (the clipped probability) and the `positive` flag."""
    return df.selectExpr(
        "*",
        f"{clip_probability(probability_expr)} AS score",
        f"{label} <=> 1 AS positive",
    )


def get_validation_scores(validation_df: DataFrame) -> DataFrame:
    return with_score_columns(
        validation_df.select("id", "model_name", "fold", "y", "p").distinct(), label="y"
    )


def filter_finite_predictions(test_df: DataFrame) -> DataFrame:
    return (
        test_df.where(f"{finite('p')} IS NOT NULL")
        .select("id", "model_name", "fold", "p")
        .distinct()
    )


def average_fold_predictions(test_df: DataFrame) -> DataFrame:
    """Return the mean (`p_mean`) and count (`n_folds`) of finite predictions per model and id."""
    return aggregate(
        filter_finite_predictions(test_df),
        ["model_name", "id"],
        n_folds="int(count(*))",
        p_mean="avg(p)",
    )


def pair_model_predictions(
    validation_df: DataFrame, first_model: str, second_model: str
) -> DataFrame:
    """Return the ids scored by both models, with `p_first`, `p_second` and the first model's `positive` flag.

    A single aggregation by id both deduplicates the rows and pairs the predictions.
    """
    is_first = f"model_name = {literal(first_model)}"
    is_second = f"model_name = {literal(second_model)}"
    paired_df = aggregate(
        validation_df.where(is_in("model_name", [first_model, second_model])),
        ["id"],
        p_first=f"max(IF({is_first}, p, NULL))",
        p_second=f"max(IF({is_second}, p, NULL))",
        positive=f"max(IF({is_first}, y <=> 1, NULL))",
        in_second=f"max({is_second})",
    )
    return paired_df.where("positive IS NOT NULL AND in_second").drop("in_second")
