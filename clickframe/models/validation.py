"""Holdout validation and cross-validation.

Predictions use a common long format (`dataset`, `id`, `label`, `fold`, `model_name`, `p`), which
the metric and calibration operators read directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from clickframe.functions.sql import literal
from clickframe.models.base import Learner, Model, checkpoint_examples
from clickframe.operators.reshape import aggregate, union_train_test, with_columns
from clickframe.runtime import parallel_map, materialize_as_parquet


def mark_holdout(examples: DataFrame, condition: str) -> DataFrame:
    return with_columns(examples, {"is_held_out": condition})


def assign_fold_holdout(
    examples: DataFrame, fold: int, *, in_time_order: bool = False
) -> DataFrame:
    """Mark one fold as the holdout set. If `in_time_order` is set, also drop all later folds."""
    return mark_holdout(
        examples.where(f"fold <= {fold}") if in_time_order else examples,
        f"fold = {fold}",
    )


def get_prediction_rows(examples: DataFrame, test_df: DataFrame | None) -> DataFrame:
    """Return the out-of-sample rows to score: the holdout rows of `examples` and all test rows."""
    holdout_df = examples.where("is_held_out")
    return union_train_test(
        holdout_df, holdout_df.limit(0) if test_df is None else test_df
    )


def predict_long_format(
    models: Mapping[str, Model], df: DataFrame, fold: int = 0
) -> DataFrame:
    """Score `df` with every model in a single scan, returning one row per example and model."""
    for i, model in enumerate(models.values()):
        df = model.predict(df, f"_p{i}")
    stack_args = ", ".join(f"{literal(name)}, _p{i}" for i, name in enumerate(models))
    return df.selectExpr(
        "dataset",
        "id",
        "label",
        f"{fold} AS fold",
        f"stack({len(models)}, {stack_args}) AS (model_name, p)",
    )


def fit_and_predict(
    examples: DataFrame,
    test_df: DataFrame | None,
    learners: Mapping[str, Learner],
    fold: int = 0,
) -> DataFrame:
    """Fit the learners in parallel, then score the holdout and test rows with each model."""
    models = parallel_map(
        examples.sparkSession, lambda learner: learner(examples), learners.values()
    )
    return materialize_as_parquet(
        predict_long_format(
            dict(zip(learners, models)), get_prediction_rows(examples, test_df), fold
        )
    )


def cross_validate(
    examples: DataFrame,
    test_df: DataFrame | None,
    learners: Mapping[str, Learner],
    folds: Iterable[int],
    *,
    in_time_order: bool = False,
    encode: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Run `fit_and_predict` on all folds in parallel. `encode` optionally builds fold-specific features."""

    def run_fold(fold: int) -> DataFrame:
        train_df, scoring_df = examples, test_df
        if encode:
            train_df = checkpoint_examples(encode(examples, fold))
            scoring_df = test_df and encode(test_df, fold)
        return fit_and_predict(
            assign_fold_holdout(train_df, fold, in_time_order=in_time_order),
            scoring_df,
            learners,
            fold,
        )

    return reduce(
        DataFrame.unionByName, parallel_map(examples.sparkSession, run_fold, folds)
    )


def pivot_predictions(predictions: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Pivot to `stage`, `id`, `label`, `fold` and `p_<model>` (out-of-fold for train, mean over folds for test)."""
    mean_exprs = {
        f"p_{name}": f"avg(IF(model_name = {literal(name)}, p, NULL))"
        for name in model_names
    }
    wide_df = aggregate(
        predictions,
        ["dataset", "id", "label"],
        fold="max(IF(dataset = 'train', fold, NULL))",
        **mean_exprs,
    )
    return wide_df.selectExpr(
        "IF(dataset = 'train', 'oof', 'test') AS stage", "* EXCEPT (dataset)"
    )
