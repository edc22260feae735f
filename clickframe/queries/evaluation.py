"""Queries for model evaluation, calibration, blending, submissions and the experiment leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.jobs import experiments, submitting
from clickframe.operators import blending, calibration, metrics
from clickframe.operators.predictions import (
    get_validation_scores,
    pair_model_predictions,
)
from clickframe.operators.reshape import create_literal_df
from clickframe.queries.project import (
    SEQUENCE_MODEL,
    TEMPLATE,
    TEST_PREDICTIONS,
    TREE_MODEL,
    VALID_PREDICTIONS,
    Project,
)

_BLEND_SCHEMA = """n bigint, composite_seq double, composite_trees double, rho double, penalty double,
    seq_weight double, fell_back boolean, ap double, wll double, composite double"""


def _load_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    return get_validation_scores(Project(spark, folder).table(VALID_PREDICTIONS))


def _load_paired_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return pair_model_predictions(
        Project(spark, folder).table(VALID_PREDICTIONS), SEQUENCE_MODEL, TREE_MODEL
    )


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's average precision, class-balanced log loss, composite score, log loss and ROC AUC."""
    return metrics.compute_metrics(
        _load_validation_scores(spark, folder), ["model_name"]
    )


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute diagnostics and evaluation metrics per model and fold."""
    return metrics.fold_metrics(_load_validation_scores(spark, folder))


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision and recall at every score threshold."""
    return metrics.precision_recall_curve(
        _load_validation_scores(spark, folder), ["model_name"]
    )


def model_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Spearman correlation for each pair of models on their shared validation rows."""
    return metrics.model_rank_correlation(_load_validation_scores(spark, folder))


def temperature_search(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each model's class-balanced log loss at 51 temperatures and flag the best."""
    return calibration.temperature_search(
        _load_validation_scores(spark, folder), ["model_name"]
    )


def platt_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each model's test predictions with class-balanced Platt scaling."""
    valid, test = Project(spark, folder).tables(VALID_PREDICTIONS, TEST_PREDICTIONS)
    return calibration.platt_calibration(get_validation_scores(valid), test)


def fold_platt_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Platt scaling per fold and compare predictions before and after calibration."""
    return submitting.calibrate_folds(
        *Project(spark, folder).job_arguments(VALID_PREDICTIONS, TEST_PREDICTIONS)
    )


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each model's test predictions with isotonic regression."""
    valid, test = Project(spark, folder).tables(VALID_PREDICTIONS, TEST_PREDICTIONS)
    return calibration.isotonic_calibration(get_validation_scores(valid), test)


def linear_blend_search(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the log loss of 21 linear blends of the sequence and tree models."""
    job_args = Project(spark, folder).job_arguments(VALID_PREDICTIONS)
    return submitting.search_linear_blend(*job_args, SEQUENCE_MODEL, TREE_MODEL)


def logit_blend_search(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate 41 blends in logit space and flag the best for each metric."""
    return blending.logit_blend_search(
        _load_paired_predictions(spark, folder)
    ).withColumnRenamed("weight", "seq_weight")


def robust_blend_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Select a blend weight regularized toward the better model, falling back to that model if it beats the blend."""
    result = blending.cautious_blend(_load_paired_predictions(spark, folder))
    base_scores = result.first["composite"], result.second["composite"]
    row = (
        result.n,
        *base_scores,
        result.rho,
        result.penalty,
        result.weight,
        result.fell_back,
        *result.blend.values(),
    )
    return create_literal_df(spark, [row], _BLEND_SCHEMA)


def calibrated_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Build a submission by temperature-scaling the tree model's fold-averaged predictions."""
    job_args = Project(spark, folder).job_arguments(
        VALID_PREDICTIONS, TEST_PREDICTIONS, TEMPLATE
    )
    return submitting.submit_calibrated(*job_args, TREE_MODEL)


def robust_blend_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Build a submission from the regularized blend of the sequence and tree models."""
    job_args = Project(spark, folder).job_arguments(
        VALID_PREDICTIONS, TEST_PREDICTIONS, TEMPLATE
    )
    return submitting.submit_cautious_blend(*job_args, SEQUENCE_MODEL, TREE_MODEL)


def mean_blend_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Build a submission from the mean of all models' fold-averaged predictions."""
    return submitting.submit_mean_blend(
        *Project(spark, folder).job_arguments(TEST_PREDICTIONS, TEMPLATE)
    )


def positional_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Build a submission by joining the sequence model's predictions to the template by row position."""
    job_args = Project(spark, folder).job_arguments(TEST_PREDICTIONS, TEMPLATE)
    return submitting.submit_by_position(*job_args, SEQUENCE_MODEL)


def run_log_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Parse results from the experiment logs and rank them within each version."""
    return experiments.load_leaderboard(
        *Project(spark, folder).job_arguments("run_log")
    )
