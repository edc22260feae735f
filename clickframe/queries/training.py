"""Queries that run the training jobs on a project directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.jobs import ensembles, experiments, training
from clickframe.queries.project import TEMPLATE, TEST, TRAIN, Project


def _get_submission_args(spark: SparkSession, folder: str) -> tuple:
    return Project(spark, folder).job_arguments(TRAIN, TEST, TEMPLATE)


def train_hash_holdout_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tree model on the raw columns, with a holdout split by ID hash."""
    return training.train_hash_holdout_predict(
        *Project(spark, folder).job_arguments(TRAIN, TEST)
    )


def boosting_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Track training and validation metrics per boosting round, stopping after 50 rounds without improvement."""
    return training.trace_learning_curve(
        *Project(spark, folder).job_arguments(TRAIN, TEST)
    )


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return a model's predictions before saving and after reloading."""
    return training.train_and_reload(*Project(spark, folder).job_arguments(TRAIN, TEST))


def train_cleaned_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Train a class-weighted tree model on the columns cleaned by the advice plan."""
    project = Project(spark, folder)
    return training.train_cleaned_submit(
        *project.job_arguments(TRAIN, TEST),
        project.path("cleaning_advice"),
        [project.path("numeric_stats")],
    )


def train_aggregate_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Train a class-weighted tree model on the aggregate features, with a stratified holdout."""
    return training.train_aggregate_submit(*_get_submission_args(spark, folder))


def train_sequence_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Train a neural network on the tabular features and the recent action sequence."""
    return training.train_sequence_submit(*_get_submission_args(spark, folder))


def train_kfold_calibrate_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: five-fold training with negative downsampling and temperature scaling."""
    return experiments.train_kfold_calibrate_submit(
        *_get_submission_args(spark, folder)
    )


def tune_train_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Tune tree hyperparameters over 40 trials, then run the main job with the best configuration."""
    return experiments.tune_train_submit(*_get_submission_args(spark, folder))


def trial_pruning_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run 40 tree hyperparameter trials and return each fold's score and median pruning threshold."""
    return experiments.search_tree_settings(
        *Project(spark, folder).job_arguments(TRAIN)
    )


def repeat_seeded_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job with ten seeds and rank the results."""
    return experiments.repeat_seeded_runs(*_get_submission_args(spark, folder))


def time_series_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run walk-forward validation, scoring each block of impressions with trees trained only on earlier ones."""
    return experiments.validate_forward_in_time(
        *Project(spark, folder).job_arguments(TRAIN)
    )


def train_ensemble_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Average the predictions of two tree models and an interaction model trained on the same folds."""
    return ensembles.train_ensemble_submit(*_get_submission_args(spark, folder))


def train_four_model_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Average the predictions of two tree models and two interaction models trained on all preprocessed rows."""
    return ensembles.train_four_model_submit(*_get_submission_args(spark, folder))


def train_interaction_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Average the predictions of two cross-validated interaction models."""
    return ensembles.train_interaction_kfold(*_get_submission_args(spark, folder))


def train_typed_plan_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best linear blend of a tree model and a neural network trained on the typed plan's columns."""
    project = Project(spark, folder)
    return ensembles.train_typed_plan_blend(
        *project.job_arguments(TRAIN, TEST),
        project.path("typed_plan"),
        project.path("category_maps"),
    )


def train_sequence_tree_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Build a conservative blend of a token-sequence network and cross-validated tree models."""
    return ensembles.train_sequence_tree_blend(*_get_submission_args(spark, folder))
