"""Sampling and splitting queries for the training table.

Each sample is written with all input columns; its query reads the output back and lists the sampled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.jobs.sampling import draw_sample
from clickframe.operators import sampling, splits
from clickframe.queries.project import TRAIN, Project
from clickframe.runtime import parallel_map


def _load_train(spark: SparkSession, folder: str) -> DataFrame:
    return Project(spark, folder).table(TRAIN)


def _run_sampling_job(spark: SparkSession, folder: str, method: str) -> DataFrame:
    return draw_sample(*Project(spark, folder).job_arguments(TRAIN), method)


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class counts and weights for the full training table and each fold's training split."""
    return splits.label_balance(_load_train(spark, folder))


def downsample_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return all positives and exactly twice as many negatives, in shuffled order."""
    return _run_sampling_job(spark, folder, "downsample").select(
        "id", "label", "shuffle_no"
    )


def balanced_sample_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Return a class-balanced sample with a capped size."""
    return _run_sampling_job(spark, folder, "balanced").select("id", "label")


def thin_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one full validation fold and downsample the rest to about two negatives per positive."""
    return _run_sampling_job(spark, folder, "thin").select(
        "id", "label", "side", "keep_probability"
    )


def uniform_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a uniform sample of exactly 200,000 rows (all rows if there are fewer), in sampling order."""
    return _run_sampling_job(spark, folder, "uniform").select("id", "label", "draw_no")


def tune_and_final_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Build tuning and final sets that share all positives and have disjoint negatives."""
    return _run_sampling_job(spark, folder, "tune_and_final").select(
        "set_name", "id", "label"
    )


def quick_validation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return two samples: the table's first rows, and the holdout rows at the start of evenly spaced blocks."""
    samples_df = sampling.build_quick_samples(
        _load_train(spark, folder).select("id", "clicked")
    )
    return samples_df.select("sample_name", "id", "row_no", "label")


def holdout_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly hold out exactly 20% of the rows for validation, with and without stratification."""
    labeled_df = splits.with_label(_load_train(spark, folder))
    stratified, unstratified = parallel_map(
        spark,
        lambda stratify: splits.holdout_condition(labeled_df, stratified=stratify),
        [True, False],
    )
    return labeled_df.selectExpr(
        "id",
        "label",
        f"{stratified} AS stratified_valid",
        f"{unstratified} AS plain_valid",
    )


def kfold_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign rows to five equal folds, with and without stratification."""
    labeled_df = splits.with_label(_load_train(spark, folder))
    stratified, unstratified = parallel_map(
        spark,
        lambda stratify: splits.kfold_expr(labeled_df, stratified=stratify),
        [True, False],
    )
    return labeled_df.selectExpr(
        "id",
        "label",
        f"{stratified} AS stratified_fold",
        f"{unstratified} AS plain_fold",
    )


def id_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's deterministic holdout, fold and tuning pool assignments."""
    return splits.id_splits(_load_train(spark, folder))


def time_series_split(spark: SparkSession, folder: str) -> DataFrame:
    """Build five expanding-window folds ordered by event time."""
    folds_df = splits.time_series_split(
        _load_train(spark, folder).select("id", "event_time")
    )
    return folds_df.select("fold", "id", "time_no", "side")
