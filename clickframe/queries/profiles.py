"""Column profiling queries for the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.columns import get_numeric_columns
from clickframe.jobs import profiling
from clickframe.operators import drift, profile, value_counts
from clickframe.queries.project import TRAIN, Project


def _numbers(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    train = Project(spark, folder).table(TRAIN)
    return train, get_numeric_columns(train)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact counts, range, moments and quantiles for every numeric column."""
    return profile.column_profile(*_numbers(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts and quantiles for every numeric column in a single scan."""
    return profile.approx_column_profile(*_numbers(spark, folder))


def column_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monotonicity and drift statistics for each numeric column, ordered by id."""
    return drift.compute_order_stats(*_numbers(spark, folder))


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each numeric column's values and ranks with the click label."""
    return profile.target_correlation(*_numbers(spark, folder))


def diagnose_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each numeric column as a likely id, timestamp, hash, signal or noise."""
    return profiling.diagnose_columns(spark, Project(spark, folder).path(TRAIN))


def value_counts_top20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent values of every supported column."""
    return profiling.count_values(*Project(spark, folder).job_arguments(TRAIN))


def approx_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's most frequent values within a small count error, without shuffling rare values."""
    return value_counts.approx_top_values(Project(spark, folder).table(TRAIN))
