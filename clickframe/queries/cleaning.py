"""Queries that validate, derive and run cleaning plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.columns import (
    get_categorical_columns,
    get_feature_types,
    get_boolean_columns,
    get_numeric_columns,
)
from clickframe.jobs import cleaning
from clickframe.plans import advice, cleaner, statistics
from clickframe.queries.project import TEST, TRAIN, Project
from clickframe.runtime import run_concurrently
from clickframe.sources.side_files import read_plan, read_statistics


def _read_numeric_stats(project: Project) -> DataFrame:
    return read_statistics(project.spark, [project.path("numeric_stats")])


def merge_numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the statistics files into one value per column and statistic. Test values override train values."""
    return statistics.merge_statistics(_read_numeric_stats(Project(spark, folder)))


def check_cleaning_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the hand-written plan and return each step's status: 'run' or the skip reason."""
    project = Project(spark, folder)
    checked_steps = cleaner.check_steps(
        read_plan(spark, project.path("cleaning_steps")), project.table(TRAIN)
    )
    return checked_steps.select("step_no", "feature", "op", "status")


def steps_from_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Derive an ordered plan of drop, clip and fill steps from the profiler's advice."""
    return advice.steps_from_advice(
        read_plan(spark, Project(spark, folder).path("cleaning_advice"))
    )


def choose_log_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Choose each numeric column's log transform, once from the statistics files and once from the training data."""
    project = Project(spark, folder)
    train = project.table(TRAIN)
    columns = get_numeric_columns(train)
    file_ranges, train_ranges = run_concurrently(
        spark,
        lambda: statistics.stated_ranges(
            spark, statistics.collect_statistics(_read_numeric_stats(project), columns)
        ),
        lambda: statistics.measured_ranges(train, columns),
    )
    ranges = file_ranges.selectExpr(
        "feature", "'stats_file' AS basis", "* EXCEPT (feature)"
    )
    return statistics.with_log_rule(
        ranges.unionByName(train_ranges.selectExpr("*", "'train' AS basis"))
    )


def clean_numeric_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the hand-written plan to the numeric columns of the train and test tables."""
    project = Project(spark, folder)
    columns = get_numeric_columns(project.table(TRAIN))
    cleaned_df = cleaning.clean_by_plan(
        *project.job_arguments(TRAIN, TEST),
        project.path("cleaning_steps"),
        [project.path("numeric_stats")],
        columns,
    )
    return cleaned_df.selectExpr("dataset", "id", *columns)


def clean_categories_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the hand-written plan to the categorical and boolean columns of the train and test tables."""
    project = Project(spark, folder)
    train = project.table(TRAIN)
    columns = get_categorical_columns(train) + get_boolean_columns(train)
    cleaned_df = cleaning.clean_by_plan(
        *project.job_arguments(TRAIN, TEST),
        project.path("cleaning_steps"),
        columns=columns,
    )
    return cleaned_df.selectExpr("dataset", "id", *columns)


def clean_by_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the train and test tables using profiler advice, with an automatic log transform per numeric column."""
    project = Project(spark, folder)
    cleaned_df = cleaning.clean_by_advice(
        *project.job_arguments(TRAIN, TEST),
        project.path("cleaning_advice"),
        [project.path("numeric_stats")],
    )
    return cleaned_df.selectExpr("dataset", "id", *get_feature_types(cleaned_df))


def clean_by_typed_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all train and test features to numeric values using the typed plan and fixed category lists."""
    project = Project(spark, folder)
    cleaned_df = cleaning.clean_by_typed_plan(
        *project.job_arguments(TRAIN, TEST),
        project.path("typed_plan"),
        project.path("category_maps"),
    )
    return cleaned_df.selectExpr("dataset", "id", *get_feature_types(cleaned_df))
