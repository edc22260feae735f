"""Queries for table ingestion, schema comparison and row conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.columns import (
    get_feature_types,
    get_boolean_columns,
    get_numeric_columns,
)
from clickframe.jobs import ingestion, profiling
from clickframe.operators import matrices, schema, user_functions
from clickframe.operators.reshape import union_train_test
from clickframe.operators.splits import with_label
from clickframe.queries.project import TEST, TRAIN, Project

SELECTED_COLUMNS = ("gender", "age_group", "inventory_id", "user_*")


def split_into_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite train and test into part files of bounded size and verify that no data was lost."""
    return ingestion.split_into_part_files(
        *Project(spark, folder).job_arguments(TRAIN, TEST)
    )


def ingest_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV export lines into typed rows with sequential IDs, keeping malformed records."""
    return ingestion.ingest_csv_export(
        *Project(spark, folder).job_arguments("csv_export_lines")
    )


def conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count values that cannot be converted to usable numbers, per dataset and column."""
    return union_train_test(
        *map(schema.conversion_report, Project(spark, folder).tables(TRAIN, TEST))
    )


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the train and test columns with their types, non-null counts and row counts."""
    return union_train_test(
        *map(schema.describe_schema, Project(spark, folder).tables(TRAIN, TEST))
    )


def align_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the train and test schemas and find the usable common features."""
    return schema.align_schemas(
        *Project(spark, folder).tables(TRAIN, TEST), SELECTED_COLUMNS
    )


def stack_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Union train and test, keeping all columns from both."""
    return union_train_test(*Project(spark, folder).tables(TRAIN, TEST))


def infer_categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find numeric columns that hold category codes and cast them back to integers."""
    return profiling.restore_categories(
        *Project(spark, folder).job_arguments(TRAIN, TEST)
    )


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast boolean and numeric columns to compact types, filling missing values with per-type defaults."""
    _, combined_df = Project(spark, folder).train_and_stack()
    return matrices.narrow_types(
        combined_df.selectExpr(
            "dataset",
            "id",
            *get_boolean_columns(combined_df),
            *get_numeric_columns(combined_df),
        )
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each raw row as a feature vector, using the same category codes for train and test."""
    train_df, test_df = Project(spark, folder).tables(TRAIN, TEST)
    encoded_df = matrices.FeatureEncoder.fit(train_df).transform(
        union_train_test(with_label(train_df), test_df)
    )
    return encoded_df.select("dataset", "id", "features", "label")


def safe_numeric_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce every feature to a finite, bounded number."""
    train_df, combined_df = Project(spark, folder).train_and_stack()
    sanitized_df = matrices.with_sanitized_vector(
        combined_df, list(get_feature_types(train_df))
    )
    return sanitized_df.select("dataset", "id", "features", "n_replaced", "n_clipped")


def apply_batch_function(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the default batch function to the numeric columns of train and test."""
    _, combined_df = Project(spark, folder).train_and_stack()
    numeric_df = combined_df.selectExpr(
        "dataset", "id", *get_numeric_columns(combined_df)
    )
    result_schema = user_functions.schema_with_floats(numeric_df.schema)
    return user_functions.map_batches(
        numeric_df, user_functions.doubles_to_floats, result_schema
    )


def apply_row_feature_function(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the default row function to each sequence, adding one column per returned feature."""
    features_df = user_functions.with_row_features(
        Project(spark, folder).histories(),
        user_functions.habit_features,
        user_functions.HABIT_FEATURES_SCHEMA,
    )
    return features_df.drop("seq")
