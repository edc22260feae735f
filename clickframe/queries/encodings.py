"""Categorical and numeric feature encodings, fitted on train and applied to train and test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickframe.columns import (
    get_categorical_columns,
    match_columns,
    get_numeric_columns,
)
from clickframe.functions.sql import quoted
from clickframe.jobs import features
from clickframe.operators import binning, categories
from clickframe.operators.enrichment import ENRICHED_CATEGORIES
from clickframe.operators.gaussianize import Gaussianizer
from clickframe.operators.matrices import CYCLIC_COLUMNS, with_cyclic_time
from clickframe.operators.reshape import union_train_test
from clickframe.operators.splits import with_label
from clickframe.operators.target_encoding import LIGHT_SMOOTHING_SETTINGS, TargetEncoder
from clickframe.queries.project import TEST, TRAIN, Project


def _select_with_keys(
    rows: DataFrame, columns: Sequence[str], suffix: str = ""
) -> DataFrame:
    keys = [key for key in ("dataset", "id", "fold") if key in rows.columns]
    return rows.selectExpr(*keys, *[quoted(column + suffix) for column in columns])


def category_fold_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the target encoder, then return its row and click counts per category and fold."""
    project = Project(spark, folder)
    train = project.table(TRAIN)
    state_folder = project.new_output()
    TargetEncoder.fit(train, match_columns(train.columns, ENRICHED_CATEGORIES)).save(
        state_folder
    )
    return TargetEncoder.load(state_folder).fold_totals()


def target_encode_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode five categorical columns with smoothed out-of-fold click rates, grouping rare values."""
    train, combined = Project(spark, folder).train_and_stack()
    columns = match_columns(train.columns, ENRICHED_CATEGORIES)
    return _select_with_keys(
        TargetEncoder.fit(train, columns).transform(
            _select_with_keys(combined, columns)
        ),
        columns,
        "_te",
    )


def target_encode_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode every categorical column with light smoothing, without grouping rare values."""
    project = Project(spark, folder)
    train, combined = project.train_and_stack()
    columns = get_categorical_columns(train)
    encoder = TargetEncoder.fit(train, columns, LIGHT_SMOOTHING_SETTINGS)
    encoder.save_full_map(project.new_output())
    return _select_with_keys(
        encoder.transform(_select_with_keys(combined, columns)), columns, "_te"
    )


def frequency_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each categorical value with its count in the training set."""
    train, combined = Project(spark, folder).train_and_stack()
    columns = get_categorical_columns(train)
    encoded = categories.with_frequencies(
        _select_with_keys(combined, columns), categories.fit_frequencies(train, columns)
    )
    return _select_with_keys(encoded, columns, "_freq")


def hash_encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Hash categorical values deterministically into one million buckets."""
    train, combined = Project(spark, folder).train_and_stack()
    columns = get_categorical_columns(train)
    return categories.apply_hash_encoding(_select_with_keys(combined, columns), columns)


def rare_ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Group rare categories, then ordinal-encode all values in sorted order."""
    train, combined = Project(spark, folder).train_and_stack()
    columns = get_categorical_columns(train)
    return categories.apply_ordinal_encoding(
        _select_with_keys(combined, columns),
        categories.fit_rare_ordinal(train, columns),
    )


def cyclic_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode hour and day of week as cyclic sine and cosine features."""
    _, combined = Project(spark, folder).train_and_stack()
    return _select_with_keys(with_cyclic_time(combined), CYCLIC_COLUMNS)


def quantile_gaussianize(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile-transform every numeric column to a standard normal distribution."""
    train, combined = Project(spark, folder).train_and_stack()
    columns = get_numeric_columns(train)
    return Gaussianizer.fit(train, columns).transform(
        _select_with_keys(combined, columns)
    )


def quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Discretize every numeric column into at most 32 equal-frequency bins."""
    project = Project(spark, folder)
    train, combined = project.train_and_stack()
    columns = get_numeric_columns(train)
    bins = binning.QuantileBins.fit(train, columns)
    project.new_output().report("vocabulary_sizes", bins.vocabulary_sizes())
    return _select_with_keys(
        bins.transform(_select_with_keys(combined, columns)), columns, "_bin"
    )


def quantile_bins_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Bin the numeric columns for each fold, using edges fitted on the other folds."""
    return features.bin_by_fold(*Project(spark, folder).job_arguments(TRAIN, TEST))


def approx_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the edges of 32 equal-frequency bins for every numeric column."""
    train = Project(spark, folder).table(TRAIN)
    return binning.approx_bin_edges(train, get_numeric_columns(train))


def rank_features_by_information(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the numeric columns by mutual information with the label and select the top 32."""
    train = Project(spark, folder).table(TRAIN)
    return binning.rank_by_information(
        with_label(train), binning.QuantileBins.fit(train, get_numeric_columns(train))
    )


def interaction_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the top numeric columns by mutual information as bin indices and the rest as dense features."""
    project = Project(spark, folder)
    train, test = project.tables(TRAIN, TEST)
    columns = get_numeric_columns(train)
    labelled = with_label(train)
    encoder = binning.InteractionInputs.fit(labelled, columns)
    project.new_output().report("vocabulary_sizes", encoder.vocabulary_sizes())
    combined = _select_with_keys(union_train_test(labelled, test), [*columns, "label"])
    return encoder.transform(combined).select(
        "dataset", "id", "sparse_codes", "dense_values", "label"
    )


def enrich_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute target encodings and history features from raw impressions."""
    return features.enrich_impressions(
        *Project(spark, folder).job_arguments(TRAIN, TEST)
    )


def prepare_model_ready_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich, encode and gaussianize train and test for the cross-validated models."""
    return features.prepare_model_ready_tables(
        *Project(spark, folder).job_arguments(TRAIN, TEST)
    )


def build_aggregate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add history statistics and frequency, target and hash encodings to train and test."""
    return features.build_aggregate_features(
        *Project(spark, folder).job_arguments(TRAIN, TEST)
    )
