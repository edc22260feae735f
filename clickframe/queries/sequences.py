"""Feature and statistics queries for action sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.jobs import profiling
from clickframe.operators import sequence_features, sequence_stats
from clickframe.queries.project import TRAIN, Project
from clickframe.runtime import ensure_min_parallelism


def _load_train_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(
        Project(spark, folder).table(TRAIN).select("id", "seq")
    )


def _both(spark: SparkSession, folder: str) -> DataFrame:
    return Project(spark, folder).histories()


def sequence_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all training sequence statistics and return their summary."""
    return profiling.report_sequences(*Project(spark, folder).job_arguments(TRAIN))


def seq_token_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute length, diversity, top-token, repetition and recency features for each sequence."""
    return sequence_features.with_token_features(_both(spark, folder)).drop("seq")


def seq_vocab_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-sequence relative frequencies of the 50 most frequent training tokens."""
    sequences_df = _both(spark, folder)
    vocabulary = sequence_stats.vocabulary(
        sequence_stats.count_tokens(sequences_df.where("dataset = 'train'"))
    )
    return sequence_features.with_token_features(
        sequences_df, summary=False, vocabulary=vocabulary
    ).drop("seq")


def seq_hashed_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each sequence as relative token frequencies over 128 hash buckets."""
    num_buckets = sequence_features.HASH_BUCKETS
    return sequence_features.with_token_features(
        _both(spark, folder), summary=False, hash_buckets=num_buckets
    ).drop("seq")


def seq_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary, first-difference, trend and trailing-window statistics of each sequence's numeric values."""
    return sequence_features.with_value_stats(_both(spark, folder)).drop("seq")


def seq_row_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics for each training sequence, including monotonicity flags."""
    return sequence_features.with_row_metrics(
        _load_train_sequences(spark, folder)
    ).drop("seq")


def seq_padded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each sequence as a fixed-length array of token indexes."""
    return sequence_features.with_padded_tokens(_both(spark, folder)).drop("seq")


def seq_asinh_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each sequence as a truncated, asinh-transformed series with three summary features."""
    return sequence_features.with_asinh_inputs(_both(spark, folder)).drop("seq")


def seq_top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent tokens in the training sequences."""
    return sequence_stats.get_top_tokens(
        sequence_stats.count_tokens(_load_train_sequences(spark, folder))
    )


def seq_last_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Count training tokens by last digit; a uniform distribution suggests hashed IDs."""
    return sequence_stats.count_last_digits(
        sequence_stats.count_tokens(_load_train_sequences(spark, folder))
    )


def seq_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of training sequence lengths, in tokens."""
    train_df = _load_train_sequences(spark, folder)
    return sequence_stats.length_histogram(
        sequence_stats.count_lengths(sequence_stats.summarize_sequences(train_df)),
        train_df.count(),
    )


def seq_position_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute token statistics for each of the first 20 positions in the training sequences."""
    summary_df = sequence_stats.summarize_sequences(
        _load_train_sequences(spark, folder), head=sequence_stats.REPORTED_POSITIONS
    )
    return sequence_stats.position_stats(summary_df)
