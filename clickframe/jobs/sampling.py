"""Sampling and fold assignment jobs for the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.functions.sql import quoted
from clickframe.functions.times import as_time
from clickframe.operators import sampling
from clickframe.operators.reshape import aggregate, with_columns
from clickframe.operators.splits import SEED, with_time_blocks
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.tables import read_impressions

METHODS = {
    "downsample": lambda df, seed: sampling.with_random_row_number(
        sampling.downsample_negatives(df, seed=seed), seed=seed
    ),
    "balanced": sampling.balanced_sample,
    "thin": sampling.thin_negatives,
    "uniform": sampling.uniform_sample,
    "tune_and_final": sampling.tune_and_final_sets,
}


def draw_sample(
    spark: SparkSession,
    train: str,
    output: str,
    method: str = "downsample",
    seed: int = SEED,
) -> DataFrame:
    """Write a sample with all its columns. Methods: downsample, balanced, thin, uniform, tune_and_final."""
    if method not in METHODS:
        raise ValueError(
            f"unknown method {method!r}; choose one of {', '.join(METHODS)}"
        )
    sample_df = METHODS[method](
        read_impressions(spark, train, labelled=True), seed=seed
    )
    return OutputFolder.claim(spark, output).write_table("sample", sample_df)


def deal_forward_folds(
    spark: SparkSession,
    train: str,
    output: str,
    time_column: str = "event_time",
    time_layout: str | None = None,
    folds: int = 3,
) -> DataFrame:
    """Order impressions by event time (typed or string) and write them with their walk-forward validation fold."""
    df = read_impressions(spark, train)
    return write_walk_forward_folds(
        df, OutputFolder.claim(spark, output), time_column, time_layout, folds
    )


def write_walk_forward_folds(
    df: DataFrame,
    folder: OutputFolder,
    time_column: str,
    time_layout: str | None,
    folds: int,
) -> DataFrame:
    """Write the rows with `parsed_time`, `time_no` and `valid_fold`, and report null and unparseable time counts."""
    raw_time = quoted(time_column)
    parsed_df = with_columns(
        df,
        {"parsed_time": as_time(raw_time, dict(df.dtypes)[time_column], time_layout)},
    )
    blocks_df = with_time_blocks(parsed_df, folds, "parsed_time")
    folds_df = folder.write_table(
        "folds",
        with_columns(blocks_df, {"valid_fold": "nullif(block, 0)"}).drop("block"),
    )
    quality_aggs = {
        "missing": f"count_if({raw_time} IS NULL)",
        "unreadable": f"count({raw_time}) - count(parsed_time)",
    }
    folder.report(
        "event_times",
        aggregate(folds_df, [], rows="count(*)", **quality_aggs).first().asDict(),
    )
    return folds_df
