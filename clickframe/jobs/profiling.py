"""Data profiling jobs: sequence statistics, value counts and column diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickframe.columns import get_numeric_columns, require_columns
from clickframe.functions.sql import number_array
from clickframe.jobs.common import write_train_test
from clickframe.operators import profile, sequence_stats, value_counts
from clickframe.operators.schema import infer_categorical, restore_integers
from clickframe.runtime import materialize, ensure_min_parallelism, run_concurrently
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.tables import read_impressions, read_table, read_train_test


def report_sequences(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write all action sequence statistics for a table and return a one-row summary."""
    df = read_impressions(spark, source)
    require_columns(df, ["seq"], source)
    sequences_df = ensure_min_parallelism(df.selectExpr("id", "string(seq) AS seq"))
    folder = OutputFolder.claim(spark, output)
    length_summary_df, token_summary_exprs = run_concurrently(
        spark,
        lambda: _write_row_reports(folder, sequences_df),
        lambda: _write_token_reports(folder, sequences_df),
    )
    summary_df = length_summary_df.selectExpr("*", *token_summary_exprs)
    folder.report("summary", summary_df.first().asDict())
    return summary_df


def _write_row_reports(folder: OutputFolder, df: DataFrame) -> DataFrame:
    """Parse each sequence once, write the length, position and row reports, and return the length summary."""
    stats_df = materialize(
        sequence_stats.summarize_sequences(
            df, full=True, head=sequence_stats.REPORTED_POSITIONS
        )
    )

    def report_lengths() -> DataFrame:
        lengths_df = materialize(sequence_stats.count_lengths(stats_df))
        histogram_df = sequence_stats.length_histogram(lengths_df, stats_df.count())
        folder.write_csv("length_histogram", histogram_df.orderBy("seq_len"))
        return sequence_stats.length_summary(lengths_df)

    return run_concurrently(
        folder.spark,
        report_lengths,
        lambda: folder.write_csv(
            "position_stats", sequence_stats.position_stats(stats_df)
        ),
        lambda: folder.write_table("row_metrics", stats_df.drop("state", "head")),
    )[0]


def _write_token_reports(folder: OutputFolder, df: DataFrame) -> list[str]:
    """Write the token count reports and return SQL expressions for their summary columns."""
    counts_df = materialize(sequence_stats.count_tokens(df))
    top_tokens_df = sequence_stats.get_top_tokens(counts_df)
    digits_df = sequence_stats.count_last_digits(counts_df)
    n_reported, digit_rows, *_ = run_concurrently(
        folder.spark,
        top_tokens_df.count,
        digits_df.collect,
        lambda: folder.write_csv("top_tokens", top_tokens_df.orderBy("rank_no")),
        lambda: folder.write_csv("last_digits", digits_df),
    )
    digit_counts = number_array((row.n for row in sorted(digit_rows)), "BIGINT")
    return [f"{n_reported} AS tokens_reported", f"{digit_counts} AS last_digit_counts"]


def diagnose_columns(
    spark: SparkSession, source: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Classify the given columns (default: all numeric) as likely ids, time values, hashes, signal or noise."""
    df = read_impressions(spark, source)
    require_columns(df, columns, source)
    return profile.diagnose_columns(df, list(columns) or get_numeric_columns(df))


def count_values(
    spark: SparkSession,
    source: str,
    output: str,
    top: int = 20,
    approximate: bool = False,
) -> DataFrame:
    """Write each column's most frequent values as CSV."""
    count_fn = (
        value_counts.approx_top_values if approximate else value_counts.top_values
    )
    top_values_df = materialize(count_fn(read_table(spark, source), top))
    OutputFolder.claim(spark, output).write_csv(
        "value_counts", top_values_df.orderBy("feature", "rank_no")
    )
    return top_values_df


def restore_categories(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Detect float columns that hold category codes, cast them to integers and write both tables."""
    tables = read_train_test(spark, train, test)
    inferred_types_df = materialize(
        infer_categorical(tables[0], get_numeric_columns(tables[0]))
    )
    restored_cols = [
        row.feature for row in inferred_types_df.where("is_restored").collect()
    ]
    write_train_test(
        OutputFolder.claim(spark, output),
        *[restore_integers(df, restored_cols) for df in tables],
    )
    return inferred_types_df
