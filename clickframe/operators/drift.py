"""Drift statistics for numeric columns, ordered by id.

Rows are range-partitioned by id once for all columns. Each partition (slice) is then scanned by one
task, leaving only the pairs of values at slice boundaries to compare afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickframe.operators.number_batches import (
    Batches,
    finite_doubles,
    select_numeric_columns,
)
from clickframe.operators.ordering import SLICE_COLUMN
from clickframe.operators.reshape import (
    aggregate,
    melt_numeric_columns,
    join_feature_stats,
)
from clickframe.runtime import materialize

CHUNKS = 20

_SLICE_STATS_SCHEMA = """slice_no long, feature_no long, n long, opening double, closing double,
    rises long, falls long, chunk_sums array<double>"""


@dataclass
class _SliceStatsAccumulator:
    """Running statistics for one column within one slice."""

    slice_no: int
    feature_no: int
    n: int = 0
    opening: float = np.nan
    closing: float = np.nan
    rises: int = 0
    falls: int = 0
    chunk_sums: np.ndarray = field(default_factory=lambda: np.zeros(CHUNKS))

    def extend(self, values: np.ndarray, slice_offset: int, chunk_size: int) -> None:
        chunk_indices = (slice_offset + self.n + np.arange(len(values))) // chunk_size
        self.chunk_sums += np.bincount(chunk_indices, values, CHUNKS)[:CHUNKS]
        previous = np.append(self.closing, values[:-1])
        self.rises += np.count_nonzero(values >= previous)
        self.falls += np.count_nonzero(values <= previous)
        self.opening, self.closing = self.opening if self.n else values[0], values[-1]
        self.n += len(values)


def _compute_slice_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of statistics per slice and column with at least one finite value."""
    sorted_df = (
        select_numeric_columns(df, columns, "id")
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .drop("id")
    )
    sliced_df = materialize(
        sorted_df.selectExpr("*", f"spark_partition_id() AS {SLICE_COLUMN}")
    )

    # A value's chunk depends on its position in the column, so each task needs the counts of earlier slices.
    counts_table = aggregate(
        melt_numeric_columns(sliced_df, sorted_df.columns, [SLICE_COLUMN]),
        [SLICE_COLUMN, "feature_no"],
        n="count(*)",
    ).toArrow()
    slice_nos, feature_nos, value_counts = (
        column.to_numpy() for column in counts_table.columns
    )
    counts = np.zeros((slice_nos.max(initial=0) + 1, len(columns)), np.int64)
    counts[slice_nos, feature_nos] = value_counts
    offsets = counts.cumsum(axis=0) - counts
    chunk_sizes = np.maximum(counts.sum(axis=0) // CHUNKS, 1)

    def summarize_slice(batches: Batches) -> Batches:
        accumulators: list[_SliceStatsAccumulator] = []
        for batch in batches:
            *feature_arrays, slice_array = batch.columns
            accumulators = accumulators or [
                _SliceStatsAccumulator(slice_array[0].as_py(), feature_no)
                for feature_no in range(len(feature_arrays))
            ]
            for acc, values in zip(accumulators, map(finite_doubles, feature_arrays)):
                if len(values):
                    acc.extend(
                        values,
                        offsets[acc.slice_no, acc.feature_no],
                        chunk_sizes[acc.feature_no],
                    )
        if results := [vars(acc) for acc in accumulators if acc.n]:
            yield pa.RecordBatch.from_pylist(results)

    return sliced_df.mapInArrow(summarize_slice, _SLICE_STATS_SCHEMA)


def compute_drift_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `compute_order_stats` statistics per `feature_no`, omitting columns with no finite values."""
    slice_stats_df = _compute_slice_stats(df, columns).selectExpr(
        "*", "lag(closing) OVER (PARTITION BY feature_no ORDER BY slice_no) AS previous"
    )
    chunk_stats_df = aggregate(
        slice_stats_df.selectExpr(
            "*", "posexplode_outer(chunk_sums) AS (chunk, chunk_sum)"
        ),
        ["feature_no", "chunk"],
        n_values="sum(n)",
        rises="sum(rises) + count_if(opening >= previous)",
        falls="sum(falls) + count_if(opening <= previous)",
        mean=f"try_divide(sum(chunk_sum), sum(n) DIV {CHUNKS})",
    )
    stats_df = aggregate(
        chunk_stats_df,
        ["feature_no", "n_values", "rises", "falls"],
        chunk_mean_std="stddev_pop(mean)",
    )
    return stats_df.selectExpr(
        "feature_no",
        "n_values",
        "IF(n_values < 3, 0, rises / (n_values - 1)) AS inc_ratio",
        "IF(n_values < 3, 0, falls / (n_values - 1)) AS dec_ratio",
        f"n_values DIV {CHUNKS} AS chunk_size",
        "chunk_mean_std",
    )


def compute_order_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute monotonicity and drift statistics over each column's finite values, ordered by id.

    Returns the fractions of consecutive pairs that are non-decreasing and non-increasing, and the
    standard deviation of 20 chunk means.
    """
    stats_df = join_feature_stats(columns, compute_drift_stats(df, columns))
    return stats_df.fillna(0, ["n_values", "inc_ratio", "dec_ratio", "chunk_size"])
