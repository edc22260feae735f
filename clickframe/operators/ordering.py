"""Distributed row numbering and running totals for datasets of any size.

A window function would send each group, or the whole table, to a single task. Instead, the rows are
range-partitioned into sorted slices. Each slice is scanned independently and then adjusted using
aggregates of the preceding slices, which requires one summary row per slice.

Range boundaries are sampled, so slices are always checkpointed: all downstream reads and task
retries must see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickframe.functions.sql import number_array, quoted
from clickframe.operators.lookup import Lookup
from clickframe.operators.reshape import aggregate, create_literal_df, with_columns
from clickframe.runtime import materialize

SLICE_COLUMN = "_slice"

SortKeys = Sequence[str | Column]


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def _partition_and_sort(
    df: DataFrame, sort_keys: SortKeys, *extra_exprs: str
) -> DataFrame:
    """Range-partition, sort and checkpoint `df`, producing one sorted slice per partition."""
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.selectExpr(
            "*", f"spark_partition_id() AS {SLICE_COLUMN}", *extra_exprs
        )
    )


def numbered(
    df: DataFrame, sort_keys: SortKeys, output_column: str, first: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers starting at `first`, ordered by `sort_keys`, which must have no ties."""
    sliced_df = _partition_and_sort(
        df, sort_keys, "monotonically_increasing_id() AS _tick"
    )
    slice_stats = aggregate(
        sliced_df, [SLICE_COLUMN], n="count(*)", first_tick="min(_tick)"
    ).collect()
    offsets, total = {}, 0
    for slice_no, row_count, min_row_id in sorted(slice_stats):
        offsets[slice_no] = first + total - min_row_id
        total += row_count
    offsets_expr = number_array(
        (offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)), "BIGINT"
    )
    return NumberedRows(
        with_columns(
            sliced_df, {output_column: f"_tick + {offsets_expr}[{SLICE_COLUMN}]"}
        ).drop(SLICE_COLUMN, "_tick"),
        total,
    )


def get_top_k_rows(df: DataFrame, sort_keys: SortKeys, k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank_no`. Each task emits only its local top `k`."""
    top_rows = [
        (*row, rank_no)
        for rank_no, row in enumerate(df.orderBy(*sort_keys).take(k), start=1)
    ]
    return create_literal_df(
        df.sparkSession, top_rows, StructType(list(df.schema)).add("rank_no", "integer")
    )


def _with_prior_slice_aggregates(
    scanned_df: DataFrame,
    sliced_df: DataFrame,
    group_keys: Sequence[str],
    agg_func: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `_earlier_c` for each column `c`: its aggregate over the row's group in all earlier slices.

    Only a slice's first group can start in an earlier slice, so at most one summary row per slice
    is broadcast, regardless of the number of groups.
    """
    summary_df = aggregate(
        sliced_df,
        [SLICE_COLUMN, *group_keys],
        **{c: f"{agg_func}({quoted(c)})" for c in columns},
    )
    # The constant key stops Spark from treating the window as unpartitioned when there are no group keys.
    prior_window = (
        Window.partitionBy(F.col(SLICE_COLUMN) < 0, *group_keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates_df = summary_df.select(
        F.struct(SLICE_COLUMN, *group_keys).alias("_part"),
        F.count("*").over(prior_window).alias("_slices"),
        *[
            F.expr(f"{agg_func}({quoted(c)})").over(prior_window).alias(f"_earlier_{c}")
            for c in columns
        ],
    ).where("_slices > 0")
    if sliced_df.rdd.getNumPartitions() <= 1:
        # A single slice has no predecessors; limit(0) lets the optimizer prune the aggregation and the join.
        prior_aggregates_df = prior_aggregates_df.limit(0)
    return scanned_df.withColumn("_part", F.struct(SLICE_COLUMN, *group_keys)).join(
        F.broadcast(prior_aggregates_df), "_part", "left"
    )


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    """Return whether each value after the first differs from the previous one, using null-safe comparison."""
    current, previous = values[1:], values[:-1]
    differs = pc.coalesce(
        pc.not_equal(current, previous), pc.xor(current.is_null(), previous.is_null())
    )
    return differs.to_numpy(zero_copy_only=False)


def _flag_group_starts(
    previous_row: pa.RecordBatch | None,
    batch: pa.RecordBatch,
    group_keys: Sequence[str],
) -> np.ndarray:
    """Flag rows whose group differs from the preceding row's. `previous_row` is the last row of the previous batch."""
    reference_row = batch[:1] if previous_row is None else previous_row
    is_group_start = np.zeros(len(batch), bool)
    for key in group_keys:
        is_group_start |= _differs_from_previous(
            pa.concat_arrays([reference_row[key], batch[key]])
        )
    return is_group_start


def _cumsum_within_slices(
    sliced_df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `_here_c` for each column `c`: its running sum within the row's group and slice.

    A window function would shuffle and sort again, because Spark does not know the slices are already sorted.
    """

    def add_running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_row = None
        for batch in filter(len, batches):
            is_group_start = _flag_group_starts(previous_row, batch, group_keys)
            for column in columns:
                values = batch[column].fill_null(0).to_numpy().astype(np.int64)
                sums = values.cumsum() + (
                    0
                    if previous_row is None
                    else previous_row[f"_here_{column}"][0].as_py()
                )
                group_offsets = np.append(0, (sums - values)[is_group_start])
                batch = batch.append_column(
                    f"_here_{column}",
                    pa.array(sums - group_offsets[is_group_start.cumsum()]),
                )
            previous_row = batch[-1:]
            yield batch

    return sliced_df.mapInArrow(
        add_running_sums,
        sliced_df.selectExpr(
            "*", *(f"bigint(NULL) AS _here_{c}" for c in columns)
        ).schema,
    )


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: SortKeys,
    running_totals: Mapping[str, str],
    group_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group sums of integer columns: `running_totals` up to each row, `group_totals` over the whole group.

    Both map output column names to input column names. Ties in `sort_keys` are ordered arbitrarily.
    The rows are shuffled once, to range-partition them into slices.
    """
    sliced_df = _partition_and_sort(df, [*group_keys, *sort_keys])
    sum_columns = list(dict.fromkeys(running_totals.values()))
    result_df = _with_prior_slice_aggregates(
        _cumsum_within_slices(sliced_df, group_keys, sum_columns),
        sliced_df,
        group_keys,
        "sum",
        sum_columns,
    )
    total_exprs = [
        f"_here_{c} + coalesce(_earlier_{c}, 0) AS {name}"
        for name, c in running_totals.items()
    ]
    if group_totals:
        key_expr = f"struct({', '.join(map(quoted, group_keys))})"
        totals_df = aggregate(
            sliced_df,
            group_keys,
            **{name: f"sum({quoted(c)})" for name, c in group_totals.items()},
        )
        totals_lookup = Lookup.of(
            totals_df, key_expr, f"struct({', '.join(group_totals)})"
        )
        all_columns_sql = ", ".join(map(quoted, df.columns))
        result_df = totals_lookup.attach(
            result_df,
            key_expr,
            "_whole",
            spread_by=all_columns_sql,
            keys_from=sliced_df,
        )
        total_exprs = [*total_exprs, "_whole.*"]
    return result_df.selectExpr(*map(quoted, df.columns), *total_exprs)


def _forward_fill_within_slices(
    sliced_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add `_here`, the latest non-null `_mark` in the row's group and slice."""

    def fill_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_row = None
        for batch in filter(len, batches):
            values = batch["_mark"]
            is_source = _flag_group_starts(
                previous_row, batch, group_keys
            ) | values.is_valid().to_numpy(zero_copy_only=False)
            source_indices = np.maximum.accumulate(
                is_source * np.arange(1, len(batch) + 1)
            )
            initial_value = (
                values[:1] if previous_row is None else previous_row["_here"]
            )
            batch = batch.append_column(
                "_here", pa.concat_arrays([initial_value, values]).take(source_indices)
            )
            previous_row = batch[-1:]
            yield batch

    return sliced_df.mapInArrow(
        fill_batches, sliced_df.selectExpr("*", "_mark AS _here").schema
    )


def forward_fill(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: SortKeys,
    column: str,
    output_column: str,
) -> DataFrame:
    """Add the latest non-null value of `column` in each group up to each row. The rows are shuffled once."""
    value_expr = quoted(column)
    indexed_value_expr = f"IF({value_expr} IS NULL, NULL, struct(monotonically_increasing_id() AS tick, {value_expr} AS value)) AS _mark"
    sliced_df = _partition_and_sort(df, [*group_keys, *sort_keys], indexed_value_expr)
    filled_df = _with_prior_slice_aggregates(
        _forward_fill_within_slices(sliced_df, group_keys),
        sliced_df,
        group_keys,
        "max",
        ["_mark"],
    )
    return filled_df.selectExpr(
        *map(quoted, df.columns),
        f"coalesce(_here, _earlier__mark).value AS {output_column}",
    )
