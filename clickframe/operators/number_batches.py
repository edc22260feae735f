"""Vectorized bucketing of many numeric columns, using binary search on Arrow batches.

Spark has no binary search over arrays. The equivalent SQL expressions for dozens of columns generate
methods too large for the JVM to compile, and run several times slower than NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, FloatType, StructField, StructType

from clickframe.operators.reshape import aggregate, raw_numeric_exprs

Batches = Iterator[pa.RecordBatch]

# Maps each binary column of contiguous 32-bit floats to the names of the columns packed into it.
# Spark serializes rows field by field, so one packed field transfers much faster than hundreds of numeric ones.
PackedColumns = Mapping[str, Sequence[str]]


def pack_floats(list_array: pa.ListArray) -> pa.Array:
    """Pack each list of 32-bit floats into a single binary value."""
    floats = list_array.values.to_numpy()
    offsets = list_array.offsets.to_numpy() * floats.itemsize
    return pa.Array.from_buffers(
        pa.binary(),
        len(list_array),
        [None, pa.py_buffer(offsets), pa.py_buffer(floats)],
    )


def iter_unpacked_columns(
    batch: pa.RecordBatch, packed_columns: PackedColumns
) -> Iterator[tuple[str, pa.Array]]:
    """Yield `(name, array)` for each column in order, expanding packed columns into their float columns."""
    for name, column in zip(batch.schema.names, batch.columns):
        if name in packed_columns:
            floats = np.frombuffer(
                b"".join(column.to_numpy(zero_copy_only=False)), np.float32
            )
            yield from zip(
                packed_columns[name],
                map(
                    pa.array,
                    floats.reshape(len(batch), len(packed_columns[name])).T.copy(),
                ),
            )
        else:
            yield name, column


def map_named_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Apply `mapInArrow` with support for any column name; Spark otherwise parses dots as nested field access."""
    names = df.columns
    renamed_df = df.toDF(*[f"_{i}" for i in range(len(names))])
    return renamed_df.mapInArrow(
        lambda batches: func(batch.rename_columns(names) for batch in batches), schema
    )


def to_float64_array(column: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow column to a float64 NumPy array, with nulls as NaN."""
    return column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


def finite_doubles(column: pa.Array) -> np.ndarray:
    values = to_float64_array(column)
    return values[np.isfinite(values)]


def assign_buckets(values: np.ndarray, boundaries: Sequence[float]) -> np.ndarray:
    """Return each value's bucket index: the number of sorted `boundaries` at or below it, or 0 if it is not finite."""
    return np.searchsorted(boundaries, values, side="right") * np.isfinite(values)


def select_numeric_columns(
    df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select `columns` as numeric values aliased by position, followed by `extra_exprs`."""
    return df.selectExpr(
        *[f"{expr} AS _{i}" for i, expr in enumerate(raw_numeric_exprs(df, columns))],
        *extra_exprs,
    )


def count_by_bucket(
    df: DataFrame,
    columns: Sequence[str],
    boundaries: Sequence[Sequence[float]],
    group_expr: str = "0",
    num_groups: int = 1,
) -> DataFrame:
    """Return the row count `n` per `feature_no`, bucket (`cell`) and group (`part`).

    `group_expr` must evaluate to an integer from 0 to `num_groups` - 1. Each task builds a partial
    histogram, so only the histograms are shuffled.
    """
    shape = (len(columns), max(map(len, boundaries), default=0) + 1, num_groups)

    def build_histogram(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            *feature_arrays, group_ids = batch.columns
            for column_counts, column, column_boundaries in zip(
                counts, feature_arrays, boundaries
            ):
                flat_indices = (
                    assign_buckets(to_float64_array(column), column_boundaries)
                    * num_groups
                    + group_ids.to_numpy()
                )
                column_counts += np.bincount(
                    flat_indices, minlength=column_counts.size
                ).reshape(column_counts.shape)
        nonzero_indices = counts.nonzero()
        yield pa.record_batch(
            [*nonzero_indices, counts[nonzero_indices]],
            ["feature_no", "cell", "part", "n"],
        )

    partial_counts_df = select_numeric_columns(
        df, columns, f"bigint({group_expr}) AS part"
    ).mapInArrow(build_histogram, "feature_no long, cell long, part long, n long")
    return aggregate(partial_counts_df, ["feature_no", "cell", "part"], n="sum(n)")


def transform_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    convert: Callable[[str, np.ndarray, pa.RecordBatch], pa.Array],
    result_type: DataType,
    suffix: str = "",
    packed_columns: PackedColumns | None = None,
) -> DataFrame:
    """Replace each of `columns` with `<column><suffix>` = `convert(column, float64_values, batch)`.

    Column order is preserved. `packed_columns` are first unpacked into individual float columns,
    and remain unpacked in the output.
    """
    selected_columns, packed_columns = frozenset(columns), packed_columns or {}
    fields = [
        field
        for f in df.schema
        for field in (
            [StructField(name, FloatType()) for name in packed_columns[f.name]]
            if f.name in packed_columns
            else [f]
        )
    ]
    schema = StructType(
        [
            (
                StructField(f.name + suffix, result_type)
                if f.name in selected_columns
                else StructField(f.name, f.dataType)
            )
            for f in fields
        ]
    )
    names = schema.names

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            named_arrays = iter_unpacked_columns(batch, packed_columns)
            yield pa.record_batch(
                [
                    (
                        convert(c, to_float64_array(array), batch)
                        if c in selected_columns
                        else array
                    )
                    for c, array in named_arrays
                ],
                names,
            )

    return map_named_batches(df, transform_batches, schema)
