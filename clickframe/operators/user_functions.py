"""Extension points for user-defined Python preprocessing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from clickframe.functions.numbers import parse_integer
from clickframe.functions.sql import quoted
from clickframe.operators.number_batches import Batches, map_named_batches

HABIT_FEATURES_SCHEMA = "n_actions int, n_kinds int, n_one_offs int, first_action bigint, concentration double"


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_batches(
    df: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str | StructType
) -> DataFrame:
    """Apply `function` to each batch, processing every row once, and cast the result to `schema`.

    Batches are Arrow tables, which distinguish null from NaN and integers from floats.
    """
    schema = _to_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from function(pa.table(batch)).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return map_named_batches(df, transform_batches, schema)


def wrap_pandas_function(
    function: Callable[[pd.DataFrame], pd.DataFrame],
) -> Callable[[pa.Table], pa.Table]:
    """Adapt a pandas function for `map_batches`. The function receives nullable, Arrow-backed columns."""

    def wrapper(table: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(
            function(table.to_pandas(types_mapper=pd.ArrowDtype)), preserve_index=False
        )

    return wrapper


def doubles_to_floats(table: pa.Table) -> pa.Table:
    """Downcast double columns to float, halving their memory use. This is the default batch function."""
    fields = [
        field.with_type(pa.float32()) if field.type == pa.float64() else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def schema_with_floats(schema: StructType) -> StructType:
    """Return the output schema of `doubles_to_floats`."""
    return StructType(
        [
            StructField(
                f.name, FloatType() if f.dataType == DoubleType() else f.dataType
            )
            for f in schema
        ]
    )


def with_row_features(
    df: DataFrame,
    function: Callable[[str | None], Mapping],
    schema: str | StructType,
    column: str = "seq",
) -> DataFrame:
    """Apply `function` to a string column and add one column per `schema` field. Missing keys become null."""
    schema = _to_struct_type(schema)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def extract_features(values: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in values.to_pylist()], arrow_type)

    features_df = df.withColumn(
        "_features", F.arrow_udf(extract_features, schema)(quoted(column))
    )
    return features_df.selectExpr(*map(quoted, df.columns), "_features.*")


def habit_features(history: str | None) -> dict[str, float | None]:
    """Compute repetition features from a visitor's action history. This is the default row function.

    `concentration` is the Simpson index: the probability that two actions sampled with replacement match.
    """
    action_counts: dict[int, int] = {}
    for token, n in Counter((history or "").split(",")).items():
        if (action := parse_integer(token)) is not None:
            action_counts[action] = action_counts.get(action, 0) + n
    counts = list(action_counts.values())
    return {
        "n_actions": sum(counts),
        "n_kinds": len(counts),
        "n_one_offs": counts.count(1),
        "first_action": next(iter(action_counts), None),
        "concentration": (
            math.sumprod(counts, counts) / sum(counts) ** 2 if counts else None
        ),
    }
