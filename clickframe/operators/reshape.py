"""DataFrame reshaping helpers: projections, unions and unpivoting."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickframe.functions.numbers import to_finite_double, decimal_number
from clickframe.functions.sql import array_of, literal, quoted


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, but for SQL expressions: replace existing columns in place and append new ones."""
    if not expressions:
        return df
    projection = {name: quoted(name) for name in df.columns}
    if not projection.keys() & expressions.keys():
        projection = {"*": "*"}
    projection |= {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    return df.selectExpr(*projection.values())


def transform_column_subset(
    df: DataFrame,
    input_columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that adds or replaces columns and reads only `input_columns`.

    The other columns are temporarily packed into a struct, so chained joins copy them as a unit instead of per field.
    """
    passthrough_sql = ", ".join(
        quoted(name) for name in df.columns if name not in input_columns
    )
    result_df = transform(
        df.selectExpr(
            f"struct({passthrough_sql}) AS _others",
            *[quoted(c) for c in df.columns if c in input_columns],
        )
    )
    projection = {name: f"_others.{quoted(name)}" for name in df.columns}
    return result_df.selectExpr(
        *(
            projection
            | {name: quoted(name) for name in result_df.columns if name != "_others"}
        ).values()
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by `keys` and aggregate with named SQL expressions."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items()]
    )


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test by name, allowing missing columns. A leading `dataset` column identifies the source."""
    return train.selectExpr("'train' AS dataset", "*").unionByName(
        test.selectExpr("'test' AS dataset", "*"), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of fitted values that is embedded in the query plan and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def finite_double_exprs(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that convert each column to a finite double or null."""
    dtypes = dict(df.dtypes)
    return [to_finite_double(quoted(name), dtypes[name]) for name in columns]


def raw_numeric_exprs(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that parse string columns as numbers and leave other columns unchanged."""
    dtypes = dict(df.dtypes)
    return [
        decimal_number(quoted(name)) if dtypes[name] == "string" else quoted(name)
        for name in columns
    ]


def _melt(
    df: DataFrame,
    id_exprs: Sequence[str],
    value_exprs: Sequence[str],
    value_name: str,
    value_type: str,
) -> DataFrame:
    """Unpivot `value_exprs` into `feature_no` and `value_name`, evaluating `id_exprs` once per input row.

    The array is built inside the generator. With a named array column, Spark would infer a filter on
    its size and evaluate every value expression a second time for that filter.
    """
    aliases = [f"_cell_{i}" for i in range(len(value_exprs))]
    wide_df = df.selectExpr(
        *id_exprs, *[f"{expr} AS {alias}" for expr, alias in zip(value_exprs, aliases)]
    )
    id_columns = map(quoted, wide_df.columns[: len(id_exprs)])
    return wide_df.selectExpr(
        *id_columns,
        f"posexplode({array_of(aliases, value_type)}) AS (feature_no, {value_name})",
    )


def melt_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_exprs: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with `feature_no` (the index in `columns`), `value` and `id_exprs`.

    Long format lets one small query plan profile any number of columns in a single scan.
    """
    value_exprs = [f"double({expr})" for expr in raw_numeric_exprs(df, columns)]
    return _melt(df, id_exprs, value_exprs, "value", "DOUBLE").where(
        "abs(value) < double('inf')"
    )


def category_string_expr(column: str, missing: str | None = None) -> str:
    """Return SQL that casts a categorical column to string, filling nulls with `missing` if provided."""
    cast_expr = f"CAST({quoted(column)} AS STRING)"
    return (
        cast_expr if missing is None else f"coalesce({cast_expr}, {literal(missing)})"
    )


def melt_categories(
    df: DataFrame,
    columns: Sequence[str],
    id_exprs: Sequence[str] = (),
    missing: str | None = None,
) -> DataFrame:
    """Unpivot to one row per value, with `feature`, `category` (the value as a string) and `id_exprs`."""
    value_exprs = [category_string_expr(name, missing) for name in columns]
    melted_df = _melt(df, id_exprs, value_exprs, "category", "STRING")
    return melted_df.selectExpr(
        f"{feature_name_expr(columns)} AS feature", "* EXCEPT (feature_no)"
    )


def feature_name_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps `feature_no` to its column name."""
    return f"{array_of(map(literal, columns), 'STRING')}[feature_no]"


def reindex_stats(
    spark: SparkSession, join_key: str, key_range: range, *stats_dfs: DataFrame
) -> DataFrame:
    """Left join `stats_dfs` onto one row per key in `key_range`, leaving missing statistics null.

    Each DataFrame must have at most one row per key, which bounds the broadcast size.
    """
    result_df = spark.range(
        key_range.start, key_range.stop, numPartitions=1
    ).selectExpr(f"int(id) AS {join_key}")
    for stats_df in stats_dfs:
        result_df = result_df.join(F.broadcast(stats_df), join_key, "left")
    return result_df


def join_feature_stats(columns: Sequence[str], *stats_dfs: DataFrame) -> DataFrame:
    """Join statistics on `feature_no`, returning one row per column with its name in `feature`."""
    joined_df = reindex_stats(
        stats_dfs[0].sparkSession, "feature_no", range(len(columns)), *stats_dfs
    )
    return joined_df.selectExpr(f"{feature_name_expr(columns)} AS feature", "*").drop(
        "feature_no"
    )
