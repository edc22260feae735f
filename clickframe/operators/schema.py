"""Schema comparison, categorical column inference and numeric conversion reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickframe.columns import (
    get_categorical_columns,
    get_integer_columns,
    classify_data_type,
    match_columns,
    get_numeric_columns,
)
from clickframe.functions.numbers import decimal_number, finite
from clickframe.functions.sql import array_of, literal, is_in, quoted
from clickframe.operators.reshape import (
    aggregate,
    melt_numeric_columns,
    join_feature_stats,
    union_train_test,
    with_columns,
)
from clickframe.runtime import materialize

log = logging.getLogger(__name__)

MAX_USABLE_MAGNITUDE = 1e6

# A numeric column is treated as categorical if it has low cardinality and nearly all values are integers.
MAX_CATEGORICAL_CARDINALITY = 5000
MIN_INTEGER_FRACTION = 0.999
INTEGER_TOLERANCE = 1e-6

_VALUE_CLASSES = ("null", "nan", "infinite", "unparsable", "too_large", "usable")


def describe_schema(table: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, kind, non-null count and the total row count."""
    column_stats_expr = array_of(
        f"""struct({literal(field.name)} AS column_name, {position} AS column_no,
                   {literal(field.dataType.simpleString())} AS data_type,
                   {literal(classify_data_type(field.dataType))} AS kind,
                   count({quoted(field.name)}) AS n_filled, count(*) AS n_rows)"""
        for position, field in enumerate(table.schema, start=1)
    )
    return table.selectExpr(f"{column_stats_expr} AS described").selectExpr(
        "inline(described)"
    )


def align_schemas(
    train: DataFrame, test: DataFrame, patterns: Sequence[str]
) -> DataFrame:
    """Return one row per column in train or test, flagging shared features and matches for `patterns`."""
    schemas_df = materialize(
        union_train_test(describe_schema(train), describe_schema(test))
    )
    row_counts = dict(
        schemas_df.where("column_no = 1").select("dataset", "n_rows").collect()
    )
    for name, table in (("train", train), ("test", test)):
        log.info(
            "%s has %d rows of %s", name, row_counts[name], table.schema.simpleString()
        )

    names = list(dict.fromkeys(train.columns + test.columns))
    is_candidate = is_in("column_name", match_columns(names, ["*"]))
    return aggregate(
        schemas_df,
        ["column_name"],
        kind="max_by(kind, dataset = 'train')",
        train_filled="max(IF(dataset = 'train', n_filled, NULL))",
        test_filled="max(IF(dataset = 'test', n_filled, NULL))",
    ).selectExpr(
        "column_name",
        f"int(array_position({array_of(map(literal, names))}, column_name)) AS column_no",
        "kind",
        "train_filled",
        "test_filled",
        f"{is_candidate} AND train_filled IS NOT NULL AND test_filled IS NOT NULL AS is_feature",
        f"{is_candidate} AND test_filled IS NULL AS missing_in_test",
        f"{is_in('column_name', match_columns(names, patterns))} AS is_selected",
    )


def conversion_report(table: DataFrame) -> DataFrame:
    """Count usable numbers, and unusable values by reason, for each categorical and numeric column."""
    columns = get_categorical_columns(table) + get_numeric_columns(table)
    dtypes = dict(table.dtypes)
    null, nan, infinite, unparsable, too_large, usable = range(len(_VALUE_CLASSES))

    def to_double_expr(name: str) -> str:
        column = quoted(name)
        if dtypes[name] != "string":
            return f"double({column})"
        return f"IF({column} IS NULL, NULL, coalesce({decimal_number(column)}, double('nan')))"

    is_string_column = is_in(
        "feature_no", [i for i, name in enumerate(columns) if dtypes[name] == "string"]
    )
    classified_df = table.selectExpr(
        f"posexplode({array_of(map(to_double_expr, columns), 'DOUBLE')}) AS (feature_no, value)"
    ).selectExpr(
        "feature_no",
        f"""CASE WHEN value IS NULL THEN {null}
                 WHEN isnan(value) THEN IF({is_string_column}, {unparsable}, {nan})
                 WHEN abs(value) = double('inf') THEN {infinite}
                 WHEN abs(value) > {literal(MAX_USABLE_MAGNITUDE)} THEN {too_large}
                 ELSE {usable} END AS class""",
    )
    count_exprs = {
        f"n_{name}": f"count_if(class = {i})" for i, name in enumerate(_VALUE_CLASSES)
    }
    return join_feature_stats(
        columns,
        aggregate(classified_df, ["feature_no"], n_rows="count(*)", **count_exprs),
    ).fillna(0)


def infer_categorical(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer which numeric columns are categorical, and flag those stored as floats."""
    value_counts_df = aggregate(
        melt_numeric_columns(train, columns), ["feature_no", "value"], n="count(*)"
    )
    stats_df = aggregate(
        value_counts_df,
        ["feature_no"],
        n_distinct="count(*)",
        whole_share=f"sum(IF(abs(value - rint(value)) <= {literal(INTEGER_TOLERANCE)}, n, 0)) / sum(n)",
    )
    is_integer_type = is_in("feature", get_integer_columns(train))
    has_integer_values = (
        f"coalesce(whole_share >= {literal(MIN_INTEGER_FRACTION)}, FALSE)"
    )
    return (
        join_feature_stats(columns, stats_df)
        .fillna(0, ["n_distinct"])
        .selectExpr(
            "*",
            f"n_distinct <= {MAX_CATEGORICAL_CARDINALITY} AND ({is_integer_type} OR {has_integer_values}) AS is_categorical",
        )
        .selectExpr("*", f"is_categorical AND NOT {is_integer_type} AS is_restored")
    )


def restore_integers(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast float columns to bigint, rounding half to even. Missing and out-of-range values become -1."""

    def to_bigint_expr(name: str) -> str:
        rounded = f"rint({finite(quoted(name))})"
        limit = literal(2.0**63)
        return (
            f"bigint(IF({rounded} >= -{limit} AND {rounded} < {limit}, {rounded}, -1))"
        )

    return with_columns(table, {name: to_bigint_expr(name) for name in columns})
