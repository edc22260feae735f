"""Column roles and schema helpers for impression tables.

Four names are reserved: `id` identifies a row, `clicked` is the label, `seq` holds the visitor's
action sequence as a comma-separated string and `event_time` orders rows chronologically. Every
other column is a feature whose feature type is inferred from its data type.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Excluded from model inputs: reserved columns, the logging channel and columns added by operators.
NON_FEATURE_COLUMNS = frozenset(
    {
        "id",
        "clicked",
        "seq",
        "event_time",
        "collector",
        "dataset",
        "label",
        "fold",
        "is_held_out",
    }
)

# Columns treated as categorical even when stored as numbers.
ENCODED_CATEGORICAL_COLUMNS = frozenset(
    {
        "gender",
        "age_group",
        "inventory_id",
        "day_of_week",
        "hour",
        "hour_of_day",
        "l_feat_14",
    }
)

# Candidate names for the hour and weekday columns, in order of preference.
HOUR_COLUMN_NAMES = ("hour", "Hour", "hour_of_day", "hr")
WEEKDAY_COLUMN_NAMES = ("day_of_week", "dow", "dayofweek", "DayOfWeek")


def classify_data_type(data_type: DataType) -> str:
    """Return 'datetime', 'categorical', 'boolean' or 'numeric', or 'other' for nested and binary types."""
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return "datetime"
    if isinstance(data_type, StringType):
        return "categorical"
    if isinstance(data_type, BooleanType):
        return "boolean"
    return "numeric" if isinstance(data_type, NumericType) else "other"


def get_feature_types(df: DataFrame) -> dict[str, str]:
    """Map each feature column to 'categorical', 'boolean' or 'numeric', in schema order."""
    feature_types = {
        field.name: (
            "categorical"
            if field.name in ENCODED_CATEGORICAL_COLUMNS
            else classify_data_type(field.dataType)
        )
        for field in df.schema
        if field.name not in NON_FEATURE_COLUMNS
    }
    return {
        name: kind
        for name, kind in feature_types.items()
        if kind not in ("datetime", "other")
    }


def get_categorical_columns(df: DataFrame) -> list[str]:
    return [
        name for name, kind in get_feature_types(df).items() if kind == "categorical"
    ]


def get_boolean_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in get_feature_types(df).items() if kind == "boolean"]


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in get_feature_types(df).items() if kind == "numeric"]


def get_integer_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]


def get_common_features(train_df: DataFrame, test_df: DataFrame) -> list[str]:
    """Return the feature columns present in both DataFrames, sorted by name."""
    return sorted(get_feature_types(train_df).keys() & set(test_df.columns))


def match_columns(columns: Iterable[str], patterns: Sequence[str]) -> list[str]:
    """Return the sorted column names that match a pattern exactly, or by prefix if it ends in `*`.

    `id`, `clicked` and `seq` are always excluded.
    """
    prefixes = tuple(pattern[:-1] for pattern in patterns if pattern.endswith("*"))
    candidates = set(columns) - {"id", "clicked", "seq"}
    return sorted(
        name for name in candidates if name in patterns or name.startswith(prefixes)
    )


def find_first_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    return next((name for name in candidates if name in df.columns), None)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the column(s) {', '.join(missing)}")
