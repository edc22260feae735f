"""Unsupervised categorical encoders: ordinal, frequency and hash encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.hashing import md5_bucket
from clickframe.functions.sql import literal
from clickframe.operators.lookup import CategoryMap
from clickframe.operators.ordering import with_running_totals
from clickframe.operators.reshape import (
    aggregate,
    category_string_expr,
    melt_categories,
    with_columns,
)
from clickframe.runtime import materialize

# Sentinel levels for null and rare values, and the placeholder string hashed in place of null.
MISSING = "__NA__"
RARE = "__RARE__"
HASHED_MISSING = "UNK"

UNKNOWN_CODE = -1


def count_categories(
    train_df: DataFrame, columns: Sequence[str], missing: str | None = None
) -> DataFrame:
    """Return the row count `n` per `feature` and `category`, for all columns in a single scan."""
    return aggregate(
        melt_categories(train_df, columns, missing=missing),
        ["feature", "category"],
        n="count(*)",
    )


def assign_ordinal_codes(categories: DataFrame) -> DataFrame:
    """Assign each feature's distinct categories a zero-based `value`, in code point order."""
    distinct_df = (
        categories.select("feature", "category").distinct().selectExpr("*", "1 AS one")
    )
    ranked_df = with_running_totals(
        distinct_df, ["feature"], ["category"], {"place": "one"}
    )
    return ranked_df.selectExpr("feature", "category", "int(place - 1) AS value")


def expand_rare_levels(levels: DataFrame, rare_values: DataFrame) -> DataFrame:
    """Append a row to `levels` for each rare value, using the `value` of its feature's `RARE` level."""
    is_rare_level = f"category <=> {literal(RARE)}"
    rare_levels = levels.where(is_rare_level).select("feature", "value")
    rare_categories = rare_values.where(f"NOT {is_rare_level}").select(
        "feature", "category"
    )
    return levels.unionByName(rare_categories.join(F.broadcast(rare_levels), "feature"))


def build_dictionary_entries(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return assign_ordinal_codes(
        melt_categories(train_df, columns).where("category IS NOT NULL")
    )


def fit_dictionary(train_df: DataFrame, columns: Sequence[str]) -> CategoryMap:
    """Fit ordinal codes for the non-null values in the training data."""
    return CategoryMap.of(build_dictionary_entries(train_df, columns), columns)


def fit_rare_ordinal(
    train_df: DataFrame, columns: Sequence[str], min_count: int = 50
) -> CategoryMap:
    """Fit ordinal codes with one level for null and one shared by all values with fewer than `min_count` rows.

    A value equal to the `MISSING` sentinel maps to the null level, unless it is rare.
    """
    counts = materialize(count_categories(train_df, columns))
    is_rare = f"n < {min_count} AND category IS NOT NULL"
    missing_literal = literal(MISSING)
    level_expr = (
        f"IF({is_rare}, {literal(RARE)}, coalesce(category, {missing_literal}))"
    )
    codes = materialize(
        assign_ordinal_codes(counts.selectExpr("feature", f"{level_expr} AS category"))
    )
    null_codes = codes.where(f"category = {missing_literal}").selectExpr(
        "feature", "string(NULL) AS category", "value"
    )
    rare_sentinels = counts.where(f"{is_rare} AND category = {missing_literal}")
    levels = codes.join(
        F.broadcast(rare_sentinels), ["feature", "category"], "left_anti"
    ).unionByName(null_codes)
    return CategoryMap.of(expand_rare_levels(levels, counts.where(is_rare)), columns)


def apply_ordinal_encoding(df: DataFrame, codes: CategoryMap) -> DataFrame:
    """Replace each categorical column with its ordinal code, using -1 for unknown values."""
    return codes.encode(df, {"": lambda code: f"coalesce({code}, {UNKNOWN_CODE})"})


def fit_frequencies(train_df: DataFrame, columns: Sequence[str]) -> CategoryMap:
    return CategoryMap.of(
        count_categories(train_df, columns).withColumnRenamed("n", "value"), columns
    )


def with_frequencies(df: DataFrame, frequencies: CategoryMap) -> DataFrame:
    """Add `<column>_freq`, the number of training rows with the same value. Null is its own category."""
    return frequencies.encode(df, {"_freq": lambda n: f"float(coalesce({n}, 0))"})


def apply_hash_encoding(
    df: DataFrame, columns: Sequence[str], n_buckets: int = 1_000_000
) -> DataFrame:
    """Replace each categorical column with a stable hash bucket of its string value. No fitting is required."""
    return with_columns(
        df,
        {
            c: md5_bucket(category_string_expr(c, HASHED_MISSING), n_buckets)
            for c in columns
        },
    )
