"""Profiling of numeric columns. Null, NaN and infinite values are treated as missing throughout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickframe.functions.numbers import finite
from clickframe.functions.sql import array_of
from clickframe.operators.drift import compute_drift_stats
from clickframe.operators.ordering import with_running_totals
from clickframe.operators.quantiles import exact_quantiles, approx_quantiles
from clickframe.operators.reshape import (
    aggregate,
    create_literal_df,
    melt_numeric_columns,
    join_feature_stats,
    with_columns,
)
from clickframe.runtime import materialize, run_concurrently

DECILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
MIN_CORRELATION_PAIRS = 100

# Maps each diagnostic flag to a SQL predicate over a column's statistics.
DIAGNOSTIC_RULES = {
    "looks_like_id": "unique_ratio > 0.95D",
    "looks_like_time": "greatest(inc_ratio, dec_ratio) > 0.98D",
    "looks_like_hash": "digit_deviation < 0.02D AND unique_ratio > 0.5D",
    "has_signal": "greatest(abs(pearson), abs(rank_corr)) > 0.05D",
}

_DISTINCT_SKETCH_BITS = 14
_DECILE_COLUMNS = [f"quantiles[{i}] AS {name}" for i, name in enumerate(DECILES)]
_TARGET_EXPR = f"{finite('try_cast(clicked AS DOUBLE)')} AS y"


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, range, moments and deciles for each column."""
    spark = df.sparkSession
    values_df = melt_numeric_columns(df, columns)
    distinct_counts_df = aggregate(
        values_df.distinct(), ["feature_no"], n_distinct="count(*)"
    )
    moments_df = aggregate(
        values_df,
        ["feature_no"],
        n_values="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
    )
    n_rows, stats_df, quantiles_by_column = run_concurrently(
        spark,
        df.count,
        lambda: materialize(distinct_counts_df.join(moments_df, "feature_no")),
        lambda: exact_quantiles(df, columns, list(DECILES.values())),
    )
    deciles_df = create_literal_df(
        spark,
        list(enumerate(map(quantiles_by_column.get, columns))),
        "feature_no int, quantiles array<double>",
    )
    return (
        join_feature_stats(columns, stats_df, deciles_df)
        .fillna(0, ["n_values", "n_distinct"])
        .selectExpr(
            "feature",
            f"{n_rows}L AS n_rows",
            f"{n_rows}L - n_values AS n_missing",
            "n_distinct",
            f"n_distinct / {max(1, n_rows)} AS unique_ratio",
            "min_value",
            "max_value",
            "mean_value",
            "std_value",
            *_DECILE_COLUMNS,
        )
    )


def approx_column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts and deciles from sketches in a single scan. Only the sketches are shuffled."""
    stats_df = approx_quantiles(
        df,
        columns,
        list(DECILES.values()),
        n_values=("count(*)", "sum"),
        min_value=("min(value)", "min"),
        max_value=("max(value)", "max"),
        n_distinct=(
            f"hll_sketch_agg(xxhash64(value), {_DISTINCT_SKETCH_BITS})",
            "hll_union_agg",
        ),
    )
    stats_df = with_columns(stats_df, {"n_distinct": "hll_sketch_estimate(n_distinct)"})
    profile_df = join_feature_stats(columns, stats_df).fillna(
        0, ["n_values", "n_distinct"]
    )
    return profile_df.selectExpr("* EXCEPT (quantiles)", *_DECILE_COLUMNS)


def _rank_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct value, with the counts needed for ranking.

    `n` counts all rows with that value, `tied` the labeled ones, and `below` the labeled rows with a smaller value.
    """
    value_counts_df = aggregate(
        melt_numeric_columns(df, columns, [_TARGET_EXPR]),
        ["feature_no", "value"],
        n="count(*)",
        tied="count(y)",
        y_sum="coalesce(sum(y), 0)",
    )
    ranked_df = with_running_totals(
        value_counts_df, ["feature_no"], ["value"], {"so_far": "tied"}
    )
    return ranked_df.selectExpr("*", "double(so_far - tied) AS below")


# Sums over tie groups, used to compute the covariance of average rank and label, and the rank variance.
_RANK_SUMS = {
    "rank_y_sum": "sum((below + (tied + 1) / 2) * y_sum)",
    "rank_squares": "sum(below * tied * so_far) / 4",
}


def _compute_pair_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return aggregate(
        melt_numeric_columns(df, columns, [_TARGET_EXPR]).where("y IS NOT NULL"),
        ["feature_no"],
        n_pairs="count(*)",
        y_mean="avg(y)",
        y_std="stddev_pop(y)",
        value_std="stddev_pop(value)",
        covariance="covar_pop(value, y)",
        measurable=f"count(*) >= {MIN_CORRELATION_PAIRS} AND min(value) < max(value) AND min(y) < max(y)",
    )


_CORRELATIONS = [
    "IF(measurable, nanvl(try_divide(covariance, value_std * y_std), NULL), NULL) AS pearson",
    """IF(measurable, (rank_y_sum / n_pairs - (n_pairs + 1) / 2 * y_mean)
                      / (sqrt(rank_squares / n_pairs) * y_std), NULL) AS rank_corr""",
]


def target_correlation(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column, and of its average ranks, with `clicked`."""
    rank_sums_df = aggregate(
        _rank_distinct_values(train_df, columns), ["feature_no"], **_RANK_SUMS
    )
    return join_feature_stats(
        columns, _compute_pair_stats(train_df, columns), rank_sums_df
    ).selectExpr("feature", "coalesce(n_pairs, 0) AS n_pairs", *_CORRELATIONS)


def diagnose_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flag whether each column looks like an id, a timestamp, a hash, a predictive feature or noise."""
    if "clicked" not in df.columns:
        df = df.selectExpr("*", "int(NULL) AS clicked")
    n_rows, ranked_df, drift_stats_df = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: _rank_distinct_values(df, columns),
        lambda: compute_drift_stats(df, columns),
    )
    value_stats_df = aggregate(
        ranked_df.selectExpr("*", "pmod(int(value % 10), 10) AS digit"),
        ["feature_no"],
        n_distinct="count(*)",
        digits=array_of(f"sum(IF(digit = {digit}, n, 0))" for digit in range(10)),
        **_RANK_SUMS,
    )
    stats_df = join_feature_stats(
        columns, value_stats_df, drift_stats_df, _compute_pair_stats(df, columns)
    ).selectExpr(
        "feature",
        f"coalesce(n_distinct, 0) / {max(1, n_rows)} AS unique_ratio",
        "coalesce(inc_ratio, 0) AS inc_ratio",
        "coalesce(dec_ratio, 0) AS dec_ratio",
        *_CORRELATIONS,
        "coalesce(digits, array_repeat(0L, 10)) AS digit_counts",
        "aggregate(digits, 0D, (total, n) -> total + abs(n / n_values - 0.1D)) / 10 AS digit_deviation",
    )
    flagged_df = stats_df.selectExpr(
        "*",
        *[
            f"coalesce({rule}, FALSE) AS {flag}"
            for flag, rule in DIAGNOSTIC_RULES.items()
        ],
    )
    return flagged_df.selectExpr(
        "*", f"NOT ({' OR '.join(DIAGNOSTIC_RULES)}) AS looks_like_noise"
    )
