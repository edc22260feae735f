"""Tests for cleaning plans against a reference implementation that applies each step value by value."""

import json
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from clickframe.queries import cleaning, cleaning_sql
from clickframe.queries.common_sql import CATEGORIES, FLAGS, NUMERIC_COLUMNS
from tests.helpers import assert_same_rows, collect_rows, run_sql, read_table_rows


def number(value):
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def clip(low, high):
    return lambda x: min(
        max(x, first_non_null(low, -math.inf)), first_non_null(high, math.inf)
    )


def fit_numeric_transform(step, train_values, stats):
    """Return the step's null fill value and the transform to apply to non-null values after imputation."""
    non_null = [x for x in train_values if x is not None]
    a = number(step["value1"])
    b = number(step["value2"])
    min_value = stats.get("min_value", 0)
    match step["op"]:
        case "drop":
            return None, lambda x: None
        case "fillna_const":
            return a or 0.0, float
        case "fillna_mean":
            return (
                stats.get("mean_value", np.mean(non_null) if non_null else None),
                float,
            )
        case "fillna_median":
            return (
                stats.get("median_value", np.median(non_null) if non_null else None),
                float,
            )
        case "clip":
            return None, clip(a, b)
        case "winsorize" if non_null and None not in (a, b):
            quantiles = np.array([a, b]) / (100 if a > 1 or b > 1 else 1)
            return None, clip(
                *np.quantile(non_null, np.clip(quantiles, [0, 0.5], [0.5, 1]))
            )
        case "winsorize_stats":
            return None, clip(
                stats.get("p01", stats.get("min_value")),
                stats.get("p99", stats.get("max_value")),
            )
        case "astype_int16_safe":
            return -1, lambda x: clip(-32768, 32767)(math.trunc(x))
        case "astype_float32":
            return None, lambda x: float(np.float32(x))
        case "drop_if_negative":
            return None, lambda x: None if x < 0 else x
        case "slog1p":
            return None, lambda x: math.copysign(math.log1p(abs(x)), x)
        case "log1p":
            return None, lambda x, shift=-min([0, *non_null]): math.log1p(
                max(x + shift, 0)
            )
        case "log1p_shift":
            return None, lambda x: math.log1p(
                max(x + first_non_null(a, 1e-9 - min_value if min_value < 0 else 0), 0)
            )
    return None, float


def fit_categorical_transform(step, train_values):
    counts = Counter(train_values)
    try:
        mapping = json.loads(step.get("params"))
        is_valid_mapping = all(
            isinstance(replacement, str | None) for replacement in mapping.values()
        )
    except (TypeError, ValueError):
        is_valid_mapping = False
    match step["op"]:
        case "drop":
            return lambda v: None
        case "fillna_const":
            return lambda v: first_non_null(v, step["value1"], "__MISSING__")
        case "fillna_mode":
            ranked = sorted(counts.keys() - {None}, key=lambda v: (-counts[v], v))
            return lambda v: first_non_null(v, *ranked[:1], "__MISSING__")
        case "rare_to_other" if number(step["threshold"]) is not None:
            return lambda v: (
                "__OTHER__" if 0 < counts[v] < int(step["threshold"]) else v
            )
        case "map_json" if is_valid_mapping:
            return mapping.get
        case "replace_value" if is_valid_mapping:
            return lambda v: mapping.get("to") if v == mapping.get("from") else v
    return lambda v: v


def apply_reference_cleaning(data_dir, steps, columns):
    train = read_table_rows(data_dir, "train_impressions")
    test = read_table_rows(data_dir, "test_impressions")
    merged_stats = run_sql(cleaning_sql.MERGE_NUMERIC_STATS, data_dir).to_pylist()
    rows = [
        {"dataset": "train" if i < len(train) else "test", "id": row["id"]}
        for i, row in enumerate(train + test)
    ]
    for column in columns:
        stats = {
            row["stat_name"]: row["stat_value"]
            for row in merged_stats
            if row["feature"] == column
        }
        parse = (
            number
            if column in NUMERIC_COLUMNS
            else lambda v: str(v).lower() if isinstance(v, bool) else v
        )
        values = [parse(row[column]) for row in train + test]
        for step in (step for step in steps if step["feature"] == column):
            if column in NUMERIC_COLUMNS:
                fill_value, transform = fit_numeric_transform(
                    step, values[: len(train)], stats
                )
                values = [
                    (
                        None
                        if (x := first_non_null(v, fill_value)) is None
                        else transform(x)
                    )
                    for v in values
                ]
            else:
                values = list(
                    map(fit_categorical_transform(step, values[: len(train)]), values)
                )
            if step["op"] == "drop":
                break
        for row, value in zip(rows, values):
            row[column] = value
    return rows


def read_normalized_steps(data_dir):
    steps = sorted(
        read_table_rows(data_dir, "cleaning_steps"), key=lambda step: step["step_no"]
    )
    return [
        {
            **s,
            "feature": (s["feature"] or "").strip(),
            "op": (s["op"] or "").strip().lower(),
        }
        for s in steps
    ]


def test_numeric_steps(spark, awkward, as_if_large):
    expected = apply_reference_cleaning(
        awkward, read_normalized_steps(awkward), NUMERIC_COLUMNS
    )
    assert_same_rows(
        collect_rows(cleaning.clean_numeric_by_plan(spark, str(awkward))), expected
    )


def test_categorical_steps(spark, awkward, as_if_large):
    expected = apply_reference_cleaning(
        awkward, read_normalized_steps(awkward), CATEGORIES + FLAGS
    )
    assert_same_rows(
        collect_rows(cleaning.clean_categories_by_plan(spark, str(awkward))), expected
    )


def test_applies_recommended_steps_then_log_transforms(spark, awkward):
    recommended_steps = run_sql(
        f"{cleaning_sql.STEPS_FROM_ADVICE} ORDER BY step_no", awkward
    ).to_pylist()
    rules = run_sql(cleaning_sql.CHOOSE_LOG_RULES, awkward).to_pylist()
    log_steps = [
        {**rule, "value1": rule["shift"], "value2": None}
        for rule in rules
        if rule["basis"] == "stats_file"
    ]
    steps = {}
    for step in recommended_steps + log_steps:
        value_str = None if step["value1"] is None else repr(step["value1"])
        steps.setdefault(
            (step["feature"], step["op"], value_str), {**step, "value1": value_str}
        )
    expected = apply_reference_cleaning(
        awkward, steps.values(), CATEGORIES + FLAGS + NUMERIC_COLUMNS
    )
    for row in expected:
        row.update(
            day_of_week=number(row["day_of_week"]),
            hour_of_day=number(row["hour_of_day"]),
        )
    assert_same_rows(
        collect_rows(cleaning.clean_by_advice(spark, str(awkward))), expected
    )
