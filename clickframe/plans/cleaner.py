"""Validate and fit a complete cleaning plan on one table, then apply it to others."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from clickframe.columns import (
    HOUR_COLUMN_NAMES,
    WEEKDAY_COLUMN_NAMES,
    get_feature_types,
)
from clickframe.functions.numbers import decimal_number
from clickframe.operators.reshape import finite_double_exprs, with_columns
from clickframe.plans.advice import parse_advice_steps
from clickframe.plans.categorical import CATEGORY_ACTIONS, CategoryCleaner
from clickframe.plans.numeric import NUMERIC_ACTIONS, NumericCleaner
from clickframe.plans.statistics import Statistics, stated_ranges, with_log_rule
from clickframe.plans.steps import Step, normalize_steps, with_status
from clickframe.runtime import collect_bounded, run_concurrently


def check_steps(steps: DataFrame, df: DataFrame) -> DataFrame:
    """Validate steps against the schema of `df`, adding a `status` of 'run' or the skip reason."""
    actions = {
        "numeric": NUMERIC_ACTIONS,
        "categorical": CATEGORY_ACTIONS,
        "boolean": CATEGORY_ACTIONS,
    }
    return with_status(normalize_steps(steps), get_feature_types(df), actions)


def parse_plan_steps(plan: DataFrame) -> DataFrame:
    """Parse a hand-written plan or profiler advice into a common step schema.

    `step_no` becomes an array sort key so that more steps can be appended. `number1` holds the
    first argument when it was derived as a number rather than supplied as a string.
    """
    if "op" in plan.columns:
        return normalize_steps(
            with_columns(
                plan, {"step_no": "array(0, step_no)", "number1": "double(NULL)"}
            )
        )
    return parse_advice_steps(plan).selectExpr(
        "array(0, line_no, place) AS step_no",
        "feature",
        "op",
        "value1 AS number1",
        "value2",
        "string(NULL) AS value1",
        "double(NULL) AS threshold",
        "string(NULL) AS params",
    )


def with_log_steps(steps: DataFrame, statistics: Statistics) -> DataFrame:
    """Append each numeric column's log transform to the `parse_plan_steps` output and deduplicate the steps."""
    log_rules = with_log_rule(stated_ranges(steps.sparkSession, statistics))
    all_steps = steps.unionByName(
        log_rules.selectExpr(
            "array(1L) AS step_no", "feature", "op", "shift AS number1"
        ),
        allowMissingColumns=True,
    )
    normalized_arg = (
        f"coalesce(string(coalesce(number1, {decimal_number('value1')}) + 0), value1)"
    )
    dedup_window = (
        f"(PARTITION BY feature, op, {normalized_arg}, params ORDER BY step_no)"
    )
    ranked_steps = all_steps.repartition("feature").selectExpr(
        "*", f"row_number() OVER {dedup_window} AS repeat_no"
    )
    return ranked_steps.where("repeat_no = 1").drop("repeat_no")


@dataclass(frozen=True)
class Cleaner:
    """A cleaning plan fitted on training data. Dropped columns are set to null and listed in `dropped`."""

    checked: Sequence[Row]
    numbers: NumericCleaner
    categories: CategoryCleaner

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        steps: DataFrame,
        statistics: Statistics,
        columns: Sequence[str] | None = None,
    ) -> Cleaner:
        """Fit the steps from `parse_plan_steps` for the given feature columns (all by default)."""
        checked_steps = collect_bounded(check_steps(steps, train), "cleaning steps")
        checked_steps.sort(key=lambda row: (row.step_no, row.feature or ""))
        feature_types = {
            c: feature_type
            for c, feature_type in get_feature_types(train).items()
            if columns is None or c in columns
        }
        runnable_steps: dict[str, list[Step]] = {column: [] for column in feature_types}
        for row in checked_steps:
            if row.status == "run" and row.feature in feature_types:
                runnable_steps[row.feature].append(Step.from_row(row))
        numeric_cleaner, category_cleaner = run_concurrently(
            train.sparkSession,
            lambda: NumericCleaner.fit(
                train,
                {
                    c: runnable_steps[c]
                    for c in feature_types
                    if feature_types[c] == "numeric"
                },
                statistics,
            ),
            lambda: CategoryCleaner.fit(
                train,
                {
                    c: runnable_steps[c]
                    for c in feature_types
                    if feature_types[c] != "numeric"
                },
            ),
        )
        return cls(checked_steps, numeric_cleaner, category_cleaner)

    @property
    def dropped(self) -> list[str]:
        fitted_columns = {*self.numbers.edits, *self.categories.edits}
        return [
            r.feature
            for r in self.checked
            if (r.op, r.status) == ("drop", "run") and r.feature in fitted_columns
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.numbers.transform(self.categories.transform(df))

    def report(self) -> dict:
        """Return step counts by status, skipped steps with their reasons, and dropped columns."""
        skipped = [row for row in self.checked if row.status != "run"]
        return {
            "steps": len(self.checked),
            "steps_by_status": dict(Counter(row.status for row in self.checked)),
            "skipped_steps": [
                {"feature": r.feature, "op": r.op, "reason": r.status} for r in skipped
            ],
            "dropped_columns": self.dropped,
        }


def with_numeric_time(df: DataFrame) -> DataFrame:
    """Cast the hour and weekday columns to float. Non-numeric strings become null."""
    columns = [
        name
        for name in (*HOUR_COLUMN_NAMES, *WEEKDAY_COLUMN_NAMES)
        if name in df.columns
    ]
    return with_columns(
        df,
        {
            c: f"float({expr})"
            for c, expr in zip(columns, finite_double_exprs(df, columns))
        },
    )
