"""Cleaning actions and fitting logic for categorical and boolean columns.

The training data is scanned once to compute each column's value counts. Steps are then applied to
those counts in order, so modes and rare values reflect all preceding steps. Register new actions
in `CATEGORY_ACTIONS`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.sql import literal, quoted
from clickframe.operators.categories import count_categories
from clickframe.operators.lookup import Lookup
from clickframe.operators.reshape import aggregate, category_string_expr, with_columns
from clickframe.plans.steps import Step
from clickframe.runtime import parallel_map, materialize

# Placeholder categories for missing values (when no fill value is given) and for rare values.
DEFAULT_FILL = "__MISSING__"
OTHER = "__OTHER__"

# Transforms the named string column of a DataFrame.
Transform = Callable[[DataFrame, str], DataFrame]


def _make_sql_transform(build_expr: Callable[[str], str]) -> Transform:
    return lambda rows, column: with_columns(
        rows, {column: f"string({build_expr(quoted(column))})"}
    )


def _identity(rows: DataFrame, column: str) -> DataFrame:
    return rows


def _fill(value: str | None) -> Transform:
    return _make_sql_transform(
        lambda x: f"coalesce({x}, {literal(DEFAULT_FILL if value is None else value)})"
    )


def _sum_category_counts(counts: DataFrame) -> DataFrame:
    return aggregate(counts, ["category"], n="sum(n)")


def _fill_mode(step: Step, counts: DataFrame) -> Transform:
    mode = (
        _sum_category_counts(counts)
        .where("category IS NOT NULL")
        .orderBy(F.desc("n"), "category")
        .first()
    )
    return _fill(mode.category if mode else None)


def _merge_rare(step: Step, counts: DataFrame) -> Transform:
    if step.threshold is None:
        return _identity
    rare_lookup = Lookup.of(
        _sum_category_counts(counts).where(
            f"n < {literal(float(int(step.threshold)))}"
        ),
        "category",
        "TRUE",
    )

    def replace_rare_values(rows: DataFrame, column: str) -> DataFrame:
        flagged_df = rare_lookup.attach(rows, quoted(column), "_is_rare")
        return with_columns(
            flagged_df, {column: f"IF(_is_rare, {literal(OTHER)}, {quoted(column)})"}
        ).drop("_is_rare")

    return replace_rare_values


def _map_values(step: Step, counts: DataFrame) -> Transform:
    if step.mapping is None:
        return _identity
    entries = ", ".join(
        f"{literal(old)}, {literal(new)}" for old, new in step.mapping.items()
    )
    return _make_sql_transform(
        lambda x: f"try_element_at(CAST(map({entries}) AS MAP<STRING, STRING>), {x})"
    )


def _replace_value(step: Step, counts: DataFrame) -> Transform:
    if step.mapping is None:
        return _identity
    old = literal(step.mapping.get("from"))
    new = literal(step.mapping.get("to"))
    return _make_sql_transform(lambda x: f"IF({x} <=> {old}, {new}, {x})")


CATEGORY_ACTIONS: dict[str, Callable[[Step, DataFrame], Transform]] = {
    "drop": lambda step, counts: _make_sql_transform(lambda x: "NULL"),
    "astype_category": lambda step, counts: _identity,
    "fillna_const": lambda step, counts: _fill(step.value1),
    "fillna_mode": _fill_mode,
    "rare_to_other": _merge_rare,
    "map_json": _map_values,
    "replace_value": _replace_value,
}


@dataclass(frozen=True)
class CategoryCleaner:
    """An ordered sequence of fitted transforms for each categorical column."""

    edits: Mapping[str, Sequence[Transform]]

    @classmethod
    def fit(
        cls, train: DataFrame, steps: Mapping[str, Sequence[Step]]
    ) -> CategoryCleaner:
        columns_to_fit = [column for column in steps if steps[column]]
        all_counts = (
            materialize(count_categories(train, columns_to_fit))
            if columns_to_fit
            else None
        )

        def fit_column(column: str) -> list[Transform]:
            counts = all_counts.where(f"feature = {literal(column)}").selectExpr(
                "category AS id", "category", "n"
            )
            transforms = []
            for step in steps[column]:
                transforms.append(CATEGORY_ACTIONS[step.op](step, counts))
                counts = transforms[-1](counts, "category")
            return transforms

        fitted_transforms = dict(
            zip(
                columns_to_fit,
                parallel_map(train.sparkSession, fit_column, columns_to_fit),
            )
        )
        return cls({column: fitted_transforms.get(column, []) for column in steps})

    def transform(self, rows: DataFrame) -> DataFrame:
        """Cast the columns to strings and apply their transforms. Booleans are cast to 'true' or 'false'."""
        rows = with_columns(
            rows, {column: category_string_expr(column) for column in self.edits}
        )
        for column, transforms in self.edits.items():
            for transform_fn in transforms:
                rows = transform_fn(rows, column)
        return rows
