"""Cleaning actions and fitting logic for numeric columns.

An action converts a step to a transform: a function that maps a column's SQL expression to a new
expression. Actions that need statistics computed from the data return a `DeferredTransform`
instead. Register new actions in `NUMERIC_ACTIONS`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame

from clickframe.functions.numbers import clip, finite
from clickframe.functions.sql import literal, quoted
from clickframe.operators.quantiles import exact_quantiles
from clickframe.operators.reshape import aggregate, melt_numeric_columns, with_columns
from clickframe.plans.statistics import SHIFT_MARGIN, Statistics
from clickframe.plans.steps import Step
from clickframe.plans.tails import TailBounds
from clickframe.runtime import run_concurrently

Transform = Callable[[str], str]
ColumnStats = Mapping[str, float]


@dataclass(frozen=True)
class DeferredTransform:
    """A transform that depends on column statistics computed after the preceding steps are applied.

    `wanted` is 'mean', 'min' or a list of quantiles. A column with no values is left unchanged.
    """

    wanted: str | Sequence[float]
    edit: Callable[..., Transform]


def _identity(x: str) -> str:
    return x


def _fill(value: float) -> Transform:
    return lambda x: f"coalesce({x}, {literal(value)})"


def _clip(low: float | None, high: float | None) -> Transform:
    return lambda x: clip(x, low, high)


def _log(shift: float) -> Transform:
    return lambda x: f"log1p({clip(f'({x} + {literal(shift)})', 0.0, None)})"


def _fill_mean(step: Step, stats: ColumnStats) -> Transform | DeferredTransform:
    return (
        _fill(stats["mean_value"])
        if "mean_value" in stats
        else DeferredTransform("mean", _fill)
    )


def _fill_median(step: Step, stats: ColumnStats) -> Transform | DeferredTransform:
    return (
        _fill(stats["median_value"])
        if "median_value" in stats
        else DeferredTransform([0.5], _fill)
    )


def _winsorize(step: Step, stats: ColumnStats) -> Transform | DeferredTransform:
    low, high = step.number1, step.value2
    if low is None or high is None:
        return _identity
    scale = 100 if max(low, high) > 1 else 1
    return DeferredTransform(
        [min(max(low / scale, 0.0), 0.5), min(max(high / scale, 0.5), 1.0)], _clip
    )


def _winsorize_by_stats(step: Step, stats: ColumnStats) -> Transform:
    bounds = TailBounds.of(stats)
    return _clip(bounds.lower_bound, bounds.upper_bound)


def _shifted_log(step: Step, stats: ColumnStats) -> Transform:
    if step.number1 is not None:
        return _log(step.number1)
    min_value = stats.get("min_value", 0.0)
    return _log(SHIFT_MARGIN - min_value if min_value < 0 else 0.0)


def _stateless_action(
    transform_fn: Transform | DeferredTransform,
) -> Callable[[Step, ColumnStats], Transform | DeferredTransform]:
    return lambda step, stats: transform_fn


NUMERIC_ACTIONS: dict[
    str, Callable[[Step, ColumnStats], Transform | DeferredTransform]
] = {
    "drop": _stateless_action(lambda x: "double(NULL)"),
    "fillna_const": lambda step, stats: _fill(step.number1 or 0.0),
    "fillna_mean": _fill_mean,
    "fillna_median": _fill_median,
    "clip": lambda step, stats: _clip(step.number1, step.value2),
    "winsorize": _winsorize,
    "winsorize_stats": _winsorize_by_stats,
    "astype_int16_safe": _stateless_action(
        lambda x: f"double(int(least(greatest(coalesce({x}, -1), -32768), 32767)))"
    ),
    "astype_float32": _stateless_action(lambda x: f"double(float({x}))"),
    "drop_if_negative": _stateless_action(lambda x: f"IF({x} < 0, NULL, {x})"),
    "log1p": _stateless_action(
        DeferredTransform("min", lambda min_value: _log(max(0.0, -min_value)))
    ),
    "slog1p": _stateless_action(lambda x: f"signum({x}) * log1p(abs({x}))"),
    "log1p_shift": _shifted_log,
}


def _apply_transforms(
    df: DataFrame, transforms: Mapping[str, Sequence[Transform]]
) -> DataFrame:
    """Apply transforms with one projection per chain depth to avoid duplicating earlier expressions."""
    chains = {column: [finite, *chain] for column, chain in transforms.items()}
    for depth in range(max(map(len, chains.values()), default=0)):
        df = with_columns(
            df,
            {
                c: chain[depth](quoted(c))
                for c, chain in chains.items()
                if depth < len(chain)
            },
        )
    return df


def _fit_deferred_transforms(
    train: DataFrame, deferred: Mapping[str, DeferredTransform]
) -> dict[str, Transform]:
    """Fit one deferred transform per column, sharing scans across all columns."""

    def fit_from_aggregates() -> dict[str, Transform]:
        columns = [
            column for column, spec in deferred.items() if isinstance(spec.wanted, str)
        ]
        if not columns:
            return {}
        stats_df = aggregate(
            melt_numeric_columns(train, columns),
            ["feature_no"],
            mean="avg(value)",
            min="min(value)",
        )
        stats_by_column = {columns[row.feature_no]: row for row in stats_df.collect()}
        return {
            c: deferred[c].edit(row[deferred[c].wanted])
            for c, row in stats_by_column.items()
        }

    def fit_from_quantiles() -> dict[str, Transform]:
        columns = [
            column
            for column, spec in deferred.items()
            if not isinstance(spec.wanted, str)
        ]
        probabilities = sorted(
            {q for column in columns for q in deferred[column].wanted}
        )
        quantiles_by_column = {
            c: dict(zip(probabilities, values))
            for c, values in exact_quantiles(train, columns, probabilities).items()
        }
        return {
            c: deferred[c].edit(*[quantiles[q] for q in deferred[c].wanted])
            for c, quantiles in quantiles_by_column.items()
        }

    aggregate_transforms, quantile_transforms = run_concurrently(
        train.sparkSession, fit_from_aggregates, fit_from_quantiles
    )
    return (
        dict.fromkeys(deferred, _identity) | aggregate_transforms | quantile_transforms
    )


@dataclass(frozen=True)
class NumericCleaner:
    """An ordered sequence of fitted transforms for each numeric column."""

    edits: Mapping[str, Sequence[Transform]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        steps: Mapping[str, Sequence[Step]],
        statistics: Statistics,
    ) -> NumericCleaner:
        """Fit in passes, each resolving the next deferred transform of every column that has one."""
        chains = {
            column: [
                NUMERIC_ACTIONS[step.op](step, statistics.get(column, {}))
                for step in column_steps
            ]
            for column, column_steps in steps.items()
        }
        while True:
            resolved = {
                column: list(takewhile(callable, chain))
                for column, chain in chains.items()
            }
            resolved = {
                column: transforms
                for column, transforms in resolved.items()
                if len(transforms) < len(chains[column])
            }
            if not resolved:
                return cls(chains)
            deferred = {
                column: chains[column][len(transforms)]
                for column, transforms in resolved.items()
            }
            for column, transform_fn in _fit_deferred_transforms(
                _apply_transforms(train, resolved), deferred
            ).items():
                chains[column][len(resolved[column])] = transform_fn

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace NaN and infinities with null, apply the transforms in double precision, and cast to float."""
        return with_columns(
            _apply_transforms(df, self.edits),
            {column: f"float({quoted(column)})" for column in self.edits},
        )
