"""Cleaning step definition and validation rules."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from clickframe.functions.numbers import parse_decimal, trim_whitespace
from clickframe.functions.sql import is_in


@dataclass(frozen=True)
class Step:
    """A cleaning action applied to a single column. Missing or invalid arguments are None."""

    feature: str
    op: str
    value1: str | None = None
    value2: float | None = None
    threshold: float | None = None
    params: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> Step:
        """Build a step from a row. For derived steps, `number1` becomes `value1` in plain decimal notation."""
        value1 = (
            row.value1
            if row.number1 is None
            else np.format_float_positional(row.number1, trim="0")
        )
        numeric_args = [
            x if x is not None and math.isfinite(x) else None
            for x in (row.value2, row.threshold)
        ]
        return cls(row.feature, row.op, value1, *numeric_args, row.params)

    @property
    def number1(self) -> float | None:
        return parse_decimal(self.value1)

    @property
    def mapping(self) -> dict[str, str | None] | None:
        """The parsed `params`, or None if it is not a JSON object with only string or null values."""
        try:
            parsed = json.loads(self.params or "")
        except json.JSONDecodeError:
            return None
        is_valid = isinstance(parsed, dict) and all(
            v is None or isinstance(v, str) for v in parsed.values()
        )
        return parsed if is_valid else None


def normalize_steps(steps: DataFrame) -> DataFrame:
    """Trim `feature`, and trim and lower-case `op`."""
    return steps.selectExpr(
        "* EXCEPT (feature, op)",
        f"{trim_whitespace('feature')} AS feature",
        f"lower({trim_whitespace('op')}) AS op",
    )


def with_status(
    steps: DataFrame,
    feature_types: Mapping[str, str],
    actions: Mapping[str, Collection[str]],
) -> DataFrame:
    """Add a `status` to each normalized step: 'run', or the first applicable skip reason.

    `feature_types` maps each column to its type, and `actions` maps each type to its supported actions.
    """
    is_supported = " OR ".join(
        f"{is_in('feature', [c for c in feature_types if feature_types[c] == feature_type])} AND {is_in('op', ops)}"
        for feature_type, ops in actions.items()
    )
    known_ops = sorted({op for ops in actions.values() for op in ops})
    status_expr = f"""CASE WHEN coalesce(feature, '') = '' OR coalesce(op, '') = '' THEN 'incomplete'
                      WHEN NOT {is_in("feature", feature_types)} THEN 'unknown_feature'
                      WHEN step_no > min(IF(op = 'drop', step_no, NULL)) OVER (PARTITION BY feature) THEN 'after_drop'
                      WHEN NOT {is_in("op", known_ops)} THEN 'unknown_op'
                      WHEN NOT ({is_supported}) THEN 'wrong_type'
                      ELSE 'run' END"""
    return steps.selectExpr("*", f"{status_expr} AS status")
