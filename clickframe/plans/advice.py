"""Derive cleaning steps from a profiler's per-column advice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickframe.functions.numbers import decimal_number, finite, trim_whitespace
from clickframe.functions.sql import is_in
from clickframe.operators.ordering import numbered

# Advice values parsed as true, and strategy values that disable imputation.
TRUTHY_STRINGS = ("true", "yes", "y", "t")
NO_FILL_STRINGS = ("", "none", "nan", "skip")


def parse_advice_steps(advice: DataFrame) -> DataFrame:
    """Expand each advice row into a drop step, or optional clip and fill steps.

    Step order is given by `line_no`, then `place`.
    """
    normalized_df = advice.where("feature IS NOT NULL").selectExpr(
        "line_no",
        f"{trim_whitespace('feature')} AS feature",
        f"lower({trim_whitespace('drop_recommended')}) AS verdict",
        f"coalesce(lower({trim_whitespace('impute_strategy')}), '') AS strategy",
        *[
            f"{finite(name)} AS {name}"
            for name in ("min_value", "max_value", "clip_lower", "clip_upper")
        ],
    )

    def step_expr(op: str, value1: str = "NULL", value2: str = "NULL") -> str:
        return f"struct('{op}' AS op, double({value1}) AS value1, double({value2}) AS value2)"

    should_drop = (
        f"{is_in('verdict', TRUTHY_STRINGS)} OR {decimal_number('verdict')} != 0"
    )
    clip_expr = f"IF(coalesce(clip_lower, clip_upper) IS NULL, NULL, {step_expr('clip', 'clip_lower', 'clip_upper')})"
    constant_expr = f"coalesce({decimal_number('substr(strategy, 7)')}, 0)"
    fill_expr = f"""CASE WHEN {is_in("strategy", NO_FILL_STRINGS)} THEN NULL
                    WHEN strategy = 'mean' THEN {step_expr("fillna_mean")}
                    WHEN strategy IN ('mode', 'most_frequent') THEN {step_expr("fillna_mode")}
                    WHEN strategy IN ('zero', '0') THEN {step_expr("fillna_const", "0")}
                    WHEN startswith(strategy, 'const:') THEN {step_expr("fillna_const", constant_expr)}
                    WHEN strategy = 'min' THEN {step_expr("fillna_const", "min_value")}
                    WHEN strategy = 'max' THEN {step_expr("fillna_const", "max_value")}
                    ELSE {step_expr("fillna_median")} END"""
    steps = f"IF({should_drop}, array({step_expr('drop')}), array_compact(array({clip_expr}, {fill_expr})))"
    return normalized_df.selectExpr(
        "line_no", "feature", f"posexplode({steps}) AS (place, step)"
    ).select("line_no", "place", "feature", "step.*")


def steps_from_advice(advice: DataFrame) -> DataFrame:
    """Convert profiler advice to a cleaning plan with steps numbered from 1."""
    steps = numbered(parse_advice_steps(advice), ["line_no", "place"], "step_no").rows
    return steps.selectExpr(
        "int(step_no) AS step_no", "line_no", "feature", "op", "value1", "value2"
    )
