"""Top-k value counts per column, either exact or approximate with a bounded error."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickframe.columns import classify_data_type
from clickframe.functions.sql import array_of, quoted
from clickframe.operators.number_batches import Batches
from clickframe.operators.reshape import aggregate, feature_name_expr

EXCLUDED_COLUMNS = ("id", "event_time", "seq")

_BATCHES_PER_CHUNK = 32

# Takes column expressions and their shared SQL type; returns partial counts as `feature_no`, `value` and `n`.
CountFunction = Callable[[list[str], str], DataFrame]


def _get_top_values(table: DataFrame, k: int, count_fn: CountFunction) -> DataFrame:
    column_types = {
        field.name: classify_data_type(field.dataType)
        for field in table.schema
        if field.name not in EXCLUDED_COLUMNS
    }
    numeric_columns = [
        name for name, column_type in column_types.items() if column_type == "numeric"
    ]
    text_columns = [
        name for name, column_type in column_types.items() if column_type != "numeric"
    ]

    def count_values(
        columns: list[str], expr_template: str, sql_type: str, value_column: str
    ) -> DataFrame:
        partial_counts = count_fn(
            [expr_template.format(quoted(column)) for column in columns], sql_type
        )
        totals = aggregate(partial_counts, ["feature_no", "value"], n="sum(n)")
        return totals.selectExpr(
            f"{feature_name_expr(columns)} AS feature", f"value AS {value_column}", "n"
        )

    # Adding zero normalizes -0.0 to 0.0.
    counts = count_values(
        text_columns, "string({})", "STRING", "text_value"
    ).unionByName(
        count_values(
            numeric_columns, "nanvl(double({}), NULL) + 0D", "DOUBLE", "num_value"
        ),
        allowMissingColumns=True,
    )
    # Filtering on the rank lets Spark keep only each task's local top k before shuffling by feature.
    rank = "row_number() OVER (PARTITION BY feature ORDER BY n DESC, text_value NULLS LAST, num_value NULLS LAST)"
    return counts.selectExpr(
        "feature", f"{rank} AS rank_no", "text_value", "num_value", "n"
    ).where(f"rank_no <= {k}")


def top_values(table: DataFrame, k: int = 20) -> DataFrame:
    """Return each column's `k` most frequent values with exact counts. Nulls are included; NaN counts as null."""

    def count_exact(exprs: list[str], sql_type: str) -> DataFrame:
        return table.selectExpr(
            f"posexplode({array_of(exprs, sql_type)}) AS (feature_no, value)", "1 AS n"
        )

    return _get_top_values(table, k, count_exact)


def approx_top_values(
    table: DataFrame, k: int = 20, error: float = 1 / 20_000
) -> DataFrame:
    """Approximate `top_values` without shuffling rare values.

    Each task counts its rows in chunks and emits only values whose relative frequency in a chunk
    exceeds `error`. Counts are underestimated by at most `error` times the total row count.
    """

    def count_frequent_values(batches: Batches) -> Batches:
        for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
            for feature_no, column in enumerate(chunk.columns):
                counts = column.value_counts()
                values, n = counts.filter(
                    pc.greater(counts.field("counts"), error * len(chunk))
                ).flatten()
                feature_nos = pa.repeat(pa.scalar(feature_no, pa.int32()), len(n))
                yield pa.record_batch(
                    [feature_nos, values, n], ["feature_no", "value", "n"]
                )

    def count_approx(exprs: list[str], sql_type: str) -> DataFrame:
        projected_df = table.selectExpr(
            *[f"{expr} AS _{i}" for i, expr in enumerate(exprs)]
        )
        return projected_df.mapInArrow(
            count_frequent_values, f"feature_no int, value {sql_type}, n long"
        )

    return _get_top_values(table, k, count_approx)
