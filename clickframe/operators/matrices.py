"""Row-wise conversions of impression columns into model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickframe.columns import (
    HOUR_COLUMN_NAMES,
    WEEKDAY_COLUMN_NAMES,
    get_categorical_columns,
    get_feature_types,
    find_first_column,
    get_integer_columns,
    require_columns,
)
from clickframe.functions.numbers import to_bounded_float
from clickframe.functions.sql import array_of, literal, quoted
from clickframe.operators.categories import UNKNOWN_CODE, fit_dictionary
from clickframe.operators.lookup import CategoryMap
from clickframe.operators.reshape import finite_double_exprs, with_columns
from clickframe.operators.schema import MAX_USABLE_MAGNITUDE
from clickframe.sources.outputs import OutputFolder

# Cyclic time features, each mapped to its candidate column names and its period.
CYCLES = {"hour": (HOUR_COLUMN_NAMES, 24), "dow": (WEEKDAY_COLUMN_NAMES, 7)}
CYCLIC_COLUMNS = tuple(
    f"{trig_func}_{cycle}" for cycle in CYCLES for trig_func in ("sin", "cos")
)


def with_cyclic_time(df: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of the hour and weekday columns, where present."""
    cyclic_exprs = {}
    for cycle, (candidate_names, period) in CYCLES.items():
        if column := find_first_column(df, candidate_names):
            (value_expr,) = finite_double_exprs(df, [column])
            angle_expr = f"2 * pi() * pmod({value_expr}, {period}) / {period}"
            cyclic_exprs |= {
                f"{trig_func}_{cycle}": f"float({trig_func}({angle_expr}))"
                for trig_func in ("sin", "cos")
            }
    return with_columns(df, cyclic_exprs)


def get_fill_values(df: DataFrame) -> dict[str, float]:
    """Return each feature's fill value for missing data: -1 for categorical and integer features, otherwise 0."""
    integer_columns = get_integer_columns(df)
    return {
        name: float(
            UNKNOWN_CODE
            if feature_type == "categorical" or name in integer_columns
            else 0
        )
        for name, feature_type in get_feature_types(df).items()
    }


def narrow_types(df: DataFrame) -> DataFrame:
    """Downcast booleans to bytes and non-integer numerics to 32-bit floats.

    Missing values are filled as in `get_fill_values`.
    """
    integer_columns = get_integer_columns(df)
    narrowed_exprs = {}
    for name, feature_type in get_feature_types(df).items():
        if feature_type == "boolean":
            narrowed_exprs[name] = f"tinyint({quoted(name)} <=> TRUE)"
        elif name in integer_columns:
            narrowed_exprs[name] = f"coalesce({quoted(name)}, {UNKNOWN_CODE})"
        elif feature_type == "numeric":
            narrowed_exprs[name] = to_bounded_float(quoted(name))
    return with_columns(df, narrowed_exprs)


@dataclass(frozen=True)
class FeatureEncoder:
    """Assembles raw features into one vector, sorted by name, using category codes fitted on the training set."""

    fills: Mapping[str, float]
    codes: CategoryMap

    @classmethod
    def fit(cls, train_df: DataFrame) -> FeatureEncoder:
        codes = fit_dictionary(
            train_df, get_categorical_columns(train_df)
        ).expecting_rows_like(train_df)
        return cls(dict(sorted(get_fill_values(train_df).items())), codes)

    def save(self, folder: OutputFolder) -> None:
        folder.write_table("codes", self.codes.table)
        folder.write_json(
            "features.json", {"fills": self.fills, "categories": self.codes.hot_hashes}
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> FeatureEncoder:
        metadata = folder.read_json("features.json")
        codes = CategoryMap.of(folder.read_table("codes"), list(metadata["categories"]))
        return cls(metadata["fills"], codes.expecting(metadata["categories"]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector column."""
        require_columns(df, self.fills, "the table to encode")
        code_columns = {column: f"{column}_code" for column in self.codes.lookups}
        vector_expr = array_of(
            (
                to_bounded_float(quoted(code_columns.get(c, c)), fill_value)
                for c, fill_value in self.fills.items()
            ),
            "FLOAT",
        )
        return with_columns(
            self.codes.encode(df, {"_code": str}), {"features": vector_expr}
        ).drop(*code_columns.values())


def with_sanitized_vector(
    df: DataFrame, columns: Sequence[str], limit: float = MAX_USABLE_MAGNITUDE
) -> DataFrame:
    """Add a `features` vector for neural models, with each column as a finite float clipped to +/-`limit`.

    `n_replaced` counts the missing or invalid values replaced with 0, and `n_clipped` the clipped values.
    """
    temp_columns = [f"_reading_{i}" for i in range(len(columns))]
    numeric_df = with_columns(
        df, dict(zip(temp_columns, finite_double_exprs(df, columns)))
    )
    bound = literal(limit)

    def count_where(condition: str) -> str:
        flags = array_of(
            (f"({condition.format(name)}) IS TRUE" for name in temp_columns), "BOOLEAN"
        )
        return f"size(array_remove({flags}, FALSE))"

    output_exprs = {
        "features": array_of(
            (
                f"float(least(greatest(coalesce({c}, 0), -{bound}), {bound}))"
                for c in temp_columns
            ),
            "FLOAT",
        ),
        "n_replaced": count_where("{} IS NULL"),
        "n_clipped": count_where("abs({}) > " + bound),
    }
    return with_columns(numeric_df, output_exprs).drop(*temp_columns)
