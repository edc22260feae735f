"""Typed cleaning plans, which make all features numeric using column types and fixed category lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickframe.columns import (
    get_categorical_columns,
    get_boolean_columns,
    get_numeric_columns,
)
from clickframe.functions.numbers import clip, finite, parse_decimal
from clickframe.functions.sql import literal, is_in, quoted
from clickframe.operators.categories import (
    build_dictionary_entries,
    apply_ordinal_encoding,
)
from clickframe.operators.lookup import CategoryMap
from clickframe.operators.reshape import aggregate, create_literal_df, with_columns
from clickframe.sources.outputs import OutputFolder

# A numeric column's fill value, lower bound and upper bound. None disables that part of the rule.
Rule = Sequence[float | None]


@dataclass(frozen=True)
class TypedCleaner:
    """A fitted typed plan with fixed category codes, so all batch and streaming inputs are encoded consistently."""

    rules: Mapping[str, Rule]
    flags: Sequence[str]
    codes: CategoryMap

    @classmethod
    def fit(
        cls, train: DataFrame, plan: DataFrame, category_maps: DataFrame
    ) -> TypedCleaner:
        """Fit using each column's last plan row. Categorical columns with no value list get codes from `train`."""
        last_plan_rows = aggregate(
            plan.where(is_in("feature", train.columns)),
            ["feature"],
            line="max_by(struct(*), line_no)",
        )
        plan_by_column = dict(last_plan_rows.collect())
        categorical_columns = get_categorical_columns(train)
        paths = {
            c: plan_by_column[c].category_map_path
            for c in categorical_columns
            if c in plan_by_column and plan_by_column[c].category_map_path
        }
        value_lists = _parse_value_lists(
            category_maps,
            {column: path.rsplit("/", 1)[-1] for column, path in paths.items()},
        )
        mapped_columns = {
            row.feature for row in value_lists.select("feature").collect()
        }

        positions = value_lists.selectExpr(
            "feature", "posexplode(texts) AS (place, category)"
        ).where("category IS NOT NULL")
        entries = aggregate(positions, ["feature", "category"], value="min(place)")
        if unmapped_columns := [
            column for column in categorical_columns if column not in mapped_columns
        ]:
            entries = entries.unionByName(
                build_dictionary_entries(train, unmapped_columns)
            )
        rules = {
            column: _parse_rule(plan_by_column.get(column))
            for column in get_numeric_columns(train)
        }
        return cls(
            rules,
            get_boolean_columns(train),
            CategoryMap.of(entries, categorical_columns).expecting_rows_like(train),
        )

    def save(self, folder: OutputFolder) -> None:
        folder.write_table("codes", self.codes.table)
        folder.write_json(
            "typed_plan.json",
            {
                "rules": self.rules,
                "flags": self.flags,
                "categories": self.codes.hot_hashes,
            },
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> TypedCleaner | None:
        """Load the cleaner saved in `folder`, or return None if it is missing or incomplete."""
        if not (metadata := folder.read_json_if_complete("typed_plan.json")):
            return None
        codes = CategoryMap.of(folder.read_table("codes"), list(metadata["categories"]))
        return cls(
            metadata["rules"],
            metadata["flags"],
            codes.expecting(metadata["categories"]),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        flag_exprs = {
            column: f"tinyint({quoted(column)} <=> TRUE)" for column in self.flags
        }
        fill_exprs = {
            c: f"coalesce({finite(quoted(c))}, {literal(fill_value)})"
            for c, (fill_value, _, _) in self.rules.items()
        }
        clip_exprs = {
            c: f"float({clip(quoted(c), low, high)})"
            for c, (_, low, high) in self.rules.items()
        }
        return with_columns(
            with_columns(
                apply_ordinal_encoding(df, self.codes), flag_exprs | fill_exprs
            ),
            clip_exprs,
        )


def _parse_rule(row: Row | None) -> Rule:
    if row is None:
        return None, None, None
    if row.src_type != "numeric":
        return 0.0, None, None
    return (
        parse_decimal(row.fillna_value) or 0.0,
        parse_decimal(row.clip_low),
        parse_decimal(row.clip_high),
    )


def _parse_value_lists(
    category_maps: DataFrame, file_names: Mapping[str, str]
) -> DataFrame:
    """Return `feature` and `texts` for each column whose file contains valid JSON with a "values" list."""
    feature_files = create_literal_df(
        category_maps.sparkSession,
        list(file_names.items()),
        "feature string, file_name string",
    )
    options = "map('allowSingleQuotes', 'false')"
    parsed_df = category_maps.join(F.broadcast(feature_files), "file_name").selectExpr(
        "feature",
        "json_object_keys(json_text) IS NOT NULL AS is_complete",
        f"from_json(json_text, '`values` ARRAY<STRING>', {options}).`values` AS texts",
    )
    return parsed_df.where("is_complete AND texts IS NOT NULL")
