"""Smoothed target encoding of categorical columns, computed out of fold to prevent target leakage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.hashing import arithmetic_fold, md5_bucket
from clickframe.functions.numbers import LABEL
from clickframe.functions.sql import array_of, literal
from clickframe.operators.categories import MISSING, RARE, expand_rare_levels
from clickframe.operators.lookup import HOT_KEY_FRACTION, CategoryMap
from clickframe.operators.reshape import aggregate, melt_categories, with_columns
from clickframe.runtime import materialize, run_concurrently
from clickframe.sources.outputs import OutputFolder

_FOLD_RULES = {"arithmetic": arithmetic_fold, "md5": md5_bucket}


@dataclass(frozen=True)
class EncodingSettings:
    """Encoder settings. `smoothing` is the prior's weight in rows; categories below `min_count` are pooled."""

    smoothing: float
    min_count: int
    fold_rule: str
    missing: str | None
    folds: int = 5

    @property
    def fold(self) -> str:
        return _FOLD_RULES[self.fold_rule]("id", self.folds)


# Presets: strong smoothing with rare categories pooled into one level, and light smoothing without pooling.
POOLED_SETTINGS = EncodingSettings(
    smoothing=50.0, min_count=20, fold_rule="arithmetic", missing=MISSING
)
LIGHT_SMOOTHING_SETTINGS = EncodingSettings(
    smoothing=20.0, min_count=1, fold_rule="md5", missing=None
)


def fold_counts(
    train: DataFrame,
    columns: Sequence[str],
    settings: EncodingSettings = POOLED_SETTINGS,
) -> DataFrame:
    """Count rows and clicks per `feature`, `category` and `fold`. Supports batch and streaming input."""
    melted_df = melt_categories(
        train,
        columns,
        [f"{settings.fold} AS fold", f"{LABEL} AS label"],
        settings.missing,
    )
    return aggregate(
        melted_df, ["feature", "category", "fold"], n="count(*)", n_clicks="sum(label)"
    )


@dataclass(frozen=True)
class TargetEncoder:
    """A fitted target encoder, holding `totals` per level and fold and the `rare_values` pooled into one level."""

    columns: Sequence[str]
    settings: EncodingSettings
    prior: float
    totals: DataFrame
    rare_values: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        settings: EncodingSettings = POOLED_SETTINGS,
    ) -> TargetEncoder:
        counts, prior = run_concurrently(
            train.sparkSession,
            lambda: materialize(
                _with_level(fold_counts(train, columns, settings), settings.min_count)
            ),
            lambda: train.selectExpr(f"coalesce(avg({LABEL}), 0)").first()[0],
        )
        totals = aggregate(
            counts.selectExpr("feature", "level AS category", "fold", "n", "n_clicks"),
            ["feature", "category", "fold"],
            n="sum(n)",
            n_clicks="sum(n_clicks)",
        )
        rare_values = (
            counts.where("level != category").select("feature", "category").distinct()
        )
        return cls(list(columns), settings, prior, totals, rare_values)

    def describe(self) -> dict:
        return {
            "columns": list(self.columns),
            "prior": self.prior,
            "settings": asdict(self.settings),
        }

    def save(self, folder: OutputFolder) -> None:
        run_concurrently(
            folder.spark,
            lambda: folder.write_table("totals", self.totals),
            lambda: folder.write_table("rare_values", self.rare_values),
        )
        folder.write_json("encoder.json", self.describe())

    @classmethod
    def load(cls, folder: OutputFolder) -> TargetEncoder:
        metadata = folder.read_json("encoder.json")
        tables = folder.read_table("totals"), folder.read_table("rare_values")
        return cls(
            metadata["columns"],
            EncodingSettings(**metadata["settings"]),
            metadata["prior"],
            *tables,
        )

    def fold_totals(self) -> DataFrame:
        """Return the per-fold totals, adding each level's totals across all folds and the prior."""
        level_window = "(PARTITION BY feature, category)"
        return self.totals.selectExpr(
            "*",
            f"sum(n) OVER {level_window} AS total_n",
            f"sum(n_clicks) OVER {level_window} AS total_clicks",
            f"{literal(self.prior)} AS prior_rate",
        )

    @cached_property
    def rates(self) -> CategoryMap:
        """Map each category to its level's count `n` and `rates`: each out-of-fold rate, then the overall rate."""
        prior_weight = self.settings.smoothing
        rates_expr = array_of(
            f"""float((sum(IF(fold = {k}, 0, n_clicks)) + {literal(prior_weight * self.prior)})
                      / nullif(sum(IF(fold = {k}, 0, n)) + {literal(prior_weight)}, 0))"""
            for k in range(self.settings.folds + 1)
        )
        level_rates = aggregate(
            self.totals,
            ["feature", "category"],
            value=f"struct(sum(n) AS n, {rates_expr} AS rates)",
        )
        if self.settings.min_count > 1:
            level_rates = expand_rare_levels(level_rates, self.rare_values)
        rate_map = CategoryMap.of(level_rates, self.columns, self.settings.missing)
        all_small = all(lookup.is_small for lookup in rate_map.lookups.values())
        return rate_map if all_small else rate_map.expecting(self._hot_hashes())

    def _hot_hashes(self) -> dict[str, list[int]]:
        """Return each column's hot key hashes: levels with at least HOT_KEY_FRACTION of the training rows.

        A column has at most 1 / HOT_KEY_FRACTION such levels.
        """
        level_counts = aggregate(self.totals, ["feature", "category"], n="sum(n)")
        feature_counts = aggregate(self.totals, ["feature"], all_rows="sum(n)")
        hot_keys = level_counts.join(F.broadcast(feature_counts), "feature").where(
            f"n >= {HOT_KEY_FRACTION} * all_rows"
        )
        return dict(
            aggregate(
                hot_keys, ["feature"], hashes="collect_list(xxhash64(category))"
            ).collect()
        )

    def save_full_map(self, folder: OutputFolder) -> None:
        """Save the per-category rates used to encode non-training rows, along with the prior and smoothing."""
        rates = self.rates.table.selectExpr(
            "feature", "category", f"value.rates[{self.settings.folds}] AS rate"
        )
        folder.write_table("click_rates", rates)
        folder.write_json("click_rates.json", self.describe())

    def transform(self, df: DataFrame, *, frequencies: bool = False) -> DataFrame:
        """Add `fold` and `<column>_te`. If `frequencies` is set, also add `<column>_freq` from the same joins.

        Rows whose `dataset` is 'train' are encoded out of fold. Other rows, or all rows if there is
        no `dataset` column, get a null fold and are encoded using the full training set.
        """
        is_train = "dataset = 'train'" if "dataset" in df.columns else "FALSE"
        df = with_columns(df, {"fold": f"IF({is_train}, {self.settings.fold}, NULL)"})
        rate_index = f"coalesce(fold, {self.settings.folds})"
        prior = f"float({literal(self.prior)})"
        outputs = (
            {"_freq": lambda level: f"float(coalesce({level}.n, 0))"}
            if frequencies
            else {}
        )
        return self.rates.encode(
            df,
            outputs
            | {"_te": lambda level: f"coalesce({level}.rates[{rate_index}], {prior})"},
        )


def _with_level(counts: DataFrame, min_count: int) -> DataFrame:
    """Add each category's `level`. Window partitions have one row per fold, so hot keys cause no skew."""
    is_rare = (
        f"sum(n) OVER (PARTITION BY feature, category) < {min_count}"
        if min_count > 1
        else "FALSE"
    )
    return counts.selectExpr("*", f"IF({is_rare}, {literal(RARE)}, category) AS level")
