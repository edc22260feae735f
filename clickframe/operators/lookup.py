"""Key-value lookup joins that handle large tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.sql import literal, is_in, quoted
from clickframe.operators.reshape import aggregate, category_string_expr, with_columns
from clickframe.runtime import materialize

BROADCAST_BYTES_CONF_KEY = "spark.clickframe.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

HOT_KEY_FRACTION = 0.001
NUM_SALT_BUCKETS = 512

# Conservative estimate of a table's in-memory size: keys and values as strings, plus hash table overhead.
_ESTIMATED_BYTES_EXPR = "coalesce(sum(112L + octet_length(concat_ws('', CAST(key AS STRING), CAST(value AS STRING)))), 0)"


@dataclass(frozen=True)
class Lookup:
    """A checkpointed table mapping each unique `key` to a `value`, with a size estimate. Null is a valid key.

    `hot_hashes` holds the hashes of the hot keys in the data the lookup was fitted on.
    """

    entries: DataFrame
    size_in_bytes: int
    hot_hashes: Sequence[int] = ()

    @classmethod
    def of(cls, df: DataFrame, key_expr: str, value_expr: str) -> Lookup:
        entries_df = materialize(
            df.selectExpr(f"{key_expr} AS key", f"{value_expr} AS value")
        )
        return cls(entries_df, entries_df.selectExpr(_ESTIMATED_BYTES_EXPR).first()[0])

    @property
    def is_small(self) -> bool:
        broadcast_threshold = self.entries.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_in_bytes <= int(broadcast_threshold)

    def attach(
        self,
        df: DataFrame,
        key_expr: str,
        output_column: str,
        spread_by: str = "id",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Left join on `key_expr` and add the lookup value as `output_column`, null for unmatched rows.

        Small lookups are broadcast. Large ones use a sort-merge join, with hot keys salted by
        `spread_by` to distribute their rows across tasks. Pass `keys_from` to detect hot keys in a
        DataFrame that has the same keys but is cheaper to scan than `df`. Streaming input cannot be
        scanned in advance, so it uses the precomputed `hot_hashes`.
        """
        entries_df = self.entries.selectExpr(
            "key AS _key", f"value AS {quoted(output_column)}"
        )
        join_condition = f"{key_expr} <=> _key"
        if self.is_small:
            return df.join(
                F.broadcast(entries_df), F.expr(join_condition), "left"
            ).drop("_key")

        hot_hashes = (
            self.hot_hashes
            if df.isStreaming
            else _find_hot_key_hashes(keys_from or df, key_expr)
        )
        num_salts_expr = (
            f"IF({is_in('xxhash64(_key)', hot_hashes)}, {NUM_SALT_BUCKETS}, 1)"
        )
        salted_df = entries_df.selectExpr(
            "*", f"explode(sequence(0L, {num_salts_expr} - 1)) AS _salt"
        )
        salt_expr = f"IF({is_in(f'xxhash64({key_expr})', hot_hashes)}, pmod(xxhash64({spread_by}), {NUM_SALT_BUCKETS}), 0)"
        joined_df = df.join(
            salted_df.hint("merge"),
            F.expr(f"{join_condition} AND {salt_expr} = _salt"),
            "left",
        )
        return joined_df.drop("_key", "_salt")


def _find_hot_key_hashes(df: DataFrame, key_expr: str) -> list[int]:
    """Return the hashes of all keys that occur in at least HOT_KEY_FRACTION of the rows.

    The result may include false positives, but has at most 1 / HOT_KEY_FRACTION entries.
    """
    return (
        df.selectExpr(f"xxhash64({key_expr}) AS hash")
        .freqItems(["hash"], HOT_KEY_FRACTION)
        .first()[0]
    )


@dataclass(frozen=True)
class CategoryMap:
    """One lookup per categorical column, stored in a single table of `feature`, `category`, `value`.

    If `missing` is set, it is used as the lookup key for null categories.
    """

    table: DataFrame
    lookups: Mapping[str, Lookup]
    missing: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], missing: str | None = None
    ) -> CategoryMap:
        df = materialize(df.select("feature", "category", "value"))
        entries_df = df.withColumnRenamed("category", "key")
        sizes = dict(
            aggregate(entries_df, ["feature"], size=_ESTIMATED_BYTES_EXPR).collect()
        )
        lookups = {
            c: Lookup(entries_df.where(f"feature = {literal(c)}"), sizes.get(c, 0))
            for c in columns
        }
        return cls(df, lookups, missing)

    @property
    def hot_hashes(self) -> dict[str, list[int]]:
        return {
            column: list(lookup.hot_hashes) for column, lookup in self.lookups.items()
        }

    def expecting(self, hot_hashes: Mapping[str, Sequence[int]]) -> CategoryMap:
        """Return a copy that uses the given hot key hashes to salt streaming joins."""
        lookups = {
            c: replace(lookup, hot_hashes=hot_hashes.get(c, ()))
            for c, lookup in self.lookups.items()
        }
        return replace(self, lookups=lookups)

    def expecting_rows_like(self, train_df: DataFrame) -> CategoryMap:
        """Return a copy with hot keys detected in `train_df` for the lookups too large to broadcast."""
        large_lookup_columns = [
            column for column, lookup in self.lookups.items() if not lookup.is_small
        ]
        return self.expecting(
            {
                c: _find_hot_key_hashes(train_df, category_string_expr(c, self.missing))
                for c in large_lookup_columns
            }
        )

    def encode(
        self, df: DataFrame, expr_builders: Mapping[str, Callable[[str], str]]
    ) -> DataFrame:
        """Set `<column><suffix>` to `build_expr(value)` for each `suffix: build_expr` in `expr_builders`.

        The lookup value is null for unknown categories.
        """
        joined_df = df
        value_columns = {column: f"_found_{i}" for i, column in enumerate(self.lookups)}
        for column, lookup in self.lookups.items():
            joined_df = lookup.attach(
                joined_df,
                category_string_expr(column, self.missing),
                value_columns[column],
                keys_from=df,
            )
        output_exprs = {
            c + suffix: build_expr(value)
            for suffix, build_expr in expr_builders.items()
            for c, value in value_columns.items()
        }
        return with_columns(joined_df, output_exprs).drop(*value_columns.values())
