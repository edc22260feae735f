"""Stateful streaming aggregations that persist running counts as training files arrive.

Every `BATCHES_PER_SNAPSHOT` micro-batches, a full snapshot of the totals is written to a new directory.
Batches in between append only updated totals, so readers need only the latest directory. Totals never
decrease, so the current value of a key is its maximum and replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickframe.columns import match_columns
from clickframe.functions.sequences import token
from clickframe.functions.sql import is_in
from clickframe.operators.enrichment import ENRICHED_CATEGORIES
from clickframe.operators.reshape import aggregate, create_literal_df
from clickframe.operators.sequence_stats import explode_raw_tokens, vocabulary
from clickframe.operators.target_encoding import fold_counts
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.storage import StoragePath
from clickframe.streaming.files import FILES_PER_BATCH, Sink, arriving_files

BATCHES_PER_SNAPSHOT = 16

_TOTALS = "totals"
_COUNTS = ("n", "n_clicks")


def read_current_totals(spark: SparkSession, output: str) -> DataFrame | None:
    """Return the latest persisted totals, or None if there are none. Safe to call while the job is running."""
    folder = OutputFolder(spark, output)
    snapshot_names = (
        StoragePath(spark, folder.path(_TOTALS)).names() if folder.has(_TOTALS) else []
    )
    latest_snapshot = next(
        (
            name
            for name in reversed(snapshot_names)
            if folder.child(_TOTALS).has_tables(name)
        ),
        None,
    )
    return latest_snapshot and _aggregate_max_counts(
        folder.child(_TOTALS).read_table(latest_snapshot)
    )


def _aggregate_max_counts(df: DataFrame) -> DataFrame:
    group_keys = [column for column in df.columns if column not in _COUNTS]
    return aggregate(
        df,
        group_keys,
        **{column: f"max({column})" for column in _COUNTS if column in df.columns},
    )


def _write_running_totals(
    folder: OutputFolder, totals_df: DataFrame, every: str | None
) -> DataFrame:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_name = (
            f"{_TOTALS}/from-batch-{batch_id - batch_id % BATCHES_PER_SNAPSHOT:012d}"
        )
        if not folder.has_tables(snapshot_name) and (
            previous_df := read_current_totals(batch_df.sparkSession, folder.root)
        ):
            batch_df = _aggregate_max_counts(batch_df.unionByName(previous_df))
        batch_df.write.parquet(folder.path(snapshot_name), mode="append")

    Sink(folder, _TOTALS, every).run(
        totals_df.writeStream.outputMode("update").foreachBatch(write_batch)
    )
    return read_current_totals(folder.spark, folder.root) or create_literal_df(
        folder.spark, [], totals_df.schema
    )


def count_arriving_categories(
    spark: SparkSession,
    source: str,
    output: str,
    categories: Sequence[str] = ENRICHED_CATEGORIES,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running row and click counts per category value and fold."""
    folder = OutputFolder.claim(spark, output)
    stream_df = arriving_files(folder, source, files_per_batch)
    return _write_running_totals(
        folder,
        fold_counts(stream_df, match_columns(stream_df.columns, categories)),
        every,
    )


def count_arriving_tokens(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running token counts and flag the tokens in the current vocabulary."""
    folder = OutputFolder.claim(spark, output)
    tokens_df = explode_raw_tokens(
        arriving_files(folder, source, files_per_batch)
    ).selectExpr(f"{token('piece')} AS token")
    counts_df = _write_running_totals(
        folder, aggregate(tokens_df, ["token"], n="count(token)").where("n > 0"), every
    )
    return counts_df.selectExpr(
        "*", f"{is_in('token', vocabulary(counts_df))} AS in_vocabulary"
    )
