"""Exact deduplication that handles heavy hitters separately to avoid skew.

A Misra-Gries summary finds candidate frequent digests. Their group sizes and winning rows are
computed exactly and broadcast, so their rows are resolved without a shuffle. Only the remaining
digests are shuffled, and none of them can account for more than 1 / (counters + 1) of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickframe.llm.documents import ROW_KEY, TEXT, deduplicate_groups, pack_rows
from clickframe.runtime import materialize, materialize_as_parquet

COUNTERS = 4096

# A single space is already normalized, and skipping it avoids most replacements.
_DIGEST = rf"unhex(sha2(regexp_replace({TEXT}, r'[\x20\x09-\x0D]{{2,}}|[\x09-\x0D]', ' '), 256))"


def find_exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null is treated as empty. Exactly one row per group is kept: the one with the smallest
    id (nulls last). If that row is itself duplicated, only one copy is kept.
    """
    digests_df = _compute_digests(docs)
    return _build_duplicate_groups(
        digests_df, find_heavy_hitters(digests_df, counters)
    ).selectExpr(
        "row_key.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return the rows `find_exact_copies` keeps. Heavy-hitter duplicates are dropped before any text is shuffled."""
    digests_df = _compute_digests(docs)
    heavy_hitters_df = find_heavy_hitters(digests_df, counters)
    joined_df = pack_rows(docs, f"{_DIGEST} AS digest").join(
        F.broadcast(heavy_hitters_df), "digest", "left"
    )
    prefiltered_df = joined_df.where("winner IS NULL OR row_key <=> winner").select(
        "row.*"
    )
    members_df = _build_duplicate_groups(digests_df, heavy_hitters_df).where(
        "group_size > 1 AND (NOT is_heavy OR row_key <=> winner)"
    )
    return deduplicate_groups(prefiltered_df, members_df)


def misra_gries(
    batches: Iterable[np.ndarray], counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `counters` values and counts, each undercounted by at most stream length / (counters + 1)."""
    values = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        values, inverse = np.unique(
            np.concatenate([values, batch]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.concatenate([counts, np.ones(len(batch))])
        ).astype(np.int64)
        if len(values) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
            values = values[counts > 0]
            counts = counts[counts > 0]
    return values, counts


def find_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return `digest`, `group_size`, `winner` and `winner_no` for up to `counters` frequent digests."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values, counts = misra_gries(
            (batch.column(0).to_numpy() for batch in batches), counters
        )
        yield pa.record_batch({"short": values, "n": counts})

    hashed_df = digests_df.withColumn("short", F.xxhash64("digest"))
    summaries_df = hashed_df.select("short").mapInArrow(
        summarize_partition, "short long, n long"
    )
    # Merge the summaries by summing their counts and keeping the largest (Agarwal et al., 2012).
    candidates_df = (
        summaries_df.groupBy("short")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "short")
        .limit(counters)
    )
    verified_df = (
        hashed_df.join(F.broadcast(candidates_df), "short", "left_semi")
        .groupBy("digest")
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct("row_key", "row_no")).alias("best"),
        )
        .where(F.col("group_size") > max(1, digests_df.count() // (counters + 1)))
    )
    heavy_hitters_df = verified_df.selectExpr(
        "digest", "group_size", "best.row_key AS winner", "best.row_no AS winner_no"
    )
    return materialize(heavy_hitters_df)


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Compute and materialize digests so that texts are read once and `row_no` is stable across downstream reads."""
    columns = (
        f"{ROW_KEY} AS row_key",
        f"{_DIGEST} AS digest",
        "monotonically_increasing_id() AS row_no",
    )
    return materialize_as_parquet(docs.selectExpr(*columns))


def _build_duplicate_groups(
    digests_df: DataFrame, heavy_hitters_df: DataFrame
) -> DataFrame:
    frequent_df = digests_df.join(F.broadcast(heavy_hitters_df), "digest").selectExpr(
        "row_key",
        "digest",
        "winner",
        "group_size",
        "row_no = winner_no AS kept",
        "true AS is_heavy",
    )
    ordered_window = Window.partitionBy("digest").orderBy("row_key")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent_df = digests_df.join(
        F.broadcast(heavy_hitters_df), "digest", "left_anti"
    ).select(
        "row_key",
        "digest",
        F.first("row_key").over(unbounded_window).alias("winner"),
        F.count("*").over(unbounded_window).alias("group_size"),
        (F.row_number().over(ordered_window) == 1).alias("kept"),
        F.lit(False).alias("is_heavy"),
    )
    return frequent_df.unionByName(infrequent_df)
