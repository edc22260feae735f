"""Exact and approximate quantiles over the finite values of multiple columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.sql import array_of, number_array, quoted
from clickframe.operators.number_batches import (
    Batches,
    PackedColumns,
    count_by_bucket,
    assign_buckets,
    to_float64_array,
    finite_doubles,
    select_numeric_columns,
    iter_unpacked_columns,
)
from clickframe.operators.reshape import aggregate, melt_numeric_columns

# Maps each column name to its quantiles in the requested order. Columns with no values are omitted.
Quantiles = dict[str, list[float]]

_SKETCH_SIZE = 3200

_MAX_BUCKETS = 4096
_SAMPLED_ROWS_PER_BUCKET = 8
_MAX_SORTED_ROWS = 4_000_000

_SUMMARY_POINTS = 1024
_BATCHES_PER_SUMMARY = 32
_TASKS_PER_MERGE = 256
_SUMMARY_SCHEMA = "feature_no long, n long, points array<double>"


def evenly_spaced_probabilities(intervals: int) -> list[float]:
    """Return the probabilities 0, 1/intervals, ..., 1."""
    return [i / intervals for i in range(intervals + 1)]


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    **extra_aggs: tuple[str, str],
) -> DataFrame:
    """Estimate `quantiles` per `feature_no` with a randomised KLL sketch (rank error about 0.001).

    Sketches are merged in two stages so that no single task receives one from every input task. Each
    entry in `extra_aggs` pairs an aggregate over `value` with the function that merges its partial results.
    """
    aggs = extra_aggs | {
        "sketch": (
            f"kll_sketch_agg_double(value, {_SKETCH_SIZE})",
            "kll_merge_agg_double",
        )
    }
    melted_df = melt_numeric_columns(
        df, columns, [f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS branch"]
    )
    partial_df = aggregate(
        melted_df,
        ["feature_no", "branch"],
        **{name: expr for name, (expr, _) in aggs.items()},
    )
    merged_df = aggregate(
        partial_df,
        ["feature_no"],
        **{name: f"{merge}({name})" for name, (_, merge) in aggs.items()},
    )
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, {number_array(probabilities)}) AS quantiles"
    return merged_df.selectExpr("* EXCEPT (sketch)", quantiles_expr)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> Quantiles:
    """Compute exact quantiles by linear interpolation at position q * (n - 1) of the sorted values.

    Spark's `percentile` collects all distinct values of a column in one task. To avoid that, each
    column's range is split into buckets. The first scan builds a histogram to locate the bucket of each
    target rank. The second keeps only those buckets and sorts each independently. Buckets with
    millions of rows are subdivided first, which costs two extra scans.
    """
    return _compute_exact_quantiles(df, columns, probabilities, folds=0)[0]


def out_of_fold_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], folds: int
) -> list[Quantiles]:
    """Compute `exact_quantiles` over the rows outside each `fold`. All folds share the same two scans."""
    return _compute_exact_quantiles(df, columns, probabilities, folds)


def _sample_bucket_boundaries(
    df: DataFrame, columns: Sequence[str]
) -> list[np.ndarray]:
    """Choose bucket boundaries from a bounded sample. The sample affects load balancing, never the result."""
    n_rows = df.count()
    sample_size = min(_MAX_BUCKETS, 2 * math.isqrt(n_rows)) * _SAMPLED_ROWS_PER_BUCKET
    sample = (
        select_numeric_columns(df, columns)
        .sample(min(1.0, sample_size / max(1, n_rows)), seed=0)
        .toArrow()
    )
    sorted_samples = (np.sort(finite_doubles(column)) for column in sample.columns)
    return [
        np.unique(np.append(values[::_SAMPLED_ROWS_PER_BUCKET], -np.inf))
        for values in sorted_samples
    ]


def _compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], folds: int
) -> list[Quantiles]:
    """Compute quantiles per view, where a view is the rows outside one fold, or all rows if `folds` is 0."""
    results: list[Quantiles] = [{} for _ in range(folds or 1)]
    if not columns:
        return results
    fold_expr = "fold" if folds else "0"
    boundaries = _sample_bucket_boundaries(df, columns)
    numeric_df = select_numeric_columns(df, columns, f"bigint({fold_expr}) AS fold")
    for is_refined in (False, True):
        fold_counts = _compute_histograms(
            df, columns, boundaries, fold_expr, len(results)
        )
        counts = fold_counts.sum(axis=0) - fold_counts if folds else fold_counts
        views, feature_nos = counts.any(axis=2).nonzero()
        if not len(views):
            return results

        # The arrays below have one row per non-empty (view, column) pair.
        cumulative_counts = counts[views, feature_nos].cumsum(axis=1)
        positions = np.outer(cumulative_counts[:, -1] - 1, probabilities)
        ranks = np.hstack([np.floor(positions), np.ceil(positions)]).astype(np.int64)
        targets = _targets(views, feature_nos, cumulative_counts, ranks)
        bucket_sizes = fold_counts.sum(axis=0) * _build_target_bucket_mask(
            boundaries, targets
        )
        if is_refined or bucket_sizes.max() <= _MAX_SORTED_ROWS:
            break
        boundaries = _refine_bucket_boundaries(
            numeric_df, boundaries, bucket_sizes * (bucket_sizes > _MAX_SORTED_ROWS)
        )

    values = _get_values_at_ranks(numeric_df, boundaries, targets, folds)
    (low, high), weights = np.hsplit(values.reshape(ranks.shape), 2), positions % 1
    interpolated = np.clip(low * (1 - weights) + high * weights, low, high)
    for view, feature_no, quantiles in zip(views, feature_nos, interpolated):
        results[view][columns[feature_no]] = quantiles.tolist()
    return results


def _compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    boundaries: Sequence[np.ndarray],
    fold_expr: str,
    folds: int,
) -> np.ndarray:
    """Count finite values by fold, column and bucket. The result size is bounded regardless of row count."""
    feature_nos, buckets, fold_ids, sizes = (
        count_by_bucket(df, columns, boundaries, fold_expr, folds)
        .where("cell > 0")
        .toArrow()
        .columns
    )
    counts = np.zeros((folds, len(columns), max(map(len, boundaries)) + 1), np.int64)
    counts[fold_ids.to_numpy(), feature_nos.to_numpy(), buckets.to_numpy()] = (
        sizes.to_numpy()
    )
    return counts


def _targets(
    views: np.ndarray,
    feature_nos: np.ndarray,
    cumulative_counts: np.ndarray,
    ranks: np.ndarray,
) -> pa.Table:
    """Convert each rank within a column to a bucket index (`cell`) and a `rank` within that bucket."""
    buckets = np.array(
        [
            totals.searchsorted(col_ranks, side="right")
            for totals, col_ranks in zip(cumulative_counts, ranks)
        ]
    )
    return pa.table(
        {
            "target_no": np.arange(ranks.size),
            "view": views.repeat(ranks.shape[1]),
            "feature_no": feature_nos.repeat(ranks.shape[1]),
            "cell": buckets.ravel(),
            "rank": (
                ranks - np.take_along_axis(cumulative_counts, buckets - 1, axis=1)
            ).ravel(),
        }
    )


def _build_target_bucket_mask(
    boundaries: Sequence[np.ndarray], targets: pa.Table
) -> np.ndarray:
    bucket_mask = np.zeros((len(boundaries), max(map(len, boundaries)) + 1), bool)
    bucket_mask[targets["feature_no"].to_numpy(), targets["cell"].to_numpy()] = True
    return bucket_mask


def _refine_bucket_boundaries(
    numeric_df: DataFrame, boundaries: Sequence[np.ndarray], bucket_sizes: np.ndarray
) -> list[np.ndarray]:
    """Subdivide buckets with a nonzero size by sampling about `_MAX_BUCKETS` new boundaries per column."""
    samples_per_bucket = _MAX_BUCKETS / np.maximum(
        1, np.count_nonzero(bucket_sizes, axis=1, keepdims=True)
    )
    feature_nos, buckets = bucket_sizes.nonzero()
    rates = (samples_per_bucket / np.maximum(1, bucket_sizes))[feature_nos, buckets]
    rates_df = numeric_df.sparkSession.createDataFrame(
        pa.table({"feature_no": feature_nos, "cell": buckets, "share": rates})
    )
    candidates_df = _filter_to_buckets(numeric_df, boundaries, bucket_sizes > 0).join(
        F.broadcast(rates_df), ["feature_no", "cell"]
    )
    sample = (
        candidates_df.where("rand(0) < share")
        .select("feature_no", "value")
        .distinct()
        .toArrow()
    )
    sampled_features, values = (column.to_numpy() for column in sample.columns)
    return [
        np.union1d(edges, values[sampled_features == feature_no])
        for feature_no, edges in enumerate(boundaries)
    ]


def _filter_to_buckets(
    numeric_df: DataFrame, boundaries: Sequence[np.ndarray], bucket_mask: np.ndarray
) -> DataFrame:
    """Return `feature_no`, `cell`, `value` and `fold` for values in the buckets selected by `bucket_mask`."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            values = np.array(
                [to_float64_array(column) for column in batch.columns[:-1]]
            )
            buckets = np.array(
                [
                    assign_buckets(column, edges)
                    for column, edges in zip(values, boundaries)
                ]
            )
            selected = feature_nos, row_indexes = np.take_along_axis(
                bucket_mask, buckets, axis=1
            ).nonzero()
            arrays = [
                feature_nos,
                buckets[selected],
                values[selected],
                batch["fold"].take(row_indexes),
            ]
            yield pa.record_batch(arrays, ["feature_no", "cell", "value", "fold"])

    return numeric_df.mapInArrow(
        filter_batches, "feature_no long, cell long, value double, fold long"
    )


def _get_values_at_ranks(
    numeric_df: DataFrame,
    boundaries: Sequence[np.ndarray],
    targets: pa.Table,
    folds: int,
) -> np.ndarray:
    """Return the value at each target's `rank` within its bucket, counting only the rows in its `view`."""
    candidates_df = _filter_to_buckets(
        numeric_df, boundaries, _build_target_bucket_mask(boundaries, targets)
    )
    view_conditions = [f"fold != {view}" for view in range(folds)] or ["TRUE"]
    counts_df = aggregate(
        candidates_df,
        ["feature_no", "cell", "value"],
        **{f"n{v}": f"count_if({cond})" for v, cond in enumerate(view_conditions)},
    )
    cumsum_template = "sum(n{}) OVER (PARTITION BY feature_no, cell ORDER BY value)"
    cumulative_df = counts_df.selectExpr(
        "feature_no",
        "cell",
        "value",
        f"{array_of(f'n{v}' for v in range(len(view_conditions)))} AS n",
        f"{array_of(cumsum_template.format(v) for v in range(len(view_conditions)))} AS so_far",
    )
    matched_df = (
        cumulative_df.join(
            F.broadcast(numeric_df.sparkSession.createDataFrame(targets)),
            ["feature_no", "cell"],
        )
        .where("rank < so_far[view] AND rank >= so_far[view] - n[view]")
        .select("target_no", "value")
    )
    return matched_df.toArrow().sort_by("target_no")["value"].to_numpy()


def deterministic_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    intervals: int,
    min_values: int = 1,
    packed: PackedColumns | None = None,
) -> Quantiles:
    """Estimate quantiles at `evenly_spaced_probabilities` in a single scan.

    The rank error is within 0.004, and the minimum and maximum are exact. Unlike Spark's randomised
    sketch, this returns the same results for the same files, which keeps fitted state reproducible.
    Each batch is reduced to evenly spaced order statistics, which are merged by tree aggregation.
    Quantiles are also computed for every float feature in the `packed` columns.
    """
    packed = packed or {}
    names = [*columns, *chain(*packed.values())]

    def summarize_batches(batches: Batches) -> Batches:
        batch_summaries = (
            [
                _build_summary(finite_doubles(column))
                for _, column in iter_unpacked_columns(batch, packed)
            ]
            for batch in batches
        )
        for chunk in batched(batch_summaries, _BATCHES_PER_SUMMARY):
            counts, points = zip(
                *[
                    _merge_summaries(*zip(*column_summaries))
                    for column_summaries in zip(*chunk)
                ]
            )
            yield pa.record_batch(
                {"feature_no": range(len(counts)), "n": counts, "points": points}
            )

    def merge_group(summaries: pa.Table) -> pa.Table:
        n, points = _merge_summaries(
            summaries["n"].to_pylist(), summaries["points"].to_numpy()
        )
        return pa.table(
            {"feature_no": summaries["feature_no"][:1], "n": [n], "points": [points]}
        )

    if not names:
        return {}
    summaries_df = select_numeric_columns(df, columns, *map(quoted, packed)).mapInArrow(
        summarize_batches, _SUMMARY_SCHEMA
    )
    branches_df = summaries_df.selectExpr(
        "*", f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS branch"
    )
    partial_df = branches_df.groupBy("feature_no", "branch").applyInArrow(
        merge_group, _SUMMARY_SCHEMA
    )
    merged = (
        partial_df.groupBy("feature_no")
        .applyInArrow(merge_group, _SUMMARY_SCHEMA)
        .where(f"n >= {min_values}")
        .toArrow()
    )
    return {
        names[feature_no]: np.quantile(
            points, evenly_spaced_probabilities(intervals), method="nearest"
        ).tolist()
        for feature_no, points in zip(
            merged["feature_no"].to_pylist(), merged["points"].to_numpy()
        )
    }


def _build_summary(values: np.ndarray) -> tuple[int, np.ndarray]:
    positions = np.linspace(0, len(values) - 1, min(len(values), _SUMMARY_POINTS))
    return len(values), np.sort(values)[np.rint(positions).astype(int)]


def _merge_summaries(
    counts: Sequence[int], points: Sequence[np.ndarray]
) -> tuple[int, np.ndarray]:
    """Merge quantile summaries, weighting each point by an equal fraction of its summary's value count."""
    values = np.concatenate(points)
    sizes = [len(summary_points) for summary_points in points]
    if sum(counts) == len(values):
        return _build_summary(values)
    weights = np.repeat(np.divide(counts, np.maximum(sizes, 1)), sizes)
    order = np.lexsort((weights, values))
    cum_weights = weights[order].cumsum()
    return (
        sum(counts),
        values[order][
            cum_weights.searchsorted(np.linspace(0, cum_weights[-1], _SUMMARY_POINTS))
        ],
    )
