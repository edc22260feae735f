"""Assign training rows to holdout sets, cross-validation folds and sampling pools."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.hashing import arithmetic_fold, blake2b_bucket, md5_bucket
from clickframe.functions.numbers import LABEL
from clickframe.functions.sql import quoted
from clickframe.functions.times import as_time
from clickframe.operators.draws import RandomOrder
from clickframe.operators.ordering import numbered
from clickframe.operators.reshape import aggregate, reindex_stats, with_columns

SEED = 42
FOLDS = 5

HASH_BUCKET = md5_bucket("id", 1000)
IS_HASH_HOLDOUT = f"({HASH_BUCKET} >= 800)"
MD5_FOLD = md5_bucket("id", FOLDS)

_TUNE_POOL_BUCKETS = 10


def with_label(train: DataFrame) -> DataFrame:
    """Add `label`: 1 for a click and 0 otherwise."""
    return with_columns(train, {"label": LABEL})


def with_tune_pool(train: DataFrame) -> DataFrame:
    """Add `in_tune_pool`, which flags the 10% of ids reserved for tuning."""
    return train.withColumn(
        "in_tune_pool", blake2b_bucket("id", _TUNE_POOL_BUCKETS) == 0
    )


def id_splits(train: DataFrame) -> DataFrame:
    """Compute all id-based split assignments. Only `counter_fold` depends on other rows."""
    ids_df = numbered(train.select("id"), ["id"], "row_no", first=0).rows
    return with_tune_pool(
        ids_df.selectExpr(
            "id",
            f"{HASH_BUCKET} AS bucket_no",
            f"{IS_HASH_HOLDOUT} AS is_valid",
            f"{MD5_FOLD} AS md5_fold",
            f"{arithmetic_fold('id', FOLDS)} AS arithmetic_fold",
            f"int(row_no % {FOLDS}) AS counter_fold",
        )
    )


def _build_random_order(
    df: DataFrame, seed: int, purpose: str, stratified: bool
) -> RandomOrder:
    if stratified:
        return RandomOrder(df, seed, f"stratified {purpose}", "label", 2)
    return RandomOrder(df, seed, purpose)


def holdout_condition(
    df: DataFrame, fraction: float = 0.2, *, stratified: bool = True, seed: int = SEED
) -> str:
    """Return a SQL predicate that selects exactly `fraction` of the rows, rounded up.

    A stratified holdout selects that fraction of each `label`, rounded up or down.
    """
    order = _build_random_order(df, seed, "holdout", stratified)
    quotas = [size * Fraction(str(fraction)) for size in order.sizes]
    counts = {stratum: math.floor(quota) for stratum, quota in enumerate(quotas)}
    strata_by_remainder = sorted(
        counts, key=lambda stratum: quotas[stratum] % 1, reverse=True
    )
    for stratum in strata_by_remainder[: math.ceil(sum(quotas)) - sum(counts.values())]:
        counts[stratum] += 1
    return order.among_first(counts)


def kfold_expr(
    df: DataFrame, folds: int = FOLDS, *, stratified: bool = True, seed: int = SEED
) -> str:
    """Return a SQL expression that assigns rows to folds whose sizes differ by at most one.

    For stratified folds, the size guarantee applies within each `label`.
    """
    order = _build_random_order(df, seed, "folds", stratified)
    return order.part_number(
        {
            stratum: [size * k // folds for k in range(1, folds)]
            for stratum, size in enumerate(order.sizes)
        }
    )


def with_time_blocks(
    train: DataFrame,
    folds: int = FOLDS,
    time_column: str = "event_time",
    time_format: str | None = None,
) -> DataFrame:
    """Add `time_no`, the 0-based row number in chronological order, and `block`.

    The latest rows form blocks 1 to `folds`, each with `n_rows // (folds + 1)` rows. All earlier rows
    form block 0. Fold k validates on block k and trains on the preceding blocks. Strings are parsed
    with `as_time`; null and unparsable timestamps sort last, and ties are broken by id.
    """
    timestamp = F.expr(
        as_time(quoted(time_column), dict(train.dtypes)[time_column], time_format)
    )
    df, n_rows = numbered(train, [timestamp.asc_nulls_last(), "id"], "time_no", first=0)
    block_size = n_rows // (folds + 1)
    block_expr = (
        f"int(greatest({folds} - ({n_rows - 1}L - time_no) DIV {block_size}, 0))"
        if block_size
        else "0"
    )
    return with_columns(df, {"block": block_expr})


def time_series_split(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Build expanding-window folds, emitting each row once per `fold` it is in, with `side` 'train' or 'valid'.

    The result is empty if the input is too small to give every fold a validation row.
    """
    blocks_df = with_time_blocks(train, folds)
    folds_df = blocks_df.selectExpr(
        "*", f"explode(sequence(greatest(block, 1), {folds})) AS fold"
    )
    splits_df = with_columns(
        folds_df, {"side": "IF(block = fold, 'valid', 'train')"}
    ).drop("block")
    return splits_df if train.limit(folds + 1).count() > folds else splits_df.limit(0)


def label_balance(train: DataFrame) -> DataFrame:
    """Compute class counts and the positive class weight for all rows (-1) and with each id fold held out."""
    fold_counts_df = aggregate(
        train.selectExpr(f"{MD5_FOLD} AS fold", f"{LABEL} AS label", "clicked"),
        ["fold"],
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
        null_labels="count_if(clicked IS NULL)",
    )
    out_of_fold_df = aggregate(
        fold_counts_df.selectExpr(
            "*",
            f"explode(array_remove(sequence(-1, {FOLDS - 1}), fold)) AS held_out_fold",
        ),
        ["held_out_fold"],
        **{
            column: f"sum({column})"
            for column in ("positives", "negatives", "null_labels")
        },
    )
    return (
        reindex_stats(
            train.sparkSession, "held_out_fold", range(-1, FOLDS), out_of_fold_df
        )
        .fillna(0)
        .selectExpr(
            "*",
            "positives / greatest(1, positives + negatives) AS click_rate",
            """IF(held_out_fold = -1, greatest(1, negatives / greatest(1, positives)),
                  greatest(1, negatives) / greatest(1, positives)) AS pos_weight""",
        )
    )
