"""Sampling strategies for the training data. Each keeps all input columns and adds `label`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickframe.functions.hashing import seeded_uniform
from clickframe.functions.sql import literal
from clickframe.operators.draws import RandomOrder
from clickframe.operators.ordering import numbered
from clickframe.operators.reshape import with_columns
from clickframe.operators.splits import (
    IS_HASH_HOLDOUT,
    MD5_FOLD,
    SEED,
    with_label,
    with_tune_pool,
)
from clickframe.runtime import materialize_as_parquet

NEGATIVES_PER_CLICK = 2


def count_labels(df: DataFrame) -> tuple[int, int]:
    """Return the counts of positive (`label` = 1) and negative (`label` = 0) rows."""
    positives, negatives = df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    return positives, negatives


def with_random_row_number(
    df: DataFrame, output_column: str = "shuffle_no", seed: int = SEED
) -> DataFrame:
    """Add a 1-based row number in uniformly random order."""
    return RandomOrder(df, seed, "shuffle").numbered(output_column)


def downsample_negatives(
    train: DataFrame, ratio: int = NEGATIVES_PER_CLICK, seed: int = SEED
) -> DataFrame:
    """Keep all positives and sample exactly `ratio` negatives per positive, or all negatives if there are fewer."""
    df = with_label(train)
    order = RandomOrder(df, seed, "negatives", "label", 2)
    return df.where(order.among_first({0: ratio * order.sizes[1]}))


def _sample_at_most(df: DataFrame, size: int, seed: int) -> DataFrame:
    return df.where(RandomOrder(df, seed, "sample").among_first({0: size}))


def balanced_sample(
    train: DataFrame, cap: int = 400_000, seed: int = SEED
) -> DataFrame:
    """Downsample negatives to a 1:1 ratio, then uniformly sample up to `cap` rows for quick trial runs."""
    return _sample_at_most(downsample_negatives(train, 1, seed), cap, seed)


def uniform_sample(
    train: DataFrame, size: int = 200_000, seed: int = SEED
) -> DataFrame:
    """Sample exactly `size` rows, or all rows if there are fewer, with the sampling order in `draw_no`."""
    return with_random_row_number(
        _sample_at_most(with_label(train), size, seed), "draw_no", seed
    )


def negative_keep_probability(
    positives: int, negatives: int, ratio: int = NEGATIVES_PER_CLICK
) -> float:
    return min(1.0, ratio * positives / max(1, negatives))


def thin_negatives(
    train: DataFrame, ratio: int = NEGATIVES_PER_CLICK, seed: int = SEED
) -> DataFrame:
    """Keep all of id fold 0 as `side` 'valid' and apply Bernoulli sampling to negatives in the other folds."""
    df = with_label(train)
    keep_probability = negative_keep_probability(*count_labels(df), ratio)
    df = with_columns(df, {"side": f"IF({MD5_FOLD} = 0, 'valid', 'train')"})
    df = with_columns(
        df,
        {
            "keep_probability": f"IF(label = 0 AND side = 'train', {literal(keep_probability)}, 1D)"
        },
    )
    return df.where(f"{seeded_uniform(seed, 'thinning')} < keep_probability")


def tune_and_final_sets(
    train: DataFrame, ratio: int = NEGATIVES_PER_CLICK, seed: int = SEED
) -> DataFrame:
    """Build the 'tune' and 'final' sets, identified by `set_name`.

    Both contain all positives and sample their negatives from disjoint pools.
    """
    # Materialize first: the pool assignment is computed in Python and read in three passes.
    df = materialize_as_parquet(with_tune_pool(with_label(train)))
    final_stratum, tune_stratum, positive_stratum = range(3)
    order = RandomOrder(
        df, seed, "pools", f"IF(label = 1, {positive_stratum}, int(in_tune_pool))", 3
    )
    n_negatives = ratio * order.sizes[positive_stratum]
    set_names_expr = "IF(label = 1, array('tune', 'final'), array(IF(in_tune_pool, 'tune', 'final')))"
    sampled_df = df.where(
        order.among_first({final_stratum: n_negatives, tune_stratum: n_negatives})
    )
    return sampled_df.selectExpr(f"explode({set_names_expr}) AS set_name", "*").drop(
        "in_tune_pool"
    )


def build_quick_samples(
    train: DataFrame,
    head_rows: int = 300_000,
    block_rows: int = 200_000,
    n_blocks: int = 10,
) -> DataFrame:
    """Build two inexpensive samples in id order, identified by `sample_name`.

    'head' contains the first `head_rows` rows. 'spaced' contains the hash holdout rows from the first
    half of each of about `n_blocks` evenly spaced blocks.
    """
    df, n_rows = numbered(with_label(train), ["id"], "row_no", first=0)
    stride = max(1, -(-n_rows // block_rows) // n_blocks)
    in_block_start = f"row_no DIV {block_rows} % {stride} = 0 AND row_no % {block_rows} < {block_rows // 2}"
    head_df = df.where(f"row_no < {head_rows}").selectExpr("'head' AS sample_name", "*")
    spaced_df = df.where(f"{in_block_start} AND {IS_HASH_HOLDOUT}").selectExpr(
        "'spaced' AS sample_name", "*"
    )
    return head_df.unionByName(spaced_df)
