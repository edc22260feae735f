"""Per-row features of the action sequence `seq`. No operator here shuffles, so all support streaming.

A sequence is parsed as either tokens or values. Token parsing keeps elements that are valid 64-bit
integers and skips the rest. Value parsing reads decimal numbers up to the first non-numeric element.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clickframe.functions.hashing import blake2b_buckets
from clickframe.functions.sequence_batches import (
    Features,
    RaggedArray,
    build_asinh_inputs,
    parse_tokens,
    parse_values,
    compute_row_metrics,
    compute_bucket_frequencies,
    to_struct,
    compute_token_features,
    compute_value_stats,
)
from clickframe.functions.sql import quoted
from clickframe.operators.number_batches import pack_floats
from clickframe.operators.reshape import with_columns

HASH_BUCKETS = 128
RECENCY_HALF_LIFE = 10.0
RECENT_WINDOWS = (3, 5, 10, 20)

# The sequence model vocabulary is tokens 0 to 99; the next two indexes are out-of-vocabulary and padding.
KNOWN_TOKENS = 100
OTHER_TOKEN = KNOWN_TOKENS
PADDING_TOKEN = KNOWN_TOKENS + 1
MODEL_TOKENS = 1152

_INT = pa.int32()
_LONG = pa.int64()
_FLOAT = pa.float32()
_DOUBLE = pa.float64()

# `top1_id` is the most frequent token, with ties broken by first occurrence. `rep_run_max` is the
# longest run of a single token. `decayed_unique` is a weighted distinct count, where a token's weight
# halves for every `RECENCY_HALF_LIFE` tokens after its last occurrence.
TOKEN_FEATURES = {
    "seq_len": _INT,
    "uniq_cnt": _INT,
    "uniq_ratio": _FLOAT,
    "top1_id": _LONG,
    "top1_share": _FLOAT,
    "top2_share": _FLOAT,
    "last_id": _LONG,
    "entropy": _FLOAT,
    "rep_run_max": _INT,
    "decayed_unique": _FLOAT,
}
ROW_METRICS = {
    "seq_len": _INT,
    **dict.fromkeys(("token_sum", "token_mean", "token_std"), _DOUBLE),
    **dict.fromkeys(("token_min", "token_max"), _LONG),
    **dict.fromkeys(("never_falls", "never_rises"), pa.bool_()),
    **dict.fromkeys(("unique_ratio", "dup_ratio"), _DOUBLE),
}
VALUE_STATS = {
    "seq_len": _INT,
    **dict.fromkeys(
        ("seq_mean", "seq_std", "seq_min", "seq_max", "seq_last", "seq_sum"), _DOUBLE
    ),
    "seq_nonzero": _INT,
    **dict.fromkeys(
        ("seq_diff_mean", "seq_diff_std", "seq_last_diff", "seq_slope"), _DOUBLE
    ),
    **{
        f"seq_last{k}_{stat}": _DOUBLE
        for k in RECENT_WINDOWS
        for stat in ("mean", "std")
    },
}
ASINH_INPUTS = {
    "seq_values": pa.list_(_FLOAT),
    "seq_len": _INT,
    "seq_mean": _FLOAT,
    "seq_std": _FLOAT,
}

# Sequences have hundreds of tokens, so batches are processed in chunks to keep intermediate arrays small.
_CHUNK_ROWS = 2048


def _with_features(
    rows: DataFrame,
    output_types: Mapping[str, pa.DataType],
    compute_features: Callable[[pa.Array], Features],
) -> DataFrame:
    """Add the columns that `compute_features` derives from the sequences. Only `seq` is sent to Python."""
    struct_type = pa.struct(output_types)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start : start + _CHUNK_ROWS]
            for start in range(0, max(1, len(texts)), _CHUNK_ROWS)
        )
        return pa.concat_arrays(
            [to_struct(compute_features(chunk), struct_type) for chunk in chunks]
        )

    features = F.arrow_udf(process_batch, from_arrow_type(struct_type))(
        F.expr("string(seq)")
    )
    return rows.withColumn("_history", features).selectExpr(
        *map(quoted, rows.columns), "_history.*"
    )


def with_token_features(
    rows: DataFrame,
    *,
    summary: bool = True,
    vocabulary: Sequence[int] | None = None,
    hash_buckets: int = 0,
    packed: bool = False,
) -> DataFrame:
    """Add up to three groups of token features, parsing each sequence only once.

    `summary` adds the `TOKEN_FEATURES` columns. `vocabulary` adds `vocab_ratios`, the relative frequency
    of each vocabulary token. `hash_buckets` adds `hashed_bag`, the relative frequency of each hash bucket.
    Both frequency columns are float arrays, encoded as binary if `packed` is set.
    """
    frequencies_type = pa.binary() if packed else pa.list_(_FLOAT)
    output_types = dict(TOKEN_FEATURES) if summary else {}
    if vocabulary is not None:
        output_types["vocab_ratios"] = frequencies_type
    if hash_buckets:
        output_types["hashed_bag"] = frequencies_type
    vocab_index = {token: index for index, token in enumerate(vocabulary or ())}

    def compute_frequencies(
        sequences: RaggedArray, buckets: np.ndarray, n_buckets: int
    ) -> pa.Array:
        frequencies = compute_bucket_frequencies(sequences, buckets, n_buckets)
        return pack_floats(frequencies) if packed else frequencies

    def compute_features(texts: pa.Array) -> Features:
        sequences, distinct_tokens = parse_tokens(texts)
        features = (
            compute_token_features(sequences, distinct_tokens, RECENCY_HALF_LIFE)
            if summary
            else {}
        )
        if vocabulary is not None:
            buckets = np.array(
                [
                    vocab_index.get(token, len(vocab_index))
                    for token in distinct_tokens.tolist()
                ],
                np.int64,
            )
            features["vocab_ratios"] = compute_frequencies(
                sequences, buckets, len(vocab_index)
            )
        if hash_buckets:
            buckets = blake2b_buckets(distinct_tokens.tolist(), hash_buckets)
            features["hashed_bag"] = compute_frequencies(
                sequences, buckets, hash_buckets
            )
        return features

    return _with_features(rows, output_types, compute_features)


def with_row_metrics(rows: DataFrame, *, full: bool = True, head: int = 0) -> DataFrame:
    """Add the `ROW_METRICS` columns: token summary statistics and monotonicity flags.

    If `full` is false, add only `seq_len`. If `head` is nonzero, also add that many leading tokens as `head`.
    """
    output_types = dict(ROW_METRICS) if full else {"seq_len": _INT}
    if head:
        output_types["head"] = pa.list_(_LONG)

    def compute_features(texts: pa.Array) -> Features:
        sequences, distinct_tokens = parse_tokens(texts)
        metrics = (
            compute_row_metrics(sequences, distinct_tokens)
            if full
            else {"seq_len": sequences.lengths}
        )
        return {
            **metrics,
            "head": sequences.first(head).looked_up(distinct_tokens).to_arrow(),
        }

    return _with_features(rows, output_types, compute_features)


def with_value_stats(rows: DataFrame) -> DataFrame:
    """Add the `VALUE_STATS` columns, treating each sequence as a numeric series."""
    return _with_features(
        rows,
        VALUE_STATS,
        lambda texts: compute_value_stats(parse_values(texts), RECENT_WINDOWS),
    )


def with_asinh_inputs(
    rows: DataFrame, length: int = 256, limit: float = 30.0
) -> DataFrame:
    """Add the `ASINH_INPUTS` columns: the most recent values, asinh-transformed for a sequence model."""
    return _with_features(
        rows,
        ASINH_INPUTS,
        lambda texts: build_asinh_inputs(parse_values(texts), length, limit),
    )


def _get_recent_token_indexes(texts: pa.Array, length: int) -> RaggedArray:
    sequences, distinct_tokens = parse_tokens(texts)
    indexes = np.where(
        (distinct_tokens >= 0) & (distinct_tokens < KNOWN_TOKENS),
        distinct_tokens,
        OTHER_TOKEN,
    )
    return sequences.last(length).looked_up(indexes.astype(np.int32))


def with_recency_bags(
    rows: DataFrame, half_lives: Sequence[float], length: int = MODEL_TOKENS
) -> DataFrame:
    """Add `bags`: log1p of each embedding index's exponentially decayed count, concatenated across half-lives.

    Uses the same tokens as `with_padded_tokens`. An infinite half-life weights all tokens equally.
    """

    def compute_features(texts: pa.Array) -> Features:
        sequences = _get_recent_token_indexes(texts, length)
        flat_indexes = sequences.rows() * PADDING_TOKEN + sequences.values
        age = sequences.spread(sequences.lengths - 1) - sequences.positions()
        bags = [
            np.bincount(
                flat_indexes, np.exp2(-age / half_life), len(texts) * PADDING_TOKEN
            )
            for half_life in half_lives
        ]
        log_counts = np.log1p(
            np.hstack([bag.reshape(-1, PADDING_TOKEN) for bag in bags]),
            dtype=np.float32,
        )
        return {
            "bags": RaggedArray(
                log_counts.ravel(), np.full(len(texts), log_counts.shape[1])
            ).to_arrow()
        }

    return _with_features(rows, {"bags": pa.list_(_FLOAT)}, compute_features)


def with_padded_tokens(rows: DataFrame, length: int = MODEL_TOKENS) -> DataFrame:
    """Add `tokens` (embedding indexes of the most recent tokens, right-padded to `length`) and `true_len`."""

    def compute_features(texts: pa.Array) -> Features:
        return {"tokens": _get_recent_token_indexes(texts, length).to_arrow()}

    padded_expr = f"""IF(array_min(tokens) < 0 OR array_max(tokens) >= {PADDING_TOKEN},
                    raise_error('token index outside the embedding table'),
                    concat(tokens, array_repeat({PADDING_TOKEN}, {length} - size(tokens))))"""
    indexed_df = _with_features(rows, {"tokens": pa.list_(_INT)}, compute_features)
    return with_columns(
        indexed_df, {"tokens": padded_expr, "true_len": "greatest(size(tokens), 1)"}
    )
