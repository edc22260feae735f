"""Per-sequence statistics computed on Arrow batches.

With built-in functions, these would require either shuffling one row per token or interpreted
lambdas that traverse each sequence once per statistic. Instead, each batch is flattened into one
NumPy array and each statistic is computed in a single vectorized pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickframe.functions.numbers import parse_decimal, parse_integer

Features = dict[str, np.ndarray | pa.Array]


class RaggedArray:
    """Variable-length numeric rows stored in a flat array, where row `i` is `values[starts[i]:ends[i]]`."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(per_row, self.lengths)

    def rows(self) -> np.ndarray:
        return self.spread(np.arange(len(self.lengths)))

    def positions(self) -> np.ndarray:
        return np.arange(len(self.values)) - self.spread(self.starts)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray, dtype=None) -> np.ndarray:
        """Reduce the flat `values` within each row, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        result = np.zeros(len(non_empty), dtype or values.dtype)
        result[non_empty] = ufunc.reduceat(values, self.starts[non_empty], dtype=dtype)
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, mask, np.int64)

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], self.count(mask))

    def first(self, k: int) -> RaggedArray:
        lengths = np.minimum(self.lengths, k)
        return self._stretches(self.starts + lengths, lengths)

    def last(self, k: int) -> RaggedArray:
        return self._stretches(self.ends, np.minimum(self.lengths, k))

    def _stretches(self, ends: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        offsets = np.repeat(ends - np.cumsum(lengths), lengths)
        return RaggedArray(self.values[np.arange(len(offsets)) + offsets], lengths)

    def looked_up(self, lookup_table: np.ndarray) -> RaggedArray:
        """Replace each value with the entry at that index in `lookup_table`."""
        return RaggedArray(lookup_table[self.values], self.lengths)

    def final(self) -> np.ndarray:
        """Return the last value of each row, or 0 for empty rows."""
        tail = self.last(1)
        return tail.reduce(np.add, tail.values)

    def neighbours(self, ufunc: np.ufunc) -> RaggedArray:
        """Apply `ufunc(current, previous)` to each pair of adjacent values within a row."""
        pairwise = ufunc(self.values, np.roll(self.values, 1))
        within_rows = np.delete(pairwise, self.starts[self.lengths > 0])
        return RaggedArray(within_rows, np.maximum(self.lengths - 1, 0))

    def mean_and_std(self) -> tuple[np.ndarray, np.ndarray]:
        n = np.maximum(self.lengths, 1)
        mean = self.reduce(np.add, self.values, np.float64) / n
        return mean, np.sqrt(
            self.reduce(np.add, (self.values - self.spread(mean)) ** 2) / n
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, self.ends).astype(np.int32), self.values
        )


def _split_and_encode(
    texts: pa.Array, parse: Callable, dtype
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Split on commas and dictionary-encode, returning the indices, parsed dictionary and its validity mask."""
    lists = pc.split_pattern(texts.fill_null(""), ",")
    encoded = lists.flatten().dictionary_encode()
    parsed = [parse(text) for text in encoded.dictionary.to_pylist()]
    indices = RaggedArray(
        encoded.indices.to_numpy(), pc.list_value_length(lists).to_numpy()
    )
    dictionary = np.array([number or 0 for number in parsed], dtype)
    return (
        indices,
        dictionary,
        np.array([number is not None for number in parsed], bool),
    )


def parse_tokens(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the valid integer tokens as indices into the batch's sorted vocabulary, and that vocabulary."""
    indices, dictionary, is_valid = _split_and_encode(texts, parse_integer, np.int64)
    vocab, inverse = np.unique(dictionary, return_inverse=True)
    codes = inverse.astype(np.min_scalar_type(len(vocab)))
    return indices.where(is_valid[indices.values]).looked_up(codes), vocab


def parse_values(texts: pa.Array) -> RaggedArray:
    """Parse each row's decimals up to the first invalid element. Rows left empty get a single 0."""
    indices, dictionary, is_valid = _split_and_encode(texts, parse_decimal, np.float64)
    invalid_idx = np.append(
        np.flatnonzero(~is_valid[indices.values]), len(indices.values)
    )
    stops = np.clip(
        invalid_idx[invalid_idx.searchsorted(indices.starts)],
        indices.starts + 1,
        indices.ends,
    )
    mask = np.arange(len(indices.values)) < indices.spread(stops)
    return RaggedArray(dictionary[indices.values[mask]], stops - indices.starts)


def _runs(codes: np.ndarray, row_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of identical codes within a row."""
    is_run_start = np.ones(len(codes), bool)
    is_run_start[1:] = (codes[1:] != codes[:-1]) | (row_ids[1:] != row_ids[:-1])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(codes))


def compute_token_features(
    sequences: RaggedArray, vocab: np.ndarray, half_life: float
) -> Features:
    """Compute length, diversity, top-token, repetition and recency features. All are 0 for empty rows."""
    codes = sequences.values
    row_ids = sequences.rows()
    n_rows = len(sequences.lengths)
    n = np.maximum(sequences.lengths, 1)

    def max_by_row(value_rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(n_rows, np.int64)
        np.maximum.at(result, value_rows, values)
        return result

    # A stable sort by token makes each (token, row) group contiguous, with the oldest occurrence first.
    order = np.argsort(codes, kind="stable")
    starts, counts = _runs(codes[order], row_ids[order])
    first_idx = order[starts]
    last_idx = order[starts + counts - 1]
    group_rows = row_ids[first_idx]
    frequencies = counts / n[group_rows]
    rank_key = counts * len(codes) - first_idx
    is_top = rank_key == max_by_row(group_rows, rank_key)[group_rows]
    top_token = np.zeros(n_rows, np.int64)
    top_token[group_rows[is_top]] = vocab[codes[first_idx[is_top]]]
    distinct_counts = np.bincount(group_rows, minlength=n_rows)
    run_starts, run_lengths = _runs(codes, row_ids)
    age = sequences.ends[group_rows] - 1 - last_idx
    return {
        "seq_len": sequences.lengths,
        "uniq_cnt": distinct_counts,
        "uniq_ratio": distinct_counts / n,
        "top1_id": top_token,
        "top1_share": max_by_row(group_rows, counts) / n,
        "top2_share": max_by_row(group_rows, counts * ~is_top) / n,
        "last_id": vocab[sequences.final()] * (sequences.lengths > 0),
        "entropy": np.bincount(
            group_rows, -frequencies * np.log(frequencies + 1e-12), n_rows
        ),
        "rep_run_max": max_by_row(row_ids[run_starts], run_lengths),
        "decayed_unique": np.bincount(group_rows, np.exp2(-age / half_life), n_rows),
    }


def compute_bucket_frequencies(
    sequences: RaggedArray, bucket_ids: np.ndarray, n_buckets: int
) -> pa.Array:
    """Compute each row's relative token frequency per bucket. Index `n_buckets` collects ignored tokens."""
    n_rows = len(sequences.lengths)
    flat_idx = (
        sequences.spread(np.arange(n_rows) * (n_buckets + 1))
        + bucket_ids[sequences.values]
    )
    counts = np.bincount(flat_idx, minlength=n_rows * (n_buckets + 1)).reshape(
        n_rows, n_buckets + 1
    )
    frequencies = counts[:, :n_buckets] / np.maximum(sequences.lengths, 1)[:, None]
    return RaggedArray(
        frequencies.astype(np.float32).ravel(), np.full(n_rows, n_buckets)
    ).to_arrow()


def compute_row_metrics(sequences: RaggedArray, vocab: np.ndarray) -> Features:
    """Compute per-row token statistics and monotonicity flags. Statistics undefined for empty rows are null."""
    tokens = sequences.looked_up(vocab)
    non_empty = sequences.lengths > 0
    n = np.maximum(sequences.lengths, 1)
    # Sum the high and low 32 bits separately so the partial sums are exact and cannot overflow.
    high = tokens.values >> 32
    low = tokens.values & 0xFFFFFFFF
    total = tokens.reduce(np.add, high) * 2.0**32 + tokens.reduce(np.add, low)
    decreases = sequences.neighbours(np.less)
    increases = sequences.neighbours(np.greater)
    sorted_keys = RaggedArray(
        np.sort(sequences.rows() * len(vocab) + sequences.values), sequences.lengths
    )
    duplicates = sorted_keys.neighbours(np.equal)
    unique_ratio = (n - duplicates.count(duplicates.values)) / n
    nullable_metrics = {
        "token_mean": total / n,
        "token_std": tokens.mean_and_std()[1],
        "token_min": tokens.reduce(np.minimum, tokens.values),
        "token_max": tokens.reduce(np.maximum, tokens.values),
        "unique_ratio": unique_ratio,
        "dup_ratio": 1 - unique_ratio,
    }
    return {
        "seq_len": sequences.lengths,
        "token_sum": total,
        "never_falls": non_empty & (decreases.count(decreases.values) == 0),
        "never_rises": non_empty & (increases.count(increases.values) == 0),
        **{
            name: pa.array(column, mask=~non_empty)
            for name, column in nullable_metrics.items()
        },
    }


def compute_value_stats(series: RaggedArray, window_sizes: Sequence[int]) -> Features:
    """Compute summary, first-difference, trend and trailing-window statistics for each numeric series."""
    diffs = series.neighbours(np.subtract)
    stats = {
        "seq_len": series.lengths,
        "seq_min": series.reduce(np.minimum, series.values),
        "seq_max": series.reduce(np.maximum, series.values),
        "seq_last": series.final(),
        "seq_sum": series.reduce(np.add, series.values),
        "seq_nonzero": series.count(series.values != 0),
        "seq_last_diff": diffs.final(),
    }
    series_by_prefix = {"seq": series, "seq_diff": diffs} | {
        f"seq_last{k}": series.last(k) for k in window_sizes
    }
    for prefix, values in series_by_prefix.items():
        stats[f"{prefix}_mean"], stats[f"{prefix}_std"] = values.mean_and_std()
    n = series.lengths.astype(np.float64)
    centered_pos = series.positions() - series.spread((n - 1) / 2)
    sum_of_products = series.reduce(
        np.add, centered_pos * (series.values - series.spread(stats["seq_mean"]))
    )
    stats["seq_slope"] = sum_of_products / (n * (n * n - 1) / 12 + 1e-9)
    return stats


def build_asinh_inputs(series: RaggedArray, max_length: int, limit: float) -> Features:
    """Return the asinh-transformed, clipped tail of each series with its length, mean and standard deviation."""
    tail = series.last(max_length)
    transformed = RaggedArray(
        np.clip(np.arcsinh(tail.values), -limit, limit), tail.lengths
    )
    mean, std = transformed.mean_and_std()
    return {
        "seq_values": transformed.to_arrow(),
        "seq_len": tail.lengths,
        "seq_mean": mean,
        "seq_std": std,
    }


def to_struct(
    features: Mapping[str, np.ndarray | pa.Array], schema: pa.StructType
) -> pa.Array:
    """Pack the features into a struct array with the given schema."""
    columns = [
        pc.cast(features[field.name], field.type, safe=False) for field in schema
    ]
    return pa.StructArray.from_arrays(columns, fields=list(schema))
