"""Aggregate statistics over all action sequences in a DataFrame.

Token counts are aggregated map-side, so only distinct tokens are shuffled, never individual
occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.sequences import split_sequence, classify_text, token
from clickframe.functions.sql import array_of
from clickframe.operators.ordering import get_top_k_rows
from clickframe.operators.reshape import aggregate, reindex_stats
from clickframe.operators.sequence_features import with_row_metrics
from clickframe.runtime import materialize

VOCABULARY_SIZE = 50
REPORTED_TOKENS = 100
REPORTED_POSITIONS = 20


def explode_raw_tokens(df: DataFrame) -> DataFrame:
    return df.selectExpr(f"explode({split_sequence('seq')}) AS piece")


def count_tokens(df: DataFrame) -> DataFrame:
    """Return the count `n` of each `token`. Each distinct raw string is parsed once, after counting."""
    raw_counts_df = aggregate(explode_raw_tokens(df), ["piece"], n="count(*)")
    parsed_df = raw_counts_df.selectExpr(f"{token('piece')} AS token", "n")
    # Filter on the sum, not the token, so predicate pushdown can't move the parsing before the count.
    return aggregate(parsed_df, ["token"], n="sum(IF(token IS NULL, 0, n))").where(
        "n > 0"
    )


def get_top_tokens(token_counts_df: DataFrame, k: int = REPORTED_TOKENS) -> DataFrame:
    """Return the `k` most frequent tokens, with `freq` relative to the total count of those `k`."""
    ranked_df = get_top_k_rows(token_counts_df, [F.desc("n"), "token"], k)
    total = sum(row.n for row in ranked_df.collect())
    return ranked_df.selectExpr("rank_no", "token", "n", f"n / {max(1, total)} AS freq")


def vocabulary(token_counts_df: DataFrame, size: int = VOCABULARY_SIZE) -> list[int]:
    """Return the `size` most frequent tokens, breaking ties by ascending token value."""
    return [
        row.token
        for row in token_counts_df.orderBy(F.desc("n"), "token").limit(size).collect()
    ]


def count_last_digits(token_counts_df: DataFrame) -> DataFrame:
    """Return the count and fraction of tokens by last decimal digit. The result always has ten rows."""
    sums_expr = array_of(
        f"coalesce(sum(IF(abs(token % 10) = {digit}, n, 0)), 0)" for digit in range(10)
    )
    digit_counts_df = token_counts_df.selectExpr(
        f"{sums_expr} AS sums", "sum(n) AS total"
    )
    return digit_counts_df.selectExpr(
        "total", "posexplode(sums) AS (digit, n)"
    ).selectExpr("digit", "n", "coalesce(n / total, 0) AS share")


def summarize_sequences(
    df: DataFrame, *, full: bool = False, head: int = 0
) -> DataFrame:
    """Replace `seq` with its `with_row_metrics` columns and a `state` column classifying the raw string."""
    return with_row_metrics(
        df.selectExpr("*", f"{classify_text('seq')} AS state"), full=full, head=head
    ).drop("seq")


def count_lengths(summaries_df: DataFrame) -> DataFrame:
    """Return the row count `n` per `seq_len` and `state` from the output of `summarize_sequences`."""
    return aggregate(summaries_df, ["seq_len", "state"], n="count(*)")


def length_histogram(length_counts_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the count and fraction of rows for each length in the output of `count_lengths`."""
    return aggregate(
        length_counts_df, ["seq_len"], n="sum(n)", ratio=f"sum(n) / {max(1, n_rows)}"
    )


def length_summary(length_counts_df: DataFrame) -> DataFrame:
    """Aggregate the output of `count_lengths` into one row of length statistics and empty counts by reason."""

    def count_rows_expr(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, n, 0)), 0)"

    # Summing integers as decimals is exact, which avoids catastrophic cancellation in the variance.
    total = "sum(CAST(n AS DECIMAL(20)) * seq_len)"
    sum_squares = "sum(CAST(n AS DECIMAL(20)) * seq_len * seq_len)"
    return aggregate(
        length_counts_df,
        [],
        rows_total=count_rows_expr("TRUE"),
        rows_non_empty=count_rows_expr("seq_len > 0"),
        empty_ratio=f"{count_rows_expr('seq_len = 0')} / sum(n)",
        null_rows=count_rows_expr("state = 'null'"),
        blank_rows=count_rows_expr("state = 'blank'"),
        unparsable_rows=count_rows_expr("state = 'text' AND seq_len = 0"),
        len_min="min(seq_len)",
        len_max="max(seq_len)",
        len_mean=f"double({total}) / sum(n)",
        len_std=f"sqrt(double({sum_squares} * sum(n) - {total} * {total})) / sum(n)",
    )


def count_empty_histories(df: DataFrame) -> dict[str, int]:
    """Count sequences that are null, blank, or contain no valid tokens."""
    # Most sequences start with a valid token, so check it first to skip parsing the rest.
    first_token = token("substring_index(seq, ',', 1)")
    has_token = f"{first_token} IS NOT NULL OR exists({split_sequence('seq')}, piece -> {token('piece')} IS NOT NULL)"
    states_df = df.selectExpr(
        f"IF({has_token}, 'tokens', {classify_text('seq')}) AS state"
    )
    state_by_metric = {
        "null_rows": "null",
        "blank_rows": "blank",
        "unparsable_rows": "text",
    }
    count_exprs = {
        name: f"count_if(state = '{state}')" for name, state in state_by_metric.items()
    }
    return aggregate(states_df, [], **count_exprs).first().asDict()


def position_stats(
    summaries_df: DataFrame, n_positions: int = REPORTED_POSITIONS
) -> DataFrame:
    """Compute the token count, mean, standard deviation, mode and distinct count at each position of `head`."""
    exploded_df = summaries_df.selectExpr("posexplode_outer(head) AS (place, token)")
    counts_df = aggregate(
        exploded_df.selectExpr("place + 1 AS pos", "token"),
        ["pos", "token"],
        n="count(*)",
    )
    counts_df = materialize(counts_df).where("pos IS NOT NULL")
    exact_sum = "sum(CAST(token AS DECIMAL(19)) * CAST(n AS DECIMAL(18)))"
    means_df = aggregate(counts_df, ["pos"], token_mean=f"double({exact_sum}) / sum(n)")
    stats_df = aggregate(
        counts_df.join(F.broadcast(means_df), "pos"),
        ["pos"],
        n="sum(n)",
        token_mean="max(token_mean)",
        token_std="sqrt(sum(n * pow(token - token_mean, 2)) / sum(n))",
        token_mode="min(struct(-n, token)).token",
        n_distinct="count(*)",
    )
    return reindex_stats(
        summaries_df.sparkSession, "pos", range(1, n_positions + 1), stats_df
    ).fillna(0, ["n"])
