"""DuckDB SQL equivalents of the `sequences` queries."""

from clickframe.queries.common_sql import (
    TRAIN_TEST_UNION,
    RAW_TOKENS,
    TOKEN_COUNTS,
    TOKENS,
    decimal,
    trim,
)

_ROWS = f"(SELECT dataset, id, seq FROM {TRAIN_TEST_UNION})"
_LENGTHS = f"""(SELECT dataset, id, seq, count(token) AS n
                FROM {_ROWS} LEFT JOIN {TOKENS} USING (dataset, id) GROUP BY ALL)"""

# Each sequence as a numeric series: `x` is the value, `place` its position and `age` its offset from the end.
_SERIES = f"""(
    SELECT dataset, id, place, coalesce(number, 0) AS x, count(*) OVER (PARTITION BY dataset, id) - place AS age
    FROM (SELECT *, {decimal("piece")} AS number FROM {RAW_TOKENS}
          QUALIFY place = 1 OR count(number) OVER (PARTITION BY dataset, id ORDER BY place) = place))"""

SEQ_TOP_TOKENS = f"""
SELECT CAST(rank_no AS INTEGER) AS rank_no, token, n, n / sum(n) OVER () AS freq
FROM {TOKEN_COUNTS} WHERE rank_no <= 100"""

SEQ_LAST_DIGITS = f"""
SELECT CAST(digit AS INTEGER) AS digit, CAST(total AS BIGINT) AS n, total / greatest(1, sum(total) OVER ()) AS share
FROM (SELECT digit, coalesce(sum(n), 0) AS total
      FROM range(10) digits(digit) LEFT JOIN {TOKEN_COUNTS} ON abs(token % 10) = digit GROUP BY digit)"""

SEQ_LENGTH_HISTOGRAM = f"""
SELECT CAST(lengths.n AS INTEGER) AS seq_len, count(*) AS n, count(*) / sum(count(*)) OVER () AS ratio
FROM {_LENGTHS} lengths WHERE dataset = 'train' GROUP BY lengths.n"""

SEQUENCE_STATS_REPORT = f"""
SELECT count(*) AS rows_total, count(*) FILTER (n > 0) AS rows_non_empty,
    1 - rows_non_empty / rows_total AS empty_ratio,
    count(*) - count(seq) AS null_rows, count(*) FILTER ({trim("seq")} = '') AS blank_rows,
    rows_total - rows_non_empty - null_rows - blank_rows AS unparsable_rows,
    CAST(min(n) AS INTEGER) AS len_min, CAST(max(n) AS INTEGER) AS len_max,
    avg(n) AS len_mean, stddev_pop(n) AS len_std,
    (SELECT CAST(count(*) AS INTEGER) FROM ({SEQ_TOP_TOKENS})) AS tokens_reported,
    (SELECT list(digits.n ORDER BY digit) FROM ({SEQ_LAST_DIGITS}) digits) AS last_digit_counts
FROM {_LENGTHS} WHERE dataset = 'train'"""

SEQ_POSITION_STATS = f"""
WITH placed AS (
    SELECT pos, token, count(*) OVER (PARTITION BY pos, token) AS times FROM {TOKENS} WHERE dataset = 'train'
)
SELECT CAST(pos AS INTEGER) AS pos, count(token) AS n, avg(token) AS token_mean, stddev_pop(token) AS token_std,
    first(token ORDER BY times DESC, token) AS token_mode, nullif(count(DISTINCT token), 0) AS n_distinct
FROM range(1, 21) positions(pos) LEFT JOIN placed USING (pos) GROUP BY pos"""

SEQ_TOKEN_FEATURES = f"""
WITH tokens AS (SELECT *, count(*) OVER (PARTITION BY dataset, id) AS n FROM {TOKENS}),
kinds AS (
    SELECT dataset, id, token, n, count(*) / n AS share, n - max(pos) AS age,
        row_number() OVER (PARTITION BY dataset, id ORDER BY count(*) DESC, min(pos)) AS place
    FROM tokens GROUP BY dataset, id, token, n
), runs AS (
    SELECT dataset, id, max(size) AS longest
    FROM (SELECT dataset, id, count(*) AS size
          FROM (SELECT *, pos - row_number() OVER (PARTITION BY dataset, id, token ORDER BY pos) AS run FROM tokens)
          GROUP BY dataset, id, token, run)
    GROUP BY ALL
), features AS (
    SELECT dataset, id, CAST(max(n) AS INTEGER) AS seq_len, CAST(count(token) AS INTEGER) AS uniq_cnt,
        CAST(uniq_cnt / seq_len AS FLOAT) AS uniq_ratio, max(token) FILTER (place = 1) AS top1_id,
        CAST(max(share) AS FLOAT) AS top1_share, CAST(max(share) FILTER (place = 2) AS FLOAT) AS top2_share,
        max(token) FILTER (age = 0) AS last_id, CAST(-sum(share * ln(share + 1e-12)) AS FLOAT) AS entropy,
        CAST(max(longest) AS INTEGER) AS rep_run_max, CAST(sum(pow(2, -age / 10)) AS FLOAT) AS decayed_unique
    FROM {_ROWS} LEFT JOIN kinds USING (dataset, id) LEFT JOIN runs USING (dataset, id) GROUP BY dataset, id
)
SELECT dataset, id, coalesce(COLUMNS(* EXCLUDE (dataset, id)), 0) FROM features"""

SEQ_VOCAB_RATIOS = f"""
WITH histories AS (SELECT dataset, id, list(token) AS history FROM {TOKENS} GROUP BY ALL)
SELECT dataset, id, list_transform(vocabulary,
    lambda v: CAST(coalesce(len(list_filter(history, lambda t: t = v)) / len(history), 0) AS FLOAT)) AS vocab_ratios
FROM (SELECT *, (SELECT list(token ORDER BY rank_no) FROM {TOKEN_COUNTS} WHERE rank_no <= 50) AS vocabulary
      FROM {_ROWS}) LEFT JOIN histories USING (dataset, id)"""

SEQ_ROW_METRICS = f"""
SELECT id, CAST(count(token) AS INTEGER) AS seq_len, CAST(coalesce(sum(token), 0) AS DOUBLE) AS token_sum,
    avg(token) AS token_mean, stddev_pop(token) AS token_std, min(token) AS token_min, max(token) AS token_max,
    seq_len > 0 AND count(*) FILTER (token < previous) = 0 AS never_falls,
    seq_len > 0 AND count(*) FILTER (token > previous) = 0 AS never_rises,
    count(DISTINCT token) / nullif(seq_len, 0) AS unique_ratio, 1 - unique_ratio AS dup_ratio
FROM {_ROWS} LEFT JOIN {TOKENS} USING (dataset, id) WHERE dataset = 'train' GROUP BY id"""

SEQ_PADDED_TOKENS = f"""
WITH recent AS (
    SELECT dataset, id,
        list(CAST(CASE WHEN token BETWEEN 0 AND 99 THEN token ELSE 100 END AS INTEGER) ORDER BY pos)[-1152:] AS kept
    FROM {TOKENS} GROUP BY ALL
)
SELECT dataset, id, list_resize(coalesce(kept, []), 1152, 101) AS tokens,
    CAST(coalesce(len(kept), 1) AS INTEGER) AS true_len
FROM {_ROWS} LEFT JOIN recent USING (dataset, id)"""

_RECENT_WINDOWS = ", ".join(
    f"avg(x) FILTER (age < {k}) AS seq_last{k}_mean, stddev_pop(x) FILTER (age < {k}) AS seq_last{k}_std"
    for k in (3, 5, 10, 20)
)

SEQ_VALUE_STATS = f"""
SELECT dataset, id, CAST(count(*) AS INTEGER) AS seq_len, avg(x) AS seq_mean, stddev_pop(x) AS seq_std,
    min(x) AS seq_min, max(x) AS seq_max, arg_max(x, place) AS seq_last, sum(x) AS seq_sum,
    CAST(count(*) FILTER (x != 0) AS INTEGER) AS seq_nonzero, coalesce(avg(step), 0) AS seq_diff_mean,
    coalesce(stddev_pop(step), 0) AS seq_diff_std, coalesce(arg_max(step, place), 0) AS seq_last_diff,
    covar_pop(place, x) * count(*) / (var_pop(place) * count(*) + 1e-9) AS seq_slope, {_RECENT_WINDOWS}
FROM (SELECT *, x - lag(x) OVER (PARTITION BY dataset, id ORDER BY place) AS step FROM {_SERIES})
GROUP BY dataset, id"""

SEQ_ASINH_INPUTS = f"""
SELECT dataset, id, list(CAST(z AS FLOAT) ORDER BY place) AS seq_values, CAST(count(*) AS INTEGER) AS seq_len,
    CAST(avg(z) AS FLOAT) AS seq_mean, CAST(stddev_pop(z) AS FLOAT) AS seq_std
FROM (SELECT *, least(greatest(asinh(x), -30), 30) AS z FROM {_SERIES} WHERE age < 256) GROUP BY ALL"""
