"""DuckDB SQL equivalents of the `profiles` queries."""

from clickframe.queries.common_sql import FLAGS, TRAIN_CATEGORIES, TRAIN_NUMBERS

COLUMN_PROFILE = f"""
SELECT feature, count(*) AS n_rows, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
    n_distinct / n_rows AS unique_ratio, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.9) AS p90
FROM {TRAIN_NUMBERS} GROUP BY feature"""

COLUMN_ORDER_STATS = f"""
WITH walked AS (
    SELECT feature, x, lag(x) OVER along AS previous, row_number() OVER along - 1 AS place,
        count(*) OVER (PARTITION BY feature) // 20 AS size
    FROM {TRAIN_NUMBERS} WHERE x IS NOT NULL WINDOW along AS (PARTITION BY feature ORDER BY id)
), drift AS (
    SELECT feature, stddev_pop(mean) AS spread
    FROM (SELECT feature, avg(x) AS mean FROM walked WHERE place < 20 * size GROUP BY feature, place // size)
    GROUP BY feature
)
SELECT feature, count(x) AS n_values,
    CASE WHEN n_values < 3 THEN 0 ELSE count(*) FILTER (x >= previous) / (n_values - 1) END AS inc_ratio,
    CASE WHEN n_values < 3 THEN 0 ELSE count(*) FILTER (x <= previous) / (n_values - 1) END AS dec_ratio,
    n_values // 20 AS chunk_size, max(spread) AS chunk_mean_std
FROM (SELECT DISTINCT feature FROM {TRAIN_NUMBERS}) LEFT JOIN walked USING (feature) LEFT JOIN drift USING (feature)
GROUP BY feature"""

TARGET_CORRELATION = f"""
WITH ranked AS (
    SELECT feature, x, clicked,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
    FROM {TRAIN_NUMBERS} WHERE x IS NOT NULL AND clicked IS NOT NULL
), figures AS (
    SELECT feature, count(x) AS n_pairs, corr(x, clicked) AS of_values, corr(place, clicked) AS of_ranks,
        n_pairs >= 100 AND min(x) < max(x) AND min(clicked) < max(clicked) AS measurable
    FROM (SELECT DISTINCT feature FROM {TRAIN_NUMBERS}) LEFT JOIN ranked USING (feature) GROUP BY feature
)
SELECT feature, n_pairs, CASE WHEN measurable THEN of_values END AS pearson,
    CASE WHEN measurable THEN of_ranks END AS rank_corr
FROM figures"""

_DIGIT_COUNTS = ", ".join(
    f"count(*) FILTER ((trunc(x) % 10 + 10) % 10 = {digit})" for digit in range(10)
)

DIAGNOSE_COLUMNS = f"""
WITH digits AS (SELECT feature, [{_DIGIT_COUNTS}] AS digit_counts FROM {TRAIN_NUMBERS} GROUP BY feature)
SELECT feature, unique_ratio, inc_ratio, dec_ratio, pearson, rank_corr, digit_counts,
    list_avg(list_transform(digit_counts, lambda n: abs(n / nullif(n_values, 0) - 0.1))) AS digit_deviation,
    unique_ratio > 0.95 AS looks_like_id, inc_ratio > 0.98 OR dec_ratio > 0.98 AS looks_like_time,
    coalesce(digit_deviation < 0.02 AND unique_ratio > 0.5, FALSE) AS looks_like_hash,
    coalesce(abs(pearson) > 0.05 OR abs(rank_corr) > 0.05, FALSE) AS has_signal,
    NOT (looks_like_id OR looks_like_time OR looks_like_hash OR has_signal) AS looks_like_noise
FROM digits JOIN ({COLUMN_PROFILE}) USING (feature) JOIN ({COLUMN_ORDER_STATS}) USING (feature)
    JOIN ({TARGET_CORRELATION}) USING (feature)"""

_OTHER_TEXTS = " ".join(
    f"UNION ALL SELECT '{column}', CAST({column} AS VARCHAR), NULL FROM train_impressions"
    for column in (*FLAGS, "collector")
)

VALUE_COUNTS_TOP20 = f"""
WITH cells AS (
    SELECT feature, v AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM {TRAIN_CATEGORIES}
    UNION ALL SELECT feature, NULL, CASE WHEN NOT isnan(raw) THEN raw END FROM {TRAIN_NUMBERS}
    UNION ALL SELECT 'clicked', NULL, clicked FROM train_impressions
    {_OTHER_TEXTS}
)
SELECT feature,
    CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, text_value, num_value) AS INTEGER) AS rank_no,
    text_value, num_value, n
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL) QUALIFY rank_no <= 20"""
