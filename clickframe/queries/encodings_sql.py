"""DuckDB SQL equivalents of the `encodings` queries."""

from clickframe.queries.common_sql import (
    ARITHMETIC_FOLD,
    TRAIN_TEST_UNION,
    CATEGORIES,
    CATEGORY_CELLS,
    LABEL,
    NUMBER_CELLS,
    NUMERIC_COLUMNS,
    ROW_LABEL,
    TRAIN_NUMBERS,
    decimal,
    md5_mod,
    pivot_sql,
)

_PRIOR = f"(SELECT avg({LABEL}) FROM train_impressions)"
_TRAIN_ROWS = "count(*) FILTER (dataset = 'train')"

_POOLED_CELLS = f"""(
    SELECT dataset, id, clicked, feature, CASE WHEN dataset = 'train' THEN {ARITHMETIC_FOLD} END AS fold,
        CASE WHEN {_TRAIN_ROWS} OVER (PARTITION BY feature, coalesce(v, '__NA__')) BETWEEN 1 AND 19 THEN '__RARE__'
             ELSE coalesce(v, '__NA__') END AS v
    FROM {CATEGORY_CELLS} WHERE feature != 'l_feat_14')"""

CATEGORY_FOLD_TOTALS = f"""
SELECT feature, v AS category, fold, count(*) AS n, count(*) FILTER (clicked = 1) AS n_clicks,
    CAST(sum(n) OVER (PARTITION BY feature, v) AS BIGINT) AS total_n,
    CAST(sum(n_clicks) OVER (PARTITION BY feature, v) AS BIGINT) AS total_clicks, {_PRIOR} AS prior_rate
FROM {_POOLED_CELLS} WHERE dataset = 'train' GROUP BY feature, v, fold"""


def _target_encoding_sql(source_sql: str, smoothing: int, columns: list[str]) -> str:
    def out_of_fold_sql(agg_expr: str) -> str:
        return f"{agg_expr} OVER (PARTITION BY feature, v) - {agg_expr} OVER (PARTITION BY feature, v, fold)"

    return f"""
    SELECT dataset, id, fold, {pivot_sql("CAST(rate AS FLOAT)", columns, "_te")}
    FROM (SELECT *, ({out_of_fold_sql("count(*) FILTER (clicked = 1)")} + {smoothing} * {_PRIOR})
                    / ({out_of_fold_sql(_TRAIN_ROWS)} + {smoothing}) AS rate FROM {source_sql})
    GROUP BY ALL"""


TARGET_ENCODE_OOF = _target_encoding_sql(_POOLED_CELLS, 50, sorted(CATEGORIES[:5]))

TARGET_ENCODE_KFOLD = _target_encoding_sql(
    f"(SELECT *, CASE WHEN dataset = 'train' THEN {md5_mod('id', 5)} END AS fold FROM {CATEGORY_CELLS})",
    20,
    list(CATEGORIES),
)

FREQUENCY_ENCODE = f"""
SELECT dataset, id, {pivot_sql("CAST(n AS FLOAT)", CATEGORIES, "_freq")}
FROM (SELECT *, {_TRAIN_ROWS} OVER (PARTITION BY feature, v) AS n FROM {CATEGORY_CELLS}) GROUP BY ALL"""

HASH_ENCODE_CATEGORIES = f"""
SELECT dataset, id, {pivot_sql(md5_mod("coalesce(v, 'UNK')", 1_000_000), CATEGORIES)}
FROM {CATEGORY_CELLS} GROUP BY ALL"""

RARE_ORDINAL_ENCODE = f"""
WITH levels AS (
    SELECT dataset, id, feature,
        CASE WHEN v IS NULL THEN '__NA__'
             WHEN {_TRAIN_ROWS} OVER (PARTITION BY feature, v) BETWEEN 1 AND 49 THEN '__RARE__' ELSE v END AS level
    FROM {CATEGORY_CELLS}
), codes AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS code
    FROM (SELECT DISTINCT feature, level FROM levels WHERE dataset = 'train')
)
SELECT dataset, id, {pivot_sql("CAST(coalesce(code, -1) AS INTEGER)", CATEGORIES)}
FROM levels LEFT JOIN codes USING (feature, level) GROUP BY ALL"""

CYCLIC_TIME_FEATURES = f"""
SELECT dataset, id, CAST(sin(h) AS FLOAT) AS sin_hour, CAST(cos(h) AS FLOAT) AS cos_hour,
    CAST(sin(d) AS FLOAT) AS sin_dow, CAST(cos(d) AS FLOAT) AS cos_dow
FROM (SELECT *, 2 * pi() * (({decimal("hour_of_day")} % 24 + 24) % 24) / 24 AS h,
                2 * pi() * (({decimal("day_of_week")} % 7 + 7) % 7) / 7 AS d FROM {TRAIN_TEST_UNION})"""


def _binning_sql(train_sql: str, source_sql: str) -> str:
    """Build SQL that assigns each `source_sql` row a `bin`, with edges fitted on `train_sql` per feature and fold."""
    return f"""(
    WITH places AS (
        SELECT *, row_number() OVER (PARTITION BY fold, feature ORDER BY x) - 1 AS place,
            coalesce(lead(x) OVER (PARTITION BY fold, feature ORDER BY x), x) AS following
        FROM {train_sql} WHERE x IS NOT NULL
    ), wanted AS (
        SELECT fold, feature, unnest(range(33)) / 32 * last_place AS spot
        FROM (SELECT fold, feature, max(place) AS last_place FROM places GROUP BY ALL)
    ), edges AS (
        SELECT fold, feature, list(DISTINCT x + (following - x) * (spot - place)) AS edges
        FROM (SELECT *, CAST(floor(spot) AS BIGINT) AS place FROM wanted) JOIN places USING (fold, feature, place)
        GROUP BY ALL
    )
    SELECT * EXCLUDE (edges), CAST(CASE WHEN x IS NOT NULL AND len(edges) >= 3
        THEN least(greatest(len(list_filter(edges, lambda e: e <= x)), 1), len(edges) - 1) ELSE 0 END AS INTEGER) AS bin
    FROM {source_sql} LEFT JOIN edges USING (fold, feature))"""


_BINNED = _binning_sql(
    f"(SELECT *, 0 AS fold FROM {TRAIN_NUMBERS})",
    f"(SELECT *, 0 AS fold FROM {NUMBER_CELLS})",
)
_IN_EVERY_FOLD = f"(SELECT *, {md5_mod('id', 5)} AS own_fold, unnest([0, 1, 2, 3, 4]) AS fold FROM {NUMBER_CELLS})"
_BINNED_BY_FOLD = _binning_sql(
    f"(SELECT * FROM {_IN_EVERY_FOLD} WHERE dataset = 'train' AND fold != own_fold)",
    f"(SELECT * FROM {_IN_EVERY_FOLD} WHERE dataset = 'test' OR fold = own_fold)",
)

QUANTILE_BINS = f"SELECT dataset, id, {pivot_sql('bin', NUMERIC_COLUMNS, '_bin')} FROM {_BINNED} GROUP BY ALL"

QUANTILE_BINS_BY_FOLD = f"""
SELECT fold, dataset, id, {pivot_sql("bin", NUMERIC_COLUMNS, "_bin")} FROM {_BINNED_BY_FOLD} GROUP BY ALL"""

RANK_FEATURES_BY_INFORMATION = f"""
WITH shares AS (
    SELECT feature, bin, {LABEL} AS label, count(*) / (SELECT count(*) FROM train_impressions) AS p
    FROM {_BINNED} WHERE dataset = 'train' GROUP BY feature, bin, label
), terms AS (
    SELECT feature, p * ln(p / sum(p) OVER (PARTITION BY feature, bin) / sum(p) OVER (PARTITION BY feature, label)) AS t
    FROM shares
)
SELECT feature, sum(t) AS information,
    CAST(row_number() OVER (ORDER BY round(information, 9) DESC, feature) AS INTEGER) AS rank_no,
    rank_no <= 32 AS is_selected
FROM terms GROUP BY feature"""

INTERACTION_MODEL_INPUTS = f"""
SELECT dataset, id, list(greatest(bin - 1, 0) ORDER BY rank_no) FILTER (is_selected) AS sparse_codes,
    list(CAST(coalesce(x, 0) AS FLOAT) ORDER BY feature) FILTER (NOT is_selected) AS dense_values, {ROW_LABEL} AS label
FROM {_BINNED} JOIN ({RANK_FEATURES_BY_INFORMATION}) USING (feature) GROUP BY dataset, id, clicked"""
