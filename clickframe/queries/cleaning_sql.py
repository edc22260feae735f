"""DuckDB SQL equivalents of the `cleaning` queries that do not require sequential execution."""

from clickframe.queries.common_sql import (
    CATEGORIES,
    CATEGORY_CELLS,
    FLAG_CELLS,
    FLAGS,
    NUMBER_CELLS,
    NUMERIC_COLUMNS,
    SORTED_CODES,
    TRAIN_NUMBERS,
    decimal,
    names,
    trim,
    pivot_sql,
)

MERGE_NUMERIC_STATS = f"""
SELECT feature, stat_name, {decimal("cell")} AS stat_value, stats_file
FROM (UNPIVOT numeric_stats ON min_value, max_value, mean_value, median_value, p01, p99 INTO NAME stat_name VALUE cell)
WHERE feature IS NOT NULL AND stats_file IN ('train', 'test') AND stat_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feature, stat_name ORDER BY stats_file = 'test' DESC, line_no DESC) = 1"""

CHECK_CLEANING_STEPS = f"""
WITH steps AS (
    SELECT step_no, {trim("feature")} AS feature, lower({trim("op")}) AS op FROM cleaning_steps
), kinds AS (
    SELECT *,
        CASE WHEN feature IN {names([*CATEGORIES, *FLAGS])} THEN 'text'
             WHEN feature IN {names(NUMERIC_COLUMNS)} THEN 'number' END AS kind,
        CASE WHEN op IN ('drop', 'fillna_const') THEN kind
             WHEN op IN ('astype_category', 'map_json', 'replace_value', 'fillna_mode', 'rare_to_other') THEN 'text'
             WHEN op IN ('fillna_mean', 'fillna_median', 'clip', 'winsorize', 'winsorize_stats', 'astype_int16_safe',
                         'astype_float32', 'drop_if_negative', 'log1p', 'slog1p', 'log1p_shift') THEN 'number'
        END AS needs
    FROM steps
)
SELECT step_no, feature, op,
    CASE WHEN feature IS NULL OR op IS NULL OR feature = '' OR op = '' THEN 'incomplete'
         WHEN kind IS NULL THEN 'unknown_feature'
         WHEN EXISTS (FROM steps d WHERE d.feature = k.feature AND d.op = 'drop' AND d.step_no < k.step_no)
             THEN 'after_drop'
         WHEN needs IS NULL THEN 'unknown_op' WHEN needs != kind THEN 'wrong_type' ELSE 'run' END AS status
FROM kinds k"""

STEPS_FROM_ADVICE = f"""
WITH lines AS (
    SELECT line_no, {trim("feature")} AS feature, lower({trim("impute_strategy")}) AS strategy,
        coalesce(lower({trim("drop_recommended")}) IN ('true', 'yes', 'y', 't')
                 OR {decimal("drop_recommended")} != 0, FALSE) AS dropped,
        CASE WHEN isfinite(COLUMNS('_value$|^clip_')) THEN COLUMNS('_value$|^clip_') END
    FROM cleaning_advice WHERE feature IS NOT NULL
), steps AS (
    SELECT line_no, 1 AS place, feature, 'clip' AS op, clip_lower AS value1, clip_upper AS value2
    FROM lines WHERE NOT dropped AND (clip_lower IS NOT NULL OR clip_upper IS NOT NULL)
    UNION ALL SELECT line_no, 1, feature, 'drop', NULL, NULL FROM lines WHERE dropped
    UNION ALL SELECT line_no, 2, feature,
        CASE WHEN strategy = 'mean' THEN 'fillna_mean' WHEN strategy IN ('mode', 'most_frequent') THEN 'fillna_mode'
             WHEN strategy IN ('zero', '0', 'min', 'max') OR strategy LIKE 'const:%' THEN 'fillna_const'
             ELSE 'fillna_median' END,
        CASE WHEN strategy IN ('zero', '0') THEN 0 WHEN strategy = 'min' THEN min_value
             WHEN strategy = 'max' THEN max_value
             WHEN strategy LIKE 'const:%' THEN coalesce({decimal("strategy[7:]")}, 0) END, NULL
    FROM lines WHERE NOT dropped AND strategy NOT IN ('', 'none', 'nan', 'skip')
)
SELECT CAST(row_number() OVER (ORDER BY line_no, place) AS INTEGER) AS step_no, * EXCLUDE (place) FROM steps"""

_STATED = ", ".join(
    f"max(stat_value) FILTER (stat_name = '{name}') AS {name}"
    for name in ("min_value", "max_value", "p01", "p99")
)

CHOOSE_LOG_RULES = f"""
WITH ranges AS (
    SELECT feature, 'stats_file' AS basis, {_STATED}
    FROM (SELECT unnest({names(NUMERIC_COLUMNS)}) AS feature) LEFT JOIN ({MERGE_NUMERIC_STATS}) USING (feature) GROUP BY feature
    UNION ALL SELECT feature, 'train', min(x), max(x), quantile_cont(x, 0.01), quantile_cont(x, 0.99)
    FROM {TRAIN_NUMBERS} GROUP BY feature
)
SELECT *,
    CASE WHEN min_value IS NULL OR max_value IS NULL OR min_value >= 0 THEN 'log1p' WHEN max_value <= 0 THEN 'slog1p'
         WHEN abs(coalesce(p01, min_value)) <= 1e-2 * abs(coalesce(p99, max_value))
              OR abs(coalesce(p01, min_value)) <= 1e-6 THEN 'log1p_shift' ELSE 'slog1p' END AS op,
    CASE WHEN op = 'log1p_shift' THEN 1e-9 - min_value END AS shift
FROM ranges"""

CLEAN_BY_TYPED_PLAN = f"""
WITH plan AS (
    SELECT * FROM typed_plan QUALIFY row_number() OVER (PARTITION BY feature ORDER BY line_no DESC) = 1
), lists AS (
    SELECT feature, json_extract_string(document, '$.values[*]') AS texts
    FROM plan JOIN (SELECT file_name, TRY_CAST(json_text AS JSON) AS document FROM category_maps)
        ON file_name = string_split(category_map_path, '/')[-1]
    WHERE json_type(document, '$.values') = 'ARRAY'
), codes AS (
    SELECT feature, v, min(place) - 1 AS code
    FROM (SELECT feature, unnest(texts) AS v, generate_subscripts(texts, 1) AS place FROM lists) GROUP BY ALL
    UNION ALL SELECT * FROM {SORTED_CODES} WHERE feature NOT IN (SELECT feature FROM lists)
), cells AS (
    SELECT dataset, id, feature,
        CASE WHEN line_no IS NULL THEN x WHEN src_type IS DISTINCT FROM 'numeric' THEN coalesce(x, 0)
             ELSE least(greatest(coalesce(x, {decimal("fillna_value")}, 0), {decimal("clip_low")}),
                        {decimal("clip_high")}) END AS x
    FROM {NUMBER_CELLS} LEFT JOIN plan USING (feature)
    UNION ALL SELECT dataset, id, feature, coalesce(x, 0) FROM {FLAG_CELLS}
    UNION ALL SELECT dataset, id, feature, coalesce(code, -1) FROM {CATEGORY_CELLS} LEFT JOIN codes USING (feature, v)
)
SELECT dataset, id, {pivot_sql("TRY_CAST(x AS INTEGER)", CATEGORIES)}, {pivot_sql("TRY_CAST(x AS TINYINT)", FLAGS)},
    {pivot_sql("CAST(x AS FLOAT)", NUMERIC_COLUMNS)}
FROM cells GROUP BY ALL"""
