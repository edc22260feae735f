"""DuckDB SQL equivalents of the `tables` queries."""

from clickframe.queries.common_sql import (
    TRAIN_TEST_UNION,
    CATEGORIES,
    CATEGORY_CELLS,
    FLAG_CELLS,
    FLAGS,
    NUMBER_CELLS,
    NUMERIC_COLUMNS,
    ROW_LABEL,
    SORTED_CODES,
    TOKENS,
    TRAIN_NUMBERS,
    decimal,
    names,
)

_HEADER = "gender,age_group,inventory_id,day_of_week,hour_of_day,seq,feat_e_4,clicked"
_FIELD = '("(?:[^"]|"")*"|[^,"][^,]*|)'
_FLOAT_MAX = "3.4028234663852886e38"

INGEST_CSV_EXPORT = f"""
WITH records AS (
    SELECT DISTINCT * FROM csv_export_lines WHERE line_text NOT IN ('', '{_HEADER}', chr(65279) || '{_HEADER}')
), fields AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD},){{8}}') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD},', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) END AS f
    FROM records
)
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS id, file_name, line_no,
    f[1] AS gender, f[2] AS age_group, f[3] AS inventory_id, f[4] AS day_of_week, f[5] AS hour_of_day, f[6] AS seq,
    {decimal("f[7]")} AS feat_e_4,
    CASE WHEN f IS NOT NULL THEN CAST(coalesce({decimal("f[8]")} = 1, FALSE) AS TINYINT) END AS clicked,
    CASE WHEN f IS NULL THEN 'malformed'
         WHEN f[7] IS NOT NULL AND feat_e_4 IS NULL OR f[8] IS NOT NULL AND {decimal("f[8]")} IS NULL THEN 'coerced'
         ELSE 'ok' END AS status
FROM fields"""

CONVERSION_REPORT = f"""
WITH cells AS (
    SELECT dataset, feature, raw IS NULL AS is_null, raw, x FROM {NUMBER_CELLS}
    UNION ALL SELECT dataset, feature, v IS NULL, NULL, {decimal("v")} FROM {CATEGORY_CELLS}
)
SELECT dataset, feature, count(*) AS n_rows, count(*) FILTER (is_null) AS n_null,
    count(*) FILTER (isnan(raw)) AS n_nan, count(*) FILTER (isinf(raw)) AS n_infinite,
    count(*) FILTER (NOT is_null AND raw IS NULL AND x IS NULL) AS n_unparsable,
    count(*) FILTER (abs(x) > 1e6) AS n_too_large, count(*) FILTER (abs(x) <= 1e6) AS n_usable
FROM cells GROUP BY ALL"""


def _describe_table_sql(table: str) -> str:
    return f"""(SELECT * FROM (SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE {table}))
        JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
        USING (column_name))"""


ALIGN_SCHEMAS = f"""
SELECT column_name, CAST(row_number() OVER (ORDER BY a.place NULLS LAST, b.place) AS INTEGER) AS column_no,
    CASE coalesce(a.column_type, b.column_type) WHEN 'TIMESTAMP' THEN 'datetime' WHEN 'VARCHAR' THEN 'categorical'
         WHEN 'BOOLEAN' THEN 'boolean' ELSE 'numeric' END AS kind,
    a.filled AS train_filled, b.filled AS test_filled,
    a.place IS NOT NULL AND b.place IS NOT NULL AND column_name NOT IN ('id', 'seq', 'clicked') AS is_feature,
    b.place IS NULL AND column_name NOT IN ('id', 'seq', 'clicked') AS missing_in_test,
    column_name IN ('gender', 'age_group', 'inventory_id') OR starts_with(column_name, 'user_') AS is_selected
FROM {_describe_table_sql("train_impressions")} a FULL JOIN {_describe_table_sql("test_impressions")} b USING (column_name)"""

STACK_TRAIN_TEST = f"SELECT * FROM {TRAIN_TEST_UNION}"

INFER_CATEGORICAL_COLUMNS = f"""
SELECT feature, count(DISTINCT x) AS n_distinct, avg(CAST(abs(x - round(x)) <= 1e-6 AS INTEGER)) AS whole_share,
    n_distinct <= 5000 AND (feature LIKE 'feat_a%' OR coalesce(whole_share >= 0.999, FALSE)) AS is_categorical,
    is_categorical AND feature NOT LIKE 'feat_a%' AS is_restored
FROM {TRAIN_NUMBERS} GROUP BY feature"""

NARROW_TYPES = f"""
SELECT dataset, id, CAST(coalesce(COLUMNS('^user_'), FALSE) AS TINYINT), coalesce(COLUMNS('^feat_a'), -1),
    CAST(CASE WHEN isfinite(COLUMNS('^feat_[b-e]'))
         THEN least(greatest(COLUMNS('^feat_[b-e]'), -{_FLOAT_MAX}), {_FLOAT_MAX}) ELSE 0 END AS FLOAT)
FROM {TRAIN_TEST_UNION}"""

FEATURE_MATRIX = f"""
WITH cells AS (
    SELECT dataset, id, clicked, feature, coalesce(x, CASE WHEN feature LIKE 'feat_a%' THEN -1 ELSE 0 END) AS x
    FROM {NUMBER_CELLS}
    UNION ALL SELECT dataset, id, clicked, feature, coalesce(x, 0) FROM {FLAG_CELLS}
    UNION ALL SELECT dataset, id, clicked, feature, coalesce(code, -1)
    FROM {CATEGORY_CELLS} LEFT JOIN {SORTED_CODES} USING (feature, v)
)
SELECT dataset, id, list(CAST(least(greatest(x, -{_FLOAT_MAX}), {_FLOAT_MAX}) AS FLOAT) ORDER BY feature) AS features,
    {ROW_LABEL} AS label
FROM cells GROUP BY dataset, id, clicked"""

SAFE_NUMERIC_MATRIX = f"""
WITH cells AS (
    SELECT dataset, id, feature, x FROM {NUMBER_CELLS}
    UNION ALL SELECT dataset, id, feature, x FROM {FLAG_CELLS}
    UNION ALL SELECT dataset, id, feature, {decimal("v")} FROM {CATEGORY_CELLS}
)
SELECT dataset, id,
    list(CAST(least(greatest(coalesce(x, 0), -1e6), 1e6) AS FLOAT)
         ORDER BY list_position({names([*CATEGORIES, *FLAGS, *NUMERIC_COLUMNS])}, feature)) AS features,
    CAST(count(*) - count(x) AS INTEGER) AS n_replaced, CAST(count(*) FILTER (abs(x) > 1e6) AS INTEGER) AS n_clipped
FROM cells GROUP BY ALL"""

APPLY_BATCH_FUNCTION = f"""
SELECT dataset, id, COLUMNS('^feat_[a-d]'),
    coalesce(TRY_CAST(COLUMNS('^feat_e') AS FLOAT), CAST(sign(COLUMNS('^feat_e')) * CAST('inf' AS FLOAT) AS FLOAT))
FROM {TRAIN_TEST_UNION}"""

APPLY_ROW_FEATURE_FUNCTION = f"""
WITH kinds AS (SELECT dataset, id, token, count(*) AS n, min(pos) AS first_pos FROM {TOKENS} GROUP BY ALL)
SELECT dataset, id, CAST(coalesce(sum(n), 0) AS INTEGER) AS n_actions, CAST(count(token) AS INTEGER) AS n_kinds,
    CAST(count(*) FILTER (n = 1) AS INTEGER) AS n_one_offs, arg_min(token, first_pos) AS first_action,
    sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM {TRAIN_TEST_UNION} LEFT JOIN kinds USING (dataset, id) GROUP BY ALL"""
