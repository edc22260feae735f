"""DuckDB SQL equivalents of the `samples` queries that do not use random sampling."""

from clickframe.queries.common_sql import LABEL, md5_mod

LABEL_BALANCE = f"""
SELECT CAST(k AS INTEGER) AS held_out_fold, count(id) FILTER (clicked = 1) AS positives,
    count(id) - positives AS negatives, count(id) - count(clicked) AS null_labels,
    positives / greatest(1, positives + negatives) AS click_rate,
    CASE WHEN k = -1 THEN greatest(1, negatives / greatest(1, positives))
         ELSE greatest(1, negatives) / greatest(1, positives) END AS pos_weight
FROM range(-1, 5) folds(k) LEFT JOIN train_impressions ON k != {md5_mod("id", 5)} GROUP BY k"""

QUICK_VALIDATION_SAMPLES = f"""
WITH numbered AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_no, {LABEL} AS label,
        greatest(1, (count(*) OVER () + 199999) // 200000 // 10) AS stride
    FROM train_impressions
)
SELECT 'head' AS sample_name, id, row_no, label FROM numbered WHERE row_no < 300000
UNION ALL SELECT 'spaced', id, row_no, label FROM numbered
WHERE row_no // 200000 % stride = 0 AND row_no % 200000 < 100000 AND {md5_mod("id", 1000)} >= 800"""

TIME_SERIES_SPLIT = """
WITH timed AS (
    SELECT id, row_number() OVER (ORDER BY event_time NULLS LAST, id) - 1 AS time_no, count(*) OVER () AS n
    FROM train_impressions
)
SELECT fold, id, time_no, CASE WHEN time_no < n - (6 - fold) * (n // 6) THEN 'train' ELSE 'valid' END AS side
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM timed) WHERE n >= 6 AND time_no < n - (5 - fold) * (n // 6)"""
