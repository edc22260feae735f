"""DuckDB SQL equivalents of the `streams` query results after all input files are processed."""

from clickframe.queries.cleaning_sql import CLEAN_BY_TYPED_PLAN
from clickframe.queries.common_sql import (
    ARITHMETIC_FOLD,
    LABEL,
    TOKEN_COUNTS,
    TRAIN_CATEGORIES,
    md5_mod,
)

STREAM_CLEAN_BY_TYPED_PLAN = (
    f"SELECT * EXCLUDE (dataset) FROM ({CLEAN_BY_TYPED_PLAN}) WHERE dataset = 'test'"
)

STREAM_CATEGORY_COUNTS = f"""
SELECT feature, coalesce(v, '__NA__') AS category, {ARITHMETIC_FOLD} AS fold, count(*) AS n,
    count(*) FILTER (clicked = 1) AS n_clicks
FROM {TRAIN_CATEGORIES} WHERE feature != 'l_feat_14' GROUP BY ALL"""

STREAM_TOKEN_COUNTS = (
    f"SELECT token, n, rank_no <= 50 AS in_vocabulary FROM {TOKEN_COUNTS}"
)

STREAM_HASH_SPLIT = f"""
SELECT id, CASE WHEN {md5_mod("id", 1000)} < 800 THEN 'train' ELSE 'valid' END AS side,
    {md5_mod("id", 1000)} AS bucket_no, {LABEL} AS label
FROM train_impressions"""
