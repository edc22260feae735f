"""Shared DuckDB SQL fragments, independent of the Spark implementation."""

from __future__ import annotations

from collections.abc import Sequence

CATEGORIES = (
    "gender",
    "age_group",
    "inventory_id",
    "day_of_week",
    "hour_of_day",
    "l_feat_14",
)
FLAGS = ("user_is_new", "user_opted_in")
NUMERIC_COLUMNS = tuple(
    f"feat_{family}_{i}"
    for family in "abcde"
    for i in range(1, 9 if family in "abc" else 7)
)

LABEL = "CAST(coalesce(clicked = 1, FALSE) AS TINYINT)"
ARITHMETIC_FOLD = "CAST(((CAST(id AS HUGEINT) * 104729 + 42) % 5 + 5) % 5 AS INTEGER)"


def md5_mod(expr: str, modulus: int) -> str:
    return f"CAST(CAST('0x' || substr(md5(CAST({expr} AS VARCHAR)), 1, 8) AS BIGINT) % {modulus} AS INTEGER)"


def trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def decimal(expr: str) -> str:
    number = f"TRY_CAST({trim(expr)} AS DOUBLE)"
    pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return f"CASE WHEN regexp_full_match({trim(expr)}, {pattern}) AND isfinite({number}) THEN {number} END"


def names(columns: Sequence[str]) -> str:
    return "[" + ", ".join(f"'{column}'" for column in columns) + "]"


def pivot_sql(value_expr: str, columns: Sequence[str], suffix: str = "") -> str:
    """Build the aggregate expressions that pivot one row per `feature` into one column per feature."""
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{column}') AS {column}{suffix}"
        for column in columns
    )


def _unpivot_sql(columns: Sequence[str], sql_type: str, value_column: str) -> str:
    casts = ", ".join(f"CAST({column} AS {sql_type})" for column in columns)
    unnest_exprs = (
        f"unnest({names(columns)}) AS feature, unnest([{casts}]) AS {value_column}"
    )
    return f"(SELECT dataset, id, clicked, {unnest_exprs} FROM {TRAIN_TEST_UNION})"


TRAIN_TEST_UNION = """(SELECT 'train' AS dataset, * FROM train_impressions
           UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_impressions)"""
ROW_LABEL = f"CASE WHEN dataset = 'train' THEN {LABEL} END"

# Long format: `v` holds categorical values as strings, `raw` the original numeric values and `x` only finite ones.
CATEGORY_CELLS = _unpivot_sql(CATEGORIES, "VARCHAR", "v")
NUMBER_CELLS = f"(SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x FROM {_unpivot_sql(NUMERIC_COLUMNS, 'DOUBLE', 'raw')})"
FLAG_CELLS = _unpivot_sql(FLAGS, "DOUBLE", "x")
TRAIN_CATEGORIES = f"(SELECT * FROM {CATEGORY_CELLS} WHERE dataset = 'train')"
TRAIN_NUMBERS = f"(SELECT * FROM {NUMBER_CELLS} WHERE dataset = 'train')"

SORTED_CODES = f"""(SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS code
                    FROM (SELECT DISTINCT feature, v FROM {TRAIN_CATEGORIES} WHERE v IS NOT NULL))"""

RAW_TOKENS = f"""(SELECT dataset, id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
              FROM (SELECT dataset, id, string_split(coalesce(seq, ''), ',') AS pieces FROM {TRAIN_TEST_UNION}))"""
TOKENS = f"""(SELECT dataset, id, token, row_number() OVER history AS pos, lag(token) OVER history AS previous
              FROM (SELECT *, TRY_CAST({trim("piece")} AS BIGINT) AS token FROM {RAW_TOKENS}
                    WHERE regexp_full_match({trim("piece")}, '[+-]?[0-9]+'))
              WHERE token IS NOT NULL
              WINDOW history AS (PARTITION BY dataset, id ORDER BY place))"""
TOKEN_COUNTS = f"""(SELECT token, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, token) AS rank_no
                    FROM {TOKENS} WHERE dataset = 'train' GROUP BY token)"""
