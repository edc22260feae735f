"""Parse raw CSV export lines into typed impressions, keeping malformed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from clickframe.functions.numbers import decimal_number, matches
from clickframe.functions.sql import literal, is_in, quoted
from clickframe.operators.ordering import numbered
from clickframe.operators.reshape import with_columns

BYTE_ORDER_MARK = "\ufeff"

# Export fields in column order, each parsed as 'text', 'number' or 'label'.
EXPORT_FIELDS = {
    "gender": "text",
    "age_group": "text",
    "inventory_id": "text",
    "day_of_week": "text",
    "hour_of_day": "text",
    "seq": "text",
    "feat_e_4": "number",
    "clicked": "label",
}

# Matches a quoted field, or an unquoted field in which quotes are literal. Spark's CSV reader is not used
# because it silently accepts unterminated quotes.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


def _unquote_field(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""


def parse_export(
    lines_df: DataFrame, fields: Mapping[str, str] = EXPORT_FIELDS
) -> DataFrame:
    """Parse each record line into a typed row with an `id` and a `status`.

    `lines_df` must have `file_name`, `line_no` and `line_text`. Empty lines, headers and duplicate
    rows are dropped. The status is 'malformed' if the line doesn't split into the expected fields,
    'coerced' if a number or label cannot be parsed, and 'ok' otherwise.
    """
    header = ",".join(fields)
    is_empty_or_header = is_in("line_text", ["", header, BYTE_ORDER_MARK + header])
    records_df = (
        lines_df.select("file_name", "line_no", "line_text")
        .where(f"NOT {is_empty_or_header}")
        .distinct()
    )
    records_df = numbered(records_df, ["file_name", "line_no"], "id", first=0).rows

    is_well_formed = matches(
        "line_text", ",".join([f"(?:{_FIELD_PATTERN})"] * len(fields))
    )
    cells_expr = (
        f"regexp_extract_all(concat(line_text, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    raw_fields_df = records_df.selectExpr(
        "*", f"IF({is_well_formed}, {cells_expr}, NULL) AS cells"
    ).selectExpr(
        "id",
        "file_name",
        "line_no",
        *[
            f"{_unquote_field(f'cells[{i}]')} AS {quoted(name)}"
            for i, name in enumerate(fields)
        ],
        "IF(cells IS NULL, 'malformed', 'ok') AS status",
    )

    numeric_exprs = {
        name: decimal_number(quoted(name))
        for name, field_type in fields.items()
        if field_type != "text"
    }
    parse_failures = [
        f"({quoted(name)} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in numeric_exprs.items()
    ]
    typed_exprs = {
        name: (
            f"IF(status = 'ok', tinyint({expr} <=> 1), NULL)"
            if fields[name] == "label"
            else expr
        )
        for name, expr in numeric_exprs.items()
    }
    return with_columns(
        raw_fields_df,
        {
            **typed_exprs,
            "status": f"IF({' OR '.join(parse_failures) or 'FALSE'}, 'coerced', status)",
        },
    )
