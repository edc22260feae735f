"""Build a project directory of edge-case data. All unusual or malformed values are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

EDGE_CASE_SEQUENCES = [
    None,
    "",
    " \t\r\n",
    ",,",
    "nan",
    "7",
    "5,5,5",
    "1,2,3,4",
    "9,7,7,2",
    "3,4,4,3",
    "007,+7, 7 ,\v7\f,-0",
    "5,x,5,,5",
    "x,1,2",
    "1,2.5,-3e1,.5,4.,1e400,6",
    "\x011,2\x1f,\u00a03,٣,1_0,0x1f,12d,1L,1 2,-,+,8",
    "9223372036854775807,9223372036854775807,9223372036854775808,1",
    "-9223372036854775808,-9223372036854775809,000000000000000000000012",
    "99,100,101,-1,4294967301",
    ",".join(str(i * 7 % 130) for i in range(3000)),
]

CATEGORY_VALUES = [
    None,
    "",
    " ",
    "__NA__",
    "__RARE__",
    "UNK",
    "it's",
    "a\\b",
    "${x}",
    "\U0001f600",
    "Ａ",
    "1e7",
    "-25.5",
]

EXPORT_LINES = [
    "\ufeffgender,age_group,inventory_id,day_of_week,hour_of_day,seq,feat_e_4,clicked",
    ",,,,,,,",
    '"","""",a b,"x,y", 7 ,"1,2", 1e2 , 1.0 ',
    '1,2,3,4,5,"6,7,8,1',
    '1,2,3,4,5,6,7,"1',
    "1,2,3,4,5,6,7",
    "1,2,3,4,5,6,7,1,",
    "1,2,3,4,5,6,inf,yes",
    "1,2,3,4,5,6, ,2",
    " ",
    '1,2,3,4,5,"' + "12," * 20_000 + '3",7,1',
]

LOG_LINES = [
    "TREES AP/WLL/SC = 0.1/0.2/0.3",
    "  VER: odd | SEED: 007\r",
    "T_a = 2",
    "NET(AP/WLL/SC)= .5 / NA / 0.75 | W=0.1/2",
    None,
    "",
    "VER: two words | SEED: 1",
    "VER: odd | SEED: 1234567890123456789",
    "ENS AP/WLL/SC=0.1/0.2/0.75",
    "ENS AP/WLL/SC=0.1/0.2/0.3/0.4",
    "lower AP/WLL/SC=0.1/0.2/0.3",
    "T_b = warm",
    "VER: odd | SEED: 8",
    "A1 AP/WLL/SC=//",
    "B AP/WLL/SC=1/2/0.5",
    "T_c=1.25",
    "=",
    "LATE AP/WLL/SC=1/2/3",
]

CLEANING_STEPS = [
    ("feat_b_8", "log1p", None, None, None, None),
    ("feat_b_8", "winsorize", "10", 0.9, None, None),
    ("feat_b_8", "fillna_mean", None, None, None, None),
    ("feat_c_2", "clip", "50", 10.0, None, None),
    ("feat_c_3", "clip", "1e400", NAN, None, None),
    ("feat_e_2", "log1p", None, None, None, None),
    ("feat_e_2", "winsorize", " 0.25 ", 0.75, None, None),
    ("feat_d_6", "log1p", None, None, None, None),
    (
        "hour_of_day",
        "replace_value",
        None,
        None,
        None,
        '{"from": "it\'s", "to": "${x}\\\\"}',
    ),
    ("hour_of_day", "rare_to_other", None, None, 2.9, None),
    ("hour_of_day", "rare_to_other", None, None, 20.0, None),
    ("hour_of_day", "map_json", None, None, None, '{"00": 1}'),
    ("gender", "rare_to_other", None, None, INF, None),
    ("user_opted_in", "map_json", None, None, None, "{}"),
    ("user_opted_in", "fillna_mode", None, None, None, None),
    ("user_is_new", "drop", None, None, None, None),
    ("collector", "drop", None, None, None, None),
    ("", "clip", None, None, None, None),
]


def _impressions(rows: list[dict], offset: int) -> list[dict]:
    for i, sequence in enumerate(EDGE_CASE_SEQUENCES):
        rows[i]["seq"] = sequence
    for i, category in enumerate(CATEGORY_VALUES[offset:]):
        rows[i].update(gender=category, hour_of_day=category, l_feat_14=category)
    for i, number in enumerate([NAN, INF, -INF, -0.0, 0.0, 1e30, -1e19, 2.5, None]):
        rows[i + offset].update(feat_e_1=number, feat_c_2=number)
    for i, row_id in enumerate([-(2**63), 2**63 - 1, -7, 0]):
        rows[i]["id"] = row_id
    # Add skew: one inventory ID covers a third of the rows, and one column has a single value.
    for row in rows[::3]:
        row["inventory_id"] = "417"
    rows[30].update(feat_d_6=1.5, age_group="__RARE__" if offset else "1")
    return rows


def _add_prediction_edge_cases(rows: list[dict]) -> list[dict]:
    has_labels = "y" in rows[0]
    extra_rows = [
        {
            "id": -i,
            "model_name": model,
            "fold": i % 2,
            "p": p,
            **({"y": label_fn(i)} if has_labels else {}),
        }
        for model, label_fn in [
            ("seq_net", lambda i: i % 2),
            ("trees_a", lambda i: i % 3),
            ("one_class", lambda i: 0),
        ]
        for i, p in enumerate([None, NAN, INF, -INF, 0.0, 1.0, -0.1, 1.1, 0.25])
    ]
    constant_rows = [
        {**row, "model_name": "constant", "p": 0.3}
        for row in rows
        if row["model_name"] == "seq_net"
    ]
    return rows + extra_rows + constant_rows + [rows[0]] * 200


def _append_numbered_rows(
    rows: list[dict], order_column: str, extra_rows: list[dict]
) -> list[dict]:
    return rows + [
        {order_column: 1000 + 2 * i, **row} for i, row in enumerate(extra_rows)
    ]


def _add_step_edge_cases(rows: list[dict]) -> list[dict]:
    columns = ("feature", "op", "value1", "value2", "threshold", "params")
    return _append_numbered_rows(
        rows, "step_no", [dict(zip(columns, step)) for step in CLEANING_STEPS]
    )


def _add_advice_edge_cases(rows: list[dict]) -> list[dict]:
    extra_rows = [
        {
            "feature": "l_feat_14",
            "impute_strategy": " CONST: 1e7",
            "drop_recommended": "0e5",
            "clip_lower": INF,
        },
        {
            "feature": "day_of_week",
            "impute_strategy": "max",
            "max_value": 2.5,
            "drop_recommended": "nan",
        },
        {"feature": "feat_a_6", "drop_recommended": "-2"},
        {"feature": " ", "impute_strategy": "mean"},
    ]
    return _append_numbered_rows(rows, "line_no", extra_rows)


def _add_typed_plan_edge_cases(rows: list[dict]) -> list[dict]:
    extra_rows = [
        {"feature": "day_of_week", "category_map_path": "a/b/unused.json"},
        {
            "feature": "feat_b_3",
            "src_type": "numeric",
            "fillna_value": "nan",
            "clip_low": " 1 ",
            "clip_high": "-1",
        },
        {
            "feature": "feat_b_4",
            "src_type": "Numeric",
            "fillna_value": "9",
            "clip_low": "1",
        },
    ]
    return _append_numbered_rows(rows, "line_no", extra_rows)


def _make_line_appender(name_column: str, lines: list[str | None]):
    extra_rows = [{name_column: "Odd.txt", "line_text": line} for line in lines]
    return (
        lambda rows: _append_numbered_rows(rows, "line_no", extra_rows) + rows[:20] * 3
    )


_TABLE_TRANSFORMS = {
    "train_impressions": lambda rows: _impressions(rows, 0),
    "test_impressions": lambda rows: _impressions(rows, 1),
    "valid_predictions": _add_prediction_edge_cases,
    "test_predictions": _add_prediction_edge_cases,
    "submission_template": lambda rows: _append_numbered_rows(
        rows, "line_no", [{"id": -(i % 10)} for i in range(40)]
    ),
    "csv_export_lines": _make_line_appender("file_name", EXPORT_LINES),
    "run_log": _make_line_appender("log_name", LOG_LINES),
    "cleaning_steps": _add_step_edge_cases,
    "cleaning_advice": _add_advice_edge_cases,
    "typed_plan": _add_typed_plan_edge_cases,
    "category_maps": list,
    "numeric_stats": list,
}


def write_edge_case_project(source_dir: Path, output_dir: Path) -> Path:
    """Copy a project's tables, adding edge cases and writing each in random order as three part files."""
    for name, transform in _TABLE_TRANSFORMS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = transform(table.to_pylist())
        random.Random(1).shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::3], table.schema), path)
    return output_dir
