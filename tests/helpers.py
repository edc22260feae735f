"""Test helpers for reading and comparing results."""

from __future__ import annotations

import csv
import hashlib
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[dict]

# Exercise large-scale code paths on small tables: multiple partitions, many Arrow batches, few broadcasts.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.clickframe.broadcastBytes": "2000",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_table_paths(folder: Path, *table_names: str) -> list[str]:
    return [str(folder / f"{table_name}.parquet") for table_name in table_names]


def read_table_rows(folder: Path, table_name: str) -> Rows:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def read_csv_rows(folder: str | Path) -> Rows:
    """Read the rows of all CSV part files in file name order."""
    part_files = sorted(Path(folder).glob("part-*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def read_json(folder: str | Path, name: str) -> dict:
    return json.loads((Path(folder) / name).read_text())


def run_sql(sql: str, folder: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def md5_to_int(value: object) -> int:
    return int(hashlib.md5(str(value).encode()).hexdigest()[:8], 16)


def blake2b_to_int(value: object) -> int:
    return int(hashlib.blake2b(str(value).encode(), digest_size=8).hexdigest(), 16)


def roc_auc(rows: Sequence[Mapping], score_column: str = "p") -> float:
    labelled_df = pd.DataFrame(
        [
            row
            for row in rows
            if row["label"] is not None and row[score_column] is not None
        ]
    )
    positive_ranks = labelled_df[score_column].rank()[labelled_df["label"] == 1]
    n_positive = (labelled_df["label"] == 1).sum()
    return (
        (positive_ranks.sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labelled_df) - n_positive)
    )


def close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        same_length = len(actual) == len(expected)
        return (
            actual == expected
            or same_length
            and all(close(a, e, tolerance) for a, e in zip(actual, expected))
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: Rows, expected: Rows, tolerance: float | Mapping[str, float] = 1e-6
) -> None:
    """Assert that rows match within tolerance, ignoring order. Rows are paired by their non-float, non-list columns."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    sort_keys = [
        column
        for column in actual[0]
        if not any(isinstance(row[column], float | list) for row in actual)
    ]

    def sort_by_keys(rows: Rows) -> Rows:
        return sorted(rows, key=lambda row: [repr(row[key]) for key in sort_keys])

    for actual_row, expected_row in zip(sort_by_keys(actual), sort_by_keys(expected)):
        for column in actual_row:
            column_tolerance = (
                tolerance[column] if isinstance(tolerance, Mapping) else tolerance
            )
            row_key = [actual_row[key] for key in sort_keys[:3]]
            assert close(
                actual_row[column], expected_row[column], column_tolerance
            ), f"{column} at {row_key}: {actual_row[column]} != {expected_row[column]}"


def assert_matches_sql(actual: pa.Table, sql: str, folder: Path) -> None:
    expected = run_sql(sql, folder)
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    tolerances = {
        field.name: 1e-9 if field.type == pa.float64() else 1e-6
        for field in actual.schema
    }
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), tolerances)
