"""Readers for Parquet files, CSV files and directories of part files."""

from __future__ import annotations

import logging
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickframe.columns import (
    ENCODED_CATEGORICAL_COLUMNS,
    get_feature_types,
    find_first_column,
    classify_data_type,
    require_columns,
)
from clickframe.functions.sql import quoted
from clickframe.operators.lookup import Lookup
from clickframe.operators.ordering import with_running_totals
from clickframe.operators.reshape import aggregate, with_columns
from clickframe.runtime import materialize
from clickframe.sources.storage import StoragePath

log = logging.getLogger(__name__)

FORMATS = {".parquet": "parquet", ".pq": "parquet", ".csv": "csv", ".txt": "csv"}

# These columns are compared as strings, so schema inference must not turn "07" into 7.
_TEXT_COLUMNS = ENCODED_CATEGORICAL_COLUMNS | {"seq"}


def infer_format(spark: SparkSession, path: str) -> str:
    """Return 'parquet' or 'csv' based on the path's extension, or 'parts' for any other directory."""
    storage_path = StoragePath(spark, path)
    suffix = PurePosixPath(path).suffix.lower()
    if not storage_path.exists():
        raise FileNotFoundError(f"no such file or folder: {path}")
    if suffix in FORMATS:
        return FORMATS[suffix]
    if storage_path.is_folder():
        return "parts"
    raise ValueError(
        f"cannot read {path}: the extension must be one of {', '.join(FORMATS)}"
    )


def read_table(
    spark: SparkSession, path: str, *, infer_types: bool = True
) -> DataFrame:
    """Read a Parquet file, a UTF-8 CSV file with a header, or a directory of Parquet part files.

    For CSV, categorical columns and `seq` are always read as strings. If `infer_types` is False, all columns are.
    """
    file_format = infer_format(spark, path)
    if file_format == "csv":
        inferred_schema = spark.read.csv(
            path, header=True, escape='"', inferSchema=infer_types
        ).schema
        fields = [
            (
                StructField(field.name, StringType())
                if field.name in _TEXT_COLUMNS
                else field
            )
            for field in inferred_schema
        ]
        return spark.read.csv(path, StructType(fields), header=True, escape='"')
    options = {"pathGlobFilter": "*.parquet"} if file_format == "parts" else {}
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(f"no part files in {path}") from error
        raise


def with_file_order(
    scan_df: DataFrame, output_column: str, first: int = 1
) -> DataFrame:
    """Add row numbers to a file scan, ordered by file path and then by position within the file.

    Adding a per-split offset avoids a global sort of the rows. Parquet provides a row index; text
    formats need IDs generated at read time and are checkpointed to keep those IDs stable.
    """
    if "row_index" in scan_df.select("_metadata.*").columns:
        indexed_df = scan_df.selectExpr(
            "*", "_metadata.file_path AS _piece", "_metadata.row_index AS _tick"
        )
    else:
        split_expr = "struct(_metadata.file_path, _metadata.file_block_start) AS _piece"
        indexed_df = materialize(
            scan_df.selectExpr(
                "*", split_expr, "monotonically_increasing_id() AS _tick"
            )
        )
    split_stats_df = aggregate(
        indexed_df, ["_piece"], n="count(*)", first_tick="min(_tick)"
    )
    running_totals_df = with_running_totals(
        split_stats_df, [], ["_piece"], {"so_far": "n"}
    )
    offset_lookup = Lookup.of(
        running_totals_df, "_piece", f"{first} + so_far - n - first_tick"
    )
    with_offsets_df = offset_lookup.attach(
        indexed_df, "_piece", "_shift", spread_by="_tick"
    )
    return with_columns(with_offsets_df, {output_column: "_tick + _shift"}).drop(
        "_piece", "_tick", "_shift"
    )


def read_line_table(spark: SparkSession, path: str, name_column: str) -> DataFrame:
    """Read text lines into the columns `name_column`, `line_no` (1-based) and `line_text`.

    The source can be a .csv or .txt file, a directory of such files, or a Parquet table that
    already has these columns. Files in a directory are identified by their relative path.
    """
    file_format = infer_format(spark, path)
    storage_path = StoragePath(spark, path)
    text_df = None
    if file_format != "parquet":
        text_df = spark.read.text(
            path, pathGlobFilter="*.{csv,txt,CSV,TXT}", recursiveFileLookup=True
        )
    if text_df is None or (file_format == "parts" and text_df.isEmpty()):
        return read_table(spark, path).select(name_column, "line_no", "line_text")

    relative_path_expr = (
        f"substr(_metadata.file_path, {len(storage_path.uri().rstrip('/')) + 2})"
    )
    name_expr = (
        relative_path_expr if storage_path.is_folder() else "_metadata.file_name"
    )
    lines_df = with_file_order(
        text_df.selectExpr(f"{name_expr} AS name", "value"), "overall_no"
    )
    file_start_lookup = Lookup.of(
        aggregate(lines_df, ["name"], start="min(overall_no)"), "name", "start"
    )
    return file_start_lookup.attach(
        lines_df, "name", "start", spread_by="overall_no"
    ).selectExpr(
        f"name AS {name_column}",
        "overall_no - start + 1 AS line_no",
        "value AS line_text",
    )


def read_impressions(
    spark: SparkSession, path: str, *, labelled: bool = False
) -> DataFrame:
    """Read an impression table, generating 0-based IDs in file order if it has no ID column."""
    df = read_table(spark, path).withColumnRenamed("ID", "id")
    if labelled:
        require_columns(df, ["clicked"], f"training table {path}")
    return df if "id" in df.columns else with_file_order(df, "id", first=0)


def read_train_test(
    spark: SparkSession, train_path: str, test_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read labelled train and unlabelled test impressions, aligning their feature columns and types."""
    dfs = [
        read_impressions(spark, train_path, labelled=True),
        read_impressions(spark, test_path),
    ]
    train_features, test_features = (get_feature_types(df).keys() for df in dfs)
    if train_only_features := sorted(train_features - test_features):
        log.warning(
            "leaving out train columns that test lacks: %s",
            ", ".join(train_only_features),
        )
    if unmatched_features := train_features ^ test_features:
        dfs = [df.drop(*unmatched_features) for df in dfs]
    casts = _get_type_alignment_casts(*dfs)
    return with_columns(dfs[0], casts), with_columns(dfs[1], casts)


def _get_type_alignment_casts(
    train_df: DataFrame, test_df: DataFrame
) -> dict[str, str]:
    """Return casts for type mismatches: `id` and `seq` to string, numerics to double, others to the train type."""
    casts, test_types = {}, dict(test_df.dtypes)
    for field in train_df.schema:
        name = field.name
        train_type = field.dataType.simpleString()
        if test_types.get(name, train_type) != train_type:
            common_type = (
                "double"
                if classify_data_type(field.dataType) == "numeric"
                else train_type
            )
            casts[name] = (
                f"try_cast({quoted(name)} AS {'string' if name in ('id', 'seq') else common_type})"
            )
    return casts


def read_template(spark: SparkSession, path: str) -> DataFrame:
    """Read the `line_no` and `id` of each row required by a submission template.

    If there is no ID column, 0-based IDs are generated as in `read_impressions`. The template's
    original ID column name is stored under `header` in the `id` column's metadata.
    """
    template_df = read_table(spark, path)
    id_column = find_first_column(template_df, ("id", "ID"))
    if "line_no" not in template_df.columns:
        template_df = with_file_order(template_df, "line_no")
    return template_df.select(
        "line_no",
        F.expr(id_column or "line_no - 1").alias(
            "id", metadata={"header": id_column or "id"}
        ),
    )
