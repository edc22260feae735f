"""Jobs that ingest raw data into typed, appropriately sized Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.operators.reshape import aggregate, create_literal_df
from clickframe.runtime import parallel_map, run_concurrently
from clickframe.sources.csv_export import parse_export
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.tables import read_line_table, read_table

_SPLIT_SCHEMA = """dataset string, source_rows bigint, written_rows bigint, distinct_ids bigint,
    seq_chars bigint, n_files bigint, max_file_rows bigint"""


def split_into_part_files(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    rows_per_file: int = 200_000,
) -> DataFrame:
    """Rewrite train and test as Snappy-compressed part files of bounded size and validate the row counts."""
    sources = {"train": read_table(spark, train), "test": read_table(spark, test)}
    folder = OutputFolder.claim(spark, output)

    def rewrite_dataset(name: str) -> tuple:
        written_df = folder.write_table(name, sources[name], "snappy", rows_per_file)
        seq_chars_expr = "length(seq)" if "seq" in written_df.columns else "0"
        file_rows_df = written_df.selectExpr(
            "_metadata.file_name", f"{seq_chars_expr} AS chars"
        )
        file_stats_df = aggregate(
            file_rows_df, ["file_name"], n="count(*)", chars="sum(chars)"
        )
        totals_df = aggregate(
            file_stats_df,
            [],
            rows="sum(n)",
            chars="sum(chars)",
            files="count(*)",
            fullest="max(n)",
        )
        source_count, totals, distinct_id_count = run_concurrently(
            spark,
            sources[name].count,
            totals_df.fillna(0).first,
            lambda: (
                written_df.select("id").distinct().count()
                if "id" in written_df.columns
                else None
            ),
        )
        if totals.rows != source_count:
            raise RuntimeError(f"{name}: wrote {totals.rows} of {source_count} rows")
        return (
            name,
            source_count,
            totals.rows,
            distinct_id_count,
            totals.chars,
            totals.files,
            totals.fullest,
        )

    return create_literal_df(
        spark, parallel_map(spark, rewrite_dataset, sources), _SPLIT_SCHEMA
    )


def ingest_csv_export(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse CSV exports, or a table of their lines, into typed impressions. Malformed rows are kept and counted."""
    parsed_df = parse_export(read_line_table(spark, source, "file_name"))
    folder = OutputFolder.claim(spark, output)
    impressions_df = folder.write_table("impressions", parsed_df)
    folder.report(
        "status_counts", dict(impressions_df.groupBy("status").count().collect())
    )
    return impressions_df
