"""Tests for running corpus jobs through the CLI."""

from __future__ import annotations

from clickframe.cli import build_parser, main
from clickframe.llm.jobs import JOBS
from tests.llm.corpora import create_documents_df


def test_help_lists_all_jobs():
    assert all(
        job.__name__.replace("_", "-") in build_parser(JOBS).format_help()
        for job in JOBS
    )


def test_job_writes_parquet_output(spark, tmp_path, output):
    create_documents_df(spark, [(1, "a b"), (2, "a\tb"), (3, "c")]).write.parquet(
        str(tmp_path / "docs")
    )
    main(
        [
            "remove-exact-copies",
            "--documents",
            str(tmp_path / "docs"),
            "--output",
            output,
        ],
        JOBS,
    )
    assert sorted(
        row.doc_id for row in spark.read.parquet(f"{output}/documents").collect()
    ) == [1, 3]
