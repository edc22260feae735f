"""End-to-end tests for the corpus pipeline, from raw documents to tokens."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from clickframe.llm.queries import read_table
from clickframe.operators.reshape import create_literal_df
from clickframe.runtime import materialize_as_parquet
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

BENCHMARK_TEXT = generate_text(77, 30)


def write_project(spark, data_dir: Path, rows: list[tuple]) -> str:
    create_documents_df(
        spark, rows, "doc_id long, text string, lang string"
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 2000, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    bad_rows = [
        (100, "1234 !", "aa"),
        (101, clean_rows[0][1].replace(" ", "\n"), "aa"),
        (102, clean_rows[1][1].upper() + " ung", "bb"),
        (
            103,
            f"{generate_text(103, 300)} {BENCHMARK_TEXT} {generate_text(104, 300)}",
            "aa",
        ),
    ]
    data_dir = write_project(
        spark,
        tmp_path,
        clean_rows + bad_rows + [(*row, None) for row in make_edge_case_rows()],
    )
    docs_df = read_table(spark, data_dir, "documents")
    remaining_ids = [row.doc_id for row in docs_df.collect()]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [[100, 900, 901, 902, None], [101, 904], [102], [103], []],
    ):
        assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
    assert docs_df.where("n_tokens = 0 OR length(ids) <> 4 * n_tokens").isEmpty()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_project(spark, tmp_path, [])).collect() == []
    )
