"""Tests that streaming results match batch results regardless of file arrival order or restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clickframe.operators.matrices import FeatureEncoder
from clickframe.queries import streams_sql
from clickframe.streaming import totals
from tests.helpers import assert_matches_sql


def run_with_restart(job, table_dir: Path, input_dir: Path, output_dir: str):
    """Process one file, delete its commit log entry to force a replay, then restart with two backdated files."""
    first_file, *remaining_files = sorted(table_dir.glob("*.parquet"))
    input_dir.mkdir()
    shutil.copy(first_file, input_dir)
    job(str(input_dir))
    commits = list(Path(output_dir).glob("progress/*/commits/*0*"))
    assert commits
    for commit in commits:
        commit.unlink()
    for part_file in remaining_files:
        os.utime(shutil.copy(part_file, input_dir), (1e9, 1e9))
    return job(str(input_dir))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (totals.count_arriving_categories, streams_sql.STREAM_CATEGORY_COUNTS),
        (totals.count_arriving_tokens, streams_sql.STREAM_TOKEN_COUNTS),
    ],
    ids=["categories", "tokens"],
)
def test_files_are_counted_exactly_once_after_restart(
    spark, awkward, tmp_path, output, job, sql, monkeypatch
):
    monkeypatch.setattr(totals, "BATCHES_PER_SNAPSHOT", 2)

    def run_job(input_dir):
        return job(spark, input_dir, output, files_per_batch=1)

    counts_df = run_with_restart(
        run_job, awkward / "train_impressions.parquet", tmp_path / "in", output
    )
    assert_matches_sql(counts_df.toArrow(), sql, awkward)
    assert {Path(file).parent.name for file in counts_df.inputFiles()} == {
        "from-batch-000000000002"
    }


def test_running_stream_updates_totals_as_files_arrive(spark, tmp_path, output):
    input_dir = tmp_path / "in"
    input_dir.mkdir()

    def add_input_file(name, sequence):
        pq.write_table(pa.table({"id": [1], "seq": [sequence]}), tmp_path / name)
        (tmp_path / name).rename(input_dir / name)

    def wait_for_totals(expected):
        deadline = time.monotonic() + 120
        while (
            not any(Path(output).glob("totals/*/_SUCCESS")) or read_totals() != expected
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    def read_totals():
        return dict(totals.read_current_totals(spark, output).collect())

    add_input_file("a.parquet", "7,007,x")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.count_arriving_tokens,
            spark,
            str(input_dir),
            output,
            every="1 second",
        )
        try:
            wait_for_totals({7: 2})
            add_input_file("b.parquet", "+7,8")
            wait_for_totals({7: 3, 8: 1})
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(future.result().collect()) == [(7, 3, True), (8, 1, True)]
