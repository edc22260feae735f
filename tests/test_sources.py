"""Tests for readers, output directories, and the ingestion and profiling jobs."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickframe.jobs import ingestion, profiling, sampling, submitting
from clickframe.jobs.common import load_or_build
from clickframe.sources.csv_export import EXPORT_FIELDS
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.tables import (
    read_impressions,
    read_table,
    read_template,
    read_train_test,
)
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    read_json,
    get_table_paths,
    settings,
    read_table_rows,
)

HEADER = ",".join(EXPORT_FIELDS)


def test_read_table_infers_format_from_extension(spark, tmp_path):
    pq.write_table(pa.table({"x": [1]}), tmp_path / "a.pq")
    (tmp_path / "a.txt").write_text('\ufeffx,y\n1,"a ""b"", c"\n')
    (tmp_path / "a.xlsx").write_text("x\n1\n")
    assert read_table(spark, str(tmp_path / "a.pq")).collect() == [(1,)]
    assert read_table(spark, str(tmp_path / "a.txt")).first().asDict() == {
        "x": 1,
        "y": 'a "b", c',
    }
    with pytest.raises(ValueError, match="extension"):
        read_table(spark, str(tmp_path / "a.xlsx"))
    with pytest.raises(FileNotFoundError, match="no such file"):
        read_table(spark, str(tmp_path / "absent.parquet"))
    with pytest.raises(FileNotFoundError, match="no part files"):
        read_table(spark, str(tmp_path))


def test_rows_without_ids_are_numbered_in_file_order(spark, tmp_path):
    for part, values in enumerate([range(10), range(10, 3000), range(3000, 3050)]):
        pq.write_table(
            pa.table({"x": values}),
            tmp_path / f"part-{part}.parquet",
            row_group_size=200,
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert sorted(read_impressions(spark, str(tmp_path)).collect()) == [
            (i, i) for i in range(3050)
        ]
    with pytest.raises(ValueError, match="lacks the column.* clicked"):
        read_impressions(spark, str(tmp_path), labelled=True)


def test_reads_string_test_ids_and_csv_template(spark, tmp_path):
    (tmp_path / "train.csv").write_text("x,clicked\n5,1\n")
    (tmp_path / "test.csv").write_text("ID,x\nTEST_1,6\nTEST_0,7\n")
    train_df, test_df = read_train_test(
        spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv")
    )
    assert (train_df.first().id, test_df.first().id) == ("0", "TEST_1")
    assert sorted(read_template(spark, str(tmp_path / "test.csv")).collect()) == [
        (1, "TEST_1"),
        (2, "TEST_0"),
    ]


def test_submission_preserves_template_header(spark, tmp_path, output):
    (tmp_path / "template.csv").write_text("ID,clicked\nTEST_1,0\nTEST_0,0\n")
    (tmp_path / "scores.csv").write_text("id,model_name,fold,p\nTEST_0,m,0,0.25\n")
    submitting.submit_mean_blend(
        spark, str(tmp_path / "scores.csv"), str(tmp_path / "template.csv"), output
    )
    assert read_csv_rows(f"{output}/submission") == [
        {"ID": "TEST_1", "clicked": ""},
        {"ID": "TEST_0", "clicked": "0.25"},
    ]


def test_output_folder_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "train").mkdir()
    with pytest.raises(FileExistsError):
        OutputFolder.claim(spark, str(tmp_path))
    OutputFolder.claim(spark, f"{tmp_path}/train").write_json("own.json", {})
    assert OutputFolder.claim(spark, f"{tmp_path}/train/").has("own.json")


def test_stage_is_rebuilt_only_if_incomplete_or_input_changed(spark, tmp_path, output):
    input_path, builds = tmp_path / "input.csv", []

    def build():
        builds.append(len(builds))
        return spark.range(len(builds)), spark.range(1)

    def count_train_rows():
        return load_or_build(
            OutputFolder.claim(spark, output), [str(input_path)], build
        )[0].count()

    input_path.write_text("x\n")
    assert [count_train_rows(), count_train_rows()] == [1, 1]
    input_path.write_text("x\n1\n")
    assert count_train_rows() == 2
    # Truncate the manifest to simulate an interrupted run.
    OutputFolder(spark, output).write_text("complete.json", '{"version"')
    assert count_train_rows() == 3


def test_part_files_respect_row_limit_preserve_data_and_replace_previous_output(
    spark, awkward, output
):
    input_paths = get_table_paths(awkward, "train_impressions", "test_impressions")
    ingestion.split_into_part_files(spark, *input_paths, output, rows_per_file=50)
    for row in ingestion.split_into_part_files(
        spark, *input_paths, output, rows_per_file=70
    ).collect():
        source_rows = read_table_rows(awkward, f"{row.dataset}_impressions")
        file_metadata = [
            pq.read_metadata(path)
            for path in Path(output, row.dataset).glob("part-*.parquet")
        ]
        assert (
            row.source_rows == row.written_rows == row.distinct_ids == len(source_rows)
        )
        assert row.seq_chars == sum(len(r["seq"] or "") for r in source_rows)
        assert (
            row.n_files == len(file_metadata)
            and row.max_file_rows == max(meta.num_rows for meta in file_metadata) <= 70
        )
        assert file_metadata[0].row_group(0).column(0).compression == "SNAPPY"
        assert_same_rows(
            pq.read_table(Path(output, row.dataset)).to_pylist(), source_rows, 0
        )
        (backup_dir,) = Path(output, "_earlier").glob(f"{row.dataset}-*")
        assert pq.read_table(backup_dir).num_rows == len(source_rows)


def test_ingests_csv_exports_with_and_without_bom(spark, tmp_path, output):
    export_dir = tmp_path / "new exports"
    export_dir.mkdir()
    # The second record of each file is corrupted on purpose.
    (export_dir / "b.txt").write_text(
        f'{HEADER}\r\n2,,,,,"1,2",3,0\r\n1,2,"cut\r\n', encoding="utf-8"
    )
    (export_dir / "a.csv").write_text(
        f"{HEADER}\nnão,,,,,,1e1,1\n\n1,,,,,,n/a,1\n", encoding="utf-8-sig"
    )
    df = ingestion.ingest_csv_export(spark, str(export_dir), output)
    assert sorted(
        df.select(
            "id", "file_name", "line_no", "gender", "feat_e_4", "status"
        ).collect()
    ) == [
        (0, "a.csv", 2, "não", 10.0, "ok"),
        (1, "a.csv", 4, "1", None, "coerced"),
        (2, "b.txt", 2, "2", 3.0, "ok"),
        (3, "b.txt", 3, None, None, "malformed"),
    ]
    assert read_json(output, "status_counts.json") == {
        "ok": 2,
        "coerced": 1,
        "malformed": 1,
    }
    (export_dir / "c.xlsx").write_text(HEADER)
    with pytest.raises(ValueError, match="extension"):
        ingestion.ingest_csv_export(spark, str(export_dir / "c.xlsx"), output)


def test_sequence_reports_match_summary(spark, awkward, output):
    summary = profiling.report_sequences(
        spark, *get_table_paths(awkward, "train_impressions"), output
    ).first()
    assert read_json(output, "summary.json") == summary.asDict()
    num_tokens = sum(summary.last_digit_counts)
    assert (
        sum(
            int(row["seq_len"]) * int(row["n"])
            for row in read_csv_rows(f"{output}/length_histogram")
        )
        == num_tokens
    )
    assert [
        int(row["n"]) for row in read_csv_rows(f"{output}/last_digits")
    ] == summary.last_digit_counts
    assert len(read_csv_rows(f"{output}/top_tokens")) == summary.tokens_reported
    assert (
        int(read_csv_rows(f"{output}/position_stats")[0]["n"]) == summary.rows_non_empty
    )
    assert (
        sum(pq.read_table(f"{output}/row_metrics")["seq_len"].to_pylist()) == num_tokens
    )


def test_value_counts_are_written_untrimmed(spark, tmp_path, output):
    pq.write_table(
        pa.table({"city": [" São, 1", " São, 1", 'a"b']}), tmp_path / "cities.parquet"
    )
    profiling.count_values(spark, str(tmp_path / "cities.parquet"), output)
    counts = [
        (row["text_value"], row["n"]) for row in read_csv_rows(f"{output}/value_counts")
    ]
    assert counts == [(" São, 1", "2"), ('a"b', "1")]


def test_diagnoses_selected_csv_columns(spark, tmp_path):
    input_path = tmp_path / "rows.csv"
    input_path.write_text(
        "clock,other\n" + "".join(f"{10 * i},1\n" for i in range(200)) + "n/a,1\n"
    )
    (row,) = profiling.diagnose_columns(spark, str(input_path), ["clock"]).collect()
    assert (
        row.looks_like_id,
        row.looks_like_time,
        row.looks_like_hash,
        row.pearson,
    ) == (True, True, False, None)
    with pytest.raises(ValueError, match="lacks the column.* absent"):
        profiling.diagnose_columns(spark, str(input_path), ["absent"])


def test_same_size_edit_in_input_directory_triggers_rebuild(spark, tmp_path, output):
    (tmp_path / "maps").mkdir()
    mapping_path = tmp_path / "maps" / "gender.json"
    builds = []

    def build():
        builds.append(mapping_path.read_text())
        return spark.range(1), spark.range(1)

    for text in ('["a","b"]', None, '["b","a"]'):
        if text:
            mapping_path.write_text(text)
        load_or_build(
            OutputFolder.claim(spark, output), [str(tmp_path / "maps")], build
        )
    assert builds == ['["a","b"]', '["b","a"]']


def test_parquet_rows_are_numbered_without_shuffle(spark, tmp_path):
    for name, start in (("b", 3000), ("a", 0)):
        pq.write_table(
            pa.table({"x": range(start, start + 3000)}),
            tmp_path / f"{name}.parquet",
            row_group_size=500,
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = read_impressions(spark, str(tmp_path))
        assert (
            "Exchange"
            not in df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .replace("BroadcastExchange", "")
        )
        assert sorted(df.collect()) == [(n, n) for n in range(6000)]


def test_quote_in_unquoted_field_is_literal(spark, tmp_path, output):
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\na"b"c,1,2,3,4,5,6,1\n"a"b,1,2,3,4,5,6,1\n'
    )
    df = ingestion.ingest_csv_export(spark, str(tmp_path / "a.csv"), output).orderBy(
        "id"
    )
    assert df.select("gender", "status").collect() == [
        ('a"b"c', "ok"),
        (None, "malformed"),
    ]


@pytest.mark.parametrize(
    ("layout", "texts"),
    [
        (
            "M/d/yyyy h:mm a",
            [
                "3/9/2024 11:00 PM",
                "3/10/2024 12:30 AM",
                "3/10/2024 2:30 AM",
                "10/1/2024 1:00 AM",
            ],
        ),
        (
            None,
            [
                "2024-3-9 23:00:00",
                "2024-03-10T00:30",
                "2024-03-10 02:30:00",
                "2024-10-01",
            ],
        ),
    ],
)
def test_timestamp_strings_are_ordered_by_wall_clock_time(
    spark, tmp_path, output, layout, texts
):
    pq.write_table(
        pa.table({"id": range(6), "shown": [None, "n/a", *texts[::-1]]}),
        tmp_path / "t.parquet",
    )
    # This time zone has a DST gap from 2:00 to 3:00 on 10 March 2024.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        folds_df = sampling.deal_forward_folds(
            spark, str(tmp_path / "t.parquet"), output, "shown", layout, folds=2
        )
        rows = folds_df.orderBy("time_no").collect()
    assert [(row.shown, row.valid_fold) for row in rows] == list(
        zip([*texts, None, "n/a"], [None, None, 1, 1, 2, 2])
    )
    assert rows[2].parsed_time == datetime(2024, 3, 10, 2, 30)
    assert read_json(output, "event_times.json") == {
        "rows": 6,
        "missing": 1,
        "unreadable": 1,
    }
