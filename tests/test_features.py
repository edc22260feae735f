"""Tests for feature tables and the extension points for user-defined functions."""

import math

import pyarrow.parquet as pq
import pytest
from clickframe.operators import user_functions
from clickframe.operators.reshape import create_literal_df, union_train_test
from clickframe.operators.schema import restore_integers
from clickframe.operators.target_encoding import TargetEncoder
from clickframe.queries import (
    encodings,
    encodings_sql,
    sequences,
    sequences_sql,
    tables,
)
from clickframe.queries.common_sql import TRAIN_TEST_UNION, ROW_LABEL, TOKENS
from tests.helpers import (
    assert_same_rows,
    blake2b_to_int,
    collect_rows,
    run_sql,
    read_table_rows,
)


def join_sql_results(data_dir, *statements):
    first, *others = statements
    joins = " ".join(f"JOIN ({sql}) USING (dataset, id)" for sql in others)
    return run_sql(
        f"SELECT COLUMNS(lambda name: name != 'fold') FROM ({first}) {joins}", data_dir
    ).to_pylist()


def compute_hashed_bags(data_dir):
    sql = f"SELECT dataset, id, list(token) FROM {TRAIN_TEST_UNION} LEFT JOIN {TOKENS} USING (dataset, id) GROUP BY ALL"
    bags = {}
    for dataset, row_id, tokens in (
        row.values() for row in run_sql(sql, data_dir).to_pylist()
    ):
        buckets = [blake2b_to_int(token) % 128 for token in tokens if token is not None]
        bags[dataset, row_id] = [
            buckets.count(bucket) / max(1, len(buckets)) for bucket in range(128)
        ]
    return bags


def select_columns(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


@pytest.fixture(scope="module")
def enriched(awkward):
    statements = (
        encodings_sql.TARGET_ENCODE_OOF,
        sequences_sql.SEQ_TOKEN_FEATURES,
        sequences_sql.SEQ_VOCAB_RATIOS,
    )
    bags = compute_hashed_bags(awkward)
    rows = join_sql_results(
        awkward,
        *statements,
        f"SELECT dataset, id, {ROW_LABEL} AS clicked FROM {TRAIN_TEST_UNION}",
    )
    return [{**row, "hashed_bag": bags[row["dataset"], row["id"]]} for row in rows]


def test_hashed_bags(spark, awkward, enriched):
    expected = select_columns(enriched, ["dataset", "id", "hashed_bag"])
    assert_same_rows(
        collect_rows(sequences.seq_hashed_bag(spark, str(awkward))), expected
    )


def test_aggregate_features_match_joined_feature_queries(spark, awkward):
    expected = join_sql_results(
        awkward,
        encodings_sql.HASH_ENCODE_CATEGORIES,
        encodings_sql.FREQUENCY_ENCODE,
        encodings_sql.TARGET_ENCODE_KFOLD,
        sequences_sql.SEQ_VALUE_STATS,
        f"SELECT dataset, id, COLUMNS('^user_|^feat_'), {ROW_LABEL} AS clicked FROM {TRAIN_TEST_UNION}",
    )
    assert_same_rows(
        collect_rows(encodings.build_aggregate_features(spark, str(awkward))), expected
    )


def test_target_encoding_uses_only_out_of_fold_labels(spark):
    # IDs that are equal modulo 5 share a fold, so 'one_fold' appears in only one fold.
    rows = [(5 * i, "one_fold", 1) for i in range(20)] + [
        (1000 + i, "rare", 0) for i in range(19)
    ]
    train_df = create_literal_df(spark, rows, "id long, slot string, clicked int")
    test_df = create_literal_df(
        spark, [(1, "one_fold"), (2, "rare"), (3, "unseen")], "id long, slot string"
    )
    encoded_df = TargetEncoder.fit(train_df, ["slot"]).transform(
        union_train_test(train_df, test_df)
    )
    rates = {(row.dataset, row.slot): row.slot_te for row in encoded_df.collect()}
    prior = 20 / 39
    assert rates["train", "one_fold"] == rates["test", "unseen"] == pytest.approx(prior)
    assert rates["test", "one_fold"] == pytest.approx((20 + 50 * prior) / 70)
    assert rates["test", "rare"] == pytest.approx(50 * prior / 69)


def test_restore_integers_rounds_half_to_even_and_maps_invalid_values_to_sentinel(
    spark,
):
    values = [0.5, 1.5, -2.5, 2.0000001, None, math.nan, math.inf, 2.0**63, -(2.0**63)]
    restored_df = restore_integers(
        create_literal_df(spark, [(x,) for x in values], "x double"), ["x"]
    )
    assert [row.x for row in restored_df.collect()] == [
        0,
        2,
        -2,
        2,
        -1,
        -1,
        -1,
        -1,
        -(2**63),
    ]


def test_describe_tables_profiles_each_column(spark, awkward):
    profiles = (
        tables.describe_tables(spark, str(awkward)).where("dataset = 'test'").collect()
    )
    test_rows = read_table_rows(awkward, "test_impressions")
    expected = [
        (name, sum(row[name] is not None for row in test_rows), len(test_rows))
        for name in test_rows[0]
    ]
    assert [(row.column_name, row.n_filled, row.n_rows) for row in profiles] == expected
    assert (profiles[1].data_type, profiles[1].kind) == ("timestamp_ntz", "datetime")


def test_pandas_batch_function_processes_each_row_once_and_preserves_integer_precision(
    spark, as_if_large
):
    df = spark.range(300).selectExpr(
        "id", "IF(id = 7, NULL, 9007199254740993 + id) AS big"
    )
    batch_fn = user_functions.wrap_pandas_function(
        lambda pdf: pdf.assign(rest=pdf["big"] - pdf["id"])
    )
    result = user_functions.map_batches(df, batch_fn, "id long, rest long").collect()
    assert sorted(result) == [
        (i, None if i == 7 else 9007199254740993) for i in range(300)
    ]


def test_row_function_adds_one_column_per_feature(spark):
    df = create_literal_df(spark, [("1,2",), (None,)], "seq string")
    features_df = user_functions.with_row_features(
        df,
        lambda text: {"chars": len(text), "head": text[0]} if text else {},
        "head string, chars int",
    )
    assert features_df.collect() == [("1,2", "1", 3), (None, None, None)]
