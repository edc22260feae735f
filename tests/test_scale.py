"""Tests for the operators that avoid single-task bottlenecks on global sorts, skewed keys and large tables."""

import random
from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from clickframe.models.base import (
    EXAMPLES_PER_TASK_SETTING,
    MAX_EXAMPLES_PER_TASK,
    checkpoint_examples,
    get_training_partition_count,
)
from clickframe.operators.lookup import Lookup
from clickframe.operators.ordering import forward_fill, numbered, with_running_totals
from clickframe.operators.reshape import create_literal_df
from clickframe.operators.sampling import balanced_sample
from clickframe.operators.sequence_features import (
    with_padded_tokens,
    with_token_features,
    with_value_stats,
)
from clickframe.queries.catalog import QUERIES
from clickframe.runtime import (
    collect_bounded,
    materialize,
    ensure_min_parallelism,
    get_checkpoint_dir,
)
from tests.helpers import settings


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_rows():
    """Return rows with a hot key spanning several range partitions, many small groups and a null key."""
    rng = random.Random(3)
    groups = ["hot"] * 400 + [f"small{i % 40}" for i in range(90)] + [None] * 110
    return [
        (group, row_index, rng.randint(0, 9))
        for row_index, group in enumerate(rng.sample(groups, len(groups)))
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df, row_count = numbered(
        spark.range(0, 3000, 3, numPartitions=4), [F.desc("id")], "place", first=5
    )
    assert row_count == 1000
    assert dict(numbered_df.collect()) == {2997 - 3 * i: 5 + i for i in range(1000)}


def test_large_training_sets_use_larger_partitions_and_preserve_row_count(spark):
    df = spark.range(600_000)
    examples_df = checkpoint_examples(df)
    assert (examples_df.rdd.getNumPartitions(), examples_df.count()) == (12, 600_000)
    with settings(spark, {EXAMPLES_PER_TASK_SETTING: "20000"}):
        assert checkpoint_examples(df).rdd.getNumPartitions() == 31
    assert [get_training_partition_count(n) for n in (0, 6000, 60_000, 6_000_000)] == [
        1,
        1,
        4,
        35,
    ]
    assert 10**9 / get_training_partition_count(10**9) <= MAX_EXAMPLES_PER_TASK


def test_row_numbering_handles_empty_dataframe(spark):
    numbered_df, row_count = numbered(spark.range(0), ["id"], "place")
    assert (numbered_df.collect(), row_count) == ([], 0)


def test_running_totals_continue_across_partitions(spark, as_if_large):
    rows = make_skewed_rows()
    df = create_literal_df(spark, rows, "g string, place int, x int")
    result_df = with_running_totals(
        df, ["g"], ["place"], {"so_far": "x"}, {"total": "x"}
    )
    assert "SinglePartition" not in get_physical_plan(result_df)
    running_only_df = with_running_totals(df, ["g"], ["place"], {"so_far": "x"})
    streamed_side_plan = get_physical_plan(running_only_df).partition(
        "BroadcastExchange"
    )[0]
    assert (
        "Scan ExistingRDD" in streamed_side_plan
        and "Exchange" not in streamed_side_plan
    )
    partition_sizes = Counter(
        row[0]
        for row in result_df.selectExpr("spark_partition_id()", "so_far").collect()
    )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 0.45 * len(
        rows
    )
    actual = sorted(result_df.collect(), key=lambda row: row.place)
    for group in {row[0] for row in rows}:
        sums = list(accumulate(x for g, _, x in rows if g == group))
        assert [(row.so_far, row.total) for row in actual if row.g == group] == [
            (s, sums[-1]) for s in sums
        ]


def test_forward_fill_crosses_arrow_batches_but_not_groups(spark, as_if_large):
    df = spark.range(300).selectExpr(
        "id", "nullif(id DIV 100, 0) AS g", "IF(id % 100 IN (5, 62), -id, NULL) AS v"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = dict(
            forward_fill(df, ["g"], ["id"], "v", "latest")
            .select("id", "latest")
            .collect()
        )
    non_null_ids_by_row = {
        n: [m for m in range(n - n % 100, n + 1) if m % 100 in (5, 62)]
        for n in range(300)
    }
    assert actual == {
        n: -ids[-1] if ids else None for n, ids in non_null_ids_by_row.items()
    }
    assert forward_fill(df.limit(0), ["g"], ["id"], "v", "latest").collect() == []


def test_forward_fill_crosses_all_null_partitions(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "0 AS g", "id", "IF(id IN (5, 890), id, NULL) AS mark"
    )
    actual = dict(
        forward_fill(df, ["g"], ["id"], "mark", "latest")
        .select("id", "latest")
        .collect()
    )
    assert actual == {i: None if i < 5 else 5 if i < 890 else 890 for i in range(900)}


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    lookup = Lookup.of(spark.range(1000), "nullif(id, 1)", "2 * id")
    df = spark.range(6000).selectExpr("id", "IF(id % 3 = 0, 7, nullif(id, 1)) AS k")
    expected = {
        i: 14 if i % 3 == 0 else 2 * i if i < 1000 else None for i in range(6000)
    }

    broadcast_join_df = lookup.attach(df, "k", "v")
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert dict(broadcast_join_df.select("id", "v").collect()) == expected

    conf_overrides = {
        "spark.clickframe.broadcastBytes": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        shuffle_join_df = lookup.attach(df, "k", "v")
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        actual = shuffle_join_df.selectExpr(
            "id", "v", "k", "spark_partition_id() AS task"
        ).collect()
    assert {row.id: row.v for row in actual} == expected
    assert len({row.task for row in actual if row.k == 7}) == 8


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert (
        df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
        .startswith(get_checkpoint_dir(spark))
    )


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    get_checkpoint_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), "steps", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 steps"):
        collect_bounded(spark.range(4), "steps", limit=3)


@pytest.mark.parametrize(
    "operator", [with_token_features, with_value_stats, with_padded_tokens]
)
def test_sequences_are_repartitioned_only_below_default_parallelism(spark, operator):
    def get_plan(num_partitions):
        sequences_df = spark.range(99, numPartitions=num_partitions).selectExpr(
            "id", "string(id) AS seq"
        )
        return get_physical_plan(operator(ensure_min_parallelism(sequences_df)))

    assert "Exchange" not in get_plan(spark.sparkContext.defaultParallelism)
    assert ("Exchange" in get_plan(1)) == (spark.sparkContext.defaultParallelism > 1)


def test_exact_sampling_avoids_shuffle(spark, tiny):
    assert "Exchange" not in get_physical_plan(
        balanced_sample(spark.read.parquet(f"{tiny}/train_impressions.parquet"))
    )


@pytest.mark.parametrize(
    "name", ["hash_encode_categories", "safe_numeric_matrix", "kfold_splits"]
)
def test_row_wise_and_split_queries_avoid_shuffle(spark, tiny, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](spark, str(tiny)))


@pytest.mark.parametrize(
    "name",
    [
        "frequency_encode",
        "label_balance",
        "cyclic_time_features",
        "downsample_negatives",
    ],
)
def test_unused_columns_are_pruned(spark, tiny, name):
    plan = get_physical_plan(QUERIES[name](spark, str(tiny)))
    assert "FileScan" in plan and "seq#" not in plan and "feat_a_1#" not in plan
