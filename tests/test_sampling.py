"""Tests for sampling and splits: exact sizes, uniformity, and independence from partitioning."""

import math
from collections import Counter

import pytest
from clickframe.jobs.sampling import draw_sample
from clickframe.operators import sampling, splits
from clickframe.queries import samples
from tests.helpers import (
    assert_same_rows,
    blake2b_to_int,
    md5_to_int,
    get_table_paths,
    collect_rows,
    read_table_rows,
)

NUM_ROWS = 9001
CLICKED_IDS = set(range(0, NUM_ROWS, 13))


def create_impressions_df(spark, num_rows=NUM_ROWS, partitions=4):
    clicked_expr = (
        "CASE WHEN id % 13 = 0 THEN 1 WHEN id % 101 = 0 THEN NULL ELSE 0 END AS clicked"
    )
    return spark.range(num_rows, numPartitions=partitions).selectExpr(
        "id", clicked_expr, "string(id) AS payload"
    )


def assert_uniform(sampled_ids, population_ids):
    """Assert that the sample is roughly proportional to the population by ID decile and by last digit."""
    for bucket_fn in (lambda i: i * 10 // NUM_ROWS, lambda i: i % 10):
        sample_counts = Counter(map(bucket_fn, sampled_ids))
        for bucket, size in Counter(map(bucket_fn, population_ids)).items():
            expected = size * len(sampled_ids) / len(population_ids)
            assert abs(sample_counts[bucket] - expected) <= 5 * math.sqrt(expected) + 3


def get_negative_ids(rows):
    return [row.id for row in rows if row.label == 0]


def test_downsampling_keeps_all_positives_and_twice_as_many_negatives_in_random_order(
    spark,
):
    rows = sampling.with_random_row_number(
        sampling.downsample_negatives(create_impressions_df(spark))
    ).collect()
    assert {row.id for row in rows if row.label == 1} == CLICKED_IDS
    assert len(set(get_negative_ids(rows))) == 2 * len(CLICKED_IDS)
    assert all(row.payload == str(row.id) for row in rows)
    assert sorted(row.shuffle_no for row in rows) == list(
        range(1, 3 * len(CLICKED_IDS) + 1)
    )
    assert_uniform(get_negative_ids(rows), set(range(NUM_ROWS)) - CLICKED_IDS)
    first_rows = [row for row in rows if row.shuffle_no <= 600]
    assert_uniform([row.id for row in first_rows], [row.id for row in rows])
    assert abs(sum(row.label for row in first_rows) - 200) <= 5 * math.sqrt(200) + 3


def test_sample_depends_on_seed_not_partitioning(spark, as_if_large):
    def collect_sample(df, seed):
        return sorted(
            sampling.with_random_row_number(
                sampling.downsample_negatives(df, seed=seed), seed=seed
            ).collect()
        )

    assert collect_sample(create_impressions_df(spark), 1) == collect_sample(
        create_impressions_df(spark, partitions=1).repartition(7), 1
    )
    assert collect_sample(create_impressions_df(spark), 1) != collect_sample(
        create_impressions_df(spark), 2
    )


def test_downsampling_with_no_positives_or_too_few_negatives(spark):
    assert (
        sampling.downsample_negatives(
            create_impressions_df(spark).where("clicked = 0")
        ).count()
        == 0
    )
    assert sampling.downsample_negatives(create_impressions_df(spark, 2)).count() == 2


def test_balanced_sample_respects_cap(spark):
    uncapped_rows = sampling.balanced_sample(create_impressions_df(spark)).collect()
    assert Counter(row.label for row in uncapped_rows) == {
        0: len(CLICKED_IDS),
        1: len(CLICKED_IDS),
    }
    capped_rows = sampling.balanced_sample(
        create_impressions_df(spark), cap=500
    ).collect()
    assert len(capped_rows) == 500 and set(capped_rows) <= set(uncapped_rows)
    assert abs(len(get_negative_ids(capped_rows)) - 250) <= 5 * math.sqrt(250) + 3


def test_uniform_sample_prefixes_are_uniform(spark):
    rows = sorted(
        sampling.uniform_sample(create_impressions_df(spark), size=3000).collect(),
        key=lambda row: row.draw_no,
    )
    assert [row.draw_no for row in rows] == list(range(1, 3001))
    for size in (500, 3000):
        assert_uniform([row.id for row in rows[:size]], range(NUM_ROWS))


def test_thin_negatives_keeps_positives_and_validation_fold(spark):
    rows = sampling.thin_negatives(create_impressions_df(spark)).collect()
    validation_ids = {i for i in range(NUM_ROWS) if md5_to_int(i) % 5 == 0}
    assert {row.id for row in rows if row.side == "valid"} == validation_ids
    assert {
        row.id for row in rows if row.keep_probability == 1
    } == validation_ids | CLICKED_IDS
    fraction = 2 * len(CLICKED_IDS) / (NUM_ROWS - len(CLICKED_IDS))
    candidate_ids = set(range(NUM_ROWS)) - validation_ids - CLICKED_IDS
    sampled_ids = [row.id for row in rows if row.keep_probability == fraction]
    assert (
        abs(len(sampled_ids) - fraction * len(candidate_ids))
        <= 5 * math.sqrt(fraction * len(candidate_ids)) + 3
    )
    assert_uniform(sampled_ids, candidate_ids)


def test_tuning_and_final_sets_overlap_only_on_positives(spark):
    rows = sampling.tune_and_final_sets(create_impressions_df(spark)).collect()
    tune_ids, final_ids = (
        {row.id for row in rows if row.set_name == name} for name in ("tune", "final")
    )
    tune_pool_ids = {i for i in range(NUM_ROWS) if blake2b_to_int(i) % 10 == 0}
    assert tune_ids == CLICKED_IDS | tune_pool_ids
    assert (
        tune_ids & final_ids == CLICKED_IDS
        and len(final_ids) == 3 * len(CLICKED_IDS)
        and len(rows) == len(tune_ids) + len(final_ids)
    )


@pytest.mark.parametrize("n", [NUM_ROWS, 15, 1])
def test_holdouts_and_folds_have_exact_sizes(spark, n):
    df = splits.with_label(create_impressions_df(spark, n))
    rows = df.selectExpr(
        "id",
        "label",
        f"{splits.holdout_condition(df)} AS stratified_valid",
        f"{splits.holdout_condition(df, stratified=False)} AS plain_valid",
        f"{splits.kfold_expr(df)} AS stratified_fold",
        f"{splits.kfold_expr(df, stratified=False)} AS plain_fold",
    ).collect()

    def get_fold_size_range(folds):
        sizes = [folds.count(fold) for fold in range(5)]
        assert sum(sizes) == len(folds)
        return max(sizes) - min(sizes)

    assert (
        sum(row.stratified_valid for row in rows)
        == sum(row.plain_valid for row in rows)
        == math.ceil(n / 5)
    )
    assert get_fold_size_range([row.plain_fold for row in rows]) <= 1
    for label in (0, 1):
        class_rows = [row for row in rows if row.label == label]
        assert (
            abs(sum(row.stratified_valid for row in class_rows) - len(class_rows) / 5)
            < 1
        )
        assert get_fold_size_range([row.stratified_fold for row in class_rows]) <= 1
    assert_uniform([row.id for row in rows if row.stratified_fold == 3], range(n))
    num_adjacent_in_same_fold = sum(
        a.plain_fold == b.plain_fold for a, b in zip(rows, rows[1:])
    )
    assert abs(num_adjacent_in_same_fold - (n - 1) / 5) <= 5 * math.sqrt(n / 5) + 3


def test_quick_samples_select_head_and_evenly_spaced_blocks(spark):
    rows = sampling.build_quick_samples(
        create_impressions_df(spark), head_rows=10, block_rows=200
    ).collect()
    assert {row.id for row in rows if row.sample_name == "head"} == set(range(10))
    expected = {
        i
        for i in range(NUM_ROWS)
        if i // 200 % 4 == 0 and i % 200 < 100 and md5_to_int(i) % 1000 >= 800
    }
    assert {row.id for row in rows if row.sample_name == "spaced"} == expected


def test_time_series_split_is_empty_with_too_few_rows(spark):
    assert (
        splits.time_series_split(
            spark.range(5).selectExpr("id", "id AS event_time")
        ).count()
        == 0
    )


def test_id_splits_are_derived_from_id(spark, awkward, as_if_large):
    expected = [
        {
            "id": row_id,
            "bucket_no": md5_to_int(row_id) % 1000,
            "is_valid": md5_to_int(row_id) % 1000 >= 800,
            "md5_fold": md5_to_int(row_id) % 5,
            "arithmetic_fold": (row_id * 104729 + 42) % 5,
            "counter_fold": row_index % 5,
            "in_tune_pool": blake2b_to_int(row_id) % 10 == 0,
        }
        for row_index, row_id in enumerate(
            sorted(row["id"] for row in read_table_rows(awkward, "train_impressions"))
        )
    ]
    assert_same_rows(collect_rows(samples.id_splits(spark, str(awkward))), expected)


def test_sampling_queries_return_expected_row_counts(spark, awkward):
    train_rows = read_table_rows(awkward, "train_impressions")
    num_rows = len(train_rows)
    num_clicks = sum(row["clicked"] == 1 for row in train_rows)
    data_dir = str(awkward)
    assert samples.downsample_negatives(spark, data_dir).count() == 3 * num_clicks
    assert samples.balanced_sample_capped(spark, data_dir).count() == 2 * num_clicks
    assert samples.uniform_sample(spark, data_dir).count() == num_rows
    assert (
        samples.thin_negatives(spark, data_dir).where("label = 1").count() == num_clicks
    )
    assert (
        samples.tune_and_final_sets(spark, data_dir).where("set_name = 'final'").count()
        == 3 * num_clicks
    )
    assert samples.holdout_splits(spark, data_dir).where(
        "stratified_valid"
    ).count() == math.ceil(num_rows / 5)
    assert (
        samples.kfold_splits(spark, data_dir).where("plain_fold = 0").count()
        == num_rows // 5
    )


def test_written_sample_has_all_input_columns(spark, tiny, output):
    sample_df = draw_sample(
        spark, *get_table_paths(tiny, "train_impressions"), output, method="balanced"
    )
    assert sample_df.columns == [
        *read_table_rows(tiny, "train_impressions")[0],
        "label",
    ]
    with pytest.raises(ValueError, match="unknown method"):
        draw_sample(
            spark, *get_table_paths(tiny, "train_impressions"), output, method="first"
        )
