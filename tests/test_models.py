"""Tests for model accuracy on holdout data and for hyperparameter search."""

import random
from dataclasses import dataclass, replace
from statistics import fmean, median

import numpy as np
import pyarrow as pa
import pytest
from clickframe.models.stopping import check_early_stopping
from clickframe.models.validation import cross_validate, pivot_predictions
from tests.helpers import roc_auc


@pytest.fixture(scope="module")
def crossed(spark):
    """Return a dataset labeled by the noisy XNOR of two features, so a model must learn their interaction."""
    rng, n = np.random.default_rng(0), 3000
    a, b = rng.random((2, n)) < 0.4
    columns = {
        "id": np.arange(n),
        "label": ((a == b) ^ (rng.random(n) < 0.05)).astype(np.int8),
        "is_held_out": np.arange(n) % 4 == 0,
        "features": list(
            np.column_stack([a, b, rng.normal(size=n)]).astype(np.float32)
        ),
        "fields": list(np.column_stack([a + 10, b + 20])),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(2).cache()


@dataclass(frozen=True)
class StubModel:
    """Stub for a fitted model that predicts by evaluating a SQL expression."""

    sql: str

    def predict(self, df, output_col):
        return df.selectExpr("*", f"double({self.sql}) AS {output_col}")


@pytest.mark.parametrize(
    ("costs", "min_improvement", "expected"),
    [
        ([5, 6, 4, 4, 4, 1], 0, (3, 5, True)),
        ([5, 4.9, 4.8, 1], 0.1, (1, 3, True)),
        ([None, None, 3, None], 0, (3, 4, False)),
    ],
)
def test_early_stopping_counts_rounds_without_improvement(
    costs, min_improvement, expected
):
    assert check_early_stopping(costs, 2, min_improvement) == expected


@pytest.mark.parametrize(
    ("in_time_order", "seen"), [(False, [6, 5, 3]), (True, [0, 1, 3])]
)
def test_cross_validate_predicts_out_of_fold(spark, in_time_order, seen):
    def fit_stub_model(examples_df):
        train_folds = {
            row.fold for row in examples_df.where("NOT is_held_out").collect()
        }
        return StubModel(str(sum(1 << fold for fold in train_folds)))

    train_df = spark.range(3).selectExpr("id", "tinyint(1) AS label", "int(id) AS fold")
    predictions = cross_validate(
        train_df,
        spark.range(1),
        {"m": fit_stub_model},
        range(3),
        in_time_order=in_time_order,
    )
    expected = [
        *(("oof", k, 1, k, seen[k]) for k in range(3)),
        ("test", 0, None, None, sum(seen) / 3),
    ]
    assert sorted(pivot_predictions(predictions, ["m"]).collect()) == expected


@pytest.fixture(scope="module")
def dealt(spark):
    return spark.range(60).selectExpr(
        "id", "tinyint(id % 2) AS label", "int(id % 3) AS fold"
    )
