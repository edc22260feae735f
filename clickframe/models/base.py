"""Example preparation and prediction logic shared by all models."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from clickframe.functions.numbers import to_bounded_float
from clickframe.functions.sql import array_of, quoted
from clickframe.runtime import materialize

METADATA_COLUMNS = ("id", "label", "fold", "is_held_out")

# Trees need a numeric sentinel for missing values. Keeping it below all other values lets one split isolate them.
_MISSING_SENTINEL = -1e30

# Training runs hundreds of short jobs, and each of their tasks returns fixed-size statistics.
EXAMPLES_PER_TASK_SETTING = "spark.clickframe.examplesPerTask"
DEFAULT_EXAMPLES_PER_TASK = 20_000
MAX_EXAMPLES_PER_TASK = 250_000

# Maps each input array column to the vector column that Spark ML reads.
_VECTOR_SOURCE_COLUMNS = {"features": "_numbers", "categories": "_categories"}


def _feature_array(columns: Sequence[str], element_expr: str) -> str:
    """Build a SQL array applying `element_expr` to each column as `x`. One lambda keeps wide tables' plans small."""
    return f"transform({array_of((f'double({quoted(column)})' for column in columns), 'DOUBLE')}, x -> {element_expr})"


def tree_features(columns: Sequence[str]) -> str:
    return _feature_array(columns, to_bounded_float("x", _MISSING_SENTINEL))


def network_features(columns: Sequence[str]) -> str:
    """Build a SQL feature array with 0 for missing values and asinh scaling, so outliers can't dominate gradients."""
    return _feature_array(columns, to_bounded_float("asinh(x)"))


def to_examples(df: DataFrame, **array_exprs: str) -> DataFrame:
    """Select the available metadata columns and the given input array expressions."""
    metadata_columns = [name for name in METADATA_COLUMNS if name in df.columns]
    return df.selectExpr(
        *metadata_columns, *[f"{sql} AS {name}" for name, sql in array_exprs.items()]
    )


def get_training_partition_count(n_rows: int) -> int:
    """Return the number of partitions to use when training on `n_rows` rows.

    Shuffling a small task's statistics costs more than computing them, so partition size and count
    both grow with the square root of the row count until the size reaches `MAX_EXAMPLES_PER_TASK`.
    """
    default_partitions = n_rows // DEFAULT_EXAMPLES_PER_TASK + 1
    return max(
        min(default_partitions, math.ceil(2 * math.sqrt(default_partitions))),
        n_rows // MAX_EXAMPLES_PER_TASK + 1,
    )


def checkpoint_examples(df: DataFrame) -> DataFrame:
    """Checkpoint examples for iterative training, in `get_training_partition_count` partitions.

    If set, `spark.clickframe.examplesPerTask` determines the partition size instead. Learners sample
    rows per partition. Partitioning and sorting by id alone makes the model independent of the input
    file layout and the cluster.
    """
    n_rows = df.count()
    rows_per_task = df.sparkSession.conf.get(EXAMPLES_PER_TASK_SETTING, None)
    n_partitions = (
        n_rows // int(rows_per_task) + 1
        if rows_per_task
        else get_training_partition_count(n_rows)
    )
    return materialize(df.repartition(n_partitions, "id").sortWithinPartitions("id"))


def with_vectors(examples: DataFrame) -> DataFrame:
    vector_sources = {
        vector: array
        for array, vector in _VECTOR_SOURCE_COLUMNS.items()
        if array in examples.columns
    }
    return examples.withColumns(
        {vector: array_to_vector(array) for vector, array in vector_sources.items()}
    )


def set_internal_output_columns(
    classifier: ProbabilisticClassifier,
) -> ProbabilisticClassifier:
    """Give the classifier's output columns internal names to avoid collisions with user columns."""
    return (
        classifier.setProbabilityCol("_probability")
        .setRawPredictionCol("_margin")
        .setPredictionCol("_class")
    )


@dataclass(frozen=True)
class Model:
    """A fitted Spark ML pipeline whose last stage is a classifier."""

    stages: PipelineModel

    def save(self, path: str) -> None:
        self.stages.save(path)

    @classmethod
    def load(cls, path: str) -> Model:
        return cls(PipelineModel.load(path))

    def predict(self, examples: DataFrame, output_column: str = "p") -> DataFrame:
        """Add the predicted click probability as `output_column`."""
        predictions = self.stages.transform(with_vectors(examples)).withColumn(
            "_both", vector_to_array("_probability")
        )
        return predictions.selectExpr(
            *map(quoted, examples.columns), f"_both[1] AS {output_column}"
        )


Learner = Callable[[DataFrame], Model]
