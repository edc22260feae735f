"""Access to the tables in a project folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickframe.operators.reshape import union_train_test
from clickframe.runtime import parallel_map, ensure_min_parallelism, new_scratch_path
from clickframe.session import configure_for_wide_tables
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.tables import read_table

TRAIN = "train_impressions"
TEST = "test_impressions"
TEMPLATE = "submission_template"
VALID_PREDICTIONS = "valid_predictions"
TEST_PREDICTIONS = "test_predictions"

# The two models in the prediction tables that the blending queries combine.
SEQUENCE_MODEL = "seq_net"
TREE_MODEL = "trees_a"


@dataclass(frozen=True)
class Project:
    """A folder with one `<table>.parquet` file or directory per table. Only the tables a query reads must exist.

    train_impressions, test_impressions   see `clickframe.columns`
    submission_template                   line_no, id
    valid_predictions, test_predictions   see `operators.predictions`
    csv_export_lines                      file_name, line_no, line_text
    run_log                               log_name, line_no, line_text
    cleaning_steps, cleaning_advice,      see `sources.side_files`
    typed_plan, category_maps,
    numeric_stats
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure_for_wide_tables(self.spark)

    def path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        return parallel_map(self.spark, self.table, names)

    def train_and_stack(self) -> tuple[DataFrame, DataFrame]:
        """Return the training table for fitting and the union of train and test for transforming."""
        train, test = self.tables(TRAIN, TEST)
        return train, union_train_test(train, test)

    def histories(self) -> DataFrame:
        """Return `dataset`, `id` and `seq` for the union of train and test."""
        train, test = (df.select("id", "seq") for df in self.tables(TRAIN, TEST))
        return union_train_test(ensure_min_parallelism(train), test)

    def new_output(self) -> OutputFolder:
        return OutputFolder(self.spark, new_scratch_path(self.spark))

    def job_arguments(self, *table_names: str) -> tuple:
        """Return a job's leading arguments: the Spark session, the input paths and a new output path."""
        return self.spark, *map(self.path, table_names), new_scratch_path(self.spark)
