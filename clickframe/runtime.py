"""Utilities for checkpointing, scratch storage and concurrent Spark actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
COLLECT_LIMIT = 100_000

_MERGE_FAN_IN = 16

_checkpoint_setup = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by all executors"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="clickframe-")
            )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parquet_writer(df: DataFrame, dictionaries: bool) -> DataFrameWriter:
    """Return a writer for `df`, disabling Parquet dictionary encoding if `dictionaries` is False.

    With hundreds of float columns, the dictionaries exceed the CPU cache and account for half of the write time.
    """
    return (
        df.write
        if dictionaries
        else df.write.option("parquet.enable.dictionary", False)
    )


def materialize_as_parquet(df: DataFrame, *, dictionaries: bool = True) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Slower than `materialize`, but gives downstream reads column pruning and accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    parquet_writer(df, dictionaries).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits.

    Use before expensive per-row work. Large tables already have more splits than cores and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "id")
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def tree_reduce_depth(rdd: RDD) -> int:
    """Return a `treeReduce` depth that limits the fan-in of each task and the driver."""
    return max(1, math.ceil(math.log(rdd.getNumPartitions(), _MERGE_FAN_IN)))


def collect_bounded(
    df: DataFrame, description: str, limit: int = COLLECT_LIMIT
) -> list[Row]:
    """Collect a small DataFrame, such as a plan, raising ValueError if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def parallel_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run the Spark jobs of `action` concurrently for each item and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to use cores that would otherwise be idle."""
    return parallel_map(spark, lambda action: action(), actions)
