"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickframe.queries import (
    cleaning,
    encodings,
    evaluation,
    profiles,
    samples,
    sequences,
    streams,
    tables,
    training,
)
from clickframe.sources.outputs import OutputFolder

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        tables,
        profiles,
        cleaning,
        encodings,
        sequences,
        samples,
        evaluation,
        training,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a project folder, writing the result as Parquet if `output` is set."""
    if name not in QUERIES:
        raise ValueError(f"unknown query {name!r}; choose one of {', '.join(QUERIES)}")
    result = QUERIES[name](spark, folder)
    return (
        OutputFolder.claim(spark, output).write_table(name, result)
        if output
        else result
    )
