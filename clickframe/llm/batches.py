"""Helpers for passing texts to Python workers in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickframe.llm.documents import TEXT

CHUNK_BYTES = 1 << 19

# Spark's default batch of 10,000 documents takes tens of megabytes, and each task holds several copies of it.
_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

# Pass text as binary so that invalid UTF-8 cannot fail the task.
TEXT_BYTES = f"CAST({TEXT} AS BINARY)"

# A function that returns one result per text in a chunk.
Kernel = Callable[[pa.Array], Sequence]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured for the session."""
    if spark.conf.get(_BATCH_LIMIT[0], None) is None:
        spark.conf.set(*_BATCH_LIMIT)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a batch size limit suited to text data."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_chunk_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes` of binary values. An oversized value gets its own slice."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode binary values as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def iter_decoded_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """Yield chunks of decoded texts from the first column of each batch."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch.column(0)):
            yield decode_texts(batch.column(0)[chunk])


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel], result_ddl: str, input_expr: str = TEXT_BYTES
) -> Column:
    """Compute a column of type `result_ddl` from the binary `input_expr`, using a kernel created once per task."""
    _limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            results = [
                pa.array(kernel(texts[chunk]), arrow_type)
                for chunk in iter_chunk_slices(texts)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_kernel, result_type)(F.expr(input_expr))
