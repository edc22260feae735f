"""Training corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the project directory.
Each result is written as Parquet under `spark.checkpoint.dir` and read back, so losing an executor
requires recomputing at most part of one stage. All stages except the last preserve their input
columns; see `clickframe.llm` for how they handle nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.llm.bpe import Encoder
from clickframe.llm.decontamination import drop_contaminated
from clickframe.llm.exact_dedup import drop_exact_duplicates
from clickframe.llm.language import LanguageIdentifier
from clickframe.llm.queries import TOKEN_DIGESTS, get_default_tokenizer_path, read_table
from clickframe.llm.simhash import drop_near_duplicates
from clickframe.runtime import materialize_as_parquet


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return LanguageIdentifier.fit(docs).keep_accepted(docs)


def keep_first_exact_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the project's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token `ids`, with checksums of the IDs and the decoded text."""
    encoded_df = Encoder.fit(docs, get_default_tokenizer_path()).encode(
        docs, round_trip=True
    )
    return encoded_df.selectExpr("doc_id", "n_tokens", *TOKEN_DIGESTS, "ids")


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_first_exact_copy),
    ("simhash_near_dedup", keep_first_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the project's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
