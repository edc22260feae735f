"""Queries that run the corpus operators with production settings on the tables in a project folder.

documents       doc_id, text, lang, source
benchmark       item_id, text
conversations   conv_id, turn, role, text
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickframe.llm import credentials, pii
from clickframe.llm.bpe import Encoder
from clickframe.llm.chat import rotate_perspectives
from clickframe.llm.decontamination import find_contamination
from clickframe.llm.exact_dedup import find_exact_copies
from clickframe.llm.language import LanguageIdentifier
from clickframe.llm.licenses import LicenseClassifier
from clickframe.llm.simhash import find_near_copies
from clickframe.llm.spans import format_spans

TOKENIZER_NAME = "word_bpe_49k.json"

# Checksums for comparing two tokenizations of a corpus.
TOKEN_DIGESTS = ("sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")

# Holdout split: labels for a third of the ids are excluded from training. Null ids are never held out.
_IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the tokenizer file path under the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    predictions = LanguageIdentifier.fit(docs.where(f"NOT ({_IS_HELD_OUT})")).identify(
        docs
    )
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "* EXCEPT (doc_id)"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    encoded = Encoder.fit(docs, get_default_tokenizer_path()).encode(
        docs, round_trip=True
    )
    return encoded.selectExpr("doc_id", "n_tokens", *TOKEN_DIGESTS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's spans of personal data, with counts and a checksum of the base kinds."""
    return _build_span_report(
        pii.find_personal_data(read_table(spark, folder, "documents")),
        pii.BASE_KINDS,
        pii.PII_RULES,
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation for training from the perspective of each of its roles."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that contaminate each document."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license families declared in each document."""
    docs = read_table(spark, folder, "documents")
    return LicenseClassifier.fit(docs).scan(docs)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan documents for secrets, treating each source as an owner and each document as a repository."""
    findings = credentials.find_secrets(
        read_table(spark, folder, "documents"), repository="doc_id", owner="source"
    )
    verdict_counts = (
        _count_findings("verdict", "live"),
        _count_findings("verdict", "example"),
    )
    return _build_span_report(
        findings, credentials.BASE_KINDS, credentials.SECRET_RULES, *verdict_counts
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the member retained by deduplication."""
    return find_exact_copies(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_copies(read_table(spark, folder, "documents"))


def _count_findings(field: str, value: str) -> str:
    return f"bigint(size(filter(findings, finding -> finding.{field} = '{value}'))) AS n_{value}"


def _build_span_report(
    findings: DataFrame,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
    *extra_exprs: str,
) -> DataFrame:
    return findings.selectExpr(
        "doc_id",
        *(_count_findings("kind", kind) for kind in base_kinds),
        f"sha2({format_spans('filter(findings, finding -> finding.is_base)', base_kinds)}, 256) AS base_sha256",
        f"{format_spans('findings', kinds)} AS spans",
        *extra_exprs,
    )
