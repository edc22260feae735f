"""Job entry points for the corpus operators. Each reads tables by path and writes results to an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.llm import chat, language, pii, simhash
from clickframe.llm.bpe import LEXICON_WORDS, Encoder
from clickframe.llm.credentials import find_secrets
from clickframe.llm.decontamination import drop_contaminated
from clickframe.llm.exact_dedup import drop_exact_duplicates
from clickframe.llm.licenses import LicenseClassifier
from clickframe.llm.warc import convert_arc
from clickframe.sources.outputs import OutputFolder
from clickframe.sources.tables import read_table


def identify_languages(
    spark: SparkSession,
    documents: str,
    output: str,
    labelled: str | None = None,
    min_lead: float = language.MIN_LEAD,
) -> DataFrame:
    """Predict each document's language, training on the `lang` column of `labelled` (default: `documents`)."""
    folder = OutputFolder.claim(spark, output)
    identifier = language.LanguageIdentifier.fit(
        read_table(spark, labelled or documents)
    )
    return folder.write_table(
        "languages", identifier.identify(read_table(spark, documents), min_lead)
    )


def remove_exact_copies(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Deduplicate documents whose texts are identical after whitespace normalization."""
    return OutputFolder.claim(spark, output).write_table(
        "documents", drop_exact_duplicates(read_table(spark, documents))
    )


def remove_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Remove near-duplicates, keeping one document per connected component of similar SimHash fingerprints."""
    folder = OutputFolder.claim(spark, output)
    docs = read_table(spark, documents)
    return folder.write_table(
        "documents", simhash.drop_near_duplicates(docs, shingle_words, max_distance)
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> DataFrame:
    """Drop documents that contain a copied or paraphrased benchmark item."""
    folder = OutputFolder.claim(spark, output)
    docs = read_table(spark, documents)
    return folder.write_table(
        "documents", drop_contaminated(docs, read_table(spark, benchmark))
    )


def scan_personal_data(
    spark: SparkSession, documents: str, output: str, min_score: float = pii.MIN_SCORE
) -> DataFrame:
    """List every document's spans of personal data."""
    folder = OutputFolder.claim(spark, output)
    docs = read_table(spark, documents)
    return folder.write_table("personal_data", pii.find_personal_data(docs, min_score))


def scan_secrets(
    spark: SparkSession,
    documents: str,
    output: str,
    repository: str = "repository",
    owner: str = "owner",
) -> DataFrame:
    """Detect secrets in each document and classify them by how many owners and repositories share them."""
    folder = OutputFolder.claim(spark, output)
    docs = read_table(spark, documents)
    return folder.write_table("secrets", find_secrets(docs, repository, owner))


def scan_licenses(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Detect license statements in each document and classify them by license family."""
    folder = OutputFolder.claim(spark, output)
    docs = read_table(spark, documents)
    return folder.write_table("licenses", LicenseClassifier.fit(docs).scan(docs))


def render_chats(
    spark: SparkSession,
    turns: str,
    output: str,
    speaker: str = "role",
    max_turns: int = chat.MAX_TURNS,
    max_bytes: int = chat.MAX_BYTES,
) -> DataFrame:
    """Render each conversation once per participant, with a mask marking that participant's turns."""
    rendered_df = chat.rotate_perspectives(
        read_table(spark, turns), speaker, max_turns, max_bytes
    )
    return OutputFolder.claim(spark, output).write_table("chats", rendered_df)


def tokenize(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    output: str,
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """Encode each document as packed BPE token ids."""
    folder = OutputFolder.claim(spark, output)
    docs = read_table(spark, documents)
    return folder.write_table(
        "tokens", Encoder.fit(docs, tokenizer_file, lexicon_words).encode(docs)
    )


JOBS = (
    convert_arc,
    identify_languages,
    remove_exact_copies,
    remove_near_copies,
    decontaminate,
    scan_personal_data,
    scan_secrets,
    scan_licenses,
    render_chats,
    tokenize,
)
