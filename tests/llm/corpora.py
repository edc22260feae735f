"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickframe.operators.reshape import create_literal_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "winner",
    "digest",
    "matches",
    "origin",
    "_key",
    "verdict",
    "m",
    "score",
    "`a.b`",
)

_SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni sa shi ro mo",
    "bb": "brr sch ung ach ein ter gen lich keit ver",
    "cc": "ção ões ade mente lha nho que gua ira",
    "dd": "да не то ст ов ен при ска ный ель",
}


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank text, a very long text, a duplicate row and two texts sharing an ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text(903, 120_000)),
        (904, generate_text(904, 40)),
        (904, generate_text(904, 40)),
        (905, generate_text(905, 40)),
        (905, generate_text(906, 40)),
        (None, generate_text(907, 40)),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    return (
        create_literal_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *(f"7 AS {name}" for name in CONFLICTING_COLUMNS))
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
