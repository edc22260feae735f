"""The pieces of an action history, with built-in functions."""

from __future__ import annotations

from clickframe.functions.numbers import INTEGER_PATTERN, matches, trim_whitespace


def split_sequence(history: str) -> str:
    return f"split({history}, ',')"


def token(piece: str) -> str:
    """The 64-bit integer that a piece spells, else null.

    A cast alone would also accept control characters. Plainly spelled pieces skip the pattern.
    """
    number = f"try_cast({piece} AS BIGINT)"
    return f"IF(string({number}) = {piece} OR {matches(piece, INTEGER_PATTERN)}, {number}, NULL)"


def classify_text(history: str) -> str:
    """'null', 'blank' (nothing but white space) or 'text'."""
    return f"CASE WHEN {history} IS NULL THEN 'null' WHEN {trim_whitespace(history)} = '' THEN 'blank' ELSE 'text' END"
