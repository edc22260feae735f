"""SQL expression builders that extract regex matches and their offsets per row, without Python UDFs.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from clickframe.functions.sql import array_of, literal

CONTEXT_BEFORE = 48
CONTEXT_AFTER = 8


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`. The value is evaluated once, even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_sums(array_expr: str) -> str:
    """Build SQL for an array's inclusive prefix sums. The stride doubles on each pass, for O(n log n) steps."""
    passes = "sequence(0, int(log2(greatest(1, size(_terms)))))"
    scan_step = "transform(_sums, (_sum, _at) -> _sum + coalesce(get(_sums, _at - shiftleft(1, _pass)), 0))"
    return let(
        "_terms",
        array_expr,
        f"aggregate({passes}, _terms, (_sums, _pass) -> {scan_step})",
    )


def matches(text: str, pattern: str, prefilter: str = "true") -> str:
    """Build SQL for the leftmost non-overlapping matches: `start`, `end`, `value`, and `before`/`after` context.

    Context stops at an adjacent match. `prefilter` is a cheap predicate that must hold for every text
    containing a match. Offsets are derived from the lengths of the matches and the gaps between them.
    """
    regex = literal(pattern)
    match_structs = f"""transform(_found, (_value, _no) -> named_struct(
        'start', _ends[_no] - length(_value), 'end', _ends[_no], 'value', _value,
        'before', right(_gaps[_no], {CONTEXT_BEFORE}), 'after', left(_gaps[_no + 1], {CONTEXT_AFTER})))"""
    end_offsets = prefix_sums(
        "transform(_found, (_value, _no) -> length(_gaps[_no]) + length(_value))"
    )
    spans_expr = let(
        "_gaps", f"split({text}, {regex}, -1)", let("_ends", end_offsets, match_structs)
    )
    matches_expr = let(
        "_found",
        f"regexp_extract_all({text}, {regex}, 0)",
        f"IF(size(_found) = 0, array(), {spans_expr})",
    )
    return f"IF({prefilter}, {matches_expr}, array())"


def format_spans(spans: str, kinds: Sequence[str]) -> str:
    """Build SQL that formats spans as comma-separated `kind:start:end`, sorted by start, then by order in `kinds`."""
    rank = f"array_position({array_of(map(literal, kinds))}, _span.kind)"
    entry = "concat_ws(':', _span.kind, string(_span.start), string(_span.end))"
    with_sort_keys = f"transform({spans}, _span -> named_struct('start', _span.start, 'rank', {rank}, 'entry', {entry}))"
    return f"array_join(sort_array({with_sort_keys}).entry, ',')"
