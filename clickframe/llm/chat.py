"""Build chat training examples from multi-speaker conversations, one from each speaker's perspective.

Each example renders one speaker's turns as the assistant and the other speakers' turns as named
users. The loss mask covers only the text and end-of-turn markers of the assistant turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.sql import literal, quoted
from clickframe.llm.documents import TEXT
from clickframe.llm.spans import let, prefix_sums
from clickframe.operators.lookup import Lookup
from clickframe.operators.ordering import with_running_totals

MAX_TURNS = 512
MAX_BYTES = 4 << 20
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_SORT_COLUMNS = ("lacks_turn", "turn", "is_spoken", "speaker", "text_hash")


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    max_turns: int = MAX_TURNS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Render one training example per conversation segment and speaker.

    `turns` must have `conv_id`, `turn`, `role`, `text` and the column named by `speaker_col`. The result
    has `conv_id`, `segment`, `perspective`, the rendered `text`, `mask`, `n_turns` and `n_masked_chars`.
    Turns with the role 'system' appear in every perspective but do not get one of their own. The
    mask is a list of spans with `start` and exclusive `end` offsets in code points.

    Long conversations are split at turn boundaries into consecutive segments numbered from 0, each
    rendered only for its own speakers. A segment has at most `max_turns` turns and exceeds `max_bytes`
    by less than the size of its last turn. A leading system turn is prepended to every later segment.

    Turns are sorted by number, nulls last. Ties put system turns first, then sort by speaker and text
    hash. Duplicate rows are kept as separate turns. A null speaker becomes 'unknown', null text becomes
    empty, and null ids form one conversation. Special tokens in a text or speaker name are escaped with
    a space to prevent turn injection.
    """
    speaker_expr = f"regexp_replace(coalesce(string({quoted(speaker_col)}), 'unknown'), {literal(r'\s')}, ' ')"
    normalized = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS lacks_turn",
        "turn",
        "NOT role <=> 'system' AS is_spoken",
        f"{_escape_special_tokens(speaker_expr)} AS speaker",
        f"xxhash64({TEXT}) AS text_hash",
        f"{_escape_special_tokens(TEXT)} AS text",
    )
    segments = _assign_segments(normalized, max_turns, max_bytes).groupBy(
        "conv_id", "segment"
    )
    dialogues = segments.agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS, "text"))).alias(
            "turns"
        )
    )
    perspectives = dialogues.selectExpr(
        "*",
        "explode(array_distinct(filter(turns, t -> t.is_spoken).speaker)) AS perspective",
    )

    is_assistant = "t.is_spoken AND t.speaker = perspective"
    role_expr = f"CASE WHEN {is_assistant} THEN 'assistant' WHEN t.is_spoken THEN 'user name=' || t.speaker ELSE 'system' END"
    messages_expr = rf"transform(turns, t -> concat('{TURN_START}', {role_expr}, '\n', t.text, '{TURN_END}\n'))"
    span_expr = f"IF({is_assistant}, named_struct('start', stop - 1 - {len(TURN_END)} - length(t.text), 'end', stop - 1), NULL)"
    mask_expr = f"zip_with(turns, {prefix_sums('transform(_pieces, piece -> length(piece))')}, (t, stop) -> {span_expr})"
    example_expr = f"named_struct('text', array_join(_pieces, ''), 'mask', filter({mask_expr}, span -> span IS NOT NULL))"
    rendered = perspectives.selectExpr(
        "* EXCEPT (turns)",
        f"{let('_pieces', messages_expr, example_expr)} AS view",
        "size(turns) AS n",
    )
    masked_chars_expr = "aggregate(view.mask, 0L, (chars, span) -> chars + span.end - span.start) AS n_masked_chars"
    return rendered.selectExpr(
        "conv_id", "segment", "perspective", "view.*", "n AS n_turns", masked_chars_expr
    )


def _escape_special_tokens(text_expr: str) -> str:
    return f"replace({text_expr}, '<|im_', '< |im_')"


def _assign_segments(turns: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add a `segment` column. Only long conversations need running totals, which are range-partitioned across tasks.

    A turn's `load` is its share of the segment's turn limit or byte limit, whichever is larger.
    """
    capacity = max_turns * max_bytes
    byte_load_expr = f"{max_turns}L * (octet_length(speaker) + octet_length(text))"
    with_load = turns.selectExpr(
        "*", f"least({capacity}L, greatest({max_bytes}L, {byte_load_expr})) AS load"
    )
    totals = with_load.groupBy("conv_id").agg(F.sum("load").alias("load"))
    long_conversations = Lookup.of(
        totals.where(F.col("load") > capacity), "conv_id", "true"
    )
    if long_conversations.entries.isEmpty():
        return turns.selectExpr("*", "0L AS segment")
    with_partition_id = with_load.selectExpr("*", "spark_partition_id() AS origin")
    flagged = long_conversations.attach(
        with_partition_id,
        "conv_id",
        "is_long",
        spread_by="turn, origin",
        keys_from=turns,
    )
    running_totals = with_running_totals(
        flagged.where("is_long"),
        ["conv_id"],
        [*_TURN_SORT_COLUMNS, "origin"],
        {"load_so_far": "load"},
    )
    segmented = running_totals.selectExpr(
        *turns.columns, f"(load_so_far - load) DIV {capacity}L AS segment"
    )
    opening_turns = running_totals.where("load_so_far = load AND NOT is_spoken")
    single_segment = flagged.where("is_long IS NULL").selectExpr(
        *turns.columns, "0L AS segment"
    )
    return single_segment.unionByName(segmented).unionByName(
        _repeat_opening_turns(opening_turns, segmented)
    )


def _repeat_opening_turns(opening_turns: DataFrame, segmented: DataFrame) -> DataFrame:
    """Return a copy of each conversation's opening system turn for every segment after the first."""
    opening_lookup = Lookup.of(
        opening_turns, "conv_id", f"struct({', '.join(_TURN_SORT_COLUMNS)}, text)"
    )
    later_segments = (
        segmented.where("segment > 0").select("conv_id", "segment").distinct()
    )
    with_opening = opening_lookup.attach(
        later_segments, "conv_id", "opening", spread_by="segment"
    )
    return with_opening.where("opening IS NOT NULL").select(
        "conv_id", "segment", "opening.*"
    )
