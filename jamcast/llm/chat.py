"""Format conversations as training windows within a token budget, with a loss mask for assistant turns.

Each turn is rendered as ``<s>role[TEXT]text</s>``. Roles and text are escaped by doubling backslashes
and inserting a backslash after the first character of every control string. This prevents control
token injection and is reversible.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from jamcast.operators.joins import broadcast_if_small
from jamcast.storage.scratch import checkpoint_with_metrics

TURN_START = "<s>"
TEXT_START = "[TEXT]"
TURN_END = "</s>"
# The delimiters above, and strings that common chat tokenizers treat as control tokens.
CONTROL_STRINGS = (
    TURN_START,
    TEXT_START,
    TURN_END,
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|",
)
# Three delimiters plus the role.
TURN_OVERHEAD_TOKENS = 4
# Longer conversations are chunked into turn-number ranges of this size, so no task handles a whole one.
TURNS_PER_STRETCH = 1024

_SYSTEM_TURN_EXPR = "if(role = 'system', struct(text, tokens), NULL)"


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one per four letters, three digits or other non-whitespace character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    control_pattern = "|".join(map(re.escape, CONTROL_STRINGS))
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), f"(?={control_pattern})(.)", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to recover the original text."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows at turn boundaries.

    A leading system turn is prepended to every window of its conversation. Before its new turns, a
    window repeats as many earlier turns as fit in both ``history`` tokens and half its available
    budget. Every turn is new in exactly one window, and assistant text contributes to the loss only
    in that window.

    Returns ``conv_id``, ``first_turn`` (zero-based position of the first new turn), ``text``,
    ``loss_spans`` (zero-based ``start`` and ``length``, in code points), ``repeated_turns`` (number of
    leading context-only turns), ``n_tokens`` and ``over_budget``. Nothing is truncated: a window
    is over budget only if the system turn and a single other turn don't fit together.

    Null roles and text are treated as empty strings, and null ids as one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept. Other columns
    are ignored, and empty input produces empty output.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget must be positive and the history not negative")
    text = coalesce("text", lit(""))
    sized_turns = turns.select(
        "conv_id",
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text.alias("text"),
        (count_tokens(escape(text)) + TURN_OVERHEAD_TOKENS)
        .cast("long")
        .alias("tokens"),
    )
    long_convs = checkpoint_with_metrics(
        sized_turns.groupBy("conversation")
        .count()
        .where(f"count > {TURNS_PER_STRETCH}")
        .drop("count")
    )
    spans = _build_window_spans(
        _with_prefix_sums(
            sized_turns.join(
                broadcast_if_small(long_convs), "conversation", "left_anti"
            )
        ),
        budget,
        history,
    )
    # Skip the union when possible to preserve partitioning by conversation for downstream operations.
    if long_convs.rows:
        chunked_turns = _with_chunked_prefix_sums(
            sized_turns.join(
                broadcast_if_small(long_convs), "conversation", "left_semi"
            )
        )
        spans = spans.unionByName(_build_window_spans(chunked_turns, budget, history))
    return _render_windows(spans, budget)


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, its token offset (``tokens_before``) and the conversation's ``system`` turn.

    The text is shuffled only here, since later grouping into windows stays within a conversation.
    """
    conv_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    cumulative_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return turns.withColumns(
        {
            "position": count("*").over(cumulative_window) - 1,
            "tokens_before": F.sum("tokens").over(cumulative_window) - col("tokens"),
            "system": first(expr(_SYSTEM_TURN_EXPR)).over(cumulative_window),
        }
    )


def _with_chunked_prefix_sums(turns: DataFrame) -> DataFrame:
    """Like ``_with_prefix_sums``, but sum within each chunk and add the totals of preceding chunks."""
    turns = turns.withColumn("stretch", expr(f"turn DIV {TURNS_PER_STRETCH}"))
    over_clause = "OVER (PARTITION BY conversation ORDER BY stretch)"
    first_turn_expr = f"min(struct(turn, role, {_SYSTEM_TURN_EXPR} AS system))"
    chunk_offsets = (
        turns.groupBy("conversation", "stretch")
        .agg(
            count("*").alias("turns"),
            F.sum("tokens").alias("tokens"),
            expr(first_turn_expr).alias("opening"),
        )
        .selectExpr(
            "conversation",
            "stretch",
            f"sum(turns) {over_clause} - turns AS position",
            f"sum(tokens) {over_clause} - tokens AS tokens_before",
            f"first(opening.system) {over_clause} AS system",
        )
    )
    chunk_window = Window.partitionBy("conversation", "stretch").orderBy(
        "turn", "role", "text"
    )
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return turns.join(
        chunk_offsets.hint("merge"), ["conversation", "stretch"]
    ).withColumns(
        {
            "position": col("position") + row_number().over(chunk_window) - 1,
            "tokens_before": col("tokens_before")
            + F.sum("tokens").over(cumulative_window)
            - col("tokens"),
        }
    )


def _build_window_spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per window, with its ``first_turn`` and the ``turns`` that follow the system turn.

    Tokens after the system turn are divided into buckets (``cell``) that overlap by the history size.
    A turn is new in the first bucket containing its start offset, and may be history for the next.
    If a bucket's last turn overflows the budget, it moves to a separate window.
    """
    bucketed_turns = turns.selectExpr(
        "conv_id",
        "system",
        f"greatest({budget} - coalesce(system.tokens, 0), 1) AS room",
        f"least({history}, room DIV 2) AS overlap",
        "greatest(tokens_before - coalesce(system.tokens, 0), 0) AS start",
        "tokens_before + tokens - coalesce(system.tokens, 0) AS stop",
        "greatest(start - overlap, 0) DIV (room - overlap) AS home",
        "struct(position, start, stop, home, role, text) AS item",
    )
    buckets = (
        bucketed_turns.withColumn(
            "cell", expr("explode(sequence(home, start DIV (room - overlap)))")
        )
        .groupBy("conv_id", "cell", "room", "overlap")
        .agg(
            first("system").alias("system"),
            expr("sort_array(collect_list(item)) AS items"),
        )
        .withColumn("fresh", expr("filter(items, it -> it.home = cell)"))
        .where("size(fresh) > 0")
        .withColumns({"head": expr("fresh[0]"), "tail": expr("element_at(fresh, -1)")})
    )

    def build_span_expr(first_turn: str, stop: str) -> str:
        return f"struct({first_turn}.position AS first_turn, {first_turn}.start AS span_start, {stop} AS span_stop)"

    spans_expr = f"""inline(if(tail.stop - head.start <= room OR tail.start = head.start,
                          array({build_span_expr("head", "tail.stop")}),
                          array({build_span_expr("head", "tail.start")}, {build_span_expr("tail", "tail.stop")})))"""
    context_start = (
        "least(span_start, greatest(span_start - overlap, span_stop - room))"
    )
    # The system turn's own item ends at 0; it is rendered from the ``system`` column instead.
    turns_expr = f"filter(items, it -> it.stop > 0 AND it.start >= {context_start} AND it.stop <= span_stop) AS turns"
    return buckets.selectExpr("*", spans_expr).selectExpr(
        "conv_id", "first_turn", "system", turns_expr
    )


def _render_windows(spans: DataFrame, budget: int) -> DataFrame:
    def render_header(role: Column) -> Column:
        return concat(lit(TURN_START), escape(role), lit(TEXT_START))

    def render_turn(turn: Column) -> Column:
        is_target = (turn["role"] == "assistant") & (
            turn["position"] >= col("first_turn")
        )
        fields = {
            "header": render_header(turn["role"]),
            "body": escape(turn["text"]),
            "is_target": is_target,
        }
        return struct(*[field.alias(name) for name, field in fields.items()])

    def append_turn(acc: Column, turn: Column) -> Column:
        start = length(acc["text"]) + length(turn["header"])
        span = struct(start.alias("start"), length(turn["body"]).alias("length"))
        mask = when(turn["is_target"], array_append(acc["mask"], span)).otherwise(
            acc["mask"]
        )
        text = concat(acc["text"], turn["header"], turn["body"], lit(TURN_END))
        return struct(text.alias("text"), mask.alias("mask"))

    system_prompt = concat(
        render_header(lit("system")), escape(col("system.text")), lit(TURN_END)
    )
    empty_mask = array().cast("array<struct<start: int, length: int>>")
    initial_acc = struct(
        coalesce(system_prompt, lit("")).alias("text"), empty_mask.alias("mask")
    )
    rendered = spans.withColumn(
        "window", aggregate(transform("turns", render_turn), initial_acc, append_turn)
    )
    history_count_expr = "size(filter(turns, it -> it.position < first_turn))"
    return rendered.selectExpr(
        "conv_id",
        "first_turn",
        "window.text",
        "window.mask AS loss_spans",
        f"{history_count_expr} + int(system IS NOT NULL AND first_turn > 0) AS repeated_turns",
        "aggregate(turns, coalesce(system.tokens, 0), (sum, it) -> sum + it.stop - it.start) AS n_tokens",
        f"n_tokens > {budget} AS over_budget",
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows into their new ``turns`` (``role``, ``text``) and loss ``targets``."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        text = substring_index(turn, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["length"]))

    rendered_turns = split("text", re.escape(TURN_END))
    new_turns = F.filter(
        rendered_turns,
        lambda turn, index: (index >= col("repeated_turns")) & (turn != ""),
    )
    return windows.withColumns(
        {
            "turns": transform(new_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the parsed windows for round-trip validation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes all text in the loss spans. SHA-256 doesn't support partial aggregation, so unlike
    formatting, this requires each conversation to fit in one row.
    """
    lines_expr = "array_join(transform(turns, it -> concat(it.role, '\\n', it.text, '\\n')), '') AS lines"
    window_content = expr(
        f"struct(first_turn, {lines_expr}, array_join(targets, '') AS loss)"
    )
    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(window_content)).alias("parts"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
        .withColumn("loss", array_join("parts.loss", ""))
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(parts.lines, ''), 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
            "n_windows",
        )
    )
