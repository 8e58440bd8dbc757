"""Split conversations into training windows within a token budget, using only Spark built-ins.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Text is escaped by adding a backslash between any ``<`` and ``|`` separated by zero or more
backslashes. This prevents marker injection, and removing one backslash restores the original.

Prefix sums of token counts determine the window in which each turn is new. No window depends on
the previous one, so the blocks of a very long conversation are formatted in separate tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    greatest,
    instr,
    least,
    left,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn token overhead: two markers, the role and two newlines.
FRAME_TOKENS = 5

_SPANS = "array<struct<start int, length int>>"


def estimated_tokens(text: Column) -> Column:
    """Estimate BPE tokens: one per symbol, and one per run of up to four letters or three digits."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    turns_per_block: int = 1024,
) -> DataFrame:
    """Return one row per window of the conversations in ``turns`` (conv_id, turn, role, text).

    Every turn is new in exactly one window. Later windows start by repeating the opening system
    turn and as many recent turns as fit within ``history`` tokens and the ``budget``. Columns:

    - ``conv_id``, ``position`` (token offset of the first new turn), ``is_last``.
    - ``text``, ``n_tokens``, ``n_repeated`` (number of repeated leading turns) and ``n_new``.
    - ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of each new assistant
      text. Repeated turns are context only, so each target contributes to the loss once.
    - ``over_budget``: flags a window with a turn too long to fit alone. Turns are never truncated.

    Null roles and texts become empty strings. Null turn numbers sort last. Turns with duplicate
    numbers are all kept, ordered by role and text. Rows with a null ``conv_id`` form one
    conversation. Empty input yields empty output. A task sorts at most ``turns_per_block`` turn
    numbers of a conversation.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "The budget must be positive, and the history must not be negative."
        )
    text = coalesce("text", lit(""))
    normalized = turns.select(
        # Wrap the ID in a struct to make it a null-safe join key.
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        coalesce("role", lit("")).alias("role"),
        text.alias("text"),
        (count_tokens(text) + FRAME_TOKENS).cast("bigint").alias("tokens"),
    )
    spans = _assign_spans(
        _with_prefix_sums(normalized, turns_per_block), budget, history
    )
    # A single-block conversation is already in one partition, so its text is not shuffled again.
    single_block = _collect_window_turns(spans.filter("is_one_block"), "block")
    return _render(
        single_block.union(_collect_window_turns(spans.filter("NOT is_one_block"))),
        budget,
    )


def _with_prefix_sums(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Add the opening ``system`` turn and each turn's ``start`` and ``end`` token offsets after it.

    Sums are computed within each block of turns, then across one summary row per block.
    """
    turns = turns.withColumn(
        "block", expr(f"struct(turn IS NULL, turn DIV {turns_per_block})")
    )
    system = expr("CASE WHEN role = 'system' THEN struct(text, tokens) END").alias(
        "system"
    )
    blocks = turns.groupBy("conversation", "block").agg(
        F.sum("tokens").alias("size"),
        F.min(struct("turn", "role", system)).alias("first"),
    )
    conversation_spec = Window.partitionBy("conversation")
    ordered_spec = conversation_spec.orderBy("block")
    blocks = blocks.select(
        "conversation",
        "block",
        (F.sum("size").over(ordered_spec) - col("size")).alias("before"),
        F.sum("size").over(conversation_spec).alias("total"),
        (count("*").over(conversation_spec) == 1).alias("is_one_block"),
        first("first.system").over(ordered_spec).alias("system"),
    )
    running_sum_spec = (
        Window.partitionBy("conversation", "block")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        turns.withColumn("within", F.sum("tokens").over(running_sum_spec))
        .join(blocks, ["conversation", "block"])
        .withColumn("system_tokens", coalesce("system.tokens", lit(0)))
        .withColumn("end", col("before") + col("within") - col("system_tokens"))
        .withColumn("start", col("end") - col("tokens"))
    )


def _assign_spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Explode each turn into its own ``span`` (``is_new``) and every span that may repeat it.

    Span 0 holds all leading turns that fit. Other turns are assigned to the token stride in which
    they start, except that a turn that would overflow that stride's window gets a separate span.
    """
    own_span = expr("""
        CASE WHEN end <= room THEN 0
             WHEN end <= start DIV stride * stride + room THEN start DIV stride * 2 + 1
             ELSE start DIV stride * 2 + 2 END
    """)
    last_span = expr(f"""
        CASE WHEN total > {budget} AND start >= 0 AND tokens <= overlap
             THEN (start + overlap) DIV stride * 2 + 2 ELSE own_span END
    """)
    return (
        turns.withColumn("room", greatest(budget - col("system_tokens"), lit(1)))
        .withColumn("overlap", least(lit(history), expr("room DIV 2")))
        .withColumn("stride", col("room") - col("overlap"))
        .withColumn("own_span", own_span)
        .withColumn("span", explode(sequence("own_span", last_span)))
        .withColumn("is_new", col("span") == col("own_span"))
    )


def _collect_window_turns(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Collect each window's ``turns``. Every turn uses tokens, so the budget bounds the array size."""
    conversation_cols = ["total", "room", "overlap", "system_tokens"]
    windows = spans.groupBy(
        "conversation", *partition_cols, "span", *conversation_cols
    ).agg(
        first("system").alias("system"),
        expr("min(start) FILTER (WHERE is_new) AS new_start"),
        expr("max(end) FILTER (WHERE is_new) AS new_end"),
        expr(
            "sort_array(collect_list(struct(start, role, text, tokens, is_new))) AS turns"
        ),
    )
    included_turns = expr("""
        filter(turns, t -> t.is_new OR t.start >= greatest(new_start - overlap, new_end - room))
    """)
    repeated_system = expr("""
        CASE WHEN span > 0 AND system IS NOT NULL THEN array(struct(
            -system_tokens AS start, 'system' AS role, system.text, system.tokens, false AS is_new
        )) ELSE array() END
    """)
    return windows.filter("new_start IS NOT NULL").select(
        "conversation.conv_id",
        expr("new_start + system_tokens AS position"),
        expr("new_end + system_tokens = total AS is_last"),
        concat(repeated_system, included_turns).alias("turns"),
    )


def _render(windows: DataFrame, budget: int) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        is_target = turn["is_new"] & (turn["role"] == "assistant")
        return struct(
            header.alias("header"),
            escape(turn["text"]).alias("body"),
            is_target.alias("is_target"),
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["header"])
        length = F.length(turn["body"])
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn["is_target"], array_append(acc["spans"], span))
        return struct(
            (start + length + len(TURN_END)).alias("at"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    initial_acc = expr(f"CAST((0, array()) AS struct<at int, spans {_SPANS}>)")
    turn_texts = transform(
        "written", lambda t: concat(t["header"], t["body"], lit(TURN_END))
    )
    n_tokens = expr("aggregate(turns.tokens, 0L, (total, tokens) -> total + tokens)")
    n_new = size(F.filter("turns", lambda turn: turn["is_new"]))
    return windows.withColumn("written", transform("turns", render_turn)).select(
        "conv_id",
        "position",
        "is_last",
        array_join(turn_texts, "").alias("text"),
        n_tokens.alias("n_tokens"),
        (size("turns") - n_new).alias("n_repeated"),
        n_new.alias("n_new"),
        aggregate("written", initial_acc, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
        (n_tokens > budget).alias("over_budget"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a rendered window back into each turn's ``role`` and original ``text``."""

    def parse_turn(rendered: Column) -> Column:
        header_end = instr(rendered, "\n")
        body = substring(
            rendered, header_end + 1, F.length(rendered) - header_end - len(TURN_END)
        )
        role = url_decode(left(rendered, header_end - 1))
        return struct(role.alias("role"), unescape(body).alias("text"))

    segments = split(text, rf"\Q{TURN_START}\E")
    return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


def target_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
