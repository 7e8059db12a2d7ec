"""Format chat conversations from an event log using only DataFrame operations.

The log has the columns ``conv_id``, ``turn``, ``slot``, ``sequence``, ``kind``, ``role`` and ``text``.
Messages are identified and ordered by turn and by slot within the turn. A message's events are
applied in ``sequence`` order:

- ``message`` creates it, ``edit`` replaces its text, and ``regenerate`` restarts it with the event's text;
- ``delta`` appends streamed text;
- ``delete`` removes it, unless a ``message``, ``edit`` or ``regenerate`` event follows.

The log is shuffled once, by conversation and part. Conversations are split into parts with a fixed number of
turns so that no task or row holds an unbounded conversation. Concatenating the parts gives the full text.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from supplyops.llm.documents import text_or_empty

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 256

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"

PART_KEY = ["conv_id", "part"]
MESSAGE_KEY = [*PART_KEY, "turn", "slot"]


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert each (``conv_id``, ``turn``, ``role``, ``text``) row to a ``message`` event.

    Rows in the same turn, including duplicates, remain separate messages ordered by role and text.
    """
    messages = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    slot = row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    )
    return messages.withColumns(
        {"slot": slot, "sequence": lit(0), "kind": lit("message")}
    )


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation part: ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``, with the text escaped by
    `escape_special_tokens` and the role URL-encoded. ``loss_spans`` holds the zero-based ``start`` and
    the ``length``, in code points, of each message body from ``loss_role``.

    Events are deduplicated, and those with a null or unknown kind are dropped. Null sequences sort
    first; within a sequence number, deltas sort last, with kind and text as tiebreakers. Each message
    takes the latest non-null role among its events. Null texts and roles become empty strings, null
    turns sort last, and rows with a null ``conv_id`` form one conversation. Extra columns are ignored,
    and an empty log produces no rows.
    """
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "slot",
        "sequence",
        "kind",
        col("role").cast("string").alias("role"),
        text_or_empty().alias("text"),
    )
    return _render_messages(
        _resolve_final_messages(valid_events.repartition(*PART_KEY).distinct()),
        loss_role,
    )


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for reconciliation against the source.

    Returns ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per turn), ``loss_chars`` and
    ``loss_sha256`` (of the unescaped text in the loss spans) and ``formatted_chars`` per ``conv_id``.
    Partial SHA-256 digests cannot be combined, so this audit collects each conversation into a single row.
    """
    turns = transform(
        parse_turns(col("formatted")),
        lambda turn: _join_lines(turn["role"], turn["text"], lit("")),
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape_special_tokens(
            substr("formatted", span["start"] + 1, span["length"])
        ),
    )
    parsed_parts = parts.select(
        *PART_KEY,
        turns.alias("turns"),
        array_join(loss_texts, "").alias("trained"),
        length("formatted").alias("chars"),
    )
    sort_key = struct(isnull("part"), "part")
    return parsed_parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sha2(_concat_ordered(sort_key, array_join("turns", "")), 256).alias(
            "turns_sha256"
        ),
        F.sum(length("trained")).alias("loss_chars"),
        sha2(_concat_ordered(sort_key, col("trained")), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    roles, bodies = (
        regexp_extract_all(formatted, lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        bodies,
        lambda role, body: struct(
            url_decode(role).alias("role"), unescape_special_tokens(body).alias("text")
        ),
    )


def escape_special_tokens(text: Column) -> Column:
    """Reversibly escape special tokens by inserting an extra backslash between ``<`` and ``|``."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", r"<$1")


def _resolve_final_messages(events: DataFrame) -> DataFrame:
    """Resolve each message's final role and text. A running count excludes superseded events from collection."""
    is_delta = col("kind") == "delta"
    newest_first = Window.partitionBy(*MESSAGE_KEY).orderBy(
        *map(desc, ["sequence", is_delta, "kind", "text", "role"])
    )
    num_later_resets = count_if(~is_delta).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_events = events.withColumns(
        {"age": row_number().over(newest_first), "live": num_later_resets == 0}
    )
    messages = ranked_events.groupBy(*MESSAGE_KEY).agg(
        min_by("role", when(isnotnull("role"), col("age"))).alias("role"),
        _concat_ordered(-col("age"), when(col("live"), col("text"))).alias("text"),
        bool_or(col("live") & (col("kind") == "delete")).alias("deleted"),
    )
    return messages.filter(~col("deleted"))


def _render_messages(messages: DataFrame, loss_role: str) -> DataFrame:
    header = concat(lit(TURN_START), url_encode(text_or_empty("role")), lit("\n"))
    turns = messages.select(
        *MESSAGE_KEY,
        "role",
        header.alias("header"),
        escape_special_tokens(col("text")).alias("body"),
    )
    running_window = (
        Window.partitionBy(*PART_KEY)
        .orderBy("turn", "slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = turns.withColumn(
        "end",
        F.sum(length("header") + length("body") + len(TURN_END)).over(running_window),
    )
    span = struct(
        (col("end") - len(TURN_END) - length("body")).alias("start"),
        length("body").alias("length"),
    )
    return with_offsets.groupBy(*PART_KEY).agg(
        _concat_ordered(col("end"), concat("header", "body", lit(TURN_END))).alias(
            "formatted"
        ),
        sort_array(collect_list(when(col("role") == loss_role, span))).alias(
            "loss_spans"
        ),
    )


def _concat_ordered(sort_key: Column, text: Column) -> Column:
    """Build an aggregate expression that concatenates non-null texts in ``sort_key`` order."""
    fragments = collect_list(
        when(isnotnull(text), struct(sort_key.alias("place"), text.alias("text")))
    )
    return array_join(sort_array(fragments).getField("text"), "")


def _join_lines(*lines: Column) -> Column:
    return concat_ws("\n", *lines)
