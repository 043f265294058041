"""Chat formatting by perspective rotation: render each participant as the assistant in turn.

The output is ChatML, generated using only built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from adrank.llm.frames import named, get_shuffle_partitions, store, sanitize_text
from adrank.operators.joins import join_lookup
from adrank.operators.ordering import with_position

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def render_perspectives(
    turns: DataFrame,
    *,
    turns_per_part: int = 512,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Other participants become named users, and ``system`` keeps its role. Output columns:

    - ``conv_id``, ``perspective`` (the participant) and ``part``: conversations are split into parts
      of ``turns_per_part`` turns, numbered from 0, which concatenate to the full conversation;
    - ``text``;
    - ``messages``: each turn's role, speaker and content span in ``text``;
    - ``loss_spans``: the loss mask, covering assistant content and its end markers;
    - ``n_turns`` and ``n_trained``, the number of characters included in the loss.

    Spans are zero-based, end-exclusive code point offsets. They are computed from lengths, so
    markers inside the content do not affect them.

    Turns are ordered by number (nulls last), speaker and text; duplicate rows are kept. Null text
    is treated as empty, a null speaker becomes ``unknown``, and rows with a null id form one
    conversation. A system-only conversation is rendered once, with a null perspective and an empty
    loss mask. Other columns are ignored. Empty input produces empty output.
    """
    turn = named(turn_column)
    message = struct(
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        coalesce(named(speaker_column), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        sanitize_text(text_column).alias("content"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct(named(id_column).alias("id")).alias("conversation")
    messages = turns.select(conversation_key, message.alias("message"))
    turn_counts = messages.groupBy("conversation").count()
    long_conversations = store(
        turn_counts.filter(col("count") > turns_per_part).drop("count"), "long-chats"
    )
    if long_conversations.isEmpty():
        return _render_parts(_build_single_part(messages))
    short_parts = _build_single_part(
        join_lookup(messages, long_conversations, ["conversation"], "left_anti")
    )
    long_messages = join_lookup(
        messages, long_conversations, ["conversation"], "left_semi"
    )
    return _render_parts(
        short_parts.unionByName(_build_multipart(long_messages, turns_per_part))
    )


def _build_single_part(messages: DataFrame) -> DataFrame:
    """Build one row per participant for conversations known to fit in a single part."""
    participants = array_remove(array_distinct("turns.speaker"), SYSTEM)
    return (
        messages.groupBy("conversation")
        .agg(_collect_sorted_turns())
        .withColumn("part", lit(0).cast("long"))
        .withColumn("perspective", explode_outer(participants))
    )


def _build_multipart(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Build one row per part and participant, using a distributed sort to handle any length."""
    order = [col("conversation"), col("message")]
    numbered = with_position(messages, order, get_shuffle_partitions(messages))
    speakers = numbered.groupBy(
        "conversation", col("message.speaker").alias("perspective")
    )
    speakers = store(speakers.agg(F.min("position").alias("first")), "speakers")
    start_positions = speakers.groupBy("conversation").agg(
        F.min("first").alias("first")
    )
    part = floor((col("position") - col("first")) / turns_per_part).alias("part")
    parts = join_lookup(numbered, start_positions, ["conversation"]).groupBy(
        "conversation", part
    )
    participants = speakers.filter(col("perspective") != SYSTEM).drop("first")
    return join_lookup(
        parts.agg(_collect_sorted_turns()), participants, ["conversation"], "left"
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("message")).alias("turns")


def _role(turn: Column) -> Column:
    is_assistant = turn["speaker"] == col("perspective")
    return (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise("user")
    )


def _format_header(turn: Column) -> Column:
    # Sanitize the name so it cannot terminate the header line or inject a ChatML marker.
    name = concat(lit(" name="), regexp_replace(turn["speaker"], r"[\s<|>]", "_"))
    label = concat(_role(turn), when(_role(turn) == "user", name).otherwise(""))
    return concat(lit(MESSAGE_START), label, lit("\n"))


def _render_parts(parts: DataFrame) -> DataFrame:
    footer = MESSAGE_END + "\n"

    def measure_turn(turn: Column) -> Column:
        return struct(
            _role(turn).alias("role"),
            turn["speaker"].alias("speaker"),
            length(_format_header(turn)).alias("header"),
            length(turn["content"]).alias("content"),
        )

    def append_span(spans: Column, turn_info: Column) -> Column:
        previous_end = try_element_at(spans, lit(-1))["end"] + len(footer)
        start = coalesce(previous_end, lit(0)) + turn_info["header"]
        span_fields = [
            start.alias("start"),
            (start + turn_info["content"]).alias("end"),
        ]
        speaker_fields = [
            turn_info[field].alias(field) for field in ("role", "speaker")
        ]
        return concat(spans, array(struct(*speaker_fields, *span_fields)))

    def to_loss_span(span: Column) -> Column:
        return struct(
            span["start"].alias("start"), (span["end"] + len(MESSAGE_END)).alias("end")
        )

    rendered = transform(
        "turns", lambda t: concat(_format_header(t), t["content"], lit(footer))
    )
    empty_spans = array().cast(
        "array<struct<role: string, speaker: string, start: int, end: int>>"
    )
    assistant_spans = F.filter("messages", lambda span: span["role"] == "assistant")
    n_trained = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        parts.select(
            col("conversation.id").alias("conv_id"),
            "perspective",
            "part",
            array_join(rendered, "").alias("text"),
            aggregate(transform("turns", measure_turn), empty_spans, append_span).alias(
                "messages"
            ),
        )
        .withColumn("loss_spans", transform(assistant_spans, to_loss_span))
        .withColumns({"n_turns": size("messages"), "n_trained": n_trained})
    )
