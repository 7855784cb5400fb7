"""Chat formatting by prefix-target expansion.

Each assistant turn becomes one training example: all preceding turns are the context, and the loss
mask covers only that turn's text. A conversation is formatted as

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>[ROLE]tool[TEXT]42[/ROLE]

Control strings in the text are escaped by inserting a backslash after the first character, as in
`<\\/s>`; already escaped ones get an additional backslash. This prevents turn injection, is fully
reversible, and leaves text without control strings unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    zip_with,
)

from tillhouse.llm.frames import checkpoint
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import BROADCAST_KEYS

ASSISTANT = "assistant"
BEGIN, STOP = "<s>", "</s>"
# Opening and closing markers per role. Other roles are written by name using OTHER_ROLE_MARKERS.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", STOP),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

# Target output size per salt bucket of a conversation. The minimum example count takes precedence.
SALT_BUCKET_BYTES = 1 << 24
MIN_EXAMPLES_PER_SALT_BUCKET = 16
_MARKER_BYTES = len("".join(OTHER_ROLE_MARKERS))


def escape(text: Column) -> Column:
    """Escape all control strings in `text`."""
    return regexp_replace(text, _control_pattern(""), r"$0\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, _control_pattern(r"\\"), "$1$2")


def expand_prefix_targets(
    turns_df: DataFrame,
    keep_unanswered: bool = False,
    train_stop: bool = False,
    lane_bytes: int = SALT_BUCKET_BYTES,
) -> DataFrame:
    """Build one example per assistant turn from rows of `conv_id`, `turn`, `role` and `text`.

    Each output row has the `conv_id`, the `example` index within the conversation, the formatted
    `text`, and the loss mask offsets `loss_start` and `loss_end` in code points. The mask includes
    the stop marker only with `train_stop`. With `keep_unanswered`, a conversation that does not end
    in an assistant turn is also emitted in full, with an empty mask. `is_whole` flags examples that
    contain every turn.

    A null text or role is treated as empty, and rows with a null `conv_id` form one conversation.
    Null turns sort last, ties are broken by role and text, and duplicate rows are separate turns.
    Nothing is truncated, so a conversation must fit in a row. Other columns are ignored, and empty
    input produces no examples.

    The turns are shuffled once. Output size is quadratic in conversation length, so long
    conversations are salted across tasks. Each salt bucket (`lane`) produces about `lane_bytes` of
    consecutive examples.
    """
    conversations_df = _format_conversations(
        _replicate_across_salt_buckets(turns_df, lane_bytes), train_stop
    )
    text_length = length("text").cast("long")
    targets = col("targets")
    if keep_unanswered:
        is_answered = try_element_at(targets, lit(-1))["end"].eqNullSafe(text_length)
        with_empty_target = array_append(
            targets, _target_struct(text_length, text_length, text_length)
        )
        conversations_df = conversations_df.withColumn(
            "targets", when(is_answered, targets).otherwise(with_empty_target)
        )

    examples_per_bucket = ceil(size(targets) / col("lanes")).cast("int")
    offset = col("lane") * examples_per_bucket
    buckets_df = conversations_df.withColumns(
        {
            "size": text_length,
            "first": offset,
            "targets": F.slice(targets, offset + 1, examples_per_bucket),
        }
    )
    target = col("target")
    return buckets_df.select("*", posexplode(targets).alias("place", "target")).select(
        "conv_id",
        (col("first") + col("place")).alias("example"),
        left("text", target["end"].cast("int")).alias("text"),
        target["loss_start"].cast("int").alias("loss_start"),
        target["loss_end"].cast("int").alias("loss_end"),
        (target["end"] == col("size")).alias("is_whole"),
        "lane",
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape(substring("text", start + 1, end - start))


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""
    role_marker, text_marker, end_marker = map(re.escape, OTHER_ROLE_MARKERS)
    openings = "|".join(re.escape(opening) for opening, _ in ROLE_MARKERS.values())
    closings = "|".join(re.escape(closing) for _, closing in ROLE_MARKERS.values())
    turn_pattern = lit(
        f"(?s)({openings}|{role_marker}.*?{text_marker})(.*?)(?:{closings}|{end_marker})"
    )

    def parse_turn(opening: Column, text: Column) -> Column:
        role = unescape(
            regexp_extract(opening, f"(?s){role_marker}(.*){text_marker}", 1)
        )
        for known_role, (marker, _) in ROLE_MARKERS.items():
            role = when(opening == marker, known_role).otherwise(role)
        return struct(role.alias("role"), unescape(text).alias("text"))

    return zip_with(
        *(regexp_extract_all(formatted_text, turn_pattern, group) for group in (1, 2)),
        parse_turn,
    )


def _replicate_across_salt_buckets(turns_df: DataFrame, lane_bytes: int) -> DataFrame:
    """Replicate each turn to every salt bucket (`lane`) of its conversation.

    `lanes` is the bucket count, which is 1 for most conversations.
    """
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    reply_count = count_if(col("role") == ASSISTANT)
    # On average, an example contains half of its conversation.
    avg_example_bytes = F.sum(octet_length("text") + _MARKER_BYTES) / 2
    examples_per_bucket = greatest(
        lane_bytes / avg_example_bytes, lit(MIN_EXAMPLES_PER_SALT_BUCKET)
    )
    hot_keys_df = checkpoint(
        turns_df.groupBy("conv_id")
        .agg(ceil(reply_count / examples_per_bucket).cast("int").alias("lanes"))
        .filter(col("lanes") > 1)
    )
    hot_keys_df = hot_keys_df.hint(
        "broadcast" if hot_keys_df.count() <= BROADCAST_KEYS else "shuffle_hash"
    )
    return (
        lookup(turns_df, hot_keys_df, "conv_id", "left", nulls_match=True)
        .fillna({"lanes": 1})
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    )


def _format_conversations(turns_df: DataFrame, train_stop: bool) -> DataFrame:
    """Return one row per salt bucket with the full conversation `text` and all its reply `targets`."""
    role, text = col("role"), col("text")
    cumulative_window = (
        Window.partitionBy("conv_id", "lane")
        .orderBy(asc_nulls_last("turn"), role, text)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = col("end")
    reply_target = _target_struct(
        end,
        end - length("marked") + len(ROLE_MARKERS[ASSISTANT][0]),
        end if train_stop else end - len(STOP),
    )
    sorted_turns = sort_array(collect_list(struct("end", "marked")))["marked"]
    return (
        turns_df.repartition("conv_id", "lane")
        .withColumn("marked", _format_turn(role, text))
        .withColumn("end", len(BEGIN) + F.sum(length("marked")).over(cumulative_window))
        .groupBy("conv_id", "lane", "lanes")
        .agg(
            concat(lit(BEGIN), array_join(sorted_turns, "")).alias("text"),
            sort_array(collect_list(when(role == ASSISTANT, reply_target))).alias(
                "targets"
            ),
        )
    )


def _format_turn(role: Column, text: Column) -> Column:
    role_marker, text_marker, closing = map(lit, OTHER_ROLE_MARKERS)
    opening = concat(role_marker, escape(role), text_marker)
    for known_role, (open_marker, close_marker) in ROLE_MARKERS.items():
        opening = when(role == known_role, open_marker).otherwise(opening)
        closing = when(role == known_role, close_marker).otherwise(closing)
    return concat(opening, escape(text), closing)


def _target_struct(end: Column, loss_start: Column, loss_end: Column) -> Column:
    return struct(
        end.alias("end"), loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )


def _control_pattern(suffix: str) -> str:
    """Build a regex matching a control string's opening bracket followed by `suffix`.

    Each bracket type has its own capture group.
    """

    def build_bracket_pattern(bracket: str) -> str:
        tails = (
            re.escape(control[1:])
            for control in CONTROL_STRINGS
            if control[0] == bracket
        )
        return rf"({re.escape(bracket)}){suffix}(?=\\*+(?:{'|'.join(tails)}))"

    return "|".join(map(build_bracket_pattern, "<["))
