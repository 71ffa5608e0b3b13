"""Chat formatting by prefix-target expansion: one training example per assistant turn.

An example includes all turns before the reply as context, and only the reply is trainable:

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>

A control token inside a text is escaped with a backslash after its first character, as in
``<\\/s>``, to prevent turn injection. A token that already has backslashes there gets one more,
which makes escaping reversible. The rest of the text is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    isnull,
    length,
    lit,
    nvl2,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from storelens.llm.columns import empty_if_null

BOS_TOKEN = "<s>"
TRAINABLE_ROLE = "assistant"
# Opening and closing delimiters per role. For any other role, the role name is written between
# the first two FALLBACK_ROLE_DELIMITERS.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINABLE_ROLE: ("[REPLY]", "</s>"),
}
FALLBACK_ROLE_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_TOKENS = (
    BOS_TOKEN,
    *(token for delimiters in ROLE_DELIMITERS.values() for token in delimiters),
    *FALLBACK_ROLE_DELIMITERS,
)

EXAMPLES_PER_TASK = 64

_CONTROL_PREFIX_PATTERN = (
    "([" + re.escape("".join(sorted({token[0] for token in CONTROL_TOKENS}))) + "])"
)
_CONTROL_SUFFIX_PATTERN = (
    r"(\\*+(?:" + "|".join(re.escape(token[1:]) for token in CONTROL_TOKENS) + "))"
)


def escape(text: Column) -> Column:
    """Escape every control token in the text."""
    return regexp_replace(
        text, _CONTROL_PREFIX_PATTERN + _CONTROL_SUFFIX_PATTERN, r"$1\\$2"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(
        text, _CONTROL_PREFIX_PATTERN + r"\\" + _CONTROL_SUFFIX_PATTERN, "$1$2"
    )


def expand_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into one example per assistant turn.

    example, is_last       zero-based index within the conversation, and whether it is the last
    n_turns, text          number of turns included, and their formatted text
    loss_start, loss_end   trainable span in zero-based code points: the reply without delimiters

    With ``keep_unanswered``, a conversation that does not end in a reply gets a final example with
    all its turns and an empty span, so that no turn is lost.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are separate
    turns, a null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives an empty result. Nothing is
    truncated, so a conversation must fit in one row, as must its last example. The examples of a
    long conversation are built across multiple tasks.
    """
    short_examples, long_examples = expand_by_length(turns, keep_unanswered)
    return short_examples.union(long_examples)


def expand_by_length(
    turns: DataFrame, keep_unanswered: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the ``expand_examples`` rows as two DataFrames, for short and long conversations.

    The first is still partitioned by ``conv_id``, so grouping it by conversation, as
    ``audit_examples`` does, needs no further shuffle. The second is repartitioned across tasks.
    """
    role = empty_if_null("role")
    text = empty_if_null("text")
    turn_struct = struct(
        isnull("turn").alias("last"), "turn", role.alias("role"), text.alias("text")
    )
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )

    def get_example_end(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == TRAINABLE_ROLE
        keep_final_turn = lit(keep_unanswered) & (index + 1 == size("turns"))
        return when(
            is_reply | keep_final_turn,
            struct((index + 1).alias("turns"), is_reply.alias("reply")),
        )

    rendered = conversations.select(
        "conv_id",
        transform("turns", lambda turn: _render_turn(turn["role"], turn["text"])).alias(
            "parts"
        ),
        array_compact(transform("turns", get_example_end)).alias("ends"),
        size("turns").alias("n_turns"),
    )
    chunk_starts = sequence(lit(0), size("ends"), lit(EXAMPLES_PER_TASK))
    chunks = rendered.withColumn("first", explode(chunk_starts))
    is_long = col("n_turns") > EXAMPLES_PER_TASK
    required_parts = F.slice("parts", 1, array_max(_chunk_end_offsets()["turns"]))
    long_chunks = (
        chunks.filter(is_long)
        .withColumn("parts", required_parts)
        .repartition("conv_id", "first")
    )
    return _build_examples(chunks.filter(~is_long)), _build_examples(long_chunks)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of unescaped (role, text) turns."""
    end_tokens = [
        delimiters[-1]
        for delimiters in (*ROLE_DELIMITERS.values(), FALLBACK_ROLE_DELIMITERS)
    ]
    parts = split(
        substr(formatted, lit(len(BOS_TOKEN) + 1)), "|".join(map(re.escape, end_tokens))
    )

    def parse_turn(part: Column) -> Column:
        strip_prefix = lambda prefix: substr(part, lit(len(prefix) + 1))
        fields = split(
            strip_prefix(FALLBACK_ROLE_DELIMITERS[0]),
            re.escape(FALLBACK_ROLE_DELIMITERS[1]),
        )
        for role, (start_token, _) in ROLE_DELIMITERS.items():
            role_fields = array(lit(role), strip_prefix(start_token))
            fields = when(part.startswith(start_token), role_fields).otherwise(fields)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(array_remove(parts, ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation, to reconcile the examples with the source.

    n_turns, turns_sha256     count and hash of the last example's turns, as role, LF, text, LF
    loss_chars, loss_sha256   length and hash of all trainable text, unescaped and in order
    formatted_chars           total length of all ``n_examples`` examples
    """
    loss_span = expr("substr(text, loss_start + 1, loss_end - loss_start)")
    lines = transform(
        parse_turns(col("text")),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parsed = examples.select(
        "conv_id",
        struct("example", unescape(loss_span).alias("text")).alias("target"),
        when(col("is_last"), lines).alias("lines"),
        length("text").alias("chars"),
    )
    digest = when(col("lines").isNotNull(), sha2(concat_ws("", "lines"), 256))
    trainable_text = concat_ws("", sort_array(collect_list("target"))["text"])
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("lines")).cast("long").alias("n_turns"),
        F.max(digest).alias("turns_sha256"),
        length(trainable_text).cast("long").alias("loss_chars"),
        sha2(trainable_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _chunk_end_offsets() -> Column:
    return F.slice("ends", col("first") + 1, EXAMPLES_PER_TASK)


def _build_examples(chunks: DataFrame) -> DataFrame:
    """Build each chunk's examples from its rendered turns and the index of its first example."""
    n_turns = col("end.turns")
    examples = chunks.select(
        "*", posexplode(_chunk_end_offsets()).alias("at", "end")
    ).select(
        "conv_id",
        expr("first + at").alias("example"),
        expr("first + at + 1 = size(ends)").alias("is_last"),
        n_turns.alias("n_turns"),
        concat_ws("", lit(BOS_TOKEN), F.slice("parts", 1, n_turns)).alias("text"),
        when(col("end.reply"), length(element_at("parts", n_turns))).alias(
            "reply_chars"
        ),
    )
    start_token_len, end_token_len = map(len, ROLE_DELIMITERS[TRAINABLE_ROLE])
    text_len = length("text")
    reply_len = col("reply_chars")
    span_cols = {
        "loss_start": coalesce(text_len - reply_len + start_token_len, text_len),
        "loss_end": nvl2(reply_len, text_len - end_token_len, text_len),
    }
    return examples.withColumns(span_cols).drop("reply_chars")


def _render_turn(role: Column, text: Column) -> Column:
    start_token, separator, end_token = map(lit, FALLBACK_ROLE_DELIMITERS)
    turn = concat(start_token, escape(role), separator, escape(text), end_token)
    for name, (start_token, end_token) in ROLE_DELIMITERS.items():
        delimited = concat(lit(start_token), escape(text), lit(end_token))
        turn = when(role == name, delimited).otherwise(turn)
    return turn
