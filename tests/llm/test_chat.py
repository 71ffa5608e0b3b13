"""Test chat formatting with handwritten cases and round trips. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql.functions import col

from storelens.llm import chat
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, get_physical_plan, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = "conv_id n_turns turns_sha256 loss_chars loss_sha256"


def compute_expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    replies = "".join(text for role, text in turns if role == "assistant")
    digest = lambda text: sha256(text.encode()).hexdigest()
    return conv_id, len(turns), digest(transcript), len(replies), digest(replies)


def expand_and_audit(turns_df):
    return chat.audit_examples(chat.expand_examples(turns_df, keep_unanswered=True))


def test_creates_one_example_per_reply_with_loss_on_that_reply_only():
    turns = [("system", "S"), ("user", "😀"), ("assistant", "A"), ("assistant", "</s>")]
    turns += [("user", "unanswered")]
    examples = chat.expand_examples(
        table(TURNS_SCHEMA, rows=[(1, i, *turn) for i, turn in enumerate(turns)])
    )
    first_text = "<s>[SYS]S[/SYS][INST]😀[/INST][REPLY]A</s>"
    actual = [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples.orderBy("example").collect()
    ]
    assert actual == [
        (3, first_text, "A"),
        (4, first_text + "[REPLY]<\\/s></s>", "<\\/s>"),
    ]


def test_text_and_roles_cannot_inject_control_tokens():
    rng = random.Random(5)
    fragments = [
        *chat.CONTROL_TOKENS,
        *(token[1:] for token in chat.CONTROL_TOKENS),
        *"[<\\\\\n$1é",
    ]
    make_adversarial_text = lambda: "".join(rng.choices(fragments, k=rng.randrange(6)))
    choose_role = lambda: rng.choice(
        [*chat.ROLE_DELIMITERS, "assistant", make_adversarial_text()]
    )
    sizes = [*range(1, 40), 64, 65, 300]
    conversations = {
        size: [(choose_role(), make_adversarial_text()) for _ in range(size)]
        for size in sizes
    }
    rows = [
        (size, i, *turn)
        for size, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = table(TURNS_SCHEMA, rows=rng.sample(rows, len(rows)))
    assert_rows(
        expand_and_audit(turns_df),
        DIGEST_COLUMNS,
        [compute_expected_digests(*item) for item in conversations.items()],
    )
    escaped = [row[0] for row in turns_df.select(chat.escape(col("text"))).collect()]
    assert not any(token in text for text in escaped for token in chat.CONTROL_TOKENS)


def test_short_conversations_are_expanded_and_audited_in_one_shuffle():
    conversations = {
        size: [("assistant", str(i)) for i in range(size)] for size in (3, 64, 65, 128)
    }
    rows = [
        (size, i, *turn)
        for size, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    short_df, long_df = map(
        chat.audit_examples, chat.expand_by_length(table(TURNS_SCHEMA, rows=rows))
    )
    assert get_physical_plan(short_df).count("Exchange") == 1
    assert_rows(
        short_df,
        DIGEST_COLUMNS,
        [compute_expected_digests(size, conversations[size]) for size in (3, 64)],
    )
    assert_rows(
        long_df,
        DIGEST_COLUMNS,
        [compute_expected_digests(size, conversations[size]) for size in (65, 128)],
    )


def test_formatting_handles_edge_cases_and_empty_input():
    long_text = "[" + "\\" * 200_000 + "INST]"
    rows = [(1, None, "user", "last"), (1, 0, None, None), (1, 1, "assistant", None)]
    rows += [(1, 2, "assistant", "b"), (1, 2, "assistant", "a")] * 2 + [
        (None, 0, "user", long_text)
    ]
    expected_turns = [
        ("", ""),
        *(("assistant", text) for text in ["", *"aabb"]),
        ("user", "last"),
    ]
    turns_df = add_conflicting_columns(
        table(TURNS_SCHEMA, rows=rows), "turns", "example", "first"
    )
    assert_rows(
        expand_and_audit(turns_df),
        DIGEST_COLUMNS,
        [
            compute_expected_digests(1, expected_turns),
            compute_expected_digests(None, [("user", long_text)]),
        ],
    )
    assert expand_and_audit(table(TURNS_SCHEMA)).isEmpty()
