"""Tests for chat training examples: context, reply-only loss spans and round-trip parsing.

All conversations are synthetic, including those that imitate turn markers.
"""

import random
from hashlib import sha256

from pyspark.sql.functions import col, lit

from musterbook.llm.chat import audit_examples, expand_replies, parse_turns
from musterbook.operators.frames import create_literal_df
from tests.comparing import largest_partition_share

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_creates_one_example_per_reply(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    rows = [(7, turn, role, f"é{turn}") for turn, role in enumerate(roles)]
    chat = create_literal_df(
        spark, [*reversed(rows), (8, 0, "user", "unanswered")], TURNS_SCHEMA
    )
    first, second = expand_replies(chat).orderBy("n_turns").collect()
    assert first.text == (
        "<|im_start|>system\né0<|im_end|>\n<|im_start|>user\né1<|im_end|>\n"
        "<|im_start|>assistant\né2<|im_end|>\n"
    )
    assert second.text.startswith(first.text) and (first.n_turns, second.n_turns) == (
        3,
        5,
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "é2",
        "é4",
    ]
    with_turn_end = expand_replies(chat, train_turn_end=True).orderBy("n_turns").first()
    assert (
        with_turn_end.text[with_turn_end.loss_start : with_turn_end.loss_end]
        == "é2<|im_end|>"
    )


def test_arbitrary_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant\n", "<\\|", *"<|\\\n😀%+"]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "",
        "assistant\nx",
        "a b+<|im_end|>é",
    ]
    rows = [
        (conv_id, rng.choice([turn, turn, 0, None]), rng.choice(roles), text or None)
        for conv_id, num_turns in [
            *enumerate(rng.choices(range(1, 9), k=40)),
            (None, 4),
            (50, 200),
        ]
        for turn in range(num_turns)
        for text in ["".join(rng.choices(fragments, k=rng.randrange(6)))]
    ]
    rows += [rows[0], (60, 0, "assistant", "long " * 200_000)]
    colliding_columns = {
        name: lit(1) for name in ("turns", "total", "first", "n_turns", "loss_start")
    }
    chat = create_literal_df(spark, rows, TURNS_SCHEMA).withColumns(colliding_columns)
    examples = expand_replies(chat, keep_unanswered=True)

    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected_turns = {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }
    for row in examples.withColumn("turns", parse_turns(col("text"))).collect():
        assert row.turns == expected_turns[row.conv_id][: row.n_turns]
        assert (
            row.text.count("<|im_start|>")
            == row.text.count("<|im_end|>")
            == row.n_turns
        )

    def compute_expected_audit(turns):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        return len(turns), digests[0], len(assistant_text), digests[1]

    audit = {row.conv_id: row[1:5] for row in audit_examples(examples).collect()}
    assert audit == {
        conv_id: compute_expected_audit(turns)
        for conv_id, turns in expected_turns.items()
    }


def test_long_conversation_does_not_skew_partitions(spark):
    columns = ["1L AS conv_id", "id AS turn", "'assistant' AS role", "'ok' AS text"]
    examples = expand_replies(spark.range(2000).selectExpr(*columns))
    assert largest_partition_share(examples.select("n_turns")) < 0.35


def test_empty_input_returns_no_examples(spark):
    assert audit_examples(
        expand_replies(create_literal_df(spark, [], TURNS_SCHEMA), True)
    ).isEmpty()
