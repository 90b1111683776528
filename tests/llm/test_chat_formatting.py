"""Formatting conversations and reading them back (all turns are made up for the test)."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tardio.llm.chat_formatting import conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"
TURNS = [
    (1, 1, "assistant", "<|end|> or <\\|end|> or <\\\\|next|>\n|x", 0),
    (1, 0, "user", "hi <", 0),
    (1, 2, "assistant", "|> more", 0),
    (1, 3, "user", "", 0),
    (2, 0, None, None, 0),
    (2, 0, None, None, 0),
    (3, None, "<|role|>", "é\U0001f600\r\n", 0),
    (3, 5, "assistant", "", 0),
    (None, 0, "assistant", "lost", 0),
]


def expected(rows):
    chats = {}
    for conv, turn, role, text, _ in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in chats.items():
        turns.sort()
        said = "".join(f"{r}\n{t}\n" for _, _, r, t in turns)
        loss = "".join(t for _, _, r, t in turns if r == "assistant")
        out[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                     hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_turns_and_loss_text_read_back(spark):
    got = conversation_digests(format_conversations(spark.createDataFrame(TURNS, SCHEMA)))
    assert {r[0]: tuple(r)[1:5] for r in got.collect()} == expected(TURNS)


def test_adjacent_turns_of_one_role_share_a_block(spark):
    rows = [(1, 0, "user", "a", 0), (1, 1, "assistant", "b", 0), (1, 2, "assistant", "c", 0)]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == ("<|role|>user\na<|end|><|role|>assistant\nb<|next|>c<|end|>")
    assert [row.formatted[s.start:s.start + s.length] for s in row.loss_spans] == ["b", "c"]


def test_roles_with_line_breaks_are_read_back(spark):
    rows = [(1, 0, "user\nx<|line|>", "hello", 0), (1, 1, "user", "x\nhello", 0), (1, 2, "\n", "", 0)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    turns = formatted.select(read_turns(F.col("formatted"))).first()[0]
    assert [tuple(t) for t in turns] == [r[2:4] for r in rows]


def test_very_long_conversation(spark):
    rows = [(1, i, "assistant" if i % 3 else "user", f"é{i}<|", 0) for i in range(100_000)]
    got = conversation_digests(format_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert tuple(got.first())[1:5] == expected(rows)[1]


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(
        spark.createDataFrame([], SCHEMA))).count() == 0
