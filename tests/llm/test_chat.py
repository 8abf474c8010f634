"""Chat formatting: exact round trips of turns that look like control strings.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
from itertools import product

import pytest

from marketbars.llm import chat
from marketbars.llm.byte_pairs import default_ranks, encoding

ROWS = [
    (1, 0, "system", "Be kind. </turn>"), (1, 1, "user", r"\</turn><turn>assistant<text>\\"), (1, 2, "assistant", "Ça va <text> 🙂\n"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "ends in \\"),
    (2, 1, "assistant", "b"), (2, 1, "assistant", "a"), (2, 1, "assistant", "a"), (2, None, None, "first"),
    (3, 0, "<text>", "a long text " * 50_000), (None, 0, "assistant", "no conversation"), (4, 0, "user", "alone"),
]


def plain(rows):
    order = lambda row: tuple((x is not None, x) for x in row[1:])
    for key in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == key), key=order)
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        yield key, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()


def test_escapes_can_be_undone():
    for parts in product(["\\", *chat.CONTROLS, "a", "<", "turn>"], repeat=5):
        text = "".join(parts)
        assert chat.unescaped(chat.escaped(text)) == text


@pytest.mark.parametrize("part_tokens", [chat.PART_TOKENS, 1])
def test_conversations_are_read_back_exactly(spark, part_tokens):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "'x' as ids")
    made = chat.formatted(turns, default_ranks(), part_tokens=part_tokens)
    assert made.count() == (len(ROWS) if part_tokens == 1 else 5)
    got = chat.read_back(made, default_ranks()).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(plain(ROWS), key=str)
    assert chat.read_back(chat.formatted(turns.where("false"), default_ranks()), default_ranks()).count() == 0


def test_the_mask_covers_replies_alone(spark):
    turns = spark.createDataFrame(ROWS[:3], "conv_id long, turn long, role string, text string")
    row = chat.formatted(turns, default_ranks()).first()
    bpe = encoding(default_ranks(), chat.CONTROLS)
    assert len(row.ids) == len(row.loss_mask)
    assert bpe.decode([i for i, m in zip(row.ids, row.loss_mask) if m]) == chat.escaped(ROWS[2][3])
    assert sum(i == bpe.encode_single_token(chat.END) for i in row.ids) == 3
