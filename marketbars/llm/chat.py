"""Chat conversations as token ids with a loss mask.

A turn is ``<turn>role<text>text</turn>``. The three control strings are
reserved ids: each role and text is encoded on its own, and the ids are spliced
in between, so no text can forge a turn. For readers that see the conversation
as plain text, control strings inside a role or text are escaped by a backslash:
a control string holds only after an even number of backslashes. Backslashes
elsewhere stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.byte_pairs import default_ranks, encoding
from marketbars.llm.tables import pieces

CONTROLS = TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_ANY = "|".join(map(re.escape, CONTROLS))
_PLAIN = re.compile(rf"(\\*)({_ANY}|\Z)")
_ESCAPED = re.compile(rf"(\\+)({_ANY}|\Z)")

#: Tokens after which a conversation goes on in another row.
PART_TOKENS = 1 << 20
SCHEMA = "conv_id long, part int, ids array<int>, loss_mask array<tinyint>"
READ_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escaped(text: str) -> str:
    if "\\" not in text and "<" not in text:
        return text
    return _PLAIN.sub(lambda m: 2 * m[1] + (m[2] and "\\" + m[2]), text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text) if "\\" in text else text


def formatted(turns: DataFrame, ranks: str, learned_role: str = "assistant", part_tokens: int = PART_TOKENS) -> DataFrame:
    """Token ids and loss mask of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, null first; rows of one turn by role, then by
    text; repeated rows are turns of their own. A null role or text is an
    empty one, and rows without a conv_id make up one conversation. The mask is
    1 on the texts of ``learned_role``. A conversation is one row, part 0,
    unless it is longer than ``part_tokens``: then it goes on, from turn to
    turn, in further parts. Other columns are ignored.

    Texts are encoded where they are read, so the task that puts a long
    conversation together only joins ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks, CONTROLS)
        turn, text, end = (bpe.encode_single_token(c) for c in CONTROLS)
        for batch in batches:
            for start, stop in pieces(batch.column("text")):
                part = batch.slice(start, stop - start)
                rows = []
                for role, said in zip(part.column("role").to_pylist(), part.column("text").to_pylist()):
                    head = [turn, *bpe.encode_ordinary(escaped(role or "")), text]
                    ids = np.array([*head, *bpe.encode_ordinary(escaped(said or "")), end], "<i4")
                    rows.append((len(head), ids.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary())))],
                    names=[*part.schema.names, "text_at", "ids"],
                )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, part, held, size = None, 0, [], 0
        for batch in batches:
            for conv_id, role, text_at, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text_at", "ids"))):
                if held and (conv_id != key or size >= part_tokens):
                    yield joined(key, part, held)
                    part, held, size = (part + 1 if conv_id == key else 0), [], 0
                key = conv_id
                held.append((role == learned_role, text_at, np.frombuffer(ids, "<i4")))
                size += len(held[-1][2])
        if held:
            yield joined(key, part, held)

    def joined(conv_id: int | None, part: int, held: list[tuple[bool, int, np.ndarray]]) -> pa.RecordBatch:
        learned, text_at, ids = zip(*held)
        ends = np.cumsum([len(x) for x in ids])
        steps = np.zeros(ends[-1], np.int8)  # 1 where learning begins, -1 where it ends
        begins = np.append(0, ends[:-1]) + text_at
        np.add.at(steps, begins, learned)
        np.subtract.at(steps, ends - 1, learned)
        columns = {"conv_id": [conv_id], "part": pa.array([part], pa.int32()), "ids": [np.concatenate(ids)], "loss_mask": [np.cumsum(steps, dtype=np.int8)]}
        return pa.RecordBatch.from_pydict(columns | {"conv_id": pa.array([conv_id], pa.int64())})

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    encoded = rows.mapInArrow(encode, "conv_id long, turn long, role string, text string, text_at int, ids binary")
    by_turn = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return by_turn.drop("text").mapInArrow(assemble, SCHEMA)


def read_back(conversations: DataFrame, ranks: str) -> DataFrame:
    """Digests of the turns that the rows of :func:`formatted` hold, a row for each conversation.

    ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed for each
    turn; ``loss_chars`` and ``loss_sha256`` of the text under the mask; and
    ``formatted_chars``, the length as plain text with control strings and
    escapes. Parts are read one after another, so a conversation may have any length.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks, CONTROLS)
        turn, text, end = (bpe.encode_single_token(c) for c in CONTROLS)
        names = [column.split()[0] for column in READ_SCHEMA.split(", ")]
        key = state = None

        def row() -> pa.RecordBatch:
            n, turns, chars, loss, length = state
            found = (key, n, turns.hexdigest(), chars, loss.hexdigest(), length)
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(found, types)], names=names)

        for batch in batches:
            for i, conv_id in enumerate(batch.column("conv_id").to_pylist()):
                if state and conv_id != key:
                    yield row()
                    state = None
                key, state = conv_id, state or [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch.column("ids")[i].values.to_numpy()
                mask = batch.column("loss_mask")[i].values.to_numpy()
                state[4] += len(bpe.decode(ids.tolist()))
                for a, b, c in zip(*(np.flatnonzero(ids == x) for x in (turn, text, end))):
                    role, said = (unescaped(bpe.decode(ids[x + 1 : y].tolist())) for x, y in ((a, b), (b, c)))
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                    if mask[b + 1 : c].any():
                        learned = unescaped(bpe.decode(ids[a : c + 1][mask[a : c + 1] == 1].tolist()))
                        state[2] += len(learned)
                        state[3].update(learned.encode())
        if state:
            yield row()

    ordered = conversations.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(read, READ_SCHEMA)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations with the default vocabulary and read them back."""
    return read_back(formatted(turns, default_ranks()), default_ranks())
