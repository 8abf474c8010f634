"""Packing token ids into training sequences by the sum-of-squares rule.

Each document is encoded and placed as it arrives. An array counts the partly
filled sequences of each fill level; a piece goes where it makes the sum of the
squared counts smallest. That keeps the open sequences spread over the levels,
so that a later piece of nearly any size finds a place that it fills up.
Each task packs the rows that it reads, so nothing is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import tables
from marketbars.llm.token_ids import crc32, default_vocabulary, word_ids

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


#: Sequences that a task holds open at most.
MOST_OPEN = 4096


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = 4 * length
        return (
            Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[at:], self.doc_tokens),
        )


@dataclass
class Packer:
    """Places pieces into sequences of ``size`` tokens; full ones are returned."""

    size: int
    levels: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(init=False)

    def __post_init__(self) -> None:
        # Level 0 stands for a new sequence and level ``size`` for a full one: neither counts.
        self.levels = np.zeros(self.size + 1, np.int64)
        self.open = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        n = len(piece)
        if n == self.size:
            return [piece]
        # Change of the sum of squares if the piece joins a sequence filled to each level.
        change = 2 * (self.levels[n:] - self.levels[: self.size + 1 - n]) + 2
        change[-1] -= 1  # filling up enters no other level
        change[0] -= 1  # a new sequence leaves no level
        change[1:][self.levels[1 : self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        level = int(len(change) - 1 - np.argmin(change[::-1]))  # of equals, the fullest
        held = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        held.append(piece)
        if level + n == self.size:
            return held
        self.levels[level + n] += 1
        self.open.setdefault(level + n, []).append(held)
        return None

    def rest(self, keep: int = 0) -> Iterator[list[Piece]]:
        """Close open sequences down to ``keep``: the emptiest are cut to fill up the fullest."""
        left = deque(held for level in sorted(self.open, reverse=True) for held in self.open[level])
        self.levels[:], self.open = 0, {}
        spare: list[Piece] = []
        while len(left) > keep:
            held = left.popleft()
            room = self.size - sum(map(len, held))
            while room and (spare or left):
                if not spare:
                    spare = left.pop()
                piece = spare.pop()
                if len(piece) > room:
                    piece, later = piece.cut(room)
                    spare.append(later)
                held.append(piece)
                room -= len(piece)
            yield held
        for held in [spare, *left] if keep else ():
            if level := sum(map(len, held)):
                self.levels[level] += 1
                self.open.setdefault(level, []).append(held)
        if spare and not keep:
            yield spare


def packed(docs: DataFrame, vocabulary: str, end_id: int, size: int = 2048, most_open: int = MOST_OPEN) -> DataFrame:
    """Pack ``docs`` (doc_id, text); a row for each piece, with its token ids.

    A document is its ids and ``end_id``; a null or blank text is ``end_id``
    alone. What exceeds ``size`` is cut into full sequences and a rest. At the
    end of a task the open sequences are filled up from each other by cutting
    pieces, so that at most one sequence of a task needs padding. The same
    brings them down to half of ``most_open`` when there are more. Rows that
    repeat a doc_id, or have none, are packed like any others. Other columns
    are ignored.

    Columns: ``doc_id``; ``start``, the document's ids before the piece;
    ``length``; ``ids_crc32`` of its ids; ``doc_tokens``; ``sequence_id``;
    ``offset`` in the sequence; and ``ids``, little-endian unsigned 32-bit.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, end = word_ids(vocabulary), Packer(size), np.array([end_id], "<u4").tobytes()
        done: list[tuple] = []
        count = 0

        def close(held: list[Piece]) -> None:
            nonlocal count
            offset = 0
            for p in held:
                done.append((p.doc_id, p.start, len(p), crc32(p.ids), p.doc_tokens, count, offset, p.ids))
                offset += len(p)
            count += 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
            done.clear()
            return out

        types = [pa.int64()] * 7 + [pa.binary()]
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for batch in batches:
            for begin, stop in tables.pieces(batch.column("text")):
                texts = batch.column("text")[begin:stop].to_pylist()
                for doc_id, text in zip(batch.column("doc_id")[begin:stop].to_pylist(), texts):
                    ids = words.encode(text) + end
                    whole = len(ids) // 4
                    for at in range(0, whole, size):
                        if held := packer.place(Piece(doc_id, at, ids[4 * at : 4 * (at + size)], whole)):
                            close(held)
                    if packer.levels.sum() > most_open:
                        for held in packer.rest(most_open // 2):
                            close(held)
                if done:
                    yield flush()
        for held in packer.rest():
            close(held)
        if done:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)
    # The task's number makes its sequence numbers unique.
    return rows.withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence_id"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all ``documents`` in sequences of 2,048 tokens, as placed."""
    return packed(tables.read(spark, tables_dir, "documents"), default_vocabulary(), end_id=1).drop("ids")
