"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Copies of a text are common, so texts are first brought together by a shuffle on
the full text, and each distinct one is encoded and aligned once. Its links then
count as often as the text occurs, and its measures are joined to all documents
that hold it.

Texts are aligned in blocks of a few megabytes. A block reports each pair of ids
once, and gets the corpus-wide count of each once, however many texts use it:
what is shuffled grows with the blocks' vocabularies, not with the links.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm import tables
from marketbars.llm.byte_pairs import default_ranks, encoding

#: Bytes of text in a block.
BLOCK = 4 << 20
MEASURES = "n_a long, n_b long, n_groups long, n_links long"
BLOCKS = (
    f"block string, text_key string, {MEASURES}, groups_sha256 string, "
    "places array<int>, times array<int>, pairs array<long>, counts array<long>"
)


def default_pieces() -> str:
    """The sentence-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Aligner:
    """Encodes texts by a file of byte-level ranks (A) and a sentence-piece model (B)."""

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece

        self.a, self.b = encoding(ranks), sentencepiece.SentencePieceProcessor(model_file=pieces)
        ids = range(self.b.vocab_size())
        self.pieces = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, map(self.b.id_to_piece, ids))
        ]
        self.widths = self.a.n_vocab, len(self.pieces)
        self.bytes_a = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.bytes_b = np.array(list(map(len, self.pieces)))
        self.names = {end: np.array([f"{i}{end}" for i in range(max(self.widths))], "S") for end in ",|;"}

    def encode(self, text: str, b: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text by A and B; none if B's bytes are not those of a space and the text."""
        spaced = " " + text
        if b"".join(map(self.pieces.__getitem__, b)) != spaced.encode():
            return np.zeros(0, int), np.zeros(0, int)
        return np.array(self.a.encode_ordinary(spaced), int), np.array(b, int)

    def align(self, texts: list[str], copies: np.ndarray) -> dict[str, list]:
        """Columns of the texts' rows, and ``pairs`` and ``counts`` of them all.

        ``places`` says which pairs a text links, and ``times`` how often.
        """
        ids = [self.encode(text, b) for text, b in zip(texts, self.b.encode(texts, num_threads=1))]
        n_a, n_b = (np.array([len(x[side]) for x in ids]) for side in (0, 1))
        a, b = (np.concatenate([x[side] for x in ids]) for side in (0, 1))
        end_a, end_b = np.cumsum(self.bytes_a[a]), np.cumsum(self.bytes_b[b])

        # Between two neighbouring ends, of either side, exactly one token of A meets one of B.
        is_end = np.zeros((2, end_a[-1] + 1 if len(a) else 1), bool)
        is_end[0, end_a] = is_end[1, end_b] = True
        is_end = is_end[:, is_end.any(axis=0)]
        seen_a, seen_b = np.cumsum(is_end, axis=1)
        both = is_end.all(axis=0)
        text = np.repeat(np.arange(len(texts)), n_a)[seen_a - is_end[0]]
        linked = (text * self.widths[0] + a[seen_a - is_end[0]]) * self.widths[1] + b[seen_b - is_end[1]]

        found, times = np.unique(linked, return_counts=True)
        text_of, pair = np.divmod(found, self.widths[0] * self.widths[1])
        pairs, places = np.unique(pair, return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, places, times * copies[text_of])
        cuts = np.searchsorted(text_of, np.arange(1, len(texts)))
        count = lambda x: np.bincount(x, minlength=len(texts)).tolist()
        return {
            "n_a": n_a.tolist(), "n_b": n_b.tolist(), "n_groups": count(text[both]), "n_links": count(text),
            "groups_sha256": self.digests(a, b, seen_a[both], seen_b[both], n_a + n_b),
            "places": np.split(places, cuts), "times": np.split(times, cuts), "pairs": pairs, "counts": counts,
        }

    def digests(self, a: np.ndarray, b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Hash each text's groups, written as ``a1,a2|b1;a3|b2,b3``.

        ``upto_a`` and ``upto_b`` count the ids up to the end of each group.
        """
        written = np.empty(len(a) + len(b), self.names[","].dtype)
        at_a = np.arange(len(a)) + np.repeat(np.append(0, upto_b)[:-1], np.diff(upto_a, prepend=0))
        at_b = np.arange(len(b)) + np.repeat(upto_a, np.diff(upto_b, prepend=0))
        written[at_a], written[at_b] = self.names[","][a], self.names[","][b]
        written[at_a[upto_a - 1]] = self.names["|"][a[upto_a - 1]]
        written[at_b[upto_b - 1]] = self.names[";"][b[upto_b - 1]]
        ends = np.cumsum(sizes)
        texts = (written[end - size : end].tobytes().replace(b"\0", b"")[:-1] for end, size in zip(ends, sizes))
        return [hashlib.sha256(groups).hexdigest() if groups else "" for groups in texts]


@cache
def aligner(ranks: str, pieces: str) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(ranks, pieces)


def aligned_blocks(docs: DataFrame, ranks: str, pieces: str, block_bytes: int = BLOCK) -> DataFrame:
    """Align each distinct text of ``docs`` once; a row for each, written to the work folder.

    The first row of a block also holds the block's pairs, as
    ``a * (size of B's vocabulary) + b``, and their counts over all documents.
    """
    schema = [part.rsplit(" ", 1)[0] for part in BLOCKS.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "long": pa.int64(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
        types = [kinds[part.rsplit(" ", 1)[1]] for part in BLOCKS.split(", ")]
        for batch in batches:
            for start, stop in tables.pieces(batch.column("text"), block_bytes):
                keys = batch.column("text_key")[start:stop].to_pylist()
                copies = batch.column("copies")[start:stop].to_numpy()
                rows = aligner(ranks, pieces).align(batch.column("text")[start:stop].to_pylist(), copies)
                rest = [None] * (len(keys) - 1)
                rows |= {"block": [keys[0]] * len(keys), "text_key": keys, "pairs": [rows["pairs"], *rest], "counts": [rows["counts"], *rest]}
                yield pa.RecordBatch.from_arrays([pa.array(rows[c], t) for c, t in zip(schema, types)], names=schema)

    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    texts = distinct.select(F.sha2("text", 256).alias("text_key"), "text", "copies")
    return tables.stored(texts.mapInArrow(align, BLOCKS), "aligned-blocks")


def linked_ids(blocks: DataFrame, pieces: str) -> DataFrame:
    """How often each id of A overlaps each id of B: ``pair``, ``a``, ``b``, ``count``, ``best``.

    ``best`` marks the highest count of its B id, ties included.
    """
    import sentencepiece

    size = sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()
    each = blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "counts")).alias("x"))
    totals = each.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("count"))
    # An id of B has at most as many rows as A has ids.
    highest = F.max("count").over(Window.partitionBy("b"))
    return (
        totals.withColumns({"a": F.expr(f"pair div {size}"), "b": F.col("pair") % size})
        .withColumn("best", F.col("count") == highest)
    )


def aligned(docs: DataFrame, ranks: str, pieces: str, block_bytes: int = BLOCK) -> DataFrame:
    """Alignment measures of each row of ``docs`` (doc_id, text).

    ``n_a`` and ``n_b``, its tokens; ``n_groups``, the stretches between bytes
    where tokens of both end; ``n_links``, the overlapping pairs of tokens;
    ``n_best``, the links whose ids are the most frequent partners of their B
    id; ``count_sum``, the corpus-wide counts of its links; and
    ``groups_sha256`` of the ids by group. A null or empty text has zeros and
    an empty digest, and so has one that B does not give back byte by byte.
    Rows that repeat a doc_id, or have none, count like any others. Other
    columns are ignored.
    """
    blocks = aligned_blocks(docs, ranks, pieces, block_bytes)
    each = blocks.where("pairs is not null").select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair"))
    counts = each.join(linked_ids(blocks, pieces).select("pair", "count", "best"), "pair").drop("pair")

    def weigh(texts: pa.Table, found: pa.Table) -> pa.Table:
        count, best = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        place = found.column("place").to_numpy()
        count[place], best[place] = found.column("count").to_numpy(), found.column("best").to_numpy()
        sums = []
        for places, times in zip(texts.column("places"), texts.column("times")):
            places, times = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
            sums.append((int(times @ best[places]), int(times @ count[places])))
        n_best, count_sum = zip(*sums)
        return texts.drop_columns(["block", "places", "times"]).append_column(
            "n_best", pa.array(n_best, pa.int64())
        ).append_column("count_sum", pa.array(count_sum, pa.int64()))

    texts = blocks.drop("pairs", "counts").groupBy("block")
    measured = texts.cogroup(counts.groupBy("of_block")).applyInArrow(
        weigh, f"text_key string, {MEASURES}, groups_sha256 string, n_best long, count_sum long"
    )
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    keyed = docs.select(F.col("doc_id").cast("long"), F.sha2("text", 256).alias("text_key"))
    return keyed.join(measured, "text_key", "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment measures of all ``documents`` between the default vocabularies."""
    return aligned(tables.read(spark, tables_dir, "documents"), default_ranks(), default_pieces())
