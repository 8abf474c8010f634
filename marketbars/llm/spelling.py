"""Spelling variants: words that are one edit from a far more frequent one.

A word becomes the counts of its letters, one unary number a letter: bit ``k`` of
a letter is set if it occurs more than ``k`` times. The L1 distance of two such
vectors is then the number of bits that differ, and one edit changes at most two.
K-d trees over these bits, one for each word length, cut a range search short
wherever a whole box of words is too far away. What is left is checked letter by
letter.

The upper part of each tree is built from a sample and deals the words to tasks:
each word is kept by one leaf, and asks every leaf that its range touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.tables import stored

#: Letters share 64 slots, and a slot counts to 4. Beyond that, words only look nearer than they are.
LEVELS = 4
#: Words that a leaf of the upper trees keeps, words sampled to build them, and words in a lower box.
LEAF, SAMPLE, BOX = 8192, 200_000, 64
#: Pairs compared at a time, in letters.
CHUNK = 1 << 22
LETTERS = r"[A-Za-zÀ-ÿ]+"


def words_of(docs: DataFrame) -> DataFrame:
    """Each run of Latin letters in ``docs`` (doc_id, text), with A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", upper, upper.lower()))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.array(words, f"<U{len(words[0])}").view("<u4").reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """Unary letter counts: a column of 64 bits for each level."""
    planes = np.zeros((len(rows), LEVELS), np.uint64)
    for bits in np.uint64(1) << (rows.T % 64).astype(np.uint64):
        for level in range(LEVELS):
            planes[:, level], bits = planes[:, level] | bits, planes[:, level] & bits
    return planes


def to_box(points: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """L1 distance of letter counts to the box between ``least`` and ``most``."""
    return np.bitwise_count((least & ~points) | (points & ~most)).sum(axis=-1, dtype=np.int32)


def evenest(points: np.ndarray) -> tuple[int, np.uint64, np.ndarray] | None:
    """The bit that cuts ``points`` most evenly: its level, its mask, and who has it."""
    held = np.unpackbits(points.view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    best = int(np.argmin(np.abs(2 * held - len(points))))
    if held[best] in (0, len(points)):
        return None
    level, mask = best // 64, np.uint64(1) << np.uint64(best % 64)
    return level, mask, points[:, level] & mask > 0


@dataclass
class Region:
    """A leaf, or a cut, of an upper tree. ``shares`` leaves split words that no bit tells apart."""

    first: int = 0
    shares: int = 1
    level: int = 0
    mask: np.uint64 = field(default_factory=lambda: np.uint64(0))
    sides: tuple[Region, Region] | None = None

    def reached(self, points: np.ndarray, radius: int) -> Iterator[tuple[Region, np.ndarray]]:
        """Yield each leaf with the points whose range of ``radius`` touches it."""
        least, most = np.zeros(LEVELS, np.uint64), np.full(LEVELS, ~np.uint64(0))
        todo = [(self, np.arange(len(points)), least, most)]
        while todo:
            region, rows, least, most = todo.pop()
            rows = rows[to_box(points[rows], least, most) <= radius]
            if not len(rows):
                continue
            if not region.sides:
                yield region, rows
                continue
            # Having a letter k times is having it fewer times too.
            below, above = most.copy(), least.copy()
            below[region.level :] &= ~region.mask
            above[: region.level + 1] |= region.mask
            todo += [(region.sides[0], rows, least, below), (region.sides[1], rows, above, most)]


def upper_trees(sample: list[str], scale: float, leaf: int = LEAF) -> dict[int, Region]:
    """A tree for each word length, with leaves of about ``leaf`` words if each of the sample stands for ``scale``."""
    used = 0

    def grown(points: np.ndarray) -> Region:
        nonlocal used
        size = len(points) * scale
        cut = evenest(points) if size > leaf else None
        if cut:
            level, mask, has = cut
            return Region(level=level, mask=mask, sides=(grown(points[~has]), grown(points[has])))
        region = Region(used, max(1, round(size / leaf)))
        used += region.shares
        return region

    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    return {n: grown(letter_counts(letters(words))) for n, words in sorted(by_length.items())}


def close(points: np.ndarray, asking: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range search by a k-d tree: yield boxes of rows of ``points``, and the rows of ``asking`` near each."""
    todo = [(np.arange(len(points)), np.arange(len(asking)))]
    while todo:
        box, rows = todo.pop()
        inside = points[box]
        rows = rows[to_box(asking[rows], np.bitwise_and.reduce(inside), np.bitwise_or.reduce(inside)) <= radius]
        if not len(rows):
            continue
        cut = evenest(inside) if len(box) > BOX else None
        if cut:
            todo += [(box[~cut[2]], rows), (box[cut[2]], rows)]
        else:
            yield box, rows


def one_edit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which rows of ``x`` and ``y``, as code points, differ by exactly one edit."""
    if x.shape[1] == y.shape[1]:
        return (x != y).sum(axis=1) == 1
    if x.shape[1] < y.shape[1]:
        x, y = y, x
    ahead = np.logical_and.accumulate(x[:, :-1] == y, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((x[:, 1:] == y)[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= y.shape[1]


def neighbours(kept: list[str], asking: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length each: how many of ``kept`` are near each of ``asking``, and the first of them."""
    x, y = letters(kept), letters(asking)
    counts_x, counts_y = letter_counts(x), letter_counts(y)
    radius = 2 if x.shape[1] == y.shape[1] else 1
    n_near, first = np.zeros(len(y), np.int64), np.full(len(y), len(x))
    for box, rows in close(counts_x, counts_y, radius):
        # As many pairs at a time as memory allows, whatever the words' length.
        step = max(1, CHUNK // (max(x.shape[1], 4) * len(rows)))
        for at in range(0, len(box), step):
            part = box[at : at + step]
            far = np.bitwise_count(counts_x[part][:, None] ^ counts_y[rows]).sum(axis=2, dtype=np.int32)
            i, j = np.nonzero(far <= radius)
            i, j = part[i], rows[j]
            near = one_edit(x[i], y[j])
            n_near += np.bincount(j[near], minlength=len(y))
            np.minimum.at(first, j[near], i[near])
    return n_near, first


def near_words(words: DataFrame, leaf: int = LEAF, sample: int = SAMPLE) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with a word one edit away.

    ``n_near``, how many there are; ``near``, the one of largest n, or the first
    in code-point order of those; and ``near_n``, its n. ``sample`` bounds the
    words that the upper trees are built from.
    """
    total = words.count()
    thin = -(-total // sample) or 1
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(thin)) == 0).select("word")
    trees = upper_trees([r.word for r in drawn.collect()], thin, leaf)
    one = Region(-1)  # keeps the words of a length that the sample lacks
    routed = "leaf int, size int, keeps boolean, word string, n long"
    names = [column.split()[0] for column in routed.split(", ")]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch.column("word").to_pylist(), object)
            n, lengths = batch.column("n").to_numpy(), np.array([len(t) for t in texts])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                points = letter_counts(letters(texts[own].tolist()))
                for size in (length - 1, length, length + 1):
                    for region, rows in trees.get(size, one).reached(points, 2 if size == length else 1):
                        for leaf in range(region.first, region.first + region.shares):
                            yield out(leaf, size, False, texts[own[rows]], n[own[rows]])
                for region, rows in trees.get(length, one).reached(points, 0):
                    share = region.first + np.arange(len(rows)) % region.shares
                    yield out(share, length, True, texts[own[rows]], n[own[rows]])

    def out(leaf: int | np.ndarray, size: int, keeps: bool, texts: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        fill = lambda x, kind: pa.array(np.broadcast_to(x, len(n)), kind)
        columns = fill(leaf, pa.int32()), fill(size, pa.int32()), fill(keeps, pa.bool_()), pa.array(texts, pa.string()), pa.array(n)
        return pa.RecordBatch.from_arrays(list(columns), names=names)

    def search(table: pa.Table) -> pa.Table:
        keeps = table.column("keeps").to_numpy()
        texts, n = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
        # The most frequent first, so that the first near word is the one wanted.
        kept = sorted(np.flatnonzero(keeps), key=lambda i: (-n[i], texts[i]))
        asking = np.flatnonzero(~keeps)
        lengths = np.array([len(t) for t in texts[asking]], int)
        rows = [(pa.array([], pa.string()), [], [], [])]
        for length in np.unique(lengths) if kept else ():
            own = asking[lengths == length]
            n_near, first = neighbours(texts[kept].tolist(), texts[own].tolist())
            hit = np.flatnonzero(n_near)
            best = np.array(kept)[first[hit]]
            rows.append((texts[own[hit]], n_near[hit], texts[best], n[best]))
        types = pa.string(), pa.int64(), pa.string(), pa.int64()
        columns = [np.concatenate([np.asarray(r[k], object) for r in rows]) for k in range(4)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n_near", "near", "near_n"])

    found = (
        words.select("word", "n").mapInArrow(deal, routed).groupBy("leaf", "size")
        .applyInArrow(search, "word string, n_near long, near string, near_n long")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))  # largest n, then smallest word
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to their ends: ``word`` and its ``root``.

    Each pass doubles the steps taken. A form is several times as frequent as
    its word, so there are no circles, and a chain is short.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(found.join(further, "root", "left"), "word-roots")
        if moved.where("further is not null").isEmpty():
            return found
        found = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Group spelling variants among ``words``, a row for each occurrence of a word.

    A word counts if it has at least ``letters`` code points and occurs at least
    ``least`` times. Returned for each: ``word``; ``form``, its most frequent
    near word if that is at least ``ratio`` times as frequent, else null;
    ``root``, where its forms lead, or itself; ``n``, its occurrences;
    ``n_near``, the words one edit away; and ``form_n``, the form's occurrences.
    Nulls are no words. Other columns are ignored.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= letters) & (F.col("n") >= least))
    counts = stored(counts, "word-counts")
    near = counts.join(near_words(counts), "word", "left")
    frequent = F.col("near_n") >= ratio * F.col("n")
    formed = stored(near.select(
        "word", F.when(frequent, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("near_n")).alias("form_n"),
    ), "word-forms")
    tied = roots(formed.where("form is not null"))
    return formed.join(tied, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
