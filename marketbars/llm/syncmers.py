"""Document fingerprints from closed syncmers of words.

A run of three words is chosen if the word with the smallest hash is its first or
its last. That depends on the run alone, not on what surrounds it, so a passage
gives the same anchors in every document, in the same order. About two thirds of
all runs are chosen, and at least one of any two neighbouring runs of different
words. A text without a chosen run has the hash of all its words as its anchor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm import tables
from marketbars.llm.order import part_count, range_of, range_splits

#: Words in a run.
RUN = 3


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: str) -> Column:
    """Hashes of the chosen runs of words, in the order of the text.

    A text with words gives at least one hash; a null or blank one gives none.
    """

    def chosen(hashes: Column) -> Column:
        def run(first: Column, at: Column) -> Column:
            middle, last = F.get(hashes, at + 1), F.get(hashes, at + 2)
            return F.when(F.least(first, last) <= middle, F.xxhash64(first, middle, last))

        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - RUN + 1, F.lit(0)))
        whole = F.array(F.xxhash64(hashes))
        return _bound(F.array_compact(F.transform(firsts, run)), lambda found: F.when(F.size(found) == 0, whole).otherwise(found))

    def runs(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.when(F.get(words, F.lit(0)) == "", F.array().cast("array<bigint>")).otherwise(_bound(hashes, chosen))

    return _bound(F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\r\f\x0b")), r"\s+"), runs)


def likeness(left: str, right: str) -> Column:
    """Share of the distinct anchors of both that both have; 1 if neither has any."""
    both = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / both)


def fingerprint(hashes: str) -> Column:
    """The anchors as text: the upper half of each hash in hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(F.shiftrightunsigned(h, 32))), " ")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``anchors`` of each document, and ``next_text`` and ``next_anchors``.

    The next document is the one with the next larger doc_id; of rows that repeat
    a doc_id, the one with the next text; after the last comes the first. Rows
    without a doc_id come last. Null texts count as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    splits = range_splits(docs, part_count(docs))
    first = docs.agg(F.min("doc_id")).first()[0]
    # The first documents of a range also go, as guests, to the range before it.
    home = F.when(F.col("doc_id").isNull(), F.lit(len(splits))).otherwise(range_of(splits))
    wraps = F.col("doc_id").eqNullSafe(F.lit(first).cast("long"))
    before = F.when(F.col("doc_id").isin(splits) & (home > 0), home - 1)
    places = F.array(
        F.struct(home.alias("part"), F.lit(0).alias("guest")),
        F.struct(before.alias("part"), F.lit(1).alias("guest")),
        F.struct(F.when(wraps, F.lit(len(splits))).alias("part"), F.lit(2).alias("guest")),
    )
    dealt = (
        docs.withColumn("place", F.explode(F.filter(places, lambda p: p.part.isNotNull())))
        .select("place.*", "doc_id", "text").repartition("part").withColumn("anchors", anchors("text"))
    )
    order = Window.partitionBy("part").orderBy("guest", F.col("doc_id").asc_nulls_last(), "text")
    return (
        dealt.withColumns({"next_text": F.lead("text").over(order), "next_anchors": F.lead("anchors").over(order)})
        .where("guest = 0").drop("part", "guest")
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and its edited form, whose second half is the next document's start.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the document's fingerprint to
    the edited text's, ``near_edited``, and to the next document's, ``near_next``.
    """
    half = F.expr("cast(length(text) div 2 as int)")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(docs).withColumn("edited", edited).withColumn("edited_anchors", anchors("edited"))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("anchors").alias("fingerprint"),
        fingerprint("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``."""
    return fingerprints(tables.read(spark, tables_dir, "documents"))
