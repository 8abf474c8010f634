"""Groups of near-duplicate documents by a grouped prefix join.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. Shingles have one order for the whole corpus,
common ones last. Linked sets must then share a shingle among the first fifth or
so of each, the prefix, so only sets that meet there are compared. Sets of the
same size with the same prefix form one group and are looked up as one. Of two
linked sets, the smaller even has a shared shingle in its first ninth or so, its
lead. So pages that share most of their text, but too little to link, never meet:
what they share comes behind the lead of each.

A large family of near copies would still meet pairwise. So each group is first
compared with one hub of each list that it is in: the one with the fewest rare
shingles, which is closest to what the family has in common. Whatever can link
at all mostly joins up there. The second pass compares only what is not yet
connected, which leaves the components as a comparison of all pairs gives them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm import tables
from marketbars.llm.components import components
from marketbars.llm.shingles import mix, shingle_sets

#: Slots of the table of shingle counts as a power of 2, and counts sent in one row.
SLOT_BITS, BLOCK = 23, 1 << 12
#: Bits of the table that names the documents whose texts are needed.
BITS = 1 << 24
#: Stands for a null doc_id, so that such rows take part.
NO_ID = -(1 << 63)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """One bit for each slot of shingle hashes: whether it is much fuller than most.

    All shingles of all documents count. The table has a fixed size, so it can
    go to every task; it only decides an order, where shared slots do no harm.
    For the same reason, a task may stop counting a slot at 255.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in batches:
            for start, stop in tables.pieces(batch.column(0)):
                hashes, _ = shingle_sets(batch.column(0)[start:stop], width)
                np.add.at(counts, _slots(hashes), 1)
        counts = np.minimum(counts, 255).astype(np.uint8).reshape(-1, BLOCK)
        for block in np.flatnonzero(counts.any(1)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [counts[block].tobytes()]})

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.int64)
        for batch in parts:
            for part in batch.column("counts"):
                total += np.frombuffer(part.as_buffer(), np.uint8)
        # Rare shingles alone fill slots about evenly, so the excess shows a common one at any corpus size.
        usual = np.median(total)
        full = np.packbits(total >= 16 + usual + 4 * np.sqrt(usual))
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()), "full": [full.tobytes()]})

    found = np.zeros(((1 << SLOT_BITS) // BLOCK, BLOCK // 8), np.uint8)
    sent = docs.select("text").mapInArrow(count, "block int, counts binary")
    for row in sent.groupBy("block").applyInArrow(add, "block int, full binary").collect():
        found[row.block] = np.frombuffer(row.full, np.uint8)
    return found.ravel()


def _digests(docs: DataFrame, common: np.ndarray, percent: int, width: int) -> DataFrame:
    """For each document its set's size, key, and prefix with the prefix's key."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(common).astype(bool)
        for batch in batches:
            for start, stop in tables.pieces(batch.column("text")):
                hashes, begin = shingle_sets(batch.column("text")[start:stop], width)
                size = np.diff(begin)
                owner = np.repeat(np.arange(len(size)), size)
                key = _sums(mix(hashes + np.uint64(1)), begin)
                order = np.argsort(owner * 2 + is_common[_slots(hashes)], kind="stable")
                taken = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
                first = hashes[order][np.arange(len(hashes)) - begin[owner] < taken[owner]]
                ends = np.concatenate([[0], np.cumsum(taken)])
                prefix = _sums(mix(first + np.uint64(2)), ends) + size.astype(np.uint64)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id")[start:stop],
                    "version": batch.column("version")[start:stop],
                    "size": size,
                    "key": key.view(np.int64),
                    "group": mix(prefix).view(np.int64),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(first.view(np.int64))),
                })

    return docs.mapInArrow(
        digest, "id long, version long, size long, key long, group long, prefix array<long>"
    )


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[begin[1:]] - total[begin[:-1]]


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts of the documents in ``wanted`` (id, version, key), as (key, text).

    A bit table of fixed size drops nearly all other texts before the join.
    """
    slot = F.pmod(F.xxhash64("id", "version"), F.lit(BITS))
    bits = np.zeros(BITS // 64, np.int64)
    words = wanted.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    )
    for row in words.toLocalIterator():
        bits[row.word] = row.bits

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            hit = (bits[at // 64] >> (at % 64)) & 1
            yield batch.filter(pa.array(hit.astype(bool)))

    held = docs.withColumn("slot", slot).mapInArrow(keep, "id long, version long, text string, slot long")
    return held.join(wanted, ["id", "version"]).select("key", "text")


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Those of ``pairs`` (set keys a, b) whose whole sets are similar enough."""
    pairs = tables.stored(pairs.distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    texts = _texts(docs, sets.join(wanted, "key").select("id", "version", "key"))
    both = (
        pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in tables.pieces(batch.column("text_b"), 1 << 19):
                part = batch.slice(start, stop - start)
                shared, sizes = shared_shingles(part.column("text_a"), part.column("text_b"), width)
                yield part.select(["a", "b"]).filter(pa.array(100 * shared >= percent * (sizes - shared)))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def shared_shingles(left: pa.Array, right: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of texts, how many shingles both have, and the sum of both sizes."""
    (x, x_begin), (y, y_begin) = shingle_sets(left, width), shingle_sets(right, width)
    sizes = np.diff(x_begin) + np.diff(y_begin)
    rows = np.arange(len(sizes))
    owner = np.concatenate([np.repeat(rows, np.diff(x_begin)), np.repeat(rows, np.diff(y_begin))])
    values = np.concatenate([x, y])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    twice = (owner[1:] == owner[:-1]) & (values[1:] == values[:-1])
    return np.bincount(owner[1:][twice], minlength=len(sizes)), sizes


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Return a row for each row of ``docs`` (doc_id, text) with its component.

    Columns: ``doc_id``; ``version``, a hash of the text; ``n_shingles``;
    ``component_id``, the smallest doc_id that links lead to, its own included;
    and ``first``, true for the rows of the component's smallest doc_id and
    version, of which there are several only if whole rows repeat.

    A null or blank text has no shingles and links with nothing; so it is its
    own component. Rows that repeat a doc_id are compared like any others. A
    null doc_id takes part and names a component only where no other id does,
    as null. Other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("version"), "text"
    )
    digests = tables.stored(_digests(docs, common_shingles(docs, width), percent, width), "digests")
    sets = tables.stored(
        digests.where("size > 0").groupBy("key", "group", "size")
        .agg(F.min(F.struct("id", "version")).alias("m")).select("key", "group", "size", "m.*"),
        "sets",
    )
    groups = sets.groupBy("group").agg(F.min("key").alias("head"))

    # ``rest`` counts the shingles of the whole set from this one on.
    entries = (
        digests.where("size > 0").groupBy("group", "size").agg(F.first("prefix").alias("prefix"))
        .select("group", "size", F.posexplode("prefix").alias("place", "shingle"))
        .select("shingle", "group", "size", (F.col("size") - F.col("place")).alias("rest"))
    )
    lists = tables.stored(entries.groupBy("shingle").count().where("count > 1").select("shingle"), "lists")
    met = tables.stored(entries.join(lists, "shingle"), "met")
    held = tables.stored(met.groupBy("group", "size").agg(F.collect_list("shingle").alias("shingles")), "held")

    def verified(group_pairs: DataFrame, set_pairs: DataFrame, expand) -> DataFrame:
        """Links among ``set_pairs`` and the sets that ``expand`` takes from pairs of groups."""
        a, b = (held.toDF(f"group_{x}", f"size_{x}", f"shingles_{x}") for x in "ab")
        shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
        near = group_pairs.select("group_a", "group_b").distinct().join(a, "group_a").join(b, "group_b").where(
            _can_overlap(shared, percent)
        ).select("group_a", "group_b")
        return tables.stored(_linked(expand(near).unionByName(set_pairs), sets, docs, percent, width), "links")

    # First pass: every group against the hubs of its lists, every set against its group's head.
    behind = (F.col("rest") - F.ceil(percent * F.col("size") / 100 - 1e-9)).alias("behind")  # in its prefix
    hubs = met.groupBy("shingle").agg(F.max(F.struct(behind, "size", "group", "rest")).alias("hub")).select(
        "shingle", F.col("hub.group").alias("group_b"), F.col("hub.size").alias("size_b"), F.col("hub.rest").alias("rest_b")
    )
    one, two = (groups.toDF(f"group_{x}", x) for x in "ab")
    links = verified(
        met.toDF("shingle", "group_a", "size_a", "rest_a").join(hubs, "shingle")
        .where("group_a <> group_b").where(_can_meet(percent)),
        sets.join(groups, "group").where("key <> head").select(F.col("head").alias("a"), F.col("key").alias("b")),
        lambda near: near.join(one, "group_a").join(two, "group_b").select("a", "b"),
    )

    # Second pass: what shares a list or a group but is not connected yet.
    labelled = tables.stored(
        sets.join(components(links).withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key")),
        "labelled",
    )
    labels = labelled.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    # A group whose sets are not all connected counts as a label of its own.
    known = labels.select("group", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("group")).alias("label"))
    leads = F.col("rest") >= _overlap(percent, 2 * F.col("size"))
    open_lists = (
        met.join(known, "group").groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(leads).alias("led"))
        .where("low <> high and led").select("shingle")
    )
    unsettled = tables.stored(met.join(open_lists, "shingle").join(known, "group").withColumn("leads", leads), "unsettled")
    smaller, larger = (
        side.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("group", "size", "rest", "label")])
        for x, side in (("a", unsettled.where("leads")), ("b", unsettled))
    )
    # Labels meet before their groups do, so a family that is connected counts once.
    some, others = (
        side.groupBy("shingle", f"label_{x}").agg(
            F.min(f"size_{x}").alias(f"least_{x}"), F.max(f"size_{x}").alias(f"most_{x}"), F.max(f"rest_{x}").alias(f"rest_{x}")
        )
        for x, side in (("a", smaller), ("b", larger))
    )
    meeting = some.join(others, "shingle").where("label_a <> label_b and least_a <= most_b").where(
        _can_meet(percent, "least", "most")
    ).select("shingle", "label_a", "label_b")
    across = (
        meeting.join(smaller, ["shingle", "label_a"]).join(larger, ["shingle", "label_b"])
        .where("size_a < size_b or size_a = size_b and group_a < group_b").where(_can_meet(percent))
    )
    mixed = labels.where("low <> high").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    a, b = (labelled.select(F.col("group").alias(f"group_{x}"), F.col("key").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")

    def unconnected(near: DataFrame) -> DataFrame:
        return near.join(a, "group_a").join(b, "group_b").where("root_a <> root_b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )

    more = verified(across, unconnected(mixed), unconnected)

    # Both passes together: roots that the second one ties become one component.
    a, b = (labelled.select(F.col("key").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
    merged = components(more.join(a, "a").join(b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    final = tables.stored(
        labelled.join(merged.toDF("root", "top"), "root", "left")
        .select("key", "id", "version", F.coalesce("top", "root").alias("root")),
        "final",
    )
    # A null id names a component only where it is alone, so it comes last.
    leaders = final.groupBy("root").agg(
        F.min(F.struct((F.col("id") == NO_ID).alias("unnamed"), "id", "version")).alias("leader")
    )
    found = digests.select("id", "version", "size", "key").join(
        final.join(leaders, "root").select("key", "leader"), "key", "left"
    )
    same = (F.col("id") == F.col("leader.id")) & (F.col("version") == F.col("leader.version"))
    return found.select(
        _named("id").alias("doc_id"), "version", F.col("size").alias("n_shingles"),
        _named(F.coalesce("leader.id", "id")).alias("component_id"), F.coalesce(same, F.lit(True)).alias("first"),
    )


def _named(column: str | Column) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.when(column != NO_ID, column)


def _overlap(percent: int, sizes: Column) -> Column:
    """Shingles that two sets must share to link, from the sum of their sizes."""
    return F.ceil(percent * sizes / (100 + percent) - 1e-9)


def _can_meet(percent: int, least: str = "size", most: str = "size") -> Column:
    """Whether a shingle can be the first that two linked sets share.

    All that they share then comes from there on in both. With ranges of sizes,
    this tells whether any two sets in them can.
    """
    sizes = (100 * F.col(f"{most}_a") >= percent * F.col(f"{least}_b")) & (100 * F.col(f"{most}_b") >= percent * F.col(f"{least}_a"))
    return sizes & (F.least("rest_a", "rest_b") >= _overlap(percent, F.col(f"{least}_a") + F.col(f"{least}_b")))


def _can_overlap(shared: Column, percent: int) -> Column:
    """Whether two sets whose prefixes share so many shingles can link.

    Behind its prefix, a set has one shingle less than the least overlap it needs.
    """
    behind = F.ceil(percent * F.greatest("size_a", "size_b") / 100 - 1e-9) - 1
    return shared >= _overlap(percent, F.col("size_a") + F.col("size_b")) - behind


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document in ``documents``."""
    found = near_duplicates(tables.read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each component, with all columns of ``docs``.

    The smallest doc_id stays. Of rows that repeat it whole, one stays.
    """
    stay = near_duplicates(docs).where("first").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("version").alias("_version")
    ).distinct()
    keyed = docs.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_version": F.xxhash64("text"),
    }).join(stay, ["_id", "_version"], "left_semi")
    nth = F.row_number().over(Window.partitionBy("_id", "_version").orderBy("_id"))
    return keyed.withColumn("_nth", nth).where("_nth = 1").select([F.col(f"`{c}`") for c in docs.columns])
