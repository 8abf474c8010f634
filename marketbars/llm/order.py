"""Putting documents into one global order without a single task that sees all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_splits(docs: DataFrame, parts: int) -> list[int]:
    """At most ``parts - 1`` values of doc_id that cut the table into like shares."""
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, max(1000, 20 * parts))).first()[0] if shares else None
    return sorted(set(found or []))


def range_of(splits: list[int]):
    """Which range a doc_id is in: how many splits are not above it; 0 for null."""
    if not splits:
        return F.lit(0)
    above = F.filter(F.lit(splits).cast("array<long>"), lambda split: split <= F.col("doc_id"))
    return F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(F.size(above))


def part_count(docs: DataFrame) -> int:
    """As many ranges as the session has shuffle partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_order(docs: DataFrame) -> DataFrame:
    """Sort by doc_id, then text, with ascending ranges in ascending partitions."""
    splits = range_splits(docs, part_count(docs))
    return (
        docs.withColumn("_range", range_of(splits)).repartitionById(len(splits) + 1, F.col("_range"))
        .sortWithinPartitions("doc_id", "text").drop("_range")
    )
