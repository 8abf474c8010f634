"""From raw documents to packed training sequences, one stage after another.

Each stage takes all that the one before kept, and its result is written before
the next begins, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.llm import mixture, near_duplicates, packing, personal_data, quality, tables
from marketbars.llm.token_ids import default_vocabulary


def accepted(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    return quality.without_low_quality(docs, tables.read(spark, tables_dir, "labels"))


def deduplicated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def redacted(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by tags."""
    return personal_data.without_personal_data(docs)


def balanced(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights."""
    return mixture.mixed(docs, mixture.source_rates(docs)).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2,048."""
    return packing.packed(docs, default_vocabulary(), end_id=1)


STAGES = [
    ("quality", accepted),
    ("near duplicates", deduplicated),
    ("personal data", redacted),
    ("source mixture", balanced),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the packed sequences are the result."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
