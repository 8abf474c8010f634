"""Publishing records to message topics.

Records are ``(topic, key, value)`` strings. With ``servers`` they go to a
Kafka cluster through Spark's Kafka writer (which needs the Spark Kafka
connector on the classpath); with ``folder`` they are appended to a folder of
Parquet segments, one per publish, which is how the jobs are exercised
without a broker and how a topic dump is exchanged between teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.sinks.stores import SEGMENT_COLUMN, append_segment


def records(df: DataFrame, topic, key: str | None, value) -> DataFrame:
    """Shape ``df`` into ``(topic, key, value)`` records.

    ``topic`` and ``value`` are column expressions or names; ``key`` names a
    column or is ``None`` for unkeyed records.
    """
    t = F.col(topic) if isinstance(topic, str) else topic
    v = F.col(value) if isinstance(value, str) else value
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(t.alias("topic"), k.alias("key"), v.cast("string").alias("value"))


def publish(recs: DataFrame, servers: str | None = None, folder: str | None = None) -> None:
    """Publish ``(topic, key, value)`` records to Kafka or to a folder."""
    if servers:
        (
            recs.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .save()
        )
    elif folder:
        append_segment(recs, folder)
    else:
        raise ValueError("give Kafka servers or a folder")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Every record published to a folder, all publishes together."""
    return spark.read.option("basePath", folder).parquet(folder).drop(SEGMENT_COLUMN)
