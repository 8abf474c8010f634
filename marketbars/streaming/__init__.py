"""Structured Streaming forms of the rollups, alerts and feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(bars: DataFrame, delay: str = "1 second", column: str = "ts") -> DataFrame:
    """Declare ``column`` the event time with a watermark ``delay``.

    A zone-less timestamp is read as UTC first, since a watermark needs a
    zoned one. The delay must be above zero: the watermark is shared by all
    series, and a row exactly at it is dropped, so with no delay one series'
    minute can close another's.
    """
    if bars.schema[column].dataType.typeName() == "timestamp_ntz":
        bars = bars.withColumn(column, F.to_utc_timestamp(F.col(column).cast("timestamp"), "UTC"))
    return bars.withWatermark(column, delay)
