"""Explicit schemas of every table the jobs read or write.

Jobs never infer schemas: a bar table, a feed, a hash snapshot and a document
export each have a fixed layout, and reading with the schema lets the Parquet
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven measures of a bar, in the order of a bar line after the epoch.
MEASURES = ("open", "high", "low", "close", "volume", "turnover", "price")

SERIES = ("venue", "symbol")

MINUTE_BARS = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

BAR_FEED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

KV_BARS = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

BAR_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Rollup files as written by the export jobs: headerless CSV.
HOUR_OR_DAY_ROLLUP_CSV = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
    ]
)

MINUTE_PRICE_CSV = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# The search-index form of a bar: every field is text, time in milliseconds.
BAR_DOCUMENT_FIELDS = (
    "symbol",
    "timestamp",
    "open",
    "high",
    "low",
    "close",
    "volume_base",
    "volume_quote",
    "weighted_price",
)

TABLES = {
    "minute_bars": MINUTE_BARS,
    "bar_feed": BAR_FEED,
    "kv_bars": KV_BARS,
    "bar_docs": BAR_DOCS,
    "price_history": PRICE_HISTORY,
}
