"""Minute-by-minute comparison of the live feed, the hash store and the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.feeds import latest_per_minute
from marketbars.sources.snapshots import document_bar_rows, kv_bar_rows

SOURCES = ("feed", "kv", "docs")


def source_prices(feed: DataFrame, kv: DataFrame, docs: DataFrame) -> DataFrame:
    """``(venue, symbol, ts, source, price)`` from each source.

    Feed: valid records, the latest broker time winning per minute; the venue
    is the topic name after ``bars.``, upper case. Hash store: entries that
    parse. Documents: those with a numeric weighted price, the largest one
    when several documents for a minute differ.
    """
    f = latest_per_minute(feed).select(
        F.upper(F.regexp_replace("topic", r"^bars\.", "")).alias("venue"),
        "symbol",
        F.timestamp_seconds("epoch").alias("ts"),
        F.lit("feed").alias("source"),
        F.col("price_value").alias("price"),
    )
    k = kv_bar_rows(kv).select("venue", "symbol", "ts", F.lit("kv").alias("source"), "price")
    d = (
        document_bar_rows(docs)
        .filter(F.col("price").isNotNull() & F.col("ts").isNotNull())
        .groupBy("venue", "symbol", "ts")
        .agg(F.max("price").alias("price"))
        .select("venue", "symbol", "ts", F.lit("docs").alias("source"), "price")
    )
    return f.unionByName(k).unionByName(d)


def live_source_reconciliation(feed: DataFrame, kv: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per minute found in any source, with each source's price and
    whether all present prices agree.

    The three sources are stacked and aggregated once on
    ``(venue, symbol, ts)``, instead of two full outer joins.
    """
    stacked = source_prices(feed, kv, docs)
    aggs = []
    for s in SOURCES:
        aggs += [
            F.max(F.when(F.col("source") == s, F.lit(True))).alias(f"_in_{s}"),
            F.max(F.when(F.col("source") == s, F.col("price"))).alias(f"price_{s}"),
        ]
    aggs += [F.min("price").alias("_lo"), F.max("price").alias("_hi")]
    wide = stacked.groupBy("venue", "symbol", "ts").agg(*aggs)
    return wide.select(
        "venue",
        "symbol",
        "ts",
        *[F.coalesce(F.col(f"_in_{s}"), F.lit(False)).alias(f"in_{s}") for s in SOURCES],
        *[F.col(f"price_{s}") for s in SOURCES],
        F.coalesce(F.col("_lo") == F.col("_hi"), F.lit(True)).alias("agree"),
    )


def _duckdb_sql() -> str:
    from marketbars.sources.feed import FEED_CLASSIFIED_SQL
    from marketbars.sources.snapshots import KV_BARS_LOAD_SQL, RETYPE_BAR_DOCS_SQL

    return FEED_CLASSIFIED_SQL + f"""
, fp as (select upper(regexp_replace(topic, '^bars[.]', '')) as venue, symbol, to_timestamp(epoch) as ts,
                fields[8]::double as price from latest),
kp as (select venue, symbol, ts, price from ({KV_BARS_LOAD_SQL})),
dp as (select venue, symbol, ts, max(price) as price from ({RETYPE_BAR_DOCS_SQL})
       where price is not null and ts is not null group by venue, symbol, ts),
k as (select venue, symbol, ts from fp union select venue, symbol, ts from kp
      union select venue, symbol, ts from dp)
select k.venue, k.symbol, k.ts,
       fp.ts is not null as in_feed, kp.ts is not null as in_kv, dp.ts is not null as in_docs,
       fp.price as price_feed, kp.price as price_kv, dp.price as price_docs,
       least(fp.price, kp.price, dp.price) = greatest(fp.price, kp.price, dp.price) as agree
from k
left join fp on fp.venue = k.venue and fp.symbol = k.symbol and fp.ts = k.ts
left join kp on kp.venue = k.venue and kp.symbol = k.symbol and kp.ts = k.ts
left join dp on dp.venue = k.venue and dp.symbol = k.symbol and dp.ts = k.ts
"""


# DuckDB statement of the reconciliation over the three sources.
LIVE_SOURCE_RECONCILIATION_SQL = _duckdb_sql()
