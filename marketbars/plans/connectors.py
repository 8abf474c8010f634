"""Jobs that move bars between topics, hashes, search indexes and tables.

Every job takes its input folder and its targets as parameters. Targets are
either real services (Kafka servers, a search endpoint, a Redis host, a JDBC
URL) or folders; without any, a job writes to a new folder under the work
folder and returns what it wrote, read back from there.

    python -m marketbars.plans.connectors bulk-publish --tables /data --out /dump
"""

from __future__ import annotations

from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import epoch_seconds, is_number, minute_label, trunc4
from marketbars.operators import feeds
from marketbars.operators.bars import PRICE, clean_bars
from marketbars.operators.reconcile import live_source_reconciliation as reconcile
from marketbars.operators.rollups import daily_prices, hourly_prices, minute_prices
from marketbars.plans.common import bars_of, job_arguments, output_dir, prepare, session_for
from marketbars.schema import MEASURES, PRICE_HISTORY
from marketbars.sinks import hashes, search, tables, topics
from marketbars.sources.snapshots import canonical_bar_line, document_bar_rows, kv_bar_rows
from marketbars.sources.tables import read_rollup_files, read_table

REPUBLISH_TOPIC = "bars.republished"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "bar_feed")


# --- feed audits ---------------------------------------------------------------

def feed_line_validation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write every invalid feed record with its reason to a quarantine table."""
    path = output_dir(spark, out, "quarantine")
    feeds.feed_line_validation(_feed(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, valid records and the epoch range they cover."""
    return feeds.feed_summary(_feed(spark, tables_dir))


def feed_lag_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and broker hour, how far records trail their bar's minute."""
    return feeds.feed_lag_monitor(_feed(spark, tables_dir))


def feed_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, replays of earlier records and restated minutes."""
    return feeds.feed_replay_audit(_feed(spark, tables_dir))


# --- topics --------------------------------------------------------------------

def nan_clean_republish(
    spark: SparkSession,
    tables_dir: str,
    servers: str | None = None,
    folder: str | None = None,
    topic: str = REPUBLISH_TOPIC,
) -> DataFrame:
    """Publish every feed line without ``NaN``, key and value unchanged."""
    kept = feeds.clean_lines(_feed(spark, tables_dir), drop_header=False)
    recs = topics.records(kept, F.lit(topic), "key", "value")
    target = None if servers else output_dir(spark, folder, "republished")
    topics.publish(recs, servers, target)
    if servers:
        return recs.select("key", "value")
    return topics.read_published(spark, target).select("key", "value")


def kv_snapshot_republish(
    spark: SparkSession,
    tables_dir: str,
    servers: str | None = None,
    folder: str | None = None,
    topic: str = REPUBLISH_TOPIC,
) -> DataFrame:
    """Republish every stored hash entry as a plain bar line the ingest jobs parse."""
    prepare(spark)
    entries = read_table(spark, tables_dir, "kv_bars")
    lines = entries.select("hash", "field", canonical_bar_line(F.col("value")).alias("value"))
    target = None if servers else output_dir(spark, folder, "republished")
    recs = topics.records(lines, F.lit(topic), "hash", "value")
    topics.publish(recs, servers, target)
    if servers:
        return lines
    # A record does not carry the field, so the entries found among the published records are returned.
    found = topics.read_published(spark, target).select("key", F.col("value").alias("line"))
    return lines.join(found, (F.col("hash") == F.col("key")) & F.col("value").eqNullSafe(F.col("line")), "left_semi")


def bar_lines(bars: DataFrame) -> DataFrame:
    """Bars as ``(topic, key, epoch, value)`` records: one topic per venue
    (``bars.<venue>``), keyed by symbol, value a bar line whose numbers read
    back exactly; ``NaN`` stands for a missing measure."""
    def text(m: str):
        return F.when(is_number(m), F.col(m).cast("string")).otherwise(F.lit("NaN"))

    epoch = epoch_seconds("ts")
    return bars.select(
        F.concat(F.lit("bars."), F.lower("venue")).alias("topic"),
        F.col("symbol").alias("key"),
        epoch.alias("epoch"),
        F.concat_ws(",", epoch.cast("string"), *[text(m) for m in MEASURES]).alias("value"),
    )


def bars_bulk_publish(
    spark: SparkSession, tables_dir: str, servers: str | None = None, folder: str | None = None
) -> DataFrame:
    """Publish all clean bars in bulk to per-venue topics, keyed by symbol."""
    lines = bar_lines(bars_of(spark, tables_dir))
    target = None if servers else output_dir(spark, folder, "bulk_publish")
    topics.publish(lines.select("topic", "key", "value"), servers, target)
    return lines


# --- hashes --------------------------------------------------------------------

def kv_bars_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the whole hash snapshot into typed bars, in parallel over entries."""
    prepare(spark)
    return kv_bar_rows(read_table(spark, tables_dir, "kv_bars"))


def kv_minute_prices(
    spark: SparkSession, tables_dir: str, host: str | None = None, folder: str | None = None
) -> DataFrame:
    """Store each clean bar's truncated price in a per-series hash by minute label."""
    bars = bars_of(spark, tables_dir, PRICE)
    entries = bars.select(
        "venue",
        "symbol",
        F.concat_ws(":", F.lit("prices"), "venue", "symbol").alias("hash"),
        minute_label("ts").alias("field"),
        trunc4("price").alias("value"),
    )
    target = None if host else output_dir(spark, folder, "minute_price_hashes")
    hashes.write_hashes(entries.select("hash", "field", "value"), host=host, folder=target)
    if host:
        return entries.select("venue", "symbol", "field", "value")
    stored = hashes.read_hashes(spark, target)
    parts = F.split("hash", ":", 3)
    return stored.select(
        parts.getItem(1).alias("venue"),
        parts.getItem(2).alias("symbol"),
        "field",
        F.col("value").cast("double").alias("value"),
    )


# --- documents -----------------------------------------------------------------

def retype_bar_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy all-text bar documents into typed bars, one row per document."""
    prepare(spark)
    return document_bar_rows(read_table(spark, tables_dir, "bar_docs"))


def live_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-by-minute prices of the feed, the hash store and the index, and whether they agree."""
    prepare(spark)
    return reconcile(
        read_table(spark, tables_dir, "bar_feed"),
        read_table(spark, tables_dir, "kv_bars"),
        read_table(spark, tables_dir, "bar_docs"),
    )


def _index_rollup(spark, rollup: DataFrame, grain: str, suffix: str, url, folder, index_name, files):
    """Write a rollup as per-series CSV, reload it with its grain's schema and index it."""
    files = output_dir(spark, files, f"{grain}_rollup_files")
    # One folder per series; within it one file per month of labels, so that
    # a long or busy series is written by many tasks, not one.
    month = F.substring("time", 1, 7)
    (
        rollup.repartition("venue", "symbol", month)
        .write.mode("overwrite")
        .partitionBy("venue", "symbol")
        .option("header", "false")
        .csv(files)
    )
    reloaded = read_rollup_files(spark, files, grain)
    if grain == "minute":
        fields = {f"Time_{suffix}": F.col("time"), f"Price_{suffix}": F.col("price")}
    else:
        fields = {
            f"Time_{suffix}": F.col("time"),
            f"avgPrice_{suffix}": F.col("avg_price"),
            f"minPrice_{suffix}": F.col("min_price"),
            f"maxPrice_{suffix}": F.col("max_price"),
        }
    fields = {"venue": F.col("venue"), "symbol": F.col("symbol"), **fields}
    docs = search.documents(reloaded, index_name, ["venue", "symbol", "time"], fields)
    target = None if url else output_dir(spark, folder, f"{grain}_index")
    search.index_documents(docs, url=url, folder=target)
    if url:
        return reloaded
    schema = ", ".join(f"`{k}` string" for k in fields)
    stored = search.read_index(spark, target).select(F.from_json("source", schema).alias("d"))
    cols = [F.col("d.venue").alias("venue"), F.col("d.symbol").alias("symbol"), F.col(f"d.Time_{suffix}").alias(f"Time_{suffix}")]
    cols += [F.col(f"d.{k}").cast("double").alias(k) for k in fields if k not in ("venue", "symbol", f"Time_{suffix}")]
    return stored.select(*cols)


def rollup_search_index(spark, tables_dir, url=None, folder=None, files=None, index_name="prices-hour"):
    """Index the hourly rollup, one document per series and hour."""
    return _index_rollup(spark, hourly_prices(bars_of(spark, tables_dir, PRICE, by_day=True)), "hour", "Hour", url, folder, index_name, files)


def daily_rollup_search_index(spark, tables_dir, url=None, folder=None, files=None, index_name="prices-day"):
    """Index the daily rollup, one document per series and day."""
    return _index_rollup(spark, daily_prices(bars_of(spark, tables_dir, PRICE, by_day=True)), "day", "Day", url, folder, index_name, files)


def minute_price_search_index(spark, tables_dir, url=None, folder=None, files=None, index_name="prices-minute"):
    """Index the truncated minute prices, one document per series and minute."""
    return _index_rollup(spark, minute_prices(bars_of(spark, tables_dir, PRICE)), "minute", "Minute", url, folder, index_name, files)


# --- relational table ----------------------------------------------------------

def daily_price_upsert(
    spark: SparkSession,
    tables_dir: str,
    table_folder: str | None = None,
    url: str | None = None,
    table: str = "price_history",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Merge each series' truncated daily mean price into the daily price table.

    With ``url``, the merge runs in the database. Otherwise the table is kept
    as Parquet versions in ``table_folder`` (seeded from ``price_history`` in
    ``tables_dir`` when it has no version yet) and the merged version is
    returned. Only days whose price changed get a new ``updated_at``, so a
    rerun leaves the table as it is.
    """
    prepare(spark)
    new = daily_prices(clean_bars(read_table(spark, tables_dir, "minute_bars"), columns=PRICE, by_day=True)).select(
        "venue", "symbol", F.to_date("time").alias("day"), F.col("avg_price").alias("price")
    )
    if url:
        tables.upsert_jdbc(spark, new, url, table, ["venue", "symbol", "day"], ["price"], "updated_at", properties)
        return spark.read.jdbc(url, table, properties=properties or {})
    folder = output_dir(spark, table_folder, "price_history")
    target = tables.read_version(spark, folder, PRICE_HISTORY)
    if target is None:
        target = read_table(spark, tables_dir, "price_history")
    merged = tables.merge_frames(
        target, new, ["venue", "symbol", "day"], ["price"], "updated_at", F.current_timestamp()
    )
    path = tables.write_version(merged, folder)
    return spark.read.schema(PRICE_HISTORY).parquet(path)


JOBS = {
    "bulk-publish": bars_bulk_publish,
    "nan-republish": nan_clean_republish,
    "kv-republish": kv_snapshot_republish,
    "kv-minute-prices": kv_minute_prices,
    "hour-index": rollup_search_index,
    "day-index": daily_rollup_search_index,
    "minute-index": minute_price_search_index,
    "daily-upsert": daily_price_upsert,
}


def main() -> None:
    args = job_arguments(
        "Move bars between topics, hashes, search indexes and tables.",
        ("job", {"choices": sorted(JOBS)}),
        ("--servers", {"help": "Kafka bootstrap servers, for the publishing jobs"}),
        ("--topic", {"help": "target topic of the republishing jobs"}),
        ("--index-url", {"dest": "url", "help": "search service, for the indexing jobs"}),
        ("--hash-host", {"dest": "host", "help": "key-value server, for the hash job"}),
    )
    job = JOBS[args.job]
    services = {k: v for k in ("servers", "topic", "url", "host") if (v := getattr(args, k)) is not None}
    if unknown := services.keys() - signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = session_for(args, args.job)
    target = {"daily-upsert": "table_folder"}.get(args.job, "folder")
    job(spark, args.tables, **{target: args.out}, **services)


if __name__ == "__main__":
    main()


# DuckDB statements of the same results over the clean bars ``b`` (see
# ``marketbars.operators.bars.CLEAN_BARS_SQL``).
KV_MINUTE_PRICES_SQL = """
select venue, symbol, strftime(ts, '%Y-%m-%d %H:%M') as field, trunc(price * 1e4) / 1e4 as value
from b
"""

ROLLUP_SEARCH_INDEX_SQL = """
select venue, symbol, strftime(date_trunc('hour', ts), '%Y-%m-%d %H:%M') as Time_Hour,
       trunc((sum(price::decimal(38,18)) / count(price)) * 1e4) / 1e4 as avgPrice_Hour,
       trunc(min(price) * 1e4) / 1e4 as minPrice_Hour,
       trunc(max(price) * 1e4) / 1e4 as maxPrice_Hour
from b group by venue, symbol, date_trunc('hour', ts)
"""

DAILY_ROLLUP_SEARCH_INDEX_SQL = """
select venue, symbol, strftime(date_trunc('day', ts), '%Y-%m-%d') as Time_Day,
       trunc((sum(price::decimal(38,18)) / count(price)) * 1e4) / 1e4 as avgPrice_Day,
       trunc(min(price) * 1e4) / 1e4 as minPrice_Day,
       trunc(max(price) * 1e4) / 1e4 as maxPrice_Day
from b group by venue, symbol, date_trunc('day', ts)
"""

MINUTE_PRICE_SEARCH_INDEX_SQL = """
select venue, symbol, strftime(ts, '%Y-%m-%d %H:%M') as Time_Minute, trunc(price * 1e4) / 1e4 as Price_Minute
from b
"""

CALENDAR_SPLIT_EXPORT_SQL = """
select venue, symbol, epoch_ms(ts) as ts_ms, volume, turnover, price,
       strftime(ts, '%Y') as year, strftime(ts, '%m') as month, strftime(ts, '%d') as day,
       strftime(ts, '%H') as hour, strftime(ts, '%M') as minute,
       case isodow(ts) when 7 then '周日' else '周' || isodow(ts)::varchar end as weekday
from b
where volume is not null and not isnan(volume) and turnover is not null and not isnan(turnover)
"""
