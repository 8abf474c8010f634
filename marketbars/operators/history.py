"""One bar history from several sources, each filling the holes of those before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import is_number, nan_to_null
from marketbars.operators.bars import clean_bars
from marketbars.operators.feeds import latest_per_minute
from marketbars.schema import MEASURES
from marketbars.sources.snapshots import document_bar_rows, kv_bar_rows

BAR = ("venue", "symbol", "ts", *MEASURES)
#: Readers of the sources, in the order in which they are trusted.
SOURCES = {
    "stored": lambda bars: clean_bars(bars).select(*BAR),
    "feed": lambda records: latest_per_minute(records).select(
        F.upper(F.regexp_replace("topic", r"^bars\.", "")).alias("venue"), "symbol",
        F.timestamp_seconds("epoch").alias("ts"), *[F.col(f"{m}_value").alias(m) for m in MEASURES],
    ),
    "kv": lambda entries: kv_bar_rows(entries).select(*BAR),
    "docs": lambda docs: document_bar_rows(docs).where("ts is not null").select(*BAR),
}


def bar_history(sources: dict[str, DataFrame]) -> DataFrame:
    """One whole bar per series and minute, from the first of ``sources`` that has it.

    Sources are named as in :data:`SOURCES` and ranked in the order given. Bars
    without a price take no part. Of several bars of one source, the highest
    price wins, then volume, turnover, open, high, low and close.
    """
    stacked = None
    for rank, (name, table) in enumerate(sources.items()):
        bars = SOURCES[name](table).where(is_number("price")).withColumns({"_rank": F.lit(-rank), "source": F.lit(name)})
        stacked = bars if stacked is None else stacked.unionByName(bars)
    order = [nan_to_null(m).alias(f"_{m}") for m in ("price", "volume", "turnover", "open", "high", "low", "close")]
    best = F.max(F.struct("_rank", *order, *MEASURES, "source")).alias("_best")
    return stacked.groupBy("venue", "symbol", "ts").agg(best).select(
        "venue", "symbol", "ts", *[F.col(f"_best.{c}").alias(c) for c in (*MEASURES, "source")]
    )


def _history_sql() -> str:
    from marketbars.operators.bars import CURRENT_BARS_SQL
    from marketbars.sources.feed import FEED_CLASSIFIED_SQL
    from marketbars.sources.snapshots import KV_BARS_LOAD_SQL, RETYPE_BAR_DOCS_SQL

    names = ", ".join(MEASURES)
    fed = ", ".join(f"fields[{i + 2}]::double as {m}" for i, m in enumerate(MEASURES))
    order = ", ".join(
        f"case when isnan({m}) then null else {m} end desc nulls last"
        for m in ("price", "volume", "turnover", "open", "high", "low", "close")
    )
    return FEED_CLASSIFIED_SQL + f"""
, every as (
  select venue, symbol, ts, {names}, 'stored' as source, 1 as place from ({CURRENT_BARS_SQL})
  union all
  select upper(regexp_replace(topic, '^bars[.]', '')), symbol, to_timestamp(epoch), {fed}, 'feed', 2 from latest
  union all select venue, symbol, ts, {names}, 'kv', 3 from ({KV_BARS_LOAD_SQL})
  union all select venue, symbol, ts, {names}, 'docs', 4 from ({RETYPE_BAR_DOCS_SQL}) where ts is not null)
select venue, symbol, ts, {names}, source from every
where price is not null and not isnan(price)
qualify row_number() over (partition by venue, symbol, ts order by place, {order}) = 1
"""


# DuckDB statement of the history over all four sources.
BAR_HISTORY_SQL = _history_sql()
