"""Key-value hash snapshots and search-index document exports.

Both stores hold bars as text. A hash entry's value is a bar line
(``epoch,open,high,low,close,volume,turnover,price``) or, from an older
writer, ``MinuteBar(<epoch ms>,<seven measures>)``. A document holds every
field as a string, with the time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.lines import EPOCH_DIGITS, is_decimal_number, strip_space
from marketbars.schema import BAR_DOCUMENT_FIELDS, MEASURES

# A bar line: digits, then seven comma-separated fields.
CSV_FORM = r"^[0-9]+(,[^,]*){7}$"
# The older record form: MinuteBar(<epoch ms>,<seven measures>).
LEGACY_FORM = r"^MinuteBar\(([0-9]+)((,[^,]*){7})\)$"


def _series_from_hash(hash_col: Column) -> tuple[Column, Column]:
    parts = F.split(hash_col, ":", 3)
    return parts.getItem(1), parts.getItem(2)


def canonical_bar_line(value: Column) -> Column:
    """The value as a plain bar line with epoch seconds first.

    A bar line is kept as it is; the older record form loses its wrapper and
    has its milliseconds divided by 1000; anything else is passed through.
    """
    ms = F.regexp_extract(value, LEGACY_FORM, 1)
    rest = F.regexp_extract(value, LEGACY_FORM, 2)
    whole = ms.try_cast("decimal(38,0)")
    seconds_text = F.when(
        whole % 1000 == 0, (whole / 1000).cast("decimal(38,0)").cast("string")
    ).otherwise(F.regexp_replace((whole / 1000).cast("decimal(38,3)").cast("string"), "0+$", ""))
    return F.when(value.rlike(CSV_FORM), value).when(
        value.rlike(LEGACY_FORM), F.concat(seconds_text, rest)
    ).otherwise(value)


def kv_bar_rows(entries: DataFrame) -> DataFrame:
    """Typed bars from hash entries; entries that do not parse give no row.

    ``ts`` is the entry's field read as epoch seconds; the measures come from
    the value in either form.
    """
    value = F.col("value")
    body = F.when(value.rlike(CSV_FORM), value).when(
        value.rlike(LEGACY_FORM), F.regexp_extract(value, LEGACY_FORM, 2).substr(F.lit(2), F.lit(1 << 30))
    )
    measures = F.when(value.rlike(CSV_FORM), F.slice(F.split(body, ","), 2, 7)).otherwise(F.split(body, ","))
    venue, symbol = _series_from_hash(F.col("hash"))
    parsed = entries.select(
        venue.alias("venue"),
        symbol.alias("symbol"),
        F.col("field"),
        F.transform(measures, strip_space).alias("_m"),
    )
    ok = (
        F.col("_m").isNotNull()
        & (F.size("_m") == 7)
        & F.forall("_m", is_decimal_number)
        & F.col("field").rlike(EPOCH_DIGITS)
    )
    return parsed.filter(ok).select(
        "venue",
        "symbol",
        F.timestamp_seconds(F.col("field").try_cast("long")).alias("ts"),
        *[F.col("_m").getItem(i).try_cast("double").alias(m) for i, m in enumerate(MEASURES)],
    )


DOCUMENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in BAR_DOCUMENT_FIELDS])


def document_bar_rows(docs: DataFrame) -> DataFrame:
    """Typed bars from all-text bar documents, one row per document.

    A measure is null when its field is missing, empty or not a number.
    ``venue`` is the index name after ``bars-``, upper case.
    """
    d = docs.select("doc_id", "index_name", F.from_json("source", DOCUMENT_SCHEMA).alias("s"))

    def number(field: str) -> Column:
        text = strip_space(F.col(f"s.{field}"))
        return F.when(is_decimal_number(text), text.try_cast("double"))

    ts_text = strip_space(F.col("s.timestamp"))
    return d.select(
        "doc_id",
        F.upper(F.regexp_replace("index_name", r"^bars-", "")).alias("venue"),
        F.col("s.symbol").alias("symbol"),
        F.when(ts_text.rlike(EPOCH_DIGITS), F.timestamp_millis(ts_text.try_cast("long"))).alias("ts"),
        number("open").alias("open"),
        number("high").alias("high"),
        number("low").alias("low"),
        number("close").alias("close"),
        number("volume_base").alias("volume"),
        number("volume_quote").alias("turnover"),
        number("weighted_price").alias("price"),
    )


# DuckDB statements of the snapshot parsers; ``{number}`` and the white-space
# set are those of the feed rules.
def _snapshot_sql() -> tuple[str, str, str]:
    from marketbars.functions.lines import WHITESPACE
    from marketbars.sources.feed import _NUMBER_SQL

    test = "regexp_full_match(<x>, '<n>') and coalesce(isfinite(try_cast(<x> as double)), false)"
    test = test.replace("<n>", _NUMBER_SQL)
    ok = test.replace("<x>", "x")
    kv = f"""
with p as (
  select hash, field, value,
    case when regexp_full_match(value, '[0-9]+(,[^,]*){{7}}') then string_split(value, ',')[2:8]
         when regexp_full_match(value, 'MinuteBar[(]([0-9]+)((,[^,]*){{7}})[)]')
           then string_split(regexp_extract(value, 'MinuteBar[(]([0-9]+)((,[^,]*){{7}})[)]', 2)[2:], ',')
    end as raw
  from kv_bars),
m as (select *, list_transform(raw, lambda x: trim(x, '{WHITESPACE}')) as ms from p where raw is not null)
select regexp_extract(hash, '^[^:]*:([^:]*):(.*)$', 1) as venue,
       regexp_extract(hash, '^[^:]*:([^:]*):(.*)$', 2) as symbol,
       to_timestamp(field::bigint) as ts,
       ms[1]::double as open, ms[2]::double as high, ms[3]::double as low, ms[4]::double as close,
       ms[5]::double as volume, ms[6]::double as turnover, ms[7]::double as price
from m
where len(ms) = 7 and regexp_full_match(field, '[0-9]+')
  and list_aggregate(list_transform(ms, lambda x: {ok}), 'bool_and')
"""
    republish = """
select hash, field,
  case when regexp_full_match(value, '[0-9]+(,[^,]*){7}') then value
       when regexp_full_match(value, 'MinuteBar[(]([0-9]+)((,[^,]*){7})[)]')
         then (regexp_extract(value, 'MinuteBar[(]([0-9]+)', 1)::hugeint // 1000)::varchar
              || regexp_extract(value, 'MinuteBar[(]([0-9]+)((,[^,]*){7})[)]', 2)
       else value end as value
from kv_bars
"""

    def num(field: str) -> str:
        x = f"trim(json_extract_string(source, '$.{field}'), '{WHITESPACE}')"
        return f"case when {test.replace('<x>', x)} then {x}::double end"

    ts = f"trim(json_extract_string(source, '$.timestamp'), '{WHITESPACE}')"
    docs = f"""
select doc_id, upper(regexp_replace(index_name, '^bars-', '')) as venue,
       json_extract_string(source, '$.symbol') as symbol,
       case when regexp_full_match({ts}, '[0-9]+') then epoch_ms({ts}::bigint)::timestamptz end as ts,
       {num('open')} as open, {num('high')} as high, {num('low')} as low, {num('close')} as close,
       {num('volume_base')} as volume, {num('volume_quote')} as turnover, {num('weighted_price')} as price
from bar_docs
"""
    return kv, republish, docs


KV_BARS_LOAD_SQL, KV_SNAPSHOT_REPUBLISH_SQL, RETYPE_BAR_DOCS_SQL = _snapshot_sql()
