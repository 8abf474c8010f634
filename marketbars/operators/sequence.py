"""Order-dependent context for long series without one task per series.

A window partitioned by series alone sends a whole series to one task; one
instrument with years of minute bars, or a hot key holding much of the data,
then becomes a straggler or runs out of memory. Instead, rows are windowed by
``(series, UTC day)``: a day holds at most 1,440 minute bars, so a window
partition stays small whatever the size of the series. What crosses a day
boundary (the previous row, running counts) is carried through a summary with
one row per series and day, a table 1,440 times smaller than the bars, and
joined back on the same ``(series, day)`` key that the window is partitioned
on, so the bars are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.bars import DAY as CHUNK


def _in_days(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows with their day, which bars laid out by series and day have already.

    Rows without a key or a time belong to no series. Leaving them out here lets
    both sides of the later join read the same shuffled bars.
    """
    if order != "ts" or CHUNK not in df.columns:
        df = df.withColumn(CHUNK, F.date_trunc("day", order))
    for c in (*keys, order, CHUNK):
        df = df.where(F.col(c).isNotNull())
    return df


def series_context(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "ts",
    previous: Sequence[str] = (),
    counts: dict[str, Column] | None = None,
    previous_name: str = "prev",
    latest: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row and running counts along each series.

    ``(keys, order)`` must be unique. ``previous`` names the columns copied
    from the preceding row into a struct column ``previous_name`` (null on a
    series' first row). ``counts`` maps a new column name to a boolean
    condition; the new column holds how many rows up to and including the
    current one satisfy it. ``latest`` names columns whose last value before
    the row that is not null is wanted, each on its own, in a struct column
    ``latest``.
    """
    keys = list(keys)
    counts = counts or {}
    d = _in_days(df, keys, order)
    for name, cond in counts.items():
        d = d.withColumn(f"_c_{name}", F.when(cond, 1).otherwise(0))

    summary_aggs = [F.count(F.lit(1)).alias("_rows")]
    # The day's last row, one column at a time: max_by keeps fixed-width
    # buffers, so the summary is a hash aggregate ((keys, order) is unique).
    summary_aggs += [F.max_by(F.col(c), F.col(order)).alias(f"_tail_{c}") for c in previous]
    summary_aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in latest]
    summary_aggs += [F.sum(f"_c_{name}").alias(f"_s_{name}") for name in counts]
    summary = d.groupBy(*keys, CHUNK).agg(*summary_aggs)

    by_day = Window.partitionBy(*keys).orderBy(CHUNK)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.col(k) for k in keys] + [F.col(CHUNK)]
    if previous:
        carried.append(
            F.lag(F.struct(*[F.col(f"_tail_{c}").alias(c) for c in previous])).over(by_day).alias("_carry_prev")
        )
    carried += [F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_last_{c}") for c in latest]
    for name in counts:
        carried.append(
            F.coalesce(F.sum(f"_s_{name}").over(earlier), F.lit(0)).alias(f"_carry_{name}")
        )
    carry = summary.select(*carried)

    joined = d.join(carry, on=[*keys, CHUNK], how="left")
    in_day = Window.partitionBy(*keys, CHUNK).orderBy(order)
    running = in_day.rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    if previous:
        out = out.withColumn(
            previous_name,
            F.coalesce(
                F.lag(F.struct(*[F.col(c) for c in previous])).over(in_day),
                F.col("_carry_prev"),
            ),
        )
    if latest:
        before = in_day.rowsBetween(Window.unboundedPreceding, -1)
        last = lambda c: F.coalesce(F.last(c, ignorenulls=True).over(before), F.col(f"_carry_last_{c}"))
        out = out.withColumn("latest", F.struct(*[last(c).alias(c) for c in latest]))
    for name in counts:
        out = out.withColumn(
            name, F.col(f"_carry_{name}") + F.sum(f"_c_{name}").over(running)
        )
    drop = [CHUNK, *[f"_c_{n}" for n in counts], *[f"_carry_{n}" for n in counts], *[f"_carry_last_{c}" for c in latest]]
    if previous:
        drop.append("_carry_prev")
    return out.drop(*drop)


def numbered(df: DataFrame, keys: Sequence[str], name: str = "q", order: str = "ts") -> DataFrame:
    """Number each series' rows 1, 2, ... in ``order``."""
    return series_context(df, keys, order, counts={name: F.lit(True)})


def with_recent(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    depth: int,
    order: str = "ts",
    name: str = "recent",
) -> DataFrame:
    """Add ``name``: the ``value`` of the series' ``depth`` preceding rows,
    nearest first (shorter near the start of a series).

    Within a day the values come from ``lag``. What a day's first rows need
    from before it is the last ``depth`` values of the series so far; each
    day's summary keeps its own last ``depth`` values, and the ``depth``
    summaries before a day hold all that can be needed, so the carry is
    bounded by ``depth * depth`` values per day whatever the data.
    """
    keys = list(keys)
    d = _in_days(df, keys, order)
    pair = F.struct(F.col(order).alias("_o"), F.col(value).alias("_v"))
    tail = d.groupBy(*keys, CHUNK).agg(
        F.slice(F.sort_array(F.collect_list(pair), asc=False), 1, depth).alias("_tail")
    )
    by_day = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(-depth, -1)
    carry = tail.select(
        *keys,
        CHUNK,
        F.slice(
            F.sort_array(F.flatten(F.collect_list("_tail").over(by_day)), asc=False), 1, depth
        ).alias("_carry"),
    )
    in_day = Window.partitionBy(*keys, CHUNK).orderBy(order)
    joined = d.join(carry, on=[*keys, CHUNK], how="left")
    own = [F.lag(F.col(value), j).over(in_day) for j in range(1, depth + 1)]
    position = F.row_number().over(in_day)
    carried = F.transform(F.coalesce(F.col("_carry"), F.array()), lambda x: x["_v"])
    # The j-th preceding value is inside the day while j < position, else it
    # is the (j - position + 1)-th carried value.
    picks = [
        F.when(F.lit(j) < position, own[j - 1]).otherwise(
            F.try_element_at(carried, (F.lit(j) - position + 1).cast("int"))
        )
        for j in range(1, depth + 1)
    ]
    available = F.least(position - 1 + F.size(F.coalesce(F.col("_carry"), F.array())), F.lit(depth))
    return joined.withColumn(name, F.slice(F.array(*picks), 1, available.cast("int"))).drop(CHUNK, "_carry")
