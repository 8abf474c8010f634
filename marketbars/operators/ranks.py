"""Exact order statistics of groups of any size.

Sorting a long series, or holding its distinct values, would put it into one
task. Here an approximate quantile first brackets the wanted ranks. Only values
inside the bracket are told apart; all those below it are merely counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The approximate quantile is off by at most one rank in so many.
ACCURACY = 1000


def ranked_values(
    rows: DataFrame, keys: Sequence[str], value: str, share: float, ranks: dict[str, Column]
) -> DataFrame:
    """For each group of ``keys``: its row count ``n``, and the values at ``ranks``.

    A rank counts from 1 for the smallest value and is an expression over
    ``n``. All ranks must lie within one row of ``share * n``. Values must be
    numbers. Groups of up to ``10 * ACCURACY`` rows are ranked as a whole.
    """
    keys = list(keys)
    margin = 3 / ACCURACY
    near = [max(share - margin, 0.0), min(share + margin, 1.0)]
    bracket = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, near, ACCURACY).alias("_near")
    )
    large = F.col("n") > 10 * ACCURACY
    bracket = bracket.select(
        *keys, "n", F.when(large, F.col("_near")[0]).alias("_low"), F.when(large, F.col("_near")[1]).alias("_high")
    )
    # Values below the bracket become one null, which sorts first.
    told_apart = F.when(F.coalesce(F.col(value) >= F.col("_low"), F.lit(True)), F.col(value))
    counted = (
        rows.join(bracket, keys).where(F.coalesce(F.col(value) <= F.col("_high"), F.lit(True)))
        .groupBy(*keys, "n", told_apart.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    )
    upwards = Window.partitionBy(*keys).orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    reached = counted.withColumn("_reached", F.sum("_rows").over(upwards))
    return reached.groupBy(*keys, "n").agg(
        *[F.min(F.when(F.col("_reached") >= rank, F.col("_value"))).alias(name) for name, rank in ranks.items()]
    )


def medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys, n, median)``: the middle value, or the mean of the middle two."""
    middle = {"_lower": F.expr("(n + 1) div 2"), "_upper": F.expr("n div 2 + 1")}
    found = ranked_values(rows, keys, value, 0.5, middle)
    return found.select(*keys, "n", ((F.col("_lower") + F.col("_upper")) / 2).alias("median"))
