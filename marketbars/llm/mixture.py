"""Mixing sources to target weights by repeating documents a random number of times.

A source's rate says how often each of its documents should occur on average.
The number of copies follows a Poisson distribution with that mean: a hash of
the document stands for the random draw and the distribution function is
inverted at it. So no document needs to know of any other, and a rerun or a
lost task gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import tables

#: Up to so many sources go to every task; beyond it both sides are shuffled.
BROADCAST_SOURCES = 10_000
#: Parts that a source is dealt into when both sides are shuffled.
SALTS = 64


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5, size: float = 1.0) -> DataFrame:
    """Mean copies per document, ``(source, rate)``, that give sources their target weights.

    ``weights`` are shares of the result in documents; sources without one get
    none. By default, a source's weight is its document count to the power
    ``exponent``, which lifts small sources. The result has ``size`` times as
    many documents as ``docs`` on average. A null source is a source of its own.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(exponent))
    else:
        weight = F.coalesce(*[F.when(F.col("source") == name, F.lit(float(w))) for name, w in weights.items()], F.lit(0.0))
    counts = tables.stored(counts.withColumn("weight", weight), "sources")
    total = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not total.weight:
        return counts.select("source", F.lit(0.0).alias("rate"))
    return counts.select("source", (F.col("weight") / total.weight * (size * total.n) / F.col("n")).alias("rate"))


def poisson_steps(rate: str) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... up to where it is 1."""
    return F.expr(f"""
        aggregate(
            sequence(1, cast(ceil({rate} + 12 * sqrt({rate}) + 25) as int)),
            named_struct('steps', array(exp(-{rate})), 'log_p', -{rate}),
            (s, k) -> named_struct(
                'steps', s.steps || array(element_at(s.steps, -1) + exp(s.log_p + ln({rate}) - ln(k))),
                'log_p', s.log_p + ln({rate}) - ln(k)),
            s -> s.steps)""")


def mixed(docs: DataFrame, rates: DataFrame, seed: int = 11) -> DataFrame:
    """Repeat the rows of ``docs`` at the rates of their sources, in random order.

    All columns stay, and ``copy`` counts a row's copies from 1; a column of that
    name is replaced. Sources without a rate, or with one of 0, give no rows.
    Rows that are equal in doc_id and text are repeated equally often.
    """
    steps = rates.where("rate > 0").select(F.col("source").alias("_source"), poisson_steps("rate").alias("_steps"))
    plain = docs.drop("copy")
    if steps.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        joined = plain.join(F.broadcast(steps), plain.source.eqNullSafe(F.col("_source")))
    else:
        salted = steps.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        dealt = plain.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(SALTS)))
        joined = dealt.join(salted, dealt.source.eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_salt")))
    # 53 bits of a hash make a number from 0 up to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)
    copies = (
        joined.withColumn("_draw", draw)
        .withColumn("_copies", F.expr("size(filter(_steps, step -> step <= _draw))")).where("_copies > 0")
        .withColumn("copy", F.explode(F.expr("sequence(1, _copies)")))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "doc_id", "copy", "text"))
    )
    shuffled = copies.repartition("_place").sortWithinPartitions("_place")
    return shuffled.select(*[F.col(f"`{c}`") for c in plain.columns], "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with large sources thinned and small ones repeated, shuffled."""
    docs = tables.read(spark, tables_dir, "documents")
    return mixed(docs, source_rates(docs))
