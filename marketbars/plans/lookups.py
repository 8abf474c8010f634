"""Jobs that answer questions from stored summaries instead of all bars."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.patterns import hour_of_day_quartiles as quartiles
from marketbars.operators.patterns import hour_summaries
from marketbars.operators.ranges import price_blocks, price_ranges
from marketbars.plans.common import bars_of, job_arguments, output_dir, session_for
from marketbars.sources.tables import read_table


def price_range_lookup(
    spark: SparkSession, tables_dir: str, questions: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Lowest and highest price for each of ``questions`` (venue, symbol, from_ts, to_ts).

    The blocks that most of an answer comes from are written to ``out``. Without
    questions, one is asked for each stored daily price: from the start of its day
    until it was last written.
    """
    bars = bars_of(spark, tables_dir, ["price"])
    folder = os.path.join(output_dir(spark, out, "price-blocks"), "blocks")
    blocks = price_blocks(bars)
    blocks.write.parquet(folder)
    if questions is None:
        questions = read_table(spark, tables_dir, "price_history").select(
            "venue", "symbol", F.col("day").cast("timestamp").alias("from_ts"), F.col("updated_at").alias("to_ts")
        )
    return price_ranges(questions, bars, spark.read.schema(blocks.schema).parquet(folder))


def hour_of_day_quartiles(
    spark: SparkSession, tables_dir: str, spans: tuple[int, ...] = (30, 90, 365), out: str | None = None
) -> DataFrame:
    """Quartiles of price and volume by hour over the last ``spans`` days, from summaries written to ``out``."""
    folder = os.path.join(output_dir(spark, out, "hour-summaries"), "summaries")
    summaries = hour_summaries(bars_of(spark, tables_dir, ["price", "volume"], by_day=True))
    summaries.write.parquet(folder)
    return quartiles(spark.read.schema(summaries.schema).parquet(folder), spans)


def main() -> None:
    """Answer a Parquet table of questions (venue, symbol, from_ts, to_ts) and write the answers."""
    args = job_arguments(main.__doc__, ("--questions", {"required": True, "help": "folder or file with the questions"}))
    spark = session_for(args, "price-ranges")
    folder = output_dir(spark, args.out, "price-ranges")
    price_range_lookup(spark, args.tables, spark.read.parquet(args.questions), folder).write.parquet(os.path.join(folder, "answers"))


if __name__ == "__main__":
    main()
