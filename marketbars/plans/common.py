"""Shared pieces of the end-to-end jobs: session set-up and input loading."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.bars import clean_bars
from marketbars.session import build_session, work_dir
from marketbars.sources.tables import read_table


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC; every label and calendar part is in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def bars_of(spark: SparkSession, tables_dir: str, columns=None, by_day: bool = False) -> DataFrame:
    """The clean current bars of ``minute_bars`` in ``tables_dir``.

    ``columns`` names the measures the job needs (see
    :data:`marketbars.operators.bars.TIE_ORDER`); only those are read.
    ``by_day`` lays them out by series and day, for work within days.
    """
    prepare(spark)
    return clean_bars(read_table(spark, tables_dir, "minute_bars"), columns=columns, by_day=by_day)


def output_dir(spark: SparkSession, out: str | None, job: str) -> str:
    """``out`` if given, else a fresh folder for ``job`` under the work folder."""
    return out or work_dir(spark, job)


def job_arguments(description: str, *extra: tuple[str, dict]) -> argparse.Namespace:
    """Parse the common command line of a job: input folder and output folder."""
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", default=None, help="output folder (default: a new work folder)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    for name, options in extra:
        parser.add_argument(name, **options)
    return parser.parse_args()


def session_for(args: argparse.Namespace, job: str) -> SparkSession:
    return build_session(master=args.master, app_name=f"marketbars-{job}")
