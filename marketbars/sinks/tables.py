"""Merging (upserting) rows into a keyed relational table.

For a database, the new rows are deduplicated on the key, written to a
staging table with Spark's JDBC writer (in parallel, in batches), and merged
by one ``MERGE`` statement run in a single transaction, so the database does
the matching and a failure leaves the target as it was. A ``MERGE`` that
only updates rows whose value changed makes a rerun a no-op.

For a table kept as Parquet, the same merge is computed with a full outer
join on the key and written as a new version folder; readers take the
newest committed version, so the previous one stays in use until the new one
is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.sinks.stores import new_segment_id


def merge_frames(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    stamp_col: str,
    stamp: Column,
) -> DataFrame:
    """The target after merging ``updates`` on ``key``.

    A key present in both gets the update's values and ``stamp`` when any
    value differs (null-safe); otherwise it keeps its stored row. Keys only in
    the target are kept; keys only in the updates are inserted with
    ``stamp``. Nothing is deleted.
    """
    key = list(key)
    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in value_cols], F.col(stamp_col).alias("_t_stamp"), F.lit(True).alias("_t"))
    u = updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in value_cols], F.lit(True).alias("_u"))
    j = t.join(u, on=key, how="full_outer")
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(f"_t_{c}").eqNullSafe(F.col(f"_u_{c}"))
    take_update = F.col("_u").isNotNull() & (F.col("_t").isNull() | changed)
    return j.select(
        *key,
        *[F.when(take_update, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in value_cols],
        F.when(take_update, stamp).otherwise(F.col("_t_stamp")).alias(stamp_col),
    )


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest committed version folder of the table, if any.

    Versions are folders named ``v<write id>``; one counts once Spark's
    committer has written its ``_SUCCESS`` marker, so a reader never sees a
    version that is still being written or whose job failed.
    """
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")):
            return f"{folder.rstrip('/')}/{name}"
    return None


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new, newest version of the table in ``folder``."""
    path = f"{folder.rstrip('/')}/v{new_segment_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    path = current_version(spark, folder)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def upsert_jdbc(
    spark: SparkSession,
    updates: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    value_cols: Sequence[str],
    stamp_col: str,
    properties: dict[str, str] | None = None,
    dialect: str = "merge",
) -> None:
    """Merge ``updates`` into a database table in one transaction.

    ``dialect="merge"`` issues a standard ``MERGE`` (Derby, Oracle, SQL
    Server, PostgreSQL 15+); ``"mysql"`` uses ``INSERT ... ON DUPLICATE KEY
    UPDATE``. The staging table is created by the JDBC writer and dropped
    afterwards. Needs the database's JDBC driver on the classpath.
    """
    props = dict(properties or {})
    staging = f"{table}_staging_{new_segment_id().replace('-', '_')}"
    updates.dropDuplicates(list(key)).write.jdbc(url, staging, mode="errorifexists", properties=props)
    cols = [*key, *value_cols]
    on = " and ".join(f"t.{k} = s.{k}" for k in key)
    differs = " or ".join(
        f"(t.{c} <> s.{c} or (t.{c} is null and s.{c} is not null) or (t.{c} is not null and s.{c} is null))"
        for c in value_cols
    )
    if dialect == "mysql":
        statement = (
            f"insert into {table} ({', '.join(cols)}, {stamp_col}) "
            f"select {', '.join(cols)}, current_timestamp from {staging} "
            f"on duplicate key update {stamp_col} = if("
            + " or ".join(f"not ({c} <=> values({c}))" for c in value_cols)
            + f", current_timestamp, {stamp_col}), "
            + ", ".join(f"{c} = values({c})" for c in value_cols)
        )
    else:
        statement = (
            f"merge into {table} t using {staging} s on ({on}) "
            f"when matched and ({differs}) then update set "
            + ", ".join(f"{c} = s.{c}" for c in value_cols)
            + f", {stamp_col} = current_timestamp "
            f"when not matched then insert ({', '.join(cols)}, {stamp_col}) "
            f"values ({', '.join('s.' + c for c in cols)}, current_timestamp)"
        )
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.executeUpdate(f"drop table {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
