"""Spark session settings and the shared working folder.

All times in this package are UTC, so the session time zone is pinned. Adaptive
query execution stays on: it coalesces small shuffle partitions on small inputs
and splits skewed ones on large inputs.

Jobs that must cut lineage or stage output write under the folder the cluster
names in ``spark.checkpoint.dir``. A local session without that setting gets a
fresh folder of its own; a cluster session without it is refused, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "marketbars",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for bar analytics.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given. The web UI is off: jobs here are batch or headless streams.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Return a new, unique folder under the session's checkpoint folder.

    The folder name ends in a random run id, so two runs never share output
    and nothing needs to be removed before a run. It is created by the first
    write into it; the path may be a URI of any Hadoop file system.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="marketbars-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, "marketbars", *parts, uuid.uuid4().hex[:12])
