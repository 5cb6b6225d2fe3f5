"""Session settings and the shared working folder.

Jobs that must write intermediate state (fit checkpoints, stream progress,
side outputs) put it under the cluster's checkpoint folder, which every
executor can reach. The folder is read from the session; only in local mode,
where driver and executors share one machine, is a temporary one set when the
session names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "geocluster", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Capture times are wall-clock values (``timestamp_ntz``), so no result
    depends on the zone; UTC is pinned only so that delivery instants print
    the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, without a trailing slash.

    In local mode (one machine) a fresh temporary folder is set when none is
    configured; on a cluster the folder must be configured, since a
    machine-local folder would not be visible to the executors.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder is set; call spark.sparkContext.setCheckpointDir(<shared folder>) first"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="geocluster-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has task slots.

    Input that arrives in fewer partitions than that (one small file, one row
    group) would otherwise be processed by a few tasks while the rest idle; it
    is redistributed round-robin once. Larger inputs are returned unchanged.
    Call it on a table as read, since counting the partitions behind a shuffle
    would run that shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
