"""Spark session helpers.

Library functions take a ``SparkSession`` from the caller.  These helpers build
a session with settings suited to the jobs (adaptive execution, UTC session
clock, no web UI) and resolve the shared folder used to cut lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "farelane",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that cuts lineage, set on the session's context when it has none yet.

    This is ``spark.checkpoint.dir`` where the cluster names one, else a folder
    in the warehouse, which executors share too.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir", f"{warehouse}/farelane-checkpoints"))
    return context.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is configured."""
    context = spark.sparkContext
    if not context.getCheckpointDir() and not context.getConf().get("spark.checkpoint.dir", None):
        context.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, without its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for written intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/farelane-{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


ROWS_PER_PARTITION = 100_000


def partitions_for(n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partition count for an iterative fit over ``n_rows`` cached rows.

    Iterative learners run one job per step; tiny partitions make every step
    pay scheduling overhead, while huge ones limit parallelism.  About
    ``rows_per_partition`` rows per partition balances the two.
    """
    return max(1, -(-int(n_rows) // rows_per_partition))
