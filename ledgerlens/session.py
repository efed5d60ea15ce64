"""Session helpers: building a session, and where jobs keep durable state.

Report jobs write their tables, and streaming jobs keep their progress, under
one shared folder. On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir`` (or ``spark.ledgerlens.outputDir`` when set), so every
executor sees it and the output survives lost executors. Only a local session
without either setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.ledgerlens.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session. A local session without one gets its own fresh
    folder; a cluster session without one is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = _conf(spark, CHECKPOINT_DIR_KEY) or spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs that write")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return str(spark.sparkContext.getCheckpointDir()).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which report jobs write their tables."""
    explicit = _conf(spark, OUTPUT_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    return os.path.join(checkpoint_root(spark), "ledgerlens-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def materialised(df: DataFrame) -> DataFrame:
    """A small result that others are derived from, computed once and kept in the
    shared checkpoint folder, so that none of them reads the lines again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
