"""Session settings and shared storage locations.

Every job in this package works in UTC: readings, forecasts and feed times are
stored as UTC instants, and calendar features convert to a local zone only
where a ``tz`` argument asks for it.

Intermediate tables that must survive the loss of an executor are written
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "dockwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every stored instant uses."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting falls back to a fixed folder under the machine's
    temporary directory, so that single-machine runs work out of the box and
    later sessions find the models saved by earlier ones.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = os.path.join(tempfile.gettempdir(), "dockwise-local-checkpoints")
        os.makedirs(configured, exist_ok=True)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/dockwise-work/{name}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str) -> str:
    """A fixed folder under the configured shared checkpoint folder, reused
    across sessions (Spark itself adds a per-application subfolder to the
    checkpoint directory, so that one is not stable)."""
    root = checkpoint_root(spark)
    configured = (spark.conf.get(CHECKPOINT_CONF, None)
                  or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None))
    base = configured.rstrip("/") if configured else root
    return f"{base}/dockwise-store/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise be evaluated twice with results that must
    agree (row numbering), and before long iterative work. The rows are stored as
    compressed columns, which take a small part of the space of a checkpoint's rows.
    """
    spark = df.sparkSession
    path = work_folder(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file checks work on local paths."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
