"""Session helpers: the shared folder for checkpoints and written scratch tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "immolake", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = "16g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI.

    ``driver_memory`` only takes effect when this call starts the JVM (in local
    mode the driver's heap also holds every executor thread's work).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, from ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh folder is made
    and set as the checkpoint folder.  On a cluster the setting is required,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="immolake-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's written tables."""
    root = spark.conf.get("immolake.warehouse.root", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a scratch table that this run wrote with ``materialize`` and no longer reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, folder: str):
    """Write ``df`` as Parquet to ``folder`` (a new path under the shared folder) and read it back.

    This cuts the lineage and the query plan: iterative jobs use it each round
    so that planning time stays flat and a lost executor only redoes one round.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)
