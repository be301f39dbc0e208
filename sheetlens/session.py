"""Session helpers: a local session for tests and tools, and scratch folders.

Jobs that write intermediate tables (parsed uploads, landed files, exports
read back, streaming state) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster. Only
a local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sheetlens") -> SparkSession:
    """A local session configured the way the library expects."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir``.

    A local-mode session that has none gets a new temporary folder; any other
    session without the setting is refused, since executors could not share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetlens-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/sheetlens/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str):
    """Write ``df`` once to a new folder under the checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing it) with one job, where an eager ``checkpoint`` of an
    unpersisted plan computes it twice.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
