"""Session helpers: a tuned builder and the shared work folder.

Jobs that write intermediate tables, models or stream checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBFOLDER = "tidings"


def build_session(master: str | None = None, app_name: str = "tidings", **conf: str) -> SparkSession:
    """A session configured for the jobs of this package.

    AQE re-plans joins and coalesces shuffle partitions at run time; skew-join
    handling splits a hot key (the pinned story holds about a tenth of all
    archive rows); the session clock is UTC so day boundaries are UTC days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the SparkContext's checkpoint folder, falling back to the
    ``spark.checkpoint.dir`` setting.  Raises when neither is set: a job must
    not silently fall back to a folder that only one machine can see.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return folder.rstrip("/")


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables and models."""
    return "/".join([checkpoint_root(spark), WORK_SUBFOLDER, *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: outputs never mix with earlier runs."""
    return work_folder(spark, "runs", job, uuid.uuid4().hex)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths read as plain paths."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def checkpointed(df):
    """``df`` computed once and written to the shared checkpoint folder, lineage cut.

    Makes sure the session's checkpoint folder is in place first, so a lost
    executor never forces recomputation from the original scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
