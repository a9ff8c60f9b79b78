"""Session helpers: building a session and finding a shared work folder.

Jobs that write tables (materialized models, loads, stream sinks and their
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is expected to be on shared storage
(HDFS, an object store, a network file system) so that the output survives
the loss of any executor.  Only a local-mode session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every farebox session wants: UTC wall clock so that instants
#: print the same everywhere, adaptive execution for skew and partition
#: coalescing, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "farebox",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with farebox's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only if unset.

    On a cluster ``spark.checkpoint.dir`` must be configured; a local-mode
    session without it (tests, a laptop) gets a private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that write")
    own = tempfile.mkdtemp(prefix="farebox-")
    sc.setCheckpointDir(own)
    return (sc.getCheckpointDir() or own).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of one job under the shared root."""
    root = checkpoint_root(spark)
    return f"{root}/farebox-work/{name}-{uuid.uuid4().hex[:12]}"


def as_local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is one, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
