"""Session construction and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "paddock", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    UTC is the session zone so that any conversion between local and
    zone-aware timestamps is stable; the race tables use zone-free
    timestamps, which Spark never shifts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, which is then registered as
    the checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="paddock-work-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the work folder for one run."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def table_dir(spark: SparkSession, name: str) -> str:
    """The stable location of a job's output table below the work folder."""
    return os.path.join(work_dir(spark), "tables", name)


def source_table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The location of an output table made from the tables at ``source``; each source has its own."""
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return table_dir(spark, f"{name}-{digest}")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, for clusters where it isn't installed."""
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    if os.path.isfile(root):  # imported from a zip file
        spark.sparkContext.addPyFile(root)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="paddock-package-"), "paddock.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(archive)
