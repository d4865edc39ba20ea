"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for the zone-less timestamps
# in the data, adaptive execution for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast conversion).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A JSON object that repeats a key keeps its last value, as common JSON
    # readers do, instead of being rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Texts may be long: a Python worker holds a batch of them at a time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    # Probes of the store with the ids of a micro-batch reach its files' bloom filters.
    "spark.sql.parquet.pushdown.inFilterThreshold": "10001",
}


def get_session(app_name: str = "opinionflow", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or fetch) a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.ui.enabled"] = "false"
    # Remove checkpoint files once their DataFrames are no longer referenced.
    settings["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (safe on a live session)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    # Python workers import this package from where the driver program did.
    environment, root = spark.sparkContext.environment, os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if root not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [environment.get("PYTHONPATH"), root]))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where job
    outputs that other jobs read are kept). Only a local session without the
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        try:
            current = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            current = None
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="opinionflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder itself, the same for every application; Spark keeps the checkpoints of
    each application in a folder of its own below it."""
    return checkpoint_dir(spark).rstrip("/").rpartition("/")[0]


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job under the shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; without a scheme it lies on the default file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def new_version(path: str) -> str:
    """A new folder below ``path`` whose name sorts after those made before."""
    return join_path(path, f"version={time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{time.time_ns() % 10**9:09d}")


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders directly below ``path`` that start with ``prefix``."""
    fs, hpath = _file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n for n in names if n.startswith(prefix)]


def newest_version(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    """The newest version below ``path`` that was written to its end, if there is one. ``marker`` is what
    its writer leaves there last."""
    versions = [join_path(path, n) for n in sorted(folder_names(spark, path, "version="), reverse=True)]
    return next((v for v in versions if path_exists(spark, join_path(v, marker))), None)
