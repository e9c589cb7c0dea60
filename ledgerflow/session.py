"""Session settings the jobs rely on, and shared scratch locations.

All jobs compute fetch stamps and datetimes as UTC wall time, so they pin the
session time zone to UTC.  Anything a job must persist between steps goes
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
under a machine-local temporary folder.
"""

from __future__ import annotations

import importlib
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A repeated JSON key keeps its last value, as in every other parse here.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session.

    The checkpoint folder is taken from the session's ``spark.checkpoint.dir``
    when the context has none yet; no folder is invented here.
    """
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach")
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerflow-{purpose}-{uuid.uuid4().hex[:12]}"


def store_once(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into the shared folder and read it back.

    For wide rows that several tables are written from: column files take a
    fraction of the space of a checkpoint, and each reader takes only the columns it
    needs."""
    folder = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_packages(spark: SparkSession, *packages: str) -> None:
    """Make Python packages importable in executor workers, as ``--py-files``
    does, for jobs whose tasks run Python (``mapInPandas``).

    Each package is zipped once per session into the shared folder and added
    with ``addPyFile``.  Deployments that install the package on every node
    need not call this.
    """
    packages = packages or ("ledgerflow",)
    for name in packages:
        flag = f"ledgerflow.shipped.{name}"
        if spark.conf.get(flag, None) == "true":
            continue
        pkg_dir = os.path.dirname(importlib.import_module(name).__file__)
        target = new_scratch_dir(spark, "code")
        local = target[len("file:"):] if target.startswith("file:") else target
        if "://" in local:
            raise RuntimeError(f"cannot write {target}; ship {name} with --py-files instead")
        os.makedirs(local, exist_ok=False)
        archive = f"{local}/{name}.zip"
        with zipfile.ZipFile(archive, "w") as zf:
            base = os.path.dirname(pkg_dir)
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, base))
        spark.sparkContext.addPyFile(archive)
        spark.conf.set(flag, "true")
