"""Writing prepared tables, and where jobs put their outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from terrapulse.session import require_checkpoint_root


def write_prepared(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a prepared table as Parquet into a new folder ``path``.

    The write refuses to replace an existing folder: every run writes fresh
    folders and readers move to them, so nothing a reader may be using is
    deleted. With ``partition_by`` each value gets its own folder (a null
    value goes to the default partition), so later filters on those columns
    prune whole folders. Each task writes only the partitions it holds; no
    value is funnelled into a single task."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


RUN_PREFIX = "run="
COMPLETE = "_COMPLETE"


def new_run_name() -> str:
    """A run folder name that sorts by start time (UTC) and is unique."""
    import datetime as dt

    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the marker that tells readers a run folder is complete."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/"), COMPLETE)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()


def latest_complete_run(spark: SparkSession, root: str) -> str | None:
    """The newest complete run folder under ``root``, or None."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    runs = [
        s.getPath().getName()
        for s in fs.listStatus(base)
        if s.getPath().getName().startswith(RUN_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), COMPLETE))
    ]
    return f"{root.rstrip('/')}/{max(runs)}" if runs else None


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared
    checkpoint folder of the cluster."""
    return f"{require_checkpoint_root(spark)}/terrapulse/{job}/{uuid.uuid4().hex}"
