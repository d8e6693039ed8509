"""Session helpers: building a tuned SparkSession and finding the shared
checkpoint folder.

Jobs that cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``; they never pick a machine-local
temporary folder themselves.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "terrapulse",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    ``shuffle_partitions`` should be sized so one shuffle partition stays in
    the low hundreds of megabytes at the target data size; adaptive execution
    then coalesces small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/") if found else None


def require_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises when the session names none."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example on the cluster file system) before running this job"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Spark's checkpointing at the shared checkpoint folder named by
    the session (``spark.checkpoint.dir``) and return it; raises when the
    session names none."""
    root = require_checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root
