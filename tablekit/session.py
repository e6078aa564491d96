"""Session helpers: a configured SparkSession and the shared folders jobs write to.

Jobs never pick a machine-local folder on their own.  Written tables and
checkpoints go under the folder the cluster names in ``spark.checkpoint.dir``
(or ``spark.tablekit.outputDir`` when set).  Only when neither is set - a
laptop or a test run - does :func:`ensure_checkpoint_dir` create a private
scratch folder and register it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tablekit.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tablekit", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs assume.

    UTC session time zone, adaptive execution with skew-join handling, Arrow
    for pandas transfer and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on (UTC wall clock)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; only a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    scratch = tempfile.mkdtemp(prefix="tablekit-ckpt-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing outside it is replaced."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps the table ``name`` made from the inputs in ``data_dir``: the same place on every run."""
    return f"{output_root(spark)}/stored/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}/{name}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Cut lineage: write ``df`` as Parquet (to ``path`` or the checkpoint folder) and read it back.

    A written table survives the loss of executors, unlike a cached or locally
    checkpointed one.
    """
    spark = df.sparkSession
    if path is None:
        path = new_run_dir(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with the local file API."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
