"""Session and storage helpers.

Jobs that write tables put them under a root taken from the session:
``barflow.tables.dir`` when set, else ``<spark.sql.warehouse.dir>/barflow``.
Lineage is cut with reliable checkpoints in ``spark.checkpoint.dir``, which a
cluster points at shared storage; ``local_session`` sets it only when unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

TABLES_CONF = "barflow.tables.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  scratch: str | None = None) -> SparkSession:
    """A local session tuned for tests and single-machine runs."""
    scratch = scratch or tempfile.mkdtemp(prefix="barflow-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("barflow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.local.dir", os.path.join(scratch, "local"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark, scratch)
    return spark


def configure(spark: SparkSession, scratch: str | None = None) -> SparkSession:
    """Session settings the jobs rely on; fills in a checkpoint dir only if unset."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if not spark.sparkContext.getCheckpointDir():
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            if spark.sparkContext.master.split("[")[0] != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            conf_dir = os.path.join(scratch or tempfile.mkdtemp(prefix="barflow-"), "checkpoints")
        spark.sparkContext.setCheckpointDir(conf_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it."""
    configure(spark)
    return spark.sparkContext.getCheckpointDir()


def tables_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLES_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/barflow"
    return root


def source_key(path: str) -> str:
    """A short stable name for an input folder, so tables fed from it stay apart."""
    import hashlib
    clean = path.rstrip("/")
    tail = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(clean))[:40]
    return f"{tail}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([tables_root(spark).rstrip("/"), *[p for p in parts if p]])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder.

    The plan is cached for the duration of the checkpoint so it runs once
    (writing a checkpoint otherwise recomputes it); the checkpointed
    DataFrame keeps the plan's partitioning, so later windows and joins on
    the same keys do not shuffle again.
    """
    configure(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return out


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return checkpoint_root(spark).rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that its size is known."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
