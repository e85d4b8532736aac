"""Session helpers: a tuned local/cluster session and the shared checkpoint folder.

Iterative jobs (PageRank) cut their lineage with reliable checkpoints, and jobs
that write results put them under a shared output folder.  Both locations come
from the session: ``spark.checkpoint.dir`` (the cluster's shared folder) and,
optionally, ``spark.lumen.output.dir``.  A folder is only invented when the
session runs in local mode and names none, so a cluster job never falls back to
a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.lumen.output.dir"


def build_session(master: str = "local[*]", app: str = "lumen",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session configured the way the library expects (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, set up on first use.

    Uses the SparkContext's folder, else ``spark.checkpoint.dir``.  Only a
    local-mode session without either gets a fresh private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lumen-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for the written result of job ``name``."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/lumen-output"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
