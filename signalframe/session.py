"""Session and storage helpers.

Jobs that write intermediate tables, models, logs or stream checkpoints keep
them under the session's checkpoint directory (``spark.checkpoint.dir``), which
on a cluster is a shared, reliable file system. Only when the session names no
such directory (a local test run) is a fresh temporary folder set for it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Keeps the state of streams on disk; the ids of all requests would fill an executor's memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "signalframe"):
    """A session configured the way the operators expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session. A session on one machine
    that has none gets a fresh local folder; a cluster's must name one, as its
    machines can't see each other's folders."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="signalframe-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the checkpoint root (same parts, same path)."""
    return _join(checkpoint_root(spark), "signalframe", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used location under the checkpoint root."""
    return _join(checkpoint_root(spark), "signalframe", *parts, uuid.uuid4().hex)


def data_key(data_dir: str) -> str:
    """Short stable key of an input folder, used to keep per-input artefacts apart."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that serves it (local or remote)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the checkpoint directory as Parquet and
    read it back, so that later steps scan only the columns they need."""
    path = fresh_path(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """Write a small intermediate table to the checkpoint directory and read
    it back, so plans that use it several times compute it once and a lost
    executor does not recompute its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
