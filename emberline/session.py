"""Session helpers: durable scratch space and a session builder for the command line.

Jobs that cut lineage or persist intermediate state (graph searches, write-and-read
round trips, streaming checkpoints) need a folder that every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; these helpers
read it from the session and only fall back to a private folder when Spark runs in
local mode and nothing is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Uses the session's checkpoint directory (``SparkContext.setCheckpointDir`` or
    ``spark.checkpoint.dir``). When neither is set and the master is local, a fresh
    private folder is created and registered as the checkpoint directory; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_KEY} to a shared folder (HDFS, S3, ...) before running "
                "jobs that persist intermediate state."
            )
        root = tempfile.mkdtemp(prefix="emberline-ckpt-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, unique to this call."""
    base = checkpoint_root(spark)
    return _join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in a data folder."""
    return _join(data_dir, f"{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def build_session(app_name: str = "emberline", master: str | None = None) -> SparkSession:
    """Session for the command-line jobs: adaptive execution on, RocksDB state store, UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


# ------------------------------------------------------------ write-once folders
#
# Durable state is never overwritten or deleted. Each write goes to a new
# ``attempt=a<id>`` sub-folder of a prefix; a write that finished carries Spark's
# ``_SUCCESS`` marker, and readers take the first finished attempt. A crashed or
# repeated write therefore leaves the finished one untouched.


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def committed(spark: SparkSession, prefix: str) -> str | None:
    """The first finished write under ``prefix``, or None."""
    for name in list_folders(spark, prefix):
        if name.startswith("attempt=") and path_exists(spark, _join(_join(prefix, name), "_SUCCESS")):
            return _join(prefix, name)
    return None


def commit_parquet(df: DataFrame, prefix: str) -> str:
    """Writes ``df`` as Parquet to a new attempt folder under ``prefix``; returns its path."""
    path = _join(prefix, f"attempt=a{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path
