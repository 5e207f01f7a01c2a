"""Session settings and shared scratch storage.

The library never creates a session on its own inside an operator; callers
own the session.  ``build_session`` is a convenience for command-line use
and benchmarks, with the settings the operators are designed around.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators assume: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics, splits skewed join partitions, and
# all text times are read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoint files go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming deduplication keeps one key per reaction id; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "pulseboard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that must cut lineage or keep state between runs write below it, so
    the folder has to be reachable from every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running this job")
        # A single-machine session has no cluster folder; a private temporary
        # folder is shared by all of its tasks.
        root = tempfile.mkdtemp(prefix="pulseboard-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pulseboard/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it from there.

    All executors reach that folder, so a lost executor costs only its
    running tasks.  A stored table also gives later joins plain inputs with
    their real size, which adaptive execution can split when a key is skewed.
    The table is deleted when the session's JVM ends, or before by ``discard``.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    delete_at_end(spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written when the session's JVM ends."""
    system, location = _file_system(spark, path)
    system.deleteOnExit(location)


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned; nothing may read it any more."""
    system, location = _file_system(table.sparkSession, table._stored_at)
    system.delete(location, True)


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), location


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a plan reads the same intermediate result more than once (a
    self-join, a value joined back to its own rows): the result is computed
    once instead of once per branch, and a lost executor re-reads it rather
    than recomputing its lineage.  Reliable ``checkpoint()``, never a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
