"""Where streams keep their state."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import SparkSession

# One entry per id outgrows an executor's heap.  RocksDB keeps the entries on
# its local disk, and all stores of an executor share one limited cache.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start(spark: SparkSession, writer: DataStreamWriter, available_now: bool = True) -> StreamingQuery:
    """Start a stream with its state on the executors' disks; settings that the session names itself stay.

    A stream copies the session's settings when it starts, so they are taken back at once.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer
    added = {key: value for key, value in STATE_CONF.items() if not _is_set(spark, key)}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key in added:
            spark.conf.unset(key)


def _is_set(spark: SparkSession, key: str) -> bool:
    return key in spark.conf.getAll
