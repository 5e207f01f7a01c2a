"""A log of the rows that cleaning keeps, while copies of them still arrive.

The stream's state holds, per id, the first copy by the cleaning order of all
copies so far.  Ids touched by a micro-batch are logged with their kept copy
under ``<log>/_epoch=<n>``, overwritten if that batch is replayed.  The latest
entry of each id is the row that batch cleaning keeps of the same input,
whatever its order.  Nothing is too late to count, so the state grows with the
number of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.numbers import parse_int
from pulseboard.operators.cleaning import ENGAGEMENT_COLUMNS, ENGAGEMENT_REQUIRED, drop_incomplete
from pulseboard.operators.dedup import nulls_last
from pulseboard.sources.tables import stream_table
from pulseboard.streaming.state import start


def start_log(rows: DataFrame, columns: list[str], values: dict[str, Column], relevant: Column, log: str,
              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log ``values`` of the kept copy of each id, the first of ``columns``; the others are the cleaning order.

    An id is left out while no copy of it is ``relevant``.
    """
    key, *order = columns
    copy = F.struct(*nulls_last(order), *[value.alias(name) for name, value in values.items()])
    kept = rows.groupBy(key).agg(F.min(copy).alias("kept"), F.max(relevant).alias("relevant"))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.where("relevant").select(key, *[f"kept.{name}" for name in values]).write.mode("overwrite").parquet(
            f"{log}/_epoch={epoch}")

    writer = kept.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(rows.sparkSession, writer, available_now)


def complete_reactions(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The reaction stream without incomplete rows, its values cast as batch cleaning orders them."""
    rows = stream_table(spark, base_dir, "engagement", max_files_per_trigger).select(*ENGAGEMENT_COLUMNS)
    return drop_incomplete(rows.withColumn("engagement_value", parse_int("engagement_value")), ENGAGEMENT_REQUIRED)


def latest_copies(log: DataFrame, key: str) -> DataFrame:
    """The kept copy of each id as of the newest micro-batch."""
    values = [c for c in log.columns if c not in (key, "_epoch")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), "_epoch").alias("latest"))
    return latest.select(key, "latest.*")
