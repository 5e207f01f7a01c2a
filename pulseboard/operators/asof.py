"""Join events to the version of a row that was the latest when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pulseboard.functions.times import utc_date
from pulseboard.session import stored


def join_latest(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, name: str = "latest") -> DataFrame:
    """``events`` with the struct column ``name``: the last of ``versions`` with the same ``key`` and ``since`` <= ``at``.

    It is null if there is none, or if the key or time is null.  Of versions
    with equal times, the last by all columns counts.  Both tables are merged in
    time order, so no event meets more than one version.  The merge runs within
    days, and each day's last version is carried on over one row a day: a key
    with very many events is spread over its days.
    """
    version = F.struct(F.col(since), *(F.col(c) for c in versions.columns if c != since))
    both = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"),
                         F.lit(None).cast(versions.select(version).schema[0].dataType).alias("_version")).unionByName(
        versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
        .select(F.col(key).alias("_key"), F.col(since).alias("_at"), version.alias("_version")), allowMissingColumns=True)
    both = stored(both.withColumn("_day", utc_date("_at")), "events-and-versions")
    days = both.groupBy("_key", "_day").agg(F.max("_version").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    # Versions come before events of the same moment.
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", F.col("_event").isNotNull(), "_version").rowsBetween(Window.unboundedPreceding, 0)
    merged = (both.withColumn("_today", F.last("_version", ignorenulls=True).over(so_far)).where("_event IS NOT NULL")
              .join(carried.where("_carried IS NOT NULL"), ["_key", "_day"], "left"))
    return merged.select("_event.*", F.coalesce("_today", "_carried").alias(name))
