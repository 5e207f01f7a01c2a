"""How many intervals (sessions, for example) are open at the same moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pulseboard.session import materialize

HOUR = 3_600_000_000
DAY = 24 * HOUR


def _moment(time: str, opened: int, closed: int) -> Column:
    return F.struct(F.unix_micros(time).alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))


def peak_open_per_day(intervals: DataFrame, start: str = "session_start", end: str = "session_end") -> DataFrame:
    """Per UTC day, the intervals open at some moment of it, the most open at once, and when first.

    An interval is open from ``start``, included, to ``end``, excluded; one
    with a null bound or without length is never open.  ``peak_at`` is midnight
    if the intervals open at the day's start already reach the peak.  Days on
    which nothing is open have no row.

    Openings and closings are counted per moment before any shuffle.  Each
    hour then keeps its own running count, and starts from what the hours
    before it left open, so no task sees more than one hour's moments.  The
    carried counts come from a window over one row per hour.
    """
    changes = (intervals.where(F.col(start) < F.col(end))
               .select(F.inline(F.array(_moment(start, 1, 0), _moment(end, 0, 1))))
               .groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    changes = materialize(changes.withColumn("hour", F.floor(F.col("at") / F.lit(HOUR))))

    # Every midnight is a moment too, also on days that an interval merely spans.
    days = changes.agg(F.min("at").alias("lo"), F.max("at").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.floor(F.col("lo") / F.lit(DAY)), F.floor(F.col("hi") / F.lit(DAY)))).alias("day"))
    midnights = days.select((F.col("day") * DAY).alias("at"), F.lit(0).cast("long").alias("opened"),
                            F.lit(0).cast("long").alias("closed"), (F.col("day") * 24).alias("hour"))
    moments = changes.unionByName(midnights).groupBy("hour", "at").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))

    net = F.sum(F.col("opened") - F.col("closed"))
    hours = moments.groupBy("hour").agg(net.alias("_net"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("hour", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_carried"))

    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.join(carried, "hour").withColumn("open", F.col("_carried") + net.over(within))
    midnight = F.col("at") % DAY == 0
    per_day = running.groupBy(F.floor(F.col("hour") / F.lit(24)).alias("day")).agg(
        F.sum(F.when(midnight, F.col("open")).otherwise(F.col("opened"))).alias("sessions"),
        F.max(F.struct("open", (-F.col("at")).alias("_before"))).alias("_peak"))
    return per_day.where("_peak.open > 0").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("sessions").cast("bigint").alias("sessions"),
        F.col("_peak.open").cast("bigint").alias("peak"), F.timestamp_micros(-F.col("_peak._before")).alias("peak_at"))
