"""Audiences that categories share, estimated from one small stored summary per category and day.

A summary is a theta sketch of the reacting users: a sample of their hashes
that supports union, intersection and difference.  Summaries of any days can
be combined later, without the reactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pulseboard.functions.times import utc_date
from pulseboard.operators.timeline import with_event_time

# 2^14 hashes a summary, at most 128 KB: a standard error of 0.8% of the users in either audience.
LOG_HASHES = 14


def daily_audiences(reactions: DataFrame, log_hashes: int = LOG_HASHES) -> DataFrame:
    """One summary of the reacting users per category and UTC day.

    ``reactions`` has category, reactor_id, engagement_score and timestamp.
    Only scored reactions with a known user and a time that parses count.
    Sketches are built before the shuffle, which carries one per task and group.
    """
    known = with_event_time(reactions.where("reactor_id IS NOT NULL AND engagement_score > 0"))
    return known.groupBy("category", utc_date("event_time").alias("day")).agg(
        F.theta_sketch_agg("reactor_id", log_hashes).alias("audience"))


def calendar_quarters(daily: DataFrame) -> DataFrame:
    """First and last day of each calendar quarter that has a summary."""
    first = F.trunc("day", "quarter").alias("range_start")
    return daily.select(first).distinct().select(
        "range_start", F.date_sub(F.add_months("range_start", 3), 1).alias("range_end"))


def audience_overlap(daily: DataFrame, ranges: DataFrame, log_hashes: int = LOG_HASHES) -> DataFrame:
    """Users in one, both and either audience, for each range of days and pair of categories.

    ``ranges`` has range_start and range_end, both included; ranges may
    overlap.  Pairs are of categories in alphabetical order that both have an
    audience in the range.
    """
    days = ranges.distinct().select("range_start", "range_end", F.explode(F.sequence("range_start", "range_end")).alias("day"))
    merged = daily.join(days, "day").groupBy("range_start", "range_end", "category").agg(
        F.theta_union_agg("audience", log_hashes).alias("audience"))
    a = merged.select("range_start", "range_end", F.col("category").alias("category_a"), F.col("audience").alias("_a"))
    b = merged.select("range_start", "range_end", F.col("category").alias("category_b"), F.col("audience").alias("_b"))
    size = F.theta_sketch_estimate
    return a.join(b, ["range_start", "range_end"]).where("category_a < category_b").select(
        "range_start", "range_end", "category_a", "category_b",
        size("_a").alias("audience_a"), size("_b").alias("audience_b"),
        size(F.theta_union("_a", "_b", log_hashes)).alias("in_either"),
        size(F.theta_intersection("_a", "_b")).alias("in_both"),
        size(F.theta_difference("_a", "_b")).alias("only_a"))
