"""Who reacts to whom: reactor activity, loyal fans, self engagement and mutual pairs.

Inputs are clean reactions joined to clean posts (``scored_reactions``), with
``reactor_id`` the reacting user and ``author_id`` the post's author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pulseboard.session import materialize

LOYAL_FAN_MIN_REACTIONS = 5


def reactor_activity(reactions: DataFrame) -> DataFrame:
    """Per reacting user: reactions, score, distinct posts and distinct creators reached."""
    return reactions.where(F.col("reactor_id").isNotNull()).groupBy(
        F.col("reactor_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("reactions"),
        F.sum("engagement_score").cast("bigint").alias("score"),
        F.countDistinct("post_id").alias("distinct_posts"),
        F.countDistinct("author_id").alias("distinct_creators"))


def loyal_fans(reactions: DataFrame, min_reactions: int = LOYAL_FAN_MIN_REACTIONS) -> DataFrame:
    """(creator, fan) pairs with at least ``min_reactions`` scored reactions by the fan."""
    df = reactions.where(F.col("reactor_id").isNotNull() & (F.col("engagement_score") > 0)
                         & (F.col("reactor_id") != F.col("author_id")))
    return (df.groupBy(F.col("author_id").alias("creator_id"), F.col("reactor_id").alias("fan_id"))
            .agg(F.count(F.lit(1)).alias("reactions"),
                 F.sum("engagement_score").cast("bigint").alias("score"),
                 F.countDistinct("post_id").alias("posts"))
            .where(F.col("reactions") >= min_reactions))


def self_engagement(reactions: DataFrame) -> DataFrame:
    """Reactions by authors on their own posts, per author."""
    df = reactions.where(F.col("reactor_id") == F.col("author_id"))
    return df.groupBy(F.col("author_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("reactions"),
        F.sum("engagement_score").cast("bigint").alias("score"),
        F.countDistinct("post_id").alias("posts"))


def interaction_edges(reactions: DataFrame) -> DataFrame:
    """Directed reactor -> author edges with their reaction counts (self loops and nulls dropped)."""
    df = reactions.where(F.col("reactor_id").isNotNull() & F.col("author_id").isNotNull()
                         & (F.col("reactor_id") != F.col("author_id")))
    return df.groupBy(F.col("reactor_id").alias("src"), F.col("author_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("reactions"))


def mutual_engagement_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of users who each reacted to the other's posts.

    Self-join of the aggregated edge list on the reversed pair; each pair key
    is unique after aggregation, so the join carries no skew.  The edge list
    is written once because both sides of the join read it.
    """
    edges = materialize(edges)
    fwd = edges.select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"),
                       F.col("reactions").alias("a_to_b"))
    back = edges.select(F.col("dst").alias("user_a"), F.col("src").alias("user_b"),
                        F.col("reactions").alias("b_to_a"))
    return (fwd.where(F.col("user_a") < F.col("user_b"))
            .join(back, ["user_a", "user_b"], "inner")
            .select("user_a", "user_b", "a_to_b", "b_to_a"))


def category_retention(reactions: DataFrame) -> DataFrame:
    """Weekly retention of reacting users per category.

    ``reactions`` are scored reactions with ``category``, ``reactor_id`` and a
    parsed ``event_time``.  For each category and UTC week (Monday start):
    distinct reactors, how many of them react in the same category the next
    week, and that share.  Distinct (category, week, user) triples are formed
    by a grouped aggregate first; the next week is a keyed join.
    """
    active = materialize(reactions.where(F.col("reactor_id").isNotNull()).select(
        "category", F.to_date(F.date_trunc("week", F.to_utc_timestamp(
            "event_time", F.current_timezone()))).alias("week_start"),
        "reactor_id").distinct())
    nxt = active.select("category", F.date_sub("week_start", 7).alias("week_start"), "reactor_id",
                        F.lit(1).alias("_back"))
    joined = active.join(nxt, ["category", "week_start", "reactor_id"], "left")
    return joined.groupBy("category", "week_start").agg(
        F.count(F.lit(1)).alias("reactors"),
        F.count("_back").alias("retained")).withColumn(
        "retention", F.col("retained") / F.col("reactors"))


def reactor_churn(reactions: DataFrame, active_weeks: int = 4, silent_weeks: int = 4) -> DataFrame:
    """Reacting users who were active ``active_weeks`` UTC weeks in a row, then went silent.

    ``reactions`` are scored reactions with ``reactor_id`` and a parsed
    ``event_time``.  Each user's active weeks are grouped into runs of
    consecutive weeks (week number minus position); a run churns when it
    lasts at least ``active_weeks`` and is followed by at least
    ``silent_weeks`` weeks without reactions that all lie before the last
    week seen in the data.  Windows run per user over weeks, never over
    reactions, so a bursting account costs no more than a quiet one.
    """
    week = F.to_date(F.date_trunc("week", F.to_utc_timestamp("event_time", F.current_timezone())))
    weeks = materialize(reactions.where(F.col("reactor_id").isNotNull()).select(
        F.col("reactor_id").alias("user_id"), week.alias("week_start")).distinct())
    index = F.floor(F.datediff("week_start", F.lit("1970-01-05")) / 7)
    runs = (weeks.withColumn("_run", index - F.row_number().over(
        Window.partitionBy("user_id").orderBy("week_start")))
            .groupBy("user_id", "_run").agg(F.min("week_start").alias("run_start"),
                                            F.max("week_start").alias("last_active_week"),
                                            F.count(F.lit(1)).alias("run_weeks")))
    runs = runs.withColumn("next_active_week", F.lead("run_start").over(
        Window.partitionBy("user_id").orderBy("run_start")))
    last_seen = weeks.select(F.max("week_start")).scalar()
    silent_until = F.date_add("last_active_week", 7 * silent_weeks)
    churned = (F.col("run_weeks") >= active_weeks) & F.when(
        F.col("next_active_week").isNull(), silent_until <= last_seen).otherwise(
        F.col("next_active_week") > silent_until)
    return runs.where(churned).select("user_id", "run_start", "last_active_week",
                                      F.col("run_weeks").cast("bigint"), "next_active_week")


def creator_audience_growth(reactions: DataFrame) -> DataFrame:
    """Per creator and UTC month: reacting users seen reacting to that creator for the first time.

    ``reactions`` are scored reactions with ``reactor_id``, ``author_id`` and a
    parsed ``event_time``.  The first month of every (creator, reactor) pair
    is a grouped minimum (combined map-side), then pairs are counted per
    creator and month; ``total_reactors`` is the running audience size.
    """
    month = F.trunc(F.to_date(F.to_utc_timestamp("event_time", F.current_timezone())), "month")
    first = (reactions.where(F.col("reactor_id").isNotNull() & F.col("author_id").isNotNull()
                             & (F.col("reactor_id") != F.col("author_id")))
             .groupBy("author_id", "reactor_id").agg(F.min(month).alias("month")))
    growth = first.groupBy(F.col("author_id").alias("creator_id"), "month").agg(
        F.count(F.lit(1)).alias("new_reactors"))
    running = Window.partitionBy("creator_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return growth.withColumn("total_reactors", F.sum("new_reactors").over(running).cast("bigint"))
